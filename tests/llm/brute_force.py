"""Brute-force reference implementations of the exact operators, over dicts that map id to text."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def make_shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    return set(sliding_windows(words, min(size, len(words)))) if words else set()


def deduplicate_word_spans(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = sliding_windows(words, window)
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduplicated[doc_id] = [
            word for position, word in enumerate(words) if position not in removed
        ]
        seen.update(ngrams)
    return deduplicated


def longest_repeat_lengths(texts: dict[int, str | None], window: int) -> dict[int, int]:
    longest, candidate_ids = dict.fromkeys(texts, 0), list(texts)
    while candidate_ids:
        hashes_by_doc = {
            doc_id: set(map(hash, sliding_windows(split_words(texts[doc_id]), window)))
            for doc_id in candidate_ids
        }
        doc_freq = Counter(h for hashes in hashes_by_doc.values() for h in hashes)
        candidate_ids = [
            doc_id
            for doc_id, hashes in hashes_by_doc.items()
            if any(doc_freq[h] > 1 for h in hashes)
        ]
        longest |= dict.fromkeys(candidate_ids, window)
        window *= 2
    return longest


def connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def jaccard_rows(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple[int, int, int, int]]:
    """Return sorted (`doc_id`, `n_shingles`, `component_id`, `n_links`) rows for the Jaccard similarity join."""
    shingle_sets = {
        doc_id: make_shingles(split_words(ascii_lower(text)), shingle_size)
        for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    roots = connected_components(list(shingle_sets), edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    )


def measure_contamination(
    text: str | None, windows: dict[tuple[str, ...], set[int]]
) -> tuple[int, int, list[int]]:
    """Return (`n_words`, `n_hit`, `item_ids`) for a text, given the index built by `benchmark_windows`."""
    words = _normalized_words(text)
    hit_positions = set()
    item_ids = set()
    for size in set(map(len, windows)):
        for start, ngram in enumerate(sliding_windows(words, size)):
            if ngram in windows:
                hit_positions.update(range(start, start + size))
                item_ids.update(windows[ngram])
    return len(words), len(hit_positions), sorted(item_ids)


def benchmark_windows(
    items: dict[int, str | None], window: int
) -> dict[tuple[str, ...], set[int]]:
    windows = defaultdict(set)
    for item_id, text in items.items():
        for ngram in make_shingles(_normalized_words(text), window):
            windows[ngram].add(item_id)
    return dict(windows)


def _normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_baseline_secrets(
    text: str | None, whole_match: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    findings = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in detectors
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda secret: secret[1])


def compute_baseline_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Return (`n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`, `base_failed`) for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(ngrams := sliding_windows(words, 5))
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )
