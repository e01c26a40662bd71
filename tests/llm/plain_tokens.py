"""Unvectorized reference implementations of the token operators."""

import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import sentencepiece
import tokenizers

from hearthbook.llm import context_model as model
from hearthbook.llm.vocabularies import BYTE_LEVEL_BPE, PIECE_MODEL, get_tokenizer_path
from tests.llm.brute_force import sha256

UNIT_PATTERNS = {
    "char": r"(?s).",
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
}


def reference_infill(
    doc_id: int | None, text: str | None, unit: str = "word", percent: int = 50
) -> tuple:
    """Apply fill-in-the-middle and return the unit count, format, prefix length, middle length and output text."""
    units = re.findall(UNIT_PATTERNS[unit], text or "")
    digest = sha256(f"42:{doc_id}")
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        doc_id is None
        or not text
        or re.search("<[PSM]>", text)
        or draws[2] % 100 >= percent
    ):
        return len(units), "plain", None, None, text or ""
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if draws[3] % 100 < 80:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@cache
def byte_level(special_tokens: bool = False) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_file(str(get_tokenizer_path(BYTE_LEVEL_BPE)))
    tokenizer.encode_special_tokens = not special_tokens
    return tokenizer


@cache
def pieces() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=str(get_tokenizer_path(PIECE_MODEL))
    )


@cache
def _byte_level_bytes(number: int) -> bytes:
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return bytes(
        code if code < 256 else non_printable[code - 256]
        for code in map(ord, byte_level().id_to_token(number))
    )


def _piece_bytes(number: int) -> bytes:
    piece = pieces().id_to_piece(number)
    return (
        bytes.fromhex(piece[3:5])
        if pieces().is_byte(number)
        else piece.replace("▁", " ").encode()
    )


def groups_and_links(
    text: str | None,
) -> tuple[list[tuple[list, list]], list[tuple[int, int]]]:
    a = byte_level().encode(f" {text}", add_special_tokens=False).ids
    b = pieces().encode(text or "")
    token_bytes = [*map(_byte_level_bytes, a)], [*map(_piece_bytes, b)]
    if not text or any(b"".join(side) != f" {text}".encode() for side in token_bytes):
        return [], []
    byte_to_token = (
        [index for index, token in enumerate(side) for _ in token]
        for side in token_bytes
    )
    links = [(a[i], b[j]) for i, j in sorted(set(zip(*byte_to_token)))]
    a_ends, b_ends = (
        {end: n for n, end in enumerate(accumulate(map(len, side), initial=0))}
        for side in token_bytes
    )
    boundaries = sorted(a_ends.keys() & b_ends.keys())
    return [
        (a[a_ends[i] : a_ends[j]], b[b_ends[i] : b_ends[j]])
        for i, j in zip(boundaries, boundaries[1:])
    ], links


def reference_alignment(texts: list[str | None]) -> tuple[list[tuple], Counter]:
    """Return (n_a, n_b, n_groups, n_links, n_best, count_sum, serialized groups) per text, and corpus pair counts."""
    alignments = [*map(groups_and_links, texts)]
    counts = Counter(pair for _, links in alignments for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    metrics = [
        (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        )
        for groups, links in alignments
    ]
    return metrics, counts


def reference_encode_block(ids: list[int], vocab_size: int) -> bytes:
    """Range-encode one block with arbitrary-precision integers, using the model's full distribution at each position."""
    low, width, n_words = 0, 1 << 62, 1
    for token_id, freqs in zip(ids, _iter_distributions(ids, vocab_size)):
        assert min(freqs.values()) > 0 and sum(freqs.values()) <= model.TOTAL_FREQUENCY
        step = width >> model.TOTAL_BITS
        cum_freqs = dict(zip(freqs, accumulate(freqs.values(), initial=0)))
        key = ("seen", token_id) if ("seen", token_id) in freqs else ("new", token_id)
        low = low + step * cum_freqs[key]
        width = step * freqs[key]
        if width < 1 << 30:
            low = low << 32
            width = width << 32
            n_words = n_words + 1
    words = struct.unpack(f">{n_words}I", (-(-low >> 30)).to_bytes(4 * n_words))
    return struct.pack(
        f"<HI{n_words}I",
        len(ids),
        zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        *words,
    )


def _iter_distributions(ids: list[int], vocab_size: int):
    base_freqs, hit_counts, hash_table = (
        {("new", token_id): 1 for token_id in range(vocab_size)},
        defaultdict(Counter),
        {},
    )
    context_hashes, was_predicted = [0, 0], False
    for position, token_id in enumerate(ids):
        if position in model.RECOUNT_POSITIONS:
            counts = Counter(ids[:position])
            escape_count = (
                max([*counts.values()].count(1), position // model.RAREST_NEW) + 1
            )
            count_weight = max(
                vocab_size * (position + 2 - escape_count) // (escape_count * position),
                1,
            )
            base_freqs = dict(
                sorted(
                    (
                        base_freqs
                        | {
                            ("seen", seen_id): count * count_weight
                            for seen_id, count in counts.items()
                        }
                    ).items()
                )
            )
        if (
            position in model.RECOUNT_POSITIONS
            or position % model.REWEIGHT_INTERVAL == 0
        ):
            hit_counts_snapshot = {
                state: hits.copy() for state, hits in hit_counts.items()
            }

        predictions = []
        for order, context_hash in enumerate(context_hashes):
            slot = (order, context_hash >> 32 - model.SLOT_BITS)
            fingerprint = context_hash % 2 ** (32 - model.POSITION_BITS)
            stored_fingerprint, next_id = hash_table.get(slot, (None, None))
            predictions.append(next_id if stored_fingerprint == fingerprint else None)
            hash_table[slot] = fingerprint, token_id
        state = (
            predictions[0] is None,
            predictions[1] is None,
            predictions[0] == predictions[1],
            was_predicted,
        )
        hits = hit_counts_snapshot.get(state, Counter())
        exclusive_hits = hits[True, False], hits[False, True]
        weights = [
            0 if prediction is None else 2 * n_hits + hits[True, True] + 1
            for prediction, n_hits in zip(predictions, exclusive_hits)
        ]
        miss_weight = 2 * hits[False, False] + 4
        base_total = sum(base_freqs.values())
        scale = max(
            model.TOTAL_FREQUENCY
            * miss_weight
            // ((miss_weight + sum(weights)) * base_total),
            1,
        )
        freqs = {key: scale * freq for key, freq in base_freqs.items()}
        for prediction, weight in zip(predictions, weights):
            if weight:
                key = (
                    ("seen", prediction)
                    if ("seen", prediction) in base_freqs
                    else ("new", prediction)
                )
                freqs[key] += (
                    (model.TOTAL_FREQUENCY - scale * base_total)
                    * weight
                    // sum(weights)
                )
        yield freqs

        hit_counts[state][predictions[0] == token_id, predictions[1] == token_id] += 1
        was_predicted, (multiplier1, multiplier2) = token_id in predictions, map(
            int, model.HASH_MULTIPLIERS
        )
        context_hashes = [
            (token_id + 1) * multiplier1 % 2**32,
            (context_hashes[0] + token_id + 1) * multiplier2 % 2**32,
        ]
