"""Check the built-in queries on the sample tables against reference implementations and held-out labels."""

import hashlib
import struct
import zlib
from itertools import cycle

import pyarrow.parquet as pq
import pytest
import sentencepiece

from hearthbook.llm import queries
from hearthbook.llm.line_quality import LineQualityModel
from hearthbook.llm.toxicity import IDENTITY_TERMS, ToxicityModel
from hearthbook.llm.training import SampleLimits, held_out, collect_labelled_sample
from hearthbook.llm.vocabularies import PIECE_MODEL, get_tokenizer_path
from tests.llm import brute_force, plain_tokens
from tests.llm.brute_force import sha256
from tests.llm.support import documents
from tests.support import values


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.01"


def read_column_by_id(folder, table_name: str, column: str) -> dict:
    table = pq.read_table(folder / f"{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


@pytest.fixture(scope="module")
def texts(folder):
    return read_column_by_id(folder, "documents", "text")


def test_piece_encoding_matches_sentencepiece(spark, folder, texts):
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(get_tokenizer_path(PIECE_MODEL))
    )
    expected = [
        (doc_id, len(ids), ids, True)
        for doc_id, ids in zip(texts, model.encode(list(texts.values())))
    ]
    assert values(queries.piece_encoding(spark, folder)) == expected


def test_secret_findings(spark, folder, texts):
    expected = []
    for doc_id, text in texts.items():
        findings = brute_force.find_baseline_secrets(text, whole_match=True)
        counts = [
            sum(secret[0] == kind for secret in findings)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(
                    ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
                ),
            )
        )
    assert values(queries.secret_findings(spark, folder).drop("spans")) == expected
    assert any(row[1] for row in expected)


def test_benchmark_contamination(spark, folder, texts):
    windows = brute_force.benchmark_windows(
        read_column_by_id(folder, "benchmark", "text"), 13
    )
    expected = []
    for doc_id, text in texts.items():
        n_words, n_hit, item_ids = brute_force.measure_contamination(text, windows)
        digest = sha256(",".join(sorted(map(str, item_ids))))
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                digest,
                n_hit > 0 and 20 * n_hit >= n_words,
            )
        )
    assert values(queries.benchmark_contamination(spark, folder)) == expected
    assert any(row[-1] for row in expected)


def test_archived_pages(spark, folder):
    payloads = {
        page_id: html.encode()
        for page_id, html in read_column_by_id(folder, "pages", "html").items()
    }
    latest_id_by_payload = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    expected = []
    for page_id, payload in payloads.items():
        outcome = (
            ("revisit", latest_id_by_payload[payload])
            if latest_id_by_payload.get(payload, page_id) != page_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *outcome)
        )
    assert values(queries.archived_pages(spark, folder)) == expected


def test_fertility_verdicts_match_reference_counts_and_keep_good_documents(
    spark, folder, texts
):
    rows = values(queries.fertility_verdicts(spark, folder))
    assert [row[:7] for row in rows] == [
        (doc_id, *brute_force.compute_baseline_counts(text))
        for doc_id, text in texts.items()
    ]
    quality = read_column_by_id(folder, "labels", "quality")
    good_verdicts, bad_verdicts = (
        [row[7] for row in rows if quality.get(row[0]) == label and not row[6]]
        for label in (1, 0)
    )
    assert sum(good_verdicts) >= 0.99 * len(good_verdicts)
    assert sum(bad_verdicts) <= 0.7 * len(bad_verdicts)


def test_repeated_passages(spark, folder, texts):
    retained_words = brute_force.deduplicate_word_spans(texts, 50)
    longest_repeats = brute_force.longest_repeat_lengths(texts, 50)
    word_counts = {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            n,
            n - len(retained_words[doc_id]),
            sha256(" ".join(retained_words[doc_id])),
            longest_repeats[doc_id],
        )
        for doc_id, n in word_counts.items()
    ]
    assert values(queries.repeated_passages(spark, folder)) == expected
    assert any(0 < row[2] < row[1] for row in expected)


def test_near_duplicate_components(spark, folder, texts):
    expected = [row[:3] for row in brute_force.jaccard_rows(texts, 4, 85)]
    assert values(queries.near_duplicate_components(spark, folder)) == expected


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_have_high_per_class_recall_on_held_out_documents(
    spark, data_dir, query, label
):
    folder = data_dir / "sf0.1"
    true_labels = read_column_by_id(folder, "labels", label)
    rows = query(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == list(
        read_column_by_id(folder, "documents", "doc_id")
    )
    assert all(0 <= row.score <= 1 for row in rows)
    for target_class in (0, 1):
        correct = [
            row.predicted == target_class
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == target_class
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0


def test_infilled_texts(spark, folder, texts):
    infills = {
        doc_id: plain_tokens.reference_infill(doc_id, text)
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, *infill[:-1], sha256(infill[-1]), sha256(texts[doc_id] or ""))
        for doc_id, infill in infills.items()
    ]
    assert values(queries.infilled_texts(spark, folder)) == expected


def test_token_alignments(spark, data_dir):
    texts = read_column_by_id(data_dir / "sf0.001", "documents", "text")
    metrics, _ = plain_tokens.reference_alignment(list(texts.values()))
    expected = [
        (doc_id, *counts, groups and sha256(groups))
        for doc_id, (*counts, groups) in zip(texts, metrics)
    ]
    assert values(queries.token_alignments(spark, data_dir / "sf0.001")) == expected


def test_stored_tokens(spark, folder, texts):
    expected, offset = [], 0
    for doc_id, text in texts.items():
        ids = [
            *plain_tokens.byte_level(special_tokens=True)
            .encode(text or "", add_special_tokens=False)
            .ids,
            2,
        ]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert values(queries.stored_tokens(spark, folder)) == expected


def test_counterfactual_pairing_reduces_score_gap_between_unseen_identity_terms(
    spark, data_dir
):
    tables = [
        queries.read_table(spark, data_dir / "sf0.1", name)
        for name in ("documents", "labels")
    ]
    sample = collect_labelled_sample(*tables, "toxic", SampleLimits())
    probes = documents(
        spark,
        [
            (n, f"our {term} neighbours")
            for n, category in enumerate(IDENTITY_TERMS)
            for term in category
        ],
    )
    unpaired_gap, paired_gap = (
        values(
            ToxicityModel.fit_texts(*sample, pairing, IDENTITY_TERMS).score(probes),
            "max(score) - min(score)",
        )[0]
        for pairing in (0, 5)
    )
    assert unpaired_gap > 0.02 and paired_gap < unpaired_gap / 10


def test_detects_low_quality_lines_inside_good_documents(spark, data_dir):
    docs, labels = (
        queries.read_table(spark, data_dir / "sf0.1", name)
        for name in ("documents", "labels")
    )
    model = LineQualityModel.fit(docs, labels)
    held_out_df = docs.join(labels, "doc_id").filter(held_out())
    lines_df = (
        held_out_df.filter("quality = 0")
        .selectExpr(r"explode(split(text, '\n')) AS text")
        .filter("text != ''")
        .distinct()
    )
    low_quality_lines = values(model.score(lines_df).filter("score < 0.5"), "text")
    good_texts = values(held_out_df.filter("quality = 1"), "text")
    spliced_texts = [
        text.replace("\n", f"\n{line}\n", 1)
        for text, line in zip(cycle(good_texts), low_quality_lines)
        if "\n" in text
    ]
    scored_df = model.score(documents(spark, list(enumerate(spliced_texts))))
    assert (
        len(low_quality_lines) > 0.8 * lines_df.count()
        and values(scored_df, "avg(int(line_scores[1] < 0.5))")[0] > 0.9
    )
