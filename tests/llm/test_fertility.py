import math
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from hearthbook.llm.fertility import evaluate_fertility
from hearthbook.llm.vocabularies import PIECE_MODEL, get_tokenizer_path
from tests.llm import brute_force
from tests.llm.support import documents, generate_prose, with_conflicting_columns
from tests.support import frame, values

BASELINE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_counts_and_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "#",
        "<é>",
        "🜁",
        "tokenizer ",
    ]
    texts = {
        doc_id: "".join(rng.choices(fragments, [9, 9, *[2] * 8], k=rng.randrange(80)))
        for doc_id in range(200)
    }
    result_df = evaluate_fertility(documents(spark, texts))
    assert values(result_df, "doc_id", *BASELINE_COLUMNS) == [
        (doc_id, *brute_force.compute_baseline_counts(text))
        for doc_id, text in texts.items()
    ]

    model = sentencepiece.SentencePieceProcessor(
        model_file=str(get_tokenizer_path(PIECE_MODEL))
    )
    for doc_id, metrics in values(
        result_df.filter("n_words > 1"), "doc_id", "fertility[0]"
    ):
        words = brute_force.split_words(texts[doc_id])
        n = len(ids := model.encode(" ".join(words)))
        entropy = -sum(
            count / n * math.log2(count / n) for count in Counter(ids).values()
        )
        expected = (
            sum(map(len, words)) / n,
            sum(map(model.is_byte, ids)) / n,
            entropy / math.log2(min(n, 256)),
        )
        assert tuple(metrics) == pytest.approx(expected)


def test_detects_outliers_by_language_with_fallback_to_script(spark):
    def to_hebrew(text):
        return text.translate({ord("a") + n: 0x5D0 + n for n in range(26)})

    rng = random.Random(2)
    # Synthetic low-quality texts, keyed by the metric each one should fail.
    outliers_by_metric = {
        "chars_per_token": " ".join(
            "".join(rng.choices("qXz7Kj0W", k=8)) for _ in range(200)
        ),
        "fallback_share": generate_prose(1, 200).replace(" ", "\ue000 "),
        "entropy_share": " ".join(
            rng.choices("red blue green white black gold gray pink".split(), k=200)
        ),
    }
    rows = [(n, generate_prose(n, 200), "en") for n in range(30)] + [
        (n, to_hebrew(generate_prose(n, 200)), "he") for n in range(30, 60)
    ]
    greek_text = generate_prose(61, 50).translate(
        {ord("a") + n: 0x3B1 + n for n in range(26)}
    )
    rows += [(60, generate_prose(60, 200), None), (61, greek_text, "el")]
    rows += zip([100, 101, 102], outliers_by_metric.values(), ["en", "xx", "en"])
    result_df = evaluate_fertility(
        frame(spark, "doc_id long, text string, lang string", rows)
    )
    rejected = values(result_df.filter("NOT kept"), "doc_id", "base_failed", "outside")
    assert [row[:2] for row in rejected] == [(100, False), (101, False), (102, False)]
    assert all(metric in row[2] for metric, row in zip(outliers_by_metric, rejected))
    assert values(result_df.filter("doc_id IN (0, 30, 61)"), "script") == [
        "Greek",
        "Hebrew",
        "Latin",
    ]


@pytest.mark.parametrize("count", [1, 40])
def test_rejects_low_quality_text_even_when_typical_of_its_group(spark, count):
    rng = random.Random(count)

    def random_text(alphabet: str) -> str:
        return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(100))

    # Alphabets for synthetic low-quality texts, mapped to the check each one should fail.
    failed_check_by_alphabet = {
        "#*$%&|<>": "script",
        "0123456789": "script",
        "\ufffd\ue000~": "script",
        "ab\ue000": "fallback_share",
    }
    rows = [
        (n, random_text(alphabet), check)
        for alphabet, check in failed_check_by_alphabet.items()
        for n in range(count)
    ]
    result_df = evaluate_fertility(
        frame(spark, "doc_id long, text string, lang string", rows)
    )
    assert values(
        result_df, "base_failed", "kept", "array_contains(outside, lang)"
    ) == [(False, False, True)] * len(rows)


def test_detects_letters_in_quoted_words_and_unlisted_scripts(spark):
    georgian_text = generate_prose(1, 100).translate(
        {ord("a") + n: 0x10D0 + n for n in range(26)}
    )
    result_df = evaluate_fertility(
        documents(
            spark, {1: georgian_text, 2: generate_prose(2, 100).replace(" ", " «")}
        )
    )
    assert values(result_df, "script", "kept") == [("Latin", True), ("Other", True)]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, generate_prose(0, 10)),
        (1, None),
        (2, ""),
        (3, generate_prose(3, 9)),
        (3, generate_prose(3, 9)),
        (4, generate_prose(4, 200_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (5, "x" * 300_000)]), "kept", "script"
    )
    assert values(
        evaluate_fertility(docs.withColumn("lang", F.lit(None))),
        "doc_id",
        "n_words",
        "kept",
    ) == [
        (None, 10, True),
        (1, 0, False),
        (2, 0, False),
        *[(3, 9, False)] * 2,
        (4, 200_000, True),
        (5, 1, False),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_or_all_null_input(spark, rows):
    assert values(evaluate_fertility(documents(spark, rows)), "kept") == [False] * len(
        rows
    )
