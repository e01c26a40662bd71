import json
import random

import pyarrow as pa
import pytest

from hearthbook.errors import ConfigError
from hearthbook.llm.alignment import align_tokens, parse_alignment_groups
from hearthbook.llm.arrays import lists
from hearthbook.llm.byte_tokens import ByteLevelTokenizer, SentencePieceTokenizer
from hearthbook.llm.vocabularies import BYTE_LEVEL_BPE, PIECE_MODEL, get_tokenizer_path
from tests.llm import plain_tokens
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_partition_sizes, settings, values

METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
TEXT_FRAGMENTS = [
    *[
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        " ",
        " ",
        "　",
    ],
    *[
        "the",
        "token",
        "Z",
        "'s",
        "'",
        "2024",
        ";",
        "...",
        "é",
        "à",
        "語",
        "の",
        "’",
        "😀",
        "\0",
        "�",
        "fifteen_letters",
    ],
    *["<|endoftext|>", "<s>", "<0x41>"],
]


def make_edge_case_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 3, 30])))
        for _ in range(count)
    ]


@pytest.mark.parametrize("slot_bits", [2, 16])
def test_cached_tokenizers_match_library_token_ids(slot_bits):
    def make_reference_encoder(special_tokens):
        return (
            lambda text: plain_tokens.byte_level(special_tokens)
            .encode(text, add_special_tokens=False)
            .ids
        )

    cases = [
        (
            ByteLevelTokenizer(get_tokenizer_path(BYTE_LEVEL_BPE), False, slot_bits),
            "",
            make_reference_encoder(False),
        ),
        (
            ByteLevelTokenizer(get_tokenizer_path(BYTE_LEVEL_BPE), True, slot_bits),
            "",
            make_reference_encoder(True),
        ),
        (
            SentencePieceTokenizer(get_tokenizer_path(PIECE_MODEL), slot_bits),
            " ",
            plain_tokens.pieces().encode,
        ),
    ]
    for seed in range(8):
        texts = [*filter(None, make_edge_case_texts(seed, 300)), "a▁ b ▁c"]
        for tokenizer, prefix, reference_encode in cases:
            encoded = lists(
                *tokenizer.encode(pa.array([prefix + text for text in texts]))
            )
            assert encoded.to_pylist() == [*map(reference_encode, texts)]


def test_rejects_tokenizer_with_normalizer(tmp_path):
    spec = json.loads(get_tokenizer_path(BYTE_LEVEL_BPE).read_text(encoding="utf-8"))
    (tmp_path / "lower.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ConfigError):
        ByteLevelTokenizer(tmp_path / "lower.json")


@pytest.mark.parametrize("slice_pairs", [100, 1_000_000])
def test_metrics_and_pair_counts_match_reference(spark, slice_pairs):
    base_texts = [
        *make_edge_case_texts(1, 150),
        "a ▁ b",
        *(generate_prose(seed, 60) for seed in range(10)),
    ]
    texts = [*base_texts, *random.Random(2).choices(base_texts, k=200)]
    expected_metrics, expected_counts = plain_tokens.reference_alignment(texts)
    aligned = align_tokens(
        documents(spark, list(enumerate(texts))), slice_pairs=slice_pairs
    )
    assert values(aligned.documents, "doc_id", *METRIC_COLUMNS) == [
        (doc_id, *row) for doc_id, row in enumerate(expected_metrics)
    ]
    assert {
        (a, b): count for a, b, count in values(aligned.pairs, "a_id", "b_id", "count")
    } == expected_counts
    parsed = values(
        aligned.documents.select("doc_id", parse_alignment_groups().alias("groups"))
    )
    assert parsed == [
        (doc_id, plain_tokens.groups_and_links(text)[0])
        for doc_id, text in enumerate(texts)
    ]


def test_frequent_text_does_not_skew_partitions(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'one and the same', string(id)) AS text"
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        assert max(get_partition_sizes(align_tokens(docs_df).documents)) < 2000


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "▁"),
        (4, "twice"),
        (4, "twice"),
        (5, generate_prose(5, 100_000)),
    ]
    rows.append((6, "x" * 100_000))
    aligned_df = align_tokens(
        with_conflicting_columns(
            documents(spark, rows), *METRIC_COLUMNS, "pairs", "copies", "text_number"
        )
    ).documents
    expected, _ = plain_tokens.reference_alignment([text for _, text in rows])
    assert values(aligned_df, "doc_id", *METRIC_COLUMNS) == [
        (doc_id, *row) for (doc_id, _), row in zip(rows, expected)
    ]
    assert_columns_preserved(
        aligned_df.filter(
            "pairs = 'mine' AND copies = 'mine' AND text_number = 'mine'"
        ).collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_tokens(spark, rows):
    aligned = align_tokens(documents(spark, rows))
    assert values(aligned.documents, *METRIC_COLUMNS) == [(0, 0, 0, 0, 0, 0, "")] * len(
        rows
    )
    assert aligned.pairs.isEmpty()
