import random
from itertools import product

import pytest

from hearthbook.errors import ConfigError
from hearthbook.operators.rule_index import (
    DIRECTIONS,
    NAME_IN_TERM,
    TERM_IN_NAME,
    audit_rules,
    find_substring_matches,
    derive_rules_from_history,
    with_first_matching_rule,
)
from hearthbook.workspace import materialize
from tests.support import frame, settings, get_shuffle_row_counts, values


def reference_first_match_rank(
    name: str | None, terms: list[str], direction: str
) -> int | None:
    matches = (
        term in name if direction == TERM_IN_NAME else name in term
        for term in terms
        if name is not None
    )
    return next((rank for rank, is_match in enumerate(matches) if is_match), None)


def get_matched_ranks(
    spark, names: list, terms: list[str], direction: str
) -> list[int | None]:
    names_df = frame(spark, "place int, name string", list(enumerate(names)))
    rules_df = materialize(
        frame(spark, "rank int, term string", list(enumerate(terms)))
    )
    return [
        rank
        for _, rank in values(
            with_first_matching_rule(names_df, "name", rules_df, ["rank"], direction),
            "place",
            "rank",
        )
    ]


@pytest.mark.parametrize("direction", DIRECTIONS)
def test_first_match_agrees_with_linear_scan_on_edge_case_strings(spark, direction):
    rng = random.Random(1)
    source = "".join(
        rng.choices(["a", "b", " ", "\n", ".", "\\", "ש", "😀", "😁", "é"], k=3000)
    )

    def random_substring(length_limit: int) -> str:
        return source[
            (start := rng.randrange(len(source))) : start
            + rng.randrange(1, length_limit)
        ]

    terms = sorted(
        (random_substring(rng.choice([12, 80])) for _ in range(150)),
        key=len,
        reverse=True,
    ) + ["a" * 5000, "x", "x"]
    names = [None, "", "x", "x", "z", source, "a" * 4999, "a" * 5001]
    names += [random_substring(rng.choice([6, 200])) for _ in range(300)]
    assert get_matched_ranks(spark, names, terms, direction) == [
        reference_first_match_rank(name, terms, direction) for name in names
    ]


@pytest.mark.parametrize("direction", DIRECTIONS)
def test_first_match_scales_to_100k_rules(spark, direction):
    rng = random.Random(2)
    terms = [
        "".join(rng.choices("abcdefgh ", k=rng.randrange(6, 12)))
        for _ in range(100_000)
    ]
    names = [
        variant
        for term in terms[::1000]
        for variant in (term, f"the {term} 17", term[1:6], term[::-1])
    ]
    expected = [reference_first_match_rank(name, terms, direction) for name in names]
    assert get_matched_ranks(spark, names, terms, direction) == expected
    assert None in expected and max(filter(None, expected)) > 90_000


def test_shared_prefix_does_not_cause_join_explosion(spark):
    texts_df = spark.range(3000).selectExpr(
        "concat('the payment service: ', left(md5(string(id)), 8))"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        pairs_df = find_substring_matches(
            texts_df.toDF("needle"), texts_df.toDF("haystack")
        )
        assert max(get_shuffle_row_counts(pairs_df)) < 2 * 3000
        assert pairs_df.count() == 3000


def test_empty_rules_match_nothing_and_unknown_direction_raises(spark):
    assert get_matched_ranks(spark, ["", "a"], [], NAME_IN_TERM) == [None, None]
    with pytest.raises(ConfigError):
        get_matched_ranks(spark, ["a"], ["a"], "both")


def test_derived_rules_require_majority_label(spark):
    examples = [
        ("clear", 1),
        ("clear", 1),
        ("clear", 2),
        ("tied", 1),
        ("tied", 2),
        ("", 1),
        (None, 1),
        ("once", 3),
    ]
    rules_df = derive_rules_from_history(
        frame(spark, "name string, label long", examples), "name", "label"
    )
    assert values(rules_df) == [("clear", 1, 2), ("once", 3, 1)]


@pytest.mark.parametrize("direction", DIRECTIONS)
def test_rule_is_reachable_iff_it_is_first_match_for_some_name(spark, direction):
    rng = random.Random(3)
    terms = ["".join(rng.choices("abc", k=rng.randrange(2, 6))) for _ in range(80)]
    labels = [rng.choice([1, 2, None]) for _ in terms]
    names = (
        "".join(letters)
        for length in range(7)
        for letters in product("abc", repeat=length)
    )
    reachable_ranks = {
        reference_first_match_rank(name, terms, direction) for name in names
    }

    def get_expected_audit_row(rank: int) -> tuple:
        if rank in reachable_ranks:
            return rank, "reachable", None
        shadowing_rank = reference_first_match_rank(terms[rank], terms, direction)
        return (
            rank,
            "redundant" if labels[shadowing_rank] == labels[rank] else "contradicted",
            shadowing_rank,
        )

    rules_df = frame(
        spark,
        "rank int, term string, label int",
        [*zip(range(80), terms, labels), (80, None, 1)],
    )
    audit_rows = values(
        audit_rules(rules_df, "label", ["rank"], direction),
        "rank",
        "status",
        "hidden_by.rank",
    )
    assert audit_rows == [*map(get_expected_audit_row, range(80))]
    assert {status for _, status, _ in audit_rows} == {
        "reachable",
        "redundant",
        "contradicted",
    }
