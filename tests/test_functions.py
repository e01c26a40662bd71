import json
import random
import re
import sys
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from hearthbook.errors import ConfigError
from hearthbook.functions import dates, documents, money, text
from hearthbook.functions.columns import array_literal
from hearthbook.periods import resolve_period
from hearthbook.schemas import INT, make_struct
from tests.builders import at
from tests.support import frame, settings


def evaluate(spark, expression, inputs, data_type="string"):
    """Evaluate `expression` with `inputs` as the `value` column and return the results in input order."""
    df = frame(spark, f"place int, value {data_type}", list(enumerate(inputs)))
    return [result for _, result in sorted(df.select("place", expression).collect())]


def random_texts(tokens, count=500):
    rng = random.Random(7)
    return ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(count)]


@pytest.mark.parametrize(
    ("parse", "valid", "invalid"),
    [
        (
            dates.parse_iso_date,
            "2024-02-29",
            ["2023-02-29", "2024-2-29", "2024-02-29\n", "2024-02-29T00", "0000-01-01"],
        ),
        (
            dates.parse_day_first_date,
            "29/02/2024",
            ["29/02/2023", "29/2/2024", " 29/02/2024", "02/29/2024"],
        ),
        (
            dates.parse_timestamp_day,
            "2024-02-29T23:59:59.999Z",
            [
                "2024-02-30T00:00:00.000Z",
                "2024-02-29T24:00:00.000Z",
                "2024-02-29T00:00:00Z",
                "2024-02-29",
            ],
        ),
    ],
)
def test_date_parsers_accept_only_valid_dates_in_exact_format(
    spark, parse, valid, invalid
):
    parsed = evaluate(spark, parse("value"), [valid, *invalid, "", None])
    assert parsed == [date(2024, 2, 29)] + [None] * (len(invalid) + 2)


@pytest.mark.parametrize("zone", ["Asia/Jerusalem", "America/Los_Angeles"])
def test_to_utc_date_ignores_session_time_zone(spark, zone):
    timestamps = [
        at("2024-05-31T23:59:59.999999"),
        at("2024-06-01T00:00:00"),
        at("1969-12-31T23:59:59.5"),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        utc_dates = evaluate(spark, dates.to_utc_date("value"), timestamps, "timestamp")
    assert utc_dates == [date(2024, 5, 31), date(2024, 6, 1), date(1969, 12, 31)]


def test_resolve_period_defaults_to_two_weeks_ago_and_clamps_to_month_end():
    assert resolve_period(today=date(2024, 2, 14)) == (
        date(2024, 1, 31),
        date(2024, 2, 29),
    )
    assert resolve_period(date(2020, 1, 1), 43) == (date(2020, 1, 1), date(2023, 8, 1))
    with pytest.raises(ConfigError):
        resolve_period(months=0)


def test_sum_in_cents_is_exact(spark):
    amounts_df = frame(
        spark,
        "amount double",
        [(0.1,), (0.2,), (1.15,), (-0.29,), (9876543210.57,)] * 100,
    )
    assert (
        amounts_df.select(money.from_cents(F.sum(money.to_cents("amount")))).first()[0]
        == 987654321173.0
    )


def test_format_amount_rounds_half_up_without_negative_zero(spark):
    cents = [*range(-120, 121), 130025, -99999999995]
    expected = [
        str((Decimal(value) / 100).quantize(Decimal("0.1"), ROUND_HALF_UP) + 0)
        for value in cents
    ]
    assert (
        evaluate(spark, money.format_amount(F.col("value")), cents, "bigint")
        == expected
    )


def test_progress_bar_and_text_show_spend_against_limit(spark):
    spent, limit = F.col("value"), F.lit(260000)
    bars = evaluate(
        spark,
        money.progress_bar(spent, limit),
        [0, 129999, 260000, 299000, -12999, -26000],
        "bigint",
    )
    assert bars == [
        "░" * 20,
        "▓" * 9 + "░" * 11,
        "▓" * 20,
        "▓" * 20 + "███",
        "░" * 20,
        "░" * 22,
    ]
    assert evaluate(spark, money.progress_text(spent, limit), [130025], "bigint") == [
        "1300.3 ₪ / 2600.0 ₪ (50.0%)"
    ]


@pytest.mark.parametrize("render", [money.progress_bar, money.progress_text])
def test_progress_is_null_when_limit_is_zero_or_null(spark, render):
    assert evaluate(spark, render(F.lit(100), F.col("value")), [0, None], "bigint") == [
        None,
        None,
    ]


def test_replace_and_remove_words_match_single_regex_pass(spark):
    replacements = {
        "a b": "b",
        "a": "a b",
        "b": "$1\\",
        "a.b": "",
        "ש": "𝐀",
        "b b": "never",
    }
    texts = random_texts(["a", "b", " ", " ", ".", "_", "ש", "𝐀", "😀", "7", "\n"])
    pattern = re.compile(rf"(?<!\w)({'|'.join(map(re.escape, replacements))})(?!\w)")
    replaced = [
        pattern.sub(lambda match: replacements[match[0]], value) for value in texts
    ]
    assert evaluate(spark, text.replace_words("value", replacements), texts) == replaced
    removed = [pattern.sub("", value) for value in texts]
    assert (
        evaluate(spark, text.remove_words("value", list(replacements)), texts)
        == removed
    )


def test_empty_terms_leave_text_unchanged(spark):
    assert evaluate(
        spark, text.remove_words(text.replace_words("value", {}), []), [" a ", None]
    ) == [" a ", None]


def test_white_space_covers_all_unicode_whitespace():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITE_SPACE)
        == {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
        - separators
    )


def test_search_query_keeps_only_letters_and_digits_0_and_1(spark):
    assert evaluate(
        spark, text.search_query("value"), ['A.B & אקספון 018 בע"מ', "789"]
    ) == ["A B & אקספון 01 בעמ", ""]


def test_to_ascii_json_string_matches_json_dumps(spark):
    texts = random_texts(
        [*map(chr, range(0x82)), "\\u0041", "%41", "ש", "é", "😀", "\uffff"], count=2000
    )
    assert evaluate(spark, documents.to_ascii_json_string("value"), texts) == [
        json.dumps(value) for value in texts
    ]


def test_only_complete_json_values_are_valid(spark):
    # The malformed documents are synthetic test data.
    malformed = [
        None,
        "",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]}',
        "{}{}",
        "1,2",
        '1,"b":2',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    valid = ['\n{ "a" : 1 }\n', '{"a": "text", "b": []}', "null", "[1]", '""']
    assert (
        evaluate(spark, documents.is_valid_json("value"), malformed + valid)
        == [False] * 10 + [True] * 5
    )
    parsed = evaluate(
        spark,
        documents.parse_json_strict("value", make_struct(a=INT)),
        malformed + valid,
    )
    assert parsed == [None] * 10 + [(1,), (None,), None, None, None]


def test_array_literal_preserves_special_characters(spark):
    texts = ["", "it's", "${x}", '\\"', "\n\0", "😀", None]
    assert evaluate(spark, array_literal(texts, "string"), [""]) == [texts]
