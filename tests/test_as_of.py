import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from hearthbook.errors import ConfigError, InputError
from hearthbook.operators import as_of
from hearthbook.operators.as_of import BACKWARD, FORWARD, NEAREST, join_as_of
from hearthbook.operators.balances import reconcile_balances
from hearthbook.schemas import BALANCES, LEDGER
from tests.builders import day, ledger_row
from tests.support import frame, settings, values

ROWS = "id int, bank string, account int, at int"
STATES = "bank string, account int, since int, level int"
SMALL_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 24,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


@pytest.mark.parametrize(
    ("direction", "inclusive", "tolerance"),
    [
        (BACKWARD, True, None),
        (BACKWARD, False, None),
        (FORWARD, True, 2),
        (FORWARD, False, None),
        (NEAREST, True, None),
        (NEAREST, False, 3),
    ],
)
def test_as_of_join_matches_brute_force_search(spark, direction, inclusive, tolerance):
    rng = random.Random(1)

    def sample_keys_and_time() -> tuple:
        return tuple(
            map(
                rng.choice,
                (
                    ["a", "a", "a", "b", None],
                    [1] * 9 + [2, 3, None],
                    [None, *range(40)],
                ),
            )
        )

    rows = [(row_id, *sample_keys_and_time()) for row_id in range(600)]
    states = [(*sample_keys_and_time(), rng.randrange(9)) for _ in range(40)] + [
        ("a", 1, 20, level) for level in (5, 2, 2, 7)
    ]

    def find_closest_state(bank, account, at) -> tuple:
        account_states = [
            state[2:]
            for state in states
            if state[:2] == (bank, account) and None not in (*state, at)
        ]
        candidates = [
            (since, level)
            for since, level in account_states
            if (
                inclusive
                if since == at
                else direction in (NEAREST, BACKWARD if since < at else FORWARD)
            )
            and (tolerance is None or abs(since - at) <= tolerance)
        ]
        return min(
            candidates,
            key=lambda state: (abs(state[0] - at), *state),
            default=(None, None),
        )

    with settings(spark, SMALL_PARTITIONS_CONF):
        input_dfs = frame(spark, ROWS, rows), frame(spark, STATES, states)
        joined_df = join_as_of(
            *input_dfs,
            ["bank", "account"],
            "at",
            "since",
            ["level"],
            inclusive,
            direction,
            tolerance,
        )
    assert values(joined_df) == [(*row, *find_closest_state(*row[1:])) for row in rows]


def test_skewed_key_and_timestamp_is_split_across_range_partitions(spark, monkeypatch):
    materialized_dfs = []
    materialize = as_of.materialize
    monkeypatch.setattr(
        as_of,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    left_df = spark.range(0, 48_000, 1, 24).selectExpr(
        "id", "IF(id % 2 = 0, -1, id) AS account", "5 AS at"
    )
    states_df = frame(
        spark, "account long, since int, level int", [(-1, 3, 30), (-1, 6, 60)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = join_as_of(left_df, states_df, ["account"], "at", "since")
    assert values(joined_df.groupBy("level").count()) == [(None, 24_000), (30, 24_000)]
    assert (
        materialized_dfs[0].groupBy("range").count().agg(F.max("count")).first()[0]
        < 12_000
    )


def test_handles_empty_inputs_and_rejects_invalid_columns_or_direction(spark):
    left_df = frame(spark, ROWS, [(1, "a", 1, 1)])
    states_df = frame(spark, STATES, [("a", 1, 1, 1)])
    assert values(
        join_as_of(left_df, states_df.limit(0), ["bank", "account"], "at", "since"),
        "id",
        "level",
    ) == [(1, None)]
    assert join_as_of(
        left_df.limit(0), states_df, ["bank", "account"], "at", "since"
    ).isEmpty()
    with pytest.raises(ConfigError, match="account"):
        join_as_of(left_df, states_df, ["bank"], "at", "since")
    with pytest.raises(InputError, match="until"):
        join_as_of(left_df, states_df, ["bank", "account"], "at", "until")
    with pytest.raises(ConfigError, match="sideways"):
        join_as_of(
            left_df, states_df, ["bank", "account"], "at", "since", direction="sideways"
        )


def test_date_columns_accept_timedelta_tolerance(spark):
    left_df = frame(
        spark, "account int, at date", [(1, day(f"2024-03-0{n}")) for n in (1, 2, 3)]
    )
    states_df = frame(spark, "account int, since date", [(1, day("2024-02-28"))])
    joined_df = join_as_of(
        left_df, states_df, ["account"], "at", "since", tolerance=timedelta(days=3)
    )
    assert values(joined_df, "day(at)", "since IS NOT NULL") == [
        (1, True),
        (2, True),
        (3, False),
    ]


def test_reconciliation_detects_period_with_missing_transaction(spark):
    snapshots = [
        (1, 100.0, "ILS"),
        (4, 99.7, "ILS"),
        (4, 500.0, "ILS"),
        (6, 60.0, "ILS"),
        (7, 60.0, "ILS"),
    ]
    balances = [
        ("0001", day(f"2024-01-0{n}"), amount, 0.0, 0.0, currency)
        for n, amount, currency in snapshots
    ]
    balances += [
        (account, day("2024-01-08"), 5.0, 0.0, 0.0, "USD")
        for account in ("0001", "0002")
    ]
    charges = [
        ("2023-12-31", -9.0),
        ("2024-01-01", -0.1),
        ("2024-01-03", -0.2),
        ("2024-01-04", -9.7),
    ]
    ledger = [
        ledger_row(on=txn_date, charged_amount=amount)
        for txn_date, amount in [*charges, ("2024-01-08", -1.0)]
    ]
    periods_df = reconcile_balances(
        frame(spark, LEDGER, ledger), frame(spark, BALANCES, balances)
    )
    assert values(
        periods_df,
        "day(closing_date)",
        "transaction_count",
        "booked_amount",
        "unexplained_amount",
    ) == [
        (4, 2, -0.3, 0.0),
        (6, 1, -9.7, -30.0),
        (7, 0, 0.0, 0.0),
        (8, 0, 0.0, None),
    ]
