import random
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from hearthbook.errors import NotFoundError, QualityError
from hearthbook.schemas import INT, STRING, make_struct
from hearthbook.sources import bucketed
from hearthbook.sources.bucketed import BucketedTable, open_table
from hearthbook.sources.files import Location
from hearthbook.sources.table import MicroBatch, Table, Version
from tests.support import (
    frame,
    get_scan_row_counts,
    settings,
    get_shuffle_row_counts,
    stop_at_commit,
    values,
    write_rows,
)

KEY_VALUE_SCHEMA = make_struct(key=STRING, value=INT)
STORED_ROW_COUNT = 200_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def table(spark, tmp_path):
    return BucketedTable(
        Location(spark, str(tmp_path / "it's a%20{table}")),
        KEY_VALUE_SCHEMA,
        ["key"],
        buckets=2,
    )


@pytest.fixture
def pairs(spark):
    return lambda *rows: frame(spark, KEY_VALUE_SCHEMA, list(rows)).coalesce(1)


def make_hashed_key_df(spark, *range_args: int, value: str = "id"):
    return spark.range(*range_args).selectExpr(
        "md5(string(id)) AS key", f"int({value}) AS value"
    )


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Return a table of hashed keys and its relative size increase after upserting every thousandth key."""
    location = Location(spark, str(tmp_path_factory.mktemp("large")))
    table = BucketedTable(
        location,
        KEY_VALUE_SCHEMA,
        ["key"],
        sort_by=["value"],
        buckets=4,
        row_group_rows=1000,
    )
    table.append(make_hashed_key_df(spark, STORED_ROW_COUNT))
    size_before = location.size()
    table.upsert(make_hashed_key_df(spark, 0, STORED_ROW_COUNT, 1000, value="-1"))
    return table, location.size() / size_before - 1


def test_sparse_upsert_has_low_write_amplification_and_reads_without_shuffle(
    spark, large
):
    table, growth = large
    assert growth < 0.01
    with settings(spark, NO_BROADCAST_CONF):
        assert get_shuffle_row_counts(table.read().filter("value % 100 = 0")) == []
    assert values(table.read(), "count(*)", "count_if(value = -1)") == [
        (STORED_ROW_COUNT, STORED_ROW_COUNT // 1000)
    ]


@pytest.mark.parametrize("size", [20, 2 * bucketed.MAX_PUSHED_KEYS])
def test_key_lookup_shuffles_only_the_batch(spark, large, size):
    table = large[0]
    batch = make_hashed_key_df(
        spark, STORED_ROW_COUNT - size // 2, STORED_ROW_COUNT + size // 2
    )
    with settings(spark, NO_BROADCAST_CONF):
        for result_df, is_stored in (
            (table.matching(batch), True),
            (table.missing(batch), False),
        ):
            assert max(get_shuffle_row_counts(result_df)) <= size
            assert values(result_df, f"value < {STORED_ROW_COUNT}") == [is_stored] * (
                size // 2
            )


def test_small_batch_lookup_skips_most_row_groups(spark, large):
    table = large[0]
    batch = make_hashed_key_df(
        spark, 7, STORED_ROW_COUNT, STORED_ROW_COUNT // 10
    ).union(make_hashed_key_df(spark, STORED_ROW_COUNT, STORED_ROW_COUNT + 1000))
    assert sum(get_scan_row_counts(table.missing(batch))) <= STORED_ROW_COUNT / 10
    assert sum(get_scan_row_counts(table.matching(batch))) <= STORED_ROW_COUNT / 10
    assert (table.missing(batch).count(), table.matching(batch).count()) == (1000, 10)


def test_range_filter_on_sort_column_skips_most_row_groups(large):
    assert (
        sum(
            get_scan_row_counts(large[0].read().filter("value BETWEEN 50001 AND 50999"))
        )
        <= STORED_ROW_COUNT / 10
    )


def test_random_upserts_and_inserts_match_reference_dict(table, pairs):
    rng, expected = random.Random(1), {}
    for step in range(8):
        batch = {
            key: rng.choice([step, None])
            for key in rng.sample([None, "", *"abcdefgh"], rng.randrange(5))
        }
        assert dict(table.matching(pairs(*batch.items())).collect()) == {
            k: expected[k] for k in batch if k in expected
        }
        if step % 3:
            table.upsert(pairs(*batch.items()))
            expected |= batch
        else:
            table.insert_new(pairs(*batch.items()))
            expected = batch | expected
    assert sorted(values(table.read()), key=str) == sorted(expected.items(), key=str)


def test_keys_with_colliding_hashes_remain_distinct(spark, table):
    schema = make_struct(key=STRING, other=STRING, value=INT)
    table = replace(table, schema=schema, key=["key", "other"])
    table.append(frame(spark, schema, [("a", None, 1), (None, "a", 1)]))
    table.upsert(frame(spark, schema, [(None, "a", 2)]))
    assert values(table.read()) == [(None, "a", 2), ("a", None, 1)]


def test_initial_data_is_read_in_place_until_first_nonempty_upsert(
    table, pairs, tmp_path
):
    write_rows(
        tmp_path / "source.parquet",
        [{"key": "a"}, {"key": "b"}],
        make_struct(key=STRING),
    )
    table = replace(table, starts_from=str(tmp_path / "source.parquet"))
    table.insert_new(pairs(("a", 1), ("c", 1)))
    table.upsert(pairs())
    assert values(table.missing(pairs(("a", 2), ("c", 2), ("d", 2))), "key") == ["d"]
    assert values(table.matching(pairs(("a", 2), ("c", 2), ("d", 2)))) == [
        ("a", None),
        ("c", 1),
    ]
    assert Version.latest(table.location).paths
    table.upsert(pairs(("b", 2), ("c", 2)))
    assert values(table.read()) == [("a", None), ("b", 2), ("c", 2)]
    assert not Version.latest(table.location).paths


@pytest.mark.parametrize("change", ["append", "upsert", "replace"])
def test_failure_before_commit_leaves_table_unchanged(table, pairs, change):
    table.append(pairs(("a", 1)))
    with stop_at_commit(table):
        getattr(table, change)(pairs(("a", 2)))
    table.upsert(pairs(("b", 3)))
    assert values(table.read()) == [("a", 1), ("b", 3)]
    assert len(table.unused_paths()) == 1


def test_failed_check_blocks_write_and_micro_batches_are_idempotent(table, pairs):
    def failing_check(df):
        raise QualityError(str(values(df)))

    with pytest.raises(QualityError, match="'a', 1"):
        table.append(pairs(("a", 1)), check=failing_check)
    for value in (2, 3):
        table.upsert(pairs(("a", value)), MicroBatch("stream", 0))
    assert values(table.read()) == [("a", 2)]


def test_compaction_drops_superseded_rows_and_adjusts_bucket_count(
    table, pairs, monkeypatch
):
    for value in range(3):
        table.upsert(pairs(("a", value), (str(value), 0)))
    before_df = table.read()
    monkeypatch.setattr(bucketed, "BUCKET_BYTES", 1000)
    open_table(table.location).compact()
    table.upsert(pairs(("a", 9)))
    assert values(before_df) == [("0", 0), ("1", 0), ("2", 0), ("a", 2)]
    assert values(table.read()) == [("0", 0), ("1", 0), ("2", 0), ("a", 9)]
    assert Version.latest(table.location).buckets > 8
    assert len(table.unused_paths()) == 3 and all(
        Path(path).is_dir() for path in table.unused_paths()
    )


def test_copied_table_is_readable_without_original_catalog_entry(
    spark, tmp_path, table, pairs
):
    table.append(pairs(("a", 1), ("b", 1)))
    table.upsert(pairs(("b", 2)))
    copy_location = Location(
        spark, str(shutil.copytree(table.location.path, tmp_path / "copy"))
    )
    assert values(open_table(copy_location).read()) == [("a", 1), ("b", 2)]
    with pytest.raises(NotFoundError):
        Table.open(copy_location)
