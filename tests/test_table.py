import shutil
from pathlib import Path

import pytest

from hearthbook.errors import ConcurrentWriteError, LostCheckpointError, NotFoundError
from hearthbook.schemas import INT, STRING, make_struct
from hearthbook.sources.files import Location, VersionLog
from hearthbook.sources.table import MicroBatch, Table
from tests.support import frame, settings, get_shuffle_row_counts, values, write_rows

KEY_VALUE_SCHEMA = make_struct(key=STRING, value=INT)


@pytest.fixture
def table(spark, tmp_path):
    return Table(Location(spark, str(tmp_path / "table")), KEY_VALUE_SCHEMA, ["key"])


@pytest.fixture
def pairs(spark):
    return lambda *rows: frame(spark, KEY_VALUE_SCHEMA, list(rows)).coalesce(1)


def test_new_table_is_empty(table):
    assert not table.exists()
    assert (table.read().dtypes, table.read().count()) == (
        [("key", "string"), ("value", "int")],
        0,
    )
    with pytest.raises(NotFoundError):
        Table.open(table.location)


def test_insert_new_does_not_overwrite_existing_rows(table, pairs):
    table.insert_new(pairs(("a", 1)))
    table.insert_new(pairs(("a", 2), ("b", 2)))
    assert values(table.read()) == [("a", 1), ("b", 2)]


def test_upsert_keeps_latest_row_even_with_null_key_or_value(table, pairs):
    table.append(pairs(("a", 1), ("b", 1), (None, 1)))
    table.upsert(pairs(("a", 2), (None, 2), ("c", 2)))
    table.upsert(pairs(("a", None)))
    table.insert_new(pairs(("c", 9), ("d", 4)))
    expected = [(None, 2), ("a", None), ("b", 1), ("c", 2), ("d", 4)]
    assert values(table.read()) == values(Table.open(table.location).read()) == expected


def test_reads_are_snapshot_isolated(table, pairs):
    table.append(pairs(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("key", "value + 1 AS value"))
    assert (values(snapshot_df), values(table.read())) == ([("a", 1)], [("a", 2)])
    assert len(table.unused_paths()) == 1


@pytest.mark.parametrize("change", ["append", "upsert", "replace"])
def test_failure_before_commit_leaves_table_unchanged(
    table, pairs, monkeypatch, change
):
    table.append(pairs(("a", 1)))

    def raise_interrupted(*args):
        raise InterruptedError

    monkeypatch.setattr(Location, "move_to", raise_interrupted)
    with pytest.raises(InterruptedError):
        getattr(table, change)(pairs(("a", 2)))
    assert values(table.read()) == [("a", 1)]


def test_micro_batch_writes_are_idempotent_per_stream(table, pairs):
    for batch in (
        MicroBatch("one", 0),
        MicroBatch("one", 0),
        MicroBatch("other", 0),
        MicroBatch("one", 1),
    ):
        table.append(pairs((batch.stream, batch.number)), batch)
    table.compact()
    table.upsert(pairs(("one", 9)), MicroBatch("one", 1))
    assert values(table.read()) == [("one", 0), ("one", 1), ("other", 0)]


def test_rejects_batches_from_stream_with_lost_checkpoint(table, pairs):
    table.append(pairs(("a", 1)), MicroBatch("one", 3, "first query"))
    for write in (table.append, table.upsert):
        with pytest.raises(LostCheckpointError):
            write(pairs(("b", 2)), MicroBatch("one", 0, "second query"))


def test_upsert_rewrites_only_files_with_matching_keys(table, pairs):
    table.append(
        pairs(("a", 9)).union(pairs(("b", 9), ("c", 9))).repartitionByRange(2, "key")
    )
    initial_files = set(table.read().inputFiles())
    for value in range(3):
        table.upsert(pairs(("a", value)))
    assert values(table.read()) == [("a", 2), ("b", 9), ("c", 9)]
    (superseded_file,) = initial_files - set(table.read().inputFiles())
    assert len(initial_files) == 2
    assert Path(superseded_file).name in {
        Path(path).name for path in table.unused_paths()
    }


def test_repeated_upserts_do_not_rewrite_other_partitions(spark, tmp_path):
    table = Table(
        Location(spark, str(tmp_path / "a b%20")),
        make_struct(KEY_VALUE_SCHEMA, month=STRING),
        ["key", "month"],
        ["month"],
    )
    table.upsert(
        frame(
            spark,
            table.schema,
            [("a", 0, "2024-04"), ("b", 0, "2024-05"), ("b", 0, None)],
        )
    )
    april_files = {file for file in table.read().inputFiles() if "2024-04" in file}
    for batch_id in range(40):
        table.upsert(
            frame(spark, table.schema, [("a", batch_id, "2024-05")]),
            MicroBatch("stream", batch_id),
        )
    table.upsert(frame(spark, table.schema, [("b", 1, None)]))
    assert values(table.read()) == [
        ("a", 0, "2024-04"),
        ("a", 39, "2024-05"),
        ("b", 0, "2024-05"),
        ("b", 1, None),
    ]
    assert april_files == {
        file for file in table.read().inputFiles() if "2024-04" in file
    }
    assert len(list(tmp_path.rglob("month=2024-04"))) == 1


def test_existing_rows_are_not_shuffled_when_auto_broadcast_is_disabled(spark, table):
    def make_range_df(start, end):
        return spark.range(start, end).selectExpr(
            "string(id) AS key", "int(id) AS value"
        )

    table.append(make_range_df(0, 50_000))
    table.upsert(make_range_df(10, 20))
    batch_df = make_range_df(49_990, 50_020)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert get_shuffle_row_counts(table.read()) == []
        for df, expected_count in (
            (table.matching(batch_df), 10),
            (table.missing(batch_df), 20),
        ):
            assert max(get_shuffle_row_counts(df)) <= 40
            assert df.count() == expected_count


def test_ignores_unrelated_files_in_version_log(table, pairs):
    table.append(pairs(("a", 1)))
    for name in (".DS_Store", "00000007.json.bak"):
        Path(table.location.path, "_versions", name).touch()
    table.append(pairs(("b", 2)))
    assert values(table.read()) == [("a", 1), ("b", 2)]


def test_seed_data_is_read_in_place_and_not_modified(spark, tmp_path, pairs):
    source_path = tmp_path / "source.parquet"
    write_rows(source_path, [{"key": "a"}, {"key": "b"}], make_struct(key=STRING))
    original_bytes = source_path.read_bytes()
    table = Table(
        Location(spark, str(tmp_path / "table")),
        KEY_VALUE_SCHEMA,
        ["key"],
        starts_from=str(source_path),
    )
    table.upsert(pairs(("b", 2)))
    table.compact()
    assert values(table.read()) == [("a", None), ("b", 2)]
    assert source_path.read_bytes() == original_bytes


def test_copied_table_reads_its_own_files(spark, tmp_path, table, pairs):
    table.append(pairs(("a", 1)))
    table.upsert(pairs(("b", 2)))
    shutil.copytree(table.location.path, tmp_path / "copy")
    copied_df = Table.open(Location(spark, str(tmp_path / "copy"))).read()
    assert values(copied_df) == [("a", 1), ("b", 2)]
    assert all("/copy/" in file for file in copied_df.inputFiles())


def test_compacts_reopened_table_with_non_nullable_columns(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    Table(location).replace(
        spark.range(2).selectExpr("id", "array(struct(id)) AS nested")
    )
    Table.open(location).compact()
    assert values(Table.open(location).read()) == [(0, [(0,)]), (1, [(1,)])]


def test_rejects_publishing_same_version_twice(table):
    log = VersionLog(table.location)
    log.publish(1, {"writer": "first"})
    with pytest.raises(ConcurrentWriteError):
        log.publish(1, {"writer": "second"})
    assert (log.latest_number(), log.read(1)) == (1, {"writer": "first"})
