import pytest
from pyspark.sql import functions as F

from hearthbook.llm.joins import (
    SHUFFLE_CLEANUP_CONF,
    salted_join,
    releasing_shuffles,
    with_group_aggregates,
)
from tests.support import get_partition_sizes, settings, values

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.mark.parametrize(
    "with_counts",
    [
        lambda df: salted_join(df, df.groupBy("key").count(), "key", ["id"]),
        lambda df: with_group_aggregates(
            df, "key", ["id"], F.count("*").alias("count")
        ),
    ],
)
def test_skewed_key_is_spread_evenly_across_partitions(spark, with_counts):
    skewed_df = spark.range(8000).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id % 400) AS key"
    )
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        result_df = with_counts(skewed_df)
        assert values(result_df, "id", "count") == [
            (n, 20 if n % 2 else 4000) for n in range(8000)
        ]
        assert max(get_partition_sizes(result_df)) < 2500


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    first_context = releasing_shuffles(spark)
    second_context = releasing_shuffles(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_value
