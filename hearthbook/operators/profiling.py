"""Data profiling: exact column statistics, sketch-based estimates for very large ledgers, and content fingerprints."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DateType,
    FractionalType,
    IntegralType,
    StructField,
)

from hearthbook.functions.dates import format_month

# 2^14 registers give a standard error of 0.8% and take 8 kB per sketch.
HLL_LOG_REGISTERS = 14
# The quantile rank error is at most 1 / 2,000 of the row count.
QUANTILE_ACCURACY = 2_000
AMOUNT_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# A frequent-items sketch tracking n items has a count error of at most this factor times row_count / n.
_FREQUENT_ITEMS_ERROR = 3.5
_SKETCHES_PER_MERGE = 256
_NESTED_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def fingerprint(df: DataFrame) -> DataFrame:
    """Return one row with the `row_count` and a `fingerprint` that is equal for tables with the same multiset of rows.

    Two 64-bit hashes per row are summed without overflow, so the result is independent of row order and file layout,
    and duplicate rows do not cancel out. Intended for change detection; it is not cryptographically secure.
    """
    hash_inputs = []
    for field in df.schema:
        value = (
            field.name
            if isinstance(field.dataType, AtomicType)
            else F.to_json(field.name, _NESTED_JSON_OPTIONS)
        )
        # xxhash64 skips nulls, so include a null flag for each column.
        hash_inputs += [F.isnull(field.name), value]
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28, 0)"))
        for seed in (1, 2)
    ]
    summary = F.concat_ws(
        "|", F.lit(df.schema.simpleString()), F.count("*"), *hash_sums
    )
    return df.agg(F.count("*").alias("row_count"), F.md5(summary).alias("fingerprint"))


def compare_fingerprints(variants: Mapping[str, DataFrame], baseline: str) -> DataFrame:
    """Fingerprint each named variant of a table and flag whether it matches the `baseline` variant."""
    fingerprints = [
        fingerprint(df).select(F.lit(name).alias("variant"), "*")
        for name, df in variants.items()
    ]
    baseline_fingerprint = F.max(
        F.when(F.col("variant") == baseline, F.col("fingerprint"))
    )
    return (
        reduce(DataFrame.unionByName, fingerprints)
        .agg(
            F.expr("collect_list(struct(*)) AS prints"),
            baseline_fingerprint.alias("original_print"),
        )
        .select(F.inline("prints"), "original_print")
        .selectExpr(
            "variant",
            "row_count",
            "fingerprint",
            "fingerprint = original_print AS same_as_original",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: null count, exact distinct count, min/max/mode as strings, and mean/stddev of amounts.

    A single scan computes the value counts of all columns, and everything but mean and stddev is derived from them.
    """
    stack_args = ", ".join(_typed_value_expr(field) for field in df.schema)
    value_counts = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (column_name, whole, amount, day, text)"
        )
        .groupBy("column_name", "whole", "amount", "day", "text")
        .count()
        .selectExpr(
            "column_name",
            "count",
            "amount",
            "IF(whole IS NULL AND amount IS NULL AND day IS NULL AND text IS NULL, NULL,"
            " struct(whole, amount, day, text)) AS value",
        )
    )
    column_stats = value_counts.groupBy("column_name").agg(
        F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("min(value) AS lowest"),
        F.expr("max(value) AS highest"),
        F.expr(
            "min(struct(-count, value, count)) FILTER (WHERE value IS NOT NULL) AS top"
        ),
    )
    mean_stddev_exprs = ", ".join(_spread_value_expr(field) for field in df.schema)
    table_stats = df.selectExpr(
        "count(*) AS row_count", f"array({mean_stddev_exprs}) AS spreads"
    )
    return (
        table_stats.selectExpr(
            "row_count", "inline(spreads) AS (column_name, mean, stddev)"
        )
        .join(column_stats, "column_name", "left")
        .selectExpr(
            "column_name",
            "row_count",
            "coalesce(null_count, 0) AS null_count",
            "coalesce(distinct_count, 0) AS distinct_count",
            f"{_value_to_string_expr('lowest')} AS min_value",
            f"{_value_to_string_expr('highest')} AS max_value",
            f"{_value_to_string_expr('top.value')} AS top_value",
            "coalesce(top.count, 0) AS top_count",
            "mean",
            "stddev",
        )
    )


def _typed_value_expr(field: StructField) -> str:
    """Build a column's `stack` arguments: its name and four typed slots, filling the one that preserves sort order."""
    sql_types = {
        IntegralType: "bigint",
        FractionalType: "double",
        DateType: "date",
        object: "string",
    }
    target_type = next(
        sql_type
        for type_class, sql_type in sql_types.items()
        if isinstance(field.dataType, type_class)
    )
    casts = [
        f"CAST({f'`{field.name}`' if sql_type == target_type else 'NULL'} AS {sql_type})"
        for sql_type in sql_types.values()
    ]
    return ", ".join([f"'{field.name}'", *casts])


def _spread_value_expr(field: StructField) -> str:
    if isinstance(field.dataType, FractionalType):
        return f"struct('{field.name}', double(avg(`{field.name}`)), stddev_samp(`{field.name}`))"
    return f"struct('{field.name}', double(NULL), double(NULL))"


def _value_to_string_expr(struct_col: str) -> str:
    amount_expr = f"string(CAST({struct_col}.amount AS decimal(38, 2)))"
    return f"coalesce({struct_col}.text, string({struct_col}.day), string({struct_col}.whole), {amount_expr})"


def approximate_distinct_counts(ledger: DataFrame) -> DataFrame:
    """Estimate distinct merchant descriptions and accounts per month and overall (period 'all') in a single scan.

    The overall estimates come from the union of the monthly HyperLogLog sketches.
    """
    # HLL sketches ignore empty strings, so hash the values first.
    monthly = ledger.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("description"), HLL_LOG_REGISTERS).alias(
            "descriptions"
        ),
        F.hll_sketch_agg(F.xxhash64("account_number"), HLL_LOG_REGISTERS).alias(
            "accounts"
        ),
    )
    overall = monthly.selectExpr(
        "'all' AS period",
        "coalesce(sum(row_count), 0) AS row_count",
        "hll_union_agg(descriptions) AS descriptions",
        "hll_union_agg(accounts) AS accounts",
    )
    return overall.unionByName(
        monthly.withColumn("period", format_month("month")).drop("month")
    ).selectExpr(
        "period",
        "row_count",
        "hll_sketch_estimate(descriptions) AS description_estimate",
        "hll_sketch_estimate(accounts) AS account_estimate",
    )


def approximate_amount_quantiles(
    ledger: DataFrame, quantiles: Mapping[str, float] = AMOUNT_QUANTILES
) -> DataFrame:
    """Estimate quantiles of the charged amount per manual label, including the null label."""
    estimates = F.percentile_approx(
        "charged_amount", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        ledger.groupBy("category")
        .agg(F.count("*").alias("row_count"), estimates.alias("estimates"))
        .selectExpr(
            "category",
            "row_count",
            *[f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)],
        )
    )


def approximate_frequent_merchants(
    ledger: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return every merchant description with relative frequency of at least `min_support`, and none below half that.

    Each task builds a fixed-size frequent-items sketch, so the long tail of rare descriptions is never shuffled.
    The count error is at most `min_support / 4` of the row count.
    """
    max_items_tracked = math.ceil(4 * _FREQUENT_ITEMS_ERROR / min_support)
    # Merge in two stages so that no single task receives a sketch from every partition.
    sketches = (
        ledger.withColumn(
            "task_group", F.expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}")
        )
        .groupBy("task_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(description, {max_items_tracked}) AS sketch"
            ),
            F.expr("count(*) AS row_count"),
        )
    )
    # Group by a constant so that an empty ledger, which has no sketches to merge, yields no rows.
    return (
        sketches.groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.expr("sum(row_count) AS total_count"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_items_tracked}))", "total_count"
        )
        .toDF("description", "estimated_count", "total_count")
        .filter(f"estimated_count >= {0.75 * min_support}D * total_count")
    )
