"""Feature drift between recent rows and the rows a model was trained on."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_feature_drift(
    df: DataFrame, features: Sequence[str], is_recent: Column
) -> DataFrame:
    """Compare each feature's distribution in recent and baseline rows. Doubles are binned by sign and power of two.

    `distance` is the total variation distance: the share of recent rows that would have to change value for the
    distributions to match. `unseen_share` is the share of recent rows whose value is absent from the baseline,
    and so unknown to the model. Each metric is null if a sample it depends on is empty.
    """
    dtypes = dict(df.dtypes)
    value_exprs = [
        (
            f"int(sign({name})) * length(bin(bigint(abs({name}))))"
            if dtypes[name] == "double"
            else name
        )
        for name in features
    ]
    stack_args = ", ".join(
        f"'{name}', string({value_expr})"
        for name, value_expr in zip(features, value_exprs)
    )
    counts = (
        df.withColumn("is_recent", is_recent)
        .selectExpr(
            "is_recent", f"stack({len(features)}, {stack_args}) AS (feature, value)"
        )
        .groupBy("feature", "value")
        .agg(
            F.expr("count_if(NOT is_recent) AS earlier"),
            F.expr("count_if(is_recent) AS recent"),
        )
    )
    # Each row is counted once per feature, so both sample sizes can be derived from the counts.
    sizes = counts.selectExpr(
        f"struct(sum(earlier) / {len(features)} earlier, sum(recent) / {len(features)} recent)"
    )
    return (
        counts.withColumn("sizes", sizes.scalar())
        .selectExpr(
            "*",
            "abs(try_divide(earlier, sizes.earlier) - try_divide(recent, sizes.recent)) AS difference",
        )
        .groupBy("feature")
        .agg(
            F.expr("count_if(earlier = 0) AS new_value_count"),
            F.expr(
                "try_divide(sum(IF(earlier = 0, recent, 0)), sum(recent)) AS unseen_share"
            ),
            F.expr("sum(difference) / 2 AS distance"),
        )
    )
