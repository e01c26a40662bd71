"""Audit a train/validation split for data leakage and for values that never appear in training.

Duplicate feature rows and merchants shared between the subsets make the validation score overestimate performance on new
merchants. Unseen feature values and labels make it underestimate performance.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.examples import LABEL, TRAIN, VALIDATION
from hearthbook.operators.keyed import derive_per_distinct_value, join_salted
from hearthbook.operators.lookups import MERCHANT_KEY
from hearthbook.operators.rows import require_columns
from hearthbook.workspace import materialize

TEXT_FEATURES = ("account_number", "normalized", "type", "category_raw")

# Maps each check to the SQL predicate that flags a validation row.
LEAKAGE_CHECKS = {
    "twin": "twin_count > 0",
    "known_merchant": "merchant_count > 0",
    "agreeing_merchant": "merchant_agree_count > 0",
    "unseen_feature": "size(unseen_features) > 0",
    "unseen_label": "unseen_label",
}


def audit_split(
    examples_df: DataFrame,
    features: Sequence[str],
    categorical_features: Sequence[str] = TEXT_FEATURES,
) -> DataFrame:
    """Return each stored example's `id`, label and `subset`, plus training-set overlap metrics for validation rows.

    - `twin_count`: the number of training rows with identical values for all `features`.
    - `merchant_count`: training rows with the same merchant; `merchant_agree_count` also requires the same label.
    - `unseen_features`: the `categorical_features` whose value is absent from training; likewise `unseen_label`.

    Training rows are aggregated by join key before each join, and hot keys are salted.
    """
    require_columns(examples_df, [*features, *categorical_features, *MERCHANT_KEY])
    keyed_df = examples_df.withColumns(
        {"_twins": F.struct(*features), "_merchant": F.struct(*MERCHANT_KEY)}
    )
    train_df, validation_df = (
        keyed_df.filter(F.col("subset") == name) for name in (TRAIN, VALIDATION)
    )
    label_counts = F.map_from_entries(F.collect_list(F.struct(LABEL, "count"))).alias(
        "_by_label"
    )
    merchant_counts_df = (
        train_df.groupBy("_merchant", LABEL)
        .count()
        .groupBy("_merchant")
        .agg(F.expr("sum(count) _all"), label_counts)
    )

    audit_df = join_salted(validation_df, train_df.groupBy("_twins").count(), "_twins")
    audit_df = join_salted(
        materialize(audit_df.drop("_twins")), merchant_counts_df, "_merchant"
    )
    audit_df = _with_unseen_columns(
        materialize(audit_df), train_df, [*categorical_features, LABEL]
    ).select(
        "id",
        LABEL,
        "subset",
        F.expr("coalesce(count, 0) AS twin_count"),
        F.expr("coalesce(_all, 0) AS merchant_count"),
        F.expr(
            f"coalesce(try_element_at(_by_label, {LABEL}), 0) AS merchant_agree_count"
        ),
        F.array_remove("_unseen", LABEL).alias("unseen_features"),
        F.array_contains("_unseen", LABEL).alias("unseen_label"),
    )
    return audit_df.unionByName(
        train_df.select("id", LABEL, "subset"), allowMissingColumns=True
    )


def _with_unseen_columns(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add `_unseen`, the names of the `columns` whose value is absent from `train_df`. All columns share one join."""
    name_value_pairs = F.array(
        *[
            F.expr(f"struct('{name}' AS name, string(`{name}`) AS value)")
            for name in columns
        ]
    )
    seen_df = (
        train_df.select(F.explode(name_value_pairs).alias("cell"))
        .distinct()
        .withColumn("is_seen", F.lit(True))
    )

    def find_unseen(combinations_df: DataFrame) -> DataFrame:
        exploded_df = join_salted(
            combinations_df.select(
                "_cells", F.posexplode("_cells").alias("place", "cell")
            ),
            seen_df,
            "cell",
        )
        unseen_expr = "sort_array(collect_list(struct(place, cell.name)) FILTER (WHERE is_seen IS NULL)).name AS _unseen"
        return exploded_df.groupBy("_cells").agg(F.expr(unseen_expr))

    return derive_per_distinct_value(
        df.withColumn("_cells", name_value_pairs), "_cells", find_unseen
    )


def summarize_findings(audit_df: DataFrame) -> DataFrame:
    """Return the count and share of validation rows flagged by each of the `LEAKAGE_CHECKS`."""
    agg_exprs = ", ".join(
        f"struct('{name}', count_if({predicate}), avg(int({predicate})))"
        for name, predicate in LEAKAGE_CHECKS.items()
    )
    summary_df = audit_df.filter(F.col("subset") == VALIDATION).selectExpr(
        f"array({agg_exprs}) AS lines"
    )
    return summary_df.select(F.inline("lines")).toDF("finding", "row_count", "share")
