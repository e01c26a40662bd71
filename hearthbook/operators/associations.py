"""Pairwise association between columns, for detecting uninformative or redundant features and label leakage."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from hearthbook.functions.columns import array_literal
from hearthbook.operators.keyed import join_salted
from hearthbook.operators.ranking import exact_quantiles
from hearthbook.workspace import materialize

QUARTILE_PROBABILITIES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))


def compute_associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's `chi_square` and bias-corrected Cramer's V (Bergsma, 2013) for each pair of columns.

    All columns are treated as nominal, with fractional columns binned by quartile. Both statistics are null when the
    correction leaves no degrees of freedom. The contingency table can stay sparse because
    chi_square = n * (sum(o^2 / (r * c)) - 1) over the nonzero observed counts o, where r and c are the marginal totals.
    Each fractional column costs one extra scan of `df`.
    """
    pairs = list(combinations(sorted(columns), 2))
    categorical_df = df.select(
        [_as_categorical(df, name).alias(name) for name in columns]
    )
    value_pairs = [
        F.struct(_value(pair_index, a).alias("a"), _value(pair_index, b).alias("b"))
        for pair_index, (a, b) in enumerate(pairs)
    ]
    cell_counts = materialize(
        categorical_df.select(F.inline(F.array(*value_pairs)))
        .groupBy("a", "b")
        .agg(F.expr("count(*) AS seen"))
    )
    marginals_b = materialize(
        cell_counts.groupBy("b").agg(
            F.expr("count(*) AS count"), F.expr("sum(seen) AS total_b")
        )
    )
    marginals_a = (
        join_salted(cell_counts, marginals_b.drop("count"), "b", marginals_b)
        .groupBy("a")
        .agg(
            F.expr("sum(seen) AS total_a"),
            F.expr("sum(seen / total_b * seen) AS squares"),
        )
    )
    pair_stats = marginals_a.groupBy("a.pair").agg(
        F.expr("count(*) AS a"),
        F.expr("double(sum(total_a)) AS n"),
        F.expr("sum(squares / total_a) - 1 AS phi_square"),
    )
    return (
        df.sparkSession.range(1)
        .select(
            F.posexplode(array_literal(pairs, "array<string>")).alias("pair", "names")
        )
        .join(pair_stats, "pair", "left")
        .join(
            marginals_b.groupBy("b.pair").agg(F.expr("count(*) AS b")), "pair", "left"
        )
        .selectExpr(
            "*",
            "nullifzero(try_divide(least((n - a) * (a - 1), (n - b) * (b - 1)), n - 1)) AS freedom",
        )
        .selectExpr(
            "names[0] AS column_a",
            "names[1] AS column_b",
            "coalesce(a, 0) AS distinct_a",
            "coalesce(b, 0) AS distinct_b",
            "nvl2(freedom, n * greatest(phi_square, 0), NULL) AS chi_square",
            "sqrt(greatest(phi_square - try_divide(a - 1, n - 1) * (b - 1), 0) / freedom) AS cramers_v",
        )
    )


def _as_categorical(df: DataFrame, col_name: str) -> Column:
    """Cast a column to string, first replacing fractional values with the number of quartile cut points below them."""
    if not isinstance(df.schema[col_name].dataType, FractionalType):
        return F.col(col_name).cast("string")
    cut_points = exact_quantiles(df, col_name, QUARTILE_PROBABILITIES)
    return sum(
        ((F.col(col_name) > cut_point).cast("int") for cut_point in cut_points),
        F.lit(0),
    ).cast("string")


def _value(pair_index: int, col_name: str) -> Column:
    return F.struct(F.lit(pair_index).alias("pair"), F.col(col_name).alias("value"))
