"""Target encoding: the class distribution for each value of a feature or feature pair.

Trees cannot split on millions of merchants or accounts, but they can split on the class proportions of each value.
The proportions are stored in a Spark table and joined to the input rows, so they never have to fit on one machine.

An example's encoding must exclude its own label, or target leakage would make rare values look like perfect
predictors. Examples are therefore split into folds, and each is encoded using out-of-fold counts only.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from hearthbook.config import ModelParams
from hearthbook.functions.columns import array_literal
from hearthbook.functions.text import extract_letter_runs
from hearthbook.operators.keyed import join_salted, last_per_key, value_counts
from hearthbook.schemas import FLOAT, INT, LONG, STRING, make_struct
from hearthbook.workspace import materialize

# Number of quantile bins for a numeric feature, on its own and as part of a feature pair.
BANDS, PAIR_BANDS = 32, 8
# Signals whose statistics are at most this size use a broadcast join. Larger ones use a salted join.
BROADCAST_BYTES = 8 * 2**20

# `shares` maps class index to proportion. `leader` and `runner_up` are the two most frequent classes, and `top` is the
# proportion of `leader`.
EVIDENCE_SCHEMA = make_struct(
    support=LONG, leader=INT, runner_up=INT, top=FLOAT, shares=MapType(INT, FLOAT)
)
STATISTICS_SCHEMA = make_struct(
    key=make_struct(fold=INT, value=STRING), evidence=EVIDENCE_SCHEMA, signal=INT
)


class Signal(NamedTuple):
    """A categorical key built from one or two features by a SQL string expression, optionally split into words."""

    features: Sequence[str]
    expression: str
    by_word: bool = False

    def values(self) -> Column:
        return (
            _distinct_words(F.expr(self.expression))
            if self.by_word
            else F.array(F.expr(self.expression))
        )


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(extract_letter_runs(text))


def finite(feature: str) -> str:
    """Return SQL that clamps a numeric feature to a finite range. Null and NaN map to the lower bound."""
    return f"least(greatest(nanvl(double(`{feature}`), NULL), -1e300), 1e300)"


def select_signals(
    examples: DataFrame,
    features: Sequence[str],
    numeric_features: Sequence[str],
    priors: Sequence[float],
    params: ModelParams,
) -> list[Signal]:
    """Return a signal per feature, a word-level signal per name feature, and the strongest pairwise interactions."""
    percentiles = [i / BANDS for i in range(1, BANDS)]
    quantiles = [
        F.percentile_approx(F.expr(finite(name)), percentiles)
        for name in numeric_features
    ]
    bin_edges = dict(zip(numeric_features, examples.select(quantiles).first()))

    def build_category_expr(name: str, num_bins: int) -> str:
        if name not in bin_edges:
            return f"coalesce(string(`{name}`), '')"
        step = BANDS // num_bins
        cases = [
            f"WHEN {finite(name)} <= {edge!r}D THEN '{edge}'"
            for edge in sorted({*bin_edges[name][step - 1 :: step]})
        ]
        return f"CASE {' '.join(cases)} ELSE 'more' END"

    single_signals = [
        Signal([name], build_category_expr(name, BANDS)) for name in features
    ]
    word_signals = [
        signal._replace(by_word=True)
        for signal in single_signals
        if signal.features[0] in params.name_features
    ]
    if not params.combinations or len(features) < 2:
        return single_signals + word_signals

    groups = [*combinations(features, 1), *combinations(features, 2)]
    binned_exprs = {name: build_category_expr(name, PAIR_BANDS) for name in features}
    coarse_signals = [
        Signal(group, f"to_json(array({', '.join(map(binned_exprs.get, group))}))")
        for group in groups
    ]
    gains = dict(
        zip(
            groups,
            _loo_information_gain(
                _hashed(examples, binned_exprs, groups), priors, params.smoothing
            ),
        )
    )

    def interaction_gain(pair: Signal) -> float:
        return gains[pair.features] - sum(
            max(gains[name,], 0) for name in pair.features
        )

    top_pairs = sorted(
        coarse_signals[len(features) :], key=interaction_gain, reverse=True
    )[: params.combinations]
    return (
        single_signals
        + word_signals
        + [pair for pair in top_pairs if interaction_gain(pair) > 0]
    )


def _explode_signal_values(examples: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    """Return one row per example, `signal` and `value`, with the example's `_class` and `_fold`."""
    values = F.posexplode(F.array(*[signal.values() for signal in signals])).alias(
        "signal", "values"
    )
    return examples.select("_class", "_fold", values).withColumn(
        "value", F.explode("values")
    )


def _hashed(
    examples: DataFrame,
    feature_exprs: Mapping[str, str],
    groups: Sequence[Sequence[str]],
) -> DataFrame:
    """Return one row per example and feature group, with `_class`, the group index as `signal` and a hashed `value`.

    Each of `feature_exprs` is evaluated once per example, however many pairs use it, and only numbers are counted and
    shuffled.
    """
    hashed_df = examples.select(
        "_class",
        *[F.xxhash64(F.expr(expr)).alias(name) for name, expr in feature_exprs.items()],
    )
    values = F.array(
        *[F.xxhash64(*[f"`{name}`" for name in group]) for group in groups]
    )
    return hashed_df.select("_class", F.posexplode(values).alias("signal", "value"))


def _loo_information_gain(
    values_df: DataFrame, priors: Sequence[float], smoothing: float
) -> list[float]:
    """Return each signal's leave-one-out log-likelihood gain over the class priors, in nats."""
    prior = array_literal(priors, "double")[F.col("_class")]
    log_numerator = F.col("count") * F.log((F.col("count") - 1) / prior + smoothing)
    total = F.sum("count")
    gains_df = (
        values_df.groupBy("signal", "value", "_class")
        .count()
        .groupBy("signal", "value")
        .agg(
            (F.sum(log_numerator) - total * F.log(total - 1 + smoothing)).alias("gain")
        )
        .groupBy("signal")
        .agg(F.round(F.sum("gain"), 3))
    )
    return [gain for _, gain in sorted(gains_df.collect())]


def count_values(
    examples: DataFrame, signals: Sequence[Signal], folds: int
) -> DataFrame:
    """Collect the total and per-fold class counts of each signal value into `seen`, using map-side aggregation."""
    fold_counts = F.array(
        *[F.count_if(F.col("_fold") == fold) for fold in range(folds)]
    )
    return (
        _explode_signal_values(examples, signals)
        .groupBy("signal", "value", "_class")
        .agg(F.count("*").alias("count"), fold_counts.alias("by_fold"))
        .groupBy("signal", "value")
        .agg(F.expr("collect_list(struct(_class AS class, count, by_fold)) AS seen"))
    )


@dataclass(frozen=True)
class ClassStatistics:
    """A materialized `table` with `STATISTICS_SCHEMA`, plus each signal's row count and estimated bytes in `sizes`.

    If `out_of_fold` is set, a value has one row per fold it occurs in, and `_fold` is part of the join key.
    """

    signals: Sequence[Signal]
    sizes: Sequence[Sequence[int]]
    table: DataFrame
    out_of_fold: bool = False

    @classmethod
    def of_all(
        cls, counts_df: DataFrame, signals: Sequence[Signal]
    ) -> "ClassStatistics":
        """Build statistics over all training examples, for encoding new rows."""
        return cls._stored(
            counts_df.withColumn("fold", F.lit(0)), "one.count", signals, False
        )

    @classmethod
    def of_other_folds(
        cls, counts_df: DataFrame, signals: Sequence[Signal]
    ) -> "ClassStatistics":
        """Build out-of-fold statistics, for encoding the training examples."""
        folds_expr = "filter(sequence(0, size(seen[0].by_fold) - 1), fold -> exists(seen, one -> one.by_fold[fold] > 0))"
        per_fold_df = counts_df.withColumn("fold", F.explode(F.expr(folds_expr)))
        return cls._stored(per_fold_df, "one.count - one.by_fold[fold]", signals, True)

    @classmethod
    def _stored(
        cls,
        counts_df: DataFrame,
        count: str,
        signals: Sequence[Signal],
        out_of_fold: bool,
    ) -> "ClassStatistics":
        entries_expr = (
            f"transform(seen, one -> struct({count} AS count, -one.class AS negated))"
        )
        evidence_expr = """named_struct(
            'support', support, 'leader', -ranked[0].negated, 'runner_up', -get(ranked, 1).negated,
            'top', float(ranked[0].count / support),
            'shares', map_from_entries(transform(ranked, one -> struct(-one.negated, float(one.count / support))))
        )"""
        stats_df = (
            counts_df.selectExpr(
                "*",
                f"sort_array(filter({entries_expr}, one -> one.count > 0), false) AS ranked",
            )
            .filter("size(ranked) > 0")
            .selectExpr(
                "*",
                "aggregate(ranked.count, 0L, (total, count) -> total + count) AS support",
            )
            .selectExpr(
                "struct(fold, value) AS key", f"{evidence_expr} AS evidence", "signal"
            )
        )
        table = materialize(stats_df, partition_by=["signal"])
        size_bytes = F.expr(
            "sum(octet_length(key.value) + 8 * size(evidence.shares) + 160)"
        )
        sizes_by_signal = {
            idx: sizes
            for idx, *sizes in table.groupBy("signal")
            .agg(F.count("*"), size_bytes)
            .collect()
        }
        return cls(
            signals,
            [sizes_by_signal.get(idx, [0, 0]) for idx in range(len(signals))],
            table,
            out_of_fold,
        )

    @property
    def columns(self) -> list[str]:
        """The names of the temporary evidence columns, one per signal. Evidence is null for unseen values."""
        return [f"_evidence{idx}" for idx in range(len(self.signals))]

    def join(self, rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Add the missing evidence `columns` whose features are present in `rows`.

        `like` is an optional DataFrame with a similar value distribution, used to estimate join key frequencies.
        """
        joined_df = rows
        # Run shuffle joins before broadcast joins so that the small signals' evidence columns are not shuffled.
        for idx in sorted(
            range(len(self.signals)),
            key=lambda idx: self._is_small(idx) and not self.signals[idx].by_word,
        ):
            signal = self.signals[idx]
            column = self.columns[idx]
            if column in rows.columns or not set(signal.features) <= set(rows.columns):
                continue
            fold = F.col("_fold") if self.out_of_fold else F.lit(0)
            join_key = F.struct(
                fold.alias("fold"), F.expr(signal.expression).alias("value")
            ).alias("_key")
            if signal.by_word:
                names_df = value_counts(rows.select(join_key), "_key")
                joined_df = join_salted(
                    joined_df.select("*", join_key),
                    self._of_clearest_word(names_df, idx),
                    "_key",
                    names_df,
                )
            else:
                key_source_df = (
                    like if like and set(signal.features) <= set(like.columns) else rows
                )
                joined_df = self._look_up(
                    joined_df.select("*", join_key), idx, key_source_df.select(join_key)
                )
            joined_df = joined_df.drop("_key")
        return joined_df

    def _is_small(self, signal_idx: int) -> bool:
        return self.sizes[signal_idx][1] <= BROADCAST_BYTES

    def _look_up(
        self, rows: DataFrame, signal_idx: int, keys_df: DataFrame
    ) -> DataFrame:
        lookup_df = self.table.filter(f"signal = {signal_idx}").selectExpr(
            "key AS _key", f"evidence AS {self.columns[signal_idx]}"
        )
        if self._is_small(signal_idx):
            return rows.join(F.broadcast(lookup_df), "_key", "left")
        return join_salted(rows, lookup_df, "_key", value_counts(keys_df, "_key"))

    def _of_clearest_word(self, names_df: DataFrame, signal_idx: int) -> DataFrame:
        """For each name, return the evidence of the word that predicts a single class with the highest confidence."""
        words_df = names_df.select(
            F.col("_key").alias("name"),
            F.explode(_distinct_words(F.col("_key.value"))).alias("value"),
        )
        words_df = words_df.selectExpr(
            "name", "value", "struct(name.fold, value) AS _key"
        )
        column = self.columns[signal_idx]
        matched_df = (
            self._look_up(words_df, signal_idx, words_df)
            .filter(F.isnotnull(column))
            .drop("_key")
        )
        confidence = F.expr(f"{column}.top * {column}.support / ({column}.support + 1)")
        return last_per_key(matched_df, ["name"], [confidence, "value"]).selectExpr(
            "name AS _key", column
        )
