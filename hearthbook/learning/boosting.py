"""A category classifier that learns feature interactions, using boosted trees to rank each row's candidate classes.

A row's candidates are the two most frequent classes for each of its signals: merchant, name token, sector, amount
bucket, feature cross and so on (see `class_statistics`). Each candidate is one binary classification instance for the
trees, which predict whether it is the row's true class. Their inputs are:

- the relative frequency of that class for each signal, and its support (number of examples);
- the row's raw numeric features;
- the class index and the class prior.

A single ensemble therefore covers all classes, and each round adds one tree regardless of the number of classes. Trees
only find interactions whose features have at least a weak marginal effect. To capture the rest, the signals include
crosses of feature pairs that are more informative about the label jointly than individually.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hearthbook.config import ModelParams, parse_section
from hearthbook.functions.columns import array_literal
from hearthbook.functions.vectors import as_list_array, as_matrix, make_arrow_udf
from hearthbook.learning.class_statistics import (
    STATISTICS_SCHEMA,
    ClassStatistics,
    Signal,
    select_signals,
    count_values,
    finite,
)
from hearthbook.learning.classifier import Classifier, count_classes
from hearthbook.learning.trees import (
    Tree,
    grow_trees,
    predict_log_odds,
    probability,
    compute_feature_contributions,
)
from hearthbook.operators.rows import require_columns, with_costly_column
from hearthbook.sources.files import Location
from hearthbook.workspace import (
    job_scratch,
    materialize_in_partitions,
    materialized,
    distribute_package,
)

# Each task holds its instances in memory during training, where they take many times their on-disk size.
CASES_PER_TASK = 250_000


@dataclass(frozen=True)
class BoostedTrees(Classifier):
    """A fitted boosted trees model. Classes are scored independently, so a row's probabilities need not sum to 1."""

    params: ModelParams
    features: Sequence[str]
    numeric: Sequence[str]
    classes: Sequence[int]
    class_counts: Sequence[int]
    statistics: ClassStatistics
    trees: Sequence[Tree] = ()

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label: str,
        features: Sequence[str],
        params: ModelParams,
    ) -> "BoostedTrees":
        """Fit the model, assigning examples to folds by a hash of `id`, or of row position if there is no `id` column."""
        examples = examples.filter(F.isnotnull(label))
        classes, class_counts = count_classes(examples, label)
        numeric_features = [
            name
            for name in features
            if isinstance(examples.schema[name].dataType, NumericType)
        ]
        row_id = (
            F.col("id") if "id" in examples.columns else F.monotonically_increasing_id()
        )
        folds_df = examples.select(
            _class_index(F.col(label), classes).alias("_class"),
            F.pmod(F.xxhash64(row_id), F.lit(params.folds)).cast("int").alias("_fold"),
            *features,
        )
        with materialized(folds_df) as folds_df:
            signals = select_signals(
                folds_df, features, numeric_features, _shares(class_counts), params
            )
            with materialized(
                count_values(folds_df, signals, params.folds)
            ) as counts_df:
                statistics = ClassStatistics.of_all(counts_df, signals)
                model = cls(
                    params,
                    list(features),
                    numeric_features,
                    classes,
                    class_counts,
                    statistics,
                )
                with job_scratch():
                    encoded_df = ClassStatistics.of_other_folds(
                        counts_df, signals
                    ).join(folds_df)
                    instances_df = materialize_in_partitions(
                        model._cases(encoded_df), CASES_PER_TASK
                    )
                    return replace(model, trees=grow_trees(instances_df, params))

    def at_size(self, rounds: int) -> "BoostedTrees":
        return replace(
            self, params=replace(self.params, rounds=rounds), trees=self.trees[:rounds]
        )

    def varies(self, feature: str) -> bool:
        return self.statistics.sizes[self.features.index(feature)][0] > 1

    def with_evidence(
        self, rows: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        return self.statistics.join(rows, like)

    def predict(self, rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
        top_candidate = F.array_min(F.col("_rankings")[0])
        return self._ranked(
            self.with_evidence(rows, like), [self.params.rounds]
        ).select(
            *self._given_columns(rows),
            self._class_at(top_candidate["index"]).alias("model_class"),
            F.negative(top_candidate["negated"]).alias("model_probability"),
        )

    def predict_by_size(self, rows: DataFrame, sizes: Sequence[int]) -> DataFrame:
        ranked_df = self._ranked(rows, sizes).select(
            "*", F.posexplode("_rankings").alias("_place", "_ranking")
        )
        return ranked_df.select(
            *self._given_columns(rows),
            array_literal(sizes, "int")[F.col("_place")].alias("rounds"),
            self._class_at(F.array_min("_ranking")["index"]).alias("model_class"),
        )

    def likeliest_classes(self, rows: DataFrame, count: int) -> DataFrame:
        top_candidates = F.posexplode(
            F.slice(F.sort_array(F.col("_rankings")[0]), 1, count)
        ).alias("_place", "_entry")
        ranked_df = self._ranked(rows, [self.params.rounds]).select("*", top_candidates)
        return ranked_df.select(
            *self._given_columns(rows),
            F.expr("_place + 1 AS place"),
            self._class_at(F.col("_entry.index")).alias("class_id"),
            F.expr("-_entry.negated AS probability"),
        )

    def attribute(
        self, rows: DataFrame, other_classes: Sequence[Column] = ()
    ) -> DataFrame:
        """Attribute the difference between the base value and the score to features, based on splits on their inputs.

        Crossed features share their contribution equally, and splits on the class itself count toward the base value.
        """
        class_indices = F.array(
            "_best", *[_class_index(other, self.classes) for other in other_classes]
        )
        exploded_df = (
            self._ranked(rows, [self.params.rounds])
            .withColumn("_best", F.array_min(F.col("_rankings")[0])["index"])
            .withColumn(
                "_index",
                F.explode(
                    F.filter(F.array_distinct(class_indices), lambda index: index >= 0)
                ),
            )
        )
        attribution_udf = make_arrow_udf(
            partial(_compute_attributions, self.trees, self._sources()), "array<double>"
        )
        return exploded_df.withColumn(
            "_trace", attribution_udf(F.expr(self._inputs()))
        ).select(
            *self._given_columns(rows),
            self._class_at(F.col("_best")).alias("model_class"),
            self._class_at(F.col("_index")).alias("class_id"),
            *[
                F.col("_trace")[position].alias(name)
                for position, name in enumerate(
                    [
                        "score",
                        "base_value",
                        *[f"{name}_effect" for name in self.features],
                    ]
                )
            ],
        )

    def save(self, model_dir: Location) -> None:
        self.statistics.table.write.partitionBy("signal").parquet(
            (model_dir / "statistics").path
        )
        model_fields = {
            name: getattr(self, name)
            for name in ("features", "numeric", "classes", "class_counts", "trees")
        }
        statistics_metadata = {
            "signals": self.statistics.signals,
            "sizes": self.statistics.sizes,
        }
        (model_dir / "model.json").write_json(
            {"params": asdict(self.params)} | statistics_metadata | model_fields
        )

    @classmethod
    def load(cls, model_dir: Location) -> "BoostedTrees":
        payload = (model_dir / "model.json").read_json()
        statistics_df = model_dir.spark.read.schema(STATISTICS_SCHEMA).parquet(
            (model_dir / "statistics").path
        )
        statistics = ClassStatistics(
            [Signal(*signal) for signal in payload.pop("signals")],
            payload.pop("sizes"),
            statistics_df,
        )
        payload |= {
            "params": parse_section(ModelParams, payload["params"]),
            "trees": [*map(Tree._make, payload["trees"])],
        }
        return cls(**payload, statistics=statistics)

    def _given_columns(self, rows: DataFrame) -> list[str]:
        return [name for name in rows.columns if name not in self.statistics.columns]

    def _class_at(self, index: Column) -> Column:
        return array_literal(self.classes, "bigint")[index]

    def _candidates(self) -> Column:
        """Return the indices of a row's candidate classes, which always include the most frequent class overall."""
        most_frequent_index = self.class_counts.index(max(self.class_counts))
        candidate_exprs = [
            f"{column}.{rank}"
            for rank in ("leader", "runner_up")
            for column in self.statistics.columns
        ]
        return F.expr(
            f"array_distinct(array_compact(array({most_frequent_index}, {', '.join(candidate_exprs)})))"
        )

    def _inputs(self) -> str:
        """Build the SQL expression for the input vector of a row and the class at `_index`, in `_sources` order."""
        inputs = [
            *[
                f"coalesce(try_element_at({column}.shares, _index), 0D)"
                for column in self.statistics.columns
            ],
            *[f"coalesce({column}.support, 0D)" for column in self.statistics.columns],
            *map(finite, self.numeric),
            "double(_index)",
            f"array({', '.join(f'{prior!r}D' for prior in _shares(self.class_counts))})[_index]",
        ]
        return f"array({', '.join(inputs)})"

    def _sources(self) -> np.ndarray:
        """Return the weight matrix that maps each tree input (row) to its source features (columns)."""
        signal_features = [signal.features for signal in self.statistics.signals]
        input_sources = [
            *signal_features,
            *signal_features,
            *[[name] for name in self.numeric],
            [],
            [],
        ]
        return np.array(
            [
                [(name in source) / max(len(source), 1) for name in self.features]
                for source in input_sources
            ]
        )

    def _cases(self, encoded_df: DataFrame) -> DataFrame:
        candidates_df = encoded_df.withColumn("_index", F.explode(self._candidates()))
        return candidates_df.select(
            F.expr(self._inputs()).alias("inputs"), F.expr("_index = _class AS answer")
        )

    def _ranked(self, rows: DataFrame, sizes: Sequence[int]) -> DataFrame:
        """Add `_rankings`, which holds each candidate's `negated` probability and class `index` per ensemble size."""
        require_columns(rows, self.features)
        distribute_package(rows.sparkSession)
        predict_udf = make_arrow_udf(
            partial(_predict_probabilities, self.trees, sizes), "array<double>"
        )
        candidates_df = with_costly_column(
            self.with_evidence(rows), "_candidates", self._candidates()
        )
        inputs = f"transform(_candidates, _index -> {self._inputs()})"
        scored_df = candidates_df.withColumn("_answers", predict_udf(F.expr(inputs)))
        entry_expr = f"(index, place) -> struct(-_answers[place * {len(sizes)} + size] AS negated, index)"
        rankings_expr = f"transform(sequence(0, {len(sizes) - 1}), size -> transform(_candidates, {entry_expr}))"
        return scored_df.withColumn("_rankings", F.expr(rankings_expr))


def _shares(counts: Sequence[int]) -> list[float]:
    return [count / sum(counts) for count in counts]


def _class_index(label: Column, classes: Sequence[int]) -> Column:
    """Return the zero-based index of `label` in `classes`, or -1 if it is not found."""
    return (
        F.array_position(array_literal(classes, "bigint"), label.cast("bigint")).cast(
            "int"
        )
        - 1
    )


def _predict_probabilities(
    trees: Sequence[Tree], sizes: Sequence[int], candidates: pa.Array
) -> pa.Array:
    """Predict the probability of each row's candidates at each ensemble size."""
    probabilities = probability(
        predict_log_odds(trees, as_matrix(candidates.flatten()), sizes)
    )
    offsets = candidates.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        (offsets - offsets[0]) * len(sizes), probabilities.T.ravel()
    )


def _compute_attributions(
    trees: Sequence[Tree], sources: np.ndarray, inputs: pa.Array
) -> pa.Array:
    """Compute the probability, base value and per-feature contributions for each instance."""
    bias, input_contributions = compute_feature_contributions(trees, as_matrix(inputs))
    log_odds = bias + input_contributions.sum(axis=1)
    feature_contributions = input_contributions @ sources
    total_contribution = feature_contributions.sum(axis=1)
    score = probability(log_odds)
    base_value = probability(log_odds - total_contribution)
    slope = np.divide(
        score - base_value,
        total_contribution,
        out=score * (1 - score),
        where=abs(total_contribution) > 1e-9,
    )
    return as_list_array(
        np.column_stack([score, base_value, feature_contributions * slope[:, None]])
    )
