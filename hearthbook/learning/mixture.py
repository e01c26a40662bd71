"""A category classifier whose parameters are a Spark table, so it scales with the number of merchants and accounts.

Each feature yields one or more signals: the raw text, the bucket of an amount, or the words of a name. For every
signal value, the model stores the class distribution of its examples. A prediction is the average of those
distributions and the class prior, weighted by each signal's reliability and by how often its value was seen. Unseen
values get zero weight.

    trust = support / (support + smoothing)           where support is the number of examples with the value
    effective weight = signal weight * trust          held in the `_say` columns
    class mass = sum of effective weight * share      over the signals and the class prior
    class probability = mass / sum of effective weights

Each word of a name is weighted separately and scaled by the sum of its squared class shares, so a word specific to
one class outweighs a town or payment service that occurs in all classes.

The distributions are computed in one aggregation. The signal weights are then fitted by expectation-maximization (EM)
on leave-one-out counts, which keeps a signal from gaining weight by memorizing its own examples (deleted
interpolation; Jelinek and Mercer, 1980). Each EM round is a single aggregation over a narrow table.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FractionalType, StructType

from hearthbook.config import ModelParams, parse_section
from hearthbook.functions.columns import array_literal
from hearthbook.functions.vectors import as_list_array, as_matrix, make_arrow_udf
from hearthbook.learning.classifier import Classifier, count_classes
from hearthbook.operators.keyed import join_salted, value_counts
from hearthbook.operators.rows import require_columns, with_costly_column
from hearthbook.schemas import DOUBLE, FLOAT, INT, LONG, STRING, make_struct
from hearthbook.sources.files import Location
from hearthbook.workspace import job_scratch, materialize, distribute_package

# Broadcast a signal's distributions up to this estimated size. Larger ones use a salted join.
BROADCAST_BYTES = 8 * 2**20

# `shares` has one entry per class, in the order of the model's classes. `leader` is the index of the largest share,
# `runner_up` is the second-largest share, and `focus` is the sum of squared shares.
_DISTRIBUTION_SCHEMA = make_struct(
    value=STRING,
    support=LONG,
    focus=DOUBLE,
    leader=INT,
    runner_up=FLOAT,
    shares=ArrayType(FLOAT),
    signal=INT,
)
# Fields looked up for each row and signal.
_EVIDENCE_FIELDS = ("trust", "shares", "leader", "runner_up")
_MIN_WEIGHT = 1e-9
# Upper bound on the floating-point error that summation order can introduce into a class mass.
_ROUNDING_TOLERANCE = 1e-9
_GUESS_SORT_KEY = "struct(-_guess_mass AS negated, _guess AS k)"


class Signal(NamedTuple):
    """A SQL expression that converts a feature to text. The signal's values are that text or, if `by_word`, its words."""

    feature: str
    expression: str
    by_word: bool = False


@dataclass(frozen=True)
class CountMixture(Classifier):
    """A fitted mixture of per-signal class distributions.

    `history` holds the weights after each round; predictions use the last. Weight 0 belongs to the class prior and
    the rest to the signals, which are numbered from 1. `sizes` holds each signal's distinct value count and estimated
    size in bytes. `spreads` is the table of class distributions.
    """

    params: ModelParams
    features: Sequence[str]
    signals: Sequence[Signal]
    sizes: Sequence[Sequence[int]]
    classes: Sequence[int]
    class_counts: Sequence[int]
    history: Sequence[Sequence[float]]
    spreads: DataFrame

    also_reads = ()

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label: str,
        features: Sequence[str],
        params: ModelParams,
    ) -> "CountMixture":
        examples = examples.selectExpr(f"`{label}` AS _label", *features).filter(
            "_label IS NOT NULL"
        )
        classes, class_counts = count_classes(examples, "_label")
        signals = _build_signals(StructType(examples.schema.fields[1:]), params)
        examples = examples.selectExpr(
            f"int(array_position({_array_literal_sql(classes, 'L')}, _label)) - 1 AS _class",
            *features,
        )

        distributions_df = _compute_class_distributions(examples, signals, len(classes))
        sizes = _estimate_signal_sizes(distributions_df, len(signals), len(classes))
        model = cls(
            params,
            list(features),
            signals,
            sizes,
            classes,
            class_counts,
            [],
            distributions_df,
        )
        history = [[1.0] * (len(signals) + 1)]
        with job_scratch():
            loo_df = materialize(model._leave_one_out(examples))
            for _ in range(params.rounds):
                history.append(_reweigh(loo_df, history[-1]))
        return replace(model, history=history[1:])

    def at_size(self, rounds: int) -> "CountMixture":
        return replace(
            self,
            params=replace(self.params, rounds=rounds),
            history=self.history[:rounds],
        )

    def varies(self, feature: str) -> bool:
        return any(self.sizes[n - 1][0] > 1 for n in self._numbers_of(feature))

    def with_evidence(
        self, rows: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        return self._look_up(rows, self._numbers, like)

    def predict(self, rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Predict each row's class, pruning the candidate classes before joining signals that need their own shuffle.

        Each deferred signal adds at most its weight to a class, so a class that trails by more than the sum of those
        weights cannot win.
        """
        input_cols = self._given_columns(rows)
        weights = self.history[self.params.rounds - 1]
        deferred_ids = [
            n
            for n in self._numbers
            if self._needs_own_shuffle(n) and f"_trust{n}" not in rows.columns
        ]
        initial_ids = [n for n in self._numbers if n not in deferred_ids]
        margin = f"{sum(weights[n] for n in deferred_ids) + _ROUNDING_TOLERANCE!r}D"
        candidates_sql = f"filter({self._masses(initial_ids)}, entry -> {margin} - entry.negated >= _guess_mass)"
        # Spark copies whole rows into and out of an operator with a lambda, so keep shares only for undecided rows.
        undecided_shares = [
            f"IF(_is_certain, NULL, _shares{n}) AS _shares{n}" for n in initial_ids
        ]
        candidates_df = (
            self._guess(self._weigh(rows, initial_ids, like), initial_ids, margin)
            .selectExpr(
                *input_cols,
                "_total",
                "_guess",
                "_guess_mass",
                "_is_certain",
                *_signal_weight_columns([0, *initial_ids]),
                *undecided_shares,
            )
            .transform(
                with_costly_column,
                "_shortlist",
                F.expr(f"IF(_is_certain, array({_GUESS_SORT_KEY}), {candidates_sql})"),
            )
        )
        for n in deferred_ids:
            weight_sql = f"coalesce({weights[n]!r}D * _trust{n}, 0)"
            updated_entry_sql = f"struct(entry.negated - coalesce({weight_sql} * _shares{n}[entry.k], 0) AS negated, entry.k AS k)"
            projected_df = candidates_df.select(*input_cols, "_total", "_shortlist")
            candidates_df = self._join_evidence(
                projected_df, self.signals[n - 1].feature, rows, like
            ).selectExpr(
                *input_cols,
                f"_total + {weight_sql} AS _total",
                f"transform(_shortlist, entry -> {updated_entry_sql}) AS _shortlist",
            )
        return with_costly_column(
            candidates_df, "_winner", F.array_min("_shortlist")
        ).selectExpr(*input_cols, *self._verdict)

    def predict_by_size(self, rows: DataFrame, sizes: Sequence[int]) -> DataFrame:
        """Predict each row's class at every round count in `sizes`.

        Low round counts and unseen merchants leave most rows undecided, so all classes are scored as matrices.
        """
        require_columns(rows, self.features)
        distribute_package(rows.sparkSession)
        prior = np.float32(np.divide(self.class_counts, sum(self.class_counts)))
        predict_udf = make_arrow_udf(
            partial(
                _predict_class_indices,
                prior,
                [self.history[size - 1] for size in sizes],
            ),
            "array<int>",
        )
        trusts = F.array(
            *[F.expr(f"coalesce(_trust{n}, 0D)") for n in self._numbers]
        ).alias("trusts")
        return (
            self.with_evidence(rows)
            .withColumn(
                "_answers",
                predict_udf(F.struct(trusts, *[f"_shares{n}" for n in self._numbers])),
            )
            .selectExpr(
                *self._given_columns(rows), "posexplode(_answers) AS (_place, _best)"
            )
            .selectExpr(
                *self._given_columns(rows),
                f"{_array_literal_sql(sizes, '')}[_place] AS rounds",
                f"{_array_literal_sql(self.classes, 'L')}[_best] AS model_class",
            )
        )

    def likeliest_classes(self, rows: DataFrame, count: int) -> DataFrame:
        class_scores_sql = f"transform({_array_literal_sql(self.classes, 'L')}, (class_id, k) -> struct(-({self._mass('k')}), class_id))"
        return (
            self._weigh(rows, self._numbers)
            .selectExpr(
                "*",
                f"posexplode(slice(sort_array({class_scores_sql}), 1, {count})) AS (_position, _entry)",
            )
            .selectExpr(
                *self._given_columns(rows),
                "_position + 1 AS place",
                "_entry.class_id",
                "least(1D, -_entry.col1 / _total) AS probability",
            )
        )

    def class_probabilities(self, rows: DataFrame) -> DataFrame:
        """Return the probability of every class for each row.

        Unranked output needs no lambda, so Spark generates code for the sums instead of interpreting them.
        """
        return (
            self._weigh(rows, self._numbers)
            .selectExpr(
                "*",
                f"posexplode({_array_literal_sql(self.classes, 'L')}) AS (_k, class_id)",
            )
            .selectExpr(
                *self._given_columns(rows),
                "class_id",
                f"least(1D, ({self._mass('_k')}) / _total) probability",
            )
        )

    def attribute(
        self, rows: DataFrame, other_classes: Sequence[Column] = ()
    ) -> DataFrame:

        def build_effect_sql(feature: str) -> str:
            contributions = [
                f"coalesce(_say{n} * (_shares{n}[_k] - base_value), 0)"
                for n in self._numbers_of(feature)
            ]
            return f"({' + '.join(contributions)}) / _total AS `{feature}_effect`"

        target_classes = F.array_intersect(
            F.array("model_class", *other_classes),
            F.expr(_array_literal_sql(self.classes, "L")),
        )
        return (
            self._answer(rows)
            .withColumn("class_id", F.explode(target_classes))
            .selectExpr(
                "*",
                f"int(array_position({_array_literal_sql(self.classes, 'L')}, class_id)) - 1 AS _k",
            )
            .selectExpr("*", f"double({self._prior}[_k]) AS base_value")
            .selectExpr(
                *self._given_columns(rows),
                "model_class",
                "class_id",
                f"least(1D, ({self._mass('_k')}) / _total) AS score",
                "base_value",
                *map(build_effect_sql, self.features),
            )
        )

    def save(self, folder: Location) -> None:
        self.spreads.write.partitionBy("signal").parquet((folder / "spreads").path)
        list_fields = (
            "features",
            "signals",
            "sizes",
            "classes",
            "class_counts",
            "history",
        )
        metadata = {"params": asdict(self.params)} | {
            name: getattr(self, name) for name in list_fields
        }
        (folder / "model.json").write_json(metadata)

    @classmethod
    def load(cls, folder: Location) -> "CountMixture":
        metadata = (folder / "model.json").read_json()
        metadata["params"] = parse_section(ModelParams, metadata["params"])
        metadata["signals"] = [Signal(*signal) for signal in metadata["signals"]]
        return cls(
            **metadata,
            spreads=folder.spark.read.schema(_DISTRIBUTION_SCHEMA).parquet(
                (folder / "spreads").path
            ),
        )

    @property
    def _numbers(self) -> range:
        return range(1, len(self.signals) + 1)

    def _numbers_of(self, feature: str) -> list[int]:
        return [n for n in self._numbers if self.signals[n - 1].feature == feature]

    def _is_small(self, n: int) -> bool:
        return self.sizes[n - 1][1] <= BROADCAST_BYTES

    def _needs_own_shuffle(self, n: int) -> bool:
        """Return whether signal `n` is too large to broadcast and does not share a join with a word signal."""
        return not self._is_small(n) and self._numbers_of(
            self.signals[n - 1].feature
        ) == [n]

    def _given_columns(self, rows: DataFrame) -> list[str]:
        evidence_cols = {
            f"_{name}{n}" for name in _EVIDENCE_FIELDS for n in self._numbers
        }
        return [name for name in rows.columns if name not in evidence_cols]

    @property
    def _prior(self) -> str:
        """SQL for the class prior, cast to float like the stored shares so a single-valued signal equals it exactly."""
        total = sum(self.class_counts)
        return f"CAST({_array_literal_sql([count / total for count in self.class_counts], 'D')} AS array<float>)"

    def _spreads_of(self, n: int, left_out: int = 0, joined: bool = True) -> DataFrame:
        """Return the class distributions of signal `n`. `own` is the part of `trust` due to the left-out examples."""
        denominator = f"(support - {left_out} + {self.params.smoothing!r}D)"
        distributions_df = self.spreads.filter(f"signal = {n}").selectExpr(
            f"value AS _value{n}",
            f"support / {denominator} AS trust",
            f"{left_out} / {denominator} AS own",
            "* EXCEPT (value)",
        )
        return (
            F.broadcast(distributions_df)
            if joined and self._is_small(n)
            else distributions_df
        )

    def _look_up(
        self, rows: DataFrame, numbers: Sequence[int], like: DataFrame | None
    ) -> DataFrame:
        pending_ids = [n for n in numbers if f"_trust{n}" not in rows.columns]
        features = dict.fromkeys(
            self.signals[n - 1].feature for n in sorted(pending_ids, key=self._is_small)
        )
        joined_df = rows
        for feature in filter(rows.columns.__contains__, features):
            joined_df = self._join_evidence(joined_df, feature, rows, like)
        return joined_df

    def _join_evidence(
        self, rows: DataFrame, feature: str, source: DataFrame, like: DataFrame | None
    ) -> DataFrame:
        """Add one feature's evidence columns in a single join.

        `source` must have exactly the same feature values as `rows`; `like` only needs to approximate them.
        """
        n, *word_signal_ids = self._numbers_of(feature)
        key = f"_value{n}"
        key_expr = F.expr(self.signals[n - 1].expression)
        evidence_df = _select_evidence_columns(self._spreads_of(n), key, n)
        if word_signal_ids:
            key_counts_df = value_counts(source.select(key_expr.alias(key)), key)
            evidence_df = self._word_evidence(
                key_counts_df, key, word_signal_ids[0]
            ).join(evidence_df, key, "left")
        elif self._is_small(n):
            return (
                rows.withColumn(key, key_expr).join(evidence_df, key, "left").drop(key)
            )
        else:
            key_source_df = like if like and feature in like.columns else source
            key_counts_df = value_counts(key_source_df.select(key_expr.alias(key)), key)
        return join_salted(
            rows.withColumn(key, key_expr), evidence_df, key, key_counts_df
        ).drop(key)

    def _word_evidence(self, names_df: DataFrame, key: str, n: int) -> DataFrame:
        """Aggregate word-level evidence for each of the distinct names in `names_df`."""
        word_key = f"_value{n}"
        distributions_df = self._spreads_of(n)
        words_df = names_df.selectExpr(
            key, f"explode_outer({_distinct_words_sql(key)}) AS {word_key}"
        )
        joined_df = (
            words_df.join(distributions_df, word_key, "left")
            if self._is_small(n)
            else join_salted(words_df, distributions_df, word_key)
        )
        vote_sql = "nvl2(trust, struct(trust * focus AS say, shares), NULL)"
        weighted_mean_sql = f"""IF(size(votes) = 1, votes[0].shares, CAST(aggregate(
            votes,
            array_repeat(0D, {len(self.classes)}),
            (sums, vote) -> zip_with(sums, vote.shares, (total, share) -> total + vote.say / trust * share)
        ) AS array<float>))"""
        aggregated_df = (
            joined_df.groupBy(key)
            .agg(F.expr(f"sort_array(collect_list({vote_sql})) AS votes"))
            .selectExpr("*", f"{_array_sum_sql('votes.say')} AS trust")
            .selectExpr("*", f"{weighted_mean_sql} AS shares")
            .selectExpr(
                "*",
                "int(array_position(shares, array_max(shares))) - 1 AS leader",
                "coalesce(get(sort_array(shares, false), 1), 0F) AS runner_up",
            )
        )
        return _select_evidence_columns(aggregated_df, key, n)

    def _leave_one_out(self, examples: DataFrame) -> DataFrame:
        """Compute leave-one-out `trust` and its true-class portion, `hit`, for each example and signal.

        The model was built from `examples`, so their values and frequencies are already known. Name features are
        joined first because they are the widest to shuffle, and broadcast signals last.
        """

        def get_join_order(feature: str) -> tuple[bool, bool]:
            n, *word_signal_ids = self._numbers_of(feature)
            return not word_signal_ids, self._is_small(n)

        df = examples
        for feature in sorted(self.features, key=get_join_order):
            n, *word_signal_ids = self._numbers_of(feature)
            key = f"_value{n}"
            key_sql = self.signals[n - 1].expression
            distributions_df = self._spreads_of(n, left_out=1)
            if word_signal_ids:
                df = self._join_name_backing(df, n, word_signal_ids[0])
                continue
            keyed_df = df.withColumn(key, F.expr(key_sql))
            evidence_df = distributions_df.select(key, "trust", "own", "shares")
            if self._is_small(n):
                joined_df = keyed_df.join(evidence_df, key, "left")
            else:
                joined_df = join_salted(keyed_df, evidence_df, key, self._supports(n))
            df = joined_df.selectExpr(
                *df.columns, *_loo_trust_exprs(n, "shares[_class]")
            )
        stat_cols = [f"{name}{n}" for n in self._numbers for name in ("trust", "hit")]
        return df.selectExpr(
            *stat_cols, "1F AS trust0", f"{self._prior}[_class] AS hit0"
        )

    def _join_name_backing(self, rows: DataFrame, n: int, by_word: int) -> DataFrame:
        """Join leave-one-out statistics for a name and its words, computed only for observed (name, class) pairs."""
        name_key = f"_value{n}"
        word_key = f"_value{by_word}"
        pairs_df = (
            self._spreads_of(n, left_out=1, joined=False)
            .selectExpr(
                name_key,
                "support",
                "trust",
                "own",
                "posexplode(shares) AS (_class, share)",
            )
            .filter("share > 0")
            .selectExpr(
                name_key,
                "_class",
                "bigint(round(support * share)) AS count",
                *_loo_trust_exprs(n, "share"),
            )
            .selectExpr("*", f"concat({name_key}, ':', _class) AS _pair")
        )
        words_df = pairs_df.selectExpr(
            "_pair",
            "_class",
            f"trust{n}",
            f"hit{n}",
            f"explode_outer({_distinct_words_sql(name_key)}) AS {word_key}",
        )
        distributions_df = self._spreads_of(by_word, left_out=1).select(
            word_key, "trust", "own", "focus", "shares"
        )
        joined_df = (
            words_df.join(distributions_df, word_key, "left")
            if self._is_small(by_word)
            else join_salted(words_df, distributions_df, word_key)
        )
        pair_stats_df = (
            joined_df.groupBy("_pair", f"trust{n}", f"hit{n}")
            .agg(
                F.expr("coalesce(sum(trust * focus), 0) AS trust"),
                F.expr("coalesce(sum(own * focus), 0) AS own"),
                F.expr("sum(trust * focus * shares[_class]) AS mass"),
            )
            .selectExpr(
                "_pair",
                f"trust{n}",
                f"hit{n}",
                *_loo_trust_exprs(by_word, "float(try_divide(mass, trust))"),
            )
        )
        keyed_df = rows.selectExpr(
            "*", f"concat({self.signals[n - 1].expression}, ':', _class) AS _pair"
        )
        return join_salted(
            keyed_df, pair_stats_df, "_pair", pairs_df.select("_pair", "count")
        ).drop("_pair")

    def _supports(self, n: int) -> DataFrame:
        return self.spreads.filter(f"signal = {n}").selectExpr(
            f"value AS _value{n}", "support AS count"
        )

    def _weigh(
        self, rows: DataFrame, numbers: Sequence[int], like: DataFrame | None = None
    ) -> DataFrame:
        """Look up the given signals' distributions, and add their effective weights (`_say`) and sum (`_total`)."""
        require_columns(rows, self.features)
        rounds = self.params.rounds
        weight_exprs = [
            "_weights[0] AS _say0",
            *[f"coalesce(_weights[{n}] * _trust{n}, 0) AS _say{n}" for n in numbers],
        ]
        weighted_df = _with_weights(
            self._look_up(rows, numbers, like), {rounds: self.history[rounds - 1]}
        )
        return weighted_df.selectExpr("*", *weight_exprs).selectExpr(
            "*", f"{' + '.join(_signal_weight_columns([0, *numbers]))} AS _total"
        )

    def _mass(self, index: str, numbers: Sequence[int] | None = None) -> str:
        """Build SQL for the mass (probability times `_total`) of the class at `index`, using all signals by default."""
        numbers = self._numbers if numbers is None else numbers
        terms = [f"coalesce(_say{n} * _shares{n}[{index}], 0)" for n in numbers]
        return " + ".join([f"_say0 * {self._prior}[{index}]", *terms])

    def _masses(self, numbers: Sequence[int]) -> str:
        """Build SQL for an array of (negated mass, class index) structs, whose minimum is the most probable class."""
        return f"transform({self._prior}, (share, k) -> struct(-({self._mass('k', numbers)}) AS negated, k AS k))"

    def _guess(
        self, weighted_df: DataFrame, numbers: Sequence[int], margin: str = "0"
    ) -> DataFrame:
        """Score the top class of the highest-weighted signal, so that most rows can skip scanning all classes.

        `_is_certain` is true if that class has over half of the probability, or beats a hypothetical class with every
        signal's best remaining share. `margin` is the most that signals outside `numbers` can add to another class.
        """
        top_class_cols = [
            f"_leader{n}" for n in sorted(numbers, key=lambda n: -self.history[-1][n])
        ]
        best_other_terms = [
            f"coalesce(_say{n} * IF(_leader{n} = _guess, _runner_up{n}, _shares{n}[_leader{n}]), 0)"
            for n in numbers
        ]
        upper_bound_sql = " + ".join(
            [f"_say0 * array_max({self._prior})", *best_other_terms, margin]
        )
        return (
            weighted_df.selectExpr(
                "*", f"coalesce({', '.join([*top_class_cols, '0'])}) AS _guess"
            )
            .selectExpr("*", f"{self._mass('_guess', numbers)} AS _guess_mass")
            .selectExpr(
                "*",
                f"2 * _guess_mass > _total + {margin} OR _guess_mass > {upper_bound_sql} AS _is_certain",
            )
        )

    def _answer(self, rows: DataFrame) -> DataFrame:
        """Predict the most probable class, keeping every signal's evidence columns."""
        best_class = F.expr(
            f"IF(_is_certain, {_GUESS_SORT_KEY}, array_min({self._masses(self._numbers)}))"
        )
        guess_df = self._guess(self._weigh(rows, self._numbers), self._numbers)
        return with_costly_column(guess_df, "_winner", best_class).selectExpr(
            "*", *self._verdict
        )

    @property
    def _verdict(self) -> list[str]:
        return [
            f"{_array_literal_sql(self.classes, 'L')}[_winner.k] AS model_class",
            "least(1D, -_winner.negated / _total) AS model_probability",
        ]


def _loo_trust_exprs(n: int, share: str) -> list[str]:
    """Build SQL for a signal's leave-one-out `trust` and for `hit`, the part of it assigned to the example's class."""
    return [
        f"float(greatest(trust - own, 0)) AS trust{n}",
        f"float(greatest(trust * {share} - own, 0)) AS hit{n}",
    ]


def _signal_weight_columns(numbers: Sequence[int]) -> list[str]:
    return [f"_say{n}" for n in numbers]


def _predict_class_indices(
    prior: np.ndarray, history: Sequence[Sequence[float]], evidence: pa.StructArray
) -> pa.Array:
    """Return the index of the highest-mass class for each row and set of weights, summing as `_mass` does."""
    trusts, *distributions = evidence.flatten()
    trusts, shares = as_matrix(trusts), np.zeros(
        (len(distributions), len(evidence), len(prior)), np.float32
    )
    for signal_shares, distribution in zip(shares, distributions):
        signal_shares[distribution.is_valid().to_numpy(zero_copy_only=False)] = (
            distribution.flatten().to_numpy().reshape(-1, len(prior))
        )

    def predict_with_weights(prior_weight: float, *weights: float) -> np.ndarray:
        mass = np.tile(prior_weight * prior.astype(np.float64), (len(evidence), 1))
        for weight, trust, share in zip(weights, trusts.T, shares):
            mass += (weight * trust)[:, None] * share
        return mass.argmax(axis=1)

    return as_list_array(
        np.column_stack([predict_with_weights(*weights) for weights in history]).astype(
            np.int32
        )
    )


def _build_signals(features: StructType, params: ModelParams) -> list[Signal]:
    signals = []
    for field in features:
        value_sql = f"`{field.name}`"
        if isinstance(field.dataType, FractionalType):
            # Bucket amounts on a log scale, two buckets per doubling. The sign keeps refunds separate.
            value_sql = (
                f"int(sign({value_sql})) * floor(2 * log2(1 + abs({value_sql})))"
            )
        signals.append(Signal(field.name, f"coalesce(string({value_sql}), '')"))
        if field.name in params.name_features:
            signals.append(signals[-1]._replace(by_word=True))
    return signals


def _array_sum_sql(numbers: str) -> str:
    return f"aggregate({numbers}, 0D, (total, number) -> total + number)"


def _distinct_words_sql(text: str) -> str:
    return rf"array_distinct(regexp_extract_all({text}, r'\p{{L}}+', 0))"


def _count_values(examples: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    """Count examples per `signal`, `value` and `_class`. Names are aggregated before being split into words."""
    stack_args = ", ".join(
        f"{n}, {expression}"
        for n, (_, expression, by_word) in enumerate(signals, 1)
        if not by_word
    )
    name_signal_ids = [n for n, signal in enumerate(signals) if signal.by_word]
    group_cols = ("signal", "value", "_class")
    values_df = examples.selectExpr(
        "_class",
        f"stack({len(signals) - len(name_signal_ids)}, {stack_args}) AS (signal, value)",
    )
    counts_df = values_df.groupBy(*group_cols).count()
    if not name_signal_ids:
        return counts_df
    # A name's word signal is numbered immediately after its full-name signal.
    words_sql = f"IF(signal IN ({', '.join(map(str, name_signal_ids))}), {_distinct_words_sql('value')}, array())"
    return (
        counts_df.selectExpr(
            "signal",
            "_class",
            "count",
            f"posexplode(concat(array(value), {words_sql})) AS (place, value)",
        )
        .withColumn("signal", F.expr("signal + least(place, 1)"))
        .groupBy(*group_cols)
        .agg(F.expr("sum(count) AS count"))
    )


def _compute_class_distributions(
    examples: DataFrame, signals: Sequence[Signal], class_count: int
) -> DataFrame:
    """Materialize one class distribution per signal value, partitioned by signal.

    Examples are pre-aggregated, so each value collects at most one count per class.
    """
    single_class_sql = "map_keys(seen)[0]"
    one_hot_sql = f"concat(array_repeat(0F, {single_class_sql}), array(1F), array_repeat(0F, {class_count - 1} - {single_class_sql}))"
    multiclass_sql = f"transform(sequence(0, {class_count - 1}), k -> float(coalesce(try_element_at(seen, k), 0) / support))"
    stat_exprs = [
        "aggregate(map_values(seen), 0D, (total, count) -> total + pow(count / support, 2)) AS focus",
        "map_keys(seen)[array_position(map_values(seen), array_max(map_values(seen))) - 1] AS leader",
        "float(coalesce(get(sort_array(map_values(seen), false), 1), 0) / support) AS runner_up",
        f"IF(size(seen) = 1, {one_hot_sql}, {multiclass_sql}) AS shares",
    ]
    class_counts_sql = (
        "map_from_entries(sort_array(collect_list(struct(_class, count)))) AS seen"
    )
    distributions_df = (
        _count_values(examples, signals)
        .groupBy("signal", "value")
        .agg(F.expr("sum(count) AS support"), F.expr(class_counts_sql))
        .selectExpr("value", "support", *stat_exprs, "signal")
    )
    return materialize(distributions_df, partition_by=["signal"])


def _estimate_signal_sizes(
    spreads: DataFrame, signal_count: int, class_count: int
) -> list[list[int]]:
    """Return each signal's distinct value count and the estimated size of its evidence in bytes."""
    estimated_bytes = F.sum(F.octet_length("value") + 4 * class_count + 64)
    stats_by_signal = {
        n: stats
        for n, *stats in spreads.groupBy("signal")
        .agg(F.count("*"), estimated_bytes)
        .collect()
    }
    return [stats_by_signal.get(n + 1, [0, 0]) for n in range(signal_count)]


def _select_evidence_columns(spreads: DataFrame, key: str, n: int) -> DataFrame:
    return spreads.selectExpr(
        key, *[f"{name} AS _{name}{n}" for name in _EVIDENCE_FIELDS]
    )


def _with_weights(
    rows: DataFrame, weights_by_rounds: dict[int, Sequence[float]]
) -> DataFrame:
    """Repeat each row for every round count and attach the matching weights.

    Passing the weights as data rather than inlined constants lets Spark reuse generated code when they change.
    """
    entries = [
        {"_rounds": rounds, "_weights": weights}
        for rounds, weights in weights_by_rounds.items()
    ]
    return rows.select(
        "*",
        F.inline(array_literal(entries, "struct<_rounds int, _weights array<double>>")),
    )


def _reweigh(loo_df: DataFrame, weights: Sequence[float]) -> list[float]:
    """Run one EM round, scaling each weight by its share of true-class mass over its share of effective weight."""
    signal_ids = range(len(weights))
    factors = (
        _with_weights(loo_df, {0: weights})
        .selectExpr(
            "*",
            f"1 / ({' + '.join(f'_weights[{n}] * hit{n}' for n in signal_ids)}) AS per_hit",
            f"1 / ({' + '.join(f'_weights[{n}] * trust{n}' for n in signal_ids)}) AS per_trust",
        )
        .selectExpr(
            *[
                f"coalesce(try_divide(sum(hit{n} * per_hit), sum(trust{n} * per_trust)), 1)"
                for n in signal_ids
            ]
        )
        .first()
    )
    scaled_weights = [weight * factor for weight, factor in zip(weights, factors)]
    # Round away differences caused by the order in which task results are summed, so that fits are reproducible.
    return [
        max(round(weight / sum(scaled_weights), 9), _MIN_WEIGHT)
        for weight in scaled_weights
    ]


def _array_literal_sql(numbers: Sequence[float], suffix: str) -> str:
    return f"array({', '.join(f'{number!r}{suffix}' for number in numbers)})"
