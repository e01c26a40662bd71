"""Approximate nearest neighbour search by cosine similarity, using an IVF index (Jégou, Douze and Schmid, 2011).

Each indexed vector is assigned to the *inverted list* of the nearest of about sqrt(n) centroids. A query is compared
only with the lists of its nearest centroids. The number of lists to *probe* is tuned automatically: a brute-force
search on a sample of the queries gives the ground truth, and the index probes enough lists to reach the target recall.

To handle skew, large lists and the queries of hot lists are split into blocks that run in separate tasks. Duplicate
vectors are capped at the number that one result can hold, so heavy duplication adds no search cost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from hearthbook.errors import ConfigError
from hearthbook.functions.vectors import (
    as_list_array,
    as_matrix,
    make_arrow_udf,
    highest,
    normalize_rows,
)
from hearthbook.workspace import materialize, distribute_package

# Centroids are fitted on SAMPLE_PER_LIST vectors per list, and the probe count is tuned on SAMPLE_QUERIES queries.
# Together with MAX_LISTS, these bound driver memory and broadcast size.
MAX_LISTS = 2**14
SAMPLE_PER_LIST = 32
SAMPLE_QUERIES = 1000
KMEANS_ITERATIONS = 8
# Each task compares about BLOCK_ROWS queries with about BLOCK_ROWS vectors, in batches of SLICE_COSINES similarities.
BLOCK_ROWS, SLICE_COSINES = 50_000, 2**22

_PAIRS_SCHEMA = "id long, neighbour long, cosine double"


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The neighbour `pairs` (`id`, 1-based rank `place`, `neighbour`, `cosine`) and the search statistics.

    `recall` is the fraction of the sampled queries' true neighbours found by probing the nearest `probes` of `lists`.
    """

    pairs: DataFrame
    lists: int
    probes: int
    recall: float


def find_nearest_neighbours(
    queries: DataFrame, indexed: DataFrame, count: int = 5, recall: float = 0.97
) -> NeighbourSearchResult:
    """Find the `count` most similar `indexed` rows for each query, excluding self-matches.

    Both DataFrames are scanned several times. Each needs a unique `id` and a `vector` of finite numbers, all of the
    same dimension. A row present in both must have the same `id`. A query gets fewer neighbours only if fewer exist.
    """
    if count < 1 or not 0 < recall <= 1:
        raise ConfigError(
            "a search needs at least one neighbour, and a recall in (0, 1]"
        )
    spark = queries.sparkSession
    distribute_package(spark)
    queries, indexed = (
        df.selectExpr("bigint(id)", "CAST(vector AS array<float>)")
        for df in (queries, indexed)
    )
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    indexed = materialize(
        indexed.withColumn("copy", duplicate_rank)
        .filter(f"copy <= {count + 1}")
        .drop("copy")
    )
    if not (n_vectors := indexed.count()) or queries.isEmpty():
        return NeighbourSearchResult(
            _best(spark.createDataFrame([], _PAIRS_SCHEMA), count), 0, 0, 1.0
        )

    n_lists = min(math.isqrt(n_vectors), MAX_LISTS)
    centroids = _fit_centroids(
        _to_unit_vectors(_sample(indexed, SAMPLE_PER_LIST * n_lists)),
        n_lists,
        count + 1,
    )
    centroids_bc = spark.sparkContext.broadcast(centroids)

    def assign_to_lists(rows: DataFrame, probes: int) -> DataFrame:
        nearest_lists_udf = make_arrow_udf(
            partial(_nearest_ivf_lists, centroids_bc, probes), "array<int>"
        )
        return materialize(
            rows.withColumn("list", nearest_lists_udf("vector"))
        ).withColumn("list", F.explode("list"))

    ivf_index = assign_to_lists(indexed, 1)
    required_probes = _count_required_probes(
        _sample(queries, SAMPLE_QUERIES), ivf_index, centroids, count
    )
    probes = int(np.quantile(required_probes, recall, method="higher"))
    pairs = _best(
        _search_blocks(assign_to_lists(queries, probes), ivf_index, count), count
    )
    return NeighbourSearchResult(
        pairs, len(centroids), probes, float(np.mean(required_probes <= probes))
    )


def _sample(rows: DataFrame, count: int) -> pa.Table:
    """Sample at most `count` rows by id hash. Pre-filtering keeps the total task output close to that size."""
    fraction = min(2 * count / rows.count(), 1)
    sampled = rows.filter(F.pmod(F.xxhash64("id"), F.lit(2**40)) < fraction * 2**40)
    return sampled.orderBy(F.xxhash64("id")).limit(count).toArrow()


def _to_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return normalize_rows(as_matrix(rows["vector"]))


def _top_k_indices(
    vectors: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the `count` most similar `candidates` for each of `vectors`."""
    step = max(SLICE_COSINES // len(candidates), 1)
    return np.concatenate(
        [
            highest(vectors[i : i + step] @ candidates.T, count)
            for i in range(0, len(vectors), step)
        ]
    )


def _fit_centroids(sample: np.ndarray, count: int, min_size: int) -> np.ndarray:
    """Run spherical k-means. Clusters smaller than `min_size` are dropped so that any single list can fill a result."""
    centroids = np.unique(sample[:count], axis=0)
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _top_k_indices(sample, centroids, 1).ravel(), sample)
        centroids = normalize_rows(sums)
    cluster_sizes = np.bincount(
        _top_k_indices(sample, centroids, 1).ravel(), minlength=len(centroids)
    )
    return (
        centroids[cluster_sizes >= min_size]
        if cluster_sizes.max() >= min_size
        else centroids[:1]
    )


def _nearest_ivf_lists(centres: Broadcast, probes: int, vectors: pa.Array) -> pa.Array:
    return as_list_array(
        _top_k_indices(
            normalize_rows(as_matrix(vectors)), centres.value, probes
        ).astype(np.int32)
    )


def _count_required_probes(
    sample: pa.Table, ivf_index: DataFrame, centres: np.ndarray, count: int
) -> np.ndarray:
    """Return the number of probes needed to find each true neighbour of the sampled queries."""
    sample_bc = ivf_index.sparkSession.sparkContext.broadcast(sample)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_block(
                count, sample_bc.value, pa.table(batch), also="list"
            ).to_batches()

    ground_truth = (
        _best(
            ivf_index.mapInArrow(search_partition, f"{_PAIRS_SCHEMA}, list int"), count
        )
        .select("id", "list")
        .collect()
    )
    similarity = dict(
        zip(sample["id"].to_pylist(), _to_unit_vectors(sample) @ centres.T)
    )
    return np.array(
        [
            np.sum(similarity[query_id] >= similarity[query_id][list_id])
            for query_id, list_id in ground_truth
        ]
        or [1]
    )


def _search_blocks(queries: DataFrame, ivf_index: DataFrame, count: int) -> DataFrame:
    """Compare every query block with every vector block within each inverted list."""

    def count_blocks(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy("list").agg(
            F.expr(f"int(ceil(count(*) / {BLOCK_ROWS})) AS {side}_blocks")
        )

    block_counts = F.broadcast(
        materialize(
            count_blocks(queries, "query").join(
                count_blocks(ivf_index, "vector"), "list"
            )
        )
    )

    def group_by_block_pair(rows: DataFrame, side: str, other_side: str) -> GroupedData:
        block_exprs = (
            f"int(pmod(xxhash64(id), {side}_blocks)) {side}_block",
            f"explode(sequence(1, {other_side}_blocks)) AS meets",
        )
        replicated = rows.join(block_counts, "list").selectExpr(
            "list", "id", "vector", *block_exprs
        )
        return replicated.withColumn(
            f"{other_side}_block", F.expr("meets - 1")
        ).groupBy("list", "query_block", "vector_block")

    cogrouped = group_by_block_pair(queries, "query", "vector").cogroup(
        group_by_block_pair(ivf_index, "vector", "query")
    )
    return cogrouped.applyInArrow(
        lambda query_block, known: _search_block(count, query_block, known),
        _PAIRS_SCHEMA,
    )


def _search_block(
    count: int, queries: pa.Table, known: pa.Table, also: str | None = None
) -> pa.Table:
    """Pair each query with its nearest `known` vectors, fetching `count + 1` to allow for dropping a self-match."""
    if not (len(queries) and len(known)):
        return pa.table(
            {
                "id": np.zeros(0, np.int64),
                "neighbour": np.zeros(0, np.int64),
                "cosine": np.zeros(0),
            }
        )
    query_vectors = _to_unit_vectors(queries)
    candidates = _to_unit_vectors(known)
    top_indices = _top_k_indices(query_vectors, candidates, count + 1).T
    cosines = np.concatenate(
        [
            np.einsum("ij,ij->i", query_vectors, candidates[indices], dtype=np.float64)
            for indices in top_indices
        ]
    )
    neighbours = known.drop("vector").take(top_indices.ravel())
    query_ids = np.tile(queries["id"].to_numpy(), len(top_indices))
    pairs = {
        "id": query_ids,
        "neighbour": neighbours["id"],
        "cosine": cosines.clip(-1, 1),
    } | ({also: neighbours[also]} if also else {})
    return pa.table(pairs).filter(query_ids != neighbours["id"].to_numpy())


def _best(pairs: DataFrame, count: int) -> DataFrame:
    """Keep the top `count` pairs per query. Each task shuffles only its local top pairs."""
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("cosine"), "neighbour")
    )
    return pairs.withColumn("place", rank).filter(f"place <= {count}")
