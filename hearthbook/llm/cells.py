"""Similarity join over shingle sets, partitioned into bounded-size *cells* so that no task holds an entire group.

Sets with the same `anchor` are likely to be similar, and are hash-partitioned into as many cells as their total size
requires. Two cells are a *candidate pair* if they share a prefix shingle, which any two linked sets do. One cell is
then indexed and probed with the other's sets using DivideSkip. Tasks emit only link counts and a spanning forest, never
the matching pairs.

Each set is a row with a unique key `twins`, its `node` id, the number of `copies` it represents, its size `n_shingles`,
and the `n_shared` shingles that are `shared` with other documents, sorted rarest first. The first `n_rarest` of those
form its *prefix*, and a link requires a match in the prefix.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm import arrays
from hearthbook.llm.components import with_component_roots
from hearthbook.llm.divide_skip import InvertedLists
from hearthbook.llm.joins import (
    salted_join,
    checkpoint_and_free_shuffles,
    with_group_aggregates,
)
from hearthbook.workspace import distribute_package

# Target number of shingles per cell. Each set adds a fixed overhead, which also bounds the number of sets per cell.
CELL_SHINGLES = 400_000
SET_WEIGHT = 512

# Each row adds `n_links` links to a set and connects its `node` to the node `other`.
LINKS_SCHEMA = "twins binary, node long, other long, n_links long"


def all_links(sets: DataFrame, percent: int) -> DataFrame:
    """Return all links with Jaccard similarity >= `percent` / 100 as `LINKS_SCHEMA` rows, counted once per endpoint.

    A fully linked group of sets takes quadratic work, which is distributed across its cell pairs.
    """
    cells = _cells(_assign_cells(_filter_unconnected(sets)))
    return _links(cells, _find_candidate_pairs(cells), percent)


def connecting_links(sets: DataFrame, percent: int) -> DataFrame:
    """Return enough links to reproduce the components of `all_links`, with linear work for a fully linked group.

    When an anchor spans several cells, each is first compared with a single hub cell. The sets this connects are
    repartitioned by component. All candidate pairs are then compared as usual, skipping those within one component,
    which cannot add connectivity.
    """
    split_cells = _cells(_assign_cells(_filter_unconnected(sets)).filter("parts > 1"))
    hub_links = _links(split_cells, _find_hub_pairs(split_cells), percent)
    roots = with_component_roots(
        hub_links.select("twins", "node").distinct(), hub_links
    ).select("twins", "root")
    regrouped = sets.join(
        checkpoint_and_free_shuffles(roots), "twins", "left"
    ).withColumn("anchor", F.coalesce("root", "anchor"))
    cells = _cells(_assign_cells(regrouped))
    return hub_links.unionByName(_links(cells, _find_candidate_pairs(cells), percent))


def ceil_percent(percent: int, sizes: np.ndarray, denominator: int = 100) -> np.ndarray:
    """Return `sizes * percent / denominator`, rounded up."""
    return -(-percent * sizes // denominator)


def _filter_unconnected(sets: DataFrame) -> DataFrame:
    """Add a null `root` column, meaning the component is unknown. Sets with equal roots are known to be connected."""
    return sets.withColumn("root", F.lit(None).cast("long"))


def _assign_cells(sets: DataFrame) -> DataFrame:
    """Add each set's `cell` id and `parts`, the number of cells its anchor is split into."""
    n_parts = F.ceil(F.sum(F.col("n_shared") + SET_WEIGHT) / CELL_SHINGLES).alias(
        "parts"
    )
    cell_id = F.xxhash64("anchor", "root", F.pmod(F.xxhash64("twins"), "parts"))
    return with_group_aggregates(sets, "anchor", ["twins"], n_parts).withColumn(
        "cell", cell_id
    )


def _cells(assigned_sets: DataFrame) -> DataFrame:
    members = F.collect_list(
        F.struct("twins", "node", "copies", "n_shingles", "n_rarest", "shared")
    )
    return checkpoint_and_free_shuffles(
        assigned_sets.groupBy("cell", "root", "parts").agg(members.alias("members"))
    )


def _build_postings(cells: DataFrame, shingle_agg: Column) -> DataFrame:
    """Return each cell's prefix shingles that also occur in other cells, with `n_cells` and a per-shingle aggregate."""
    prefix_expr = "array_distinct(flatten(transform(members, member -> slice(member.shared, 1, member.n_rarest))))"
    postings = cells.selectExpr(
        "cell",
        "root",
        "parts",
        "size(members) AS n_members",
        f"explode({prefix_expr}) AS shingle",
    )
    return with_group_aggregates(
        postings, "shingle", ["cell"], F.count("*").alias("n_cells"), shingle_agg
    ).filter("n_cells > 1")


def _find_hub_pairs(cells: DataFrame) -> DataFrame:
    """Pair each cell with one hub: the largest cell that contains its most widely shared prefix shingle."""
    postings = _build_postings(
        cells, F.expr("max(struct(n_members, cell)).cell AS hub")
    )
    return (
        postings.groupBy("cell")
        .agg(F.expr("max(struct(n_cells, hub)).hub AS other"))
        .filter("cell <> other")
    )


def _find_candidate_pairs(cells: DataFrame) -> DataFrame:
    """Return the cell pairs that share a prefix shingle and are not known to be connected.

    Cells in a shingle's largest component are left out of the probe side, so pairs among them are never generated.
    """
    postings = checkpoint_and_free_shuffles(
        _build_postings(
            cells, F.expr("max(nvl2(root, struct(parts, root), NULL)).root AS largest")
        )
    )
    probe_postings = postings.filter("root IS NULL OR root <> largest")
    other_postings = postings.selectExpr(
        "shingle", "cell AS other", "root AS other_root"
    )
    joined = salted_join(probe_postings, other_postings, "shingle", ["cell"], "inner")
    unconnected = joined.filter("cell <> other AND (root = other_root) IS NOT TRUE")
    return unconnected.selectExpr(
        "least(cell, other) AS cell", "greatest(cell, other) AS other"
    ).distinct()


def _links(cells: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Find links across the `pairs` (`cell`, `other`), and within each cell that is not known to be connected."""
    distribute_package(cells.sparkSession)
    pairs = checkpoint_and_free_shuffles(pairs)
    indexed = salted_join(
        pairs, cells.selectExpr("cell", "members AS indexed"), "cell", ["other"]
    )
    queries = salted_join(
        pairs,
        cells.selectExpr("cell AS other", "members AS queries"),
        "other",
        ["cell"],
    )
    cross_cell = indexed.join(queries, ["cell", "other"]).select("indexed", "queries")
    within_cell = cells.filter("root IS NULL AND size(members) > 1").selectExpr(
        "members AS indexed"
    )
    comparisons = cross_cell.unionByName(within_cell, allowMissingColumns=True)
    return checkpoint_and_free_shuffles(
        comparisons.mapInArrow(partial(_search_batches, percent), LINKS_SCHEMA)
    )


class _Cell(NamedTuple):
    twins: pa.Array
    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> "_Cell":
        shingles, bounds = arrays.flatten_lists(members.field("shared"))
        numeric_fields = [
            members.field(name).to_numpy() for name in ("node", "copies", "n_shingles")
        ]
        return cls(members.field("twins"), *numeric_fields, shingles.to_numpy(), bounds)


def _search_batches(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = []
        for indexed, queries in zip(batch["indexed"], batch["queries"]):
            cell = _Cell.of(indexed.values)
            results.append(
                _search_cell_pair(
                    percent,
                    cell,
                    _Cell.of(queries.values) if queries.is_valid else cell,
                )
            )
        yield pa.concat_batches(results)


def _search_cell_pair(percent: int, indexed: _Cell, queries: _Cell) -> pa.RecordBatch:
    """Return the link count and smallest reachable node id for each set with links between the two cells."""
    cells = [indexed] if queries is indexed else [indexed, queries]
    nodes = np.concatenate([cell.nodes for cell in cells])
    n_links = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    query_offset = len(nodes) - len(queries.nodes)
    inverted_index = InvertedLists(indexed.shingles, indexed.bounds)
    min_overlaps_with_smallest = ceil_percent(
        percent, queries.sizes + indexed.sizes.min(), 100 + percent
    )
    min_overlaps = np.maximum(
        ceil_percent(percent, queries.sizes), min_overlaps_with_smallest
    )
    for query in range(queries is indexed, len(queries.nodes)):
        shingles = queries.shingles[queries.bounds[query] : queries.bounds[query + 1]]
        hits, overlaps = inverted_index.search(
            shingles,
            int(min_overlaps[query]),
            query if queries is indexed else query_offset,
        )
        hits = hits[
            100 * overlaps
            >= percent * (queries.sizes[query] + indexed.sizes[hits] - overlaps)
        ]
        n_links[hits] += queries.copies[query]
        n_links[query_offset + query] += indexed.copies[hits].sum()
        linked_roots = np.append(roots[hits], roots[query_offset + query])
        roots[np.isin(roots, linked_roots[linked_roots > linked_roots.min()])] = (
            linked_roots.min()
        )
    set_keys = pa.concat_arrays([cell.twins for cell in cells])
    return pa.record_batch(
        {"twins": set_keys, "node": nodes, "other": roots, "n_links": n_links}
    ).filter(n_links > 0)
