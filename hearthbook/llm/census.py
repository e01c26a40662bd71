"""Find the hashes that occur in more than one document, at a scale of one hash per word of the corpus.

Documents are partitioned into blocks of a few megabytes, and the hash range into as many buckets. Each block counts its
hashes locally and sends the packed counts to their buckets as requests. A bucket sums them and responds only for
repeated hashes, so a hash that occurs once is shuffled in one direction only.

An all-to-all shuffle from blocks to buckets would make the row count quadratic in the corpus size, so counts are routed
through a butterfly network. Node ids are written in base `fan_out`, and each *hop* changes one digit to match the
target bucket. Each node merges its input before forwarding it, and responses take the reverse path. No node therefore
sends or receives more than `fan_out` rows, even for a hash present in every block. A 100 TB corpus takes three hops.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthbook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    bounds_to_row_indices,
    lookup_indices,
    run_bounds,
)
from hearthbook.workspace import distribute_package, get_shuffle_partitions

BLOCK_BYTES = 3 * 2**20
MAX_FAN_OUT = 512

Entries = dict[str, np.ndarray]
# Returns `count` and, if the layout includes it, `first` for the given hashes. Non-repeated hashes have count 1.
LookupFn = Callable[[np.ndarray], Entries]

# Fields sent per hash: its `key` within the bucket, a document `count` that saturates at its dtype's maximum, and the
# smallest document id (`first`). 32-bit keys halve the shuffle size, but collisions inflate about 1 in 10,000 counts.
UPPER_COUNT_DTYPES = {"key": np.uint32, "count": np.uint32}
FIRST_DOCUMENT_DTYPES = {"key": np.uint64, "count": np.uint8, "first": np.int64}

_ROUTING_COLUMNS = ("sender", "receiver")
_MERGE_UFUNCS = {"count": np.add, "first": np.minimum}
_SINGLETON_DEFAULTS = {"count": 1, "first": np.iinfo(np.int64).max}


@dataclass(frozen=True)
class ShuffleStage:
    """One hop of the network. A sender's keys are below `fan_out` * `span`, with a range of `span` keys per receiver.

    Rows contain a `sender`, a `receiver` and packed entries. Requests and responses share this schema.
    """

    number: int
    fan_out: int
    span: int
    layout: Mapping[str, type]

    def ask(self, sender: int, entries: Entries) -> pa.Table:
        """Merge a node's entries into requests for the nodes whose ids differ from its own only in this hop's digit."""
        order, bounds, totals = self._totals(entries)
        digits, keys = np.divmod(
            entries["key"][order[bounds[:-1]]], np.uint64(self.span)
        )
        receivers = (
            sender
            + (digits.astype(np.int64) - self._digit(sender))
            * self.fan_out**self.number
        )
        return self._pack(
            totals
            | {"sender": np.full(len(keys), sender), "receiver": receivers, "key": keys}
        )

    def answer(
        self, requests: pa.Table, next_hop_lookup: LookupFn | None = None
    ) -> pa.Table:
        """Return totals for the repeated keys in `requests`, from `next_hop_lookup` if given, else computed locally."""
        entries = self.unpack(requests)
        if next_hop_lookup:
            entries |= next_hop_lookup(entries["key"])
        else:
            order, bounds, totals = self._totals(entries)
            group_ids = np.empty(len(order), np.int64)
            group_ids[order] = bounds_to_row_indices(bounds)
            entries |= {name: values[group_ids] for name, values in totals.items()}
        repeated = np.flatnonzero(entries["count"] > 1)
        return self._pack({name: values[repeated] for name, values in entries.items()})

    def look_up(self, answers: pa.Table, keys: np.ndarray) -> Entries:
        """Look up `keys` in the responses a node received. Missing keys get the singleton defaults."""
        entries = self.unpack(answers)
        response_keys = (
            self._digit(entries["receiver"]).astype(np.uint64) * np.uint64(self.span)
            + entries["key"]
        )
        indices = lookup_indices(keys, response_keys)
        return {
            name: np.append(entries[name], default)[indices]
            for name, default in _SINGLETON_DEFAULTS.items()
            if name in entries
        }

    def unpack(self, rows: pa.Table) -> Entries:
        entry_counts = (
            np.diff(flatten_bytes(rows["key"])[1])
            // np.dtype(self.layout["key"]).itemsize
        )
        routing = {
            name: np.repeat(rows[name].to_numpy(), entry_counts)
            for name in _ROUTING_COLUMNS
        }
        return routing | {
            name: flatten_bytes(rows[name])[0].view(dtype)
            for name, dtype in self.layout.items()
        }

    def _pack(self, entries: Entries) -> pa.Table:
        """Pack each run of entries with the same sender and receiver into one row."""
        bounds = run_bounds(entries["sender"], entries["receiver"])
        entries["count"] = np.minimum(
            entries["count"], np.iinfo(self.layout["count"]).max
        )
        routing = {
            name: entries[name][bounds[:-1]].astype(np.int64)
            for name in _ROUTING_COLUMNS
        }
        payload = {
            name: to_binary_array(entries[name].astype(dtype), bounds)
            for name, dtype in self.layout.items()
        }
        return pa.table(
            routing
            | {name: values.cast(pa.binary()) for name, values in payload.items()}
        )

    def _totals(self, entries: Entries) -> tuple[np.ndarray, np.ndarray, Entries]:
        """Aggregate entries by key. Return the sort order, the group offsets in that order, and the merged values."""
        order = np.argsort(entries["key"])
        bounds = run_bounds(entries["key"][order])
        merged = {
            name: ufunc.reduceat(entries[name][order], bounds[:-1], dtype=np.int64)
            for name, ufunc in _MERGE_UFUNCS.items()
            if name in self.layout
        }
        return order, bounds, merged

    def _digit(self, nodes: np.ndarray | int) -> np.ndarray | int:
        return nodes // self.fan_out**self.number % self.fan_out


@dataclass(frozen=True)
class Census:
    """A distributed hash counter over `blocks` document blocks and at least as many hash buckets."""

    blocks: int
    layout: Mapping[str, type]
    max_fan_out: int = MAX_FAN_OUT

    @classmethod
    def sized_for(cls, docs: DataFrame, layout: Mapping[str, type]) -> "Census":
        total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        return cls(
            max(
                math.ceil(total_bytes / BLOCK_BYTES),
                get_shuffle_partitions(docs.sparkSession),
            ),
            layout,
            MAX_FAN_OUT,
        )

    @cached_property
    def hops(self) -> list[ShuffleStage]:
        """The fewest hops that reach all buckets, with the smallest fan-out. Only the last hop can use 32-bit keys."""
        n_hops = next(n for n in count(1) if self.max_fan_out**n >= self.blocks)
        fan_out = next(n for n in count(1) if n**n_hops >= self.blocks)
        bucket_width = min(
            np.iinfo(self.layout["key"]).max, np.iinfo(np.uint64).max // fan_out**n_hops
        )
        layouts = [*[{**self.layout, "key": np.uint64}] * (n_hops - 1), self.layout]
        return [
            ShuffleStage(n, fan_out, bucket_width * fan_out ** (n_hops - 1 - n), layout)
            for n, layout in enumerate(layouts)
        ]

    def run(
        self,
        rows: DataFrame,
        hash_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        compute_fn: Callable[[pa.Table, LookupFn], Mapping[str, object]],
        schema: str,
    ) -> DataFrame:
        """Count hashes across all blocks, then call `compute_fn` with each block and its lookup to produce `schema`.

        `hash_fn` returns a block's hashes, deduplicated per document, and the `doc_id` of each.
        """
        distribute_package(rows.sparkSession)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        first_hop = self.hops[0]

        def build_requests(block: pa.Table) -> pa.Table:
            hashes, doc_ids = hash_fn(block)
            entries = {
                "key": self.keys(hashes),
                "count": np.ones(len(hashes), np.int8),
                "first": doc_ids,
            }
            return first_hop.ask(block["block"][0].as_py(), entries)

        def compute_output(block: pa.Table, answers: pa.Table) -> pa.Table:
            outputs = compute_fn(
                block, lambda hashes: first_hop.look_up(answers, self.keys(hashes))
            )
            return pa.table({name: outputs[name] for name in arrow_schema.names}).cast(
                arrow_schema
            )

        blocks = rows.withColumn(
            "block", F.pmod(F.xxhash64("doc_id"), F.lit(self.blocks))
        ).groupBy("block")
        answers = self._answers(
            blocks.applyInArrow(build_requests, self._packed), *self.hops
        )
        return blocks.cogroup(answers.groupBy("sender")).applyInArrow(
            compute_output, schema
        )

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes into the key range covered by all buckets."""
        return hashes % np.uint64(self.hops[0].fan_out * self.hops[0].span)

    def _answers(
        self,
        requests: DataFrame,
        hop: ShuffleStage,
        next_hop: ShuffleStage | None = None,
        *remaining_hops: ShuffleStage,
    ) -> DataFrame:
        by_receiver = requests.groupBy("receiver")
        if not next_hop:
            return by_receiver.applyInArrow(
                lambda node_requests: hop.answer(node_requests), self._packed
            )

        def forward_requests(node_requests: pa.Table) -> pa.Table:
            return next_hop.ask(
                node_requests["receiver"][0].as_py(), hop.unpack(node_requests)
            )

        def relay_responses(node_requests: pa.Table, answers: pa.Table) -> pa.Table:
            return hop.answer(
                node_requests, lambda keys: next_hop.look_up(answers, keys)
            )

        answers = self._answers(
            by_receiver.applyInArrow(forward_requests, self._packed),
            next_hop,
            *remaining_hops,
        )
        return by_receiver.cogroup(answers.groupBy("sender")).applyInArrow(
            relay_responses, self._packed
        )

    @property
    def _packed(self) -> str:
        return ", ".join(
            [
                *[f"{name} long" for name in _ROUTING_COLUMNS],
                *[f"{name} binary" for name in self.layout],
            ]
        )
