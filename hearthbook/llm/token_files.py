"""Write and read a corpus as a single compressed stream of token ids, ordered by `doc_id`.

The stream is split into *shards*, one per task, and each shard into *segments* of whole documents. A segment's ids are
range coded in checksummed blocks (see `range_coder`). The data is stored in two Parquet tables, so that Spark handles
committing the files, splitting them for reads, and skipping segments outside a `doc_id` range:

- `segments`, with schema `SEGMENTS_SCHEMA`. `offset` is the number of ids that precede a segment within its shard.
- `shards`, with each shard's `start` offset in the stream. It is written last and marks the output as complete.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthbook.errors import ConfigError, InputError
from hearthbook.llm import arrays
from hearthbook.llm.byte_tokens import ByteLevelTokenizer, ByteTokenizer
from hearthbook.llm.columns import text_or_empty
from hearthbook.llm.context_model import MAX_IDS_PER_BLOCK, MAX_ALPHABET
from hearthbook.llm.range_coder import MAX_LANES, decode_blocks, encode_blocks
from hearthbook.llm.vocabularies import BYTE_LEVEL_BPE, get_tokenizer_path
from hearthbook.operators.ranking import sort_rows
from hearthbook.sources.files import Location
from hearthbook.workspace import distribute_package

SEGMENTS_SCHEMA = (
    "shard int, offset long, n_ids long, first_doc_id long, last_doc_id long, doc_ids array<long>, "
    "lengths array<long>, alphabet int, blocks array<binary>"
)
SHARDS_SCHEMA = "shard int, n_ids long, start long"
# Approximate bytes of input text per segment.
SEGMENT_BYTES = 2**18
# Blocks are already compressed, and each read task holds one row group in memory.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
}


def write_tokens(
    docs: DataFrame,
    folder: Location,
    end_id: int,
    tokenizer: str | Path | None = None,
    special_tokens: bool = True,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the ids to a new folder.

    `tokenizer` is a byte-level BPE file from the tokenizers library (default: the one in TOKENIZER_DIR). It adds no
    special tokens. As in that library, special token strings in a text map to their ids unless `special_tokens` is False.

    A null text is treated as empty and produces only `end_id`. Rows with a null id are written last, and rows with
    duplicate ids are all written, ordered by text hash. Empty input gives an empty stream. Other columns are ignored.
    Task retries do not duplicate output.
    """
    spark = docs.sparkSession
    encoder = ByteLevelTokenizer(
        tokenizer or get_tokenizer_path(BYTE_LEVEL_BPE), special_tokens
    )
    alphabet = max(len(encoder.sizes), end_id + 1)
    if end_id < 0 or alphabet > MAX_ALPHABET:
        raise ConfigError(f"token ids lie between 0 and {MAX_ALPHABET - 1}")
    distribute_package(spark)
    schema = to_arrow_schema(StructType.fromDDL(SEGMENTS_SCHEMA))
    encode_partition = partial(
        _encode_shard, spark.sparkContext.broadcast(encoder), end_id, alphabet, schema
    )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_df = sort_rows(texts, [F.asc_nulls_last("doc_id"), F.xxhash64("text")])
    segments = sorted_df.withColumn("shard", F.spark_partition_id()).mapInArrow(
        encode_partition, SEGMENTS_SCHEMA
    )
    segments.write.options(**_PARQUET_OPTIONS).parquet((folder / "segments").path)

    # There is one shard per task, so the size of this unpartitioned window is bounded by the partition count.
    shard_sizes = (
        _read_table(folder, "segments", SEGMENTS_SCHEMA)
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    start = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shard_sizes.withColumn("start", start).write.parquet((folder / "shards").path)


def read_tokens(
    folder: Location,
    doc_ids: tuple[int, int] | None = None,
    packed: bool = False,
    strict: bool = True,
) -> DataFrame:
    """Decode all documents, or only those in the inclusive range `doc_ids`.

    Returns `doc_id`, `start` (offset in the stream), `n_tokens` and `token_ids`, including the end id. If `packed`,
    `token_ids` is a binary value of little-endian unsigned 32-bit integers instead of an array.

    If `strict`, a corrupt block fails the job. Otherwise, documents that overlap the block get null `token_ids`.
    """
    distribute_package(folder.spark)
    shards = _read_table(folder, "shards", SHARDS_SCHEMA)
    segments = _read_table(folder, "segments", SEGMENTS_SCHEMA)
    if doc_ids:
        segments = segments.where(
            (F.col("last_doc_id") >= doc_ids[0]) & (F.col("first_doc_id") <= doc_ids[1])
        )
    joined_df = segments.join(F.broadcast(shards.drop("n_ids")), "shard")
    output_schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    docs = joined_df.mapInArrow(
        partial(
            _decode_segments,
            to_arrow_schema(StructType.fromDDL(output_schema)),
            packed,
            strict,
        ),
        output_schema,
    )
    return docs.where(F.col("doc_id").between(*doc_ids)) if doc_ids else docs


def _read_table(folder: Location, name: str, schema: str) -> DataFrame:
    (folder / name / "_SUCCESS").required()
    return folder.spark.read.schema(schema).parquet((folder / name).path)


def _encode_shard(
    tokenizer: Broadcast,
    end_id: int,
    alphabet: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for group in _batch_segments(_build_segments(tokenizer.value, end_id, batches)):
        encoded = iter(
            encode_blocks(
                [block for segment in group for block in segment["blocks"]], alphabet
            )
        )
        rows = [
            segment
            | {
                "alphabet": alphabet,
                "blocks": list(islice(encoded, len(segment["blocks"]))),
            }
            for segment in group
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _build_segments(
    tokenizer: ByteTokenizer, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Tokenize one shard and yield its segments, with their blocks still uncompressed."""
    offset = 0
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in arrays.chunk_slices(batch["text"], SEGMENT_BYTES)
    ):
        ids, bounds = tokenizer.encode(docs["text"])
        ids = np.insert(ids.astype(np.int32), bounds[1:], end_id)
        yield {
            "shard": docs["shard"][0].as_py(),
            "offset": offset,
            "n_ids": len(ids),
            "first_doc_id": pc.min(docs["doc_id"]).as_py(),
            "last_doc_id": pc.max(docs["doc_id"]).as_py(),
            "doc_ids": docs["doc_id"].to_pylist(),
            "lengths": np.diff(bounds) + 1,
            "blocks": np.split(
                ids, range(MAX_IDS_PER_BLOCK, len(ids), MAX_IDS_PER_BLOCK)
            ),
        }
        offset += len(ids)


def _batch_segments(segments: Iterable[dict]) -> Iterator[list[dict]]:
    """Group consecutive segments into batches of up to `MAX_LANES` blocks. A larger segment gets its own batch."""
    group, n_blocks = [], 0
    for segment in segments:
        if group and n_blocks + len(segment["blocks"]) > MAX_LANES:
            yield group
            group, n_blocks = [], 0
        group.append(segment)
        n_blocks += len(segment["blocks"])
    if group:
        yield group


def _decode_segments(
    schema: pa.Schema, packed: bool, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group in _batch_segments(
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        decoded = iter(
            decode_blocks(
                [block for segment in group for block in segment["blocks"]],
                group[0]["alphabet"],
            )
        )
        for segment in group:
            ids, bounds, is_corrupt = _assemble_documents(
                segment["lengths"], list(islice(decoded, len(segment["blocks"])))
            )
            if strict and is_corrupt.any():
                raise InputError(
                    f"a block of document {segment['doc_ids'][is_corrupt.argmax()]} is damaged or missing"
                )
            token_ids = (
                arrays.to_binary_array(ids, bounds)
                if packed
                else arrays.lists(ids, bounds)
            )
            starts = segment["start"] + segment["offset"] + bounds[:-1]
            columns = [
                segment["doc_ids"],
                starts,
                segment["lengths"],
                pc.if_else(is_corrupt, None, token_ids),
            ]
            yield pa.record_batch(columns, schema.names).cast(schema)


def _assemble_documents(
    lengths: list[int], blocks: list[np.ndarray | None]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a segment's ids, its document bounds, and a mask of the documents with a missing or corrupt block."""
    bounds = arrays.lengths_to_bounds(lengths)
    ids = np.zeros(bounds[-1], "<i4")
    block_views = np.split(ids, range(MAX_IDS_PER_BLOCK, len(ids), MAX_IDS_PER_BLOCK))
    is_missing = np.ones(len(block_views), bool)
    for index, (view, block) in enumerate(zip(block_views, blocks)):
        if (
            block is not None
            and len(block) == len(view)
            and len(blocks) == len(block_views)
        ):
            view[:], is_missing[index] = block, False
    cumulative_missing = arrays.lengths_to_bounds(is_missing)
    return (
        ids,
        bounds,
        cumulative_missing[(bounds[1:] - 1) // MAX_IDS_PER_BLOCK + 1]
        > cumulative_missing[bounds[:-1] // MAX_IDS_PER_BLOCK],
    )
