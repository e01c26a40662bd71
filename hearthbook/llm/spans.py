"""Column expressions over arrays of spans, which are structs with a `start` and an exclusive `end`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<start: int, end: int>>"
# Indexing UTF-8 by code point requires a linear scan, so texts are first split into blocks of this many code points.
TEXT_BLOCK_SIZE = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` only once, no matter how often the lambdas inside `body` reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them in sorted order.

    Starts and ends are sorted independently; there is a gap wherever a start is greater than the previous end.
    """

    def merge_sorted(bounds: Column) -> Column:
        starts = F.filter(
            bounds["start"],
            lambda start, i: (i == 0) | (start > F.get(bounds["end"], i - 1)),
        )
        ends = F.filter(
            bounds["end"],
            lambda end, i: F.coalesce(F.get(bounds["start"], i + 1) > end, F.lit(True)),
        )
        return F.zip_with(starts, ends, span)

    return _let(
        span(F.sort_array(spans["start"]), F.sort_array(spans["end"])), merge_sorted
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each contiguous range of code points covered by `spans` with `replacement`, in time linear in the text."""

    def extract_gaps(merged: Column, blocks: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), merged["end"])
        ends = F.concat(merged["start"], F.array(F.length(text)))
        return F.zip_with(
            starts, ends, lambda start, end: _substring_from_blocks(blocks, start, end)
        )

    text_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{TEXT_BLOCK_SIZE}}}"), 0)
    gaps = _let(
        merge_spans(spans),
        lambda merged: _let(text_blocks, lambda blocks: extract_gaps(merged, blocks)),
    )
    return F.when(F.size(spans) > 0, F.array_join(gaps, replacement)).otherwise(text)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return the code points in [`start`, `end`) of a text that was split into `blocks`."""
    first_block = F.floor(start / TEXT_BLOCK_SIZE)
    covering_blocks = F.slice(
        blocks, first_block + 1, F.ceil(end / TEXT_BLOCK_SIZE) - first_block
    )
    return F.substring(
        F.array_join(covering_blocks, ""), start % TEXT_BLOCK_SIZE + 1, end - start
    )
