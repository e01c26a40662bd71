"""Fill-in-the-middle (FIM) transformation: move a random span to the end of a text to train a model on infilling.

Each text is split at two unit boundaries and reordered as prefix, suffix, middle (`psm`) or suffix, prefix, middle
(`spm`), with a marker before each part (Bavarian et al., 2022). All random choices derive from a hash of the seed and
the `doc_id`, so they are deterministic across retries and repartitioning. No shuffle is required.

Units are never materialized as a list. A Fenwick tree stores unit and code point counts per block of bytes. A tree
descent finds the block containing a split point and its code point offset, and only that block is scanned.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.errors import ConfigError
from hearthbook.llm import arrays
from hearthbook.llm.columns import temp_column_name, text_or_empty
from hearthbook.llm.fenwick import FenwickForest
from hearthbook.llm.words import NON_WHITESPACE, translate_bytes

PLAIN, PSM, SPM = "plain", "psm", "spm"


def _code_point_start_mask(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    is_word_byte = translate_bytes(data, NON_WHITESPACE).view(bool)
    return is_word_byte & ~np.roll(is_word_byte, -1)


# Maps each unit type to a function that flags the last byte of every unit. A word includes its leading whitespace, and
# a line includes its trailing newline. The last byte of a text always ends a unit.
UNIT_BOUNDARY_MASKS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "char": lambda data: np.roll(_code_point_start_mask(data), -1),
    "word": _word_end_mask,
    "line": lambda data: data == ord("\n"),
}


@dataclass(frozen=True)
class InfillConfig:
    """FIM settings: `percent` of texts are split at `unit` boundaries, and `spm_percent` of those use the `spm` format.

    `markers` are the sentinel tokens for the prefix, suffix and middle. `block_bytes` only affects performance.
    """

    unit: str = "word"
    seed: int = 42
    percent: int = 50
    spm_percent: int = 80
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    block_bytes: int = 128

    def __post_init__(self) -> None:
        if self.unit not in UNIT_BOUNDARY_MASKS:
            raise ConfigError(
                f"unknown unit {self.unit!r}; known are {sorted(UNIT_BOUNDARY_MASKS)}"
            )
        if not (
            0 <= self.percent <= 100
            and 0 <= self.spm_percent <= 100
            and self.block_bytes > 0
        ):
            raise ConfigError(
                "percentages lie between 0 and 100, and a block has at least one byte"
            )
        has_nested_markers = any(
            left in right for left, right in permutations(self.markers, 2)
        )
        marker_pairs = product(self.markers, repeat=2)
        if has_nested_markers or any(
            left.endswith(right[:n])
            for left, right in marker_pairs
            for n in range(1, len(right))
        ):
            raise ConfigError(
                "markers that contain or overlap one another could be confused with the text around them"
            )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Apply FIM, adding `n_units`, `form`, `output`, and the prefix and middle lengths in code points.

        When `form` is `plain`, `output` is the original text and `prefix_chars` and `middle_chars` are null. A text
        stays plain if it is not sampled, contains a marker, is null or empty (giving an empty output), or has a null
        id. Rows with the same id get the same random draws. Empty input yields empty output. Other columns pass through
        unless an output column has the same name.
        """
        digest_col = temp_column_name()
        text = text_or_empty()
        hashed_df = docs.withColumn(
            digest_col,
            F.sha2(
                F.concat(F.lit(f"{self.seed}:"), F.col("doc_id").cast("string")), 256
            ),
        )
        split_draw_a, split_draw_b, sample_draw, format_draw = (
            F.conv(F.substring(digest_col, pos, 8), 16, 10) for pos in (1, 9, 17, 25)
        )
        has_marker = F.greatest(
            *[F.contains(text, F.lit(marker)) for marker in self.markers]
        )
        should_split = (
            (sample_draw.cast("long") % 100 < self.percent) & (text != "") & ~has_marker
        )
        fim_format = F.when(
            format_draw.cast("long") % 100 < self.spm_percent, SPM
        ).otherwise(PSM)

        draws = [
            F.coalesce(draw.cast("long"), F.lit(0))
            for draw in (split_draw_a, split_draw_b)
        ]
        split_schema = "n_units long, prefix_chars long, middle_chars long"
        splits_df = arrays.with_arrow_columns(
            hashed_df,
            partial(_locate_split_points, self.unit, self.block_bytes),
            split_schema,
            [text, *draws],
        )
        with_form_df = splits_df.withColumn(
            "form", F.when(should_split, fim_format).otherwise(PLAIN)
        ).drop(digest_col)
        length_cols = {
            name: F.when(F.col("form") != PLAIN, F.col(name))
            for name in ("prefix_chars", "middle_chars")
        }
        return with_form_df.withColumns(
            {"output": self._rearranged(text), **length_cols}
        )

    def _rearranged(self, text: Column) -> Column:
        start = F.col("prefix_chars").cast("int")
        length = F.col("middle_chars").cast("int")
        parts = (
            F.left(text, start),
            F.substr(text, start + length + 1),
            F.substr(text, start + 1, length),
        )
        prefix, suffix, middle = (
            F.concat(F.lit(marker), part) for marker, part in zip(self.markers, parts)
        )
        return (
            F.when(F.col("form") == PSM, F.concat(prefix, suffix, middle))
            .when(F.col("form") == SPM, F.concat(suffix, prefix, middle))
            .otherwise(text)
        )

    def restored(self, output: Column, form: Column) -> Column:
        """Reconstruct the original text from a FIM `output` and its `form`."""

        def extract_between(start_marker: str, end_marker: str) -> Column:
            return F.substring_index(
                F.substring_index(output, end_marker, 1), start_marker, -1
            )

        prefix, suffix, middle = self.markers
        middle_text = F.substring_index(output, middle, -1)
        return (
            F.when(
                form == PSM,
                F.concat(
                    extract_between(prefix, suffix),
                    middle_text,
                    extract_between(suffix, middle),
                ),
            )
            .when(
                form == SPM,
                F.concat(
                    extract_between(prefix, middle),
                    middle_text,
                    extract_between(suffix, prefix),
                ),
            )
            .otherwise(output)
        )


def _locate_split_points(
    unit: str, block_bytes: int, texts: pa.Array, *draws: pa.Array
) -> dict:
    """Count each text's units and convert its two random draws into prefix and middle lengths in code points."""
    data, bounds = arrays.flatten_bytes(texts)
    is_unit_end = UNIT_BOUNDARY_MASKS[unit](data)
    is_char_start = _code_point_start_mask(data)
    is_unit_end[bounds[bounds > 0] - 1] = True

    block_bounds = arrays.lengths_to_bounds(-(-np.diff(bounds) // block_bytes))
    row_indices = arrays.bounds_to_row_indices(block_bounds)
    block_starts = (
        bounds[row_indices]
        + (np.arange(block_bounds[-1]) - block_bounds[row_indices]) * block_bytes
    )
    counts = [
        np.add.reduceat(mask, block_starts, dtype=np.int64)
        for mask in (is_unit_end, is_char_start)
    ]
    trees = FenwickForest(np.column_stack(counts), block_bounds)

    def to_char_offsets(unit_offsets: np.ndarray) -> np.ndarray:
        block_indices, prefix_sums = trees.descend(unit_offsets)
        nonzero_rows = np.flatnonzero(unit_offsets)
        char_offsets = prefix_sums[:, 1]
        byte_indices = (
            bounds[nonzero_rows] + block_indices[nonzero_rows] * block_bytes
        )[:, None] + np.arange(block_bytes)
        unit_ends = is_unit_end.take(byte_indices, mode="clip")
        is_before_split = (
            unit_ends.cumsum(axis=1) - unit_ends
            < (unit_offsets - prefix_sums[:, 0])[nonzero_rows, None]
        )
        char_offsets[nonzero_rows] += (
            is_char_start.take(byte_indices, mode="clip") & is_before_split
        ).sum(axis=1)
        return char_offsets

    n_units = trees.totals()[:, 0]
    middle_start, middle_end = map(
        to_char_offsets,
        np.sort([draw.to_numpy() % (n_units + 1) for draw in draws], axis=0),
    )
    return {
        "n_units": n_units,
        "prefix_chars": middle_start,
        "middle_chars": middle_end - middle_start,
    }
