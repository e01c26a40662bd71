"""A SentencePiece character map: a deterministic transducer that replaces the longest match at each position.

The model file stores it precompiled, as a double-array trie of 32-bit units followed by null-terminated replacement
strings. The trie is traversed from every byte of a batch at once, and nearly all traversals end after a step or two.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hearthbook.llm import arrays

# Bit masks for a trie unit: the label of its incoming edge, the flag for a complete rule, and the rule's value.
_LABEL = 0x800000FF
_HAS_RULE = 0x100
_VALUE = 0x7FFFFFFF


@dataclass(frozen=True)
class CharacterMap:
    units: np.ndarray
    replacements: np.ndarray

    @classmethod
    def parse(cls, content: bytes) -> "CharacterMap":
        trie_end = 4 + int.from_bytes(content[:4], "little")
        return cls(
            np.frombuffer(content[4:trie_end], "<u4").astype(np.int64),
            np.frombuffer(content[trie_end:], np.uint8),
        )

    def apply(self, texts: pa.Array) -> pa.Array:
        """Apply the rules to each text from left to right, leaving unmatched bytes unchanged."""
        data, bounds = arrays.flatten_bytes(texts)
        lengths, replacement_offsets = self._longest_matches(data, bounds)
        starts, last_match_end = [], 0
        for start in np.flatnonzero(lengths).tolist():
            if start >= last_match_end:
                starts.append(start)
                last_match_end = start + lengths[start]

        # Map each input byte to a slice of the concatenated data and replacements: itself, a replacement, or nothing.
        source_offsets = np.arange(len(data))
        sizes = np.ones(len(data), np.int64)
        starts = np.array(starts, np.int64)
        terminators = np.flatnonzero(self.replacements == 0)
        sizes[arrays.ranges(starts, lengths[starts])] = 0
        source_offsets[starts] = len(data) + replacement_offsets[starts]
        sizes[starts] = (
            terminators[np.searchsorted(terminators, replacement_offsets[starts])]
            - replacement_offsets[starts]
        )
        normalized = np.concatenate([data, self.replacements])[
            arrays.ranges(source_offsets, sizes)
        ]
        return arrays.to_string_array(
            normalized, arrays.lengths_to_bounds(sizes)[bounds]
        ).cast(texts.type)

    def _longest_matches(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match starting at each byte (0 if none) and its replacement's offset."""
        lengths, replacement_offsets = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        ends = np.repeat(bounds[1:], np.diff(bounds))
        states = np.full(len(data), _child_offsets(self.units[0]))
        depth = 0
        while len(starts):
            labels, depth = data[starts + depth], depth + 1
            units = self.units[states ^ labels]
            states = states ^ labels ^ _child_offsets(units)
            is_active = units & _LABEL == labels
            matched = np.flatnonzero(is_active & (units & _HAS_RULE > 0))
            lengths[starts[matched]], replacement_offsets[starts[matched]] = (
                depth,
                self.units[states[matched]] & _VALUE,
            )
            is_active &= starts + depth < ends
            starts = starts[is_active]
            ends = ends[is_active]
            states = states[is_active]
        return lengths, replacement_offsets


def _child_offsets(units: np.ndarray) -> np.ndarray:
    """Decode each unit's child offset. If bit 9 is set, the offset in the higher bits is in multiples of 256."""
    return (units >> 10) << ((units & 0x200) >> 6)
