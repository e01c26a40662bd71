"""A SentencePiece model as a weighted finite-state transducer from characters to piece ids, in the tropical semiring.

It is the composition of three transducers.

- The *normalizer* applies the model's character map, collapses repeated spaces if the model enables it, replaces the
  space marker with a space, and adds the dummy prefix. It is deterministic and unweighted, so it runs on whole batches.
- The *lexicon* is the closure of a trie of the pieces, with a byte fallback arc for each character that is not itself
  a piece.
- The *grammar* assigns a weight to a piece given the previous one. For a unigram model this is the negated score. BPE
  scores are merge priorities, so summing them would not reproduce the model's ids. However, the BPE output is the
  unique segmentation in which no merge would cross the boundary between adjacent pieces (Berglund and van der Merwe,
  2023), so such pairs get weight 0 and all others get infinity.

Composition with an input is lazy: `shortest_path` visits only the states that the input reaches.
"""

import math
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthbook.errors import ConfigError
from hearthbook.llm import arrays
from hearthbook.llm.character_map import CharacterMap
from hearthbook.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from hearthbook.llm.words import TokenCache

# In a unigram model, an unknown character costs this much more than the rarest piece.
UNKNOWN_PENALTY = 10.0
# The grammar's state at the start and after a fallback arc.
NO_PIECE = -1
# The label of the arc that leaves a trie state and emits its piece.
EMIT = ""


class UnigramGrammar:
    def __init__(self, model: PieceModel) -> None:
        self._costs = [-piece.score for piece in model.pieces]
        self.fallback_weight = max(self._costs) + UNKNOWN_PENALTY

    def weight(self, previous_id: int, piece_id: int) -> float:
        return self._costs[piece_id]


class MergeGrammar:
    """Accepts the piece sequences that BPE produces. Each prefix of a text has exactly one such sequence."""

    fallback_weight = 0.0

    def __init__(self, model: PieceModel) -> None:
        ids = {
            piece.text: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == PieceType.NORMAL
        }
        self._ranks = {
            text: -model.pieces[piece_id].score for text, piece_id in ids.items()
        }
        # (text, merge rank, left id, right id) for each piece reachable by merging.
        self._origins: list[tuple[str, float, int, int] | None] = [None] * len(
            model.pieces
        )
        for text, piece_id in ids.items():
            if len(text) == 1:
                self._origins[piece_id] = (text, -math.inf, NO_PIECE, NO_PIECE)
            elif not ids.keys() >= set(text):
                raise ConfigError(
                    f"the piece {text!r} has a character that is no piece"
                )
            elif merge_pair := self._last_merge(text):
                self._origins[piece_id] = (
                    text,
                    self._ranks[text],
                    ids[merge_pair[0]],
                    ids[merge_pair[1]],
                )

    def _last_merge(self, text: str) -> list[str] | None:
        """Return the final pair that BPE merges into `text` (lowest rank, then leftmost), or None if unreachable."""
        parts, previous_rank = list(text), -math.inf
        while True:
            rank, i = min(
                (self._ranks.get(a + b, math.inf), i)
                for i, (a, b) in enumerate(pairwise(parts))
            )
            if rank == math.inf:
                return None
            if rank < previous_rank:
                raise ConfigError(
                    f"a part of the piece {text!r} ranks before one of its own parts"
                )
            if len(parts) == 2:
                return parts
            parts[i : i + 2], previous_rank = [parts[i] + parts[i + 1]], rank

    def weight(self, previous_id: int, piece_id: int) -> float:
        """Return 0 if BPE can emit the two pieces in sequence, and infinity otherwise.

        Undoes the merges at the boundary, latest first, and checks whether a merge across it would have taken priority.
        """
        origins, ranks = self._origins, self._ranks
        if (right := origins[piece_id]) is None:
            return math.inf
        if previous_id == NO_PIECE:
            return 0.0
        left = origins[previous_id]
        left_parent_rank = math.inf
        right_parent_rank = math.inf
        while True:
            boundary_rank = ranks.get(left[0] + right[0], math.inf)
            if boundary_rank < left_parent_rank and boundary_rank <= right_parent_rank:
                return math.inf
            if left[1] > right[1]:
                left_parent_rank, left = left[1], origins[left[3]]
            elif right[2] != NO_PIECE:
                right_parent_rank = right[1]
                right = origins[right[2]]
            else:
                return 0.0


class Transducer:
    """A compiled SentencePiece model. It is built once and uses a few megabytes of memory."""

    def __init__(self, model: PieceModel) -> None:
        self._dummy_prefix = model.dummy_prefix
        self._squeeze_spaces = model.squeeze_spaces
        self._character_map = (
            CharacterMap.parse(model.character_map) if model.character_map else None
        )
        self._grammar = MergeGrammar(model) if model.is_bpe else UnigramGrammar(model)
        self._trie: dict = {}
        # Byte pairs that can be adjacent within a piece or character. Any other pair is a piece boundary on every path.
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        self._byte_ids = {}
        self._unknown = NO_PIECE
        surfaces = []
        for piece_id, (text, _, piece_type) in enumerate(model.pieces):
            surface = b""
            if piece_type == PieceType.NORMAL:
                surface, state = text.encode(), self._trie
                for character in text:
                    state = state.setdefault(character, {})
                state[EMIT] = piece_id
                self._joined[list(surface[:-1]), list(surface[1:])] = True
            elif piece_type == PieceType.BYTE:
                surface = bytes.fromhex(text[3:5])
                self._byte_ids[surface[0]] = piece_id
            elif piece_type == PieceType.UNKNOWN:
                surface = model.unknown_surface.encode()
                self._unknown = piece_id
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._spaced = np.array(
            [
                piece_type == PieceType.NORMAL and text.startswith(" ")
                for text, _, piece_type in model.pieces
            ]
        )
        surface_lengths = np.array([*map(len, surfaces)])
        self._shown_first = surface_lengths > (self._spaced & model.squeeze_spaces)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as piece ids, splitting at guaranteed piece boundaries to search each distinct segment once."""
        data, text_offsets = arrays.flatten_bytes(self._normalize(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined.take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = self._memo.ids(
            arrays.to_string_array(data, segment_offsets).dictionary_encode()
        )
        offsets = id_offsets[np.searchsorted(segment_offsets, text_offsets)]
        if self._byte_ids:
            return arrays.lists(ids, offsets)
        # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
        keep_mask = np.append((ids != self._unknown) | (ids != np.roll(ids, 1)), True)
        keep_mask[offsets] = True
        return arrays.lists(
            ids[keep_mask[:-1]], arrays.lengths_to_bounds(keep_mask)[offsets]
        )

    def shortest_path(self, text: str) -> list[int]:
        """Compose a normalized text with the lexicon and the grammar, and return the ids on the minimum-weight path.

        The states are the positions of the text, in topological order. Keeping only the best arc into each is exact:
        unigram weights ignore the previous piece, and under BPE only one arc into a position has a finite weight.
        """
        length = len(text)
        trie = self._trie
        weight = self._grammar.weight
        distances = [0.0] + [math.inf] * length
        backpointers = [0] * (length + 1)
        piece_ids = [NO_PIECE] * (length + 1)
        for start in range(length):
            distance = distances[start]
            previous_id = piece_ids[start]
            end = start + 1
            state = trie.get(text[start])
            if (
                state is None or EMIT not in state
            ) and distance + self._grammar.fallback_weight < distances[end]:
                distances[end], backpointers[end], piece_ids[end] = (
                    distance + self._grammar.fallback_weight,
                    start,
                    NO_PIECE,
                )
            while state is not None:
                if EMIT in state and distance < distances[end]:
                    new_distance = distance + weight(previous_id, state[EMIT])
                    if new_distance < distances[end]:
                        distances[end], backpointers[end], piece_ids[end] = (
                            new_distance,
                            start,
                            state[EMIT],
                        )
                state = state.get(text[end]) if end < length else None
                end = end + 1
        ids, end = [], length
        while end:
            ids += (
                [piece_ids[end]]
                if piece_ids[end] != NO_PIECE
                else reversed(self._fallback(text[end - 1]))
            )
            end = backpointers[end]
        return ids[::-1]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode ids with the deterministic inverse transducer. Null and out-of-range ids map to the unknown piece."""
        ids, offsets = arrays.flatten_lists(id_lists)
        ids = ids.fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, byte_offsets = arrays.flatten_bytes(self._surfaces.take(ids))
        # Strip the dummy prefix, which is the leading space of the first piece that produces output.
        visible_indices = np.flatnonzero(np.append(self._shown_first[ids], True))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        has_prefix = np.append(self._spaced[ids], False)[first_visible] & (
            self._dummy_prefix or self._squeeze_spaces
        )
        byte_ranges = zip(
            (byte_offsets[first_visible] + has_prefix).tolist(),
            byte_offsets[offsets[1:]].tolist(),
        )
        return pa.array(
            [str(data[start:end], errors="replace") for start, end in byte_ranges],
            pa.string(),
        )

    @cached_property
    def _memo(self) -> TokenCache:
        return TokenCache(
            lambda segments: map(self.shortest_path, segments), capacity=96 * 2**20
        )

    def _normalize(self, texts: pa.Array) -> pa.Array:
        input_texts = texts.cast(pa.string())
        texts = (
            self._character_map.apply(input_texts)
            if self._character_map
            else input_texts
        )
        if self._squeeze_spaces:
            trimmed = pc.utf8_rtrim(pc.ascii_ltrim(texts, " "), f" {SPACE_MARK}")
            input_texts = texts = pc.replace_substring_regex(trimmed, "  +", " ")
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._dummy_prefix:
            texts = pc.if_else(
                pc.equal(input_texts, ""),
                texts,
                pc.binary_replace_slice(texts, 0, 0, " "),
            )
        return texts

    def _fallback(self, character: str) -> list[int]:
        return (
            [self._byte_ids[byte] for byte in character.encode()]
            if self._byte_ids
            else [self._unknown]
        )
