"""Block-wise arithmetic coding of token ids, driven by the predictions of a `ContextMixture`.

The model and coder are reset for every block, so blocks decode independently and corruption affects only one block.
This also allows vectorizing the coder across thousands of blocks, with one lane per block.

Block layout: the id count (2 bytes), the CRC-32 of the ids as unsigned 32-bit integers (4 bytes), then the encoded
payload as 32-bit words. All values are little-endian.
"""

import struct
import zlib
from collections import defaultdict
from collections.abc import Sequence
from itertools import batched

import numpy as np

from hearthbook.errors import ConfigError, InputError
from hearthbook.llm.arrays import lengths_to_bounds, ranges
from hearthbook.llm.context_model import (
    MAX_IDS_PER_BLOCK,
    MAX_ALPHABET,
    TOTAL_FREQUENCY,
    TOTAL_BITS,
    ContextMixture,
)

# Blocks per vectorized batch (about 200 MB). A power of two would cause CPU cache conflicts between their tables.
MAX_LANES = 2000
HEADER = struct.Struct("<HI")

# The coder's interval has 62 bits. Once it is narrower than `_FLOOR`, the top 32 bits are final except for a carry.
_WORD_BITS, _KEPT_BITS = 32, 30
_FLOOR = 1 << _KEPT_BITS
_WHOLE = 1 << _WORD_BITS + _KEPT_BITS


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))


def encode_blocks(blocks: Sequence[np.ndarray], alphabet_size: int) -> list[bytes]:
    """Encode blocks of 1 to `MAX_IDS_PER_BLOCK` ids, all below `alphabet_size`. Each block is encoded independently."""
    if not 0 < alphabet_size <= MAX_ALPHABET:
        raise ConfigError(f"an alphabet has 1 to {MAX_ALPHABET} ids")
    if not all(
        0 < len(block) <= MAX_IDS_PER_BLOCK
        and 0 <= block.min()
        and block.max() < alphabet_size
        for block in blocks
    ):
        raise InputError(
            f"a block has 1 to {MAX_IDS_PER_BLOCK} ids, all below {alphabet_size}"
        )
    return [
        encoded
        for batch in batched(blocks, MAX_LANES)
        for encoded in _encode(batch, alphabet_size)
    ]


def decode_blocks(
    blocks: Sequence[bytes], alphabet_size: int
) -> list[np.ndarray | None]:
    """Decode the ids of each block, returning None for blocks that are truncated or fail the checksum."""
    return [
        ids
        for batch in batched(blocks, MAX_LANES)
        for ids in _decode_batch(batch, alphabet_size)
    ]


def _encode(blocks: Sequence[np.ndarray], alphabet_size: int) -> list[bytes]:
    ids = np.zeros((len(blocks), max(map(len, blocks))), np.int32)
    lanes_ending_at = defaultdict(list)
    for lane, block in enumerate(blocks):
        ids[lane, : len(block)] = block
        lanes_ending_at[len(block) - 1].append(lane)
    model = ContextMixture(ids := _tiled_transpose(ids), alphabet_size, known=True)
    low = np.zeros(len(blocks), np.int64)
    width = np.full(len(blocks), _WHOLE)
    lane_starts = np.arange(len(blocks)) * (len(ids) + 2)
    words = np.empty(ids.size + 2 * len(blocks), np.int64)
    cursors = lane_starts.copy()
    lane_ends = lane_starts.copy()

    for position in range(len(ids)):
        model.predict(position)
        (start, size), step = model.interval(), width >> TOTAL_BITS
        low += step * start
        width = step * size
        renorm_lanes = np.flatnonzero(width < _FLOOR)
        renorm_low = low[renorm_lanes]
        write_pos = cursors[renorm_lanes]
        words[write_pos], cursors[renorm_lanes] = (
            renorm_low >> _KEPT_BITS,
            write_pos + 1,
        )
        low[renorm_lanes] = (renorm_low & _FLOOR - 1) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
        if finished := lanes_ending_at.get(position):
            # Flush: one zero-padded word identifies a point in the final interval. The lane's later output is discarded.
            words[cursors[finished]], low[finished] = (
                low[finished] + _FLOOR - 1
            ) >> _KEPT_BITS, 0
            lane_ends[finished] = cursors[finished] = cursors[finished] + 1

    payloads = np.split(
        _propagate_carries(words[ranges(lane_starts, lane_ends - lane_starts)]),
        np.cumsum(lane_ends - lane_starts)[:-1],
    )
    return [
        HEADER.pack(len(block), checksum(block)) + payload.tobytes()
        for block, payload in zip(blocks, payloads)
    ]


def _propagate_carries(words: np.ndarray) -> np.ndarray:
    """Carry each word's overflow into the previous word. The first word of a block never overflows."""
    while (carries := words >> _WORD_BITS).any():
        words -= carries << _WORD_BITS
        words[:-1] += carries[1:]
    return words.astype("<u4")


def _decode_batch(
    blocks: Sequence[bytes], alphabet_size: int
) -> list[np.ndarray | None]:
    lengths, checksums, payloads = zip(*map(_parse_block, blocks))
    stream = np.frombuffer(
        b"".join(payload + bytes(8) for payload in payloads), "<u4"
    ).astype(np.int64)
    windows = stream[:-1] << _KEPT_BITS | stream[1:] >> _WORD_BITS - _KEPT_BITS
    cursors = lengths_to_bounds([len(payload) // 4 + 2 for payload in payloads])[:-1]
    # `offset` is the encoded value relative to the start of the current interval.
    offset = windows[cursors]
    width = np.full(len(blocks), _WHOLE)
    words = windows & (1 << _WORD_BITS) - 1
    model = ContextMixture(
        np.zeros((max(lengths), len(blocks)), np.int32), alphabet_size, known=False
    )

    for position in range(max(lengths)):
        model.predict(position)
        step = width >> TOTAL_BITS
        model.find((offset // step & TOTAL_FREQUENCY - 1).astype(np.int32))
        start, size = model.interval()
        offset -= step * start
        width = step * size
        renorm_lanes = np.flatnonzero(width < _FLOOR)
        cursors[renorm_lanes] = read_pos = cursors[renorm_lanes] + 1
        offset[renorm_lanes] = offset[renorm_lanes] << _WORD_BITS | words.take(
            read_pos, mode="clip"
        )
        width[renorm_lanes] <<= _WORD_BITS

    decoded = (
        row[:length] for row, length in zip(_tiled_transpose(model.ids), lengths)
    )
    return [
        ids if len(ids) and checksum(ids) == expected else None
        for ids, expected in zip(decoded, checksums)
    ]


def _parse_block(block: bytes) -> tuple[int, int, bytes]:
    """Return a block's id count, checksum and payload. A block with an invalid size is treated as empty."""
    payload = block[HEADER.size :]
    if (
        not payload
        or len(payload) % 4
        or HEADER.unpack_from(block)[0] > MAX_IDS_PER_BLOCK
    ):
        return 0, 0, b""
    return *HEADER.unpack_from(block), payload


def _tiled_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in tiles that fit the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 32):
        transposed[:, start : start + 32] = matrix[start : start + 32].T
    return transposed
