"""Adaptive mixture of order-0, order-1 and order-2 models for next-token prediction, vectorized across blocks.

    P(id) = w0 * P0(id)  +  w1 * [id matches the order-1 prediction]  +  w2 * [id matches the order-2 prediction]

Orders 1 and 2 predict the id that previously followed the last id and the last two ids, respectively.

P0 is a cumulative frequency table with one interval per id: unit-width intervals for ids not yet seen in the block,
followed by intervals for seen ids in proportion to their counts. The probability mass of unseen ids is estimated from
the ids seen exactly once (Good-Turing). Orders 1 and 2 each widen the interval of the id they predict, so a probability
is a sum of three terms and requires no table search.

Each block has separate weights for each *context state*: which orders have a prediction, whether they agree, and
whether the previous id was predicted correctly. An order's weight is the fraction of ids it has accounted for in that
state. Contexts are updated after every id, weights periodically, and the frequency table whenever the number of
processed ids doubles. All arithmetic uses integers, so a decoder reproduces it exactly on any machine.
"""

import numpy as np

from hearthbook.llm.arrays import run_bounds

MAX_IDS_PER_BLOCK = 4096
MAX_ALPHABET = 2**20
# Probabilities are fixed-point fractions of TOTAL_FREQUENCY.
TOTAL_BITS = 28
TOTAL_FREQUENCY = 1 << TOTAL_BITS

RECOUNT_POSITIONS = (16, 32, 64, 128, 256, 512, 1024, 2048)
REWEIGHT_INTERVAL = 256
# The estimated probability of an unseen id is at least 1 / RAREST_NEW.
RAREST_NEW = 32
# A context is a 32-bit hash. Its high bits select a slot, which stores its low bits and a position in the block.
SLOT_BITS, POSITION_BITS = 11, 12
HASH_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)

# Context state bits: order 1 has a prediction, order 2 has a prediction, they agree, the previous id was predicted.
NUM_CONTEXT_STATES = 16
# Outcome bits: order 1 was correct, order 2 was correct.
NUM_OUTCOMES = 4
_FLAG_VALUES = np.array([[1], [2], [4], [8]], np.uint8)
_HAS_PREDICTION = np.array(
    [np.arange(NUM_CONTEXT_STATES) >> order & 1 for order in range(2)]
)[:, :, None]
# Frequency tables are rebuilt in batches of blocks whose combined alphabet size is at most this.
_SCRATCH_IDS = 2**20
_START_SHIFT = MAX_ALPHABET.bit_length() + POSITION_BITS


class ContextMixture:
    """Predicts ids for multiple blocks in lockstep. `ids` has one row per position and one column (*lane*) per block.

    An encoder passes the actual ids and calls `predict` and `interval` for each position. A decoder passes an output
    buffer and calls `find` between the two. Every table stores the lanes of a position or slot contiguously, which
    keeps recent positions and frequent contexts in the CPU cache.
    """

    def __init__(self, ids: np.ndarray, alphabet: int, known: bool) -> None:
        self.ids = ids
        self._alphabet = alphabet
        self._known = known
        n_lanes = ids.shape[1]
        # Order-0 interval start of the id at each position. The extra last row is a sentinel for "no prediction".
        self._starts = np.empty((MAX_IDS_PER_BLOCK + 1, n_lanes), np.int32)
        self._widths = np.empty(ids.shape if known else (1, n_lanes), np.int32)
        warmup = slice(min(len(ids), RECOUNT_POSITIONS[0]))
        self._starts[warmup], self._starts[-1], self._widths[warmup] = (
            ids[warmup],
            -1,
            1,
        )
        # Packed (start, id, count) at each rank of a lane's counted ids. Entry 0 represents all unseen ids.
        self._ranked = np.empty(
            (n_lanes, 1 if known else RECOUNT_POSITIONS[-1] + 1), np.int64
        )
        self._ranked[:, 0] = _pack_entries(alphabet, alphabet, 0)
        self._counted = 0
        self._per_count = np.ones(n_lanes, np.int32)

        self._contexts = np.zeros((2, n_lanes), np.uint32)
        self._slots = np.full(2 * n_lanes << SLOT_BITS, 2**32 - 1, np.uint32)
        self._tallies = np.zeros((NUM_OUTCOMES, NUM_CONTEXT_STATES, n_lanes), np.int64)
        self._pending: list[tuple[np.ndarray, np.ndarray]] = []
        self._flags, self._nowhere = np.zeros((4, n_lanes), bool), np.full_like(
            self._contexts, MAX_IDS_PER_BLOCK
        )

        self._lanes = np.arange(n_lanes, dtype=np.uint32)
        self._n_lanes = np.uint32(n_lanes)
        self._first_slots = np.stack(
            [self._lanes, self._lanes + (n_lanes << SLOT_BITS)]
        )

    def predict(self, position: int) -> None:
        """Look up each block's order-1 and order-2 predictions and select the mixture weights."""
        self._position = position
        if position in RECOUNT_POSITIONS:
            self._recount()
        if position in RECOUNT_POSITIONS or position % REWEIGHT_INTERVAL == 0:
            self._reweigh()
        slots = (
            (self._contexts >> 32 - SLOT_BITS) * self._n_lanes + self._first_slots
        ).astype(np.intp)
        tags = self._contexts << POSITION_BITS
        match_positions = np.minimum(
            self._slots.take(slots, mode="wrap") ^ tags, self._nowhere
        )
        self._slots[slots] = tags | position
        self._predicted = self._starts.take(
            match_positions * self._n_lanes + self._lanes, mode="wrap"
        )
        np.less(match_positions, self._nowhere, out=self._flags[:2])
        np.equal(self._predicted[0], self._predicted[1], out=self._flags[2])
        self._situation = (self._flags.view(np.uint8) * _FLAG_VALUES).sum(
            axis=0, dtype=np.uint8
        )
        weights = self._weights.take(
            self._situation * self._n_lanes + self._lanes, axis=1, mode="wrap"
        )
        self._scale, self._boosts = weights[0], weights[1:]

    def find(self, targets: np.ndarray) -> None:
        """Decode the id whose interval contains each block's target: subtract the boosts, then invert the order-0 CDF."""
        order1_first = self._predicted[0] <= self._predicted[1]
        offsets = targets - self._scale * self._predicted
        offsets[0] -= self._boosts[1] * ~order1_first
        offsets[1] -= self._boosts[0] * order1_first
        boosts_below = np.minimum(
            np.maximum(offsets, np.zeros_like(offsets)), self._boosts
        )
        cum_freqs = (targets - boosts_below[0] - boosts_below[1]) // self._scale
        ranks = (cum_freqs - self._alphabet + self._per_count) // self._per_count
        entries = self._ranked.take(
            self._lanes * self._ranked.shape[1] + ranks.clip(0, self._counted)
        )
        starts = (entries >> _START_SHIFT).astype(np.int32)
        ids = (entries >> POSITION_BITS).astype(np.int32)
        # An unseen id equals its cumulative frequency, which is below its entry's start and id. For a seen id it is not.
        np.minimum(starts, cum_freqs, out=self._starts[self._position])
        np.minimum(ids & 2 * MAX_ALPHABET - 1, cum_freqs, out=self.ids[self._position])
        np.maximum(
            (entries.astype(np.int32) & MAX_IDS_PER_BLOCK - 1) * self._per_count,
            1,
            out=self._widths[0],
        )

    def interval(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval (start, size) of each block's id within `TOTAL_FREQUENCY`, and update the model."""
        start = self._starts[self._position]
        width = self._widths[self._position if self._known else 0]
        hits = self._predicted == start
        boosts_below = self._boosts * (self._predicted < start)
        hit_boosts = self._boosts * hits
        self._pending.append((self._situation, hits))
        np.logical_or(hits[0], hits[1], out=self._flags[3])
        hash_input = self.ids[self._position].view(np.uint32) + 1
        np.multiply(
            self._contexts[0] + hash_input, HASH_MULTIPLIERS[1], out=self._contexts[1]
        )
        np.multiply(hash_input, HASH_MULTIPLIERS[0], out=self._contexts[0])
        return (
            self._scale * start + boosts_below[0] + boosts_below[1],
            self._scale * width + hit_boosts[0] + hit_boosts[1],
        )

    def _reweigh(self) -> None:
        """Allocate `TOTAL_FREQUENCY` by outcome counts. An id predicted by both orders counts half for each."""
        if self._pending:
            states, hits = (
                np.array(part).view(np.uint8) for part in zip(*self._pending)
            )
            bins = (
                states | (hits[:, 0] | hits[:, 1] * 2) * NUM_CONTEXT_STATES
            ) * self._n_lanes + self._lanes
            self._tallies += np.bincount(
                bins.ravel(), minlength=self._tallies.size
            ).reshape(self._tallies.shape)
            self._pending = []
        misses = self._tallies[0]
        single_hits = self._tallies[1:3]
        joint_hits = self._tallies[3]
        hit_scores = (2 * single_hits + joint_hits + 1) * _HAS_PREDICTION
        miss_score = 2 * misses + 4
        total_hit_score = hit_scores.sum(axis=0)
        order0_total = self._alphabet + self._counted * self._per_count
        scale = np.maximum(
            TOTAL_FREQUENCY
            * miss_score
            // ((miss_score + total_hit_score) * order0_total),
            1,
        )
        boosts = (
            (TOTAL_FREQUENCY - scale * order0_total)
            * hit_scores
            // np.maximum(total_hit_score, 1)
        )
        self._weights = np.stack([scale, *boosts]).astype(np.int32).reshape(3, -1)

    def _recount(self) -> None:
        """Rebuild each block's order-0 frequency table from the ids so far, and look up the intervals of known ids."""
        self._counted = n_counted = self._position
        end = min(2 * n_counted, len(self.ids)) if self._known else n_counted
        batch_size = min(len(self._lanes), _SCRATCH_IDS // self._alphabet)
        start_by_key = np.tile(np.arange(self._alphabet, dtype=np.int32), batch_size)
        width_by_key = np.ones_like(start_by_key)
        key_offsets = np.arange(batch_size, dtype=np.int32)[:, None] * self._alphabet
        for first_lane in range(0, len(self._lanes), batch_size):
            lanes = slice(first_lane, first_lane + batch_size)
            keys = self.ids[:end, lanes].copy().T.copy()
            keys += key_offsets[: len(keys)]
            sorted_keys = np.sort(keys[:, :n_counted], axis=1).ravel()
            runs = run_bounds(sorted_keys)
            seen_keys = sorted_keys[runs[:-1]].astype(np.intp)
            counts = np.diff(runs)
            lane_indices = runs[:-1] // n_counted

            unseen_mass = (
                np.maximum(
                    np.bincount(lane_indices, counts == 1).astype(int),
                    n_counted // RAREST_NEW,
                )
                + 1
            )
            self._per_count[lanes] = np.maximum(
                self._alphabet
                * (n_counted + 2 - unseen_mass)
                // (unseen_mass * n_counted),
                1,
            )
            ids = seen_keys - lane_indices * self._alphabet
            width_per_count = self._per_count[lanes][lane_indices]
            start_by_key[seen_keys] = starts = (
                self._alphabet
                + (runs[:-1] - lane_indices * n_counted) * width_per_count
            )
            self._starts[:end, lanes] = start_by_key.take(keys).T
            start_by_key[seen_keys] = ids
            if self._known:
                width_by_key[seen_keys] = counts * width_per_count
                self._widths[n_counted:end, lanes] = width_by_key.take(
                    keys[:, n_counted:]
                ).T
                width_by_key[seen_keys] = 1
            else:
                self._ranked[lanes, 1 : n_counted + 1] = (
                    _pack_entries(starts, ids, counts)
                    .repeat(counts)
                    .reshape(-1, n_counted)
                )


def _pack_entries(
    starts: np.ndarray | int, ids: np.ndarray | int, counts: np.ndarray | int
) -> np.ndarray | int:
    return starts << _START_SHIFT | ids << POSITION_BITS | counts
