"""An adaptive range coder for token ids that mixes order-0, order-1 and order-2 predictions.

Order 0 is the running frequency of each id. Orders 1 and 2 each predict a single id: the usual
successor of the previous one or two ids. The three are mixed linearly, with weights learned from
their past hit rates at the current confidence levels.

Arithmetic coding is sequential, so a block is split into lanes that advance in lockstep, vectorized
with NumPy. The lanes share a model, which is reset for each block. All arithmetic is on integers,
so the encoded data is portable across machines.
"""

import numpy as np

MAX_ALPHABET = 2**19

_IDS_PER_LANE = 512
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_PAIR_SLOTS = 2**17
_WORD = 2**32
_FULL_RANGE = 2**64 - 1
_STRIP_ROWS = 64

# Credit per outcome. Rows: neither, order 1, order 2 or both hit. Columns: order 1, order 2, total.
_CREDIT = np.array([[0, 0, 2], [2, 0, 2], [0, 2, 2], [1, 1, 2]])

# The steps after which the order-0 distribution is recomputed from its counts.
_REFRESH_STEPS = frozenset((1, 4, 16, 64, 256))


def encode_ids(ids: np.ndarray, alphabet_size: int) -> bytes:
    """Compress ids below ``alphabet_size`` into lane lengths, then each lane's 32-bit words."""
    if not len(ids):
        return b""
    if ids.min() < 0 or ids.max() >= alphabet_size:
        raise ValueError(f"ids must lie between 0 and {alphabet_size - 1}")
    lanes, steps = _lane_shape(len(ids))
    padded = np.pad(ids.astype(np.int32, copy=False), (0, lanes * steps - len(ids)))
    model = _Model(lanes, alphabet_size)
    low = np.zeros(lanes, np.uint64)
    width = np.full(lanes, _FULL_RANGE, np.uint64)
    # Each lane emits at most one word per step into its own column, so few rows are touched.
    # A word carries into the previous word at most once. Carries are propagated at the end.
    words = np.zeros((steps + 1) * lanes, np.uint32)
    overflowed = np.zeros(len(words), bool)
    cursor = np.arange(lanes)
    carries = np.zeros(lanes, bool)

    def add_to_low(amount: np.ndarray | np.uint64) -> None:
        np.add(low, amount, out=low)
        np.logical_or(carries, low < amount, out=carries)

    for step_ids in _blocked_transpose(padded.reshape(lanes, steps)):
        start, size = model.interval_then_learn(step_ids)
        width >>= _TOTAL_BITS
        add_to_low(width * start)
        width *= size
        renorm_lanes = (width < _WORD).nonzero()
        offsets = cursor[renorm_lanes]
        renorm_low = low[renorm_lanes]
        words[offsets], overflowed[offsets] = renorm_low >> 32, carries[renorm_lanes]
        carries[renorm_lanes] = False
        cursor[renorm_lanes] = offsets + lanes
        low[renorm_lanes] = renorm_low << 32
        width[renorm_lanes] <<= 32
    # Flush each lane with an in-range value whose low word is zero, so that word needn't be stored.
    add_to_low(np.uint64(_WORD - 1))
    words[cursor], overflowed[cursor] = low >> 32, carries
    lengths = cursor // lanes + 1
    carry_indices = np.flatnonzero(overflowed)
    while len(carry_indices := carry_indices - lanes):
        words[carry_indices] += 1
        carry_indices = carry_indices[words[carry_indices] == 0]
    by_lane = words.reshape(-1, lanes)[: lengths.max()].T
    stream = by_lane[np.arange(lengths.max()) < lengths[:, None]]
    return lengths.astype("<u2").tobytes() + stream.astype("<u4").tobytes()


def decode_ids(payload: bytes, count: int, alphabet_size: int) -> np.ndarray:
    """Decode ``count`` ids from a ``payload`` produced by ``encode_ids``."""
    if not count:
        return np.empty(0, np.int32)
    lanes, steps = _lane_shape(count)
    lengths = np.frombuffer(payload, "<u2", lanes).astype(np.int64)
    ends = np.cumsum(lengths)
    stream = np.insert(np.frombuffer(payload, "<u4", offset=2 * lanes), ends, 0)
    cursor = ends - lengths + np.arange(lanes) + 2
    code = stream[cursor - 2].astype(np.uint64) << 32 | stream[cursor - 1]
    width = np.full(lanes, _FULL_RANGE, np.uint64)
    model = _Model(lanes, alphabet_size)
    ids = np.empty((steps, lanes), np.int32)
    for step_ids in ids:
        width >>= _TOTAL_BITS
        step_ids[:] = model.id_at((code // width).astype(np.int32))
        start, size = model.interval_then_learn(step_ids)
        code -= width * start
        width *= size
        renorm_lanes = (width < _WORD).nonzero()
        offsets = cursor[renorm_lanes]
        code[renorm_lanes] = code[renorm_lanes] << 32 | stream[offsets]
        cursor[renorm_lanes] = offsets + 1
        width[renorm_lanes] <<= 32
    return _blocked_transpose(ids).ravel()[:count]


def _lane_shape(count: int) -> tuple[int, int]:
    lanes = -(-count // _IDS_PER_LANE)
    return lanes, -(-count // lanes)


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in row blocks that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for row in range(0, len(matrix), _STRIP_ROWS):
        result[:, row : row + _STRIP_ROWS] = matrix[row : row + _STRIP_ROWS].T
    return result


def _take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` using NumPy's fastest mode. The indices must be in bounds."""
    return table.take(indices, mode="wrap")


class _Model:
    """The mixture distribution of each lane's next id, in units of 2 ** -_TOTAL_BITS.

    Two-row arrays hold order 1 and order 2. Each context stores four times its predicted id, plus
    a confidence from 0 to 3. Values that fit in a byte use 8-bit arithmetic, and operands share a
    dtype, because NumPy is several times slower on wide or mixed dtypes.
    """

    def __init__(self, lanes: int, alphabet_size: int) -> None:
        if alphabet_size > MAX_ALPHABET:
            raise ValueError(f"at most {MAX_ALPHABET} different ids can be coded")
        self.alphabet, self.step = alphabet_size, 0
        self.counts = np.zeros(alphabet_size, np.int64)
        self.uncounted = []
        self.memory = np.zeros(alphabet_size + _PAIR_SLOTS, np.int32)
        self.contexts = np.repeat([[0], [alphabet_size]], lanes, axis=1)
        self.last_hashed = np.zeros(lanes, np.uint32)
        # Hit counts (neither, order 1, order 2, both) for 4 x 4 confidences x 2 agreement states.
        self.outcomes = np.tile([4, 1, 1, 0], (32, 1))
        self.weights = np.empty((2, lanes), np.uint8)
        self._refresh_frequencies()
        self._predict()

    def id_at(self, mass: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain the given cumulative masses (inverse CDF)."""
        if self.id_by_unit is None:
            ids = np.arange(self.alphabet, dtype=np.min_scalar_type(self.alphabet))
            self.id_by_unit = np.repeat(ids, np.diff(self.below))
        # A prediction's mass lies at the start of its id's interval. Subtract both to get order 0.
        second_is_lower = self.predicted[1] < self.predicted[0]
        follows_other = np.array([second_is_lower, ~second_is_lower]).view(np.uint8)
        consumed_mass = (
            mass - _take_unchecked(self.below, self.predicted) * self.base_weight
        )
        consumed_mass -= _weights_to_mass(self.weights[::-1] * follows_other)
        consumed_mass &= ~(consumed_mass >> 31)
        np.minimum(consumed_mass, _weights_to_mass(self.weights), out=consumed_mass)
        order0_mass = (mass - consumed_mass[0] - consumed_mass[1]).view(np.uint32)
        return _take_unchecked(
            self.id_by_unit, order0_mass // self.base_weight.view(np.uint32)
        )

    def interval_then_learn(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each observed id's interval start and size, and update the model for next step."""
        hit = (self.predicted == ids).view(np.uint8)
        indices = ids.astype(np.intp)
        preceding = self.weights * (self.predicted < ids).view(np.uint8)
        matched = self.weights * hit
        cdf_low = _take_unchecked(self.below, indices)
        cdf_high = _take_unchecked(self.below[1:], indices)
        start = cdf_low * self.base_weight + _weights_to_mass(
            preceding[0] + preceding[1]
        )
        size = (cdf_high - cdf_low) * self.base_weight + _weights_to_mass(
            matched[0] + matched[1]
        )

        self.uncounted.append(ids)
        outcome = self.situation * 4 + hit[1] * 2 + hit[0]
        self.outcomes += np.bincount(outcome, minlength=self.outcomes.size).reshape(
            -1, 4
        )
        # A hit raises the confidence and a miss lowers it; a miss at zero replaces the prediction.
        miss = hit ^ 1
        decrement = miss & (self.confidence > 0).view(np.uint8)
        confidence_delta = (hit & (self.confidence < 3).view(np.uint8)) - decrement
        self.remembered += (ids * 4 - self.remembered) * (miss - decrement).astype(
            np.int32
        )
        self.remembered += confidence_delta.view(np.int8).astype(np.int32)
        self.memory[self.contexts.ravel()] = self.remembered.ravel()
        unsigned_ids = ids.view(np.uint32)
        self.contexts[0] = indices
        self.contexts[1] = (
            self.last_hashed + unsigned_ids & _PAIR_SLOTS - 1
        ) + self.alphabet
        self.last_hashed = unsigned_ids * 40503
        self.step += 1
        if self.step in _REFRESH_STEPS:
            self._refresh_frequencies()
        self._predict()
        return start.astype(np.uint64), size.astype(np.uint64)

    def _refresh_frequencies(self) -> None:
        if self.uncounted:
            self.counts += np.bincount(
                np.concatenate(self.uncounted), minlength=self.alphabet
            )
            self.uncounted.clear()
        smoothed = 64 * self.counts + 1
        remaining_mass = 2**_FREQUENCY_BITS - self.alphabet
        frequencies = 1 + smoothed * remaining_mass // smoothed.sum()
        self.below = np.cumsum(np.insert(frequencies, 0, 0), dtype=np.int32)
        self.id_by_unit = None

    def _predict(self) -> None:
        self.remembered = _take_unchecked(self.memory, self.contexts)
        self.predicted, self.confidence = (
            self.remembered >> 2,
            self.remembered.astype(np.uint8) & 3,
        )
        predictions_agree = (self.predicted[0] == self.predicted[1]).view(np.uint8)
        self.situation = (
            self.confidence[0] * 8 + self.confidence[1] * 2 + predictions_agree
        )
        credit = self.outcomes @ _CREDIT
        weights = (credit[:, :2] * (2**_WEIGHT_BITS - 1) // credit[:, 2:]).astype(
            np.uint8
        )
        # Fetch both weights in one lookup by viewing the two bytes as a uint16.
        packed_weights = _take_unchecked(weights.view("<u2"), self.situation)
        self.weights[0], self.weights[1] = packed_weights, packed_weights >> 8
        self.base_weight = 2**_WEIGHT_BITS - (
            self.weights[0] + self.weights[1]
        ).astype(np.int32)


def _weights_to_mass(weights: np.ndarray) -> np.ndarray:
    return weights.astype(np.int32) << _FREQUENCY_BITS
