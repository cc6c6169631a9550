"""Compress token ids with a range coder driven by an adaptive mixture of three context models.

Ids are encoded in blocks. Each block starts with an empty model, so it can be decoded independently:

    n_ids (u32) | vocabulary size (u32) | CRC-32 of the ids as little-endian u32 (u32) | 24-bit words

The probability of the next id is a weighted sum of

- order 0: the frequency of each id in the block so far;
- order 1: the id predicted from the previous id;
- order 2: the id predicted from the previous two ids.

Range coding is sequential, so each block is split into stripes and NumPy vectorizes across them. The
stripes have separate coders, share one model and advance in lockstep. Predictions are updated at every
step. Counts and mixing weights are refitted each time the coded portion of the block doubles. All
values are integers, so decoding is deterministic across machines.
"""

import struct
import zlib

import numpy as np

from stackmine.llm.token_ids import ID_TYPE

MAX_BLOCK_IDS = 1 << 22
MAX_VOCABULARY = 1 << 20

_HEADER, _HEADER_BYTES = "<III", 12
_STRIPE_IDS = 512
# A coder's range stays between _WORD and _WORD**2, and the total frequency never exceeds _WORD.
_WORD_BITS = 24
_WORD = 1 << _WORD_BITS
_ORDER_ZERO_TOTAL = 1 << 19
_MAX_BONUS = 7 << 20
# Caps the weight of one occurrence relative to an unseen id while few ids have been observed.
_MAX_COUNT_WEIGHT = 256
_ORDER_TWO_CONTEXTS = 1 << 17
# Number of stripes sampled to fit the mixing weights, and the fixed-point scale of the credit per id.
_SAMPLED_STRIPES = 256
_CREDIT = 256

# Confidence is a saturating counter (0 to 3): a hit increments it, a miss decrements it. Predictions at 0 are replaced.
_MAX_CONFIDENCE = 3
_N_CONTEXT_STATES = 16


class CorruptBlockError(ValueError):
    """Raised when a block is malformed or its decoded ids do not match its checksum."""


def _floor_div(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    """Floor-divide using floating point, which is faster than integer division and exact below 2 ** 53."""
    return (dividend / divisor).astype(np.int64)


class _ContextModel:
    """Mixture distribution over the next id of each stripe.

    Id ``i`` has a frequency interval that begins at ``starts[i]`` and has width ``sizes[i]``, based on its
    order-0 count. The intervals of the ids predicted by orders 1 and 2 are each widened by a bonus, which
    is that order's mixing weight and depends on the context state (``_situation``): the confidences of the
    two predictions. In two-row arrays, the first row is order 1 and the second is order 2.
    """

    def __init__(self, n_steps: int, n_stripes: int, vocab_size: int):
        self.history = np.empty((n_steps, n_stripes), ID_TYPE)
        self._counts = np.zeros(vocab_size, np.int64)
        # Each entry packs an id with a confidence in the low two bits. Order-2 contexts are stored first.
        self._predictions = np.zeros(_ORDER_TWO_CONTEXTS + vocab_size, np.int32)
        self._contexts = np.zeros((2, n_stripes), np.intp) + [
            [_ORDER_TWO_CONTEXTS],
            [0],
        ]
        self._credits = np.tile(
            [[4 * _CREDIT], [_CREDIT], [_CREDIT]], _N_CONTEXT_STATES
        )
        self._step = self._fitted_at = 0
        self._refit()

    def _refit(self) -> None:
        self._counts += np.bincount(
            self.history[self._fitted_at : self._step].ravel(),
            minlength=len(self._counts),
        )
        self._fitted_at, self._owners = self._step, None
        n_seen = max(self._counts.sum(), _ORDER_ZERO_TOTAL // _MAX_COUNT_WEIGHT)
        self._sizes = (self._counts * _ORDER_ZERO_TOTAL // n_seen + 1).astype(np.int32)
        self._starts, self._total = np.cumsum(
            self._sizes, dtype=np.int32
        ) - self._sizes, int(self._sizes.sum())
        self._weights = np.minimum(
            self._total * self._credits[1:] // self._credits[0], _MAX_BONUS
        ).astype(np.int32)
        self._credits = (self._credits + 1) // 2

    def predict(self) -> np.ndarray:
        """Compute the mixture distribution of the next id and return its total frequency per stripe."""
        if self._step >= max(2 * self._fitted_at, 1):
            self._refit()
        entries = self._predictions.take(self._contexts, mode="clip")
        self._guesses, self._confidences = entries >> 2, entries & 3
        self._situation = (self._confidences[0] << 2 | self._confidences[1]).astype(
            np.intp
        )
        self._bonuses = self._weights.take(self._situation, axis=1, mode="clip")
        return self._bonuses[0] + self._bonuses[1] + self._total

    def locate(self, cum_freq: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains ``cum_freq``, by removing the bonuses and doing an order-0 lookup."""
        if self._owners is None:
            vocab_size = len(self._sizes)
            self._owners = np.repeat(
                np.arange(vocab_size, dtype=np.min_scalar_type(vocab_size)), self._sizes
            )
        starts = self._starts.take(self._guesses, mode="clip")
        starts[1] += self._bonuses[0] * (self._guesses[0] <= self._guesses[1])
        for start, bonus in zip(starts[::-1], self._bonuses[::-1], strict=True):
            cum_freq = np.maximum(cum_freq - bonus, np.minimum(cum_freq, start))
        return self._owners.take(cum_freq, mode="clip").astype(np.int32)

    def accept(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the next ids and return the start and size of their intervals."""
        hits = self._guesses == ids
        shifts = self._bonuses * (self._guesses < ids)
        hit_bonuses = self._bonuses * hits
        base_size = self._sizes.take(index := ids.astype(np.intp), mode="clip")
        start = self._starts.take(index, mode="clip") + shifts[0] + shifts[1]
        size = base_size + hit_bonuses[0] + hit_bonuses[1]

        # Credit each order with its share of the id's probability. Only needed if another refit will run.
        if 2 * self._fitted_at < len(self.history):
            sampled = slice(None, None, -(-len(ids) // _SAMPLED_STRIPES))
            for credits, share in zip(
                self._credits, (base_size, *hit_bonuses), strict=True
            ):
                np.add.at(
                    credits,
                    self._situation[sampled],
                    _floor_div(share[sampled] * _CREDIT, size[sampled]),
                )

        should_replace = self._confidences == 0
        delta = (hits & (self._confidences < _MAX_CONFIDENCE)).view(np.int8) - (
            ~(hits | should_replace)
        ).view(np.int8)
        predicted_ids = self._guesses + (ids - self._guesses) * should_replace
        # When several stripes share a context, the last write wins.
        self._predictions[self._contexts.ravel()] = (
            predicted_ids << 2 | self._confidences + delta
        ).ravel()
        self._contexts[1] = (self._contexts[0] * 40503 + index) & (
            _ORDER_TWO_CONTEXTS - 1
        )
        self._contexts[0] = index + _ORDER_TWO_CONTEXTS
        self.history[self._step] = ids
        self._step += 1
        return start, size


def _stripe_layout(n_ids: int) -> tuple[int, int]:
    """Return ``(n_steps, n_stripes)`` for a block. The last stripe is zero-padded."""
    n_stripes = max(-(-n_ids // _STRIPE_IDS), 1)
    return -(-n_ids // n_stripes), n_stripes


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, ID_TYPE))


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress up to ``MAX_BLOCK_IDS`` ids, each in the range ``[0, vocab_size)``."""
    if (
        len(ids) > MAX_BLOCK_IDS
        or not 0
        <= ids.min(initial=0)
        <= ids.max(initial=0)
        < vocab_size
        <= MAX_VOCABULARY
    ):
        raise ValueError(
            f"a block holds up to {MAX_BLOCK_IDS} ids of a vocabulary of up to {MAX_VOCABULARY}"
        )
    n_steps, n_stripes = _stripe_layout(len(ids))
    model = _ContextModel(n_steps, n_stripes, vocab_size)
    low = np.zeros(n_stripes, np.int64)
    range_size = np.full(n_stripes, _WORD**2)
    # Output slots are reserved in the decoder's read order, two words before their values are known.
    words, prev_slot = np.zeros((2, (n_steps + 2) * n_stripes), np.int32)
    last_slot = np.arange(n_stripes, 2 * n_stripes)
    n_words = 2 * n_stripes
    prev_slot[last_slot] = np.arange(n_stripes)
    for step_ids in (
        np.pad(ids, (0, n_steps * n_stripes - len(ids))).reshape(n_stripes, n_steps).T
    ):
        scale = _floor_div(range_size, model.predict())
        start, size = model.accept(step_ids.astype(np.int32))
        low = low + scale * start
        range_size = scale * size

        renorm_idx = np.flatnonzero(range_size < _WORD)
        renorm_low, new_slots = low[renorm_idx], np.arange(
            n_words, n_words := n_words + len(renorm_idx)
        )
        prev_slot[new_slots] = pending_slots = last_slot[renorm_idx]
        words[prev_slot[pending_slots]], last_slot[renorm_idx] = (
            renorm_low >> _WORD_BITS,
            new_slots,
        )
        low[renorm_idx] = (renorm_low & (_WORD - 1)) << _WORD_BITS
        range_size[renorm_idx] <<= _WORD_BITS

    words = words[:n_words]
    words[prev_slot[last_slot]], words[last_slot] = np.divmod(low, _WORD)
    while len(carry_slots := np.flatnonzero(words >= _WORD)):
        words[carry_slots] -= _WORD
        words[prev_slot[carry_slots]] += 1
    payload = words.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
    return struct.pack(_HEADER, len(ids), vocab_size, _checksum(ids)) + payload


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into its ids. Raises ``CorruptBlockError`` if the block is corrupt."""
    if len(block) <= _HEADER_BYTES or (len(block) - _HEADER_BYTES) % 3:
        raise CorruptBlockError("the block is truncated")
    n_ids, vocab_size, checksum = struct.unpack_from(_HEADER, block)
    if n_ids > MAX_BLOCK_IDS or not 0 < vocab_size <= MAX_VOCABULARY:
        raise CorruptBlockError("the block's header is impossible")
    low_bytes, middle_bytes, high_bytes = (
        np.frombuffer(block, np.uint8, offset=_HEADER_BYTES).reshape(-1, 3).T
    )
    words = (
        high_bytes.astype(np.int32) << 16
        | middle_bytes.astype(np.int32) << 8
        | low_bytes
    )

    n_steps, n_stripes = _stripe_layout(n_ids)
    model = _ContextModel(n_steps, n_stripes, vocab_size)
    high_words, low_words = np.resize(words, (2, n_stripes)).astype(np.int64)
    value = high_words << _WORD_BITS | low_words
    range_size = np.full(n_stripes, _WORD**2)
    n_read = 2 * n_stripes
    for _ in range(n_steps):
        scale = _floor_div(range_size, model.predict())
        start, size = model.accept(
            model.locate(_floor_div(value, scale).astype(np.int32))
        )
        value = value - scale * start
        range_size = scale * size

        renorm_idx = np.flatnonzero(range_size < _WORD)
        next_words = words.take(
            np.arange(n_read, n_read := n_read + len(renorm_idx)), mode="clip"
        )
        value[renorm_idx] = (value[renorm_idx] & (_WORD - 1)) << _WORD_BITS | next_words
        range_size[renorm_idx] <<= _WORD_BITS

    ids = model.history.T.ravel()[:n_ids]
    if n_read != len(words) or _checksum(ids) != checksum:
        raise CorruptBlockError("the block fails its checksum")
    return ids
