"""Spherical-cap filters from random product codes, following Becker, Ducas, Gama and Laarhoven (2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds a threshold.
The directions of a code are all concatenations of one codeword per coordinate block. There are too
many for brute force, but the inner product is a sum over blocks, so the filters that a vector passes
can be list-decoded from per-block scores. Similar vectors collide in a filter; dissimilar ones rarely do.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

from stackmine.llm.batches import concat_ranges

_MIN_DIMENSIONS = 64
_MAX_CODEWORDS = 1024
# Expected number of filters a vector passes per code, and number of filters in a code per input vector.
_LIST_SIZE = 1
_FILTERS_PER_VECTOR = 128
# Minimum per-code collision rate for a target pair. Below this, the code is too selective for the target angle.
_MIN_HIT_RATE = 0.02
_TRIAL_PAIRS = 4000
# Distances from the axis at which the number of codes is calibrated, and the maximum growth factor of that number.
_RADII = 0.9 ** np.arange(1, 17)
_MAX_GROWTH = 8

# ``ProductCodes.rotation``, or a cached wrapper around it.
Rotation = Callable[[int, int], np.ndarray]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=-1, keepdims=True), np.finfo(vectors.dtype).tiny
    )


def _required_code_count(hit_rate: float, miss_rate: float) -> int:
    return math.ceil(
        math.log(miss_rate) / math.log(1 - min(max(hit_rate, 1 / _TRIAL_PAIRS), 0.9))
    )


def list_decode(
    scores: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Enumerate all combinations of one codeword per block whose scores sum to at least ``threshold``.

    ``scores`` has shape (vectors, blocks, codewords). For each combination, return the vector's row
    index, the filter id and the margin above the threshold. A partial combination is pruned once
    even the best codewords of the remaining blocks cannot bring it up to the threshold.
    """
    max_scores = scores.max(axis=2)
    slack = max_scores.sum(axis=1) - threshold
    rows = np.flatnonzero(slack >= 0)
    filters = np.zeros(len(rows), np.int64)
    margins = slack[rows]
    for block in range(scores.shape[1]):
        is_candidate = scores[:, block] >= (max_scores[:, block] - slack)[:, None]
        candidate_rows, codewords = np.divmod(
            np.flatnonzero(is_candidate), scores.shape[2]
        )
        losses = (
            max_scores[candidate_rows, block] - scores[candidate_rows, block, codewords]
        )
        n_candidates = np.bincount(candidate_rows, minlength=len(scores))
        indices = concat_ranges(
            (np.cumsum(n_candidates) - n_candidates)[rows], n_candidates[rows]
        )
        filters = (
            np.repeat(filters, n_candidates[rows]) * scores.shape[2]
            + codewords[indices]
        )
        margins = np.repeat(margins, n_candidates[rows]) - losses[indices]
        rows = candidate_rows[indices][margins >= 0]
        filters = filters[margins >= 0]
        margins = margins[margins >= 0]
    return rows, filters, margins


@dataclass(frozen=True)
class ProductCodes:
    """``n_codes`` independent random rotations of the product code of ``codewords`` (blocks, width, codewords)."""

    codewords: np.ndarray
    threshold: float
    n_codes: int
    seed: int

    @classmethod
    def tuned(
        cls, n_vectors: int, min_cosine: float, miss_rate: float, seed: int = 0
    ) -> "ProductCodes":
        """Build codes sized for ``n_vectors`` that miss a pair at ``min_cosine`` with probability ``miss_rate``.

        A random rotation turns any pair into a random pair at the same angle. Collision rates are
        therefore estimated on random pairs and hold for any data distribution.
        """
        if not (0 < min_cosine <= 1 and 0 < miss_rate < 1):
            raise ValueError("min_cosine must lie in (0, 1] and miss_rate in (0, 1)")
        rng = np.random.default_rng(seed)
        n_filters = _FILTERS_PER_VECTOR * max(n_vectors, 1)
        while True:
            n_blocks = max(2, math.ceil(math.log(n_filters, _MAX_CODEWORDS)))
            shape = (
                n_blocks,
                math.ceil(n_filters ** (1 / n_blocks)),
                math.ceil(_MIN_DIMENSIONS / n_blocks),
            )
            codewords = l2_normalize(rng.standard_normal(shape, np.float32)).transpose(
                0, 2, 1
            ) / math.sqrt(n_blocks)
            codes, hit_rate = cls(codewords.copy(), 0.0, 1, seed)._calibrated(
                min_cosine, rng
            )
            if hit_rate >= _MIN_HIT_RATE:
                return replace(codes, n_codes=_required_code_count(hit_rate, miss_rate))
            n_filters //= 2

    def _calibrated(
        self, cosine: float, rng: np.random.Generator
    ) -> tuple["ProductCodes", float]:
        """Return a copy with the threshold calibrated to the target list size, and its pair collision rate."""
        scores, partner_scores = self.trial_scores(cosine, rng)
        threshold = float(scores.max(axis=2).sum(axis=1).mean())
        target_count = _LIST_SIZE * _TRIAL_PAIRS
        while len(margins := list_decode(scores, threshold)[2]) < target_count:
            threshold -= 0.02
        codes = replace(
            self, threshold=threshold + float(np.sort(margins)[-target_count])
        )
        return codes, codes.hit_rate(scores, partner_scores)

    def trial_scores(
        self, cosine: float, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample random pairs with approximately this cosine similarity and return the scores of both sides."""
        base, noise = rng.standard_normal(
            (2, _TRIAL_PAIRS, self.dimensions), np.float32
        )
        return self._scores(base), self._scores(
            cosine * base + math.sqrt(1 - cosine**2) * noise
        )

    def hit_rate(self, *pair_scores: np.ndarray) -> float:
        """Return the fraction of pairs from ``trial_scores`` that collide in at least one filter."""
        left, right = (
            set(zip(*list_decode(scores, self.threshold)[:2], strict=True))
            for scores in pair_scores
        )
        return len({row for row, _ in left & right}) / _TRIAL_PAIRS

    @property
    def dimensions(self) -> int:
        return self.codewords.shape[0] * self.codewords.shape[1]

    def _scores(self, rotated: np.ndarray) -> np.ndarray:
        blocks = (
            l2_normalize(rotated)
            .reshape(len(rotated), *self.codewords.shape[:2])
            .transpose(1, 0, 2)
        )
        return (blocks @ self.codewords).transpose(1, 0, 2)

    def rotation(self, n_dimensions: int, code: int) -> np.ndarray:
        """Return a random orthogonal map into a code's coordinates (a projection for higher-dimensional input)."""
        gaussian = np.random.default_rng([self.seed, code]).standard_normal(
            (n_dimensions, self.dimensions)
        )
        u, _, vt = np.linalg.svd(gaussian, full_matrices=False)
        return (u @ vt).astype(np.float32)

    def passed_filters(
        self, vectors: np.ndarray, rotation: Rotation, n_codes: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id of every filter that each vector passes in its first ``n_codes`` codes."""
        n_codes = np.full(len(vectors), self.n_codes) if n_codes is None else n_codes
        vectors = l2_normalize(vectors).astype(np.float32)
        matches = [np.empty((2, 0), np.int64)]
        for code in range(n_codes.max(initial=0)):
            rows = np.flatnonzero(n_codes > code)
            scores = self._scores(vectors[rows] @ rotation(vectors.shape[1], code))
            matched_rows, filter_ids, _ = list_decode(scores, self.threshold)
            matches.append(
                np.stack(
                    [rows[matched_rows], filter_ids * _MAX_GROWTH * self.n_codes + code]
                )
            )
        return tuple(np.concatenate(matches, axis=1))


@dataclass(frozen=True)
class CentredCodes:
    """Filters for vectors with a common direction (the *axis*), which would otherwise all pass the same few filters.

    Decoding uses each vector's residual orthogonal to the axis, with norm ``r``. If the angle between two
    vectors is ``t``, the angle between their residuals is at most ``asin(sin t / r)``, for the ``r`` of either.
    A wider angle requires more codes: ``n_codes`` holds the count for each feasible radius in ``_RADII``.
    Vectors even closer to the axis are also decoded, without centring, using the ``plain`` codes.
    """

    plain: ProductCodes
    angle: float
    n_codes: np.ndarray

    @classmethod
    def over(
        cls, plain: ProductCodes, min_cosine: float, miss_rate: float
    ) -> "CentredCodes":
        angle = math.acos(min_cosine)
        rng = np.random.default_rng([plain.seed, 0, 1])
        n_codes = []
        for radius in _RADII[_RADII > math.sin(angle)]:
            cosine = math.sqrt(1 - (math.sin(angle) / radius) ** 2)
            n_required = _required_code_count(
                plain.hit_rate(*plain.trial_scores(cosine, rng)), miss_rate
            )
            if n_required > _MAX_GROWTH * plain.n_codes:
                break
            n_codes.append(n_required)
        return cls(plain, angle, np.maximum.accumulate(np.array(n_codes, int)))

    def passed_filters(
        self, vectors: np.ndarray, axes: np.ndarray, rotation: Rotation
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and filter ids as in ``ProductCodes.passed_filters``, given each vector's axis."""
        if not len(self.n_codes):
            return self.plain.passed_filters(vectors, rotation)
        vectors = l2_normalize(vectors)
        axes = l2_normalize(axes)
        last = len(self.n_codes) - 1
        residuals = vectors - (vectors * axes).sum(axis=1, keepdims=True) * axes
        radii = np.linalg.norm(residuals, axis=1)
        levels = np.searchsorted(-_RADII, -radii)
        use_centred = radii >= math.sin(math.asin(_RADII[last]) - self.angle)
        rows, filters = self.plain.passed_filters(
            residuals, rotation, self.n_codes[levels.clip(max=last)] * use_centred
        )
        plain_rows, plain_filters = self.plain.passed_filters(
            vectors, rotation, self.plain.n_codes * (levels > last)
        )
        return np.append(rows, plain_rows), np.append(filters, ~plain_filters)
