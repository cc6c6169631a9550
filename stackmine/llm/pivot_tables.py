"""Link near-duplicate 64-bit fingerprints using their Hamming distances to fixed pivots.

Each fingerprint gets a vector of distances to about sixty reference fingerprints (pivots). By the triangle
inequality, the largest element-wise difference between two vectors is a lower bound on the Hamming distance.
Pairs whose lower bound is too large are pruned, and the remaining candidates are verified exactly.

The distances also provide the blocking keys. Pivots are grouped into families, and the pivots of a
family differ from the base pivot only within one bit segment. Relative to the base, a family's distances
therefore depend only on that segment. A near-duplicate pair has at least three identical segments, so it
matches exactly on three families. Only rows that share such a key (a *cell*) are compared, with no false negatives.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from stackmine.llm.batches import align_batches_to_groups
from stackmine.llm.linkage import sparsify_edges
from stackmine.operators.joins import skew_join
from stackmine.sources.scratch import materialize

MAX_DISTANCE = 4
MAX_CELL_SIZE = 512

_FAMILIES_PER_CELL = 3
_PIVOTS_PER_FAMILY = 12


class PivotTable:
    """Pivot index for finding fingerprints within a Hamming distance of ``max_distance``."""

    def __init__(self, max_distance: int, seed: int = 0):
        if not 0 <= max_distance <= MAX_DISTANCE:
            raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
        self.max_distance = max_distance
        rng = np.random.default_rng(seed)
        n_families = max_distance + _FAMILIES_PER_CELL

        def random_uint64(*shape: int) -> np.ndarray:
            return rng.integers(1 << 64, size=shape, dtype=np.uint64)

        segment_masks = [
            sum(1 << bit for bit in range(family, 64, n_families))
            for family in range(n_families)
        ]
        flip_masks = (
            random_uint64(n_families, _PIVOTS_PER_FAMILY)
            & np.array(segment_masks, np.uint64)[:, None]
        )
        self._pivots = random_uint64(1) ^ np.insert(flip_masks.ravel(), 0, 0)
        self._multipliers = random_uint64(n_families, _PIVOTS_PER_FAMILY).view(np.int64)
        self._cell_families = np.array(
            list(combinations(range(n_families), _FAMILIES_PER_CELL))
        )

    def distances(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return Hamming distances with one row per fingerprint and one column per pivot, base pivot first."""
        return np.bitwise_count(
            fingerprints.view(np.uint64)[:, None] ^ self._pivots
        ).view(np.int8)

    def cells(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's cell keys: one hash of its relative distances per combination of families."""
        distances = self.distances(fingerprints)
        relative = (distances[:, 1:] - distances[:, :1]).reshape(
            len(fingerprints), *self._multipliers.shape
        )
        return (
            (relative * self._multipliers)
            .sum(axis=2)[:, self._cell_families]
            .sum(axis=2)
        )

    def links(
        self, cells: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of fingerprints that share a cell and differ in at most ``max_distance`` bits."""
        distances = self.distances(fingerprints)
        order = np.lexsort([distances[:, 0], cells])
        cells = cells[order]
        fingerprints = fingerprints[order]
        distances = distances[order]
        matches = [np.empty((2, 0), np.int64)]
        active = np.arange(len(fingerprints))
        # Compare each row with its successors, stopping once the base pivot distance alone rules them out.
        for offset in range(1, len(fingerprints)):
            active = active[active + offset < len(fingerprints)]
            in_range = (
                distances[active + offset, 0] - distances[active, 0]
                <= self.max_distance
            )
            if not len(
                active := active[in_range & (cells[active] == cells[active + offset])]
            ):
                break
            candidates = active[
                np.abs(distances[active] - distances[active + offset]).max(axis=1)
                <= self.max_distance
            ]
            pairs = np.stack(
                [fingerprints[candidates], fingerprints[candidates + offset]]
            )
            matches.append(
                pairs[
                    :,
                    np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                    <= self.max_distance,
                ]
            )
        return tuple(np.concatenate(matches, axis=1))


def _bit_flip_masks(n_bits: int) -> np.ndarray:
    bit_subsets = (
        bits for count in range(n_bits + 1) for bits in combinations(range(64), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_subsets], np.uint64
    ).view(np.int64)


def link_similar_fingerprints(
    df: DataFrame, max_distance: int, max_cell_size: int = MAX_CELL_SIZE
) -> DataFrame:
    """Return ``(src, dst)`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``df`` has one row per fingerprint, in the long column ``node``, and is read twice. Large clusters of
    near-duplicates produce skewed cells, so a cell with more than ``max_cell_size`` rows is never processed
    as one group. Its rows are re-keyed by local pivots instead: every value within half of ``max_distance``,
    rounded up. Each such key has a bounded number of rows (65 for a ``max_distance`` of 2), and every
    near-duplicate pair shares at least one key.
    """
    pivot_table = PivotTable(max_distance)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = pivot_table.cells(nodes := batch["node"].to_numpy())
            yield pa.record_batch(
                [cells.ravel(), np.repeat(nodes, cells.shape[1])],
                names=["cell", "node"],
            )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, ["cell"]):
            edges = sparsify_edges(
                *pivot_table.links(batch["cell"].to_numpy(), batch["node"].to_numpy())
            )
            yield pa.record_batch(list(edges), names=["src", "dst"])

    cells_df = df.select("node").mapInArrow(assign_cells, "cell bigint, node bigint")
    collisions_df = materialize(
        skew_join(
            cells_df, cells_df.groupBy("cell").count().where(col("count") > 1), "cell"
        )
    )
    is_skewed = col("count") > max_cell_size
    skewed_df = collisions_df.where(is_skewed).select("node").distinct()
    exploded_df = skewed_df.withColumn(
        "flip", explode(lit(_bit_flip_masks((max_distance + 1) // 2)))
    )
    rekeyed_df = exploded_df.select(
        col("node").bitwiseXOR(col("flip")).alias("cell"), "node"
    )
    candidates_df = (
        collisions_df.where(~is_skewed).select("cell", "node").union(rekeyed_df)
    )
    return (
        candidates_df.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "src bigint, dst bigint")
    )
