"""Aligned subtrees of a Merkle tree, stored in the van Emde Boas layout.

The tree is split at half its height. The top subtree is stored first, followed by each bottom subtree,
all laid out recursively. The layout is cache-oblivious: a path and its siblings occupy few contiguous
memory ranges for any cache line or page size, and node offsets are computed without pointers.
"""

from dataclasses import dataclass
from hashlib import sha256

import numpy as np

_DIGEST_BYTES = 32
_DIGEST_CHARS = 2 * _DIGEST_BYTES


def tree_height(n_leaves: int, arity: int) -> int:
    """Return the number of hashing rounds needed to reduce ``n_leaves`` to one root with the given ``arity``."""
    height = 0
    while arity**height < n_leaves:
        height += 1
    return height


def _full_tree_size(n_levels: int, arity: int) -> int:
    return (arity**n_levels - 1) // (arity - 1)


def node_offsets(
    depth: int, indices: np.ndarray, n_levels: int, arity: int
) -> np.ndarray:
    """Map node ``indices`` at ``depth`` to their storage offsets in a full tree of ``n_levels``."""
    if n_levels == 1:
        return np.zeros_like(indices)
    top_levels = n_levels // 2
    if depth < top_levels:
        return node_offsets(depth, indices, top_levels, arity)
    subtree_ids, local_indices = np.divmod(indices, arity ** (depth - top_levels))
    base_offsets = _full_tree_size(top_levels, arity) + subtree_ids * _full_tree_size(
        n_levels - top_levels, arity
    )
    return base_offsets + node_offsets(
        depth - top_levels, local_indices, n_levels - top_levels, arity
    )


@dataclass(frozen=True)
class Block:
    """A subtree of ``height`` with its first ``n_leaves`` leaves populated. ``nodes`` holds one digest per offset."""

    nodes: np.ndarray
    n_leaves: int
    height: int
    arity: int

    @classmethod
    def build(cls, leaf_digests: bytes, height: int, arity: int) -> "Block":
        """Build a block bottom-up from ``leaf_digests``. A parent is the SHA-256 of its children's hex digests."""
        digests = _digest_matrix(leaf_digests)
        last_offset = node_offsets(
            height, np.array(len(digests) - 1), height + 1, arity
        )
        block = cls(
            np.zeros((last_offset + 1, _DIGEST_BYTES), np.uint8),
            len(digests),
            height,
            arity,
        )
        block.nodes[block._level(height)] = digests
        for depth in range(height, 0, -1):
            parents = block._level(depth - 1)
            child_groups = block._runs(depth, np.arange(len(parents)))
            block.nodes[parents] = _digest_matrix(
                b"".join(sha256(group.encode()).digest() for group in child_groups)
            )
        return block

    @classmethod
    def load(cls, nodes: bytes, n_leaves: int, height: int, arity: int) -> "Block":
        return cls(_digest_matrix(nodes), n_leaves, height, arity)

    def _width(self, depth: int) -> int:
        return -(-self.n_leaves // self.arity ** (self.height - depth))

    def _level(self, depth: int) -> np.ndarray:
        return node_offsets(
            depth, np.arange(self._width(depth)), self.height + 1, self.arity
        )

    def _runs(self, depth: int, parents: np.ndarray) -> list[str]:
        """Return the concatenated hex digests of each parent's children.

        ``parents`` must be sorted ascending. Only the last parent of a level can have fewer than ``arity`` children.
        """
        children = (parents[:, None] * self.arity + np.arange(self.arity)).ravel()
        offsets = node_offsets(
            depth, children[children < self._width(depth)], self.height + 1, self.arity
        )
        hex_digests = self.nodes[offsets].tobytes().hex()
        group_length = self.arity * _DIGEST_CHARS
        return [
            hex_digests[start : start + group_length]
            for start in range(0, len(hex_digests), group_length)
        ]

    def siblings(
        self, leaf_indices: np.ndarray
    ) -> tuple[list[tuple[str, str]], np.ndarray]:
        """Return the distinct proof steps for ``leaf_indices``, and one row of step indices per leaf.

        A step holds the hex digests of a node's left siblings and of its right siblings.
        """
        steps = []
        paths = np.empty((len(leaf_indices), self.height), np.int64)
        for level in range(self.height):
            nodes, node_inverse = np.unique(
                leaf_indices // self.arity**level, return_inverse=True
            )
            parents, parent_inverse = np.unique(
                nodes // self.arity, return_inverse=True
            )
            child_groups = self._runs(self.height - level, parents)
            offsets = nodes % self.arity * _DIGEST_CHARS
            paths[:, level] = len(steps) + node_inverse
            for group_idx, offset in zip(
                parent_inverse.tolist(), offsets.tolist(), strict=True
            ):
                steps.append(
                    (
                        child_groups[group_idx][:offset],
                        child_groups[group_idx][offset + _DIGEST_CHARS :],
                    )
                )
        return steps, paths


def _digest_matrix(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, np.uint8).reshape(-1, _DIGEST_BYTES)
