"""Minimal acyclic finite-state transducers (FSTs) that map terms to their lexicographic ordinals.

Sorted terms are added incrementally. Once no later term can change a state, it is replaced by an equivalent
existing state, if any (Daciuk et al., 2000). An arc's output counts the terms that end at its state or take
a smaller label, so the outputs along a term's path sum to its ordinal (Lucchesi and Kowaltowski, 1993).
"""

from collections.abc import Iterable, Sequence
from os.path import commonprefix

import numpy as np

# A state is stored as its arcs sorted by label, followed by a sentinel row whose output is its total term count.
# The sentinel's target marks whether the state is final. Arcs point to earlier states, so the root is last.
_ARC_DTYPE = np.dtype([("label", "u1"), ("target", "<i4"), ("output", "<i4")])
_FINAL, _NOT_FINAL = -1, -2
_MASKS_PER_STATE = 4
# Below this many words, scalar traversal is faster. This matters when only a few very long words remain.
_MIN_VECTORIZED_WORDS = 32


def build(terms: Iterable[bytes]) -> bytes:
    """Build and serialize the minimal transducer for ``terms``, which must be sorted and distinct."""
    state_ids, term_counts, rows = {}, [], []
    # States along the previous term's path, each stored as an is_final flag followed by its frozen (label, target) arcs.
    path, prev_term = [[False]], None

    def register_state(state: tuple) -> int:
        if state not in state_ids:
            state_ids[state], (is_final, *arcs) = len(term_counts), state
            n_terms = int(is_final)
            for label, target in arcs:
                rows.append((label, target, n_terms))
                n_terms += term_counts[target]
            rows.append((0, _FINAL if is_final else _NOT_FINAL, n_terms))
            term_counts.append(n_terms)
        return state_ids[state]

    def freeze_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            target = register_state(tuple(path.pop()))
            path[-1].append((prev_term[len(path) - 1], target))

    for term in terms:
        if prev_term is not None and term <= prev_term:
            raise ValueError("terms must be distinct and sorted")
        freeze_suffix(len(commonprefix([prev_term or b"", term])))
        path += ([False] for _ in range(len(term) + 1 - len(path)))
        path[-1][0], prev_term = True, term
    freeze_suffix(0)
    register_state(tuple(path[0]))
    return np.array(rows, _ARC_DTYPE).tobytes()


class PackedTransducers:
    """Serialized transducers concatenated for vectorized lookup of all words in a text.

    Each state has a 256-bit label bitmap. The popcount of the bits below a label locates its arc.
    """

    def __init__(self, packed: Sequence[bytes]):
        arc_tables = [np.frombuffer(serialized, _ARC_DTYPE) for serialized in packed]
        n_states = np.array(
            [np.count_nonzero(table["target"] < 0) for table in arc_tables]
        )
        arcs = np.concatenate(arc_tables)
        self.roots = np.cumsum(n_states) - 1
        self._outputs = arcs["output"].copy()
        self._targets = arcs["target"] + np.repeat(
            self.roots + 1 - n_states, list(map(len, arc_tables))
        ).astype(np.int32)

        is_sentinel = arcs["target"] < 0
        self._is_final = arcs["target"][is_sentinel] == _FINAL
        states = np.cumsum(is_sentinel)[~is_sentinel]
        labels = arcs["label"][~is_sentinel]
        self._masks = np.zeros(len(self._is_final) * _MASKS_PER_STATE, np.uint64)
        np.bitwise_or.at(
            self._masks,
            states * _MASKS_PER_STATE + (labels >> 6),
            np.uint64(1) << (labels & 63),
        )
        n_rows = np.bitwise_count(self._masks).astype(np.int32)
        n_rows[_MASKS_PER_STATE - 1 :: _MASKS_PER_STATE] += 1
        self._first_arcs = np.cumsum(n_rows, dtype=np.int32) - n_rows

    @property
    def n_states(self) -> int:
        return len(self._is_final)

    def rank(
        self,
        transducer_ids: np.ndarray,
        text: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each word ``text[start:stop]``, return the count of smaller terms in its transducer and whether it is a term."""
        ranks = np.zeros(len(starts), np.int64)
        is_term = np.zeros(len(starts), bool)
        active = np.arange(len(starts))
        states = self.roots[transducer_ids]
        positions = starts
        while len(active) >= _MIN_VECTORIZED_WORDS:
            has_ended = positions == stops[active]
            is_term[active[has_ended]] = self._is_final[states[has_ended]]
            active = active[~has_ended]
            states = states[~has_ended]
            positions = positions[~has_ended]

            labels = text[positions]
            mask_indices = states * _MASKS_PER_STATE + (labels >> 6)
            bits = np.uint64(1) << (labels & 63)
            masks = self._masks[mask_indices]
            # If the label has no arc, this selects the next row, whose output still counts the smaller terms.
            arcs = self._first_arcs[mask_indices] + np.bitwise_count(
                masks & (bits - np.uint64(1))
            )
            ranks[active] += self._outputs[arcs]
            has_arc = np.flatnonzero(masks & bits)
            active = active[has_arc]
            states = self._targets[arcs[has_arc]]
            positions = positions[has_arc] + 1
        for word_index, state, position in zip(
            active, states.tolist(), positions, strict=True
        ):
            suffix_rank, is_term[word_index] = self._rank_alone(
                state, text[position : stops[word_index]].tobytes()
            )
            ranks[word_index] += suffix_rank
        return ranks, is_term

    def _rank_alone(self, state: int, suffix: bytes) -> tuple[int, bool]:
        masks = self._masks.data
        first_arcs = self._first_arcs.data
        rank = 0
        outputs = self._outputs.data
        targets = self._targets.data
        for label in suffix:
            mask_index = state * _MASKS_PER_STATE + (label >> 6)
            bit = 1 << (label & 63)
            arc = first_arcs[mask_index] + (masks[mask_index] & (bit - 1)).bit_count()
            rank, state = rank + outputs[arc], targets[arc]
            if not masks[mask_index] & bit:
                return rank, False
        return rank, self._is_final[state]
