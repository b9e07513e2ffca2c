"""Batch encoding by composing texts with a transducer and finding shortest paths in the lattices.

If no piece contains a pair of adjacent characters, every path has a boundary between them. Texts are
split at these boundaries, and the distinct segments of a batch are searched in one vectorized pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tabwright.llm.transducer import NUM_CODE_POINTS, Transducer, to_code_points
from tabwright.llm.words import segment_positions, concat_ranges

# Few segments exceed this many characters, so arcs beyond it are relaxed in a scalar loop.
VECTORIZATION_WIDTH = 64
# Number of slots (a prime) in the pair weight cache. The grammar is too large to precompute.
PAIR_CACHE_SIZE = 2_097_143
NO_PIECE = -1


class Encoder:
    """Encodes batches of texts with a transducer."""

    def __init__(self, transducer: Transducer):
        self._tables = transducer
        self._transitions = pd.Index(transducer.transitions)
        self._pairs = np.full(PAIR_CACHE_SIZE, -1)
        self._pair_weights = np.zeros(PAIR_CACHE_SIZE, np.float32)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        tables = self._tables
        normalised = [tables.normalise(text) for text in texts]
        code_points = to_code_points("".join(normalised))
        text_offsets = np.cumsum([0, *map(len, normalised)])
        split_points = self._cuts(code_points, normalised, text_offsets)
        buffers = [
            None,
            pa.py_buffer(split_points * code_points.itemsize),
            pa.py_buffer(code_points),
        ]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(split_points) - 1, buffers
        ).dictionary_encode()

        distinct = segments.dictionary.to_pylist()
        inverse = segments.indices.to_numpy()
        offsets = np.cumsum([0, *map(len, distinct)]) // code_points.itemsize
        paths, path_offsets = self._shortest_paths(
            np.frombuffer(b"".join(distinct), code_points.dtype), offsets
        )
        ids = paths[concat_ranges(path_offsets[inverse], path_offsets[inverse + 1])]
        id_offsets = np.append(0, np.diff(path_offsets)[inverse].cumsum())[
            np.searchsorted(split_points, text_offsets)
        ]
        encoded = np.split(ids, id_offsets[1:-1])
        if len(tables.byte_ids):
            return encoded
        return [
            tokens[(tokens != tables.unknown_id) | (np.diff(tokens, prepend=-1) != 0)]
            for tokens in encoded
        ]

    def _cuts(
        self, code_points: np.ndarray, texts: Sequence[str], text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the segment boundaries. Each user-defined symbol is a separate segment."""
        letters = self._tables.letters[code_points]
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._tables.adjoins[letters[:-1], letters[1:]]
        is_boundary[text_offsets] = True
        for text, offset in (
            zip(texts, text_offsets, strict=False) if self._tables.symbols else ()
        ):
            for start, end in (
                symbol.span() for symbol in self._tables.symbols.finditer(text)
            ):
                is_boundary[offset + start : offset + end] = False
                is_boundary[[offset + start, offset + end]] = True
        return np.flatnonzero(is_boundary)

    def _shortest_paths(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all segments and the segment offsets into them."""
        tables = self._tables
        depths = segment_positions(np.diff(offsets))
        best_pieces = self._relax(*self._arcs(code_points, depths), depths)
        on_path = np.zeros(len(code_points), bool)
        arc_ends = offsets[1:] - 1
        while len(arc_ends):
            on_path[arc_ends] = True
            sizes = np.where(
                best_pieces[arc_ends] == NO_PIECE,
                1,
                tables.sizes[best_pieces[arc_ends]],
            )
            arc_ends = (arc_ends - sizes)[sizes <= depths[arc_ends]]

        arc_ends = np.flatnonzero(on_path)
        ids = np.where(
            best_pieces[arc_ends] == NO_PIECE,
            tables.unknown_id,
            tables.ids[best_pieces[arc_ends]],
        )
        is_byte_fallback = (ids == tables.unknown_id) & (len(tables.byte_ids) > 0)
        counts = 1 + is_byte_fallback * np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[arc_ends], side="right"
        )
        utf8_bytes = (
            code_points[arc_ends[is_byte_fallback]]
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        ids = np.repeat(ids, counts)
        ids[np.repeat(is_byte_fallback, counts)] = tables.byte_ids[
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        return ids, np.append(0, counts.cumsum())[np.searchsorted(arc_ends, offsets)]

    def _arcs(
        self, code_points: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match the lexicon at every position. Return each arc's inclusive end and piece, longest first."""
        has_next = np.append(depths[1:] > 0, False)
        arc_ends = np.arange(len(code_points))
        states = np.zeros(len(code_points), int)
        arcs = [np.zeros((2, 0), int)]
        while len(arc_ends):
            states = (
                self._transitions.get_indexer(
                    states * NUM_CODE_POINTS + code_points[arc_ends]
                )
                + 1
            )
            is_piece = self._tables.weights[states] < np.inf
            arcs.append([arc_ends[is_piece], states[is_piece]])
            is_active = (states > 0) & has_next[arc_ends]
            arc_ends = arc_ends[is_active] + 1
            states = states[is_active]
        return tuple(np.hstack(arcs[::-1]))

    def _relax(
        self, arc_ends: np.ndarray, pieces: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Return the last piece of the shortest path ending at each character.

        One state per character is enough: unigram weights do not depend on the previous piece, and under
        BPE only one path to a character has finite cost. Index -1 is the start state of every segment.
        """
        distances = np.append(np.full(len(depths), np.inf), 0)
        best_pieces = np.full(len(depths) + 1, NO_PIECE)
        sizes = self._tables.sizes[pieces]
        weights = self._tables.weights[pieces]
        sources = np.where(sizes > depths[arc_ends], -1, arc_ends - sizes)
        levels = np.minimum(depths[arc_ends], VECTORIZATION_WIDTH).astype(np.uint8)
        order = np.argsort(levels, kind="stable")
        level_offsets = np.searchsorted(
            levels[order], np.arange(VECTORIZATION_WIDTH + 1)
        )
        for start, end in pairwise(np.unique(level_offsets)):
            source, target, piece, weight = (
                array[order[start:end]]
                for array in (sources, arc_ends, pieces, weights)
            )
            distance = (
                distances[source] + weight + self._grammar(best_pieces[source], piece)
            )
            np.minimum.at(distances, target, distance)
            # Break ties in favor of the longest piece by writing it last.
            best_arcs = np.flatnonzero(distance == distances[target])[::-1]
            best_pieces[target[best_arcs]] = piece[best_arcs]
        remaining_arcs = order[level_offsets[-1] :]
        remaining_arcs = remaining_arcs[
            np.argsort(arc_ends[remaining_arcs], kind="stable")
        ]
        for arc in remaining_arcs:
            source = sources.item(arc)
            target = arc_ends.item(arc)
            piece = pieces.item(arc)
            distance = distances.item(source) + weights.item(arc)
            if (
                distance < distances.item(target)
                and self._pair_weight(best_pieces.item(source), piece) == 0
            ):
                distances[target], best_pieces[target] = distance, piece
        return best_pieces

    def _grammar(
        self, prev_pieces: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray | float:
        """Return the transition weight of each piece given the previous piece."""
        if not self._tables.merge_scores:
            return 0.0
        pair_keys = (prev_pieces + 1) * len(self._tables.ids) + pieces
        slots = pair_keys % PAIR_CACHE_SIZE
        weights = self._pair_weights[slots]
        is_miss = self._pairs[slots] != pair_keys
        _, indices, inverse = np.unique(
            pair_keys[is_miss], return_index=True, return_inverse=True
        )
        new_weights = map(
            self._pair_weight,
            prev_pieces[is_miss][indices].tolist(),
            pieces[is_miss][indices].tolist(),
        )
        weights[is_miss] = np.fromiter(new_weights, float)[inverse]
        return weights

    def _pair_weight(self, prev_piece: int, piece: int) -> float:
        pair_key = (prev_piece + 1) * len(self._tables.ids) + piece
        slot = pair_key % PAIR_CACHE_SIZE
        if self._pairs.item(slot) != pair_key:
            is_allowed = prev_piece == NO_PIECE or self._tables.may_follow(
                prev_piece, piece
            )
            self._pairs[slot], self._pair_weights[slot] = pair_key, (
                0 if is_allowed else np.inf
            )
        return self._pair_weights.item(slot)
