"""Batches of texts flattened into one sequence of units (bytes or words), with n-gram hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from gigledger.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    flatten_bytes,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with a fast non-linear bijection, so sums of hashes don't cancel."""
    mixed = values.astype(np.uint64, copy=False) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    return mixed


class Bytes:
    """Byte-level view of a batch. Text ``i`` spans units ``[bounds[i], bounds[i + 1])``."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.bounds = flatten_bytes(texts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def starts_gram(self, length: int) -> np.ndarray:
        """Return a mask of the start positions where ``length`` units fit within one text."""
        mask = np.ones(self.bounds[-1], bool)
        tail_lengths = np.minimum(np.diff(self.bounds), length - 1)
        mask[concat_ranges(self.bounds[1:] - tail_lengths, tail_lengths)] = False
        return mask

    def gram_hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit n-gram hash per position, valid only where ``starts_gram`` is true."""
        width = min(length, 8)
        lanes = self._eight_bytes() << np.uint64(64 - 8 * width)
        return _extend_window_hashes(lanes, width, length)

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Extract the text of each span of units."""
        data = self.data.tobytes()
        return [
            data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]

    def without(self, starts: np.ndarray, stops: np.ndarray) -> pa.BinaryArray:
        """Return the texts with the given spans removed. Spans must be sorted and disjoint."""
        return self._without_bytes(starts, stops, self.bounds)

    def _without_bytes(
        self, starts: np.ndarray, stops: np.ndarray, bounds: np.ndarray
    ) -> pa.Array:
        edges = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), bounds[-1:]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        removed_before = counts_to_offsets(stops - starts)[
            np.searchsorted(starts, bounds)
        ]
        return to_binary_array(self.data[keep_mask], bounds - removed_before)

    def _eight_bytes(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))


class Words(Bytes):
    """Word-level view, tokenised by ``WORD_PATTERN``. ``fold_case`` lowercases ASCII first."""

    def __init__(self, texts: pa.Array, fold_case: bool = False) -> None:
        data, self.byte_bounds = flatten_bytes(texts)
        self.data = (
            data | ((data - ord("A") < 26) * np.uint8(32)) if fold_case else data
        )
        self.in_word = (data != 0x20) & (data - 0x09 > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self.in_word[:-1] & self.in_word[1:]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.stops = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def gram_hashes(self, length: int) -> np.ndarray:
        n_lanes = (self.stops - self.starts + 7) >> 3
        lane_offsets = 8 * concat_ranges(0, n_lanes)
        lane_starts = np.repeat(self.starts, n_lanes) + lane_offsets
        lane_sizes = np.minimum(np.repeat(self.stops, n_lanes) - lane_starts, 8)
        lanes = self._eight_bytes()[lane_starts] << (64 - 8 * lane_sizes).view(
            np.uint64
        )
        lane_hashes = mix64(mix64(lanes) + (lane_offsets + lane_sizes).view(np.uint64))
        prefix_sums = np.cumsum(lane_hashes)[np.cumsum(n_lanes) - 1]
        return _extend_window_hashes(
            np.diff(prefix_sums, prepend=np.uint64(0)), 1, length
        )

    def gram_ids(self, length: int) -> np.ndarray:
        """Return compact n-gram ids, a collision-free alternative to ``gram_hashes``."""
        words = to_binary_array(
            self.data[self.in_word], counts_to_offsets(self.stops - self.starts)
        )
        ids, width = _dictionary_encode(words), 1
        while width < length:
            step = min(width, length - width)
            ids = _dictionary_encode(pa.array(ids * len(ids) + np.roll(ids, -step)))
            width += step
        return ids

    def stems(self, lengths: Iterable[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length (at most 8 bytes), yield the indices and prefix codes of longer words."""
        prefixes = self._eight_bytes()[self.starts]
        n_bytes = self.stops - self.starts
        for length in lengths:
            word_indices = np.flatnonzero(n_bytes > length)
            yield word_indices, prefixes[word_indices] << np.uint64(64 - 8 * length)

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        return super().cut(self.starts[starts], self.stops[stops - 1])

    def without(self, starts: np.ndarray, stops: np.ndarray) -> pa.BinaryArray:
        """Remove each span and its trailing whitespace, preserving all other whitespace."""
        next_word_starts = np.append(self.starts, len(self.data))[stops]
        text_ends = self.byte_bounds[self.text_of(starts) + 1]
        ends = np.minimum(next_word_starts, text_ends)
        return self._without_bytes(self.starts[starts], ends, self.byte_bounds)


def _extend_window_hashes(hashes: np.ndarray, width: int, length: int) -> np.ndarray:
    """Extend window hashes from ``width`` units to ``length`` units by repeated doubling."""
    while width < length:
        step = min(width, length - width)
        hashes, shifted = mix64(hashes), hashes[step:]
        hashes[: len(shifted)] += shifted
        width += step
    return mix64(hashes)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
