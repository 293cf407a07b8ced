"""Ragged arrays (flat NumPy values with offsets) for batch processing of words, characters and shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The golden-ratio increment and a mixing multiplier of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class Ragged(NamedTuple):
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Ragged":
        """Build from an Arrow list array, treating null lists as empty rows."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``weights``, which has one entry per value."""
        totals = np.zeros(len(self.offsets) - 1, np.result_type(weights, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def distinct_counts(self) -> np.ndarray:
        """Count the distinct values in each row."""
        return np.array(
            [len(distinct(self.row(index))) for index in range(len(self.offsets) - 1)],
            np.int64,
        )

    def expand(self, lists: pa.ListArray) -> "Ragged":
        """Replace each value with the elements of the list at that index in ``lists``."""
        expanded = Ragged.of_lists(lists.take(self.values))
        return Ragged(expanded.values, expanded.offsets[self.offsets])

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in sorted order."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def dictionary_encode(lists: pa.ListArray) -> tuple[pa.Array, Ragged]:
    """Return a dictionary of the distinct elements across all lists, and each list as indices into it."""
    encoded = lists.flatten().dictionary_encode()
    return encoded.dictionary, Ragged.of_lengths(
        encoded.indices.to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split on ASCII whitespace and apply ``dictionary_encode`` so that each distinct word is processed once."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return dictionary_encode(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    utf32_bytes = str(string_bytes(texts).values, "utf-8").encode("utf-32-le")
    return Ragged.of_lengths(
        np.frombuffer(utf32_bytes, np.uint32), pc.utf8_length(texts).to_numpy()
    )


def string_bytes(strings: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of each string or binary value."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(rows: Ragged) -> pa.Array:
    """Return the raw bytes of each row as a zero-copy Arrow binary array."""
    offsets = (rows.offsets * rows.values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Compute an element-wise 64-bit hash across integer arrays of the same shape. Column order matters."""
    hashes = np.ones(columns[0].shape, np.uint64)
    for column in columns:
        hashes += column
        hashes *= _GOLDEN_RATIO_64
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    return hashes


def shingle_hashes(sequences: Ragged, width: int) -> Ragged:
    """Hash each sliding window of ``width`` values per row. Shorter rows yield one shingle; empty rows yield none."""
    lengths, values = sequences.lengths, sequences.values.astype(np.uint64, copy=False)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    if padding.any():
        values = np.insert(
            values, np.repeat(sequences.offsets[1:], padding), _MIX_MULTIPLIER
        )
        lengths = lengths + padding
    num_windows = max(len(values) - width + 1, 0)
    hashes = hash_columns(
        *(values[shift : shift + num_windows] for shift in range(width))
    )
    fits_in_row = np.ones(len(values), bool)
    fits_in_row[np.cumsum(lengths)[lengths > 0, None] - np.arange(1, width)] = False
    return Ragged.of_lengths(
        hashes[fits_in_row[:num_windows]], np.maximum(lengths - width + 1, 0)
    )
