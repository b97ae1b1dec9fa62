"""NumPy utilities for splitting, tokenizing and hashing the Arrow batches a task receives."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

# Byte class lookup tables. A token is a run of bytes of the same class; class 0 is a delimiter.
NON_SPACE_CLASSES = bytes(int(byte > 32) for byte in range(256))
ALNUM_CLASSES = bytes(int(byte > 127 or chr(byte).isalnum()) for byte in range(256))
ALNUM_PUNCT_CLASSES = bytes(
    alnum + non_space for alnum, non_space in zip(ALNUM_CLASSES, NON_SPACE_CLASSES)
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``max_bytes`` of ``column``, plus at most one more row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        chunk_starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // max_bytes)
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``target_rows`` rows without splitting a group."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), target_rows):
            chunk = batch.slice(start, target_rows)
            last_group_start = find_run_starts(chunk[key].to_numpy())[-1]
            if last_group_start:
                yield pa.concat_batches([*pending, chunk[:last_group_start]])
                pending = []
            pending.append(chunk[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment, given the segment sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def to_list_array(arrays: list[np.ndarray], dtype: type = np.int64) -> pa.ListArray:
    """Build an Arrow list array with one list per input array."""
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(array) for array in arrays]), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    num_shingles = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_shingles, np.uint64)
    for offset in range(width):
        combined = combined * GOLDEN_RATIO_64 + hashes[offset : offset + num_shingles]
    return combined


@dataclass(frozen=True)
class TokenSpans:
    """Token byte ranges for a batch of texts. The tokens of text i start at index ``bounds[i]``."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split per-token values into one array per text."""
        return np.split(values, self.bounds[1:-1])


class TextBuffer:
    """A contiguous buffer of a column's UTF-8 bytes. Text i is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        self.bounds = offsets - offsets[0]
        padded = np.zeros(self.bounds[-1] + 8, np.uint8)
        self.data = padded[:-8]
        self.data[:] = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        # Overlapping view that reads the eight bytes at each offset as a little-endian uint64.
        self.octets = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def tokens(self, class_table: bytes) -> TokenSpans:
        byte_classes = np.frombuffer(
            self.data.tobytes().translate(class_table), np.uint8
        )
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        token_indices = np.flatnonzero(byte_classes[boundaries[:-1]])
        starts = boundaries[token_indices]
        return TokenSpans(
            starts, boundaries[token_indices + 1], np.searchsorted(starts, self.bounds)
        )

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range, deterministic across processes."""
        sizes = stops - starts
        hashes = self._leading(starts, sizes)
        long_indices = np.flatnonzero(sizes > 8)
        if len(long_indices):
            chunk_counts = (sizes[long_indices] - 1) // 8
            chunk_starts = np.repeat(
                starts[long_indices] + 8, chunk_counts
            ) + 8 * segment_positions(chunk_counts)
            chunk_hashes = self._leading(
                chunk_starts,
                np.repeat(stops[long_indices], chunk_counts) - chunk_starts,
            )
            hashes[long_indices] += np.add.reduceat(
                chunk_hashes, sizes_to_offsets(chunk_counts)[:-1]
            )
        return hashes

    def _leading(self, offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes per offset, mixing in the remaining length to encode position."""
        chunks = self.octets[offsets] & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(chunks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)


def tokenize_and_hash(
    column: pa.Array, class_table: bytes
) -> tuple[TokenSpans, np.ndarray]:
    buffer = TextBuffer(column)
    tokens = buffer.tokens(class_table)
    return tokens, buffer.hashes(tokens.starts, tokens.stops)
