"""A per-word tokenization cache for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rainledger.llm.batches import TextBuffer, sizes_to_offsets

_MAX_CACHE_BYTES = 10 << 20
_CACHE_SLOTS = 1 << 21
_WORDS_PER_CALL = 1 << 12
_WORDS_PER_SEQUENCE = 512


class WordCache:
    """Caches the results of ``compute_rows`` for the first few megabytes of distinct words.

    ``compute_rows`` returns one row per word. Frequent words tend to appear early, so they get cached.
    """

    def __init__(self, compute_rows: Callable[[list[str]], pa.RecordBatch]):
        self._describe = compute_rows
        # Each hash slot stores the index of a single cached word. Index 0 marks an empty slot.
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)
        self._words = pa.array([" "], pa.large_string())
        self._rows = compute_rows([" "])

    def look_up(
        self, texts: TextBuffer, is_word_start: np.ndarray
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return one row per word, along with the row offsets of each text.

        Words start at the beginning of each text and at the bytes flagged in ``is_word_start``.
        """
        is_boundary = np.append(is_word_start, True)
        is_boundary[texts.bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(texts.data)
        )
        encoded = pc.dictionary_encode(words)
        rows = self._rows_of(encoded.dictionary).take(encoded.indices)
        return rows, np.searchsorted(word_offsets, texts.bounds)

    def _rows_of(self, distinct_words: pa.Array) -> pa.RecordBatch:
        buffer = TextBuffer(distinct_words)
        slots = buffer.hashes(buffer.bounds[:-1], buffer.bounds[1:]) & np.uint64(
            _CACHE_SLOTS - 1
        )
        cache_indices = self._slots[slots]
        is_cached = pc.equal(self._words.take(cache_indices), distinct_words).to_numpy(
            zero_copy_only=False
        )
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)
        computed_batches = (
            self._describe(
                distinct_words.take(misses[start : start + _WORDS_PER_CALL]).to_pylist()
            )
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        rows = pa.concat_batches(
            [self._rows.take(cache_indices[hits]), *computed_batches]
        )
        rows = rows.take(np.argsort(np.append(hits, misses)))
        to_cache = misses[cache_indices[misses] == 0]
        to_cache = np.sort(to_cache[np.unique(slots[to_cache], return_index=True)[1]])
        to_cache = to_cache[
            np.cumsum(np.diff(buffer.bounds)[to_cache])
            < _MAX_CACHE_BYTES - self._words.nbytes
        ]
        if len(to_cache):
            self._slots[slots[to_cache]] = len(self._words) + np.arange(len(to_cache))
            self._words = pa.concat_arrays([self._words, distinct_words.take(to_cache)])
            self._rows = pa.concat_batches([self._rows, rows.take(to_cache)])
            pa.default_memory_pool().release_unused()
        return rows


def load_tokenizer(tokenizer_json: str, n_threads: int) -> Tokenizer:
    """Load a tokenizer from JSON. The first call in a process sets the library's thread pool size."""
    os.environ.setdefault("RAYON_NUM_THREADS", str(n_threads))
    return Tokenizer.from_str(tokenizer_json)


def encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Encode each word independently into token ids. The library processes the batch in parallel."""
    sequences = [
        words[n : n + _WORDS_PER_SEQUENCE]
        for n in range(0, len(words), _WORDS_PER_SEQUENCE)
    ]
    encodings = tokenizer.encode_batch(
        sequences, is_pretokenized=True, add_special_tokens=False
    )
    token_ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
    token_counts = [
        np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(sequence))
        for encoding, sequence in zip(encodings, sequences)
    ]
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.concatenate([np.empty(0, int), *token_counts])), token_ids
    )


def concat_word_ids(
    word_token_ids: pa.ListArray, text_offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the token ids of consecutive words into one list per text."""
    return pa.ListArray.from_arrays(
        word_token_ids.offsets.take(text_offsets), word_token_ids.values
    )
