"""Pack documents into training sequences using the minimum bin slack heuristic.

Each document is split into pieces that fill a whole sequence, plus a shorter remainder. The packing
plan is computed from the histogram of piece lengths alone, which has at most one entry per possible
length regardless of corpus size. Pieces are then assigned to sequences by joining with that plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rainledger.llm import word_cache
from rainledger.llm.batches import (
    TextBuffer,
    to_list_array,
    sizes_to_offsets,
    split_batches,
    segment_positions,
)
from rainledger.llm.corpus import deduplicate_by_key, select_texts
from rainledger.scratch import materialize

CAPACITY = 1024

# Pieces of equal length, such as all full-length ones, are numbered in this many independent buckets.
_NUM_BUCKETS = 1024
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_PLAN_COLUMNS = ["length", "first", "last", "copies", "sequence", "indent"]


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenise each full text, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``start`` (the piece's token offset), ``length``, ``doc_tokens`` and ``ids``,
    encoded as little-endian uint32. A null or empty text yields only ``eos_id``. Rows with a null id
    are dropped, and duplicate ids are deduplicated by keeping the greatest text.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_path)
    can_split_words = _splits_at_spaces(tokenizer)
    definition = spark.sparkContext.broadcast(tokenizer.to_str())
    threads = int(spark.conf.get("spark.task.cpus", "1"))

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _get_word_cache(definition.value, threads)
        for chunk in split_batches(batches):
            texts = TextBuffer(chunk["text"])
            words, bounds = cache.look_up(
                texts, _find_word_starts(texts.data) & can_split_words
            )
            encoded = word_cache.concat_word_ids(words["ids"], bounds)
            yield _build_pieces_batch(chunk["doc_id"], encoded, capacity, eos_id)

    return deduplicate_by_key(select_texts(docs)).mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece (doc_id, start, length, ...) a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0, and their pieces are contiguous. Pieces of equal length are placed
    in an order determined only by ``doc_id`` and ``start``. Empty input produces no sequences.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().collect())
    plan_rows = np.array(list(_slots(histogram, capacity)), np.int64).reshape(
        -1, len(_PLAN_COLUMNS)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(plan_rows.T), _PLAN_COLUMNS)
    )

    bucket = F.pmod(F.xxhash64("doc_id", "start"), F.lit(_NUM_BUCKETS)).alias("lot")
    bucketed = pieces.select(F.struct("*").alias("piece"), "length", bucket)
    length_window = Window.partitionBy("length").orderBy("lot")
    bucket_counts = bucketed.groupBy("length", "lot").count()
    bucket_counts = bucket_counts.withColumn(
        "before", F.sum("count").over(length_window) - F.col("count")
    )
    bucket_window = Window.partitionBy("length", "lot").orderBy(
        "piece.doc_id", "piece.start"
    )
    numbered = bucketed.join(bucket_counts, ["length", "lot"]).withColumn(
        "number", F.col("before") + F.row_number().over(bucket_window) - 1
    )
    # Safe to broadcast: capacity alone bounds the plan's size (see generate_packing_patterns).
    assigned = numbered.join(F.broadcast(plan), "length").filter(
        "number BETWEEN first AND last"
    )
    return assigned.selectExpr(
        "piece.*",
        "sequence + (number - first) DIV copies AS sequence_id",
        "indent + (number - first) % copies * length AS offset",
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, piece ``offsets``, ``n_tokens`` and ``ids``.

    ``ids`` is padded to ``capacity``, unless ``n_tokens`` is already a power of two.
    """

    def pad_sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = [np.frombuffer(ids, "<u4") for ids in batch["ids"].to_pylist()]
            pad_sizes = [
                capacity - len(ids) if len(ids) & (len(ids) - 1) else 0
                for ids in sequences
            ]
            padded = [
                np.append(ids, np.full(size, pad_id))
                for ids, size in zip(sequences, pad_sizes)
            ]
            yield batch.drop_columns("ids").append_column(
                "ids", to_list_array(padded, np.int32)
            )

    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .selectExpr(
            "sequence_id",
            "pieces.offset AS offsets",
            "n_tokens",
            "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
        )
        .mapInArrow(
            pad_sequences,
            "sequence_id bigint, offsets array<bigint>, n_tokens bigint, ids array<int>",
        )
    )


def generate_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (a multiset of lengths) with the number of sequences that use it.

    A pattern takes the longest remaining piece plus the multiset that minimises the slack (Fleszar
    and Hindi, 2002). It is repeated until some length has too few pieces left, which at least halves
    that length's remaining count and brings it below ``capacity``. There are therefore at most
    ``capacity * (1 + log2(capacity))`` patterns, regardless of the number of pieces.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    remaining = +Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        num_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        yield pattern, num_sequences
        for length, count in pattern.items():
            remaining[length] -= count * num_sequences
            if not remaining[length]:
                del remaining[length]


def solve_subset_sum(available: Mapping[int, int], target: int) -> Counter[int]:
    """Return piece counts by length with the largest total up to ``target``, preferring earlier lengths."""
    # Bit s of ``reachable`` is set if some of the pieces considered so far sum to s.
    reachable = 1
    mask = (2 << target) - 1
    history = []
    for length, count in available.items():
        if reachable >> target:
            break
        if length <= target:
            history.append((length, reachable))
            for _ in range(min(count, target // length)):
                reachable |= (reachable << length) & mask
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            selected[length] += 1
    return selected


def _slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield the packing plan rows. Each assigns pieces ``first`` to ``last`` of one length, ``copies``
    per sequence, to consecutive sequences starting at ``sequence``, from token offset ``indent``.
    """
    assigned_counts, sequence_id = Counter(), 0
    for pattern, num_sequences in generate_packing_patterns(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first = assigned_counts[length]
            assigned_counts[length] += count * num_sequences
            yield length, first, assigned_counts[length] - 1, count, sequence_id, offset
            offset += count * length
        sequence_id += num_sequences


@lru_cache(maxsize=1)
def _get_word_cache(definition: str, threads: int) -> word_cache.WordCache:
    """Return the worker process's word cache, which is reused across tasks."""
    tokenizer = word_cache.load_tokenizer(definition, threads)
    return word_cache.WordCache(
        lambda words: pa.record_batch(
            {"ids": word_cache.encode_words(tokenizer, words)}
        )
    )


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether the byte-level regex alone determines the pre-tokenisation boundaries."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not any(
            " " in token.content or token.lstrip or token.rstrip
            for token in added_tokens
        )
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces where the byte-level regex is guaranteed to split.

    It splits before the first and last space of a run, identified by a preceding visible ASCII
    character or a following lower-case letter. Other adjacent bytes may themselves be whitespace.
    """
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    is_boundary[:-1] |= (data[1:] >= ord("a")) & (data[1:] <= ord("z"))
    return is_boundary & (data == ord(" "))


def _build_pieces_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    doc_offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], eos_id).astype("<u4")
    doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = segment_positions(piece_counts) * capacity
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
    byte_offsets = (4 * sizes_to_offsets(lengths)).astype(np.int32)
    blobs = pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    )
    return pa.record_batch(
        [doc_ids.take(doc_indices), starts, lengths, doc_lengths[doc_indices], blobs],
        ["doc_id", "start", "length", "doc_tokens", "ids"],
    )
