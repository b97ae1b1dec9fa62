"""Exact substring deduplication using prefix doubling on a sparse suffix array.

Ranking the suffix at every byte would shuffle hundreds of times the corpus size, so suffixes start
only at *anchors* (minimisers): among any ``seed`` consecutive positions, the one whose next few
bytes have the lowest hash. Equal strings have anchors at the same offsets, and about one position
in ``seed / 2`` is an anchor.

1. Rank anchors by their first ``seed`` bytes.
2. Pair each suffix with the one starting at the last anchor within its known prefix, roughly
   doubling the prefix length. Spark sorts the rank pairs and assigns new ranks. A suffix is done
   once its rank is unique, or once its prefix reaches ``min_bytes`` and is a confirmed repeat.
3. Refine the repeats, whose boundaries are still aligned to anchors. Every ``min_bytes`` window is
   assigned to the anchor among its first ``seed`` positions, and can only match a window whose
   anchor has the same initial rank. Windows not covered by a repeat are compared individually.

The result matches that of a full suffix array, barring 64-bit hash collisions between seeds or
windows. Ranks are counted before the shuffle, and the counts are used to salt the joins back to
the suffixes, so no single task receives every occurrence of a frequent passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType

from rainledger.llm.batches import (
    GOLDEN_RATIO_64,
    TextBuffer,
    to_list_array,
    split_batches,
    segment_positions,
    find_run_starts,
    rebatch_by_key,
)
from rainledger.llm.corpus import deduplicate_by_key, select_texts, sanitize_text
from rainledger.operators.skew import SaltingPlan, skew_join, split_by_keys
from rainledger.scratch import (
    materialize,
    materialize_step,
    new_scratch_path,
    scratch_scope,
)

MIN_BYTES = 200
SEED_BYTES = 96
ROWS_PER_GROUP = 10_000

_CHUNK_BYTES = 1 << 17
_CHUNK_EXCERPTS = 1000
_COMPARISON_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "size": pa.int32(),
        "digest": pa.int64(),
    }
)
_POSITION_KEY = ("doc_id", "start")
_ANCHOR_SCHEMA = "doc_id bigint, seed bigint, start int, hop int, lead int, windows int"


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    seed: int = SEED_BYTES,
    lot_rows: int = ROWS_PER_GROUP,
) -> DataFrame:
    """Find the byte ranges covered by substrings of length ``min_bytes`` that repeat in ``docs``.

    Returns ``doc_id`` and ``spans``, the maximal (start, stop) UTF-8 byte ranges, for documents
    with at least one repeat. All occurrences count, including overlapping ones within a document,
    but substrings never cross document boundaries. ``seed`` (seed length in bytes) and ``lot_rows``
    (target rows per salted group) affect performance only.

    Null text is treated as empty and rows with a null id are ignored. Rows that share an id are
    deduplicated, keeping the maximum text value.
    """
    if not 1 <= seed <= (min_bytes + 1) // 2:
        raise ValueError("seed must be positive and at most half of min_bytes")
    texts = deduplicate_by_key(select_texts(docs)).where(
        F.octet_length("text") >= min_bytes
    )
    output_path = new_scratch_path(docs.sparkSession, "spans")
    with scratch_scope(docs.sparkSession):
        unranked_anchors = texts.mapInArrow(
            partial(_find_anchors, min_bytes=min_bytes, seed=seed), _ANCHOR_SCHEMA
        )
        anchors = materialize_step(_rerank(unranked_anchors, ["seed"], lot_rows))
        repeats = _run_prefix_doubling(anchors, min_bytes, seed, lot_rows)
        candidates = anchors.where("windows > 0").selectExpr(
            "doc_id",
            "start - lead AS start",
            f"windows + {min_bytes - 1} AS size",
            "rank",
        )
        coarse_spans = materialize_step(
            _merge_ranges(repeats.unionByName(candidates, allowMissingColumns=True))
        )
        unresolved_df = coarse_spans.select("doc_id", F.inline("unsettled"))
        boundary_ranges = _refine_span_boundaries(
            texts, candidates, unresolved_df, min_bytes, lot_rows
        )
        confirmed_ranges = coarse_spans.selectExpr(
            "doc_id", "inline(spans)"
        ).selectExpr("doc_id", "start", "stop - start AS size", "bigint(NULL) AS rank")
        spans = _merge_ranges(
            confirmed_ranges.unionByName(boundary_ranges, allowMissingColumns=True)
        )
        return materialize_step(spans.select("doc_id", "spans"), output_path)


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``spans`` (empty if there are none) and ``kept``, the bytes of ``text`` outside them.

    Existing columns with those names are replaced. ``kept`` may contain partial UTF-8 characters.
    """
    text_bytes = sanitize_text().cast("binary")
    spans_or_empty = F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType))
    joined_df = docs.drop("spans").join(spans, "doc_id", "left")
    return joined_df.withColumns(
        {"spans": spans_or_empty, "kept": _remove_spans_udf(text_bytes, spans_or_empty)}
    )


def remove_byte_ranges(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Remove byte ranges from binary or string values. For strings, also drop partial characters."""
    has_spans = pc.greater(spans.value_lengths().fill_null(0), 0)
    cleaned_texts = []
    for text, doc_spans in zip(
        texts.filter(has_spans), spans.filter(has_spans).to_pylist()
    ):
        text_bytes = text.as_buffer().to_pybytes()
        offsets = [
            0,
            *(offset for span in doc_spans for offset in span.values()),
            len(text_bytes),
        ]
        remaining = b"".join(
            text_bytes[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
        )
        cleaned_texts.append(
            remaining.decode(errors="ignore")
            if isinstance(text, pa.StringScalar)
            else remaining
        )
    return pc.replace_with_mask(texts, has_spans, pa.array(cleaned_texts, texts.type))


def _find_anchors(
    batches: Iterable[pa.RecordBatch], min_bytes: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per anchor, including its seed hash and assigned windows.

    ``hop`` is the distance to the last anchor within ``seed`` bytes. ``windows`` is the number of
    consecutive windows assigned to the anchor; the first starts ``lead`` bytes before it.
    """
    for chunk in split_batches(batches, max_bytes=_CHUNK_BYTES):
        texts = TextBuffer(chunk["text"])
        run_starts, positions = _find_minimisers(texts, seed)
        doc_indices = np.searchsorted(texts.bounds, run_starts, "right") - 1
        doc_ends = texts.bounds[doc_indices + 1]
        window_counts = (
            np.minimum(
                np.append(run_starts[1:], doc_ends[-1]), doc_ends - min_bytes + 1
            )
            - run_starts
        )
        in_bounds = positions + seed <= doc_ends
        run_starts = run_starts[in_bounds]
        positions = positions[in_bounds]
        doc_indices = doc_indices[in_bounds]
        window_counts = window_counts[in_bounds]
        hops = (
            positions[np.searchsorted(positions, positions + seed, "right") - 1]
            - positions
        )
        int_columns = (
            positions - texts.bounds[doc_indices],
            hops,
            positions - run_starts,
            window_counts.clip(0),
        )
        yield pa.record_batch(
            [
                chunk["doc_id"].take(doc_indices),
                _hash_windows(texts, positions, seed),
                *np.array(int_columns, np.int32),
            ],
            ["doc_id", "seed", "start", "hop", "lead", "windows"],
        )


def _find_minimisers(texts: TextBuffer, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each run of windows sharing a minimiser, and that minimiser's position.

    A minimiser is the position with the lowest hash in a window of ``width`` positions. A new run
    also begins at the start of each text.
    """
    run_starts = []
    minimisers = []
    previous_minimiser = -1
    for offset in range(0, len(texts.data), _CHUNK_BYTES):
        size = min(_CHUNK_BYTES, len(texts.data) - offset)
        octets = texts.octets[offset : offset + size + width]
        # Pack the hash into the high 32 bits and the position into the low 32, so ties break left.
        keys = (
            _mask_to_prefix(octets, width) * GOLDEN_RATIO_64
            >> np.uint64(32)
            << np.uint64(32)
        )
        keys |= np.arange(len(keys), dtype=np.uint64)
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            keys[:-step] = np.minimum(keys[:-step], keys[step:])
            current_width += step
        min_positions = keys[:size].astype(np.uint32).astype(np.int64) + offset
        is_run_start = np.diff(min_positions, prepend=previous_minimiser) != 0
        is_run_start[
            texts.bounds[(texts.bounds >= offset) & (texts.bounds < offset + size)]
            - offset
        ] = True
        local_starts = np.flatnonzero(is_run_start)
        run_starts.append(local_starts + offset)
        minimisers.append(min_positions[local_starts])
        previous_minimiser = min_positions[-1]
    return np.concatenate(run_starts), np.concatenate(minimisers)


def _hash_windows(texts: TextBuffer, starts: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of the ``size``-byte window at each offset in ``starts``."""
    digests = np.zeros(len(starts), np.uint64)
    for offset in range(0, size, 8):
        digests += _mask_to_prefix(texts.octets[offset:][starts], size - offset)
        digests *= GOLDEN_RATIO_64
        digests ^= digests >> np.uint64(32)
        digests *= GOLDEN_RATIO_64
    return digests.view(np.int64)


def _mask_to_prefix(octets: np.ndarray, size: int) -> np.ndarray:
    return octets if size >= 8 else octets & np.uint64((1 << 8 * size) - 1)


def _rerank(suffixes: DataFrame, key_cols: Sequence[str], lot_rows: int) -> DataFrame:
    """Replace ``key_cols`` with one rank per distinct key, dropping suffixes with a unique key."""
    duplicate_keys = suffixes.groupBy(*key_cols).count().where("count > 1")
    ranked_keys = duplicate_keys.sortWithinPartitions(*key_cols).withColumn(
        "rank", F.monotonically_increasing_id()
    )
    # Materialize the generated ids so they cannot change when a task is retried.
    ranks = materialize_step(ranked_keys)
    return (
        SaltingPlan.of(ranks, key_cols, lot_rows)
        .join(suffixes, ranks.drop("count"), key_cols, _POSITION_KEY)
        .drop(*key_cols)
    )


def _run_prefix_doubling(
    anchors: DataFrame, min_bytes: int, seed: int, lot_rows: int
) -> DataFrame:
    """Return the prefixes (doc_id, start, size) that reach ``min_bytes`` with a non-unique rank."""
    suffixes = anchors.select(
        "doc_id", "start", "hop", F.lit(seed).alias("size"), "rank"
    )
    repeat_dfs = [suffixes.where(F.col("size") >= min_bytes)]
    while not (
        pending_df := suffixes.where(f"size < {min_bytes} AND hop > 0")
    ).isEmpty():
        heads = pending_df.selectExpr(
            "doc_id", "start + hop AS start", "hop AS gap", "rank AS head"
        )
        pairs = heads.join(suffixes, ["doc_id", "start"]).selectExpr(
            "doc_id",
            "start - gap AS start",
            "hop + gap AS hop",
            "size + gap AS size",
            "head",
            "gap",
            "rank AS tail",
        )
        path = new_scratch_path(anchors.sparkSession, "ranks")
        with scratch_scope(anchors.sparkSession):
            ranked_df = _rerank(
                materialize_step(pairs), ["head", "gap", "tail"], lot_rows
            )
            suffixes = materialize_step(ranked_df, path)
        repeat_dfs.append(suffixes.where(F.col("size") >= min_bytes))
    return reduce(DataFrame.unionByName, repeat_dfs).select("doc_id", "start", "size")


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's confirmed ranges (those with a null ``rank``) into ``spans``.

    ``unsettled`` lists the start and rank of the candidate ranges not contained in any span.
    """

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_columns = [
                column.to_numpy() for column in batch["ranges"].flatten().flatten()
            ]
            offsets = batch["ranges"].offsets.to_numpy()
            merged = [
                _merge_intervals(*(c[a:b] for c in flat_columns))
                for a, b in zip(offsets, offsets[1:])
            ]
            span_starts, span_stops, starts, ranks = (
                to_list_array(list(parts)) for parts in zip(*merged)
            )
            spans = _zip_lists(start=span_starts, stop=span_stops)
            unresolved = _zip_lists(start=starts, rank=ranks)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": spans, "unsettled": unresolved}
            )

    ranges_agg = F.collect_list(
        F.struct("start", "size", F.coalesce("rank", F.lit(-1)))
    )
    return (
        ranges.repartition("doc_id")
        .groupBy("doc_id")
        .agg(ranges_agg.alias("ranges"))
        .mapInArrow(
            merge,
            "doc_id bigint, spans array<struct<start bigint, stop bigint>>, "
            "unsettled array<struct<start bigint, rank bigint>>",
        )
    )


def _merge_intervals(
    start: np.ndarray, size: np.ndarray, rank: np.ndarray
) -> tuple[np.ndarray, ...]:
    stop, is_repeat = start + size, rank < 0
    span_starts = np.sort(start[is_repeat])
    span_stops = np.sort(stop[is_repeat])
    gaps = np.flatnonzero(span_starts[1:] > span_stops[:-1])
    span_starts = np.append(span_starts[:1], span_starts[gaps + 1])
    span_stops = np.append(span_stops[gaps], span_stops[-1:])
    covered_until = np.append(0, span_stops)[
        np.searchsorted(span_starts, start, "right")
    ]
    return (
        span_starts,
        span_stops,
        start[stop > covered_until],
        rank[stop > covered_until],
    )


def _zip_lists(**lists: pa.ListArray) -> pa.ListArray:
    structs = pa.StructArray.from_arrays(
        [array.values for array in lists.values()], list(lists)
    )
    return pa.ListArray.from_arrays(lists["start"].offsets, structs)


def _refine_span_boundaries(
    texts: DataFrame,
    candidates: DataFrame,
    unresolved_df: DataFrame,
    min_bytes: int,
    lot_rows: int,
) -> DataFrame:
    """Find the repeated windows (doc_id, start, size) in the unresolved candidate ranges.

    Each is compared with all ``candidates`` of the same rank, in salted groups of about
    ``lot_rows`` rows. If a rank spans several groups, each group emits its distinct windows for a
    second comparison across groups.
    """
    unresolved_ranks = unresolved_df.select("rank").distinct()
    rank_counts = materialize(
        candidates.groupBy("rank").count().join(unresolved_ranks, "rank")
    )
    groups_per_rank = rank_counts.select(
        "rank", F.ceil(F.col("count") / lot_rows).alias("lots")
    )
    unresolved_flags = unresolved_df.selectExpr(
        "doc_id", "int(start) AS start", "true AS asks"
    )
    candidates_by_doc = (
        SaltingPlan.of(rank_counts, ["rank"], lot_rows)
        .join(candidates, groups_per_rank, ["rank"], _POSITION_KEY)
        .unionByName(unresolved_flags, allowMissingColumns=True)
        .repartition("doc_id")
        .groupBy("doc_id", "start")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("size", "rank", "lots", "asks")
            )
        )
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("start", "size", "rank", "lots", "asks")).alias(
                "reaches"
            )
        )
    )
    candidates_by_doc = materialize_step(candidates_by_doc)
    matched_docs, _ = split_by_keys(texts, candidates_by_doc, ["doc_id"])
    excerpts = (
        matched_docs.select("doc_id", F.col("text").cast("binary"))
        .join(candidates_by_doc, "doc_id")
        .selectExpr("doc_id", "text", "inline(reaches)")
        .selectExpr(
            "xxhash64(rank, pmod(xxhash64(doc_id, start), lots)) AS lot",
            "lots > 1 AS partial",
            "asks IS NOT NULL AS asks",
            "doc_id",
            "start",
            "substring(text, start + 1, size) AS bytes",
        )
    )
    comparison_df = materialize_step(
        excerpts.repartition("lot")
        .sortWithinPartitions("lot")
        .mapInArrow(
            partial(_compare_windows, min_bytes=min_bytes),
            from_arrow_schema(_COMPARISON_SCHEMA),
        )
    )
    hashed_windows = comparison_df.where("digest IS NOT NULL")
    duplicate_digests = hashed_windows.groupBy("digest").count().where("count > 1")
    cross_group_repeats = skew_join(
        hashed_windows, duplicate_digests, ["digest"], "left_semi"
    )
    return (
        comparison_df.where("digest IS NULL")
        .unionByName(cross_group_repeats)
        .drop("digest")
    )


def _compare_windows(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows (null digest) and hashed windows to compare across groups."""
    for chunk in rebatch_by_key(batches, "lot", _CHUNK_EXCERPTS):
        encoded = pc.dictionary_encode(chunk["bytes"])
        texts = TextBuffer(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        _, first_rows, excerpt_counts = np.unique(
            codes, return_index=True, return_counts=True
        )
        sizes = np.diff(texts.bounds)
        excerpt_ids = np.repeat(np.arange(len(sizes)), sizes - min_bytes + 1)
        offsets = segment_positions(sizes - min_bytes + 1)
        digests = _hash_windows(texts, texts.bounds[excerpt_ids] + offsets, min_bytes)
        order = np.argsort(digests)
        digest_starts = find_run_starts(digests[order])
        digest_counts = np.diff(digest_starts, append=len(order))

        def build_batch(rows: np.ndarray, offset, size, digest=None) -> pa.RecordBatch:
            starts = chunk["start"].to_numpy()[rows] + offset
            digest = pa.nulls(len(rows)) if digest is None else digest
            columns = [
                chunk["doc_id"].take(rows),
                starts,
                np.full(len(rows), size),
                digest,
            ]
            return pa.record_batch(columns, _COMPARISON_SCHEMA)

        duplicate_rows = np.flatnonzero(
            (excerpt_counts[codes] > 1) & chunk["asks"].to_numpy(zero_copy_only=False)
        )
        yield build_batch(duplicate_rows, 0, sizes[codes[duplicate_rows]])
        matches = np.sort(order[np.repeat(digest_counts > 1, digest_counts)])
        run_starts = find_run_starts(
            texts.bounds[excerpt_ids[matches]]
            + offsets[matches]
            - np.arange(len(matches))
        )
        run_sizes = np.diff(run_starts, append=len(matches)) + min_bytes - 1
        yield build_batch(
            first_rows[excerpt_ids[matches[run_starts]]],
            offsets[matches[run_starts]],
            run_sizes,
        )
        distinct_windows = order[digest_starts]
        distinct_windows = distinct_windows[
            chunk["partial"].to_numpy(zero_copy_only=False)[
                first_rows[excerpt_ids[distinct_windows]]
            ]
        ]
        yield build_batch(
            first_rows[excerpt_ids[distinct_windows]],
            offsets[distinct_windows],
            min_bytes,
            digests[distinct_windows],
        )


@F.arrow_udf(BinaryType())
def _remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return remove_byte_ranges(texts, spans)
