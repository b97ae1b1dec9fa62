"""Main text extraction from web pages, using a suffix array to detect each host's template.

Boilerplate identified by markup is removed first. The remaining template is detected by repetition:
the token streams of a host's pages are concatenated, a suffix array finds long token runs (n-grams)
that occur on many distinct pages, and the blocks covered by those runs are removed.

Large hosts are hash-partitioned into shards of bounded size. A run that occurs on a given fraction
of a host's pages reaches that fraction in at least one shard, so the per-shard suffix arrays yield
every such run as a candidate. A second pass counts the candidates across all shards. The result is
equivalent to using one suffix array per host. All passes reuse the same shuffle of the parsed pages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.llm.batches import (
    NON_SPACE_CLASSES,
    sizes_to_offsets,
    split_batches,
    tokenize_and_hash,
    segment_positions,
    shingles,
)
from rainledger.llm.corpus import sanitize_text
from rainledger.llm.html_blocks import page_blocks
from rainledger.operators.skew import broadcast_if_small
from rainledger.scratch import materialize

SHARD_BYTES = 1 << 21

_SHARD_KEY = ("host", "shard")
_PARSED_SCHEMA = (
    "page_id bigint, url string, host string, shards bigint, shard bigint, "
    "blocks array<string>, prose array<boolean>, marked boolean"
)


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a run of ``tokens`` tokens as template text.

    The run must occur on at least a ``share`` fraction of a host's pages and on at least ``pages``
    pages (``marked_pages`` within an article identified by markup). The ``share`` threshold prevents
    passages quoted by a few articles from being misclassified as template text.
    """

    tokens: int = 8
    share: float = 0.5
    pages: int = 2
    marked_pages: int = 4


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted ``text`` for each (page_id, url, html) row.

    ``text`` contains the article's blocks in page order, separated by blank lines. It is empty if
    the HTML is null or contains only boilerplate. Pages whose URL has no host are filtered by markup
    only. Null and duplicate IDs pass through, and duplicate pages keep their article text.
    ``shard_bytes`` controls how much HTML is processed at once and does not affect the result.
    """
    host = F.regexp_extract(
        "url", r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.coalesce(F.lower(host), F.lit("")).alias("host"),
        sanitize_text("html"),
    )
    host_bytes = F.sum(F.octet_length("html") + 100)
    host_stats = materialize(
        pages.groupBy("host").agg(
            F.count("*").alias("host_pages"),
            F.ceil(host_bytes / shard_bytes).alias("shards"),
        )
    )
    large_hosts = broadcast_if_small(
        host_stats.filter("shards > 1").select("host", "shards")
    )
    num_shards = F.coalesce("shards", F.lit(1))
    shard_id = F.pmod(F.xxhash64("page_id", "url"), num_shards)
    parsed_shards = (
        pages.join(large_hosts, "host", "left")
        .select(
            "page_id",
            "url",
            "host",
            num_shards.alias("shards"),
            shard_id.alias("shard"),
            "html",
        )
        .mapInArrow(_parse, _PARSED_SCHEMA)
        .repartition(*_SHARD_KEY)
        .groupBy(*_SHARD_KEY)
    )

    def replicate_to_shards(runs: DataFrame) -> DataFrame:
        shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
        return runs.join(host_stats, "host").select("*", shard_ids)

    candidates = parsed_shards.applyInArrow(
        lambda shard: _find_template_candidates(shard, rule), "host string, run bigint"
    )
    partial_counts = parsed_shards.cogroup(
        replicate_to_shards(candidates.distinct()).groupBy(*_SHARD_KEY)
    ).applyInArrow(
        lambda shard, runs: _count_candidate_pages(shard, runs, rule),
        "host string, run bigint, pages bigint",
    )
    total_counts = partial_counts.groupBy("host", "run").agg(
        F.sum("pages").alias("pages")
    )
    template = replicate_to_shards(total_counts).filter(
        F.col("pages") >= rule.share * F.col("host_pages")
    )
    return parsed_shards.cogroup(template.groupBy(*_SHARD_KEY)).applyInArrow(
        lambda shard, runs: _strip_template(shard, runs, rule),
        "page_id bigint, url string, text string",
    )


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by their first ``depth`` tokens, and each prefix's dense rank."""
    keys, prefix_len = tokens, 1
    while True:
        suffixes = np.argsort(keys)
        sorted_keys = keys[suffixes]
        prefix_ranks = np.cumsum(np.append(True, sorted_keys[1:] != sorted_keys[:-1]))
        if prefix_len >= depth:
            return suffixes, prefix_ranks
        ranks = np.empty(len(tokens), np.int64)
        ranks[suffixes] = prefix_ranks
        step = min(prefix_len, depth - prefix_len)
        keys = ranks * (len(tokens) + 1)
        keys[:-step] += ranks[step:]
        prefix_len += step


class _TokenStream:
    """The concatenated tokens of a shard's pages.

    Every block ends with a padding token. Non-prose blocks are padded to at least a full run, so a
    short label such as "Share" can be classified as template text while a recurring heading is not.
    """

    def __init__(self, shard: pa.Table, run_length: int):
        block_lists = shard["blocks"].combine_chunks()
        self.blocks = block_lists.flatten()
        self.page_blocks = sizes_to_offsets(block_lists.value_lengths().to_numpy())
        word_spans, hashes = tokenize_and_hash(self.blocks, NON_SPACE_CLASSES)
        self.words = np.diff(word_spans.bounds)
        is_prose = (
            shard["prose"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        block_sizes = np.maximum(self.words + 1, np.where(is_prose, 0, run_length))
        self.block_starts = sizes_to_offsets(block_sizes)
        self.tokens = np.zeros(self.block_starts[-1] + run_length, np.uint64)
        self.tokens[
            np.repeat(self.block_starts[:-1], self.words)
            + segment_positions(self.words)
        ] = hashes
        self.runs = shingles(self.tokens, run_length).view(np.int64)
        # Page index of the run starting at each token, or -1 if the run crosses a page boundary.
        page_sizes = np.diff(self.block_starts[self.page_blocks])
        page_indices = np.repeat([*range(len(shard)), -1], [*page_sizes, run_length])
        self.pages = np.where(
            page_indices == np.roll(page_indices, 1 - run_length), page_indices, -1
        )

    def find(self, sorted_runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions where ``sorted_runs`` occur and the index of the run at each one."""
        run_indices = np.searchsorted(sorted_runs, self.runs).clip(
            max=len(sorted_runs) - 1
        )
        positions = np.flatnonzero(sorted_runs[run_indices] == self.runs)
        positions = positions[self.pages[positions] >= 0]
        return positions, run_indices[positions]

    def distinct_pages(
        self, positions: np.ndarray, group_ids: np.ndarray
    ) -> np.ndarray:
        """Count the distinct pages among each group's positions."""
        group_page_keys = np.sort(group_ids << 32 | self.pages[positions])
        return np.bincount(
            group_page_keys[np.diff(group_page_keys, prepend=-1) != 0] >> 32
        )


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "html"):
        pages, marked_flags = zip(*map(page_blocks, chunk["html"].to_pylist()))
        texts = [[block.text for block in page] for page in pages]
        prose_flags = [[block.prose for block in page] for page in pages]
        yield (
            chunk.drop_columns("html")
            .append_column("blocks", pa.array(texts, pa.list_(pa.string())))
            .append_column("prose", pa.array(prose_flags, pa.list_(pa.bool_())))
            .append_column("marked", pa.array(marked_flags))
        )


def _find_template_candidates(shard: pa.Table, rule: TemplateRule) -> pa.Table:
    """Return the runs that occur on at least ``rule.share`` of this shard's pages."""
    is_only_shard = shard["shards"][0].as_py() == 1
    min_pages = max(rule.share * len(shard), rule.pages if is_only_shard else 1)
    if not shard["host"][0].as_py() or len(shard) < min_pages:
        return _build_host_table(shard, run=[])
    stream = _TokenStream(shard, rule.tokens)
    suffixes, prefix_ranks = suffix_array(stream.tokens, rule.tokens)
    is_frequent = (np.bincount(prefix_ranks)[prefix_ranks] >= min_pages) & (
        stream.pages[suffixes] >= 0
    )
    suffixes = suffixes[is_frequent]
    prefix_ranks = prefix_ranks[is_frequent]
    is_candidate = (
        stream.distinct_pages(suffixes, prefix_ranks)[prefix_ranks] >= min_pages
    )
    return _build_host_table(shard, run=np.unique(stream.runs[suffixes[is_candidate]]))


def _count_candidate_pages(
    shard: pa.Table, candidates: pa.Table, rule: TemplateRule
) -> pa.Table:
    if not len(shard) or not len(candidates):
        return _build_host_table(shard, run=[], pages=[])
    stream = _TokenStream(shard, rule.tokens)
    sorted_runs = np.sort(candidates["run"].to_numpy())
    page_counts = stream.distinct_pages(*stream.find(sorted_runs))
    return _build_host_table(
        shard,
        run=sorted_runs[np.flatnonzero(page_counts)],
        pages=page_counts[page_counts > 0],
    )


def _build_host_table(shard: pa.Table, **columns: Iterable[int]) -> pa.Table:
    arrays = {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    return pa.table(
        {"host": shard["host"].take(np.zeros(len(arrays["run"]), int)), **arrays}
    )


def _strip_template(
    shard: pa.Table, template: pa.Table, rule: TemplateRule
) -> pa.Table:
    """Remove blocks covered by the ``template`` runs and concatenate each page's remaining blocks."""
    pages = shard["blocks"].to_pylist()
    if len(shard) and len(template):
        stream = _TokenStream(shard, rule.tokens)
        page_freq = _block_page_frequency(stream, template.sort_by("run"), rule.tokens)
        for page_index, is_marked in enumerate(shard["marked"].to_pylist()):
            block_slice = slice(*stream.page_blocks[page_index : page_index + 2])
            if page_freq[block_slice].any():
                # Keep blocks no more frequent than the article itself: they belong to a duplicated article.
                page_freq_by_word = np.repeat(
                    page_freq[block_slice], stream.words[block_slice]
                )
                baseline_freq = np.quantile(
                    page_freq_by_word, 0.25 if is_marked else 0, method="lower"
                )
                min_pages = rule.marked_pages if is_marked else rule.pages
                keep_mask = (page_freq[block_slice] < min_pages) | (
                    page_freq[block_slice] <= baseline_freq
                )
                pages[page_index] = [
                    block for block, keep in zip(pages[page_index], keep_mask) if keep
                ]
    texts = pa.array(["\n\n".join(blocks) for blocks in pages], pa.string())
    return shard.select(["page_id", "url"]).append_column("text", texts)


def _block_page_frequency(
    stream: _TokenStream, template: pa.Table, run_length: int
) -> np.ndarray:
    """Return the highest page count among the template runs covering each block.

    The result is 0 unless the runs cover more than half of the block's words.
    """
    positions, run_indices = stream.find(template["run"].to_numpy())
    page_counts = template["pages"].to_numpy()[run_indices]
    page_freq_by_token = np.zeros(len(stream.tokens), np.int64)
    for offset in range(run_length):
        page_freq_by_token[positions + offset] = np.maximum(
            page_freq_by_token[positions + offset], page_counts
        )
    starts = stream.block_starts[:-1]
    covered_cumsum = sizes_to_offsets(page_freq_by_token > 0)
    is_mostly_covered = (
        2 * (covered_cumsum[starts + stream.words] - covered_cumsum[starts])
        > stream.words
    )
    return np.where(
        is_mostly_covered, np.maximum.reduceat(page_freq_by_token, starts), 0
    )
