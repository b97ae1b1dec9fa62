"""Order MinHash document fingerprints, implemented with native Spark SQL expressions.

A text is split into word k-mers, each tagged with its occurrence number so that repeats count.
A single hash of the tagged k-mer determines its bin and its priority within that bin, replacing
one permutation per bin. Each bin selects its few lowest k-mers and hashes them in text order
(Marçais et al., 2019). Two texts match in a bin only if they share those k-mers *in the same order*,
so the fraction of matching bins decreases with edit distance, even if passages are only reordered.

All steps operate on arrays within a row, in O(n log n) time for n words. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

KMER_WORDS = 2
KMERS_PER_BIN = 2

_BIN_BITS = 6
_HEX_DIGITS_PER_BIN = 4
_EMPTY_BIN = "-" * _HEX_DIGITS_PER_BIN
# Pack the hash and the text position into one long to avoid sorting structs.
_POSITION_BITS = 28
_POSITION_MASK = (1 << _POSITION_BITS) - 1
# Thai, Lao, Chinese and Japanese have no spaces between words, so treat each character as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"


def fingerprint(
    text: Column | str, kmer_words: int = KMER_WORDS, kmers_per_bin: int = KMERS_PER_BIN
) -> Column:
    """Compute a 256-character fingerprint: 64 bins of four hex digits, or dashes for an empty bin.

    Identical texts have identical fingerprints. A null or blank text has only empty bins, and a
    text with fewer than ``kmer_words`` words is treated as a single k-mer.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0)
    by_kmer = _let(words, lambda word_array: _sorted_kmers(word_array, kmer_words))
    by_priority = _let(by_kmer, _rehash_by_occurrence)
    return _let(by_priority, lambda entries: _build_signature(entries, kmers_per_bin))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching bins, ignoring bins empty on both sides; 1 if all are empty."""

    def split_bins(signature: Column | str) -> Column:
        return F.regexp_extract_all(signature, F.lit("." * _HEX_DIGITS_PER_BIN), 0)

    def compare_bins(a: Column, b: Column) -> Column:
        return F.when((a != _EMPTY_BIN) | (b != _EMPTY_BIN), a == b)

    def compute_match_ratio(comparisons: Column) -> Column:
        num_matches = F.size(F.filter(comparisons, lambda is_match: is_match))
        return F.when(F.size(comparisons) == 0, 1.0).otherwise(
            num_matches / F.size(comparisons)
        )

    return _let(
        F.array_compact(F.zip_with(split_bins(left), split_bins(right), compare_bins)),
        compute_match_ratio,
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, using binary search."""
    bits = F.sequence(F.log2(F.size(sorted_array) + 1).cast("int"), F.lit(0))

    def advance(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            acc
        )

    return F.aggregate(bits, F.lit(0), advance)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reuses it."""
    return F.transform(F.array(value), body)[0]


def _pack_entry(digest: Column, position: Column) -> Column:
    return F.shiftleft(digest, _POSITION_BITS).bitwiseOR(position)


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(_POSITION_MASK)


def _sorted_kmers(words: Column, kmer_words: int) -> Column:
    """Return packed k-mer entries, sorted so that equal k-mers are adjacent and in text order."""

    def pack_kmer(word: Column, position: Column) -> Column:
        next_words = (
            F.get(words, position + offset) for offset in range(1, kmer_words)
        )
        return _pack_entry(F.xxhash64(word, *next_words), position)

    num_kmers = F.greatest(F.size(words) - kmer_words + 1, F.lit(1))
    return F.sort_array(F.slice(F.transform(words, pack_kmer), 1, num_kmers))


def _rehash_by_occurrence(by_kmer: Column) -> Column:
    """Rehash each repeat of a k-mer with its occurrence number, then sort the entries again."""

    def rehash_if_repeated(entry: Column, index: Column) -> Column:
        kmer_hash = entry.bitwiseAND(~_POSITION_MASK)
        rehashed = _pack_entry(
            F.xxhash64(kmer_hash, index - count_below(by_kmer, kmer_hash)),
            _unpack_position(entry),
        )
        return F.when(F.get(by_kmer, index - 1) >= kmer_hash, rehashed).otherwise(entry)

    return F.sort_array(F.transform(by_kmer, rehash_if_repeated))


def _build_signature(by_priority: Column, kmers_per_bin: int) -> Column:
    """Build the hex signature from the lowest entries of each bin.

    An entry's high bits identify its bin, so each bin is contiguous in the sorted input.
    """
    bin_shift = 64 - _BIN_BITS
    half_bins = 1 << (_BIN_BITS - 1)

    def get_lowest_entries(bin_id: Column) -> Column:
        bin_start = count_below(
            by_priority, F.shiftleft(bin_id.cast("bigint"), bin_shift)
        )
        candidates = _let(
            bin_start,
            lambda start: F.array(
                *(F.get(by_priority, start + i) for i in range(kmers_per_bin))
            ),
        )
        return F.filter(
            candidates, lambda entry: F.shiftright(entry, bin_shift) == bin_id
        )

    def repack_by_position(entry: Column) -> Column:
        digest = F.shiftrightunsigned(entry, _POSITION_BITS + 1)
        return F.shiftleft(_unpack_position(entry), 63 - _POSITION_BITS).bitwiseOR(
            digest
        )

    def encode_bin(entries: Column) -> Column:
        by_position = F.sort_array(F.transform(entries, repack_by_position))
        digest = F.xxhash64(
            F.transform(by_position, lambda e: F.shiftleft(e, _POSITION_BITS + 1))
        )
        return F.when(
            F.size(entries) > 0,
            F.substring(F.hex(digest), -_HEX_DIGITS_PER_BIN, _HEX_DIGITS_PER_BIN),
        )

    bins = F.transform(
        F.sequence(F.lit(-half_bins), F.lit(half_bins - 1)), get_lowest_entries
    )
    return F.lower(F.array_join(F.transform(bins, encode_bin), "", _EMPTY_BIN))
