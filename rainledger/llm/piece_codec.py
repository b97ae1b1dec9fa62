"""SentencePiece encoding and decoding of a corpus, with the ``tokenizers`` library as backend.

The model file is read once and broadcast, so executors do not need a local copy. Neither encoding
nor decoding triggers a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rainledger.llm import word_cache
from rainledger.llm.batches import TextBuffer, sizes_to_offsets, split_batches
from rainledger.llm.corpus import select_texts
from rainledger.llm.piece_model import SPACE_MARKER, PieceModel

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, parity boolean, round_trip boolean"


def encode_pieces(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Encode each full text to token ids, in batches, using ``threads`` threads per task.

    Returns ``doc_id``, ``ids``, ``parity`` (the backend matches the ``sentencepiece`` library on
    every word) and ``round_trip`` (the ids decode to the original text; false if the text contains
    the space marker U+2581 or is changed by normalisation). On a mismatch, the word gets the
    ``sentencepiece`` ids. Null or empty text produces no ids. Rows are encoded independently, so
    null and duplicate ``doc_id`` values pass through.
    """
    model_bytes = Path(model_path).read_bytes()
    model = PieceModel.parse(model_bytes)
    can_split_words = model.splits_at_spaces()
    sc = docs.sparkSession.sparkContext
    broadcast_model = sc.broadcast(
        (model_bytes, model.tokenizer().to_str(), _Decoder(model))
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proto, definition, decoder = broadcast_model.value
        cache = _get_word_cache(proto, definition, threads)
        for chunk in split_batches(batches):
            # Prepend a space so the first word of each text is handled like any other word.
            prefixed_texts = TextBuffer(pc.utf8_replace_slice(chunk["text"], 0, 0, " "))
            words, offsets = cache.look_up(
                prefixed_texts, _find_word_starts(prefixed_texts) & can_split_words
            )
            ids = word_cache.concat_word_ids(words["ids"], offsets)
            parity = (
                np.diff(sizes_to_offsets(words["differs"].to_numpy())[offsets]) == 0
            )
            round_trip = pc.equal(decoder.decode(ids), chunk["text"])
            yield pa.record_batch(
                [chunk["doc_id"], ids, parity, round_trip],
                ["doc_id", "ids", "parity", "round_trip"],
            )

    return select_texts(docs).mapInArrow(encode, _ENCODED_SCHEMA)


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into the ``text`` column.

    A null list decodes to an empty string and control ids are skipped. Null and out-of-vocabulary
    ids decode to the model's unknown-token text. Byte pieces that are invalid UTF-8 become U+FFFD.
    """
    decoder = _Decoder(PieceModel.parse(Path(model_path).read_bytes()))
    broadcast_decoder = encoded_df.sparkSession.sparkContext.broadcast(decoder)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_decoder.value.decode(ids)

    return encoded_df.withColumn("text", decode("ids"))


@lru_cache(maxsize=1)
def _get_word_cache(
    proto: bytes, definition: str, threads: int
) -> word_cache.WordCache:
    """Return a cache of each word's token ids and ``sentencepiece`` mismatch flag.

    The cache is reused by later tasks on the same worker.
    """
    tokenizer = word_cache.load_tokenizer(definition, threads)
    reference_tokenizer = SentencePieceProcessor(model_proto=proto)

    def encode_and_verify(prefixed_words: list[str]) -> pa.RecordBatch:
        words = [word[1:] for word in prefixed_words]
        ids = word_cache.encode_words(tokenizer, words)
        expected = pa.array(
            reference_tokenizer.encode(words, num_threads=threads), ids.type
        )
        mismatches = np.zeros(len(words), np.int8)
        if not ids.equals(expected):
            mismatches[:] = [
                a != b for a, b in zip(ids.to_pylist(), expected.to_pylist())
            ]
            ids = pc.if_else(mismatches > 0, expected, ids)
        return pa.record_batch({"ids": ids, "differs": mismatches})

    return word_cache.WordCache(encode_and_verify)


class _Decoder:
    """Decodes a batch of token ids with a single vectorised byte lookup."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(
            [*model.surfaces(), model.unknown_surface], pa.large_binary()
        )
        self._prefix = " " if model.dummy_prefix else ""

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        oov_id = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(oov_id).to_numpy()
        pieces = TextBuffer(
            self._surfaces.take(np.where((ids < 0) | (ids > oov_id), oov_id, ids))
        )
        offsets = pieces.bounds[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = (
            pieces.data[start:stop].tobytes()
            for start, stop in zip(offsets, offsets[1:])
        )
        decoded = [
            text.decode(errors="replace").removeprefix(self._prefix) for text in texts
        ]
        return pa.array(decoded, pa.string())


def _find_word_starts(texts: TextBuffer) -> np.ndarray:
    """Return a boolean mask of the spaces that start a word.

    Excludes spaces that end a text, or that follow another space or a space marker. The marker is
    detected by its last byte only.
    """
    is_word_start = texts.data == ord(" ")
    is_word_start[1:] &= ~is_word_start[:-1] & (
        texts.data[:-1] != SPACE_MARKER.encode()[-1]
    )
    is_word_start[texts.bounds[1:] - 1] = False
    return is_word_start
