"""Text tokenization using a vocabulary file from the `tokenizers` library."""

import json
import os
from array import array
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from tokenizers import Tokenizer

from lanecast.llm import ragged
from lanecast.llm.texts import apply_arrow_udf, sanitize_text

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_MEMO = pa.schema({"piece": pa.large_binary(), "ids": pa.large_binary()})
_MEMO_BYTES = 64 << 20
_PIECES_PER_CALL = 256

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def make_encoder(spark: SparkSession, vocabulary: str | None = None) -> EncodeFn:
    """Create an executor-side function that encodes texts to uint32 ids and their bounds, adding no special tokens.

    Args:
        vocabulary: Path to a file on the driver. Defaults to `DEFAULT_VOCABULARY` in the TOKENIZER_DIR directory.
    """
    vocab_path = Path(
        vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    broadcast = spark.sparkContext.broadcast(
        {"definition": vocab_path.read_text("utf-8")}
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Cache the tokenizer in the broadcast value, which a worker reuses across tasks until it moves to other work.
        if "tokenizer" not in broadcast.value:
            broadcast.value["tokenizer"] = BatchTokenizer(broadcast.value["definition"])
        return broadcast.value["tokenizer"].encode(texts)

    return encode


class BatchTokenizer:
    """Batch tokenizer that produces the same ids as encoding each full text with `tokenizers`.

    Byte-level BPE never merges across the start of a word, so texts are split into pieces at those boundaries and
    each distinct piece is encoded once, which is several times faster. Other tokenizer types encode one text at a time.
    """

    def __init__(self, definition: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_piece = _supports_piecewise_encoding(json.loads(definition))
        vocab = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        self._memo = _MEMO.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        if not self._by_piece:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(
                chain.from_iterable(ids), np.uint32
            ), ragged.bounds_from_lengths(list(map(len, ids)))
        data, bounds = ragged.flatten_bytes(texts)
        split_points = _piece_bounds(data, bounds)
        pieces = ragged.binary_array(data, split_points).dictionary_encode()
        id_bytes, piece_bounds = ragged.flatten_bytes(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        return (
            id_bytes.view(np.uint32),
            piece_bounds[np.searchsorted(split_points, bounds)] // 4,
        )

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Look up the packed ids of distinct pieces in the cache, encoding and caching any misses."""
        if self._memo.get_total_buffer_size() > _MEMO_BYTES:
            self._memo = _MEMO.empty_table()
        positions = pc.index_in(self._memo["piece"], pieces)
        hits = positions.drop_null().to_numpy()
        cached_ids = self._memo["ids"].filter(positions.is_valid())
        misses = np.delete(np.arange(len(pieces)), hits)
        new_pieces = pieces.take(misses)
        new_ids = self._encode_pieces(new_pieces)
        if len(new_pieces):
            self._memo = pa.concat_tables(
                [self._memo, pa.table([new_pieces, new_ids], _MEMO)]
            )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        words = pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        ids = array("I")
        for start in range(0, len(words), _PIECES_PER_CALL):
            batch = [words[start : start + _PIECES_PER_CALL]]
            ids.fromlist(
                self._tokenizer.encode_batch_fast(
                    batch, is_pretokenized=True, add_special_tokens=False
                )[0].ids
            )
        ids = np.array(ids, np.uint32)
        _, piece_bounds = ragged.flatten_bytes(pieces)
        return ragged.binary_array(
            ids,
            np.searchsorted(
                ragged.bounds_from_lengths(self._token_bytes[ids]), piece_bounds
            ),
        )


def _supports_piecewise_encoding(definition: dict) -> bool:
    """Check for a plain byte-level BPE that covers all 256 bytes and has no added token that could span pieces."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not definition.get("normalizer")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            all(
                "!" <= character <= "~" and character not in ".,"
                for character in token["content"]
            )
            and not any(
                token.get(option) for option in ("lstrip", "rstrip", "single_word")
            )
            for token in definition.get("added_tokens", [])
        )
    )


def _piece_bounds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets where texts can be split without changing the byte-level pre-tokenizer's output.

    Splits are safe at text boundaries, before a word's leading space, between a letter and a period or comma, and
    after a single newline.
    """
    # In UTF-8, non-ASCII whitespace starts with byte C2, E1, E2 or E3.
    is_visible = (data > 0x20) & (data != 0xC2) & (data - 0xE1 > 2)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[bounds[1:] - 1] = (
        False  # A trailing space does not belong to the next text's first word.
    )
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[2:-1] |= (
        is_visible[:-2]
        & (data[:-2] < 0x80)
        & (data[1:-1] == ord("\n"))
        & is_visible[2:]
    )
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def token_count(docs: DataFrame, vocabulary: str | None = None) -> Column:
    """Return the number of tokens in each document's text."""
    encode = make_encoder(docs.sparkSession, vocabulary)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(encode(texts)[1]))

    return apply_arrow_udf(docs, count_tokens, "long", sanitize_text(docs))
