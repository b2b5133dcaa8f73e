"""Tokenize text into token ids using a `tokenizers` vocabulary file."""

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickerloom.llm.batches import (
    to_bytes_array,
    limit_batch_bytes,
    decode_strings,
    hash_strings,
    sizes_to_offsets,
    split_words,
)

# Token ids are passed between operators as binary values packed with this dtype.
ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 4 << 20
# The tokenizer uses up to 160 times its input size in memory, so longer texts are chunked.
_PIECE_BYTES = 1 << 19
_MAX_KNOWN_WORDS = 1_500_000
_TEXTS_PER_CALL = 200
_WORDS_PER_PHRASE = 32
_WORD_END = "\x01"

# Pipeline steps of a tokenizer that drops whitespace and never merges across it.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_WORDWISE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

# UTF-8 text is safe to split at whitespace. If the pre-tokenizer splits on punctuation, it is also
# safe to split before these characters when they follow an ASCII letter, digit or an ideograph.
_PUNCTUATION = ",.;:/、。，"
_WHITESPACE_PATTERN = rb"\s"
_PUNCTUATION_BOUNDARY_PATTERN = (
    rb"(?:(?<=[A-Za-z0-9])|(?<=[\xe5-\xe8][\x80-\xbf]{2}))(?:%s)"
    % b"|".join(re.escape(char).encode() for char in _PUNCTUATION)
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document token id. The file is only needed on the driver."""

    path: str | os.PathLike
    end_id: int

    @cached_property
    def definition(self) -> str:
        return Path(self.path).read_text(encoding="utf-8")

    @cached_property
    def stored_type(self) -> np.dtype:
        """The narrowest dtype that fits every token id."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return np.dtype("<u2") if max_id < 1 << 16 else ID_TYPE

    @cached_property
    def is_wordwise(self) -> bool:
        """Whether encoding word by word is guaranteed to match encoding the full text."""
        config = json.loads(self.definition)
        normalizer = config["normalizer"] or {"normalizers": []}
        pre_tokenizer = config["pre_tokenizer"] or {}
        return pre_tokenizer.get("pretokenizers", [pre_tokenizer])[
            0
        ] in _WORDWISE_PRE_TOKENIZERS and all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )

    @cached_property
    def cuts(self) -> re.Pattern[bytes] | None:
        """A pattern matching guaranteed token boundaries, or None unless `is_wordwise`."""
        if not self.is_wordwise:
            return None
        config = json.loads(self.definition)
        added_token_chars = "".join(
            token["content"] for token in config["added_tokens"]
        )
        whitespace_only = "WhitespaceSplit" in str(config["pre_tokenizer"]) or set(
            added_token_chars
        ) & set(_PUNCTUATION)
        return re.compile(
            _WHITESPACE_PATTERN
            if whitespace_only
            else _WHITESPACE_PATTERN + b"|" + _PUNCTUATION_BOUNDARY_PATTERN
        )


def make_batch_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a function that maps batches of `doc_id` and non-null `text` to `doc_id` and `ids`.

    `ids` holds the tokens of the full text followed by the end id, packed as
    `vocabulary.stored_type`. No other special tokens are added. Long texts are chunked at
    `vocabulary.cuts` and use about ten times their size in memory. A span with no split point uses
    up to 160 times its size.
    """
    encoder_args = (vocabulary.end_id, vocabulary.stored_type, vocabulary.cuts)
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _Encoder(
                broadcast_state.value["definition"], *encoder_args
            )
        for batch in limit_batch_bytes(batches, max_bytes=_BATCH_BYTES):
            ids = broadcast_state.value["encoder"].encode(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return encode_batches


class _Encoder:
    """Batch text encoder that caches token ids per word when that cannot change the result."""

    def __init__(
        self,
        definition: str,
        end_id: int,
        id_type: np.dtype,
        split_pattern: re.Pattern | None,
    ):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array([end_id], id_type).tobytes()
        self._list_type = pa.list_(pa.from_numpy_dtype(id_type))
        self._cuts = split_pattern
        self._known = _WordTokenCache(self._list_type)

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._cuts:
            return pa.array(
                [_serialize_ids(ids) + self._end for ids in self._whole(texts)],
                pa.binary(),
            )
        is_long = pc.greater(pc.binary_length(texts), _PIECE_BYTES)
        encoded = list(
            map(_serialize_ids, self._by_word(pc.if_else(is_long, "", texts)))
        )
        for i in np.flatnonzero(is_long):
            (text,) = to_bytes_array(texts.slice(i, 1))
            encoded[i] = b"".join(
                _serialize_ids(self._by_word(chunk)[0]) for chunk in self._pieces(text)
            )
        return pa.array([ids + self._end for ids in encoded], pa.binary())

    def _pieces(self, text: bytes) -> Iterator[pa.Array]:
        start = 0
        while start < len(text):
            boundary = self._cuts.search(text, start + _PIECE_BYTES)
            end = boundary.start() if boundary else len(text)
            yield pa.array([text[start:end]], pa.binary()).view(pa.string())
            start = end

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        id_batches = [pa.array([], self._list_type)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = decode_strings(texts.slice(start, _TEXTS_PER_CALL))
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], self._list_type)
            )
        return pa.concat_arrays(id_batches)

    def _each_word(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Yield each word's token ids, encoding delimiter-separated phrases for speed.

        Falls back to encoding words individually if a word itself produces the delimiter's id.
        """
        delimiter_ids = self._tokenizer.encode(_WORD_END, add_special_tokens=False).ids
        for start in range(0, len(words), _TEXTS_PER_CALL * _WORDS_PER_PHRASE):
            batch = words.slice(start, _TEXTS_PER_CALL * _WORDS_PER_PHRASE)
            phrase_offsets = [*range(0, len(batch), _WORDS_PER_PHRASE), len(batch)]
            delimited = pc.binary_join_element_wise(batch, _WORD_END, " ")
            phrases = pc.binary_join(
                pa.ListArray.from_arrays(phrase_offsets, delimited), " "
            )
            ids = self._whole(phrases).flatten().to_numpy()
            word_ends = np.flatnonzero(np.isin(ids, delimiter_ids))
            if len(delimiter_ids) == 1 and len(word_ends) == len(batch):
                offsets = np.append(0, word_ends - np.arange(len(word_ends)))
                yield pa.ListArray.from_arrays(
                    offsets, pa.array(np.delete(ids, word_ends))
                )
            else:
                yield self._whole(batch)

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        ids = self._known.ids_of(words.vocabulary, self._each_word).take(words.codes)
        offsets = sizes_to_offsets(ids.value_lengths().to_numpy())[words.offsets]
        return pa.ListArray.from_arrays(offsets, ids.flatten())


def _serialize_ids(ids: pa.ListScalar) -> bytes:
    return ids.values.to_numpy().tobytes()


class _WordTokenCache:
    """Bounded cache of token ids per word, stored in flat arrays at about 40 bytes per word."""

    def __init__(self, list_type: pa.DataType):
        # A sentinel that sorts last and matches no word avoids a bounds check on lookup.
        self._words = pa.array([""])
        self._ids = pa.array([[]], list_type)
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], Iterator[pa.ListArray]]
    ) -> pa.ListArray:
        """Return the token ids for distinct `words`, encoding and caching any misses."""
        if len(self._words) > _MAX_KNOWN_WORDS:
            self._keep_first(_MAX_KNOWN_WORDS // 2)
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        slots = self._hashes.searchsorted(hashes[order])
        cache_indices = np.empty(len(words), np.int32)
        cache_indices[order] = self._places[slots]
        is_miss = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())

        slots = slots[is_miss[order]]
        miss_indices = order[is_miss[order]]
        ids = pa.concat_arrays([self._ids, *encode(words.filter(is_miss))])
        self._words, self._ids = (
            pa.concat_arrays([self._words, words.filter(is_miss)]),
            ids,
        )
        self._hashes = np.insert(self._hashes, slots, hashes[miss_indices])
        self._places = np.insert(self._places, slots, cache_indices[miss_indices])
        return ids.take(cache_indices)

    def _keep_first(self, count: int) -> None:
        """Evict all but the first `count` entries, since common words tend to be cached early."""
        self._words, self._ids = self._words[:count], self._ids[:count]
        keep_mask = self._places < count
        self._hashes, self._places = self._hashes[keep_mask], self._places[keep_mask]
