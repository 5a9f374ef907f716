"""Encode full texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

import hashlib
import os
import re
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lodgeflow.llm.arrays import find, lengths_to_offsets
from lodgeflow.llm.batches import WHITESPACE_TRANSLATION, Texts
from lodgeflow.shipping import ship_library

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
CHUNK_BYTES = 4 << 20

# Size limit of each worker's word-to-ids cache. Words that don't fit are re-encoded.
_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 256

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Covers every kind of ASCII whitespace, next to words, digits, punctuation and combining marks.
_PROBE_TEXT = (
    " It's 1 000,\tor\n\n2. \r\n\vNew York\f e \N{COMBINING ACUTE ACCENT} - - 's the end, "
    "U.S.A., etc... I. "
)

# Sentinel that rarely occurs in text. Appended to each word in a batch, its id marks word boundaries.
_END_OF_WORD = b" \x01 "


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer definition, read once and broadcast so executors don't need the file locally."""

    digest: str
    largest_id: int
    definition: Broadcast = field(compare=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "SharedTokenizer":
        """Load and broadcast the tokenizer at ``path``, or the default tokenizer."""
        ship_library(spark)
        definition = Path(path or default_tokenizer_path()).read_bytes()
        largest_id = max(Tokenizer.from_buffer(definition).get_vocab().values())
        digest = hashlib.sha256(definition).hexdigest()
        return cls(digest, largest_id, spark.sparkContext.broadcast(definition))

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets.

        No special tokens are added, and nothing is truncated or padded.
        """
        ids, offsets = _get_encoder(self).encode(texts)
        ids = np.insert(ids.astype("<u4", copy=False), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))


class _CachingEncoder:
    """Caches token ids per distinct word when the tokenizer encodes words independently.

    Most words in a corpus are repeats, so caching is several times faster. Falls back to encoding
    full texts if ``_normalize_words`` would change the tokenizer's output.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._end_of_word = self._encode_text(_END_OF_WORD)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe_words = list(_normalize_words(Texts.of(pa.array([_PROBE_TEXT])))[0])
        self._word_by_word = not any(
            re.search(r"^[A-Za-z]|[\s.,]", token) for token in added_tokens
        ) and (
            np.array_equal(
                self._encode_text(_PROBE_TEXT.encode()),
                self._encode_words(probe_words).flatten(),
            )
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        if not self._word_by_word:
            ids = [self._encode_text(text) for text in texts]
            return np.concatenate(ids), lengths_to_offsets(
                [len(token_ids) for token_ids in ids]
            )
        words, text_offsets = _normalize_words(texts)
        encoded = words.to_arrow().dictionary_encode()
        ids = self._recall(encoded.dictionary).take(encoded.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
            np.int64
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up token ids for distinct words in the cache, encoding any cache misses."""
        match_indices = find(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays(
            [self._ids, self._encode_words(list(Texts.of(cache_misses)))]
        )
        if self._words.nbytes + cache_misses.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, cache_misses]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            batch_ids = self._encode_text(_END_OF_WORD.join([*batch, b""]))
            is_sentinel = np.isin(batch_ids, self._end_of_word, kind="sort")
            if len(self._end_of_word) == 1 and is_sentinel.sum() == len(batch):
                ids.append(batch_ids[~is_sentinel])
                lengths.append(np.diff(np.flatnonzero(is_sentinel), prepend=-1) - 1)
            else:
                ids += [self._encode_text(word) for word in batch]
                lengths.append([len(token_ids) for token_ids in ids[-len(batch) :]])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
        )

    def _encode_text(self, text: bytes) -> np.ndarray:
        batch = [text.decode(errors="replace")]
        encodings = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        return np.array(encodings[0].ids, np.uint32)


def _normalize_words(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Split into words, lowercase first letters, and split at periods or commas after a letter."""
    words, text_offsets = texts.words(WHITESPACE_TRANSLATION)
    data = words.data.copy()
    starts = words.offsets[:-1]
    # Skip letters followed by non-ASCII: a combining mark may compose differently with each case.
    starts = starts[data.take(starts + 1, mode="clip") < 0x80]
    data[starts] = _LOWER_CASE[data[starts]]
    punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[words.offsets] = is_boundary[
        punct_indices[_IS_LETTER[data[punct_indices - 1]]]
    ] = True
    offsets = np.flatnonzero(is_boundary)
    return Texts(data, offsets), np.searchsorted(offsets, words.offsets[text_offsets])


@lru_cache(maxsize=1)
def _get_encoder(shared: SharedTokenizer) -> _CachingEncoder:
    # Each task has one core, so stop the library from starting a thread for every core on the host.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(Tokenizer.from_buffer(shared.definition.value))
