"""Text statistics used by the quality rules. Words are split on ASCII whitespace."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from lodgeflow.llm import arrays
from lodgeflow.llm.batches import WHITESPACE_TRANSLATION, Texts, map_text_chunks

MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of three that the text has twice or more",
    "n_lines": "lines with a word",
    "n_dup_line_words": "words in those lines that equal an earlier line",
    "n_letter_words": "words with a letter or a non-ASCII character",
    "n_short_words": "such words of at most three characters, as most function words are",
    "n_sentence_ends": "words that end in . ! or ?",
    "n_echoes": "words that equal the word before",
    "n_capitals": "characters A-Z",
    "n_digits": "characters 0-9",
}

_SYMBOLS = b"#*$%&|<>"
_LETTERS = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
# The non-leading bytes of a multi-byte UTF-8 character.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_WINDOW_WORDS = 3


def compute_text_measures(text: Column) -> Column:
    """Return a struct of all ``MEASURES`` for the full text; all are zero for null or empty text."""
    return map_text_chunks(
        _compute_measures, text, ", ".join(f"{name} long" for name in MEASURES)
    )


def _byte_membership_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    lookup_table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _factorize(values) -> np.ndarray:
    """Dictionary-encode values as dense integer codes, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _compute_measures(texts: Texts) -> pa.Array:
    words, text_offsets = texts.words(WHITESPACE_TRANSLATION)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(text_offsets))
    # Assign one id per distinct (word, text) pair, so ids are never shared across texts.
    word_ids = _factorize(_factorize(words.to_arrow()) * len(texts) + text_indices)
    continuation_word_indices = arrays.find_segment_indices(
        np.flatnonzero(_byte_membership_mask(words.data, _UTF8_CONTINUATION_BYTES)),
        words.offsets,
    )
    char_counts = words.lengths - np.bincount(
        continuation_word_indices, minlength=len(words)
    )
    has_letter = np.logical_or.reduceat(
        _byte_membership_mask(words.data, _LETTERS), words.offsets[:-1]
    )

    def count_words(mask: np.ndarray) -> np.ndarray:
        return arrays.count_per_segment(mask, text_offsets)

    def count_bytes(byte_set: bytes) -> np.ndarray:
        return arrays.count_per_segment(
            _byte_membership_mask(texts.data, byte_set), texts.offsets
        )

    n_lines, n_dup_lines, n_dup_line_words = np.array(
        [_compute_line_stats(text) for text in texts]
    ).T
    return arrays.build_struct_array(
        n_words=np.diff(text_offsets),
        word_chars=np.diff(arrays.lengths_to_offsets(char_counts)[text_offsets]),
        n_symbols=count_bytes(_SYMBOLS),
        n_dup_lines=n_dup_lines,
        n_repeat_words=count_words(_flag_repeated_ngram_words(word_ids, text_indices)),
        n_lines=n_lines,
        n_dup_line_words=n_dup_line_words,
        n_letter_words=count_words(has_letter),
        n_short_words=count_words(has_letter & (char_counts <= 3)),
        n_sentence_ends=count_words(
            _byte_membership_mask(words.data[words.offsets[1:] - 1], b".!?")
        ),
        n_echoes=count_words(~arrays.run_start_mask(word_ids)),
        n_capitals=count_bytes(string.ascii_uppercase.encode()),
        n_digits=count_bytes(string.digits.encode()),
    )


def _flag_repeated_ngram_words(
    word_ids: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Flag words in repeated n-grams, extending n-grams word by word and pruning unique ones."""
    starts = np.arange(len(word_ids))
    ngram_ids = word_ids
    for size in range(1, _WINDOW_WORDS):
        can_extend = (
            np.append(text_indices, [-1] * size)[starts + size] == text_indices[starts]
        )
        is_candidate = can_extend & (np.bincount(ngram_ids)[ngram_ids] > 1)
        starts = starts[is_candidate]
        ngram_ids = _factorize(
            ngram_ids[is_candidate] * len(word_ids) + word_ids[starts + size]
        )
    starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return arrays.range_coverage_mask(len(word_ids), starts, starts + _WINDOW_WORDS)


def _compute_line_stats(text: bytes) -> tuple[int, int, int]:
    seen, dup_word_counts = set(), []
    for line in filter(bytes.strip, text.split(b"\n")):
        if line in seen:
            dup_word_counts.append(len(line.split()))
        seen.add(line)
    return len(seen) + len(dup_word_counts), len(dup_word_counts), sum(dup_word_counts)
