"""Train a pair of zstandard dictionaries that distinguish toxic from non-toxic text.

Most words in a toxic document are non-toxic. Dictionaries trained on whole documents of each class
therefore differ mainly by chance, and that noise outweighs the few bytes saved on a toxic word.
Each dictionary is instead trained on selected substrings: the toxic one on discriminative word
stems, and the non-toxic one on the substrings that non-toxic words share with those stems. The
non-toxic dictionary is also appended to the toxic one, so that non-toxic text compresses equally
well with both.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from lodgeflow.llm.arrays import run_start_mask
from lodgeflow.llm.batches import ALPHANUMERIC_TRANSLATION, SPACE, Texts
from lodgeflow.llm.minimizers import HASH_MULTIPLIER

# Stem length limits in bytes, including the spaces that pad the word.
MIN_STEM = 5
MAX_STEM = 16

# A discriminative stem is at least this many times as frequent in toxic text, and the difference
# must be statistically significant.
MIN_RATIO = 5

# Maximum number of distinct words that one text can contribute to a stem's count.
WORDS_PER_TEXT = 3

# Maximum dictionary size passed to the trainer.
DICTIONARY_BYTES = 32 << 10

_SEGMENT_BYTES = 2 * MAX_STEM
_MIN_SAMPLES = 64


def extract_padded_words(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Return all words, lowercased and space-padded on both sides, and each text's word offsets."""
    words, text_offsets = texts.words(ALPHANUMERIC_TRANSLATION)
    offsets = words.offsets + 2 * np.arange(len(words.offsets))
    is_letter = np.ones(offsets[-1], bool)
    is_letter[offsets[:-1]] = is_letter[offsets[1:] - 1] = False
    data = np.full(offsets[-1], SPACE, np.uint8)
    data[is_letter] = words.data
    return Texts(data, offsets), text_offsets


class LabelledWords:
    """An index of which words occur in which labelled texts.

    Occurrences are deduplicated per text and per context window, so duplicates, near duplicates
    and boilerplate count once regardless of how often they are labelled.
    """

    def __init__(self, texts: Texts, is_toxic: np.ndarray):
        padded_chunks = (extract_padded_words(texts[rows]) for rows in texts.portions())
        words, counts = zip(
            *((words.to_arrow(), np.diff(offsets)) for words, offsets in padded_chunks)
        )
        words = pa.concat_arrays(words).dictionary_encode()
        word_ids = words.indices.to_numpy()
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.concatenate(counts)
        )
        positions = _first_context_occurrences(word_ids)
        pairs = np.sort(
            word_ids[positions].astype(np.int64) * len(texts) + text_ids[positions]
        )
        self._vocabulary = words.dictionary
        self._toxic = is_toxic
        self._words, self._texts = np.array(
            np.divmod(pairs[run_start_mask(pairs)], len(texts)), np.int32
        )

    def train_dictionaries(self, train_mask: np.ndarray) -> tuple[bytes, bytes]:
        """Return the toxic and non-toxic dictionary contents, trained on the selected texts.

        Both have the same length, because the compressor sizes its search tables by that length.
        """
        word_ids = self._words[train_mask[self._texts]]
        text_ids = self._texts[train_mask[self._texts]]
        stem_sizes = self._telling_stems(word_ids, text_ids)
        is_toxic = self._toxic[text_ids]
        toxic_word_ids = word_ids[is_toxic & (stem_sizes[word_ids] > 0)]
        toxic_words = self._vocabulary.take(toxic_word_ids).to_pylist()
        stem_counts = Counter(
            word[:size] for word, size in zip(toxic_words, stem_sizes[toxic_word_ids])
        )
        stems = [stem for stem, _ in stem_counts.most_common()]

        nontoxic_word_ids = np.unique(word_ids[~is_toxic & (stem_sizes[word_ids] == 0)])
        nontoxic_text = Texts.of(
            self._vocabulary.take(nontoxic_word_ids)
        ).data.tobytes()
        substrings = sorted(
            {
                part
                for stem in stems
                for part in _find_shared_substrings(stem, nontoxic_text)
            }
        )
        toxic_dict = _train_dictionary(stems)
        shared_dict = _train_dictionary(substrings) + bytes(8)
        return toxic_dict + shared_dict, bytes(len(toxic_dict)) + shared_dict

    def _telling_stems(self, word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Return the length of each vocabulary word's most discriminative stem, or 0 if none."""
        sizes = np.zeros(len(self._vocabulary), np.int64)
        toxic_rate = self._toxic[text_ids].sum() / max(1, len(text_ids))
        if toxic_rate in (0, 1):
            return sizes
        lengths = Texts.of(self._vocabulary).lengths
        best_scores = np.zeros(len(sizes))
        for size in range(MIN_STEM, MAX_STEM + 1):
            word_ids, text_ids = (
                word_ids[lengths[word_ids] >= size],
                text_ids[lengths[word_ids] >= size],
            )
            stem_ids = (
                pc.binary_slice(self._vocabulary, 0, size)
                .dictionary_encode()
                .indices.to_numpy()
            )
            pairs = np.sort(
                stem_ids[word_ids].astype(np.int64) * len(self._toxic) + text_ids
            )
            lagged_pairs = np.pad(pairs, (WORDS_PER_TEXT, 0), constant_values=-1)[
                : len(pairs)
            ]
            pair_stems, pair_texts = np.divmod(
                pairs[pairs != lagged_pairs], len(self._toxic)
            )
            counts = np.bincount(pair_stems, minlength=len(sizes))
            toxic_counts = np.bincount(
                pair_stems[self._toxic[pair_texts]], minlength=len(sizes)
            )
            scores = _log_likelihood_ratios(
                toxic_counts, counts - toxic_counts, toxic_rate
            )[stem_ids]
            sizes[(scores > 0) & (scores >= best_scores)] = size
            best_scores = np.maximum(best_scores, scores)
        return sizes


def _first_context_occurrences(word_ids: np.ndarray) -> np.ndarray:
    """Return the center position of the first occurrence of each distinct five-word window."""
    context_hashes = np.zeros(len(word_ids), np.uint64)
    for shift in range(-2, 3):
        context_hashes += np.roll(word_ids, shift).view(np.uint32)
        context_hashes *= HASH_MULTIPLIER
    order = np.argsort(context_hashes, kind="stable")
    return order[run_start_mask(context_hashes[order])]


def _log_likelihood_ratios(
    n_toxic: np.ndarray, n_nontoxic: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Return each stem's log-likelihood ratio against the base rate, or 0 if not discriminative."""
    total = np.maximum(n_toxic + n_nontoxic, 1)
    llr = n_toxic * np.log(np.maximum(n_toxic, 1) / (total * toxic_rate))
    llr += n_nontoxic * np.log(np.maximum(n_nontoxic, 1) / (total * (1 - toxic_rate)))
    meets_min_ratio = n_toxic / toxic_rate >= MIN_RATIO * n_nontoxic / (1 - toxic_rate)
    # Multiple-testing correction: the likelihood ratio must exceed the number of candidate stems.
    return llr * (meets_min_ratio & (n_toxic > 1) & (llr > np.log1p(np.sum(total > 1))))


def _find_shared_substrings(stem: bytes, nontoxic_text: bytes) -> Iterator[bytes]:
    """Yield the maximal substrings of ``stem`` that also occur in non-toxic words.

    Substrings too short for the compressor to match are skipped.
    """
    prev_end = 0
    for start in range(len(stem) - MIN_STEM + 1):
        end = initial_end = max(prev_end, start + MIN_STEM - 1)
        while end < len(stem) and stem[start : end + 1] in nontoxic_text:
            end += 1
        if end > initial_end:
            prev_end = end
            yield stem[start:end]


def _train_dictionary(samples: Sequence[bytes]) -> bytes:
    """Train a zstandard dictionary on distinct samples; duplicates make the trainer stop early."""
    if not samples:
        return b""
    # Pad so that no segment spans two samples, and repeat to reach the trainer's minimum count.
    padded = [sample + bytes(_SEGMENT_BYTES) for sample in samples]
    padded *= 2 + _MIN_SAMPLES // len(padded)
    options = {"k": _SEGMENT_BYTES, "d": 8, "split_point": 1.0}
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, padded, **options
    ).as_bytes()
    return re.sub(b"\0+", b"\0", dictionary + b"\0")
