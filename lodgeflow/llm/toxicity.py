"""Toxicity classification based on compression distance.

Each text is split into overlapping windows, and each window is compressed with both a toxic and a
non-toxic dictionary. A window's *gain* is the number of bytes saved by the toxic dictionary. The
score depends on how far the number of windows reaching each gain threshold exceeds the count
expected by chance, and is calibrated on out-of-fold labelled texts. Training uses a bounded
sample; scoring is a single scan over the full texts with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.arrays import concat_ranges
from lodgeflow.llm.batches import Texts, map_text_chunks
from lodgeflow.llm.corpus import doc_id, read_table, text_or_empty
from lodgeflow.llm.dictionaries import (
    MAX_STEM,
    MIN_STEM,
    LabelledWords,
    extract_padded_words,
)
from lodgeflow.llm.regression import Logistic, softmax
from lodgeflow.operators.shaping import union_by_name
from lodgeflow.sources.scratch import materialize

# Per-class limits on the size of the training sample.
SAMPLE_ROWS = 3000
SAMPLE_BYTES = 8 << 20

THRESHOLD = 0.5
CALIBRATION_FOLDS = 3

# Below 64 bytes zstandard does not entropy-code literals, so compressed size reflects only matches.
WINDOW_BYTES = 62
WINDOW_STRIDE = WINDOW_BYTES - MAX_STEM + 1
GAIN_THRESHOLDS = (1, 2, 3, 4, 6)

# Windows are padded with a byte that never occurs in a word. This makes every window
# compressible, so even the smallest gain affects the compressed size.
_PADDING_BYTE = 1
_PADDED_BYTES = 96
_WINDOW_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic and non-toxic compression dictionaries (a few KB each) and a calibration model.

    ``chance`` is the baseline rate at which non-toxic windows reach each gain threshold.
    """

    dictionaries: tuple[bytes, bytes]
    chance: np.ndarray
    calibration: Logistic

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null or empty text scores as zero gain."""
        return map_text_chunks(self._probabilities, text, "double")

    def _probabilities(self, texts: Texts) -> pa.Array:
        features = _poisson_likelihood_ratios(
            _count_windows(texts, self.dictionaries), self.chance
        )
        return pa.array(softmax(self.calibration.logits(features))[:, 1])


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Untruncated texts are sampled by hash, up to ``sample_rows`` rows and ``sample_bytes`` bytes per
    class. Null ids and labels are ignored, an id with conflicting labels is treated as toxic, and
    duplicates are dropped. If either class has no examples, the model classifies nothing as toxic.
    """
    texts, is_toxic = _sample_training_data(
        documents, labels, sample_rows, sample_bytes
    )
    if is_toxic.all():
        texts = pa.array([b""])
        is_toxic = np.array([False])
    words = LabelledWords(Texts.of(texts), is_toxic)
    counts = np.zeros((len(texts), len(GAIN_THRESHOLDS) + 1))
    folds = np.arange(len(texts)) % CALIBRATION_FOLDS
    for fold in np.unique(folds):
        val_texts = Texts.of(texts.filter(folds == fold))
        dictionaries = words.train_dictionaries(folds != fold)
        val_counts = [
            _count_windows(val_texts[rows], dictionaries)
            for rows in val_texts.portions()
        ]
        counts[folds == fold] = np.concatenate(val_counts)
    non_toxic_counts = 1 + counts[~is_toxic].sum(0)
    base_rates = non_toxic_counts[1:] / non_toxic_counts[0]
    # Platt scaling targets: smooth the 0/1 labels, more strongly for smaller classes.
    soft_labels = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    targets = np.stack((1 - soft_labels, soft_labels), axis=1)
    calibration = Logistic.fit(
        _poisson_likelihood_ratios(counts, base_rates), targets, penalty=1.0
    )
    return ToxicityModel(
        words.train_dictionaries(np.ones(len(texts), bool)), base_rates, calibration
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) per row.

    Scores depend only on the text, so duplicate rows and rows with a null id are scored normally.
    Null text is treated as empty. Other columns are ignored, and empty input gives empty output.
    """
    scored_df = documents.select(doc_id(), model.score(text_or_empty()).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` classifies as non-toxic, keeping all columns."""
    return documents.filter(model.score(text_or_empty()) < threshold)


def query_score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the labels of the 80% training split, then score every document."""
    documents = read_table(spark, sf_dir, "documents")
    model = train_toxicity(
        documents, read_table(spark, sf_dir, "labels").filter(~held_out())
    )
    scored_df = score_toxicity(documents, model)
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, rows: int, size: int
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return sampled texts and their labels, up to ``rows`` rows and ``size`` bytes per class."""
    labels_df = (
        labels.select(doc_id(), F.col("toxic").cast("int"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )

    def limit_per_class(df: DataFrame, sort_key: Column) -> DataFrame:
        return union_by_name(
            df.filter(F.col("toxic") == t).orderBy(sort_key).limit(rows) for t in (0, 1)
        )

    sampled_labels_df = limit_per_class(labels_df, F.xxhash64("doc_id"))
    candidates_df = materialize(
        documents.select(doc_id(), text_or_empty().cast("binary").alias("text"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .filter(F.length("text") <= size)
        .select("toxic", F.xxhash64("text", "toxic").alias("draw"), "text")
        .distinct()
    )
    sizes_df = candidates_df.select("toxic", "draw", F.length("text"))
    remaining_bytes = [size, size]
    selected_hashes = []
    for label, row_hash, length in sorted(
        limit_per_class(sizes_df, F.col("draw")).collect()
    ):
        if length <= remaining_bytes[label]:
            remaining_bytes[label] -= length
            selected_hashes.append(f"{row_hash}L")
    sample = candidates_df.filter(
        f"draw IN ({', '.join(selected_hashes) or 'NULL'})"
    ).toArrow()
    sample = sample.sort_by([("toxic", "ascending"), ("draw", "ascending")])
    return sample["text"], sample["toxic"].to_numpy() == 1


def _poisson_likelihood_ratios(
    counts: np.ndarray, base_rates: np.ndarray
) -> np.ndarray:
    """Measure how far each count exceeds the non-toxic baseline, per text and threshold.

    Uses the Poisson likelihood ratio, so length alone never makes a text score as toxic.
    """
    expected = counts[:, :1] * base_rates
    observed = np.maximum(counts[:, 1:], expected)
    return np.log1p(observed * np.log(observed / expected) - (observed - expected))


def _count_windows(texts: Texts, dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """Return each text's total window count and the count reaching each gain threshold."""
    words, first_word_indices = extract_padded_words(texts)
    texts = Texts(words.data, words.offsets[first_word_indices])
    counts = 1 + -(-np.maximum(texts.lengths - WINDOW_BYTES, 0) // WINDOW_STRIDE)
    text_ids = np.repeat(np.arange(len(texts)), counts)
    starts = texts.offsets[text_ids] + WINDOW_STRIDE * concat_ranges(
        np.zeros_like(counts), counts
    )
    sizes = np.minimum(texts.offsets[text_ids + 1] - starts, WINDOW_BYTES).astype(
        np.uint8
    )
    window_view = sliding_window_view(
        np.pad(texts.data, (0, _PADDED_BYTES)), _PADDED_BYTES
    )
    toxic, non_toxic = map(_build_compressor, dictionaries)

    gains = np.zeros(len(text_ids), np.int64)
    for batch_start in range(0, len(text_ids), _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        padded = window_view[starts[batch]]
        padded[np.arange(_PADDED_BYTES, dtype=np.uint8) >= sizes[batch, None]] = (
            _PADDING_BYTE
        )
        windows = padded.view(f"S{_PADDED_BYTES}").ravel().tolist()
        gains[batch] = _compressed_lengths(non_toxic, windows) - _compressed_lengths(
            toxic, windows
        )
    hit_counts = [
        np.bincount(text_ids[gains >= t], minlength=len(texts)) for t in GAIN_THRESHOLDS
    ]
    return np.stack((counts, *hit_counts), axis=1)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=MIN_STEM,
        window_log=14,
        hash_log=15,
        chain_log=14,
        search_log=4,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_lengths(
    compressor: zstandard.ZstdCompressor, windows: list[bytes]
) -> np.ndarray:
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )
