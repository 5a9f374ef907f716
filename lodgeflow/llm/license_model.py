"""Classify paragraphs into license families.

The model is a multinomial logistic regression on sparse word unigram and bigram features. All
out-of-vocabulary words map to one token, and all digits to one digit, so names and versions do not
matter. Class 0 is *unknown*: non-license text and licenses outside the known families.
"""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lodgeflow.llm.arrays import run_start_mask, find
from lodgeflow.llm.batches import ALPHANUMERIC_TRANSLATION, Texts
from lodgeflow.llm.license_texts import NEGATIVE_EXAMPLES
from lodgeflow.llm.regression import Logistic, Sparse, cross_entropy, minimize, softmax

UNKNOWN = "unknown"

# Minimum fraction of a template's unigrams and bigrams that a paragraph must contain to match it.
MIN_SIMILARITY = 0.85

_EXAMPLES_PER_FAMILY = 160
_CALIBRATION_SHARE = 0.25
_REGULARIZATION = 0.3
_WORD_TRANSLATION = ALPHANUMERIC_TRANSLATION.translate(
    bytes.maketrans(b"123456789", b"0" * 9)
)


class NgramVectorizer:
    """Encodes paragraphs as binary unigram and bigram features from a reference corpus."""

    def __init__(self, corpus: Texts):
        self._words = corpus.words(_WORD_TRANSLATION)[0].to_arrow().unique()
        self._base = len(self._words) + 2
        word_ids = np.arange(2, self._base)
        oov_bigrams = np.concatenate((word_ids * self._base + 1, self._base + word_ids))
        self._codes = np.union1d(self._encode(corpus)[1], oov_bigrams)

    def __call__(self, paragraphs: Texts) -> Sparse:
        rows, codes = self._encode(paragraphs)
        columns = find(codes, self._codes)
        n_features = len(self._codes)
        flat_idx = np.sort((rows * n_features + columns)[columns >= 0])
        rows, columns = np.divmod(flat_idx[run_start_mask(flat_idx)], n_features)
        return Sparse(rows, columns, np.ones(len(rows)), (len(paragraphs), n_features))

    def _encode(self, paragraphs: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's paragraph index and its two-digit code in base ``_base``.

        Digit 0 means no word, and digit 1 an out-of-vocabulary word.
        """
        words, offsets = paragraphs.words(_WORD_TRANSLATION)
        word_ids = find(words.to_arrow(), self._words).astype(np.int64) + 2
        rows = np.repeat(np.arange(len(paragraphs)), np.diff(offsets))
        in_vocab = word_ids > 1
        bigram_idx = np.flatnonzero(
            (rows[1:] == rows[:-1]) & (in_vocab[1:] | in_vocab[:-1])
        )
        codes = (
            word_ids[in_vocab],
            word_ids[bigram_idx] * self._base + word_ids[bigram_idx + 1],
        )
        return np.concatenate((rows[in_vocab], rows[bigram_idx])), np.concatenate(codes)


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated license classifier with its ``families`` (unknown first) and their templates."""

    families: tuple[str, ...]
    ngrams: NgramVectorizer
    classifier: Logistic
    templates: Sparse
    template_families: np.ndarray

    @classmethod
    def fit(
        cls, templates: Mapping[str, Sequence[str]], background: Sequence[str]
    ) -> "LicenseModel":
        """Train on augmented templates for each family and on ``background`` for the unknown class.

        Background paragraphs similar to a template are excluded. A quarter of the examples is
        held out to calibrate the temperature and the bias of the unknown class.
        """
        notices = [notice for group in templates.values() for notice in group]
        vectorizer = NgramVectorizer(_texts([*notices, *NEGATIVE_EXAMPLES]))
        features = vectorizer(_texts(notices))
        similar_mask = (
            _compute_similarities(vectorizer(_texts(background)), features).max(1)
            >= MIN_SIMILARITY
        )
        negatives = [
            text for text, is_similar in zip(background, similar_mask) if not is_similar
        ]

        texts, labels = zip(
            *_build_training_examples(list(templates.values()), negatives)
        )
        targets = np.eye(len(templates) + 1)[list(labels)]
        split = int(len(texts) * _CALIBRATION_SHARE)
        classifier = Logistic.fit(
            vectorizer(_texts(texts[split:])), targets[split:], _REGULARIZATION
        )
        classifier = _calibrate(
            classifier, vectorizer(_texts(texts[:split])), targets[:split]
        )
        family_ids = np.repeat(
            np.arange(len(templates)) + 1, [len(group) for group in templates.values()]
        )
        return cls((UNKNOWN, *templates), vectorizer, classifier, features, family_ids)

    def probabilities(self, paragraphs: Texts) -> np.ndarray:
        """Predict the probability of each license family for each paragraph."""
        return softmax(self.classifier.logits(self.ngrams(paragraphs)))

    def similarity(self, paragraphs: Texts, families: np.ndarray) -> np.ndarray:
        """Return each paragraph's n-gram coverage of the closest template in its given family."""
        family_mask = self.template_families == families[:, None]
        return (
            _compute_similarities(self.ngrams(paragraphs), self.templates) * family_mask
        ).max(1)


def _texts(strings: Sequence[str]) -> Texts:
    return Texts.of(pa.array(strings, pa.string()))


def _compute_similarities(paragraphs: Sparse, templates: Sparse) -> np.ndarray:
    dense_templates = np.zeros(templates.T.shape)
    dense_templates[templates.columns, templates.rows] = 1
    return paragraphs @ dense_templates / np.maximum(dense_templates.sum(0), 1)


def _build_training_examples(
    templates: Sequence[Sequence[str]], negatives: Sequence[str]
) -> list[tuple[str, int]]:
    """Build shuffled (text, label) pairs, embedding some notices in other text as in real data."""
    rng = random.Random(0)
    contexts = [
        "",
        "Copyright (c) 2020 Someone.",
        *(text[:200] for text in negatives[:200]),
    ]

    def add_context(text: str) -> str:
        prefix, suffix = (
            rng.choice(contexts) if rng.random() < 0.4 else "" for _ in range(2)
        )
        return f"{prefix} {text} {suffix}"

    def augment_notice(notice: str) -> str:
        words = notice.split()
        cropped = words[rng.randrange(len(words) // 3) :] if len(words) > 12 else words
        # "All rights reserved" boilerplate does not change the license that follows it.
        return add_context(
            "All rights reserved. " * (rng.random() < 0.15) + " ".join(cropped)
        )

    def mask_random_words(text: str) -> str:
        return " ".join(
            word if rng.random() < 0.7 else "other" for word in text.split()
        )

    examples = [(text, 0) for text in ("", *negatives, *NEGATIVE_EXAMPLES)]
    examples += [
        (add_context(mask_random_words(text)), 0) for text in NEGATIVE_EXAMPLES * 6
    ]
    for family, notices in enumerate(templates, 1):
        count = max(_EXAMPLES_PER_FAMILY, 4 * len(notices))
        examples += [
            (augment_notice(notices[i % len(notices)]), family) for i in range(count)
        ]
        # Add isolated notice words as negatives, since a word or two is not a license notice.
        words = [
            word for notice in notices for word in notice.split() if word.isalpha()
        ]
        examples += [
            (add_context(rng.choice(words or [""])), 0) for _ in range(count // 4)
        ]
    rng.shuffle(examples)
    return examples


def _calibrate(model: Logistic, features: Sparse, targets: np.ndarray) -> Logistic:
    """Calibrate the model with temperature scaling and a bias offset for the unknown class."""
    logits = model.logits(features)
    unknown_mask = np.eye(targets.shape[1])[0]
    # Label smoothing keeps the logits finite when no held-out example is misclassified.
    targets = (targets + 1 / len(targets)) / (1 + targets.shape[1] / len(targets))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = cross_entropy(
            params[0] * logits + params[1] * unknown_mask, targets
        )
        return loss, np.array([np.sum(errors * logits), np.sum(errors * unknown_mask)])

    scale, offset = minimize(loss_and_gradient, np.array([1.0, 0.0]))
    return Logistic(scale * model.weights, scale * model.bias + offset * unknown_mask)
