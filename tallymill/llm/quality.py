"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Features are binary n-gram indicators: word unigrams and bigrams, and word shape n-grams up to length three. A shape
encodes only a word's punctuation, digits, case and whether it repeats the previous word, so it generalises to unseen
words and languages. Each indicator is scaled by its log-count ratio between the classes, and a linear model with
hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008).
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallymill.llm.labelled import (
    NUM_FOLDS,
    TrainingSample,
    SampleBounds,
    add_scores,
    calibrate,
    collect_training_sample,
    lookup_terms,
    log_count_ratios,
    sigmoid,
)
from tallymill.llm.words import SECOND_BASE, RollingHash, hash_terms, word_bounds
from tallymill.shipping import check_model_size, broadcast_model

SAMPLE_BOUNDS = SampleBounds(rows=10_000, terms=1 << 12)

_MAX_EPOCHS = 40
_TOLERANCE = 0.05

# A word shape is a bitmask of the character classes present in the word.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
]
_CHAR_CLASS_BITS = np.array(
    [
        sum(4 << bit for bit, chars in enumerate(_CHAR_CLASSES) if chr(c) in chars)
        for c in range(256)
    ],
    "u8",
)
_ANY_WORD = np.uint64(1)
_SAME_AS_PREVIOUS = np.uint64(2)


@dataclass(frozen=True)
class QualityModel:
    """A linear model of the log odds of label 1, with ``bias`` and one weight per n-gram hash in ``vocabulary``."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        """Return the probability that a UTF-8 text has label 1."""
        columns, _ = lookup_terms(self.vocabulary, *_extract_ngram_features(text))
        return float(sigmoid(self.weights[columns].sum() + self.bias))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    cost: float = 0.01,
    bounds: SampleBounds = SAMPLE_BOUNDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train a model to predict ``label`` from text, using a sample of labelled documents limited by ``bounds``.

    ``cost`` is the SVM C parameter, trading hinge loss against regularisation. Null ids and labels are ignored,
    texts are deduplicated, and conflicting labels resolve to 1. With no labelled rows, every score is 0.5.
    """
    return _fit_sample(
        collect_training_sample(
            docs, labels, label, _extract_ngram_features, bounds, doc_id, text
        ),
        cost,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 at or above ``threshold``. Requires no shuffle.

    The untruncated text is the only input. Null or empty text is scored on the bias alone. Duplicate rows get equal
    scores, empty input gives empty output, and existing columns with the output names are overwritten.
    """
    check_model_size(
        docs.sparkSession,
        "the quality model",
        model.vocabulary.nbytes + model.weights.nbytes,
    )
    get_model = broadcast_model(
        docs.sparkSession, vars(model), lambda fields: QualityModel(**fields)
    )
    return add_scores(docs, lambda content: get_model().score(content), threshold, text)


def _extract_ngram_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    word_hashes = hash_terms(text.lower().split())
    shapes = (
        np.bitwise_or.reduceat(
            _CHAR_CLASS_BITS[np.frombuffer(text, np.uint8)], word_bounds(text)[0]
        )
        | _ANY_WORD
    )
    shapes[1:][word_hashes[1:] == word_hashes[:-1]] |= _SAME_AS_PREVIOUS
    word_hasher = RollingHash(word_hashes)
    shape_hasher = RollingHash(shapes, SECOND_BASE)
    ngram_hashes = np.concatenate(
        [*map(word_hasher.windows, (1, 2)), *map(shape_hasher.windows, (1, 2, 3))]
    )
    terms, _ = np.unique(ngram_hashes.view(np.int64), return_counts=True)
    return terms, np.ones(len(terms), np.float32)


def _fit_sample(sample: TrainingSample, cost: float) -> QualityModel:
    def fit(fold_mask: np.ndarray) -> tuple[np.ndarray, float]:
        ratios = log_count_ratios(sample.counts[fold_mask].sum(axis=0))
        rows = np.flatnonzero(fold_mask[sample.folds])
        return dual_coordinate_descent(
            [sample.columns[row] for row in rows], sample.labels[rows], ratios, cost
        )

    slope, intercept = calibrate(
        sample, fit, lambda model, columns, _: model[0][columns].sum() + model[1]
    )
    weights, bias = fit(np.ones(NUM_FOLDS, bool))
    return QualityModel(sample.vocabulary, slope * weights, slope * bias + intercept)


def dual_coordinate_descent(
    rows: list[np.ndarray], labels: np.ndarray, scales: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Minimise regularised hinge loss over sparse rows with ``scales`` at the listed columns and a bias feature of 1.

    Returns ``(weights, bias)``. The weights are pre-multiplied by ``scales``, so they apply to binary indicators.
    """
    squared_scales = scales**2
    signs = (2.0 * labels - 1).tolist()
    squared_norms = [float(squared_scales[columns].sum()) + 1 for columns in rows]
    duals = [0.0] * len(rows)
    weights = np.zeros(len(scales))
    bias = 0.0
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(rows)).tolist():
            gradient = signs[row] * (float(weights.take(rows[row]).sum()) + bias) - 1
            new_dual = min(max(duals[row] - gradient / squared_norms[row], 0.0), cost)
            if new_dual != duals[row]:
                step, duals[row] = signs[row] * (new_dual - duals[row]), new_dual
                weights[rows[row]] += step * squared_scales.take(rows[row])
                bias += step
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights, bias
