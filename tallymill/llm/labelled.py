"""Shared text classifier utilities: bounded training samples, term counts and score calibration."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    size,
    xxhash64,
)

from tallymill.functions.names import column
from tallymill.llm.rows import add_computed_columns, text_bytes
from tallymill.parallel import core_count
from tallymill.scratch import materialize
from tallymill.shipping import check_model_size

NUM_FOLDS = 3

# A single task merges every task's top terms, so the task count must not grow with the session's partition count.
_RANKING_TASKS = 8


@dataclass(frozen=True)
class SampleBounds:
    """Limits on the training data collected to the driver, independent of corpus size.

    Labelled documents are sampled untruncated, ordered by id hash, until ``rows`` is reached or the next one would
    push the total term count over ``entries``. The vocabulary is capped at ``terms`` terms, and only in-vocabulary
    terms count as entries.
    """

    rows: int
    terms: int
    entries: int = 6_000_000


@dataclass(frozen=True)
class TrainingSample:
    """Training rows as a sparse matrix whose columns are the sorted term hashes in ``vocabulary``.

    ``counts[fold, label, column]`` is the number of sampled documents containing a term.
    """

    vocabulary: np.ndarray
    counts: np.ndarray
    columns: list[np.ndarray]
    values: list[np.ndarray]
    labels: np.ndarray
    folds: np.ndarray


def collect_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    featurize: Callable[[bytes], tuple[np.ndarray, np.ndarray]],
    bounds: SampleBounds,
    doc_id: str,
    text: str,
) -> TrainingSample:
    """Sample and featurize labelled documents, count their terms in Spark, and collect the result to the driver.

    Only 0/1 labels with a matching document are used. Rows are deduplicated by text, and conflicting labels for
    the same id or text resolve to 1.
    """
    check_model_size(
        docs.sparkSession,
        "the classifier's vocabulary",
        bounds.terms * (8 + 16 * NUM_FOLDS),
    )
    texts = docs.select(column(doc_id).alias("id"), text_bytes(text).alias("text"))
    parsed_labels = labels.select(
        column(doc_id).alias("id"), column(label).try_cast("int").alias("label")
    )
    valid_labels = (
        parsed_labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    matched_labels = valid_labels.join(texts.select("id").distinct(), "id", "left_semi")
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("id"), "id").limit(bounds.rows)
    )

    by_text = texts.join(broadcast(sampled_labels), "id").groupBy("text")
    deduplicated = by_text.agg(
        F.max("label").alias("label"), F.min(xxhash64("id")).alias("order")
    )
    with_folds = deduplicated.withColumn("fold", pmod(xxhash64("text"), lit(NUM_FOLDS)))
    sample_df = materialize(with_folds.repartition(2 * core_count(docs), "order"))

    def encode(content: bytes) -> tuple:
        return lookup_terms(vocabulary, *featurize(content))

    with_terms = add_computed_columns(
        sample_df,
        [col("text")],
        lambda content: featurize(content)[:1],
        "terms array<long>",
    )
    vocabulary, counts = _count_terms(
        with_terms,
        *sample_df.selectExpr("count(*)", "count_if(label = 1)").first(),
        bounds.terms,
    )
    encoded = add_computed_columns(
        sample_df, [col("text")], encode, "columns array<int>, values array<float>"
    )
    table = _limit_entries(materialize(encoded.drop("text")), bounds.entries).toArrow()
    order = np.argsort(table["order"].to_numpy(), kind="stable").tolist()
    columns, values = (
        [table[name][row].values.to_numpy() for row in order]
        for name in ("columns", "values")
    )
    return TrainingSample(
        vocabulary,
        counts,
        columns,
        values,
        *(table[name].to_numpy()[order] for name in ("label", "fold")),
    )


def lookup_terms(
    vocabulary: np.ndarray, terms: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of a text's terms, dropping out-of-vocabulary terms."""
    if not len(vocabulary):
        return np.zeros(0, np.int32), values[:0]
    columns = np.searchsorted(vocabulary, terms)
    in_vocabulary = vocabulary.take(columns, mode="clip") == terms
    return columns[in_vocabulary].astype(np.int32), values[in_vocabulary]


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return each term's log-count ratio of label 1 to label 0, given counts indexed by label and term.

    Smoothing splits two pseudocounts per term in proportion to class size, so rare terms shrink towards zero
    regardless of class imbalance.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1.0
    negative, positive = np.log(counts / totals + 2 / totals.sum())
    return positive - negative


def calibrate[M](
    sample: TrainingSample,
    fit: Callable[[np.ndarray], M],
    margin: Callable[[M, np.ndarray, np.ndarray], float],
) -> tuple[float, float]:
    """Fit Platt scaling on out-of-fold margins and return (slope, intercept). ``fit`` takes a training fold mask."""
    margins = np.zeros(len(sample.labels))
    for fold in range(NUM_FOLDS):
        model = fit(np.arange(NUM_FOLDS) != fold)
        for row in np.flatnonzero(sample.folds == fold):
            margins[row] = margin(model, sample.columns[row], sample.values[row])
    n_positive = sample.labels.sum()
    targets = np.where(
        sample.labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(margins) - n_positive + 2),
    )
    design = np.column_stack([margins, np.ones_like(margins)])
    # Weak L2 regularisation towards the identity keeps the fit well defined with few rows or a single class.
    identity = np.array([1.0, 0.0])
    penalty = 0.01
    coefs = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(design @ coefs)
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + penalty * np.eye(2)
        coefs -= 0.5 * np.linalg.solve(
            hessian, design.T @ (probabilities - targets) + penalty * (coefs - identity)
        )
    return max(float(coefs[0]), 1.0), float(coefs[1])


def sigmoid(margins: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def add_scores(
    docs: DataFrame, score: Callable[[bytes], float], threshold: float, text: str
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 when the score is at or above ``threshold``."""
    scored = add_computed_columns(
        docs, [text_bytes(text)], lambda content: (score(content),), "score double"
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _count_terms(
    df: DataFrame, n_rows: int, n_positive: int, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top terms by chi-squared score and their counts, requiring a document frequency of at least 2."""
    cell_counts = [
        count_if(2 * col("fold") + col("label") == cell).alias(f"n_{cell}")
        for cell in range(2 * NUM_FOLDS)
    ]
    by_term = df.select("fold", "label", explode("terms").alias("term")).groupBy("term")
    term_counts = by_term.agg(*cell_counts).withColumns(
        {
            "having": sum(col(f"n_{cell}") for cell in range(2 * NUM_FOLDS)),
            "positive": sum(col(f"n_{cell}") for cell in range(1, 2 * NUM_FOLDS, 2)),
        }
    )
    candidates = term_counts.filter("having >= 2").coalesce(_RANKING_TASKS)
    ranked = candidates.orderBy(
        _chi_squared(n_rows, n_positive).desc(), desc("having"), "term"
    )
    terms, *counts = (
        ranked.limit(max_terms)
        .drop("having", "positive")
        .toArrow()
        .sort_by("term")
        .columns
    )
    return terms.to_numpy(), np.array([count.to_numpy() for count in counts]).reshape(
        NUM_FOLDS, 2, len(terms)
    )


def _chi_squared(n_rows: int, n_positive: int) -> Column:
    """Return the chi-squared statistic between term and label, up to a constant factor."""
    doc_freq = col("having").cast("double")
    return F.pow(col("positive") - doc_freq * n_positive / max(n_rows, 1), 2) / (
        doc_freq * (n_rows + 1 - doc_freq)
    )


def _limit_entries(df: DataFrame, max_entries: int) -> DataFrame:
    sort_keys, sizes = (
        df.select("order", size("columns")).toArrow().sort_by("order").columns
    )
    cutoff = int(
        np.searchsorted(np.cumsum(sizes.to_numpy()), max_entries, side="right")
    )
    return (
        df
        if cutoff == len(sort_keys)
        else df.filter(col("order") < sort_keys[cutoff].as_py())
    )
