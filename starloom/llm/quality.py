"""Score document quality with heuristic rules and a calibrated classifier.

The classifier is a logistic regression on hashed word and character n-grams. It is trained with
Spark on labelled documents and calibrated with Platt scaling on a held-out set. Scoring is a single
pass over Arrow batches, with no shuffle.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starloom.llm.arrays import HASH_BASE, window_hashes, word_hashes
from starloom.llm.corpus import encode_utf8
from starloom.llm.tasks import Rows, limit_arrow_batch_size, map_rows
from starloom.operators.joins import semi_join
from starloom.sources.scratch import materialize, scratch_scope

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
KEEP_FROM, HIGH_FROM = 0.5, 0.9

_SYMBOLS = b"#*$%&|<>"
_LONGEST_WORD_GRAM, _LONGEST_CHARACTER_GRAM = 2, 3
_BUCKET_BITS = 15
_NUM_FEATURES = 2 << _BUCKET_BITS
_SLICE_SIZE = 1 << 18
_NUM_FOLDS = 5
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "probability double"
)


@dataclass(frozen=True)
class QualityModel:
    """Linear model over hashed n-grams that predicts the log-odds of a text being good quality."""

    weights: np.ndarray
    bias: float

    def log_odds(self, text: bytes, hashes: np.ndarray) -> float:
        """Return the log-odds for a text, given its word hashes."""
        indices, values = _extract_features(text, hashes)
        return float((self.weights[indices] * values).sum() + self.bias)


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, reg_param: float = 1e-4
) -> QualityModel:
    """Fit and calibrate a model on documents that have a `quality` of 0 or 1 in `labels`.

    Up to `max_rows` labelled documents are sampled by doc_id hash, and a fifth of them are held out
    for calibration. For duplicate ids, the last text in byte order is used. Null and conflicting
    labels are ignored. If either class has no training examples, the model always predicts the
    smoothed positive rate, which is 0.5 when there are no labels.
    """
    spark = docs.sparkSession
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).where(
        "quality IN (0, 1)"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .where("label IN (0, 1)")
    )
    matched_labels = semi_join(consistent_labels, docs.select("doc_id"), ["doc_id"])
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", encode_utf8("text")).join(
        F.broadcast(sample), "doc_id"
    )
    examples = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    with scratch_scope():
        examples = materialize(
            examples.repartition(spark.sparkContext.defaultParallelism)
        )
        is_held_out = F.pmod(F.hash("doc_id"), F.lit(_NUM_FOLDS)) == 0
        training = examples.where(~is_held_out).select("label", "text")
        total, positives = training.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if positives in (0, total):
            return QualityModel(
                np.zeros(_NUM_FEATURES),
                np.log((positives + 1) / (total - positives + 1)),
            )
        return _calibrate_model(
            _fit_model(training, reg_param), examples.where(is_held_out)
        )


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id, text metrics, base_failed, kept, probability and tier for each row.

    Words are split on ASCII whitespace. The metrics are n_words, word_chars (code points in words),
    n_symbols, n_dup_lines (non-blank lines that duplicate an earlier line) and n_repeat_words
    (words covered by a `REPEAT_WINDOW`-word n-gram that occurs more than once in the text).

    A text fails the base rules if it has fewer than `MIN_WORDS` words (including null and empty
    texts) or more than `MAX_REPEAT_PERCENT` percent of them are repeated. Otherwise it is kept if
    its probability is at least `KEEP_FROM`, and is in the high tier if it is at least `HIGH_FROM`.
    Each row is scored independently on its full text.
    """
    limit_arrow_batch_size(docs.sparkSession)
    scored = docs.select("doc_id", _metrics_column(model).alias("measures"))
    metrics = F.col("measures")
    passes_filter = _passes_quality_filter(metrics)
    tier = F.when(~passes_filter, "rejected").when(
        metrics.probability >= HIGH_FROM, "high"
    )
    return scored.select(
        "doc_id",
        *(
            f"measures.{name}"
            for name in StructType.fromDDL(_METRICS_SCHEMA).names[:-1]
        ),
        _fails_rules(metrics).alias("base_failed"),
        passes_filter.alias("kept"),
        "measures.probability",
        tier.otherwise("medium").alias("tier"),
    )


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that `score_documents` marks as kept, with all their columns."""
    limit_arrow_batch_size(docs.sparkSession)
    scored = docs.select(
        F.struct("*").alias("doc"), _metrics_column(model).alias("measures")
    )
    return scored.where(_passes_quality_filter(F.col("measures"))).select("doc.*")


def _fails_rules(metrics: Column) -> Column:
    is_repetitive = 100 * metrics.n_repeat_words > MAX_REPEAT_PERCENT * metrics.n_words
    return (metrics.n_words < MIN_WORDS) | is_repetitive


def _passes_quality_filter(metrics: Column) -> Column:
    return ~_fails_rules(metrics) & (metrics.probability >= KEEP_FROM)


def _metrics_column(model: QualityModel) -> Column:
    """Return the metrics of the `text` column as a struct matching `_METRICS_SCHEMA`."""
    schema = StructType.fromDDL(_METRICS_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_text_metrics(text, model) for text in texts.to_pylist()],
            arrow_type,
        )

    # Mark the UDF nondeterministic so it runs once per row, however many fields a filter reads.
    return compute_metrics.asNondeterministic()(encode_utf8("text"))


def _compute_text_metrics(text: bytes, model: QualityModel) -> tuple:
    words = text.split()
    hashes = word_hashes(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words, hashes),
        float(_logistic(model.log_odds(text, hashes))),
    )


def _count_repeated_words(words: list[bytes], hashes: np.ndarray) -> int:
    """Count words covered by repeated n-grams, verifying hash matches against the actual words."""
    ngram_hashes = window_hashes(hashes, REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    candidates = np.flatnonzero(np.isin(ngram_hashes, duplicate_hashes)).tolist()
    counts = Counter(
        b" ".join(words[start : start + REPEAT_WINDOW]) for start in candidates
    )
    num_repeated = prev_end = 0
    for start in candidates:
        end = start + REPEAT_WINDOW
        if counts[b" ".join(words[start:end])] > 1:
            num_repeated = num_repeated + end - max(start, prev_end)
            prev_end = end
    return num_repeated


def _extract_features(text: bytes, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of a text's sparse feature vector.

    Values are square roots of n-gram frequencies, normalized separately for words and characters.
    """
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    word_buckets, word_freqs = _ngram_frequencies(hashes, _LONGEST_WORD_GRAM)
    char_buckets, char_freqs = _ngram_frequencies(code_points, _LONGEST_CHARACTER_GRAM)
    indices = np.concatenate([word_buckets, char_buckets + (1 << _BUCKET_BITS)])
    return indices, np.sqrt(np.concatenate([word_freqs, char_freqs]))


def _ngram_frequencies(tokens: np.ndarray, max_n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets and relative frequencies of n-grams of up to `max_n` tokens."""
    counts = np.zeros(1 << _BUCKET_BITS, np.int64)
    for start in range(0, len(tokens), _SLICE_SIZE):
        chunk = tokens[start : start + _SLICE_SIZE + max_n - 1].astype(np.uint64)
        ngrams = np.ones(len(chunk) + 1, np.uint64)
        for offset in range(max_n):
            ngrams = (ngrams[:-1] + chunk[offset:]) * np.uint64(HASH_BASE)
            np.add.at(
                counts,
                (ngrams[:_SLICE_SIZE] >> np.uint64(64 - _BUCKET_BITS)).view(np.int64),
                1,
            )
    buckets = np.flatnonzero(counts > 0)
    nonzero_counts = counts[buckets]
    return buckets, nonzero_counts / max(nonzero_counts.sum(), 1)


def _fit_model(training: DataFrame, reg_param: float) -> QualityModel:
    @F.udf(VectorUDT(), useArrow=False)
    def vectorize(text: bytes) -> SparseVector:
        return SparseVector(
            _NUM_FEATURES, *_extract_features(text, word_hashes(text.split()))
        )

    vectors = materialize(training.select("label", vectorize("text").alias("features")))
    lr_model = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=30
    ).fit(vectors)
    return QualityModel(lr_model.coefficients.toArray(), lr_model.intercept)


def _calibrate_model(model: QualityModel, held_out: DataFrame) -> QualityModel:
    """Calibrate the log-odds on held-out labels using Platt scaling (Platt, 1999).

    Weak regularization toward the uncalibrated model keeps the fit well defined with few labels.
    """

    def score_rows(rows: Rows) -> Rows:
        return (
            (label, model.log_odds(text, word_hashes(text.split())))
            for label, text in rows
        )

    scored = map_rows(
        held_out.select("label", "text"), score_rows, "label double, score double"
    )
    labels, raw_scores = np.array(sorted(scored.collect())).reshape(-1, 2).T
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.column_stack([raw_scores, np.ones(len(raw_scores))])
    prior = params = np.array([1.0, 0.0])
    # Use an upper bound on the Hessian of the loss so that no step can overshoot.
    inv_hessian = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    for _ in range(2000):
        params = params - inv_hessian @ (
            design.T @ (_logistic(design @ params) - targets) + params - prior
        )
    slope, intercept = params
    return QualityModel(model.weights * slope, model.bias * slope + intercept)


def _logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
