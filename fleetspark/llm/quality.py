"""Text quality scoring with kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces the
fit to a small linear system whose terms are sums over the rows. Isotonic regression calibrates the
output to a probability.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.labels import sample_labelled_documents
from fleetspark.llm.texts import map_texts
from fleetspark.llm.vectors import as_matrix
from fleetspark.session import materialize

PROSE_PUNCTUATION = b".,;:'\"()-?"
BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    PROSE_PUNCTUATION,
    string.punctuation.encode().translate(None, PROSE_PUNCTUATION),
)
SENTENCE_ENDS = (b".", b"!", b"?", b'"')
# Ratios are smoothed by adding this many six-byte words to the denominator. Otherwise a single
# number or repeated word would make a very short text an outlier.
PADDING_WORDS = 20

FOLDS = 5
RIDGE_PENALTIES = (0.001, 0.01, 0.1, 1.0)
ROWS_PER_PARTITION = 20_000
CALIBRATION_STEP = 0.005


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose inner products approximate a Gaussian kernel on scaled statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, stddevs: np.ndarray, feature_count: int, seed: int
    ) -> "FourierFeatures":
        """Sample the features, using a row's typical distance from the mean as the bandwidth."""
        rng = np.random.default_rng(seed)
        bandwidths = math.sqrt(len(stddevs)) * np.where(stddevs > 1e-9, stddevs, np.inf)
        frequencies = (
            rng.normal(size=(len(stddevs), feature_count)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, feature_count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return math.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A ridge model centred on the positive class prior, with a monotonic calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    prior: float
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is high quality, or 0 if null, empty or blank."""
        return map_texts(text, self._probability, "double")

    def _probability(self, text: str) -> float:
        statistics = text_statistics(text)
        if statistics is None:
            return 0.0
        return np.interp(
            self.prior + self.features(np.array(statistics)) @ self.weights, *self.curve
        )


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is high quality.

    Each row is scored independently on its full text, so duplicate rows get equal scores and nulls
    in other columns have no effect. Null, empty and blank texts score 0. An existing ``score``
    column is replaced. Empty input returns an empty DataFrame.
    """
    return docs.withColumn("score", model.score(text_col))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_labelled: int = 100_000,
    feature_count: int = 256,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the model on at most ``max_labelled`` labelled rows, where 1 means high quality.

    Each partition accumulates the normal equations for five folds. These sums are enough to select
    the ridge penalty by cross-validation, and the calibration is fitted on out-of-fold scores.
    Texts without words are excluded from training. If all labels are equal, every non-blank text
    gets that label as its score; if there are no labels, it gets 1.
    """
    sample_df = sample_labelled_documents(
        docs, labels, label_col, max_labelled, id_col=id_col, text_col=text_col
    )
    train_df = materialize(
        sample_df.select(
            "label",
            # Assign duplicate texts to the same fold to prevent leakage between folds.
            F.pmod(F.xxhash64("text"), F.lit(FOLDS)).alias("fold"),
            map_texts("text", text_statistics, "array<double>").alias("statistics"),
        )
    ).filter("statistics IS NOT NULL")
    stddev_exprs = (
        F.stddev_pop(F.get("statistics", i)) for i in range(len(text_statistics("a")))
    )
    row_count, prior, *stddevs = train_df.agg(
        F.count("*"), F.avg("label"), *stddev_exprs
    ).first()
    features = FourierFeatures.draw(np.array(stddevs, float), feature_count, seed)
    if not row_count:
        return QualityModel(
            features, np.zeros(feature_count), 1.0, (np.ones(1), np.ones(1))
        )

    train_df = train_df.coalesce(math.ceil(row_count / ROWS_PER_PARTITION))
    fold_eqs = _normal_equations(train_df, features, prior)
    train_eqs = fold_eqs.sum(axis=0) - fold_eqs
    penalty = min(
        RIDGE_PENALTIES,
        key=lambda alpha: _squared_error(fold_eqs, _solve_ridge(train_eqs, alpha)),
    )
    curve = _fit_calibration(
        train_df, features, _solve_ridge(train_eqs, penalty), prior
    )
    return QualityModel(
        features, _solve_ridge(fold_eqs.sum(axis=0), penalty), prior, curve
    )


def text_statistics(text: str) -> list[float] | None:
    """Return length, character class, repetition and line statistics, or None for a blank text.

    Ratios are square-root transformed to stabilize their variance.
    """
    data = text.encode()
    words = data.split()
    if not words:
        return None
    lines = list(filter(None, map(bytes.strip, data.splitlines())))
    word_counts = Counter(words)
    padded_words = len(words) + PADDING_WORDS
    padded_bytes = len(data) + 6 * PADDING_WORDS
    ratios = [
        *(
            (len(data) - len(data.translate(None, chars))) / padded_bytes
            for chars in BYTE_CLASSES
        ),
        (len(words) - len(word_counts)) / padded_words,
        (max(word_counts.values()) - 1) / padded_words,
        sum(map(operator.eq, words, words[1:])) / padded_words,
        (len(words) - 1 - len(set(map(hash, pairwise(words))))) / padded_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / padded_bytes,
        sum(len(line) for line in lines if not line.endswith(SENTENCE_ENDS))
        / padded_bytes,
    ]
    lengths = [
        padded_words,
        padded_bytes / padded_words,
        padded_words / (len(lines) + 1),
    ]
    return [*map(math.sqrt, ratios), *map(math.log, lengths)]


def fit_isotonic_regression(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators and return the blocks' mean scores and increasing mean labels.

    Each point is (row count, score sum, label sum). Points must be sorted by ascending score.
    """
    blocks: list[np.ndarray] = []
    for block in points:
        while blocks and blocks[-1][2] * block[0] >= block[2] * blocks[-1][0]:
            block = block + blocks.pop()
        blocks.append(block)
    counts, score_sums, label_sums = np.transpose(blocks)
    return score_sums / counts, label_sums / counts


def _normal_equations(
    train_df: DataFrame, features: FourierFeatures, prior: float
) -> np.ndarray:
    """Compute the augmented matrix [X'X | X'y] for each fold."""
    dim = len(features.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, dim, dim + 1))
        for batch in batches:
            targets = batch["label"].to_numpy() - prior
            folds = batch["fold"].to_numpy()
            augmented = np.column_stack(
                [features(as_matrix(batch["statistics"])), targets]
            )
            for fold in range(FOLDS):
                fold_rows = augmented[folds == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = train_df.mapInArrow(sum_partition, "cell long, part double")
    cell_totals = (
        partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    )
    return cell_totals.sort_by("cell")["total"].to_numpy().reshape(FOLDS, dim, dim + 1)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    gram = equations[..., :-1]
    moments = equations[..., -1:]
    return np.linalg.solve(gram + penalty * np.eye(gram.shape[-1]), moments)[..., 0]


def _squared_error(equations: np.ndarray, weights: np.ndarray) -> float:
    """Sum the squared error of each fold's weights on that fold, up to an additive constant."""
    gram = equations[..., :-1]
    moments = equations[..., -1]
    return np.einsum("fi,fij,fj->", weights, gram, weights) - 2 * np.vdot(
        weights, moments
    )


def _fit_calibration(
    df: DataFrame, features: FourierFeatures, fold_weights: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        terms = features(as_matrix(statistics)) * fold_weights[folds.to_numpy()]
        return pa.array((prior + terms.sum(axis=1)).clip(-1, 2))

    scored = df.withColumn(
        "score", F.arrow_udf(score_out_of_fold, "double")("statistics", "fold")
    )
    score_bins = scored.groupBy(F.floor(F.col("score") / CALIBRATION_STEP))
    points = score_bins.agg(F.count("*"), F.sum("score"), F.sum("label")).collect()
    return fit_isotonic_regression(np.array(sorted(points), float)[:, 1:])
