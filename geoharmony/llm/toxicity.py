"""Toxicity scores from character n-grams.

A linear classifier over the n-grams that occur in a text. Each n-gram is
scaled by its naive Bayes log-count ratio: how much more often toxic texts
hold it than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from geoharmony.llm.characters import labelled_sample, ngram_buckets
from geoharmony.session import materialize

BUCKET_BITS = 18
GRAM = 4
LABELLED_ROWS = 8192
SHRINK = 1e-3
SETTLED = 1e-6
MOST_HELD = 1 << 25


class HeldBuckets:
    """Finds the distinct buckets of a text's lower-cased n-grams."""

    def __init__(self):
        self.seen = np.zeros(1 << BUCKET_BITS, dtype=bool)

    def of(self, text: str) -> np.ndarray:
        """The buckets in ascending order, in bounded memory however long the text is."""
        for buckets in ngram_buckets(text.lower(), GRAM, BUCKET_BITS):
            self.seen[buckets] = True
        held = np.flatnonzero(self.seen)
        self.seen[held] = False
        return held


@dataclass
class ToxicityModel:
    """Weight per bucket, ratio included, and the intercept."""

    weights: np.ndarray
    intercept: float


def log_count_ratios(bucket: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """For each bucket, the logarithm of how much more often toxic texts hold it than others.

    ``toxic`` tells for each held ``bucket`` whether its text is toxic. Each
    class starts with counts in proportion to its size, so that a bucket
    without evidence has ratio zero.
    """
    among_toxic = np.bincount(bucket, weights=toxic, minlength=1 << BUCKET_BITS)
    among_others = np.bincount(bucket, minlength=1 << BUCKET_BITS) - among_toxic
    return np.log((among_toxic + share) / share) - np.log((among_others + 1 - share) / (1 - share))


def bounded_rows(sample: DataFrame) -> DataFrame:
    """The first texts of the sample, by ``rank``, that hold ``MOST_HELD`` distinct n-grams or fewer together."""
    sizes = sample.select("rank", F.size("held").alias("n")).toPandas().sort_values("rank")
    ranks = sizes["rank"][sizes["n"].cumsum() <= MOST_HELD]
    return sample.where(F.col("rank") <= int(ranks.max())) if len(ranks) else sample.limit(0)


def train(docs: DataFrame, labels: DataFrame, training: Column, label_column: str = "toxic", most_rows: int = LABELLED_ROWS, id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """Learn from at most ``most_rows`` labelled rows that fulfil ``training``, a condition on ``labels``.

    All n-grams of these texts are used, as sparse rows; texts are left out
    once the rows would hold more than ``MOST_HELD`` entries. Without labelled
    rows every text scores 0.5; if all labels are equal, every text gets that
    label.
    """

    @arrow_udf("array<int>")
    def held(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buckets = HeldBuckets()
        for batch in batches:
            yield pa.array([buckets.of(text).astype(np.int32) for text in batch.fill_null("").to_pylist()], pa.list_(pa.int32()))

    texts = labelled_sample(docs, labels, label_column, training, most_rows, id_column, text_column)
    sample = materialize(texts.select("rank", (F.col("label") == 1).cast("int").alias("label"), held("text").alias("held")))
    rows = bounded_rows(sample).select("label", "held").toArrow().combine_chunks()
    label = rows["label"].to_numpy().astype(np.float64)
    share = float(label.mean()) if len(label) else 0.5
    if len(label) == 0 or share in (0, 1):
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), {0: -np.inf, 1: np.inf}.get(share, 0.0))
    lengths = pc.list_value_length(rows["held"]).to_numpy()
    row, bucket = np.repeat(np.arange(len(label)), lengths), pc.list_flatten(rows["held"]).to_numpy()
    ratios = log_count_ratios(bucket, label[row], share)
    fitted = fit(row, bucket, ratios[bucket], label)
    return ToxicityModel(fitted[:-1] * ratios, float(fitted[-1]))


def fit(row: np.ndarray, column: np.ndarray, value: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Logistic regression over sparse rows; returns a coefficient per column, then the intercept.

    Quasi-Newton steps (L-BFGS) until one lowers the loss by less than
    ``SETTLED`` of it.
    """
    columns = 1 << BUCKET_BITS

    def loss(at: np.ndarray) -> tuple[float, np.ndarray]:
        logit = np.bincount(row, weights=value * at[column], minlength=len(label)) + at[-1]
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label
        slope = np.append(np.bincount(column, weights=value * error[row], minlength=columns) / len(label) + SHRINK * at[:-1], error.mean())
        return float(np.mean(np.logaddexp(0, logit) - label * logit) + SHRINK / 2 * at[:-1] @ at[:-1]), slope

    at, moves = np.zeros(columns + 1), []
    now, slope = loss(at)
    while True:
        step, shares = slope.copy(), []
        for move, change in reversed(moves):
            shares.append(move @ step / (move @ change))
            step -= shares[-1] * change
        step *= moves[-1][0] @ moves[-1][1] / (moves[-1][1] @ moves[-1][1]) if moves else 1 / max(1.0, np.linalg.norm(slope))
        for (move, change), share in zip(moves, reversed(shares)):
            step += move * (share - change @ step / (move @ change))
        size = 1.0
        while (after := loss(at - size * step))[0] > now - 1e-4 * size * (slope @ step) and size > 1e-8:
            size /= 2
        if now - after[0] <= SETTLED * now:
            return at
        moves = [*moves[-9:], (-size * step, after[1] - slope)]
        at, (now, slope) = at - size * step, after


def toxicity_score(spark: SparkSession, text: Column | str, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a whole text is toxic. A null text counts as empty."""
    sent = spark.sparkContext.broadcast((model.weights, model.intercept))

    @arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, intercept = sent.value
        buckets = HeldBuckets()
        for batch in batches:
            totals = np.array([weights[buckets.of(text)].sum() for text in batch.fill_null("").to_pylist()], dtype=np.float64)
            yield pa.array(1 / (1 + np.exp(-np.clip(totals + intercept, -30, 30))))

    return scored(text)
