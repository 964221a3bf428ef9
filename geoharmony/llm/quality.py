"""Quality scores by a vote of the most similar labelled documents.

Documents are compared in a latent semantic space: counts of character
trigrams, weighted by how rare they are, projected on the main directions of a
labelled sample. The labelled vectors are sent to all tasks; every document is
compared with every one of them, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from geoharmony.llm.characters import labelled_sample, ngram_buckets

TERM_BITS = 11
GRAM = 3
DIMENSIONS = 64
NEIGHBOURS = 15
ITERATIONS = 40
BLOCK_ROWS = 512
LABELLED_ROWS = 4096
REPEATED = "\x00"


def term_counts(text: str) -> np.ndarray:
    """Counts of hashed character trigrams. A word that repeats the one before it counts as a mark, so all repetition looks alike."""
    words = text.split(" ")
    marked = [words[0], *[REPEATED if word == last else word for last, word in zip(words, words[1:])]]
    counts = np.zeros(1 << TERM_BITS, dtype=np.float32)
    for buckets in ngram_buckets(" ".join(marked), GRAM, TERM_BITS):
        counts += np.bincount(buckets, minlength=1 << TERM_BITS)
    return counts


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; rows of zeros stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class QualityModel:
    """Term weights, projection, and the labelled vectors with their labels."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Latent vectors, of length one, for rows of term counts."""
        return unit_rows(unit_rows(np.log1p(counts) * self.weights) @ self.projection)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among each row's nearest labelled vectors; the overall share for empty rows."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        if len(self.labels) == 0:
            return np.full(len(counts), prior)
        near = self.place(counts) @ self.vectors.T
        nearest = np.argpartition(-near, min(NEIGHBOURS, near.shape[1] - 1), axis=1)[:, :NEIGHBOURS]
        votes = np.maximum(np.take_along_axis(near, nearest, axis=1), 0.0) ** 4
        total = votes.sum(axis=1)
        share = (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-12)
        return np.clip(np.where(total > 0, share, prior), 0.0, 1.0)


def main_directions(products: np.ndarray) -> np.ndarray:
    """The ``DIMENSIONS`` main directions of a symmetric matrix, by orthogonal iteration, which needs little memory beside it."""
    basis = np.random.default_rng(0).standard_normal((len(products), 2 * DIMENSIONS), dtype=np.float32)
    for _ in range(ITERATIONS):
        basis, _ = np.linalg.qr(products @ basis)
    _, within = np.linalg.eigh(basis.T @ products @ basis)
    return np.ascontiguousarray(basis @ within[:, -DIMENSIONS:])


def fit(counts: pa.ChunkedArray, labels: np.ndarray) -> QualityModel:
    """Learn from the term counts of labelled texts, one binary value a text, reading ``BLOCK_ROWS`` of them at a time."""
    terms = 1 << TERM_BITS

    def blocks() -> Iterator[np.ndarray]:
        for at in range(0, len(counts), BLOCK_ROWS):
            yield np.frombuffer(b"".join(counts.slice(at, BLOCK_ROWS).to_pylist()), dtype=np.float32).reshape(-1, terms)

    texts_with = sum(((block > 0).sum(axis=0) for block in blocks()), np.zeros(terms))
    weights = (np.log((1 + len(counts)) / (1 + texts_with)) + 1).astype(np.float32)
    products = np.zeros((terms, terms), dtype=np.float32)
    for block in blocks():
        scaled = unit_rows(np.log1p(block) * weights)
        products += scaled.T @ scaled
    model = QualityModel(weights, main_directions(products), np.zeros((0, DIMENSIONS), np.float32), labels)
    model.vectors = np.concatenate([model.vectors, *(model.place(block) for block in blocks())])
    return model


def train(docs: DataFrame, labels: DataFrame, training: Column, label_column: str = "quality", most_rows: int = LABELLED_ROWS, id_column: str = "doc_id", text_column: str = "text") -> QualityModel:
    """Learn from at most ``most_rows`` labelled rows that fulfil ``training``, a condition on ``labels``.

    Without any labelled row the model gives every document 0.5.
    """

    @arrow_udf("binary")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([term_counts(text).tobytes() for text in texts.fill_null("").to_pylist()], pa.binary())

    sample = labelled_sample(docs, labels, label_column, training, most_rows, id_column, text_column)
    rows = sample.select("label", counted("text").alias("counts")).toArrow()
    return fit(rows["counts"], rows["label"].to_numpy().astype(np.float32))


def quality_score(spark: SparkSession, text: Column | str, model: QualityModel) -> Column:
    """Score of whole texts from 0 to 1, higher where label 1 is likelier. A null text counts as empty."""
    sent = spark.sparkContext.broadcast((model.weights, model.projection, model.vectors, model.labels))

    @arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = QualityModel(*sent.value)
        for batch in batches:
            texts = batch.fill_null("").to_pylist()
            blocks = (texts[at : at + BLOCK_ROWS] for at in range(0, len(texts), BLOCK_ROWS))
            yield pa.array(np.concatenate([np.zeros(0), *(model.score(np.stack([term_counts(text) for text in block])) for block in blocks)]))

    return scored(text)


def keep_good(docs: DataFrame, model: QualityModel, text_column: str = "text", least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, unchanged."""
    return docs.where(quality_score(docs.sparkSession, F.col(text_column), model) >= least)
