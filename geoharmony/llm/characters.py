"""Hashed character n-grams and labelled samples for the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoharmony.llm.texts import mix

SLICE_CHARACTERS = 1 << 20


def ngram_buckets(text: str, length: int, bits: int) -> Iterator[np.ndarray]:
    """Bucket numbers of all character n-grams of a text, with a space put before and after it, in bounded slices."""
    text = f" {text} "
    for at in range(0, max(1, len(text) - length + 1), SLICE_CHARACTERS):
        points = np.frombuffer(text[at : at + SLICE_CHARACTERS + length - 1].encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
        count = max(0, len(points) - length + 1)
        keys = np.zeros(count, dtype=np.uint64)
        for i in range(length):
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + points[i : i + count]
        yield (mix(keys) >> np.uint64(64 - bits)).astype(np.int64)


def labelled_sample(docs: DataFrame, labels: DataFrame, label_column: str, training: Column, most_rows: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts with their labels (``text``, ``label`` and ``rank``, their place in the order) for at most ``most_rows`` labelled ids.

    Ids are taken in the order of their hash, so the sample doesn't depend on
    how the tables are stored. Null labels are left out; of several labels for
    an id the largest counts, and of several texts the first in alphabetical
    order, so an id that many rows share gives one row.
    """
    usable = labels.where(training & F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    chosen = usable.groupBy(id_column).agg(F.max(label_column).alias("_label")).orderBy(F.xxhash64(id_column), id_column).limit(most_rows)
    texts = docs.select(F.col(id_column), F.col(text_column).alias("text")).join(F.broadcast(chosen), id_column)
    return texts.groupBy(id_column).agg(F.min("text").alias("text"), F.first("_label").cast("int").alias("label")).select("text", "label", F.xxhash64(id_column).alias("rank"))
