"""Repeated strings are found exactly as by comparing every window with every other."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoharmony.llm import repeats


def spans_by_counting(texts: list[str | None], length: int) -> list[list[tuple[int, int]]]:
    rows = [(text or "").encode() for text in texts]
    counts = Counter(row[at : at + length] for row in rows for at in range(len(row) - length + 1))
    result = []
    for row in rows:
        spans: list[tuple[int, int]] = []
        for at in range(len(row) - length + 1):
            if counts[row[at : at + length]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= at else at
                spans.append((start, at + length))
        result.append(spans)
    return result


def found_spans(docs, **options) -> dict[int, list[tuple[int, int]]]:
    return {row["n"]: [(span["start"], span["end"]) for span in row["spans"]] for row in repeats.removed_spans(docs, **options).collect()}


def odd_texts() -> list[str | None]:
    """Made-up texts: shared passages at many places, near copies, periodic text, accents, null and short texts."""
    random.seed(5)
    words = lambda n: " ".join(random.choice(["sol", "été", "wind", "rain", "stone", "ŵyl", "a"]) for _ in range(n))
    shared = words(60)
    texts = [words(random.randrange(3, 30)) + " " + shared + " " + words(random.randrange(3, 30)) for _ in range(60)]
    long_text = words(400)
    copies = [long_text[:at] + "#" + long_text[at:] for at in range(0, len(long_text), 97)]
    return [None, "", "short", *texts, *copies, long_text, long_text, "ab" * 300, "x" * 500, words(20), None]


@pytest.mark.parametrize("shard_bytes", [repeats.SHARD_BYTES, 3000])
def test_spans_equal_counting(spark, shard_bytes):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "n long, text string").repartition(5)
    assert found_spans(docs, length=40, shard_bytes=shard_bytes) == dict(enumerate(spans_by_counting(texts, 40)))


def test_spans_of_given_documents_equal_counting(spark, tiny_dir):
    rows = spark.read.parquet(f"{tiny_dir}/documents.parquet").select("text").collect()
    texts = [row["text"] for row in rows]
    docs = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    assert found_spans(docs, length=200) == dict(enumerate(spans_by_counting(texts, 200)))


def test_kept_bytes_and_clashing_columns(spark):
    text = "0123456789abcdefghij"
    docs = spark.createDataFrame([(1, f"<{text}>", 7, "x"), (1, f"[{text}]é", 8, "y"), (None, None, 9, "z")], "n long, text string, _text1 long, spans string")
    found = repeats.removed_spans(docs, length=20)
    kept = {row["_text1"]: bytes(row["kept"]) for row in found.withColumn("kept", repeats.without_spans("text", "spans")).collect()}
    assert kept == {7: b"<>", 8: "[]é".encode(), 9: b""}
    assert repeats.removed_spans(docs.where(F.lit(False)), length=20).count() == 0


def test_suffix_array_and_common_prefixes():
    random.seed(1)
    for text in (b"banana", b"aaaaaaaaaaaaaaaaaaaaaaaaaaaaa", bytes(random.choices(b"ab\0", k=3000)), b"z"):
        order = repeats.suffix_order(np.frombuffer(text, dtype=np.uint8))
        assert order.tolist() == sorted(range(len(text)), key=lambda at: text[at:])
        shared = repeats.common_prefixes(np.frombuffer(text, dtype=np.uint8), order, 50)
        for place in range(1, len(text)):
            a, b = text[order[place - 1] :], text[order[place] :]
            same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert shared[place] == min(same, 50)
