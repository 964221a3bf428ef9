"""Fill-in-the-middle examples are cut where plain slicing cuts, and can be undone."""

from __future__ import annotations

import os
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from geoharmony.llm import infilling


def sliced(doc_id: int | None, text: str | None) -> tuple:
    text, digest = text or "", sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    numbers = [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or numbers[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted(number % (len(text) + 1) for number in numbers[:2])
    if numbers[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    given = [tuple(row) for row in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    # Made-up texts around the length of a block, with long code points, markers and cut markers.
    made = ["", None, "<P>", "a<S>b", "<", "<S", "P>", "é" * 2048, "é" * 5000, "x" * 4096, "x" * 4097, "🙂" * 3000, "a\n b " * 3000]
    return given + [(10_000 + n, text) for n, text in enumerate(made * 5)] + [(None, "no id"), (7, "same id"), (7, "same id again")]


def test_examples_equal_slicing_and_can_be_undone(spark, rows):
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, form string")
    made = infilling.fill_in_middle(docs).withColumn("restored", infilling.restored("output", "form")).collect()
    key = lambda row: tuple("" if value is None else str(value) for value in row)
    assert sorted((tuple(row) for row in made), key=key) == sorted(((i, *sliced(i, text), text or "") for i, text in rows), key=key)
    assert {row["form"] for row in made} == {"plain", "psm", "spm"}


def test_cuts_between_words():
    text = ("  one  two\tthree é " * 700).encode()
    blocks = infilling.BlockCounts(text, "word")
    starts = [at for at in range(len(text)) if text[at] not in b" \t" and (not at or text[at - 1] in b" \t")]
    assert blocks.totals() == (len(starts), len(text.decode()))
    assert blocks.cut(0) == (0, 0)
    assert blocks.cut(len(starts)) == (len(text), len(text.decode()))
    for n in range(1, len(starts), 37):
        assert blocks.cut(n) == (starts[n], len(text[: starts[n]].decode()))


def test_empty_table(spark, tiny_dir):
    docs = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet")).where(F.lit(False))
    assert infilling.fill_in_middle(docs).count() == 0
