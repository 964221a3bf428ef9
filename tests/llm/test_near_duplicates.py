"""Near-duplicate classes of documents and vectors agree with comparing all pairs."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from geoharmony.llm import simhash, vectors
from geoharmony.llm.graph import connected_components


def smallest_reachable(ids, linked):
    best = list(ids)
    while True:
        new = [min([best[i], *(best[j] for j in range(len(ids)) if linked[i][j])]) for i in range(len(ids))]
        if new == best:
            return best
        best = new


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(100, i) for i in range(101, 120)] + [(7, 7), (21, 20)]
    got = {row["node"]: row["root"] for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 20 for i in range(20, 61)} | {i: 100 for i in range(100, 120)}


def test_fingerprints_link_as_all_pairs_do(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 8)
    random.seed(3)
    bases = [random.getrandbits(64) for _ in range(6)]
    prints = {0, (1 << 64) - 1}
    for base in bases:
        for _ in range(40):
            prints.add(base ^ sum(1 << bit for bit in random.sample(range(64), random.randint(0, 5))))
    values = np.array(sorted(prints), dtype=np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    signed = values.view(np.int64).tolist()
    want = smallest_reachable(signed, near)
    links = simhash.near_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), 4)
    got = {row["node"]: row["root"] for row in connected_components(links).collect()}
    assert [got.get(x, x) for x in signed] == want


def test_documents_with_odd_rows(spark):
    text = "the quick brown fox jumps over the lazy dog " * 20
    rows = [(5, text), (3, text.upper()), (9, None), (8, ""), (None, text), (7, "short"), (7, "short"), (1, "quite another text about other things entirely")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    classes = simhash.near_duplicates(docs.select("doc_id", "text"))
    got = sorted((row["doc_id"] or 0, row["component_id"]) for row in classes.collect())
    assert got == [(0, 3), (1, 1), (3, 3), (5, 3), (7, 7), (7, 7), (8, 8), (9, 8)]
    kept = simhash.keep_one_of_each(docs, classes)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [1, 3, 7, 8]


def test_different_texts_stay_when_ids_repeat_or_are_missing(spark):
    first, second, third, fourth = (" ".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=60)) for seed in range(4))
    rows = [(2, first), (2, second), (2, second), (None, third), (None, third), (None, fourth), (None, first), (1, second), (9, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_one_of_each(docs, simhash.near_duplicates(docs))
    assert {(row["doc_id"], row["text"]) for row in kept.collect()} == {(2, first), (1, second), (None, third), (None, fourth)}
    assert kept.count() == 4


def test_vectors_link_as_all_pairs_do(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 16)
    monkeypatch.setattr(vectors, "SHARE_ROWS", 40)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    rows = [(centres[i % 12] + rng.normal(size=8) * 0.25).tolist() for i in range(110)]
    rows += [rows[0], rows[0], [2 * x for x in rows[1]], [0.0] * 8, None, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], [float("inf")] + [0.0] * 7, [2.0, 4.1]]
    usable = [row is not None and len(row) == 8 and all(x is not None and math.isfinite(x) for x in row) and any(row) for row in rows]
    unit = np.array([np.array(row) / np.linalg.norm(row) if ok else np.zeros(8) for row, ok in zip(rows, usable)])
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    shorter = [i for i, row in enumerate(rows) if row is not None and len(row) == 2]
    linked[shorter, shorter[::-1]] = True
    want = {i: (int(linked[i].sum()), low, i == low) for i, low in enumerate(smallest_reachable(list(range(len(rows))), linked))}
    found = vectors.near_duplicate_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"), 0.9)
    assert {row["vec_id"]: tuple(row)[1:] for row in found.collect()} == want


def plain_fingerprint(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + length]) for i in range(max(1, len(words) - length + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_plain_counting_wherever_a_text_is_sliced(monkeypatch):
    random.seed(5)
    texts = ["", " \t\n", "One", "one two\x0bthree", "É a b c d e", "a b c d", "a b c d" + " " * 50, "x" * 90 + " y z w v"]
    texts += [" ".join(random.choices(["Alpha", "b", "ŵy", "delta\n", "e" * 30], k=n)) for n in (4, 5, 40, 200)]
    for slice_bytes in (1, 7, 64, 1 << 20):
        monkeypatch.setattr(simhash, "SLICE_BYTES", slice_bytes)
        for text in texts:
            for length in (1, 4):
                assert int.from_bytes(simhash.simhash(text.encode(), length)) == plain_fingerprint(text, length)
