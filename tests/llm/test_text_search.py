"""Benchmark passages and personal data agree with plain searches; the texts are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from geoharmony.llm import decontaminate, personal_data
from geoharmony.llm.decontaminate import Benchmark


def test_windows_of_all_lengths_are_found(spark):
    random.seed(1)
    word = lambda: "".join(random.choices("abcé1", k=random.randint(1, 3)))
    items = [(str(i), " ".join(word() for _ in range(n))) for i, n in enumerate([0, 1, 2, 3, 4, 5, 6, 9, 12] * 3)]
    texts = ["", "!!", *(" -- ".join(random.choice([word(), text]) for _, text in random.choices(items, k=12)) for _ in range(60))]
    n_words, spans, found = Benchmark(items, 4).hits([text.encode() for text in texts])
    cut = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+").findall
    for i, text in enumerate(texts):
        words, hit, ids = cut(text), set(), set()
        for item, passage in items:
            own = cut(passage)
            for at in range(max(min(1, len(own)), len(own) - 3)):
                window = own[at : at + 4]
                for start in range(len(words) - len(window) + 1):
                    if words[start : start + len(window)] == window:
                        hit.update(range(start, start + len(window)))
                        ids.add(item)
        assert (n_words[i], found[i]) == (len(words), sorted(ids))
        assert sorted(hit) == [word for first, end in spans[i] for word in range(first, end)]


def test_a_benchmark_searched_in_blocks_gives_the_same(spark, monkeypatch):
    items = spark.createDataFrame([(i, f"passage number {i} of the test") for i in range(12)] + [(None, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Passage NUMBER 3 of the test, passage number 11 of the test"), (2, None), (2, "clean")], "doc_id long, text string")
    view = lambda frame: sorted(map(str, frame.select("doc_id", "passages.items", decontaminate.covered_words(F.col("passages.spans"))).collect()))
    whole = view(decontaminate.find_passages(docs, items))
    monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES", 100)
    assert view(decontaminate.find_passages(docs, items)) == whole
    assert "items=['11', '3']" in whole[0]


def test_personal_data_spans_and_masks(spark):
    texts = [
        "write a.b@mail.example.com or +1 (443) 555-5793 now",
        "card 4111 1111 1111 1111, host 10.0.0.255 and 10.0.0.256",
        "a@b.c_d@e.f 1.2.3.4.5.6.7.8",
        None,
        "",
        "9" * 5000 + "@" + "x." * 4000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: [(s["kind"], (texts[row["doc_id"]] or "")[s["start"] : s["end"]]) for s in row["spans"] if s["certain"]] for row in personal_data.find_personal_data(docs).collect()}
    assert found[0] == [("email", "a.b@mail.example.com"), ("phone", "+1 (443) 555-5793")]
    assert found[1] == [("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255")]
    assert found[2] == [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("ip", ".5.6.7.8"[1:])]
    assert found[3] == found[4] == []
    model = personal_data.SpanClassifier({}, {})
    masked = {row[0]: row[1] for row in docs.select("doc_id", personal_data.mask_personal_data(F.col("text"), model)).collect()}
    assert masked[0] == "write <email> or <phone> now"
    assert masked[3] is None and masked[4] == ""
