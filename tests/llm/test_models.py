"""Trained models: held-out accuracy of the classifiers, and language-model scores that agree with plain counting."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from geoharmony.llm import corpus_queries, language_model, toxicity
from geoharmony.llm.characters import labelled_sample


@pytest.mark.parametrize("query, label", [(corpus_queries.quality_scores, "quality"), (corpus_queries.toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, small_dir, query, label):
    scored = query(spark, small_dir).join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id").where("held_out")
    right, rows = scored.agg(F.count_if(F.col("predicted") == F.col(label)), F.count("*")).first()
    assert rows > 50 and right / rows > 0.95


# Texts made up for the test; "grobble" stands for an insult.
TOXIC = [(i, f"you {word} grobble go away", 1) for i, word in enumerate(["old", "sad", "mad", "dull"] * 5)]
CLEAN = [(100 + i, f"the {word} garden is in bloom", 0) for i, word in enumerate(["old", "red", "wide", "calm", "far"] * 20)]


def toxic_scores(spark, rows, texts):
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(row[0], row[2]) for row in rows], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.lit(True))
    asked = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    return [row["score"] for row in asked.select("n", toxicity.toxicity_score(spark, F.col("text"), model).alias("score")).orderBy("n").collect()]


def test_insults_are_found_and_clean_texts_left_alone(spark):
    odd = [(0, None, None), (None, "no id", 1), (500, None, 0), (501, "", 0), (100, "the old garden is in bloom", 0)]
    insult, other, empty, missing = toxic_scores(spark, TOXIC + CLEAN + odd, ["go away, grobble", "a garden in bloom", "", None])
    assert insult > 0.5 > other and empty == missing < 0.5


@pytest.mark.parametrize("rows, score", [([], 0.5), (TOXIC, 1.0), (CLEAN, 0.0)])
def test_toxicity_without_both_labels(spark, rows, score):
    assert toxic_scores(spark, rows, ["a grobble", None]) == pytest.approx([score, score])


def test_an_id_that_many_rows_share_is_sampled_once(spark):
    docs = spark.createDataFrame([(1, text) for text in ["b", "a", None, "a"]] + [(2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, 1)], "doc_id long, toxic int")
    rows = labelled_sample(docs, labels, "toxic", F.lit(True), 10).collect()
    assert sorted((row["label"], row["text"]) for row in rows) == [(0, None), (1, "a")]


LINES = ["a b a b a c", "A b a c", "b a b", "c a b a b", "a b a b", None, ""] * 3 + ["d a b", "d a", "a\tb e"]


def plain_model(lines, order, least):
    """Probability of a word after a context, from counts in dictionaries."""
    texts = [[*(line or "").lower().split(), "</s>"] for line in lines]
    counts = Counter(tuple(text[i : i + n]) for text in texts for n in range(1, order + 1) for i in range(len(text) - n + 1))
    total = sum(map(len, texts)) + language_model.ADDED * (sum(len(gram) == 1 for gram in counts) + 1)

    def probability(word, context):
        if not context:
            return (counts[word,] + language_model.ADDED) / total
        after = {gram: n for gram, n in counts.items() if gram[:-1] == context and n >= least}
        share = lambda n: (n - language_model.DISCOUNT) / counts[context]
        left = 1 - sum(map(share, after.values())) if after else 1
        return (share(after[*context, word]) if (*context, word) in after else 0) + left * probability(word, context[1:])

    return probability


@pytest.mark.parametrize("sent_words, sent_ngrams", [(1 << 20, 1 << 18), (4, 3), (2, 0), (0, 0)])
def test_scores_equal_a_plain_model_however_many_states_are_sent(spark, monkeypatch, sent_words, sent_ngrams):
    monkeypatch.setattr(language_model, "SENT_WORDS", sent_words)
    monkeypatch.setattr(language_model, "SENT_NGRAMS", sent_ngrams)
    probability = plain_model(LINES, 3, 2)
    assert sum(probability(word, ("a", "b")) for word in ["a", "b", "c", "d", "e", "</s>", "new"]) == pytest.approx(1)
    model = language_model.train(spark.createDataFrame([(line,) for line in LINES], "text string"), order=3, least_count=2)
    texts = [*LINES, "new a b a new b", "d a b a c e"]
    scored = language_model.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    for row in scored.collect():
        words = [*(texts[row["doc_id"]] or "").lower().split(), "</s>"]
        assert row["n_tokens"] == len(words) and row["n_known"] == sum(word != "new" for word in words)
        assert row["base_score"] == pytest.approx(sum(math.log10(probability(word, ())) for word in words))
        assert row["score"] == pytest.approx(sum(math.log10(probability(word, tuple(words[max(0, i - 2) : i]))) for i, word in enumerate(words)))


def test_ngrams_that_occur_once_or_twice_count(spark):
    lines = ["a b c", "a b d", "a b d", "c a"]
    probability = plain_model(lines, 3, 1)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    for row in language_model.score_documents(docs, language_model.train(docs.select("text"))).collect():
        words = [*lines[row["doc_id"]].split(), "</s>"]
        assert row["score"] == pytest.approx(sum(math.log10(probability(word, tuple(words[max(0, i - 2) : i]))) for i, word in enumerate(words)))


def test_disk_use_follows_the_texts_and_not_the_ngrams(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PART_TOKENS", 1 << 12)  # several passes, of several parts each
    lines = [" ".join(f"w{(i * j * j + 7 * j) % 997}" for j in range(200)) for i in range(1, 301)]
    probability = plain_model(lines[:3], 3, 1)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    written = lambda: sum(path.stat().st_size for path in Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).rglob("part-*"))
    before = written()
    scored = language_model.train_and_score(docs, F.col("doc_id") < 3).where("doc_id < 3").collect()
    assert written() - before < 16 * 201 * len(lines)
    for row in scored:
        words = [*lines[row["doc_id"]].split(), "</s>"]
        assert row["score"] == pytest.approx(sum(math.log10(probability(word, tuple(words[max(0, i - 2) : i]))) for i, word in enumerate(words)))


def test_each_ngram_is_sent_once_with_its_shorter_beginnings(spark, monkeypatch):
    sent, ask = [], language_model.ask

    def measured(*args):
        questions = ask(*args)
        sizes = [F.sum(F.octet_length(name)) for name, kind in questions.dtypes if kind == "binary"]
        sent.append(sum(size or 0 for size in questions.agg(*sizes).first()))
        return questions

    monkeypatch.setattr(language_model, "ask", measured)
    lines = [" ".join(f"w{i * 500 + j}" for j in range(500)) for i in range(3)]
    docs = spark.createDataFrame([(7, lines[0]), (7, lines[1]), (None, lines[2]), (8, None)], "doc_id long, text string")
    scored = language_model.train_and_score(docs, F.col("doc_id") == 7).collect()
    assert sum(sent) <= 28 * (3 * 501 + 1)  # three words and a count for each token
    assert sorted((row["doc_id"] or 0, row["n_tokens"], row["n_known"]) for row in scored) == [(0, 501, 1), (7, 501, 501), (7, 501, 501), (8, 1, 1)]
