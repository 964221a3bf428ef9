"""The corpus operators applied to the tables of a data folder, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoharmony.llm import alignment, decontaminate, hosts, infilling, language_model, packing, personal_data, quality, repeats, simhash, toxicity, vectors
from geoharmony.llm.texts import id_fold
from geoharmony.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"

URL_RULES = (
    hosts.Rule("allow", "org", "/"),
    hosts.Rule("block", "example.org", "/es/"),
    hosts.Rule("block", "example.org", "/en/1"),
    hosts.Rule("allow", "com", "/fr/"),
    hosts.Rule("block", "com", "/de/"),
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """The byte-level vocabulary in the tokenizer folder, by default the one that ``TOKENIZER_DIR`` names."""
    return packing.read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), vocabulary())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats ten-word windows of the benchmark, and which items."""
    hits = decontaminate.find_passages(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    n_hit = decontaminate.covered_words(F.col("passages.spans"))
    return hits.select("doc_id", "passages").select(
        "doc_id",
        "passages.n_words",
        n_hit.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        (F.size("passages.items") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint, in hexadecimal, and near-duplicate class of every document."""
    classes = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle_words=4, most_bits=4)
    return classes.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learnt from nine tenths of them."""
    docs = read(spark, data_dir, "documents")
    held_out = id_fold("doc_id", 10) == 0
    scored = language_model.train_and_score(docs, ~held_out)
    return scored.select("doc_id", "n_tokens", "n_known", "base_score", "score", held_out.alias("held_out"), "train_tokens")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled ones."""
    docs, held_out = read(spark, data_dir, "documents"), id_fold("doc_id", 3) == 1
    model = quality.train(docs, read(spark, data_dir, "labels"), ~held_out)
    return with_prediction(docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(spark, F.col("text"), model).alias("score")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs, held_out = read(spark, data_dir, "documents"), id_fold("doc_id", 5) == 0
    model = toxicity.train(docs, read(spark, data_dir, "labels"), ~held_out)
    return with_prediction(docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(spark, F.col("text"), model).alias("score")))


def with_prediction(scores: DataFrame) -> DataFrame:
    """Add ``predicted``: 1 from a score of one half on."""
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link count and near-duplicate class of every embedding, at a cosine of 0.9."""
    return vectors.near_duplicate_vectors(read(spark, data_dir, "embeddings"), least=0.9)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address and by the trust that reaches its host."""
    return hosts.judge_pages(read(spark, data_dir, "pages"), URL_RULES)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data; the counts and the digest cover the certain matches."""
    found = personal_data.find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))
    certain = F.filter("spans", lambda span: span["certain"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")
    count = lambda name: F.size(F.filter(certain, lambda span: span["kind"] == name)).cast("long").alias(f"n_{name}")
    return found.select("doc_id", *map(count, personal_data.CERTAIN), F.sha2(joined(certain), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once in the corpus."""
    found = repeats.removed_spans(read(spark, data_dir, "documents").select("doc_id", "text"), length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(repeats.without_spans("text", "spans"), 256).alias("kept_sha256"),
    )


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text restored from it."""
    made = infilling.fill_in_middle(read(spark, data_dir, "documents"), seed=1)
    restored = infilling.restored("output", "form")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def aligned_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level and the sentence-piece tokens of every document correspond."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as file:
        model = file.read()
    tokenizers = partial(alignment.byte_level_tokenizer, vocabulary(tokenizer_dir)), partial(alignment.piece_tokenizer, model)
    return alignment.align_tokenizers(read(spark, data_dir, "documents"), *tokenizers)
