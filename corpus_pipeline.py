"""From raw documents to packed training sequences, one stage after the other.

``STAGES`` lists the stages in order. Each takes the documents its predecessor
kept and the folder with the labels and the benchmark. All but the last return
documents with all their columns.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoharmony.llm import corpus_queries, decontaminate, packing, personal_data, quality, simhash
from geoharmony.session import checkpoint_dir
from geoharmony.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score below one half, as learnt from all labels."""
    model = quality.train(docs, corpus_queries.read(spark, data_dir, "labels"), F.lit(True))
    return quality.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return simhash.keep_one_of_each(docs, simhash.near_duplicates(docs, shingle_words=4, most_bits=4))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat ten words or more of a benchmark item, or a shorter item whole."""
    hits = decontaminate.find_passages(docs, corpus_queries.read(spark, data_dir, "benchmark"), into="_passages")
    return hits.where(F.size("_passages.items") == 0).drop("_passages")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew where that changed a text."""
    model = personal_data.train(personal_data.candidates(docs))
    masked = docs.withColumn("text", personal_data.mask_personal_data(F.col("text"), model))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, corpus_queries.vocabulary())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is kept as Parquet in a new folder below the checkpoint folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4()}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
