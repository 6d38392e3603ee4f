"""Turn raw documents into packed training sequences.

Each stage is a function of a Spark session, the documents that the stage before
kept, and the data folder.  All but the last return documents with their columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evtally.llm.language import fit_language_model, identify_language
from evtally.llm.mixing import mix_sources
from evtally.llm.packing import default_vocabulary, pack_documents
from evtally.llm.secrets import fit_secret_tagger, without_secrets
from evtally.llm.similar import similar_groups
from evtally.sources.storage import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in one of the corpus' languages, and name it."""
    model = fit_language_model(docs)
    found = docs.withColumn("lang_found", identify_language(F.col("text"), model)).where("lang_found.accepted")
    return found.withColumn("lang", F.col("lang_found.language")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the first.

    Groups share five-word shingles to 80%.  Of repeated rows one stays; rows
    without an id go.
    """
    groups = similar_groups(docs, size=5, percent=80)
    kept = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts with a mark."""
    cleaned = docs.withColumn("text", without_secrets(F.col("text"), fit_secret_tagger(docs)))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the target weights of the sources ask."""
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    return docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in training sequences of 2,048 tokens."""
    return pack_documents(docs, default_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("source mix", mix_by_source),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each stored as Parquet."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "corpus_" + name.replace(" ", "_"))
    return docs
