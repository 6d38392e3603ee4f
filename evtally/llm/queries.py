"""The operators run over the tables of a data folder.

Each function takes a Spark session and a folder with ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet`` and ``labels.parquet``, and returns
one row for each row of its table (or for each piece or neighbour of it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evtally.llm.alignment import align_tokenizers, default_vocabularies
from evtally.llm.batches import small_batches
from evtally.llm.language import fit_language_model, identify_language
from evtally.llm.main_text import extract_main_text
from evtally.llm.mixing import mix_sources
from evtally.llm.neighbours import nearest_neighbours
from evtally.llm.packing import default_vocabulary, pack_documents
from evtally.llm.quality import judge_quality
from evtally.llm.secrets import fit_secret_tagger, secret_spans
from evtally.llm.similar import similar_groups
from evtally.llm.toxicity import fit_toxicity_model, toxicity_score
from evtally.llm.url_rules import UrlRule, judge_url, site_rule, url_host, url_path
from evtally.llm.vector_groups import vector_groups

#: Sites with a verdict of their own, then globs for sites that are nowhere wanted.
SITE_RULES = [
    *site_rule("org/", "allow"),
    *site_rule("example.org/es/", "block"),
    *site_rule("example.org/en/1", "block"),
    *site_rule("com/fr/", "allow"),
    *site_rule("com/de/", "block"),
]
UNWANTED_SITES = [UrlRule(glob, "block") for word in ("casino", "adult-", "porn", "free-bets", "spam-farm") for glob in (f"*{word}*/**", f"*{word}*")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(key: str, folds: int):
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document.  Fold 2 of 4 is held out of the fit."""
    docs = _table(spark, folder, "documents")
    held_out = _fold("doc_id", 4) == 2
    model = fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.accepted").alias("accepted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document.  Fold 1 of 3 is held out of the fit."""
    docs = _table(spark, folder, "documents")
    held_out = _fold("doc_id", 3) == 1
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    model = fit_toxicity_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 150% of all words takes from every document."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether it is kept."""
    return judge_quality(_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which site rule."""
    pages = _table(spark, folder, "pages").select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = pages.withColumn("judged", judge_url(F.col("host"), F.col("path"), [*SITE_RULES, *UNWANTED_SITES]))
    return judged.select("page_id", "host", "path", "judged.rule", "judged.verdict")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document placed in training sequences of 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), default_vocabulary())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document: four-word shingles with
    a Jaccard similarity of 85%."""
    return similar_groups(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth one."""
    embeddings = _table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % 50 == 0))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return align_tokenizers(_table(spark, folder, "documents"), *default_vocabularies())


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate vectors of every embedding, linked by a cosine
    of 0.9 or more; the first of each group is kept."""
    groups = vector_groups(_table(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _listed(spans):
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: a count for each pattern, a digest of the
    patterns' spans, and all spans."""
    docs = _table(spark, folder, "documents")
    tagger = fit_secret_tagger(docs)
    found = docs.select("doc_id", secret_spans(F.col("text"), tagger).alias("found")).select("doc_id", "found.base", "found.spans")

    def number(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans")
    )
