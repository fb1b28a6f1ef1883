"""Training corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes (spark, documents, data folder) and works on every document that the stage
before it kept. Its result is written as Parquet and read again as the next stage's input.
Document ids may be missing or repeated, so decisions are never joined back by them: where an
operator judges each document by itself, the document travels along with its decision, and
where documents are compared every row gets a key of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.llm import byte_bpe, jobs, language_id, mixing, simhash, toxicity
from parcelwatch.llm.batches import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def packed(docs: DataFrame) -> DataFrame:
    """Documents with a copy of the whole row in ``document``, for operators to hand back with their decision."""
    return docs.select(*COLUMNS, F.struct(*COLUMNS).alias("document"))


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key of their own for each row, written so that the keys stay the same."""
    return stored(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row_key")), "corpus-keyed")


def keep(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Keyed documents whose key is among the decisions' ids."""
    return docs.join(decisions.select(F.col("doc_id").alias("row_key")), "row_key", "left_semi").select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    scores = toxicity.score_toxicity(packed(docs), jobs.table(spark, data_dir, "labels"), key_col="document")
    return scores.where(F.col("score") < jobs.TOXIC_SCORE).select("doc_id.*")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; a missing language is filled in.

    If no document says what language it is in, nothing can be learned and all stay.
    """
    model = language_id.train_language_model(docs)
    if model is None:
        return docs.select(*COLUMNS)
    found = language_id.identify_language(packed(docs), model, id_col="document")
    known = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= 0.5))
    return known.select("doc_id.*", "lang_pred").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    docs = keyed(docs)
    groups = simhash.simhash_groups(docs, id_col="row_key").select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    return keep(docs, groups.join(docs.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(F.min_by("row_key", order).alias("doc_id")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn for a more even mix of sources, languages and topics."""
    return mixing.mix_documents(packed(docs), key_col="document").where("sampled").select("doc_id.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document with the byte at which each token starts."""
    return byte_bpe.encode_texts(docs, jobs.vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the last stage's table."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
