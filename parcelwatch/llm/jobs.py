"""Corpus jobs over a data folder with documents, labels, pages and embeddings as Parquet tables.

Each job applies one operator to its whole table and returns the complete result. Models are
trained on a fixed part of the rows, chosen by a checksum of the id, so that the rest can
measure them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.llm import (
    byte_bpe,
    clusters,
    exact_copies,
    language_id,
    line_quality,
    main_text,
    manifest,
    markov_lm,
    mixing,
    neighbours,
    sharding,
    simhash,
    toxicity,
)

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOXIC_SCORE = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(parts: int, id_col: str = "doc_id") -> Column:
    """Rows kept from training: those whose id's CRC-32 leaves 2 when divided by ``parts``."""
    return F.crc32(F.col(id_col).cast("string")) % parts == 2


def vocabulary_path() -> str:
    """Rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, and the decision at 0.3."""
    scores = toxicity.score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), ~held_out(4))
    return scores.select("doc_id", held_out(4).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of each document."""
    return simhash.simhash_groups(table(spark, data_dir, "documents"))


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts of each document, and whether it is kept once its host's boilerplate is gone."""
    return line_quality.line_quality(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth vector."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability of each document for a more even mix of sources, languages and topics."""
    return mixing.mix_documents(table(spark, data_dir, "documents"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a hidden Markov model and under independent words."""
    scores = markov_lm.score_texts(table(spark, data_dir, "documents"), ~held_out(7))
    return scores.select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each page and its length."""
    return main_text.extract_main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): token ids and decoded bytes of each text as checksums."""
    encoded = byte_bpe.encode_texts(docs, path, offsets=False)
    return byte_bpe.decode_ids(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE tokens of each document, there and back, as checksums."""
    return token_digests(table(spark, data_dir, "documents"), vocabulary_path())


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document in 16 shards of near equal size."""
    shards = sharding.byte_shards(table(spark, data_dir, "documents"), 16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document with its probability."""
    docs = table(spark, data_dir, "documents")
    found = language_id.identify_language(docs, language_id.train_language_model(docs, train=~held_out(4)))
    return found.select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and the one of each group that stays."""
    return exact_copies.exact_copies(table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of each vector, with the sums of distances and a checksum of the cluster's centroid."""
    found = clusters.cluster_vectors(table(spark, data_dir, "embeddings"))
    return found.withColumn("centroid_sha256", clusters.centroid_digest("centroid")).drop("centroid")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of each document, checked against a copy of the table.

    The copy has lost the line ends of about half the documents, as a careless export might do;
    ``verified`` is false where that changed a text.
    """
    docs = table(spark, data_dir, "documents")

    def leaf(text: Column) -> Column:
        return manifest.record_digest("doc_id", "source", "lang", "n_chars", text)

    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    copied = F.when(damaged, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proved = manifest.with_proofs(docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), leaf(copied).alias("copied_leaf")))
    checked = proved.withColumn("folded_root", manifest.folded("copied_leaf"))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest().alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
