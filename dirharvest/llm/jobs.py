"""One function of (spark, folder) per corpus result, over the whole tables in the folder."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dirharvest.llm import (bpe, chat, edits, language, manifest, packing, passages, quality, repetition, sampling, simhash,
                            tokens, vectors, whitening, wrapper)
from dirharvest.session import ship_package
from dirharvest.sources.tables import read_table

GOOD_SCORE = 0.7


def corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    ship_package(spark)
    return read_table(spark, folder, name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(corpus(spark, folder), shingle_words=3, max_bits=3)
    return groups.select("doc_id", simhash.hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in training sequences of 1024 tokens."""
    return packing.pack(corpus(spark, folder), tokens.read_vocabulary(), window=1024, end_id=0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents that are not held out."""
    docs = corpus(spark, folder)
    trees = language.train(docs.where(~sampling.held_out()))
    return docs.select("doc_id", sampling.held_out().alias("held_out"),
                       language.predict(F.col("text"), trees).alias("found")).select("doc_id", "held_out", "found.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs, labels = corpus(spark, folder), corpus(spark, folder, "labels")
    model = quality.train(docs, labels.where(~sampling.held_out()))
    scored = docs.select("doc_id", sampling.held_out().alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Size, symbols and repetition of every document, and whether it passes the rules."""
    return repetition.judge(corpus(spark, folder))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    trip = bpe.round_trip(F.col("text"), tokens.read_vocabulary())
    return corpus(spark, folder).select("doc_id", trip.alias("found")).select("doc_id", "found.*")


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation as training text."""
    return chat.format_chats(corpus(spark, folder, "conversations"))


def redacted_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document before and after redaction."""
    return edits.count_after_redaction(corpus(spark, folder), tokens.read_vocabulary())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return wrapper.main_texts(corpus(spark, folder, "pages"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vectors.near_duplicates(corpus(spark, folder, "embeddings"), least=0.9)


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle manifest of all documents by source, with each document's proof. As a test of the proofs, the text of about a
    fifth of the documents is lower-cased (A-Z) before it is checked against the manifest, which ``verified`` must show."""
    columns = ("doc_id", "source", "lang", "n_chars")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = corpus(spark, folder).select(
        "doc_id", "source", manifest.leaf_digest(*columns, "text").alias("leaf"),
        F.when(tampered, manifest.leaf_digest(*columns, lowered)).alias("altered"))
    proven = manifest.prove(leaves, group="source", order="doc_id").withColumn("checked", F.coalesce("altered", "leaf"))
    proven = proven.select("doc_id", "leaf", "subroot", "root", manifest.path_digest("path").alias("proof_sha256"),
                           manifest.fold("checked", "path").alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight directions in which embeddings vary most."""
    def fixed_point(entry: Column) -> Column:
        number = entry.cast("double")
        return F.when(F.abs(number) < float("inf"), F.try_add(F.floor(number * 1024), F.lit(100000)))

    vectors = corpus(spark, folder, "embeddings").select("vec_id", F.transform("embedding", fixed_point).alias("vector"))
    placed = whitening.whiten(vectors, "vec_id", "vector", most=8)
    return placed.withColumn("deviation", F.col("deviation").try_cast("long"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur more than once."""
    kept = passages.remove_repeats(corpus(spark, folder).select("doc_id", "text"), least=35)
    removed = F.aggregate("kept.removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return kept.select("doc_id", "kept.n_words", removed.alias("n_removed"), F.sha2("kept.text", 256).alias("kept_sha256"))
