"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote: documents without a known language go, then documents of low quality,
then all but one of each group of near duplicates; what is left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dirharvest.llm import language, packing, quality, sampling, stages, tokens
from dirharvest.llm.staging import staged
from dirharvest.session import ship_package
from dirharvest.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    ship_package(spark)
    return stages.keep_identified(docs, language.train(docs.where(~sampling.held_out())))


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    ship_package(spark)
    labels = read_table(spark, folder, "labels")
    return stages.keep_good(docs, quality.train(docs, labels.where(~sampling.held_out())))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    ship_package(spark)
    return stages.keep_one_per_group(docs, shingle_words=3, max_bits=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    ship_package(spark)
    return packing.pack(docs, tokens.read_vocabulary(), window=1024, end_id=0)


STAGES = [
    ("identify_language", identify_language),
    ("filter_quality", filter_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of all documents that every stage keeps."""
    ship_package(spark)
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
