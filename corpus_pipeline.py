"""Prepare a collection of documents for training a language model, in five stages.

Toxic documents go, then exact and near copies; the sources are mixed to their target
weights, and what is left is encoded. Each stage reads what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainscope.llm import exact, mixing, near, pieces, toxicity
from strainscope.session import reliable_checkpoint
from strainscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that aren't predicted toxic; the model learns from ``labels``.

    Null and empty texts stay, and so do all rows if no document is labelled. Rows are judged one
    by one, so repeated rows stay or go together.
    """
    return toxicity.keep_clean(docs, toxicity.fit_labelled(docs, read_table(spark, tables_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, that with the largest id.

    Null counts as an empty text. An id that stands for several texts keeps those that no larger id
    has. Rows that repeat both id and text stay together.
    """
    gone = exact.exact_duplicates(docs).where("not kept").select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("print")).distinct()
    text = F.coalesce("docs.text", F.lit("")).cast("binary")
    return docs.alias("docs").join(gone.alias("gone"), (F.col("docs.doc_id") == F.col("gone.id")) & (F.sha2(text, 256) == F.col("gone.print")),
                                   "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates, that with the smallest id.

    Null, empty and blank texts are in no class and stay. Rows that repeat an id stay or go together.
    """
    gone = near.near_duplicates(docs).where("class_id <> doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources get their target shares.

    Documents without words go. Rows that repeat an id are taken as often as the one taken most.
    """
    copies = (mixing.mix(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies")).where("copies > 0")
              .select("id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("nth")).select("id"))
    return docs.alias("docs").join(copies.alias("copies"), F.col("docs.doc_id") == F.col("copies.id")).select("docs.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the piece ids of each text."""
    return pieces.encode_texts(docs)


STAGES = [("toxicity", drop_toxic), ("exact dedup", drop_copies), ("near dedup", drop_near_copies),
          ("mixing", mix_sources), ("encoding", encode)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
