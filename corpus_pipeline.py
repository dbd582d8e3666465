"""Turn a table of documents into packed training sequences.

Toxic documents go, one of each group of near copies stays, secrets are hidden,
and what is left is packed. Each stage is written out before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.near_duplicates import near_duplicates
from tipoff.llm.packing import pack_documents
from tipoff.llm.secrets import without_secrets
from tipoff.llm.token_files import work_folder
from tipoff.llm.toxicity import held_out, score_toxicity
from tipoff.session import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", F.col("toxic").alias("label"))
    toxic = score_toxicity(docs, labels.where(~held_out())).where("score >= 0.5").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near copies."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return docs.withColumn("text", without_secrets(F.col("text"))).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in token sequences of one length."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents, each to what the one before it kept."""
    folder = work_folder(spark)
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
