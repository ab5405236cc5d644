"""A corpus cleaned in stages: good documents, without shared lines, near copies and benchmark items, as token ids.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is written as Parquet and read
back as the next one's docs. ``folder`` holds the labels and benchmark tables. All stages but the last return
the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm import bpe, decontamination, line_dedup, quality, shingle_join
from matchflow.llm.queries import table
from matchflow.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Only documents that the classifier expects to be of the top grade."""
    graded = quality.grade_documents(docs, table(spark, folder, "labels"))
    return graded.where("keep").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that three or more documents share stay in one of them; documents keep the rest of their text."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    copies = shingle_join.group_near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Only documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as token ids, with whether the ids decode to the text again."""
    intact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return bpe.encode_documents(docs, bpe.load_ranks()).select(
        "doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), intact.alias("intact"))


STAGES = [
    ("keep good documents", keep_good),
    ("drop shared lines", drop_shared_lines),
    ("drop near copies", drop_near_copies),
    ("drop benchmark copies", drop_benchmark_copies),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, over the documents table."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
