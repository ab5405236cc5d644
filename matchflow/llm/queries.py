"""The operators applied to whole tables, as functions of (spark, folder).

Each reads ``<folder>/<table>.parquet``, applies one operator with its production parameters and returns
a digest of the result: counts, hashes and ids rather than the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm import bpe, chat, decontamination, line_dedup, manifest, neighbours, packing, pii, quality, sharding, shingle_join, spelling, wrappers


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def place_on_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document on one of 24 shards, and where it would be with a 25th."""
    tree = sharding.even_tree(24)
    placed = sharding.place_documents(table(spark, folder, "documents"), tree, sharding.with_own_region(tree))
    return placed.withColumn("law", F.lit("key"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when shared lines stay in one document only."""
    cleaned = line_dedup.drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = pii.find_personal_data(table(spark, folder, "documents"))

    def places(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    known = F.filter("spans", lambda s: s["kind"] != pii.CONTEXT)
    return found.select(
        "doc_id",
        *[F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(places(known), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids, and the ids decoded again."""
    encoded = bpe.encode_documents(table(spark, folder, "documents").select("doc_id", "text"), bpe.load_ranks())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def format_conversations(rows: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) formatted for training, and what reads back from the result."""
    chats = chat.format_replies(chat.chain(rows))
    read = chats.select("tree_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                        F.array_join(chat.read_loss(F.col("formatted"), F.col("loss")), "").alias("loss_text"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors of every 50th vector."""
    rows = table(spark, folder, "embeddings")
    return neighbours.find_neighbours(rows.where(F.col("vec_id") % 50 == 0), rows)


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The expected grade of every document and whether it is good enough to keep."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return quality.grade_documents(docs, table(spark, folder, "labels")).drop("text")


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits between them."""
    return decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = wrappers.extract_pages(table(spark, folder, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return shingle_join.group_near_duplicates(table(spark, folder, "documents"))


def verify_documents(rows: DataFrame) -> DataFrame:
    """Whether each document's text, as received in the column received_text, is still the one of the manifest."""
    received = manifest.digest_of(*[F.col(c) for c in manifest.FIELDS[:-1]], F.col("received_text"))
    proofs = manifest.build_manifest(rows.withColumn("received", received), ("received",)).proofs()
    return proofs.select(
        "doc_id", "leaf", "subroot", "root",
        manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        manifest.fold_proof(F.col("received"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def group_spellings(docs: DataFrame) -> DataFrame:
    """The words of all texts with their likelier forms."""
    return spelling.group_variants(spelling.count_words(docs))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of a document with its place in the training sequences."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), bpe.load_ranks())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
