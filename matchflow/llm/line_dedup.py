"""Removal of lines that many documents share, over levelled sorted runs of line hashes.

``LineRuns`` is the memory of the operator: a set of (line key, document) pairs in runs sorted by key.
Each new batch is anti-joined with the runs, so a document delivered twice counts once, and the rest
becomes a run of its own at level 0. When a level holds ``fanout`` runs, they are merged into one run
of the next level; a pair is thus rewritten once per level, however many batches arrive.

A line's key is the line without ASCII white space at either end and with A-Z in lower case.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.storage import stored
from matchflow.session import new_work_path

SPACE = b" \t\n\v\f\r"
PAIR = "key binary, doc_id long"


def _key(line: bytes) -> bytes:
    return line.strip(SPACE).lower()  # bytes.lower() changes A-Z alone


def _code_points(key: bytes) -> int:
    return len(key) if key.isascii() else len(key.decode("utf-8", "replace"))


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def line_keys(min_chars: int):
    """Column function: the distinct key hashes of a text's lines that have at least min_chars code points."""
    @F.pandas_udf("array<binary>")
    def keys(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            lines = {_key(line) for line in (text or "").encode("utf-8", "replace").split(b"\n")}
            out.append([_digest(k) for k in lines if len(k) >= min_chars and _code_points(k) >= min_chars])
        return pd.Series(out, dtype=object)

    return keys


class LineRuns:
    """Sorted runs of (line key, document) pairs in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str | None = None, min_chars: int = 20, fanout: int = 2):
        self.spark, self.min_chars, self.fanout = spark, min_chars, fanout
        self.folder = folder or new_work_path(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def pairs(self) -> DataFrame:
        """All pairs of all runs; a pair stands in one run only."""
        paths = [path for level in self.levels for path in level]
        return self.spark.read.schema(PAIR).parquet(*paths) if paths else self.spark.createDataFrame([], PAIR)

    def _write(self, pairs: DataFrame) -> str:
        self.written += 1
        path = f"{self.folder}/run-{self.written:05d}"
        pairs.sortWithinPartitions("key", "doc_id").write.parquet(path)
        return path

    def add(self, batch: DataFrame) -> None:
        """Add the lines of a batch (doc_id, text) that the runs don't hold yet, then merge full levels."""
        own = batch.select("doc_id", F.explode(line_keys(self.min_chars)("text")).alias("key")).distinct()
        if any(self.levels):
            own = own.join(self.pairs(), ["key", "doc_id"], "left_anti")
        self.levels[0].append(self._write(own.select("key", "doc_id")))
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                merged = self.spark.read.schema(PAIR).parquet(*runs)
                self.levels[level + 1].append(self._write(merged.repartition("key", "doc_id")))
                self.levels[level] = []

    def to_drop(self, min_docs: int) -> DataFrame:
        """Per document, the keys it must lose: those in min_docs documents or more of which it isn't the last."""
        pairs = self.pairs()
        repeated = pairs.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        # Stored, so that the join has exchanges of its own and a very common line is split between tasks.
        repeated = stored(repeated.where(F.col("n_docs") >= min_docs), "repeated-lines")
        return (
            pairs.join(repeated, "key")
            .where(F.col("doc_id") < F.col("keeper"))
            .groupBy("doc_id").agg(F.collect_list("key").alias("drop_keys"))
        )


def _without(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
    out = []
    for text, drop in zip(texts, drops):
        text = text or ""
        lines = text.split("\n")
        kept = lines
        if drop is not None and len(drop):
            gone = set(drop)
            kept = [line for line in lines if _digest(_key(line.encode("utf-8", "replace"))) not in gone]
            text = "\n".join(kept)
        out.append((text, len(lines), len(lines) - len(kept)))
    return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])


def batches_by_id(docs: DataFrame, batches: int) -> list[DataFrame]:
    """The documents in consecutive ranges of doc_id, together all of them; null ids go with the first."""
    cuts = sorted(set(docs.approxQuantile("doc_id", [n / batches for n in range(1, batches)], 0.01)))
    bounds = [None, *(int(c) for c in cuts), None]
    doc_id = F.col("doc_id")
    parts = []
    for low, high in zip(bounds, bounds[1:]):
        part = docs
        if low is not None:
            part = part.where(doc_id > low)
        if high is not None:
            part = part.where((doc_id <= high) | doc_id.isNull() if low is None else doc_id <= high)
        parts.append(part)
    return parts


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4) -> DataFrame:
    """The documents without the lines that stand in at least min_docs of them, plus n_lines and n_dropped.

    Such a line stays in the largest doc_id that holds it, as often as it stands there. Lines whose key
    has under min_chars code points always stay. A null or empty text is one empty line. Rows that
    share a doc_id count as one document; rows with a null id lose nothing. Other columns pass through,
    except that columns named n_lines and n_dropped are replaced. No rows give no rows.

    A line's fate depends on every document, so all batches go into the runs first.
    """
    runs = LineRuns(docs.sparkSession, min_chars=min_chars)
    for batch in batches_by_id(docs.select("doc_id", "text"), batches):
        runs.add(batch)
    drops = runs.to_drop(min_docs).withColumnRenamed("doc_id", "drop_doc_id")
    columns = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    own = docs.select(*columns, "text")
    without = F.pandas_udf(_without, "text string, n_lines long, n_dropped long")
    cleaned = own.join(drops, own["doc_id"] == drops["drop_doc_id"], "left").select(
        *[own[c] for c in columns], without(own["text"], drops["drop_keys"]).alias("cleaned"))
    return cleaned.select(*columns, "cleaned.text", "cleaned.n_lines", "cleaned.n_dropped")
