"""The stored tables: Parquet folders under one root, written insert-if-absent or replaced by key.

Plain Parquet has no MERGE, so "insert if absent" is an anti join against the keys already stored,
followed by an append. Each append is one Spark job whose files are committed together, so a failed
or retried job leaves either all or none of its rows. Appends of one batch are made in a fixed
order (alerts before events), so a retried batch loses nothing and duplicates nothing.

Tables that hold the current state of each match are replaced by key instead. A table has one writer at a time.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchflow.sources.schemas import QUARANTINE, WAREHOUSE

# table -> (key columns, partition column or None)
TABLES = {
    "team": (["team_id"], None),
    "competition": (["competition_id"], None),
    "season": (["season_id"], None),
    "match": (["match_id"], None),
    "match_assignment": (["match_id"], None),
    "event_type": (["event_type_id"], None),
    "seed_results": (["match_id", "fetched_at"], None),
    "quarantine": (["file_name", "received_at", "kind", "match_id", "status", "reason"], "capture_date"),
    "snapshot_outcomes": (["match_id", "snapshot_ts"], "snapshot_date"),
    "goal_alerts": (["match_event_id"], "snapshot_date"),
    "match_minute_stats": (["match_id", "snapshot_ts"], "snapshot_date"),
    "match_event": (["match_event_id"], "snapshot_date"),
    "player": (["player_id"], None),
    "player_match_event": (["match_event_id", "player_id"], None),
    "constraint_violations": (["table_name", "row_key", "rule"], None),
    "alert_outbox": (["match_event_id"], None),
    "alert_log": (["batch_id"], None),
    "live_feed": (["match_id", "snapshot_ts"], "snapshot_date"),
    "archive": (["received_at", "content"], "capture_date"),
}

# Matches whose ids share these leading digits are replaced together.
IDS_IN_RANGE = 10_000

# Tables whose rows are replaced: table -> (key columns, partition column or None). A key never changes its partition.
STATE_TABLES = {
    "team": (["team_id"], None),
    "competition": (["competition_id"], None),
    "season": (["season_id"], None),
    "match": (["match_id"], None),
    "match_assignment": (["match_id"], None),
    "match_lifecycle": (["match_id"], "id_range"),
    "match_timeline": (["match_id"], "match_day"),
    "momentum": (["match_id"], "match_day"),
}

# Tables keyed by an event id. A match can be resumed days later and repeat its events, so a stored event
# is looked up on every date. Event ids grow with time, so the range of a batch's ids rules out nearly all older files.
ON_ANY_DATE = {"goal_alerts", "match_event"}

# Tables that hold whole responses.
BULKY = {"archive"}

# Tasks for each core that write a table of many dates.
WRITERS_PER_CORE = 4

DECLARED = {**WAREHOUSE, "quarantine": QUARANTINE}

# Folder of empty tables that keep each table's schema: a partitioned table without rows has no files to tell it.
SCHEMAS = "table_schemas"
# Marks a replacement that a restarted job has put in place.
DONE = "_REPLACED"


def id_range() -> Column:
    """The partition of a match in tables that are looked up by match."""
    return F.floor(F.col("match_id") / IDS_IN_RANGE)


def together(rows: DataFrame, table: str, partition: str) -> DataFrame:
    """The rows dealt to tasks by partition, so that a write makes about one file for each.

    Otherwise every task holds rows of every date and writes a file for each: tasks times dates, mostly tiny ones.
    A few tasks for each core share the dates: making a file takes longer than writing a small date into it. Where
    rows are large, Spark splits the dates that are too much for one task.
    """
    if table in BULKY:
        return rows.hint("rebalance", partition)
    spark = rows.sparkSession
    return rows.repartition(min(int(spark.conf.get("spark.sql.shuffle.partitions")), WRITERS_PER_CORE * spark.sparkContext.defaultParallelism), partition)


@dataclass(frozen=True)
class Store:
    """Stored tables below ``root`` (a shared folder, never machine-local)."""

    spark: SparkSession
    root: str
    # Schemas of declared tables seen so far. They never change, so each is read only once.
    _schemas: dict[str, StructType] = field(default_factory=dict, repr=False, compare=False)

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _located(self, name: str) -> tuple:
        """The file system that holds a table or file below the root, and its path there."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def exists(self, table: str) -> bool:
        files, path = self._located(table)
        return files.exists(path)

    def create(self, table: str, schema: StructType | str | None = None) -> None:
        """An empty table with declared column names and types; a table that exists stays as it is."""
        columns = schema or DECLARED[table]
        fields = StructType.fromDDL(columns) if isinstance(columns, str) else columns
        empty = self.spark.range(0).select([F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
        empty.coalesce(1).write.mode("ignore").parquet(self.path(f"{SCHEMAS}/{table}"))

    def _schema(self, table: str) -> StructType | None:
        """The columns a table was created with, or None when it was not."""
        if table not in self._schemas and self.exists(f"{SCHEMAS}/{table}"):
            self._schemas[table] = self.spark.read.parquet(self.path(f"{SCHEMAS}/{table}")).schema
        return self._schemas.get(table)

    def read(self, table: str, like: DataFrame | None = None) -> DataFrame | None:
        """The stored table, or None when it was never created or written (or an empty frame shaped ``like``)."""
        schema = self._schema(table)
        if self.exists(table):
            # A table of many dates is listed by a task for each core; by default each date is a task of its own.
            self.spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(self.spark.sparkContext.defaultParallelism))
            return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(self.path(table))
        if schema or like is not None:
            return self.spark.createDataFrame([], schema or like.schema)
        return None

    def append_if_absent(self, rows: DataFrame, table: str) -> None:
        """Append the rows whose key is not stored yet.

        The caller passes at most one row per key. When the table has a partition column, the stored
        keys are first narrowed to the partitions this batch touches (a semi join, which lets Spark
        prune partitions at run time), so the anti join does not scan the whole history. Tables in
        ``ON_ANY_DATE`` are narrowed to the range of the batch's keys instead. Rows of a declared table take its
        columns: others are left out, missing ones are null.
        """
        keys, partition = TABLES[table]
        if partition and partition not in rows.columns:
            rows = rows.withColumn(partition, F.to_date(self._partition_source(table)))
        if table in DECLARED:
            declared = StructType.fromDDL(DECLARED[table])
            rows = rows.select([(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in declared])
        if table in STATE_TABLES:
            self.finish_replacements(table)
        fresh = rows
        if self.exists(table):
            target = stored = self.read(table)
            if table in ON_ANY_DATE:
                first, last = rows.agg(F.min(keys[0]), F.max(keys[0])).first()
                target = stored.where(F.col(keys[0]).between(first, last))
            elif partition:
                target = stored.join(rows.select(partition).distinct(), partition, "left_semi")
            target = target.select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
            cond = [rows[k].eqNullSafe(target[f"_stored_{k}"]) for k in keys]
            fresh = rows.join(target, cond, "left_anti")
        else:
            self.create(table, rows.schema)
        if partition:
            together(fresh, table, partition).write.mode("append").partitionBy(partition).parquet(self.path(table))
        else:
            fresh.write.mode("append").parquet(self.path(table))

    def replace_by_key(self, rows: DataFrame, table: str) -> None:
        """Put rows in place of all stored ones with their key; other keys stay.

        Only the partitions of the given rows are written anew, or the whole of a table without any. Their new content is complete in a folder of its own
        before the old one is touched. A job that is stopped in between leaves that folder, and the next
        replacement puts it in place first, so no row is lost.
        """
        keys, partition = STATE_TABLES[table]
        self.finish_replacements(table)
        self.create(table, rows.schema)
        content = rows
        if self.exists(table):
            stored = self.read(table)
            if partition:
                stored = stored.join(rows.select(partition).distinct(), partition, "left_semi")
            content = rows.unionByName(stored.join(rows.select(keys).distinct(), keys, "left_anti"))
        prepared = f"{table}_replacements/{uuid4().hex}"
        content.write.parquet(self.path(prepared))
        self._put_in_place(prepared, table)
        files, path = self._located(prepared)
        files.delete(path, True)

    def _put_in_place(self, prepared: str, table: str) -> None:
        content = self.spark.read.schema(self.read(table).schema).parquet(self.path(prepared))
        partition = STATE_TABLES[table][1]
        writer = (together(content, table, partition) if partition else content).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        (writer.partitionBy(partition) if partition else writer).parquet(self.path(table))

    def finish_replacements(self, table: str) -> None:
        """Put in place what a replacement that was stopped in between has prepared."""
        if not self.exists(f"{table}_replacements"):
            return
        files, path = self._located(f"{table}_replacements")
        for found in files.listStatus(path):
            prepared = f"{table}_replacements/{found.getPath().getName()}"
            if self.exists(f"{prepared}/_SUCCESS") and not self.exists(f"{prepared}/{DONE}"):
                self._put_in_place(prepared, table)
                files.create(self._located(f"{prepared}/{DONE}")[1]).close()

    @staticmethod
    def _partition_source(table: str) -> str:
        return "received_at" if table in ("quarantine", "archive") else "snapshot_ts"
