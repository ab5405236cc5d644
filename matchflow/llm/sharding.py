"""Placement of documents on storage shards by a weighted hash tree.

The tree has three levels: regions hold racks, racks hold shards. A document descends it with one
weighted draw per level: every child gets an exponential waiting time from the hash of (document id,
child name), divided by the child's weight, and the shortest time wins. A child's share is therefore
its share of the weight, and a change of weight only moves documents into or out of the subtrees
whose weight changed. A shard that opens a region of its own only takes documents into itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    """One shard and its place: its weight is the share of documents that it should hold."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, shards_per_rack: int = 2, racks_per_region: int = 3) -> list[Shard]:
    """Shards 0 .. shards - 1 of equal weight, filling rack after rack and region after region."""
    racks = [n // shards_per_rack for n in range(shards)]
    return [Shard(n, f"region-{rack // racks_per_region}", f"rack-{rack}") for n, rack in enumerate(racks)]


def with_own_region(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a new region, so that no document moves between old shards."""
    number = max(shard.number for shard in tree) + 1
    return [*tree, Shard(number, f"region-of-{number}", f"rack-of-{number}", weight)]


def _nested(tree: Sequence[Shard]) -> Column:
    """The tree as one literal: regions with their racks, racks with their shards."""
    regions: dict[str, dict[str, list[Shard]]] = {}
    for shard in tree:
        if shard.weight <= 0:
            raise ValueError(f"shard {shard.number} needs a positive weight")
        regions.setdefault(shard.region, {}).setdefault(shard.rack, []).append(shard)

    def node(name: str, weight: float, *more: Column) -> Column:
        return F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), *more)

    return F.array(*[
        node(region, sum(s.weight for rack in racks.values() for s in rack), F.array(*[
            node(f"{region}/{rack}", sum(s.weight for s in shards), F.array(*[
                node(f"{region}/{rack}/{s.number}", s.weight, F.lit(s.number).alias("number")) for s in shards
            ]).alias("children")) for rack, shards in racks.items()
        ]).alias("children")) for region, racks in regions.items()
    ])


def _draw(children: Column, key: Column) -> Column:
    """The child with the shortest exponential waiting time for this key."""
    def waiting(child: Column, position: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-F.log(uniform) / child["weight"]).alias("time"), position.alias("position"), child.alias("child"))

    return F.array_min(F.transform(children, waiting))["child"]


def shard_number(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard that a key descends to."""
    rack = _draw(_draw(_nested(tree), key)["children"], key)
    return _draw(rack["children"], key)["number"]


def place_documents(docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard] | None = None,
                    blocks: int = 1024) -> DataFrame:
    """One row per document: its size, checksum, shard, and gapless slot within the shard.

    Needs doc_id and text; other columns are left out. ``grown`` adds the shard under another tree.
    The size is the text's UTF-8 bytes plus 8; a null text counts as empty. A null id is a key like
    any other. Rows that share an id share a shard and get slots of their own. No rows give no rows.

    Slots are numbered within ``blocks`` hashed blocks of each shard and shifted by the sizes of the
    blocks before, so that no task ever sorts a whole shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.col("doc_id")
    placed = docs.select(
        key.alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_number(key, tree).alias("shard"),
        (shard_number(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(blocks)).cast("int").alias("block"),
    )
    in_block = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = placed.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    return (
        placed.withColumn("position", F.row_number().over(in_block) - 1)
        .join(shifts, ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("shift") + F.col("position")).alias("slot"), "grown_shard")
    )
