"""Near-duplicate documents: all pairs of word-shingle sets with a Jaccard similarity of 0.75 or more.

Shingles have one global order, frequent ones last. Two similar sets then share a shingle among the first
quarter of each (the prefix), so documents meet by joining prefixes, and pairs whose prefixes have too
little in common are dropped by counting. The rest is decided by a prefix tree: the sets to compare with
one document stand in a tree of their ordered shingles, a walk counts the overlap once for all sets
that share a path, and leaves a branch when the shingles to come can't reach the threshold.

Only components are asked for, so the pairs within a group of near copies are not all compared. Each set is
first compared with its leader, the set that it shares most prefix shingles with among those that have least
of their own. Only sets that are in different components after that are compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.components import connected_components
from matchflow.llm.storage import stored

WORDS = 5
#: Shingles in more than this share of all documents (but at least FREQUENT_LEAST) go last in the order.
FREQUENT_SHARE = 1 / 5000
FREQUENT_LEAST = 16
#: Sets that one task compares with a document at a time.
FAMILY_BLOCK = 512

_random = np.random.default_rng(20240607)
#: A random number per byte; A-Z has those of a-z.
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, *range(9, 14)]] = True
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Texts to their sorted sets of 64-bit shingle hashes."""

    def __init__(self) -> None:
        self.powers = np.empty(0, dtype=np.uint64)

    def __call__(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
        space = IS_SPACE[data]
        letters = data[~space]
        if not len(letters):
            return np.empty(0, dtype=np.uint64)
        edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).astype(np.int8)))
        lengths = edges[1::2] - edges[::2]
        if (longest := int(lengths.max())) > len(self.powers):
            self.powers = np.cumprod(np.full(2 * longest, FACTOR, dtype=np.uint64), dtype=np.uint64)
        begins = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        places = np.arange(len(letters)) - np.repeat(begins, lengths)
        words = _mix(np.add.reduceat(BYTE_VALUES[letters] * self.powers[places], begins) + lengths.astype(np.uint64))
        count = min(WORDS, len(words))
        whole = np.full(len(words) - count + 1, count, dtype=np.uint64)
        for first in range(count):
            whole = whole * FACTOR + words[first:first + len(whole)]
        whole = _mix(whole)
        whole.sort()
        return whole[np.concatenate(([True], whole[1:] != whole[:-1]))]


def prefix_length(size: int) -> int:
    return size - -(-3 * size // 4) + 1 if size else 0


def needed_overlap(a: int, b: int) -> int:
    """The least intersection with 100 * intersection >= 75 * union."""
    return -(-3 * (a + b) // 7)


def set_key(shingles: np.ndarray) -> int | None:
    """One number for a set, so that exact copies are one; None for an empty set."""
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_key of each document."""
    def keys(texts: pd.Series) -> pd.DataFrame:
        shingler = Shingler()
        sets = [shingler(text) for text in texts]
        return pd.DataFrame({"n": [len(s) for s in sets], "key": pd.array([set_key(s) for s in sets], dtype="Int64")})

    counted = F.pandas_udf(keys, "n long, key long")("text")
    return docs.select("doc_id", counted.alias("s")).select("doc_id", F.col("s.n").alias("n_shingles"), F.col("s.key").alias("set_key"))


def frequent_shingles(docs: DataFrame, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """The frequent shingles, sorted, and the binary logarithms of their counts.

    Counts cover all documents, but leave out a task's shingles that stand in only one of its documents.
    The order decides how much work the join has, not what it finds. At most (shingles per document) /
    FREQUENT_SHARE of them exist, whatever the number of documents.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in batches:
            sets = [shingler(text) for text in batch["text"]]
            found, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
            yield pd.DataFrame({"shingle": found[counts > 1].view(np.int64), "n": counts[counts > 1]})

    least = max(FREQUENT_LEAST, int(n_docs * FREQUENT_SHARE))
    counted = docs.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counted.where(F.col("n") >= least).toArrow()
    shingles = rows["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], np.log2(rows["n"].to_numpy()[order]).astype(np.int8)


def prefixes(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The prefix shingles of each different set: shingle, set_key, size; copies within a task once."""
    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, seen = Shingler(), set()
        common, levels = frequent
        for batch in batches:
            parts, keys, sizes = [np.empty(0, np.uint64)], [], []
            for text in batch["text"]:
                shingles = shingler(text)
                key = set_key(shingles)
                if key is None or key in seen:
                    continue
                seen.add(key)
                if len(common):
                    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                    level = np.where(common[at] == shingles, levels[at], 0)
                    shingles = shingles[np.argsort(level, kind="stable")]
                parts.append(shingles[:prefix_length(len(shingles))])
                keys.append(key)
                sizes.append(len(shingles))
            counts = [len(part) for part in parts[1:]]
            yield pd.DataFrame({"shingle": np.concatenate(parts).view(np.int64), "set_key": np.repeat(np.array(keys, dtype=np.int64), counts),
                                "size": np.repeat(np.array(sizes, dtype=np.int32), counts)})

    return docs.select("text").mapInPandas(first, "shingle long, set_key long, size int")


def tree_links(own: np.ndarray, others: list[np.ndarray]) -> list[int]:
    """The positions of the sets that are similar to own.

    The sorted sets are the tree: neighbours share the path of their common start, whose overlap is known.
    """
    order = sorted(range(len(others)), key=lambda i: others[i].astype(">u8").tobytes())
    similar, path, overlap = [], np.empty(0, dtype=np.uint64), np.zeros(1, dtype=np.int64)
    for i in order:
        other = others[i]
        reach = min(len(path), len(other))
        differs = np.flatnonzero(path[:reach] != other[:reach])
        shared = int(differs[0]) if len(differs) else reach
        need = needed_overlap(len(own), len(other))
        path, overlap = path[:shared], overlap[:shared + 1]
        while len(path) < len(other) and overlap[-1] + len(other) - len(path) >= need:
            step = other[len(path):len(path) + 128]
            at = np.minimum(np.searchsorted(own, step), len(own) - 1)
            overlap = np.concatenate((overlap, overlap[-1] + np.cumsum(own[at] == step)))
            path = other[:len(path) + len(step)]
        if len(path) == len(other) and overlap[-1] >= need:
            similar.append(i)
    return similar


def similar_pairs(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of set keys that are similar. sets has a doc_id for each set_key."""
    needed = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct().join(sets, "set_key")
    texts = stored(docs.select("doc_id", "text").join(needed, "doc_id").groupBy("set_key").agg(F.first("text").alias("text")), "compared-texts")
    blocks = F.pmod(F.xxhash64("b"), F.col("blocks"))
    families = pairs.groupBy("a").agg(F.ceil(F.count("*") / FAMILY_BLOCK).alias("blocks"))
    members = (pairs.join(families, "a").select(F.col("a").alias("head"), F.col("b").alias("set_key"), blocks.alias("part"))
               .join(texts, "set_key").select("head", "part", "set_key", F.col("text").alias("own_text")))
    heads = (families.join(texts.withColumnRenamed("set_key", "a"), "a")
             .select("a", "text", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")))

    def compare(head: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if head.empty or others.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        shingler = Shingler()
        similar = tree_links(shingler(head["text"].iloc[0]), [shingler(text) for text in others["own_text"]])
        return pd.DataFrame({"a": head["a"].iloc[0], "b": others["set_key"].to_numpy()[similar]}).astype("int64")

    return heads.groupBy("a", "block").cogroup(members.groupBy("head", "part")).applyInPandas(compare, "a long, b long")


def _enough(shared: Column, a: Column, b: Column) -> Column:
    """Whether sets of sizes a and b that share at most so many prefix shingles can be similar."""
    rest = F.greatest(F.ceil(a * 3 / 4), F.ceil(b * 3 / 4)) - 1
    return (4 * F.least(a, b) >= 3 * F.greatest(a, b)) & (7 * (shared + rest) >= 3 * (a + b))


def shared_prefixes(docs: DataFrame, n_docs: int) -> DataFrame:
    """Prefix shingles that can matter: shingle, set_key, size, and how many shared ones the set holds.

    A shingle counts as shared if another set has it in its prefix. Rows without a set of fitting size to
    meet are left out: a set with too few shared shingles would only add work to every large group.
    """
    of_shingle = "PARTITION BY shingle"
    shared = stored(
        prefixes(docs, frequent_shingles(docs, n_docs))
        .withColumns({"first": F.expr(f"min(set_key) OVER ({of_shingle})"), "last": F.expr(f"max(set_key) OVER ({of_shingle})")})
        .where("first < last").select("shingle", "set_key", "size").distinct()
        .withColumn("held", F.expr("count(*) OVER (PARTITION BY set_key)")), "shared-shingles")
    sizes = shared.select("shingle", F.col("size").alias("other")).distinct()
    fits = _enough(F.col("x.held"), F.col("x.size"), F.col("y.other"))
    return stored(shared.alias("x").join(sizes.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & fits, "left_semi"), "shared-shingles")


def leaders(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of a set b and its leader a. The sets of a shingle are led by the one with least of its own."""
    prefix = F.col("size") - F.ceil(F.col("size") * 3 / 4) + 1
    led = shared.withColumn("rank", F.struct((1 - F.col("held") / prefix).alias("own"), "set_key", "size"))
    led = led.withColumn("leader", F.expr("min(rank) OVER (PARTITION BY shingle)")).where("leader.set_key <> set_key")
    return (led.groupBy("set_key", "size", "leader").agg(F.count("*").alias("shared"))
            .where(_enough(F.col("shared"), F.col("size"), F.col("leader.size")))
            .groupBy("set_key").agg(F.max(F.struct("shared", F.col("leader.set_key").alias("a")))["a"].alias("a"))
            .select("a", F.col("set_key").alias("b")))


def across_components(shared: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets that share enough prefix shingles and that the links don't connect.

    Shingles that the same sets hold, such as those of one passage, are one run with a weight. Each run is led
    by its smallest set, and all sets of the runs with one leader are a family. Two sets that share a run are in
    a family together, and few runs of similar sets have different leaders, so they meet once or twice and not
    at every run. They meet if both have enough shingles left from their rarest run in the family on; then the
    weights of all their shared runs are added up.
    """
    components = connected_components(links).withColumnRenamed("node", "set_key")
    of_shingle = "PARTITION BY shingle"
    holders = F.expr(f"struct(count(*) OVER ({of_shingle}) AS n, bit_xor(xxhash64(set_key)) OVER ({of_shingle}) AS one, "
                     f"bit_xor(xxhash64(set_key, 1)) OVER ({of_shingle}) AS two, min(set_key) OVER ({of_shingle}) AS leader)")
    rows = stored(
        shared.join(components, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
        .withColumns({"first": F.expr(f"min(component) OVER ({of_shingle})"), "last": F.expr(f"max(component) OVER ({of_shingle})"), "run": holders})
        .where("first < last").groupBy("set_key", "size", "component", "run").agg(F.count("*").alias("weight"))
        .withColumn("left", F.expr("sum(weight) OVER (PARTITION BY set_key ORDER BY run DESC ROWS UNBOUNDED PRECEDING)")), "runs-by-component")
    families = rows.groupBy("run.leader", "set_key", "size", "component").agg(F.max("left").alias("left"))
    meet = F.expr("x.leader = y.leader AND x.set_key < y.set_key AND x.component <> y.component")
    pairs = (families.alias("x").join(families.alias("y"), meet & _enough(F.least("x.left", "y.left"), F.col("x.size"), F.col("y.size")))
             .select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b")).distinct())
    # Written as texts, which array_intersect finds by hash; it would compare structs one by one.
    named = F.concat_ws(":", "run.one", "run.two", "weight")
    sets = rows.groupBy("set_key").agg(F.first("size").alias("size"), F.collect_list(named).alias("runs"))

    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_key").alias(name), F.col("size").alias(f"{name}_size"), F.col("runs").alias(f"{name}_runs"))

    both = F.aggregate(F.array_intersect("a_runs", "b_runs"), F.lit(0).cast("long"), lambda total, run: total + F.substring_index(run, ":", -1).cast("long"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(_enough(both, F.col("a_size"), F.col("b_size"))).select("a", "b")


def link_sets(docs: DataFrame, sets: DataFrame, n_docs: int) -> DataFrame:
    """Edges (a, b) between set keys that connect all similar sets, though not each pair of them."""
    shared = shared_prefixes(docs, n_docs)
    to_leader = stored(similar_pairs(stored(leaders(shared), "set-pairs"), docs, sets), "set-links")
    across = stored(across_components(shared, to_leader), "set-pairs")
    return to_leader.union(stored(similar_pairs(across, docs, sets), "set-links"))


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_shingles, component_id.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a set holds the different
    runs of five words, or the whole text if it has fewer. Documents link at a Jaccard similarity of 0.75
    or more, and component_id is the smallest doc_id reachable by links. A null text or one without words
    has an empty set and links with nothing. Repeated rows are copies of each other; other columns are left
    out. No rows give no rows.
    """
    docs = docs.select("doc_id", "text")
    sets = stored(shingle_sets(docs), "shingle-sets")
    firsts = stored(sets.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("doc_id")), "different-sets")
    components = connected_components(link_sets(docs, firsts, sets.count()))
    grouped = firsts.join(components.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "set_key", "doc_id", F.coalesce("component", "set_key").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("set_key", "component_id")
    return sets.join(named, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
