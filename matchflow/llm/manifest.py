"""A Merkle manifest of a dataset: one digest that stands for all documents, and a short proof for each of them.

Every document is a leaf. The leaves of a source, by ascending id, form a tree in which up to ``FAN`` neighbours
become one node; the subroots of all sources form another such tree, whose root stands for the dataset. Anyone
who knows the root can check a document with the few digests of its proof.

Only the leaves and every ``STRIDE``-th level are written. To extract proofs, each aligned subtree below a written
node works out its missing levels again, hands the siblings to its members and forgets them, so a subtree is
never more than ``FAN ** STRIDE`` rows, and a large source is spread over as many tasks as a small one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.llm.storage import stored

FAN = 3
#: Levels from one written level to the next.
STRIDE = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before:string,after:string>>"
NODE = ("tree", "position", "width", "digest")


def digest_of(*fields: Column) -> Column:
    """The digest of a record: each field as its length in bytes, a colon and its value, or as a dash if null."""
    values = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it equals the dataset's only if the leaf is the original."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with their position in their tree by ``order``, and the tree's number of rows as width.

    The rows are sorted over all tasks at once and counted within each, so no task holds a whole tree.
    """
    keys = ["tree", *order]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id())
    ordered = stored(ordered.withColumn("part", F.shiftright("row", 33)), "manifest-rows")
    parts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("rows").over(Window.partitionBy("tree")).alias("width"))
    placed = ordered.join(parts, ["tree", "part"])
    return placed.withColumn("position", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _subtrees(nodes: DataFrame, *extra: str) -> DataFrame:
    """The aligned subtrees that a written level forms: up to FAN ** STRIDE nodes each, in order."""
    member = F.struct("position", "digest", *extra)
    subtree = F.floor(F.col("position") / FAN ** STRIDE).alias("subtree")
    return nodes.groupBy("tree", "width", subtree).agg(F.array_sort(F.collect_list(member)).alias("members"))


def _with_levels(subtrees: DataFrame) -> DataFrame:
    """The subtrees with the digests of each level in them: level0 as written, the others worked out again.

    A level whose tree is down to one node stays as it is.
    """
    subtrees = subtrees.withColumns({"level0": F.transform("members", lambda m: m["digest"]), "width0": F.col("width")})
    for level in range(STRIDE):
        below, width = F.col(f"level{level}"), F.col(f"width{level}")

        def run(i: Column) -> Column:
            return F.sha2(F.array_join(F.slice(below, i * FAN + 1, F.lit(FAN)), ""), 256)

        runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FAN).cast("int")), run)
        subtrees = subtrees.withColumns({
            f"level{level + 1}": F.when(width > 1, runs).otherwise(below),
            f"width{level + 1}": F.ceil(width / FAN),
        })
    return subtrees


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The written levels of every tree, the leaves first, up to the one on which each tree has one node."""
    levels, widest = [leaves], leaves.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        above = _with_levels(_subtrees(levels[-1].select(*NODE))).select(
            "tree", F.col("subtree").alias("position"), F.col(f"width{STRIDE}").alias("width"), F.col(f"level{STRIDE}")[0].alias("digest"))
        levels.append(stored(above, "manifest-level"))
        widest = -(-widest // FAN ** STRIDE)
    return levels


def _step(level: int, position: Column) -> Column:
    """The siblings of a subtree's member on one level: what its run holds before and after it; null above the root."""
    nodes, at = F.col(f"level{level}"), F.floor(position % FAN ** STRIDE / FAN ** level).cast("int")
    first = at - at % FAN
    return F.when(F.col(f"width{level}") > 1, F.struct(
        F.array_join(F.slice(nodes, first + 1, at - first), "").alias("before"),
        F.array_join(F.slice(nodes, at + 2, first + FAN - 1 - at), "").alias("after")))


def _proofs(levels: list[DataFrame], above: DataFrame, extra: list[str]) -> DataFrame:
    """The leaves with their proofs, from the top down: the steps inside a subtree, then those of its own node.

    ``above`` has a row for each tree: what follows its top node as ``proof``, and columns that all its leaves get.
    """
    shared = [c for c in above.columns if c not in ("tree", "proof")]
    proofs = above.withColumn("position", F.lit(0).cast("long"))
    for level in range(len(levels) - 1, -1, -1):
        kept = ["digest", *extra] if level == 0 else []
        subtrees = _with_levels(_subtrees(levels[level], *(extra if level == 0 else [])))
        rest = proofs.select("tree", F.col("position").alias("subtree"), "proof", *shared)
        members = subtrees.join(rest, ["tree", "subtree"]).withColumn("member", F.explode("members"))
        steps = F.array_compact(F.array(*[_step(n, F.col("member.position")) for n in range(STRIDE)]))
        proofs = members.select("tree", "member.position", *[f"member.{c}" for c in kept], F.concat(steps, "proof").alias("proof"), *shared)
    return proofs


@dataclass(frozen=True)
class Manifest:
    """The written levels of the sources' trees and of the tree above them. Levels are tables; none is held in memory."""

    leaves: list[DataFrame]
    subroots: list[DataFrame]

    def root(self) -> DataFrame:
        """The dataset's digest, as one row; none if it has no documents."""
        return self.subroots[-1].select(F.col("digest").alias("root"))

    def proofs(self) -> DataFrame:
        """Every document's own columns, leaf, subroot, root and proof: the siblings before and after it, from the leaf up."""
        top = self.subroots[-1].select("tree", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("root"))
        above = _proofs(self.subroots, top, ["source_tree"])
        above = stored(above.select(F.col("source_tree").alias("tree"), "proof", F.col("digest").alias("subroot"), "root"), "manifest-subroots")
        return _proofs(self.leaves, above, ["record"]).select("record.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def build_manifest(docs: DataFrame, extra: tuple[str, ...] = ()) -> Manifest:
    """The manifest of documents (doc_id, source, lang, n_chars, text).

    The columns named in ``extra`` go along to the proofs, beside doc_id; all others are left out. A null in any column
    differs from an empty text; documents without a source form the first tree. Rows of one id are ordered by digest,
    and each row is a leaf, repeated ones too. Without rows there is no root and no proof.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    rows = docs.select(tree.alias("tree"), F.col("doc_id").alias("id"), digest_of(*[F.col(c) for c in FIELDS]).alias("digest"),
                       F.struct("doc_id", *extra).alias("record"))
    leaves = _levels(_numbered(rows, ["id", "digest"]).drop("id"))
    tops = leaves[-1].select(F.lit("").alias("tree"), "digest", F.col("tree").alias("source_tree"))
    return Manifest(leaves, _levels(_numbered(tops, ["source_tree"])))
