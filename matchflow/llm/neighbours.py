"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

In each of several tables, a vector is turned by a fast pseudo-random rotation (sign flips and Hadamard
transforms, three times) and filed under the signed axis nearest to it. A query looks under its several
nearest axes in every table, and what it finds there is ranked by the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.llm.storage import stored

#: Vectors that one task compares with the queries at a time; fuller buckets are split.
BLOCK_ROWS = 8192
#: A query that meets fewer rows than this for each neighbour asked for is compared with all rows.
ENOUGH = 100
PLACE = ["length", "bucket_table", "axis"]
FILED = "length int, bucket_table int, axis int"


def _hadamard(x: np.ndarray) -> np.ndarray:
    half = 1
    while half < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(x.shape)
        half *= 2
    return x / np.sqrt(x.shape[1])


def nearest_axes(vectors: np.ndarray, table: int, axes: int) -> np.ndarray:
    """The nearest signed axes of each vector in one table, nearest first; axis d + i is the opposite of axis i."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], (3, width))
    for flip in signs:
        turned = _hadamard(turned * flip)
    along = np.concatenate([turned, -turned], axis=1)
    axes = min(axes, along.shape[1])
    near = np.argpartition(-along, axes - 1, axis=1)[:, :axes] if axes < along.shape[1] else np.argsort(-along, axis=1)
    return np.take_along_axis(near, np.argsort(-np.take_along_axis(along, near, 1), axis=1), 1)


def _file(rows: DataFrame, id_name: str, tables: int, axes: int) -> DataFrame:
    """Each usable vector under its nearest axes: one row per table and axis, the vector as bytes."""
    def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            by_length: dict[int, tuple[list[int], list[np.ndarray]]] = {}
            for key, vector in zip(batch["id"], batch["embedding"]):
                vector = np.asarray(vector, dtype=np.float64)
                if len(vector) and np.isfinite(vector).all() and vector.any():
                    ids, vectors = by_length.setdefault(len(vector), ([], []))
                    ids.append(key)
                    vectors.append(vector)
            for length, (ids, vectors) in by_length.items():
                stack = np.stack(vectors)
                stack_bytes = [v.tobytes() for v in stack.astype(kind)]
                unit = stack / np.abs(stack).max(axis=1, keepdims=True)
                for number in range(tables):
                    near = nearest_axes(unit, number, axes)
                    yield pd.DataFrame({
                        "length": length, "bucket_table": number, "axis": near.ravel(),
                        id_name: np.repeat(np.asarray(ids, dtype=np.int64), near.shape[1]),
                        "vector": [b for b in stack_bytes for _ in range(near.shape[1])],
                    })

    kind = np.float32 if rows.schema["embedding"].dataType.simpleString() == "array<float>" else np.float64
    usable = rows.where(F.col("id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull()))
    return usable.mapInPandas(filed, f"{FILED}, {id_name} long, vector binary")


def find_neighbours(queries: DataFrame, rows: DataFrame, k: int = 5, tables: int = 12, probes: int = 8) -> DataFrame:
    """The k nearest rows of each query: query_id, rank from 1, vec_id, score, nearest first, ties to the smaller vec_id.

    Both inputs need vec_id and embedding; other columns are left out. A row with the query's own id is no
    candidate. Rows with a null id, and vectors that are null, empty, zero or hold null or non-finite
    values take no part; vectors of different lengths never meet. The score is the exact cosine in double
    precision. Of several rows or queries with one id, each pair's best score counts. No rows give no rows.

    More tables or probes find more of the true neighbours and compare more rows. Buckets with over
    BLOCK_ROWS vectors are split into blocks, and a query visits every block of its buckets. Queries that meet
    few rows in their buckets are compared with all rows, in blocks, so a small table gives all its candidates.
    """
    kind = np.float32 if rows.schema["embedding"].dataType.simpleString() == "array<float>" else np.float64
    query_kind = np.float32 if queries.schema["embedding"].dataType.simpleString() == "array<float>" else np.float64
    index = _file(rows.select(F.col("vec_id").alias("id"), "embedding"), "vec_id", tables, 1)
    asked = _file(queries.select(F.col("vec_id").alias("id"), "embedding"), "query_id", tables, probes)
    sizes = stored(index.groupBy(PLACE).agg(F.count("*").alias("rows")), "bucket-sizes")
    hashed = _nearest(index, asked, sizes, kind, query_kind, k)
    everything = index.where("bucket_table = 0").withColumn("axis", F.lit(0))
    met = asked.join(sizes, PLACE).groupBy("query_id").agg(F.sum("rows").alias("met")).where(F.col("met") >= ENOUGH * k)
    short = asked.where("bucket_table = 0").withColumn("axis", F.lit(0)).distinct().join(met, "query_id", "left_anti")
    if short.isEmpty():
        return hashed
    sizes = everything.groupBy(PLACE).agg(F.count("*").alias("rows"))
    return hashed.join(met, "query_id", "left_semi").unionByName(_nearest(everything, short, sizes, kind, query_kind, k))


def _nearest(index: DataFrame, asked: DataFrame, sizes: DataFrame, kind: type, query_kind: type, k: int) -> DataFrame:
    """The k nearest of the filed vectors that each query meets where it looks."""
    blocks = sizes.select(*PLACE, F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks"))
    index = index.join(blocks, PLACE).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")).drop("blocks")
    asked = asked.join(blocks, PLACE).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")

    def compare(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asking):
            length = int(block["length"].iloc[0])
            vectors = np.frombuffer(b"".join(block["vector"]), dtype=kind).reshape(-1, length).astype(np.float64)
            wanted = np.frombuffer(b"".join(asking["vector"]), dtype=query_kind).reshape(-1, length).astype(np.float64)
            ids, norms = block["vec_id"].to_numpy(), np.sqrt((vectors * vectors).sum(axis=1))
            for query_id, query in zip(asking["query_id"], wanted):
                rough = vectors @ query / norms
                rough[ids == query_id] = -np.inf
                least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
                near = np.flatnonzero((rough >= least - 1e-9 * np.sqrt(query @ query)) & (ids != query_id))
                score = (vectors[near] * query).sum(axis=1) / (norms[near] * np.sqrt((query * query).sum()))
                best = np.lexsort((ids[near], -score))[:k]
                found += zip([query_id] * len(best), ids[near][best], score[best])
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = [*PLACE, "block"]
    found = index.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
