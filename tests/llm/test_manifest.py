"""The Merkle manifest against a plain recursive version, on small made-up documents."""

from __future__ import annotations

import hashlib

import pytest

from matchflow.llm import manifest, queries

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, received_text string"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over the nodes and each node's siblings, from the leaf up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            run = i - i % 3
            proof += [nodes[j] for j in range(run, min(run + 3, len(nodes))) if j != i]
        nodes, at = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> dict:
    by_source: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r))):
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in by_source[s]]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    return {(r[0], leaf(r)): (trees[s][0], root, h(*own, *rest))
            for s, rest in zip(sources, above) for r, own in zip(by_source[s], trees[s][1])}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 95, None: 28, "": 27, "é": 3, "z": 1, "b": 2}, {f"s{n}": 1 for n in range(30)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows, number = [], 0
    for source, size in sizes.items():
        for n in range(size):
            number += 7
            text = [None, "", f"line {n}\nline é", "x" * 5000][n % 4]
            rows.append((number * 31 % 1009, source, None if n % 5 else "en", n, text, "own root", text if n % 3 else "changed"))
    found = queries.verify_documents(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    want = expected(rows)
    assert len(found) == len(rows)
    assert {(r.doc_id, r.leaf): (r.subroot, r.root, r.proof_sha256) for r in found} == want
    intact = {r[0]: r[4] == r[6] for r in rows}
    assert all(r.verified == intact[r.doc_id] == (r.folded_root == r.root) for r in found)


def test_repeated_rows_and_null_ids_are_leaves_of_their_own(spark):
    rows = [(1, "a", "en", 1, "x", "", "x")] * 3 + [(None, "a", None, None, None, "", None)]
    found = queries.verify_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 4 and all(r.verified for r in found)


def test_no_documents_have_no_root(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert queries.verify_documents(empty).count() == 0
    assert manifest.build_manifest(empty).root().count() == 0
