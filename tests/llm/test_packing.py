"""Packed sequences on small made-up documents: ids as the tokenizers library gives them, places without gaps."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from matchflow.llm import bpe, packing


def ids(value: bytes) -> list[int]:
    return np.frombuffer(value, "<u4").tolist()


def test_every_document_is_in_sequences_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(packing, "WINDOW_TOKENS", 300)
    texts = [f"Short text {n}, " * (n % 9) for n in range(300)]
    texts += [None, "", " ", "  two  spaces \n\n new  line\n", " \t x\u00a0y\u3000z ", "it's <|endoftext|> we'll\r\n", "a" * 5000, "x" + "\n" * 300_000 + "x", "long text! " * 3000,
              "\u0301\u0928\u093f 12\u00bd \U0001f600\u200d\U0001f600", "same", "same"]
    rows = spark.createDataFrame([(n, t, 0) for n, t in enumerate(texts)] + [(None, "no id", 0)], "doc_id long, text string, length int").repartition(7)
    packed = packing.pack_documents(rows, bpe.load_ranks(), size=64)
    pieces = packed.toPandas().sort_values(["doc_id", "piece"])

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for doc_id, own in pieces.groupby("doc_id"):
        want = tokenizer.encode(texts[int(doc_id)] or "", add_special_tokens=False).ids + [2]
        assert [i for value in own["ids"] for i in ids(value)] == want
        assert own["piece"].tolist() == list(range(-(-len(want) // 64)))
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and set(own["length"][1:]) <= {64}
    assert pieces["doc_id"].nunique() == len(texts) and pieces["doc_id"].isna().sum() == 1

    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 64
    least = -(-pieces["length"].sum() // 64)
    assert pieces["sequence_id"].nunique() <= 1.02 * least
    joined = {r.sequence_id: r for r in packing.join_sequences(packed).collect()}
    row = pieces.iloc[0]
    assert ids(joined[row["sequence_id"]].ids)[row["offset"]:row["offset"] + row["length"]] == ids(row["ids"])


def test_open_sequences_of_many_windows_are_merged(spark):
    opened = spark.range(1000).selectExpr("id AS sequence_id", "id % 10 * 10 + 1 AS filled")
    merged = packing.merge_open(opened, 100).join(opened, "sequence_id").toPandas()
    assert sorted(merged["sequence_id"]) == list(range(1000))
    for _, inside in merged.sort_values("shift").groupby("target"):
        assert inside["shift"].tolist() == [0, *inside["filled"].cumsum()[:-1]] and inside["filled"].sum() <= 100
    assert merged["target"].nunique() <= 1.1 * 500  # half of them are too full for each other


def test_no_documents_give_no_pieces(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), bpe.load_ranks()).count() == 0
