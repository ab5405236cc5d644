"""Byte-level BPE: texts to token ids by ranked merges, and ids back to bytes.

A text is split into words by the vocabulary's pattern. Each distinct word of a task is merged once and
its ids are reused wherever it occurs; the words themselves never leave their task, so nothing is
shuffled and the result doesn't depend on how large the corpus' vocabulary is.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

#: The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Distinct words whose ids a task remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 200_000
#: Characters of text whose ids a task hands over at a time.
FRAME_CHARS = 2_000_000
SHORT = 64


def load_ranks(folder: str | None = None, name: str = RANKS_FILE) -> dict[bytes, int]:
    """The pieces and their ranks: one base64 piece and one number a line. The folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word: the neighbouring pair of lowest rank, leftmost first, is merged until none has a rank."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > SHORT:
        return _merge_long(word, ranks)
    parts = [word[i:i + 1] for i in range(len(word))]
    get, none = ranks.get, len(ranks) + 1
    pairs = [get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (lowest := min(pairs)) < none:
        i = pairs.index(lowest)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = get(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = get(parts[i] + parts[i + 1], none)
    return [ranks[part] for part in parts]


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges by a heap of pairs over linked parts, for words whose square would take too long."""
    size = len(word)
    ends, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = []

    def offer(start: int) -> None:
        middle = ends[start]
        if middle < size and (rank := ranks.get(word[start:ends[middle]])) is not None:
            heapq.heappush(heap, (rank, start, middle, ends[middle]))

    for start in range(size):
        offer(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, -1
        if end < size:
            before[end] = start
        offer(start)
        if before[start] >= 0:
            offer(before[start])
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start:ends[start]]])
        start = ends[start]
    return ids


class Words(dict):
    """The packed ids of words, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = array("i", merge_word(word.encode("utf-8", "replace"), self.ranks)).tobytes()
        return ids


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """The documents with two more columns: ids (array<int>) and decoded (binary), the ids' pieces joined again.

    Needs text; columns named ids and decoded are replaced, others pass through. A null or empty text has
    no ids and decodes to no bytes. Texts are encoded whole, whatever their length. Repeated rows are
    encoded alike. No rows give no rows.
    """
    kept = docs.select([c for c in docs.columns if c not in ("ids", "decoded")])

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words_of, known = regex.compile(pattern).findall, Words(ranks)
        pieces = {rank: piece for piece, rank in ranks.items()}
        for batch in batches:
            size = batch["text"].str.len().fillna(0).cumsum()
            for _, part in batch.groupby(size // FRAME_CHARS, sort=False):
                ids = [np.frombuffer(b"".join(map(known.__getitem__, words_of(text or ""))), dtype=np.int32) for text in part["text"]]
                yield part.assign(ids=ids, decoded=[b"".join(map(pieces.__getitem__, row.tolist())) for row in ids])
                if len(known) > REMEMBERED_WORDS:
                    known.clear()

    schema = StructType([*kept.schema.fields, StructField("ids", ArrayType(IntegerType())), StructField("decoded", BinaryType())])
    return kept.mapInPandas(encoded, schema)
