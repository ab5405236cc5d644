"""Documents packed into sequences of tokens for training, with as little room left over as possible.

Every task encodes its documents and packs them into sequences by best fit: longest first, each into the fullest
sequence that still has room. Nearly all sequences are final then. Of each window of documents only the sequence
that is at most half full and the emptiest others go on as items. They meet those of other windows in a tree of
rounds, packed by best fit again, until one group is left. No task ever sees more than its own documents or the
few open sequences of a group, and the tokens themselves are written once and never shuffled, but for those of the
open sequences.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchflow.llm.bpe import PATTERN, merge_word
from matchflow.llm.storage import stored

LENGTH = 1024
#: The id that ends each document.
END = 2
#: Tokens that a task packs at a time.
WINDOW_TOKENS = 4_000_000
#: Groups that become one in a round, and open sequences that a group hands on beside the one at most half full.
FAN = 16
#: Parts of text whose ids a task remembers; beyond it the memory starts afresh. Longer parts are not remembered.
REMEMBERED, REMEMBERED_CHARS = 500_000, 40
#: Characters of a part above which its words are merged one by one, since very long white space overflows the library's stack.
LONG = 10_000
#: Pieces handed over at a time.
FRAME_ROWS = 4_096

PIECE = "piece int, start long, length long, ids binary, sequence_id long, offset long, open boolean"
#: A space before anything but white space always begins a word of the vocabulary's pattern.
WORD_START = re.compile(r" (?=\S)")


class Parts(dict):
    """The ids of texts that begin with a space, which the keys leave out, as little-endian unsigned 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.encoding = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if len(text) > LONG:
            ids = [i for word in regex.findall(PATTERN, text) for i in merge_word(word.encode("utf-8", "replace"), self.ranks)]
        else:
            ids = self.encoding.encode_ordinary(text)
        return np.asarray(ids, dtype="<u4").tobytes()

    def __missing__(self, part: str) -> bytes:
        ids = self.encode(" " + part)
        if len(part) <= REMEMBERED_CHARS:
            self[part] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """A text's ids: those of its parts, one after the other."""
        first, *others = WORD_START.split(text)
        if len(self) > REMEMBERED:
            self.clear()
        return self.encode(first) + b"".join(map(self.__getitem__, others))


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Items packed by best fit, longest first: each item's bin and offset in it, and how full each bin is."""
    bins, offsets, filled = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    rooms: list[int] = []
    with_room: dict[int, list[int]] = {}
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            chosen = with_room[room].pop()
            if not with_room[room]:
                del with_room[room], rooms[at]
        else:
            chosen, room = len(filled), size
            filled.append(0)
        bins[item], offsets[item] = chosen, filled[chosen]
        filled[chosen] += length
        if left := room - length:
            if left not in with_room:
                insort(rooms, left)
                with_room[left] = []
            with_room[left].append(chosen)
    return bins, offsets, np.array(filled, np.int64)


def open_bins(filled: np.ndarray, size: int) -> np.ndarray:
    """The bins that may still take part in a fuller one: those at most half full, and the FAN emptiest others."""
    order = np.argsort(filled, kind="stable")
    small = int((filled <= size // 2).sum())
    chosen = order[:small + FAN]
    return chosen[filled[chosen] < size]


def _pack_window(pieces: list[dict], size: int, first: int) -> pd.DataFrame:
    frame = pd.DataFrame(pieces)
    bins, offsets, filled = best_fit(frame["length"].to_numpy(), size)
    return frame.assign(sequence_id=first + bins, offset=offsets, open=np.isin(bins, open_bins(filled, size)))


def _cut(n_tokens: int, size: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; of several, the first takes what is left over."""
    first = n_tokens % size or size
    return [(0, first), *[(start, size) for start in range(first, n_tokens, size)]]


def cut_documents(docs: DataFrame, ranks: dict[bytes, int], size: int = LENGTH, end: int = END) -> DataFrame:
    """The documents' pieces as each task packs them: doc_id and the columns of PIECE.

    ``open`` pieces are in sequences that may still take part in a fuller one.
    """
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = Parts(ranks)
        last, first = np.array([end], "<u4").tobytes(), TaskContext.get().partitionId() << 32
        window, n_tokens = [], 0

        def flush() -> Iterator[pd.DataFrame]:
            nonlocal first
            frame = _pack_window(window, size, first)
            first = int(frame["sequence_id"].max()) + 1
            for start in range(0, len(frame), FRAME_ROWS):
                yield frame.iloc[start:start + FRAME_ROWS]

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = parts.ids(text or "") + last
                for piece, (start, length) in enumerate(_cut(len(ids) // 4, size)):
                    window.append({"doc_id": doc_id, "piece": piece, "start": start, "length": length, "ids": ids[4 * start:4 * (start + length)]})
                    n_tokens += length
                    if n_tokens >= WINDOW_TOKENS:
                        yield from flush()
                        window, n_tokens = [], 0
        if window:
            yield from flush()

    docs = docs.select("doc_id", "text")
    return docs.mapInPandas(packed, StructType([docs.schema["doc_id"], *StructType.fromDDL(PIECE).fields]))


def _merge(frame: pd.DataFrame, size: int) -> pd.DataFrame:
    """The sequences of a group packed together, each with all the sequences in it and where they begin."""
    bins, offsets, filled = best_fit(frame["filled"].to_numpy(), size)
    members: list[list] = [[] for _ in filled]
    for chosen, offset, inside in zip(bins.tolist(), offsets.tolist(), frame["members"]):
        members[chosen] += [{"sequence_id": m["sequence_id"], "shift": m["shift"] + offset} for m in inside]
    return pd.DataFrame({"group": frame["group"].iloc[0], "open": np.isin(np.arange(len(filled)), open_bins(filled, size)),
                         "filled": filled, "members": members})


def merge_open(opened: DataFrame, size: int = LENGTH) -> DataFrame:
    """Where open sequences (sequence_id, filled) end up: sequence_id, the target they join, and their shift in it."""
    member = F.struct("sequence_id", F.lit(0).cast("long").alias("shift"))
    current = stored(opened.select("sequence_id", "filled", F.array(member).alias("members")), "packing-open")
    groups, settled = max(1, current.count() // FAN), []
    number = F.pmod(F.xxhash64("sequence_id"), F.lit(groups))
    current = current.select(number.alias("group"), F.lit(True).alias("open"), "filled", "members")
    while True:
        merged = current.groupBy("group").applyInPandas(lambda frame: _merge(frame, size), current.schema)
        merged = stored(merged, "packing-round")
        if groups == 1:
            settled.append(merged)
            break
        settled.append(merged.where("NOT open"))
        groups = -(-groups // FAN)
        current = merged.where("open").withColumn("group", F.floor(F.col("group") / FAN))
    rows = reduce(DataFrame.union, settled).select(F.col("members")[0]["sequence_id"].alias("target"), F.inline("members"))
    return rows.select("sequence_id", "target", "shift")


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], size: int = LENGTH, end: int = END) -> DataFrame:
    """The documents (doc_id, text) as pieces of sequences of at most ``size`` tokens.

    One row a piece: doc_id, piece (from 0), start (the document's tokens before it), length, ids (little-endian
    unsigned 32-bit numbers), sequence_id and offset in the sequence. ``end`` follows each document. Only documents
    longer than a sequence are cut, and all their pieces but the first fill a sequence. A null text counts as empty
    and is ``end`` alone. Each row is a document, repeated ones and those without an id too. No rows give no rows.
    """
    pieces = stored(cut_documents(docs, ranks, size, end), "packing-pieces")
    opened = pieces.where("open").groupBy("sequence_id").agg(F.sum("length").alias("filled"))
    moved = pieces.where("open").join(merge_open(opened, size), "sequence_id").withColumns(
        {"sequence_id": F.col("target"), "offset": F.col("offset") + F.col("shift")})
    columns = [c for c in pieces.columns if c != "open"]
    return pieces.where("NOT open").select(columns).union(moved.select(columns))


def join_sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences as they go into training: sequence_id, length, ids."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(inside, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
