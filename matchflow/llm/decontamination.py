"""Documents that hold benchmark items, word for word or with a few edits.

An item may differ by a budget of e edits. Cut into e + 1 pieces, at least one piece then stands in the
document unchanged, so an automaton of all pieces finds every place worth a look. There, Myers'
bit-parallel distance tells how many edits the best match takes.

Texts are compared in lower case with white space runs as one space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: UTF-8 bytes of items that one pass over the documents looks for; a larger benchmark takes more passes.
BLOCK_BYTES = 1_000_000


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """The item in edits + 1 pieces of nearly equal length, each with its offset."""
    cuts = [len(item) * n // (edits + 1) for n in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]


def fewest_edits(item: str, text: str) -> int:
    """The least edit distance between the item and any part of the text."""
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        places[char] |= 1 << i
    up, down, distance, least = full, 0, size, size
    for char in text:
        equal = places.get(char, 0)
        vertical = equal | down
        across = (((equal & up) + up) ^ up) | equal
        more = down | ~(across | up) & full
        less = up & across
        distance += bool(more & top) - bool(less & top)
        least = min(least, distance)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(vertical | more) & full, more & vertical
    return least


class ItemFinder:
    """All items of a block, ready to be found in one text after another."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.items = [(item_id, text, int(len(text) * edit_share)) for item_id, text in items]
        self.automaton = ahocorasick.Automaton()
        at: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, text, edits) in enumerate(self.items):
            for offset, piece in pieces(text, edits):
                at[piece].append((number, offset + len(piece)))
        for piece, places in at.items():
            self.automaton.add_word(piece, places)
        if at:
            self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """The (item_id, edits) of the items that the text holds within their budgets."""
        starts: dict[int, set[int]] = defaultdict(set)
        for end, places in self.automaton.iter(text) if len(self.automaton) else ():
            for number, offset in places:
                starts[number].add(end + 1 - offset)
        found = []
        for number, begins in starts.items():
            item_id, item, budget = self.items[number]
            least = budget + 1
            if any(text.startswith(item, begin) for begin in begins if begin >= 0):
                least = 0
            else:
                reach = -1
                for begin in sorted(begins):
                    if begin > reach:  # places within the budget of each other share one look
                        low, reach = begin, begin + budget
                        least = min(least, fewest_edits(item, text[max(0, low - budget):reach + len(item) + budget]))
            if least <= budget:
                found.append((item_id, least))
        return found


def find_contamination(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, edits.

    Needs doc_id and text, item_id and text; other columns are left out. An item may differ by
    edit_share of its length. Items without text match nothing, and neither do null or empty documents.
    Repeated documents give repeated rows; repeated items count once. No rows on either side give no rows.

    The benchmark is the query set: it is looked for in blocks of about BLOCK_BYTES, one pass each.
    """
    items = benchmark.select("item_id", "text").where(F.trim("text") != "").distinct()
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    texts = docs.select("doc_id", "text").where(F.col("text") != "")
    result = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        wanted = [(row.item_id, text) for row in rows if (text := normal(row.text))]

        def find(batches: Iterator[pd.DataFrame], wanted=wanted) -> Iterator[pd.DataFrame]:
            finder = ItemFinder(wanted, edit_share)
            for batch in batches:
                found = [(doc_id, *hit) for doc_id, text in zip(batch["doc_id"], batch["text"]) for hit in finder.find(normal(text))]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "edits"])

        part = texts.mapInPandas(find, "doc_id long, item_id long, edits int")
        result = part if result is None else result.union(part)
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """The documents that hold no benchmark item; rows with a null doc_id stay."""
    held = find_contamination(docs, benchmark, edit_share).select("doc_id").distinct()
    return docs.join(held, "doc_id", "left_anti").select(docs.columns)
