"""Spelling variants of a corpus' words: each word's near words, its likelier form, and the form at the end of that chain.

Two words are near if one inserted, deleted or replaced character turns one into the other. Their letter counts
then differ by one in one letter, or by one in each of two letters, so the squared distance of the count vectors is
at most two. Words are therefore put into blocks by their length and by how many letters of each of a few classes
they hold, and only blocks whose counts can belong to near words meet. The distances of all pairs of two blocks come
from one matrix product; the few pairs that remain are compared letter by letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.storage import stored

WORDS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_LENGTH = 5
MIN_COUNT = 3
#: Characters of all words of a block, unless a single word is longer.
BLOCK_CHARS = 8_000
#: Letters are counted by their code modulo this; letters that share a number only cost comparisons.
LETTERS = 64
NEAR = "word string, n_near long, form struct<n:long, word:string>"


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """How often each word occurs in all texts: word, n. Only A-Z are lower-cased; null and empty texts have no words."""
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORDS), F.lit(0))).alias("word")).where(F.length("word") >= min_length)
    words = found.select(F.translate("word", CAPITALS, CAPITALS.lower()).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _counts(classes: int) -> Column:
    """How many letters of a word are in each class; the counts add up to its length."""
    @F.pandas_udf("array<int>")
    def counts(words: pd.Series) -> pd.Series:
        return pd.Series([np.bincount(_codes(w) % classes, minlength=classes) for w in words])

    return counts("word")


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)


def _meetings(classes: int) -> Column:
    """The blocks that a word's block visits: its own, those with one more letter, and those with one letter swapped.

    Of two blocks that may hold near words, one visits the other.
    """
    def moved(up: int, down: int | None) -> Column:
        return F.transform("counts", lambda n, i: n + F.when(i == up, 1).when(i == (-1 if down is None else down), -1).otherwise(0))

    more = [moved(up, None) for up in range(classes)]
    swapped = [moved(up, down) for up in range(classes) for down in range(up)]
    return F.array(F.col("counts"), *more, *swapped)


def _blocks(words: DataFrame, classes: int) -> DataFrame:
    """The words in blocks of about BLOCK_CHARS: counts, part, words (with their n), in one row a block."""
    counted = stored(words.withColumn("counts", _counts(classes)), "spelling-words")
    parts = counted.groupBy("counts").agg(F.ceil(F.sum(F.length("word")) / BLOCK_CHARS).alias("parts"))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).alias("part")
    return counted.join(parts, "counts").groupBy("counts", part).agg(
        F.collect_list("word").alias("words"), F.collect_list("n").alias("ns"))


def _matrices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters of equally long words, and their letter counts, one row a word."""
    codes = _codes("".join(words)).reshape(len(words), -1)
    cells = codes % LETTERS + np.arange(len(words))[:, None] * LETTERS
    return codes, np.bincount(cells.ravel(), minlength=len(words) * LETTERS).reshape(-1, LETTERS).astype(np.float32)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters a and b, the latter as long or one longer, are exactly one edit apart."""
    size = a.shape[1]
    head = np.logical_and.accumulate(a == b[:, :size], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate(a[:, ::-1] == b[:, ::-1][:, :size], axis=1).sum(axis=1)
    return head + tail >= size if b.shape[1] > size else head + tail == size - 1


def _near_in(home: tuple[np.ndarray, np.ndarray], visitors: tuple[np.ndarray, np.ndarray], same: bool) -> Iterator[tuple]:
    """What two blocks say of their words: word, number of near words, and the most frequent one with its n."""
    (a, a_n), (b, b_n) = visitors, home
    (a_codes, a_counts), (b_codes, b_counts) = _matrices(a), _matrices(b)
    squares = (a_counts ** 2).sum(axis=1)[:, None] + (b_counts ** 2).sum(axis=1) - 2 * (a_counts @ b_counts.T)
    left, right = np.nonzero(squares <= 2)
    if same:
        left, right = left[left < right], right[left < right]
    kept = _one_edit(a_codes[left], b_codes[right])
    left, right = left[kept], right[kept]
    for words, ns, own, other, other_ns in ((a, left, left, b[right], b_n[right]), (b, right, right, a[left], a_n[left])):
        order = np.lexsort((other, -other_ns, own))
        firsts, starts, sizes = np.unique(own[order], return_index=True, return_counts=True)
        for word, start, n in zip(firsts, order[starts], sizes):
            yield words[word], int(n), {"n": int(other_ns[start]), "word": other[start]}


def near_words(words: DataFrame) -> DataFrame:
    """For each word (word, n) that has near words: how many as n_near, and the most frequent one as form (n, word).

    Of equally frequent ones the smallest in code-point order counts. There is a class of letters more with every
    sixteenfold number of words, which keeps the blocks small.
    """
    classes = max(2, round(math.log2(words.count() + 1) / 4))
    blocks = stored(_blocks(words, classes), "spelling-blocks")
    visitors = blocks.select(F.explode(_meetings(classes)).alias("to"), F.col("counts").alias("own"), F.col("part").alias("own_part"),
                             F.col("words").alias("visitors"), F.col("ns").alias("visitor_ns"))
    same = F.col("own") == F.col("counts")
    meetings = blocks.join(visitors, F.col("to") == F.col("counts")).where(~same | (F.col("own_part") <= F.col("part")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                found = _near_in((row.words, row.ns), (row.visitors, row.visitor_ns), row.same)
                yield pd.DataFrame(found, columns=["word", "n_near", "form"])

    pairs = meetings.select("words", "ns", "visitors", "visitor_ns", (same & (F.col("own_part") == F.col("part"))).alias("same"))
    best = F.min_by("form", F.struct(-F.col("form.n"), F.col("form.word")))
    return pairs.mapInPandas(compare, NEAR).groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("form"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form of each word that has one: word, root. Each round doubles the steps taken."""
    current, open_ends = forms.select("word", F.col("form").alias("root")), True
    while open_ends:
        after = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(current.join(after, "root", "left"), "spelling-roots")
        open_ends = bool(moved.where("next IS NOT NULL").limit(1).count())
        current = moved.select("word", F.coalesce("next", "root").alias("root"))
    return current


def group_variants(words: DataFrame) -> DataFrame:
    """The words (word, n) with form, root, n_near and form_n.

    A word's form is its most frequent near word, if that occurs at least twice as often as the word; else null. The
    root is found by following the forms; a word without a form is its own root. Each word comes once in the input.
    No words give no rows.
    """
    words = stored(words.select("word", "n"), "spelling-counts")
    near = words.join(near_words(words), "word", "left")
    chosen = F.when(F.col("form.n") >= 2 * F.col("n"), F.col("form"))
    near = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), chosen.alias("form")), "spelling-near")
    near = near.select("word", "n", "n_near", F.col("form.word").alias("form"), F.col("form.n").alias("form_n"))
    roots = _roots(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
