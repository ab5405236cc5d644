"""Spelling variants against a plain comparison of all pairs of small made-up words."""

from __future__ import annotations

import random
from collections import Counter

from matchflow.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict:
    rows = {}
    for word, n in counts.items():
        others = sorted((-m, w) for w, m in counts.items() if near(word, w))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        rows[word] = form, len(others), n, counts.get(form)

    def root(word: str) -> str:
        return root(rows[word][0]) if rows[word][0] else word

    return {word: (form, root(word), n, n_near, form_n) for word, (form, n_near, n, form_n) in rows.items()}


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_CHARS", 400)  # so that most blocks have several parts
    draw = random.Random(5)
    words = {"".join(draw.choices("abcéz", weights=[5, 3, 2, 1, 1], k=draw.randint(5, 8))) for _ in range(900)}
    counts = {w: draw.choice([3, 3, 4, 6, 12, 25, 50, 100]) for w in sorted(words)}
    counts |= {"ä" * 9000: 3, "ä" * 9001: 9, "chain": 3, "chains": 6, "chainse": 12, "chainsea": 24}
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected(counts)
    assert len(found) == len(counts)


def test_words_of_whole_texts_are_counted(spark):
    texts = ["Hello HELLO, hello-World", None, "", "Éclair éclair 12éclair", "World_world" + " x" * 50_000, "hell"]
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id long, text string, n int")
    words = {r.word: r.n for r in spelling.count_words(docs, min_count=1).collect()}
    assert words == Counter({"hello": 3, "world": 3, "Éclair": 1, "éclair": 2})
    assert [r.word for r in spelling.count_words(docs).orderBy("word").collect()] == ["hello", "world"]


def test_no_words_give_no_rows(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
