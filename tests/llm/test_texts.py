"""Line dedup, near duplicates, personal data, encoding and decontamination on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest
import tiktoken

from matchflow.llm import bpe, components, decontamination, line_dedup, pii, shingle_join

DOCS = "doc_id long, text string, drop_keys string, n_lines string"
LONG = "a line that is long enough to count"


def docs(spark, *texts):
    """Documents with ids from 0 and two columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], DOCS)


def test_shared_lines_stay_in_the_last_document(spark):
    rows = line_dedup.drop_repeated_lines(docs(spark, f"{LONG}\nown", f" {LONG.upper()}\t\n{LONG}", None, f"{LONG}\n{LONG}", "", "short\nshort")).collect()
    out = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows}
    assert out == {0: ("own", 2, 1), 1: ("", 2, 2), 2: ("", 1, 0), 3: (f"{LONG}\n{LONG}", 2, 0), 4: ("", 1, 0), 5: ("short\nshort", 2, 0)}
    assert line_dedup.drop_repeated_lines(docs(spark).limit(0)).count() == 0


def test_runs_hold_a_repeated_delivery_once_and_are_merged(spark):
    runs = line_dedup.LineRuns(spark, fanout=2)
    batch = docs(spark, LONG, f"{LONG}\nanother line that is long enough").select("doc_id", "text")
    for _ in range(3):
        runs.add(batch)
    assert runs.pairs().count() == 3
    assert [len(level) for level in runs.levels] == [1, 1]


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(5)
    words = [f"w{n}" for n in range(40)]
    texts = [None, "", " \n", "one two", "One\tTWO", "one"]
    for _ in range(12):
        text = [draw.choice(words) for _ in range(draw.randint(5, 120))]
        for _ in range(draw.randint(1, 5)):
            texts.append(" ".join(text))
            text = list(text)
            text[draw.randrange(len(text))] = draw.choice(words)
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    smallest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    rows = shingle_join.group_near_duplicates(docs(spark, *texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), smallest[i]) for i, s in enumerate(sets)}


def test_components_of_a_chain_and_a_pair(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (30, 30)], "a long, b long")
    assert dict(components.connected_components(edges).collect()) == {**{i: 0 for i in range(21)}, 30: 30, 40: 30}


def test_known_shapes_of_personal_data(spark):
    # All made up: addresses, numbers and cards that belong to nobody.
    text = "é a@b.c_d@e.fg 1.2.3.4 300.1.1.1, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999x +12"
    rows = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in pii.find_personal_data(docs(spark, text, None, "")).collect()}
    assert rows == {0: [("email", "a@b.c"), ("email", "_d@e.fg"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
                        ("phone", "+1 (555) 010-9999")], 1: [], 2: []}


def test_words_before_known_numbers_find_unknown_ones(spark):
    # Made up numbers; the last has no known shape, but stands where the others do.
    known = [f"please call now +1 555 010 10{n:02d} today" for n in range(12)]
    rows = pii.find_personal_data(docs(spark, *known, "please call now 5550101099 today", "the year was 20241999 then")).collect()
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in rows}
    assert found[12] == [("context", "5550101099")]
    assert found[13] == []


def test_labels_at_line_starts_and_grouped_numbers_are_found(spark):
    # Made up numbers; each label follows other words or none, and the last two numbers have no known shape.
    known = [f"note{'abcdefghijkl'[n]}\nPhone: +1 555 010 10{n:02d}" for n in range(12)]
    rows = pii.find_personal_data(docs(spark, *known, "Phone: 555 010 1099", "other end\nPhone: 5550101098", "in 2024 1999 then")).collect()
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in rows}
    assert (found[12], found[13], found[14]) == ([("context", "555 010 1099")], [("context", "5550101098")], [])


def test_many_numbers_are_found_in_chunks(spark, monkeypatch):
    # Made up numbers; chunks are short here, so that matches fall into several.
    monkeypatch.setattr(pii, "CHUNK", 4)
    text = "é " + ", ".join(f"+1 555 010 {n:04d} or {20000000 + n}" for n in range(30))
    row = pii.find_spans(docs(spark, text)).first()
    phones = [(m.start(), m.end()) for m in re.finditer(r"\+1 555 010 [0-9]{4}", text)]
    assert [(s.start, s.end) for s in row.spans] == phones
    assert [(s.start, s.value) for s in row.tokens] == [(m.start(), m.group()) for m in re.finditer("[0-9]{8}", text)]


def test_encoding_equals_the_public_tokenizer(spark):
    ranks = bpe.load_ranks()
    public = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", "It's  a test,\n\n 123 Überraschung \x1c  <|endoftext|>", "ab" * 3000, "\U0001f600 ok   "]
    rows = bpe.encode_documents(docs(spark, *texts), ranks).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == public.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


@pytest.mark.parametrize(("item", "text", "edits"), [("kitten", "a sitting cat", 2), ("abc", "xxabcxx", 0), ("abc", "", 3)])
def test_fewest_edits(item, text, edits):
    assert decontamination.fewest_edits(item, text) == edits


def test_benchmark_items_are_found_with_a_few_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch from a hill"
    items = spark.createDataFrame([(1, item, "x"), (2, None, "x"), (3, " ", "x"), (1, item, "x")], "item_id long, text string, doc_id string")
    found = decontamination.find_contamination(docs(
        spark, f"Before. {item.upper()} after", item.replace("quick", "quack").replace("lazy ", "lazy\n"), item[:50], None, ""), items)
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found.collect()) == [(0, 1, 0), (1, 1, 1)]
    kept = decontamination.drop_contaminated(docs(spark, item, "clean", None), items)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
    assert kept.columns == ["doc_id", "text", "drop_keys", "n_lines"]
