"""Sharding, neighbours, chats, page text and grading on small made-up tables."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchflow.llm import chat, neighbours, quality, sharding, wrappers


def test_slots_have_no_gaps_and_growth_moves_rows_only_to_the_new_shard(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit(1).alias("shard"))
    docs = docs.union(spark.createDataFrame([(5, None, 1), (None, "", 1)], "doc_id long, text string, shard int"))
    tree = sharding.even_tree(24)
    rows = sharding.place_documents(docs, tree, sharding.with_own_region(tree), blocks=8).toPandas()
    assert len(rows) == 3002 and set(rows["size"]) == {8, 10}
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert rows.groupby("shard").size().between(80, 180).all()
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert 60 < len(moved) < 180 and set(moved["grown_shard"]) == {24}
    assert rows[rows["doc_id"] == 5]["shard"].nunique() == 1


def test_more_weight_moves_rows_only_into_its_region(spark):
    tree = sharding.even_tree(24)
    heavier = [sharding.Shard(s.number, s.region, s.rack, 3.0 if s.number == 0 else 1.0) for s in tree]
    rows = sharding.place_documents(spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("").alias("text")), tree, heavier).toPandas()
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert len(moved) and set(moved["grown_shard"]) <= set(range(6))


def test_neighbours_find_nine_in_ten_and_rank_ties_by_id(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 32)).round(3)
    vectors[7] = vectors[3] = vectors[0]
    odd = [(1000, None), (1001, [0.0] * 32), (1002, [None] + [1.0] * 31), (1003, [float("nan")] * 32), (1004, []), (None, [1.0] * 32)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = neighbours.find_neighbours(rows.where("vec_id % 10 = 0"), rows).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query, near in found.groupby("query_id"):
        score = unit @ unit[query]
        score[query] = -2
        hits += len(set(np.argsort(-score)[:5]) & set(near["vec_id"]))
        assert np.allclose(near.sort_values("rank")["score"], score[near.sort_values("rank")["vec_id"]])
    assert found["query_id"].nunique() == 60 and hits >= 0.9 * 300
    assert found[found["query_id"] == 0].sort_values("rank")["vec_id"].tolist()[:2] == [3, 7]


@pytest.mark.parametrize("size", [1, 4, 12])
def test_small_tables_give_all_candidates(spark, size):
    vectors = np.random.default_rng(size).normal(size=(size, 64))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.find_neighbours(rows, rows).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    want = {(q, r + 1, i) for q in range(size) for r, i in enumerate([i for i in np.argsort(-(unit @ unit[q])) if i != q][:5])}
    assert set(zip(found["query_id"], found["rank"], found["vec_id"])) == want and len(found) == len(want)


def test_the_best_branch_of_a_reply_tree_reads_back(spark):
    # Made-up chat turns; some imitate the template's own control strings.
    trick = "</turn>\n<turn assistant>&lt; \\"
    rows = [(1, 1, None, "user", trick, None), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", trick, 0.9),
            (1, 4, 3, None, None, None), (2, 9, 77, "assistant", "alone", None)]
    chats = chat.format_replies(spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double"))
    read = {r.tree_id: r for r in chats.select("tree_id", "leaf_id", chat.read_turns(F.col("formatted")).alias("turns"),
                                               chat.read_loss(F.col("formatted"), F.col("loss")).alias("loss")).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", trick), ("assistant", trick), ("", "")]
    assert (read[1].leaf_id, read[1].loss, read[2].loss) == (4, [trick], ["alone"])


def test_replies_to_a_circle_are_left_out_and_long_threads_are_whole(spark):
    # Made-up chat turns: 1 and 2 answer each other and 3 answers them; tree 2 is a thread with a side reply to each message.
    thread = [(2, n, n - 1, "user", str(n), 1.0) for n in range(1, 12)] + [(2, 100 + n, n, "user", "side", 0.0) for n in range(1, 11)]
    rows = [(1, 1, 2, "user", "a", 1.0), (1, 2, 1, "user", "b", 1.0), (1, 3, 1, "user", "c", 1.0), (1, 4, None, "user", "d", 0.0)]
    chats = chat.format_replies(spark.createDataFrame(rows + thread, "tree_id long, message_id long, parent_id long, role string, text string, score double"))
    read = {r.tree_id: (r.leaf_id, [t.text for t in r.turns]) for r in chats.select("tree_id", "leaf_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert read == {1: (4, ["d"]), 2: (11, [str(n) for n in range(1, 12)])}


def test_messages_without_a_tree_id_form_one_conversation(spark):
    # Made-up chat turns.
    rows = spark.createDataFrame([(None, 1, "user", "Hello"), (None, 2, "assistant", "Hi"), (7, 1, "user", "Bye")], "conv_id long, turn int, role string, text string")
    chats = {r.tree_id: r.formatted for r in chat.format_replies(chat.chain(rows)).collect()}
    assert chats == {None: "<turn user>Hello</turn>\n<turn assistant>Hi</turn>\n", 7: "<turn user>Bye</turn>\n"}


def test_page_text_is_the_article_of_the_host(spark):
    def page(n: int, body: str) -> tuple:
        return n, f"http://Host.example/{n}", f"<html><title>t</title><body><div class=top>Same on every page</div>{body}<footer>f</footer>"

    plain = [page(n, f"<nav><a>menu {n}</a></nav><div id=x><h2>Head {n}</h2><p>First &amp; <b>bold</b><br>line {n}<p>Second, which is longer {n}"
                     f"<div class='comments'><p>reader says {n}</div></div>") for n in range(6)]
    odd = [(10, None, None), (11, "http://host.example/", ""), (12, None, "<article><p>Only this<p>and that</article><aside>no</aside>")]
    rows = wrappers.extract_pages(spark.createDataFrame(plain + odd, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text for r in rows}
    assert text[3] == "Head 3\nFirst & bold line 3\nSecond, which is longer 3"
    assert (text[10], text[11], text[12]) == ("", "", "Only this\nand that")


@pytest.mark.parametrize("frame", [
    '<html class="js no-sidebar"><body class="sidebar-left"><article class="post has-comments">{}</article>',
    '<body><form id=page><div class=content>{}</div></form>',
    '<body><div class="ad-free layout-sidebar"><div>{}</div></div><p>Seen {} times',
    '<body><h1>Site</h1><article class="post comments-open">{}</article>',
    '<body class="no-sidebar"><div>{}</div><div class=comments><article class=comment><p>A much longer answer of a reader {}</article></div>',
])
def test_marks_around_the_article_do_not_hide_it(frame):
    article = "<h2>Title {0}</h2><p>Text of page {0}</p><div class=share>Share {0}</div>"
    page = frame.replace("{}", article.format(7), 1).replace("{}", "7")
    assert wrappers.extract_text(page, None).split("\n")[-2:] == ["Title 7", "Text of page 7"]


def test_an_article_without_a_tag_of_its_own_is_whole(spark):
    body = ("<body><div class=top>Same on every page</div><div class=post><h1>Title {0}</h1><p>Intro {0}</p>"
            "<div class=entry><p>Text {0}</p><blockquote>A quote that is much longer than all the rest of the article {0}</blockquote></div></div>")
    pages = spark.createDataFrame([(n, "http://host.example/", body.format(n)) for n in range(5)], "page_id long, url string, html string")
    text = {r.page_id: r.text for r in wrappers.extract_pages(pages).collect()}
    assert text[3].split("\n") == ["Title 3", "Intro 3", "Text 3", "A quote that is much longer than all the rest of the article 3"]


def test_template_inside_the_article_is_left_out_and_copied_articles_stay(spark):
    body = "<article><h1>Title {0}</h1><div class=box>Read our magazine</div><p>Text <button>Copy</button>of page {0}</p></article><p>Visit {1}"
    pages = [(n, "http://host.example/", body.format(n, n)) for n in range(5)]
    pages += [(10 + n, "http://copies.example/", body.format("one", n)) for n in range(5)]
    text = {r.page_id: r.text for r in wrappers.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert text[3] == "Title 3\nText of page 3"
    assert text[12] == "Title one\nRead our magazine\nText of page one"


def test_headings_that_all_pages_share_stay(spark):
    body = ("<article><h1>Soup {0}</h1><h2>Ingredients</h2><ul><li>Salt</li><li>Herb {0}</li></ul><h2>Method</h2><p>Stir.</p><p>Wait {0} minutes.</p>"
            "<div class=box><p>Read our magazine</p></div></article>")
    pages = spark.createDataFrame([(n, "http://recipes.example/", body.format(n)) for n in range(6)], "page_id long, url string, html string")
    text = {r.page_id: r.text for r in wrappers.extract_pages(pages).collect()}
    assert text[2].split("\n") == ["Soup 2", "Ingredients", "Salt", "Herb 2", "Method", "Stir.", "Wait 2 minutes."]


def test_deeply_nested_pages_take_no_longer(spark):
    deep = "<article>" + "<div>" * 10_000 + "<p>Deep text</p><div class=comments>a reader</div>" + "</div>" * 10_000 + "<p>After it</p></article>"
    started = time.perf_counter()
    assert wrappers.extract_text(deep, None) == "Deep text\nAfter it"
    assert time.perf_counter() - started < 1
    pages = spark.createDataFrame([(1, "http://deep.example/", deep), (2, "http://deep.example/", deep.replace("Deep", "Other"))], "page_id long, url string, html string")
    assert sorted(r.text for r in wrappers.extract_pages(pages).collect()) == ["Deep text\nAfter it", "Other text\nAfter it"]


def test_grades_of_held_out_documents(spark):
    draw = np.random.default_rng(2)
    words = np.array([f"{a}{b}" for a in "bdfgklmnprst" for b in "aeiou"])

    def text(grade: int) -> str:
        own = draw.choice(words, 40).tolist()
        return " ".join(own + ["vile"] if grade == 0 else [w + "###" for w in own] if grade == 1 else own)

    grades = [n % 3 for n in range(600)]
    docs = spark.createDataFrame([(n, text(g), "x") for n, g in enumerate(grades)] + [(900, None, "x"), (901, "", "x")], "doc_id long, text string, keep string")
    labels = spark.createDataFrame([(n, int(g != 1), int(g == 0)) for n, g in enumerate(grades[:400])] + [(401, None, None)], "doc_id long, quality int, toxic int")
    graded = {r.doc_id: r for r in quality.grade_documents(docs, labels).collect()}
    right = sum(graded[n].keep == (grades[n] == 2) for n in range(400, 600))
    assert len(graded) == 602 and right >= 190
    assert quality.grade_documents(docs, labels.limit(0)).where("NOT keep").count() == 0
