"""Personal data in texts: spans of known shapes, and identifiers found through the words around them.

Known shapes are e-mail addresses, IPv4 addresses, payment card numbers and phone numbers. They are the
seeds of a bootstrap: the two words before a seed, the two after it, a label right before it, and what stands
between the start of its line and it each form a pattern, and a pattern's confidence is the share of all
identifier-like tokens in its place that are known. A single word is a pattern only if it is written as a
label, since an ordinary word says nothing about the number after it. Patterns score instances and instances
score patterns in turn; a token of unknown shape in the place of a high-confidence pattern is then
reported as a span of kind ``context``.

Everything is built-in column functions and joins, so the scan stays in the JVM. Expressions are
written so that each takes time in proportion to the text: no match is tried from inside a longer run
of the same characters, and repeated groups never back off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.session import new_work_path

WORD = "[A-Za-z0-9._%+-]"
LABEL = "[A-Za-z0-9-]"
EMAIL = rf"(?:\G|(?<!{WORD})){WORD}++@{LABEL}++(?:\.{LABEL}++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
#: Whole runs of digits, each at most one space or hyphen from the next, that have 14 to 19 of them.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: A number in two to seven groups of digits, or a token of letters, digits and single joining marks that has a digit.
IDENTIFIER = r"(?<![\p{L}0-9_])[0-9]{2,5}+(?:[ .-][0-9]{2,5}+){1,6}+(?![._@:/+-]?[\p{L}0-9])|(?<![\p{L}0-9_])(?=[\p{L}_-]*+[0-9])[\p{L}0-9](?:[._@:/+-]?[\p{L}0-9])++"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
IP_RANGE = rf"^{OCTET}(?:\.{OCTET}){{3}}$"
KINDS = ("email", "ip", "card", "phone")
CONTEXT = "context"
#: Characters before and after a value in which its patterns are looked for.
NEAR = 80
#: Matches that are folded into one list at a time. A fold copies its list at each step, so lists are kept short.
CHUNK = 2048
#: Patterns by name, as expressions on the text before a value, where a line feed stands before the first line.
BEFORE = {"label": r"(\S+[:=#])\s+\S?$", "words": r"(\S+\s+\S+)\s+\S?$", "line": r"\n\h*+(\S+(?:\h+\S+){0,2})\h+\S?$"}
AFTER = r"^\S?\s+(\S+\s+\S+)"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check: every second from the right doubled, digits summed."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: F.try_to_number(d, F.lit("9")).cast("int"))
    each = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2))
    return F.aggregate(each, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _contexts(before: Column, after: Column) -> Column:
    """The patterns that a value between two texts stands in."""
    near = F.lower(F.right(before, F.lit(NEAR)))
    words = [(name, F.regexp_extract(near, pattern, 1)) for name, pattern in BEFORE.items()]
    words.append(("after", F.regexp_extract(F.lower(F.left(after, F.lit(NEAR))), AFTER, 1)))
    named = [F.when(found != "", F.concat(F.lit(f"{name} "), F.regexp_replace(found, r"\s+", " "))) for name, found in words]
    return F.array_compact(F.array(*named))


def _chunks(items: Column) -> Column:
    """The items in lists of at most CHUNK; one empty list if there are none."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(CHUNK)), lambda first: F.slice(items, first, CHUNK))


def _matches(text: Column, kind: str, rank: int, pattern: str, when: Column, valid) -> Column:
    """Spans of a pattern's matches that are valid, with the patterns that each stands in.

    The pieces between the matches give the positions: a match starts after all pieces and matches before it.
    """
    pieces = F.split(text, pattern, -1)
    found = F.arrays_zip(pieces.alias("piece"), F.slice(pieces, F.lit(2), F.size(pieces)).alias("next"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string,contexts:array<string>>>")

    def step(state: Column, item: Column) -> Column:
        begin = state["end"] + F.length(item["piece"])
        end = begin + F.length(item["value"])
        before = F.concat(F.when(state["end"] == 0, "\n").otherwise(""), item["piece"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        item["value"].alias("value"), _contexts(before, F.coalesce(item["next"], F.lit(""))).alias("contexts"))
        keep = item["value"].isNotNull() & F.coalesce(valid(item["value"]), F.lit(False))
        return F.struct(end.alias("end"), F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def next_chunk(done: Column, chunk: Column) -> Column:
        start = F.struct(F.element_at(done, -1)["end"].alias("end"), none.alias("spans"))
        return F.concat(done, F.array(F.aggregate(chunk, start, step)))

    def fold(matches: Column) -> Column:
        first = F.array(F.struct(F.lit(0).alias("end"), none.alias("spans")))
        return F.aggregate(_chunks(matches), first, next_chunk, lambda done: F.flatten(done["spans"]))

    # As the item of a list, the matches are looked for once and not again for each chunk.
    return F.when(when, F.transform(F.array(found), fold)[0]).otherwise(none)


def _length_between(value: Column, low: int, high: int) -> Column:
    return F.length(_digits(value)).between(low, high)


def find_spans(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its spans of known shape, and its other identifier-like tokens."""
    text = F.col("text")
    read = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
    by_kind = read.select(
        "doc_id",
        _matches(text, "email", 0, EMAIL, F.contains(text, F.lit("@")), lambda v: F.lit(True)).alias("email"),
        _matches(text, "ip", 1, IP, text.rlike(IP), lambda v: v.rlike(IP_RANGE)).alias("ip"),
        _matches(text, "card", 2, CARD, text.rlike(CARD), _luhn).alias("card"),
        _matches(text, "phone", 3, PHONE, F.contains(text, F.lit("+")), lambda v: _length_between(v, 10, 15)).alias("phone"),
        _matches(text, CONTEXT, 4, IDENTIFIER, text.rlike("[0-9]"), lambda v: F.length(v) >= 6).alias("tokens"),
    )
    known = by_kind.select("doc_id", "tokens", F.array_sort(F.concat(*KINDS)).alias("spans"))

    def apart(tokens: Column) -> Column:
        """The tokens of a chunk that overlap no span, each compared with the spans near the chunk."""
        near = F.filter("spans", lambda s: (s["start"] < F.element_at(tokens, -1)["end"]) & (tokens[0]["start"] < s["end"]))
        return F.transform(F.array(near), lambda spans: F.filter(
            tokens, lambda t: ~F.exists(spans, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))))[0]

    chunks = F.filter(_chunks(F.col("tokens")), lambda tokens: F.size(tokens) > 0)
    return known.select("doc_id", "spans", F.flatten(F.transform(chunks, apart)).alias("tokens"))


def score_patterns(places: DataFrame, rounds: int = 2, min_known: int = 3) -> DataFrame:
    """The confidence of each pattern, from places (context, value, known) where identifiers stand.

    A pattern counts only if min_known different known values stand in its place. Its confidence is the
    mean score of the different values there, plus one unknown value. A known value scores 1, another the
    best confidence among its patterns in the round before.
    """
    edges = places.groupBy("context", "value").agg(F.max("known").alias("known"))
    supported = edges.groupBy("context").agg(F.sum(F.col("known").cast("int")).alias("n")).where(F.col("n") >= min_known)
    edges = edges.join(supported.select("context"), "context", "left_semi").withColumn("score", F.col("known").cast("double"))
    for _ in range(rounds):
        patterns = edges.groupBy("context").agg((F.sum("score") / (F.count("*") + 1)).alias("confidence"))
        scores = edges.join(patterns, "context").groupBy("value").agg(F.max("confidence").alias("best"))
        edges = edges.join(scores, "value").select(
            "context", "value", "known", F.when(F.col("known"), 1.0).otherwise(F.col("best")).alias("score"))
    return edges.groupBy("context").agg((F.sum("score") / (F.count("*") + 1)).alias("confidence"))


def find_personal_data(docs: DataFrame, min_confidence: float = 0.75, rounds: int = 2, min_known: int = 3) -> DataFrame:
    """One row per document (doc_id, text): ``spans``, all spans ordered by start and kind.

    A span has start, end (code points, end exclusive), kind and value. A null or empty text has none.
    Rows that share a doc_id must have equal texts; identical rows are searched once each and share the
    context spans. Other columns are left out. No rows give no rows.

    The scan's result (spans, not texts) is written once to the shared folder, since the scoring reads
    it several times.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "personal-data")
    find_spans(docs).write.parquet(path)
    found = spark.read.parquet(path)
    known = found.select("doc_id", F.explode("spans").alias("s")).select(
        F.explode("s.contexts").alias("context"), F.xxhash64("s.value").alias("value"), F.lit(True).alias("known"))
    others = found.select("doc_id", F.explode("tokens").alias("s"))
    unknown = others.select(F.explode("s.contexts").alias("context"), F.xxhash64("s.value").alias("value"), F.lit(False).alias("known"))
    trusted = score_patterns(known.union(unknown), rounds, min_known).where(F.col("confidence") >= min_confidence)
    added = (
        others.withColumn("context", F.explode("s.contexts")).join(trusted.select("context"), "context", "left_semi")
        .groupBy(F.col("doc_id").alias("added_to")).agg(F.collect_set("s").alias("added"))
    )
    spans = F.array_sort(F.concat("spans", F.coalesce("added", F.filter("spans", lambda s: F.lit(False)))))
    return (
        found.join(added, F.col("doc_id") == F.col("added_to"), "left")
        .select("doc_id", F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"], s["value"])).alias("spans"))
    )
