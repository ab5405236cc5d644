"""Main text of web pages by wrapper induction: what the pages of a host have in common frames the article.

Every page is reduced to its outline, the tree of its distinct block elements. The outlines of a host are
aligned with its most frequent one by simple tree matching, so that the same slot is recognised although
some pages have more or fewer elements. Slots whose text is the same on most pages are template; the
element that holds the varying text is where the host keeps its articles, and each page's text is read
from there, without the furniture and template that may stand inside.

Pages are grouped by outline before anything is aligned or joined: the work per host grows with the
number of its different outlines, not with its pages.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.storage import stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(button|select)\b[^>]*+>(?:(?!</?\2\b).)*+</\2\s*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[!?][^>]*>|([^<]+|<)", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split())
#: Elements that close an open one of the same set, unless a container stands between them.
SIBLINGS = (frozenset({"li"}), frozenset({"dt", "dd"}), frozenset({"tr"}), frozenset({"td", "th"}))
CONTAINERS = frozenset("article aside blockquote body div dl footer form header main nav ol section table ul".split())
#: Elements, and words in a class, id or role, that mark what is not the article.
FURNITURE = frozenset("nav aside footer form menu dialog".split())
FURNITURE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice notices popup promo related
    replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Words before which a class says what the element has, not what it is, as in has-comments or no-sidebar.
HAVING = r"(?:^|(?<=\s))(?:has|have|no|with|without)[-_]\S+"
#: Elements of running text. One that is the same on every page, such as a heading, is content if it stands beside text that varies.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd th td pre blockquote figcaption".split())
#: Elements nested deeper belong to the one at this depth; their text stays, and so do the marks of furniture.
MAX_DEPTH = 64
#: Elements that hold the page, whatever their attributes say.
HOLDERS = frozenset("html body main".split())
#: The share of a host's pages that must have the same text in a slot for it to count as template.
CONSTANT = 0.5
#: The least number of different pages that show template inside an article.
TEMPLATE_PAGES = 3


@lru_cache(maxsize=10_000)
def _label(tag: str, attributes: str) -> str:
    """The element's name with its class, id and role words, marked with ! if it is furniture."""
    values = [value.strip("\"'").lower() for _, value in ATTRIBUTE.findall(attributes)]
    words = [w for value in values for w in re.findall(r"[a-z]+", value)]
    being = {w for value in values for w in re.findall(r"[a-z]+", re.sub(HAVING, "", value))}
    furniture = tag in FURNITURE or tag not in HOLDERS and not FURNITURE_WORDS.isdisjoint(being)
    return ("!" if furniture else "") + ".".join([tag, *dict.fromkeys(words)])


def _close_siblings(stack: list[tuple[str, str]], tag: str) -> list[str]:
    """Close what a starting block element ends, and name it: an open paragraph, and the item before it in a list or table."""
    closed = [stack.pop()[0]] if stack and stack[-1][0] == "p" else []
    same = next((names for names in SIBLINGS if tag in names), frozenset())
    for depth in range(len(stack) - 1, -1, -1):
        if stack[depth][0] in same:
            closed += [name for name, _ in stack[depth:]]
            del stack[depth:]
            break
        if not same or stack[depth][0] in CONTAINERS:
            break
    return closed


def _path_of(stack: list[tuple[str, str]], label: str) -> str:
    """The path of an element that starts now."""
    above = stack[-1][1] if stack else ""
    if len(stack) < MAX_DEPTH:
        return f"{above}/{label}"
    return above if "/!" in above or not label.startswith("!") else f"{above}/{label}"


def read_blocks(page: str | None) -> Iterator[tuple[str, str, int]]:
    """The page's blocks in order: path of labels, text with single spaces, characters inside links.

    Open elements may lack their end tag, and end tags their element; both are tolerated.
    """
    stack: list[tuple[str, str]] = []
    still_open: Counter[str] = Counter()
    parts: list[str] = []
    in_link = link_chars = in_title = 0

    def flush() -> Iterator[tuple[str, str, int]]:
        nonlocal link_chars
        text = " ".join(entities.unescape("".join(parts)).split())
        if text and not in_title:
            yield stack[-1][1] if stack else "", text, min(link_chars, len(text))
        parts.clear()
        link_chars = 0

    for match in TOKEN.finditer(page or ""):
        closing, tag, attributes, text = match.groups()[2:]
        if text is not None:
            parts.append(text)
            link_chars += len(text) * in_link
        elif tag is None:
            continue
        elif (tag := tag.lower()) == "a":
            in_link = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
        elif tag == "title" or tag in BLOCKS:
            yield from flush()
            in_title = int(tag == "title" and not closing)
            if tag == "title":
                continue
            if closing:
                while still_open[tag]:
                    name, _ = stack.pop()
                    still_open[name] -= 1
                    if name == tag:
                        break
            else:
                for name in _close_siblings(stack, tag):
                    still_open[name] -= 1
                if tag != "hr":
                    stack.append((tag, _path_of(stack, _label(tag, attributes))))
                    still_open[tag] += 1
    yield from flush()


def _tree(paths: list[str]) -> dict[str, list[str]]:
    """Children by path, in page order, with all elements between the root and the given paths."""
    children: dict[str, list[str]] = defaultdict(list)
    seen = set()
    for path in paths:
        parts = path.split("/")[1:]
        for depth in range(len(parts)):
            parent, child = "/".join(["", *parts[:depth]]) if depth else "", "/".join(["", *parts[:depth + 1]])
            if child not in seen:
                seen.add(child)
                children[parent].append(child)
    return children


def _name(path: str) -> str:
    return path.rpartition("/")[2].lstrip("!").partition(".")[0]


def match_trees(own: list[str], reference: list[str]) -> dict[str, str]:
    """Simple tree matching: the largest order-preserving match of two outlines, own path to reference path."""
    a_tree, b_tree = _tree(own), _tree(reference)
    known: dict[tuple[str, str], tuple[int, list[tuple[str, str]]]] = {}

    def match(a: str, b: str) -> tuple[int, list[tuple[str, str]]]:
        if (a, b) not in known:
            left, right = a_tree.get(a, []), b_tree.get(b, [])
            best = [[(0, [])] * (len(right) + 1) for _ in range(len(left) + 1)]
            for i, x in enumerate(left, 1):
                for j, y in enumerate(right, 1):
                    best[i][j] = max(best[i - 1][j], best[i][j - 1], key=lambda m: m[0])
                    if _name(x) == _name(y):
                        size, pairs = match(x, y)
                        size += 2 + (x.rpartition("/")[2] == y.rpartition("/")[2])  # equal attributes decide between equals
                        if best[i - 1][j - 1][0] + size > best[i][j][0]:
                            best[i][j] = (best[i - 1][j - 1][0] + size, [*best[i - 1][j - 1][1], (x, y), *pairs])
            known[a, b] = best[-1][-1]
        return known[a, b]

    return dict(match("", "")[1])


def _above(path: str) -> list[str]:
    """The path's elements from the root to itself, each as a path."""
    parts = path.split("/")
    return ["/".join(parts[:depth]) for depth in range(2, len(parts) + 1)]


def _article_root(slots: list[tuple[str, int]]) -> str:
    """The element below which furniture is told from the article by its marks; its own and those above it don't count.

    What encloses the headline is not furniture, nor is an article or a form around the text, however it is
    marked. Of these, the one with the most text outside the furniture in it is taken, the outermost of equals.
    """
    held: dict[str, int] = defaultdict(int)
    for path, chars in slots:
        for element in ["", *_above(path)]:
            if "/!" not in path[len(element):]:
                held[element] += chars
    headings = [(path, chars) for path, chars in slots if chars and re.fullmatch("h[1-6]", _name(path))]
    headline = min(headings, key=lambda h: (_name(h[0]), h[0].count("/!"), -h[1], h[0]), default=("", 0))[0]
    around = ["", *_above(headline)]
    if not any(_name(path) in ("article", "main") for path in around):
        around += [path for path in held if _name(path) in ("article", "main", "form") and "/!" not in path.rpartition("/")[0]]
    if not any(held[path] for path in around):
        around = list(held)
    return max(around, key=lambda path: (held[path], -path.count("/"), path), default="")


def article_slot(slots: list[tuple[str, int]]) -> str:
    """The element that holds the article, from (path, characters of varying text outside links).

    The article or main element with the most text, if there is one; else the innermost container that
    encloses all of the text. Furniture doesn't count.
    """
    root = _article_root(slots)
    inside: dict[str, int] = defaultdict(int)
    for path, chars in slots:
        if _within(path, root):
            for element in _above(path):
                if len(element) >= len(root):
                    inside[element] += chars
    named = [path for path in inside if _name(path) in ("article", "main")]
    if named:
        return max(named, key=lambda path: (inside[path], -len(path)))
    whole = sum(chars for path, chars in slots if _within(path, root))
    holding = [path for path, chars in inside.items() if _name(path) in CONTAINERS and chars == whole > 0]
    return max(holding, key=lambda path: (path.count("/"), path), default=root)


def _within(path: str, slot: str) -> bool:
    return (path == slot or path.startswith(f"{slot}/")) and "/!" not in path[len(slot):]


def extract_text(page: str | None, slot: str | None, template: Iterable[str] = ()) -> str:
    """The page's text in the given slot, without that in template paths.

    If nothing is left, template counts as text; if the slot has none either, the slot that the page's own
    text suggests is read.
    """
    blocks = list(read_blocks(page))
    left_out = set(template)
    inside = [(path, text) for path, text, _ in blocks if slot and _within(path, slot)]
    own = [text for path, text in inside if path not in left_out] or [text for _, text in inside]
    if not own:
        slot = article_slot([(path, len(text) - links) for path, text, links in blocks])
        own = [text for path, text, _ in blocks if _within(path, slot)]
    return "\n".join(own)


def _key(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _outline(pages: pd.Series) -> pd.DataFrame:
    rows = []
    for page in pages:
        texts: dict[str, list[str]] = defaultdict(list)
        plain: dict[str, int] = defaultdict(int)
        for path, text, links in read_blocks(page):
            texts[path].append(text)
            plain[path] += len(text) - links
        keys = {path: _key("\n".join(text)) for path, text in texts.items()}
        article = article_slot(list(plain.items()))
        content = _key("\n".join("\n".join(text) for path, text in texts.items() if _within(path, article)))
        rows.append(("\n".join(texts), content, [(path, key, plain[path]) for path, key in keys.items()]))
    return pd.DataFrame(rows, columns=["outline", "content_key", "slots"])


def induce_wrappers(outlined: DataFrame) -> DataFrame:
    """The article's path for each outline of each host, and the template paths in it: host, outline_key, slot, template.

    outlined has one row per page: host, outline_key, outline, content_key, and slots of (path, text_key, chars).
    Pages with one content_key, the hash of what each page alone suggests as its article, are copies: what only
    they share is no template.
    """
    outlines = outlined.groupBy("host", "outline_key").agg(F.first("outline").alias("outline"), F.count("*").alias("pages"))
    outlines = stored(outlines, "page-outlines")
    hosts = outlines.groupBy("host").agg(
        F.sum("pages").alias("host_pages"), F.max(F.struct("pages", "outline_key", "outline"))["outline"].alias("reference"))
    contents = outlined.groupBy("host").agg(F.countDistinct("content_key").alias("host_contents"))

    def align(own: pd.Series, reference: pd.Series) -> pd.Series:
        return pd.Series([list(match_trees(a.split("\n"), b.split("\n")).items()) for a, b in zip(own, reference)], dtype=object)

    def choose(slots: pd.Series) -> pd.DataFrame:
        chosen = []
        for host in slots:
            article = article_slot([(s["slot"], s["chars"]) for s in host])
            flow = {above for s in host if s["chars"] for above in ["", *_above(s["slot"].rpartition("/")[0])]}
            constant = [s["slot"] for s in host if s["template"] and s["slot"].startswith(f"{article}/")]
            chosen.append((article, [slot for slot in constant if _name(slot) not in PROSE or slot.rpartition("/")[0] not in flow]))
        return pd.DataFrame(chosen, columns=["article", "template"])

    aligned = F.pandas_udf(align, "array<struct<path string, slot string>>")
    pairs = stored(outlines.join(hosts, "host").select("host", "outline_key", "host_pages", F.explode(aligned("outline", "reference")).alias("pair"))
                   .select("host", "outline_key", "host_pages", "pair.path", "pair.slot"), "page-alignment")
    texts = (outlined.select("host", "outline_key", "content_key", F.explode("slots").alias("s"))
             .groupBy("host", "outline_key", "s.path", "s.text_key", "content_key").agg(F.count("*").alias("n"), F.sum("s.chars").alias("chars")))
    by_text = (texts.join(pairs, ["host", "outline_key", "path"])
               .groupBy("host", "host_pages", "slot", "text_key", "content_key").agg(F.sum("n").alias("n"), F.sum("chars").alias("chars"))
               .groupBy("host", "host_pages", "slot", "text_key").agg(
                   F.sum("n").alias("n"), F.sum("chars").alias("chars"), F.count("*").alias("contents")))
    varying = F.when((F.col("n") < 2) | (F.col("n") < CONSTANT * F.col("host_pages")), F.col("chars")).otherwise(0)
    slots = by_text.groupBy("host", "slot").agg(F.sum(varying).alias("chars"), F.max("contents").alias("contents")).join(contents, "host")
    template = (F.col("contents") >= TEMPLATE_PAGES) & (F.col("contents") > CONSTANT * F.col("host_contents"))
    slots = stored(slots.select("host", "slot", "chars", template.alias("template")), "page-template")
    listed = slots.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("slot", "chars", "template"))).alias("slots"))
    chosen = stored(listed.select("host", F.pandas_udf(choose, "article string, template array<string>")("slots").alias("c")).select("host", "c.*"), "page-articles")
    inside = chosen.select("host", F.explode("template").alias("slot"), F.lit(True).alias("template"))
    chosen = chosen.select("host", "article")
    own = pairs.join(chosen, "host").join(inside, ["host", "slot"], "left")
    return own.where((F.col("slot") == F.col("article")) | F.col("template")).groupBy("host", "outline_key").agg(
        F.min(F.when(F.col("slot") == F.col("article"), F.col("path"))).alias("slot"),
        F.collect_set(F.when(F.col("template"), F.col("path"))).alias("template"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page (page_id, url, html) with its main text: page_id, url, text.

    A null or empty page has an empty text. Pages without a host in their url are treated as one host.
    Repeated pages give repeated rows; other columns are left out. No rows give no rows.
    """
    address = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)"
    host = F.coalesce(F.lower(F.regexp_extract("url", address, 1)), F.lit(""))
    keyed = pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64(host, "html").alias("page_key"))
    outline = F.pandas_udf(_outline, "outline string, content_key long, slots array<struct<path string, text_key long, chars long>>")
    outlined = stored(keyed.select("host", "page_key", outline("html").alias("o")).select(
        "host", "page_key", F.xxhash64("o.outline").alias("outline_key"), "o.outline", "o.content_key", "o.slots"), "page-slots")
    slots = (outlined.select("host", "outline_key", "page_key").distinct()
             .join(induce_wrappers(outlined), ["host", "outline_key"]).select("page_key", "slot", "template"))

    def extract(htmls: pd.Series, slots: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([extract_text(page, slot, () if template is None else template)
                          for page, slot, template in zip(htmls, slots, templates)], dtype=object)

    return keyed.join(slots, "page_key", "left").select("page_id", "url", F.pandas_udf(extract, "string")("html", "slot", "template").alias("text"))
