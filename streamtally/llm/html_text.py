"""Main text of web pages, by wrappers inferred for each host.

Pages of a host share a template. Their structures are aligned one after the
other into a wrapper, a regular expression without alternatives: where a part is
missing on one side it becomes optional, where it recurs it becomes a repeated
group, and text becomes a slot that counts what pages put there. Slots whose text
is the same on every page belong to the template. A list of like blocks that not
every page has, or not with any block in it, holds what readers or editors add to
articles: comments, teasers. The wrapper then tells which region of the host's
pages holds the article, and what in it is left out.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import reduce
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from streamtally.session import run_folder, ship_package
from streamtally.sources.sinks import child, save_and_reload

#: Elements that structure a page; all others only format text or end a block.
REGIONS = {"html", "head", "body", "main", "article", "section", "div", "nav", "aside", "header", "footer", "form",
           "table", "ul", "ol", "dl", "figure", "details", "dialog", "menu"}
#: Elements whose text never belongs to an article.
FOREIGN = {"head", "nav", "aside", "footer", "form", "menu", "dialog", "script", "style", "noscript", "template", "title",
           "button", "select", "textarea", "iframe", "svg", "object", "canvas"}
#: Words in a class or id that mark a foreign region, unless it holds nearly all text of a host.
FOREIGN_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                 "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
                 "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
                 "subscribe", "toolbar", "widget"}
#: Words that may stand beside those in a compound such as "site-footer"; "with-sidebar" tells of a layout instead.
NAME_PARTS = {"area", "bar", "box", "links", "list", "main", "primary", "secondary", "section", "site", "slot"}
#: Elements that hold the article whatever their names say of the page.
NEVER_FOREIGN = {"html", "body", "main", "article"}
#: Elements inside a line; any other tag ends a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
DIFFERENT_PAGES = 3  # from so many on, text that all pages of a host share is its template
NEARLY_ALL = 0.75    # share of a host's text with which a region is the article, whatever its name
HINT = "!"           # ends the key of an element whose name marks it as foreign
HOSTS_HELD = 2_000  # wrappers held by a task before they are passed on

KEY, FLAG, CHARS, PARTS = range(4)  # a wrapper node: element, "", "?", "+" or "*", text in its slots, inner nodes


def names_foreign(names: str) -> bool:
    """Whether one of the class names or ids, as a whole, marks a foreign region."""
    parts = [set(re.findall(r"[a-z]+", name)) for name in names.split()]
    return any(p & FOREIGN_NAMES and p <= FOREIGN_NAMES | NAME_PARTS for p in parts)


class PageReader(HTMLParser):
    """Reads a page into ``(path, text, element)`` blocks and the structure around them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str | None, str, int]] = []
        self.tree = ["", "", 0, []]
        self.open = [("", self.tree, "", False)]  # tag, node, path, foreign
        self.feed(html)
        self.close()
        texts: dict[tuple[int, str], list[str]] = {}
        for path, text, element in self.blocks:
            if path is not None:
                texts.setdefault((element, path), []).append(text)
        #: Hash, path and length of the text that stands directly in each element.
        self.slots = {e: (hashlib.blake2b(f"{p} {' '.join(words)}".encode("utf-8", "replace"), digest_size=8).hexdigest(),
                          p, sum(map(len, words))) for (e, p), t in texts.items() if (words := "".join(t).split())}

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._add(" ")
        if tag == "body":
            self._leave("head")
        if tag in REGIONS or tag in FOREIGN:
            names = " ".join(v for k, v in attrs if k in ("class", "id") and v).lower()
            above = self.open[-1]
            foreign = above[3] or tag in FOREIGN or (
                tag == "header" and not re.search(r"/(article|main)\b", above[2] or ""))
            hint = HINT if tag not in NEVER_FOREIGN and names_foreign(names) else ""
            node = [".".join([tag, *re.findall(r"[a-z]+", names)[:2]]) + hint, "", 0, []]
            above[1][PARTS].append(node)
            self.open.append((tag, node, None if foreign else f"{above[2]}/{node[KEY]}", foreign))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in FOREIGN:
            self._leave(tag)

    def handle_endtag(self, tag):
        self._leave(tag)
        if tag not in INLINE:
            self._add(" ")

    def handle_data(self, data):
        _, node, path, foreign = self.open[-1]
        if not foreign:
            node[CHARS] += sum(map(len, data.split()))
            self._add(data)

    def _add(self, text: str) -> None:
        _, node, path, _ = self.open[-1]
        self.blocks.append((path, text, id(node)))

    def _leave(self, tag: str) -> None:
        if any(tag == o[0] for o in self.open[1:]):
            while self.open.pop()[0] != tag:
                pass


def merge(a: list, b: list, flag: str = "") -> list:
    """Align two nodes of the same element."""
    return [a[KEY], _flag(a[FLAG] + b[FLAG] + flag), a[CHARS] + b[CHARS], align(a[PARTS], b[PARTS])]


def _flag(marks: str) -> str:
    """One mark for several: "*" is both repeated and optional."""
    many, maybe = set(marks) & {"+", "*"}, set(marks) & {"?", "*"}
    return "*" if many and maybe else "+" if many else "?" if maybe else ""


def align(a: list, b: list) -> list:
    """Align two sequences of nodes: what only one has is optional, what recurs is repeated."""
    a, b = fold(a), fold(b)
    optional = lambda nodes: [[n[KEY], _flag(n[FLAG] + "?"), *n[CHARS:]] for n in nodes]
    out = []
    for same, i, j, k, m in SequenceMatcher(None, [n[KEY] for n in a], [n[KEY] for n in b], autojunk=False).get_opcodes():
        out += [merge(x, y) for x, y in zip(a[i:j], b[k:m])] if same == "equal" else optional(a[i:j]) + optional(b[k:m])
    return fold(out)


def fold(nodes: list) -> list:
    """Merge nodes of one element into a repeated group at the place of the first."""
    found: dict[str, list] = {}
    for n in nodes:
        found[n[KEY]] = merge(found[n[KEY]], n, "+") if n[KEY] in found else n
    return list(found.values())


def folded(node: list) -> list:
    """A page's structure with its repeated elements as groups."""
    return [*node[:PARTS], fold([folded(n) for n in node[PARTS]])]


def host_of(page: PageReader) -> list:
    """What one page tells of its host: wrapper, slots with the same text on all pages, and some different pages."""
    same: dict[str, list] = {}
    for key, path, chars in page.slots.values():
        same[key] = [path, chars + (same[key][1] if key in same else 0)]
    return [folded(page.tree), same, [hashlib.blake2b("".join(sorted(same)).encode(), digest_size=8).hexdigest()]]


def join_hosts(a: list, b: list) -> list:
    """Put together what two groups of pages tell of one host."""
    same = {k: [path, chars + b[1][k][1]] for k, (path, chars) in a[1].items() if k in b[1]}
    return [merge(a[0], b[0]), same, sorted({*a[2], *b[2]})[:DIFFERENT_PAGES]]


def article_region(host: list) -> tuple[str, list[str], list[str]]:
    """The region of a host's articles, the slots in it that belong to the template, and the parts to leave out."""
    wrapper, same, different = host
    known = len(different) >= DIFFERENT_PAGES
    for path, chars in same.values() if known else ():
        node = wrapper
        for key in path.split("/")[1:]:
            node = next(n for n in node[PARTS] if n[KEY] == key)
        node[CHARS] -= chars
    region, left_out = main_region(wrapper)
    return region, sorted(same) if known else [], left_out


def total(node: list) -> int:
    """Characters of text in a node and all within."""
    return node[CHARS] + sum(map(total, node[PARTS]))


def is_addition(node: list) -> bool:
    """Whether a node only lists blocks of one kind, and some pages have none: comments, not parts of the article."""
    if node[CHARS] or len(node[PARTS]) != 1:
        return False
    block = node[PARTS][0]
    return block[FLAG] in ("+", "*") and "*" in _flag(node[FLAG] + block[FLAG]) and re.match(r"(article|div|section)\b", block[KEY]) is not None


def without_additions(node: list, path: str, whole: int, left_out: list[str]) -> list:
    """The node without additions and foreign regions, whose paths are put in ``left_out``."""
    kept = []
    for n in node[PARTS]:
        where = f"{path}/{n[KEY]}"
        if is_addition(n) or n[KEY].endswith(HINT) and total(n) < NEARLY_ALL * whole:
            left_out.append(where)
        else:
            kept.append(without_additions(n, where, whole, left_out))
    return [*node[:PARTS], kept]


def main_region(wrapper: list) -> tuple[str, list[str]]:
    """Path of the region that holds the articles of a host, and the paths in the wrapper to leave out.

    The article or main element with the most text; without one, the smallest
    region that has all text which is neither foreign nor the template's.
    """
    left_out: list[str] = []
    wrapper = without_additions(wrapper, "", total(wrapper), left_out)
    named, stack = [], [("", wrapper)]
    while stack:
        path, node = stack.pop()
        if re.match(r"(article|main)\b", node[KEY]) and total(node):
            named.append((total(node), path))
        else:
            stack += [(f"{path}/{n[KEY]}", n) for n in node[PARTS]]
    if named:
        return max(named)[1], left_out
    path, node = "", wrapper
    while node[PARTS] and total(best := max(node[PARTS], key=total)) == total(node) > 0:
        path, node = f"{path}/{best[KEY]}", best
    return path, left_out


def article(page: PageReader, region: str, template: Iterable[str] = (), left_out: Iterable[str] = ()) -> str:
    """Text of a page in a region without the template's; in the page's own main region if that leaves none."""
    template, out = set(template), tuple(left_out)
    fixed = {element for element, slot in page.slots.items() if slot[0] in template}

    def inside(where: str, slots: set[int], out: tuple[str, ...]) -> str:
        within = lambda p, top: p == top or p.startswith(top + "/")
        paths = {p for p, _, _ in page.blocks if p is not None and within(p, where) and not any(within(p, o) for o in out)}
        return " ".join("".join([t for p, t, e in page.blocks if t == " " or p in paths and e not in slots]).split())

    found = inside(region, fixed, out) or inside(region, set(), out)
    if found:
        return found
    region, out = main_region(folded(page.tree))
    return inside(region, set(), tuple(out))


def _wrappers(pages: Iterable[tuple[str, PageReader]]) -> Iterator[pd.DataFrame]:
    """Fold the structures of a stream of pages by host."""
    held: dict[str, list] = {}
    for host, page in pages:
        held[host] = join_hosts(held[host], host_of(page)) if host in held else host_of(page)
        if len(held) >= HOSTS_HELD:
            yield pd.DataFrame({"host": list(held), "wrapper": [json.dumps(w) for w in held.values()]})
            held = {}
    yield pd.DataFrame({"host": list(held), "wrapper": [json.dumps(w) for w in held.values()]}, dtype=object)


def infer_regions(pages: DataFrame) -> DataFrame:
    """Return ``(host, region, template, left_out)`` for the hosts of ``pages(host, html)``.

    Each task folds its own pages first, so a host with a third of all pages
    sends one wrapper per task; these are merged in two steps.
    """
    def of_pages(batches):
        return _wrappers((h, PageReader(x)) for b in batches for h, x in zip(b["host"], b["html"]) if x)

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        whole = reduce(join_hosts, map(json.loads, rows["wrapper"]))
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [json.dumps(whole)]})

    def region(rows: pd.DataFrame) -> pd.DataFrame:
        where, template, out = article_region(reduce(join_hosts, map(json.loads, rows["wrapper"])))
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "region": [where], "template": [template], "left_out": [out]})

    return (pages.mapInPandas(of_pages, "host string, wrapper string")
            .withColumn("part", F.spark_partition_id() % 64).groupBy("host", "part").applyInPandas(merged, "host string, wrapper string")
            .groupBy("host").applyInPandas(region, "host string, region string, template array<string>, left_out array<string>"))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Append ``text``, the main text of each page, in place of a column of that name.

    Character references are decoded, white space becomes single spaces and
    blocks follow in page order. Null and empty pages give an empty text, repeated
    rows stay repeated, and pages without a url form one host of their own.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    known = pages.select(host.alias("host"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    # As a stored table it has a size that Spark knows: below its threshold the pages stay where they are.
    regions = save_and_reload(spark, infer_regions(known), child(run_folder(spark, "page_regions"), "regions"))
    columns = [c for c in pages.columns if c != "text"]

    @F.pandas_udf("string")
    def text(html: pd.Series, region: pd.Series, template: pd.Series, left_out: pd.Series) -> pd.Series:
        return pd.Series([article(PageReader(h), r, t, o) if h else "" for h, r, t, o in zip(html, region, template, left_out)],
                         dtype=object)

    return (pages.select(F.struct(*columns).alias("page"), host.alias("host")).join(regions, "host", "left")
            .select("page.*", text(f"page.{html_col}", "region", "template", "left_out").alias("text")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = extract_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
