"""Extracts the main text of web pages with the help of their site's other pages.

The pages of a host are merged into one style tree, whose nodes are the paths of tag
names and classes. A node whose layout and content hardly vary over the host's pages
has a low entropy-based importance: it is a menu, notice or footer, and its branch is
removed from every page. Branches whose tag or class names such a purpose go as well,
which also serves hosts with few pages.
"""

from __future__ import annotations

import functools
import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cartledger.llm.url_filter import url_host_and_path
from cartledger.session import materialize

LEAST_PAGES = 5  # of a host that must have a node before its importance counts
LEAST_IMPORTANCE = 0.3
LEAST_IN_ARTICLE = 0.1

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript template iframe xmp noembed noframes".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr img".split())
NOISE_TAGS = set("nav footer aside form button select option svg menu dialog object canvas audio video "
                 "datalist".split())
ARTICLE_TAGS = {"article", "main"}
KEPT_TAGS = {"html", "body", *ARTICLE_TAGS}
NOISE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "menu"}
NOISE_WORDS = set("ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar "
                  "menu nav navbar navigation breadcrumb breadcrumbs footer cookie cookies consent notice popup modal "
                  "newsletter subscribe share sharing social comment comments disqus replies related recommended widget "
                  "copyright pagination pager toolbar login signup".split())
# Words that may stand beside them in a name, as in cookie-bar; other words make it a subject.
PLACE_WORDS = set("area bar block bottom box button buttons center column container content form group header inner item "
                  "items left link links list main outer panel primary right secondary section site slot top unit wrap "
                  "wrapper".split())
# The id of these is a target for links and often made from their own text.
TEXT_TAGS = set("a h1 h2 h3 h4 h5 h6 p".split())
# A start tag closes these open elements first.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
P_ENDS = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
             "main nav ol p pre section table ul".split())

_TAG = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_PARTS = re.compile(r"[-_\d]+")
_DIGITS = re.compile(r"\d+")


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(text)} if text.strip() else {}


@functools.lru_cache(maxsize=10_000)
def names_noise(names: str) -> bool:
    """Whether one of the names, split at hyphens, says noise and nothing but its place."""
    parts = ([part for part in _PARTS.split(name) if part] for name in names.lower().split())
    return any(not NOISE_WORDS.isdisjoint(p) and NOISE_WORDS.union(PLACE_WORDS).issuperset(p) for p in parts)


def _named_noise(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if tag in NOISE_TAGS or tag == "header" and not in_article:
        return True
    if tag in KEPT_TAGS or not attributes:
        return False
    return ("hidden" in attributes or "display:none" in attributes.get("style", "").replace(" ", "")
            or attributes.get("role", "").lower() in NOISE_ROLES or names_noise(attributes.get("class", ""))
            or tag not in TEXT_TAGS and names_noise(attributes.get("id", "")))


def page_runs(page: str | None):
    """Yield (path, text, layout) for each run of text outside branches named as noise.

    ``path`` holds the style-tree nodes above the run, as (hash, in article); a start of
    a block comes as a run of one space. ``layout`` is the tag that just began, or None.
    """
    page = page or ""
    stack: list[tuple[str, int, bool, bool]] = []  # tag, node, in article, noise
    at, size = 0, len(page)
    while at < size:
        match = _TAG.search(page, at)
        end = match.start() if match else size
        if end > at and not (stack and stack[-1][3]):
            yield stack, html.unescape(page[at:end]), None
        if not match:
            break
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        if match[1] or match[4]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag in RAW:
            close = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = close.end() if close else size
        else:
            shut = CLOSES.get(tag, set()) | ({"p"} if tag in P_ENDS else set())
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] in shut:
                    del stack[k:]
                    break
                if stack[k][0] not in INLINE and stack[k][0] not in shut:
                    break
            if tag not in VOID:
                attributes = _attributes(match[3] or match[6] or "")
                _, above, in_article, noise = stack[-1] if stack else ("", 0, False, False)
                noise = noise or _named_noise(tag, attributes, in_article)
                node = above if tag in INLINE else xxh3_64_intdigest(
                    f"{above}>{tag}.{_DIGITS.sub('', attributes.get('class', ''))}") >> 1
                stack.append((tag, node, in_article or tag in ARTICLE_TAGS, noise))
                if not noise and tag not in INLINE:
                    yield stack, "", tag
        if tag not in INLINE:
            yield stack, " ", None


def style_nodes(page: str | None) -> tuple[int, dict[int, tuple[bool, int, int]]]:
    """Hash of the text outside branches named as noise, and the nodes that have some of it.

    Of each node: whether it is in an article, content hash, layout hash. Nodes that hold
    a whole page or article are left out, as they are never removed.
    """
    nodes: dict[int, list] = {}
    parts = []
    for stack, text, tag in page_runs(page):
        parts.append(text)
        text = " ".join(text.split())
        value = xxh3_64_intdigest(text or f"<{tag}>") if text or tag else 0
        above = None
        if value:
            for name, node, in_article, _ in stack:
                if node != above and name not in KEPT_TAGS:
                    entry = nodes.setdefault(node, [in_article, 0, 0])
                    entry[1 if text else 2] = (entry[1 if text else 2] * 31 + value) & (2 ** 63 - 1)
                above = node
    whole = xxh3_64_intdigest(" ".join("".join(parts).split())) >> 1
    return whole, {k: tuple(v) for k, v in nodes.items() if v[1]}


def main_text(page: str | None, unimportant: set[int]) -> str:
    """Text of a page without the branches below unimportant nodes."""
    return " ".join("".join(
        text for stack, text, _ in page_runs(page)
        if text == " " or not any(s[1] in unimportant for s in stack)).split())


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """Per host the style-tree nodes to remove: host and nodes.

    Importance is the mean entropy of the node's features over the pages that have it, as a
    share of the highest possible: 0 where all pages show the same, 1 where each differs. Content and layout count
    alike, but layout can only save a branch, as equal layouts are common in articles. Pages
    with equal text outside branches named as noise count once, whatever else differs.
    """
    def describe(batches):
        for batch in batches:
            rows = [(host, page, node, *features) for host, (page, nodes) in zip(
                batch.column("host").to_pylist(), (style_nodes(t.as_py()) for t in batch.column("html")))
                for node, features in nodes.items()]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*rows)],
                    names=["host", "page", "node", "in_article", "content", "layout"])

    rows = pages.select("host", "html").mapInArrow(
        describe, "host string, page bigint, node bigint, in_article boolean, content bigint, layout bigint")
    once = rows.groupBy("host", "page", "node", "in_article").agg(
        F.min("content").alias("content"), F.min("layout").alias("layout"))
    # A node has one of few layouts and as many contents as pages; both are counted in one pass.
    features = once.select("host", "node", "in_article",
                           F.posexplode(F.array("content", "layout")).alias("kind", "value"))
    kinds = features.groupBy("host", "node", "in_article", "kind", "value").agg(F.count("*").alias("k"))

    def common(kind):
        return F.sum(F.when(F.col("kind") == kind, F.col("k") * F.log("k")).otherwise(0.0))

    shares = kinds.groupBy("host", "node", "in_article").agg(
        F.sum(F.when(F.col("kind") == 0, F.col("k")).otherwise(0)).alias("m"),
        common(0).alias("content"), common(1).alias("layout"))
    both = F.least("content", (F.col("content") + F.col("layout")) / 2)
    importance = 1 - both / (F.col("m") * F.log("m"))
    least = F.when(F.col("in_article"), LEAST_IN_ARTICLE).otherwise(LEAST_IMPORTANCE)
    return shares.where((F.col("m") >= LEAST_PAGES) & (importance < least)).groupBy("host").agg(
        F.collect_set("node").alias("nodes"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page (page_id, url, html).

    Returns page_id, url, text and n_chars. White space becomes one space; blocks follow
    each other in page order. NULL or empty html gives an empty text. Repeated rows are
    extracted each. Pages without a host form a site of their own.
    """
    rows = pages.select("page_id", "url", "html", url_host_and_path(F.col("url"))[0].alias("host"))
    # Stored, the nodes are broadcast where they are few; else a hot host's pages can be split.
    nodes = materialize(unimportant_nodes(rows), "style-nodes")
    joined = rows.join(nodes, "host", "left").select("page_id", "url", "html", "nodes")
    id_type = pages.schema["page_id"].dataType.simpleString()

    def extract(batches):
        for batch in batches:
            texts = [main_text(page.as_py(), set(nodes or ())) for page, nodes in zip(
                batch.column("html"), batch.column("nodes").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(list(map(len, texts)), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return joined.mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars bigint")
