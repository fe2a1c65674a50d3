"""Extract the article from web pages with the help of the site they come from.

Pages of one host share a layout. Their element trees are merged into one style tree: a node is
a path of tags and classes, and it counts the pages that have it, the layouts of its children
and the texts it holds. A node that looks and reads the same on every page has no entropy and
so no importance; one that differs from page to page has much. What a tag or class says about
itself (``nav``, ``article``, ``class="ad"``) bounds the importance, and the measured entropy
places the node within those bounds. Branches below ``NOISE`` are cut from each page.

The trees are counted with grouped sums over all pages; a page then meets only the importances
of its own site.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.tables import read, stored

#: Nodes of lower importance are cut.
NOISE = 0.3
#: Share of a node's importance that comes from its texts; the rest comes from its layout.
TEXT_SHARE = 0.7
#: A node counts as repeated only as far as it has been seen on more pages than this.
FEW_PAGES = 4

#: Lowest and highest importance of text by what its surroundings say about themselves.
ARTICLE, UNDECLARED, BOILERPLATE = (0.5, 1.0), (0.0, 1.0), (0.0, 0.25)

#: Elements that begin a new block of text; all others run on inside one.
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav object ol optgroup option p pre "
    "search section select summary svg table tbody td template tfoot th thead tr ul".split()
)
VOID = {"hr"}
#: Elements whose content is no markup, up to their own end tag.
RAW = set("iframe noembed noframes noscript script style textarea title xmp".split())
BOILERPLATE_TAGS = set("aside button dialog footer form head menu nav object search select svg template".split())
#: Words in a class, id or role that mark what is not the article.
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising alert breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo promoted recommended related respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar widget".split()
)
#: These mark a page's head, but inside an article its own title.
HEADERS = {"banner", "header"}
#: Start tags that end an element left open, and the elements beyond which they don't reach.
ENDS = {
    **dict.fromkeys(("li",), ({"li"}, {"ul", "ol", "menu", "dir"})),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    **dict.fromkeys(("tr", "tbody", "thead", "tfoot"), ({"tr"}, {"table"})),
    **dict.fromkeys(("option", "optgroup"), ({"option"}, {"select"})),
    **dict.fromkeys(("article", "main"), ({"nav", "header"}, set())),
}

#: A comment, a declaration or a tag. What isn't closed reaches to the end, so scans stay linear.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(?:>|\Z)""", re.S
)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
DIGITS = re.compile(r"\d+")


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


@lru_cache(50_000)
def child(parent: int, tag: str, names: str) -> int:
    """The node of a child element: its path of tags and classes, numbers left out."""
    return digest(f"{parent} {tag} {DIGITS.sub('', names)}")


@lru_cache(1000)
def end_of(tag: str) -> re.Pattern:
    return re.compile(f"</{re.escape(tag)}(?![^\\s/>])", re.I)


def bounds(tag: str, names: str, around: tuple) -> tuple:
    """What an element's own tag and names say about its text, given what is around it."""
    if around is BOILERPLATE or tag in BOILERPLATE_TAGS:
        return BOILERPLATE
    if tag in ("html", "body"):
        return around
    said = {w.lower() for w in WORDS.findall(names)}
    if said & BOILERPLATE_WORDS or (around is not ARTICLE and (tag == "header" or said & HEADERS)):
        return BOILERPLATE
    return ARTICLE if tag in ("article", "main") else around


class Page:
    """The blocks of a page in order, each with its node and bounds, and the layout of all nodes."""

    def __init__(self, html: str):
        self.blocks: list[tuple[int, tuple, str]] = []
        self.layouts: dict[int, list[int]] = defaultdict(list)
        self.open: list[tuple[str, int, tuple]] = [("", 0, UNDECLARED)]
        self.counts: Counter[str] = Counter()
        self.text: list[str] = []
        self._read(html)
        self._end_block()
        if any(around is ARTICLE for _, around, _ in self.blocks):
            self.blocks = [(n, BOILERPLATE if around is UNDECLARED else around, t) for n, around, t in self.blocks]

    def _read(self, html: str) -> None:
        at = 0
        while found := MARKUP.search(html, at):
            self.text.append(html[at : found.start()])
            at = found.end()
            closing, tag, attributes = found.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if tag in RAW and not closing:
                end = end_of(tag).search(html, at)
                at = end.start() if end else len(html)
            elif tag == "br":
                self.text.append(" ")
            elif tag in BLOCKS:
                self._end_block()
                if closing:
                    self._close({tag})
                else:
                    self._start(tag, " ".join("".join(n) for n in NAMES.findall(attributes)))
        self.text.append(html[at:])

    def _end_block(self) -> None:
        if self.text:
            text = " ".join(unescape("".join(self.text)).split())
            self.text = []
            if text:
                self.blocks.append((*self.open[-1][1:], text))

    def _start(self, tag: str, names: str) -> None:
        if self.open[-1][0] == "p":
            self._close({"p"})
        if tag in ENDS:
            self._close(*ENDS[tag])
        _, parent, around = self.open[-1]
        node = child(parent, tag, names)
        self.layouts[parent].append(node)
        self.layouts[node].append(0)
        if tag not in VOID:
            self.open.append((tag, node, bounds(tag, names, around)))
            self.counts[tag] += 1

    def _close(self, tags: set[str], barrier: set[str] = frozenset()) -> None:
        """End the innermost open element of ``tags`` and all inside it."""
        if not any(self.counts[t] for t in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in barrier:
                return
            if self.open[i][0] in tags:
                self.counts.subtract(t for t, *_ in self.open[i:])
                del self.open[i:]
                return


def site(url: Column) -> Column:
    """The host of an address; pages without one make up one site."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/]*//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def style_trees(pages: DataFrame) -> DataFrame:
    """``site`` and a map ``importances`` from each node that several pages have to its importance.

    Every page names its nodes' layouts and distinct texts once; these are counted by site, node
    and value, so a site with a third of all pages is summed up before it moves. A map grows with
    the layouts of a site, not with its pages."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for i, (host, html) in enumerate(zip(batch.column("site").to_pylist(), batch.column("html").to_pylist())):
                page = Page(html or "")
                rows.update((i, host, node, False, digest(str(seen))) for node, seen in page.layouts.items())
                rows.update((i, host, node, True, digest(DIGITS.sub("", text))) for node, _, text in page.blocks)
            columns = list(zip(*rows))[1:] or [()] * 4
            types = (pa.string(), pa.int64(), pa.bool_(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["site", "node", "is_text", "value"])

    values = (
        pages.select("site", "html")
        .mapInArrow(features, "site string, node bigint, is_text boolean, value bigint")
        .groupBy("site", "node", "is_text", "value")
        .agg(F.count(F.lit(1)).alias("pages"))
    )
    n, is_text = F.col("pages"), F.col("is_text")
    nodes = values.groupBy("site", "node").agg(
        F.sum(F.when(~is_text, n)).alias("m"),
        F.sum(F.when(~is_text, n * F.log(n))).alias("same_layout"),
        F.count_if(is_text).alias("texts"),
        F.sum(F.when(is_text, F.log(n))).alias("same_text"),
    )
    m, log_m = F.col("m"), F.log("m")
    layout = 1 - F.col("same_layout") / (m * log_m)
    text = 1 - F.col("same_text") / (F.col("texts") * log_m)
    measured = F.when(F.col("texts") > 0, (1 - TEXT_SHARE) * layout + TEXT_SHARE * text).otherwise(layout)
    importance = 1 - (1 - measured) * m / (m + FEW_PAGES)
    return (
        nodes.where("m > 1")
        .groupBy("site")
        .agg(F.map_from_entries(F.collect_list(F.struct("node", importance.cast("float").alias("importance")))).alias("importances"))
    )


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the ``text`` of the article and its mean ``importance`` for every row.

    Blocks keep their order, one per line; white space inside one becomes a single space. Where a
    page marks its article, text outside it is boilerplate; other pages keep what their site
    doesn't repeat. Null and empty pages have an empty text and no importance. Repeated rows are
    pages like others, pages without an address make up one site, an empty table gives an empty
    result, and other columns are left aside. Malformed markup is read to its end."""
    pages = pages.select("page_id", "url", "html", site(F.col("url")).alias("site"))
    trees = stored(style_trees(pages), "style-trees")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, means = [], []
            for html, known in zip(batch.column("html").to_pylist(), batch.column("importances")):
                measured = dict(known.as_py() or ())
                kept = []
                for node, (low, high), text in Page(html or "").blocks:
                    importance = low + (high - low) * measured.get(node, 1.0)
                    if importance >= NOISE:
                        kept.append((text, importance))
                texts.append("\n".join(t for t, _ in kept))
                means.append(sum(i for _, i in kept) / len(kept) if kept else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(means, pa.float64())],
                ["page_id", "url", "text", "importance"],
            )

    types = dict(pages.dtypes)
    return (
        pages.join(trees, "site", "left")
        .select("page_id", "url", "html", "importances")
        .mapInArrow(extract, f"page_id {types['page_id']}, url {types['url']}, text string, importance double")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all web pages."""
    found = main_text(read(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"), "importance")
