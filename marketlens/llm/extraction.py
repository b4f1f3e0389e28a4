"""Main text of web pages by consensus of the pages of a host.

Every page scores its containers to find the one that holds its running text,
and votes for the article around it, named by a generalised path of tags and
classes.  Pages of one host share a template, so the path with most votes is
where their articles are; each page is then read again along the winning path
of its host, with titles and intros that stand outside the running text.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.texts import read

# Elements that never hold article text.
SKIPPED = frozenset("""head title script style noscript template nav footer aside form button select
textarea iframe svg canvas object audio video map dialog menu""".split())
# Elements that start a new block of text.
BLOCKS = frozenset("""address article blockquote body br caption center dd details div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol option p pre section
summary table tbody td tfoot th thead tr ul aside""".split())
CONTAINERS = frozenset("html body main article section div td center header".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DEEPEST = 200  # containers nested deeper than this belong to the one around them
CLOSES_ITSELF = {"li": "li", "dt": "dt", "dd": "dd", "tr": "tr", "td": "td", "th": "td", "option": "option"}
# Elements that group others; only their ids can mark furniture, as those of headings and text name a topic.
GROUPS = CONTAINERS | frozenset("ul ol dl table fieldset".split())
# Classes, ids and roles that mark page furniture: such a word, alone or with others that only say where, whose or what shape.
_NEAR = r"""site|page|main|user|reader|visitor|primary|secondary|global|top|bottom|left|right|header|lists?|items?|links?|
    buttons?|icons?|bar|box|block|area|section|sections|thread|threads|count|form|posts?|articles?|container|wrapper|wrap|inner|
    slot|unit|widget|policy|\d+"""


def _labels(words: str) -> re.Pattern:
    return re.compile(rf"(?:(?:{_NEAR})[_-]+)*(?:{words})(?:[_-]+(?:{words}|{_NEAR}))*", re.VERBOSE | re.IGNORECASE)


# What is never part of an article, even inside one.
NEVER = _labels("""ads?|advert|adverts|advertisements?|advertising|sponsor|sponsors|sponsored|promos?|promotions?|promoted|
    cookies?|consent|gdpr|notice|notices|alerts?|popup|modal|newsletter|subscribe|comments?|commentlist|disqus|replies|reply|
    respond|responses|discussion|nav|navs|navbar|navigation|menus?|menubar|breadcrumbs?|footer|masthead|login|pagination|
    pager|hidden""")
# What is furniture unless the whole article stands in it, as in a page-wide container "related-sidebar".
AROUND = _labels("""banners?|sidebars?|side-bar|related|recommended|recommendations?|share|sharing|social|widgets?|toolbar|
    search|complementary|contentinfo""")
HIDDEN = re.compile(r"""(?:^|[\s"'])hidden(?=[\s=/]|$)|style\s*=\s*["']?[^"'>]*display\s*:\s*none""", re.IGNORECASE)

# A comment, a declaration, or the start of a tag.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)", re.DOTALL)
TAG_STOP = re.compile("[>\"']")
LABELS = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Elements whose content is not markup.
RAW = {tag: re.compile(rf"</{tag}\b", re.IGNORECASE)
       for tag in ("script", "style", "textarea", "title", "iframe", "noscript")}


class PageText:
    """Blocks of text outside page furniture, each with the path of its containers.

    An element that only its labels mark as furniture is kept if the article or
    main element stands in it, or else, on a page without either, its first
    heading.  Adverts, notices, menus and readers' comments never are.
    """

    def __init__(self) -> None:
        # Tag, path, whether its text is skipped, numbers of the elements around it that are labelled as furniture.
        self.open: list[tuple[str, str, bool, tuple[int, ...]]] = [("", "", False, ())]
        self.labelled = 0
        self.holders: dict[str, set[int]] = {}  # labelled elements around an article, main element or heading
        self.links = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[str, str, int, tuple[int, ...]]] = []  # path, text, characters in links, labelled

    def read(self, html: str) -> list[tuple[str, str, int]]:
        at, last_quote = 0, {quote: html.rfind(quote) for quote in "\"'"}

        def tag_end(at: int) -> int:
            """Behind the next ``>`` outside quotes; a quote that is never closed is an ordinary character."""
            while stop := TAG_STOP.search(html, at):
                at = stop.end()
                if stop[0] == ">":
                    return at
                if at <= last_quote[stop[0]]:
                    at = html.index(stop[0], at) + 1
            return len(html)

        while tag := MARKUP.search(html, at):
            if tag.start() > at:
                self.add_text(html[at:tag.start()])
            at = tag.end()
            if name := tag[2] and tag[2].lower():
                at = tag_end(at)
                if tag[1]:
                    self.end_tag(name)
                else:
                    self.start_tag(name, html[tag.end():at].removesuffix(">"))
                    if name in RAW:
                        end = RAW[name].search(html, at)
                        at = end.start() if end else len(html)
        self.add_text(html[at:])
        self.end_block()
        kept = next((self.holders[tag] for tag in ("article", "main", "h1") if tag in self.holders), set())
        return [(path, text, linked) for path, text, linked, around in self.blocks if kept.issuperset(around)]

    def end_block(self) -> None:
        if self.parts:
            text = " ".join(unescape("".join(self.parts)).split())
            if text:
                self.blocks.append((self.open[-1][1], text, self.linked, self.open[-1][3]))
            self.parts, self.linked = [], 0

    def pop_to(self, tag: str, stop: frozenset[str]) -> None:
        """Close the nearest open ``tag`` unless an element of ``stop`` is in between."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self.links -= sum(x[0] == "a" for x in self.open[at:])
                del self.open[at:]
                return
            if self.open[at][0] in stop:
                return

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.end_block()
            if tag not in EMPTY:
                self.pop_to("p", CONTAINERS)
        if tag in CLOSES_ITSELF:
            self.pop_to(CLOSES_ITSELF[tag], frozenset(("ul", "ol", "dl", "table", "select")))
        if tag in EMPTY:
            return
        _, path, skipped, around = self.open[-1]
        named = {k.lower(): a or b or c for k, a, b, c in LABELS.findall(attributes)} if attributes else {}
        if tag in CONTAINERS and len(self.open) < DEEPEST:
            classes = sorted(set(re.sub(r"\d+", "", named.get("class", "")).lower().split()))
            path = f"{path}>{'.'.join([tag, *classes])}"
        whole_page = tag in ("html", "body", "main", "article")
        page_header = tag == "header" and not any(x[0] in ("article", "main") for x in self.open)
        labels = " ".join(v for k, v in named.items() if k != "id" or tag in GROUPS).split()
        never = (bool(attributes) and HIDDEN.search(attributes) is not None
                 or not whole_page and any(map(NEVER.fullmatch, labels)))
        if not whole_page and any(map(AROUND.fullmatch, labels)):
            if tag in BLOCKS:
                around = (*around, self.labelled)
                self.labelled += 1
            else:
                never = True
        skipped = skipped or never or tag in SKIPPED or page_header
        if tag in ("article", "main", "h1") and not skipped:
            self.holders.setdefault(tag, set(around))
        self.open.append((tag, path, skipped, around))
        self.links += tag == "a"

    def end_tag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.pop_to(tag, CONTAINERS if tag not in CONTAINERS else frozenset())

    def add_text(self, data: str) -> None:
        if data and not self.open[-1][2]:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def running_text(text: str, linked: int) -> int:
    """Characters of a block that count as running text."""
    return max(0, len(text) - 2 * linked)


def page_blocks(html: str | None) -> list[tuple[str, str, int]]:
    return PageText().read(html or "")


def main_container(blocks: list[tuple[str, str, int]], share: float = 0.8) -> tuple[str, int]:
    """The deepest container path with ``share`` of the page's running text, and its characters."""
    inside: dict[str, int] = {}
    for path, text, linked in blocks:
        score = running_text(text, linked)
        while path:
            inside[path] = inside.get(path, 0) + score
            path = path.rpartition(">")[0]
    most = max(inside.values(), default=0)
    good = [p for p, score in inside.items() if score >= share * most and score]
    best = max(good, key=lambda p: (p.count(">"), inside[p], p), default="")
    return best, inside.get(best, 0)


def content_root(path: str) -> str:
    """The outermost article or main element on a path, else the body; empty for the whole page."""
    steps = path.split(">")
    tags = [step.partition(".")[0] for step in steps]
    for roots in (("article", "main"), ("body",)):
        if found := [at for at, tag in enumerate(tags) if tag in roots]:
            return ">".join(steps[:found[0] + 1])
    return ""


def text_along(blocks: list[tuple[str, str, int]], path: str | None) -> str:
    """All blocks inside containers of that path, or of the page's own content root if it has none."""
    for way in (path, content_root(main_container(blocks)[0])):
        if way and (some := [t for p, t, _ in blocks if p == way or p.startswith(way + ">")]):
            return " ".join(some)
    return " ".join(t for _, t, _ in blocks)


@F.arrow_udf(T.StructType([T.StructField("path", T.StringType()), T.StructField("chars", T.LongType())]))
def vote(html: pa.Array) -> pa.Array:
    votes = [main_container(page_blocks(h)) for h in html.to_pylist()]
    return pa.StructArray.from_arrays([pa.array([content_root(p) for p, _ in votes], pa.string()),
                                       pa.array([n for _, n in votes], pa.int64())], ["path", "chars"])


@F.arrow_udf(T.StringType())
def text_of(html: pa.Array, path: pa.Array) -> pa.Array:
    return pa.array([text_along(page_blocks(h), p)
                     for h, p in zip(html.to_pylist(), path.to_pylist())], pa.string())


def extract_main_text(pages: DataFrame, *, url: str = "url", html: str = "html",
                      into: str = "text", parts: int = 16) -> DataFrame:
    """Replace column ``html`` by the page's main text in ``into``.

    Votes are summed per host and path before anything is compared, and one
    path per host goes back to the pages, in ``parts`` copies, so that the pages
    of a large host are spread over as many tasks.  A page whose host has no winner on
    it (or no host at all) uses its own content root; a NULL or empty page,
    or one without text, gives an empty text.  Repeated rows stay repeated.  An
    input column already named ``into`` is replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")),
                                    r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.withColumn("_host", host).withColumn("_part", F.pmod(F.xxhash64(url, html), F.lit(parts)))
    winners = (pages.select("_host", vote(F.col(html)).alias("_v")).where("_v.path <> '' AND _host <> ''")
               .groupBy("_host", "_v.path").agg(F.count(F.lit(1)).alias("_n"), F.sum("_v.chars").alias("_chars"))
               .groupBy("_host").agg(F.max_by("path", F.struct("_n", "_chars", "path")).alias("_path"))
               .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))))
    return (pages.join(winners, ["_host", "_part"], "left").withColumn("_text", text_of(F.col(html), F.col("_path")))
            .drop(html, into, "_host", "_part", "_path").withColumnRenamed("_text", into))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
