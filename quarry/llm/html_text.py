"""Main text of web pages, from the template that a host's pages share."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import checkpointed
from quarry.llm.url_rules import url_host

#: Markup, with what is never text taken whole; any other ``<`` is text.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Pages of one host that meet their template in a task.
PART_PAGES = 1000
#: Elements that hold blocks of text.
CONTAINERS = frozenset("html body main article section div td center".split())
#: Other elements that begin a new block of text.
BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th caption blockquote pre hr figure figcaption "
    "address details summary fieldset legend hgroup".split())
#: Elements that are never part of an article.
OUTSIDE = frozenset("head nav footer aside form button menu dialog".split())
#: Words that name elements which are never part of an article.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice notices gdpr "
    "menu nav navbar navigation breadcrumb breadcrumbs sidebar comment comments reply replies respond disqus share "
    "sharing social related recommended newsletter subscribe subscription popup modal overlay footer login search "
    "complementary contentinfo alert pagination pager toolbar masthead widget".split())
#: Words that may stand beside those in a name, as in ``site-footer`` or ``comment-list``; any other, as in ``market-share``, is a topic.
PLAIN_NAMES = frozenset(
    "site page post entry article blog main global user reader top bottom left right header body content inner outer wrapper "
    "wrap container box block area section region list item items thread group row col column bar link links button "
    "buttons icons form text title heading primary secondary mobile desktop sticky fixed small large".split())
#: Elements whose id often comes from a title.
TITLED = frozenset("h1 h2 h3 h4 h5 h6 section article".split())
#: Elements that a following one of their kind ends. Any new block ends a paragraph.
SELF_ENDING = frozenset("p li dt dd tr td th".split())


def is_outside(name: str) -> bool:
    """Whether a class, id or role names something that is never part of an article."""
    words = [w for w in re.split(r"[^a-z]+", name.lower()) if w]
    return not OUTSIDE_NAMES.isdisjoint(words) and all(w in OUTSIDE_NAMES or w in PLAIN_NAMES for w in words)


def blocks(html: str) -> Iterator[tuple[str, tuple[str, ...], str]]:
    """The page's elements and its texts outside menus, adverts and the like, in order.

    An element that begins is ``("", path, tag)``; a block of text is
    ``(text, path, "")``. The path names the open containers around it, each
    with its classes, digits left out. End tags may be missing.
    """
    stack: list[tuple[str, str, bool]] = []
    text: list[str] = []
    at, hidden, path = 0, False, ()

    def flushed() -> Iterator[tuple[str, tuple[str, ...], str]]:
        if joined := " ".join(unescape("".join(text)).split()):
            yield joined, path, ""
        text.clear()

    for found in _MARKUP.finditer(html):
        if not hidden:
            text.append(html[at:found.start()])
        at = found.end()
        tag = (found[3] or found[6] or "").lower()
        if not tag:
            continue
        ends, attributes = found[2] or found[5], found[4] or found[7] or ""
        if tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            yield from flushed()
            if not ends and not hidden:
                yield "", path, tag
        if tag in BLOCKS or tag in CONTAINERS or tag in OUTSIDE or tag == "header":
            if not ends and stack and (stack[-1][0] == "p" or stack[-1][0] == tag and tag in SELF_ENDING):
                yield from flushed()
                stack.pop()
                hidden = any(o for _, _, o in stack)
            given = [] if ends else [(kind.lower(), name) for kind, a, b, c in _NAMES.findall(attributes) for name in (a or b or c).split()]
            outside = tag in OUTSIDE or tag == "header" and not any(t in ("article", "main") for t, _, _ in stack) or (
                tag not in ("html", "body", "main", "article")
                and any(is_outside(name) for kind, name in given if kind != "id" or tag not in TITLED))
            if tag in BLOCKS and not outside and not any(t == tag for t, _, _ in stack):
                continue
            yield from flushed()
            if ends:
                depth = max((i for i, (t, _, _) in enumerate(stack) if t == tag), default=len(stack))
                del stack[depth:]
            else:
                classes = [re.sub(r"[\d/]+", "", name.lower()) for kind, name in given if kind == "class"]
                stack.append((tag, ".".join([tag, *classes]), outside))
            hidden = any(o for _, _, o in stack)
            path = tuple(name for t, name, _ in stack if t in CONTAINERS)
            if not ends and not hidden and tag in CONTAINERS:
                yield "", path, tag
    if not hidden:
        text.append(html[at:])
    yield from flushed()


COUNTS = "pages long, times long, vector long, chars long, least_outside long, most_outside long"


def _occurrences(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per host and element: pages, occurrences, a fingerprint of the occurrences on each page, and characters.

    The last two counts are the least and the largest fingerprint of the text
    outside the element, over the pages that have it.
    """
    totals: dict[tuple[str, str, int], list[int]] = {}

    def out() -> pd.DataFrame:
        rows = [(*key, *values) for key, values in totals.items()]
        totals.clear()
        return pd.DataFrame(rows, columns=["host", "element", "depth", *COUNTS.replace(" long", "").split(", ")])

    for frame in frames:
        for host, mark, html in zip(frame.host, frame.mark, frame.html):
            times: dict[tuple[str, int], int] = defaultdict(int)
            chars: dict[tuple[str, int], int] = defaultdict(int)
            prints: dict[tuple[str, int], int] = defaultdict(int)
            for text, path, tag in blocks(html or ""):
                if not text:
                    name = path if tag in CONTAINERS else (*path, "<" + tag)
                    times["/".join(name), len(path) if tag in CONTAINERS else 0] += 1
                    continue
                own = (len(text) << 32) + crc32(text.encode("utf-8", "surrogatepass"))
                for depth in range(len(path) + 1):
                    chars["/".join(path[:depth]), depth] += len(text)
                    prints["/".join(path[:depth]), depth] += own
            times["", 0] = 1
            for key, n in times.items():
                outside = (prints["", 0] - prints.get(key, 0)) % (1 << 61)
                total = totals.setdefault((host, *key), [0, 0, 0, 0, outside, outside])
                total[:4] = total[0] + 1, total[1] + n, (total[2] + mark * n) % (1 << 61), total[3] + chars.get(key, 0)
                total[4:] = min(total[4], outside), max(total[5], outside)
            if len(totals) > 100_000:
                yield out()
    if totals:
        yield out()


def host_templates(pages: DataFrame, least_share: float = 0.6) -> DataFrame:
    """``host``, ``main``, the path of the element that holds the articles of its pages, and their number, ``pages``.

    ``pages`` has ``host``, ``mark`` (a random number) and ``html``. Elements
    that stand equally often on every page are one class: the sum of the pages'
    marks times the occurrences is the same for them, and it adds up across
    tasks. Classes of several elements that stand once a page, on half of the
    host's pages or more, are its template.

    Nested in each other, they leave slots. The article's is the deepest one
    outside which the pages have the same text or none, so titles, leads and
    sections beside an inner element stay. The outermost ``article`` or ``main``
    with ``least_share`` of the text is one too, whatever stands around it.
    """
    found = (
        pages.mapInPandas(_occurrences, f"host string, element string, depth int, {COUNTS}")
        .groupBy("host", "element", "depth").agg(
            F.sum("pages").alias("pages"), F.sum("times").alias("times"), F.sum("chars").alias("chars"),
            F.min("least_outside").alias("least_outside"), F.max("most_outside").alias("most_outside"),
            (F.sum(F.col("vector").cast("decimal(38,0)")) % F.lit(1 << 61)).alias("vector"))
    )
    of_host, of_class = Window.partitionBy("host"), Window.partitionBy("host", "vector")
    nothing_else = (F.col("least_outside") == F.col("most_outside")) & ((F.col("pages") > 1) | (F.col("most_outside") == 0))
    article = F.col("element").rlike(r"^(?!(?:.*/)?(?:article|main)[./].*/)(?:.*/)?(?:article|main)(?:\.[^/]*)?$")
    return (
        found.withColumn("all_pages", F.max(F.when(F.col("element") == "", F.col("pages"))).over(of_host))
        .withColumn("all_chars", F.max("chars").over(of_host))
        .withColumn("alike", F.count(F.lit(1)).over(of_class))
        .where("depth > 0 and times = pages and 2 * pages >= all_pages and alike > 1")
        .where(nothing_else | article & (F.col("chars") >= least_share * F.col("all_chars")))
        .groupBy("host").agg(F.max(F.struct("depth", "chars", "element")).element.alias("main"), F.max("all_pages").alias("pages"))
    )


def _texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = []
        for html, main in zip(frame.html, frame.main):
            found = [(text, "/".join(path) + "/") for text, path, _ in blocks(html or "") if text]
            inside = [text for text, path in found if main and path.startswith(main + "/")]
            texts.append("\n".join(inside or [text for text, _ in found]))
        yield frame[["page_id", "url"]].assign(text=texts)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article on each page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    The template of a page's host tells where its articles stand; menus,
    adverts, forms, notices and comments in there are left out by their names.
    A page that lacks its host's article element gives all text outside such
    parts. Character references are decoded, white space in a block is one
    space, and blocks are joined by a new line.

    A null or empty page has an empty text. Pages without a host share one
    template. Repeated rows each get their row, and an empty table gives none.
    """
    source = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                          url_host(F.col(url_col)).alias("host"))
    mark = F.pmod(F.xxhash64("url", "page_id"), F.lit(1 << 40))
    mains = checkpointed(host_templates(source.select("host", mark.alias("mark"), "html")))
    # Hosts grow with the pages, so pages always meet their template by a shuffle, those of a large host in several parts.
    # At most one row for every PART_PAGES of the input tells which hosts are large.
    more = (F.col("pages") / PART_PAGES).cast("int")
    large = F.broadcast(mains.select("host", more.alias("more")).where("more > 0"))
    dealt = source.withColumn("number", F.xxhash64("url", "page_id")).join(large, "host", "left").withColumn(
        "part", F.pmod("number", F.coalesce("more", F.lit(0)) + 1).cast("int"))
    copies = mains.select("host", "main", F.explode(F.sequence(F.lit(0), more)).alias("part"))
    joined = dealt.join(copies.hint("shuffle_hash"), ["host", "part"], "left").select("page_id", "url", "html", "main")
    schema = f"page_id {joined.schema['page_id'].dataType.simpleString()}, url string, text string"
    return joined.mapInPandas(_texts, schema).withColumn("n_chars", F.length("text").cast("long"))
