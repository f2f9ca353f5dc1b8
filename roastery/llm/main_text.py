"""Main text of web pages by consensus paths per host.

Pages of one host share a template. Every page's containers are scored by the
text that they hold outside links and boilerplate, each page votes with
the scores for the generalised paths (tags and classes, digits left out) of
its best containers, and Spark adds up the votes per host. The winning path
then says where the text of every page of that host is; a page without such
a container falls back on its own best one.

A path finds the heart of a text, not its limits: headings, leads and further
sections often stand beside it. So the text is that of the whole article or
main element around it, and what else is not a link in the outermost one, or
on the page if there is none.

A class that sounds like a menu or an advert is only a hint. Page builders give
such names to wrappers of articles too, so an element that holds nearly all of
a page's text, or text where links would be expected, is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.llm.common import slices, stored
from roastery.llm.url_rules import host_and_path

# Elements that can hold a page's main text, and so make up paths.
CONTAINERS = frozenset("article main section div td body".split())
# Elements that are never part of it.
SKIPPED = frozenset("script style noscript template head nav header footer aside form button select "
                    "textarea iframe svg canvas object dialog menu".split())
# Elements inside a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in a class, id or role that hint at menus, notices, adverts and reader comments.
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|"
    r"masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|repl(?:y|ies)|respond|share|sharing|"
    r"sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
# Of these, words that mark reader comments, which can be longer than the article,
COMMENTS = re.compile(r"comment|disqus|repl|respond", re.IGNORECASE)
# and words that elements with text of the article often have as well.
COMMON = re.compile(r"(?:^|[\s_-])(?:share|sharing|social|widget)(?:$|[\s_-])", re.IGNORECASE)
# Names that tell how a page is laid out or what it is about, such as has-sidebar, not what an element is.
LAYOUT = re.compile(r"(?<!\S)(?:has|no|with|without|category|tag)[_-]\S*", re.IGNORECASE)
NEARLY_ALL = 0.8  # of a page's text, at which an element is no boilerplate
LEAST_TEXT = 200  # characters that it must have then
SHORT = 30  # characters of text beside links, up to which an element is a bar of links
# Elements that hold a whole page or text, whatever their class says.
PAGE = frozenset("html body main article".split())
# Start tags and the open elements that end there, as their end tags may be left out.
ENDED = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
         "tr": ("tr", "td", "th"), "tbody": ("thead", "tbody", "tr", "td", "th"),
         "tfoot": ("thead", "tbody", "tr", "td", "th")}
# Elements past which nothing is ended, besides containers.
BOUNDS = frozenset("ul ol dl menu table button object template".split())
P_ENDS = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 header hgroup hr li dt dd main menu nav ol p pre section summary table "
                   "td th tr ul".split())
HEAD = frozenset("base link meta noscript script style template title".split())
# Elements that by definition hold a whole text.
WHOLE = ("article", "main")
TOP_VOTES = 3
BROADCAST_HOSTS = 200_000


class Node:
    """A container: its path (as a digest, however deep it is), and the lengths of its own text and linked text."""

    __slots__ = ("tag", "path", "parent", "text", "linked", "holds_more")

    def __init__(self, tag: str, label: str, parent: Node | None):
        self.tag, self.parent = tag, parent
        self.path = blake2b(f"{parent.path}/{label}".encode("utf-8", "replace"), digest_size=8).hexdigest() if parent else ""
        self.text = self.linked = 0
        self.holds_more = False  # other containers
        if parent:
            parent.holds_more = True


class Suspect:
    """An element that sounds like boilerplate: the lengths of its text and linked text, and its links."""

    __slots__ = ("label", "parent", "text", "linked", "links")

    def __init__(self, label: str, parent: Suspect | None):
        self.label, self.parent = label, parent
        self.text = self.linked = self.links = 0

    def is_innocent(self, page_text: int) -> bool:
        if COMMENTS.search(self.label):
            return False
        if not BOILERPLATE.search(COMMON.sub(" ", self.label)):
            return not self.links or self.text > self.linked + SHORT
        return self.text >= max(LEAST_TEXT, NEARLY_ALL * page_text)


class PageReader(HTMLParser):
    """Reads a page once into blocks of text, each with the container that it stands in.

    ``innocent`` has the numbers of the suspects, in page order, whose text counts.
    """

    def __init__(self, innocent: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.innocent = innocent
        self.suspects: list[Suspect] = []
        self.root = Node("", "", None)
        self.nodes = [self.root]
        self.blocks: list[tuple[Node, str, bool]] = []  # container, text, whether most of it is linked
        # Tag, container inside it, whether text is left out, and the suspect around it whose text is measured.
        self.open: list[tuple[str, Node, bool, Suspect | None]] = []
        self.n_open: Counter = Counter()
        self.parts: list[str] = []
        self.links = self.linked = 0
        self.title = False  # inside h1, which often links to its own page

    @property
    def node(self) -> Node:
        return self.open[-1][1] if self.open else self.root

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            linked, self.parts, self.linked = 2 * self.linked > len(text), [], 0
            if text:
                self.blocks.append((self.node, text, linked and not self.title))
                self.node.text += len(text)
        self.title = False

    def end_open(self, tag: str) -> None:
        """Close the elements that end where ``tag`` starts, as their end tags may be left out."""
        if self.open and self.open[-1][0] == "head" and tag not in HEAD:
            self.end_from(len(self.open) - 1)
        ended = (*ENDED.get(tag, ()), *(("p",) if tag in P_ENDS else ()))
        cut = len(self.open)
        for i in range(len(self.open) - 1, -1, -1) if ended else ():
            name = self.open[i][0]
            if name in ended:
                cut = i
            elif name in BOUNDS or name in CONTAINERS:
                break
        self.end_from(cut)

    def end_from(self, first: int) -> None:
        """Close all open elements from number ``first`` on."""
        for element in self.open[first:]:
            self.n_open[element[0]] -= 1
        del self.open[first:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        suspect = self.open[-1][3] if self.open else None
        if suspect and tag in ("a", "button"):
            suspect.links += 1
        if tag in INLINE and not attrs:
            return
        label = "" if tag in PAGE else " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        never = tag in SKIPPED or any(k == "hidden" for k, _ in attrs)
        label = LAYOUT.sub("", label)
        skip = never
        excluded = bool(self.open) and self.open[-1][2] and suspect is None  # inside a menu, form or the like
        if label and not (never or excluded) and BOILERPLATE.search(label):
            skip = len(self.suspects) not in self.innocent
            suspect = Suspect(label, suspect)
            self.suspects.append(suspect)
        if tag in INLINE and not skip:
            return
        self.end_block()
        self.title = tag == "h1"
        self.end_open(tag)
        if tag in VOID:
            return
        # A wrapper around the page's main element is no boilerplate, whatever it is called.
        out = bool(self.open and self.open[-1][2]) and tag not in ("body", "main")
        node = self.node
        if tag in CONTAINERS and not (skip or out):
            name = re.sub(r"\d+", "", next((v for k, v in attrs if k == "class" and v), ""))
            node = Node(tag, ".".join([tag, *sorted(name.split())]), node)
            self.nodes.append(node)
        self.open.append((tag, node, out or skip, None if never else suspect))
        self.n_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        for i in range(len(self.open) - 1, -1, -1) if self.n_open[tag] else ():
            if self.open[i][0] == tag:
                self.end_block()
                self.end_from(i)
                return
        if tag not in INLINE:
            self.end_block()

    def handle_data(self, data: str) -> None:
        _, _, out, suspect = self.open[-1] if self.open else (None, None, False, None)
        if suspect:
            if self.links:
                suspect.linked += len(data.strip())
            else:
                suspect.text += len(data.strip())
        if not out:
            self.parts.append(data)
            if self.links:
                self.node.linked += len(data)
                self.linked += len(data)


def innocent_suspects(page: PageReader) -> frozenset[int]:
    """Numbers of the suspects that are no boilerplate after all."""
    for s in reversed(page.suspects):  # parents come first
        if s.parent:
            s.parent.text += s.text
            s.parent.linked += s.linked
            s.parent.links += s.links
    left_out = sum(s.text for s in page.suspects if s.parent is None)
    all_text = left_out + sum(len(text) for _, text, linked in page.blocks if not linked)
    return frozenset(i for i, s in enumerate(page.suspects) if s.text and s.is_innocent(all_text))


def read_page(html: str) -> PageReader:
    """Read a page, and once more if suspects turn out to be innocent."""
    innocent: frozenset[int] = frozenset()
    while True:
        page = PageReader(innocent)
        page.feed(html)
        page.close()
        page.end_block()
        if innocent or not (innocent := innocent_suspects(page)):
            return page


def scores(page: PageReader) -> dict[str, float]:
    """Score of each container path: unlinked text, most for what stands directly in it.

    A parent gets half of its children's score, so the innermost container
    that holds most of the text wins.
    """
    total: dict[int, float] = {}
    for node in reversed(page.nodes):
        own = max(0.0, node.text - 2.0 * node.linked) * (2.0 if node.tag in WHOLE else 1.0)
        mine = total[id(node)] = total.get(id(node), 0.0) + own
        if node.parent is not None:
            total[id(node.parent)] = total.get(id(node.parent), 0.0) + mine / 2
    out: dict[str, float] = {}
    for node in page.nodes:
        out[node.path] = out.get(node.path, 0.0) + total[id(node)]
    return out


def votes(html: str | None) -> list[tuple[str, float]]:
    """A page's best paths; each page has one vote in all, shared by score."""
    found = sorted(((s, p) for p, s in scores(read_page(html or "")).items() if s > 0), reverse=True)[:TOP_VOTES]
    total = sum(s for s, _ in found)
    return [(p, s / total) for s, p in found]


def text_at(html: str | None, path: str | None) -> str:
    """The text around all containers at ``path``, or around the page's best ones.

    Everything in the nearest article or main element belongs to it, or in the
    container itself if there is none. Of the outermost such element and those
    beside it, or else of the page, all blocks but links are added.
    """
    page = read_page(html or "")
    if path is None or not any(n.path == path and (n.text or n.holds_more) for n in page.nodes):
        own = scores(page)
        path = max(own, key=lambda p: (own[p], p))
    full, wide, beside = set(), set(), set()
    for node in page.nodes:
        if node.path == path:
            around, up = [], node
            while up is not None:
                if up.tag in WHOLE:
                    around.append(up)
                up = up.parent
            full.add(around[0] if around else node)
            if around:
                beside.add(around[-1].parent)
            else:
                wide.add(page.root)
    for node in page.nodes:  # parents come first
        if node.parent in full:
            full.add(node)
        if node.parent in wide or node.tag in WHOLE and node.parent in beside:
            wide.add(node)
    return " ".join(t for n, t, linked in page.blocks if n in full or n in wide and not linked)


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning container path of each host: the one with the most votes of its pages."""

    def work(html: pa.Array) -> pa.Array:
        found = [[{"path": p, "vote": v} for p, v in votes(h)] for part in slices(html) for h in part.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("path", pa.string()), ("vote", pa.float64())])))

    work.__annotations__ = {"html": pa.Array, "return": pa.Array}
    vote = F.arrow_udf(work, "array<struct<path:string,vote:double>>").asNondeterministic()
    return (pages.select(host_and_path(F.col("url"))[0].alias("host"), vote("html").alias("votes"))
            .select("host", F.explode("votes").alias("v"))
            .groupBy("host", "v.path").agg(F.sum("v.vote").alias("vote"))
            .groupBy("host").agg(F.max(F.struct(F.round("vote", 6), "path")).alias("best"))
            .select("host", "best.path"))


def main_text_column() -> Column:
    def work(html: pa.Array, path: pa.Array) -> pa.Array:
        out, first = [], 0
        for part in slices(html):
            out += map(text_at, part.to_pylist(), path.slice(first, len(part)).to_pylist())
            first += len(part)
        return pa.array(out, pa.string())

    work.__annotations__ = {"html": pa.Array, "path": pa.Array, "return": pa.Array}
    return F.arrow_udf(work, "string").asNondeterministic()(F.col("html"), F.col("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text (empty if there is none) and n_chars.

    Blocks are joined by one space in page order, each with its white space
    reduced to single spaces. Null html counts as empty, and pages without a
    host vote together. Repeated rows and ids stay. Up to ``BROADCAST_HOSTS``
    winning paths go to every task, so that no page is shuffled; more are
    joined by host.
    """
    paths = stored(host_paths(pages), "host-paths")
    if paths.count() <= BROADCAST_HOSTS:
        paths = F.broadcast(paths)
    placed = (pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host"))
              .join(paths, "host", "left"))
    return (placed.select("page_id", "url", main_text_column().alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
