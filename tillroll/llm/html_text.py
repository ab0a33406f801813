"""Main text of web pages, from containers that the pages of a host agree on."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import bucket_of

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp "
                   "small span strike strong sub sup time tt u var".split())
#: Elements that never hold main text.
DROPPED_TAGS = frozenset("head title script style noscript template iframe object svg canvas audio video nav footer "
                         "aside button select textarea dialog menu".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar "
                          "toolbar".split())
#: Words in a class or id that mark menus, notices, adverts, comments and the like.
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation "
    "menu breadcrumb breadcrumbs header masthead topbar footer sidebar widget related recommended recommendations "
    "share sharing social comment comments commentlist respond reply replies disqus cookie cookies consent gdpr "
    "notice notices popup modal overlay newsletter subscribe subscription signup login pagination pager toolbar "
    "skip".split())
#: The same inside an article, whose header holds the title.
DROPPED_IN_ARTICLES = DROPPED_WORDS - {"header"}
COMMENT_WORDS = frozenset("comment comments commentlist respond reply replies disqus".split())
#: Words in a class or id that mark the main text; comments often stand inside content and main, too.
ARTICLE_WORDS = frozenset("article entry post story".split())
MAIN_WORDS = ARTICLE_WORDS | {"content", "main"}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A new element ends an open one of these kinds, unless a fence stands between them.
ENDED_BY = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}),
            "option": ({"option"}, {"select"}), "body": ({"head"}, set())}


#: The number of the innermost container around a text, the text, its characters in links, and the number of links.
Block = tuple[int, str, int, int]


def words_in(names: str) -> set[str]:
    return set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower()))


@dataclass
class Suspect:
    """A form, or an element whose class or id speaks against it, with what it holds outside of other suspects."""

    outer: int  # the suspect around it, or -1
    sure: bool  # no other word is in its class and id
    unlinked: int = 0
    main: bool = False  # holds a main heading or a container named as main text


class Element(NamedTuple):
    """An open element, and what the names of those around it and its own say."""

    tag: str
    container: int
    dropped: bool
    article: bool = False  # one of ARTICLE_WORDS
    main: bool = False  # one of MAIN_WORDS
    titled: bool = False  # part of an article or of the main element, whose headers hold the title


OUTSIDE = Element("", 0, False)


class PageReader(HTMLParser):
    """Reads a page into blocks of text.

    Suspects are dropped, but for those whose numbers are in ``wrappers``."""

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.suspects: list[Suspect] = []
        self.open: list[Element] = []
        #: Containers: elements with equal tags and classes in the same container count as one. Number 0 is the page.
        self.parents, self.labels = [0], [""]
        self.numbers: dict[tuple[int, str], int] = {}
        #: For each open element that is dropped, the number of the suspect that its text counts for, or -1.
        self.dropped: list[int] = []
        self.blocks: list[Block] = []
        self.tags: Counter[str] = Counter()  # of open elements
        self.text: list[str] = []
        self.linked = self.links = self.in_link = 0

    @property
    def inside(self) -> Element:
        return self.open[-1] if self.open else OUTSIDE

    def container(self, label: str) -> int:
        """The number of the container with this label here."""
        parent = self.inside.container
        if not label:
            return parent
        number = self.numbers.setdefault((parent, label), len(self.parents))
        if number == len(self.parents):
            self.parents.append(parent)
            self.labels.append(label)
        return number

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.inside.container, text, self.linked, self.links))
        self.text, self.linked, self.links = [], 0, self.in_link

    def pop_to(self, at: int) -> None:
        self.end_block()
        if n := sum(e.dropped for e in self.open[at:]):
            del self.dropped[-n:]
        for e in self.open[at:]:
            self.tags[e.tag] -= 1
        del self.open[at:]

    def end_open(self, ends: set[str], fences: set[str]) -> None:
        if not any(self.tags[t] for t in ends):
            return None
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag in ends:
                return self.pop_to(at)
            if self.open[at].tag in fences:
                return None

    def speaks_against(self, tag: str, has: dict[str, str | None]) -> bool:
        """Whether a class or id with one of ``DROPPED_WORDS`` is about the element, not a link target named by its heading."""
        if tag in ("body", "html", "article", "main"):
            return False
        if tag != "section" and tag not in HEADINGS or not DROPPED_WORDS.isdisjoint(words_in(has.get("class") or "")):
            return True
        if self.inside.article:
            return False
        return words_in(has.get("id") or "") <= COMMENT_WORDS or tag == "section" and not self.inside.main

    def drop(self, never: bool, suspect: bool, words: set[str]) -> bool:
        """Note a new element, and tell whether it is dropped."""
        count_for = self.dropped[-1] if self.dropped else -1
        if suspect and not never:
            number = len(self.suspects)
            self.suspects.append(Suspect(count_for, bool(words) and words <= DROPPED_WORDS))
            if number in self.wrappers:
                return False
            self.dropped.append(-1 if self.dropped and count_for < 0 else number)
        elif never:
            self.dropped.append(-1)
        return never or suspect

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag == "a":
            self.in_link = 1
            self.links += 1
        if tag in VOID:
            return
        has = dict(attrs)
        names = f"{has.get('class') or ''} {has.get('id') or ''}"
        words = words_in(names) if names != " " else set()
        around = self.inside
        article = tag == "article" or not ARTICLE_WORDS.isdisjoint(words)
        main = article or tag == "main" or not MAIN_WORDS.isdisjoint(words)
        # The header of a page is dropped; that of an article holds its title.
        titled = around.titled or article or tag == "main"
        never = (tag in DROPPED_TAGS or has.get("role") in DROPPED_ROLES or "hidden" in has
                 or "display:none" in (has.get("style") or "").replace(" ", "").lower() or tag == "header" and not titled)
        suspect = (tag == "form" or has.get("role") == "form"
                   or not words.isdisjoint(DROPPED_IN_ARTICLES if titled else DROPPED_WORDS) and self.speaks_against(tag, has))
        if tag in INLINE:
            if self.drop(never, suspect, words):
                self.open.append(self.inside._replace(tag=tag, dropped=True))
                self.tags[tag] += 1
            return
        self.end_block()
        if self.inside.tag == "p":
            self.pop_to(len(self.open) - 1)
        if tag in ENDED_BY:
            self.end_open(*ENDED_BY[tag])
        label = "" if tag in ("html", "body", "p") else ".".join([tag, *sorted(words)])
        around = self.inside
        self.open.append(Element(tag, self.container(label), self.drop(never, suspect, words),
                                 around.article or article and label != "", around.main or main and label != "", titled))
        self.tags[tag] += 1
        if self.dropped and self.dropped[-1] >= 0 and not suspect and (tag == "h1" or main):
            self.suspects[self.dropped[-1]].main = True

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = 0
        if not self.tags[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                if tag in INLINE:
                    del self.dropped[sum(e.dropped for e in self.open[:at])]
                    del self.open[at]
                    self.tags[tag] -= 1
                else:
                    self.pop_to(at)
                return

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.text.append(data)
            self.linked += len(data) * self.in_link
        elif self.dropped[-1] >= 0 and not self.in_link:
            self.suspects[self.dropped[-1]].unlinked += len(" ".join(data.split()))


class Page:
    """The blocks of a page, and what each container holds with all that are in it."""

    def __init__(self, reader: PageReader) -> None:
        self.blocks, self.parents, self.labels, self.numbers = reader.blocks, reader.parents, reader.labels, reader.numbers
        self.unlinked = [0] * len(self.parents)  # characters that aren't links
        self.menu = [0] * len(self.parents)  # links in blocks that are mostly links
        self.depth = [0] * len(self.parents)
        for container, text, linked, links in self.blocks:
            self.unlinked[container] += max(0, len(text) - linked)
            self.menu[container] += links if 2 * linked > len(text) else 0
        for inner in range(len(self.parents) - 1, 0, -1):
            self.unlinked[self.parents[inner]] += self.unlinked[inner]
            self.menu[self.parents[inner]] += self.menu[inner]
        for inner in range(1, len(self.parents)):
            self.depth[inner] = self.depth[self.parents[inner]] + 1

    def path(self, container: int) -> str:
        """The labels on the way to a container; empty for the whole page."""
        labels = []
        while container:
            labels.append(self.labels[container])
            container = self.parents[container]
        return "/".join(reversed(labels))

    def find(self, path: str) -> int | None:
        """The container with this path, if the page has it."""
        at: int | None = 0
        for label in path.split("/"):
            at = self.numbers.get((at, label)) if at is not None else None
        return at

    def text(self, container: int) -> str:
        """All blocks in a container, in page order."""
        inside = [False] * len(self.parents)
        inside[container] = True
        for inner in range(container + 1, len(self.parents)):
            inside[inner] = inside[self.parents[inner]]
        return "\n".join(text for at, text, _, _ in self.blocks if inside[at])


def find_wrappers(suspects: list[Suspect], rest: int) -> frozenset[int]:
    """The suspects that hold most of a page's unlinked text, with the main heading or nearly all there is.

    ``rest`` is what the page has outside of suspects. Inner and later ones are judged first, so that the
    comments in and below an article don't count against what is around it."""
    left, found = rest + sum(s.unlinked for s in suspects), set()
    for number in range(len(suspects) - 1, -1, -1):
        s = suspects[number]
        if 2 * s.unlinked > left and (s.main or not s.sure and 5 * s.unlinked >= 4 * left):
            found.add(number)
            if s.outer >= 0:
                suspects[s.outer].unlinked += s.unlinked
                suspects[s.outer].main |= s.main
        else:
            left -= s.unlinked
    return frozenset(found)


def read_page(html: str) -> Page:
    """The blocks of a page without menus, notices and the like; a page with wrappers is read again with them."""
    def read(wrappers: frozenset[int]) -> PageReader:
        reader = PageReader(wrappers)
        reader.feed(html)
        reader.close()
        reader.end_block()
        return reader

    reader = read(frozenset())
    page = Page(reader)
    wrappers = find_wrappers(reader.suspects, page.unlinked[0])
    return Page(read(wrappers)) if wrappers else page


def widened(page: Page, container: int) -> int:
    """The outermost container around this one that adds text but no menu.

    Blocks that are mostly links make a menu if they have over two links together; fewer may name an author."""
    best = inner = container
    while inner:
        outer = page.parents[inner]
        if page.menu[outer] - page.menu[container] > 2:
            break
        if page.unlinked[outer] > page.unlinked[inner]:
            best = outer
        inner = outer
    return best


def best_container(page: Page) -> int:
    """The container that most likely holds the main text; 0 for the whole page.

    A container scores the characters in it that aren't links. Of those with half of the page's
    score, the outermost that is named as main text wins; else the innermost with four fifths. From
    there it goes outwards, so that titles and introductions beside the container stay."""
    whole = page.unlinked[0]
    if not whole:
        return 0
    likely = [c for c in range(1, len(page.parents)) if 2 * page.unlinked[c] >= whole]
    named = [c for c in likely if not MAIN_WORDS.isdisjoint(page.labels[c].split("."))]
    if named:
        return widened(page, min(named, key=page.depth.__getitem__))
    return widened(page, max((c for c in [0, *likely] if 5 * page.unlinked[c] >= 4 * whole), key=page.depth.__getitem__))


def votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = Counter((host, page.path(best_container(page))) for host, html in zip(batch["host"], batch["html"])
                        if (page := read_page(html)).blocks)
        yield pd.DataFrame([(h, p, n) for (h, p), n in found.items()], columns=["host", "path", "votes"])


def main_text(html: str, winners: list[str]) -> str:
    """The text below the first winning path that holds most of the page's unlinked text, else below its own best one.

    Where the whole page wins, the host has no common container, so the page's own best one is taken."""
    page = read_page(html)
    for path in winners:
        if not path:
            break
        at = page.find(path)
        if at is not None and 2 * page.unlinked[at] > page.unlinked[0]:
            return page.text(widened(page, at))
    return page.text(best_container(page))


def extract_main_text(pages: DataFrame, least_share: float = 0.05, salts: int = 32) -> DataFrame:
    """The article on each page, without menus, notices, adverts, forms, scripts and comments.

    First each page scores its containers and votes for one, named by the tags and classes on the way
    to it with digits left out. Votes are counted per host; paths with ``least_share`` of them win, the
    most voted first (so at most 1 / ``least_share`` paths a host). Then each page is read again below
    the first winning path that holds most of its unlinked text, or else below its own best container.
    That corrects pages that would mislead on their own.

    Returns page_id, url and text: one line for each block, with white space in it turned into single
    blanks and character references decoded. Pages without main text, empty and null pages have an
    empty text; pages without a host go by their own vote. Rows that repeat a page_id are read apart.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"),
                        bucket_of(salts, "page_id").alias("salt"))
    counted = (rows.where("host != ''").select("host", "html").mapInPandas(votes, "host string, path string, votes long")
               .groupBy("host", "path").agg(F.sum("votes").alias("votes")))
    counted = counted.withColumn("all", F.sum("votes").over(Window.partitionBy("host")))
    winners = (counted.where(F.col("votes") >= least_share * F.col("all")).groupBy("host")
               .agg(F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("n"), "path")))["path"].alias("winners")))
    # Each host's few paths are copied for every salt, so that a large host is read by many tasks.
    salted = winners.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "text": [
                main_text(html, [] if w is None else list(w)) for html, w in zip(b["html"], b["winners"])]})

    types = dict(pages.dtypes)
    return rows.join(salted, ["host", "salt"], "left").select("page_id", "url", "html", "winners").mapInPandas(
        extract, f"page_id {types['page_id']}, url string, text string")
