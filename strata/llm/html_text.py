"""Main text of web pages by rules on blocks, in two passes.

A page is cut into blocks at block-level tags. Length and the share of its text in links decide about
each block, in any language, and a high share of stop words speaks for one, never against it. Short blocks
stay open at first and then take the label of the nearest decided neighbours. Parts that markup names as no content, such as menus, are left out before unless
they hold an article, and inside an article a block counts as long much earlier.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.llm.storage import slices, with_columns

#: Tags that begin and end a block.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Tags whose content is no main text.
LEFT_OUT = frozenset("""aside button canvas datalist dialog footer head iframe menu nav noscript option script select style svg
template textarea title""".split())
#: Tags whose content is no main text unless they hold an article; some sites wrap whole pages in a form.
WRAPPERS = frozenset(("form", "object"))
#: Tags without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Classes, ids and roles that mark a part as no main text.
NAMES = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments comment-list comments-area consent cookie
cookies cookie-banner cookie-consent cookie-notice disqus disqus_thread footer masthead menu modal nav navbar navigation newsletter notice
pagination popup promo related replies share share-buttons sharing sidebar social social-links sponsored subscribe toolbar widget""".split())
#: Block-level tags whose id is no name but an anchor, made from a title.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Characters from which a block is not short, or long.
SHORT, LONG = 70, 200
#: Share of link text above which a block is no main text: outside articles, in them, and in prose.
LINKED, LINKED_ARTICLE, LINKED_PROSE = 0.2, 0.6, 0.9
#: Frequent words of English, German, French and Spanish, and their share of the words from which a block is prose.
STOP_WORDS = frozenset("""a an and are as at be but by for from has have he in is it not of on or that the they this to was were which with
das dem den der des die ein eine er es ist mit nicht sich sie und von zu au aux ce dans du elle est et il la le les ne par pas pour qui sur un une
como con del el en las lo los no para por que se su y""".split())
PROSE = 0.25


_CUT_OFF = re.compile(r"<[a-zA-Z/!?][^<>]*$")


class Block(NamedTuple):
    text: str
    linked: int
    article: bool


class _Named:
    """A part whose name or tag marks it as no main text, which holds unless an article is found in it. In a
    form or object the page's title will do."""

    def __init__(self, wrapper: bool):
        self.left_out, self.wrapper = True, wrapper


def _is_named(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether one of the classes, or the whole id or role, is a listed name."""
    if tag in ("html", "body", "main", "article"):
        return False
    names = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role")}
    whole = [names.get("role", "").strip(), names.get("id", "").strip() if tag in BLOCKS - HEADINGS else ""]
    return not NAMES.isdisjoint(names.get("class", "").split() + whole)


class _Blocks(HTMLParser):
    """Collects the pieces of a page's blocks outside the parts left out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[list[tuple[str, bool, tuple[_Named, ...]]], bool]] = []
        self.open: list[tuple[str, bool, tuple[_Named, ...]]] = []
        self.hidden = self.links = self.articles = 0
        self.named: tuple[_Named, ...] = ()
        self.parts: list[tuple[str, bool, tuple[_Named, ...]]] = []

    def flush(self) -> None:
        if self.parts:
            self.found.append((self.parts, self.articles > 0))
        self.parts = []

    def blocks(self) -> list[Block]:
        """The blocks, once the whole page is read and it is known which named parts hold an article."""
        out = []
        for parts, article in self.found:
            kept = [(data, link) for data, link, named in parts if not any(n.left_out for n in named)]
            if text := " ".join("".join(data for data, _ in kept).split()):
                out.append(Block(text, sum(len(data) for data, link in kept if link), article))
        return out

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
        elif tag == "br":
            self.parts.append((" ", False, ()))
        if tag in VOID:
            return
        if tag in ("p", "li") and self.open and self.open[-1][0] == tag:
            self.close_last()
        out = tag in LEFT_OUT or tag == "header" and not self.articles
        self.open.append((tag, out, self.named))
        self.hidden += out
        self.links += tag == "a"
        for part in self.named:
            if tag in ("article", "main") or tag == "h1" and part.wrapper:
                part.left_out = False
        if tag in ("article", "main"):
            self.articles += 1
        elif tag in WRAPPERS or _is_named(tag, attrs):
            self.named += (_Named(tag in WRAPPERS),)

    def close_last(self) -> None:
        tag, out, self.named = self.open.pop()
        self.hidden -= out
        self.links -= tag == "a"
        self.articles -= tag in ("article", "main")

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        if any(o[0] == tag for o in self.open):
            while self.open[-1][0] != tag:
                self.close_last()
            self.close_last()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append((data, self.links > 0, self.named))


def is_prose(text: str) -> bool:
    """Whether a text that isn't short has many stop words. Other languages than the listed ones never do."""
    words = re.findall(r"\w+", text.lower()) if len(text) >= SHORT else []
    return sum(w in STOP_WORDS for w in words) > PROSE * len(words)


def first_label(block: Block, marked: bool) -> bool | None:
    """Whether a block is main text; None where that depends on its neighbours. Stop words count in articles,
    and everywhere on a page whose articles aren't ``marked``."""
    long = SHORT if block.article else LONG
    linked = LINKED_ARTICLE if block.article else LINKED
    if (block.linked > linked * len(block.text) or len(block.text) < long) and (block.article or not marked) and is_prose(block.text):
        long, linked = SHORT, LINKED_PROSE
    if block.linked > linked * len(block.text):
        return False
    return True if len(block.text) >= long else None


def labels(blocks: list[Block]) -> list[bool]:
    """Both passes. An open block between different neighbours takes the nearer one's label, and the
    one before at equal distance; neighbours count within the article or outside it. Where nothing is
    decided, text in an article is kept, and so is a page without any article. Outside articles a block
    that isn't short stays if either neighbour does, or if the page has no other main text."""
    whole = any(b.article for b in blocks)
    first = [first_label(b, whole) for b in blocks]
    if True not in first:
        first = [True if f is None and len(b.text) >= SHORT else f for f, b in zip(first, blocks)]
    out = list(first)
    for article in (True, False):
        mine = [i for i, b in enumerate(blocks) if b.article == article]
        decided = [k for k, i in enumerate(mine) if first[i] is not None]
        at = 0
        for k, i in enumerate(mine):
            if first[i] is not None:
                continue
            while at < len(decided) and decided[at] < k:
                at += 1
            near = decided[max(0, at - 1) : at + 1]
            if len(blocks[i].text) >= SHORT and any(first[mine[d]] for d in near):
                out[i] = True
            else:
                out[i] = first[mine[min(near, key=lambda d: (abs(d - k), d))]] if near else article or not whole
    return out


def main_text(html: str) -> str:
    """The main blocks of a page in order, one on each line. A tag or comment that the page's end cuts
    off is no text."""
    page = _Blocks()
    page.feed(_CUT_OFF.sub("", html))
    if page.rawdata.startswith("<!--"):  # what the parser still holds is a comment without an end
        page.rawdata = ""
    page.close()
    page.flush()
    blocks = page.blocks()
    return "\n".join(b.text for b, kept in zip(blocks, labels(blocks)) if kept)


def extract_text(df: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``df`` with the main text of every whole page; null and empty pages have an empty one. A column
    of the same name is replaced."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield with_columns(batch, {text: pa.array([main_text(x or "") for x in batch.column(html).to_pylist()], pa.string())})

    schema = T.StructType([f for f in df.schema if f.name != text])
    return df.mapInArrow(extract, schema.add(text, T.StringType()))
