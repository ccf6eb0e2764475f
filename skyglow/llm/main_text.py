"""Main text of web pages by two passes of block rules.

The first pass takes each block in the article of a page, links included, and
drops those in its frame. It classifies the others by link density, length and
density of stop words. Short blocks are left open; the second pass gives them
the label of the nearest decided blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skyglow.llm.common import packed, read_table, start, text_function

#: Frequent words of running text in English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from had has have he her his in is it not of on or she that the their they this to was were which with you
als am auch auf aus bei das dem den der des die ein eine einen er es für ich im ist mit nicht sich sie sind und von war wie wird zu
au aux avec ce dans de des du elle en est et il je la le les mais ne nous on ou par pas pour que qui sa se son sur un une
al como con del el ella en es esta ha la las lo los más no para pero por que se sin su sus un una y yo
""".split())
#: Elements whose text is never shown as text.
SILENT = {"script", "style", "head", "title", "template", "noscript", "iframe", "svg", "select", "textarea", "button", "object"}
#: Elements around the main text, and those that hold it.
FRAME, MAIN = {"nav", "footer", "aside", "form", "header", "menu", "dialog"}, {"article", "main"}
#: Words in a class, id or role of elements around the main text. Inside the main text they only raise a doubt, which
#: the block rules settle, since a part of the text can be called post-header or related-work.
FRAME_NAME = re.compile(r"(?i)(^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|footer|header|menu|nav\w*|"
                        r"newsletter|notice|popup|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe|widget)($|[\s_-])")
#: Whole classes and roles that mark an element as none of the main text in any place.
FRAME_NAMES = frozenset("""
ad ads advert adverts advertisement advertising ad-banner ad-container ad-slot ad-unit breadcrumb breadcrumbs comment comments comment-list
comments-area comments-section consent cookie cookies cookie-banner cookie-consent cookie-notice footer menu nav navbar navigation newsletter
newsletter-signup notice notices popup promo promotion related related-articles related-posts share share-buttons share-links sharing
sidebar social social-share sponsor sponsored subscribe
""".split())
#: Ids that do so; others are often made from headings.
FRAME_IDS = frozenset("comments comment-list comments-section cookie-banner cookie-notice disqus_thread newsletter-signup respond".split())
#: Elements that end a block, and those of them that have no end tag.
BLOCK = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "dialog", "div", "dl", "dt", "fieldset",
         "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "menu", "nav",
         "ol", "p", "pre", "section", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: What the head of a page may hold; anything else ends it.
HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Elements whose end tag may be left out: a start tag ends the open ones named first, if no element named second lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
        "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"})}

SHORT_CHARS, LONG_CHARS = 70, 200
LOW_STOP, HIGH_STOP, MAX_LINKS = 0.15, 0.3, 0.33
#: A form that holds a larger share of a page's text than this is a wrapper around the page.
WRAPPER = 0.5


@dataclass
class Element:
    """An open element and what it says about the text inside.

    ``region`` is True in the main part, False beside it, else None. ``inside``
    is True in doubtful places of the main part. No main text can start in a
    ``closed`` element. ``form`` numbers the outermost form.
    """
    tag: str
    silent: bool = False
    region: bool | None = None
    inside: bool = False
    closed: bool = False
    form: int = 0


@dataclass
class Block:
    """Text of one block with its characters inside links, and the element around it."""
    text: str
    link_chars: int
    region: bool | None
    inside: bool = False
    form: int = 0


class BlockParser(HTMLParser):
    """Cuts a page into blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._parts: list[str] = []
        self._link_chars = self._links = self._forms = 0
        self._open = [Element("")]
        self._count: Counter[str] = Counter()

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            at = self._open[-1]
            self.blocks.append(Block(text, self._link_chars, at.region, at.inside, at.form))
        self._parts, self._link_chars = [], 0

    def _close(self, tags: set[str], until: set[str]) -> None:
        """End the innermost open element of ``tags``, with all inside it, unless one of ``until`` lies between."""
        if not any(self._count[t] for t in tags):
            return
        for k in range(len(self._open) - 1, 0, -1):
            tag = self._open[k].tag
            if tag in tags:
                self._count.subtract(e.tag for e in self._open[k:])
                del self._open[k:]
                return
            if tag in until:
                return

    def handle_starttag(self, tag, attrs) -> None:
        if tag in BLOCK:
            self._end_block()
            self._close({"p"}, BLOCK - {"p"})
        if tag not in HEAD:
            self._close({"head"}, SILENT - {"head"})
        if tag in ENDS:
            self._close(*ENDS[tag])
        if tag == "br":
            self._parts.append(" ")
        if tag == "a":
            self._links = 1
        if tag not in VOID:
            self._open.append(self._element(tag, {k: v.lower() for k, v in attrs if k in ("class", "id", "role") and v}))
            self._count[tag] += 1

    def _element(self, tag: str, names: dict[str, str]) -> Element:
        outer = self._open[-1]
        new = replace(outer, tag=tag, silent=outer.silent or tag in SILENT)
        if outer.closed or tag in ("html", "body"):
            return new
        main = outer.region or outer.inside
        classes = f"{names.get('class', '')} {names.get('role', '')}"
        if not FRAME_NAMES.isdisjoint(classes.split()) or names.get("id") in FRAME_IDS or (
                tag in FRAME and (main or tag != "form") and not (main and tag == "header")):  # a header inside an article holds its title
            # The text of an inline element would else join the block around it.
            return replace(new, region=False, inside=False, closed=True, silent=new.silent or tag not in BLOCK)
        if tag in MAIN:
            return replace(new, region=True, inside=False)
        if tag == "form":
            self._forms += not outer.form
            return replace(new, form=outer.form or self._forms)
        if tag in BLOCK and FRAME_NAME.search(classes if main else f"{classes} {names.get('id', '')}"):
            # Around the main text such a name can be that of a wrapper; an article may still follow inside.
            return replace(new, region=None if main else False, inside=bool(main))
        return new

    def handle_endtag(self, tag) -> None:
        if tag == "a":
            self._links = 0
        if tag in BLOCK:
            self._end_block()
        self._close({tag}, set() if tag in BLOCK or tag in SILENT else BLOCK)

    def handle_data(self, data) -> None:
        if self._open[-1].tag == "head" and data.strip():
            self._close({"head"}, set())
        if not self._open[-1].silent:
            self._parts.append(data)
            self._link_chars += self._links * len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()


def first_label(block: Block) -> bool | None:
    """Main text (True), not (False), or still open."""
    if block.region is not None:
        return block.region
    if block.link_chars > MAX_LINKS * len(block.text):
        return False
    if len(block.text) < SHORT_CHARS:
        return None
    words = block.text.lower().split()
    stop = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)
    if stop >= HIGH_STOP or (stop >= LOW_STOP and len(block.text) >= LONG_CHARS):
        return True
    return False if stop < LOW_STOP else None


def _without_small_forms(blocks: list[Block]) -> list[Block]:
    """Blocks in which those of forms beside the main text are labelled as such."""
    chars = Counter()
    for block in blocks:
        chars[block.form] += len(block.text)
    small = {f for f in chars if f and chars[f] <= WRAPPER * sum(chars.values())}
    return [replace(b, region=False) if b.form in small and b.region is None else b for b in blocks]


def main_text(html: str) -> str:
    """The main blocks in page order, joined by line ends; white space inside a block is one space."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    blocks = _without_small_forms(parser.blocks)
    labels = [first_label(b) for b in blocks]
    # Distance and label of the nearest decided block before and after each. If both are as near and disagree, a block
    # inside the main part belongs to it and others do not.
    before, after = _nearest(labels), _nearest(labels[::-1])[::-1]
    out = []
    for block, label, (m, x), (n, y) in zip(blocks, labels, before, after):
        if label or (label is None and (x if m < n else y if n < m else (x or y) if block.inside else (x and y))):
            out.append(block.text)
    return "\n".join(out)


def _nearest(labels: list[bool | None]) -> list[tuple[float, bool]]:
    out, far, label = [], float("inf"), False
    for x in labels:
        out.append((far, label))
        far, label = (1, x) if x is not None else (far + 1, label)
    return out


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Packed pages with ``text``, the main text of the whole page; empty for a null page or one without main text."""
    start(pages.sparkSession)
    extract = text_function(lambda: lambda value: main_text((value or b"").decode("utf-8", "replace")), StringType())
    return packed(pages, html).select("row", extract(F.col(html)).alias("text"))


def page_text(spark: SparkSession, base: str) -> DataFrame:
    """Each page's address, main text and the length of that text."""
    rows = with_main_text(read_table(spark, base, "pages").select("page_id", "url", "html"))
    return rows.select("row.page_id", "row.url", "text").withColumn("n_chars", F.length("text").cast("long"))
