"""Web pages as trees of blocks.

A block is an element that starts on a line of its own, or a run of text
beside such elements.  Inline elements belong to their block; scripts, styles,
form controls, comments and the page head hold no text.  Markup may be broken
in any way: unclosed elements end with the one around them, stray end tags and
a tag cut off at the end of the page are skipped.  Elements nested more than
``MAX_DEPTH`` deep lie side by side, as in browsers.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

MAX_DEPTH = 500
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|<[!?/][^>]*+>?""", re.S)
NAMES = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
SILENT = frozenset("head script style template noscript iframe object svg math canvas audio video select textarea button datalist".split())
#: Elements whose content is no markup: they end at their own end tag only.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>]|\Z)", re.I) for tag in "script style textarea title iframe noscript".split()}
#: A start tag also ends an open element of these kinds, unless one of the others lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"})}


class Block(NamedTuple):
    parent: int  # number of the block around it, -1 for the page
    depth: int
    tag: str  # empty for a run of text beside other blocks
    names: tuple[str, ...]  # words of its class, id and role
    text: str  # its own text, white space collapsed
    link_chars: int


def names_of(attributes: str) -> tuple[str, ...]:
    """Lower-case words in the class, id and role attributes."""
    return tuple(word.lower() for value in NAMES.findall(attributes) for word in NAME.findall(value))


class _Page:
    """Blocks in page order, built while reading."""

    def __init__(self) -> None:
        self.blocks: list[list] = [[-1, 0, "body", (), "", 0]]
        self.open = [0]  # numbers of the open blocks
        self.open_tags: Counter[str] = Counter()
        self.runs: list[tuple[int, int, str, int]] = []  # next block, own block, text, characters in links
        self.text: list[str] = []
        self.link = 0  # open blocks around the open link
        self.link_chars = 0

    def add_text(self, text: str) -> None:
        text = unescape(text)
        self.text.append(text)
        if self.link:
            self.link_chars += len(text.strip())

    def end_run(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.runs.append((len(self.blocks), self.open[-1], text, min(self.link_chars, len(text))))
        self.text, self.link_chars = [], 0

    def _close(self, at: int) -> None:
        self.open_tags.subtract(self.blocks[i][2] for i in self.open[at:])
        del self.open[at:]
        if at < self.link:
            self.link = 0

    def start(self, tag: str, attributes: str) -> None:
        self.end_run()
        if self.blocks[self.open[-1]][2] == "p":
            self._close(len(self.open) - 1)
        if tag in ENDS:
            closes, until = ENDS[tag]
            at = len(self.open) - 1
            while at and self.blocks[self.open[at]][2] not in closes | until:
                at -= 1
            if self.blocks[self.open[at]][2] in closes:
                self._close(at)
        self.blocks.append([self.open[-1], len(self.open), tag, names_of(attributes), "", 0])
        if tag not in VOID and len(self.open) < MAX_DEPTH:
            self.open.append(len(self.blocks) - 1)
            self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        self.end_run()
        if self.open_tags[tag] > 0:
            at = len(self.open) - 1
            while self.blocks[self.open[at]][2] != tag:
                at -= 1
            self._close(at)

    def finished(self) -> list[Block]:
        """Blocks with their text; text beside other blocks becomes a block of its own."""
        self.end_run()
        beside = Counter(b[0] for b in self.blocks) + Counter(own for _, own, _, _ in self.runs)
        alone = {own for _, own, _, _ in self.runs if beside[own] == 1}
        number, out, runs = {-1: -1}, [], iter([*self.runs, (len(self.blocks) + 1, 0, "", 0)])
        run = next(runs)
        for i in range(len(self.blocks) + 1):
            while run[0] == i:
                _, own, text, links = run
                if own in alone:
                    out[number[own]][4:] = text, links
                else:
                    out.append([own, self.blocks[own][1] + 1, "", (), text, links])
                run = next(runs)
            if i < len(self.blocks):
                number[i] = len(out)
                out.append(self.blocks[i])
        return [Block(number[b[0]], *b[1:]) for b in out]


def page_blocks(html: str) -> list[Block]:
    """Blocks of a page, each after the one around it; the first is the body."""
    page, at, silent = _Page(), 0, []
    while match := TAG.search(html, at):
        if not silent and match.start() > at:
            page.add_text(html[at:match.start()])
        at = match.end()
        if match[2] is None:
            continue
        closing, tag = match[1], match[2].lower()
        if closing:
            if silent:
                if tag in silent:
                    del silent[silent.index(tag):]
            elif tag == "a":
                page.link = 0
            elif tag not in INLINE:
                page.end(tag)
            continue
        if tag in RAW:
            end = RAW[tag].search(html, at)
            at = end.start() if end else len(html)
        if tag in ("html", "body"):
            silent = []
        elif tag in SILENT or tag == "title":
            silent.append(tag)
        elif silent or tag in VOID and tag not in ("br", "hr"):
            continue
        elif tag == "br":
            page.add_text(" ")
        elif tag == "a":
            page.link = len(page.open)
        elif tag not in INLINE:
            page.start(tag, match[3])
    if not silent:
        page.add_text(html[at:])
    return page.finished()
