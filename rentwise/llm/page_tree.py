"""The block elements of an HTML page as a tree, with the text that stands directly in each."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

BLOCKS = frozenset((
    "html body main article section nav aside header footer div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot "
    "tr td th caption blockquote pre figure figcaption address form fieldset details summary dialog center").split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset("script style title textarea select button template iframe object svg annotation annotation-xml noscript".split())
#: What a new element ends when it stands directly in it; all end a paragraph.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class PageTree:
    """``tags``, ``names`` (class, id and role words), ``parents`` and ``depths`` of the blocks, in page order.

    ``runs`` holds ``[block, text, characters in links]`` for every stretch of
    text that no other block interrupts.
    """

    def __init__(self, html: str):
        self.tags, self.names, self.parents, self.depths = ["html"], [()], [-1], [0]
        self.runs: list[list] = []
        stack, links, at, length = [0], 0, 0, len(html)
        while at < length:
            found = TAG.search(html, at)
            self._text(stack[-1], html[at: found.start() if found else length], links)
            if not found:
                break
            at = found.end()
            tag = (found[2] or found[5] or "").lower()
            closing = found[1] or found[4]
            if tag in HIDDEN and not closing:
                if tag in ("button", "select"):
                    at = self._control_end(html, at, tag, {self.tags[block] for block in stack})
                elif tag != "svg" or not (found[3] or found[6] or "").endswith("/"):
                    end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                    at = end.end() if end else length
            elif tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                self._text(stack[-1], " ", 0)
            elif tag in BLOCKS:
                links = 0
                if closing:
                    depth = next((i for i in range(len(stack) - 1, 0, -1) if self.tags[stack[i]] == tag), 0)
                    if depth:
                        del stack[depth:]
                elif tag != "html":
                    while len(stack) > 1 and (self.tags[stack[-1]] == "p" or self.tags[stack[-1]] in ENDS.get(tag, ())):
                        stack.pop()
                    self.tags.append(tag)
                    self.names.append(self._names(found[3] or found[6] or ""))
                    self.parents.append(stack[-1])
                    self.depths.append(self.depths[stack[-1]] + 1)
                    stack.append(len(self.tags) - 1)

    @staticmethod
    def _control_end(html: str, at: int, tag: str, around: set[str]) -> int:
        """Where a button or select ends; one that its parent ends, or the next of its kind, has no blocks in it."""
        block, inside = None, Counter()
        for found in TAG.finditer(html, at):
            name, closing = (found[2] or found[5] or "").lower(), found[1] or found[4]
            if name == tag:
                return found.end() if closing else found.start() if block is None else block
            if name in BLOCKS:
                block = found.start() if block is None else block
                if closing and not inside[name] and name in around:
                    return block
                inside[name] += -1 if closing and inside[name] else not closing
        return len(html) if block is None else block

    def _text(self, block: int, text: str, links: int) -> None:
        if not text:
            return
        if not self.runs or self.runs[-1][0] != block:
            self.runs.append([block, "", 0])
        self.runs[-1][1] += text
        self.runs[-1][2] += links * len(text)

    @staticmethod
    def _names(attributes: str) -> tuple[str, ...]:
        if "=" not in attributes:
            return ()
        values = " ".join(a or b or c for a, b, c in NAMES.findall(attributes))
        return tuple(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", values).lower()))


def clean(text: str) -> str:
    """Character references decoded, every stretch of white space one blank, none at the ends."""
    return " ".join(unescape(text).split())
