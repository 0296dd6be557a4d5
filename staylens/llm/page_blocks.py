"""Leaf blocks of web pages: runs of text without a block element between them, with their features."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

#: Elements that don't break a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span "
             "strike strong sub sup time tt u var wbr br img input".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of what a reader sees.
UNSEEN = set("script style template noscript head title iframe object svg math canvas".split())
#: An open element of these kinds ends where a sibling begins: element -> (ended elements, where the search stops).
ENDED = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "option": ({"option"}, {"select"})}
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: An attribute with this value marks the main text in pages to learn from; its value is no feature.
LABEL, MAIN = "data-label", "main"


@dataclass
class Block:
    text: str
    features: list[str]
    main: bool


@dataclass
class _Open:
    tag: str
    features: list[str] = field(default_factory=list)
    main: bool = False


def _step(count: int) -> int:
    return min(count.bit_length(), 9)


class BlockReader(HTMLParser):
    """Collects the blocks of a page.  Unclosed, misnested and unknown elements are allowed.

    Features are the open elements, the words in their ``class``, ``id`` and ``role``, and the length,
    links and closing sign of the text.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.stack: list[_Open] = []
        self.tags: Counter[str] = Counter()
        self.around: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = self.main = self.unseen = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            if self.tags["p"]:
                self._end("p", {"table", "li", "td", "div", "blockquote"})
            if tag in ENDED and any(self.tags[t] for t in ENDED[tag][0]):
                self._end_siblings(*ENDED[tag])
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        named = {k: v or "" for k, v in attrs}
        words = {w.lower() for k in ("class", "id", "role") for w in NAME_WORD.findall(named.get(k, "")[:200])}
        if "hidden" in named or "display:none" in named.get("style", "").replace(" ", ""):
            words.add("hidden")
        features = [f"in {tag}", *(f"named {w}" for w in words)] if tag not in INLINE or words else []
        opened = _Open(tag, features, named.get(LABEL) == MAIN)
        self.stack.append(opened)
        self.tags[tag] += 1
        self.around.update(opened.features)
        self.main += opened.main
        self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.tags[tag]:
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.tags["a"]:
                self.linked += len(data)

    def _close(self) -> str:
        closed = self.stack.pop()
        self.tags[closed.tag] -= 1
        for feature in closed.features:
            self.around[feature] -= 1
            if not self.around[feature]:
                del self.around[feature]
        self.main -= closed.main
        self.unseen -= closed.tag in UNSEEN
        return closed.tag

    def _end(self, tag: str, stops: set[str]) -> None:
        """Ends the innermost open ``tag`` unless an element of ``stops`` lies inside it."""
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth].tag == tag:
                while len(self.stack) > depth:
                    self._close()
                return
            if self.stack[depth].tag in stops:
                return

    def _end_siblings(self, ended: set[str], stops: set[str]) -> None:
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth].tag in stops:
                return
            if self.stack[depth].tag in ended:
                while len(self.stack) > depth:
                    self._close()

    def end_block(self) -> None:
        """Stores the text since the last block element, if it has any."""
        text = " ".join("".join(self.parts).split())
        if text:
            own = next((e.tag for e in reversed(self.stack) if e.tag not in INLINE), "body")
            links = round(4 * min(1.0, self.linked / len(text)))
            features = [*self.around, f"own {own}", f"length {_step(len(text))}", f"links {links}", f"own {own} links {links}",
                        "ends a sentence" if text[-1] in ".!?…。" else "ends otherwise"]
            self.blocks.append(Block(text, features, self.main > 0))
        self.parts, self.linked = [], 0


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page, in page order."""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks
