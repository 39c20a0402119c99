"""Leaf blocks of an HTML page with what surrounds them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

#: Elements whose content is never page text.
_SILENT = "script|style|noscript|template|title|textarea|svg|iframe"
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<svg\b(?:"[^"]*"|'[^']*'|[^'">])*/>|<({_SILENT})\b.*?(?:</\1\s*>|\Z)|</?[a-z!?](?:"[^"<]*"|'[^'<]*'|[^<>])*(?:>|\Z|(?=<))|[^<]+|<""",
    re.I | re.S,
)
_TAG = re.compile(r"<(/?)([a-z][a-z0-9]*)(.*)", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that an opening tag of the same kind closes; any block closes a paragraph.
_SELF_CLOSING = frozenset("li dt dd td th tr option".split())


@dataclass
class Element:
    """An open element: what it says itself, and what the elements around it say."""

    name: str
    own: frozenset[str]
    tokens: frozenset[str]
    near: frozenset[str]
    far: frozenset[str]

    def inside(self, name: str, attributes: str) -> Element:
        """An element opened inside this one.

        It is near to what it says and to what its parent says, word by word.  From further away only
        whole names count: a page in a wrapper "has-sidebar" is no sidebar.  Inline elements say nothing,
        nor do html and body, which surround every text.
        """
        if name in _INLINE or name in ("html", "body"):
            return Element(name, self.own, self.tokens, self.near, self.far)
        named = [(m[1] or m[2] or m[3] or "").lower() for m in _NAMES.finditer(attributes)]
        own = frozenset({f"<{name}>"} | {word for names in named for word in re.findall("[a-z]+", names)})
        tokens = frozenset({f"far <{name}>"} | {f"far {token}" for names in named for token in names.split()})
        return Element(name, own, tokens, own | self.own | self.far, self.far | self.tokens)


@dataclass
class Block:
    """Text between two block boundaries, and how much of it is links."""

    text: str
    surroundings: frozenset[str]
    parent: str
    link_share: float


def leaf_blocks(html: str | None) -> list[Block]:
    """Blocks of a page in order; character references decoded, white space made single.

    Inline elements do not end a block.  Comments, scripts, styles and the like are left out.  Tags that
    are never closed, closed twice or cut off at the end of the page do no harm.
    """
    blocks: list[Block] = []
    stack = [Element("", *[frozenset()] * 4)]
    open_tags: Counter[str] = Counter()
    pieces: list[str] = []
    linked = 0

    def close(name: str) -> None:
        while open_tags[name]:
            last = stack.pop().name
            open_tags[last] -= 1
            if last == name:
                break

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            outer = next((e.name for e in reversed(stack) if e.name not in _INLINE), "")
            blocks.append(Block(text, stack[-1].near, outer, min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    for match in _TOKEN.finditer(html or ""):
        token = match[0]
        if token[0] != "<" or token == "<":
            pieces.append(token)
            if open_tags["a"]:
                linked += len(token)
            continue
        tag = None if match[1] or token[:4].lower() == "<svg" else _TAG.match(token)
        if not tag:
            continue
        closing, name = tag[1], tag[2].lower()
        if name not in _INLINE:
            end_block()
        elif name == "br":
            pieces.append(" ")
        if closing:
            close(name)
        elif name not in _VOID:
            if name not in _INLINE:
                close("p")
            if name in _SELF_CLOSING:
                close(name)
            stack.append(stack[-1].inside(name, tag[3]))
            open_tags[name] += 1
    end_block()
    return blocks
