"""Labelled pages for learning what main text looks like.

The pages are made up: their words are random syllables, their layout follows the habits of common
site templates.  Every block is known to be main text or not.
"""

from __future__ import annotations

from random import Random

MAIN = (
    "<article>", "<article class=post>", "<main>", '<div class="post-content">', '<div id="content">',
    '<div class="entry">', '<section class="story body">', '<div class="article text">', '<div class="c7">', "<div>",
)
#: Containers of everything else: opening tags and the kind of text they hold.
ASIDE = {
    "links": (
        "<nav><ul>", "<nav>", '<div class="menu">', '<ul class="nav navbar">', '<div class="breadcrumb">',
        '<aside class="related">', '<div class="share social">', '<div class="tags">', '<div class="pagination">',
    ),
    "lines": (
        "<header>", "<footer>", '<div class="footer">', '<div id="header">', '<div class="ad">', '<div class="ads banner">',
        '<div class="advert sponsored">', '<div class="cookie notice">', '<div class="alert">', '<div class="promo">',
        '<div class="notice">', '<div class="byline meta">', '<div class="copyright">', '<div role="banner">',
    ),
    "prose": (
        '<aside>', '<aside class="sidebar">', '<div class="sidebar widget">', '<section class="comments">',
        '<div id="comments">', '<ol class="comment list">', '<div class="reply">', '<div id="disqus discussion">',
        '<div class="advertisement">', '<div class="subscribe newsletter">', '<div class="popup modal consent">',
    ),
    "form": ("<form>", '<form class="search">', '<form id="login">', '<form class="contact">'),
}
#: Elements around a whole page; their names speak of parts of the page, not of the text.
WRAPPERS = (
    '<div class="wrapper">', '<div class="page has-sidebar">', '<div class="site has-header footer-fixed">',
    '<div id="container" class="comments-open">', '<div class="layout nav-top">', '<div class="row"><div class="col">',
)
_PARTS = "an be cor de el fi gra ho in ja ku lo mi na or pe qui ra so ti un ver wa xi yo zu ße é ció он の".split()


class PageMaker:
    """Makes pages as lists of (HTML of one block, is main text)."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def words(self, least: int, most: int) -> str:
        pick = self.random.choice
        return " ".join("".join(pick(_PARTS) for _ in range(self.random.randint(1, 4))) for _ in range(self.random.randint(least, most)))

    def prose(self) -> str:
        lengths = range(self.random.choice((1, 1, 2, 3, 5)))
        return " ".join(self.words(3, 18).capitalize() + self.random.choice(".....!?") for _ in lengths)

    def main_block(self) -> str:
        kind = self.random.random()
        if kind < 0.12:
            return f"<{(h := self.random.choice(('h2', 'h3')))}>{self.words(1, 8)}</{h}>"
        if kind < 0.2:
            return f"<{(b := self.random.choice(('blockquote', 'pre', 'li', 'td')))}>{self.words(1, 25)}</{b}>"
        if kind < 0.3:
            return f"<p>{self.words(1, 4)}."
        return f"<p>{self.prose()} <a href=x>{self.words(1, 3)}</a> {self.prose()}" if kind < 0.4 else f"<p>{self.prose()}"

    def main_list(self) -> list[tuple[str, bool]]:
        """A list or a row of cells, often of single words."""
        opening, item = self.random.choice((("<ul>", "li"), ("<ol>", "li"), ("<table><tr>", "td"), ('<ul class="list">', "li")))
        longest = self.random.choice((1, 3, 12))
        return self.wrapped(opening, [(f"<{item}>{self.words(1, longest).capitalize()}</{item}>", True) for _ in range(self.random.randint(2, 8))])

    def aside(self) -> list[tuple[str, bool]]:
        kind = self.random.choice(tuple(ASIDE))
        opening = self.random.choice(ASIDE[kind])
        inner = self.random.choice(("", "", "<div>", '<div class="comment">', '<div class="item">'))
        make = {
            "links": lambda: f"<li><a href=x>{self.words(1, 4)}</a></li>",
            "lines": lambda: f"<div>{self.random.choice(('', '© ', ''))}{self.words(1, 12)}{self.random.choice(('', '.'))}</div>",
            "prose": lambda: f"{inner}<p>{self.prose()}</p>{'</div>' if inner else ''}",
            "form": lambda: f"<label>{self.words(1, 3)}</label>",
        }[kind]
        return self.wrapped(opening, [(make(), False) for _ in range(self.random.randint(1, 6))])

    def wrapped(self, opening: str, blocks: list[tuple[str, bool]]) -> list[tuple[str, bool]]:
        """The blocks inside an element; its tags become part of the first and the last."""
        closing = "".join(f"</{tag.split()[0].strip('<>')}>" for tag in reversed(opening.replace("><", ">\n<").split("\n")))
        (first, label), *rest = blocks
        blocks = [(opening + first, label), *rest]
        return [*blocks[:-1], (blocks[-1][0] + closing, blocks[-1][1])]

    def page(self) -> list[tuple[str, bool]]:
        main = [(f"<h1>{self.words(1, 12)}</h1>", True)]
        for _ in range(self.random.choice((0, 1, 2, 3, 5, 8, 13))):
            kind = self.random.random()
            main += self.aside() if kind < 0.08 else self.main_list() if kind < 0.2 else [(self.main_block(), True)]
        before = [b for _ in range(self.random.randint(0, 3)) for b in self.aside()]
        after = [b for _ in range(self.random.randint(0, 3)) for b in self.aside()]
        page = before + self.wrapped(self.random.choice(MAIN), main) + after
        return self.wrapped(self.random.choice(WRAPPERS), page) if self.random.random() < 0.5 else page
