"""Main text of web pages: a linear-chain conditional random field over leaf blocks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from inkwell.llm.html_blocks import Block, leaf_blocks
from inkwell.llm.practice_pages import PageMaker

#: Pages made for training, and steps of the fit.
PRACTICE_PAGES, STEPS = 1500, 150


def block_features(block: Block) -> frozenset[str]:
    """Ancestor tags, the words of their class, id and role, and the look of the text."""
    text = block.text
    return block.surroundings | {
        f"in {block.parent}",
        f"length {min(len(text) // 20, 8).bit_length()}",
        f"links {round(block.link_share * 3)}",
        f"ends {text[-1] if text[-1] in '.!?:' else ''}",
        f"opens {text[0] if text[0] in '©@#' else ''}",
        f"commas {min(text.count(','), 2)}",
    }


class BlockTagger:
    """Tells main text (1) from the rest (0), block by block, each in view of its neighbours."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights, self.steps = weights, steps.tolist()

    def tag(self, blocks: list[Block]) -> list[int]:
        """The most likely labels of a page's blocks, by Viterbi decoding."""
        stay = self.steps
        off, on, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            seen = sum(self.weights.get(f, 0.0) for f in block_features(block))
            to_off, to_on = (off + stay[0][0], on + stay[1][0]), (off + stay[0][1], on + stay[1][1])
            if i == 0:
                to_off, to_on = (0.0, -1e9), (0.0, -1e9)
            back.append((to_off[1] > to_off[0], to_on[1] > to_on[0]))
            off, on = max(to_off), max(to_on) + seen
        label, labels = int(on > off), []
        for choice in reversed(back):
            labels.append(label)
            label = int(choice[label])
        return labels[::-1]


def fit_tagger(pages: list[tuple[list[Block], list[int]]], steps: int = STEPS, penalty: float = 0.5) -> BlockTagger:
    """Fit the field to labelled pages by maximum likelihood (forward-backward, AdaGrad)."""
    numbers: dict[str, int] = {}
    longest = max(len(blocks) for blocks, _ in pages)
    labels, real = np.zeros((longest, len(pages))), np.zeros((longest, len(pages)))
    cell, column = [], []
    for p, (blocks, tags) in enumerate(pages):
        for t, block in enumerate(blocks):
            labels[t, p], real[t, p] = tags[t], 1
            for feature in sorted(block_features(block)):
                cell.append(t * len(pages) + p)
                column.append(numbers.setdefault(feature, len(numbers)))
    cell, column = np.array(cell), np.array(column)
    weights = np.zeros(len(numbers) + 4)
    squares = np.full(len(weights), 1e-6)
    pairs = np.stack([(1 - labels[:-1]) * (1 - labels[1:]), (1 - labels[:-1]) * labels[1:], labels[:-1] * (1 - labels[1:]), labels[:-1] * labels[1:]])
    known = (pairs * real[1:]).sum(axis=(1, 2))
    for _ in range(steps):
        on = np.bincount(cell, weights[column], real.size).reshape(real.shape)
        score = np.stack([np.zeros_like(on), on])
        step = weights[-4:].reshape(2, 2)
        forward, backward = np.zeros((longest, 2, len(pages))), np.zeros((longest, 2, len(pages)))
        forward[0] = score[:, 0]
        for t in range(1, longest):
            through = np.logaddexp(forward[t - 1, 0] + step[0][:, None], forward[t - 1, 1] + step[1][:, None]) + score[:, t]
            forward[t] = np.where(real[t] > 0, through, forward[t - 1])
        for t in range(longest - 2, -1, -1):
            ahead = backward[t + 1] + score[:, t + 1]
            through = np.logaddexp(step[:, :1] + ahead[0], step[:, 1:] + ahead[1])
            backward[t] = np.where(real[t + 1] > 0, through, backward[t + 1])
        whole = np.logaddexp(*forward[-1])
        likely = np.exp(forward[:, 1] + backward[:, 1] - whole) * real
        slope = np.bincount(column, (likely - labels * real).ravel()[cell], len(numbers))
        met = forward[:-1, :, None] + step[None, :, :, None] + (backward[1:] + score[:, 1:].swapaxes(0, 1))[:, None] - whole
        expected = (np.exp(np.minimum(met, 0)) * real[1:, None, None]).sum(axis=(0, 3)).ravel()
        slope = np.append(slope, expected - known) + penalty * weights
        squares += slope**2
        weights -= 0.5 * slope / np.sqrt(squares)
    return BlockTagger(dict(zip(numbers, weights.tolist())), weights[-4:].reshape(2, 2))


def practice(seed: int, count: int) -> list[tuple[list[Block], list[int]]]:
    """Blocks and labels of made-up pages."""
    maker, pages = PageMaker(seed), []
    for _ in range(count):
        made = maker.page()
        blocks = leaf_blocks("<html><body>" + "".join(html for html, _ in made) + "</body></html>")
        pages.append((blocks, [int(label) for _, label in made]))
    return pages


@lru_cache(1)
def trained_tagger() -> BlockTagger:
    """The tagger fitted on practice pages; the same every time."""
    return fit_tagger(practice(seed=1, count=PRACTICE_PAGES))


def extract(html: str | None, tagger: BlockTagger) -> str:
    """Main text of a page, its blocks joined by an empty line."""
    blocks = leaf_blocks(html)
    return "\n\n".join(b.text for b, label in zip(blocks, tagger.tag(blocks)) if label)


def main_text(html: Column, tagger: BlockTagger | None = None) -> Column:
    """Main text of each page; empty for NULL and for pages without any."""
    tagger = tagger or trained_tagger()

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([extract(page, tagger) for page in pages], dtype=object)

    return extracted(html)
