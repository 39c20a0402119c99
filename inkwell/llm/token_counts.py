"""Token counts that follow edits, by a segment tree over the pre-tokens of each document."""

from __future__ import annotations

import base64
import os
import re

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split pattern of the byte-level vocabularies: a text's pre-tokens, which tokens never cross.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a new leaf, up to the next place to cut.
LEAF_CHARS = 400
#: A pre-token always starts at a single space between two word characters, whatever else surrounds it.
CUT = re.compile(r"(?<=\w) (?=\w)")

_encoders: dict[str, tiktoken.Encoding] = {}


def encoder(rank_file: str) -> tiktoken.Encoding:
    """The encoder for a rank file, made at its first use."""
    if rank_file not in _encoders:
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        _encoders[rank_file] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _encoders[rank_file]


def cut_text(text: str) -> list[str]:
    """The text in runs of whole pre-tokens."""
    leaves, start = [], 0
    while match := CUT.search(text, start + LEAF_CHARS):
        leaves.append(text[start : match.start()])
        start = match.start()
    return [*leaves, text[start:]]


class TokenTree:
    """Characters and tokens of a text, summed over a binary tree whose leaves are runs of pre-tokens.

    Node 1 is the root and nodes 2i and 2i + 1 lie below node i.
    """

    def __init__(self, chars: list[int], tokens: list[int], encoding: tiktoken.Encoding):
        self.chars, self.tokens, self._encode = chars, tokens, encoding.encode_ordinary

    @classmethod
    def of(cls, text: str, encoding: tiktoken.Encoding) -> TokenTree:
        leaves = cut_text(text)
        half = 1 << (len(leaves) - 1).bit_length()
        spare = [0] * (half - len(leaves))
        chars = [0] * half + [len(leaf) for leaf in leaves] + spare
        tokens = [0] * half + [len(encoding.encode_ordinary(leaf)) for leaf in leaves] + spare
        for i in range(half - 1, 0, -1):
            chars[i], tokens[i] = chars[2 * i] + chars[2 * i + 1], tokens[2 * i] + tokens[2 * i + 1]
        return cls(chars, tokens, encoding)

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` (the last with text, if it is the end), and its start."""
        node, start, half = 1, 0, len(self.chars) // 2
        at = min(at, max(0, self.chars[1] - 1))
        while node < half:
            node *= 2
            if at - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, text: str, start: int, removed: int, inserted: str) -> tuple[str, int]:
        """Replace ``removed`` characters from ``start`` on; the new text and how much of it was encoded anew.

        The leaves that the edit touches are encoded anew, from the one that holds the second character
        before the edit to the first whose end is still a place to cut: cuts depend on the characters
        next to them.
        """
        start = min(max(0, start), len(text))
        removed = min(max(0, removed), len(text) - start)
        new = text[:start] + inserted + text[start + removed :]
        first, region = self._leaf(max(0, start - 2))
        last, end = self._leaf(start + removed)
        end += self.chars[last] + len(new) - len(text)
        while end < len(new) and not CUT.match(new, end):
            last += 1
            end += self.chars[last]
        leaves = cut_text(new[region:end])
        places = last - first + 1
        leaves = leaves[: places - 1] + ["".join(leaves[places - 1 :])]
        for i in range(places):
            leaf = leaves[i] if i < len(leaves) else ""
            self._set(first + i, len(leaf), len(self._encode(leaf)))
        return new, end - region

    def _set(self, node: int, chars: int, tokens: int) -> None:
        """Change a leaf and the sums above it."""
        chars, tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += chars
            self.tokens[node] += tokens
            node //= 2


def default_ranks() -> str:
    """The general-purpose rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_tree(text: Column, rank_file: str) -> Column:
    """Segment tree of each text: a struct of ``chars`` and ``tokens``, arrays with the root at index 1.

    NULL counts as empty.  The file is read where the tasks run.
    """

    @F.pandas_udf("chars array<int>, tokens array<int>")
    def built(texts: pd.Series) -> pd.DataFrame:
        trees = [TokenTree.of(t or "", encoder(rank_file)) for t in texts]
        return pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    return built(text)


def edited_token_tree(text: Column, tree: Column, edits: Column, rank_file: str) -> Column:
    """Apply edits to texts and their trees: ``text``, ``chars``, ``tokens`` and ``encoded_chars``.

    ``edits`` is an array of structs (``start``, ``removed``, ``inserted``), applied in order, each to
    the text that the one before left.  Positions outside the text are moved to its ends; NULL edits
    change nothing.  ``encoded_chars`` says how much text was encoded anew.
    """

    @F.pandas_udf("text string, chars array<int>, tokens array<int>, encoded_chars bigint")
    def applied(texts: pd.Series, trees: pd.DataFrame, changes: pd.Series) -> pd.DataFrame:
        rows = []
        for now, chars, tokens, own in zip(texts, trees["chars"], trees["tokens"], changes):
            now, changed, encoded = now or "", TokenTree(list(chars), list(tokens), encoder(rank_file)), 0
            for edit in [] if own is None else own:
                if edit is not None:
                    now, n = changed.edit(now, edit["start"] or 0, edit["removed"] or 0, edit["inserted"] or "")
                    encoded += n
            rows.append((now, changed.chars, changed.tokens, encoded))
        return pd.DataFrame(rows, columns=["text", "chars", "tokens", "encoded_chars"])

    return applied(text, tree, edits)


def count_edited(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    edits_column: str = "edits",
    rank_file: str | None = None,
) -> DataFrame:
    """Token counts before and after edits, one row per document.

    Columns: the id, ``n_tokens``, ``n_tokens_edited``, ``n_chars_edited`` and ``encoded_chars``, the
    characters that were encoded to follow the edits.
    """
    rank_file = rank_file or default_ranks()
    text = F.col(text_column)
    trees = documents.select(
        F.col(id_column), text.alias("text"), F.col(edits_column).alias("edits"), token_tree(text, rank_file).alias("tree")
    )
    after = edited_token_tree(F.col("text"), F.col("tree"), F.col("edits"), rank_file)
    return trees.withColumn("after", after).select(
        id_column,
        F.col("tree.tokens")[1].alias("n_tokens"),
        F.col("after.tokens")[1].alias("n_tokens_edited"),
        F.col("after.chars")[1].alias("n_chars_edited"),
        "after.encoded_chars",
    )
