"""A double-array trie of byte strings that many text positions walk at the same time."""

from __future__ import annotations

import numpy as np

#: Bytes between phrases and between words.
NEWLINE, SPACE = 10, 32
#: Random bases that a node tries.
TRIES = 100


def _edges(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent node and byte of every node but the root (node 0), and the node at which each key ends.

    ``keys`` are sorted and distinct, so that keys with a common beginning are neighbours.
    """
    lengths = np.fromiter(map(len, keys), np.int64, len(keys))
    text = np.frombuffer(b"".join(keys), np.uint8)
    starts = np.cumsum(lengths) - lengths
    parents, symbols, count = [], [], 1
    node, alive = np.zeros(len(keys), np.int32), np.flatnonzero(lengths > 0)
    depth = 0
    while len(alive):
        symbol, parent = text[starts[alive] + depth], node[alive]
        first = np.r_[True, (parent[1:] != parent[:-1]) | (symbol[1:] != symbol[:-1])]
        node[alive] = count - 1 + np.cumsum(first)
        parents.append(parent[first])
        symbols.append(symbol[first])
        count += int(first.sum())
        depth += 1
        alive = alive[lengths[alive] > depth]
    return np.concatenate([np.zeros(0, np.int32), *parents]), np.concatenate([np.zeros(0, np.uint8), *symbols]), node


def _place(parents: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """A base for every node, such that base + byte is another slot for every edge, and the slots needed.

    Nodes with many children choose first, while there is room.  In each try all nodes of a class draw a
    base at random, and those whose slots are free and not drawn by others keep it.  What finds no room
    gets slots of its own at the end.
    """
    draw = np.random.default_rng(0)
    base = np.zeros(len(parents) + 1, np.int32)
    children = np.bincount(parents, minlength=len(base))
    size = 2 * len(parents) + 512
    owner = np.full(size, -1, np.int32)
    owner[0] = 0  # the root's own slot
    for least, most in ((65, 256), (17, 64), (5, 16), (2, 4), (1, 1)):
        edges = np.flatnonzero((children[parents] >= least) & (children[parents] <= most))
        for _ in range(TRIES):
            if not len(edges):
                break
            parent, symbol = parents[edges], symbols[edges]
            place = np.cumsum(np.diff(parent, prepend=parent[0]) != 0)  # a node's edges are neighbours
            slots = draw.integers(0, size - 256, place[-1] + 1, np.int32)[place] + symbol
            tried = (np.bincount(place, owner[slots] >= 0) == 0)[place]
            owner[slots[tried]] = parent[tried]
            won = tried & (owner[slots] == parent)
            settled = (np.bincount(place, ~won) == 0)[place]
            owner[slots[won & ~settled]] = -1
            base[parent[settled]] = slots[settled] - symbol[settled]
            edges = edges[~settled]
        rest = np.unique(parents[edges])
        base[rest] = size + 256 * np.arange(len(rest))
        size += 256 * len(rest)
        owner = np.concatenate([owner, np.zeros(256 * len(rest), np.int32)])
    return base, size


class DoubleArrayTrie:
    """Finds which of many ``keys`` (sorted, distinct) text positions start with.

    The next state is ``base[state] + byte``, valid if ``check`` of it is the state.
    """

    def __init__(self, keys: list[bytes]):
        parents, symbols, ends = _edges(keys)
        bases, size = _place(parents, symbols)
        size += 256  # no byte leads beyond the arrays
        slot = np.zeros(len(parents) + 1, np.int32)
        slot[1:] = bases[parents] + symbols
        self.base = np.zeros(size, np.int32)
        self.base[slot] = bases
        self.check = np.full(size, -1, np.int32)
        self.check[slot[1:]] = slot[parents]
        self.number = np.full(size, -1, np.int32)
        self.number[slot[ends]] = np.arange(len(keys))
        self.keys = len(keys)

    def walk(self, word: bytes) -> int | None:
        """State after ``word`` from the root, or None if no key starts with it."""
        state = 0
        for symbol in word:
            after = int(self.base[state]) + symbol
            if self.check[after] != state:
                return None
            state = after
        return state

    def count(self, text: np.ndarray, positions: np.ndarray, state: int = 0) -> np.ndarray:
        """How often each key, less what led to ``state``, starts at one of the positions and ends before
        a space or a newline.  ``text`` ends with a newline."""
        found = np.zeros(self.keys, np.int64)
        states = np.full(len(positions), state, np.int32)
        while len(positions):
            symbols = text[positions]
            ended = self.number[states[(symbols == SPACE) | (symbols == NEWLINE)]]
            found += np.bincount(ended[ended >= 0], minlength=self.keys)
            after = self.base[states] + symbols
            valid = self.check[after] == states
            states, positions = after[valid], positions[valid] + 1
        return found
