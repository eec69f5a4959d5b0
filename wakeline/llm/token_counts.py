"""Token counts that follow edits without encoding a whole text again.

A text is encoded once. The characters and tokens of its pre-tokens, the leaves
of its segment tree, are kept in a table beside it. Edits then encode only what
they touch, and return the leaves for the edits after them.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wakeline.llm.bpe import RANK_FILE, Merger, open_merger
from wakeline.llm.columns import append_columns
from wakeline.llm.pretokens import cut_texts


class CountTree:
    """A segment tree over the pre-tokens of one text, with characters and tokens summed per subtree.

    A span edited once becomes a single leaf; the leaves that it covered stay
    with nothing in them, so the tree keeps its shape.
    """

    def __init__(self, text: str, starts: np.ndarray, tokens: np.ndarray):
        self.size = 1 << max(0, int(len(starts) - 1).bit_length())
        sums = np.zeros((2, 2 * self.size), np.int64)
        sums[0, self.size:self.size + len(starts)] = np.diff(np.append(starts, len(text)))
        sums[1, self.size:self.size + len(starts)] = tokens
        level = self.size
        while level > 1:
            sums[:, level // 2:level] = sums[:, level:2 * level:2] + sums[:, level + 1:2 * level:2]
            level //= 2
        self.characters, self.tokens = sums[0].tolist(), sums[1].tolist()
        bounds = [*starts.tolist(), len(text)]
        self.leaves = [text[a:b] for a, b in zip(bounds, bounds[1:])]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def _find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where that leaf starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if position >= start + self.characters[node]:
                start += self.characters[node]
                node += 1
        return min(node - self.size, len(self.leaves) - 1), start

    def touched(self, edits: list[dict]) -> list[tuple[int, int, str]]:
        """Leaf ranges that edits touch, with their new text.

        Edits (``start``, ``stop``, ``value``) don't overlap. A range reaches on
        either side to the next place where white space follows something else
        and that the edit leaves alone. A pre-token always starts there, and
        nothing behind it changes how the text before it is cut.
        """
        ranges: list[list] = []
        for e in sorted(edits, key=lambda e: (e["start"], e["stop"])):
            low, at = self._find(max(e["start"] - 1, 0)) if self.leaves else (0, 0)
            while low > 0 and not (self._cuts(low) and at < e["start"]):
                low -= 1
                at -= len(self.leaves[low])
            if ranges and low < ranges[-1][1]:
                low, high, at, held, end = ranges.pop()
            else:
                high, held, end = low, [], at
            while high < len(self.leaves) and not (end > e["stop"] and self._cuts(high)):
                end += len(self.leaves[high])
                high += 1
            ranges.append([low, high, at, [*held, e], end])
        out = []
        for low, high, at, held, _ in ranges:
            text, parts, done = "".join(self.leaves[low:high]), [], 0
            for e in held:
                parts += text[done:e["start"] - at], e["value"]
                done = e["stop"] - at
            out.append((low, high, "".join([*parts, text[done:]])))
        return out

    def _cuts(self, leaf: int) -> bool:
        """Whether this leaf starts with white space after something else."""
        text = self.leaves[leaf]
        if not text or not text[0].isspace():
            return False
        before = leaf - 1
        while before >= 0 and not self.leaves[before]:
            before -= 1
        return before >= 0 and not self.leaves[before][-1].isspace()

    def kept(self) -> np.ndarray:
        """Characters and tokens of the leaves that hold any text."""
        leaves = np.array([side[self.size:self.size + len(self.leaves)] for side in (self.characters, self.tokens)], np.int32).reshape(2, -1)
        return leaves[:, leaves[0] > 0]

    def settle(self, low: int, high: int, text: str, tokens: int) -> None:
        """Put a range's new text and its number of tokens in place."""
        if not self.leaves:
            self.leaves = [""]
        for leaf in range(low, max(high, low + 1)):
            self.leaves[leaf] = text if leaf == low else ""
            node = leaf + self.size
            more = (len(text) if leaf == low else 0) - self.characters[node], (tokens if leaf == low else 0) - self.tokens[node]
            while node and any(more):
                self.characters[node] += more[0]
                self.tokens[node] += more[1]
                node //= 2


TREE = T.StructField("tree", T.BinaryType())


def pack_leaves(leaves: np.ndarray) -> bytes:
    """Characters and tokens of a text's pre-tokens, in about a byte for each."""
    return zlib.compress(leaves.astype("<i4").tobytes(), 1)


def unpack_leaves(tree: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(tree), "<i4").reshape(2, -1)


def _leaves(texts: pa.Array, merger: Merger) -> list[np.ndarray]:
    cut = cut_texts(texts)
    ends = np.append(cut.characters[1:], 0)
    some = np.diff(cut.first) > 0
    ends[cut.first[1:][some] - 1] = pc.utf8_length(texts.fill_null("")).to_numpy()[some]
    return np.split(np.stack([ends[:len(cut.characters)] - cut.characters, merger.encode(cut)[1]]), cut.first[1:-1], axis=1)


def plant_trees(docs: DataFrame, text: str = "text", tokenizers: str | None = None, rank_file: str = RANK_FILE) -> DataFrame:
    """Encode each text and add ``tree``, the characters and tokens of its pre-tokens (see ``unpack_leaves``).

    Write the result to count after later edits. A text that is null or empty has no leaves.
    """

    def start():
        merger = open_merger(tokenizers, rank_file)
        return lambda texts: [[pack_leaves(leaves) for leaves in _leaves(texts, merger)]]

    return append_columns(docs, text, [TREE], start)


def count_after_edits(trees: DataFrame, text: str = "text", edits: str = "edits", tokenizers: str | None = None,
                      rank_file: str = RANK_FILE, keep_trees: bool = True) -> DataFrame:
    """Apply edits to texts with their trees (see ``plant_trees``), and count tokens before and after.

    ``edits`` is an array of structs with ``start``, ``stop`` (characters of
    ``text``) and ``value``, without overlap. Added are ``n_tokens``,
    ``n_tokens_edited`` and ``n_encoded_again``, the characters that had to be
    encoded. The text and its tree are replaced by the edited ones, so that
    further edits can follow; without ``keep_trees`` text, edits and tree are left out. A null text counts as empty and stays null unless
    it is edited; null edits are none. A row whose tree is null is encoded whole.
    """
    trees_out = [T.StructField(text, T.StringType()), TREE] if keep_trees else []
    fields = [*trees_out, *(T.StructField(n, T.LongType()) for n in ("n_tokens", "n_tokens_edited", "n_encoded_again"))]

    def start():
        merger = open_merger(tokenizers, rank_file)

        def count(texts: pa.Array, changes: pa.Array, kept: pa.Array):
            again = np.zeros(len(texts), np.int64)
            leaves = [None if tree is None else unpack_leaves(tree) for tree in kept.to_pylist()]
            if bare := [row for row, own in enumerate(leaves) if own is None]:
                whole = texts.take(pa.array(bare))
                again[bare] = pc.utf8_length(whole.fill_null("")).to_numpy()
                for row, own in zip(bare, _leaves(whole, merger)):
                    leaves[row] = own
            before = np.array([own[1].sum() for own in leaves], np.int64)
            after = before.copy()
            trees, work = {}, []
            for row, edits_ in enumerate(changes.to_pylist()):
                if edits_:
                    sizes, tokens = leaves[row]
                    trees[row] = CountTree(texts[row].as_py() or "", np.cumsum(sizes) - sizes, tokens)
                    work += [(row, *r) for r in trees[row].touched(edits_)]
            if not work:
                return *((texts, [*map(pack_leaves, leaves)]) if keep_trees else ()), before, after, again
            new = cut_texts(pa.array([w[-1] for w in work]))
            upto = np.concatenate([[0], np.cumsum(merger.encode(new)[1])])
            for (row, low, high, part), n in zip(work, np.diff(upto[new.first]).tolist()):
                trees[row].settle(low, high, part, n)
                again[row] += len(part)
            for row, tree in trees.items():
                after[row] = tree.total
            if not keep_trees:
                return before, after, again
            edited = texts.to_pylist()
            for row, tree in trees.items():
                edited[row], leaves[row] = "".join(tree.leaves), tree.kept()
            return edited, [*map(pack_leaves, leaves)], before, after, again

        return count

    return append_columns(trees, [text, edits, TREE.name], fields, start, drop=() if keep_trees else (text, edits, TREE.name))
