"""Byte-level BPE encoding and decoding by a public rank file."""

from __future__ import annotations

import base64
import heapq
import os
from copy import copy
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wakeline.llm.columns import append_columns
from wakeline.llm.pretokens import Pretokens, cut_texts
from wakeline.llm.textscan import hash_spans, runs

RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> dict[bytes, int]:
    """Ranks from ``folder``, by default the one that the environment's TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairRanks:
    """The rank of joining two tokens, looked up for whole arrays; negative numbers are no tokens."""

    NONE = (1 << 24) - 1

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(a << 32 | b, rank) for token, rank in ranks.items() for cut in range(1, len(token))
                 if (a := ranks.get(token[:cut])) is not None and (b := ranks.get(token[cut:])) is not None]
        pairs.sort()
        self.keys, self.values = np.array([*pairs, (1 << 62, self.NONE)], np.int64).T.copy()

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.values[at], self.NONE)


class Merger:
    """Token ids of pre-tokens; each different pre-token is merged once and then remembered.

    Pre-tokens are remembered by 64-bit hashes, those that are tokens from the
    start. The memory is emptied when it holds over ``limit`` others.
    """

    #: Pre-tokens of more bytes are merged one by one, shorter ones together with those of the same range of sizes.
    LONG = 200
    SIZES = (0, 8, 16, 32, 64, LONG)

    def __init__(self, ranks: dict[bytes, int], limit: int = 250_000):
        self.ranks, self.limit = ranks, limit
        self.pair_ranks = PairRanks(ranks)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.byte_pairs = self.pair_ranks(self.of_byte[:, None], self.of_byte)
        ends = np.cumsum(np.fromiter(map(len, ranks), np.int64, len(ranks)))
        hashes = hash_spans(np.frombuffer(b"".join(ranks), np.uint8), np.append(0, ends[:-1]), ends)
        order = np.argsort(hashes)
        self.whole = hashes[order], np.fromiter(ranks.values(), np.int32, len(ranks))[order]
        self._forget()

    def _forget(self) -> None:
        self.keys, self.tokens = self.whole
        self.starts = np.arange(len(self.keys))
        self.sizes = np.ones(len(self.keys), np.int64)

    def fresh(self) -> Merger:
        """A merger by the same ranks with a memory of its own."""
        other = copy(self)
        other._forget()
        return other

    def encode(self, cut: Pretokens) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pre-tokens one after the other, and how many each has."""
        if len(self.keys) > self.limit + len(self.ranks):
            self._forget()
        keys, which = np.unique(hash_spans(cut.data, cut.starts, cut.ends), return_inverse=True)
        slot = np.searchsorted(self.keys, keys)
        new = self.keys.take(slot, mode="clip") != keys
        if new.any():
            example = np.empty(len(keys), np.int64)
            example[which] = np.arange(len(which))
            at = example[new]
            tokens, starts, sizes = self.merge(cut.data, cut.starts[at], cut.ends[at])
            self.keys = np.insert(self.keys, slot[new], keys[new])
            self.starts = np.insert(self.starts, slot[new], starts + len(self.tokens))
            self.sizes = np.insert(self.sizes, slot[new], sizes)
            self.tokens = np.concatenate([self.tokens, tokens])
            slot += np.cumsum(new) - new
        slot = slot[which]
        return self.tokens[runs(self.starts[slot], self.sizes[slot])], self.sizes[slot]

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each span, join the adjacent pair of lowest rank, the leftmost of equals, until no pair has a rank.

        Returns all tokens, and where each span's tokens start and how many it has.
        """
        lengths = ends - starts
        found, first, sizes, upto = [], np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), 0

        def add(spans: np.ndarray, tokens: np.ndarray, counts: np.ndarray) -> None:
            nonlocal upto
            first[spans], sizes[spans] = upto + np.cumsum(counts) - counts, counts
            found.append(tokens.astype(np.int32))
            upto += len(tokens)

        for over, longest in zip(self.SIZES, self.SIZES[1:]):
            if len(spans := np.flatnonzero((lengths > over) & (lengths <= longest))):
                add(spans, *self._merge_side_by_side(data, starts[spans], lengths[spans]))
        for i in np.flatnonzero(lengths > self.LONG):
            tokens = np.array(self._merge_long(data[starts[i]:ends[i]].tobytes()))
            add(np.array([i]), tokens, np.array([len(tokens)]))
        return np.concatenate(found), first, sizes

    def _merge_side_by_side(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each round joins one pair of every span.

        Spans are columns, with a margin above the first and below the last
        byte. A joined pair's token lies where its left one was.
        """
        width, none = len(starts), self.pair_ranks.NONE << 8
        row = np.arange(lengths.max() + 2)[:, None]
        inside = (row > 0) & (row <= lengths)
        raw = data.take(starts + row - 1, mode="clip")
        tokens = np.where(inside, self.of_byte[raw], -1)
        # The rank of joining each token with the next one, and its row.
        joins = np.full(tokens.shape, none, np.uint32)
        joins[:-1] = np.where(inside[:-1] & inside[1:], self.byte_pairs[raw[:-1], raw[1:]] << 8 | row[:-1], none)
        place = np.arange(tokens.size, dtype=np.int32)
        before, after = place - width, place + width
        token, join = tokens.reshape(-1), joins.reshape(-1)
        while True:
            lowest = joins.min(axis=0)
            column = np.flatnonzero(lowest < none)
            if not len(column):
                break
            lowest = lowest[column].astype(np.int64)
            at = (lowest & 255) * width + column
            gone = after[at]
            right, left = after[gone], before[at]
            token[at], token[gone], join[gone] = lowest >> 8, -1, none
            after[at], before[right] = right, at
            join[at] = self.pair_ranks(token[at], token[right]) << 8 | lowest & 255
            join[left] = self.pair_ranks(token[left], token[at]) << 8 | left // width
        kept = tokens.T >= 0
        return tokens.T[kept], kept.sum(axis=1)

    def _merge_long(self, raw: bytes) -> list[int]:
        """The same for one pre-token, with a heap of pairs."""
        ranks, n = self.ranks, len(raw)
        end = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        alive = [True] * n
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and end[i] < n:
                stop = end[end[i]]
                rank = ranks.get(raw[i:stop])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, stop))

        for i in range(n - 1):
            offer(i)
        while heap:
            _, i, stop = heapq.heappop(heap)
            if not alive[i] or end[i] >= n or end[end[i]] != stop:
                continue
            alive[end[i]] = False
            end[i] = stop
            if stop < n:
                before[stop] = i
            offer(before[i])
            offer(i)
        return [ranks[raw[i:end[i]]] for i in range(n) if alive[i]]


@lru_cache(maxsize=2)
def _merger(path: str, changed: int) -> Merger:
    return Merger(read_ranks(*os.path.split(path)))


def open_merger(folder: str | None = None, name: str = RANK_FILE) -> Merger:
    """A merger by the ranks that ``read_ranks`` finds; a process prepares them once, and again when the file has changed."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    return _merger(path, os.stat(path).st_mtime_ns).fresh()


def encode_texts(docs: DataFrame, text: str = "text", tokenizers: str | None = None,
                 rank_file: str = RANK_FILE, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``ids``, the tokens of the whole text, and ``offsets``, the character at which each pre-token starts.

    A null or empty text has no tokens. Special tokens' strings are ordinary text.
    ``tokenizers`` is the folder with the rank file, present on every machine.
    """
    fields = [T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
              T.StructField("offsets", T.ArrayType(T.IntegerType(), False))]

    def start():
        merger = open_merger(tokenizers, rank_file)

        def encode(texts: pa.Array):
            cut = cut_texts(texts)
            ids, sizes = merger.encode(cut)
            upto = np.concatenate([[0], np.cumsum(sizes)])
            return (pa.ListArray.from_arrays(pa.array(upto[cut.first], pa.int32()), pa.array(ids)),
                    pa.ListArray.from_arrays(pa.array(cut.first, pa.int32()), pa.array(cut.characters, pa.int32())))

        return encode

    return append_columns(docs, text, fields, start, drop)


def decode_ids(docs: DataFrame, ids: str = "ids", tokenizers: str | None = None, rank_file: str = RANK_FILE,
               drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for; empty for null or no ids."""

    def start():
        ranks = read_ranks(tokenizers, rank_file)
        token = dict(zip(ranks.values(), ranks.keys()))

        def decode(rows: pa.Array):
            return [[b"".join(map(token.__getitem__, ids_.values.to_numpy().tolist())) if ids_.is_valid and len(ids_) else b"" for ids_ in rows]]

        return decode

    return append_columns(docs, ids, [T.StructField("decoded", T.BinaryType())], start, drop)
