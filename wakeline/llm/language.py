"""Language identification with unigram piece models, summed over all segmentations.

A word can be cut into vocabulary pieces in many ways. A language gives each
piece a probability, and the word's probability is the sum over all cuts, which
a forward pass computes. A text is scored by its words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.llm.bpe import read_ranks
from wakeline.llm.columns import append_columns, text_slices
from wakeline.llm.textscan import Text, find_words, hash_spans, runs, text_bytes

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"
#: Longer words, such as whole clauses of scripts without spaces, are cut between characters into parts of about this many bytes.
WORD_BYTES = 48
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Pieces:
    """The vocabulary's pieces of letters, optionally after a space, found for whole arrays by a 64-bit key of their bytes."""

    BITS, FACTOR = 20, np.uint64(0x9E3779B97F4A7C15)
    STEP = np.uint64(0xD6E8FEB86659FD93)

    def __init__(self, folder: str | None = None, name: str = VOCABULARY):
        tokens = [(t, t.removeprefix(b" ")) for t in read_ranks(folder, name)]
        tokens = [t for t, letters in tokens if _LETTERS[list(letters)].all() and letters == letters.lower()]
        self.longest = max(map(len, tokens))
        keys = np.sort(np.concatenate([self.key(t) for t in tokens]))
        self.keys = np.append(keys, np.uint64(0))
        self.slots = np.full(1 << self.BITS, len(keys), np.int32)
        self.slots[self._slot(self.keys[:-1])] = np.arange(len(keys))

    def __len__(self) -> int:
        return len(self.keys) - 1

    def key(self, piece: bytes) -> np.ndarray:
        out = 0
        for letter in piece:
            out = (out * int(self.STEP) + letter) % (1 << 64)
        return np.array([out], np.uint64)

    def extend(self, keys: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The keys of pieces that are one byte longer."""
        return keys * self.STEP + letters

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * self.FACTOR) >> np.uint64(64 - self.BITS)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, or the number of pieces if it is none."""
        out = self.slots[self._slot(keys)]
        other = np.flatnonzero((self.keys[out] != keys) & (out < len(self)))
        at = np.searchsorted(self.keys[:-1], keys[other])  # two pieces may share a slot
        out[other] = np.where(self.keys[at] == keys[other], at, len(self))
        return out


class Lattice:
    """All vocabulary pieces within words that are ordered from long to short.

    Arrays are kept by offset within the word, so that entry i of each belongs to word i.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Pieces):
        self.sizes = ends - starts
        longest = int(self.sizes[0]) if len(starts) else 0
        self.reach = np.searchsorted(-self.sizes, -np.arange(1, longest + 1), side="right").tolist()  # words with a byte at each offset
        letters = [data[starts[:n] + at].astype(np.uint64) for at, n in enumerate(self.reach)]
        self.pieces: list[list[np.ndarray | None]] = []  # by length - 1 and offset; None where no word has a piece
        keys = letters
        for length in range(1, min(pieces.longest, longest) + 1):
            if length > 1:
                keys = [pieces.extend(keys[at][:len(letters[at + length - 1])], letters[at + length - 1]) for at in range(longest - length + 1)]
            found = np.split(pieces.find(np.concatenate(keys)), np.cumsum([len(k) for k in keys[:-1]]))
            self.pieces.append([f if f.min() < len(pieces) else None for f in found])

    def forward(self, p: np.ndarray) -> list[np.ndarray]:
        """By offset, the probability of each word up to there, by language. ``p``: of each piece, with a row of zeros at the end."""
        sums = [np.ones((len(self.sizes), p.shape[1]))]
        for at, n in enumerate(self.reach, 1):
            here = np.zeros((n, p.shape[1]))
            for k in range(1, min(at, len(self.pieces)) + 1):
                if (piece := self.pieces[k - 1][at - k]) is not None:
                    here += sums[at - k][:n] * p.take(piece, axis=0)
            sums.append(here)
        return sums

    def likelihood(self, p: np.ndarray) -> np.ndarray:
        """Each word's probability by language, summed over all ways to cut it."""
        out = np.ones((len(self.sizes), p.shape[1]))
        for at, sums in enumerate(self.forward(p)):
            low, high = np.searchsorted(-self.sizes, [-at, 1 - at])
            out[low:high] = sums[low:high]
        return out

    def expected(self, p: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all words and cuts by their probability. ``p`` is of one language."""
        before = [s[:, 0] for s in self.forward(p)]
        used = np.zeros(len(p))
        after = [np.where(self.sizes[:len(b)] == at, 1.0, 0.0) for at, b in enumerate(before)]
        weight = counts / self.likelihood(p)[:, 0]
        for at in range(len(before) - 1, -1, -1):
            for k in range(1, min(len(before) - 1 - at, len(self.pieces)) + 1):
                if (piece := self.pieces[k - 1][at]) is None:
                    continue
                n = len(piece)
                on = p[piece, 0] * after[at + k][:n]
                after[at][:n] += on
                used += np.bincount(piece, before[at][:n] * on * weight[:n], minlength=len(p))
        return used


class WordCounts(NamedTuple):
    data: np.ndarray
    starts: np.ndarray   # of each different word, from long to short
    ends: np.ndarray
    word: np.ndarray     # which of them each word of the texts is
    first: np.ndarray    # index of each text's first word, and the number of words


def scan_words(texts: pa.Array) -> WordCounts:
    """The lower-cased words of letters, each with a space before it."""
    spaced = pc.binary_join_element_wise(" ", pc.utf8_lower(texts.fill_null("")), "")
    data, offsets = text_bytes(spaced)
    data = np.where(_LETTERS[data], data, 32).astype(np.uint8)
    words = find_words(Text(data, offsets))
    starts, ends, first = words.starts - 1, words.ends, words.first
    if len(starts) and (ends - starts).max() > WORD_BYTES:
        parts = -(-(ends - starts) // WORD_BYTES)
        upto = np.concatenate([[0], np.cumsum(parts)])
        begin = np.repeat(starts, parts) + WORD_BYTES * runs(np.zeros(len(parts), np.int64), parts)
        for _ in range(3):  # back to the first byte of a character
            begin -= (data[begin] & 0xC0) == 0x80
        last = np.zeros(len(begin), bool)
        last[upto[1:] - 1] = True
        starts, ends, first = begin, np.where(last, np.repeat(ends, parts), np.roll(begin, -1)), upto[first]
    _, example, word = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    order = np.argsort(starts[example] - ends[example], kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return WordCounts(data, starts[example[order]], ends[example[order]], place[word], first)


class LanguageModel(NamedTuple):
    languages: list[str]
    prior: np.ndarray
    pieces: np.ndarray   # probability by piece and language


def _fit(texts: pa.Array, pieces: Pieces, rounds: int, floor: float) -> np.ndarray:
    """Piece probabilities that make the texts likely, by expectation maximisation."""
    p = np.full((len(pieces) + 1, 1), 1 / len(pieces))
    p[-1] = 0
    words = [(Lattice(w.data, w.starts, w.ends, pieces), np.bincount(w.word)) for w in map(scan_words, text_slices(texts)) if len(w.word)]
    for _ in range(rounds):
        p[:, 0] = floor + sum(lattice.expected(p, counts) for lattice, counts in words)
        p[-1] = 0
        p /= p.sum()
    return p[:-1, 0]


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", row_id: str = "doc_id", sample_rows: int = 1000,
                    rounds: int = 4, tokenizers: str | None = None) -> LanguageModel:
    """Fit a piece model for each value of ``lang`` on about ``sample_rows`` of its rows.

    The sample is drawn by a hash of ``row_id``, so that it is the same in
    every run. Each language is fitted in its own task. Rows without text or
    language are left out.
    """
    docs = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(row_id).alias("draw")).dropna()
    known = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}  # one row for each language
    if not known:
        return LanguageModel([], np.zeros(0), np.zeros((0, 0)))
    most = F.create_map(*(F.lit(x) for lang_, n in known.items() for x in (lang_, min(sample_rows << 30, n << 30) // n)))
    drawn = docs.filter(F.pmod("draw", F.lit(1 << 30)) < most[F.col("lang")]).select("lang", "text")

    def fit(table: pa.Table) -> pa.Table:
        p = _fit(table["text"].combine_chunks(), Pieces(tokenizers), rounds, floor=0.05)
        return pa.table({"lang": table["lang"][:1], "p": pa.array([p.tolist()])})

    rows = sorted(drawn.groupBy("lang").applyInArrow(fit, "lang string, p array<double>").collect())
    n = np.array([known[r["lang"]] for r in rows], float)
    return LanguageModel([r["lang"] for r in rows], n / max(n.sum(), 1), np.array([r["p"] for r in rows]).T)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", tokenizers: str | None = None,
                      drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``lang_pred``, the likeliest language of the whole text, and ``score``, its probability among those known.

    A text that is null or has no letter is ``und`` with score 0. If no language was learnt, other texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        languages, prior, p = shared.value
        pieces = Pieces(tokenizers)
        p = np.vstack([p, np.zeros(len(languages))]) if languages else np.zeros((len(pieces) + 1, 0))

        def identify(texts: pa.Array):
            lettered = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            if not languages:
                return [None if ok else UNDETERMINED for ok in lettered], np.zeros(len(texts))
            words = scan_words(texts)
            likely = np.log(np.maximum(Lattice(words.data, words.starts, words.ends, pieces).likelihood(p), 1e-300))
            sums = np.zeros((len(words.word) + 1, len(languages)))
            np.cumsum(likely[words.word], axis=0, out=sums[1:])
            total = np.diff(sums[words.first], axis=0) + np.log(prior)
            best = total.argmax(axis=1)
            score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            return [languages[b] if ok else UNDETERMINED for b, ok in zip(best.tolist(), lettered)], np.where(lettered, score, 0)

        return identify

    return append_columns(docs, text, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())], start, drop)


def held_out(row_id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` parts, dealt by the checksum of its id as text."""
    return F.crc32(F.col(row_id).cast("string")) % folds == fold
