"""Byte-level BPE: texts to token ids and back.

A text is split into pre-tokens by a pattern, word by word where that gives the same. Within each, the adjacent pair of
lowest merge rank is merged until no pair has a rank. The distinct
pre-tokens of a batch of texts are merged together, as one linked list of tokens with
borders. The pairs wait in a queue with a bucket of places per rank; a bitmap of several levels,
each bit of which stands for a word of the level below, leads to the lowest bucket
in use by a few find-first-set steps. Places of pairs that a merge has broken up stay
in their buckets and are skipped when met. So the work grows with the length of a
pre-token, not with its square, however long it is.
"""

from __future__ import annotations

import base64
import sys
from array import array
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Contractions, then runs of letters, digits or signs with a blank before them, then white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of texts that are encoded together, and of pre-tokens that are merged together. Merging takes a hundred times their size in memory.
TEXTS, PIECES = 1 << 24, 1 << 20
#: Texts that are decoded together.
ROWS = 500
#: Bits in a word of the bitmap.
WORD = 256
BITS = [1 << i for i in range(WORD)]
#: Rank of a pair that does not merge.
NONE = -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a local file of lines ``<token in base 64> <rank>``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in filter(None, map(bytes.split, lines))}


class RankQueue:
    """Places by rank; the bucket of the lowest rank comes first."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels = []
        while ranks > 1 or not self.levels:
            ranks = -(-ranks // WORD)
            self.levels.append([0] * ranks)

    def push(self, ranks: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=NONE))
        stops = starts.tolist()[1:] + [ranks.size]
        for rank, start, stop in zip(ranks[starts].tolist(), starts.tolist(), stops):
            bucket = self.buckets.get(rank)
            if bucket is not None:
                bucket.append(places[start:stop])
                continue
            self.buckets[rank] = [places[start:stop]]
            for level in self.levels:
                rank, bit = rank // WORD, BITS[rank % WORD]
                word = level[rank]
                level[rank] = word | bit
                if word:
                    break

    def pop(self) -> tuple[int, np.ndarray]:
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = rank * WORD + (word & -word).bit_length() - 1
        at = rank
        for level in self.levels:
            at, bit = at // WORD, BITS[at % WORD]
            level[at] ^= bit
            if level[at]:
                break
        return rank, np.concatenate(self.buckets.pop(rank))


class Tokenizer:
    """Encodes and decodes by ``ranks``, which hold every single byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.split, self.by_word = regex.compile(pattern).findall, pattern == PATTERN
        self.queue = RankQueue(max(self.tokens) + 1)
        pairs = sorted((ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                       for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.pairs, merged = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        self.merged = merged.astype(np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What pairs of tokens merge to, or NONE."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), self.pairs.size - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], np.int32(NONE))

    def merge(self, pieces: list[bytes], singly: bool = False) -> list[bytes]:
        """Ids of each pre-token, as four bytes each.

        The pairs of a bucket are merged at once. That would differ from taking
        them one after the other only where a merge makes a pair of lower rank,
        which the usual vocabularies rule out; pre-tokens where it happens are
        done again ``singly``.
        """
        if not pieces:
            return []
        ends = np.cumsum([len(piece) for piece in pieces])
        token = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        owner, border = np.repeat(np.arange(ends.size, dtype=np.int32), np.diff(ends, prepend=0)), np.zeros(token.size + 1, bool)
        border[0] = border[ends] = True
        # A token is known by its start. These hold its neighbours and what the pair it leads merges to.
        after, before = np.arange(1, token.size + 1, dtype=np.int32), np.arange(-1, token.size, dtype=np.int32)
        pair, alive = np.full(token.size, NONE, np.int32), np.ones(token.size, bool)
        again, queue = np.zeros(ends.size, bool), self.queue
        rank, places = 0, np.flatnonzero(~border[1:]).astype(np.int32)
        while True:
            found = pair[places] = self._rank(token[places], token[after[places]])
            again[owner[places[(found != NONE) & (found < rank)]]] = True
            some = found != NONE
            queue.push(found[some], places[some])
            if not queue.buckets:
                break
            rank, at = queue.pop()
            at = at[pair[at] == rank]
            if at.size > 1:
                at.sort()
                if singly:
                    first = np.unique(owner[at], return_index=True)[1]
                    later = np.delete(at, first)
                    queue.push(np.full(later.size, rank), later)
                    at = at[first]
                # Of pairs that overlap, as in a run of one letter, every second one stays.
                order, alone = np.arange(at.size), np.append(True, after[at[:-1]] != at[1:])
                at = at[(order - np.maximum.accumulate(np.where(alone, order, 0))) % 2 == 0]
            gone = after[at]
            end = after[gone]
            touching = np.append(False, end[:-1] == at[1:])[:at.size] & ~border[at]
            next_to = at[touching]
            if next_to.size:
                between = self._rank(np.full(next_to.size, rank), token[next_to])
                again[owner[next_to[(between != NONE) & (between < rank)]]] = True
            token[at], after[at], before[end], pair[gone], pair[at], alive[gone] = rank, end, at, NONE, NONE, False
            places = np.concatenate([at[~border[end]], before[at[~border[at] & ~touching]]])
        ids = token[alive].astype(np.int32).tobytes()
        stops = (4 * np.cumsum(np.bincount(owner[alive]))).tolist()
        merged = [ids[a:b] for a, b in zip([0, *stops], stops)]
        if not singly and again.any():
            redo = np.flatnonzero(again).tolist()
            for i, one in zip(redo, self.merge([pieces[i] for i in redo], singly=True)):
                merged[i] = one
        return merged

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts; none for null."""
        words, pieces = _Words(), _Places()
        found = [self._words(text or "", words) for text in texts]
        # One flat list of numbers, as a list for each word would take most of the memory.
        inside, ends = array("i"), array("i", [0])
        for word in words:
            inside.extend([pieces[piece] for piece in self._pieces(word)])
            ends.append(len(inside))
        del words
        pieces = [piece.encode() for piece in pieces]
        ids = [self.ranks.get(piece) for piece in pieces]
        unknown = [piece for piece, known in zip(pieces, ids) if known is None]
        merged = (one for group in _groups([*map(len, unknown)], PIECES) for one in self.merge(unknown[group]))
        ids = [next(merged) if known is None else known.to_bytes(4, sys.byteorder) for known in ids]
        ids = [ids[inside[a]] if b - a == 1 else b"".join([ids[i] for i in inside[a:b]]) for a, b in pairwise(ends)]
        return [np.frombuffer(b"".join(map(ids.__getitem__, some.tolist())), np.int32) for some in found]

    def _pieces(self, word: str | tuple[str]) -> list[str]:
        """Pre-tokens of a word with the blank before it, or of a beginning."""
        if isinstance(word, tuple):
            return self.split(word[0])
        return [f" {word}"] if word.isascii() and word.isalpha() else self.split(f" {word}")

    def _words(self, text: str, words: _Words) -> np.ndarray:
        """Numbers of the words of a text, or of the text as a whole if it cannot be split at its blanks."""
        if self.by_word:
            first, *others = text.split(" ")
            found = np.fromiter(map(words.__getitem__, [(first,), *others]), np.int32)
            if found.min() >= 0:
                return found
        place = words[text,]
        return np.array([place if place >= 0 else ~place], np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _Places(dict):
    """Numbers for pre-tokens in the order in which they are first asked for."""

    def __missing__(self, piece: str) -> int:
        place = self[piece] = len(self)
        return place


class _Words(_Places):
    """Numbers for words that follow a blank, and for beginnings of texts, which are in a tuple.

    No pre-token goes on from one word into the blank before the next. That does not hold where
    more white space touches the blank; such words have negative numbers.
    """

    def __missing__(self, word: str | tuple[str]) -> int:
        text = word[0] if isinstance(word, tuple) else word
        place = self[word] = len(self) if text and text == text.strip() else ~len(self)
        return place


def _groups(sizes: Sequence[int], most: int) -> list[slice]:
    """Neighbours together, up to about ``most`` in all."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most, prepend=-1)).tolist()
    return [slice(a, b) for a, b in zip(starts, [*starts[1:], len(sizes)])]


def _on_executors(spark: SparkSession, ranks: dict[bytes, int], pattern: str):
    """A function that gives each Python worker its one tokenizer."""
    sent, made = spark.sparkContext.broadcast((ranks, pattern)), []

    def tokenizer() -> Tokenizer:
        if not made:
            made.append(Tokenizer(*sent.value))
        return made[0]

    return tokenizer


def encode(docs: DataFrame, text_col: str, ranks: dict[bytes, int], to: str = "tokens", *,
           pattern: str = PATTERN) -> DataFrame:
    """``docs`` with a column ``to``: the ids of every whole text.

    Null and empty texts have no ids. All rows and other columns stay; a column
    already called ``to`` is replaced. The strings of special tokens are
    ordinary text. Texts are encoded a few at a time, so that memory is bounded by
    TEXTS and the longest text. The ranks are broadcast, so their size is that of the vocabulary.
    """
    tokenizer = _on_executors(docs.sparkSession, ranks, pattern)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        found = [some for group in _groups(sizes, TEXTS) for some in tokenizer().encode(texts[group].to_pylist())]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([*found, np.empty(0, np.int32)]))

    # Else Spark would encode once for each use of the ids.
    return docs.withColumn(to, ids.asNondeterministic()(text_col))


def decode(rows: DataFrame, ids_col: str, ranks: dict[bytes, int], to: str = "decoded") -> DataFrame:
    """``rows`` with a column ``to``: the bytes that the ids stand for; null ids give no bytes.

    All rows and other columns stay; a column already called ``to`` is replaced.
    An id without a token is an error.
    """
    tokens = rows.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    @F.arrow_udf("binary")
    def text(lists: pa.Array) -> pa.Array:
        token = tokens.value.__getitem__
        # Joined a few at a time, so that few texts are held twice.
        parts = [pa.array([b"".join(map(token, ids.values.to_numpy(zero_copy_only=False).tolist())) if ids.is_valid else b""
                           for ids in lists[start:start + ROWS]], pa.binary()) for start in range(0, len(lists), ROWS)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return rows.withColumn(to, text(ids_col))
