"""Byte-level BPE with a file of token ranks, by replaying the merges over many words at once.

The distinct words of a slice of the corpus lie in one array of tokens. An inverted index lists, for
each rank, the places whose pair of tokens merges at that rank. Ranks are taken in order; all places of a
rank merge together, and only the pairs beside them are looked up again and filed under their new rank.
A rare word costs no pass of its own, and a word of any length costs in proportion to it.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.llm.batches import row_slices
from transitflow.llm.bpe import PIECES

_NONE = np.int64(1) << 40
#: Places merged in one step. A place can hold back later ones in its word, which then wait unread.
_STEP = 1024

T = TypeVar("T")


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The ranks of a file with one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line.strip())}


class MergeReplay:
    """Encodes texts with token ranks. The rank of a token is its id; about `cached` chunks of text keep their ids."""

    def __init__(self, ranks: dict[bytes, int], cached: int = 400_000):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # Two tokens merge if their bytes together are a token, however that token is cut.
        cuts = [(ranks[t[:k]] << 32 | ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        table = np.array(sorted(cuts), np.int64).reshape(-1, 2)
        self.keys, self.merged = np.append(table[:, 0], np.iinfo(np.int64).max), np.append(table[:, 1], _NONE)
        # Tokens that can become part of a token of lower rank once they are merged.
        left, right = table[:, 0] >> 32, table[:, 0] & 0xFFFFFFFF
        self.early = {*left[table[:, 1] < left].tolist(), *right[table[:, 1] < right].tolist()}
        self.pieces = regex.compile(PIECES)
        self.wide_space = re.compile(r" (?:\s|\Z)")
        self.cached = cached
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, packed as little-endian 32-bit integers."""
        parted = [self._chunks(text) for text in texts]
        met: set[str] = set()
        for chunks in parted:
            met.update(chunks)
        if len(self.known) >= self.cached:
            self.known = {chunk: self.known[chunk] for chunk in met if chunk in self.known}
        new = list(met.difference(self.known))
        plain = [chunk.isascii() and (chunk.isalpha() or chunk[1:].isalpha() and chunk[0] == " ") for chunk in new]
        pieces = [(chunk,) if one else self.pieces.findall(chunk) for chunk, one in zip(new, plain, strict=True)]
        words = list({piece for own in pieces for piece in own})
        coded = dict(zip(words, self.replay([word.encode("utf-8", "surrogatepass") for word in words]), strict=True))
        self.known.update((chunk, coded[own[0]] if len(own) == 1 else b"".join([coded[piece] for piece in own])) for chunk, own in zip(new, pieces, strict=True))
        ids = self.known.__getitem__
        return [b"".join(map(ids, chunks)) for chunks in parted]

    def _chunks(self, text: str) -> list[str]:
        """Cut a text before every space, as a match of the pattern always begins there.

        That holds unless white space or the end of the text follows a space.
        """
        if self.wide_space.search(text):
            return self.pieces.findall(text)
        first, *others = text.split(" ")
        return [first, *map(" ".__add__, others)]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.merged[at], _NONE)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of each word. A word that is a token itself is that token."""
        whole = [self.ranks.get(word) for word in words]
        rest = [word for word, rank in zip(words, whole, strict=True) if rank is None]
        merged = iter(self._merge(rest) if rest else [])
        return [next(merged) if rank is None else rank.to_bytes(4, "little") for rank in whole]

    def _merge(self, words: list[bytes]) -> list[bytes]:
        # A cell with the id -1 lies before, between and behind the words.
        lengths = np.array([len(word) for word in words])
        starts = np.cumsum(lengths + 1) - lengths
        size = int(starts[-1] + lengths[-1]) + 1
        ids = np.full(size, -1, np.int64)
        inside = np.ones(size, bool)
        inside[0] = inside[starts + lengths] = False
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        after[-1], before[0] = size - 1, 0

        rank = np.full(size, _NONE)
        rank[:-1] = self._ranks_of(ids[:-1], ids[1:])
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def file(places: np.ndarray) -> None:
            """Enter places into the index under the rank of their pair."""
            own = rank[places]
            open_ = own < _NONE
            places, own = places[open_], own[open_]
            if not len(own):
                return
            order = np.argsort(own, kind="stable")
            places, own = places[order], own[order]
            cuts = (np.flatnonzero(own[1:] != own[:-1]) + 1).tolist()
            for a, b in zip([0, *cuts], [*cuts, len(own)], strict=True):
                level = int(own[a])
                if level in index:
                    index[level].append(places[a:b])
                else:
                    index[level] = [places[a:b]]
                    heapq.heappush(waiting, level)

        file(np.arange(size - 1))
        while waiting:
            level = waiting[0]
            places = index[level]
            at = places[0] if len(places) == 1 else np.unique(np.concatenate(places))
            at, later = at[:_STEP], at[_STEP:]
            at = at[rank[at] == level]
            if len(at) > 1:
                # In a run of overlapping pairs, every second one merges.
                apart = np.ones(len(at), bool)
                apart[1:] = at[1:] != after[at[:-1]]
                if not apart.all():
                    begin = np.maximum.accumulate(np.where(apart, np.arange(len(at)), 0))
                    at = at[(np.arange(len(at)) - begin) % 2 == 0]
            if len(at):
                gone = after[at]
                right, left = after[gone], before[at]
                beside = np.zeros(len(at), bool)
                beside[1:] = left[1:] == gone[:-1]
                if len(at) > 1 and level in self.early:
                    # If a merge makes a pair of lower rank, that pair comes before later places in its word.
                    lowest = np.minimum(self._ranks_of(np.where(beside, level, ids[left]), np.int64(level)), self._ranks_of(np.int64(level), ids[right]))
                    first = lowest < level
                    word = np.searchsorted(starts, at, "right")
                    earlier = np.cumsum(first) - first
                    held = earlier > earlier[np.searchsorted(word, word)]
                    later = np.concatenate([at[held], later])
                    at, gone, right, left, beside = (x[~held] for x in (at, gone, right, left, beside))
                ids[at], ids[gone], rank[gone] = level, -2, _NONE
                after[at], before[right] = right, at
                touched = np.concatenate([at, left[~beside]])
                rank[touched] = self._ranks_of(ids[touched], ids[after[touched]])
            else:
                touched = at
            if len(later):
                index[level] = [later]
            else:
                heapq.heappop(waiting)
                del index[level]
            file(touched)
        kept = ids >= 0
        ends = np.cumsum(kept)
        packed = ids[kept].astype("<u4").tobytes()
        return [packed[4 * a : 4 * b] for a, b in zip(ends[starts - 1].tolist(), ends[starts + lengths - 1].tolist(), strict=True)]


_made: dict[tuple, object] = {}


def _once(make: Callable[[dict[bytes, int]], T], digest: str, content: Broadcast) -> T:
    """What `make` returns for a file of ranks, made once in each worker."""
    if (make, digest) not in _made:
        _made.clear()
        _made[make, digest] = make(read_ranks(content.value))
    return _made[make, digest]


def _tokens(ranks: dict[bytes, int]) -> dict[int, bytes]:
    return {rank: token for token, rank in ranks.items()}


def _shared(docs: DataFrame, ranks: str) -> tuple[str, Broadcast]:
    with open(ranks, "rb") as file:
        content = file.read()
    return hashlib.sha256(content).hexdigest(), docs.sparkSession.sparkContext.broadcast(content)


def encode_by_ranks(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text with the file of token ranks at the path `ranks` (read where the query is planned).

    Returns, per row: the key, `n_tokens` and `ids`. A null text counts as empty and has no ids; strings
    of special tokens are ordinary text. Repeated rows and null keys stay as they are.
    """
    digest, content = _shared(docs, ranks)
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch):
                found = _once(MergeReplay, digest, content).encode(x or "" for x in rows["text"].to_pylist())
                counts = np.array([len(x) // 4 for x in found], np.int64)
                flat = pa.array(np.frombuffer(b"".join(found), "<i4"), pa.int32())
                ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([rows["key"], pa.array(counts), ids], [key, "n_tokens", "ids"])

    return docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).mapInArrow(encode, f"`{key}` {kind}, n_tokens bigint, ids array<int>")


def decode_by_ranks(encoded: DataFrame, ranks: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the column `decoded`: the bytes of the token ids in `ids`; null ids give no bytes."""
    digest, content = _shared(encoded, ranks)
    others = [c for c in encoded.columns if c != decoded]
    fields = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in others)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch):
                token = _once(_tokens, digest, content).__getitem__
                texts = [b"".join(map(token, x or ())) for x in rows[ids].to_pylist()]
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in others), pa.array(texts, pa.binary())], [*others, decoded])

    return encoded.select([F.col(f"`{c}`") for c in others]).mapInArrow(decode, f"{fields}, `{decoded}` binary")
