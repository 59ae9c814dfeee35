"""Byte-level BPE encoding and decoding with the vocabulary of a tokenizer file.

Texts are split into pieces as the file's byte-level pre-tokenizer does. Each piece is encoded
with a segment tree over the ranks of its adjacent pairs: the root holds the leftmost pair of the
lowest rank; merging it changes three leaves, each updated in logarithmic time, until the root is
empty. The trees of many pieces are stepped together as rows of numpy arrays.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from transitflow.llm.batches import map_rows

#: How byte-level pre-tokenizers part a text: contractions, words, numbers, signs, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_NONE = np.int64(1) << 62
_AT = np.int64(1) << 32


def _byte_of_character() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class _Known(dict):
    """Ids of the chunks seen first, which are the most frequent ones; `rest` has the others of one batch."""

    rest: dict[str, bytes]

    def __missing__(self, chunk: str) -> bytes:
        return self.rest[chunk]


class BytePairEncoder:
    """Encodes and decodes texts; made from the JSON of a byte-level BPE tokenizer file.

    About `cached` chunks of text keep their ids between batches.
    """

    def __init__(self, definition: str, cached: int = 400_000):
        tokenizer = json.loads(definition)
        model = tokenizer["model"]
        stands_for = _byte_of_character()
        vocabulary: dict[str, int] = model["vocab"]
        self.tokens: dict[int, bytes] = {i: bytes(stands_for[c] for c in t) for t, i in vocabulary.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for character, byte in stands_for.items():
            self.byte_ids[byte] = vocabulary[character]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.added = {t["content"]: t["id"] for t in tokenizer.get("added_tokens", [])}
        self.tokens |= {i: t.encode() for t, i in self.added.items()}
        names = sorted(self.added, key=len, reverse=True)
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.pieces = regex.compile(PIECES)
        self.wide_space = regex.compile(r" \s|\s ")
        self.cached = cached
        self.cache = _Known()

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        parted = [self._split(text) for text in texts]
        known = self.cache
        unseen = {chunk for chunks in parted for chunk in chunks if chunk not in known}
        known.rest = self._encode_chunks(list(unseen))
        ids = known.__getitem__
        out = [b"".join(map(ids, chunks)) for chunks in parted]
        if len(known) < self.cached:
            known.update(known.rest)
        return out

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")

    def _split(self, text: str) -> list[str]:
        """Cut a text into chunks that are encoded on their own.

        A space between two other characters always begins a piece, so texts are cut there; where
        white space meets a space, or an added token stands in the text, single pieces are the chunks.
        """
        if any(token in text for token in self.added):
            parts = self.added_pattern.split(text)
            return [x for k, part in enumerate(parts) for x in ([part] if k % 2 else self.pieces.findall(part))]
        if self.wide_space.search(text):
            return self.pieces.findall(text)
        first, *others = text.split(" ")
        return [first, *map(" ".__add__, others)]

    def _encode_chunks(self, chunks: list[str]) -> dict[str, bytes]:
        """Encode each chunk, pieces of like length together."""
        pieces = [[c] if c in self.added else self.pieces.findall(c) for c in chunks]
        ids = {t: np.uint32(i).astype("<u4").tobytes() for t, i in self.added.items()}
        new = [p for p in {p for own in pieces for p in own} if p not in ids]
        coded = [p.encode("utf-8") for p in new]
        lengths = np.array([len(x) for x in coded], np.int64)
        for leaves in np.unique(1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)):
            rows = np.flatnonzero((lengths <= leaves) & ((lengths > leaves // 2) | (leaves == 2)))
            step = max(1, (1 << 19) // int(leaves))
            for first in range(0, len(rows), step):
                part = rows[first : first + step].tolist()
                ids.update(zip([new[k] for k in part], self._merge([coded[k] for k in part], int(leaves)), strict=True))
        return {c: b"".join([ids[p] for p in own]) for c, own in zip(chunks, pieces, strict=True)}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; _NONE where no merge has it."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (right >= 0), self.order[at], _NONE)

    def _merge(self, words: list[bytes], leaves: int) -> list[bytes]:
        count = len(words)
        data = np.frombuffer(b"".join(w.ljust(leaves, b"\0") for w in words), np.uint8).reshape(count, leaves)
        length = np.array([len(w) for w in words])
        ids = np.full((count, leaves + 1), -1, np.int64)  # the last column stands for "none"
        ids[:, :leaves] = np.where(np.arange(leaves) < length[:, None], self.byte_ids[data], -1)
        after = np.tile(np.arange(1, leaves + 2), (count, 1))
        after[:, -1] = leaves
        before = np.tile(np.arange(-1, leaves), (count, 1))
        before[:, 0] = leaves

        tree = np.full((count, 2 * leaves), _NONE, np.int64)
        ranks = self._ranks(ids[:, :-1], ids[:, 1:])
        tree[:, leaves:] = np.where(ranks < _NONE, ranks * _AT + np.arange(leaves), _NONE)
        level = leaves // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2

        def put(row: np.ndarray, leaf: np.ndarray, rank: np.ndarray) -> None:
            node = leaf + leaves
            tree[row, node] = np.where(rank < _NONE, rank * _AT + leaf, _NONE)
            node = node >> 1
            while node[0]:
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
                node = node >> 1

        row = np.flatnonzero(tree[:, 1] < _NONE)
        while len(row):
            root = tree[row, 1]
            at = root % _AT
            gone = after[row, at]
            follows, leads = after[row, gone], before[row, at]
            symbol = self.merged[root // _AT]
            ids[row, at], ids[row, gone] = symbol, -1
            after[row, at], before[row, follows] = follows, at
            put(row, gone, np.full(len(row), _NONE))
            put(row, at, self._ranks(symbol, ids[row, follows]))
            led = leads < leaves
            if led.any():
                put(row[led], leads[led], self._ranks(ids[row[led], leads[led]], symbol[led]))
            row = row[tree[row, 1] < _NONE]
        kept = ids[:, :-1] >= 0
        flat = ids[:, :-1][kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]


_encoders: dict[int, BytePairEncoder] = {}


def _encoder(shared) -> BytePairEncoder:
    """The worker's encoder for a broadcast tokenizer file."""
    if shared.id not in _encoders:
        _encoders.clear()
        _encoders[shared.id] = BytePairEncoder(shared.value)
    return _encoders[shared.id]


class _Shared:
    """A broadcast with a name, so that a worker keeps one encoder for it."""

    def __init__(self, spark, path: str):
        with open(path, encoding="utf-8") as file:
            self.broadcast = spark.sparkContext.broadcast(file.read())
        self.id = self.broadcast._jbroadcast.id() if self.broadcast._jbroadcast is not None else id(self)

    def __getstate__(self):
        return {"broadcast": self.broadcast, "id": self.id}

    @property
    def value(self) -> str:
        return self.broadcast.value


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text with the tokenizer file at path `tokenizer` (read where the query is planned).

    Returns, per row: the key, `n_tokens`, and `ids`, the token ids packed as little-endian
    unsigned 32-bit integers. A null text counts as empty; an empty text has no tokens. Strings of
    the file's added tokens in a text become these tokens.
    """
    shared = _Shared(docs.sparkSession, tokenizer)
    kind = docs.schema[key].dataType.simpleString()

    def encode(rows: pa.RecordBatch) -> pa.RecordBatch:
        ids = _encoder(shared).encode(x or "" for x in rows["text"].to_pylist())
        return pa.RecordBatch.from_arrays([rows["key"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], [key, "n_tokens", "ids"])

    return map_rows(docs, {key: "key", text: "text"}, f"`{key}` {kind}, n_tokens bigint, ids binary", encode)


def decode_ids(encoded: DataFrame, tokenizer: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Decode packed token ids, as `encode_texts` returns them, into the column `text`."""
    shared = _Shared(encoded.sparkSession, tokenizer)
    others = [c for c in encoded.columns if c != "text"]
    fields = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in others)

    def decode(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = [_encoder(shared).decode(x or b"") for x in rows[ids].to_pylist()]
        return pa.RecordBatch.from_arrays([*(rows[c] for c in others), pa.array(texts, pa.string())], [*others, "text"])

    return map_rows(encoded, {c: c for c in others}, f"{fields}, text string", decode)
