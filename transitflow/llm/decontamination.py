"""Find benchmark passages in documents, also with small edits.

The q-gram lemma says that a copy of a passage of m characters with at most e edits shares at least
m + 1 - q * (e + 1) of its q-grams. Shared q-grams are counted in overlapping bands of diagonals
(place in the text minus place in the passage); only bands that reach the bound are verified, by an
alignment that stays within the band.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.llm.batches import map_rows

Q = 8
_GAP = 0x110000  # parts texts; no character has this code


def _codes(text: str) -> np.ndarray:
    """Characters in lower case, each run of white space as one space."""
    return np.frombuffer(" ".join(text.lower().split()).encode("utf-32-le", "replace"), np.uint32)


def _grams(codes: np.ndarray) -> np.ndarray:
    out = np.zeros(max(0, len(codes) - Q + 1), np.uint64)
    for k in range(Q):
        out = out * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + len(out)]
    return out ^ (out >> np.uint64(31))


@dataclass
class PassageIndex:
    """The q-grams of some passages, sorted, with the passage and place of each."""

    ids: list
    codes: list[np.ndarray]
    sizes: np.ndarray
    edits: np.ndarray
    least: np.ndarray
    grams: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    filled: np.ndarray

    @staticmethod
    def build(passages: list[tuple], rate: float) -> PassageIndex:
        """`rate` edits a character are allowed, and never so many that no q-gram must be left."""
        kept = [(i, codes) for i, text in passages if len(codes := _codes(text or "")) >= Q]
        sizes = np.array([len(c) for _, c in kept], np.int64)
        edits = np.minimum((rate * sizes).astype(np.int64), (sizes - Q) // Q)
        grams = [_grams(c) for _, c in kept]
        joined = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(joined, kind="stable")
        owners = np.repeat(np.arange(len(kept)), [len(g) for g in grams])
        places = np.concatenate([np.arange(len(g)) for g in grams]) if grams else owners
        filled = np.zeros(1 << 22, bool)
        filled[joined & np.uint64((1 << 22) - 1)] = True
        return PassageIndex([i for i, _ in kept], [c for _, c in kept], sizes, edits, sizes + 1 - Q * (edits + 1), joined[order], owners[order], places[order], filled)

    def search(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """(text, passage, start, end, edits) of each copy; places are in the text as `_codes` has it."""
        if not self.ids:
            return []
        coded = [_codes(t) for t in texts]
        gap = np.full(1, _GAP, np.uint32)
        data = np.concatenate([x for c in coded for x in (c, gap)])
        offsets = np.concatenate([[0], np.cumsum([len(c) + 1 for c in coded])])
        grams = _grams(data)
        at = np.flatnonzero(self.filled[grams & np.uint64((1 << 22) - 1)])
        first, last = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        hits = last - first
        at, first, hits = at[hits > 0], first[hits > 0], hits[hits > 0]
        if not len(at):
            return []
        entry = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(first, hits)
        owner = self.owners[entry]
        text = np.searchsorted(offsets, at, "right") - 1
        # Places are counted within each text, so a copy can begin before the text does.
        diagonal = np.repeat(at - offsets[text], hits) - self.places[entry] + self.sizes[owner]
        width = self.edits[owner] + 1
        # Bands are two widths wide and start one width apart, so one of them has the whole copy.
        band = diagonal // width + 1
        pairs, pair = np.unique(np.repeat(text, hits) << 32 | owner, return_inverse=True)
        found, counts = np.unique(np.concatenate([pair << 32 | band, pair << 32 | (band - 1)]), return_counts=True)
        best: dict[tuple[int, int, int], tuple[int, int, int, int, int]] = {}
        for key in found[counts >= self.least[pairs[found >> 32] & 0xFFFFFFFF]].tolist():
            text, passage = divmod(int(pairs[key >> 32]), 1 << 32)
            size, budget = len(self.codes[passage]), int(self.edits[passage])
            low = ((key & 0xFFFFFFFF) - 1) * (budget + 1) - size
            first, last = int(offsets[text]), int(offsets[text + 1]) - 1
            begin = max(first, first + low - budget)
            end = min(last, first + low + 2 * (budget + 1) + size + budget)
            cost, start, stop = align(self.codes[passage], data[begin:end], budget)
            if cost <= budget:
                place = begin - first
                spot = (text, passage, (place + start) // max(size // 2, 1))
                if spot not in best or cost < best[spot][4]:
                    best[spot] = (text, passage, place + start, place + stop, cost)
        return sorted(best.values())


def align(passage: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int]:
    """Fewest edits that turn the passage into a part of the region, and that part's start and end.

    Only diagonals of the region that a copy within the budget can use are filled in; more edits
    than the budget are reported as budget + 1.
    """
    size = len(passage)
    for start in range(max(0, len(region) - size + 1)):
        if region[start] == passage[0] and np.array_equal(region[start : start + size], passage):
            return 0, start, start + size
    wide = len(region) - size + 2 * budget + 1
    if wide <= 0 or not budget:
        return budget + 1, 0, 0
    # Cell b of row i stands for the region's place i + b - budget.
    padded = np.concatenate([np.full(budget, _GAP), region, np.full(size + wide, _GAP)])
    far = 1 << 20
    place = np.arange(wide) - budget
    cost = np.where((place >= 0) & (place <= len(region)), 0, far)
    origin = place.copy()
    steps = np.arange(wide)
    for i in range(size):
        change = cost + (padded[i : i + wide] != passage[i])
        drop = np.append(cost[1:], far) + 1
        better = drop < change
        new = np.where(better, drop, change)
        came = np.where(better, np.append(origin[1:], 0), origin)
        reach = np.minimum.accumulate((new - steps) * wide + steps)
        source = reach % wide
        cost, origin = new[source] + steps - source, came[source]
    ends = np.arange(wide) - budget + size
    cost = np.where(ends <= len(region), cost, far)
    at = int(cost.argmin())
    return (int(cost[at]), max(int(origin[at]), 0), int(ends[at])) if cost[at] <= budget else (budget + 1, 0, 0)


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", rate: float = 0.08, block_bytes: int = 8 << 20) -> DataFrame:
    """Copies of benchmark passages in whole texts: key, item, start, end (in characters, white space
    runs counted as one) and edits.

    Up to `rate` edits a character are allowed. The benchmark is searched for in blocks of about
    `block_bytes`, so each broadcast has a known size however large it is. Null texts and passages
    under eight characters match nothing; letter case is ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("passage")).where("passage is not null").dropDuplicates()
    total = items.agg(F.sum(F.octet_length("passage"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    kinds = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    kind = pa.int64() if kinds[1] == "bigint" else pa.int32() if kinds[1] == "int" else pa.string()

    def searcher(shared):
        def search(rows: pa.RecordBatch) -> pa.RecordBatch:
            index = shared.value
            found = index.search([x or "" for x in rows["text"].to_pylist()])
            columns = list(zip(*found, strict=True)) or [()] * 5
            return pa.RecordBatch.from_arrays(
                [rows["key"].take(pa.array(columns[0], pa.int64())), pa.array([index.ids[k] for k in columns[1]], kind), *(pa.array(c, pa.int64()) for c in columns[2:])],
                [key, "item", "start", "end", "edits"],
            )

        return search

    out = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "passage"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(PassageIndex.build([tuple(r) for r in rows], rate))
        part = map_rows(docs, {key: "key", text: "text"}, f"`{key}` {kinds[0]}, item {kinds[1]}, start bigint, `end` bigint, edits bigint", searcher(shared))
        out = part if out is None else out.unionByName(part)
    return out.withColumnRenamed("item", item) if item != "item" else out
