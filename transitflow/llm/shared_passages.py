"""Remove passages that an earlier document has already, by comparing windows of words.

Documents are indexed by the five-word seed with the smallest hash of each 13-word window, so equal
windows always have the same seed. Where a document's seeds also stand in another one, each window of
the stretch is compared as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.llm.batches import map_rows
from transitflow.llm.wordhash import combine, hash_words, text_slices

WINDOW = 13
SEED = 5


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, seed, first word and text of every window; then start, end and first word of the texts."""
    words, starts, ends = hash_words(data)
    bounds = np.searchsorted(starts, offsets)
    whole = combine(words, WINDOW)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    first = np.flatnonzero(owner[WINDOW - 1 :] == owner[: len(whole)]) if len(whole) else np.zeros(0, np.int64)
    seeds = combine(words, SEED)
    least = seeds.copy()
    for k in range(1, WINDOW - SEED + 1):
        np.minimum(least[: len(seeds) - k], seeds[k:], out=least[: len(seeds) - k])
    return whole[first], least[first], first, owner[first], starts, ends, bounds


def _distinct(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs; `owner` is in order."""
    changes = np.ones(len(values), bool)
    changes[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    owner, values = owner[changes], values[changes]
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], values[new]


def _in_lists(owner: np.ndarray, values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Whether each value is in the list of its owner; a missing list is empty."""
    wanted = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    sizes = np.array([x or 0 for x in lists.value_lengths().to_pylist()], np.int64)
    if not len(wanted) or not len(values):
        return np.zeros(len(values), bool)
    # Pairs are compared as one hash of text and value.
    salt = lambda rows: rows.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    known = np.sort(wanted ^ salt(np.repeat(np.arange(len(sizes)), sizes)))
    asked = values ^ salt(owner)
    return known[np.minimum(np.searchsorted(known, asked), len(known) - 1)] == asked


def _packed(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Compress the texts, which are sent to other machines once."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.RecordBatch.from_arrays([rows["key"], pa.array([pack((x or "").encode()) for x in rows["text"].to_pylist()], pa.binary())], ["key", "packed"])


def _unpacked(packed: pa.Array) -> pa.Array:
    unpack = zstandard.ZstdDecompressor().decompress
    return pa.array([unpack(x).decode() for x in packed.to_pylist()], pa.string())


def _shared_values(pairs: DataFrame, key: str) -> DataFrame:
    """For each key, the values that stand in its rows and in those of others, with the first key."""
    # Sent once: the grouping and the join both read the same shuffled rows.
    dealt = pairs.repartition("value")
    known = dealt.groupBy("value").agg(F.min(key).alias("first"), F.max(key).alias("last")).where("first < last").select("value", "first")
    return dealt.join(known, "value")


def remove_shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, `n_words`, `n_removed` and `kept`, the words that stay, joined by one space.

    A word goes if a window of 13 consecutive words covers it that also starts in a row with a smaller
    key. All rows are judged as they came in. Null texts have no words; a row with a null key keeps
    all its words and takes none from others; rows with the same key don't take words from each other.
    """
    kind = docs.schema[key].dataType.simpleString()
    plain = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = map_rows(plain, {"key": "key", "text": "text"}, f"key {kind}, packed binary", _packed)

    def seeds(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        parts = []
        for first, data, offsets in text_slices(batch["text"]):
            _, seed, _, owner, *_ = _windows(data, offsets)
            owner, seed = _distinct(owner, seed)
            # 40 bits keep the rows small; seeds that are equal by chance only cause more comparisons.
            parts.append((owner + first, seed >> np.uint64(24)))
        owner, values = (np.concatenate(x) for x in zip(*parts, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), batch["key"].take(pa.array(owner))], ["value", "key"])

    def windows(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        batch = batch.filter(batch["seeds"].is_valid())
        if not batch.num_rows:
            return None
        parts = []
        for first, data, offsets in text_slices(_unpacked(batch["packed"])):
            whole, seed, _, owner, *_ = _windows(data, offsets)
            copied = _in_lists(owner, seed >> np.uint64(24), batch["seeds"].slice(first, len(offsets) - 1))
            owner, whole = _distinct(owner[copied], whole[copied])
            parts.append((owner + first, whole))
        owner, values = (np.concatenate(x) for x in zip(*parts, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), batch["key"].take(pa.array(owner))], ["value", "key"])

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, removed, kept = [], [], []
        for row, data, offsets in text_slices(_unpacked(batch["packed"])):
            whole, _, first, owner, starts, ends, bounds = _windows(data, offsets)
            known = first[_in_lists(owner, whole, batch["windows"].slice(row, len(offsets) - 1))]
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, known, 1)
            np.add.at(change, known + WINDOW, -1)
            stays = np.cumsum(change[:-1]) == 0
            counts += np.diff(bounds).tolist()
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = np.flatnonzero(stays[a:b]) + a
                removed.append(b - a - len(own))
                kept.append(b" ".join([data[s:e].tobytes() for s, e in zip(starts[own].tolist(), ends[own].tolist(), strict=True)]).decode("utf-8", "replace"))
        return pa.RecordBatch.from_arrays([batch["key"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], [key, "n_words", "n_removed", "kept"])

    pairs = f"value bigint, key {kind}"
    index = map_rows(plain, {"key": "key", "text": "text"}, pairs, seeds).where("key is not null")
    copied_seeds = _shared_values(index, "key").groupBy("key").agg(F.collect_list("value").alias("seeds"))
    stretches = map_rows(rows.join(copied_seeds, "key", "left"), {"key": "key", "packed": "packed", "seeds": "seeds"}, pairs, windows).where("key is not null")
    copied_windows = _shared_values(stretches, "key").where("first < key").groupBy("key").agg(F.collect_list("value").alias("windows"))
    return map_rows(
        rows.join(copied_windows, "key", "left"), {"key": "key", "packed": "packed", "windows": "windows"}, f"`{key}` {kind}, n_words bigint, n_removed bigint, kept string", cut
    )


