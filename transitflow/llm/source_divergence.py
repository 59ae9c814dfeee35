"""Compares how often the sources of a corpus use each term, pair by pair.

Every group (a source within a language) becomes sorted arrays of term ids and counts, cut into blocks
of terms. For each pair of groups the arrays of a block meet in one task and are merged: terms of both are found
by galloping through the longer array, terms of one side and of neither are priced from totals. One
merge gives the divergence both ways. Terms, pairs and groups of any size spread over tasks by block.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitflow.llm.batches import row_slices
from transitflow.llm.staging import staged

#: Shares of a term are counted in parts of this.
PARTS = 1_000_000_000
_BLOCK_TERMS = 1 << 16
#: Groups of a language that one task holds from each side.
_STRIPE = 16
_SLICE_BYTES = 16 << 20
#: Keeps letters beyond A-Z and all bytes of other characters, lowers A-Z, and blanks the rest.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice of texts: each group's terms, how often they occur and in how many texts."""
    for batch in batches:
        for rows in row_slices(batch, _SLICE_BYTES):
            words, texts = defaultdict(list), defaultdict(list)
            for within, group, text in zip(*(rows[c].to_pylist() for c in ("within", "group", "text")), strict=True):
                own = text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()
                words[within, group] += own
                texts[within, group] += set(own)
            for (within, group), own in words.items():
                if own:
                    counts, seen = Counter(own), Counter(texts[within, group])
                    terms = pa.array(list(counts), pa.binary()).cast(pa.string())
                    names = [pa.repeat(pa.scalar(x, pa.string()), len(terms)) for x in (within, group)]
                    numbers = [pa.array(x, pa.int64()) for x in (list(counts.values()), [seen[t] for t in counts])]
                    yield pa.RecordBatch.from_arrays([*names, terms, *numbers], ["within", "group", "term", "count", "texts"])


def _share(count: Column, total: Column) -> Column:
    """1 + floor(PARTS * (count + 1) / total), exact for counts of any size."""
    return 1 + F.call_function("div", (count + 1).cast("decimal(19,0)") * F.lit(PARTS).cast("decimal(10,0)"), total.cast("decimal(19,0)"))


def _gap(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q)."""
    return F.call_function("div", (p - q) * (p - q), q)


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(PARTS * (count + 1) / total), by long division, so that no step exceeds 64 bits."""
    rest, found = counts + 1, np.zeros(len(counts), np.int64)
    for step in (1000, 1000, 1000):
        whole, rest = np.divmod(rest * step, total)
        found = found * step + whole
    return 1 + found


def merge_pair(a: tuple, b: tuple) -> tuple[int, int, int]:
    """Merge two groups' (term ids, shares, share of an absent term).

    Returns the divergence of a from b and of b from a over the terms that either has, and their number.
    """
    if len(a[0]) > len(b[0]):
        back, forth, known = merge_pair(b, a)
        return forth, back, known
    ids, p, p_absent = a
    others, q, q_absent = b
    at = np.searchsorted(others, ids)
    both = np.zeros(len(ids), bool)
    inside = at < len(others)
    both[inside] = others[at[inside]] == ids[inside]
    p_both, q_both = p[both], q[at[both]]
    alone = np.ones(len(others), bool)
    alone[at[both]] = False

    def gap(x, y) -> int:
        return int(((x - y) ** 2 // y).sum())

    forth = gap(p_both, q_both) + gap(p[~both], q_absent) + gap(p_absent, q[alone])
    back = gap(q_both, p_both) + gap(q_absent, p[~both]) + gap(q[alone], p_absent)
    return forth, back, len(ids) + len(others) - int(both.sum())


_PAIR = "within string, number bigint, other bigint, value decimal(38,0), known bigint"


def _merge_stripes(left: pa.Table, right: pa.Table) -> pa.Table:
    """All pairs of a group from the left and one of a higher number from the right, in one block of terms."""

    def groups(side: pa.Table, prefix: str) -> list[tuple]:
        found = []
        for row in range(side.num_rows):
            number, total, ids, counts = (side[prefix + c][row] for c in ("number", "total", "ids", "counts"))
            total = max(1, total.as_py())
            own = shares(counts.values.to_numpy(zero_copy_only=False), total)
            found.append((number.as_py(), (ids.values.to_numpy(zero_copy_only=False), own, shares(np.zeros(1, np.int64), total))))
        return found

    rows = []
    others = groups(right, "its_")
    for number, own in groups(left, ""):
        for other, its in others:
            if number < other:
                forth, back, known = merge_pair(own, its)
                rows += [(number, other, forth, known), (other, number, back, known)]
    columns = list(zip(*rows, strict=True)) if rows else [()] * 4
    within = left["within"][0].as_py() if left.num_rows else None
    kinds = (pa.int64(), pa.int64(), pa.decimal128(38, 0), pa.int64())
    arrays = [pa.array([within] * len(rows), pa.string()), *(pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True))]
    return pa.Table.from_arrays(arrays, ["within", "number", "other", "value", "known"])


def source_divergence(docs: DataFrame, within: str = "lang", group: str = "source", text: str = "text", least_texts: int = 3, top: int = 200) -> DataFrame:
    """How the groups of each language differ in their terms.

    Terms are runs of letters A-Z, lower-cased, and of characters beyond ASCII. A language keeps the V
    terms in at least `least_texts` of its texts. A group or language of N such terms gives a term that it
    has `count` times the share p = 1 + floor(10^9 * (count + 1) / (N + V)). Two shares are
    floor((p - q)^2 / q) apart. Returns the columns `within`, `group`, and

    * `part` "pair": `item` is each other group of the language, `value` the sum over all kept terms, with
      its share as q;
    * `part` "term": `item` is each kept term that the group has and uses more than its language does,
      with the language's share as q, to rank `top`;

    and `rank`, from 1 by descending value and ascending item. Nulls in the three columns count as ''.
    Repeated rows count each. Groups without a kept term have pairs; a language of one group has none.
    """
    texts = docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name) for c, name in ((within, "within"), (group, "group"), (text, "text"))])
    found = texts.mapInArrow(_count_terms, "within string, group string, term string, count bigint, texts bigint")
    counts = staged(found.groupBy("within", "group", "term").agg(F.sum("count").alias("count"), F.sum("texts").alias("texts")), "term-counts")

    # The smallest row number of a term is its id, so exactly one row has its own number as id.
    same = Window.partitionBy("within", "term")
    numbered = counts.withColumn("row", F.monotonically_increasing_id()).withColumns(
        {"id": F.min("row").over(same), "all": F.sum("count").over(same), "texts": F.sum("texts").over(same)}
    )
    kept = staged(numbered.where(F.col("texts") >= least_texts).withColumn("first", F.col("row") == F.col("id")).drop("row", "texts"), "kept-terms")

    languages = kept.groupBy("within").agg(F.count_if("first").alias("terms"), F.sum("count").alias("uses"))
    sizes = kept.groupBy("within", "group").agg(F.sum("count").alias("own"))
    groups = texts.select("within", "group").distinct().join(sizes, ["within", "group"], "left").join(languages, "within", "left").fillna(0, ["own", "terms", "uses"])
    number = F.row_number().over(Window.partitionBy("within").orderBy("group")).cast("bigint") - 1
    groups = staged(groups.withColumn("number", number).withColumn("total", F.col("own") + F.col("terms")), "term-groups")

    over = kept.join(groups.select("within", "group", "total", (F.col("uses") + F.col("terms")).alias("whole")), ["within", "group"])
    over = over.withColumn("p", _share(F.col("count"), F.col("total"))).withColumn("q", _share(F.col("all"), F.col("whole"))).where("p > q")
    over = over.select("within", "group", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("within", "group").orderBy(F.desc("value"), "item")
    over = over.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    pairs = _pairs(kept, groups)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(over)


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of every group from every other one of its language."""
    most = groups.agg(F.max("terms")).first()[0] or 0
    block = F.pmod(F.xxhash64("id"), F.lit(1 + most // _BLOCK_TERMS))
    entry = F.struct("id", "count")
    terms = kept.select("within", "group", block.alias("block"), entry.alias("entry"))
    # Every group has a first block, be it empty, so that no pair is missed.
    terms = terms.unionByName(groups.select("within", "group", F.lit(0).cast("bigint").alias("block")), allowMissingColumns=True)
    arrays = terms.groupBy("within", "group", "block").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
    arrays = arrays.join(groups.select("within", "group", "number", "total"), ["within", "group"])
    stripe = F.floor(F.col("number") / _STRIPE)
    last = groups.groupBy("within").agg(F.floor(F.max("number") / _STRIPE).alias("last"))
    arrays = arrays.join(last, "within").select("within", "block", "number", "total", F.col("entries.id").alias("ids"), F.col("entries.count").alias("counts"), stripe.alias("own"), "last")
    arrays = staged(arrays, "term-arrays")
    sent = ("within", "block", "number", "total", "ids", "counts")
    left = arrays.select(*sent, F.col("own").alias("low"), F.explode(F.sequence("own", "last")).alias("high"))
    right = arrays.select(*[F.col(c).alias(f"its_{c}") for c in sent], F.explode(F.sequence(F.lit(0).cast("bigint"), "own")).alias("its_low"), F.col("own").alias("its_high"))
    keys = ("within", "block", "low", "high")
    merged = left.groupBy(*keys).cogroup(right.groupBy(*[f"its_{c}" for c in keys])).applyInArrow(_merge_stripes, _PAIR)
    sums = merged.groupBy("within", "number", "other").agg(F.sum("value").cast("bigint").alias("value"), F.sum("known").alias("known"))

    own = groups.select("within", "number", "group", "terms", "total")
    its = groups.select("within", F.col("number").alias("other"), F.col("group").alias("item"), F.col("total").alias("other_total"))
    absent = [_share(F.lit(0), F.greatest(F.lit(1), F.col(c))) for c in ("total", "other_total")]
    neither = (F.col("terms") - F.col("known")) * _gap(*absent)
    return sums.join(own, ["within", "number"]).join(its, ["within", "other"]).select("within", "group", F.lit("pair").alias("part"), "item", (F.col("value") + neither).alias("value"))
