"""Links texts whose sets of word n-grams are similar, by PartEnum signatures.

Two sets with a Jaccard similarity of at least t differ in a bounded number k of elements. If the
elements are dealt by hash into more than k partitions, at least one partition is the same in both,
so its content is a signature that both sets have. Partition counts are fixed for bands of set sizes,
and a set near the lower edge of its band also signs for the band below. Texts that share signatures
are compared exactly, and linked ones form groups.
"""

from __future__ import annotations

from functools import cache
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.llm.batches import long_list, map_rows
from transitflow.llm.staging import staged
from transitflow.llm.wordhash import _scramble, combine, hash_words, text_slices
from transitflow.operators.graph import connected_components

_BAND = 1.3
#: Rounds of comparing texts with hubs. They only save work: the pairs left over are all compared.
_STAR_ROUNDS = 3
#: The rounds end when only one in so many of the compared pairs is similar.
_FEW = 20
#: Lowest of the bits that tell how common an n-gram is; the bits below are of its hash.
_CLASS_AT = 58


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of word n-grams of each text, sorted, and where each text's begin and end.

    A text with fewer words than `words` has all of them as its only n-gram.
    """
    hashes, starts, _ = hash_words(data, lower=True)
    bounds = np.searchsorted(starts, offsets)
    count = np.diff(bounds)
    owner = np.repeat(np.arange(len(count)), count)
    grams = combine(hashes, words)
    inside = owner[words - 1 :] == owner[: len(grams)] if len(grams) else np.zeros(0, bool)
    grams, owner = grams[inside], owner[: len(grams)][inside]
    short = np.flatnonzero((count > 0) & (count < words))
    if len(short):
        whole = np.array([combine(hashes[bounds[k] : bounds[k + 1]], int(count[k]))[0] for k in short], np.uint64)
        owner, grams = np.concatenate([owner, short]), np.concatenate([grams, whole])
    order = np.lexsort((grams, owner))
    owner, grams = owner[order], grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(count) + 1))


def _more_empty(elements: int, partitions: int, spare: int) -> float:
    """About how likely more than `spare` partitions get none of the elements."""
    mean = partitions * (1 - 1 / partitions) ** elements
    return max(0.0, 1 - sum(exp(k * log(mean) - mean - lgamma(k + 1)) for k in range(spare + 1)))


@cache
def _bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest size, number of partitions and spare partitions of each band of set sizes.

    Among all partitions, more than `spare` are the same in two similar sets. Sets have at most
    `spare` empty ones but for rare cases, which share one more signature.
    """
    sizes = [1]
    while sizes[-1] <= largest:
        sizes.append(max(sizes[-1] + 1, int(sizes[-1] * _BAND)))
    parts, spare = [], []
    for low, high in zip(sizes[:-1], sizes[1:], strict=True):
        differ = (100 - percent) * (high - 1) // percent
        # As many spare partitions as make it unlikely that more of them are empty.
        choices = range(1 + differ // 100, 60 + differ // 20)
        more = next((k for k in choices if _more_empty(low, differ + 1 + k, k) < 1e-4), None) or min(choices, key=lambda k: _more_empty(low, differ + 1 + k, k))
        parts.append(0 if differ == 0 else differ + 1 + more)
        spare.append(more)
    return np.array(sizes), np.array(parts), np.array(spare)


def signatures(grams: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set and the set they belong to.

    Sets so small that only equal ones can be similar have none.
    """
    size = np.diff(bounds)
    lows, parts, spare = _bands(percent, 1 << int(size.max(initial=1)).bit_length())
    band = np.searchsorted(lows, size, "right") - 1
    found, owners = [], []
    for below in (0, 1):
        own = band - below
        signs = (size > 0) & (own >= 0)
        if below:
            signs &= (percent * size + 99) // 100 < lows[np.maximum(band, 0)]
        signs &= parts[np.maximum(own, 0)] > 0
        rows = np.flatnonzero(signs)
        if not len(rows):
            continue
        owner = np.repeat(rows, size[rows])
        values = grams[np.repeat(signs, size)]
        count = parts[own[owner]].astype(np.uint64)
        part = ((values >> np.uint64(32)) * count) >> np.uint64(32)
        order = np.lexsort((part, owner))
        owner, part, values = owner[order], part[order], _scramble(values[order] + np.uint64(1))
        new = np.ones(len(part), bool)
        new[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        content = np.add.reduceat(values, first)
        found.append(_scramble(content ^ _scramble(part[first] * np.uint64(1024) + own[owner[first]].astype(np.uint64))))
        owners.append(owner[first])
        filled = np.bincount(owner[first], minlength=len(size))
        bare = rows[parts[own[rows]] - filled[rows] > spare[own[rows]]]
        found.append(_scramble(own[bare].astype(np.uint64) + np.uint64(1 << 50)))
        owners.append(bare)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # 48 bits keep the rows small; texts that meet by chance are told apart when they are compared.
    return np.concatenate(found) >> np.uint64(16), np.concatenate(owners)


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    left = sets.select(F.col("node").alias("a"), F.col("grams").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("grams").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return pairs.join(right, "b").join(left, "a").where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Per row: the key, `n_shingles` and `component_id`, the smallest key reachable by links.

    Two texts are linked if the Jaccard similarity of their sets of word n-grams (A-Z in lower case) is
    at least `percent` / 100. Texts without a word, null ones too, have no n-gram and no link. Rows
    with a null key are left out. No link between different texts is lost: equal sets count as
    one, every other set is first compared with central texts it shares signatures with, and texts
    left in different groups are compared if they differ from such a text in common n-grams.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null")

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, prints = [], []
        for _, data, offsets in text_slices(batch["text"]):
            grams, bounds = shingle_sets(data, offsets, words)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_scramble(grams + np.uint64(7)))])
            sizes.append(np.diff(bounds))
            prints.append(_scramble((sums[bounds[1:]] - sums[bounds[:-1]]) + sizes[-1].astype(np.uint64)))
        return pa.RecordBatch.from_arrays([batch["key"], pa.array(np.concatenate(sizes)), pa.array(np.concatenate(prints).view(np.int64))], ["key", "size", "print"])

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, owners = [], []
        for first, data, offsets in text_slices(batch["text"]):
            found, owner = signatures(*shingle_sets(data, offsets, words), percent)
            values.append(found)
            owners.append(owner + first)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(values).view(np.int64)), batch["key"].take(pa.array(np.concatenate(owners)))], ["value", "node"])

    def collect(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, ends = [], [np.zeros(0, np.int64)]
        for _, data, offsets in text_slices(batch["text"]):
            found, bounds = shingle_sets(data, offsets, words)
            ends.append(bounds[1:] + (ends[-1][-1] if len(ends[-1]) else 0))
            grams.append(found)
        return pa.RecordBatch.from_arrays([batch["key"], long_list(np.concatenate(grams), np.concatenate(ends))], ["node", "grams"])

    columns = {"key": "key", "text": "text"}
    sizes = staged(map_rows(rows, columns, f"key {kind}, size bigint, print bigint", measure), "set-sizes")
    classes = sizes.where("size > 0").groupBy("print").agg(F.min("key").alias("node"))

    members = staged(shared_by_texts(map_rows(rows, columns, f"value bigint, node {kind}", sign), classes), "signatures")
    shared = members.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("value")
    members = staged(members.join(shared, "value"), "shared-signatures")
    wanted = members.select(F.col("node").alias("key")).distinct()
    # The join leaves the rows of a key together, so they are told apart before they become sets, which would be sent again.
    chosen = rows.join(wanted, "key", "left_semi").dropDuplicates(["key"])
    sets = staged(map_rows(chosen, columns, f"node {kind}, grams array<bigint>", collect), "sets")

    links = _link(members, sets, percent)
    groups = connected_components(links).withColumnRenamed("node", "_node")
    merged = classes.join(groups, F.col("node") == F.col("_node"), "left").select("print", F.coalesce("component", "node").alias("component"))
    # The smallest key of a group is the smallest of its classes, as each class goes by its smallest key.
    numbered = sizes.join(merged, "print", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("key")).alias("component_id")
    )
    return numbered


def shared_by_texts(signed: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows (value, node) of the signatures that several texts have, for the nodes of `classes` only.

    The rows are made and sent once: the grouping and the join read the same shuffled rows. For this both
    need the same filters from the start, and the nodes are chosen by an inner join, as Spark moves a semi
    join below the other one.
    """
    sent = signed.where("value is not null and node is not null").repartition("value")
    several = sent.groupBy("value").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last").select("value")
    return sent.join(several, "value").join(classes.select("node").distinct(), "node").select("value", "node")


def _link(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that hold every group of similar sets together."""
    none = members.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    links, tested = none, none
    groups = members.select("node", F.col("node").alias("component"), F.lit(0).alias("degree")).distinct()
    # Each change to a text alters some of its signatures, so the text that others were made from shares most.
    counts = members.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    central = staged(members.join(counts, "value").groupBy("node").agg(F.sum("n").alias("shared")), "central")
    for _ in range(_STAR_ROUNDS):
        # In each signature's group the text with most links is the hub; each other text outside the
        # hub's component is compared with the hub that it shares most signatures with.
        placed = members.join(groups.join(central, "node"), "node")
        hubs = placed.groupBy("value").agg(F.max(F.struct("degree", "shared", "node", "component")).alias("hub"))
        outside = placed.join(hubs, "value").where("component != hub.component").groupBy("node", F.col("hub.node").alias("b")).agg(F.count(F.lit(1)).alias("n"))
        best = outside.select(F.col("node").alias("a"), "b", "n").join(tested, ["a", "b"], "left_anti").groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b"))
        pairs = staged(best.select("a", "b"), "compared")
        new = staged(_compare(pairs, sets, percent), "links")
        tested, links = tested.union(pairs), links.union(new)
        found = new.count()
        if found:
            groups = _grouped(members, links)
        # When few texts are similar to their hub, another round costs more than it saves.
        if found * _FEW <= pairs.count():
            break
    return links.union(_open_links(members.join(groups.join(central, "node"), "node"), sets, percent))


def _grouped(members: DataFrame, links: DataFrame) -> DataFrame:
    """Component and number of links of each node."""
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    found = connected_components(links).join(degrees, "node")
    return staged(members.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"), F.coalesce("degree", F.lit(0)).alias("degree")), "groups")


def _open_links(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different components whose texts share a signature.

    An n-gram found in no other text of these groups is missing from any partner. With u such n-grams
    in a set of x, a partner of y differs in at least 2 * u - x + y of them, while similar sets differ
    in at most (100 - percent) / (100 + percent) of x + y. Texts that fail this for every y are dropped
    first. The others are compared with the most central text of each of their groups, and with one
    another by how they differ from it.
    """
    several = lambda rows: rows.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("value")
    opened = staged(placed.join(several(placed), "value").select("value", "node", "component", "shared"), "open-groups")
    grams = sets.join(opened.select("node").distinct(), "node", "left_semi").select("node", F.explode("grams").alias("gram"))
    # 40 bits keep the rows small; n-grams that then look the same don't count as alone, which drops no text.
    grams = grams.select("node", F.shiftrightunsigned("gram", 24).alias("gram"))
    alone = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("texts"), F.min("node").alias("node")).where("texts = 1").groupBy("node").agg(F.count(F.lit(1)).alias("alone"))
    sizes = sets.select("node", F.size("grams").alias("size")).join(alone, "node", "left").fillna(0, ["alone"])
    # The bound is loosest for the smallest partner: percent / 100 of the size, or the smallest there is.
    slack = F.col("size") * (100 - percent) / 100
    sized = staged(opened.join(sizes.where(F.col("alone") <= slack), "node"), "sized")
    partner = F.greatest(F.col("least"), F.col("size") * percent / 100)
    fits = 2 * F.col("alone") - F.col("size") + partner <= (F.col("size") + partner) * (100 - percent) / (100 + percent)
    smallest = sized.groupBy("value").agg(F.min("size").alias("least"))
    able = staged(sized.join(smallest, "value").where(fits).select("value", "node", "component", "shared"), "able")
    able = able.join(several(able), "value")
    hubs = able.groupBy("value").agg(F.max(F.struct("shared", "node", "component")).alias("hub"))
    around = able.join(hubs, "value").where("node != hub.node").select(F.col("hub.node").alias("hub"), "node", "component", F.col("hub.component").alias("hub_component")).distinct()
    near, pairs = pairs_around(around, sets, percent)
    # Stored, few pairs are sent to the sets, not they to the pairs.
    return near.union(staged(_compare(staged(pairs, "compared"), sets, percent), "links"))


def pairs_around(around: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) of each `hub` with its texts `node`, and pairs of its texts to compare.

    Any two similar texts of one hub are both linked with it, have one component, or are such a pair.

    Let a = 100 + percent and b = 100 - percent. Sets x and y are similar if a * |x ^ y| <= b * (|x| + |y|),
    where ^ is the symmetric difference. With X = x ^ hub, Y = y ^ hub and the excess e(x) = a * |X| - b * |x|,
    that is 2 * a * |X & Y| >= e(x) + e(y). If the sum is not above 0, both are similar to the hub, which
    links them. Texts similar to the hub join its component, so one of any pair left is far from the hub
    and outside its component, and X and Y have elements in common. With the elements in one order, rare
    ones first, the first common one has enough elements after it in both; only elements for which this
    is possible are joined.
    """
    a, b = 100 + percent, 100 - percent
    sets = _rare_first(sets.join(around.select(F.explode(F.array("hub", "node")).alias("node")).distinct(), "node"))
    centres = sets.select(F.col("node").alias("hub"), F.col("grams").alias("centre"))
    # What most texts have, few lack: such an n-gram of the hub comes before those that most have and the hub lacks.
    most = F.shiftright(F.array_max("centre"), _CLASS_AT)
    lacked = lambda gram: F.when(F.shiftright(gram, _CLASS_AT) >= most - 1, F.greatest(most - 2, F.lit(1))).otherwise(most + 1)
    lost = F.transform(F.array_except("centre", "grams"), lambda gram: F.shiftleft(lacked(gram), _CLASS_AT).bitwiseOR(gram.bitwiseAND((1 << _CLASS_AT) - 1)))
    apart = F.concat(F.array_except("grams", "centre"), lost)
    differences = around.join(sets, "node").join(centres, "hub").select("hub", "node", "component", "hub_component", F.size("grams").alias("size"), F.size("centre").alias("hub_size"), apart.alias("apart"))
    excess = a * F.size("apart") - b * F.col("size")
    near = excess <= b * F.col("hub_size")
    component = F.when(near, F.col("hub_component")).otherwise(F.col("component"))
    measured = differences.select("hub", "node", component.alias("component"), "apart", excess.alias("excess"), near.alias("near"), (component != F.col("hub_component")).alias("far"))
    measured = staged(measured, "differences")
    near = measured.where("near").select(F.col("node").alias("a"), F.col("hub").alias("b"))

    bounds = measured.groupBy("hub").agg(F.min("excess").alias("least"), F.min(F.when(F.col("far"), F.col("excess"))).alias("least_far")).where("least_far is not null")
    # `left`: how many elements there are from one on. Numbers without class are of one text alone.
    least = F.when(F.col("far"), F.col("least")).otherwise(F.col("least_far"))
    needed = F.ceil((F.col("excess") + least) / (2 * a)).cast("int")
    ordered = measured.join(bounds, "hub").withColumn("apart", F.sort_array("apart")).withColumn("needed", needed)
    able = F.transform("apart", lambda element, place: F.struct(element.alias("element"), (F.size("apart") - place).alias("left")))
    able = F.filter(able, lambda at: (at["left"] >= F.col("needed")) & (at["element"] >= 1 << _CLASS_AT))
    shared = staged(ordered.select("hub", "node", "component", "excess", "far", "least_far", F.explode(able).alias("at")).select("*", "at.*").drop("at"), "shared-differences")
    columns = ("node", "component", "excess", "left")
    x = shared.where("far").select("hub", "element", *[F.col(c).alias(f"{c}_x") for c in columns])
    y = shared.where(2 * a * F.col("left") >= F.col("excess") + F.col("least_far")).select("hub", "element", *[F.col(c).alias(f"{c}_y") for c in columns])
    enough = 2 * a * F.least("left_x", "left_y") >= F.col("excess_x") + F.col("excess_y")
    pairs = x.join(y, ["hub", "element"]).where((F.col("component_x") != F.col("component_y")) & enough)
    pairs = pairs.select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")).distinct()
    return near, pairs


def _rare_first(sets: DataFrame) -> DataFrame:
    """Sets with their n-grams numbered so that those in fewer of the sets come first.

    The highest bits tell how many sets have an n-gram, as a power of two; they are 0 for one set alone.
    """
    grams = sets.select("node", F.explode("grams").alias("gram")).repartition("gram")
    texts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("texts"))
    power = F.least(F.floor(F.log2("texts")), F.lit(30)).cast("bigint")
    number = F.shiftleft(power, _CLASS_AT).bitwiseOR(F.shiftrightunsigned("gram", 64 - _CLASS_AT))
    return grams.join(texts, "gram").groupBy("node").agg(F.collect_list(number).alias("grams"))
