"""Connected components of graphs held as tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.session import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give each node of the links (a, b) the smallest node it reaches: columns ``node``, ``component``.

    Large-star and small-star steps alternate until the links no longer change.  A large-star step
    joins every node's larger neighbours to its smallest one, a small-star step does so with the
    smaller neighbours; the number of rounds grows with the logarithm of the longest chain, not
    with the chain.  Grouped minimums are taken before rows are sent, so a node with very many
    neighbours stays cheap, and each round is checkpointed.  Rows with a NULL end are ignored; a
    node linked only with itself is its own component.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    # A small graph needs few tasks in each of its many small steps.
    tasks = 1 + edges.count() // 500_000
    while True:
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        new = small.select("e.a", "e.b").where("a != b").distinct().checkpoint()
        sums = [f.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() for f in (edges, new)]
        edges = new
        if sums[0] == sums[1]:
            break
    found = edges.groupBy("a").agg(F.min("b").alias("component"))
    return nodes.join(found, nodes["node"] == found["a"], "left").select("node", F.coalesce("component", "node").alias("component"))


def vehicle_trip_components(positions: DataFrame) -> DataFrame:
    """Group vehicles and trips linked by shared service into connected components.

    Per feed key, nodes are vehicle ids and trips (distinct non-NULL
    (trip_id, start_date)); each row with both links them.  Every vehicle's
    label starts as its own id; each round, trips take the smallest label of
    their vehicles and vehicles the smallest label of their trips (and their
    own).  Rounds repeat until no label changes, so the result is exact: each
    vehicle ends with the smallest vehicle id of its component.  Rounds are
    joins and grouped minimums (partial aggregation copes with a vehicle id
    shared by thousands of trips), and labels are checkpointed every round so
    lineage stays short.
    """
    spark = positions.sparkSession
    checkpoint_root(spark)
    vehicles = positions.where(F.col("vehicle_id").isNotNull()).select("base64url", "vehicle_id").distinct()
    edges = (
        positions.where(F.col("vehicle_id").isNotNull() & F.col("trip_id").isNotNull() & F.col("start_date").isNotNull())
        .select("base64url", "vehicle_id", F.struct("trip_id", "start_date").alias("trip"))
        .distinct()
        .checkpoint()
    )
    labels = vehicles.withColumn("label", F.col("vehicle_id")).checkpoint()
    while True:
        trip_labels = edges.join(labels, ["base64url", "vehicle_id"]).groupBy("base64url", "trip").agg(
            F.min("label").alias("trip_label")
        )
        pulled = edges.join(trip_labels, ["base64url", "trip"]).groupBy("base64url", "vehicle_id").agg(
            F.min("trip_label").alias("pulled")
        )
        new = (
            labels.join(pulled, ["base64url", "vehicle_id"], "left")
            .select(
                "base64url",
                "vehicle_id",
                F.least(F.col("label"), F.coalesce(F.col("pulled"), F.col("label"))).alias("label"),
                (F.coalesce(F.col("pulled"), F.col("label")) < F.col("label")).alias("_changed"),
            )
            .checkpoint()
        )
        changed = new.where("_changed").limit(1).count()
        labels = new.drop("_changed")
        if changed == 0:
            break
    trips = edges.join(labels, ["base64url", "vehicle_id"]).groupBy("base64url", "label").agg(
        F.count_distinct("trip").alias("component_trips")
    )
    sizes = labels.groupBy("base64url", "label").agg(F.count(F.lit(1)).alias("component_vehicles"))
    return (
        labels.join(sizes, ["base64url", "label"])
        .join(trips, ["base64url", "label"], "left")
        .select(
            "base64url",
            "vehicle_id",
            F.col("label").alias("component"),
            "component_vehicles",
            F.coalesce(F.col("component_trips"), F.lit(0)).cast("bigint").alias("component_trips"),
        )
    )
