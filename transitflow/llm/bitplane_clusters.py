"""K-means over integer vectors that are packed as bit planes.

The 64 components of a vector become a few 64-bit words: bit j of word i is bit i of component j, and
the last word holds the signs (two's complement). Bits set in two planes at once give the dot product
of a vector and a centre: each pair of planes counts by the product of its weights. All sums are of
integers, so distances, ties and centres are exact, whatever the order or number of tasks.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.llm.batches import map_rows
from transitflow.llm.staging import staged

#: Components of a vector: as many as a word has bits.
WIDTH = 64
#: Integer components are smaller than this, so that every squared distance fits 64 bits.
LIMIT = 1 << 27
_ROWS = 2048


def pack_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """The bit planes (rows x planes) of integer vectors (rows x 64)."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def _weights(planes: int) -> np.ndarray:
    weights = np.int64(1) << np.arange(planes, dtype=np.int64)
    weights[-1] = -weights[-1]
    return weights


def unpack_planes(planes: np.ndarray) -> np.ndarray:
    """The integer vectors of bit planes."""
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8), axis=1, bitorder="little").reshape(len(planes), planes.shape[1], WIDTH)
    return np.einsum("rpc,p->rc", bits, _weights(planes.shape[1]))


def squared_distances(planes: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances (rows x centres) of vectors and centres, both as bit planes."""
    weights = _weights(planes.shape[1])

    def norms(x: np.ndarray) -> np.ndarray:
        return sum(weights[i] * weights[j] * np.bitwise_count(x[:, i] & x[:, j]).astype(np.int64) for i, j in product(range(len(weights)), repeat=2))

    dots = np.zeros((len(planes), len(centers)), np.int64)
    for i, weight in enumerate(weights):
        part = np.zeros_like(dots)
        for j, other in enumerate(weights):
            part += other * np.bitwise_count(planes[:, i, None] & centers[None, :, j]).astype(np.int64)
        dots += weight * part
    return norms(planes)[:, None] + norms(centers)[None, :] - 2 * dots


def _planes_of(column: pa.Array, planes: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, planes)


def cluster_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = 40, rounds: int = 5, scale: int = 256, salt: str = "2:"
) -> tuple[DataFrame, list[list[int]]]:
    """Cluster vectors of 64 components; returns the rows (key, `cluster`, `distance`) and the centres.

    Components become floor(`scale` * x). The centres start as the vectors whose keys have the smallest
    SHA-256 of `salt` and key, and are the floor of their vectors' mean after each round; a centre without
    vectors stays. `distance` is squared; the smaller number wins a tie. Vectors of another length, with
    a null, NaN or infinite component, or one of 2^27 or more after scaling are left out. Repeated
    rows count each; rows with a null key are clustered, but never start a centre. With fewer
    vectors than clusters, each starts one; without vectors the result is empty.
    """
    kind = vectors.schema[key].dataType.simpleString()
    scaled = F.transform(F.col(f"`{vector}`"), lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(F.col(f"`{vector}`"), lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LIMIT))
    kept = vectors.where((F.size(f"`{vector}`") == WIDTH) & usable).select(F.col(f"`{key}`").alias("key"), scaled.alias("values"))
    largest = kept.agg(F.max(F.array_max(F.transform("values", lambda x: F.greatest(x, -x - 1))))).first()[0]
    count = int(largest or 0).bit_length() + 1

    def pack(rows: pa.RecordBatch) -> pa.RecordBatch:
        values = rows["values"].flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)
        return pa.RecordBatch.from_arrays([rows["key"], _lists(pack_planes(values, count).view(np.int64))], ["key", "planes"])

    packed = staged(map_rows(kept, {"key": "key", "values": "values"}, f"key {kind}, planes array<bigint>", pack), "bit-planes")
    chance = F.sha2(F.concat(F.lit(salt), F.col("key").cast("string")), 256)
    first = packed.where("key is not null").orderBy(chance, "planes").limit(clusters).collect()
    centers = np.array([r["planes"] for r in first], np.int64).view(np.uint64).reshape(-1, count)

    for _ in range(rounds):
        if not len(centers):
            break
        sums = map_rows(packed, {"planes": "planes"}, "cluster int, sums array<bigint>", _sums(centers))
        # At most one row for each centre and component reaches the driver.
        parts = sums.select("cluster", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
        totals = {(r["cluster"], r["at"]): int(r["total"]) for r in parts.collect()}
        values = unpack_planes(centers)
        for k in {cluster for cluster, _ in totals}:
            values[k] = [totals[k, at] // totals[k, WIDTH] for at in range(WIDTH)]
        centers = pack_planes(values, count)

    def assign(rows: pa.RecordBatch) -> pa.RecordBatch:
        nearest, distance = _nearest(_planes_of(rows["planes"], count), centers)
        return pa.RecordBatch.from_arrays([rows["key"], pa.array(nearest, pa.int32()), pa.array(distance)], [key, "cluster", "distance"])

    found = packed if len(centers) else packed.limit(0)
    return map_rows(found, {"key": "key", "planes": "planes"}, f"`{key}` {kind}, cluster int, distance bigint", assign), unpack_planes(centers).tolist()


def _lists(values: np.ndarray) -> pa.ListArray:
    """One list per row of a matrix."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


def _nearest(planes: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centre of each vector, and the squared distance."""
    found = []
    for first in range(0, len(planes), _ROWS):
        distances = squared_distances(planes[first : first + _ROWS], centers)
        nearest = distances.argmin(axis=1)
        found.append((nearest, distances[np.arange(len(nearest)), nearest]))
    return np.concatenate([n for n, _ in found]), np.concatenate([d for _, d in found])


def _sums(centers: np.ndarray):
    """Makes, from a batch, one row per centre: the sums of its vectors' components and their number."""

    def add(rows: pa.RecordBatch) -> pa.RecordBatch:
        planes = _planes_of(rows["planes"], centers.shape[1])
        nearest, _ = _nearest(planes, centers)
        order = np.argsort(nearest, kind="stable")
        found, starts = np.unique(nearest[order], return_index=True)
        values = np.ones((len(planes), WIDTH + 1), np.int64)
        values[:, :WIDTH] = unpack_planes(planes[order])
        return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), _lists(np.add.reduceat(values, starts, axis=0))], ["cluster", "sums"])

    return add
