"""Near-duplicate embeddings by randomly rotated binary codes with correction factors.

A vector is rotated at random and reduced to the signs of its components,
which are stored as one bit each beside a factor: how well the signs represent
their own vector. The inner product of another vector with the signs, divided
by the factor, is an unbiased estimate of the cosine, with a known spread.
Signs of several rotations also place vectors into buckets, so that similar
ones meet. Inside a bucket, only pairs whose upper confidence bound reaches the
threshold are computed exactly, in double precision. Vectors travel with their
codes: among near copies almost every pair needs them, and a list of such pairs
would grow with the square of the group.

Equal vectors with equal labels form one class with a weight. Buckets too
large for one task are cut into parts, and each pair of parts meets once. A
pair that meets in several rotations counts in the first of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.common import stored
from roastery.llm.components import connected_components, runs

THRESHOLD = 0.93
BUCKET = 256  # members that an average bucket of the largest label should have
MISSED = 1e-4  # chance that a pair at the threshold never meets
DEVIATIONS = 5.0  # of an estimate, up to which a pair is computed exactly
PART = 2048


def rotations(tables: int, dims: int) -> np.ndarray:
    """Random orthogonal matrices, the same in every task."""
    rng = np.random.default_rng(11)
    return np.stack([np.linalg.qr(rng.standard_normal((dims, dims)))[0] for _ in range(tables)])


def codes(unit: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """Bucket number of each unit vector in each rotation: its first ``bits`` signs."""
    turned = np.einsum("nd,tdb->ntb", unit, rotations(tables, unit.shape[1])[:, :, :bits])
    return ((turned > 0) @ (1 << np.arange(turned.shape[2]))).astype(np.int64)


def parameters(largest: int, dims: int) -> tuple[int, int]:
    """Signs per bucket number and rotations, for a label of ``largest`` vectors.

    A sign differs between two vectors with a probability of their angle
    over pi. More vectors need finer buckets, and finer buckets more rotations.
    """
    bits = min(dims, 30, max(1, round(math.log2(max(2, largest / BUCKET)))))
    together = (1 - math.acos(THRESHOLD) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - together))


def normed(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors; scaled by their largest component first, so squares cannot overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def encoded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of each rotated unit vector, eight to a byte, and its correction factor."""
    turned = unit @ rotations(1, unit.shape[1])[0]
    return np.packbits(turned > 0, axis=1), np.maximum(np.abs(turned).sum(axis=1) / math.sqrt(unit.shape[1]), 1e-9)


def close_pairs(a: np.ndarray, b: np.ndarray, bits: np.ndarray, factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all unit vectors of ``a`` and ``b`` with a cosine at the threshold or above.

    ``bits`` and ``factor`` are the stored codes of ``b``.
    """
    dims = a.shape[1]
    signs = (np.unpackbits(bits, axis=1, count=dims) * 2.0 - 1) / math.sqrt(dims)
    estimate = (a @ rotations(1, dims)[0] @ signs.T) / factor
    spread = np.sqrt(np.maximum(0.0, 1 - factor**2)) / factor / math.sqrt(max(1, dims - 1))
    i, j = np.nonzero(estimate + DEVIATIONS * spread >= THRESHOLD)
    exact = np.einsum("nd,nd->n", a[i], b[j]) >= THRESHOLD
    return i[exact], j[exact]


def local_roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` members reaches over the pairs."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, root[i])
        root = root[root]
        if (root == before).all():
            return root


def linked_members(members: DataFrame, bits: int) -> DataFrame:
    """Per member of a bucket's part with links: its node, new links by weight, and a linked root."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, 3):
            rotation, pair = group.column("rotation")[0].as_py(), group.column("pair")[0].as_py()
            nodes, weights = group.column("node").to_numpy(), group.column("weight").to_numpy()
            unit = normed(np.array(group.column("vector").to_pylist(), np.float64))
            signs = np.frombuffer(b"".join(group.column("signs").to_pylist()), np.uint8).reshape(len(unit), -1)
            factor = group.column("factor").to_numpy()
            part = group.column("part").to_numpy()
            one, other = (np.flatnonzero(part == p) for p in map(int, pair.split("-")))
            if len(one) == 0 or len(other) == 0:
                continue
            i, j = close_pairs(unit[one], unit[other], signs[other], factor[other])
            i, j = one[i], other[j]
            keep = i < j if one[0] == other[0] else np.ones(len(i), bool)
            i, j = i[keep], j[keep]
            if rotation and len(i):
                own = codes(unit, rotation, bits)
                new = np.ones(len(i), bool)
                for t in range(rotation):
                    new &= own[i, t] != own[j, t]
                i, j = i[new], j[new]
            if not len(i):
                continue
            n = np.bincount(i, weights[j], len(nodes)) + np.bincount(j, weights[i], len(nodes))
            root = local_roots(len(nodes), i, j)
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[at]), pa.array(n[at].astype(np.int64)), pa.array(nodes[root[at]])],
                ["node", "links", "root"])

    return (members.repartition("rotation", "bucket", "pair").sortWithinPartitions("rotation", "bucket", "pair")
            .select("rotation", "bucket", "pair", "part", "node", "weight", "vector", "signs", "factor")
            .mapInArrow(run, "node long, links long, root long"))


def in_buckets(classes: DataFrame, tables: int, bits: int, part: int) -> DataFrame:
    """Each class once for every rotation and every pair of parts that its part belongs to."""

    def run(vectors: pa.Array) -> pa.Array:
        own = vectors.to_pylist()
        dims = np.array([len(v) for v in own])
        out, signs, factor = np.zeros((len(own), tables), np.int64), np.empty(len(own), object), np.zeros(len(own))
        for n in set(dims.tolist()):
            at = np.flatnonzero(dims == n)
            unit = normed(np.array([own[i] for i in at], np.float64))
            out[at] = codes(unit, tables, bits)
            packed, factor[at] = encoded(unit)
            signs[at] = [row.tobytes() for row in packed]
        return pa.StructArray.from_arrays(
            [pa.array(list(out), pa.list_(pa.int64())), pa.array(signs, pa.binary()), pa.array(factor)],
            ["codes", "signs", "factor"])

    run.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    code = F.arrow_udf(run, "codes array<long>, signs binary, factor double").asNondeterministic()
    rows = (classes.withColumn("coded", code("vector"))
            .select("node", "weight", "vector", "label", "coded.signs", "coded.factor",
                    F.posexplode("coded.codes").alias("rotation", "code"))
            .withColumn("bucket", F.xxhash64("label", "code", F.size("vector"))))
    sizes = rows.groupBy("rotation", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / part).cast("int")
    own = F.col("part")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda p: F.concat_ws("-", F.least(p, own), F.greatest(p, own)))
    return (rows.join(sizes, ["rotation", "bucket"])
            .withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
            .withColumn("pair", F.explode(pairs)))


def find_near_vectors(vectors: DataFrame, part: int = PART) -> DataFrame:
    """Per row: vec_id, n_links, component_id and kept.

    Vectors of one label are linked if their cosine is 0.93 or more.
    ``n_links`` counts the other rows linked directly; ``component_id`` is the
    smallest vec_id reachable, and ``kept`` marks the row that has it. Rows
    without a label, and vectors that are null, empty, zero or hold a null or
    non-finite component, are linked with nothing. Vectors of different length
    never match. Repeated rows are linked with each other; a row without an
    id is kept only if no member of its component has one.
    """
    size = F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))
    usable = (F.col("label").isNotNull() & (F.size("embedding") > 0) & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & (size > 0))
    rows = stored(vectors.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("vector"))
                  .withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector"))), "vector-rows")
    classes = stored(rows.where("node is not null").groupBy("node")
                     .agg(F.count("*").alias("weight"), F.min("vec_id").alias("least"), F.first("label").alias("label"),
                          F.first("vector").alias("vector")), "vector-classes")
    largest = classes.groupBy("label", F.size("vector").alias("dims")).count().agg(F.max("count"), F.max("dims")).first()
    bits, tables = parameters(largest[0] or 1, largest[1] or 1)
    found = stored(linked_members(in_buckets(classes, tables, bits, part), bits), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = (classes.select("node", "weight", "least").join(links, "node", "left").join(joined, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    answer = (named.join(least, "component")
              .select("node", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id"))
    return (rows.select("vec_id", "node").join(answer, "node", "left")
            .withColumn("component_id", F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")))
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")))
