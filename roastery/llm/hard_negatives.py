"""Hard negatives for contrastive training, from candidate blocks with zone maps.

Candidates are ordered along a Hilbert curve through all dimensions, so near
vectors stand near each other, and stored as blocks of equal size. A zone map
holds the least and greatest value of each dimension of a block. Interval
arithmetic on it bounds the score of an anchor with any vector of the block.

Each anchor has windows of scores in which it looks for its best rows: any
score for its positives, then a share of each positive's score for the
negatives of that positive. Its own block is read first and raises the lower
end of the windows. Of the other blocks it reads only those whose bounds
meet one of them. Blocks and anchors meet in groups of bounded size, whose
rows stream through the tasks.

Scores are inner products of vectors in whole numbers (each component times
256, rounded down), which double precision adds up exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.llm.common import stored

BLOCK = 2048  # candidates
ZONES = 1024  # zone maps that anchors are compared with at a time
SLICE = 256  # anchors that do so in one group
BITS = 3  # of a dimension on the curve
LONGEST = 100_000.0  # length of a vector, up to which all scores are exact
NEVER = np.iinfo(np.int64).min
LOWEST, HIGHEST = -(1 << 50), 1 << 50  # beyond any score


def curve_places(x: np.ndarray, bits: int) -> list[bytes]:
    """Places on a Hilbert curve of cells with ``bits`` bits in each dimension, as sortable bytes.

    The bits of the coordinates, highest first, are turned so that each cell's
    curve starts where that of the one before it ends; as a Gray code they
    then give the place.
    """
    x = x.copy()
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(x.shape[1]):
            high = x[:, i] & bit != 0
            swapped = np.where(high, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(high, low, swapped)
            x[:, i] ^= 0 if i == 0 else swapped
    planes = (x[:, None, :] >> np.arange(bits - 1, -1, -1)[:, None] & 1).reshape(len(x), -1)
    place = np.bitwise_xor.accumulate(planes, axis=1).astype(np.uint8)
    return [row.tobytes() for row in np.packbits(place, axis=1)]


def cells(vectors: np.ndarray) -> np.ndarray:
    """The vectors' directions with ``BITS`` bits in each dimension, up to two deviations either way.

    Zero lies in the middle of a cell, so values around it don't set vectors apart.
    """
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    scaled = vectors / np.where(length > 0, length, 1) * np.sqrt(vectors.shape[1]) / 4 + 0.5
    return np.clip(scaled * (1 << BITS) + 0.5, 0, (1 << BITS) - 1).astype(np.int64)


def curve_key(vector: Column) -> Column:
    def run(column: pa.Array) -> pa.Array:
        own = column.to_pylist()
        out: list = [None] * len(own)
        dims = np.array([len(v) for v in own])
        for n in np.unique(dims):
            at = np.flatnonzero(dims == n)
            for i, key in zip(at, curve_places(cells(np.array([own[i] for i in at], np.float64)), BITS), strict=True):
                out[i] = key
        return pa.array(out, pa.binary())

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "binary").asNondeterministic()(vector)


def matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A column of lists of equal length as rows of a matrix."""
    column = batch.column(name)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def in_blocks(candidates: DataFrame, size: int) -> DataFrame:
    """``candidates`` (id, label, vector) in the order of the curve, with the number of their ``block``.

    Equal vectors are ordered by id, so any number of them is split evenly.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block, left, last = TaskContext.get().partitionId() << 32, size, None
        for batch in batches:
            blocks = []
            for dims in batch.column("dims").to_pylist():
                if left == 0 or dims != last:
                    block, left, last = block + 1, size, dims
                left -= 1
                blocks.append(block)
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), *batch.columns[1:]],
                                             ["block", *batch.schema.names[1:]])

    order = ["dims", "place", "id"]
    return (candidates.select(F.size("vector").alias("dims"), curve_key(F.col("vector")).alias("place"), "id", "label", "vector")
            .repartitionByRange(*order).sortWithinPartitions(*order).select("dims", "id", "label", "vector")
            .mapInArrow(run, "block long, id long, label long, vector array<int>"))


def zone_maps(blocks: DataFrame) -> DataFrame:
    """Per block: dims, and the least and greatest value of each dimension."""
    values = blocks.select("block", F.size("vector").alias("dims"), F.posexplode("vector").alias("i", "x"))
    return (values.groupBy("block", "dims", "i").agg(F.min("x").alias("low"), F.max("x").alias("high"))
            .groupBy("block", "dims").agg(F.array_sort(F.collect_list(F.struct("i", "low", "high"))).alias("zone"))
            .select("block", "dims", F.col("zone.low").alias("low"), F.col("zone.high").alias("high")))


def meeting(held: DataFrame, passing: DataFrame, keys: list[str], work: Callable, returns: str) -> DataFrame:
    """Apply ``work`` to the rows of ``held`` with a key and, batch by batch, to those of ``passing`` with it.

    Only what is held, a group of bounded size, stays in memory.
    """
    rows = held.withColumn("passing", F.lit(False)).unionByName(
        passing.withColumn("passing", F.lit(True)), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, kept, group = None, [], None
        for batch in batches:
            own = list(zip(*(batch.column(k).to_pylist() for k in (*keys, "passing")), strict=True))
            cuts = [0, *(i for i in range(1, len(own)) if own[i] != own[i - 1]), len(own)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                *key, passes = own[start]
                if key != last:
                    last, kept, group = key, [], None
                part = batch.slice(start, stop - start)
                if not passes:
                    kept.append(part)
                elif kept:
                    group = group or pa.Table.from_batches(kept).combine_chunks().to_batches()[0]
                    yield work(group, part)

    return (rows.repartition(*keys).sortWithinPartitions(*keys, "passing", "id").mapInArrow(run, returns))


def blocks_to_read(queries: DataFrame, zones: DataFrame) -> DataFrame:
    """``queries`` once for each block that may hold rows in one of their windows, but for their own."""
    n_zones, n_queries = zones.count(), queries.count()
    pages, parts = max(1, -(-n_zones // ZONES)), max(1, -(-n_queries // SLICE))

    def dealt(rows: DataFrame, key: str, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row in a group of its own kind, once for every group of the other kind."""
        return (rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(n_own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))))

    def work(zones: pa.RecordBatch, queries: pa.RecordBatch) -> pa.RecordBatch:
        own, low, high = (matrix(*x).astype(np.float64) for x in ((queries, "vector"), (zones, "low"), (zones, "high")))
        up, down = np.maximum(own, 0), np.minimum(own, 0)
        most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
        meets = np.zeros(most.shape, bool)
        for lowest, highest in zip(matrix(queries, "lows").T, matrix(queries, "highs").T, strict=True):
            meets |= (most >= lowest[:, None]) & (least <= highest[:, None]) & (lowest <= highest)[:, None]
        blocks = zones.column("block").to_numpy()
        meets &= queries.column("home").to_numpy()[:, None] != blocks
        query, zone = np.nonzero(meets)
        return pa.RecordBatch.from_arrays([queries.column("id").take(pa.array(query)), pa.array(blocks[zone])], ["id", "block"])

    # Vectors and zones have one length in a group; each has as many windows as all others.
    held = dealt(zones, "block", "page", pages, "part", parts)
    passing = dealt(queries.withColumn("dims", F.size("vector")), "id", "part", parts, "page", pages)
    chosen = meeting(held.withColumn("id", F.lit(None).cast("long")), passing, ["dims", "page", "part"], work, "id long, block long")
    return queries.join(chosen, "id")


def best_in_blocks(queries: DataFrame, blocks: DataFrame, same: bool, k: int) -> DataFrame:
    """(id, window, found, score) of the best ``k`` rows in each window, of all blocks that a query is dealt to."""

    def work(rows: pa.RecordBatch, queries: pa.RecordBatch) -> pa.RecordBatch:
        ids, n = rows.column("id").to_numpy(), rows.num_rows
        asking = queries.column("id").to_numpy()
        scores = (matrix(queries, "vector").astype(np.float64) @ matrix(rows, "vector").astype(np.float64).T).astype(np.int64)
        alike = queries.column("label").to_numpy()[:, None] == rows.column("label").to_numpy()
        fits = (alike if same else ~alike) & (asking[:, None] != ids)
        # Rows are in the order of their ids, so of equal scores the first comes first.
        ranked = scores * n + np.arange(n - 1, -1, -1)
        out: list[list[np.ndarray]] = []
        for w, (low, high) in enumerate(zip(matrix(queries, "lows").T, matrix(queries, "highs").T, strict=True)):
            own = np.where(fits & (scores >= low[:, None]) & (scores <= high[:, None]), ranked, NEVER)
            top = np.argpartition(own, n - k, axis=1)[:, n - k:] if n > k else np.tile(np.arange(n), (len(own), 1))
            at, j = np.nonzero(np.take_along_axis(own, top, axis=1) != NEVER)
            column = top[at, j]
            out.append([asking[at], np.full(len(at), w, np.int32), ids[column], scores[at, column]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)],
                                          ["id", "window", "found", "score"])

    asked = blocks.join(queries.select("block").distinct(), "block", "left_semi")
    return meeting(asked, queries, ["block"], work, "id long, window int, found long, score long")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each query's window with their ``rank``; higher scores first, then smaller ids."""
    order = Window.partitionBy("id", "window").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(queries: DataFrame, blocks: DataFrame, zones: DataFrame, same: bool, k: int) -> DataFrame:
    """(id, window, found, score, rank): for each window of each query the best ``k`` rows in it.

    ``queries`` has id, label, vector, the ``home`` block, and the ``lows`` and
    ``highs`` of the windows. Rows must have the query's label, or another one
    if not ``same``.
    """
    queries = stored(queries, "negatives-queries")
    first = stored(ranked(best_in_blocks(queries.withColumn("block", F.col("home")), blocks, same, k), k), "negatives-first")
    # With k rows found at home, only better ones matter.
    floors = (first.where(F.col("rank") == k).groupBy("id")
              .agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("floors")))
    raised = (queries.join(floors, "id", "left")
              .withColumn("lows", F.transform("lows", lambda low, i: F.coalesce(F.try_element_at("floors", i), low)))
              .drop("floors"))
    more = best_in_blocks(blocks_to_read(raised, zones), blocks, same, k)
    return ranked(first.drop("rank").unionByName(more), k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95, block: int = BLOCK) -> DataFrame:
    """Per anchor, positive and rank: anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, embedding and label. Rows for which ``is_anchor``
    holds are anchors. An anchor's positives are the best rows with its label;
    for each, the best rows of other labels are returned whose score is ``least`` to
    ``most`` per cent of the positive's. Equal scores are in the order of vec_id.

    Rows without an id or a label, with a vector that is null, empty, longer
    than ``LONGEST`` or that holds a null or non-finite component take no part,
    and vectors of different length never meet. Repeated rows count once; of
    several rows with one id that with the smallest label and vector counts.
    """
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"), F.sqrt)
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
              & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x)) & (length <= LONGEST))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("int"))
    rows = (vectors.where(usable)
            .select(F.col("vec_id").alias("id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"),
                                                          is_anchor.alias("anchor")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    rows = stored(rows, "negatives-rows")
    blocks = stored(in_blocks(rows, block), "negatives-blocks")
    zones = stored(zone_maps(blocks), "negatives-zones")
    anchors = (blocks.withColumnRenamed("block", "home")
               .join(rows.where("anchor").select("id"), "id", "left_semi"))
    whatever = anchors.withColumns({"lows": F.array(F.lit(LOWEST)), "highs": F.array(F.lit(HIGHEST))})
    near = stored(search(whatever, blocks, zones, True, positives)
                  .select("id", F.col("rank").alias("place"), F.col("found").alias("positive_id"),
                          F.col("score").alias("positive_score")), "negatives-positives")
    # A share of a negative score leaves no room, so only other positives have a window.
    p = F.col("positive_score")
    window = F.struct("place", F.when(p >= 0, F.expr(f"({least} * positive_score + 99) div 100")).otherwise(1).alias("low"),
                      F.when(p >= 0, F.expr(f"{most} * positive_score div 100")).otherwise(0).alias("high"))
    windows = near.groupBy("id").agg(F.array_sort(F.collect_list(window)).alias("windows"))
    # All queries have as many windows; those of missing positives are empty.

    def filled(side: str, empty: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(positives - 1)),
                           lambda i: F.coalesce(F.get(F.col("windows"), i)[side], F.lit(empty)).cast("long"))

    asked = anchors.join(windows, "id").withColumns({"lows": filled("low", 1), "highs": filled("high", 0)}).drop("windows")
    found = search(asked, blocks, zones, False, negatives)
    return (found.withColumn("place", F.col("window") + 1).join(near, ["id", "place"])
            .select(F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
