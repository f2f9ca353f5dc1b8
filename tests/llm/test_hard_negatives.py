"""Hard negatives against all pairs, and the curve and zone maps that save reading blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from roastery.llm import hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int"


def plain(rows, step):
    """All pairs, one anchor at a time."""
    usable = {}
    for i, v, label in rows:
        if i is not None and label is not None and v and None not in v and np.isfinite(v).all():
            usable[i] = label, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int)
    out = []
    for i, (label, own) in usable.items():
        if i % step:
            continue
        ranked = sorted((-int(own @ v), j, other) for j, (other, v) in usable.items() if j != i and len(v) == len(own))
        for p, j, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(s, k) for s, k, other in ranked if other != label and 50 * -p <= 100 * -s <= 95 * -p]
            out += [(i, j, rank + 1, k, -p, -s) for rank, (s, k) in enumerate(fits[:3])]
    return sorted(out)


def test_hard_negatives_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((6, 8))
    rows = [(i, (centres[i % 6] + rng.standard_normal(8) * 0.3).round(1).tolist(), int(rng.integers(0, 3))) for i in range(400)]
    rows += [(i, centres[0].round(1).tolist(), 1) for i in range(500, 560)]  # equal vectors, so ties
    rows += [(600, None, 1), (601, [], 1), (602, [float("nan")] * 8, 1), (603, [1.0] * 7 + [None], 1), (604, [0.0] * 8, 1),
             (605, [1.0, 2.0], 1), (606, [1.0, 2.5], 2), (610, [1.0] * 8, None), (None, [1.0] * 8, 1), rows[10], rows[10]]
    table = spark.createDataFrame(rows, VECTORS).withColumn("block", F.lit("extra"))
    for block in (2048, 16):
        found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0, block=block)
        assert sorted(map(tuple, found.collect())) == plain(rows, 5)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_the_curve_visits_every_cell_in_single_steps():
    for dims, bits in ((2, 3), (3, 2)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        places = hard_negatives.curve_places(grid, bits)
        assert len(set(places)) == len(grid)
        path = grid[sorted(range(len(grid)), key=places.__getitem__)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_anchors_read_only_blocks_that_can_matter(spark):
    rng = np.random.default_rng(5)
    centres = np.eye(8) * 1.0
    rows = [(i, (centres[i % 8] + rng.standard_normal(8) * 0.01).tolist(), i % 8) for i in range(800)]
    candidates = spark.createDataFrame(rows, "id long, vector array<double>, label long").withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * 256).cast("int")))
    blocks = hard_negatives.stored(hard_negatives.in_blocks(candidates, 25), "blocks")
    assert blocks.groupBy("block").count().agg(F.max("count")).first()[0] == 25
    queries = blocks.where("id < 8").withColumnRenamed("block", "home").withColumns(
        {"lows": F.array(F.lit(60_000).cast("long")), "highs": F.array(F.lit(1 << 40))})
    chosen = hard_negatives.blocks_to_read(queries, hard_negatives.zone_maps(blocks))
    reads = chosen.groupBy("id").count().collect()
    assert len(reads) == 8 and all(r["count"] < 0.4 * blocks.select("block").distinct().count() for r in reads)
