"""Mixing sources to target weights by min-cost flow.

Documents are added up by membership pattern, the set of sources that they
belong to. A flow network then routes words from patterns to sources: each
source takes its target, and a pattern's words cost nothing the first time,
and one unit more each further time, so that repeats are spread and kept
low. Last, each pattern's words are taken from its documents in a seeded
order: whole passes over all of them, then the first ones, whole, up to the
amount.
Only totals of patterns reach the driver, and their number is checked.
"""

from __future__ import annotations

import json
from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastery.llm.common import WORD, stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_PASSES = 2
MAX_PATTERNS = 200_000  # some 100 MB on the driver
SLOTS = 1024
CUT = 0.001  # of a pattern's amount, by which whole documents may miss it


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(total: float, weights: list[float], caps: list[float]) -> list[float]:
    """Split ``total`` by weight, no part above its cap; the excess goes to the others by weight."""
    parts = [0.0] * len(caps)
    open_ = [i for i, c in enumerate(caps) if weights[i] > 0 and c > 0]
    left = min(total, sum(caps[i] for i in open_))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit >= caps[i]]
        for i in full or open_:
            parts[i] = caps[i] if full else weights[i] * unit
        left -= sum(parts[i] for i in full or open_)
        closed = set(full)
        open_ = [i for i in open_ if i not in closed] if full else []
    return parts


def route(sizes: list[int], members: list[list[int]], quotas: list[int], passes: int) -> list[int]:
    """Words to take from each pattern, by successive cheapest augmenting paths.

    ``members`` lists the sources of each pattern. The k-th pass over a
    pattern costs k - 1 a word, so cheaper passes fill first.
    """
    taken = [0] * len(sizes)
    flow: dict[tuple[int, int], int] = {}
    of_source: list[list[int]] = [[] for _ in quotas]
    for p, sources in enumerate(members):
        for s in sources:
            of_source[s].append(p)
    left = list(quotas)
    for level in range(1, passes + 1):
        # Marginal costs differ only by pass, so the cheapest paths of a level are any that end in a
        # pattern with room in that pass: breadth-first search from each source that still lacks words.
        for s in range(len(quotas)):
            while left[s] > 0:
                back: dict[tuple[str, int], tuple[str, int] | None] = {("s", s): None}
                queue, end = deque([("s", s)]), None
                while queue and end is None:
                    kind, x = at = queue.popleft()
                    if kind == "s":
                        for p in of_source[x]:
                            if ("p", p) not in back:
                                back["p", p] = at
                                if taken[p] < level * sizes[p]:
                                    end = p
                                    break
                                queue.append(("p", p))
                    else:
                        for t in members[x]:
                            if flow.get((x, t), 0) > 0 and ("s", t) not in back:
                                back["s", t] = at
                                queue.append(("s", t))
                if end is None:
                    break
                amount, path, at = min(left[s], level * sizes[end] - taken[end]), [], ("p", end)
                while at is not None:
                    path.append(at)
                    at = back[at]
                for (kind, x), (_, y) in zip(path, path[1:]):
                    if kind == "s":  # words that pattern y gave to source x go elsewhere
                        amount = min(amount, flow[y, x])
                for (kind, x), (_, y) in zip(path, path[1:]):
                    if kind == "p":
                        flow[x, y] = flow.get((x, y), 0) + amount
                    else:
                        flow[y, x] -= amount
                taken[end] += amount
                left[s] -= amount
    return taken


def measured(docs: DataFrame, sources: Column, seed: int) -> DataFrame:
    """``docs`` with ``__pattern`` (its sources as JSON), ``__size`` in words, and a seeded ``__place`` in a ``__slot``."""
    pattern = F.to_json(F.array_sort(F.array_distinct(sources)))
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    return docs.select("*", pattern.alias("__pattern"), word_count(F.col("text")).alias("__size"),
                       place.alias("__place"), F.pmod(place, F.lit(SLOTS)).alias("__slot"))


PLAN = T.StructType([
    T.StructField("__pattern", T.StringType()), T.StructField("passes", T.LongType()),
    T.StructField("rest", T.LongType()), T.StructField("amount", T.LongType()),
    T.StructField("source_sizes", T.ArrayType(T.LongType())), T.StructField("targets", T.ArrayType(T.DoubleType())),
])


def plan_mix(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
             passes: int = MAX_PASSES) -> DataFrame:
    """One row per membership pattern: how often and up to which place its documents are taken.

    ``docs`` comes from ``measured``. Sources in code-point order, the missing
    one last, weigh ``weights``, repeating; together they get ``share`` times
    all words, none more than ``passes`` times its own.
    """
    spark = docs.sparkSession
    slots = stored(docs.groupBy("__pattern", "__slot").agg(F.sum("__size").alias("words")), "mix-slots")
    totals = slots.groupBy("__pattern").agg(F.sum("words").alias("words")).limit(MAX_PATTERNS + 1).collect()
    if len(totals) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} membership patterns: group rare sources first")
    totals = sorted((r["__pattern"], r["words"]) for r in totals)
    patterns = [json.loads(p) for p, _ in totals]
    names = sorted({s for p in patterns for s in p}, key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(names)}
    members = [[number[s] for s in p] for p in patterns]
    sizes = [0] * len(names)
    for own, (_, words) in zip(members, totals, strict=True):
        for i in own:
            sizes[i] += words
    all_words = sum(words for _, words in totals)
    targets = share_out(share * all_words, [weights[i % len(weights)] for i in range(len(names))],
                        [float(passes * s) for s in sizes])
    taken = route([w for _, w in totals], members, [round(t) for t in targets], passes)
    rows = [(p, t // w if w else 0, t % w if w else 0, t, [sizes[i] for i in own], [targets[i] for i in own])
            for (p, w), t, own in zip(totals, taken, members, strict=True)]
    # Where a pattern's last, partial pass ends: first the slot (a pattern has at most SLOTS rows here), then
    # the document in it.
    plan = slots.join(F.broadcast(spark.createDataFrame(rows, PLAN)), "__pattern")
    edges = stored(last_start(plan, "__slot", F.lit(0)), "mix-edges")
    inside = (docs.join(F.broadcast(edges.withColumnRenamed("__slot", "__edge")), "__pattern")
              .where(F.col("__slot") == F.col("__edge"))
              .groupBy("__pattern", "__slot", "__place", "passes", "rest", "amount", "source_sizes", "targets", "before")
              .agg(F.sum("__size").alias("words")))
    found = last_start(inside.withColumnRenamed("before", "start"), "__place", F.col("start"), "__slot")
    missing = F.col("rest") - F.col("before")
    error = F.least(missing, F.col("words") - missing)
    part = (F.when(error > CUT * F.col("amount"), F.try_divide(missing, "words"))
            .otherwise((2 * missing > F.col("words")).cast("double")))
    return stored(found.select("__pattern", "passes", "source_sizes", "targets",
                               F.struct("__slot", "__place").alias("edge"), part.alias("part")), "mix-plan")


def last_start(rows: DataFrame, place: str, start: Column, *more: str) -> DataFrame:
    """Per pattern, the last row by ``place`` that starts within ``rest`` words, and ``before``, the words up to it."""
    before = start + F.coalesce(F.expr(f"sum(words) over (partition by __pattern order by {place} "
                                       "rows between unbounded preceding and 1 preceding)"), F.lit(0))
    keys = ["__pattern", "passes", "rest", "amount", "source_sizes", "targets", *more]
    return (rows.withColumn("before", before).where("before <= rest")
            .groupBy(*keys).agg(F.max(F.struct(place, "before", "words")).alias("last")).select(*keys, "last.*"))


def take(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` (from ``measured``) with ``__taken``, the words that the mix takes of each, and its plan.

    Columns of the plan get two underscores in front, so that any column of ``docs`` keeps its name and values.

    Documents before the edge get one pass more than those after it. The one
    at the edge is taken whole or not at all, whichever is nearer to the
    amount, and cut only if it would miss it by more than ``CUT``. Equal rows
    are treated alike. The plan has at most ``MAX_PATTERNS`` rows, which is
    why it is broadcast.
    """
    plan = plan.select("__pattern", *(F.col(c).alias(f"__{c}") for c in plan.columns if c != "__pattern"))
    place = F.struct("__slot", "__place")
    part = F.when(place < F.col("__edge"), 1.0).when(place == F.col("__edge"), F.col("__part")).otherwise(0.0)
    return (docs.join(F.broadcast(plan), "__pattern")
            .withColumn("__taken", (F.col("__passes") * F.col("__size") + F.round(part * F.col("__size"))).cast("long")))


def mix(docs: DataFrame, sources: Column, seed: int = 0) -> DataFrame:
    """Per document: doc_id, size (words), taken, and size and target of each of its sources.

    ``sources`` is an array; a null in it is a source of its own. Documents
    without words take none. Rows are taken by a hash of id and text, so
    repeated rows get equal amounts and reruns agree.
    """
    sized = stored(measured(docs.select("doc_id", "text", sources.alias("__sources")), F.col("__sources"), seed)
                   .select("doc_id", "__pattern", "__size", "__place", "__slot"), "mix-sizes")
    return (take(sized, plan_mix(sized))
            .select("doc_id", *(F.col(f"__{c}").alias(c) for c in ("size", "source_sizes", "targets", "taken"))))


def mixed_documents(docs: DataFrame, sources: Column, seed: int = 0) -> DataFrame:
    """The mix itself, with the columns of ``docs``: one row for each pass over a document.

    A document taken in part, at most one of each membership pattern, is cut
    after that many words; ``n_chars``, if there is one, follows. Documents that the mix leaves out are gone.
    """
    sized = measured(docs, sources, seed)
    mixed = take(sized, plan_mix(stored(sized.select("__pattern", "__size", "__place", "__slot"), "mix-sizes")))
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)),
                                 F.lit(1), F.col("__words").cast("int")), "")
    rows = (mixed.where("__taken > 0")
            .withColumn("__words", F.explode(F.expr(
                "transform(sequence(1, cast(ceil(__taken / __size) as int)), i -> least(__size, __taken - (i - 1) * __size))")))
            .withColumn("text", F.when(F.col("__words") == F.col("__size"), F.col("text")).otherwise(start)))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*(F.col(f"`{c}`") for c in docs.columns))
