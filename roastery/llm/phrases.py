"""Phrases whose words belong together, by best-first branch and bound.

A phrase of two or three words scores high if it is as frequent as its parts:
the square of its count over the product of the counts of its two parts, for
the cut that gives least. A phrase is no more frequent than any part of it, so
the count of a pair over that of its first word bounds the score of the pair
and of all that it grows into.

Pairs are grown in the order of that bound. Growing a pair counts every
three-word phrase around it, which also tells whether a longer phrase takes
its place. The search ends as soon as each language has enough surviving
phrases that score at least as high as anything not yet grown could.

Words are handled as 64-bit hashes, whose uniqueness is checked. The pairs to
grow reach the tasks as a bitmap of fixed size: a pair in it by chance costs
time, not correctness, as phrases are always counted in full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.llm.common import slices, stored

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENDS = b".,;:!?\n\v\f\r"  # characters that end a piece of text, past which no phrase goes
BREAK = b"\xff"  # stands for them; no UTF-8 text has this byte
PLAIN = bytes.maketrans(CAPITALS + ENDS, CAPITALS.lower() + BREAK * len(ENDS))
CHUNK = 2 << 20  # bytes of a text that are split into words at a time
BATCH = 6 << 20  # bytes of text whose phrases are added up before they leave a task
BITS = 26  # of a place in the bitmap, which takes 8 MB
SPREAD = 64  # parts in which the best phrases of a language are looked for first
WORDS = ("w1", "w2", "w3")


class Hashes(dict):
    """64-bit hashes of words, each computed once while there is room."""

    def __init__(self, seed: int):
        super().__init__()
        self.seed = seed

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) > 1 << 18:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word, self.seed) if word != BREAK else 0
        return value


def chunks(text: str) -> Iterator[list[bytes]]:
    """The words of a text in order, some at a time, with ``BREAK`` wherever a piece ends."""
    plain = text.encode("utf-8", "surrogatepass").translate(PLAIN).replace(BREAK, b" \xff ")
    start = 0
    while start < len(plain):
        stop = plain.find(b" ", start + CHUNK) if start + CHUNK < len(plain) else -1
        stop = len(plain) if stop < 0 else stop
        yield plain[start:stop].split()
        start = stop


def by_language(docs: DataFrame, read: Callable, done: Callable, returns: str) -> DataFrame:
    """Gather what ``read`` makes of the texts' words by language, and ``done`` of that from time to time.

    ``read`` gets a chunk of words, and what ``done`` returns are the columns after ``lang``.
    """
    names = ["lang", *(column.split()[0] for column in returns.split(", "))]

    def flushed(held: dict[str, list]) -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            arrays = [pa.array(a) for a in done(parts)]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(arrays[0]), pa.string()), *arrays], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        size = 0
        for batch in batches:
            first = 0
            for part in slices(batch.column(0)):
                langs = batch.column(1).slice(first, len(part)).to_pylist()
                first += len(part)
                for lang, text in zip(langs, part.to_pylist(), strict=True):
                    own = held.setdefault(lang, [])
                    own += map(read, chunks(text))
                    own.append(read([BREAK]))
                    size += len(text)
                    if size > BATCH:
                        yield from flushed(held)
                        held, size = {}, 0
        yield from flushed(held)

    texts = docs.where("text is not null").select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    return texts.mapInArrow(run, f"lang string, {returns}")


def phrase_counts(docs: DataFrame, seed: int, least: int, width: int, chosen: Callable) -> DataFrame:
    """(lang, w1, w2, ..., n) of phrases of ``width`` words that occur ``least`` times or more.

    ``chosen`` tells from all words in a row, 0 wherever a piece or text ends,
    at which of them a phrase may start.
    """
    known = Hashes(seed)

    def read(words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))

    def done(parts: list[np.ndarray]) -> list[np.ndarray]:
        words = np.concatenate(parts)
        last = max(0, len(words) - width + 1)
        columns = [words[i:i + last] for i in range(width)]
        at = np.flatnonzero(np.logical_and.reduce([c != 0 for c in columns]) & chosen(words)[:last])
        return added_up([c[at] for c in columns])

    keys = WORDS[:width]
    return (by_language(docs, read, done, ", ".join(f"{w} long" for w in (*keys, "n")))
            .groupBy("lang", *keys).agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def added_up(words: list[np.ndarray]) -> list[np.ndarray]:
    """Distinct rows of several columns of words and how often each occurs, as signed numbers."""
    mixed = words[0].copy()
    for w in words[1:]:
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + w
    order = np.argsort(mixed)
    words = [w[order] for w in words]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([w[1:] != w[:-1] for w in words])
    at = np.flatnonzero(new)
    return [*(w[at].view(np.int64) for w in words), np.diff(np.append(at, len(order)))]


def hashed_words(docs: DataFrame) -> tuple[DataFrame, int]:
    """(lang, w1, word, n) of every word, and a seed with which no two words have one hash."""
    for seed in count():

        def done(parts: list[Counter], seed: int = seed) -> list:
            import xxhash

            total: Counter = Counter()
            for part in parts:
                total.update(part)
            del total[BREAK]
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in total), np.uint64, len(total))
            return [hashes.view(np.int64), pa.array([w.decode() for w in total], pa.string()),
                    pa.array(total.values(), pa.int64())]

        words = stored(by_language(docs, Counter, done, "w1 long, word string, n long")
                       .groupBy("lang", "w1", "word").agg(F.sum("n").alias("n")), "phrase-words")
        hashes = words.groupBy("w1").agg((F.min("word") != F.max("word")).alias("shared"))
        if hashes.where(F.col("shared") | (F.col("w1") == 0)).isEmpty():
            return words, seed
    raise AssertionError("unreachable")


def place(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Place of a pair in the bitmap."""
    return ((first ^ (second << np.uint64(1))) >> np.uint64(64 - BITS)).astype(np.int64)


def bitmap(pairs: DataFrame) -> np.ndarray:
    """The bitmap of pairs (w1, w2), at most 2 ** BITS bits whatever their number."""
    at = F.shiftrightunsigned(F.col("w1").bitwiseXOR(F.shiftleft("w2", 1)), 64 - BITS)
    blocks = (pairs.select(at.alias("at"))
              .groupBy(F.shiftrightunsigned("at", 6).alias("block"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(1 << (BITS - 6), np.int64)
    bits[blocks.column("block").to_numpy()] = blocks.column("bits").to_numpy()
    return bits


def triple_counts(docs: DataFrame, seed: int, least: int, pairs: DataFrame) -> DataFrame:
    """(lang, w1, w2, w3, n) of the frequent three-word phrases that start or end with one of ``pairs``."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap(pairs))

    def chosen(words: np.ndarray) -> np.ndarray:
        at = place(words[:-1], words[1:])
        grown = (shared.value[at >> 6] >> (at & 63) & 1).astype(bool)
        return grown[:-1] | grown[1:]

    return phrase_counts(docs, seed, least, 3, chosen)


def score(a: Column, l: Column, r: Column) -> Column:
    """A million times a * a / (l * r), rounded down; exact for counts up to 10 ** 15."""
    a, l, r = (c.cast("decimal(18,0)") for c in (a, l, r))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def scored_triples(triples: DataFrame, pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``triples`` with l, r and score of the cut that scores least, the first of equal ones."""
    single = words.select("lang", "w1", "n")
    rows = (triples.withColumnRenamed("n", "a")
            .join(single.withColumnRenamed("n", "l1"), ["lang", "w1"])
            .join(single.select("lang", F.col("w1").alias("w3"), F.col("n").alias("r2")), ["lang", "w3"])
            .join(pairs.select("lang", "w1", "w2", F.col("n").alias("l2")), ["lang", "w1", "w2"])
            .join(pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("n").alias("r1")),
                  ["lang", "w2", "w3"]))
    cuts = [F.struct(score(F.col("a"), F.col(l), F.col(r)).alias("score"), F.lit(k).alias("k"),
                     F.col(l).alias("l"), F.col(r).alias("r")) for k, l, r in ((1, "l1", "r1"), (2, "l2", "r2"))]
    return rows.withColumn("cut", F.least(*cuts)).select("lang", *WORDS, "a", "cut.l", "cut.r", "cut.score")


def best(rows: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """The first ``limit`` rows of each language with their ``rank``; parts of it are ranked first."""
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD))
    few = (rows.withColumn("part", part)
           .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
           .where(F.col("rank") <= limit).drop("part"))
    return (few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= limit))


def mine_phrases(docs: DataFrame, limit: int = 2000, least: int = 10, replaced: int = 50) -> DataFrame:
    """The ``limit`` best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has text and lang. Letters A-Z count in lower case, and a phrase
    lies within a piece of text without punctuation or line ends. ``a`` is its
    count, at least ``least``; ``l`` and ``r`` are those of its two parts and
    ``n`` that of all words of the language. A pair gives way to a three-word
    phrase around it that has at least ``replaced`` per cent of its count.
    Equal scores are in the order of ``a``, then of the phrase.

    Null texts count as empty, a null language as ``und``, and repeated rows
    count each time. Without frequent phrases a language has no rows.
    """
    words, seed = hashed_words(docs)
    frequent = words.where(F.col("n") >= least)
    pairs = stored(phrase_counts(docs, seed, least, 2, lambda words: words != 0), "phrase-pairs")
    a, l, r = F.col("n"), F.col("l"), F.col("r")
    scored = stored(pairs.join(frequent.select("lang", "w1", F.col("n").alias("l")), ["lang", "w1"])
                    .join(frequent.select("lang", F.col("w1").alias("w2"), F.col("n").alias("r")), ["lang", "w2"])
                    .select("lang", "w1", "w2", a.alias("a"), "l", "r", score(a, l, r).alias("score"),
                            score(a, l, a).alias("bound")), "phrase-scores")
    triples, reach, above = None, 2 * limit, None
    while True:
        # Grow all pairs that could lead to the score of a language's pair number ``reach``, or all it has.
        floor = (best(scored.select("lang", "score", "w1", "w2"), [F.desc("score"), F.asc("w1"), F.asc("w2")], reach)
                 .groupBy("lang").agg(F.when(F.count("*") == reach, F.min("score")).otherwise(0).alias("floor")))
        floor = stored(floor, "phrase-floors")
        now = scored.join(floor, "lang").where("bound >= floor")
        new = now if above is None else now.join(above, "lang").where("bound < above").drop("above")
        more = stored(scored_triples(triple_counts(docs, seed, least, new), pairs, frequent), "phrase-triples")
        triples = more if triples is None else triples.unionByName(more).distinct()
        around = (triples.select("lang", "w1", "w2", "a")
                  .unionByName(triples.select("lang", F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))
                  .groupBy("lang", "w1", "w2").agg(F.max("a").alias("longer")))
        left = (now.join(around, ["lang", "w1", "w2"], "left")
                .where(F.coalesce(100 * F.col("longer") < replaced * F.col("a"), F.lit(True)))
                .select("lang", "w1", "w2", F.lit(None).cast("long").alias("w3"), "a", "l", "r", "score"))
        settled = stored(left.unionByName(triples).join(floor, "lang").where("score >= floor")
                         .drop("floor"), "phrases-settled")
        short = (floor.where("floor > 0").join(settled.groupBy("lang").count(), "lang", "left")
                 .where(F.coalesce("count", F.lit(0)) < limit))
        if short.isEmpty():
            break
        above, reach = floor.withColumnRenamed("floor", "above"), 4 * reach
    # Only the numbers decide so far, so all phrases that tie with the last one get their words.
    chosen = settled.join(last_places(settled, limit), "lang").where("(score, a) >= last").drop("last")
    for w in WORDS:
        named = frequent.select("lang", F.col("w1").alias(w), F.col("word").alias(f"{w}_word"))
        chosen = chosen.join(named, ["lang", w], "left")
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = (chosen.withColumn("phrase", F.concat_ws(" ", *(f"{w}_word" for w in WORDS)))
               .select("lang", "phrase", "a", "l", "r", "score"))
    return (best(phrases, [F.desc("score"), F.desc("a"), F.asc("phrase")], limit).join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def last_places(settled: DataFrame, limit: int) -> DataFrame:
    """Score and count at place ``limit`` of each language, or of its last phrase."""
    few = best(settled.select("lang", "score", "a", *WORDS), [F.desc("score"), F.desc("a")], limit)
    return few.groupBy("lang").agg(F.min(F.struct("score", "a")).alias("last"))
