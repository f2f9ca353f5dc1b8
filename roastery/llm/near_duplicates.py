"""Near-duplicate documents by HyperMinHash, confirmed on full shingle sets.

Each text becomes its set of distinct shingles, by default of two words. Texts with equal
sets form one class, so copies are dealt with once. A class is sketched
by registers: the minimum of each of many hash functions over the set, kept
as its count of leading zeros and a few mantissa bits. Bands of registers put
similar classes into common buckets. Inside a bucket the share of equal
registers, corrected for chance collisions, tells which pairs are worth
comparing, and full sets confirm the links.

A bucket is searched outwards from one member: whoever is linked leaves the
search, so a large group of near copies takes few comparisons. Buckets too
large for one task are split; some members go to every part and tie the parts
together. In a second pass the members that are still apart from their
bucket's main component are cut into blocks, and each block meets each part of
that component and each other block once, so no task holds more than two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.llm.common import WORD, stored, text_udf
from roastery.llm.components import connected_components, runs

BANDS, ROWS = 30, 5  # a pair at similarity 0.8 shares no band once in 150,000 times
REGISTERS = BANDS * ROWS
MANTISSA = 10
WIDTH = 2  # words in a shingle
THRESHOLD = 80  # per cent
MARGIN = 5.0  # standard deviations that an estimate may lie below the threshold
PART = 2048
PIVOTS = 16
BROADCAST_ROWS = 2_000_000

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
ODD = np.random.default_rng(7).integers(1, 2**63, REGISTERS, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
M1, M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * M1
    x = (x ^ (x >> np.uint64(27))) * M2
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, each computed once while there is room."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) > 1 << 19:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


HASHES = WordHashes()


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``width`` words; a shorter text is one shingle."""
    own = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    hashes = np.fromiter(map(HASHES.__getitem__, own), np.uint64, len(own))
    last = min(width, len(hashes)) - 1
    if last < 0:
        return hashes
    found = mixed(hashes[last:])
    for i in range(last - 1, -1, -1):
        found = mixed(hashes[i:i + len(found)] * M2 + found)
    return np.unique(found)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of each set (none may be empty): 6 bits of leading zeros, then the mantissa."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    flat = np.concatenate(sets)
    out = np.empty((len(sets), REGISTERS), np.uint16)
    for i, odd in enumerate(ODD):
        low = np.minimum.reduceat(flat * odd, starts)
        # The exponent of a double is the position of the highest bit, and its fraction what follows it.
        bits = (low >> np.uint64(11)).astype(np.float64).view(np.uint64)
        exponent = (bits >> np.uint64(52)).astype(np.int64) - 1023
        zeros = np.clip(52 - exponent, 0, 63).astype(np.uint64)
        out[:, i] = (zeros << np.uint64(MANTISSA)) | ((bits >> np.uint64(52 - MANTISSA)) & np.uint64(2**MANTISSA - 1))
    return out


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band, different between bands."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(registers), 1))
    for i in range(ROWS):
        keys = mixed(keys * M1 + registers[:, i::ROWS].astype(np.uint64) + np.uint64(1))
    return keys


def described(text: Column, width: int) -> Column:
    """n_shingles, a 64-bit digest of the set, and its band keys (none for an empty set)."""

    def work(texts: list) -> pa.Array:
        sets = [shingle_set(t, width) for t in texts]
        n = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(n)
        digest = np.zeros(len(sets), np.int64)
        keys: list = [None] * len(sets)
        if len(full):
            own = [sets[i] for i in full]
            starts = np.cumsum([0, *map(len, own)])[:-1]
            total = np.add.reduceat(mixed(np.concatenate(own) ^ M2), starts)
            digest[full] = mixed(total + n[full].astype(np.uint64)).view(np.int64)
            for i, row in zip(full, band_keys(sketches(own)).view(np.int64), strict=True):
                keys[i] = row
        return pa.StructArray.from_arrays([pa.array(n), pa.array(digest), pa.array(keys, pa.list_(pa.int64()))],
                                          ["n_shingles", "node", "bands"])

    return text_udf(work, "n_shingles long, node long, bands array<long>")(text)


def full_set(text: Column, width: int) -> Column:
    """The shingle set as bytes."""

    def work(texts: list) -> pa.Array:
        return pa.array([shingle_set(t, width).tobytes() for t in texts], pa.binary())

    return text_udf(work, "binary")(text)


def estimates(one: np.ndarray, others: np.ndarray, n: int, sizes: np.ndarray) -> np.ndarray:
    """Similarity of a sketch to others, corrected for registers that are equal by chance.

    Minima of disjoint sets with n and m members agree in zeros and mantissa
    with a probability of about 0.72 nm / (n + m)^2 in 2^MANTISSA.
    """
    equal = (others == one).mean(axis=1)
    chance = 0.72 * n * sizes / (n + sizes) ** 2 / 2**MANTISSA
    return (equal - chance) / (1 - chance)


def links(sets: list[np.ndarray], done: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join the members of a bucket into their components.

    Each found member is compared with those not found yet, so pairs inside a
    component are mostly skipped and no component is missed. Members marked
    ``done`` are one component already; if there are any, only links to it are
    searched, as the others meet each other elsewhere.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    registers = sketches(sets)
    least = THRESHOLD / 100 - MARGIN * np.sqrt(THRESHOLD * (100 - THRESHOLD) / 1e4 / REGISTERS)
    left = np.flatnonzero(~done)
    queue = np.flatnonzero(done).tolist()
    while len(left):
        if not queue:
            if done.any():
                return
            queue, left = [int(left[0])], left[1:]
        x = queue.pop()
        fits = (100 * np.minimum(sizes[left], sizes[x]) >= THRESHOLD * np.maximum(sizes[left], sizes[x]))
        fits[fits] = estimates(registers[x], registers[left[fits]], int(sizes[x]), sizes[left[fits]]) >= least
        near = left[fits]
        if not len(near):
            continue
        flat = np.concatenate([sets[i] for i in near])
        at = np.minimum(np.searchsorted(sets[x], flat), sizes[x] - 1)
        shared = np.add.reduceat((sets[x][at] == flat).astype(np.int64), np.cumsum([0, *sizes[near]])[:-1])
        linked = near[100 * shared >= THRESHOLD * (sizes[x] + sizes[near] - shared)]
        for y in linked.tolist():
            yield x, y
        queue += linked.tolist()
        left = np.setdiff1d(left, linked, assume_unique=True)


def linked_in_buckets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Confirmed links (a, b) inside groups of ``members`` (bucket, part, node, done)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, 2):
            if group.num_rows > 1:
                nodes = group.column("node").to_numpy()
                own = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
                found = list(links(own, group.column("done").to_numpy()))
                if found:
                    a, b = np.array(found).T
                    yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    return (members.join(sets, "node").select("bucket", "part", "node", "done", "shingles")
            .repartition("bucket", "part").sortWithinPartitions("bucket", "part", "node")
            .mapInArrow(run, "a long, b long"))


def buckets(classes: DataFrame) -> DataFrame:
    """Members (bucket, size, node) of all buckets of two classes or more.

    Buckets with the same members, which similar pairs have in many bands,
    are kept once.
    """
    rows = classes.select("node", F.explode("bands").alias("bucket"))
    known = (rows.groupBy("bucket").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("all"))
             .where("size > 1").groupBy("size", "all").agg(F.min("bucket").alias("bucket")))
    return rows.join(known.select("bucket", "size"), "bucket")


def second_meetings(members: DataFrame, part: int) -> DataFrame:
    """Groups (bucket, part, node, done) in which all members of split buckets that are still apart meet.

    ``members`` has bucket, size, node and component. Those of a bucket's
    largest component are ``done``. Buckets in one component need no meeting.
    """
    main = (members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
            .groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main")))
    done, own = F.col("done"), F.col("own")
    parts = F.sequence(F.lit(0), F.col("parts") - 1)
    blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    others = F.filter(blocks, lambda b: (b != own) | (F.col("blocks") == 1))
    groups = (F.when(done, F.transform(blocks, lambda b: F.concat_ws("+", b, own)))
              .otherwise(F.concat(F.transform(parts, lambda p: F.concat_ws("+", own, p)),
                                  F.transform(others, lambda b: F.concat_ws("-", F.least(b, own), F.greatest(b, own))))))
    return (members.join(main, "bucket").where("main.n < size")
            .withColumn("done", F.col("component") == F.col("main.component"))
            .withColumn("parts", F.ceil(F.col("main.n") / part).cast("int"))
            .withColumn("blocks", F.ceil((F.col("size") - F.col("main.n")) / part).cast("int"))
            .withColumn("own", F.pmod(F.xxhash64("node", F.lit(1)), F.when(done, F.col("parts"))
                                      .otherwise(F.col("blocks"))).cast("int"))
            .select("bucket", F.explode(groups).alias("part"), "node", "done"))


def near_duplicate_classes(classes: DataFrame, docs: DataFrame, part: int = PART, width: int = WIDTH) -> DataFrame:
    """(node, component) of every class linked with another one.

    ``classes`` has node, bands, and the doc_id and text_key of one of its documents.
    """
    members = stored(buckets(classes), "near-buckets")
    wanted = classes.join(members.select("node").distinct(), "node", "left_semi").select("node", "doc_id", "text_key")
    wanted = stored(wanted, "near-wanted")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    same = keyed["doc_id"].eqNullSafe(wanted["doc_id"]) & (keyed["text_key"] == wanted["text_key"])
    texts = keyed.join(wanted, same).select("node", "text")
    sets = stored(texts.select("node", full_set(F.col("text"), width).alias("shingles"))
                  .groupBy("node").agg(F.first("shingles").alias("shingles")), "near-sets")

    parts = F.ceil(F.col("size") / part).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(1)), parts).cast("int")
    pivot = F.pmod(F.xxhash64("node", "bucket"), F.col("size")) < PIVOTS
    split = members.withColumn("part", F.explode(F.when((parts > 1) & pivot, F.sequence(F.lit(0), parts - 1))
                                                 .otherwise(F.array(own))))
    first = stored(linked_in_buckets(split.withColumn("done", F.lit(False)), sets), "near-links")
    found = connected_components(first)
    large = members.where(F.col("size") > part)
    if large.isEmpty():
        return found
    named = large.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    second = linked_in_buckets(second_meetings(stored(named, "near-large"), part), sets)
    return connected_components(first.unionByName(second))


def find_near_duplicates(docs: DataFrame, part: int = PART, width: int = WIDTH) -> DataFrame:
    """Per document: doc_id, text_key, n_shingles, component, component_id and kept.

    Documents are linked if their sets of shingles of ``width`` words have a
    similarity of 0.8 or more. ``component_id`` is the smallest doc_id reachable over links;
    ``kept`` marks the document that has it. Documents without words are linked
    with nothing and have no ``component``, a number for the whole group. Rows
    without an id belong to their component, and are kept only if no member
    has an id. Repeated rows get the same answer.
    """
    told = stored(docs.select("doc_id", F.xxhash64("text").alias("text_key"), described(F.col("text"), width).alias("d"))
                  .select("doc_id", "text_key", "d.*"), "near-documents")
    classes = stored(told.where("n_shingles > 0").groupBy("node")
                     .agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.min("doc_id").alias("least"),
                          F.first("bands").alias("bands"))
                     .select("node", "first.doc_id", "first.text_key", "least", "bands"), "near-classes")
    joined = near_duplicate_classes(classes, docs, part, width)
    named = (classes.select("node", "least").join(joined, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    answer = named.join(least, "component").select("node", "component", "component_id")
    empty = F.col("n_shingles") == 0
    return (told.drop("bands").join(answer, "node", "left")
            .withColumn("component_id", F.when(empty, F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "text_key", "n_shingles", "component", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def one_of_each(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest doc_id.

    Documents without words stay, as they are linked with nothing.
    """
    has_words = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    first = (find_near_duplicates(docs, width=width).where("component is not null")
             .groupBy("component").agg(F.min(F.struct("doc_id", "text_key")).alias("__first"))
             .select(F.col("__first.doc_id").alias("__id"), F.col("__first.text_key").alias("__key")))
    keyed = docs.where(has_words).withColumn("__text", F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(first["__id"]) & (keyed["__text"] == first["__key"])
    kept = keyed.join(first, same, "left_semi").dropDuplicates(["doc_id", "__text"]).drop("__text")
    return kept.unionByName(docs.where(~has_words))
