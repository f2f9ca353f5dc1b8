"""Secret scan with corpus-wide ownership frequency, in DataFrame functions only.

Base patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings. On top of them, long mixed-case strings with digits are
candidates. The hash of each value found is counted over the distinct
documents and owners (sources) of the corpus: a value that several owners or
very many documents share is a widely copied example; any other looks live.
Candidates that look live become spans as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.llm.common import stored

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
# 24 characters or more of an encoded key, with a capital, a small letter and a digit among them.
RANDOM = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
          r"[A-Za-z0-9+/_-]{24,}")
KINDS = ("assign", "access", "hex", "random")
SPAN = "array<struct<start:int,kind:int,stop:int,value:string>>"
EXAMPLE_OWNERS = 3
EXAMPLE_DOCUMENTS = 100
BLOCK = 64  # finds whose results are put together before they join those of the whole text


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK``, so that building results step by step copies little."""
    return bound(items, lambda a: F.transform(
        F.filter(F.sequence(F.lit(0), F.floor(F.size(a) / BLOCK).cast("int")), lambda k: k * BLOCK < F.size(a)),
        lambda k: F.slice(a, k * BLOCK + 1, BLOCK)))


def spans(text: Column, pattern: str, kind: int, value: str | None = None, least: int = 0) -> Column:
    """All leftmost non-overlapping matches as structs of start, kind, stop and value.

    Splitting at the matches gives the text between them; with the lengths of
    both, positions add up. ``value`` narrows the value to that pattern's
    first group, which must have ``least`` characters.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out"))

    def step(so_far: Column, x: Column) -> Column:
        begin = so_far["at"] + F.length(x["gap"])
        stop = begin + F.coalesce(F.length(x["hit"]), F.lit(0))
        own = F.regexp_extract(x["hit"], value, 1) if value else x["hit"]
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"), own.alias("value"))
        keep = x["hit"].isNotNull() & (F.length(own) >= least)
        return F.struct(stop.alias("at"), F.when(keep, F.concat(so_far["out"], F.array(span)))
                        .otherwise(so_far["out"]).alias("out"))

    def offsets(parts: Column) -> Column:
        """Where each block of steps starts in the text."""
        first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out"))
        return F.aggregate(parts, first, lambda r, p: F.struct(
            (r["at"] + p["at"]).alias("at"), F.concat(r["out"], F.array(r["at"])).alias("out")), lambda r: r["out"])

    def moved(part: Column, by: Column) -> Column:
        return F.transform(part["out"], lambda s: F.struct(
            (s["start"] + by).alias("start"), s["kind"].alias("kind"), (s["stop"] + by).alias("stop"), s["value"].alias("value")))

    located = bound(F.transform(blocks(steps), lambda b: F.aggregate(b, start, step)),
                    lambda parts: F.flatten(F.zip_with(parts, offsets(parts), moved)))
    return F.when(F.size(found) > 0, located).otherwise(F.array().cast(SPAN))


def base_spans(text: Column) -> Column:
    """Spans of the base patterns, by start and then in the order of ``KINDS``."""
    return F.array_sort(F.concat(spans(text, ASSIGN, 0, ASSIGN, 6), spans(text, ACCESS, 1), spans(text, HEX, 2)))


def listed(found: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def found_secrets(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, source, ``text_key``, its base spans and its further candidates.

    Candidates that overlap a base span are left out.
    """
    text = F.coalesce("text", F.lit(""))
    base = base_spans(F.col("__text"))
    more = F.filter(spans(F.col("__text"), RANDOM, 3), lambda c: ~F.exists(
        "base", lambda b: (c["start"] < b["stop"]) & (b["start"] < c["stop"])))
    return (docs.select("doc_id", "source", text.alias("__text"))
            .withColumn("base", base).withColumn("more", more)
            .select("doc_id", "source", F.xxhash64("__text").alias("text_key"), "base", "more"))


def value_owners(found: DataFrame) -> DataFrame:
    """For each value found, by its hash: how many distinct documents and owners have it.

    Counted in two steps, so a value that a third of all documents share is
    first added up per owner. A missing source counts as one owner.
    """
    values = found.select("doc_id", F.coalesce("source", F.lit("")).alias("owner"),
                          F.explode(F.concat("base", "more")).alias("span"))
    return (values.select("doc_id", "owner", F.sha2("span.value", 256).alias("value_hash"))
            .groupBy("value_hash", "owner").agg(F.count_distinct("doc_id").alias("n"))
            .groupBy("value_hash").agg(F.sum("n").alias("documents"), F.count("*").alias("owners")))


def scan_secrets(docs: DataFrame, example_owners: int = EXAMPLE_OWNERS,
                 example_documents: int = EXAMPLE_DOCUMENTS) -> DataFrame:
    """Per row: doc_id, ``text_key``, base spans, all spans, and how many values look live or copied.

    A value found with ``example_owners`` owners or more, or in
    ``example_documents`` documents or more, is a widely copied example, any
    other looks live. All base spans stay; of the further
    candidates only those that look live are added. A null text counts as
    empty. The answer follows from the text, so repeated rows get the same.
    """
    found = stored(found_secrets(docs), "secrets-found")
    owners = value_owners(found)
    texts = (found.where(F.size("base") + F.size("more") > 0)
             .groupBy("text_key").agg(F.first("base").alias("base"), F.first("more").alias("more")))
    live = (F.col("owners") < example_owners) & (F.col("documents") < example_documents)
    judged = (texts.select("text_key", F.explode(F.concat("base", "more")).alias("span"))
              .withColumn("value_hash", F.sha2("span.value", 256)).join(owners, "value_hash")
              .groupBy("text_key")
              .agg(F.array_sort(F.collect_list(F.when((F.col("span.kind") < 3) | live, F.col("span")))).alias("all"),
                   F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_copied")))
    # Rows without finds need no answer; a key of their own keeps copies of one text from meeting in one task.
    key = F.when(F.size("base") + F.size("more") > 0, F.col("text_key"))
    own = F.coalesce(key, F.xxhash64("doc_id", "source", "text_key"))
    return (found.withColumn("__own", own)
            .join(judged.withColumnRenamed("text_key", "__own"), "__own", "left")
            .select("doc_id", "text_key", "base", F.coalesce("all", F.array().cast(SPAN)).alias("spans"),
                    *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_copied"))))


def without_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every span found replaced by ``mask``, but for widely copied examples outside base spans.

    Overlapping spans are masked once. ``n_chars``, if there is one, follows.
    """
    judged = (scan_secrets(docs).where(F.size("spans") > 0)
              .groupBy("text_key").agg(F.first("spans").alias("__spans")))
    text = F.col("text")

    def masked_block(so_far: Column, block: Column) -> Column:
        """Add the text from where the last block ended to the end of this one, with its spans masked."""
        first = so_far["at"]
        last = F.greatest(first, F.array_max(F.transform(block, lambda s: s["stop"])))

        def step(r: Column, s: Column, own: Column) -> Column:
            gap = F.substring(own, r["at"] - first + 1, s["start"] - r["at"])
            return F.struct(F.greatest(r["at"], s["stop"]).alias("at"),
                            F.when(s["start"] < r["at"], r["out"]).otherwise(F.concat(r["out"], gap, F.lit(mask))).alias("out"))

        told = bound(F.substring(text, first + 1, last - first), lambda own: F.aggregate(
            block, F.struct(first.alias("at"), F.lit("").alias("out")), lambda r, s: step(r, s, own), lambda r: r["out"]))
        return F.struct(last.alias("at"), F.concat(so_far["out"], F.array(told)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    masked = F.aggregate(blocks(F.col("__spans")), start, masked_block, lambda r: F.concat(
        F.array_join(r["out"], ""), F.substring(text, r["at"] + 1, F.length(text))))
    rows = (docs.withColumn("__key", F.xxhash64(F.coalesce("text", F.lit(""))))
            .join(judged.withColumnRenamed("text_key", "__text_key"), F.col("__key") == F.col("__text_key"), "left")
            .withColumn("text", F.when(F.col("__spans").isNull(), text).otherwise(masked)))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("__spans").isNull(), F.col("n_chars"))
                               .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return rows.select(*(F.col(f"`{c}`") for c in docs.columns))
