"""Language identification by multinomial naive Bayes over hashed character n-grams.

A text is reduced to its letters in lower case, with one space for every run
of other characters, and cut into all n-grams of one to ``MAX_N`` characters,
each hashed into a fixed number of bins. Training adds up bins per language
on Spark; the resulting matrix of log probabilities has a size fixed by
the bins and the number of languages, so it is broadcast, and scoring adds
the rows of a text's bins with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.llm.common import slices, text_udf

BINS = 1 << 15
MAX_N = 3
MAX_LANGUAGES = 1000
SAMPLE_DOCUMENTS = 50_000
SAMPLE_PARTITIONS = 32
UNKNOWN = "und"
SLICE_BYTES = 1 << 20  # of text at a time, whose n-grams take some 100 times as much memory


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else a space."""
    points = np.arange(0x110000, dtype=np.uint32)
    is_letter = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    return np.where(is_letter, points, np.uint32(32))


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bins of all n-grams of the texts, as rows of ``MAX_N``, and how many rows each text has.

    A text without a letter has no rows.
    """
    joined = [(t or "").lower() for t in texts]
    sizes = np.array([len(t) for t in joined], np.int64)
    points = letters()[np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), sizes)
    is_space = points == 32
    keep = ~is_space
    keep[1:] |= ~is_space[:-1]  # the first of a run of spaces stays, unless it starts the batch
    points, owner, is_space = points[keep], owner[keep], is_space[keep]
    if not len(points):
        return np.zeros((0, MAX_N), np.int64), np.zeros(len(texts), np.int64)
    code = np.zeros(len(points), np.uint32)
    out = np.empty((len(points), MAX_N), np.int32)
    for n in range(MAX_N):
        # An n-gram ends at its position; at the start of a text it is filled up with spaces.
        before = np.full(len(points), 32, np.uint32)
        before[n:] = np.where(owner[n:] == owner[: len(owner) - n], points[: len(points) - n], 32)
        code = (code ^ before) * np.uint32(0x9E3779B1)
        code ^= code >> np.uint32(15)
        out[:, n] = code % np.uint32(BINS)
    has_letter = np.bincount(owner, ~is_space, len(texts)) > 0
    keep = has_letter[owner]
    return out[keep], np.bincount(owner[keep], minlength=len(texts))


def pieces(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in steps of ``SLICE_BYTES`` characters each, so that a very long one is never cut into n-grams whole."""
    texts = [t or "" for t in texts]
    for start in range(0, max(1, *map(len, texts)), SLICE_BYTES):
        yield [t[start:start + SLICE_BYTES] for t in texts]


def bin_counts(docs: DataFrame) -> DataFrame:
    """For each ``lang``: how many n-grams of each bin its texts have.

    Each task adds up what it reads and sends one row per language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            first = 0
            for part in slices(batch.column(0), SLICE_BYTES):
                langs = np.array(batch.column(1).slice(first, len(part)).to_pylist(), object)
                first += len(part)
                for piece in pieces(part.to_pylist()):
                    bins, n = grams(piece)
                    owner = np.repeat(langs, n)
                    for lang in set(langs):
                        own = total.setdefault(lang, np.zeros(BINS))
                        own += np.bincount(bins[owner == lang].ravel(), minlength=BINS)
        for lang, own in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang]), pa.array([own.tolist()], pa.list_(pa.float64()))], ["lang", "counts"])

    return docs.select("text", "lang").mapInArrow(run, "lang string, counts array<double>")


def train(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """The languages and their log probabilities: the prior in row 0, then one row per bin.

    Each language has an equal part of ``sample_documents``. It learns from
    about as many documents, chosen by a hash of their id, or from all it has
    if they are fewer, so rare languages are learnt at any size of the corpus.
    The prior counts all documents. Rows without a text or a language are
    passed over. More than ``MAX_LANGUAGES`` languages raise an error, which
    bounds the matrix.
    """
    labelled = docs.where("text is not null and lang is not null")
    sizes = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages: is this column a language?")
    shares = docs.sparkSession.createDataFrame(
        [(lang, sample_documents / len(sizes) / n) for lang, n in sizes.items()], "lang string, share double")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    chosen = labelled.select("doc_id", "text", "lang").join(F.broadcast(shares), "lang").where(place < F.col("share"))
    per_bin = (bin_counts(chosen.repartition(SAMPLE_PARTITIONS)).select("lang", F.posexplode("counts").alias("bin", "n"))
               .groupBy("lang", "bin").agg(F.sum("n").alias("n"))
               .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("bin", "n"))).alias("counts"))
               .select("lang", F.col("counts.n").alias("counts")))
    rows = sorted(per_bin.collect())  # one for each language
    languages = [r["lang"] for r in rows]
    smooth = np.array([r["counts"] for r in rows]).reshape(len(rows), BINS).T + 0.5
    prior = np.log([[sizes[lang] / sum(sizes.values()) for lang in languages]])
    return languages, np.vstack([prior, np.log(smooth / smooth.sum(axis=0))])


def posteriors(texts: list[str | None], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best language of each text (-1: no letter) and its posterior probability."""
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    total, known = np.tile(weights[0], (len(texts), 1)), np.zeros(len(texts), bool)
    for piece in pieces(texts):
        bins, n = grams(piece)
        full = np.flatnonzero(n)
        if len(full):
            known[full] = True
            starts = (np.cumsum(n) - n)[full]
            for i, w in enumerate(weights.T):
                total[full, i] += np.add.reduceat(w[1:][bins].sum(axis=1), starts)
    full = np.flatnonzero(known)
    if len(full) and weights.shape[1]:
        total = total[full]
        best[full] = total.argmax(axis=1)
        score[full] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    return best, score


def predicted_language(text: Column, languages: list[str], weights: np.ndarray, spark) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1); ``und`` and 0 where a text has no letter."""
    shared = spark.sparkContext.broadcast(weights.astype(np.float64))

    def work(texts: list) -> pa.Array:
        best, score = posteriors(texts, shared.value)
        names = pa.array([languages[i] if i >= 0 else UNKNOWN for i in best], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(score)], ["lang_pred", "score"])

    return text_udf(work, "lang_pred string, score double", SLICE_BYTES)(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter kept from training; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred and score, learnt from the others' labels.

    Documents without an id are predicted but not learnt from. With no
    labelled document at all, every prediction is ``und``.
    """
    known = docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    languages, weights = train(known)
    guess = predicted_language(docs["text"], languages, weights, docs.sparkSession)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), guess.alias("__guess"))
            .select("doc_id", "held_out", "__guess.lang_pred", "__guess.score"))
