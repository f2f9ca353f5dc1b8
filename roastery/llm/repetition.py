"""Quality rules on repetition within a text, from its suffix array over words.

The suffix array sorts all suffixes of a text. Neighbours in it share the
longest prefixes, so the intervals of the longest-common-prefix (LCP) array
are exactly the maximal repeated substrings. A word is covered if one of
these, of at least ``min_repeat`` words, spans it. A text is rejected if too
large a fraction of it is covered, if one repeat is too long, or if a base
rule on length and repeated three-word windows fails.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.llm.common import text_udf, words

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_covered_words", "longest_repeat")
WINDOW = 3
HEAD = 4
SLICE_BYTES = 1 << 20  # of text in one suffix array, which takes some 50 times as much memory


def suffix_ranks(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The place of each suffix in sorted order, by prefix doubling.

    ``ids`` are the word numbers of several texts in a row, no number shared
    by two texts; ``ends`` has the end of each position's text. A rank is the
    place at which the group of equal prefixes starts, so a step re-sorts
    only the groups that still have two members or more.
    """
    n = len(ids)
    order = np.argsort(ids, kind="stable")
    first = np.append(True, ids[order][1:] != ids[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    active, length = order[~(first & np.append(first[1:], True))], 1
    while len(active):
        beyond = active + length
        key = np.where(beyond < ends[active], rank[np.minimum(beyond, n - 1)] + 1, 0)
        key += rank[active] * (n + 1)
        by = np.argsort(key, kind="stable")
        key, active = key[by], active[by]
        old = rank[active]
        place = np.arange(len(active))
        starts = np.append(True, old[1:] != old[:-1])
        first = np.append(True, key[1:] != key[:-1])
        old += np.maximum.accumulate(np.where(first, place, 0))
        old -= np.maximum.accumulate(np.where(starts, place, 0))
        rank[active] = old
        active = active[~(first & np.append(first[1:], True))]
        length *= 2
    return rank


def longest_repeats(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest repeated substring that starts there.

    That is the larger LCP of its suffix with the two neighbours in the suffix
    array. The first ``HEAD`` words are compared for all suffixes at once. The
    few that share them go on in text order: a suffix shares at most one word
    less with its neighbour than the suffix before it, so all comparisons
    together take time and memory in proportion to the text.
    """
    n = len(ids)
    suffixes = np.empty(n, np.int64)
    suffixes[suffix_ranks(ids, ends)] = np.arange(n)
    before = np.full(n, n)
    before[suffixes[1:]] = suffixes[:-1]
    padded = np.concatenate([ids, -1 - np.arange(HEAD + 1)])  # each differs from every other word
    common = np.zeros(n, np.int64)
    at = np.flatnonzero(before < n)
    for k in range(HEAD):
        at = at[padded[at + k] == padded[before[at] + k]]
        common[at] += 1
    word, shared, last, size = memoryview(padded), memoryview(common), -2, 0
    for i, j in zip(map(int, at), map(int, before[at])):
        size = max(HEAD, size - 1) if i == last + 1 else HEAD
        while word[i + size] == word[j + size]:
            size += 1
        shared[i], last = size, i
    longest = common.copy()
    at = np.flatnonzero(before < n)
    longest[before[at]] = np.maximum(longest[before[at]], common[at])
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in the union of the repeated substrings of ``least`` words or more."""
    at = np.flatnonzero(longest >= least)
    edge = np.zeros(len(longest) + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + longest[at], -1)
    return np.cumsum(edge[:-1]) > 0


def measure(texts: list[str | None], min_repeat: int) -> dict[str, np.ndarray]:
    """The measures of each text, all texts of a batch in one suffix array."""
    out = {name: np.zeros(len(texts), np.int64) for name in MEASURES}
    ids, sizes, used = [], [], 0
    for i, text in enumerate(texts):
        text = text or ""
        number: dict[bytes, int] = {}
        own = [number.setdefault(w, len(number)) for w in words(text)]
        ids.append(np.array(own, np.int64) + used)
        used += len(number)
        sizes.append(len(own))
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        out["n_dup_lines"][i] = len(lines) - len(set(lines))
        out["word_chars"][i] = len(text) - sum(map(text.count, SPACES))
        out["n_symbols"][i] = sum(map(text.count, SYMBOLS))
    out["n_words"] = np.array(sizes, np.int64)
    stops = np.cumsum(out["n_words"])
    full = np.flatnonzero(out["n_words"])
    if len(full):
        longest = longest_repeats(np.concatenate(ids), np.repeat(stops, out["n_words"]))
        starts = (stops - out["n_words"])[full]
        out["n_repeat_words"][full] = np.add.reduceat(covered(longest, WINDOW).astype(np.int64), starts)
        out["n_covered_words"][full] = np.add.reduceat(covered(longest, min_repeat).astype(np.int64), starts)
        out["longest_repeat"][full] = np.maximum.reduceat(longest, starts)
    return out


def repetition_measures(text: Column, min_repeat: int = 10) -> Column:
    """A struct of the measures of ``text``; all are 0 for a null or empty text."""

    def work(texts: list) -> pa.Array:
        found = measure(texts, min_repeat)
        return pa.StructArray.from_arrays([pa.array(found[m]) for m in MEASURES], list(MEASURES))

    return text_udf(work, ", ".join(f"{m} long" for m in MEASURES), SLICE_BYTES)(text)


def verdicts(m: Column, max_covered: float = 0.3, max_longest: int = 150, min_words: int = 50,
             max_repeat_words: float = 0.5) -> tuple[Column, Column]:
    """Whether the base rules fail and whether a text is kept, from its measures.

    The base rules fail with fewer than ``min_words`` words, or with more than
    the fraction ``max_repeat_words`` of them in repeated three-word windows.
    A text is kept if they do not, its repeats cover at most ``max_covered``
    of the words, and none exceeds ``max_longest`` words.
    """
    failed = (m["n_words"] < min_words) | (m["n_repeat_words"] > max_repeat_words * m["n_words"])
    few = (m["n_covered_words"] <= max_covered * m["n_words"]) & (m["longest_repeat"] <= max_longest)
    return failed, ~failed & few


def judge_repetition(docs: DataFrame, min_repeat: int = 10, **limits: float) -> DataFrame:
    """Per document: doc_id, the measures, ``base_failed`` and ``kept``.

    ``min_repeat`` is the least length in words of a repeat that covers text;
    ``limits`` are those of ``verdicts``. Null and empty texts have no words
    and fail. Each row is judged alone, so repeated rows and ids stay.
    """
    measured = docs.select("doc_id", repetition_measures(docs["text"], min_repeat).alias("m"))
    failed, kept = verdicts(F.col("m"), **limits)
    return measured.select("doc_id", "m.*", failed.alias("base_failed"), kept.alias("kept"))


def passing_documents(docs: DataFrame, min_repeat: int = 10, **limits: float) -> DataFrame:
    """``docs`` without those that ``judge_repetition`` would not keep."""
    measured = docs.withColumn("__measures", repetition_measures(docs["text"], min_repeat))
    return measured.where(verdicts(F.col("__measures"), **limits)[1]).drop("__measures")
