"""Token counts by a SentencePiece BPE vocabulary, without encoding every text.

No piece of such a vocabulary has white space after another character, so
merges never cross from one word into the next: the count of a text is the
sum of the counts of its pre-tokens, each a run of spaces with the word after
it. The vocabulary is examined once: strings that encode alone as one
token form a table from which matching pre-tokens are counted directly.
Only the rest is merged by the library, each distinct string once as long
as the table has room.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.llm.common import text_udf

MARK = "▁"  # stands for a space inside pieces
PRE_TOKEN = re.compile(f"\n|[ {MARK}]+[^ {MARK}\n]*|[^ {MARK}\n]+")
TABLE_SIZE = 1 << 19


class PreTokenCounts:
    """Tokens of each pre-token seen so far.

    The table starts from the vocabulary strings proved to be single tokens
    and is cut back to them when it is full.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search(f"[^{MARK}]{MARK}|.\n|\n.", p) for p in pieces):
            raise ValueError("this vocabulary has pieces that cross word or line ends")
        self.line_end = self.model.encode("\n")[-1]
        strings = [p.replace(MARK, " ") for i, p in enumerate(pieces)
                   if not (self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i))]
        strings = [s for s in strings if PRE_TOKEN.fullmatch(s)]
        self.single = {s: 1 for s, n in zip(strings, self.merge(strings), strict=True) if n == 1} | {"\n": 1}
        self.counts = dict(self.single)

    def merge(self, strings: list[str]) -> list[int]:
        """Tokens of each string (without line ends) as the library merges it inside a text.

        They are encoded together, one to a line: nothing merges across a line end.
        """
        ids = np.array(self.model.encode("\n" + "\n".join(strings) + "\n"))
        return (np.diff(np.flatnonzero(ids == self.line_end)) - 1).tolist()

    def count(self, text: str) -> int:
        """Tokens of a whole text; the library puts a space before it."""
        if not text:
            return 0
        parts = PRE_TOKEN.findall(" " + text)
        if rest := list(set(parts).difference(self.counts)):
            if len(self.counts) > TABLE_SIZE:
                self.counts = dict(self.single)
                rest = list(set(parts).difference(self.counts))
            self.counts.update(zip(rest, self.merge(rest), strict=True))
        return sum(map(self.counts.__getitem__, parts))


@lru_cache(maxsize=1)
def counts_of(model_file: str) -> PreTokenCounts:
    """One table for each Python worker."""
    return PreTokenCounts(model_file)


def token_count(text: Column, model_file: str) -> Column:
    """Tokens of ``text``, whole and without begin or end tokens; 0 if null or empty."""

    def work(texts: list) -> pa.Array:
        count = counts_of(model_file).count
        return pa.array([count(t) if t else 0 for t in texts], pa.int64())

    return text_udf(work, "long")(text)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit``).

    Each row is counted alone, so repeated rows and ids stay; a null text counts as empty.
    """
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count(docs["text"], model_file).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
