"""Packing of tokenised documents into training windows by multiway differencing.

Documents longer than a window are first cut into full windows and a rest.
The rests of a block of rows are then spread over k windows by the
Karmarkar-Karp method: every piece starts as a partition of its own, and the
two partitions with the largest imbalance are merged again and again, the
fullest windows of one with the emptiest of the other, which leaves
near-equal windows. If the fullest exceeds the capacity, k rises and the
block is spread again.

Each task packs the rows it reads, so no row is shuffled, and a lost task is
simply repeated over the same rows.
"""

from __future__ import annotations

import heapq
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.common import slices, words

BLOCK_WINDOWS = 64
CACHE_SIZE = 1 << 20
SPECIAL = "<|"
# Lower-case text of printable ASCII, white space and precomposed Latin-1 letters, and
# its pre-tokens as the tokenizer's own split pattern cuts them.
PLAIN = re.compile("[ -~\t\n\v\f\rß-öø-ÿ]*")
PART = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
PIECE = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class TokenIds(dict):
    """Token ids (little-endian, 4 bytes each) of pre-tokens, each merged once while there is room.

    The tokenizer drops white space and merges only inside pre-tokens, so the
    ids of a text are those of its pre-tokens in a row. Plain text is cut
    here; words with other characters go to the tokenizer, as do whole texts
    that may hold its special tokens.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merge = self.tokenizer.model.tokenize
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, part: str) -> bytes:
        letters = part if part.isascii() else self.as_bytes(part)[0][0]
        ids = self[part] = packed([t.id for t in self.merge(letters)])
        return ids

    def encode(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def plain(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, PART.findall(text)))

    def of(self, text: str) -> bytes:
        """The ids of a whole text."""
        if SPECIAL in text:
            return self.encode(text)
        if len(self) > CACHE_SIZE:
            self.clear()
        if PLAIN.fullmatch(low := text.lower()):
            return self.plain(low)
        found = (word.decode("utf-8") for word in words(text))
        return b"".join(self.plain(low) if PLAIN.fullmatch(low := w.lower()) else self.encode(w) for w in found)


@lru_cache(maxsize=1)
def token_ids(tokenizer_file: str) -> TokenIds:
    """One cache for each Python worker."""
    return TokenIds(tokenizer_file)


def differencing(sizes: np.ndarray, k: int) -> list[list[int]]:
    """Spread ``sizes`` over ``k`` windows of near-equal sums; the members of each window.

    A partition keeps only its windows with members, sorted by sum above the
    smallest of its k windows, so merging small partitions is cheap.
    """
    heap = [(-int(s), i, [(int(s), [i])]) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    serial = len(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        # a: largest first; b is laid against it so that its largest meets a's smallest.
        if len(a) + len(b) <= k:
            merged = a + b
        else:
            over = len(a) + len(b) - k
            merged = a[: len(a) - over] + b[: len(b) - over]
            merged += [(x[0] + y[0], x[1] + y[1]) for x, y in zip(a[len(a) - over:], reversed(b[len(b) - over:]), strict=True)]
        merged.sort(key=lambda w: -w[0])
        if len(merged) == k and (least := merged[-1][0]):
            merged = [(s - least, m) for s, m in merged]
        heapq.heappush(heap, (-merged[0][0], serial, merged))
        serial += 1
    return [m for _, m in heap[0][2]] if heap else []


def windows(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Members of near-equal windows, none above ``capacity``; no size may exceed it."""
    total = int(sizes.sum())
    k = -(-total // capacity)
    while k:
        spread = differencing(sizes, k)
        fullest = max(int(sizes[members].sum()) for members in spread)
        if fullest <= capacity:
            return spread
        # The fullest window's excess over the mean stays about the same, so leave room for half of it.
        k = max(k + 1, int(total / (capacity - (fullest - total / k) / 2)))
    return []


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most ``capacity`` tokens.

    A document is its token ids, without special tokens added, then ``end_id``;
    a null or empty text is ``end_id`` alone. Returns per piece: doc_id, start
    (ids of its document before it), length, ids_crc32 (of its ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id and offset, its
    place in the sequence. Each row is packed by itself, so rows repeated or
    without an id stay. The ids of sequences follow from the input's partitions.
    """
    end = packed([end_id])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = token_ids(tokenizer_file).of
        next_id = TaskContext.get().partitionId() << 33
        rests: list[tuple] = []
        held = 0

        def placed(members: list[tuple]) -> list[tuple]:
            nonlocal next_id
            out, offset = [], 0
            for piece in members:
                out.append((*piece, next_id, offset))
                offset += piece[2]
            next_id += 1
            return out

        def spread(block: list[tuple]) -> list[tuple]:
            sizes = np.array([piece[2] for piece in block], np.int64)
            return [row for members in windows(sizes, capacity) for row in placed([block[i] for i in members])]

        for batch in batches:
            out, first = [], 0
            for part in slices(batch.column(1)):
                for doc_id, text in zip(batch.column(0).slice(first, len(part)).to_pylist(), part.to_pylist(), strict=True):
                    ids = (ids_of(text) if text else b"") + end
                    n = len(ids) // 4
                    for start in range(0, n, capacity):
                        own = ids[4 * start: 4 * (start + capacity)]
                        piece = (doc_id, start, len(own) // 4, zlib.crc32(own), n)
                        if piece[2] == capacity:
                            out += placed([piece])
                        else:
                            rests.append(piece)
                            held += piece[2]
                first += len(part)
                while held >= 2 * BLOCK_WINDOWS * capacity:
                    cut = int(np.searchsorted(np.cumsum([p[2] for p in rests]), BLOCK_WINDOWS * capacity)) + 1
                    out += spread(rests[:cut])
                    rests = rests[cut:]
                    held = sum(p[2] for p in rests)
            if out:
                yield as_batch(out)
        if rests:
            yield as_batch(spread(rests))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(f"{c} long" for c in PIECE))


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], list(PIECE))
