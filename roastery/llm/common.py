"""Helpers shared by the text operators: batches, words and stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.session import run_folder

# A word is a longest run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = 8 << 20


def words(text: str) -> list[bytes]:
    """The words of a text as UTF-8; ``bytes.split`` cuts at exactly the six characters."""
    return text.encode("utf-8", "surrogatepass").split()


def slices(column: pa.Array, limit: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Cut a column into slices of about ``limit`` bytes, so that work on a slice fits in memory.

    A value larger than the limit gets a slice of its own, whole.
    """
    if not len(column):
        return
    per_row = max(1, column.nbytes // len(column))
    if per_row * len(column) <= limit:
        yield column
        return
    start, held = 0, 0
    for i, size in enumerate(pc.binary_length(column).to_pylist()):
        if held and held + (size or 0) > limit:
            yield column.slice(start, i - start)
            start, held = i, 0
        held += size or 0
    yield column.slice(start)


def text_udf(work: Callable[[list], pa.Array], returns: str, limit: int = BATCH_BYTES) -> Callable[..., Column]:
    """An Arrow UDF that applies ``work`` to lists of texts of about ``limit`` bytes at a time.

    It is declared non-deterministic only to keep the optimizer from
    running it a second time inside a filter that was pushed below it.
    """

    def run(column: pa.Array) -> pa.Array:
        done = [work(part.to_pylist()) for part in slices(column, limit)]
        return pa.concat_arrays(done) if done else work([])

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, returns).asNondeterministic()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This computes an intermediate table once and cuts its lineage; the files
    outlive any executor.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")
