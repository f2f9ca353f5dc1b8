"""From raw documents to packed training sequences.

``run(spark, folder)`` applies the stages in turn to the folder's
``documents``. Each stage gets all that the one before it kept, stored as
Parquet in between, and returns the same columns; the last returns the pieces
of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.llm.common import stored, table
from roastery.llm.mixing import mixed_documents
from roastery.llm.near_duplicates import one_of_each
from roastery.llm.packing import pack
from roastery.llm.queries import WORD_PIECES, tokenizer
from roastery.llm.repetition import passing_documents
from roastery.llm.secrets import without_secrets


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or mostly repeat themselves."""
    return passing_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return one_of_each(docs, width=5)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, tokens and keys; every document stays."""
    return without_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return mixed_documents(docs, F.array("source"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack(docs, tokenizer(WORD_PIECES))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; the pieces of the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
