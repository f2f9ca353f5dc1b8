"""The text operators over a folder of ``documents``, ``pages`` and ``embeddings`` tables.

Each function takes a session and the folder and returns one row per row of
its table (packing: per piece). Tokenizer files are looked up in
``tokenizers``, by default the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from roastery.llm.common import table
from roastery.llm.language import identify_languages
from roastery.llm.main_text import extract_main_text
from roastery.llm.mixing import mix
from roastery.llm.near_duplicates import find_near_duplicates
from roastery.llm.near_vectors import find_near_vectors
from roastery.llm.packing import pack
from roastery.llm.phrases import mine_phrases
from roastery.llm.repetition import judge_repetition
from roastery.llm.secrets import listed, scan_secrets
from roastery.llm.token_counts import count_tokens
from roastery.llm.url_rules import judge_urls, rule_table

PIECES = "piece_bpe_32k.model"
WORD_PIECES = "word_bpe_49k.json"


def tokenizer(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def secrets_by_document(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each text: counts per kind, spans, and values that look live or widely copied."""
    found = scan_secrets(table(spark, root, "documents"))

    def count(kind: int):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        "n_live", "n_copied")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's URL."""
    return judge_urls(table(spark, root, "pages"), rule_table(spark))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of near duplicates of each document, and whether it is the one to keep."""
    found = find_near_duplicates(table(spark, root, "documents"), width=2)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of each text, and whether it exceeds a window of 4096 tokens."""
    return count_tokens(table(spark, root, "documents"), tokenizer(PIECES, tokenizers))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each page."""
    return extract_main_text(table(spark, root, "pages"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each text, learnt from three quarters of the labels."""
    return identify_languages(table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of all documents in training sequences of up to 4096 tokens."""
    return pack(table(spark, root, "documents"), tokenizer(WORD_PIECES, tokenizers))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of each embedding among those with the same label."""
    return find_near_vectors(table(spark, root, "embeddings"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    mixed = mix(table(spark, root, "documents"), F.array("source"))
    return mixed.select("doc_id", "size", F.col("source_sizes")[0].alias("source_size"),
                        F.col("targets")[0].alias("target"), "taken")


def repetition_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures of each text and whether the quality rules keep it."""
    return judge_repetition(table(spark, root, "documents"))


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return mine_phrases(table(spark, root, "documents"))
