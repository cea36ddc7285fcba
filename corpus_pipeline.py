"""From raw documents to packed training sequences, stage by stage.

Each stage takes the table of documents that the one before it kept and returns the documents
it keeps, with the same columns; the last returns the packed pieces. :func:`run` stores the
result of every stage in the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.documents import read_documents, stored, tokenizer_path
from ledgerline.llm.languages import held_out, keep_known_languages, train_language_model
from ledgerline.llm.near_copies import drop_near_copies
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.passages import drop_repeated_passages
from ledgerline.llm.secrets import mask_secrets, sample_tokens, train_random_model


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters; everything stays if no document has a language to learn from."""
    return keep_known_languages(docs, train_language_model(docs.where(~held_out())))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies, and those without an id."""
    return drop_near_copies(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document has; every document stays."""
    return _measured(drop_repeated_passages(docs))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts; every document stays."""
    ratios = train_random_model(sample_tokens(docs))
    return _measured(docs.withColumn("text", mask_secrets(F.col("text"), ratios)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the token ids of the documents into sequences of 2048."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is such a column, as long as the texts now are."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language", identify_language),
    ("near copies", remove_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` under ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
