"""Prepare a training corpus from ``documents``: identify languages, cut boilerplate lines, keep
one of each group of near duplicates, mix the sources, and encode the texts.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; :func:`run` writes it as
Parquet below the shared checkpoint folder and hands the written rows to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.llm import bpe, language, line_dedup, mixing, near_dedup
from ledgerlint.llm.stored import stored

#: Rows that a Python worker holds at a time. Whole texts can be long, so these are fewer than Spark's own default.
BATCH_ROWS = 1000


def _hold_few_rows(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a recognisable language; fill in missing language labels."""
    _hold_few_rows(spark)
    return language.keep_identified(docs)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that many sources share, and bring ``n_chars`` up to date."""
    return line_dedup.remove_boilerplate(docs, length="n_chars", counted=False)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take the sources' documents by target weight, in training order, repeats included."""
    return mixing.in_training_order(docs, mixing.ramped_schedule(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each text's token ids."""
    _hold_few_rows(spark)
    return bpe.encode_documents(docs, bpe.default_vocabulary())


STAGES = [
    ("identify languages", identify_languages),
    ("cut boilerplate lines", cut_boilerplate),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
