"""A training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, tables_dir)``, works on all documents that
the stage before it kept, and is written as Parquet before the next one reads
it, so a lost executor costs part of one stage only. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troutline.llm.common import table
from troutline.llm.decontaminate import drop_contaminated
from troutline.llm.language_id import keep_known_languages, learn_languages
from troutline.llm.near_duplicates import drop_near_duplicates
from troutline.llm.packing import pack_documents
from troutline.llm.private_data import mask_private_data
from troutline.operators.stage import stage


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in a language, as learned from the labels."""
    return keep_known_languages(docs, learn_languages(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark passage."""
    return drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def without_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data masked and their length brought up to date."""
    return mask_private_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces in training windows; the tokenizer's folder comes from the
    environment variable ``TOKENIZER_DIR``."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("private data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
