"""A training corpus from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run`` writes each
stage's result as Parquet in the shared work area and hands it on.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.decontamination import find_contamination
from postlens.llm.language import UNKNOWN, fit_languages, identify_languages
from postlens.llm.lines import dedupe_lines
from postlens.llm.near_duplicates import near_duplicates
from postlens.llm.packing import pack_documents
from postlens.llm.texts import staged
from postlens.operators.lookup import broadcast_if_small

#: Least share of a text that its main language must have.
MIN_LANGUAGE_SHARE = 0.5
#: Least Jaccard similarity of near-duplicates, in percent.
NEAR_DUPLICATE_SIMILARITY = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those in which no language has half."""
    judged = identify_languages(docs, fit_languages(docs))
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SHARE)
    return judged.where(known).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out that repeat an earlier one, and documents of which nothing is left."""
    left = dedupe_lines(docs).where((F.size("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    copies = staged(near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY).where("not kept").select("doc_id"), "near-duplicates")
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    leaks = staged(found.where("contaminated").select("doc_id"), "contaminated")
    return docs.join(broadcast_if_small(leaks), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences for training."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
