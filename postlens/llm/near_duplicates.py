"""Near-duplicate documents by MinHash with tensored tables.

A text's set of five-word shingles is hashed into a few small collections of minimum
hashes on two sides. Every combination of a left and a right collection is a table key,
so a dozen collections give dozens of tables at the price of a few minimum hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.similarity import similar_groups
from postlens.llm.texts import column, staged, with_text_columns
from postlens.llm.wordhash import lower_ascii, mix, shingles, split_words, text_bytes
from postlens.operators.lookup import broadcast_if_small

SHINGLE_WORDS = 5
#: Minimum hashes in each collection; a table's key has those of a left and a right one.
HASHES = 2
#: Least share of the pairs at the least similarity that meet in some table.
FOUND = 0.999


def _collections(similarity: int) -> int:
    """Collections each side needs so that ``FOUND`` of the pairs of this similarity, in percent, share one on both sides."""
    shared = (min(similarity, 99) / 100) ** HASHES
    return math.ceil(math.log(1 - math.sqrt(FOUND)) / math.log(1 - shared))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and each text's offset among them."""
    hashes, offsets = shingles(split_words(lower_ascii((parts := text_bytes(texts))[0]), parts[1]), SHINGLE_WORDS)
    sets = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), ends


def _sketch(texts: pa.Array, collections: int) -> list:
    """Size, a 128-bit checksum of the set, and the hash of each collection; no collections without words."""
    hashes, ends = shingle_sets(texts)
    sizes = np.diff(ends)
    filled = np.flatnonzero(sizes)
    starts = ends[filled]
    sums = np.zeros((2, len(texts)), dtype=np.uint64)
    keys = np.zeros((len(filled), 2 * collections), dtype=np.uint64)
    if len(filled):
        for k in range(2):
            sums[k, filled] = np.add.reduceat(mix(hashes + np.uint64(k)), starts)
        for k in range(2 * collections * HASHES):
            factor = mix(np.array([k + 1], dtype=np.uint64)) | np.uint64(1)
            keys[:, k // HASHES] = mix(keys[:, k // HASHES] + np.minimum.reduceat(hashes * factor, starts))
    lists = pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum((sizes > 0) * 2 * collections)]).astype(np.int32), pa.array(keys.ravel().view(np.int64))
    )
    return [sizes, *sums.view(np.int64), lists]


def near_duplicates(docs: DataFrame, similarity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts by near-equal wording.

    Texts are linked whose sets of shingles have a Jaccard similarity of ``similarity`` percent or
    more. Returns the key, ``n_shingles``, ``component_id`` (the smallest key that links lead to,
    its own included) and ``kept``, true where both are equal. A text of fewer words than a shingle is one
    shingle; one without words, null ones included, is linked with nothing. Keys should be unique and not null.
    """
    docs = docs.select(column(key).alias("id"), column(text).alias("text"))
    n = _collections(similarity)
    sketched = with_text_columns(docs, "size long, sum1 long, sum2 long, collections array<long>", lambda texts: _sketch(texts, n))
    sketches = staged(sketched, "sketches")
    equal = ["size", "sum1", "sum2"]
    filled = sketches.where("size > 0")
    classes = filled.groupBy(*equal).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    classes = staged(classes, "sketch-classes")
    placed = filled.join(broadcast_if_small(classes), equal, "left").withColumn("first", F.coalesce("first", "id"))

    sides = [F.slice("collections", at + 1, n) for at in (0, n)]
    tables = F.flatten(F.transform(sides[0], lambda a, i: F.transform(sides[1], lambda b, j: F.xxhash64(i, j, a, b))))
    buckets = staged(placed.where("id = first").select("id", F.explode(tables).alias("bucket")), "tables")
    met = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    buckets = staged(buckets.join(met, "bucket"), "tables")

    def members(texts: pa.Array) -> list:
        hashes, ends = shingle_sets(texts)
        return [pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(hashes.view(np.int64)))]

    wanted = staged(buckets.select("id").distinct(), "candidates")
    sets = with_text_columns(docs.join(broadcast_if_small(wanted), "id", "left_semi"), "members array<long>", members)
    groups = staged(similar_groups(buckets, sets, similarity), "duplicate-groups")

    found = placed.select("id", "first").where("id <> first")
    found = found.union(groups.select("node", "node").where("node <> component"))
    found = found.join(broadcast_if_small(groups.withColumnRenamed("node", "first")), "first", "left")
    found = staged(found.select("id", F.coalesce("component", "first").alias("component_id")), "duplicates")
    result = sketches.join(broadcast_if_small(found), "id", "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def group_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, at a similarity of 85 percent."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), 85)
