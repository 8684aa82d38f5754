"""Finding benchmark passages in training texts by winnowed fingerprints.

Of every few neighbouring word runs in a text, the one with the least hash is kept
as a fingerprint. Two texts that share a long enough passage keep the same run of it,
whatever surrounds the passage, so joining fingerprints finds every text that may hold
one. Only those texts are then compared with the benchmark window by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.texts import column, staged
from postlens.operators.lookup import broadcast_if_small

#: Words of a passage that counts as a hit.
WINDOW_WORDS = 10
#: Words of a fingerprinted run. One is kept of every WINDOW_WORDS - RUN_WORDS + 1 neighbours,
#: the most that still fit one window.
RUN_WORDS = 5

#: What separates words: all ASCII characters but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, A to Z in lower case; none for a null."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.array_remove(F.split(lower, SEPARATORS), ""), F.array().cast("array<string>"))


def _with_following(name: str, width: int, combine) -> Column:
    """Combine each element of an array column with the ``width - 1`` after it, where there are as many."""
    runs = F.transform(name, lambda value, i: combine(value, *[F.get(name, i + k) for k in range(1, width)]))
    return F.slice(runs, 1, F.greatest(F.size(name) - (width - 1), F.lit(0)))


def fingerprints(texts: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """One row per fingerprint of each text: the least hash of any WINDOW_WORDS - RUN_WORDS + 1 neighbouring runs.

    All letters are taken in lower case,
    which is fast and finds whatever is equal with only A to Z in lower case.
    """
    folded = F.replace(F.lower(column(text)), F.lit("ς"), F.lit("σ"))
    folded = F.regexp_replace(folded, f"^{SEPARATORS}|{SEPARATORS}$", "")
    steps = [
        ("one", F.transform(F.split(folded, SEPARATORS), lambda w: F.xxhash64(w))),
        ("run", _with_following("one", RUN_WORDS, F.xxhash64)),
        ("least", _with_following("run", WINDOW_WORDS - RUN_WORDS + 1, F.least)),
    ]
    table = texts.select(*map(column, keep), column(text))
    for name, value in steps:
        table = table.withColumn(name, value)
    return table.select(*map(column, keep), F.explode(F.array_distinct("least")).alias("fingerprint"))


def windows(texts: DataFrame, keep: list[str], sizes: Column) -> DataFrame:
    """Each run of as many ``words`` as one of ``sizes`` says, with its place in the text."""
    sized = texts.select(*map(column, keep), "words", F.explode(sizes).alias("size")).where(F.size("words") >= F.col("size"))
    starts = F.sequence(F.lit(0), F.size("words") - F.col("size"))
    runs = F.transform(starts, lambda i: F.array_join(F.slice("words", i + 1, F.col("size")), " "))
    return sized.select(*map(column, keep), "size", F.posexplode(runs).alias("place", "window"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """How much of each text lies in passages of benchmark items.

    A passage is any WINDOW_WORDS consecutive words of an item, or all words of a shorter one.
    Returns per row of ``docs`` its key, ``n_words``, ``n_hit`` (words inside any occurrence of a passage),
    ``items`` (sorted ids, as strings, of the items found) and ``contaminated``. Texts and items without
    words, null ones included, match nothing. ``key`` should be unique: rows that share one
    get each other's hits.
    """
    docs = docs.select(column(key).alias("key"), column(text).alias("text"))
    items = benchmark.select(column(item).cast("string").alias("item"), column(item_text).alias("text"), words_of(column(item_text)).alias("words"))
    items = staged(items.where(F.size("words") > 0), "benchmark-items")
    passages = windows(items, ["item"], F.array(F.least(F.size("words"), F.lit(WINDOW_WORDS)))).select("item", "size", "window").distinct()
    passages = staged(passages, "benchmark-passages")

    marks = staged(fingerprints(items, "text", ["item"]).select("fingerprint").distinct(), "benchmark-fingerprints")
    suspects = fingerprints(docs, "text", ["key"]).join(broadcast_if_small(marks), "fingerprint", "left_semi").select("key")
    # Items shorter than a window have no fingerprint; their few lengths are looked up as they are.
    short = [r[0] for r in passages.where(F.col("size") < WINDOW_WORDS).select("size").distinct().collect()]
    if short:
        runs = windows(docs.select("key", words_of(F.col("text")).alias("words")), ["key"], F.array(*map(F.lit, short)))
        few = passages.where(F.col("size") < WINDOW_WORDS).select("window").distinct()
        suspects = suspects.union(runs.join(broadcast_if_small(few), "window", "left_semi").select("key"))
    suspects = staged(suspects.distinct(), "benchmark-suspects")

    texts = docs.join(broadcast_if_small(suspects), "key", "left_semi").select("key", words_of(F.col("text")).alias("words"))
    found = windows(texts, ["key"], F.array(*map(F.lit, sorted({*short, WINDOW_WORDS})))).join(
        broadcast_if_small(passages.select("window").distinct()), "window", "left_semi"
    )
    found = staged(found.distinct(), "benchmark-hits")
    end = F.col("place") + F.col("size")
    earlier = Window.partitionBy("key").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(end - F.greatest("place", F.coalesce(F.max(end).over(earlier), F.lit(0))), F.lit(0))
    covered = found.select("key", fresh.alias("fresh")).groupBy("key").agg(F.sum("fresh").alias("n_hit"))
    named = found.select("key", "window").distinct().join(broadcast_if_small(passages), "window").select("key", "item").distinct()
    named = named.groupBy("key").agg(F.sort_array(F.collect_list("item")).alias("items"))
    hits = staged(covered.join(named, "key"), "benchmark-coverage")

    # Counting needs no lower case, only separators that spare the capitals.
    words = F.array_remove(F.split("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")
    counted = docs.select("key", F.coalesce(F.size(words), F.lit(0)).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(broadcast_if_small(hits), "key", "left").select(
        F.col("key").alias(key),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        (n_hit > 0).alias("contaminated"),
    )


def find_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, the list of items given as a count and a checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
