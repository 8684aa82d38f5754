"""Groups of accounts that post nearly the same text at nearly the same time.

Two posts match if their accounts differ, their times lie within an hour and they share four fifths
of their different words. Posts with the same words and hour form a cell. In a cell all
posts of different accounts match, so neither here nor between cells are pairs of posts ever formed:
a text that thousands post in an hour costs as many rows as it has accounts. Word sets that nearly agree are found by
several of their rarest words together, and only for sets used within a few hours: single words would bring
together most posts of a busy hour.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.text import clean_text, word_tokens
from postlens.functions.time import parse_created_at
from postlens.operators.components import connected_components
from postlens.operators.ingest import latest_fetch, status_text
from postlens.operators.lookup import broadcast_if_small
from postlens.sources.sinks import staged

#: Greatest distance in time, in seconds.
NEAR = 3600
#: Least number of different words in a post, and least percentage of all words of two posts that they share.
LEAST_WORDS, SHARED = 5, 80
#: Hours in which similar word sets are looked for at once.
PERIOD = 6
#: Words are ordered by how frequent they are if one in so many posts has them.
COMMON = 10_000
#: How many words are looked at together, by the least and greatest size of the larger set of a pair.
TOGETHER = {3: (0, 24), 2: (25, 74), 1: (75, 1 << 30)}


def worded_posts(statuses: DataFrame) -> DataFrame:
    """(user_id, at, words) of each id's latest fetch: its time in seconds and its different words, sorted."""
    words = F.array_sort(F.array_distinct(word_tokens(clean_text(status_text()))))
    rows = statuses.select(
        "id", "fetched_at", F.col("user.id").alias("user_id"), F.unix_seconds(parse_created_at(F.col("created_at"))).alias("at"), words.alias("words")
    )
    return latest_fetch(rows).where(F.col("user_id").isNotNull() & F.col("at").isNotNull() & (F.size("words") >= LEAST_WORDS)).select(
        "user_id", "at", "words"
    )


def _common_words(posts: DataFrame) -> pa.Array:
    """The words of at least one in COMMON posts, from the rarest to the most frequent: at most COMMON times a post's words."""
    uses = posts.select(F.explode("words").alias("word")).groupBy("word").count()
    found = uses.where(F.col("count") * COMMON >= posts.count()).orderBy("count", "word").select("word").toArrow()
    return found.column("word").combine_chunks().cast(pa.string())


def _rarest_first(words: Column, common: pa.Array, spark: SparkSession) -> Column:
    """A number for each word, sorted: words that aren't common by their hash, then common ones from the rarest on."""
    shared = spark.sparkContext.broadcast(common)

    def places(lists: pa.Array) -> pa.Array:
        starts = pc.subtract(lists.offsets, lists.offsets[0])
        return pa.ListArray.from_arrays(starts, pc.index_in(lists.flatten().cast(pa.string()), shared.value))

    above = 1 << 62
    number = lambda word, place: F.coalesce(place + F.lit(above), F.xxhash64(word).bitwiseAND(F.lit(above - 1)))
    return F.array_sort(F.zip_with(words, F.arrow_udf(places, "array<int>")(words), number))


def _combinations(items: Column, count: int, *chosen: Column) -> Column:
    """A hash of each choice of ``count`` items, their order kept."""
    if count == 1:
        return F.transform(items, lambda item: F.xxhash64(*chosen, item))
    after = lambda i: F.slice(items, i + 2, F.size(items))
    return F.flatten(F.transform(items, lambda item, i: _combinations(after(i), count - 1, *chosen, item)))


def _keys(larger: bool) -> Column:
    """Where a word set meets those similar to it, as the larger or the smaller set of a pair; sets of equal size are both.

    Similar sets have all but a ninth of the smaller one in common, and all but a fifth of the larger one. So their first
    few common words are among the first few words of each. How many are looked at together depends on the larger set:
    more tell posts apart better, but long texts have too many choices.
    """
    size = F.col("size")
    missing = F.floor(size * (100 - SHARED) / 100) if larger else F.floor(size * (100 - SHARED) / (100 + SHARED))
    greatest = size if larger else F.floor(size * 100 / SHARED)
    none = F.array().cast("array<bigint>")
    found = []
    for count, (low, high) in TOGETHER.items():
        keys = _combinations(F.slice("ranked", 1, (missing + count).cast("int")), count)
        found.append(F.when((greatest >= low) & (size <= high), keys).otherwise(none))
    return F.explode(F.flatten(F.transform(F.concat(*found), lambda key: F.transform("periods", lambda period: F.xxhash64(period, key)))))


def _close_sets(posts: DataFrame, sets: DataFrame) -> DataFrame:
    """(number, other) of word sets to compare: all similar ones used at most an hour apart, and few others."""
    ranked = _rarest_first(F.col("words"), _common_words(posts), posts.sparkSession)
    # For each of 63 slots, whether an odd number of words fall there: sets differ in at least as many words as slots.
    odd = F.expr("aggregate(ranked, 0L, (odd, word) -> odd ^ shiftleft(1L, int(word % 63)))").alias("odd")
    places = sets.select("number", F.size("words").cast("int").alias("size"), "periods", ranked.alias("ranked")).select("*", odd)
    places = staged(places, "ranked-words")
    smaller = places.select(_keys(False).alias("key"), "number", "size", "odd")
    larger = places.select(
        _keys(True).alias("key"), F.col("number").alias("other"), F.col("size").alias("other_size"), F.col("odd").alias("other_odd")
    )
    apart = F.bit_count(F.col("odd").bitwiseXOR(F.col("other_odd")))
    near = apart * (100 + SHARED) <= (F.col("size") + F.col("other_size")) * (100 - SHARED)
    ordered = (F.col("size") < F.col("other_size")) | ((F.col("size") == F.col("other_size")) & (F.col("number") < F.col("other")))
    alike = ordered & (100 * F.col("size") >= SHARED * F.col("other_size"))
    return staged(smaller.join(larger, "key").where(alike & near).select("number", "other").distinct(), "word-pairs")


def _similar_sets(posts: DataFrame, sets: DataFrame) -> DataFrame:
    """(text, other) for each two different word sets that are similar and were used at about the same time, both ways."""
    pairs = _close_sets(posts, sets)
    second = sets.select(F.col("number").alias("other"), F.col("text").alias("other_text"), F.col("words").alias("others"))
    both = pairs.join(sets.select("number", "text", "words"), "number").join(second, "other")
    common = F.size(F.array_intersect("words", "others"))
    found = both.where(100 * common >= SHARED * (F.size("words") + F.size("others") - common))
    found = staged(found.select("text", F.col("other_text").alias("other")), "similar-sets")
    return found.union(found.select("other", "text"))


def coordinated_accounts(posts: DataFrame) -> DataFrame:
    """(user_id, group_id, n_accounts, n_posts) of every account with a matching post.

    ``posts`` is as :func:`worded_posts` gives it. Accounts linked by matches, directly or through others, form a group, named
    after its smallest id. ``n_posts`` counts the account's posts that match at least one other.
    """
    hour = F.floor(F.col("at") / NEAR)
    posts = staged(posts.select("user_id", "at", hour.alias("hour"), F.md5(F.array_join("words", " ")).alias("text"), "words"), "worded-posts")
    # Posts of neighbouring hours have a period in common.
    periods = F.array_distinct(F.array(*[F.floor((F.col("hour") + d) / PERIOD) for d in (0, 1)]))
    sets = posts.groupBy("text").agg(
        F.first("words").alias("words"),
        F.array_distinct(F.flatten(F.collect_set(periods))).alias("periods"),
        (F.min("user_id") < F.max("user_id")).alias("several"),
    )
    sets = staged(sets.withColumn("number", F.monotonically_increasing_id()), "word-sets")
    similar = _similar_sets(posts, sets)

    # All other texts have one account each and nothing similar near them.
    texts = staged(sets.where("several").select("text").union(similar.select("text")).distinct(), "shared-texts")
    related = staged(similar.union(texts.select("text", F.col("text").alias("other"))), "similar-texts")
    posts = staged(posts.select("user_id", "at", "hour", "text").join(broadcast_if_small(texts), "text", "left_semi"), "shared-posts")
    present = posts.groupBy("text", "hour", "user_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    present = staged(present, "accounts-by-text")

    # Of each cell, the two accounts that came first and the two that came last tell all that others need to know.
    cell = Window.partitionBy("text", "hour")
    ends = staged(
        present.withColumn("from_start", F.row_number().over(cell.orderBy("first", "user_id")))
        .withColumn("from_end", F.row_number().over(cell.orderBy(F.col("last").desc(), "user_id")))
        .where("from_start <= 2 or from_end <= 2"),
        "cell-ends",
    )
    cells = ends.where("from_start = 1").select("text", "hour", F.col("user_id").alias("lead"))

    # What each cell sees around it: (account, time) of the nearest posts in similar cells of the hour and those next to it.
    around = ends.select(F.col("text").alias("other"), F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("side"), "hour", "user_id", "first", "last")
    around = around.join(related, "other").select(
        "text", (F.col("hour") - F.col("side")).alias("hour"), "side", "user_id", F.when(F.col("side") > 0, -F.col("first")).otherwise(F.col("last")).alias("close")
    )
    around = around.join(cells.select("text", "hour"), ["text", "hour"], "left_semi")
    nearest = around.groupBy("text", "hour", "side", "user_id").agg(F.max("close").alias("close"))
    by_distance = Window.partitionBy("text", "hour", "side").orderBy(F.col("close").desc(), "user_id")
    nearest = nearest.withColumn("place", F.row_number().over(by_distance)).where("place <= 2")
    seen = nearest.groupBy("text", "hour").agg(F.collect_list(F.struct("user_id", F.when(F.col("side") > 0, -F.col("close")).otherwise(F.col("close")).alias("at"))).alias("seen"))
    is_match = lambda s: (s["user_id"] != F.col("user_id")) & (F.abs(s["at"] - F.col("at")) <= NEAR)
    matches = posts.select("text", "hour", "user_id", "at").join(seen, ["text", "hour"]).where(F.exists("seen", is_match))
    counts = staged(matches.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_posts")), "matching-posts")

    # A cell's accounts all match each other, so one link to its first account each, and one between cells, hold a group together.
    inside = present.join(cells, ["text", "hour"]).where(F.col("user_id") != F.col("lead")).select(F.col("user_id").alias("a"), F.col("lead").alias("b"))
    later = ends.select(F.col("text").alias("other"), F.col("hour"), F.col("user_id").alias("b"), F.col("first"))
    earlier = ends.select("text", F.explode(F.array(F.col("hour"), F.col("hour") + 1)).alias("hour"), F.col("user_id").alias("a"), "last")
    between = earlier.join(related, "text").join(later, ["other", "hour"]).where((F.col("a") != F.col("b")) & (F.abs(F.col("first") - F.col("last")) <= NEAR))
    groups = connected_components(inside.union(between.select("a", "b")).distinct()).toDF("user_id", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_accounts"))
    return groups.join(sizes, "group_id").join(counts, "user_id").select("user_id", "group_id", "n_accounts", "n_posts")
