"""Linking similar sets among candidates, without comparing all pairs of a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.components import connected_components
from postlens.llm.texts import staged
from postlens.operators.lookup import broadcast_if_small


def reaches(shared: Column, one: Column, other: Column, percent: int) -> Column:
    """Whether sets of these sizes with so many common members have at least that Jaccard similarity, in percent."""
    return shared * 100 >= (one + other - shared) * percent


#: Longs in a set's parity sketch.
SKETCH_LONGS = 8


def _parities(members: DataFrame) -> DataFrame:
    """A sketch of each set: for each of ``64 * SKETCH_LONGS`` slots, whether an odd number of members fall there.

    Common members cancel out, so where the sketches of two sets differ in some number of slots, the sets
    differ in at least as many members.
    """
    slot, bit = f"pmod(shiftright(member, 6), {SKETCH_LONGS})", "shiftleft(1L, cast(member & 63 as int))"
    return members.groupBy("id").agg(*[F.expr(f"bit_xor(if({slot} = {k}, {bit}, 0L))").alias(f"odd{k}") for k in range(SKETCH_LONGS)])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    pairs = staged(pairs.select("a", "b"), "similar-pairs")
    met = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = sets.join(broadcast_if_small(staged(met, "similar-met")), "id", "left_semi")
    named = lambda side: sets.select(F.col("id").alias(side), F.col("members").alias(f"{side}_members"))
    shared = F.size(F.array_intersect("a_members", "b_members"))
    both = pairs.join(named("a"), "a").join(named("b"), "b")
    return both.where(reaches(shared, F.size("a_members"), F.size("b_members"), percent)).select("a", "b")


def similar_groups(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of sets linked by a Jaccard similarity of at least ``percent``.

    ``buckets`` has a row (``bucket``, ``id``) for each place where a set may meet similar
    ones; ``sets`` has the distinct ``members`` of each ``id``. Where buckets are members and all sets
    have the same order, a column ``left`` may tell how many members a set has from the shared one on:
    pairs are then compared only where that is enough, as it is at their first common member. All pairs that share a bucket and are
    similar enough are respected, though few pairs are compared:

    * Members that no other set has bound a set's similarity to any other. This isolates the
      much-edited copies of a popular text at once.
    * Each bucket's sets are first compared with its most ordinary one, which in a group of
      copies is the original.
    * Only sets that this left outside are compared with those of other components, unless
      their parity sketches show that they differ too much.

    Returns ``node`` and ``component`` (the smallest id in it) for ids with a link.
    """
    if "left" not in buckets.columns:
        buckets = buckets.withColumn("left", F.lit(None).cast("int"))
    # Numbers stand in for ids here, as Spark would have to sort all members to aggregate ids that are structs.
    sets = staged(sets.select("id", "members").withColumn("number", F.monotonically_increasing_id()), "similar-sets")
    numbered = sets.select("number", F.explode("members").alias("member"))
    alone = numbered.groupBy("member").agg(F.count(F.lit(1)).alias("n"), F.min("number").alias("number")).where("n = 1")
    alone = alone.groupBy("number").agg(F.count(F.lit(1)).alias("own"))
    sizes = sets.select("id", "number", F.size("members").alias("size")).join(alone, "number", "left")
    sizes = sizes.select("id", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"))
    places = staged(buckets.join(sizes.where(F.col("common") * 100 >= F.col("size") * percent), "id"), "similar-places")

    first = F.min(F.struct((F.col("size") - F.col("common")).alias("own"), "id", "size", "common", "left")).alias("first")
    leaders = staged(places.groupBy("bucket").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket", "first"), "similar-leaders")
    places = places.join(leaders, "bucket")
    # A null is no bound: least skips it.
    most = lambda one, other: F.least(*[side + bound for side in (one, other) for bound in ("common", "left")])
    possible = lambda one, other: reaches(most(one, other), F.col(f"{one}size"), F.col(f"{other}size"), percent)
    tried = places.where((F.col("id") != F.col("first.id")) & possible("", "first."))
    tried = tried.select(F.least("id", "first.id").alias("a"), F.greatest("id", "first.id").alias("b")).distinct()
    links = staged(_verified(tried, sets, percent), "similar-links")

    groups = staged(connected_components(links), "similar-groups")
    placed = places.join(groups.select(F.col("node").alias("id"), "component"), "id", "left")
    placed = placed.select("bucket", "id", "size", "common", "left", F.coalesce("component", "id").alias("component"), F.col("first.id").alias("leader"))
    led = groups.select(F.col("node").alias("leader"), F.col("component").alias("led"))
    placed = placed.join(led, "leader", "left").withColumn("outside", F.col("component") != F.coalesce("led", "leader"))
    placed = staged(placed.join(_parities(sets.select("id", F.explode("members").alias("member"))), "id"), "similar-rest")
    left, right = placed.where("outside").alias("l"), placed.alias("r")
    apart = sum(F.bit_count(F.col(f"l.odd{k}").bitwiseXOR(F.col(f"r.odd{k}"))) for k in range(SKETCH_LONGS))
    near = reaches((F.col("l.size") + F.col("r.size") - apart) / 2, F.col("l.size"), F.col("r.size"), percent)
    rest = left.join(right, (F.col("l.bucket") == F.col("r.bucket")) & (F.col("l.component") != F.col("r.component")) & possible("l.", "r.") & near)
    rest = rest.select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")).distinct()
    more = staged(_verified(rest, sets, percent), "similar-links")
    return connected_components(links.union(more))
