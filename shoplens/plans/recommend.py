"""Items that go together, and items to recommend to each user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Event types that show interest in an item.
INTEREST = ("click", "add_cart", "purchase")
#: The items of a session are paired in blocks of about this many.
BLOCK_ITEMS = 1000
#: So many of the most popular items are given to all tasks.
HEAD_ITEMS = 1000


def _interest(events: DataFrame, who: str) -> DataFrame:
    """Distinct pairs of `who` (a user or session column) and the items of interest."""
    known = F.col(who).isNotNull() & F.col("item_id").isNotNull()
    return events.where(F.col("event_type").isin(*INTEREST) & known).select(who, "item_id").distinct()


def shared_sessions(seen: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Pairs of items x < y of the same sessions, with their number of sessions (`together`).

    Pairs are made within a session and counted before they are shuffled. A
    crawler's session may hold much of the catalogue: its items are dealt into
    blocks, and each two blocks are paired under a key of their own, so that its
    pairs are made by many tasks.
    """
    large = seen.groupBy("session_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_items)
    blocks = F.coalesce(F.ceil(F.col("n") / block_items), F.lit(1)).cast("int")
    placed = seen.join(large, "session_id", "left").withColumn("blocks", blocks).withColumn("block", F.expr("pmod(xxhash64(item_id), blocks)"))
    dealt = placed.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1L)"))).select(
        "session_id", "item_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    a, b = dealt.alias("a"), dealt.alias("b")
    same_key = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("session_id", "low", "high")]
    # Two items of one block meet under each key of that block; only the block's own counts.
    own_key = (F.least("a.block", "b.block") == F.col("a.low")) & (F.greatest("a.block", "b.block") == F.col("a.high"))
    pairs = a.join(b, [*same_key, own_key, F.col("a.item_id") < F.col("b.item_id")])
    return pairs.groupBy(F.col("a.item_id").alias("x"), F.col("b.item_id").alias("y")).agg(F.count(F.lit(1)).alias("together"))


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Each pair x, y as two rows: item_id with its related_item_id."""
    ways = F.array(*[F.struct(F.col(a).alias("item_id"), F.col(b).alias("related_item_id")) for a, b in (("x", "y"), ("y", "x"))])
    return pairs.withColumn("way", F.explode(ways)).select("way.*", *[c for c in pairs.columns if c not in ("x", "y")])


def related_items(events: DataFrame, most: int = 10) -> DataFrame:
    """For each item the `most` items whose interested sessions overlap most with its own.

    `similarity` is the number of sessions interested in both items over those
    interested in either.
    """
    seen = _interest(events, "session_id")
    sizes = seen.groupBy("item_id").agg(F.count(F.lit(1)).alias("sessions"))
    counted = (
        shared_sessions(seen)
        .join(sizes.select(F.col("item_id").alias("x"), F.col("sessions").alias("nx")), "x")
        .join(sizes.select(F.col("item_id").alias("y"), F.col("sessions").alias("ny")), "y")
        .select("x", "y", "together", (F.col("together") / (F.col("nx") + F.col("ny") - F.col("together"))).alias("similarity"))
    )
    best = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "related_item_id")
    ranked = _both_ways(counted).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("item_id", "rank", "related_item_id", "together", "similarity")


def attracted_items(seen: DataFrame, most: int) -> DataFrame:
    """For each item the items that its sessions seek out: seen with it more often than chance.

    Chance is what two items would share if sessions mixed items by their
    frequency alone. `lift` compares the shared sessions with it, less three
    standard deviations, so that a few coincidences aren't taken for taste.
    Of the items with a lift above 1, the `most` with most shared sessions stay.
    """
    both = _both_ways(shared_sessions(seen))
    links = both.groupBy("item_id").agg(F.sum("together").alias("links"))
    surely = F.col("together") - 3 * F.sqrt("together")
    total = links.agg(F.sum("links")).scalar()
    compared = (
        both.where(surely > 0)
        .join(links, "item_id")
        .join(links.select(F.col("item_id").alias("related_item_id"), F.col("links").alias("related_links")), "related_item_id")
        .withColumn("lift", surely * total / (F.col("links").cast("double") * F.col("related_links")))
        .where(F.col("lift") > 1)
    )
    best = Window.partitionBy("item_id").orderBy(F.desc("together"), "related_item_id")
    return compared.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most).select("item_id", "related_item_id", "lift")


def by_popularity(own: DataFrame) -> DataFrame:
    """The items with their number of interested users (`fans`) and their `place`, the most popular first.

    Items are counted by fans and a hash first. The running sum of these few
    counts tells where each such group starts, so no task sorts the catalogue.
    """
    fans = own.groupBy("item_id").agg(F.count(F.lit(1)).alias("fans")).withColumn("part", F.expr("pmod(xxhash64(item_id), 256)"))
    before = Window.orderBy(F.desc("fans"), "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = fans.groupBy("fans", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "fans", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("fans", "part").orderBy("item_id")
    return fans.withColumn("nth", F.row_number().over(within)).join(starts, ["fans", "part"]).select(
        "item_id", "fans", (F.col("start") + F.col("nth")).alias("place"))


def recommend_items(events: DataFrame, items: DataFrame, most: int = 10, head_items: int = HEAD_ITEMS) -> DataFrame:
    """For each user the `most` items of highest predicted interest that they haven't shown interest in.

    The score is the share of users interested in the item, times its highest
    `lift` with an item of the user (see `attracted_items`). Where the log shows
    no tastes, that leaves the most popular items. A user interested in k items
    is offered the k + `most` most popular, which always leaves enough. The
    first `head_items` of them are given to all tasks; only users with more
    interests than that need a join for the others.
    """
    listed = events.join(items.select("item_id").distinct(), "item_id", "left_semi")
    own = _interest(listed, "user_id")
    users = own.groupBy("user_id").agg(F.count(F.lit(1)).alias("k"))
    popular = by_popularity(own)
    places = users.select("user_id", F.explode(F.expr(f"sequence(1L, k + {most})")).alias("place"))
    in_head = F.col("place") <= head_items
    offered = places.where(in_head).join(F.broadcast(popular.where(in_head)), "place").unionByName(
        places.where(~in_head).join(popular.where(~in_head), "place")).select("user_id", "item_id", "fans", F.lit(1.0).alias("lift"))
    attracted = attracted_items(_interest(listed, "session_id"), 2 * most).join(
        popular.select(F.col("item_id").alias("related_item_id"), "fans"), "related_item_id")
    near = own.join(attracted, "item_id").select("user_id", F.col("related_item_id").alias("item_id"), "fans", "lift")
    # A few users make many candidates, nearly all different: combining them before the shuffle would only fill memory.
    candidates = offered.unionByName(near).unionByName(own.withColumn("own", F.lit(True)), allowMissingColumns=True).repartition("user_id", "item_id")
    rated = candidates.groupBy("user_id", "item_id").agg(F.max(F.col("fans") * F.col("lift")).alias("interest"), F.count("own").alias("own"))
    n = users.agg(F.count(F.lit(1))).scalar()
    scored = rated.where("own = 0").withColumn("score", F.col("interest") / n)
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("user_id", "rank", "item_id", "score")
