"""Artists with the same listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.session import stored

#: Listeners of more artists than this are compared by groups of artists, as many of them as have the most.
MANY_ARTISTS, MANY_LISTENERS = 1000, 8
#: Artists are dealt into so many parts, and each two parts are compared by themselves.
PARTS = 12


def _nearest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar ``b`` of each ``a``, with their ``rank``."""
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("similarity"), "b"))
    return found.select("a", "b", "common", "similarity", place.alias("rank")).where(F.col("rank") <= k)


def _common_listeners(listens: DataFrame) -> DataFrame:
    """Pairs of artists with their number of common listeners, each pair once.

    A listener's artists go to each two parts once, as two lists. Only there do they become pairs, which are counted
    where they are made. So what is moved grows with the listeners' artists, not with the pairs.
    """
    lists = (listens.repartition("user_id").groupBy("user_id", F.pmod(F.xxhash64("artist"), F.lit(PARTS)).alias("part"))
             .agg(F.collect_list(F.struct("artist", "n", "mask")).alias("artists")))
    one, other = (lists.select("user_id", F.col("part").alias(f"part_{x}"), F.col("artists").alias(x)) for x in "ab")
    met = one.join(other, "user_id").where("part_a <= part_b").drop("user_id").repartition("part_a", "part_b")
    met = met.withColumn("a", F.explode("a")).withColumn("b", F.explode("b")).where("part_a < part_b OR a.artist < b.artist")
    sides = [F.col(f"{x}.{name}").alias(as_name) for x in "ab" for name, as_name in (("artist", x), ("n", f"n_{x}"), ("mask", f"mask_{x}"))]
    return met.select("part_a", "part_b", *sides).groupBy("part_a", "part_b", "a", "b", "n_a", "n_b", "mask_a", "mask_b").agg(F.count("*").alias("common"))


def similar_artists(fact: DataFrame, k: int = 10, many_artists: int = MANY_ARTISTS, many_listeners: int = MANY_LISTENERS) -> DataFrame:
    """For each artist the ``k`` others whose listeners overlap most with theirs.

    Similarity is the number of common listeners over that of all listeners of the two. Equal ones are ordered
    by artist id. Returns ``artist_id``, ``rank``, ``similar_artist_id``, ``common_listeners`` and ``similarity``; artists
    without a common listener are never similar.

    Pairs of artists are counted listener by listener. Someone who plays everything would put each artist
    beside every other. The ``many_listeners`` people with the most artists, if more than ``many_artists``, therefore
    become bits of a mask: they add to pairs that others have made. Of the pairs that only they make, those with
    the fewest listeners are the most similar, so a few artists for each mask are enough.
    """
    listens = stored(fact.where("user_id IS NOT NULL AND artist_id IS NOT NULL").select("user_id", "artist_id").distinct(), "listens")
    many = (listens.groupBy("user_id").agg(F.count("*").alias("n")).where(F.col("n") > many_artists)
            .orderBy(F.desc("n"), "user_id").limit(many_listeners).select("user_id").collect())
    bits = F.coalesce(*(F.when(F.col("user_id") == r.user_id, 1 << i) for i, r in enumerate(many)), F.lit(0))
    listens = listens.withColumn("bit", bits)
    # Numbers in the order of the ids are shorter and order ties in the same way.
    artists = listens.groupBy("artist_id").agg(F.count("*").alias("n"), F.bit_or("bit").alias("mask")).orderBy("artist_id")
    artists = stored(artists.withColumn("artist", F.monotonically_increasing_id()), "artists")
    one, other = (artists.select(F.col("artist").alias(x), F.col("n").alias(f"n_{x}"), F.col("mask").alias(f"mask_{x}")) for x in "ab")
    similarity = F.col("common") / (F.col("n_a") + F.col("n_b") - F.col("common"))

    met = _common_listeners(listens.where("bit = 0").join(artists, "artist_id"))
    met = met.withColumn("common", F.col("common") + F.bit_count(F.expr("mask_a & mask_b"))).withColumn("similarity", similarity)
    met = _nearest(met.select(F.explode(F.array(F.struct("a", "b", "common", "similarity"), F.struct(
        F.col("b").alias("a"), F.col("a").alias("b"), "common", "similarity"))).alias("x")).select("x.*"), k)

    # At most 2**many_listeners masks with k + 1 artists each.
    fewest = Window.partitionBy("mask_b").orderBy("n_b", "b")
    rare = other.where("mask_b != 0").withColumn("place", F.row_number().over(fewest)).where(F.col("place") <= k + 1).drop("place")
    masks = artists.where("mask != 0").select(F.col("mask").alias("mask_a")).distinct()
    fewest = Window.partitionBy("mask_a", "common").orderBy("n_b", "b")
    best = (F.broadcast(masks).join(rare, F.expr("mask_a & mask_b") != 0).withColumn("common", F.bit_count(F.expr("mask_a & mask_b")).cast("bigint"))
            .withColumn("place", F.row_number().over(fewest)).where(F.col("place") <= k + 1)
            .select("mask_a", "b", "n_b", "common"))
    alike = one.join(F.broadcast(best), "mask_a").where("a != b").withColumn("similarity", similarity).select("a", "b", "common", "similarity")

    found = _nearest(met.drop("rank").unionByName(alike).groupBy("a", "b").agg(
        F.max("common").alias("common"), F.max("similarity").alias("similarity")), k) if many else met
    one, other = (artists.select(F.col("artist").alias(x), F.col("artist_id").alias(name)) for x, name in (("a", "artist_id"), ("b", "similar_artist_id")))
    return found.join(one, "a").join(other, "b").select(
        "artist_id", F.col("rank").cast("bigint").alias("rank"), "similar_artist_id", F.col("common").alias("common_listeners"), "similarity")
