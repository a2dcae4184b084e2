"""Influence scores of a link graph, with an estimate of their error.

An account's score is a fixed share that all have, plus what its followers
pass on: each divides most of its own score among those it follows. Accounts
that follow nobody pass their score to all, which raises every account's fixed
share alike. So the scores are first computed without that, and scaled to sum
to 1 in the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Steps between two looks at the error; each look stores the scores and cuts the lineage.
STEPS = 4
#: Links per row of the routes, on average: an account that follows more has several rows.
LINKS_PER_ROW = 1_000


def routes_of(pairs: DataFrame, accounts: DataFrame, damping: float, links_per_row: int = LINKS_PER_ROW) -> DataFrame:
    """``(id, share, to)``: lists of the ids to which an account passes on ``share`` of its score.

    ``pairs`` has (``account``, ``followed``), ``accounts`` the ``id`` of each
    ``account``. Every step sends a row per link, so accounts go by number. A
    row without a share leads to the account itself and keeps its own score.
    """
    followed = accounts.select(F.col("account").alias("followed"), F.col("id").alias("_to"))
    links = pairs.join(followed, "followed").select(
        "account", "_to", F.count(F.lit(1)).over(Window.partitionBy("account")).alias("_links"))
    part = F.pmod(F.xxhash64("_to"), F.ceil(F.col("_links") / links_per_row))
    lists = links.groupBy("account", "_links", part.alias("_part")).agg(F.collect_list("_to").alias("to"))
    return (accounts.join(lists, "account").select("id", (F.lit(damping) / F.col("_links")).alias("share"), "to")
            .unionByName(accounts.select("id", F.lit(None).cast("double").alias("share"), F.array("id").alias("to"))))


def influence(links: DataFrame, follower: str = "follower", followed: str = "tweeter", damping: float = 0.85,
              tolerance: float = 1e-4) -> DataFrame:
    """Return ``(account, score)`` for every account in ``links``, a table of distinct pairs.

    Each step works the scores out anew from those before, beginning with equal
    ones. If no score changes by more than a part r of itself, none does in any
    later step, and what is still to come adds up to some 1 / (1 - ``damping``)
    such changes. The steps end when that is below ``tolerance``. Until then
    each look also scales the scores to the total at which they would stay, for the
    total alone would settle slowly.
    """
    spark = links.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = links.select(F.col(follower).alias("account"), F.col(followed).alias("followed")).checkpoint()
    accounts = (pairs.select("account").union(pairs.select("followed")).distinct()
                .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    # The rows stay where their account's score will be.
    routes = routes_of(pairs, accounts, damping).repartition(parts, "id").checkpoint()
    scores = accounts.select("id", F.lit(1 / (1 - damping)).alias("score"))
    while True:
        for _ in range(STEPS):
            sent = scores.join(routes, "id").select("score", "share", F.explode("to").alias("id"))
            scores = sent.groupBy("id").agg(
                (F.coalesce(F.sum(F.col("score") * F.col("share")), F.lit(0.0)) + 1).alias("score"),
                F.max(F.when(F.col("share").isNull(), F.col("score"))).alias("last"))
        scores = scores.checkpoint()
        change, before, total, number = scores.agg(
            F.max(F.abs(F.col("score") - F.col("last")) / F.col("score")), F.sum("last"), F.sum("score"),
            F.count(F.lit(1))).first()
        if not change or change <= tolerance * (1 - damping):
            return accounts.join(scores, "id").select("account", (F.col("score") / F.lit(total)).alias("score"))
        scores = scores.withColumn("score", F.col("score") * F.lit(number / (number + before - total)))
