"""Suggestions: the targets that most of one's contacts lead to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.operators.graph import hub_bits
from streamtally.operators.skew import rows_per_key, salted_join
from streamtally.session import ensure_checkpoint_dir


def numbered(df: DataFrame, name: str, order: list[Column | str]) -> DataFrame:
    """``(name, id)``: the distinct rows of ``df`` numbered in ``order``, checkpointed so the ids never change."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.orderBy(*order).select(name, F.monotonically_increasing_id().alias("id")).checkpoint()


def hub_suggestions(follows: DataFrame, led: DataFrame, known: DataFrame, top: int) -> DataFrame:
    """``(a, c, hubs)``: for each a the first c that its hubs lead to, enough for ``top`` of them to be new.

    ``follows`` has the set of hubs of each a and ``led`` the set of hubs that
    lead to each c, as bits. Accounts with the same hubs share one list. An
    account takes ``top`` places of it and one more for each c it knows, so
    all accounts together take no more than there are accounts and known pairs.
    """
    depths = (follows.filter("follows > 0").join(known.groupBy("a").agg(F.count(F.lit(1)).alias("n")), "a", "left")
              .select("a", "follows", (F.coalesce("n", F.lit(0)) + top).cast("int").alias("depth")))
    nth = F.row_number().over(Window.partitionBy("led").orderBy("c"))
    shared = F.col("follows").bitwiseAND(F.col("led"))
    deepest = depths.groupBy("follows").agg(F.max("depth").alias("deepest"))
    place = F.row_number().over(Window.partitionBy("follows").orderBy(F.desc("hubs"), "c"))
    lists = (led.filter("led > 0").withColumn("nth", nth).join(F.broadcast(deepest), (shared != 0) & (F.col("nth") <= F.col("deepest")))
             .select("follows", "c", F.bit_count(shared).alias("hubs")).withColumn("place", place))
    return (depths.select("a", "follows", F.explode(F.sequence(F.lit(1), "depth")).alias("place"))
            .join(lists, ["follows", "place"]).select("a", "c", "hubs"))


def best_by_contacts(contacts: DataFrame, leads: DataFrame, known: DataFrame, top: int) -> DataFrame:
    """``(a, rank, c, via)``: for each a the ``top`` new c that most of its contacts lead to, ties by c.

    ``contacts`` holds distinct pairs (a, b), ``leads`` distinct pairs (b, c)
    and ``known`` the pairs (a, c) that are not to be suggested, all of them
    numbers. Paths over hubs, which many share and which lead to many, are not
    listed: the sets of hubs of a and c tell their number. A c that only hubs
    lead to can only be among the best if it is among the first of all c by
    hubs alone (``hub_suggestions``). All other paths are dealt over tasks and
    counted there before they are shuffled. Known pairs take part in the same
    count, which marks them, and every task keeps its first ``top`` per a.
    """
    hub = hub_bits(contacts, leads, "b")
    follows = contacts.groupBy("a").agg(F.bit_or(hub).alias("follows"))
    led = leads.groupBy("c").agg(F.bit_or(hub).alias("led"))
    near, far = contacts.filter(hub == 0), leads.filter(hub == 0)
    paths = salted_join(near.join(follows, "a"), far.join(led, "c"), "b", left_spread="a", right_spread="c",
                        rows_per_task=5_000_000, left_rows=rows_per_key(near, "b"), right_rows=rows_per_key(far, "b"))
    hubs = F.bit_count(F.col("follows").bitwiseAND(F.col("led")))
    counted = (paths.select("a", "c", F.lit(1).alias("step"), hubs.alias("hubs"))
               .union(hub_suggestions(follows, led, known, top).select("a", "c", F.lit(0), "hubs"))
               .union(known.select("a", "c", F.lit(None).cast("int"), F.lit(0)))
               .groupBy("a", "c").agg((F.sum("step") + F.max("hubs")).alias("via"),
                                      F.count("step").alias("steps"), F.count(F.lit(1)).alias("rows"))
               .filter("steps = rows"))
    best = Window.partitionBy("a").orderBy(F.desc("via"), "c")
    return (counted.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= top)
            .select("a", "rank", "c", "via"))


def _ids(names: DataFrame, name: str, number: str) -> DataFrame:
    return names.select(F.col(names.columns[0]).alias(name), F.col("id").alias(number))


def _accounts(links: DataFrame) -> DataFrame:
    return numbered(links.select(F.col("follower").alias("name")).union(links.select("tweeter")).distinct(), "name", ["name"])


def suggest_follows(links: DataFrame, top: int) -> DataFrame:
    """``(follower, rank, suggested, via)``: accounts that most of one's followed accounts follow.

    ``links`` holds distinct (follower, tweeter) pairs without self-follows.
    Accounts become numbers in the order of their names, so paths are two
    numbers wide and ties need no names.
    """
    names = _accounts(links)
    pairs = (links.join(_ids(names, "follower", "a"), "follower").join(_ids(names, "tweeter", "b"), "tweeter")
             .select("a", "b").checkpoint())
    known = pairs.select("a", F.col("b").alias("c")).union(names.select("id", "id"))
    best = best_by_contacts(pairs, pairs.select(F.col("a").alias("b"), F.col("b").alias("c")), known, top)
    return (best.join(_ids(names, "follower", "a"), "a").join(_ids(names, "suggested", "c"), "c")
            .select("follower", "rank", "suggested", "via"))


def suggest_urls(links: DataFrame, posts: DataFrame, urls: DataFrame, top: int) -> DataFrame:
    """``(follower, rank, url, via)``: URLs posted by most of one's followed accounts, the newest first among equals.

    ``links`` holds distinct (follower, tweeter) pairs, ``posts`` distinct
    (url, tweeter) pairs and ``urls`` each ``url`` with its ``updated_at``.
    What an account posted itself is not suggested to it.
    """
    names = _accounts(links.union(posts.select(F.col("tweeter").alias("follower"), "tweeter")))
    order = numbered(urls, "url", [F.desc("updated_at"), "url"])
    pairs = (links.join(_ids(names, "follower", "a"), "follower").join(_ids(names, "tweeter", "b"), "tweeter")
             .select("a", "b").checkpoint())
    posted = posts.join(_ids(names, "tweeter", "b"), "tweeter").join(_ids(order, "url", "c"), "url").select("b", "c").checkpoint()
    # Own posts only matter to accounts that follow anyone.
    known = posted.select(F.col("b").alias("a"), "c")
    best = best_by_contacts(pairs, posted, known, top)
    return (best.join(_ids(names, "follower", "a"), "a").join(_ids(order, "url", "c"), "c")
            .select("follower", "rank", "url", "via"))
