"""Who followed whom when: follow intervals, and reach at given instants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.operators.asof import counts_as_of
from streamtally.operators.graph import WORD_BITS, count_bits, hub_bits
from streamtally.operators.skew import salted_join

PAIR = ["follower", "tweeter"]
# Hubs set apart where past audiences are counted: each set of them that requests list is counted over time.
HUBS = 6
HOUR = 3_600_000_000  # microseconds


def follow_intervals(follows: DataFrame, unfollows: DataFrame) -> DataFrame:
    """``(follower, tweeter, since, until)``: the spans in which each pair was followed.

    A span holds its start and not its end; ``until`` is null while it lasts.
    At equal instants an unfollow comes after the follow, which leaves no span.
    Repeated rows and repeated follows within a span change nothing. Only the
    events of one pair are ever sorted together.
    """
    events = (follows.select(*PAIR, F.col("followed_at").alias("since"), F.lit(0).alias("_off"))
              .unionByName(unfollows.select(*PAIR, F.col("unfollowed_at").alias("since"), F.lit(1).alias("_off")))
              .groupBy(*PAIR, "since").agg(F.max("_off").alias("_off")))
    story = Window.partitionBy(*PAIR).orderBy("since")
    turns = events.withColumn("_before", F.lag("_off", 1, 1).over(story)).filter("_off <> _before")
    return (turns.withColumn("until", F.lead("since").over(story)).filter("_off = 0")
            .select(*PAIR, "since", "until"))


def hub_spans(intervals: DataFrame, hub: Column) -> DataFrame:
    """``(follower, _now, _from, _to)``: which hubs an account followed when, from the first instant to the last.

    ``_now`` is the set of hubs as bits; accounts that never followed one are absent.
    """
    big = intervals.withColumn("_hub", hub).filter("_hub > 0")
    turns = (big.select("follower", F.col("since").alias("_from"), "_hub")
             .union(big.filter("until is not null").select("follower", "until", -F.col("_hub")))
             .union(big.select("follower", F.lit("0001-01-01").cast("timestamp"), F.lit(0)).distinct())
             .groupBy("follower", "_from").agg(F.sum("_hub").alias("_turn")))
    story = Window.partitionBy("follower").orderBy("_from")
    return turns.select("follower", F.sum("_turn").over(story).alias("_now"), "_from", F.lead("_from").over(story).alias("_to"))


def hub_audiences_at(asked: DataFrame, spans: DataFrame, out: str) -> DataFrame:
    """``(_hubs, t, out)``: the accounts that follow any of a set of hubs at an instant, for each ``(_hubs, t)`` asked.

    Accounts are counted together by the hubs they follow; what came before
    the first instant asked for counts as of that instant.
    """
    first = F.lit(asked.agg(F.min("t")).first()[0])
    at = lambda c: F.greatest(F.unix_micros(c), first).alias("t")
    steps = (spans.select("_now", at("_from"), F.lit(1).alias("n"))
             .union(spans.filter("_to is not null").select("_now", at("_to"), F.lit(-1)))
             .filter("_now > 0").groupBy("_now", "t").agg(F.sum("n").alias("n")).filter("n <> 0"))
    events = (steps.join(F.broadcast(asked.select("_hubs").distinct()), F.col("_now").bitwiseAND(F.col("_hubs")) != 0)
              .select("_hubs", "t", "n"))
    return counts_as_of(events, asked, "_hubs", HOUR, out)


def reach_at(asked: DataFrame, intervals: DataFrame, out: str = "reach") -> DataFrame:
    """The number of distinct accounts that follow any listed tweeter at each row's instant.

    ``asked`` has ``(request_id, url, at, tweeters)``, with unique request ids
    and the tweeters that the URL has. The followers of hubs, which many
    requests list and many accounts follow, are counted over time and not
    listed per request. To them come the followers of the other tweeters, while
    they follow none of the request's hubs. For these, 64 requests, sorted by
    URL, share one word of bits: a tweeter's row says which of them list it,
    each follow span keeps the bits of the instants it covers, and OR-ing the
    words per follower counts everyone once. A span that covers all 64
    instants, as most do, costs a few comparisons. Requests that reach nobody
    are absent.
    """
    intervals = intervals.checkpoint()
    posters = asked.select("request_id", F.explode("tweeters").alias("tweeter")).filter("tweeter is not null")
    hub = hub_bits(posters, intervals, "tweeter", HUBS)
    hubs = posters.groupBy("request_id").agg(F.bit_or(hub).cast("bigint").alias("_hubs"))
    numbered = (asked.join(hubs, "request_id").orderBy("url", "at").withColumn("_kid", F.monotonically_increasing_id())
                .withColumn("_chunk", F.shiftright("_kid", WORD_BITS.bit_length() - 1))
                .withColumn("_bits", F.call_function("shiftleft", F.lit(1).cast("bigint"),
                                                     (F.col("_kid") % WORD_BITS).cast("int"))).checkpoint())
    spans = hub_spans(intervals, hub).checkpoint()
    points = numbered.filter("_hubs > 0").select("request_id", "_hubs", F.unix_micros("at").alias("t"))
    by_hubs = points.join(hub_audiences_at(points, spans, out), ["_hubs", "t"]).select("request_id", out)

    instants = numbered.groupBy("_chunk").agg(
        F.min("at").alias("_first"), F.max("at").alias("_last"), F.bit_or("_hubs").alias("_any"),
        F.collect_list(F.struct("at", "_bits", "_hubs")).alias("_instants"))
    listed = (numbered.select("_chunk", "_bits", F.explode("tweeters").alias("tweeter")).filter("tweeter is not null")
              .filter(hub == 0).groupBy("tweeter", "_chunk").agg(F.bit_or("_bits").alias("_bits")).join(instants, "_chunk"))
    others = (intervals.filter(hub == 0).join(spans, "follower", "left")
              .filter("_from is null or ((until is null or _from < until) and (_to is null or _to > since))")
              .select("follower", "tweeter", F.greatest("since", "_from").alias("since"), F.least("until", "_to").alias("until"),
                      F.coalesce("_now", F.lit(0).cast("bigint")).alias("_now")))
    met = salted_join(listed, others, "tweeter", left_spread="_chunk", right_spread="follower")
    covered = F.aggregate("_instants", F.lit(0).cast("bigint"), lambda bits, x: F.when(
        (x["at"] >= F.col("since")) & (F.col("until").isNull() | (x["at"] < F.col("until")))
        & (x["_hubs"].bitwiseAND(F.col("_now")) == 0), bits.bitwiseOR(x["_bits"])).otherwise(bits))
    always = ((F.col("since") <= F.col("_first")) & (F.col("until").isNull() | (F.col("until") > F.col("_last")))
              & (F.col("_any").bitwiseAND(F.col("_now")) == 0))
    active = F.when(always, F.col("_bits")).otherwise(F.col("_bits").bitwiseAND(covered))
    reached = (met.filter((F.col("since") <= F.col("_last")) & (F.col("until").isNull() | (F.col("until") > F.col("_first"))))
               .select(F.col("follower").alias("_node"), "_chunk", active.alias("_bits")).filter("_bits <> 0")
               .groupBy("_node", "_chunk").agg(F.bit_or("_bits").alias("_bits")))
    by_others = count_bits(reached, out).join(numbered.select("_kid", "request_id"), "_kid").select("request_id", out)
    return by_hubs.union(by_others).groupBy("request_id").agg(F.sum(out).alias(out)).filter(F.col(out) > 0)
