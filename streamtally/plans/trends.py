"""The feed hour by hour: words on the rise, and how well each source delivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.text import DUCKDB_TOKENS
from streamtally.operators.quantiles import exact_quantiles
from streamtally.operators.rows import split_words
from streamtally.plans.asof import ARRIVAL_EPOCH_MICROS, arrival_ms
from streamtally.sources.tables import read_table

HOUR_MICROS = 3_600_000_000


def rising_words(feed: DataFrame, top: int) -> DataFrame:
    """``(hour, rank, word, count, rise)``: per hour of ``emitted_at``, the words whose share rose most.

    Each count of a word also stands in for "the hour before" in the next
    hour, so one grouping brings both together without a join. Shares are
    compared as integers: within an hour all have the same denominator.
    """
    hours = feed.select(F.floor(F.unix_micros("emitted_at") / HOUR_MICROS).alias("hour"), "sentence").filter("hour is not null")
    counts = split_words(hours, "sentence", keep=["hour"]).groupBy("hour", "word").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("bigint")
    moves = (counts.select("hour", "word", F.col("n").alias("now"), none.alias("before"))
             .union(counts.select(F.col("hour") + 1, "word", none, "n"))
             .groupBy("hour", "word").agg(F.sum("now").alias("now"), F.sum("before").alias("before")))
    totals = counts.groupBy("hour").agg(F.sum("n").alias("all_now"))
    earlier = totals.select((F.col("hour") + 1).alias("hour"), F.col("all_now").alias("all_before"))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    shares = (moves.filter("now > 0").join(totals.join(earlier, "hour", "left").fillna(1, ["all_before"]), "hour")
              .withColumn("_rise", wide("now") * wide("all_before") - wide("before") * wide("all_now")).filter("_rise > 0"))
    order = Window.partitionBy("hour").orderBy(F.desc("_rise"), "word")
    return (shares.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select(F.timestamp_micros(F.col("hour") * HOUR_MICROS).alias("hour"), F.col("rank").cast("int"), "word",
                    F.col("now").alias("count"),
                    (F.col("now") / F.col("all_now") - F.col("before") / F.col("all_before")).alias("rise")))


def trending_words(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """For every hour, the ``top`` words whose share of the feed rose most against the hour before."""
    return rising_words(read_table(spark, data_dir, "sentence_feed"), top)


def delivery_by_hour(feed: DataFrame) -> DataFrame:
    """``(source, hour, messages, copies, lag_median, lag_p99)`` per source and hour of arrival.

    A lag is the time from a message's emission to its arrival in microseconds.
    """
    arrived = arrival_ms() * 1000 + ARRIVAL_EPOCH_MICROS
    messages = (feed.groupBy("msg_id", "source", "emitted_at").agg((F.count(F.lit(1)) - 1).alias("copies"))
                .select("source", F.floor(arrived / HOUR_MICROS).alias("hour"), "copies",
                        (arrived - F.unix_micros("emitted_at")).alias("lag")))
    keys = ["source", "hour"]
    totals = messages.groupBy(*keys).agg(F.count(F.lit(1)).alias("messages"), F.sum("copies").alias("copies"))
    lags = exact_quantiles(messages, keys, "lag", {"lag_median": 0.5, "lag_p99": 0.99}, width=1_000_000)
    return totals.join(lags, keys, "left").select("source", F.timestamp_micros(F.col("hour") * HOUR_MICROS).alias("hour"),
                                                  "messages", "copies", "lag_median", "lag_p99")


def feed_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, repeated deliveries and lags of every source and hour, to find failing sources."""
    return delivery_by_hour(read_table(spark, data_dir, "sentence_feed"))


FEED_DELIVERY_SQL = f"""
SELECT source, make_timestamp((hour * {HOUR_MICROS})::BIGINT) AS hour, count(*)::BIGINT AS messages, sum(n - 1)::BIGINT AS copies,
       quantile_disc(lag, 0.5)::BIGINT AS lag_median, quantile_disc(lag, 0.99)::BIGINT AS lag_p99
FROM (SELECT source, arrived // {HOUR_MICROS} AS hour, arrived - epoch_us(emitted_at) AS lag, n
      FROM (SELECT source, emitted_at, (msg_id >> 22) * 1000 + {ARRIVAL_EPOCH_MICROS} AS arrived, count(*) AS n
            FROM sentence_feed GROUP BY msg_id, source, emitted_at))
GROUP BY source, hour
"""

TRENDING_WORDS_SQL = f"""
WITH n AS (SELECT hour, word, count(*) AS n
           FROM (SELECT epoch_us(emitted_at) // {HOUR_MICROS} AS hour, unnest({DUCKDB_TOKENS.format(s='sentence')}) AS word
                 FROM sentence_feed WHERE emitted_at IS NOT NULL) GROUP BY ALL),
t AS (SELECT hour, sum(n)::HUGEINT AS t FROM n GROUP BY hour),
s AS (SELECT n.hour, n.word, n.n, coalesce(p.n, 0) AS b, t.t, coalesce(q.t, 1) AS u
      FROM n JOIN t ON t.hour = n.hour LEFT JOIN t q ON q.hour = n.hour - 1
      LEFT JOIN n p ON p.hour = n.hour - 1 AND p.word = n.word)
SELECT make_timestamp((hour * {HOUR_MICROS})::BIGINT) AS hour, rank::INT AS rank, word, n::BIGINT AS count,
       n::DOUBLE / t::DOUBLE - b::DOUBLE / u::DOUBLE AS rise
FROM (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY n * u - b * t DESC, word) AS rank FROM s WHERE n * u > b * t)
WHERE rank <= 20
"""
