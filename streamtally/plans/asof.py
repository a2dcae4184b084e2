"""Word sums answered against the feed as it stood when each call arrived.

A feed row arrived ``msg_id >> 22`` milliseconds after 2026-01-01T00:00:00Z.
A call counts only the rows that had arrived by its ``requested_at``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import DUCKDB_TOKENS
from streamtally.operators.asof import counts_as_of
from streamtally.operators.lookups import answer_requests, select_requests
from streamtally.operators.rows import split_words
from streamtally.sources.tables import read_table

# Arrival instants are counted in milliseconds from this instant (UTC).
ARRIVAL_EPOCH = "2026-01-01 00:00:00"
ARRIVAL_EPOCH_MICROS = 1_767_225_600_000_000
# Feed rows whose words one task counts, so that its memory stays the same however long the feed is.
ROWS_PER_TASK = 50_000


def arrival_ms(msg_id: str = "msg_id"):
    """Milliseconds after the arrival epoch encoded in an id."""
    return F.shiftright(F.col(msg_id), 22)


def instant_ms(ts: str):
    """Milliseconds from the arrival epoch to a timestamp, rounded down."""
    return F.floor((F.unix_micros(F.col(ts)) - ARRIVAL_EPOCH_MICROS) / 1000).cast("bigint")


def word_sums_as_of(requests: DataFrame, feed: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """(request_id, sum) with each token counted over rows arrived by the call."""
    asked = split_words(requests.withColumn("t", instant_ms("requested_at")), "args",
                        keep=["request_id", "t"])
    tokens = split_words(feed.withColumn("t", arrival_ms()), "sentence", keep=["t"])
    events = tokens.withColumn("n", F.lit(1).cast("bigint"))
    # Counting the stored feed reads only the files' footers.
    tasks = max(int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(feed.count() / ROWS_PER_TASK))
    counts = counts_as_of(events, asked.select("word", "t"), "word", bucket_ms, partitions=tasks)
    sums = (asked.join(counts, ["word", "t"])
            .groupBy("request_id").agg(F.sum("count").cast("bigint").alias("sum")))
    return answer_requests(requests, sums, "sum")


def word_sum_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each 'words' call against the feed rows that had arrived by then."""
    feed = read_table(spark, data_dir, "sentence_feed").select("msg_id", "sentence")
    requests = select_requests(read_table(spark, data_dir, "rpc_requests"), "words",
                               ["request_id", "args", "requested_at"])
    return word_sums_as_of(requests, feed)


WORD_SUM_AS_OF_REQUEST_SQL = f"""
WITH req AS (SELECT DISTINCT request_id, args, requested_at FROM rpc_requests WHERE method = 'words'),
rt AS (SELECT request_id, unnest({DUCKDB_TOKENS.format(s='args')}) AS word,
              (epoch_us(requested_at) - epoch_us(TIMESTAMPTZ '{ARRIVAL_EPOCH}+00')) // 1000 AS t
       FROM req),
ft AS (SELECT unnest({DUCKDB_TOKENS.format(s='sentence')}) AS word, msg_id >> 22 AS t FROM sentence_feed)
SELECT r.request_id, coalesce(s.sum, 0)::BIGINT AS sum
FROM req r LEFT JOIN (SELECT rt.request_id, count(*) AS sum FROM rt
                      JOIN ft ON ft.word = rt.word AND ft.t <= rt.t GROUP BY rt.request_id) s
ON s.request_id = r.request_id
"""
