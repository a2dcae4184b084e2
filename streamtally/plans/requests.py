"""Remote calls answered as tables: word sums, reach, and the dispatcher.

A call is a row of ``rpc_requests``. Known methods are exactly ``words`` and
``reach``; rows that share a ``request_id`` are copies of one call and get
one reply. Each request is answered on its own: grouping always carries
``request_id``, so equal arguments never merge two requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import DUCKDB_TOKENS, numbered_line
from streamtally.operators.aggregates import sum_per_key
from streamtally.operators.lookups import answer_requests, known_method, lookup_static, select_requests
from streamtally.operators.rows import filter_not_null, project_fields, split_words
from streamtally.plans.reach import reach_of_requests
from streamtally.plans.words import word_counts
from streamtally.session import run_folder
from streamtally.sources.sinks import child, save_and_reload, write_lines, write_table
from streamtally.sources.tables import read_table

METHODS = ("words", "reach")
# Prefixes of the printed reply lines, by method: the reply line is prefix || result.
LINE_PREFIX = {"words": "DRPC RESULT: ", "reach": "REACH: "}


def word_sums(requests: DataFrame, counts: DataFrame, out: str = "sum") -> DataFrame:
    """(request_id, sum of its tokens' counts), one row per request, 0 on misses.

    Repeated tokens of one request are collapsed to (token, times) before the
    join, so a 200-word request of one frequent word joins once.
    """
    toks = split_words(requests, "args", keep=["request_id"])
    per = toks.groupBy("request_id", "word").agg(F.count(F.lit(1)).alias("_times"))
    hits = filter_not_null(lookup_static(per, counts, "word"), ["count"])
    found = project_fields(hits, ["request_id"], {out: F.col("_times") * F.col("count")})
    return answer_requests(requests, sum_per_key(found, ["request_id"], out, out), out)


def word_sum_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer each 'words' call with the sum of its words' counts; written as a table."""
    feed = read_table(spark, data_dir, "sentence_feed")
    requests = select_requests(read_table(spark, data_dir, "rpc_requests"), "words")
    replies = word_sums(requests, word_counts(feed))
    out_dir = out_dir or run_folder(spark, "word_sum_requests")
    return save_and_reload(spark, replies, child(out_dir, "replies"), sort_by=["request_id"])


def request_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token of each 'words' call with its count, null when unknown."""
    feed = read_table(spark, data_dir, "sentence_feed")
    requests = select_requests(read_table(spark, data_dir, "rpc_requests"), "words")
    toks = split_words(requests, "args", keep=["request_id"], pos="pos")
    return toks.join(word_counts(feed), "word", "left").select(
        "request_id", F.col("pos").cast("int"), "word", "count")


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls whose method is not a known function (null included), one per request_id."""
    calls = read_table(spark, data_dir, "rpc_requests")
    return (calls.filter(~F.coalesce(known_method(METHODS), F.lit(False)))
            .select("request_id", "method", "args").distinct())


def dispatch(calls: DataFrame, feed: DataFrame, lists: DataFrame, edges: DataFrame) -> DataFrame:
    """(request_id, method, result, line) for every valid call."""
    words = select_requests(calls, "words")
    reach = select_requests(calls, "reach")
    counts = word_counts(feed)
    word_replies = word_sums(words, counts, out="result").withColumn(
        "method", F.lit("words"))
    reach_replies = reach_of_requests(reach, lists, edges, out="result").withColumn(
        "method", F.lit("reach"))
    replies = word_replies.unionByName(reach_replies)
    line = F.when(F.col("method") == "words", numbered_line(LINE_PREFIX["words"], "result")) \
        .otherwise(numbered_line(LINE_PREFIX["reach"], "result"))
    return replies.select("request_id", "method", "result", line.alias("line"))


def rpc_dispatch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate all calls, quarantine unknown methods, answer each valid call once.

    Writes the replies as a table and as text lines, and the rejected calls
    to a quarantine folder; returns the stored replies.
    """
    calls = read_table(spark, data_dir, "rpc_requests")
    feed = read_table(spark, data_dir, "sentence_feed")
    lists = read_table(spark, data_dir, "url_tweeters").select("url", "tweeters")
    edges = read_table(spark, data_dir, "follow_edges").select("tweeter", "follower")
    out_dir = out_dir or run_folder(spark, "rpc_dispatch")
    write_table(rejected_requests(spark, data_dir), child(out_dir, "quarantine"))
    replies = save_and_reload(spark, dispatch(calls, feed, lists, edges),
                              child(out_dir, "replies"), sort_by=["request_id"])
    write_lines(replies, "line", child(out_dir, "lines"))
    return replies


_REQ = """(SELECT DISTINCT request_id, args FROM rpc_requests WHERE method = '{m}')"""
_COUNTS = f"""(SELECT word, count(*) AS count FROM
  (SELECT unnest({DUCKDB_TOKENS.format(s='sentence')}) AS word FROM sentence_feed) GROUP BY word)"""

WORD_SUM_REQUESTS_SQL = f"""
SELECT r.request_id, coalesce(s.sum, 0)::BIGINT AS sum
FROM {_REQ.format(m='words')} r
LEFT JOIN (SELECT t.request_id, sum(c.count) AS sum
           FROM (SELECT request_id, unnest({DUCKDB_TOKENS.format(s='args')}) AS word
                 FROM {_REQ.format(m='words')}) t
           JOIN {_COUNTS} c ON c.word = t.word GROUP BY t.request_id) s
ON s.request_id = r.request_id
"""

REQUEST_WORD_COUNTS_SQL = f"""
SELECT t.request_id, t.pos, t.word, c.count::BIGINT AS count
FROM (SELECT request_id, (generate_subscripts(tk, 1) - 1)::INT AS pos, unnest(tk) AS word
      FROM (SELECT request_id, {DUCKDB_TOKENS.format(s='args')} AS tk
            FROM {_REQ.format(m='words')} WHERE args IS NOT NULL)) t
LEFT JOIN {_COUNTS} c ON c.word = t.word
"""

REJECTED_REQUESTS_SQL = """
SELECT DISTINCT request_id, method, args FROM rpc_requests
WHERE method IS NULL OR method NOT IN ('words', 'reach')
"""

_REACH_COUNTS = """(SELECT url, count(*) AS reach FROM (SELECT DISTINCT u.url, e.follower
  FROM (SELECT url, unnest(tweeters) AS tweeter FROM url_tweeters) u
  JOIN follow_edges e ON e.tweeter = u.tweeter) GROUP BY url)"""

RPC_DISPATCH_SQL = f"""
SELECT request_id, 'words' AS method, sum AS result, 'DRPC RESULT: ' || sum AS line
FROM ({WORD_SUM_REQUESTS_SQL})
UNION ALL
SELECT r.request_id, 'reach', coalesce(a.reach, 0)::BIGINT,
       'REACH: ' || coalesce(a.reach, 0)::BIGINT
FROM {_REQ.format(m='reach')} r LEFT JOIN {_REACH_COUNTS} a ON a.url = r.args
"""
