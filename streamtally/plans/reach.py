"""URL reach: distinct accounts following anyone who posted a URL.

Posters of a URL are the non-null elements of its stored ``tweeters`` list;
its audience is every ``follower`` of a ``follow_edges`` row whose
``tweeter`` is a poster. Handles are exact strings. Reach is computed once
per distinct URL and then joined to the requests, so a URL asked for by many
requests is expanded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.aggregates import count_distinct_by_key, top_n
from streamtally.operators.graph import (audience_from_lists, distinct_posters, path_counts, poster_occurrences,
                                         reach_from_lists, two_hop)
from streamtally.operators.lookups import answer_requests, keyed_lists, lookup_static, select_requests
from streamtally.operators.rows import expand_list
from streamtally.operators.skew import salted_join
from streamtally.operators.udfs import combine_by_key
from streamtally.session import run_folder
from streamtally.sources.sinks import child, save_and_reload
from streamtally.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "url_tweeters").select("url", "tweeters"),
            read_table(spark, data_dir, "follow_edges").select("tweeter", "follower"))


def requested_lists(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """The stored lists of the distinct URLs that requests ask for."""
    wanted = requests.select(F.col("args").alias("url")).distinct()
    return lists.join(wanted, "url", "left_semi")


def reach_of_requests(requests: DataFrame, lists: DataFrame, edges: DataFrame,
                      out: str = "reach") -> DataFrame:
    """(request_id, reach) for each request; 0 on any miss."""
    return look_up_reach(requests, reach_from_lists(requested_lists(requests, lists), edges, out=out), out)


def look_up_reach(requests: DataFrame, per_url: DataFrame, out: str = "reach") -> DataFrame:
    """(request_id, reach) for each request from ``per_url``, the reach of each URL; 0 on any miss."""
    joined = requests.join(per_url, requests["args"] == per_url["url"], "left")
    return answer_requests(requests, joined.select("request_id", out), out)


def reach_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer each 'reach' call and write one reply per request."""
    lists, edges = _tables(spark, data_dir)
    requests = select_requests(read_table(spark, data_dir, "rpc_requests"), "reach")
    replies = reach_of_requests(requests, lists, edges)
    out_dir = out_dir or run_folder(spark, "reach_requests")
    return save_and_reload(spark, replies, child(out_dir, "replies"), sort_by=["request_id"])


def reach_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calling client: reach calls made, their total and largest reach.

    Shows which clients drive the expensive calls (hub URLs); each call is
    answered once, as in ``reach_requests``.
    """
    lists, edges = _tables(spark, data_dir)
    calls = read_table(spark, data_dir, "rpc_requests")
    requests = select_requests(calls, "reach", ["request_id", "args", "client"])
    replies = reach_of_requests(requests.select("request_id", "args"), lists, edges)
    per_call = requests.select("request_id", "client").join(replies, "request_id")
    return per_call.groupBy("client").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("reach").cast("bigint").alias("total_reach"),
        F.max("reach").cast("bigint").alias("max_reach"))


def lookup_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reach request with the stored list of its URL, null on a miss."""
    lists, _ = _tables(spark, data_dir)
    requests = select_requests(read_table(spark, data_dir, "rpc_requests"), "reach")
    return lookup_static(requests, lists, "args", "url", keep=["request_id", "args", "tweeters"])


def reach_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two-hop path (request_id, tweeter, follower) of each reach request.

    Paths are expanded once per distinct URL and element, with the number of
    times the element occurs in the list, then fanned out to the requests.
    """
    lists, edges = _tables(spark, data_dir)
    requests = select_requests(read_table(spark, data_dir, "rpc_requests"), "reach")
    occ = poster_occurrences(requested_lists(requests, lists))
    paths = two_hop(occ, edges)
    # A URL repeats all its paths for each request: its share is known from the
    # posters' follower counts before any path is listed.
    asked = requests.select("request_id", F.col("args").alias("url"))
    per_request = salted_join(asked, paths, "url", left_spread="request_id",
                              right_spread="follower", right_rows=path_counts(occ, edges))
    return per_request.select(
        "request_id", "tweeter", "follower",
        F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int"))).alias("_copy")
    ).drop("_copy")


def reach_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, follower, one = 1) for each distinct follower in a request's audience."""
    lists, edges = _tables(spark, data_dir)
    requests = select_requests(read_table(spark, data_dir, "rpc_requests"), "reach")
    wanted = requested_lists(requests, lists)
    aud = audience_from_lists(wanted, edges)
    asked = requests.select("request_id", F.col("args").alias("url"))
    joined = salted_join(asked, aud, "url", left_spread="request_id", right_spread="follower",
                         right_rows=path_counts(distinct_posters(wanted), edges))  # at least the audience
    return joined.select("request_id", "follower", F.lit(1).alias("one"))


def reach_of_all_urls(lists: DataFrame, edges: DataFrame) -> DataFrame:
    """(url, reach) for every stored URL, 0 for URLs without an audience."""
    per_url = reach_from_lists(lists, edges)
    return (lists.select("url").join(per_url, "url", "left")
            .withColumn("reach", F.coalesce("reach", F.lit(0)).cast("bigint")))


def reach_all_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reach of every stored URL in one pass."""
    return reach_of_all_urls(*_tables(spark, data_dir))


def top_reach_urls(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` URLs with the largest reach, ties by URL."""
    ranked = top_n(reach_of_all_urls(*_tables(spark, data_dir)), n,
                   [F.desc("reach"), F.asc("url")])
    return ranked.select("rank", "url", "reach")


def reach_k_hops(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per reach request, distinct accounts within ``k`` follower hops of the posters."""
    lists, edges = _tables(spark, data_dir)
    requests = select_requests(read_table(spark, data_dir, "rpc_requests"), "reach")
    per_url = reach_from_lists(requested_lists(requests, lists), edges, hops=k, out="reach_k")
    joined = requests.join(per_url, requests["args"] == per_url["url"], "left")
    return answer_requests(requests, joined.select("request_id", "reach_k"), "reach_k")


def expand_tweeter_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (url, tweeter) row per element of each stored list, nulls included."""
    lists, _ = _tables(spark, data_dir)
    return expand_list(lists, "tweeters", "tweeter", keep=["url"])


def url_poster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null posters per stored URL; computed inside each row."""
    lists, _ = _tables(spark, data_dir)
    cleaned = F.array_distinct(F.filter(F.col("tweeters"), lambda x: x.isNotNull()))
    return lists.select("url", F.coalesce(F.size(cleaned), F.lit(0)).cast("bigint").alias("posters"))


def follower_counts_of(edges: DataFrame) -> DataFrame:
    return count_distinct_by_key(edges, ["tweeter"], "follower", out="followers")


def follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct followers of every followed account."""
    return follower_counts_of(_tables(spark, data_dir)[1])


def top_followed_tweeters(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` accounts with the most distinct followers, ties by handle."""
    ranked = top_n(follower_counts_of(_tables(spark, data_dir)[1]), n,
                   [F.desc("followers"), F.asc("tweeter")])
    return ranked.select("rank", "tweeter", "followers")


def follower_lists(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The lookup table account -> sorted list of its followers (repeats kept), stored."""
    _, edges = _tables(spark, data_dir)
    table = keyed_lists(edges, "tweeter", "follower", out="followers", size="n")
    out_dir = out_dir or run_folder(spark, "follower_lists")
    return save_and_reload(spark, table, child(out_dir, "follower_lists"), sort_by=["tweeter"])


def user_one_combiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct follower, folded by the user combiner that always gives 1."""
    _, edges = _tables(spark, data_dir)
    return combine_by_key(edges, ["follower"], None,
                          init=lambda _: 1, combine=lambda a, b: 1, zero=lambda: 1,
                          result_type="int", out="one")


_REQ = """(SELECT DISTINCT request_id, args FROM rpc_requests WHERE method = '{m}')"""
_AUDIENCE = """
SELECT DISTINCT u.url, e.follower
FROM (SELECT url, unnest(tweeters) AS tweeter FROM url_tweeters) u
JOIN follow_edges e ON e.tweeter = u.tweeter
"""

REACH_REQUESTS_SQL = f"""
SELECT r.request_id, coalesce(a.reach, 0)::BIGINT AS reach
FROM {_REQ.format(m='reach')} r
LEFT JOIN (SELECT url, count(*) AS reach FROM ({_AUDIENCE}) GROUP BY url) a ON a.url = r.args
"""

REACH_BY_CLIENT_SQL = f"""
SELECT c.client, count(*)::BIGINT AS calls, sum(r.reach)::BIGINT AS total_reach,
       max(r.reach)::BIGINT AS max_reach
FROM (SELECT DISTINCT request_id, client FROM rpc_requests WHERE method = 'reach') c
JOIN ({REACH_REQUESTS_SQL}) r ON r.request_id = c.request_id
GROUP BY c.client
"""

LOOKUP_REQUEST_URLS_SQL = f"""
SELECT r.request_id, r.args, u.tweeters
FROM {_REQ.format(m='reach')} r LEFT JOIN url_tweeters u ON u.url = r.args
"""

REACH_PATHS_SQL = f"""
SELECT r.request_id, u.tweeter, e.follower
FROM {_REQ.format(m='reach')} r
JOIN (SELECT url, unnest(tweeters) AS tweeter FROM url_tweeters) u ON u.url = r.args
JOIN follow_edges e ON e.tweeter = u.tweeter
"""

REACH_FOLLOWERS_SQL = f"""
SELECT r.request_id, a.follower, 1 AS one
FROM {_REQ.format(m='reach')} r JOIN ({_AUDIENCE}) a ON a.url = r.args
"""

REACH_ALL_URLS_SQL = f"""
SELECT u.url, coalesce(a.reach, 0)::BIGINT AS reach
FROM url_tweeters u
LEFT JOIN (SELECT url, count(*) AS reach FROM ({_AUDIENCE}) GROUP BY url) a ON a.url = u.url
"""

TOP_REACH_URLS_SQL = f"""
SELECT row_number() OVER (ORDER BY reach DESC, url ASC)::INT AS rank, url, reach
FROM ({REACH_ALL_URLS_SQL}) ORDER BY reach DESC, url ASC LIMIT 20
"""

EXPAND_TWEETER_LISTS_SQL = "SELECT url, unnest(tweeters) AS tweeter FROM url_tweeters"

URL_POSTER_COUNTS_SQL = """
SELECT url, coalesce(len(list_distinct(list_filter(tweeters, lambda x: x IS NOT NULL))), 0)::BIGINT AS posters
FROM url_tweeters
"""

FOLLOWER_COUNTS_SQL = """
SELECT tweeter, count(DISTINCT follower)::BIGINT AS followers FROM follow_edges GROUP BY tweeter
"""

TOP_FOLLOWED_TWEETERS_SQL = f"""
SELECT row_number() OVER (ORDER BY followers DESC, tweeter ASC)::INT AS rank, tweeter, followers
FROM ({FOLLOWER_COUNTS_SQL}) ORDER BY followers DESC, tweeter ASC LIMIT 20
"""

FOLLOWER_LISTS_SQL = """
SELECT tweeter, list_sort(list(follower)) AS followers, count(follower)::BIGINT AS n
FROM follow_edges GROUP BY tweeter
"""

USER_ONE_COMBINER_SQL = "SELECT DISTINCT follower, 1 AS one FROM follow_edges"

REACH_K_HOPS_SQL = f"""
WITH RECURSIVE req AS {_REQ.format(m='reach')},
starts AS (SELECT DISTINCT url, unnest(tweeters) AS node FROM url_tweeters
           WHERE url IN (SELECT args FROM req)),
edges AS (SELECT DISTINCT tweeter, follower FROM follow_edges),
walk(url, node, depth) AS (
  SELECT s.url, e.follower, 1 FROM starts s JOIN edges e ON e.tweeter = s.node
  UNION
  SELECT w.url, e.follower, w.depth + 1 FROM walk w JOIN edges e ON e.tweeter = w.node
  WHERE w.depth < 3)
SELECT r.request_id, coalesce(c.reach_k, 0)::BIGINT AS reach_k
FROM req r LEFT JOIN (SELECT url, count(DISTINCT node) AS reach_k FROM walk GROUP BY url) c
ON c.url = r.args
"""
