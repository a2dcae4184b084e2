"""What the follow log tells about accounts: influence, suggestions, campaigns, past reach.

Handles are exact strings: case and spaces matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.operators.cover import greedy_cover
from streamtally.operators.graph import distinct_posters
from streamtally.operators.influence import influence
from streamtally.operators.intervals import follow_intervals, reach_at
from streamtally.operators.lookups import answer_requests, select_requests
from streamtally.operators.suggest import suggest_follows, suggest_urls
from streamtally.session import ensure_checkpoint_dir, run_folder
from streamtally.sources.sinks import child, save_and_reload
from streamtally.sources.tables import read_table


def follow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (follower, tweeter) pair of the follow log once."""
    ensure_checkpoint_dir(spark)
    return read_table(spark, data_dir, "follow_edges").select("follower", "tweeter").distinct()


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account: being followed by influential accounts counts more. Scores sum to 1."""
    return influence(follow_pairs(spark, data_dir))


def who_to_follow(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Up to ``top`` accounts each account may want to follow, first those that most of its followed accounts follow."""
    return suggest_follows(follow_pairs(spark, data_dir).filter("follower <> tweeter"), top)


def campaign_posters(spark: SparkSession, data_dir: str, picks: int = 20) -> DataFrame:
    """Accounts that reach many people when all post the same URL; each pick adds the most new followers."""
    chosen = greedy_cover(follow_pairs(spark, data_dir), "tweeter", "follower", picks)
    rows, reach = [], 0
    for rank, (tweeter, added) in enumerate(chosen, 1):
        reach += added
        rows.append((rank, tweeter, added, reach))
    return spark.createDataFrame(rows, "rank int, tweeter string, added bigint, reach bigint")


def reach_as_of_request(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer each 'reach' call with the audience its URL had when the call arrived, honouring unfollows.

    The lists of posters are taken as stored; only who followed them is
    looked up as of the call.
    """
    ensure_checkpoint_dir(spark)
    calls = select_requests(read_table(spark, data_dir, "rpc_requests"), "reach", ["request_id", "args", "requested_at"])
    lists = read_table(spark, data_dir, "url_tweeters").select("url", "tweeters")
    asked = calls.join(lists, calls["args"] == lists["url"]).select("request_id", "url", F.col("requested_at").alias("at"), "tweeters")
    spans = follow_intervals(read_table(spark, data_dir, "follow_edges"), read_table(spark, data_dir, "unfollow_edges"))
    replies = answer_requests(calls, reach_at(asked, spans), "reach")
    out_dir = out_dir or run_folder(spark, "reach_as_of_request")
    return save_and_reload(spark, replies, child(out_dir, "replies"), sort_by=["request_id"])


def url_digest(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Up to ``top`` URLs for each account to read: those posted by most of the accounts it follows."""
    urls = read_table(spark, data_dir, "url_tweeters")
    return suggest_urls(follow_pairs(spark, data_dir), distinct_posters(urls), urls.select("url", "updated_at"), top)


def daily_followers(intervals: DataFrame) -> DataFrame:
    """``(tweeter, day, gained, lost, followers)`` for the UTC days on which an account's audience changed.

    Takes the spans of ``follow_intervals``. A pair that leaves and returns
    within a day has not changed by its end.
    """
    day = lambda c: F.floor(F.unix_micros(c) / 86_400_000_000)
    turns = (intervals.select("follower", "tweeter", day("since").alias("day"), F.lit(1).alias("turn"))
             .union(intervals.filter("until is not null").select("follower", "tweeter", day("until"), F.lit(-1)))
             .groupBy("follower", "tweeter", "day").agg(F.sum("turn").alias("turn")))
    days = turns.filter("turn <> 0").groupBy("tweeter", "day").agg(
        F.count_if(F.col("turn") > 0).alias("gained"), F.count_if(F.col("turn") < 0).alias("lost"))
    so_far = Window.partitionBy("tweeter").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("tweeter", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "gained", "lost",
                       F.sum(F.col("gained") - F.col("lost")).over(so_far).alias("followers"))


def follower_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each account's audience developed, day by day, honouring unfollows."""
    return daily_followers(follow_intervals(read_table(spark, data_dir, "follow_edges"),
                                            read_table(spark, data_dir, "unfollow_edges")))


REACH_AS_OF_REQUEST_SQL = """
WITH req AS (SELECT DISTINCT request_id, args, requested_at AS t FROM rpc_requests WHERE method = 'reach'),
posted AS (SELECT DISTINCT request_id, t, tweeter
           FROM (SELECT r.request_id, r.t, unnest(u.tweeters) AS tweeter FROM req r JOIN url_tweeters u ON u.url = r.args)),
latest AS (SELECT p.request_id, p.t, e.follower, e.tweeter, max(e.followed_at) AS since
           FROM posted p JOIN follow_edges e ON e.tweeter = p.tweeter AND e.followed_at <= p.t GROUP BY ALL)
SELECT r.request_id, coalesce(a.reach, 0)::BIGINT AS reach
FROM req r LEFT JOIN (
  SELECT l.request_id, count(DISTINCT l.follower) AS reach
  FROM latest l ANTI JOIN unfollow_edges u ON u.follower = l.follower AND u.tweeter = l.tweeter
                                          AND u.unfollowed_at >= l.since AND u.unfollowed_at <= l.t
  GROUP BY l.request_id) a ON a.request_id = r.request_id
"""

WHO_TO_FOLLOW_SQL = """
WITH link AS (SELECT DISTINCT follower, tweeter FROM follow_edges WHERE follower <> tweeter),
found AS (SELECT x.follower, y.tweeter AS suggested, count(*) AS via
          FROM link x JOIN link y ON y.follower = x.tweeter AND y.tweeter <> x.follower GROUP BY ALL)
SELECT follower, rank::INT AS rank, suggested, via::BIGINT AS via
FROM (SELECT f.*, row_number() OVER (PARTITION BY f.follower ORDER BY via DESC, suggested) AS rank
      FROM found f ANTI JOIN link l ON l.follower = f.follower AND l.tweeter = f.suggested)
WHERE rank <= 10
"""

URL_DIGEST_SQL = """
WITH link AS (SELECT DISTINCT follower, tweeter FROM follow_edges),
post AS (SELECT DISTINCT url, updated_at, tweeter FROM (SELECT url, updated_at, unnest(tweeters) AS tweeter FROM url_tweeters)
         WHERE tweeter IS NOT NULL),
found AS (SELECT l.follower, p.url, p.updated_at, count(*) AS via FROM link l JOIN post p ON p.tweeter = l.tweeter GROUP BY ALL)
SELECT follower, rank::INT AS rank, url, via::BIGINT AS via
FROM (SELECT f.*, row_number() OVER (PARTITION BY f.follower ORDER BY via DESC, f.updated_at DESC, f.url) AS rank
      FROM found f ANTI JOIN post p ON p.tweeter = f.follower AND p.url = f.url)
WHERE rank <= 10
"""

FOLLOWER_HISTORY_SQL = """
WITH event AS (SELECT follower, tweeter, epoch_us(followed_at) AS t, 0 AS off FROM follow_edges
               UNION SELECT follower, tweeter, epoch_us(unfollowed_at), 1 FROM unfollow_edges),
ends AS (SELECT follower, tweeter, t // 86400000000 AS day, arg_max(1 - off, t * 2 + off) AS follows FROM event GROUP BY ALL),
turn AS (SELECT *, follows - lag(follows, 1, 0) OVER (PARTITION BY follower, tweeter ORDER BY day) AS turn FROM ends),
days AS (SELECT tweeter, day, count_if(turn = 1) AS gained, count_if(turn = -1) AS lost FROM turn WHERE turn <> 0 GROUP BY ALL)
SELECT tweeter, DATE '1970-01-01' + day::INT AS day, gained::BIGINT AS gained, lost::BIGINT AS lost,
       sum(gained - lost) OVER (PARTITION BY tweeter ORDER BY day)::BIGINT AS followers
FROM days
"""
