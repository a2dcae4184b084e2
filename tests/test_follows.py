"""Follow graph queries against brute force, on random graphs made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from streamtally.operators import intervals, suggest
from streamtally.operators.cover import greedy_cover
from streamtally.operators.influence import influence, routes_of
from streamtally.operators.intervals import follow_intervals, reach_at
from streamtally.operators.suggest import suggest_follows
from streamtally.session import ensure_checkpoint_dir

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _graph(seed: int, accounts: int, links: int) -> set[tuple[str, str]]:
    """Distinct (follower, tweeter) pairs; a few accounts draw most of the follows, some follow themselves."""
    rng = random.Random(seed)
    return {(f"u{rng.randrange(accounts)}", f"u{min(rng.randrange(accounts), rng.randrange(accounts))}") for _ in range(links)}


def _scores(links: set[tuple[str, str]]) -> dict[str, float]:
    names = sorted({x for pair in links for x in pair})
    at, n = {name: i for i, name in enumerate(names)}, len(names)
    moves = np.zeros((n, n))
    for follower, tweeter in links:
        moves[at[tweeter], at[follower]] = 1
    degree = moves.sum(axis=0)
    moves = np.where(degree > 0, moves / np.maximum(degree, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("links", [
    _graph(1, 60, 300), _graph(2, 200, 220),
    {("a", "b"), ("b", "a"), ("c", "a")},            # score swings between two accounts
    {("a", "a"), ("b", "a"), ("b", "c")},            # an account that only follows itself
    {(f"u{i}", f"u{i + 1}") for i in range(12)},     # a chain that ends
])
def test_influence_equals_the_direct_solution(spark, links):
    ensure_checkpoint_dir(spark)
    got = dict(tuple(r) for r in influence(spark.createDataFrame(sorted(links), "follower string, tweeter string")).collect())
    want = _scores(links)
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[a] / want[a] - 1) for a in want) < 1e-3


def test_influence_is_passed_on_by_number_in_short_lists(spark):
    names = [f"u{i}" for i in range(60)]
    accounts = spark.createDataFrame([(name, i) for i, name in enumerate(names)], "account string, id bigint")
    pairs = spark.createDataFrame([("u0", name) for name in names] + [("u1", "u0")], "account string, followed string")
    rows = routes_of(pairs, accounts, 0.6, links_per_row=10).collect()
    assert sorted(tuple(r) for r in rows if r.share is None) == [(i, None, [i]) for i in range(60)]
    assert [tuple(r) for r in rows if r.share and r.id != 0] == [(1, 0.6, [0])]
    split = [r for r in rows if r.share and r.id == 0]
    assert {r.share for r in split} == {0.6 / 60} and max(len(r.to) for r in split) < 30
    assert sorted(i for r in split for i in r.to) == list(range(60))


def test_suggestions_equal_brute_force_with_a_split_hub(spark, monkeypatch):
    links = {(a, b) for a, b in _graph(3, 50, 400) if a != b}
    follows: dict[str, set[str]] = {}
    for a, b in links:
        follows.setdefault(a, set()).add(b)
    want = []
    for a, mine in follows.items():
        via: dict[str, int] = {}
        for b in mine:
            for c in follows.get(b, ()):
                if c != a and c not in mine:
                    via[c] = via.get(c, 0) + 1
        best = sorted(via, key=lambda c: (-via[c], c))[:3]
        want += [(a, rank, c, via[c]) for rank, c in enumerate(best, 1)]
    split = suggest.salted_join
    monkeypatch.setattr(suggest, "salted_join", lambda *a, **k: split(*a, **k | {"rows_per_task": 9}))
    got = suggest_follows(spark.createDataFrame(sorted(links), "follower string, tweeter string"), 3)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


@pytest.mark.parametrize("seed", [4, 5])
def test_cover_equals_plain_greedy(spark, seed):
    links = _graph(seed, 80, 260)
    left: dict[str, set[str]] = {}
    for follower, tweeter in links:
        left.setdefault(tweeter, set()).add(follower)
    want = []
    while len(want) < 30:
        best = min(left, key=lambda t: (-len(left[t]), t))
        if not left[best]:
            break
        want.append((best, len(left[best])))
        reached = set(left[best])
        for followers in left.values():
            followers -= reached
    table = spark.createDataFrame(sorted(links), "follower string, tweeter string")
    assert greedy_cover(table, "tweeter", "follower", 30) == want


@pytest.mark.parametrize("hubs", [2, 6])
def test_reach_at_an_instant_equals_brute_force(spark, monkeypatch, hubs):
    ensure_checkpoint_dir(spark)
    listed, split = [], intervals.salted_join
    monkeypatch.setattr(intervals, "salted_join", lambda left, *a, **k: listed.append(left) or split(left, *a, **k))
    monkeypatch.setattr(intervals, "HUBS", hubs)
    rng = random.Random(6)
    instant = lambda: START + timedelta(minutes=rng.randrange(30))  # few instants, so many are equal
    event = lambda: (f"u{rng.randrange(12)}", f"u{rng.randrange(5)}", instant())
    follows, unfollows = [event() for _ in range(250)], [event() for _ in range(150)]
    lists = {f"url{i}": rng.sample(["u0", "u1", "u2", "u3", "u4", None], 3) for i in range(6)}
    asked = [(i, url, instant(), lists[url]) for i, url in enumerate(rng.choices(sorted(lists), k=200))]

    def followed(follower: str, tweeter: str, at: datetime) -> bool:
        since = max((t for f, w, t in follows if (f, w) == (follower, tweeter) and t <= at), default=None)
        return since is not None and not any((f, w) == (follower, tweeter) and since <= t <= at for f, w, t in unfollows)

    want = {i: sum(any(followed(f"u{f}", w, at) for w in posters if w) for f in range(12)) for i, _, at, posters in asked}
    spans = follow_intervals(spark.createDataFrame(follows, "follower string, tweeter string, followed_at timestamp"),
                             spark.createDataFrame(unfollows, "follower string, tweeter string, unfollowed_at timestamp"))
    table = spark.createDataFrame(asked, "request_id long, url string, at timestamp, tweeters array<string>")
    got = {r.request_id: r.reach for r in reach_at(table, spans).collect()}
    assert got == {i: n for i, n in want.items() if n}
    assert listed[0].select("tweeter").distinct().count() == max(0, 5 - hubs)  # followers of hubs are not listed


def test_digest_counts_posts_of_hubs_without_listing_them(spark, monkeypatch):
    """Invented graph: 12 hubs posted most URLs, and some of their followers posted the newest themselves."""
    rng = random.Random(6)
    urls, hubs, small = [f"u{i:02}" for i in range(40)], [f"hub{i}" for i in range(12)], [f"s{i}" for i in range(9)]
    posts = {(u, h) for u in urls for h in hubs if rng.random() < 0.7} | {(rng.choice(urls), s) for s in small}
    posts |= {(u, "fan0") for u in urls[:25]} | {(u, "fan1") for u in urls}
    links = {(f"fan{i}", b) for i in range(60) for b in rng.sample(hubs, i % 5) + rng.sample(small, i % 3)}
    at = {u: START + timedelta(days=i // 4) for i, u in enumerate(urls)}
    want = []
    for a in {a for a, _ in links}:
        via = {u: sum((a, b) in links for v, b in posts if v == u) for u in urls if (u, a) not in posts}
        best = sorted((u for u in via if via[u]), key=lambda u: (-via[u], -at[u].timestamp(), u))[:5]
        want += [(a, rank, u, via[u]) for rank, u in enumerate(best, 1)]
    listed, split = [], suggest.salted_join
    monkeypatch.setattr(suggest, "salted_join", lambda *a, **k: listed.append(split(*a, **k)) or listed[-1])
    got = suggest.suggest_urls(spark.createDataFrame(sorted(links), "follower string, tweeter string"),
                               spark.createDataFrame(sorted(posts), "url string, tweeter string"),
                               spark.createDataFrame(sorted(at.items()), "url string, updated_at timestamp"), 5)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert listed[0].count() == sum(b in small and c == b for _, b in links for _, c in posts)
