"""Estimates stay within their stated error against the exact answers."""

from __future__ import annotations
from streamtally.plans import approx, reach


def test_approx_reach_within_bounds(spark, sf):
    exact = {r.request_id: r.reach for r in reach.reach_requests(spark, sf).collect()}
    est = {r.request_id: r.reach_est for r in approx.approx_reach(spark, sf).collect()}
    assert est.keys() == exact.keys()
    big_ok = big = 0
    for rid, true in exact.items():
        if true == 0:
            assert est[rid] == 0
            continue
        assert abs(est[rid] - true) <= 0.05 * true
        if true >= 1000:
            big += 1
            big_ok += abs(est[rid] - true) <= 0.02 * true
    assert big_ok >= 0.95 * big


def test_approx_follower_counts_within_bounds(spark, sf):
    exact = {r.tweeter: r.followers for r in reach.follower_counts(spark, sf).collect()}
    est = {r.tweeter: r.followers_est for r in approx.approx_follower_counts(spark, sf).collect()}
    assert est.keys() == exact.keys()
    for t, true in exact.items():
        assert abs(est[t] - true) <= max(2, 0.05 * true)
