"""Approximate per-rule statistics against an exact brute-force count."""

import math
from collections import defaultdict

from cadence.plans import calculation as C


def _spans(spark, root):
    per_rule = defaultdict(list)
    for r in C.qualifying_spans(spark, root).select("config_id", "issue_key", "days").collect():
        per_rule[r.config_id].append((r.issue_key, r.days))
    return per_rule


def test_quantiles_within_rank_error(spark, sf001):
    per_rule = _spans(spark, sf001)
    got = {r.config_id: r for r in C.approx_lead_time_quantiles(spark, sf001).collect()}
    assert set(got) == set(per_rule)
    for cid, rows in per_rule.items():
        days = sorted(d for _, d in rows)
        n = len(days)
        r = got[cid]
        assert r.spans == n and r.p50 <= r.p85 <= r.p95
        for q, v in ((0.5, r.p50), (0.85, r.p85), (0.95, r.p95)):
            target = math.ceil(q * n)
            exact = days[target - 1]
            if n <= 100:
                assert v == exact, (cid, q)
            ranks = [i + 1 for i, d in enumerate(days) if d == v]
            slack = math.ceil(0.01 * n)
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (cid, q)


def test_distinct_issues_within_five_percent(spark, sf001):
    per_rule = _spans(spark, sf001)
    got = {r.config_id: r for r in C.approx_distinct_issues(spark, sf001).collect()}
    assert set(got) == set(per_rule)
    for cid, rows in per_rule.items():
        exact = len({k for k, _ in rows})
        r = got[cid]
        assert r.spans == len(rows)
        assert 1 <= r.distinct_issues <= r.spans
        assert abs(r.distinct_issues - exact) <= 0.05 * exact
