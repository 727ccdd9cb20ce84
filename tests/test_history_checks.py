"""Repair, verification and drift of the stored history."""

import datetime as dt
import random
from collections import Counter

import pytest

from cadence import schemas
from cadence.plans import reports, snapshot_jobs
from cadence.sources.tables import table_path
from tests import plain
from tests.plain import DAY

FIRST = dt.date(2024, 8, 1)


def record(rows, config, day):
    """(train, least, greatest, average, keys) of a rule over the rows landed by the day's end."""
    landed = [r for r in rows if r["fetched"].date() <= day]
    mine = [(r["key"], d) for c, r, _, _, d in plain.spans(landed) if c == config]
    days = [d for _, d in mine]
    return mine and (plain.RULES[config][0][1], min(days), max(days), sum(days) // len(days), [k for k, _ in mine])


@pytest.fixture(scope="module")
def rows():
    return plain.made_up_issues(3, 60)


@pytest.fixture(scope="module")
def stored(rows):
    """Snapshots, made up for the test: right ones, and some with a fault each."""
    rng, out = random.Random(1), []
    for i in range(150):
        config, day = rng.choice([1, 2, 3, 4, 5, 77, None]), FIRST + rng.randrange(100) * DAY
        art, low, high, average, keys = record(rows, config, day) if config in plain.RULES and record(rows, config, day) else (1, 5, 9, 7, ["K-1"])
        fault = rng.choice(["", "", "", "art", "low", "none", "more", "fewer", "no keys"])
        art, low = 9 if fault == "art" else art, {"low": low + 1, "none": None}.get(fault, low)
        keys = {"more": keys + ["gone", "gone"], "fewer": keys[1:], "no keys": None}.get(fault, keys)
        out.append((i, art, config, low, high, average, "|".join(keys) if keys is not None else None, None, None, day))
    return out


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory, rows, stored):
    return plain.write(spark, str(tmp_path_factory.mktemp("history")), rows, efficiency_history=stored)


def test_verify(spark, root, rows, stored):
    want = []
    for i, art, config, low, high, average, keys, _, _, day in stored:
        right = record(rows, config, day) if config in plain.RULES else None
        listed = set(keys.split("|")) if keys is not None else set()
        if not right:
            want.append((i, art, config, day, "no_record" if config in plain.RULES else "no_rule", *[None] * 5))
            continue
        unknown, missing = len(listed - {*right[4]}), len({*right[4]} - listed)
        outcome = ("wrong_train" if art != right[0] else "figures" if (low, high, average) != right[1:4]
                   else "keys" if unknown or missing else "match")
        want.append((i, art, config, day, outcome, *right[1:4], unknown, missing))
    got = sorted(tuple(r) for r in reports.verify_history(spark, root).collect())
    assert got == want
    assert {r[4] for r in got} == {"no_rule", "no_record", "wrong_train", "figures", "keys", "match"}


def test_replayed_days_match(spark, rows, tmp_path):
    root = plain.write(spark, str(tmp_path / "a"), rows)
    replayed = snapshot_jobs.replay_daily_snapshots(spark, root, FIRST, FIRST + 20 * DAY).collect()
    root = plain.write(spark, str(tmp_path / "b"), rows, efficiency_history=replayed)
    assert replayed and {r.outcome for r in reports.verify_history(spark, root).collect()} == {"match"}


def test_repair(spark, root, stored, tmp_path):
    place = str(tmp_path / "repaired")
    got = {r.efficiency_id: r.outcome for r in reports.repair_history(spark, root, place).collect()}
    seen, want = set(), {}
    for i, art, config, *_, day in stored:
        want[i] = ("no_train" if art == 9 else "no_rule" if config not in plain.RULES
                   else "repeat" if (art, config, day) in seen else "kept")
        seen.add((art, config, day))
    assert got == want and len(set(want.values())) == 4
    kept = spark.read.schema(schemas.HISTORY).parquet(f"{place}/history")
    aside = spark.read.parquet(f"{place}/quarantine")
    assert sorted(tuple(r) for r in kept.collect()) == [r for r in stored if want[r[0]] == "kept"]
    assert {r.efficiency_id: r.outcome for r in aside.collect()} == {i: o for i, o in want.items() if o != "kept"}
    # Repairing the repaired history keeps every row.
    again = plain.write(spark, str(tmp_path / "again"), [], efficiency_history=kept.collect())
    assert {r.outcome for r in reports.repair_history(spark, again).collect()} == {"kept"}
    assert spark.read.parquet(table_path(root, "efficiency_history")).count() == len(stored)


def test_drift(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    averages = [20, 25, 26, None, 40, 0, 0, 3, -4, -5, -6.5]
    history = [(i, 1, 1, None, None, None if a is None else int(a), None, None, None, day + i // 2 * DAY) for i, a in enumerate(averages)]
    history += [(50, 1, None, None, None, 900, None, None, None, day), (51, 2, 1, None, None, 900, None, None, None, day)]
    root = plain.write(spark, str(tmp_path), [], efficiency_history=history)
    got = sorted((r.efficiency_id, r.prev_efficiency_id, r.drift) for r in reports.rule_metric_drift(spark, root).collect())
    assert got == [(4, 2, 14 / 26), (5, 4, -1.0), (7, 6, None), (8, 7, -7 / 3)]
    assert Counter(r.config_id for r in reports.rule_metric_drift(spark, root, 0.0).collect()) == {1: 8}
