"""A plain Python reading of small made-up tables, one row at a time, to compare
jobs with."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

from tests import builders as B

DAY = dt.timedelta(days=1)
FIELDS = [(i, f"customfield_{i}", f"Milestone {i}") for i in range(1, 6)]
TRAINS = [B.TRAIN_A, (2, "Train B", "ART-B", "b", "BT")]
#: Rules, and their filters as functions of an issue row.
RULES = {
    1: (B.rule(1, start=1, end=4), lambda r: r["project"] == "A"),
    2: (B.rule(2, start=1, end=4, and_filter="priority = 1"), lambda r: r["project"] == "A" and r["priority"] == 1),
    3: (B.rule(3, start=2, end=3, or_filter="priority = 3", art_id=2), lambda r: r["project"] == "B" or r["priority"] == 3),
    4: (B.rule(4, start=1, end=5, order_by="priority"), lambda r: r["project"] == "A"),
    5: (B.rule(5, start=1, end=5, and_filter="priority = 99"), lambda r: False),
}


def parse(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text[:23]) if text and text[0] == "2" else None


def made_up_issues(seed: int, n: int = 120) -> list[dict]:
    """Issue rows, made up for the tests: with several versions, repeats, values
    that can't be read, equal times and whole-day spans."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        at = dt.datetime(2024, 1, 1) + rng.randrange(200) * DAY
        fields, landed = {}, dt.datetime(2024, 7, 1) + rng.randrange(90) * DAY
        for version in range(rng.choice([1, 1, 2, 3])):
            for k in range(1, 6):
                if rng.random() < .6:
                    t = at + rng.choice([0, 1, 5, 6, 12.5, 30, -3]) * DAY * k + rng.choice([0, 0, 7]) * dt.timedelta(hours=1)
                    fields[f"customfield_{k}"] = rng.choice([t.isoformat(timespec="milliseconds") + rng.choice(["", "+0100", "Z"])] * 8
                                                            + ["TBD", "", None])
            landed += rng.randrange(1, 20) * DAY
            row = dict(key=f"K-{i}", project=rng.choice("AAABC"), ordinal=len(rows), type=rng.choice(["Story", "Bug"]),
                       status=rng.choice(["Done", "Open"]), priority=rng.choice([1, 2, 3, None]),
                       labels=rng.choice([None, [], ["x"], ["X", "x", None, "y"]]), fetched=landed,
                       updated=landed - rng.choice([0, 0, 60]) * DAY, fields=dict(fields))
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def write(spark, root: str, rows: list[dict], rules=RULES, **tables) -> str:
    def utc(t: dt.datetime) -> dt.datetime:
        return t.replace(tzinfo=dt.timezone.utc)

    issues = [(r["key"], r["project"], r["ordinal"], r["type"], r["status"], r["priority"], None, "made up", r["labels"],
               utc(r["fetched"]), utc(r["updated"]), utc(r["fetched"]), r["fields"]) for r in rows]
    return B.write_tables(spark, root, release_trains=TRAINS, milestone_fields=FIELDS,
                          lead_time_rules=[rule for rule, _ in rules.values()], issues=issues, **tables)


def current(rows: list[dict]) -> list[dict]:
    newest = {}
    for r in sorted(rows, key=lambda r: (r["updated"], r["fetched"], r["ordinal"])):
        newest[r["key"]] = r
    return list(newest.values())


def pairs(rows: list[dict]):
    """Every in-scope rule and row, with both milestone texts and times."""
    for config, (rule, in_scope) in RULES.items():
        for r in rows:
            if in_scope(r):
                ends = [r["fields"].get(f"customfield_{k}") for k in rule[4:6]]
                yield config, r, *ends, *map(parse, ends)


def spans(rows: list[dict]) -> list[tuple]:
    """(rule, row, start, end, days) of every span over five days."""
    return [(c, r, a, z, (z - a) // DAY) for c, r, _, _, a, z in pairs(rows) if a and z and z - a > 5 * DAY]


def started(rows: list[dict]) -> list[tuple]:
    """(rule, start, end or None) of issues that started."""
    return [(c, a, z) for c, _, _, raw, a, z in pairs(current(rows)) if a and (not raw or z and z >= a)]


def by_rule(rows) -> dict:
    return {c: [r[1:] for r in g] for c, g in groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0])}


def monday(t: dt.datetime) -> dt.date:
    return t.date() - t.weekday() * DAY
