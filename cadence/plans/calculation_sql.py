"""DuckDB statements of what the calculation jobs return, used as
independent checks over the same stored tables (registered as views under
their table names).

DuckDB cannot evaluate rule texts stored as data, so these statements spell
out, as a CASE, the rule texts the bundled rule table holds; a rule whose text
is not listed counts as one whose text cannot run. They are checks for that
rule table, not a general evaluator.
"""

# Milestone text -> wall-clock timestamp (offsets ignored), null when malformed.
_PARSE = """
CASE WHEN regexp_matches({raw}, '(?s)^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}T\\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}\\.\\d{{1,6}}([-+Z].*)?$')
     AND CAST(regexp_extract({raw}, '^\\d+-\\d+-\\d+T\\d+:\\d+:(\\d+)', 1) AS INT) < 60
THEN try_cast(regexp_extract({raw}, '^(\\d+-\\d+-\\d+)T', 1) || ' ' ||
              regexp_extract({raw}, 'T(\\d+:\\d+:\\d+\\.\\d+)', 1) AS TIMESTAMP) END
"""


def parse_sql(raw: str) -> str:
    return _PARSE.format(raw=raw)


# Rule texts of the bundled rule table, spelled as DuckDB predicates.
_AND_FILTERS = {
    "priority = 1": "i.priority = 1",
    "priority <= 2": "i.priority <= 2",
    "priority = 9": "i.priority = 9",
    "array_contains(labels, 'customer')": "list_contains(i.labels, 'customer')",
    "issue_type = 'Bug'": "i.issue_type = 'Bug'",
    "issue_type = 'Story' AND status <> 'Cancelled'": "(i.issue_type = 'Story' AND i.status <> 'Cancelled')",
    "status = 'Done'": "i.status = 'Done'",
}
_OR_FILTERS = {
    "project_key = 'SANDBOX' AND priority = 1": "(i.project_key = 'SANDBOX' AND i.priority = 1)",
}
# Sort texts as (DuckDB expression, direction) items.
_ORDERS = {
    "priority DESC, created_at": [("i.priority", "DESC NULLS LAST"), ("i.created_at", "ASC NULLS FIRST")],
    "priority": [("i.priority", "ASC NULLS FIRST")],
    "created_at DESC": [("i.created_at", "DESC NULLS LAST")],
}


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _case(column: str, mapping: dict[str, str], default: str) -> str:
    arms = " ".join(f"WHEN {column} = {_quote(k)} THEN {v}" for k, v in mapping.items())
    return f"CASE WHEN {column} IS NULL THEN {default} {arms} END"


def _known(column: str, mapping: dict) -> str:
    keys = ", ".join(_quote(k) for k in mapping)
    return f"({column} IS NULL OR {column} IN ({keys}))"


def _order_items() -> str:
    items = []
    for text, parts in _ORDERS.items():
        for expr, direction in parts:
            items.append(f"CASE WHEN p.ob = {_quote(text)} THEN {expr} END {direction}")
    return ", ".join(items)


RULES_CTE = f"""
rules AS (
  SELECT r.config_id, r.art_id, t.program_key,
         fs.field_key AS start_key, fe.field_key AS end_key,
         CASE WHEN trim(r.and_filter) <> '' THEN r.and_filter END AS af,
         CASE WHEN trim(r.or_filter) <> '' THEN r.or_filter END AS orf,
         CASE WHEN trim(r.order_by) <> '' THEN r.order_by END AS ob
  FROM lead_time_rules r
  JOIN release_trains t ON t.art_id = r.art_id
  JOIN milestone_fields fs ON fs.field_id = r.start_field_id
  JOIN milestone_fields fe ON fe.field_id = r.end_field_id
), valid_rules AS (
  SELECT * FROM rules
  WHERE {_known('af', _AND_FILTERS)} AND {_known('orf', _OR_FILTERS)} AND {_known('ob', _ORDERS)}
)"""

SPANS_CTE = f"""
{RULES_CTE},
pairs AS (
  SELECT r.art_id, r.config_id, r.ob, i.issue_key, i.project_key, i.source_ordinal,
         i.priority, i.created_at,
         map_extract_value(i.fields, r.start_key) AS start_raw,
         map_extract_value(i.fields, r.end_key) AS end_raw
  FROM issues i JOIN valid_rules r
    ON coalesce(upper(i.project_key) = upper(r.program_key)
                AND {_case('r.af', _AND_FILTERS, 'TRUE')}, FALSE)
       OR coalesce({_case('r.orf', _OR_FILTERS, 'FALSE')}, FALSE)
), parsed AS (
  SELECT *, {parse_sql('start_raw')} AS start_ts, {parse_sql('end_raw')} AS end_ts,
         (start_raw IS NULL OR regexp_matches(start_raw, '^\\s*$')
          OR end_raw IS NULL OR regexp_matches(end_raw, '^\\s*$')) AS missing
  FROM pairs
), outcomes AS (
  SELECT *, epoch_us(end_ts) - epoch_us(start_ts) AS us,
         CASE WHEN missing THEN 'missing'
              WHEN start_ts IS NULL OR end_ts IS NULL THEN 'malformed'
              WHEN epoch_us(end_ts) - epoch_us(start_ts) < 0 THEN 'negative'
              WHEN epoch_us(end_ts) - epoch_us(start_ts) < 432000000000 THEN 'short'
              WHEN epoch_us(end_ts) - epoch_us(start_ts) = 432000000000 THEN 'exactly_5'
              ELSE 'qualifying' END AS outcome
  FROM parsed
), spans AS (
  SELECT o.*, CAST(trunc(us / 86400000000) AS INT) AS days,
         row_number() OVER (PARTITION BY o.config_id ORDER BY
           {_order_items().replace('p.ob', 'o.ob').replace('i.', 'o.')},
           o.source_ordinal, o.issue_key) AS arrival
  FROM outcomes o WHERE outcome = 'qualifying'
)"""

QUALIFYING_SPANS_SQL = f"""
WITH {SPANS_CTE}
SELECT art_id, config_id, issue_key, source_ordinal, start_ts, end_ts, days FROM spans
"""

LEAD_TIME_METRICS_SQL = f"""
WITH {SPANS_CTE}
SELECT art_id, config_id, CAST(min(days) AS INT) AS minimum, CAST(max(days) AS INT) AS maximum,
       CAST(sum(days) // count(*) AS INT) AS average,
       first(issue_key ORDER BY days, arrival) AS min_issue_key,
       first(issue_key ORDER BY days DESC, arrival) AS max_issue_key,
       list(issue_key ORDER BY arrival) AS issues
FROM spans GROUP BY art_id, config_id
"""

LEAD_TIME_HISTOGRAM_SQL = f"""
WITH {SPANS_CTE}
SELECT config_id, days, count(*) AS spans FROM spans GROUP BY config_id, days
"""

SLOWEST_ISSUES_TOP10_SQL = f"""
WITH {SPANS_CTE}
SELECT config_id, CAST(rank AS INT) AS rank, issue_key, days, source_ordinal FROM (
  SELECT *, row_number() OVER (PARTITION BY config_id ORDER BY days DESC, arrival) AS rank FROM spans)
WHERE rank <= 10
"""

ISSUE_RULE_OVERLAP_SQL = f"""
WITH {SPANS_CTE}
SELECT issue_key, count(DISTINCT config_id) AS rules, count(*) AS spans,
       CAST(max(days) AS INT) AS max_days
FROM spans GROUP BY issue_key
"""

SPAN_OUTCOMES_SQL = f"""
WITH {SPANS_CTE.split('), spans AS (')[0]})
SELECT config_id, issue_key, source_ordinal, outcome,
       CASE WHEN outcome IN ('missing', 'malformed') THEN NULL
            ELSE CAST(trunc(us / 86400000000) AS INT) END AS days
FROM outcomes
"""

RULE_FUNNEL_SQL = f"""
WITH {SPANS_CTE.split('), spans AS (')[0]})
SELECT v.config_id,
       count(o.config_id) AS in_scope,
       count(CASE WHEN o.outcome <> 'missing' THEN 1 END) AS with_both,
       count(CASE WHEN o.outcome NOT IN ('missing', 'malformed') THEN 1 END) AS parsed,
       count(CASE WHEN o.outcome IN ('short', 'exactly_5', 'qualifying') AND o.us > 0 THEN 1 END) AS positive,
       count(CASE WHEN o.outcome = 'qualifying' THEN 1 END) AS qualifying
FROM valid_rules v LEFT JOIN outcomes o ON o.config_id = v.config_id
GROUP BY v.config_id
"""

RESOLVED_CONFIGS_SQL = """
SELECT r.art_id, r.config_id, t.art_name, r.config_name, r.code, r.and_filter, r.or_filter,
       r.order_by, fs.field_key AS start_field_key, fs.field_name AS start_field_name,
       fe.field_key AS end_field_key, fe.field_name AS end_field_name, t.program_key, t.team_key
FROM lead_time_rules r
JOIN release_trains t ON t.art_id = r.art_id
JOIN milestone_fields fs ON fs.field_id = r.start_field_id
JOIN milestone_fields fe ON fe.field_id = r.end_field_id
"""

LIST_TRAINS_SQL = """
SELECT art_id, art_name, abbreviation, program_key, team_key FROM release_trains
"""

NORMALIZED_MILESTONES_SQL = f"""
SELECT issue_key, project_key, source_ordinal, fetched_at, field_key, raw,
       {parse_sql('raw')} AS ts
FROM (SELECT issue_key, project_key, source_ordinal, fetched_at,
             unnest(map_keys(fields)) AS field_key, unnest(map_values(fields)) AS raw
      FROM issues)
"""

MALFORMED_MILESTONES_SQL = f"""
SELECT issue_key, project_key, source_ordinal, field_key, raw,
       CASE WHEN raw IS NULL THEN 'null'
            WHEN regexp_matches(raw, '^\\s*$') THEN 'empty'
            WHEN NOT regexp_matches(raw, '(?s)^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}T\\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}\\.\\d{{1,6}}([-+Z].*)?$') THEN 'bad_form'
            ELSE 'invalid_date' END AS reason
FROM (SELECT issue_key, project_key, source_ordinal,
             unnest(map_keys(fields)) AS field_key, unnest(map_values(fields)) AS raw
      FROM issues)
WHERE ({parse_sql('raw')}) IS NULL
"""
