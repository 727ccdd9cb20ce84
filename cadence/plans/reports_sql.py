"""DuckDB statements of what the report, quality and page jobs return, used
as independent checks over the same stored tables (registered as views under
their table names)."""

LABELLED_HISTORY_SQL = """
SELECT h.efficiency_id, h.art_id, t.art_name, t.abbreviation, h.config_id, r.config_name, r.code,
       h.minimum, h.maximum, h.average, h.issue_keys, h.min_issue_key, h.max_issue_key,
       h.snapshot_date
FROM efficiency_history h
JOIN release_trains t ON t.art_id = h.art_id
JOIN lead_time_rules r ON r.config_id = h.config_id
"""

# One train's history for the lookup 'art-enr', compared ignoring case and accents.
TRAIN_HISTORY_SQL = """
SELECT h.art_id AS ArtID, t.art_name AS ArtName, t.abbreviation AS ArtAbbreviation,
       h.efficiency_id AS EfficiencyID, h.minimum AS Minimum, h.average AS Average,
       h.maximum AS Maximum, strftime(h.snapshot_date, '%Y-%m-%d') AS PipelineEfficiencyDate,
       h.issue_keys AS IssueKeys, h.min_issue_key AS MinIssueKey, h.max_issue_key AS MaxIssueKey,
       r.config_name AS ConfigurationName, r.code AS ConfigurationCode
FROM efficiency_history h
JOIN release_trains t ON t.art_id = h.art_id
JOIN lead_time_rules r ON r.config_id = h.config_id
WHERE lower(strip_accents(t.abbreviation)) = lower(strip_accents('art-enr'))
"""

READ_HISTORY_ALL_VERSIONS_SQL = """
SELECT efficiency_id, art_id, config_id, minimum, maximum, average, issue_keys,
       min_issue_key, max_issue_key, snapshot_date FROM efficiency_history
UNION ALL
SELECT efficiency_id, art_id, NULL, minimum, maximum, average, NULL, NULL, NULL, snapshot_date
FROM legacy_efficiencies
"""

LATEST_SNAPSHOT_PER_CONFIG_SQL = """
SELECT art_id, config_id, l.efficiency_id, l.snapshot_date, l.minimum, l.maximum, l.average,
       snapshots
FROM (SELECT art_id, config_id,
             arg_max({'efficiency_id': efficiency_id, 'snapshot_date': snapshot_date,
                      'minimum': minimum, 'maximum': maximum, 'average': average},
                     (snapshot_date, efficiency_id)) AS l,
             count(*) AS snapshots
      FROM efficiency_history WHERE config_id IS NOT NULL
      GROUP BY art_id, config_id)
"""

LEAD_TIME_TREND_SQL = """
SELECT efficiency_id, art_id, config_id, snapshot_date, average,
       lag(efficiency_id) OVER w AS prev_efficiency_id,
       lag(snapshot_date) OVER w AS prev_date,
       lag(average) OVER w AS prev_average,
       CAST(average - lag(average) OVER w AS INT) AS change,
       CAST(snapshot_date - lag(snapshot_date) OVER w AS INT) AS days_between
FROM efficiency_history WHERE config_id IS NOT NULL
WINDOW w AS (PARTITION BY art_id, config_id ORDER BY snapshot_date, efficiency_id)
"""

HISTORY_GAPS_SQL = """
SELECT art_id, config_id, gap_start, gap_end, CAST(gap_end - gap_start AS INT) AS gap_days FROM (
  SELECT art_id, config_id, snapshot_date AS gap_start,
         lead(snapshot_date) OVER (PARTITION BY art_id, config_id ORDER BY snapshot_date) AS gap_end
  FROM (SELECT DISTINCT art_id, config_id, snapshot_date FROM efficiency_history
        WHERE config_id IS NOT NULL))
WHERE gap_end IS NOT NULL AND gap_end - gap_start > 7
"""

HISTORY_ISSUE_MEMBERSHIP_SQL = """
SELECT efficiency_id, art_id, config_id, snapshot_date,
       CAST(generate_subscripts(string_split(issue_keys, '|'), 1) AS INT) AS position,
       unnest(string_split(issue_keys, '|')) AS issue_key
FROM efficiency_history WHERE issue_keys IS NOT NULL
"""

ISSUE_FIRST_SEEN_SQL = f"""
SELECT config_id, issue_key, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(DISTINCT efficiency_id) AS snapshots
FROM ({HISTORY_ISSUE_MEMBERSHIP_SQL}) m WHERE config_id IS NOT NULL
GROUP BY config_id, issue_key
"""

SNAPSHOT_ISSUE_CHANGES_SQL = """
WITH h AS (
  SELECT efficiency_id, art_id, config_id, snapshot_date,
         list_distinct(string_split(issue_keys, '|')) AS ks,
         lag(efficiency_id) OVER w AS prev_efficiency_id,
         lag(list_distinct(string_split(issue_keys, '|'))) OVER w AS pks
  FROM efficiency_history WHERE config_id IS NOT NULL AND issue_keys IS NOT NULL
  WINDOW w AS (PARTITION BY art_id, config_id ORDER BY snapshot_date, efficiency_id)
)
SELECT efficiency_id, art_id, config_id, snapshot_date, prev_efficiency_id,
       CASE WHEN prev_efficiency_id IS NOT NULL
            THEN CAST(len(list_filter(ks, lambda x: NOT list_contains(pks, x))) AS BIGINT) END AS added,
       CASE WHEN prev_efficiency_id IS NOT NULL
            THEN CAST(len(list_filter(pks, lambda x: NOT list_contains(ks, x))) AS BIGINT) END AS removed,
       CASE WHEN prev_efficiency_id IS NOT NULL
            THEN CAST(len(list_filter(ks, lambda x: list_contains(pks, x))) AS BIGINT) END AS kept
FROM h
"""

INVALID_ROWS_SQL = """
SELECT * FROM (
  SELECT 'release_trains' AS table_name, art_id AS row_id, unnest([
    CASE WHEN art_name IS NULL THEN 'null:art_name' END,
    CASE WHEN length(art_name) > 255 THEN 'length:art_name' END,
    CASE WHEN abbreviation IS NULL THEN 'null:abbreviation' END,
    CASE WHEN length(abbreviation) > 10 THEN 'length:abbreviation' END,
    CASE WHEN program_key IS NULL THEN 'null:program_key' END,
    CASE WHEN length(program_key) > 20 THEN 'length:program_key' END,
    CASE WHEN team_key IS NULL THEN 'null:team_key' END,
    CASE WHEN length(team_key) > 20 THEN 'length:team_key' END]) AS rule
  FROM release_trains
  UNION ALL
  SELECT 'milestone_fields', field_id, unnest([
    CASE WHEN field_key IS NULL THEN 'null:field_key' END,
    CASE WHEN length(field_key) > 255 THEN 'length:field_key' END,
    CASE WHEN field_name IS NULL THEN 'null:field_name' END,
    CASE WHEN length(field_name) > 255 THEN 'length:field_name' END])
  FROM milestone_fields
  UNION ALL
  SELECT 'lead_time_rules', config_id, unnest([
    CASE WHEN config_name IS NULL THEN 'null:config_name' END,
    CASE WHEN length(config_name) > 50 THEN 'length:config_name' END,
    CASE WHEN code IS NULL THEN 'null:code' END,
    CASE WHEN length(code) > 50 THEN 'length:code' END,
    CASE WHEN art_id IS NULL THEN 'null:art_id' END,
    CASE WHEN start_field_id IS NULL THEN 'null:start_field_id' END,
    CASE WHEN end_field_id IS NULL THEN 'null:end_field_id' END])
  FROM lead_time_rules
  UNION ALL
  SELECT 'efficiency_history', efficiency_id, unnest([
    CASE WHEN snapshot_date IS NULL THEN 'null:snapshot_date' END,
    CASE WHEN length(min_issue_key) > 50 THEN 'length:min_issue_key' END,
    CASE WHEN length(max_issue_key) > 50 THEN 'length:max_issue_key' END])
  FROM efficiency_history
  UNION ALL
  SELECT 'legacy_efficiencies', efficiency_id, unnest([
    CASE WHEN snapshot_date IS NULL THEN 'null:snapshot_date' END])
  FROM legacy_efficiencies
) WHERE rule IS NOT NULL
"""

ORPHAN_ROWS_SQL = """
SELECT 'lead_time_rules' AS child_table, 'art_id' AS child_column, config_id AS row_id, art_id AS value
FROM lead_time_rules WHERE art_id IS NOT NULL AND art_id NOT IN (SELECT art_id FROM release_trains WHERE art_id IS NOT NULL)
UNION ALL
SELECT 'lead_time_rules', 'start_field_id', config_id, start_field_id FROM lead_time_rules
WHERE start_field_id IS NOT NULL AND start_field_id NOT IN (SELECT field_id FROM milestone_fields WHERE field_id IS NOT NULL)
UNION ALL
SELECT 'lead_time_rules', 'end_field_id', config_id, end_field_id FROM lead_time_rules
WHERE end_field_id IS NOT NULL AND end_field_id NOT IN (SELECT field_id FROM milestone_fields WHERE field_id IS NOT NULL)
UNION ALL
SELECT 'efficiency_history', 'art_id', efficiency_id, art_id FROM efficiency_history
WHERE art_id IS NOT NULL AND art_id NOT IN (SELECT art_id FROM release_trains WHERE art_id IS NOT NULL)
UNION ALL
SELECT 'efficiency_history', 'config_id', efficiency_id, config_id FROM efficiency_history
WHERE config_id IS NOT NULL AND config_id NOT IN (SELECT config_id FROM lead_time_rules WHERE config_id IS NOT NULL)
UNION ALL
SELECT 'legacy_efficiencies', 'art_id', efficiency_id, art_id FROM legacy_efficiencies
WHERE art_id IS NOT NULL AND art_id NOT IN (SELECT art_id FROM release_trains WHERE art_id IS NOT NULL)
"""


def _dup(table: str, first: str, cols: list[str], text: set[str]) -> str:
    keys = [f"lower(strip_accents({c}))" if c in text else c for c in cols]
    nonnull = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_columns, "
            f"list_sort(list(CAST({first} AS BIGINT))) AS row_ids, count(*) AS rows "
            f"FROM {table} WHERE {nonnull} GROUP BY {', '.join(keys)} HAVING count(*) > 1")


# Text keys compared ignoring case and accents (lower case of the accent-stripped text).
DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join([
    *[_dup("release_trains", "art_id", [c], {"art_name", "abbreviation", "program_key", "team_key"})
      for c in ["art_id", "art_name", "abbreviation", "program_key", "team_key"]],
    *[_dup("milestone_fields", "field_id", [c], {"field_key", "field_name"})
      for c in ["field_id", "field_key", "field_name"]],
    _dup("lead_time_rules", "config_id", ["config_id"], set()),
    _dup("lead_time_rules", "config_id", ["code"], {"code"}),
    _dup("efficiency_history", "efficiency_id", ["efficiency_id"], set()),
    _dup("efficiency_history", "efficiency_id", ["art_id", "config_id", "snapshot_date"], set()),
    _dup("legacy_efficiencies", "efficiency_id", ["efficiency_id"], set()),
    _dup("legacy_efficiencies", "efficiency_id", ["art_id", "snapshot_date"], set()),
])

REPEATED_ISSUE_ROWS_SQL = """
SELECT issue_key, sum(copies) AS rows, count(DISTINCT fetched_at) AS versions,
       sum(copies) - count(*) AS verbatim, min(fetched_at) AS first_fetched,
       max(fetched_at) AS last_fetched
FROM (SELECT issue_key, fetched_at, count(*) AS copies FROM issues
      GROUP BY issue_key, project_key, source_ordinal, issue_type, status, priority, assignee,
               summary, labels, created_at, updated_at, fetched_at,
               list_sort(map_entries(fields)))
GROUP BY issue_key HAVING sum(copies) >= 2
"""

PAGE_COMPLETENESS_SQL = """
WITH p AS (
  SELECT DISTINCT extract_id, start_at, fetched_at, body, project_key, total FROM search_pages
), d AS (
  SELECT *, json_valid(body) AND json_type(body, '$.issues') = 'ARRAY' AS ok FROM p
), firsts AS (
  SELECT extract_id, arg_min(project_key, (start_at, fetched_at)) AS project_key,
         arg_min(total, (start_at, fetched_at)) AS expected_total, count(*) AS pages,
         count(*) FILTER (WHERE NOT ok) AS bad_pages,
         coalesce(sum(CASE WHEN ok THEN json_array_length(body, '$.issues') END), 0) AS received
  FROM d GROUP BY extract_id
), keys AS (
  SELECT extract_id, count(DISTINCT k) AS distinct_keys FROM (
    SELECT extract_id, unnest(json_extract_string(body, '$.issues[*].key')) AS k FROM d WHERE ok)
  GROUP BY extract_id
)
SELECT f.extract_id, f.project_key, f.expected_total, f.pages, f.bad_pages,
       CAST(f.received AS BIGINT) AS received, coalesce(k.distinct_keys, 0) AS distinct_keys,
       f.bad_pages = 0 AND coalesce(k.distinct_keys, 0) = f.expected_total AS complete
FROM firsts f LEFT JOIN keys k USING (extract_id)
"""

MISSING_PAGES_SQL = """
WITH firsts AS (
  SELECT extract_id, arg_min(project_key, (start_at, fetched_at)) AS project_key,
         arg_min(total, (start_at, fetched_at)) AS t,
         arg_min(max_results, (start_at, fetched_at)) AS s
  FROM search_pages GROUP BY extract_id
), expected AS (
  SELECT extract_id, project_key, unnest(range(0, t, s)) AS start_at
  FROM firsts WHERE t > 0 AND s > 0
)
SELECT extract_id, project_key, start_at FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM search_pages p
                  WHERE p.extract_id = e.extract_id AND p.start_at = e.start_at)
"""
