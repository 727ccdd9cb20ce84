"""Fixed schemas of the stored tables and of the records cadence produces."""

from pyspark.sql import types as T

TRAINS = T.StructType([
    T.StructField("art_id", T.LongType()),
    T.StructField("art_name", T.StringType()),
    T.StructField("abbreviation", T.StringType()),
    T.StructField("program_key", T.StringType()),
    T.StructField("team_key", T.StringType()),
])

FIELDS = T.StructType([
    T.StructField("field_id", T.LongType()),
    T.StructField("field_key", T.StringType()),
    T.StructField("field_name", T.StringType()),
])

RULES = T.StructType([
    T.StructField("config_id", T.LongType()),
    T.StructField("art_id", T.LongType()),
    T.StructField("config_name", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("start_field_id", T.LongType()),
    T.StructField("end_field_id", T.LongType()),
    T.StructField("and_filter", T.StringType()),
    T.StructField("or_filter", T.StringType()),
    T.StructField("order_by", T.StringType()),
])

ISSUES = T.StructType([
    T.StructField("issue_key", T.StringType()),
    T.StructField("project_key", T.StringType()),
    T.StructField("source_ordinal", T.LongType()),
    T.StructField("issue_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("assignee", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
])

SEARCH_PAGES = T.StructType([
    T.StructField("project_key", T.StringType()),
    T.StructField("extract_id", T.LongType()),
    T.StructField("start_at", T.LongType()),
    T.StructField("max_results", T.IntegerType()),
    T.StructField("total", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# The JSON body of one tracker search response.
SEARCH_BODY = T.StructType([
    T.StructField("expand", T.StringType()),
    T.StructField("startAt", T.LongType()),
    T.StructField("maxResults", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("issues", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
    ]))),
])

HISTORY = T.StructType([
    T.StructField("efficiency_id", T.LongType()),
    T.StructField("art_id", T.LongType()),
    T.StructField("config_id", T.LongType()),
    T.StructField("minimum", T.IntegerType()),
    T.StructField("maximum", T.IntegerType()),
    T.StructField("average", T.IntegerType()),
    T.StructField("issue_keys", T.StringType()),
    T.StructField("min_issue_key", T.StringType()),
    T.StructField("max_issue_key", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
])

LEGACY_HISTORY = T.StructType([
    T.StructField("efficiency_id", T.LongType()),
    T.StructField("art_id", T.LongType()),
    T.StructField("minimum", T.IntegerType()),
    T.StructField("maximum", T.IntegerType()),
    T.StructField("average", T.IntegerType()),
    T.StructField("snapshot_date", T.DateType()),
])

METRICS = T.StructType([
    T.StructField("art_id", T.LongType()),
    T.StructField("config_id", T.LongType()),
    T.StructField("minimum", T.IntegerType()),
    T.StructField("maximum", T.IntegerType()),
    T.StructField("average", T.IntegerType()),
    T.StructField("min_issue_key", T.StringType()),
    T.StructField("max_issue_key", T.StringType()),
    T.StructField("issues", T.ArrayType(T.StringType())),
])

TABLES = {
    "release_trains": TRAINS,
    "milestone_fields": FIELDS,
    "lead_time_rules": RULES,
    "issues": ISSUES,
    "search_pages": SEARCH_PAGES,
    "efficiency_history": HISTORY,
    "legacy_efficiencies": LEGACY_HISTORY,
}
