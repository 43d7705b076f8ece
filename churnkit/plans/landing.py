"""Jobs over the landed snapshot table: profiling, quality checks, merges and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.operators import dedup, history, outliers, profile, records
from churnkit.sources import tables
from churnkit.sources.workspace import fresh_dir
from churnkit.streaming import ingest


def _records(spark, tables_dir) -> DataFrame:
    return tables.churn_records(spark, tables_dir)


# -- profiling -----------------------------------------------------------------
def profile_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, and each column's type and non-null count."""
    return profile.profile_schema(_records(spark, tables_dir), spark)


def profile_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count of distinct values (neither NULL nor NaN) per column."""
    return profile.profile_distinct(_records(spark, tables_dir))


def profile_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles, max of each data column."""
    return profile.profile_describe(_records(spark, tables_dir), S.DATA_COLUMNS)


def profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, non-null count, distinct count and description of every column, in one job."""
    return profile.profile_report(_records(spark, tables_dir), S.DATA_COLUMNS, spark)


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 rows with the smallest (record_id, loaded_at), ranked."""
    return profile.preview(_records(spark, tables_dir), [S.RECORD_KEY, S.LOAD_TIME], 20)


def approx_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count and extremes with approximate quartiles, for very large tables."""
    return profile.approx_describe(_records(spark, tables_dir), S.DATA_COLUMNS)


def approx_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct-count estimates per column, exact for small cardinalities."""
    return profile.approx_distinct(_records(spark, tables_dir))


# -- outliers ------------------------------------------------------------------
def outlier_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.outlier_fences(_records(spark, tables_dir), S.DATA_COLUMNS, spark)


def approx_outlier_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fences from approximate quartiles; outlier counts against them are exact."""
    return outliers.outlier_fences(_records(spark, tables_dir), S.DATA_COLUMNS, spark, approximate=True)


def outlier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.outlier_summary(_records(spark, tables_dir), S.DATA_COLUMNS, spark)


def outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.outlier_rows(_records(spark, tables_dir), S.DATA_COLUMNS, [S.RECORD_KEY, S.LOAD_TIME], spark)


# -- duplicates ----------------------------------------------------------------
def drop_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per group equal in the 14 data columns: the smallest (record_id, loaded_at)."""
    df = _records(spark, tables_dir)
    out = dedup.drop_duplicates(df, S.DATA_COLUMNS, [S.RECORD_KEY, S.LOAD_TIME])
    return out.select(S.RECORD_KEY, S.LOAD_TIME, "subscriber_id", "snapshot_month", *S.DATA_COLUMNS)


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.duplicate_groups(_records(spark, tables_dir), S.DATA_COLUMNS, S.RECORD_KEY)


# -- quality and merges ----------------------------------------------------------
def validate_records(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each distinct load breaking a domain rule, with the sorted rule names.

    The rows themselves are written to a quarantine table under ``output_dir``.
    """
    broken = records.with_rules(_records(spark, tables_dir)).where(F.size("rules") > 0)
    broken = broken.dropDuplicates([S.RECORD_KEY, S.LOAD_TIME])
    out = output_dir or fresh_dir(spark, "quarantine")
    broken.write.parquet(out)
    return spark.read.parquet(out).select(S.RECORD_KEY, S.LOAD_TIME, "rules")


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.quarantine_summary(records.validate_records(_records(spark, tables_dir)), spark)


def upsert_records(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the landed loads into the record table in ``target``: per record_id the latest load wins."""
    target = target or fresh_dir(spark, "record-table")
    ingest.record_table(target).merge(_records(spark, tables_dir))
    return ingest.current_table(spark, target)


def merge_late_labels(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the landed loads and label decisions into ``target``; a record without a label takes its latest decision."""
    target = target or fresh_dir(spark, "record-table")
    ingest.record_table(target).merge(_records(spark, tables_dir))
    ingest.decision_table(target).merge(ingest.decided(tables.churn_outcomes(spark, tables_dir)))
    return ingest.labelled_current(spark, target).select(S.RECORD_KEY, "churn", "label_source", "decided_at")


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = records.current_records(_records(spark, tables_dir)).select(S.RECORD_KEY, "snapshot_month", "churn")
    merged = records.merge_late_labels(cur, tables.churn_outcomes(spark, tables_dir))
    return records.label_coverage(merged)


def drop_redundant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records without age_group, with the label separated as ``label``."""
    cur = records.current_records(_records(spark, tables_dir))
    feats = [c for c in S.INPUT_COLUMNS if c in cur.columns]
    return cur.select(S.RECORD_KEY, *feats, F.col(S.LABEL).alias("label"))



def subscriber_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber and month: records, usage totals and the change since the previous month held."""
    cur = records.current_records(_records(spark, tables_dir))
    return history.subscriber_history(cur, S.USAGE_COLUMNS)

# -- reference SQL (DuckDB dialect) over the landed tables, used by the tests --------------
def _sql_value(c: str) -> str:
    """The column's value as DOUBLE, NULL when NULL or NaN."""
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _sql_text(c: str) -> str:
    t = S.RECORD_SCHEMA[c].dataType.simpleString()
    if t == "double":
        return f"CASE WHEN isnan({c}) THEN NULL ELSE CAST({c} AS VARCHAR) END"
    return f"CAST({c} AS VARCHAR)"


def _sql_rules() -> str:
    nulls = " OR ".join([f"{c} IS NULL" for c in S.CHECKED_COLUMNS] + [f"isnan({c})" for c in S.CHECKED_COLUMNS if c in S.DOUBLE_DATA_COLUMNS])
    codes = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN ({', '.join(str(v) for v in d)}))" for c, d in S.CODE_DOMAINS.items())
    negs = " OR ".join(f"coalesce({c} < 0, false)" for c in S.NON_NEGATIVE_COLUMNS)
    return (
        f"list_filter([CASE WHEN {codes} THEN 'bad_code' END, CASE WHEN {negs} THEN 'negative_value' END, "
        f"CASE WHEN {nulls} THEN 'null_value' END], lambda x: x IS NOT NULL)"
    )


CURRENT_RECORDS_SQL = (
    "SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) AS _rn "
    "FROM churn_records) WHERE _rn = 1"
)

CLEAN_RECORDS_SQL = f"SELECT * FROM ({CURRENT_RECORDS_SQL}) WHERE len({_sql_rules()}) = 0"

UPSERT_RECORDS_SQL = f"SELECT {', '.join(S.RECORD_COLUMNS)} FROM ({CURRENT_RECORDS_SQL})"

DROP_REDUNDANT_SQL = f"SELECT record_id, {', '.join(S.INPUT_COLUMNS)}, churn AS label FROM ({CURRENT_RECORDS_SQL})"

VALIDATE_RECORDS_SQL = (
    f"SELECT DISTINCT record_id, loaded_at, rules FROM (SELECT record_id, loaded_at, {_sql_rules()} AS rules FROM churn_records) "
    "WHERE len(rules) > 0"
)

QUARANTINE_SUMMARY_SQL = f"""
WITH v AS ({VALIDATE_RECORDS_SQL}),
r AS (SELECT unnest(['null_value', 'bad_code', 'negative_value', 'any']) AS rule)
SELECT r.rule,
       CAST(count(v.record_id) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT v.record_id) AS BIGINT) AS n_records
FROM r LEFT JOIN v ON r.rule = 'any' OR list_contains(v.rules, r.rule)
GROUP BY r.rule
"""

MERGE_LATE_LABELS_SQL = f"""
WITH cur AS ({CURRENT_RECORDS_SQL}),
dec AS (SELECT record_id, arg_max(churn, decided_at) AS o_churn, max(decided_at) AS o_at
        FROM churn_outcomes WHERE churn IS NOT NULL GROUP BY record_id)
SELECT cur.record_id,
       coalesce(cur.churn, dec.o_churn) AS churn,
       CASE WHEN cur.churn IS NOT NULL THEN 'snapshot' WHEN dec.o_churn IS NOT NULL THEN 'outcome' END AS label_source,
       CASE WHEN cur.churn IS NULL THEN dec.o_at END AS decided_at
FROM cur LEFT JOIN dec ON cur.record_id = dec.record_id
"""

LABEL_COVERAGE_SQL = f"""
WITH m AS ({MERGE_LATE_LABELS_SQL}), cur AS ({CURRENT_RECORDS_SQL})
SELECT cur.snapshot_month,
       count(*) AS n_records,
       count(*) FILTER (WHERE m.label_source = 'snapshot') AS n_snapshot,
       count(*) FILTER (WHERE m.label_source = 'outcome') AS n_outcome,
       count(*) FILTER (WHERE m.churn IS NULL) AS n_unlabelled,
       count(*) FILTER (WHERE m.churn = 1) AS n_churn
FROM m JOIN cur ON m.record_id = cur.record_id
GROUP BY cur.snapshot_month
"""

PROFILE_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count({_sql_text(f.name)}) AS non_null, count(*) AS n_rows FROM churn_records"
    for i, f in enumerate(S.RECORD_SCHEMA.fields)
)

PROFILE_DISTINCT_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(DISTINCT {_sql_text(f.name)}) AS n_distinct FROM churn_records"
    for f in S.RECORD_SCHEMA.fields
)

PROFILE_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, "
    f"min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
    f"FROM (SELECT {_sql_value(c)} AS v FROM churn_records)"
    for c in S.DATA_COLUMNS
)

PROFILE_REPORT_SQL = (
    "SELECT s.column_name, s.data_type, s.non_null, d.n_distinct, x.mean, x.std, x.min, x.q25, x.q50, x.q75, x.max "
    f"FROM ({PROFILE_SCHEMA_SQL}) s JOIN ({PROFILE_DISTINCT_SQL}) d ON s.column_name = d.column_name "
    f"LEFT JOIN ({PROFILE_DESCRIBE_SQL}) x ON s.column_name = x.column_name"
)

OUTLIER_FENCES_SQL = (
    "WITH q AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(DISTINCT v) AS nd, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 "
        f"FROM (SELECT {_sql_value(c)} AS v FROM churn_records)"
        for c in S.DATA_COLUMNS
    )
    + "), f AS (SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q WHERE nd > 2), "
    + "c AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {_sql_value(c)} AS v FROM churn_records" for c in S.DATA_COLUMNS)
    + ") SELECT f.column_name, f.q1, f.q3, f.lower, f.upper, "
    + "CAST(count(*) FILTER (WHERE c.v < f.lower OR c.v > f.upper) AS BIGINT) AS n_outliers "
    + "FROM f JOIN c ON f.column_name = c.column_name GROUP BY f.column_name, f.q1, f.q3, f.lower, f.upper"
)

OUTLIER_SUMMARY_SQL = (
    f"SELECT column_name, n_outliers, round(lower, 3) AS lower, round(upper, 3) AS upper, "
    f"round(100.0 * n_outliers / (SELECT count(*) FROM churn_records), 2) AS pct FROM ({OUTLIER_FENCES_SQL}) WHERE n_outliers > 0"
)

OUTLIER_ROWS_SQL = (
    "WITH f AS ("
    + OUTLIER_FENCES_SQL
    + "), c AS ("
    + " UNION ALL ".join(
        f"SELECT record_id, loaded_at, '{c}' AS column_name, {_sql_value(c)} AS value FROM churn_records" for c in S.DATA_COLUMNS
    )
    + ") SELECT DISTINCT c.record_id, c.loaded_at, c.column_name, c.value FROM c JOIN f ON c.column_name = f.column_name "
    + "WHERE c.value < f.lower OR c.value > f.upper"
)

DROP_DUPLICATES_SQL = (
    f"SELECT record_id, loaded_at, subscriber_id, snapshot_month, {', '.join(S.DATA_COLUMNS)} FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY {', '.join(S.DATA_COLUMNS)} ORDER BY record_id, loaded_at) AS _rn "
    f"FROM churn_records) WHERE _rn = 1"
)

DUPLICATE_GROUPS_SQL = (
    f"SELECT {', '.join(S.DATA_COLUMNS)}, count(*) AS n_rows, count(DISTINCT record_id) AS n_record_ids, "
    f"min(record_id) AS keep_record_id FROM churn_records GROUP BY ALL HAVING count(*) >= 2"
)

PREVIEW_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY record_id, loaded_at) AS INTEGER) AS row_rank, {', '.join(S.RECORD_COLUMNS)} "
    f"FROM (SELECT * FROM churn_records ORDER BY record_id, loaded_at LIMIT 20)"
)

_MONTHLY_USAGE_SQL = (
    "SELECT subscriber_id, snapshot_month, count(*) AS n_records, "
    + ", ".join(f"sum(CASE WHEN {c} >= 0 THEN {c} END) AS {c}" for c in S.USAGE_COLUMNS)
    + f" FROM ({CURRENT_RECORDS_SQL}) GROUP BY subscriber_id, snapshot_month"
)

_BY_MONTH = "OVER (PARTITION BY subscriber_id ORDER BY snapshot_month ASC NULLS FIRST)"

SUBSCRIBER_HISTORY_SQL = (
    f"SELECT subscriber_id, snapshot_month, n_records, lag(snapshot_month) {_BY_MONTH} AS prev_month, "
    f"CAST(datediff('month', lag(snapshot_month) {_BY_MONTH}, snapshot_month) AS INTEGER) AS months_since_prev, "
    + ", ".join(f"{c}, {c} - lag({c}) {_BY_MONTH} AS {c}_change" for c in S.USAGE_COLUMNS)
    + f" FROM ({_MONTHLY_USAGE_SQL})"
)
