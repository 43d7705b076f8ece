"""Record-level cleaning of the landed snapshot table.

* ``current_records``: the latest load of each ``record_id`` (redeliveries and
  corrections collapse). A ``row_number() == 1`` filter over a window keyed by
  ``record_id`` is planned with a partial ``WindowGroupLimit`` before the shuffle,
  so repeated loads are reduced map-side.
* ``validation_rules`` / ``validate_records``: domain rules per row.
* ``clean_records``: current records that break no rule.
* ``merge_late_labels``: fill missing labels from late decisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit import schema as S
from churnkit.functions.columns import missing
from churnkit.sources.workspace import materialize


def current_records(records: DataFrame) -> DataFrame:
    """Per record_id, the row with the greatest loaded_at (rows equal in both are identical)."""
    w = Window.partitionBy(S.RECORD_KEY).orderBy(F.col(S.LOAD_TIME).desc())
    return records.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def rule_null_value(columns: list[str]) -> Column:
    conds = []
    for c in S.CHECKED_COLUMNS:
        if c in columns:
            conds.append(missing(c) if c in S.DOUBLE_DATA_COLUMNS else F.col(c).isNull())
    return _any(conds)


def rule_bad_code(columns: list[str]) -> Column:
    conds = [
        F.col(c).isNotNull() & ~F.col(c).isin(*domain)
        for c, domain in S.CODE_DOMAINS.items()
        if c in columns
    ]
    return _any(conds)


def rule_negative_value(columns: list[str]) -> Column:
    conds = [F.col(c) < 0 for c in S.NON_NEGATIVE_COLUMNS if c in columns]
    return _any(conds)


def validation_rules(columns: list[str]) -> Column:
    """Sorted array of broken rule names; columns absent from ``columns`` are not checked."""
    return F.array_compact(
        F.array(
            F.when(rule_bad_code(columns), F.lit("bad_code")),
            F.when(rule_negative_value(columns), F.lit("negative_value")),
            F.when(rule_null_value(columns), F.lit("null_value")),
        )
    )


def validation_rules_where_present(present: Column) -> Column:
    """Like ``validation_rules`` but a column is checked only where ``present`` (an array of
    column names, e.g. the columns a CSV file's header carries) lists it."""

    def only(c: str, cond: Column) -> Column:
        return F.array_contains(present, F.lit(c)) & F.coalesce(cond, F.lit(False))

    nulls = [only(c, missing(c) if c in S.DOUBLE_DATA_COLUMNS else F.col(c).isNull()) for c in S.CHECKED_COLUMNS]
    codes = [only(c, F.col(c).isNotNull() & ~F.col(c).isin(*d)) for c, d in S.CODE_DOMAINS.items()]
    negs = [only(c, F.col(c) < 0) for c in S.NON_NEGATIVE_COLUMNS]
    return F.array_compact(
        F.array(
            F.when(_any(codes), F.lit("bad_code")),
            F.when(_any(negs), F.lit("negative_value")),
            F.when(_any(nulls), F.lit("null_value")),
        )
    )


def with_rules(df: DataFrame) -> DataFrame:
    return df.withColumn("rules", validation_rules(df.columns))


def validate_records(records: DataFrame) -> DataFrame:
    """(record_id, loaded_at, rules) for each distinct load that breaks a rule.

    Only the failing rows reach the de-duplicating shuffle.
    """
    bad = with_rules(records).filter(F.size("rules") > 0).select(S.RECORD_KEY, S.LOAD_TIME, "rules")
    return bad.dropDuplicates([S.RECORD_KEY, S.LOAD_TIME])


def clean_records(records: DataFrame) -> DataFrame:
    """Current records breaking no validation rule."""
    cur = current_records(records)
    return cur.filter(F.size(validation_rules(cur.columns)) == 0)


def labelled(df: DataFrame) -> DataFrame:
    return df.filter(F.col(S.LABEL).isNotNull())


def latest_decisions(outcomes: DataFrame) -> DataFrame:
    """Per record_id, the latest decision with a non-null label."""
    return (
        outcomes.filter(F.col("churn").isNotNull())
        .groupBy(S.RECORD_KEY)
        .agg(
            F.max_by("churn", "decided_at").alias("outcome_churn"),
            F.max("decided_at").alias("outcome_decided_at"),
        )
    )


def merge_late_labels(current: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Current records with the label filled from late decisions.

    Adds ``label_source`` ('snapshot', 'outcome' or NULL) and ``decided_at``; the
    ``churn`` column holds the merged label. Both sides are hash-partitioned by
    record_id, so the join reuses their partitioning.
    """
    dec = latest_decisions(outcomes)
    joined = current.join(dec, S.RECORD_KEY, "left")
    snap = F.col("churn").isNotNull()
    return (
        joined.withColumn(
            "label_source",
            F.when(snap, F.lit("snapshot")).when(F.col("outcome_churn").isNotNull(), F.lit("outcome")),
        )
        .withColumn("decided_at", F.when(~snap, F.col("outcome_decided_at")))
        .withColumn("churn", F.coalesce(F.col("churn"), F.col("outcome_churn")))
        .drop("outcome_churn", "outcome_decided_at")
    )


def quarantine_summary(violations: DataFrame, spark) -> DataFrame:
    """Rows and distinct record_ids per rule (and 'any'), zero rows included."""
    per_rule = violations.select(S.RECORD_KEY, F.explode("rules").alias("rule"))
    any_rule = violations.select(S.RECORD_KEY, F.lit("any").alias("rule"))
    counts = (
        per_rule.unionByName(any_rule)
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(S.RECORD_KEY).alias("n_records"))
    )
    names = spark.createDataFrame([(r,) for r in S.VALIDATION_RULES + ["any"]], "rule string")
    return (
        F.broadcast(names)
        .join(counts, "rule", "left")
        .select(
            "rule",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        )
    )


def label_coverage(merged: DataFrame) -> DataFrame:
    """Per snapshot month: records labelled in the snapshot, labelled late, unlabelled, churned."""
    return merged.groupBy("snapshot_month").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("label_source") == "snapshot").alias("n_snapshot"),
        F.count_if(F.col("label_source") == "outcome").alias("n_outcome"),
        F.count_if(F.col("churn").isNull()).alias("n_unlabelled"),
        F.count_if(F.col("churn") == 1).alias("n_churn"),
    )


def with_attributes(df: DataFrame, attributes: DataFrame, key: str, share: int = 1000) -> DataFrame:
    """Left join of ``attributes`` (one row per key), with keys that hold many rows kept out of the shuffle.

    A key with more than one in ``share`` of the rows is hot. There are fewer than
    ``share`` such keys, so their attributes are broadcast whatever the tables'
    size; all other rows meet their attributes in an ordinary join. ``df`` is read
    three times and should be a stored table.
    """
    least = df.count() / share
    hot = df.groupBy(key).count().where(F.col("count") > least).where(F.col(key).isNotNull()).select(key)
    hot = materialize(hot, df.sparkSession, "hot-keys")
    few = F.broadcast(attributes.join(F.broadcast(hot), key, "left_semi"))
    spread = df.join(F.broadcast(hot), key, "left_semi").join(few, key, "left")
    return spread.unionByName(df.join(F.broadcast(hot), key, "left_anti").join(attributes, key, "left"))
