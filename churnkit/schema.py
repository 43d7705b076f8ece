"""Column roles of the subscriber snapshot table and of the churn model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 data columns of a subscriber snapshot, in table order (label last).
DATA_COLUMNS = [
    "call_failure",
    "complains",
    "subscription_length",
    "charge_amount",
    "seconds_of_use",
    "frequency_of_use",
    "frequency_of_sms",
    "distinct_called_numbers",
    "age_group",
    "tariff_plan",
    "status",
    "age",
    "customer_value",
    "churn",
]

LABEL = "churn"
RECORD_KEY = "record_id"
LOAD_TIME = "loaded_at"

# Metadata columns of the landed snapshot table.
META_COLUMNS = ["record_id", "subscriber_id", "snapshot_month", "source_file", "loaded_at"]
RECORD_COLUMNS = META_COLUMNS + DATA_COLUMNS

# The 13 columns checked for missing values (every data column but the label).
CHECKED_COLUMNS = [c for c in DATA_COLUMNS if c != LABEL]

# Columns that are model inputs before encoding (age_group duplicates age and is dropped).
INPUT_COLUMNS = [c for c in DATA_COLUMNS if c not in ("age_group", LABEL)]

# Skewed usage columns that get ln(1 + x), in the order the staged model lists them.
LOG_COLUMNS = [
    "seconds_of_use",
    "frequency_of_use",
    "frequency_of_sms",
    "distinct_called_numbers",
    "call_failure",
    "customer_value",
    "charge_amount",
]

# Monthly usage counts of a subscriber, tracked month over month.
USAGE_COLUMNS = [
    "call_failure",
    "seconds_of_use",
    "frequency_of_use",
    "frequency_of_sms",
    "distinct_called_numbers",
]

# Code columns that are one-hot encoded.
CATEGORICAL_COLUMNS = ["complains", "tariff_plan", "status"]

# Numeric model inputs in input order (everything that is not one-hot encoded).
NUMERIC_FEATURES = [c for c in INPUT_COLUMNS if c not in CATEGORICAL_COLUMNS]

# Domains used by record validation.
CODE_DOMAINS = {
    "complains": (0, 1),
    "tariff_plan": (1, 2),
    "status": (1, 2),
    "charge_amount": tuple(range(0, 10)),
    "age_group": (1, 2, 3, 4, 5),
}
# Columns that must not be negative: the counts and the value score.
NON_NEGATIVE_COLUMNS = [
    "call_failure",
    "subscription_length",
    "seconds_of_use",
    "frequency_of_use",
    "frequency_of_sms",
    "distinct_called_numbers",
    "customer_value",
]

VALIDATION_RULES = ["null_value", "bad_code", "negative_value"]

DOUBLE_DATA_COLUMNS = {"customer_value"}


def data_type(column: str) -> T.DataType:
    """Spark type of a data column."""
    return T.DoubleType() if column in DOUBLE_DATA_COLUMNS else T.LongType()


RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("subscriber_id", T.LongType()),
        T.StructField("snapshot_month", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
    + [T.StructField(c, data_type(c)) for c in DATA_COLUMNS]
)
