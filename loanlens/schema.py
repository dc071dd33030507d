"""Layouts of the loan files and the fixed constants of the credit-risk rules."""

from __future__ import annotations

from pyspark.sql import types as T

# Origination file: 0-based position, column name and Spark type of the
# twelve fields the feature job reads.
ORIGINATION_FIELDS: list[tuple[int, str, str]] = [
    (0, "CREDIT_SCORE", "long"),
    (2, "FIRST_TIME_HOMEBUYER_FLAG", "string"),
    (6, "NUMBER_OF_UNITS", "long"),
    (7, "OCCUPANCY_STATUS", "string"),
    (9, "DTI", "long"),
    (10, "ORIGINAL_UPB", "long"),
    (12, "ORIGINAL_INTEREST_RATE", "double"),
    (13, "CHANNEL", "string"),
    (19, "LOAN_SEQUENCE_NUMBER", "string"),
    (20, "LOAN_PURPOSE", "string"),
    (21, "ORIGINAL_LOAN_TERM", "long"),
    (28, "HARP_INDICATOR", "string"),
]
# The origination layout has 31 fields; a record needs at least 29 (up to HARP).
ORIGINATION_MIN_FIELDS = 29

# Performance file: 0-based positions of the named text fields.
PERFORMANCE_FIELDS: list[tuple[int, str]] = [
    (0, "LOAN_SEQUENCE_NUMBER"),
    (1, "MONTHLY_REPORTING_PERIOD"),
    (3, "CURRENT_LOAN_DELINQUENCY_STATUS"),
    (8, "ZERO_BALANCE_CODE"),
]
# All fields of the performance file, in order.
PERFORMANCE_COLUMNS = [
    "loan_sequence_number",
    "monthly_reporting_period",
    "current_actual_upb",
    "current_loan_delinquency_status",
    "loan_age",
    "remaining_months_to_maturity",
    "repurchase_flag",
    "modification_flag",
    "zero_balance_code",
    "zero_balance_effective_date",
    "current_interest_rate",
]
PERFORMANCE_LAYOUT_FIELDS = len(PERFORMANCE_COLUMNS)
PERFORMANCE_MIN_FIELDS = 9

# Credit score bounds: valid range and fixed min-max scaling bounds.
CREDIT_SCORE_MIN = 301
CREDIT_SCORE_MAX = 850
# Sentinels meaning "not available".
TEXT_NOT_AVAILABLE = "9"
DTI_NOT_AVAILABLE = 999
# Units: a row is kept when below this value.
MAX_UNITS_EXCLUSIVE = 5

# Delinquency status (months behind) from which a loan counts as defaulted.
DEFAULT_STATUS_MONTHS = 3
# Zero balance codes that mark an adverse end: short sale, repurchase, REO disposition.
ADVERSE_ZERO_BALANCE_CODES = ["03", "06", "09"]
# Zero balance code of a voluntary prepayment.
PREPAID_ZERO_BALANCE_CODE = "01"
# Delinquency status text of an REO acquisition.
REO_STATUS = "R"

# Nominal origination columns that are one-hot encoded, in output order.
NOMINAL_COLUMNS = ["OCCUPANCY_STATUS", "CHANNEL", "LOAN_PURPOSE"]

# Hold-out split: md5 of '<seed>:<loan number>', first 8 hex digits mod 10000.
SPLIT_SEED = 42
SPLIT_BUCKETS = 10000
TEST_BUCKETS = 3000

KEY = "LOAN_SEQUENCE_NUMBER"
LABEL = "label"

# Raw table column names (lower case, as delivered).
RAW_ORIGINATION_COLUMNS = {
    "loan_sequence_number": "LOAN_SEQUENCE_NUMBER",
    "credit_score": "CREDIT_SCORE",
    "first_time_homebuyer_flag": "FIRST_TIME_HOMEBUYER_FLAG",
    "number_of_units": "NUMBER_OF_UNITS",
    "occupancy_status": "OCCUPANCY_STATUS",
    "dti": "DTI",
    "original_upb": "ORIGINAL_UPB",
    "original_interest_rate": "ORIGINAL_INTEREST_RATE",
    "channel": "CHANNEL",
    "loan_purpose": "LOAN_PURPOSE",
    "original_loan_term": "ORIGINAL_LOAN_TERM",
    "harp_indicator": "HARP_INDICATOR",
}
RAW_PERFORMANCE_COLUMNS = {
    "loan_sequence_number": "LOAN_SEQUENCE_NUMBER",
    "current_loan_delinquency_status": "CURRENT_LOAN_DELINQUENCY_STATUS",
    "zero_balance_code": "ZERO_BALANCE_CODE",
}

LABEL_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField(LABEL, T.IntegerType()),
    ]
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

CONFUSION_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("rate", T.DoubleType()),
    ]
)


def all_text_schema(n_fields: int) -> T.StructType:
    """Schema of a headerless delimited file read with every field as text."""
    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(n_fields)])
