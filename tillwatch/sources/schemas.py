"""Explicit schemas for all inputs. No job infers column types from data."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(18, 2)
BIGINT = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema with the given columns appended, or their types overridden if they already exist."""
    return build_schema(**{field.name: field.dataType for field in schema} | columns)


TRANSACTIONS = build_schema(
    id=BIGINT,
    txn_date=TEXT,
    client_id=BIGINT,
    card_id=BIGINT,
    amount=TEXT,
    use_chip=TEXT,
    merchant_id=BIGINT,
    merchant_city=TEXT,
    merchant_state=TEXT,
    zip=TEXT,
    mcc=INT,
    errors=TEXT,
)

LABELS = build_schema(id=BIGINT, fraud_target=TEXT)

CARDHOLDERS = build_schema(
    id=BIGINT,
    current_age=INT,
    retirement_age=INT,
    birth_year=INT,
    birth_month=INT,
    gender=TEXT,
    address=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    per_capita_income=TEXT,
    yearly_income=TEXT,
    total_debt=TEXT,
    credit_score=INT,
    num_credit_cards=INT,
)

CARDS = build_schema(
    id=BIGINT,
    client_id=BIGINT,
    card_brand=TEXT,
    card_type=TEXT,
    card_number=TEXT,
    expires=TEXT,
    cvv=INT,
    has_chip=TEXT,
    num_cards_issued=INT,
    credit_limit=TEXT,
    acct_open_date=TEXT,
    year_pin_last_changed=INT,
    card_on_dark_web=TEXT,
)

MERCHANTS = build_schema(
    id=BIGINT, merchant_city=TEXT, merchant_state=TEXT, zip=TEXT, mcc=INT, mcc_full=TEXT
)

BOUNDARY_FEATURES = build_schema(feature_no=BIGINT, feature=TEXT)

EXPORT_LINES = build_schema(line_id=BIGINT, file_name=TEXT, line_text=TEXT)

HOLDOUT_SCORES = build_schema(id=BIGINT, true_label=INT, p_tier1=DOUBLE, p_tier2=DOUBLE)

TRIAL_SCORES = build_schema(id=BIGINT, trial=TEXT, score=DOUBLE)

MESSAGES = build_schema(seq=BIGINT, appended_at=TIME, msg_key=TEXT, payload=TEXT)

# The JSON payload of an unscored payment.
RAW_EVENT = build_schema(
    id=BIGINT,
    order_time=TIME,
    client_id=BIGINT,
    card_id=BIGINT,
    merchant_id=BIGINT,
    amount=AMOUNT,
    use_chip=TEXT,
    error=TEXT,
)

# The JSON payload of a scored payment. Consumers decode only the fields that they need.
SCORED_EVENT = extend_schema(
    RAW_EVENT, order_id=BIGINT, is_valid=FLAG, is_fraud=FLAG, is_severe_fraud=FLAG
)

# A scored payment as published by our scorer, with the probabilities and thresholds used to derive its flags.
DECISION = extend_schema(
    RAW_EVENT,
    is_valid=FLAG,
    p_tier1=DOUBLE,
    p_tier2=DOUBLE,
    th1=DOUBLE,
    th2=DOUBLE,
    is_fraud=FLAG,
    is_severe_fraud=FLAG,
)
