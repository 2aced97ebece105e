"""Model feature sets and the functions that build them from typed transactions.

Builders add columns and preserve existing ones, such as the label or split. They scan their
input more than once, so pass a materialized table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import signals
from tillwatch.functions.numbers import finite_or_zero, safe_divide
from tillwatch.functions.text import (
    UNKNOWN,
    normalise_category_code,
    or_default,
    ordinal_encode,
)
from tillwatch.functions.times import to_local_timestamp
from tillwatch.operators.cleaning import ONLINE
from tillwatch.operators.encodings import RiskEncoder, build_state_codes
from tillwatch.operators.enrichment import LABEL, with_client_and_own_card, with_labels
from tillwatch.operators.velocity import (
    VELOCITY_COLUMNS,
    with_card_velocity,
    with_client_velocity,
)
from tillwatch.sources.master import MasterData
from tillwatch.sources.storage import materialize


@dataclass(frozen=True)
class FeatureSet:
    """A model's ordered input columns: numeric features first, then nominal categorical features."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def training_table(self, df: DataFrame) -> DataFrame:
        """Select the id, feature and label columns."""
        return df.select("id", *self.columns, LABEL)


_PAYMENT_FEATURES = (
    "amount",
    "utilization_ratio",
    "amount_income_ratio",
    "tech_mismatch",
    "pin_years_gap",
    "num_credit_cards",
    "hour",
    "is_night",
)
_CLIENT_FEATURES = ("current_age", "credit_score")

BASIC = FeatureSet(
    (
        "amount",
        "state_index",
        "state_freq",
        "current_age",
        "is_male",
        "debt_percent",
        "brand_code",
        "type_code",
        "pin_years_gap",
    )
)
CONTEXT = FeatureSet(
    (*_PAYMENT_FEATURES, "mcc_risk", "state_risk", "zip_risk", *_CLIENT_FEATURES)
)
VELOCITY = FeatureSet((*CONTEXT.numeric, *VELOCITY_COLUMNS))
DEPLOYED = FeatureSet(
    (*_PAYMENT_FEATURES, *VELOCITY_COLUMNS, *_CLIENT_FEATURES),
    ("mcc", "merchant_state", "zip", "use_chip", "card_brand"),
)
DEPLOYED_NUMERIC = FeatureSet(DEPLOYED.numeric)
WITH_ANOMALY = FeatureSet((*DEPLOYED.numeric, "anomaly_score"), DEPLOYED.categorical)
COMPACT = FeatureSet(
    (
        "amount",
        "utilization_ratio",
        "mcc_risk",
        "zip_risk",
        "merchant_state_risk",
        "tech_mismatch",
        "pin_years_gap",
        "time_diff_seconds",
        "count_24h",
        "hour",
        "is_night",
        *_CLIENT_FEATURES,
    )
)
ANOMALY_INPUTS = (
    "amount",
    "utilization_ratio",
    "amount_income_ratio",
    *VELOCITY_COLUMNS,
    "pin_years_gap",
    *_CLIENT_FEATURES,
)

# Categories for the basic feature set, in ordinal encoding order.
GENDERS = ("Female", "Male")
CARD_BRANDS = ("Visa", "Mastercard", "Discover", "Amex")
CARD_TYPES = ("Credit", "Debit", "Debit (Prepaid)")

# The reference year for PIN age and the master data columns used at serving time.
SERVING_PIN_YEAR = 2020
SERVING_ATTRIBUTES = (
    *_CLIENT_FEATURES,
    "yearly_income",
    "credit_limit",
    "has_chip",
    "year_pin_last_changed",
    "num_cards_issued",
    "card_brand",
    "mcc",
    "merchant_state",
    "zip",
)


def fill_missing_with_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null, NaN and infinite values in the given columns with zero."""
    return df.withColumns({name: finite_or_zero(F.col(name)) for name in columns})


def _payment_signals(time_col: str, pin_reference_year: Column) -> dict[str, Column]:
    """Return the row-level feature expressions shared by training and serving."""
    amount = F.col("amount")
    hour = F.hour(to_local_timestamp(F.col(time_col)))
    return {
        "utilization_ratio": signals.utilization_ratio(amount, F.col("credit_limit")),
        "amount_income_ratio": signals.amount_income_ratio(
            amount, F.col("yearly_income")
        ),
        "tech_mismatch": signals.tech_mismatch(F.col("has_chip"), F.col("use_chip")),
        "pin_years_gap": F.try_subtract(
            pin_reference_year, F.col("year_pin_last_changed")
        ),
        "hour": hour,
        "is_night": signals.is_night(hour),
    }


def latest_year(transactions: DataFrame) -> Column:
    """Return the latest transaction year as a scalar subquery. Training computes PIN age relative to it."""
    return transactions.select(F.year(to_local_timestamp(F.max("txn_time")))).scalar()


def with_risk_signals(
    transactions: DataFrame, master: MasterData, pin_reference_year: Column
) -> DataFrame:
    """Add the attributes of the client and the client's own card, and the risk signals derived from them."""
    return with_client_and_own_card(transactions, master).withColumns(
        _payment_signals("txn_time", pin_reference_year)
    )


def build_deployed_features(transactions: DataFrame, master: MasterData) -> DataFrame:
    """Build the ``DEPLOYED`` features. Missing numeric values stay null; categorical values are never null."""
    return with_risk_signals(
        with_client_velocity(transactions), master, latest_year(transactions)
    )


def build_serving_features(
    events: DataFrame, pin_reference_year: int = SERVING_PIN_YEAR
) -> DataFrame:
    """The ``DEPLOYED`` set for live events that carry ``SERVING_ATTRIBUTES`` and live velocity.

    Unlike in training, amounts keep their sign, categories come from the merchant table, and
    ``num_credit_cards`` is the number of cards issued on the account.
    """
    features = events.withColumns(
        {
            **_payment_signals("order_time", F.lit(pin_reference_year)),
            "num_credit_cards": F.col("num_cards_issued"),
            "mcc": normalise_category_code(F.col("mcc")),
            "merchant_state": or_default(F.col("merchant_state"), ONLINE),
            "zip": normalise_category_code(F.col("zip")),
            "use_chip": or_default(F.col("use_chip")),
            "card_brand": or_default(F.col("card_brand")),
        }
    )
    return fill_missing_with_zero(features, DEPLOYED.numeric)


def with_risk_rates(transactions: DataFrame, risk: RiskEncoder) -> DataFrame:
    """Add ``mcc_risk``, ``state_risk`` and ``zip_risk``. A missing zip falls back to the overall rate."""
    encoded = risk.apply(
        transactions,
        {"mcc": "mcc_risk", "merchant_state": "state_risk", "zip": "zip_risk"},
    )
    return encoded.withColumn(
        "zip_risk",
        F.when(F.col("zip") != UNKNOWN, F.col("zip_risk")).otherwise(risk.overall_risk),
    )


def _with_context_features(
    transactions: DataFrame,
    master: MasterData,
    risk: RiskEncoder,
    pin_reference_year: Column,
) -> DataFrame:
    return with_risk_rates(
        with_risk_signals(transactions, master, pin_reference_year), risk
    ).withColumns(
        {
            "utilization_ratio": safe_divide(F.col("amount"), F.col("credit_limit")),
            "mcc_risk": F.when(F.col("mcc") != UNKNOWN, F.col("mcc_risk")),
        }
    )


def context_features(
    transactions: DataFrame, master: MasterData, risk: RiskEncoder
) -> DataFrame:
    """Build the ``CONTEXT`` features. Undefined values become 0, including zero-limit utilization and unknown MCC risk."""
    return fill_missing_with_zero(
        _with_context_features(transactions, master, risk, latest_year(transactions)),
        CONTEXT.numeric,
    )


def velocity_features(
    transactions: DataFrame, master: MasterData, risk: RiskEncoder
) -> DataFrame:
    """Build the ``VELOCITY`` features: ``CONTEXT`` plus per-client velocity."""
    features = _with_context_features(
        with_client_velocity(transactions), master, risk, latest_year(transactions)
    )
    return fill_missing_with_zero(features, VELOCITY.numeric)


def compact_features(
    transactions: DataFrame, master: MasterData, risk: RiskEncoder
) -> DataFrame:
    """Build the ``COMPACT`` features, with per-card velocity and unknown codes encoded as their own category."""
    features = with_risk_signals(
        with_card_velocity(transactions), master, latest_year(transactions)
    )
    features = risk.apply(
        features,
        {"mcc": "mcc_risk", "zip": "zip_risk", "merchant_state": "merchant_state_risk"},
    )
    return fill_missing_with_zero(features, COMPACT.numeric)


def build_basic_features(
    error_free_transactions: DataFrame, labels: DataFrame, master: MasterData
) -> DataFrame:
    """Build the ``BASIC`` features for labelled transactions with a known client and card."""
    joined = (
        with_labels(error_free_transactions, labels)
        .join(master.clients, "client_id")
        .join(master.cards, "card_id")
    )
    features = joined.select(
        "id",
        "amount",
        "merchant_state",
        "current_age",
        ordinal_encode(F.col("gender"), GENDERS).alias("is_male"),
        signals.debt_percent(F.col("total_debt"), F.col("yearly_income")).alias(
            "debt_percent"
        ),
        ordinal_encode(F.col("card_brand"), CARD_BRANDS).alias("brand_code"),
        ordinal_encode(F.col("card_type"), CARD_TYPES).alias("type_code"),
        "year_pin_last_changed",
        LABEL,
    )
    features = materialize(features, "basic-features")
    row_count, latest_pin_year = features.agg(
        F.count("*"), F.max("year_pin_last_changed")
    ).first()
    state_freqs = features.groupBy("merchant_state").agg(
        safe_divide(F.count("*"), F.lit(row_count)).alias("state_freq")
    )
    states = (
        build_state_codes(error_free_transactions)
        .select("merchant_state", "state_index")
        .join(state_freqs, "merchant_state")
    )
    return features.join(
        materialize(states, "state-codes"), "merchant_state"
    ).withColumn(
        "pin_years_gap",
        F.try_subtract(
            F.lit(latest_pin_year).cast("int"), F.col("year_pin_last_changed")
        ),
    )
