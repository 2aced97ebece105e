"""Parse the master tables and build customer views from them."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import money_sum
from tillwatch.functions.signals import age_group, debt_to_income
from tillwatch.functions.text import blank_to_null, read_code, read_money, remove_chars
from tillwatch.sources.master import CLIENT_MONEY_COLUMNS

NO_STATE = "none"

# The views are defined in SQL because that is how a catalog stores them.
_CLIENT_PROFILES_SQL = f"""
    SELECT id AS client_id, current_age, {age_group("current_age")} AS age_group, gender, address, latitude, longitude,
           per_capita_income, yearly_income, total_debt, {debt_to_income("total_debt", "yearly_income")} AS dti_ratio,
           credit_score, num_credit_cards, state_code, state_name
    FROM {{cardholders}} LEFT JOIN {{state_map}} AS homes ON homes.client_id = id"""

# Spark's skew join handles clients with many cards in an inner join of freshly shuffled sides, but not in a left join.
MARKETING_VIEW_SQL = f"""
    WITH clients AS ({_CLIENT_PROFILES_SQL}),
    owned AS (SELECT client_id, id AS card_id, card_brand, card_type, credit_limit FROM {{cards}})
    SELECT * FROM (SELECT /*+ REBALANCE */ * FROM clients) JOIN owned USING (client_id)
    UNION ALL
    SELECT *, NULL, NULL, NULL, NULL FROM clients ANTI JOIN (SELECT DISTINCT client_id FROM owned) USING (client_id)"""


def _clean_text(text: Column) -> Column:
    return blank_to_null(remove_chars(text, "$"))


def _parse_columns(
    raw_df: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Apply each string column's parser. By default, strip dollar signs and convert blanks to null."""
    string_cols = [name for name, data_type in raw_df.dtypes if data_type == "string"]
    return raw_df.withColumns(
        {name: parsers.get(name, _clean_text)(F.col(name)) for name in string_cols}
    )


def parse_cardholders(raw_df: DataFrame) -> DataFrame:
    """Parse raw cardholders, converting the income and debt columns to monetary amounts."""
    return _parse_columns(raw_df, dict.fromkeys(CLIENT_MONEY_COLUMNS, read_money))


def parse_cards(raw_df: DataFrame) -> DataFrame:
    """Parse raw cards, converting ``credit_limit`` to a monetary amount. Card numbers and dates remain strings."""
    return _parse_columns(raw_df, {"credit_limit": read_money})


def parse_merchants(raw_df: DataFrame) -> DataFrame:
    """Parse raw merchants, converting ``zip`` to a number."""
    return _parse_columns(raw_df, {"zip": read_code})


def split_orphan_cards(
    cards: DataFrame, cardholders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split cards into those with a known or null ``client_id``, and orphans that reference an unknown client."""
    owners_df = cardholders.select(F.col("id").alias("known_owner"))
    joined_df = cards.join(
        owners_df, F.col("client_id") == F.col("known_owner"), "left"
    )
    is_valid = F.col("client_id").eqNullSafe(F.col("known_owner"))
    return joined_df.filter(is_valid).drop("known_owner"), joined_df.filter(
        ~is_valid
    ).drop("known_owner")


def build_marketing_view(
    cardholders: DataFrame, cards: DataFrame, state_map: DataFrame
) -> DataFrame:
    """Return one row per client and card (or one if they have none), with age group, debt-to-income ratio and state."""
    return cardholders.sparkSession.sql(
        MARKETING_VIEW_SQL, cardholders=cardholders, cards=cards, state_map=state_map
    )


def summarize_segments(
    cardholders: DataFrame, cards: DataFrame, state_map: DataFrame
) -> DataFrame:
    """Aggregate client and card counts, credit limits, mean income and mean credit score by state and age group.

    Cards are pre-aggregated per client, so that clients with several cards are counted only once.
    """
    card_totals_df = cards.groupBy("client_id").agg(
        F.count("*").alias("cards"), F.sum("credit_limit").alias("limits")
    )
    profiles_df = cardholders.sparkSession.sql(
        _CLIENT_PROFILES_SQL, cardholders=cardholders, state_map=state_map
    )
    clients_df = profiles_df.join(card_totals_df, "client_id", "left")
    return clients_df.groupBy(
        F.coalesce("state_code", F.lit(NO_STATE)).alias("state_code"), "age_group"
    ).agg(
        F.count("*").alias("client_cnt"),
        F.coalesce(F.sum("cards"), F.lit(0)).alias("card_cnt"),
        money_sum(F.col("limits")).alias("credit_limit_sum"),
        F.avg(F.col("yearly_income").cast("double")).alias("mean_income"),
        F.avg("credit_score").alias("mean_credit_score"),
    )
