"""DuckDB SQL reference queries that reproduce the results of ``tillwatch.plans.ingest``."""

from __future__ import annotations

from tillwatch.plans import shared_sql as sql


def _parse_integer_field(position: int, data_type: str = "BIGINT") -> str:
    return f"TRY_CAST(regexp_extract(fields[{position}], '^-?[0-9]+$') AS {data_type})"


_QUOTE = '"'
_FIELD_AFTER_COMMA_PATTERN = ',("(?:[^"]|"")*"|[^,]*)'

EXPORT_TRANSACTIONS = f"""
WITH records AS (
    SELECT line_id,
           [CASE WHEN starts_with(field, '{_QUOTE}')
                 THEN replace(field[2:-2], '{_QUOTE * 2}', '{_QUOTE}') ELSE field END
            FOR field IN regexp_extract_all(',' || line_text, '{_FIELD_AFTER_COMMA_PATTERN}', 1)] AS fields
    FROM export_lines
    WHERE len(string_split(line_text, '{_QUOTE}')) % 2 = 1
)
SELECT line_id, {_parse_integer_field(1)} AS id, {sql.parse_timestamp("fields[2]")} AS txn_time,
       {_parse_integer_field(3)} AS client_id, {_parse_integer_field(4)} AS card_id, {sql.parse_amount("fields[5]")} AS amount,
       {sql.null_if_blank("fields[6]")} AS use_chip, {_parse_integer_field(7)} AS merchant_id,
       {sql.null_if_blank("fields[8]")} AS merchant_city, {sql.null_if_blank("fields[9]")} AS merchant_state,
       {sql.parse_postal_code("fields[10]")} AS zip, {_parse_integer_field(11, "INTEGER")} AS mcc, {sql.null_if_blank("fields[12]")} AS errors
FROM records
WHERE len(fields) = 12 AND id IS NOT NULL
"""

_EVENTS_CTE = f"""
publishable AS (
    SELECT * FROM (
        SELECT id, txn_date AS order_time, client_id, card_id, merchant_id,
               {sql.parse_amount("regexp_replace(amount, '[^0-9.-]', '', 'g')")} AS amount,
               use_chip, coalesce({sql.null_if_blank("errors")}, '-') AS error
        FROM card_transactions
    ) WHERE amount IS NOT NULL AND client_id IS NOT NULL AND card_id IS NOT NULL AND merchant_id IS NOT NULL
)"""

PUBLISHED_EVENTS = (
    f"WITH {_EVENTS_CTE} SELECT client_id::VARCHAR AS msg_key, * FROM publishable"
)

DEDUPLICATED_EVENTS = f"""
WITH {_EVENTS_CTE}
SELECT (row_number() OVER (ORDER BY id))::INTEGER AS row_no, * FROM (SELECT DISTINCT * FROM publishable)
QUALIFY row_no <= 5
"""
