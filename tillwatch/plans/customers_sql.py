"""DuckDB SQL reference queries for ``tillwatch.plans.customers``."""

from __future__ import annotations

from tillwatch.plans import shared_sql as sql


def clean_text_columns(*columns: str) -> str:
    """Build a select list that strips dollar signs from master data text columns and converts blanks to null."""
    return ", ".join(
        sql.null_if_blank(f"replace({column}, '$', '')") + f" AS {column}"
        for column in columns
    )


STATES_CTE = """
states AS (
    SELECT feature ->> '$.properties.STUSPS' AS state_code, feature ->> '$.properties.NAME' AS state_name,
           feature ->> '$.properties.STATEFP' AS statefp,
           CASE feature ->> '$.geometry.type'
               WHEN 'Polygon' THEN [TRY_CAST(feature -> '$.geometry.coordinates' AS DOUBLE[][][])]
               WHEN 'MultiPolygon' THEN TRY_CAST(feature -> '$.geometry.coordinates' AS DOUBLE[][][][])
           END AS polygons
    FROM (SELECT feature_no, TRY_CAST(feature AS JSON) AS feature FROM state_boundaries)
    WHERE state_code <> '' AND state_name <> '' AND polygons IS NOT NULL
    QUALIFY feature_no = max(feature_no) OVER (PARTITION BY state_code)
)"""

_HOMES_CTE = f"""{STATES_CTE},
parts AS (
    SELECT state_code, state_name, generate_subscripts(polygons, 1) AS part_no, unnest(polygons) AS part FROM states
),
rings AS (SELECT * EXCLUDE (part), generate_subscripts(part, 1) AS ring_no, unnest(part) AS ring FROM parts),
edges AS (
    SELECT * EXCLUDE (a, b), a[1] AS xa, a[2] AS ya, b[1] AS xb, b[2] AS yb
    FROM (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
),
ring_tests AS (
    SELECT id, state_code, state_name, part_no, ring_no,
           count(*) FILTER (
               (ya > latitude) <> (yb > latitude) AND longitude < xa + (latitude - ya) * (xb - xa) / nullif(yb - ya, 0)
           ) % 2 = 1 AS encloses,
           bool_or(
               (xb - xa) * (latitude - ya) = (longitude - xa) * (yb - ya)
               AND longitude BETWEEN least(xa, xb) AND greatest(xa, xb)
           ) AS touches
    FROM cardholders JOIN edges ON latitude BETWEEN least(ya, yb) AND greatest(ya, yb)
    WHERE isfinite(longitude)
    GROUP BY ALL
),
homes AS (
    SELECT id AS client_id, state_code, state_name FROM ring_tests
    GROUP BY id, state_code, state_name, part_no
    HAVING bool_or(ring_no = 1 AND encloses) AND NOT bool_or(touches OR (ring_no > 1 AND encloses))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY state_code) = 1
)"""

_MARKETING_CTE = f"""{_HOMES_CTE}, {sql.MASTER_DATA},
marketing AS (
    SELECT c.id AS client_id, current_age,
           CASE WHEN current_age < 20 THEN '<20' WHEN current_age < 60 THEN (current_age // 10) || '0s'
                ELSE '60+' END AS age_group,
           {clean_text_columns("gender", "address")}, latitude, longitude, per_capita_income, yearly_income, total_debt,
           ({sql.rounded_quotient("total_debt", "yearly_income", 5, False)})::DECIMAL(20,5) AS dti_ratio,
           credit_score, num_credit_cards, state_code, state_name,
           k.id AS card_id, {clean_text_columns("card_brand", "card_type")}, credit_limit
    FROM clients c LEFT JOIN homes h ON h.client_id = c.id LEFT JOIN cards k ON k.client_id = c.id
)"""

HOME_STATES = f"WITH {_HOMES_CTE} SELECT * FROM homes"

MARKETING_VIEW = f"WITH {_MARKETING_CTE} SELECT * FROM marketing"

MAPPING_COVERAGE = f"""
WITH {_HOMES_CTE}
SELECT count(*) AS client_cnt, count(*) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS located_cnt,
       count(state_code) AS mapped_cnt, located_cnt - mapped_cnt AS unmapped_cnt,
       mapped_cnt / nullif(located_cnt, 0) AS coverage
FROM cardholders LEFT JOIN homes ON client_id = id
"""

MARKETING_SEGMENTS = f"""
WITH {_MARKETING_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY client_id) = 1 AS is_first FROM marketing)
SELECT coalesce(state_code, 'none') AS state_code, age_group,
       count(DISTINCT client_id) AS client_cnt, count(card_id) AS card_cnt,
       coalesce(sum(credit_limit), 0)::DECIMAL(18,2) AS credit_limit_sum,
       avg(yearly_income) FILTER (is_first) AS mean_income, avg(credit_score) FILTER (is_first) AS mean_credit_score
FROM numbered GROUP BY 1, 2
"""
