"""Shared DuckDB fragments for the reference SQL of the operators.

The reference SQL states each query's result independently of the Spark
plan; the tests compare the two on the shared tables.
"""

# The ingest's name rules over a ``case_counts`` view.
CLEAN = """clean AS (
  SELECT CASE WHEN replace(country_region, ', ', ' - ') = 'Mainland China' THEN 'China'
              ELSE replace(country_region, ', ', ' - ') END AS country_region,
         replace(province_state, ', ', ' - ') AS province_state,
         admin2, day, confirmed
  FROM case_counts
)"""

# World, country and US-locale memberships of every cleaned row.
LEVELS = """levels AS (
  SELECT 'world' AS level, 'World' AS area, day, confirmed FROM clean
  UNION ALL
  SELECT 'country', country_region, day, confirmed FROM clean WHERE country_region IS NOT NULL
  UNION ALL
  SELECT 'locale', province_state, day, confirmed FROM clean
  WHERE country_region = 'US' AND province_state IS NOT NULL
),
daily AS (
  SELECT level, area, day, CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS confirmed
  FROM levels GROUP BY level, area, day
)"""


def ieee(numerator: str, denominator: str) -> str:
    """IEEE double division with NaN as null, as SQL text."""
    q = f"(CAST({numerator} AS DOUBLE) / CAST({denominator} AS DOUBLE))"
    return f"(CASE WHEN isnan({q}) THEN NULL ELSE {q} END)"
