"""Reference SQL (DuckDB dialect) for the trip-graph jobs."""

from tripyard.plans.marts_sql import STAR_CTES_SQL

# Fewest hops from location 132 over distinct trip edges (self-loops left out), by recursion.
HOPS_FROM_AIRPORT_SQL = STAR_CTES_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """
, edges AS (SELECT DISTINCT pickup_location_id AS s, dropoff_location_id AS d FROM fact
            WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
              AND pickup_location_id <> dropoff_location_id),
bound AS (SELECT count(*) AS n FROM (SELECT s FROM edges UNION SELECT d FROM edges)),
reach(node, hops) AS (
  SELECT 132, 0
  UNION
  SELECT e.d, r.hops + 1 FROM reach r JOIN edges e ON e.s = r.node WHERE r.hops < (SELECT n FROM bound)
)
SELECT CAST(node AS INTEGER) AS location_id, CAST(min(hops) AS INTEGER) AS hops FROM reach GROUP BY node
"""
