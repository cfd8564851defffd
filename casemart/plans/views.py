"""Ad hoc SQL across the normalized store and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemart.schemas import Tables

# Example drill-through from facts to street details that the star schema omits. Facts are
# pre-aggregated by location, so a high-volume address is a single row in the final join.
ENFORCEMENT_BY_STREET = """
WITH per_location AS (
    SELECT r.location_id, d.is_weekend, count(*) AS facts, sum(f.wait_time_hours) AS hours
    FROM fact_service_request f
    JOIN dim_resolution o ON o.resolution_key = f.resolution_key
    JOIN dim_date d ON d.date_key = f.date_key
    JOIN service_request r ON r.request_id = f.fact_id
    WHERE o.resolution_type = 'ENFORCEMENT_ACTION'
    GROUP BY r.location_id, d.is_weekend
)
SELECT l.street_name, p.is_weekend,
       sum(p.facts) AS count, sum(p.hours) / sum(p.facts) AS mean_waittime_hours
FROM per_location p
LEFT JOIN location l ON l.location_id = p.location_id
GROUP BY l.street_name, p.is_weekend
"""


def run_sql(spark: SparkSession, statement: str, *layers: Tables) -> DataFrame:
    """Register every table in `layers` as a temp view by name, then run a Spark SQL statement."""
    for tables in layers:
        for table, df in tables.items():
            df.createOrReplaceTempView(table.name)
    return spark.sql(statement)
