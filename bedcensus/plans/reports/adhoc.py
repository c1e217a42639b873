"""Run ad hoc SQL queries against the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from bedcensus.schema import WAREHOUSE_TABLES

# Example query: COVID patients in week :as_of, by state and by the rating in effect on that date.
COVID_BY_STATE_AND_RATING = """
WITH current_ratings AS (
    SELECT hospital_pk, max_by(quality_rating, record_date) AS quality_rating
    FROM hospital_quality
    WHERE record_date <= :as_of
    GROUP BY hospital_pk
)
SELECT state,
       quality_rating,
       count(*) AS hospital_count,
       cast(sum(inpatient_beds_used_covid_7_day_avg) AS double) AS covid_cases
FROM hospital_beds
JOIN hospitals USING (hospital_pk)
LEFT JOIN current_ratings USING (hospital_pk)
WHERE collection_week = :as_of
GROUP BY state, quality_rating
"""


def run_sql(
    tables: Sequence[DataFrame],
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a statement with ``tables`` as the temp views ``hospitals``, ``hospital_beds`` and ``hospital_quality``.

    Each ``:name`` in the statement is bound to its value in ``parameters``; values are never interpolated into the SQL.
    """
    for table, df in zip(WAREHOUSE_TABLES, tables, strict=True):
        df.createOrReplaceTempView(table.name)
    return tables[0].sparkSession.sql(statement, args=dict(parameters or {}))
