"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from gablemark.experiments.sql import AB_VISITOR_OUTCOMES
from gablemark.ingest.sql import CLEAN_SNAPSHOTS
from gablemark.monitoring.sql import PREDICTIONS_BY_DAY, chi_square_test_sql
from gablemark.warehouse.sql import CURRENT_LISTINGS, PRICE_CHANGES

STREAM_SNAPSHOT_INGEST = CLEAN_SNAPSHOTS
STREAM_CURRENT_LISTINGS = CURRENT_LISTINGS
STREAM_PRICE_CHANGES = PRICE_CHANGES
STREAM_PREDICTIONS_BY_DAY = PREDICTIONS_BY_DAY

STREAM_DISTRICT_DRIFT = (
    f"SELECT * RENAME (period AS log_day) FROM ({chi_square_test_sql('ts::DATE')})"
)

STREAM_AB_CONVERSIONS = f"""
SELECT experiment, if(variant IN ('control', 'treatment'), variant, 'unknown') AS arm,
    count(*) AS n_visitors, count(*) FILTER (converted) AS n_converted, avg(converted::INT) AS rate
FROM ({AB_VISITOR_OUTCOMES}) GROUP BY ALL"""
