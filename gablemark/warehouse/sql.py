"""DuckDB SQL equivalents of the warehouse queries."""

from gablemark.functions.sql import round_half_up
from gablemark.ingest.sql import READ_SNAPSHOT_FILES, build_cleaning_ctes
from gablemark.sources import schemas

_STATE_COLUMNS_SQL = ", ".join(["city", *schemas.column_names(schemas.HOME_FIELDS)])


def _build_latest_state_sql(
    history: str, tie_break: str, extra_columns: str = ""
) -> str:
    return f"""
SELECT hhid, {_STATE_COLUMNS_SQL}, min(snapshot_date) OVER listing AS first_seen,
    max(snapshot_date) OVER listing AS last_seen, count(*) OVER listing AS n_snapshots,
    {extra_columns}
FROM {history} WINDOW listing AS (PARTITION BY hhid)
QUALIFY row_number() OVER (PARTITION BY hhid ORDER BY snapshot_date DESC, {tie_break}) = 1"""


CURRENT_LISTINGS = _build_latest_state_sql("listings_all", "row_id DESC")

# Defines the CTEs ``every_listing`` (all cities) and ``listings`` (main city only).
LISTING_CTES = f"""
every_listing AS ({CURRENT_LISTINGS}),
listings AS (FROM every_listing WHERE city = 'bj')"""

BUILD_WAREHOUSE = f"""
WITH raw AS ({READ_SNAPSHOT_FILES}), {build_cleaning_ctes("raw")}
{_build_latest_state_sql("repaired", "source_file DESC")}"""

_MERGE_ACTION = """
    CASE WHEN count(row_id) OVER listing = 0 THEN 'inserted'
         WHEN count(source_file) OVER listing = 0 THEN 'unchanged'
         WHEN source_file IS NULL THEN 'backfilled' ELSE 'updated' END AS merge_action"""

MERGE_NEW_SNAPSHOTS = f"""
WITH {build_cleaning_ctes("listings_raw")},
sightings AS (FROM listings_all UNION ALL BY NAME FROM repaired)
{_build_latest_state_sql("sightings", "source_file DESC NULLS LAST, row_id DESC", _MERGE_ACTION)}"""

_PRICE_CHANGE_CTES = f"""
daily AS (
    FROM listings_all QUALIFY row_id = max(row_id) OVER (PARTITION BY hhid, snapshot_date)),
steps AS (
    SELECT *, lag(snapshot_date) OVER dates AS prev_date, lag(unit_price) OVER dates AS prev_price,
        lead(hhid) OVER dates IS NULL AS is_last,
        {round_half_up("(unit_price - prev_price) * 100 / nullif(prev_price, 0)", 2)} AS pct_change
    FROM daily WINDOW dates AS (PARTITION BY hhid ORDER BY snapshot_date))"""

PRICE_CHANGES = f"""
WITH {_PRICE_CHANGE_CTES}
SELECT hhid, city, district, bizcircle, community, prev_date, prev_price,
    snapshot_date AS last_date, unit_price AS last_price, pct_change
FROM steps WHERE is_last AND unit_price <> prev_price"""

PRICE_CHANGE_HISTORY = f"""
WITH {_PRICE_CHANGE_CTES}
SELECT hhid, snapshot_date, city, unit_price, prev_date, prev_price, pct_change,
    row_number() OVER (PARTITION BY hhid ORDER BY snapshot_date)::INT AS change_no
FROM steps WHERE unit_price <> prev_price"""

DATA_FRESHNESS = """
SELECT city, min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
    count(DISTINCT snapshot_date) AS n_snapshots, count(*) AS n_rows
FROM listings_all GROUP BY city"""
