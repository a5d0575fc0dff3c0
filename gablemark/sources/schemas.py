"""Explicit schemas for the input and warehouse tables. Schema inference is never used."""

# Attributes of a home in a single snapshot.
HOME_FIELDS = (
    "district string, bizcircle string, community string, title string, total_price_wan double, "
    "unit_price double, rooms int, halls int, area_sqm double, floor_pos string, "
    "floor_ordinal double, total_floors int, dir_main string, dir_south int, dir_north int, "
    "dir_east int, dir_west int, dir_count int, renovation string, build_year int, tax string, "
    "link string"
)

# Fields logged for each prediction.
PREDICTION_FIELDS = (
    "ts timestamp_ntz, district string, bizcircle string, community string, area_sqm double, "
    "rooms int, p50 double, interval_width_pct double, model_version string"
)

RAW_LISTINGS = (
    "source_file string, line_no bigint, city string, snapshot_date date, hhid bigint, "
    "area string, title string, community string, position_name string, tax string, "
    "total_price string, unit_price string, link string, hourse_type string, hourse_size string, "
    "direction string, fitment string, level_text string, build_time string"
)
CLEAN_LISTINGS = (
    f"source_file string, city string, snapshot_date date, hhid bigint, {HOME_FIELDS}"
)
HISTORY = f"row_id bigint, city string, snapshot_date date, hhid bigint, {HOME_FIELDS}"
CURRENT_LISTINGS = f"hhid bigint, city string, {HOME_FIELDS}, first_seen date, last_seen date, n_snapshots bigint"
LOAD_STATS = (
    "source_file string, city string, snapshot_date date, rows_raw bigint, rows_distinct bigint, "
    "rows_clean bigint, dropped_ratio double"
)
REPAIR_STATS = "n_repaired bigint, n_unresolved bigint"
HOLDOUT_PREDICTIONS = (
    "hhid bigint, y_true double, y_pred double, p10 double, p90 double"
)
REQUESTS = (
    "request_id bigint, ts timestamp_ntz, district string, bizcircle string, community string, "
    "rooms int, halls int, area_sqm double, floor_pos string, total_floors int, dir_main string, "
    "renovation string, build_year int"
)
PREDICTIONS = f"log_id bigint, {PREDICTION_FIELDS}"
DEPLOYMENT_LINES = "deployment string, line_no bigint, line_text string"
RELEASES = "release_id bigint, deployment string, artifacts array<string>, metadata_json string"
VISITOR_EVENTS = (
    "event_id bigint, ts timestamp_ntz, experiment string, visitor_id string, variant string, "
    "event_type string, http_status int, latency_ms double"
)

TABLE_SCHEMAS = {
    "source_files": "file_name string, city string, size_bytes bigint",
    "snapshot_lines": "source_file string, line_no bigint, line_text string",
    "listings_raw": RAW_LISTINGS,
    "listings_all": HISTORY,
    "holdout_predictions": HOLDOUT_PREDICTIONS,
    "valuation_requests": REQUESTS,
    "predictions": PREDICTIONS,
    "legacy_log_lines": DEPLOYMENT_LINES,
    "ledger_lines": DEPLOYMENT_LINES,
    "model_releases": RELEASES,
    "visitor_events": VISITOR_EVENTS,
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string."""
    return [column.split()[0] for column in schema.split(",")]
