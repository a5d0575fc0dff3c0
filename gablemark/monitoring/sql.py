"""DuckDB SQL equivalents of the monitoring queries."""

from gablemark.functions.sql import (
    chi2_upper_tail,
    round_half_even,
    parse_json_object,
    trim_whitespace,
    parse_utc_timestamp,
)
from gablemark.warehouse.sql import LISTING_CTES

PREDICTION_LOG_STATS = f"""
WITH busiest AS (
    SELECT district, count(*) AS n FROM predictions WHERE district IS NOT NULL
    GROUP BY district ORDER BY n DESC, district LIMIT 5)
SELECT count(*) AS n_total, {round_half_even("avg(p50)")} AS avg_p50,
    {round_half_even("list(p50 ORDER BY p50 NULLS LAST)[count(p50) // 2 + 1]")} AS median_p50,
    avg(interval_width_pct) AS avg_interval_width_pct,
    (SELECT coalesce(list(busiest ORDER BY n DESC, district), []) FROM busiest) AS top_districts,
    arg_max(ts, log_id) FILTER (ts IS NOT NULL) AS last_ts
FROM predictions"""

RECENT_PREDICTIONS = """
SELECT log_id, row_number() OVER (ORDER BY log_id DESC)::INT AS recency_rank, * EXCLUDE (log_id)
FROM predictions QUALIFY recency_rank <= 5"""

PREDICTIONS_BY_DAY = f"""
SELECT ts::DATE AS log_day, count(*) AS n, {round_half_even("avg(p50)")} AS avg_p50,
    avg(interval_width_pct) AS avg_interval_width_pct
FROM predictions WHERE ts IS NOT NULL GROUP BY log_day"""

API_LATENCY_SUMMARY = """
SELECT period, count(*) AS n_requests,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_errors, avg(latency_ms) AS mean_ms,
    quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
    quantile_cont(latency_ms, 0.99) AS p99_ms,
    count(*) * 1e6 / nullif(epoch_us(max(ts)) - epoch_us(min(ts)), 0) AS rps
FROM (SELECT DISTINCT *, unnest(['all', ts::DATE::VARCHAR]) AS period
      FROM visitor_events WHERE event_type = 'estimate')
GROUP BY period"""

IMPORT_LEGACY_PREDICTION_LOG = f"""
SELECT 'log' AS origin, log_id AS origin_no, * EXCLUDE (log_id) FROM predictions
UNION ALL
SELECT 'legacy:' || deployment, line_no, {parse_utc_timestamp("doc ->> 'ts'")}, doc ->> 'district',
    doc ->> 'bizcircle', doc ->> 'community', (doc ->> 'area_sqm')::DOUBLE, (doc ->> 'rooms')::INT,
    (doc ->> 'p50')::DOUBLE, (doc ->> 'interval_width_pct')::DOUBLE, doc ->> 'model_version'
FROM (SELECT *, {parse_json_object(trim_whitespace("line_text"))} AS doc FROM legacy_log_lines)
WHERE list_has_all(json_keys(doc), ['ts', 'district', 'bizcircle', 'community', 'area_sqm',
    'rooms', 'p50', 'interval_width_pct', 'model_version'])"""

_RUNS_CTE = f"""
runs AS (
    SELECT deployment, line_no, doc, doc ->> 'exp_id' AS exp_id, doc ->> 'split' AS split,
        try_cast((doc -> 'holdout_mae')::VARCHAR || '' AS DOUBLE) AS mae
    FROM (SELECT *, {parse_json_object(trim_whitespace("ltrim(line_text, chr(65279))"))} AS doc FROM ledger_lines)
    WHERE doc IS NOT NULL)"""

LEDGER_MAE_HISTORY = f"""
WITH {_RUNS_CTE}
SELECT deployment, line_no, row_number() OVER ledger::INT AS run_no, {parse_utc_timestamp("doc ->> 'ts'")} AS ts,
    exp_id, mae, (mae / nullif(first(mae) OVER ledger, 0) - 1) * 100 AS vs_first_pct
FROM runs WHERE mae IS NOT NULL WINDOW ledger AS (PARTITION BY deployment ORDER BY line_no)"""

LEDGER_TIME_SPLIT_GAP = f"""
WITH {_RUNS_CTE},
random_runs AS (FROM runs WHERE (doc ->> 'features') = 'full+te' AND split IS DISTINCT FROM 'time')
SELECT t.deployment, t.line_no, t.exp_id, t.mae AS time_mae, r.line_no AS ref_line_no,
    r.exp_id AS ref_exp_id, r.mae AS ref_mae, (t.mae / nullif(r.mae, 0) - 1) * 100 AS gap_pct
FROM runs t ASOF LEFT JOIN random_runs r ON t.deployment = r.deployment AND t.line_no > r.line_no
WHERE t.split = 'time'"""

DISTRICT_MIX_COMPARISON = f"""
WITH {LISTING_CTES}
SELECT district, count(hhid) AS n_train, count(log_id) AS n_pred,
    100 * n_train / (SELECT greatest(count(*), 1) FROM listings) AS train_pct,
    100 * n_pred / (SELECT greatest(count(*), 1) FROM predictions) AS pred_pct
FROM (FROM listings UNION ALL BY NAME FROM predictions)
WHERE district IS NOT NULL GROUP BY district"""


def _district_shares_cte(min_listings: int) -> str:
    return f"""{LISTING_CTES},
shares AS (
    SELECT district, count(*) AS n_train, count(*) / sum(count(*)) OVER () AS share,
        (SELECT count(*) FROM predictions p WHERE p.district = listings.district) AS observed
    FROM listings GROUP BY 1 HAVING count(*) >= {min_listings})"""


def chi_square_test_sql(period: str, min_listings: int = 1) -> str:
    """Build a chi-square test of the district mix, grouping predictions by the ``period`` SQL."""
    return f"""
WITH {_district_shares_cte(min_listings)},
logged AS (SELECT {period} AS period, district FROM predictions WHERE period IS NOT NULL),
periods AS (
    SELECT period, count(share) AS n_tested, count(district) - count(share) AS n_unseen
    FROM logged LEFT JOIN shares USING (district) GROUP BY period),
tests AS (
    SELECT period, sum((coalesce(n, 0) - n_tested * share) ^ 2 / (n_tested * share)) AS chi2,
        count(*)::INT - 1 AS dof
    FROM (FROM periods, shares WHERE n_tested > 0)
    LEFT JOIN (SELECT period, district, count(*) AS n FROM logged GROUP BY ALL)
        USING (period, district)
    GROUP BY period HAVING count(*) >= 2)
SELECT period, n_tested, n_unseen, chi2, dof, round(p, 4) AS p_value,
    coalesce(p < 0.05, false) AS significant
FROM periods
LEFT JOIN (SELECT *, {chi2_upper_tail("chi2", "dof")} AS p FROM tests) USING (period)"""


DRIFT_REPORT = f"""
WITH {LISTING_CTES}
SELECT (SELECT count(*) FROM listings) AS n_train, n_predictions,
    coalesce(n_tested, 0) AS n_tested, coalesce(n_unseen, 0) AS n_unseen, chi2, dof, p_value,
    coalesce(significant, false) AS significant, n_days, last_day,
    (SELECT count(*) FROM ({LEDGER_MAE_HISTORY})) AS n_runs
FROM (SELECT count(*) AS n_predictions, count(DISTINCT ts::DATE) AS n_days,
          max(ts::DATE) AS last_day
      FROM predictions)
LEFT JOIN ({chi_square_test_sql("'all'")}) ON true"""

DRIFT_REPORT_FROM_CACHE = f"""
WITH {_district_shares_cte(30)}
SELECT (SELECT coalesce(sum(n_train), 0)::BIGINT FROM shares) AS n_train, n_predictions,
    coalesce(n_tested, 0) AS n_tested, coalesce(n_unseen, 0) AS n_unseen,
    array(
        SELECT struct_pack(district, observed, expected_share := {round_half_even("share", 4)})
        FROM shares ORDER BY district) AS districts,
    chi2, dof, p_value, coalesce(significant, false) AS significant, n_days, last_day, n_runs
FROM (SELECT n_predictions, n_days, last_day, n_runs FROM ({DRIFT_REPORT}))
LEFT JOIN ({chi_square_test_sql("'all'", 30)}) ON true"""

DRIFT_DRIVERS = f"""
WITH {_district_shares_cte(1)},
parts AS (
    SELECT *, share * coalesce(n_tested, 0) AS expected,
        if(chi2 IS NULL, NULL, (observed - expected) ^ 2 / expected) AS chi2_part
    FROM shares LEFT JOIN ({chi_square_test_sql("'all'")}) ON true)
SELECT district, n_train, observed, {round_half_even("share", 4)} AS expected_share, expected,
    chi2_part,
    if(chi2 IS NULL, NULL, rank() OVER (ORDER BY chi2_part DESC, district))::INT AS driver_rank,
    0.05::DOUBLE AS alpha, p_value, coalesce(significant, false) AS significant
FROM parts"""

_RELEASES_CTE = f"""
releases AS (
    SELECT *, {parse_json_object("metadata_json")} AS doc, (doc ->> '$.holdout.mae')::DOUBLE AS mae,
        row_number() OVER (PARTITION BY deployment ORDER BY release_id) AS turn
    FROM model_releases)"""

MODEL_RELEASE_CATALOG = f"""
WITH {_RELEASES_CTE}
SELECT release_id, deployment, doc ->> 'model_version' AS model_version,
    doc ->> 'exp_id' AS exp_id, {parse_utc_timestamp("doc ->> 'trained_at'")} AS trained_at,
    len((doc -> 'feature_cols')::VARCHAR[])::INT AS n_features,
    len([name FOR name IN (doc -> '$.cat_maps.bizcircle')::VARCHAR[] IF name <> '__other__'])::INT
        AS n_bizcircles,
    mae AS holdout_mae, (doc ->> '$.conformal.q_lo_adj')::DOUBLE AS q_lo_adj,
    (doc ->> '$.conformal.q_hi_adj')::DOUBLE AS q_hi_adj,
    [name FOR name IN ['main', 'q10', 'q90'] IF NOT list_contains(artifacts, name)]
        || if(doc IS NULL, ['metadata'], [])
        || if(len(json_keys(doc, 'te')) > 0 AND NOT list_contains(artifacts, 'te_maps'),
              ['te_maps'], []) AS missing,
    len(missing) = 0 AS loadable
FROM releases"""

MODEL_QUALITY_GATE = f"""
WITH RECURSIVE {_RELEASES_CTE},
verdicts AS (
    SELECT turn, release_id, deployment, mae AS new_mae, NULL::BIGINT AS baseline_release_id,
        NULL::DOUBLE AS old_mae, NULL::DOUBLE AS degradation, doc IS NOT NULL AS passed
    FROM releases WHERE turn = 1
    UNION ALL
    SELECT r.turn, r.release_id, r.deployment, r.mae,
        if(v.passed, v.release_id, v.baseline_release_id),
        if(v.passed, v.new_mae, v.old_mae) AS baseline,
        nullif(r.mae, 0) / nullif(baseline, 0) - 1 AS worse_by,
        r.doc IS NOT NULL AND coalesce(worse_by <= 0.03, true)
    FROM verdicts v JOIN releases r ON r.deployment = v.deployment AND r.turn = v.turn + 1)
SELECT * EXCLUDE (turn) FROM verdicts"""

DEPLOYMENT_HEALTH = f"""
SELECT deployment,
    CASE WHEN release_id IS NULL THEN 'no_model' WHEN loadable THEN 'ok' ELSE 'unloadable' END
        AS status,
    release_id, model_version, exp_id, holdout_mae, 'warehouse' AS backend, freshness.*
FROM (SELECT deployment, max(release_id) FILTER (passed) AS release_id
      FROM ({MODEL_QUALITY_GATE}) GROUP BY deployment)
    LEFT JOIN ({MODEL_RELEASE_CATALOG}) USING (deployment, release_id),
    (SELECT min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
         count(DISTINCT snapshot_date) AS n_snapshots
     FROM listings_all WHERE city = 'bj') AS freshness"""
