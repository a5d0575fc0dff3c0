"""DuckDB SQL reference implementations of the evaluation queries."""

from gablemark.functions.sql import round_half_even
from gablemark.warehouse.sql import LISTING_CTES

_ERRORS_CTE = """
errors AS (
    SELECT *, y_pred - y_true AS e, e / nullif(y_true, 0) * 100 AS e_pct,
        p10 IS NOT NULL AND p90 IS NOT NULL AS has_interval
    FROM holdout_predictions)"""

HOLDOUT_METRICS = f"""
WITH {_ERRORS_CTE}
SELECT count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, median(abs(e)) AS median_ae,
    1 - avg(e * e) / nullif(var_pop(y_true), 0) AS r2, avg(abs(e_pct)) AS mape_pct,
    median(abs(e_pct)) AS median_ape_pct, avg((abs(e_pct) <= 10)::INT) AS within_10pct,
    avg((abs(e_pct) <= 20)::INT) AS within_20pct, count(*) FILTER (has_interval) AS n_interval,
    avg((y_true BETWEEN p10 AND p90)::INT) FILTER (has_interval) AS interval_coverage
FROM errors"""


def _interpolated_quantile(values: str) -> str:
    low = f"{values}[floor(place)::INT + 1]"
    high = f"{values}[ceil(place)::INT + 1]"
    return f"{low} + ({high} - {low}) * (place - floor(place))"


CONFORMAL_CALIBRATION = f"""
WITH {_ERRORS_CTE},
halves AS (
    SELECT *, 2 * row_number() OVER (ORDER BY md5('7:' || hhid)) <= count(*) OVER () AS calibrates
    FROM errors WHERE has_interval),
scores AS (
    SELECT count(*) AS n, if(n > 0, least(1, ceil(9 * (n + 1) / 10) / n), NULL) AS level,
        level * (n - 1) AS place, list_sort(list(p10 - y_true)) AS below,
        list_sort(list(y_true - p90)) AS above
    FROM halves WHERE calibrates),
offsets AS (
    SELECT n, level, {_interpolated_quantile("below")} AS lo, {_interpolated_quantile("above")} AS hi FROM scores)
SELECT n AS n_calibration, count(hhid) AS n_evaluation, level AS quantile_level,
    lo AS q_lo_adj, hi AS q_hi_adj,
    avg((y_true BETWEEN p10 AND p90)::INT) FILTER (n > 0) AS coverage_before,
    avg((y_true BETWEEN least(p10 - lo, y_pred) AND greatest(p90 + hi, y_pred))::INT)
        FILTER (n > 0) AS coverage_after
FROM offsets LEFT JOIN halves ON NOT calibrates GROUP BY n, level, lo, hi"""

APPLY_INTERVAL_CALIBRATION = f"""
SELECT hhid,
    if(p10 IS NULL, NULL, greatest(least(p10, p50) - coalesce(q_lo_adj, 0), 0)) AS price_low, p50,
    if(p90 IS NULL, NULL, greatest(p90, p50) + coalesce(q_hi_adj, 0)) AS price_high,
    (price_high - price_low) / nullif(p50, 0) * 100 AS interval_width_pct
FROM (SELECT *, greatest(y_pred, 0) AS p50 FROM holdout_predictions), ({CONFORMAL_CALIBRATION})"""

RESIDUAL_HISTOGRAM = f"""
WITH {_ERRORS_CTE},
bins AS (
    SELECT range::INT AS bin_no, 2 * bin_no - 60 AS bin_low, bin_low + 2 AS bin_high FROM range(60))
SELECT bin_no, bin_low, bin_high, count(e_pct) AS n
FROM bins LEFT JOIN errors ON (bin_no = 0 OR e_pct >= bin_low) AND (bin_no = 59 OR e_pct < bin_high)
GROUP BY ALL"""

PREDICTION_SCATTER_SAMPLE = """
SELECT hhid, y_true, y_pred FROM holdout_predictions ORDER BY md5('42:' || hhid) LIMIT 5000"""

ERROR_ANALYSIS_REPORT = f"""
WITH {_ERRORS_CTE}, {LISTING_CTES},
described AS (
    SELECT e, e_pct, 'all' AS overall, district, renovation, rooms::VARCHAR AS rooms,
        CASE WHEN y_true >= 120000 THEN '12万+/㎡' WHEN y_true >= 80000 THEN '8-12万/㎡'
             WHEN y_true >= 50000 THEN '5-8万/㎡' WHEN y_true >= 30000 THEN '3-5万/㎡'
             WHEN y_true >= 0 THEN '0-3万/㎡' ELSE '未知' END AS price_band,
        CASE WHEN area_sqm >= 140 THEN '140㎡+' WHEN area_sqm >= 90 THEN '90-140㎡'
             WHEN area_sqm >= 50 THEN '50-90㎡' WHEN area_sqm >= 0 THEN '≤50㎡'
             ELSE '未知' END AS area_band,
        CASE WHEN 2024 - build_year BETWEEN 0 AND 4 THEN '0-5年'
             WHEN 2024 - build_year BETWEEN 5 AND 14 THEN '5-15年'
             WHEN 2024 - build_year BETWEEN 15 AND 24 THEN '15-25年'
             WHEN 2024 - build_year BETWEEN 25 AND 199 THEN '25年+' ELSE '未知' END AS age_band
    FROM errors LEFT JOIN listings USING (hhid))
SELECT dimension, segment, count(*) AS n, {round_half_even("avg(abs(e))")} AS mae,
    {round_half_even("avg(abs(e_pct))", 2)} AS mape_pct, {round_half_even("avg(e)")} AS bias,
    {round_half_even("median(abs(e))")} AS median_ae
FROM described UNPIVOT (segment FOR dimension IN (
    overall, district, renovation, rooms, price_band, area_band, age_band))
GROUP BY dimension, segment HAVING count(*) >= 30 OR dimension = 'overall'
UNION ALL SELECT 'overall', 'all', 0, NULL, NULL, NULL, NULL WHERE NOT EXISTS (FROM errors)"""

READ_ERROR_REPORT = f"""
SELECT dimension, segment,
    row_number() OVER (
        PARTITION BY dimension
        ORDER BY mape_pct DESC NULLS LAST, if(dimension = 'rooms', try_cast(segment AS INT), 0),
            segment)::INT AS segment_rank,
    * EXCLUDE (dimension, segment)
FROM ({ERROR_ANALYSIS_REPORT})
LEFT JOIN (
    SELECT 'overall' AS dimension, {round_half_even("median_ape_pct", 2)} AS median_ape_pct,
        {round_half_even("within_10pct", 4)} AS within_10pct,
        {round_half_even("within_20pct", 4)} AS within_20pct,
        {round_half_even("interval_coverage", 4)} AS interval_coverage
    FROM ({HOLDOUT_METRICS})) USING (dimension)"""
