"""DuckDB SQL reference implementations of the experiment queries."""

from gablemark.functions.sql import chi2_upper_tail

AB_ASSIGN_VARIANTS = """
SELECT visitor_id,
    if(contains('02468ace', md5('interval-vs-point-v1:' || visitor_id)[-1]), 'control', 'treatment')
        AS assigned,
    count(*) FILTER (experiment = 'interval-vs-point-v1') AS n_events,
    count(*) FILTER (experiment = 'interval-vs-point-v1' AND variant IS DISTINCT FROM if(
        contains('02468ace', md5(experiment || ':' || visitor_id)[-1]), 'control', 'treatment'))
        AS n_mismatched
FROM (SELECT DISTINCT * FROM visitor_events) WHERE visitor_id IS NOT NULL GROUP BY visitor_id"""

AB_VISITOR_OUTCOMES = """
WITH exposures AS (
    SELECT experiment, visitor_id, variant, ts AS exposed_at
    FROM visitor_events
    WHERE visitor_id IS NOT NULL AND event_type = 'estimate' AND http_status = 200
    QUALIFY row_number() OVER (PARTITION BY experiment, visitor_id ORDER BY ts, event_id) = 1)
SELECT x.*, min(e.ts) AS returned_at, count(e.ts) > 0 AS converted
FROM exposures x LEFT JOIN visitor_events e
    ON e.experiment = x.experiment AND e.visitor_id = x.visitor_id
    AND e.event_type IN ('estimate', 'view_analysis')
    AND e.ts > exposed_at AND e.ts <= exposed_at + INTERVAL 24 HOURS
GROUP BY ALL"""

_ARM_COUNTS = """
    count(*) FILTER (variant = 'control') AS n_control,
    count(*) FILTER (variant = 'control' AND converted) AS conv_control,
    count(*) FILTER (variant = 'treatment') AS n_treatment,
    count(*) FILTER (variant = 'treatment' AND converted) AS conv_treatment"""

AB_SAMPLE_RATIO_CHECK = f"""
WITH arms AS (
    SELECT experiment, {_ARM_COUNTS}, nullif(n_control + n_treatment, 0) / 2 AS expected,
        ((n_control - expected) ^ 2 + (n_treatment - expected) ^ 2) / expected AS chi2
    FROM ({AB_VISITOR_OUTCOMES}) GROUP BY experiment)
SELECT experiment, n_control, n_treatment, chi2, round(p, 4) AS p_value,
    coalesce(p < 0.05, false) AS mismatched
FROM (SELECT *, {chi2_upper_tail("chi2", "1")} AS p FROM arms)"""

AB_GUARDRAILS = """
WITH events AS (
    SELECT *, count(*) OVER (PARTITION BY experiment, variant, visitor_id) AS own_events
    FROM (SELECT DISTINCT * FROM visitor_events)),
arms AS (
    SELECT experiment, variant,
        count(visitor_id) FILTER (own_events = 1) / nullif(count(DISTINCT visitor_id), 0) AS bounce,
        quantile_cont(latency_ms, 0.95) FILTER (event_type = 'estimate') AS p95,
        avg((http_status IS DISTINCT FROM 200)::INT) FILTER (event_type = 'estimate') AS failures
    FROM events GROUP BY experiment, variant)
SELECT experiment, c.bounce AS bounce_control, t.bounce AS bounce_treatment,
    c.p95 AS p95_control, t.p95 AS p95_treatment,
    c.failures AS error_control, t.failures AS error_treatment,
    (t.bounce <= c.bounce + 0.01) IS TRUE AS bounce_ok,
    (t.p95 <= 1.2 * c.p95) IS TRUE AS latency_ok,
    (t.failures <= c.failures) IS TRUE AS errors_ok, bounce_ok AND latency_ok AS passed
FROM (FROM arms WHERE variant = 'control') c
FULL JOIN (FROM arms WHERE variant = 'treatment') t USING (experiment)"""

_EFFECT_COLUMNS = """
    conv_control / nullif(n_control, 0) AS rate_c,
    conv_treatment / nullif(n_treatment, 0) AS rate_t, rate_t - rate_c AS lift,
    (conv_control + conv_treatment) / nullif(n_control + n_treatment, 0) AS pooled,
    CASE WHEN lift IS NULL THEN NULL WHEN pooled IN (0, 1) THEN 0
         ELSE lift / sqrt(pooled * (1 - pooled) * (1 / n_control + 1 / n_treatment)) END AS z"""

AB_EXPERIMENT_READOUT = f"""
WITH effects AS (
    SELECT experiment, {_ARM_COUNTS}, count(*) - n_control - n_treatment AS n_unknown, {_EFFECT_COLUMNS},
        1.959964 * sqrt(rate_c * (1 - rate_c) / n_control + rate_t * (1 - rate_t) / n_treatment)
            AS margin
    FROM ({AB_VISITOR_OUTCOMES}) GROUP BY experiment)
SELECT experiment, e.n_control, conv_control, e.n_treatment, conv_treatment, n_unknown, lift,
    lift - margin AS ci_low, lift + margin AS ci_high, z, round(p, 4) AS p_value,
    CASE WHEN lift IS NULL OR n_unknown > 0 OR mismatched THEN 'invalid'
         WHEN p < 0.05 AND lift >= 0.02 AND passed THEN 'ship' ELSE 'hold' END AS decision
FROM (SELECT *, {chi2_upper_tail("z * z", "1")} AS p FROM effects) e
JOIN ({AB_SAMPLE_RATIO_CHECK}) USING (experiment) LEFT JOIN ({AB_GUARDRAILS}) USING (experiment)"""

AB_DAILY_LIFT = f"""
SELECT experiment, exposed_at::DATE AS exposure_day, {_ARM_COUNTS},
    conv_treatment / nullif(n_treatment, 0) - conv_control / nullif(n_control, 0) AS lift
FROM ({AB_VISITOR_OUTCOMES}) WHERE variant IN ('control', 'treatment')
GROUP BY experiment, exposure_day"""

AB_SAMPLE_SIZE_PLAN = f"""
WITH traffic AS (
    SELECT experiment, {_ARM_COUNTS}, conv_control / nullif(n_control, 0) AS baseline_rate,
        if(baseline_rate > 0 AND baseline_rate < 0.98, baseline_rate, NULL) AS p, p + 0.02 AS q,
        (p + q) / 2 AS m, count(*) AS visitors, count(DISTINCT exposed_at::DATE) AS n_days
    FROM ({AB_VISITOR_OUTCOMES}) GROUP BY experiment)
SELECT experiment, baseline_rate,
    ceil((1.959963984540054 * sqrt(2 * m * (1 - m))
          + 0.841621233572914 * sqrt(p * (1 - p) + q * (1 - q))) ^ 2 / 0.0004)::BIGINT AS n_per_arm,
    visitors / n_days AS daily_visitors,
    if(p IS NULL, NULL, greatest(ceil(2 * n_per_arm * n_days / visitors), 7))::BIGINT
        AS days_needed,
    least(n_control, n_treatment) >= n_per_arm AS reached
FROM traffic"""

AB_FALSE_ALARM_RATES = f"""
WITH resplit AS (
    SELECT experiment, (salt, place) AS trial, converted,
        if(contains('02468ace', md5(experiment || '#' || salt || ':' || visitor_id)[place]),
           'control', 'treatment') AS variant
    FROM ({AB_VISITOR_OUTCOMES}) AS visitors, generate_series(1, 6) AS salts(salt),
        generate_series(1, 32) AS places(place)
    WHERE visitors.variant = 'control'),
effects AS (
    SELECT experiment, count(*) AS n_visitors, {_ARM_COUNTS}, {_EFFECT_COLUMNS}
    FROM resplit GROUP BY experiment, trial)
SELECT experiment, n_visitors, count(*) AS n_trials,
    avg(((abs(z) > 1.959963984540054) IS TRUE)::INT) AS false_positive_rate,
    avg((abs(n_control - n_treatment) > 1.959963984540054 * sqrt(n_visitors))::INT)
        AS false_mismatch_rate
FROM effects GROUP BY ALL"""
