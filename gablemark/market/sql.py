"""DuckDB SQL equivalents of the market queries."""

from gablemark.functions.sql import round_half_up
from gablemark.warehouse.sql import LISTING_CTES, PRICE_CHANGES

_COUNT_AND_AVG_PRICE = (
    f"count(*) AS n_listings, {round_half_up('avg(unit_price)')} AS avg_unit_price"
)
_AVG_AREA = f"{round_half_up('avg(area_sqm)', 1)} AS avg_area"

DISTRICTS_RANK = f"""
WITH {LISTING_CTES}
SELECT district, {_COUNT_AND_AVG_PRICE}, {_AVG_AREA}, {round_half_up("avg(2024 - build_year)", 1)} AS avg_age,
    rank() OVER (ORDER BY avg_unit_price DESC)::INT AS price_rank
FROM listings GROUP BY district"""

DISTRICTS_RANK_ALL = f"""
WITH {LISTING_CTES}
SELECT city, district, {_COUNT_AND_AVG_PRICE}, {_AVG_AREA},
    rank() OVER (PARTITION BY city ORDER BY avg_unit_price DESC)::INT AS price_rank
FROM every_listing GROUP BY city, district HAVING count(*) >= 30"""

TOP_BIZCIRCLE_PER_DISTRICT = f"""
WITH {LISTING_CTES},
circles AS (SELECT district, bizcircle, {_COUNT_AND_AVG_PRICE} FROM listings GROUP BY ALL)
SELECT district,
    row_number() OVER (PARTITION BY district ORDER BY -avg_unit_price, bizcircle NULLS FIRST)::INT
        AS price_rank,
    bizcircle, n_listings, avg_unit_price
FROM circles WHERE n_listings >= 30 QUALIFY price_rank <= 3"""

LAYOUT_CROSSTAB = f"""
WITH {LISTING_CTES}
SELECT district, {round_half_up("avg(unit_price) FILTER (rooms <= 1)")} AS avg_1room,
    {round_half_up("avg(unit_price) FILTER (rooms = 2)")} AS avg_2room,
    {round_half_up("avg(unit_price) FILTER (rooms = 3)")} AS avg_3room,
    {round_half_up("avg(unit_price) FILTER (rooms > 3)")} AS avg_4plus
FROM listings GROUP BY district"""

CITY_COMPARE = f"""
WITH {LISTING_CTES},
cities AS (
    SELECT city, {_COUNT_AND_AVG_PRICE}, rank() OVER (ORDER BY -avg(unit_price))::INT AS rank_by_price
    FROM every_listing GROUP BY city),
main AS (SELECT nullif(max(avg_unit_price), 0) AS price FROM cities WHERE city = 'bj')
SELECT cities.*, {round_half_up("(avg_unit_price - price) * 100 / price", 1)} AS vs_bj_pct
FROM cities, main"""

PRICE_DECILES = f"""
WITH {LISTING_CTES}
SELECT decile, count(*) AS n_listings, round(min(unit_price)) AS price_min,
    round(max(unit_price)) AS price_max, {round_half_up("avg(unit_price)")} AS avg_unit_price, {_AVG_AREA}
FROM (SELECT *, ntile(10) OVER (ORDER BY unit_price, hhid)::INT AS decile FROM listings)
GROUP BY decile"""

PARETO_VALUE = f"""
WITH {LISTING_CTES},
prices AS (
    SELECT total_price_wan AS price,
        5 * row_number() OVER (ORDER BY price DESC) <= count(*) OVER () AS is_top
    FROM listings)
SELECT count(*) FILTER (is_top) AS n_top20, count(*) AS n_all,
    {round_half_up("100 * sum(if(is_top, price, 0)) / nullif(sum(price), 0)", 1)} AS top20_value_share
FROM prices"""

CITY_PRICE_TREND_ALL = f"""
WITH points AS (
    SELECT city, snapshot_date, {_COUNT_AND_AVG_PRICE},
        nullif(lag(avg_unit_price) OVER (PARTITION BY city ORDER BY snapshot_date), 0) AS earlier
    FROM listings_all GROUP BY city, snapshot_date)
SELECT * EXCLUDE (earlier), {round_half_up("(avg_unit_price - earlier) * 100 / earlier", 2)} AS mom_pct
FROM points"""

CITY_PRICE_TREND = (
    f"SELECT * EXCLUDE (city) FROM ({CITY_PRICE_TREND_ALL}) WHERE city = 'bj'"
)

DISTRICT_PRICE_TREND = f"""
SELECT district, snapshot_date, {_COUNT_AND_AVG_PRICE}
FROM listings_all WHERE city = 'bj' AND district <> '其他' GROUP BY ALL"""


def _complete_points_cte(trend_sql: str, group_col: str) -> str:
    return f"""
points AS (
    SELECT {group_col}, snapshot_date AS day, avg_unit_price AS price,
        unnest(['all', year(snapshot_date)::VARCHAR]) AS period
    FROM (FROM ({trend_sql})
          QUALIFY n_listings >= least(5000, max(n_listings) OVER (PARTITION BY {group_col}) / 10)))"""


CITY_TREND_FACTS = f"""
WITH {_complete_points_cte(CITY_PRICE_TREND_ALL, "city")},
steps AS (
    SELECT *, lag(price) OVER (PARTITION BY city, period ORDER BY day) AS earlier,
        (price - earlier) * 100 / nullif(earlier, 0) AS step
    FROM points)
SELECT city, period, count(*) AS n_points, min(day) AS first_date, max(day) AS last_date,
    (arg_max(price, day) / nullif(arg_min(price, day), 0) - 1) * 100 AS cum_pct,
    first(day ORDER BY price DESC, day) AS high_date, max(price) AS high_price,
    first(day ORDER BY price, day) AS low_date, min(price) AS low_price,
    first(day ORDER BY step, day) FILTER (step IS NOT NULL) AS worst_step_date,
    min(step) AS worst_step_pct,
    length(list_max(string_split(
        string_agg(if(price < earlier, 'v', ' '), '' ORDER BY day), ' ')))::INT AS longest_decline
FROM steps GROUP BY city, period HAVING count(*) >= 2"""

DISTRICT_TREND_SPREAD = f"""
WITH {_complete_points_cte(DISTRICT_PRICE_TREND, "district")},
changes AS (
    SELECT period, district, arg_min(price, day) AS first_price, arg_max(price, day) AS last_price,
        (last_price - first_price) * 100 / nullif(first_price, 0) AS change_pct
    FROM points GROUP BY period, district HAVING count(*) >= 2),
extremes AS (
    SELECT period, first(district ORDER BY change_pct DESC, district) AS best,
        first(district ORDER BY change_pct, district) AS worst,
        if(count(*) > 1, max(change_pct) - min(change_pct), NULL) AS spread_pp
    FROM changes GROUP BY period)
SELECT changes.*, district = best AS is_best, district = worst AS is_worst, spread_pp
FROM changes JOIN extremes USING (period)"""

PRICE_CHANGE_SUMMARY = f"""
SELECT count(*) AS n_changed, {round_half_up("avg(pct_change)", 2)} AS avg_pct_change,
    count(*) FILTER (pct_change < 0) AS n_reduced,
    {round_half_up("100 * n_reduced / nullif(n_changed, 0)", 1)} AS pct_reduced
FROM ({PRICE_CHANGES}) WHERE city = 'bj'"""

BIGGEST_PRICE_DROPS = f"""
SELECT hhid, row_number() OVER (ORDER BY pct_change, hhid)::INT AS drop_rank, * EXCLUDE (hhid, city)
FROM ({PRICE_CHANGES}) WHERE city = 'bj' AND pct_change IS NOT NULL QUALIFY drop_rank <= 20"""


def _mode_subquery(column: str) -> str:
    return f"""
    (SELECT {column} FROM listings WHERE district = profile.district
     GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1) AS mode_{column}"""


DISTRICT_TYPICAL_PROFILE = f"""
WITH {LISTING_CTES},
profile AS (
    SELECT district, count(*) AS n, median(area_sqm) AS median_area,
        median(build_year) AS median_build_year, median(total_floors) AS median_total_floors
    FROM listings GROUP BY district)
SELECT *, {_mode_subquery("rooms")}, {_mode_subquery("halls")}, {_mode_subquery("renovation")}, {_mode_subquery("floor_pos")}
FROM profile"""

DISTRICT_MEDIAN_LISTINGS = f"""
WITH {LISTING_CTES}
SELECT district,
    row_number() OVER (PARTITION BY district ORDER BY abs(unit_price - median_price), hhid)::INT
        AS pick_rank,
    median_price, hhid, community, bizcircle, area_sqm, unit_price, rooms, halls, build_year,
    floor_pos, renovation, total_floors
FROM (SELECT *, median(unit_price) OVER (PARTITION BY district) AS median_price FROM listings)
QUALIFY pick_rank <= 5"""

MARKET_OVERVIEW = f"""
SELECT unnest(['warehouse', 'cache']) AS backend, district, n_listings, avg_unit_price, price_rank,
    n_all, top20_value_share
FROM (FROM ({DISTRICTS_RANK}) ORDER BY avg_unit_price DESC, district LIMIT 8), ({PARETO_VALUE})"""

MARKET_INSIGHT_CARDS = f"""
SELECT * EXCLUDE (n_reduced, n_top20, n_all)
FROM (SELECT min(city) AS top_city, arg_min(avg_unit_price, city) AS top_city_price
      FROM ({CITY_COMPARE}) WHERE rank_by_price = 1),
    (SELECT min(district) AS top_district, max(avg_unit_price) AS top_district_price
     FROM ({DISTRICTS_RANK}) WHERE price_rank = 1),
    (SELECT max(first_date) AS first_date, max(last_date) AS last_date, max(cum_pct) AS cum_pct
     FROM ({CITY_TREND_FACTS}) WHERE city = 'bj' AND period = 'all'),
    ({PRICE_CHANGE_SUMMARY}), ({PARETO_VALUE})"""

PRICE_CHANGE_REPORT = f"""
SELECT *,
    (SELECT coalesce(list(cut ORDER BY drop_rank), []) FROM ({BIGGEST_PRICE_DROPS}) AS cut)
        AS top_drops,
    (SELECT coalesce(list(place ORDER BY rank_by_price, city), []) FROM ({CITY_COMPARE}) AS place)
        AS cities
FROM ({PRICE_CHANGE_SUMMARY})"""

LISTING_TURNOVER = """
WITH sizes AS (
    SELECT city, snapshot_date, count(*) AS n FROM listings_all GROUP BY 1, 2
    QUALIFY NOT (n < 5000 AND n < max(n) OVER (PARTITION BY city) / 10)),
crawls AS (
    SELECT city, snapshot_date,
        lag(snapshot_date) OVER (PARTITION BY city ORDER BY snapshot_date) AS prev_date
    FROM sizes),
seen AS (
    SELECT city, snapshot_date AS day, hhid
    FROM listings_all JOIN crawls USING (city, snapshot_date)),
states AS (
    SELECT city, snapshot_date, prev_date, hhid, bool_or(day = snapshot_date) AS is_here,
        coalesce(bool_or(day = prev_date), false) AS was_here, min(day) AS first_day
    FROM crawls JOIN seen USING (city) WHERE day <= snapshot_date GROUP BY ALL)
SELECT city, snapshot_date, prev_date, count(*) FILTER (is_here) AS n_listings,
    count(*) FILTER (first_day = snapshot_date) AS n_new,
    count(*) FILTER (is_here AND was_here) AS n_stayed,
    count(*) FILTER (is_here AND NOT was_here AND first_day < snapshot_date) AS n_returned,
    count(*) FILTER (was_here AND NOT is_here) AS n_gone,
    median(prev_date - first_day) FILTER (was_here AND NOT is_here) AS median_days_listed
FROM states GROUP BY ALL"""
