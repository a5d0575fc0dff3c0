"""DuckDB SQL equivalents of the serving queries that do not require a model."""

from gablemark.functions.sql import round_half_up
from gablemark.market.sql import (
    DISTRICT_MEDIAN_LISTINGS,
    DISTRICT_TYPICAL_PROFILE,
    DISTRICTS_RANK,
)
from gablemark.valuation.sql import SPLIT_TABLES, features_sql
from gablemark.warehouse.sql import LISTING_CTES

_VALIDATED_CTE = """
filled AS (
    SELECT * REPLACE (coalesce(floor_pos, '中楼层') AS floor_pos,
        coalesce(dir_main, '南') AS dir_main, coalesce(renovation, '简装') AS renovation)
    FROM valuation_requests),
validated AS (
    SELECT *,
        if(length(district) BETWEEN 2 AND 10, [], ['district'])
            || if(length(bizcircle) > 20, ['bizcircle'], [])
            || if(length(community) > 30, ['community'], [])
            || if(rooms BETWEEN 0 AND 10, [], ['rooms'])
            || if(halls BETWEEN 0 AND 10, [], ['halls'])
            || if(area_sqm > 5 AND area_sqm <= 1000, [], ['area_sqm'])
            || if(length(floor_pos) > 10, ['floor_pos'], [])
            || if(total_floors NOT BETWEEN 1 AND 120, ['total_floors'], [])
            || if(length(dir_main) > 4, ['dir_main'], [])
            || if(length(renovation) > 10, ['renovation'], [])
            || if(build_year NOT BETWEEN 1900 AND 2026, ['build_year'], []) AS violations,
        CASE WHEN len(violations) > 0 THEN 'invalid'
             WHEN EXISTS (FROM listings) AND district NOT IN (SELECT district FROM listings)
             THEN 'unknown_district' ELSE 'ok' END AS status
    FROM filled)"""

VALIDATE_REQUESTS = f"""
WITH {LISTING_CTES}, {_VALIDATED_CTE}
SELECT request_id, status, violations, floor_pos, dir_main, renovation FROM validated"""

REQUEST_COMPARABLES = f"""
WITH {LISTING_CTES},
districts AS (
    SELECT district, count(*) AS district_n, {round_half_up("avg(unit_price)")} AS district_avg_price,
        {round_half_up("avg(area_sqm)", 1)} AS district_avg_area
    FROM listings GROUP BY ALL),
circles AS (
    SELECT district, bizcircle, count(*) AS bizcircle_n,
        {round_half_up("avg(unit_price)")} AS bizcircle_avg_price
    FROM listings WHERE bizcircle <> '' GROUP BY ALL)
SELECT request_id, district_n, district_avg_price, district_avg_area, bizcircle_n,
    bizcircle_avg_price
FROM valuation_requests LEFT JOIN districts USING (district)
    LEFT JOIN circles USING (district, bizcircle)"""

SIMILAR_LISTINGS = f"""
WITH {LISTING_CTES},
pairs AS (
    SELECT request_id, hhid, abs(l.area_sqm - r.area_sqm) AS area_gap,
        row_number() OVER (PARTITION BY request_id ORDER BY area_gap, hhid)::INT AS similar_rank
    FROM valuation_requests r JOIN listings l USING (district)
    WHERE r.area_sqm IS NOT NULL QUALIFY similar_rank <= 5)
SELECT request_id, similar_rank, hhid, area_gap, community, bizcircle, area_sqm, unit_price, rooms,
    halls, build_year, floor_pos, renovation, total_floors
FROM pairs JOIN listings USING (hhid)"""

REQUEST_CONTEXT_FROM_CACHE = f"""
WITH {LISTING_CTES}, {_VALIDATED_CTE}
SELECT request_id, n_listings AS district_n, avg_unit_price AS district_avg_price,
    avg_area AS district_avg_area,
    list(hhid ORDER BY abs(example.area_sqm - r.area_sqm), hhid) AS similar_hhids
FROM validated r JOIN ({DISTRICTS_RANK}) USING (district)
    JOIN ({DISTRICT_MEDIAN_LISTINGS}) AS example USING (district)
WHERE status = 'ok' GROUP BY ALL"""

SAMPLE_REQUEST_PAYLOADS = f"""
WITH {LISTING_CTES}
SELECT hhid, district, coalesce(bizcircle, '未知') AS bizcircle, rooms, halls, area_sqm, floor_pos,
    coalesce(total_floors, 6) AS total_floors, dir_main, renovation,
    coalesce(build_year, 2005) AS build_year
FROM listings ORDER BY md5('7:' || hhid) LIMIT 300"""

REQUEST_FEATURE_MATRIX = f"""
WITH {SPLIT_TABLES}, {_VALIDATED_CTE},
forms AS (
    SELECT *,
        coalesce(list_position(['地下室', '底层', '低楼层', '中楼层', '高楼层', '顶层'], floor_pos) - 1,
                 2.5) / 5 AS floor_ordinal,
        contains(dir_main, '南')::INT AS dir_south, contains(dir_main, '北')::INT AS dir_north,
        contains(dir_main, '东')::INT AS dir_east, contains(dir_main, '西')::INT AS dir_west,
        dir_south + dir_north + dir_east + dir_west AS dir_count
    FROM validated WHERE status = 'ok')
{features_sql("forms", "request_id")}"""

ATTRIBUTION_SCENARIOS = f"""
WITH {LISTING_CTES}, {_VALIDATED_CTE},
baselines AS (
    SELECT request_id, 'baseline' AS scenario, district, NULL::VARCHAR AS bizcircle,
        NULL::VARCHAR AS community, median_area AS area_sqm, median_build_year AS build_year,
        median_total_floors AS total_floors, mode_rooms AS rooms, mode_halls AS halls,
        mode_renovation AS renovation, mode_floor_pos AS floor_pos, dir_main
    FROM validated JOIN ({DISTRICT_TYPICAL_PROFILE}) USING (district) WHERE status = 'ok')
FROM baselines
UNION ALL SELECT b.* REPLACE ('面积' AS scenario, r.area_sqm AS area_sqm)
    FROM baselines b JOIN validated r USING (request_id)
UNION ALL SELECT b.* REPLACE ('房龄' AS scenario, r.build_year AS build_year)
    FROM baselines b JOIN validated r USING (request_id) WHERE r.build_year IS NOT NULL
UNION ALL SELECT b.* REPLACE ('楼层' AS scenario, r.floor_pos AS floor_pos,
        coalesce(r.total_floors, b.total_floors) AS total_floors)
    FROM baselines b JOIN validated r USING (request_id)
UNION ALL SELECT b.* REPLACE ('户型' AS scenario, r.rooms AS rooms, r.halls AS halls)
    FROM baselines b JOIN validated r USING (request_id)
UNION ALL SELECT b.* REPLACE ('装修' AS scenario, r.renovation AS renovation)
    FROM baselines b JOIN validated r USING (request_id)
UNION ALL SELECT b.* REPLACE ('商圈/小区' AS scenario, r.bizcircle AS bizcircle,
        r.community AS community)
    FROM baselines b JOIN validated r USING (request_id)
    WHERE r.bizcircle IS NOT NULL OR r.community IS NOT NULL"""
