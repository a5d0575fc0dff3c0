"""DuckDB SQL reference implementations of the ingest queries."""

from gablemark.functions.sql import parse_filename_date, number, trim_whitespace

_DATED_FILES_CTE = f"""
dated AS (
    SELECT *, {parse_filename_date("file_name")} AS snapshot_date
    FROM source_files WHERE suffix(file_name, '.csv'))"""

SELECT_SNAPSHOT_FILES = f"""
WITH {_DATED_FILES_CTE}
SELECT city, snapshot_date, file_name, size_bytes,
    count(*) OVER (PARTITION BY city, snapshot_date) AS n_candidates,
    city || '__' || file_name AS local_name,
    EXISTS (FROM listings_all h WHERE h.city = d.city AND h.snapshot_date = d.snapshot_date)
        AS already_loaded
FROM dated d WHERE snapshot_date IS NOT NULL AND size_bytes > 1000000
QUALIFY row_number() OVER (PARTITION BY city, snapshot_date ORDER BY -size_bytes, file_name) = 1"""

CHECK_REQUIRED_SNAPSHOTS = f"""
WITH {_DATED_FILES_CTE}
SELECT snapshot_date, count(file_name) AS n_candidates,
    first(file_name ORDER BY size_bytes DESC, file_name) AS file_name,
    max(size_bytes) AS size_bytes, count(file_name) = 0 AS is_missing
FROM unnest(['2022-09-23', '2023-04-01', '2023-10-27', '2024-05-01', '2024-09-26']::DATE[])
    AS required(snapshot_date)
LEFT JOIN (FROM dated WHERE city = 'bj') USING (snapshot_date)
GROUP BY snapshot_date"""

_CSV_FILES_CTE = f"""
records AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY source_file) AS is_header,
        [CASE WHEN prefix(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(
             if(is_header, ltrim(line_text, chr(65279)), line_text) || ',',
             '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM snapshot_lines),
headers AS (
    SELECT source_file, fields AS header, split_part(source_file, '__', 1) AS city,
        {parse_filename_date("source_file")} AS snapshot_date,
        [name FOR name IN ['hhid', 'hourseSize', 'total_price', 'unit_price']
         IF NOT list_contains(fields, name)] AS missing_columns,
        snapshot_date IS NOT NULL AND len(missing_columns) = 0 AS loadable
    FROM records WHERE is_header),
body AS (FROM records WHERE NOT is_header AND line_text <> '')"""

INSPECT_SNAPSHOT_FILES = f"""
WITH {_CSV_FILES_CTE}
SELECT source_file, city, snapshot_date, len(header)::INT AS n_columns, count(fields) AS n_records,
    count(*) FILTER (len(fields) < len(header)) AS n_short,
    count(*) FILTER (len(fields) > len(header)) AS n_overlong, missing_columns, loadable
FROM headers LEFT JOIN body USING (source_file) GROUP BY ALL"""


def _field_by_header(header_name: str) -> str:
    return f"nullif(fields[list_position(header, '{header_name}')], '')"


READ_SNAPSHOT_FILES = f"""
WITH {_CSV_FILES_CTE}
SELECT source_file, line_no, city, snapshot_date,
    try_cast(trunc({number(_field_by_header("hhid"))}) AS BIGINT) AS hhid,
    {_field_by_header("area")} AS area, {_field_by_header("title")} AS title, {_field_by_header("community")} AS community,
    {_field_by_header("position")} AS position_name, {_field_by_header("tax")} AS tax,
    {_field_by_header("total_price")} AS total_price, {_field_by_header("unit_price")} AS unit_price,
    {_field_by_header("link")} AS link, {_field_by_header("hourseType")} AS hourse_type,
    {_field_by_header("hourseSize")} AS hourse_size, {_field_by_header("direction")} AS direction,
    {_field_by_header("fitment")} AS fitment, {_field_by_header("level")} AS level_text,
    {_field_by_header("buildTime")} AS build_time
FROM headers JOIN body USING (source_file) WHERE loadable AND len(fields) <= len(header)"""

_FLOOR_PATTERN = r"'^([^(（]*?)[(（]?共?(\d+)层[)）]?$'"
_PARSED_COLUMNS = """
    rooms, halls, floor_pos, floor_ordinal, total_floors, dir_main, dir_south, dir_north,
    dir_east, dir_west, dir_count, build_year, district, renovation"""


def build_cleaning_ctes(raw_table: str) -> str:
    """Build the CTEs that derive ``clean`` and ``repaired`` from a raw table."""
    return rf"""
texts AS (
    SELECT *, {trim_whitespace("level_text")} AS level, {trim_whitespace("area")} AS place,
        coalesce(direction, '') AS facing, regexp_matches(level, {_FLOOR_PATTERN}) AS is_regular,
        if(is_regular, {trim_whitespace(f"regexp_extract(level, {_FLOOR_PATTERN}, 1)")}, level) AS floor_name,
        list_position(['地下室', '底层', '低楼层', '中楼层', '高楼层', '顶层'], floor_name) AS floor_no
    FROM {raw_table}),
parsed AS (
    SELECT source_file, line_no, city, snapshot_date, hhid,
        CASE WHEN place LIKE '_%新区' THEN place[:-3]
             WHEN length(place) > 1 AND place[-1] IN ('区', '县', '市') THEN place[:-2]
             ELSE nullif(place, '') END AS district,
        {trim_whitespace("position_name")} AS bizcircle, {trim_whitespace("community")} AS community,
        {trim_whitespace("title")} AS title, {number("total_price")} AS total_price_wan,
        {number("unit_price")} AS unit_price,
        try_cast(regexp_extract(hourse_type, '(\d+)室', 1) AS INT) AS rooms,
        CASE WHEN rooms IS NULL THEN NULL WHEN NOT regexp_matches(hourse_type, '\d厅') THEN 0
             ELSE try_cast(regexp_extract(hourse_type, '(\d+)厅', 1) AS INT) END AS halls,
        {number("hourse_size")} AS area_sqm,
        if(floor_no IS NULL, '未知', floor_name) AS floor_pos,
        coalesce((floor_no - 1) / 5, 0.5) AS floor_ordinal,
        try_cast(if(is_regular, regexp_extract(level, {_FLOOR_PATTERN}, 2), regexp_extract(level, '\d+'))
            AS INT) AS total_floors,
        coalesce(nullif(regexp_extract(facing, '[东南西北]'), ''), '未知') AS dir_main,
        contains(facing, '南')::INT AS dir_south, contains(facing, '北')::INT AS dir_north,
        contains(facing, '东')::INT AS dir_east, contains(facing, '西')::INT AS dir_west,
        dir_south + dir_north + dir_east + dir_west AS dir_count,
        if({trim_whitespace("fitment")} IN ('精装', '简装', '毛坯'), {trim_whitespace("fitment")}, '其他')
            AS renovation,
        try_cast(regexp_extract(build_time, '1[89]\d\d|20[0-2]\d') AS INT) AS build_year,
        coalesce(tax, '') AS tax, link
    FROM texts),
assessed AS (
    SELECT *, CASE
        WHEN hhid IS NULL THEN ['no_id']
        WHEN line_no > min(line_no) OVER (PARTITION BY source_file, hhid) THEN ['duplicate']
        ELSE if(unit_price BETWEEN 5000 AND 250000, [], ['unit_price'])
            || if(area_sqm BETWEEN 10 AND 800, [], ['area_sqm']) || if(rooms <= 10, [], ['rooms'])
            || if(district IS NOT NULL, [], ['district'])
            || if(total_price_wan > 0, [], ['total_price']) END AS reasons
    FROM parsed),
clean AS (SELECT * EXCLUDE (line_no, reasons) FROM assessed WHERE len(reasons) = 0),
round_0 AS (
    SELECT *, CASE WHEN city <> 'bj' OR district IN (
        '东城', '西城', '朝阳', '海淀', '丰台', '石景山', '门头沟', '房山', '通州', '顺义', '昌平',
        '大兴', '怀柔', '平谷', '密云', '延庆', '亦庄') THEN district END AS after_0
    FROM clean),
circle_winners AS (
    SELECT bizcircle, after_0 AS winner FROM round_0 WHERE city = 'bj' AND after_0 IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY bizcircle ORDER BY count(*) DESC, winner) = 1),
round_1 AS (
    SELECT round_0.*, coalesce(after_0, winner) AS after_1
    FROM round_0 LEFT JOIN circle_winners USING (bizcircle)),
community_winners AS (
    SELECT community, after_1 AS winner FROM round_1 WHERE city = 'bj' AND after_1 IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY community ORDER BY count(*) DESC, winner) = 1),
repaired AS (
    SELECT round_1.* EXCLUDE (after_0, after_1)
            REPLACE (coalesce(after_1, winner, '其他') AS district),
        round_1.district AS district_before,
        CASE WHEN after_0 IS NOT NULL THEN 'kept' WHEN after_1 IS NOT NULL THEN 'bizcircle'
             WHEN winner IS NOT NULL THEN 'community' ELSE 'fallback' END AS repaired_by
    FROM round_1 LEFT JOIN community_winners USING (community))"""


_CLEANING_CTES = build_cleaning_ctes("listings_raw")

PARSE_LISTING_FIELDS = (
    f"WITH {_CLEANING_CTES} SELECT source_file, line_no, {_PARSED_COLUMNS} FROM parsed"
)

CLEAN_SNAPSHOTS = f"WITH {_CLEANING_CTES} SELECT * FROM clean"

QUARANTINE_REJECTED_ROWS = f"""
WITH {_CLEANING_CTES} SELECT source_file, line_no, hhid, reasons FROM assessed WHERE len(reasons) > 0"""

SNAPSHOT_LOAD_STATS = f"""
WITH {_CLEANING_CTES}
SELECT source_file, city, snapshot_date, count(*) AS rows_raw,
    count(DISTINCT hhid) AS rows_distinct, count(*) FILTER (len(reasons) = 0) AS rows_clean,
    1 - rows_clean / greatest(rows_distinct, 1) AS dropped_ratio
FROM assessed GROUP BY source_file, city, snapshot_date"""

REPAIR_DISTRICTS = f"""
WITH {_CLEANING_CTES} SELECT source_file, hhid, district_before, district, repaired_by FROM repaired"""
