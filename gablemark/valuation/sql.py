"""Reference DuckDB SQL for the feature queries. Models are tested on their accuracy instead."""

from gablemark.warehouse.sql import LISTING_CTES

# CTEs for the listings with their split assignment (``modelled``) and the ``training`` subset.
SPLIT_TABLES = f"""
{LISTING_CTES},
modelled AS (
    SELECT * REPLACE (coalesce(bizcircle, '未知') AS bizcircle),
        ('0x' || md5('42:' || hhid)[:8])::BIGINT AS draw, draw % 5 = 0 AS is_holdout,
        if(is_holdout, NULL, draw // 5 % 5)::INT AS fold
    FROM listings),
training AS (FROM modelled WHERE NOT is_holdout)"""

TRAINING_SPLIT = (
    f"WITH {SPLIT_TABLES} SELECT hhid, unit_price, is_holdout, fold FROM modelled"
)

FIT_CATEGORY_MAPS = f"""
WITH {SPLIT_TABLES},
tallies AS (
    SELECT feature, if(count(*) >= 30, name, '__other__') AS category, count(*) AS n
    FROM modelled UNPIVOT (name FOR feature IN (district, bizcircle, renovation))
    GROUP BY feature, name
    UNION ALL SELECT unnest(['district', 'bizcircle', 'renovation']), '__other__', 0)
SELECT feature, category,
    row_number() OVER (PARTITION BY feature ORDER BY category = '__other__', category)::INT - 1
        AS category_index,
    sum(n)::BIGINT AS n
FROM tallies GROUP BY feature, category"""

FIT_TARGET_ENCODING = f"""
WITH {SPLIT_TABLES}
SELECT feature, category, count(*) AS n,
    (sum(unit_price) + 20 * mean) / (count(*) + 20) AS encoded, mean AS prior
FROM (SELECT *, avg(unit_price) OVER () AS mean FROM modelled)
    UNPIVOT (category FOR feature IN (community, bizcircle))
GROUP BY feature, category, mean"""


def _target_encoding_sql(column: str, extra_predicate: str = "true") -> str:
    """Build a subquery for the smoothed mean price of ``training`` rows in ``home``'s category."""
    return f"""
    (SELECT (coalesce(sum(t.unit_price), 0) + 20 * home.prior) / (count(*) + 20)
     FROM training t WHERE t.{column} = home.{column} AND {extra_predicate}) AS te_{column}"""


OUT_OF_FOLD_TARGET_ENCODING = f"""
WITH {SPLIT_TABLES}
SELECT hhid, fold, prior, {_target_encoding_sql("community", "t.fold <> home.fold")},
    {_target_encoding_sql("bizcircle", "t.fold <> home.fold")}
FROM (SELECT *, (SELECT avg(unit_price) FROM training WHERE fold <> own.fold) AS prior
      FROM training own) AS home"""


def _bucket_rare_categories_sql(column: str) -> str:
    frequent_categories = (
        f"SELECT {column} FROM training GROUP BY {column} HAVING count(*) >= 30"
    )
    return f"if(home.{column} IN ({frequent_categories}), home.{column}, '__other__') AS {column}"


def features_sql(homes_table: str, passthrough_columns: str) -> str:
    """Build the feature query for a table of homes. Requires the ``SPLIT_TABLES`` CTEs."""
    return f"""
SELECT {passthrough_columns}, area_sqm, rooms, halls, halls / greatest(rooms, 1) AS halls_per_room, total_floors,
    floor_ordinal, 2024 - build_year AS building_age, (build_year IS NULL)::INT AS age_missing,
    dir_south, dir_north, dir_east, dir_west, dir_count,
    {_bucket_rare_categories_sql("district")}, {_bucket_rare_categories_sql("bizcircle")}, {_bucket_rare_categories_sql("renovation")},
    {_target_encoding_sql("community")}, {_target_encoding_sql("bizcircle")}
FROM (SELECT *, (SELECT avg(unit_price) FROM training) AS prior FROM {homes_table}) AS home"""


TRAINING_FEATURE_MATRIX = f"""
WITH {SPLIT_TABLES} {features_sql("modelled", "hhid, is_holdout, unit_price")}"""
