"""Parse typed property attributes from the free text of a listing page or valuation form."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    when,
)

from gablemark.domain import (
    AGE_REF_YEAR,
    DIRECTION_COLUMNS,
    FLOOR_POSITIONS,
    OTHER,
    RENOVATIONS,
    UNKNOWN,
)
from gablemark.functions.text import extract_first_match, trim

# Listing page formats for rooms (2室), halls (1厅), floors (低楼层(共6层)), years and districts.
_ROOMS_PATTERN = r"(?<![0-9])([0-9]++)室"
_HALLS_PATTERN = r"(?<![0-9])([0-9]++)厅"
_TOTAL_FLOORS_PATTERN = r"[(（]?共?([0-9]++)层[)）]?"
_BUILD_YEAR_PATTERN = r"1[89][0-9]{2}|20[0-2][0-9]"
_DISTRICT_SUFFIX_PATTERN = r"(?!\A)(?:新区|区|县|市)\z"


def layout(text: Column) -> dict[str, Column]:
    """Parse ``rooms`` and ``halls``. ``halls`` defaults to 0 if only rooms are given."""
    rooms = extract_first_match(text, _ROOMS_PATTERN, 1).try_cast("int")
    halls = concat(lit("0"), regexp_extract(text, _HALLS_PATTERN, 1)).try_cast("int")
    return {"rooms": rooms, "halls": when(rooms.isNotNull(), halls)}


def parse_floor(text: Column) -> dict[str, Column]:
    """Parse ``floor_pos``, ``floor_ordinal`` and ``total_floors``.

    The expected format is the floor position followed by the total floor count, either of which
    may be missing. For any other format, the first number is used as the total floor count.
    """
    text = trim(text)
    position_pattern = "|".join(FLOOR_POSITIONS)
    position = regexp_extract(
        text,
        rf"\A({position_pattern})(?:\p{{IsWhite_Space}}*{_TOTAL_FLOORS_PATTERN})?\z",
        1,
    )
    prefix_pattern = rf"[^(（]*?(?={_TOTAL_FLOORS_PATTERN}\z)"
    total_floors = extract_first_match(
        text, rf"\A(?:{prefix_pattern})?[^0-9]*+([0-9]++)", 2
    )
    return {
        "floor_pos": when(position != "", position).otherwise(UNKNOWN),
        "floor_ordinal": floor_ordinal(position),
        "total_floors": total_floors.try_cast("int"),
    }


def floor_ordinal(position: Column) -> Column:
    """Encode a floor position on a scale from 0 (basement) to 1 (top), or 0.5 if unknown."""
    index = array_position(lit(list(FLOOR_POSITIONS)), position)
    return when(index > 0, (index - 1) / (len(FLOOR_POSITIONS) - 1)).otherwise(0.5)


def parse_main_direction(text: Column) -> Column:
    """Extract the first compass direction in the text, or ``UNKNOWN`` if there is none."""
    first_match = regexp_substr(text, lit(f"[{''.join(DIRECTION_COLUMNS.values())}]"))
    return coalesce(first_match, lit(UNKNOWN))


def direction_flags(text: Column) -> dict[str, Column]:
    """Return a 0/1 indicator column per compass direction, and their sum as ``dir_count``."""
    flags = {
        name: when(text.contains(char), 1).otherwise(0)
        for name, char in DIRECTION_COLUMNS.items()
    }
    return {**flags, "dir_count": sum(flags.values())}


def build_year(text: Column) -> Column:
    """Extract the first year between 1800 and 2029 from the text."""
    return extract_first_match(text, _BUILD_YEAR_PATTERN).cast("int")


def building_age(year: Column) -> Column:
    """Compute a building's age as of the fixed reference year ``AGE_REF_YEAR``."""
    return AGE_REF_YEAR - year


def district(text: Column) -> Column:
    """Strip the administrative suffix from a district name, so that 朝阳区 and 朝阳 match."""
    return nullif(regexp_replace(trim(text), _DISTRICT_SUFFIX_PATTERN, ""), lit(""))


def renovation(text: Column) -> Column:
    """Normalize the renovation status, mapping unrecognized values to 其他 (other)."""
    text = trim(text)
    return when(text.isin(*RENOVATIONS), text).otherwise(OTHER)
