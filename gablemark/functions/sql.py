"""DuckDB expressions shared by the ``sql`` modules, which define each query in plain SQL.

The library never runs that SQL. It is a simpler reference implementation that tests compare against.
"""


def round_half_up(value: str, decimals: int = 0) -> str:
    """Round as a decimal, with ties rounded away from zero."""
    return f"round(({value})::DECIMAL(38, 9), {decimals})::DOUBLE"


def round_half_even(value: str, decimals: int = 0) -> str:
    """Round half to even (banker's rounding)."""
    return f"round_even(({value})::DOUBLE, {decimals})"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def number(text: str) -> str:
    """Parse a decimal number as a double; null if the text is not one."""
    decimal_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"try_cast(regexp_extract({trim_whitespace(text)}, '^{decimal_pattern}$') AS DOUBLE)"


def parse_filename_date(file_name: str) -> str:
    """Parse the first eight consecutive digits as a date; null if missing or invalid."""
    return rf"try_strptime(regexp_extract({file_name}, '\d{{8}}'), '%Y%m%d')::DATE"


def parse_json_object(text: str) -> str:
    """Parse the text as JSON; null unless it is a single valid object."""
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = 'OBJECT' THEN {text}::JSON END"


def parse_utc_timestamp(text: str) -> str:
    """Parse ISO 8601 text as a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us(try_cast({text} AS TIMESTAMPTZ)))"


def chi2_upper_tail(chi2: str, dof: str) -> str:
    """Approximate the chi-square upper tail by midpoint integration of the chi density."""
    midpoint = f"(sqrt({chi2}) * (step + 0.5) / 20000)"
    log_density = f"({dof} - 1) * ln({midpoint}) - {midpoint} ^ 2 / 2 - ({dof} / 2 - 1) * ln(2) - lgamma({dof} / 2)"
    cdf = f"list_sum([exp({log_density}) FOR step IN range(20000)]) * sqrt({chi2}) / 20000"
    return (
        f"CASE WHEN {chi2} = 0 THEN 1 WHEN {chi2} > 0 THEN greatest(1 - {cdf}, 0) END"
    )
