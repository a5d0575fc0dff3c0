"""Row-level validation that reports which checks each row fails."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, when


def failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return an array of the names of the checks that are false or null, in the order given."""
    empty_array = array().cast("array<string>")
    failures = [
        when(condition, empty_array).otherwise(lit([name]))
        for name, condition in checks.items()
    ]
    return concat(*failures)
