"""Point-in-time filtering of captured pages against the block and allow lists as of fetch time.

Each list is a change log with ``CHANGES_SCHEMA``. A ``pattern`` is a domain, which also matches its
subdomains, with an optional path, which also matches its subpaths. Its ``action`` is ``block``,
``allow`` or ``remove``. Timestamps are timezone-naive UTC.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    btrim,
    col,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    lead,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sequence,
    size,
    split,
    struct,
    substring_index,
    to_date,
    transform,
    when,
    zeroifnull,
)

from gablemark.functions.columns import alias_columns
from gablemark.operators.joins import lookup
from gablemark.operators.lineage import observed, scratch_table

CHANGES_SCHEMA = (
    "list_name string, pattern string, action string, "
    "changed_at timestamp_ntz, expires_at timestamp_ntz"
)

_ENTRY_KEY = ("list_name", "pattern")
_CAPTURE_KEY = ("address", "fetched_at")

# Ordered from least to most strict.
_ACTIONS = ("remove", "allow", "block")

# Captures the host and path of a URL. The scheme is optional.
_URL_PATTERN = (
    r"^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
)
_IP_ADDRESS_PATTERN = r"^(?:\[|[0-9.]++$)"


def address_of(url: Column) -> Column:
    """Normalise a URL to its lowercase host and path, or null if it has no host.

    Strips the scheme, user info, port, query, fragment and redundant dots or slashes.
    """
    host = nullif(btrim(regexp_extract(lower(url), _URL_PATTERN, 1), lit(".")), lit(""))
    path = regexp_replace(regexp_extract(lower(url), _URL_PATTERN, 2), "/++", "/")
    return concat(host, rtrim(path, lit("/")))


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Return each entry's ``action`` over [``valid_from``, ``valid_to``); a null end is unbounded.

    An interval ends when its entry expires or next changes. Among changes with the same timestamp,
    the strictest action wins, then the latest expiry. Changes without a host, a timestamp or a
    known action are ignored, and a null list name is treated as a regular name.

    Changes are partitioned by entry and day, so an entry with a huge history does not skew one task.
    """
    strictness = array_position(lit(list(_ACTIONS)), col("action"))
    precedence = struct(strictness, col("expires_at").isNull(), "expires_at", "action")
    deduped_changes = scratch_table(
        changes.select("list_name", "pattern", "action", "changed_at", "expires_at")
        .withColumn("pattern", address_of(col("pattern")))
        .filter(
            col("pattern").isNotNull()
            & col("changed_at").isNotNull()
            & (strictness > 0)
        )
        .withColumns({"entry": struct(*_ENTRY_KEY), "day": to_date("changed_at")})
        .groupBy("entry", "day", "changed_at")
        .agg(F.max(precedence).alias("change"))
    )
    next_day_start = lead(F.min("changed_at")).over(
        Window.partitionBy("entry").orderBy("day")
    )
    entry_days = deduped_changes.groupBy("entry", "day").agg(
        next_day_start.alias("next_day_starts")
    )
    next_in_day = lead("changed_at").over(
        Window.partitionBy("entry", "day").orderBy("changed_at")
    )
    valid_to = least(next_in_day, "next_day_starts", "change.expires_at").alias(
        "valid_to"
    )
    return (
        deduped_changes.join(entry_days, ["entry", "day"])
        .select(
            "entry.*", "change.action", col("changed_at").alias("valid_from"), valid_to
        )
        .filter((col("action") != "remove") & _is_unexpired(col("valid_from")))
    )


def filter_urls(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each capture's ``page_id``, ``url`` and ``fetched_at`` with its ``verdict``.

    Of the ``n_entries`` matching the URL at fetch time, the one with the longest host, then the
    longest path, wins. Ties go to a block, then to the list name that sorts last. The output
    includes the winning entry's ``list_name``, ``pattern`` and ``valid_from``.

    The verdict is ``blocked``, ``allowed`` or ``unlisted``, or ``unchecked`` if the fetch time is
    null or the URL is null, empty or has no host. URLs of any length are matched. Each input row
    yields one output row, including duplicates and rows with a null id. With empty ``changes``
    nothing is listed, and empty ``captures`` give an empty result.
    """
    n_labels, n_segments = (
        size(parts) for parts in _split_host_and_path(col("pattern"))
    )
    intervals = build_validity_intervals(changes).withColumns(
        {"n_labels": n_labels, "n_steps": n_segments}
    )
    metrics = {
        "fewest": F.min("n_labels"),
        "most": F.max("n_labels"),
        "deepest": F.max("n_steps"),
    }
    intervals, observation = observed(
        intervals, **{k: zeroifnull(v) for k, v in metrics.items()}
    )
    intervals = scratch_table(intervals)

    address = address_of(col("url")).alias("address")
    normalised = scratch_table(captures.select("page_id", "url", "fetched_at", address))
    pattern = explode(_candidate_patterns(col("address"), **observation.get)).alias(
        "pattern"
    )
    candidates = (
        normalised.select(*_CAPTURE_KEY)
        .dropna()
        .distinct()
        .select(*_CAPTURE_KEY, pattern)
    )
    best_match = F.max(
        struct("n_labels", "n_steps", "action", *_ENTRY_KEY, "valid_from")
    )
    decisions = _as_of_join(candidates, intervals).groupBy(*_CAPTURE_KEY)
    decisions = decisions.agg(best_match.alias("by"), count("*").alias("n_entries"))

    verdict = (
        when(col("address").isNull() | col("fetched_at").isNull(), "unchecked")
        .when(col("by.action") == "block", "blocked")
        .when(col("by.action") == "allow", "allowed")
        .otherwise("unlisted")
    )
    output_columns = {"verdict": verdict, "n_entries": zeroifnull("n_entries")}
    output_columns |= {name: col("by")[name] for name in (*_ENTRY_KEY, "valid_from")}
    joined = lookup(normalised, decisions, _CAPTURE_KEY, spread_by="page_id")
    return joined.select("page_id", "url", "fetched_at", *alias_columns(output_columns))


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each candidate to the intervals of its ``pattern`` that are valid at ``fetched_at``.

    Intervals are first binned by the days on which their pattern occurs in the candidates. Each
    capture of a hot host then joins only that day's intervals, however long the host's history is.
    """
    candidates = candidates.withColumn("day", to_date("fetched_at"))
    binned = lookup(
        candidates.select("pattern", "day").distinct(),
        intervals,
        ["pattern"],
        "day",
        "inner",
    )
    day_start = col("day").cast("timestamp_ntz")
    overlaps_day = (to_date("valid_from") <= col("day")) & _is_unexpired(day_start)
    joined = lookup(
        candidates,
        binned.filter(overlaps_day),
        ["pattern", "day"],
        spread_by="address",
        how="inner",
    )
    return joined.filter(
        (col("valid_from") <= col("fetched_at")) & _is_unexpired(col("fetched_at"))
    )


def _candidate_patterns(
    address: Column, fewest: int, most: int, deepest: int
) -> Column:
    """Generate the patterns that would match an address, within the size bounds seen in the lists.

    Patterns have between ``fewest`` and ``most`` host labels and at most ``deepest`` path segments.
    """
    labels, segments = _split_host_and_path(address)

    def expand_path_prefixes(n_labels: Column) -> Column:
        host = array_join(F.slice(labels, -n_labels, n_labels), ".")
        depths = sequence(lit(0), least(size(segments), lit(deepest)))
        return transform(
            depths, lambda depth: concat_ws("/", host, F.slice(segments, 1, depth))
        )

    label_counts = sequence(lit(0), least(size(labels), lit(most)))
    return flatten(
        transform(
            F.filter(label_counts, lambda n: n >= max(fewest, 1)), expand_path_prefixes
        )
    )


def _split_host_and_path(address: Column) -> tuple[Column, Column]:
    """Split an address into host labels and path segments. An IP address is a single label."""
    host = substring_index(address, "/", 1)
    parts = split(address, "/")
    labels = when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).otherwise(
        split(host, r"\.")
    )
    return labels, F.slice(parts, 2, size(parts))


def _is_unexpired(timestamp: Column) -> Column:
    return col("valid_to").isNull() | (timestamp < col("valid_to"))
