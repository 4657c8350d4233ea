"""Point-in-time matching of crawled URLs against blocklists and allowlists.

Dated list entries are converted to validity intervals. Each capture is then expanded to the few
candidate rules that could match it (its parent domains combined with its path prefixes) and joined
as of its fetch time. Everything is a DataFrame expression. Captures with the same host, path and
day are evaluated once. The lists are broadcast only if their measured size is small enough;
otherwise hot hosts are salted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    trim,
    try_url_decode,
    when,
)

from lakeworks.llm.corpus import enrich_from_table
from lakeworks.operators.joins import LookupTable
from lakeworks.session import use_utc
from lakeworks.workspace import as_table

# In ascending order of precedence, used to break ties between entries.
_ACTIONS = ["remove", "allow", "block"]
# An optional scheme and user, the host, an optional port, and the path.
_URL_PATTERN = (
    r"^(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^/\]]*\]|[^/?#:]*)[^/?#]*([^?#]*)"
)


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Build intervals from ``list_name``, ``pattern``, ``action`` and the date ``listed_on``.

    A pattern is a domain, which also matches its subdomains, with an optional path prefix. Its
    action, ``block`` or ``allow``, applies from the start of that UTC day until the same list sets
    a different action or ``remove``. Within a day, block overrides allow and allow overrides
    remove, so a rule has at most one change per day. Entries without a host, a date or a known
    action are ignored; those with a null list name are treated as one list.

    Returns ``list_name``, ``rule``, ``action``, ``valid_from`` and the exclusive ``valid_to``,
    which is null while the entry is still active.
    """
    host = _extract_host(col("pattern"))
    actions = lit(_ACTIONS)
    changes_df = (
        entries_df.filter(host.isNotNull())
        .select(
            "list_name",
            concat_ws("/", host, _extract_path_segments(col("pattern"))).alias("rule"),
            col("listed_on").try_cast("date").alias("valid_from"),
            array_position(actions, lower(trim("action")))
            .cast("int")
            .alias("precedence"),
        )
        .filter("precedence > 0 AND valid_from IS NOT NULL")
        .groupBy("list_name", "rule", "valid_from")
        .agg(element_at(actions, F.max("precedence")).alias("action"))
    )
    rule_window = Window.partitionBy("list_name", "rule").orderBy("valid_from")
    return (
        changes_df.withColumn("before", lag("action").over(rule_window))
        .filter("action IS DISTINCT FROM before")
        .withColumn("valid_to", lead("valid_from").over(rule_window))
        .filter("action != 'remove'")
        .select("list_name", "rule", "action", "valid_from", "valid_to")
    )


def flag_blocked_captures(captures_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Match each row's ``url`` against the list entries that were active at its ``fetched_at``.

    Adds ``blocked``, the number of ``active_entries`` that match the URL, and the ``list_name``,
    ``rule``, ``valid_from`` and ``valid_to`` of the highest-priority match. Matches are ranked by
    longest domain, then longest path, then block before allow, then list name descending. A row
    without a host or a timestamp matches nothing and is not blocked. Duplicate rows are preserved.
    """
    use_utc(captures_df.sparkSession)
    intervals_df = as_table(build_validity_intervals(entries_df), "intervals")
    parts = split("rule", "/")
    max_depths_df = intervals_df.agg(
        F.max(size(split(parts[0], r"\."))), F.max(size(parts) - 1)
    )
    max_labels, max_segments = (depth or 0 for depth in max_depths_df.first())

    # Truncate URLs to the maximum rule depth; further labels and segments cannot affect a match.
    join_keys = {
        "host": substring_index(_extract_host(col("url")), ".", -max_labels),
        "path": array_join(
            F.slice(_extract_path_segments(col("url")), 1, max_segments), "/"
        ),
        "day": col("fetched_at").try_cast("timestamp").cast("date"),
    }
    keys_df = captures_df.select(
        *(value.alias(name) for name, value in join_keys.items())
    )
    candidates_df = as_table(
        _candidate_rules(keys_df.dropna().distinct()), "candidate_rules"
    )
    active_df = LookupTable(intervals_df, ["rule"]).join(candidates_df, "inner")
    active_df = active_df.filter(
        "valid_from <= day AND (valid_to IS NULL OR day < valid_to)"
    )

    rule_cols = ["list_name", "rule", "valid_from", "valid_to"]
    decisions_df = active_df.groupBy(*join_keys).agg(
        count("*").alias("active_entries"),
        F.max(struct("labels", "segments", "action", *rule_cols)).alias("decisive"),
    )
    decisions_df = decisions_df.select(
        *join_keys,
        (col("decisive.action") == "block").alias("blocked"),
        "active_entries",
        *(f"decisive.{name}" for name in rule_cols),
    )
    flagged_df = enrich_from_table(
        captures_df, join_keys, as_table(decisions_df, "verdicts")
    )
    return flagged_df.fillna({"blocked": False, "active_entries": 0})


def _candidate_rules(keys_df: DataFrame) -> DataFrame:
    """Explode each host and path into every ``rule`` that could match it.

    ``labels`` and ``segments`` count the rule's domain labels and path segments.
    """
    depth = when(col("path") == "", 0).otherwise(size(split("path", "/")))
    domain = expr("substring_index(host, '.', -labels)")
    prefix = expr("nullif(substring_index(path, '/', segments), '')")
    return (
        keys_df.withColumn(
            "labels", explode(sequence(lit(1), size(split("host", r"\."))))
        )
        .withColumn("segments", explode(sequence(lit(0), depth)))
        .withColumn("rule", concat_ws("/", domain, prefix))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    """Extract a ``_URL_PATTERN`` capture group, treating backslashes as slashes like browsers do."""
    return regexp_extract(replace(trim(url), lit("\\"), lit("/")), _URL_PATTERN, group)


def _extract_host(url: Column) -> Column:
    """Return the lowercase host without a leading ``*.`` or a trailing dot, or null if empty."""
    return nullif(btrim(lower(_extract_url_part(url, 1)), lit("*.")), lit(""))


def _extract_path_segments(url: Column) -> Column:
    """Return the percent-decoded path segments, with ``.`` and ``..`` resolved."""
    path = _extract_url_part(url, 2)
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    segments = F.filter(split(decoded, "/"), lambda segment: ~segment.isin("", "."))

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    resolved = aggregate(segments, array().cast("array<string>"), resolve_segment)
    return when(decoded.contains(".."), resolved).otherwise(segments)
