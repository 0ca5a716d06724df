"""Point-in-time matching of web captures against URL blocklists and allowlists.

Domains change owners, so using the current list would block pages fetched before a site became harmful and
allow pages fetched while it was. The lists are therefore given as dated entries `(pattern, action, dated)`:

- a pattern is a host, which also matches its subdomains, with an optional path, which also matches its subpaths;
- the action is 'block', 'allow' or 'remove', and applies until the pattern's next entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.rows import let
from larder.operators.intervals import build_scd2_intervals
from larder.operators.joins import build_hot_key_predicate, lookup_join
from larder.runtime import materialize

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_URL_REGEX = r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/\\?#]*@)?(\[[^\]]*\]|[^/\\?#:\s]*)[^/\\?#]*([^?#]*)"
_OPEN_END_MICROS = 1 << 62
_BITS_PER_LEVEL = 4


def _host_labels(url: Column | str) -> Column:
    """Split the host into lowercase labels, dropping the user info, port and trailing dot."""
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_REGEX, 1)), r"\."), ""
    )


def _path_segments(url: Column | str) -> Column:
    """Split the path into segments, dropping the query and fragment."""
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url, _URL_REGEX, 2)), r"[/\\]"), ""
    )


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)


def _to_epoch_micros(timestamp: Column | str) -> Column:
    return F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), timestamp
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build one SCD2 row for each interval `[valid_from, valid_to)` in which a `pattern` had an `action`.

    `valid_to` is null while the action is current. Duplicate entries have no effect, and conflicts resolve
    to the strictest action. Entries without a host, a date or a known action are ignored.
    """
    strictness = F.array_position(F.lit(list(ACTIONS)), F.lower(F.trim("action")))
    valid_entries = entries.filter(
        (F.size(_host_labels("pattern")) > 0) & (strictness > 0)
    ).select(
        _build_url_pattern(_host_labels("pattern"), _path_segments("pattern")).alias(
            "pattern"
        ),
        F.col("dated").try_cast("timestamp_ntz").alias("dated"),
        strictness.cast("int").alias("strictness"),
    )
    action = F.element_at(F.lit(list(ACTIONS)), F.max("strictness")).alias("action")
    changes = materialize(
        valid_entries.dropna().groupBy("pattern", "dated").agg(action)
    )
    intervals = build_scd2_intervals(
        changes,
        "pattern",
        "dated",
        ["action"],
        build_hot_key_predicate(changes, ["pattern"]),
    )
    return intervals.select("pattern", "state.action", "valid_from", "valid_to").filter(
        F.col("action") != "remove"
    )


def _candidate_patterns(url: str, max_labels: int, max_segments: int) -> Column:
    """Return every pattern that matches the URL, up to `max_labels` host labels and `max_segments` path segments."""

    def expand_patterns(url_parts: Column) -> Column:
        labels = url_parts["labels"]
        segments = url_parts["segments"]
        depths = F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_segments)))

        def build_host_patterns(num_labels: Column) -> Column:
            host = F.slice(labels, -num_labels, num_labels)
            return F.transform(
                depths,
                lambda depth: _build_url_pattern(host, F.slice(segments, 1, depth)),
            )

        label_counts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
        return F.when(
            F.size(labels) > 0,
            F.flatten(F.transform(label_counts, build_host_patterns)),
        )

    return let(
        F.struct(
            _host_labels(url).alias("labels"), _path_segments(url).alias("segments")
        ),
        expand_patterns,
    )


def _time_bucket(micros: Column) -> Column:
    return F.call_function("shiftright", micros, F.col("level"))


def join_active_entries(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each `(url, fetched_at)` to every stored interval that covers it.

    Joining on the pattern alone would pair each capture with the pattern's whole history. Instead, time is
    bucketed at levels whose widths grow by a factor of 16, and each interval is assigned to the finest level
    where it spans at most two buckets. A bucket then holds at most 17 intervals per pattern, and a capture
    probes one bucket on each level that the pattern uses.
    """
    start = _to_epoch_micros("valid_from")
    end = F.coalesce(_to_epoch_micros("valid_to"), F.lit(_OPEN_END_MICROS))
    level = F.least(
        F.ceil(F.log2(end - start) / _BITS_PER_LEVEL) * _BITS_PER_LEVEL, F.lit(62)
    ).cast("int")
    with_level = intervals.withColumn("level", level)
    bucketed_intervals = with_level.withColumn(
        "cell", F.explode(F.sequence(_time_bucket(start), _time_bucket(end - 1)))
    )
    pattern_levels = materialize(
        with_level.groupBy("pattern").agg(F.collect_set("level").alias("levels"))
    )
    max_sizes = (
        F.max(F.size(split_fn("pattern")))
        for split_fn in (_host_labels, _path_segments)
    )
    max_labels, max_segments = pattern_levels.agg(*max_sizes).first()

    probes = captures.select(
        "url",
        "fetched_at",
        F.xxhash64("url", "fetched_at").alias("visit"),
        F.explode(_candidate_patterns("url", max_labels or 1, max_segments or 0)).alias(
            "pattern"
        ),
    )
    matched = lookup_join(
        probes, pattern_levels, ["pattern"], "inner", spread_by="visit"
    )
    matched = matched.withColumn("level", F.explode("levels")).withColumn(
        "cell", _time_bucket(_to_epoch_micros("fetched_at"))
    )
    return (
        lookup_join(
            matched,
            bucketed_intervals,
            ["pattern", "level", "cell"],
            "inner",
            spread_by="visit",
        )
        .filter(
            (start <= _to_epoch_micros("fetched_at"))
            & (_to_epoch_micros("fetched_at") < end)
        )
        .select("url", "fetched_at", *intervals.columns)
    )


def flag_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    *,
    page_id: str = "page_id",
    url: str = "url",
    fetched_at: str = "fetched_at",
) -> DataFrame:
    """Return each capture's `page_id`, `url` and `fetched_at` with a `blocked` flag and the matching entry.

    Of the `n_active` entries that matched at fetch time, the longest host and then the longest path takes
    precedence; its `pattern`, `action`, `valid_from` and `valid_to` are returned. Timestamps are timezone-naive.

    A capture is not blocked if no entry matches, or if its URL or timestamp is null or unparseable.
    URLs are never truncated. Duplicate rows and rows with null ids are preserved, an empty list blocks
    nothing, and other columns are ignored.
    """
    captures = captures.select(
        F.col(page_id).alias("page_id"),
        F.col(url).alias("url"),
        F.col(fetched_at).try_cast("timestamp_ntz").alias("fetched_at"),
    )
    join_keys = ["url", "fetched_at"]
    intervals = materialize(build_validity_intervals(entries))
    specificity_key = F.struct(
        F.size(_host_labels("pattern")), F.length("pattern"), *intervals.columns
    )
    best_matches = (
        join_active_entries(captures.select(join_keys).dropna().distinct(), intervals)
        .groupBy(join_keys)
        .agg(F.count("*").alias("n_active"), F.max(specificity_key).alias("deciding"))
    )
    return lookup_join(
        captures, materialize(best_matches), join_keys, "left", spread_by="page_id"
    ).select(
        *captures.columns,
        F.col("deciding.action").eqNullSafe("block").alias("blocked"),
        F.zeroifnull("n_active").alias("n_active"),
        *(f"deciding.{name}" for name in intervals.columns),
    )
