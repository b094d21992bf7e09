"""Evaluate URL captures against blocklists and allowlists as of their fetch time.

Each list is a changelog with the columns ``list_name``, ``pattern``, ``action``,
``effective_at`` and optionally ``expires_at``. The action is ``block``, ``allow`` or ``remove``.
A pattern is a host, which also matches its subdomains, with an optional path prefix:
``example.org`` or ``example.org/forum``. Scheme, port, query and fragment are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    explode,
    isnull,
    least,
    lit,
    lower,
    sequence,
    size,
    split,
    struct,
    substring_index,
)

from fleetmart.llm.frames import nest_columns, unnest_columns
from fleetmart.llm.web import url_host, url_segments
from fleetmart.operators.joins import lookup_join
from fleetmart.operators.ordering import Sequences
from fleetmart.sources.scratch import stage

# In ascending priority, to break ties between entries with the same list, pattern and timestamp.
_ACTIONS = ["block", "allow", "remove"]


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``list_name``, canonical ``pattern``, ``action`` and ``[valid_from, valid_to)``.

    An entry is valid until it expires or is superseded by one with the same list and pattern;
    otherwise ``valid_to`` is null. Timestamp ties prefer remove, then allow, then block, and within
    an action the latest expiry. Entries without a host, a timestamp or a known action are ignored,
    and entries without a list name are treated as one list.
    """
    pattern = entries["pattern"]
    expiry = entries["expires_at"] if "expires_at" in entries.columns else lit(None)
    events = entries.filter(url_host(pattern).isNotNull()).select(
        struct(
            entries["list_name"].cast("string").alias("list_name"),
            concat_ws("/", url_host(pattern), url_segments(pattern)).alias("pattern"),
        ).alias("rule"),
        entries["effective_at"].try_cast("timestamp").alias("valid_from"),
        array_position(lit(_ACTIONS), lower(entries["action"]))
        .cast("int")
        .alias("strength"),
        expiry.try_cast("timestamp").alias("expires_at"),
    )
    deduplicated = stage(
        events.filter("valid_from IS NOT NULL AND strength > 0")
        .groupBy("rule", "valid_from")
        .agg(
            F.max(struct("strength", isnull("expires_at"), "expires_at")).alias("entry")
        )
        .select("rule", "valid_from", "entry.strength", "entry.expires_at")
    )
    return (
        Sequences.of(deduplicated, "rule", ["valid_from"])
        .with_following("superseded_at", col("valid_from"))
        .rows()
        .select(
            "rule.*",
            lit(_ACTIONS)[col("strength") - 1].alias("action"),
            "valid_from",
            least("expires_at", "superseded_at").alias("valid_to"),
        )
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def apply_url_filter(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked``, and the ``list_name``, ``pattern`` and ``listed_at`` of the applied entry.

    Among entries active at fetch time, the longest host and then the longest path takes precedence.
    Ties prefer allow over block, then the latest entry, then the list name that sorts last.
    A capture with no active entry, host or timestamp is not blocked, and the other three columns
    are null. All input rows and columns are preserved; prune columns first, as they may be shuffled.

    The as-of join sorts captures together with the interval starts of their matching rules, so it
    does not fan out over a rule's revisions. Skewed rules are split into time ranges.
    """
    intervals = stage(validity_intervals(entries))
    capture = struct(
        captures[url_col].cast("string").alias("url"),
        captures[time_col].try_cast("timestamp").alias("at"),
    )
    nested = nest_columns(captures, capture=capture)
    rule = struct("list_name", "pattern").alias("rule")
    interval_starts = intervals.select(
        rule,
        col("valid_from").alias("at"),
        struct("action", "valid_from", "valid_to").alias("interval"),
    )
    probes = _join_matching_rules(nested.select("capture"), intervals).select(
        rule, "capture.at", "capture"
    )
    timeline = stage(interval_starts.unionByName(probes, allowMissingColumns=True))

    # Interval starts have a null capture, so they sort before captures with the same timestamp.
    active_matches = (
        Sequences.of(timeline, "rule", ["at", "capture"])
        .with_preceding("latest", col("interval"))
        .rows()
        .filter("capture IS NOT NULL AND latest IS NOT NULL")
        .filter("latest.valid_to IS NULL OR at < latest.valid_to")
    )
    precedence = struct(
        *_pattern_depths(col("rule.pattern")),
        (col("latest.action") == "allow").alias("allows"),
        "latest.valid_from",
        "rule",
    )
    best_matches = stage(
        active_matches.groupBy("capture").agg(F.max(precedence).alias("verdict"))
    )
    return unnest_columns(
        lookup_join(nested, best_matches, "capture", "left"),
        blocked=coalesce(~col("verdict.allows"), lit(False)),
        list_name=col("verdict.rule.list_name"),
        pattern=col("verdict.rule.pattern"),
        listed_at=col("verdict.valid_from"),
    )


def _pattern_depths(pattern: Column) -> tuple[Column, Column]:
    """Count the host labels and path segments in a canonical pattern."""
    n_labels = size(split(substring_index(pattern, "/", 1), r"\."))
    return n_labels.alias("labels"), (size(split(pattern, "/")) - 1).alias("segments")


def _join_matching_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each capture to every rule that matches its URL, regardless of validity period.

    The join keys combine the URL's host suffixes and path prefixes, up to the maximum pattern depth.
    """
    rules = stage(intervals.select("list_name", "pattern").distinct())
    max_labels, max_segments = rules.agg(
        *map(F.max, _pattern_depths(col("pattern")))
    ).first()
    url = col("capture.url")
    parsed = captures.select(
        "capture", url_host(url).alias("host"), url_segments(url).alias("path")
    ).filter("host IS NOT NULL AND capture.at IS NOT NULL")

    def explode_depths(start: int, url_depth: Column, max_depth: int | None) -> Column:
        return explode(sequence(lit(start), least(url_depth, lit(max_depth or start))))

    candidate_patterns = (
        parsed.withColumn(
            "labels", explode_depths(1, size(split("host", r"\.")), max_labels)
        )
        .withColumn("segments", explode_depths(0, size("path"), max_segments))
        .selectExpr(
            "capture",
            "concat_ws('/', substring_index(host, '.', -labels), slice(path, 1, segments)) pattern",
        )
    )
    return lookup_join(candidate_patterns, rules, "pattern")
