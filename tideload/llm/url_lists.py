"""Match captured URLs against the blocklist and allowlist rules in effect at fetch time.

Uses only native DataFrame operations, so no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.llm import urls
from tideload.llm.rows import extend
from tideload.operators.joins import SizedFrame, lookup_join, store
from tideload.operators.ordered import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)

# In ascending precedence, which breaks ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
VERDICT_COLUMNS = ("host", "blocked", "rule", "rule_since")
IP_ADDRESS = r"^(?:\[.*\]|[0-9.]+)$"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries (``pattern``, ``action``, ``effective_at``) to validity intervals.

    A pattern is a host with an optional path and query; ``rule`` is its canonical form. An entry
    applies from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), the timestamp of the rule's
    next entry, or null if there is none. A ``remove`` action only closes the previous interval.
    Entries with a missing host, a missing timestamp or an unknown action are ignored.
    """
    pattern = F.col("pattern")
    path = F.concat_ws("/", F.lit(""), urls.segments(pattern))
    changes = entries.select(
        F.concat(urls.host(pattern), path, urls.query(pattern)).alias("rule"),
        F.col("effective_at").cast("timestamp_ntz").alias("valid_from"),
        F.array_position(F.lit(list(ACTIONS)), F.lower(F.trim("action"))).alias(
            "strength"
        ),
    )
    changes = store(changes).rows.dropna().filter("strength > 0")
    changes = store(
        changes.groupBy("rule", "valid_from").agg(F.max("strength").alias("strength"))
    )

    next_valid_from = RunningAggregate("min", F.col("valid_from"), WindowFrame.AFTER)
    action = F.element_at(F.lit(list(ACTIONS)), F.col("strength").cast("int"))
    intervals = with_running_aggregates(
        changes, ["rule"], ["valid_from"], valid_to=next_valid_from
    )
    return intervals.select(
        "rule", action.alias("action"), "valid_from", "valid_to"
    ).filter("action != 'remove'")


def apply_url_rules(
    captures: DataFrame,
    entries: DataFrame,
    url_column: str = "url",
    fetched_at_column: str = "fetched_at",
) -> DataFrame:
    """Append ``host``, ``blocked``, the matching ``rule`` and its start time ``rule_since``.

    A rule matches its host and all subdomains, and matches paths by whole-segment prefix. A rule
    with a query requires an exact path and query match. URLs and patterns are canonicalised with
    :mod:`tideload.llm.urls`, so alternative spellings cannot bypass a rule. Among the rules in
    effect at fetch time (see :func:`validity_intervals`), the longest host takes precedence, then
    the longest path and query. The selected rule is reported even if it is an allow rule.

    Captures with no host, no fetch time or no matching rule are not blocked and have a null
    ``rule``. URL length is unlimited, duplicate rows are preserved, and ids are not used. Output
    columns replace input columns of the same name. Empty input produces empty output, and an empty
    list blocks nothing. Other columns of ``captures`` are shuffled once, so drop large ones first.
    """
    without_query = "substring_index(rule, '?', 1)"
    intervals = store(
        validity_intervals(entries).selectExpr(
            "*",
            f"size(split(substring_index({without_query}, '/', 1), '[.]')) AS labels",
            f"size(split({without_query}, '/')) - 1 AS depth",
        ),
        labels=F.coalesce(F.max("labels"), F.lit(1)),
        depth=F.zeroifnull(F.max("depth")),
    )

    def add_verdict_columns(staged: DataFrame) -> DataFrame:
        fetches = staged.select("url", "at").dropna().distinct()
        candidates = _explode_candidate_rules(
            fetches, intervals.metrics["labels"], intervals.metrics["depth"]
        )
        best_match = F.max(
            F.struct("labels", F.length("rule"), "rule", "action", "valid_from")
        )
        verdicts = (
            _join_rules_as_of(candidates, intervals)
            .groupBy("url", "at")
            .agg(best_match.alias("entry"))
        )
        verdicts = verdicts.selectExpr(
            "url", "at", "entry.action", "entry.rule", "entry.valid_from AS rule_since"
        )
        joined = lookup_join(staged, store(verdicts), ["url", "at"])
        is_blocked = F.col("action").eqNullSafe("block")
        return joined.withColumns(
            {"host": urls.host(F.col("url")), "blocked": is_blocked}
        )

    inputs = {
        "url": F.col(url_column).cast("string"),
        "at": F.col(fetched_at_column).cast("timestamp_ntz"),
    }
    return extend(captures, inputs, add_verdict_columns, VERDICT_COLUMNS)


def _explode_candidate_rules(
    fetches: DataFrame, max_labels: int, max_depth: int
) -> DataFrame:
    """Return one row per ``rule`` that could match a URL, up to the list's longest host and path."""
    url = F.col("url")
    host = F.col("host")
    labels = F.split("host", r"\.")
    lengths = F.sequence(F.lit(1), F.least(F.array_size(labels), F.lit(max_labels)))
    host_suffixes = F.transform(
        lengths, lambda n: F.array_join(F.slice(labels, -n, n), ".")
    )
    domains = F.when(host.rlike(IP_ADDRESS), F.array(host)).otherwise(host_suffixes)

    path = "concat_ws('/', '', {})".format
    depths = f"sequence(0, least(size(segments), {max_depth}))"
    prefixes = f"transform({depths}, n -> {path('slice(segments, 1, n)')})"
    with_query = f"{path('segments')} || query"
    url_parts = {
        "host": urls.host(url),
        "segments": urls.segments(url),
        "query": urls.query(url),
    }
    return (
        fetches.withColumns(url_parts)
        .selectExpr(
            "*", f"explode(array_union({prefixes}, array({with_query}))) AS rest"
        )
        .withColumn("domain", F.explode(domains))
        .selectExpr("url", "at", "domain || rest AS rule")
    )


def _join_rules_as_of(candidates: DataFrame, intervals: SizedFrame) -> DataFrame:
    """As-of join each candidate to the interval of its rule that contains its timestamp ``at``.

    Candidates and intervals are sorted together per rule and the latest interval is forward-filled.
    This avoids fan-out however the changes are dated, and lets hot keys be split into blocks.
    """
    matched = lookup_join(candidates, intervals.select("rule"), ["rule"], "left_semi")
    interval = F.struct("valid_from", "valid_to", "action", "labels").alias("begun")
    interval_starts = intervals.rows.select(
        "rule", F.col("valid_from").alias("at"), interval
    )
    timeline = store(matched.unionByName(interval_starts, allowMissingColumns=True))
    # Interval rows have a null URL, so they sort before candidates with the same timestamp.
    latest_interval = RunningAggregate("max", F.col("begun"), WindowFrame.THROUGH)
    filled = with_running_aggregates(
        timeline, ["rule"], ["at", "url"], latest=latest_interval
    )
    filled = filled.select(*candidates.columns, "latest.*")
    return filled.filter(
        "url IS NOT NULL AND at >= valid_from AND (at < valid_to OR valid_to IS NULL)"
    )
