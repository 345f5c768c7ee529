"""Gap detection and overlap resolution for effective-dated versions.

A version is valid from ``data_actual_date`` to ``data_actual_end_date``, inclusive. Its interval is
empty if the end is null or precedes the start. A key has at most one version per start date, so
every window partition here is bounded by the number of dates, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgermill.functions import named_columns
from ledgermill.period import Period

START = "data_actual_date"
END = "data_actual_end_date"

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def drop_empty_intervals(versions: DataFrame) -> DataFrame:
    """Keep only the versions that are valid for at least one day."""
    return versions.filter(f"{START} <= {END}")


def clip(versions: DataFrame, period: Period) -> DataFrame:
    """Clip each version's interval to ``period``, dropping versions outside it."""
    clipped_bounds = {
        START: expr(f"greatest({START}, DATE'{period.first}')"),
        END: expr(f"least({END}, DATE'{period.last}')"),
    }
    overlapping_df = versions.filter(
        f"{START} <= DATE'{period.last}' AND {END} >= DATE'{period.first}'"
    )
    return drop_empty_intervals(overlapping_df.withColumns(clipped_bounds))


def _window_by_start(key: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(key)} ORDER BY {START}"


def _with_max_previous_end(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``reach``, the maximum end date among the key's earlier-starting versions."""
    max_previous_end = (
        f"max({END}) OVER ({_window_by_start(key)} {_PRECEDING_ROWS_FRAME})"
    )
    return drop_empty_intervals(versions).selectExpr(
        *key, START, END, f"{max_previous_end} AS reach"
    )


def find_gaps(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the gaps between each key's validity intervals as ``gap_start`` and ``gap_end``."""
    return (
        _with_max_previous_end(versions, key)
        .filter(f"datediff({START}, reach) > 1")
        .selectExpr(*key, "reach + 1 AS gap_start", f"{START} - 1 AS gap_end")
    )


def mark_overlaps(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each interval with ``overlaps_earlier``, true if an earlier one covers its start."""
    overlap_flag = f"coalesce({START} <= reach, false) AS overlaps_earlier"
    return _with_max_previous_end(versions, key).selectExpr(
        *key, START, END, overlap_flag
    )


def spans(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge each key's adjacent and overlapping intervals into maximal contiguous ranges."""
    span_id = f"count_if(datediff({START}, reach) > 1) OVER ({_window_by_start(key)})"
    return (
        _with_max_previous_end(versions, key)
        .selectExpr("*", f"{span_id} AS span")
        .groupBy(*key, "span")
        .agg(*named_columns(**{START: f"min({START})", END: f"max({END})"}))
        .drop("span")
    )


def find_overlapping_pairs(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return overlapping version pairs as ``first_start``, ``second_start`` and ``overlap_end``.

    Ordered by start date, a version overlaps exactly those later versions that start on or before
    its end date. A running count of starts identifies them, so the join never generates a
    non-overlapping pair.
    """
    events_df = drop_empty_intervals(versions).selectExpr(
        *key, START, END, f"stack(2, {START}, false, {END}, true) AS (day, is_end)"
    )
    start_count = f"count_if(NOT is_end) OVER (PARTITION BY {', '.join(key)} ORDER BY day, is_end)"
    ranked_df = (
        events_df.selectExpr("*", f"{start_count} AS starts")
        .groupBy(*key, START, END)
        .agg(*named_columns(number="min(starts)", last_overlapped="max(starts)"))
    )
    earlier_df = ranked_df.filter("last_overlapped > number").selectExpr(
        *key,
        f"{START} AS first_start",
        f"{END} AS first_end",
        "explode(sequence(number + 1, last_overlapped)) AS partner",
    )
    later_df = ranked_df.selectExpr(
        *key, f"{START} AS second_start", END, "number AS partner"
    )
    return earlier_df.join(later_df, [*key, "partner"]).selectExpr(
        *key, "first_start", "second_start", f"least(first_end, {END}) AS overlap_end"
    )


def resolve_overlaps(versions: DataFrame, key: str) -> DataFrame:
    """Split overlapping versions so each day keeps only the valid version with the latest start.

    A version applies until it ends or the next one starts. If it ends first, older versions that
    are still valid resume, newest first. The result has fewer than twice as many rows as the input.
    """
    attributes = [
        column for column in versions.columns if column not in (key, START, END)
    ]
    key_window = f"PARTITION BY {key} ORDER BY {START} DESC"
    annotated_df = drop_empty_intervals(versions).selectExpr(
        "*",
        f"lag({START}) OVER ({key_window}) - 1 AS turn_end",
        f"{END} > min({END}) OVER ({key_window} {_PRECEDING_ROWS_FRAME}) AS outlasts_a_newer",
    )
    truncated_df = annotated_df.selectExpr(
        key, START, f"least({END}, turn_end) AS {END}", *attributes
    )

    gaps_df = annotated_df.filter(f"turn_end IS NULL OR {END} < turn_end").selectExpr(
        key, f"{END} + 1 AS hole_start", "turn_end AS hole_end"
    )
    # A version is permanently superseded once a newer one with the same or a later end date starts.
    newer_end, newer_start = (
        f"lag({column}) OVER ({key_window})" for column in (END, START)
    )
    candidates_df = (
        annotated_df.filter("outlasts_a_newer")
        .selectExpr(
            "*", f"IF({newer_end} >= {END}, {newer_start} - 1, {END}) AS last_chance"
        )
        .join(gaps_df, key)
        .filter(f"{START} < hole_start AND hole_start <= last_chance")
    )
    gap_window = f"PARTITION BY {key}, hole_start ORDER BY {START} DESC"
    filled_until = f"max({END}) OVER ({gap_window} {_PRECEDING_ROWS_FRAME})"
    resumed_df = candidates_df.selectExpr(
        "*", f"{filled_until} AS filled_until"
    ).selectExpr(
        key,
        f"coalesce(filled_until + 1, hole_start) AS {START}",
        f"least({END}, hole_end) AS {END}",
        *attributes,
    )
    return truncated_df.unionByName(drop_empty_intervals(resumed_df))
