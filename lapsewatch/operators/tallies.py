"""Skew-resistant, mergeable aggregates for computing user features.

A *partial aggregate* (partial) is a row keyed by user and one dimension: hour of day, session or
page. Hourly partials hold event counts. Session and page partials are *presence rows*, which have
no counts and occur once per value. A distinct session count is therefore a row count, and no task
has to hold a set of sessions in memory. Partials need a single scan, are combined map-side before
the shuffle, and distribute a high-volume user's sessions across all tasks.

A *summary* rolls up a user's partials into one fixed-size row. Summaries from different periods
can also be merged, provided each presence row is assigned only to the period in which it first
appeared. Backfills, incremental updates and streaming jobs rely on this property.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from lapsewatch.functions.event_time import is_weekend, utc_hour
from lapsewatch.operators.copies import deduplicate
from lapsewatch.schema import USER_COL
from lapsewatch.session import compute_num_partitions

# Maps each page-count feature to its page. Only pages not listed here need presence rows.
PAGE_COUNTS = {
    "total_songs_played": "NextSong",
    "thumbs_up": "Thumbs Up",
    "thumbs_down": "Thumbs Down",
    "home_visits": "Home",
    "settings_visits": "Settings",
    "help_visits": "Help",
    "add_friend": "Add Friend",
    "add_playlist": "Add to Playlist",
}

IS_SIGHTING = "(session_id IS NOT NULL OR page IS NOT NULL)"

# Dimension columns of a partial aggregate. At most one is non-null in each row.
_SUBJECTS = ("hour", "session_id", "page")
_BY_HOUR, _BY_SESSION, _BY_PAGE = range(len(_SUBJECTS))

# Maps each counter in an hourly partial to the SQL predicate for the events it counts.
_COUNTERS = {
    "total_events": "true",
    "paid_events": "paid",
    "weekend_events": "weekend",
    **{name: f"page_code = {code}" for code, name in enumerate(PAGE_COUNTS)},
}
_MEASURES = (*_COUNTERS, "first_ts", "last_ts")
_DISTINCT_COUNTS = {
    "unique_sessions": "bigint(session_id IS NOT NULL)",
    "other_pages": "bigint(page IS NOT NULL)",
}
_HOUR_COUNTS = {
    f"hour_{hour}": f"if(hour = {hour}, total_events, 0)" for hour in range(24)
}
SUMMARY_COLUMNS = (*_MEASURES, *_DISTINCT_COUNTS, *_HOUR_COUNTS)

# Aggregate functions for the columns that are not merged by summing.
_EXTREMES = {
    "first_ts": "min",
    "last_ts": "max",
    "last_activity_ts": "max",
    "peak": "max",
}

# Minimum and maximum input events per task, used to choose the partition count.
_EVENTS_PER_TASK = (50_000, 1_000_000)


def aggregate_events(
    events: DataFrame, keys: Sequence[str] = (USER_COL,), cutoff: Column | None = None
) -> DataFrame:
    """Compute partial aggregates of cleaned events per key.

    Passing a ``cutoff`` adds ``last_activity_ts``, the latest event time at or before it.
    """
    aggs = _merge_aggs(_MEASURES)
    if cutoff is not None:
        ts = col("last_ts")
        aggs.append(F.max(when(ts <= cutoff, ts)).alias("last_activity_ts"))
    return _events_to_partials(events, keys).groupBy(*keys, *_SUBJECTS).agg(*aggs)


def aggregate_events_by_period(
    events: DataFrame, period: str, earlier: DataFrame | None = None
) -> DataFrame:
    """Compute partial aggregates per user and ``period``, a numeric or date column.

    Each presence row is assigned to its first period. Presence rows that already exist in the
    ``earlier`` partials are excluded.
    """
    hourly, first_seen = _aggregate_hours_and_first_seen(events, period, earlier)
    partials = _union_with_zero_counts(hourly, first_seen)
    return partials.repartition(
        _estimate_num_partitions(events), USER_COL, "session_id", "page"
    )


def summarize_by_period(events: DataFrame, period: str) -> DataFrame:
    """Build one summary per user and ``period``, counting each presence row in its first period.

    Each user has only a few narrow rows per period until the data is repartitioned by user.
    Window functions over a user's periods then need no additional shuffle.
    """
    keys = [USER_COL, period]
    hourly, first_seen = _aggregate_hours_and_first_seen(events, period)
    distinct_aggs = [
        expr(f"sum({sql}) AS {name}") for name, sql in _DISTINCT_COUNTS.items()
    ]
    hourly_counts = hourly.drop("session_id", "page").withColumns(
        _zero_columns(_DISTINCT_COUNTS)
    )
    return (
        _union_with_zero_counts(
            hourly_counts, first_seen.groupBy(*keys).agg(*distinct_aggs)
        )
        .repartition(_estimate_num_partitions(events), USER_COL)
        .selectExpr("*", *[f"{sql} AS {name}" for name, sql in _HOUR_COUNTS.items()])
        .groupBy(*keys)
        .agg(*summary_merge_aggs())
    )


def aggregate_event_stream(events: DataFrame) -> DataFrame:
    """Emit an hourly partial per streamed event, plus a presence row per new session or page.

    Each presence row has its own key in the state store, so a high-volume user's state is spread
    across all partitions and a micro-batch looks up only the keys it contains.
    """
    partials = _events_to_partials(events, [USER_COL])
    presence_rows = partials.filter(IS_SIGHTING).select(USER_COL, "session_id", "page")
    return partials.filter("total_events > 0").unionByName(
        deduplicate(presence_rows, presence_rows.columns), allowMissingColumns=True
    )


def merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    """Merge :func:`aggregate_events` results from separate parts of a log."""
    return partials.groupBy(USER_COL, *_SUBJECTS).agg(*_merge_aggs(_MEASURES))


def finalize_aggregates(
    partials: DataFrame, keys: Sequence[str] = (USER_COL,)
) -> DataFrame:
    """Roll up :func:`aggregate_events` output into final summaries.

    The result has a ``busiest_hour`` column instead of per-hour counts.
    """
    derived_exprs = {
        **_DISTINCT_COUNTS,
        "peak": _encode_peak_hour("total_events", "hour"),
    }
    measures = [name for name in partials.columns if name not in (*keys, *_SUBJECTS)]
    return (
        partials.selectExpr(
            "*", *[f"{sql} AS {name}" for name, sql in derived_exprs.items()]
        )
        .groupBy(*keys)
        .agg(*_merge_aggs([*measures, *derived_exprs]))
        .selectExpr("* EXCEPT (peak)", _decode_peak_hour("peak"))
    )


def partials_to_summaries(
    partials: DataFrame, keys: Sequence[str] = (USER_COL,)
) -> DataFrame:
    """Convert each partial to a summary row that :func:`summary_merge_aggs` can merge."""
    derived_exprs = [
        f"{sql} AS {name}" for name, sql in {**_DISTINCT_COUNTS, **_HOUR_COUNTS}.items()
    ]
    return partials.selectExpr(*keys, *_MEASURES, *derived_exprs)


def summary_merge_aggs(window: WindowSpec | None = None) -> list[Column]:
    """Return the aggregate expressions that merge summaries, optionally over a window."""
    if window is None:
        return _merge_aggs(SUMMARY_COLUMNS)
    return [
        expr(_merge_agg_sql(name)).over(window).alias(name) for name in SUMMARY_COLUMNS
    ]


def with_busiest_hour(summaries: DataFrame) -> DataFrame:
    """Add a ``busiest_hour`` column to summaries that have per-hour counts."""
    peak_exprs = ", ".join(
        _encode_peak_hour(name, hour) for hour, name in enumerate(_HOUR_COUNTS)
    )
    return summaries.selectExpr("*", _decode_peak_hour(f"greatest({peak_exprs})"))


def _aggregate_hours_and_first_seen(
    events: DataFrame, period: str, earlier: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the hourly partials per period, and each new presence row with its first period.

    The two are aggregated separately so that presence rows use no memory for unused counters.
    """
    partials = _events_to_partials(events, [USER_COL, period])
    hourly_groups = partials.filter("total_events > 0").groupBy(
        USER_COL, *_SUBJECTS, period
    )
    presence_keys = [USER_COL, "session_id", "page"]
    first_period = F.min(period).alias(period)
    presence_rows = partials.filter(IS_SIGHTING).select(*presence_keys, period)
    if earlier is None:
        first_seen = presence_rows.groupBy(*presence_keys).agg(first_period)
    else:
        already_seen = earlier.filter(IS_SIGHTING).select(
            *presence_keys, lit(True).alias("_seen")
        )
        grouped = presence_rows.unionByName(
            already_seen, allowMissingColumns=True
        ).groupBy(*presence_keys)
        first_seen = (
            grouped.agg(first_period, F.max("_seen").alias("_seen"))
            .filter("_seen IS NULL")
            .drop("_seen")
        )
    return hourly_groups.agg(*_merge_aggs(_MEASURES)), first_seen


def _union_with_zero_counts(hourly: DataFrame, other: DataFrame) -> DataFrame:
    """Union the hourly partials with ``other``, setting its event counters to zero."""
    return hourly.unionByName(
        other.withColumns(_zero_columns(_COUNTERS)), allowMissingColumns=True
    )


def _zero_columns(names: Iterable[str]) -> dict[str, Column]:
    return dict.fromkeys(names, expr("0L"))


def _estimate_num_partitions(events: DataFrame) -> int:
    """Estimate the number of partitions for the partial aggregates of these events.

    Spark would size partitions by shuffle bytes, but partials are mostly zeros and are many times
    larger in memory. The minimum is two, so that no plan moves all users into a single partition.
    """
    return max(
        compute_num_partitions(events.sparkSession, events.count(), *_EVENTS_PER_TASK),
        2,
    )


def _events_to_partials(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each event into partials for its hour, its session and, if needed, its page.

    Without a ``session_id`` column, each user has one session. Without a ``level`` column, all
    events are treated as unpaid.
    """
    ts = col("ts")
    page_cases = " ".join(
        f"WHEN '{page}' THEN {code}" for code, page in enumerate(PAGE_COUNTS.values())
    )
    enriched = events.select(
        *keys,
        ts,
        "page",
        expr("session_id" if "session_id" in events.columns else "0L AS session_id"),
        expr(
            "level = 'paid' AS paid" if "level" in events.columns else "false AS paid"
        ),
        expr(f"CASE page {page_cases} END AS page_code"),
        utc_hour(ts).alias("hour"),
        is_weekend(ts).alias("weekend"),
    )
    base_kinds = f"{_BY_HOUR}, {_BY_SESSION}"
    kind_expr = f"explode(if(page_code IS NULL, array({base_kinds}, {_BY_PAGE}), array({base_kinds}))) AS kind"
    return enriched.selectExpr("*", kind_expr).selectExpr(
        *keys,
        *[
            f"if(kind = {kind}, {name}, NULL) AS {name}"
            for kind, name in enumerate(_SUBJECTS)
        ],
        *[
            f"if(kind = {_BY_HOUR} AND {sql}, 1L, 0L) AS {name}"
            for name, sql in _COUNTERS.items()
        ],
        *[
            f"if(kind = {_BY_HOUR}, ts, NULL) AS {name}"
            for name in ("first_ts", "last_ts")
        ],
    )


def _merge_agg_sql(name: str) -> str:
    return f"{_EXTREMES.get(name, 'sum')}({name})"


def _merge_aggs(names: Iterable[str]) -> list[Column]:
    return [expr(f"{_merge_agg_sql(name)} AS {name}") for name in names]


def _encode_peak_hour(events: str, hour: str | int) -> str:
    """Return SQL for a sort key that is highest for the busiest hour, or the earliest on ties."""
    return f"{events} * 24 + 23 - {hour}"


def _decode_peak_hour(max_peak_expr: str) -> str:
    return f"if(last_ts IS NULL, NULL, int(23 - {max_peak_expr} % 24)) AS busiest_hour"
