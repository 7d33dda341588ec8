"""Peak-hour headways and the route crowding-risk score.

The model: a route whose buses come rarely and irregularly at its stops during
the peaks is at risk of crowding. For every route and stop the gap between
consecutive peak arrivals is a headway; per route the mean and sample standard
deviation of those headways are min-max scaled over all routes and combined
into one score, 0.7 on the mean and 0.3 on the spread by default.

Two choices of the model are kept on purpose because they define its numbers:
both peaks share one (route, stop) series by default, so the first evening bus
is measured from the last morning bus; and trips and stops are counted over
headway rows, after each series' first arrival is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.functions.neighbours import HOT_GROUP_ROWS, neighbour_in_group
from transitlens.functions.ranking import exact_median, global_row_number
from transitlens.functions.service_time import service_day

# Peak windows as (name, first hour, end hour), end exclusive: 07:00-09:59 and 17:00-19:59.
DEFAULT_PEAK_WINDOWS: tuple[tuple[str, int, int], ...] = (
    ("morning", 7, 10),
    ("evening", 17, 20),
)
# Weights of the scaled mean headway and of the scaled headway spread in the score.
DEFAULT_HEADWAY_WEIGHT = 0.7
DEFAULT_VARIABILITY_WEIGHT = 0.3
# Added to the range of a min-max scaling so equal values scale to 0.
SCALING_EPSILON = 1e-9
# Scores are ranked after rounding to this many decimals, so float noise does not reorder ties.
RANK_SCORE_DECIMALS = 9

ROUTE_KEYS = ("route_id", "route_short_name", "route_long_name")
HEADWAY_COLUMNS = (
    "route_id",
    "route_short_name",
    "route_long_name",
    "stop_id",
    "trip_id",
    "arrival_sec",
    "prev_arrival",
    "headway_min",
)


def in_peak(hour: Column, windows: Sequence[tuple[str, int, int]] = DEFAULT_PEAK_WINDOWS) -> Column:
    """True when the hour lies in one of the half-open peak windows.

    Written as one set test so the hour expression is evaluated once per row.
    """
    hours = sorted({h for _, start, end in windows for h in range(start, end)})
    return hour.isin(hours) if hours else F.lit(False)


def peak_window_name(hour: Column,
                     windows: Sequence[tuple[str, int, int]] = DEFAULT_PEAK_WINDOWS) -> Column:
    """Name of the peak window an hour falls in, null outside the peaks."""
    expr = None
    for name, start, end in windows:
        cond = (hour >= F.lit(start)) & (hour < F.lit(end))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def peak_stop_times(fact: DataFrame, trips: DataFrame, routes: DataFrame,
                    windows: Sequence[tuple[str, int, int]] = DEFAULT_PEAK_WINDOWS,
                    trip_columns: Sequence[str] = ()) -> DataFrame:
    """Peak-hour calls joined to their trip's route (inner joins on the star schema).

    ``trips`` and ``routes`` are the trip and route dimensions. The peak filter
    sits on the fact side so it reaches the scan; orphan trips and routes drop
    out and repeated dimension rows multiply the matching calls. ``trip_columns``
    are further columns to take from the trip.
    """
    calls = fact.where(in_peak(F.col("hour_of_day"), windows)).select(
        "trip_id", "stop_id", "arrival_sec", "hour_of_day"
    )
    # The files of millions of trips look small enough to be sent to every task, but take gigabytes in memory.
    with_route = calls.join(trips.select("trip_id", "route_id", *trip_columns).hint("shuffle_hash"), "trip_id")
    joined = with_route.join(routes.select(*ROUTE_KEYS), "route_id")
    return joined.select(
        "trip_id", "stop_id", "arrival_sec", "hour_of_day", *ROUTE_KEYS, *trip_columns
    )


def _headways(peak: DataFrame, group: Sequence[str], hot_rows: int) -> DataFrame:
    with_prev = neighbour_in_group(
        peak, group, [F.col("arrival_sec").asc(), F.col("trip_id").asc()],
        {"arrival_sec": "prev_arrival"}, found="__tl_has_prev", direction="previous", min_hot_rows=hot_rows,
    )
    return with_prev.where(F.col("prev_arrival").isNotNull()).withColumn(
        "headway_min", (F.col("arrival_sec") - F.col("prev_arrival")) / F.lit(60.0)
    )


def headways(peak: DataFrame, *, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Minutes since the route's previous peak arrival at the same stop.

    Both peak windows form one series per (route, stop); arrivals are ordered by
    seconds, ties by trip. The first arrival of a series has no headway and is
    dropped; zero headways are kept. A series above ``hot_rows`` rows is split
    across tasks (see :mod:`transitlens.functions.neighbours`).
    """
    return _headways(peak, ("route_id", "stop_id"), hot_rows).select(*HEADWAY_COLUMNS)


def headways_within(peak: DataFrame, *keys: str, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """:func:`headways` with a separate series for each value of the further columns ``keys``."""
    return _headways(peak, (*keys, "route_id", "stop_id"), hot_rows).select(*keys, *HEADWAY_COLUMNS)


def headways_split(peak: DataFrame,
                   windows: Sequence[tuple[str, int, int]] = DEFAULT_PEAK_WINDOWS,
                   *, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Headways measured within each peak window and service day separately.

    ``service_day`` is the day offset of the arrival, so a call at 31:00:00 is a
    morning call of day 1; the midday gap is never a headway.
    """
    tagged = peak.withColumn("peak_window", peak_window_name(F.col("hour_of_day"), windows))
    tagged = tagged.withColumn("service_day", service_day("arrival_sec"))
    group = ("route_id", "stop_id", "peak_window", "service_day")
    return _headways(tagged, group, hot_rows).select(*HEADWAY_COLUMNS, "peak_window", "service_day")


def route_headway_stats(headway_rows: DataFrame) -> DataFrame:
    """Per named route: mean and sample deviation of headways, trips and stops counted.

    Routes with a null short or long name are dropped before grouping. A route
    with a single headway has deviation 0; a route with none is absent.
    """
    named = headway_rows.where(
        F.col("route_short_name").isNotNull() & F.col("route_long_name").isNotNull()
    )
    gap_sec = F.col("arrival_sec") - F.col("prev_arrival")
    # Sets of ids keep a route's rows together; distinct counts would copy each row with its route's names.
    return named.groupBy(*ROUTE_KEYS).agg(
        (F.sum(gap_sec) / F.count(F.lit(1)) / F.lit(60.0)).alias("avg_headway_min"),
        F.coalesce(F.stddev_samp("headway_min"), F.lit(0.0)).alias("headway_std"),
        F.size(F.collect_set("trip_id")).cast("bigint").alias("peak_trip_count"),
        F.size(F.collect_set("stop_id")).cast("bigint").alias("stops_served"),
    )


def min_max_scaled(df: DataFrame, column: str) -> Column:
    """``(x - min) / (max - min + 1e-9)`` with min and max over all rows of ``df``.

    The bounds are scalar subqueries, so the scaling stays a column expression.
    """
    low = df.select(F.min(column)).scalar()
    high = df.select(F.max(column)).scalar()
    return (F.col(column) - low) / (high - low + F.lit(SCALING_EPSILON))


def route_risk(stats: DataFrame, headway_weight: float = DEFAULT_HEADWAY_WEIGHT,
               variability_weight: float = DEFAULT_VARIABILITY_WEIGHT) -> DataFrame:
    """Score and rank every scored route; rank 1 is the highest risk.

    Ranks are 1..n with no ties shared: by score rounded to 1e-9 descending,
    then route id, short and long name ascending. The route table is
    checkpointed once, since the scaling bounds and the ranking both read it.
    """
    stats = stats.checkpoint(eager=True)
    scored = stats.select(
        *ROUTE_KEYS,
        "avg_headway_min",
        "headway_std",
        "peak_trip_count",
        "stops_served",
        min_max_scaled(stats, "avg_headway_min").alias("headway_score"),
        min_max_scaled(stats, "headway_std").alias("variability_score"),
    ).withColumn(
        "crowding_risk_score",
        F.lit(float(headway_weight)) * F.col("headway_score")
        + F.lit(float(variability_weight)) * F.col("variability_score"),
    )
    order = [
        F.round("crowding_risk_score", RANK_SCORE_DECIMALS).desc(),
        F.col("route_id").asc(),
        F.col("route_short_name").asc(),
        F.col("route_long_name").asc(),
    ]
    ranked = global_row_number(scored, order, "risk_rank")
    return ranked.withColumn("risk_rank", F.col("risk_rank").cast("int"))


def top_risk_routes(risk: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-risk routes as the scoring job lists them, by rank."""
    return (
        risk.where(F.col("risk_rank") <= F.lit(n))
        .select(
            "risk_rank",
            "route_short_name",
            "route_long_name",
            "avg_headway_min",
            "headway_std",
            "peak_trip_count",
            "crowding_risk_score",
        )
        .orderBy("risk_rank")
    )


def network_median_wait(risk: DataFrame) -> DataFrame:
    """One row: routes scored and the exact median of their mean headways."""
    return exact_median(risk, "avg_headway_min", "routes", "median_wait_min")


def peak_window_trips(peak: DataFrame,
                      windows: Sequence[tuple[str, int, int]] = DEFAULT_PEAK_WINDOWS) -> DataFrame:
    """Distinct trips and arrivals of each route in each peak window, service days pooled."""
    tagged = peak.withColumn("peak_window", peak_window_name(F.col("hour_of_day"), windows))
    return tagged.groupBy("route_id", "peak_window").agg(
        F.count_distinct("trip_id").alias("trips"),
        F.count(F.lit(1)).alias("arrivals"),
    )


def route_stop_headways(headway_rows: DataFrame) -> DataFrame:
    """Headway count, mean and maximum of each route at each stop it serves."""
    gap_sec = F.col("arrival_sec") - F.col("prev_arrival")
    return headway_rows.groupBy("route_id", "stop_id").agg(
        F.count(F.lit(1)).alias("headways"),
        (F.sum(gap_sec) / F.count(F.lit(1)) / F.lit(60.0)).alias("avg_headway_min"),
        F.max("headway_min").alias("max_headway_min"),
    )


def stage_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per named stage with the row count of its DataFrame."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
        for name, df in stages
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
