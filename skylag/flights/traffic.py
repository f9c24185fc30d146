"""Features derived from other flights: airport congestion, trailing delays and the aircraft's earlier legs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skylag.flights.preparation import flight_date, scheduled_departure_minute
from skylag.functions.dates import MINUTES_PER_DAY
from skylag.operators.joins import lookup_join
from skylag.operators.windows import apply_timeline_window, sliding_sums
from skylag.schema import LABEL, LATE_THRESHOLD_MINUTES
from skylag.sources.scratch import checkpoint_to_scratch

CONGESTION_WINDOW_MINUTES = 30
SLOT_MINUTE_COLUMN = "_slot_minute"
TRAILING_DAYS = 28
# Placeholders such as NA and 000000 are shared by many aircraft, so only matching tail numbers are tracked.
REGISTERED_TAIL_PATTERN = "^N[0-9]"

_AIRCRAFT_DAY_KEY = ("tail_num", "_day")


def with_congestion(
    flights: DataFrame,
    schedule: DataFrame,
    window_minutes: int = CONGESTION_WINDOW_MINUTES,
    extend: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add counts of other departures from the origin within ``window_minutes`` (``n_nearby``) and that day (``n_same_day``).

    ``schedule`` must contain all departures, including those in ``flights``. Departures are pre-aggregated
    by airport and minute, so even the busiest airport contributes at most one row per minute.

    ``extend`` receives the aggregated rows, keyed by ``origin`` and :data:`SLOT_MINUTE_COLUMN`, and returns them
    with the columns to add to the flights. This lets other features with the same join key share one join.
    """
    join_keys = ["origin", SLOT_MINUTE_COLUMN]
    departures = schedule.withColumn(SLOT_MINUTE_COLUMN, scheduled_departure_minute())
    slot_counts = departures.groupBy(*join_keys).count().dropna()
    day_window = Window.partitionBy(
        "origin", F.floor(F.col(SLOT_MINUTE_COLUMN) / MINUTES_PER_DAY)
    )
    congestion = sliding_sums(
        slot_counts,
        ["origin"],
        SLOT_MINUTE_COLUMN,
        {"_nearby": "count"},
        -window_minutes,
        window_minutes,
    ).select(
        *join_keys,
        (F.col("_nearby") - 1).alias("n_nearby"),
        (F.sum("count").over(day_window) - 1).alias("n_same_day"),
    )
    keyed_flights = flights.withColumn(SLOT_MINUTE_COLUMN, scheduled_departure_minute())
    return lookup_join(
        keyed_flights,
        extend(congestion) if extend else congestion,
        join_keys,
        like=departures,
    ).drop(SLOT_MINUTE_COLUMN)


def with_trailing_delay(
    flights: DataFrame,
    history: DataFrame,
    delay_column: str = LABEL,
    days: int = TRAILING_DAYS,
) -> DataFrame:
    """Add the count and mean of ``delay_column`` over the ``days`` days before each flight, by route and by origin.

    ``history`` must contain a row for every flight in ``flights``, even if its delay is null.
    """
    day = F.unix_date(flight_date())
    daily_by_route = checkpoint_to_scratch(
        history.groupBy("origin", "dest", day.alias("_day")).agg(
            F.count(delay_column).alias("n"), F.sum(delay_column).alias("delay")
        )
    )
    daily_by_origin = daily_by_route.groupBy("origin", "_day").agg(
        F.sum("n").alias("n"), F.sum("delay").alias("delay")
    )
    flights = keyed_flights = flights.withColumn("_day", day)
    for prefix, keys, daily in (
        ("origin", ["origin"], daily_by_origin),
        ("route", ["origin", "dest"], daily_by_route),
    ):
        valid_daily = daily.dropna(subset=[*keys, "_day"])
        sums = sliding_sums(
            valid_daily, keys, "_day", {"_n": "n", "_delay": "delay"}, -days, -1
        )
        trailing = sums.where("_n > 0").selectExpr(
            *keys, "_day", f"_n AS {prefix}_n", f"_delay / _n AS {prefix}_mean"
        )
        flights = lookup_join(
            flights, trailing, [*keys, "_day"], like=keyed_flights
        ).fillna(0, f"{prefix}_n")
    return flights.drop("_day")


def with_previous_leg(flights: DataFrame) -> DataFrame:
    """Add ``prev_flight_id``, ``prev_arr_delay``, ``gap_minutes`` and ``connects`` from the aircraft's previous leg.

    The previous leg is the latest strictly earlier departure on the same day. Ties go to the highest ``flight_id``.
    """
    legs = apply_timeline_window(
        _with_scheduled_minute_and_day(flights),
        _AIRCRAFT_DAY_KEY,
        "_minute",
        "flight_id",
        _with_previous_leg_struct,
    )
    previous = F.col("_previous")
    return legs.withColumns(
        {
            "prev_flight_id": previous["flight_id"],
            "prev_arr_delay": previous[LABEL],
            "gap_minutes": (F.col("_minute") - previous["_minute"]).cast("int"),
            "connects": F.when(previous.isNotNull(), _connects_to_previous_leg()),
        }
    ).drop("_day", "_minute", "_previous")


def trace_propagated_delays(
    flights: DataFrame, late_minutes: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Return flights delayed by a late inbound aircraft, each with the root flight of its delay chain.

    A chain follows the aircraft's consecutive departures, so its root is the latest earlier leg
    that did not inherit a delay. A single window finds the root at any depth, without iteration.
    """

    def with_root_leg(legs: DataFrame, timeline: WindowSpec) -> DataFrame:
        is_late_turnaround = (F.col("dep_delay") >= late_minutes) & (
            F.col("_previous")[LABEL] >= late_minutes
        )
        latest_flight_id = F.max(F.struct("_minute", "flight_id")).over(timeline)[
            "flight_id"
        ]
        legs = _with_previous_leg_struct(legs, timeline).withColumns(
            {
                "_inherits": F.coalesce(
                    is_late_turnaround & _connects_to_previous_leg(), F.lit(False)
                ),
                "_leads": F.col("flight_id") == latest_flight_id,
                "_step": F.dense_rank().over(timeline),
            }
        )
        root_candidate = F.when(
            F.col("_leads") & ~F.col("_inherits"), F.struct("_step", "flight_id", LABEL)
        )
        return legs.withColumn("_root", F.max(root_candidate).over(_earlier(timeline)))

    legs = _with_scheduled_minute_and_day(
        flights.where(F.col("tail_num").rlike(REGISTERED_TAIL_PATTERN))
    )
    legs = legs.select(
        "flight_id", *_AIRCRAFT_DAY_KEY, "_minute", "origin", "dest", "dep_delay", LABEL
    )
    return (
        apply_timeline_window(
            legs, _AIRCRAFT_DAY_KEY, "_minute", "flight_id", with_root_leg
        )
        .where("_inherits")
        .selectExpr(
            "flight_id",
            "_root.flight_id AS root_flight_id",
            f"_root.{LABEL} AS root_arr_delay",
            "_step - _root._step AS depth",
        )
    )


def _with_scheduled_minute_and_day(flights: DataFrame) -> DataFrame:
    """Add the ``_minute`` and ``_day`` of the scheduled departure."""
    flights_with_minute = flights.withColumn("_minute", scheduled_departure_minute())
    return flights_with_minute.withColumn(
        "_day", F.floor(F.col("_minute") / MINUTES_PER_DAY)
    )


def _with_previous_leg_struct(legs: DataFrame, timeline: WindowSpec) -> DataFrame:
    is_trackable = F.col("_minute").isNotNull() & F.col("tail_num").rlike(
        REGISTERED_TAIL_PATTERN
    )
    leg = F.when(is_trackable, F.struct("_minute", "flight_id", LABEL, "dest"))
    return legs.withColumn("_previous", F.max(leg).over(_earlier(timeline)))


def _earlier(timeline: WindowSpec) -> WindowSpec:
    return timeline.rangeBetween(Window.unboundedPreceding, -1)


def _connects_to_previous_leg() -> Column:
    return F.coalesce(F.col("_previous.dest") == F.col("origin"), F.lit(False))
