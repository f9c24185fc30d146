"""Build a training table from live messages, with point-in-time correct features as of each take-off.

Each landing report contributes to its destination during a single validity interval. The interval starts once the
report and its take-off message have been sent and the plane has landed, and ends when the report is corrected or
leaves the lookback window. Each report therefore becomes two events, one that adds it to the destination's running
totals and one that retracts it. A take-off looks up the totals at its own timestamp, which avoids a range join.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.dates import to_decimal_epoch_seconds
from skylag.functions.values import finite_or_null, total
from skylag.operators.joins import shuffle_lookup_join
from skylag.operators.windows import running_sums, with_next_position
from skylag.schema import LABEL
from skylag.sources.scratch import checkpoint_to_scratch

LOOKBACK_WINDOW = timedelta(minutes=180)

_ONE_MICROSECOND = timedelta(microseconds=1)
_TIME_BUCKET_SECONDS = 600
# Delays are summed as fixed-point integers in separate magnitude bands, each _BAND_BITS wide, so that
# retracting a very large value leaves no residual rounding error.
_BAND_BITS, _UNIT_BITS, _LAST_BAND = 32, 70, 31


def build_training_table(
    takeoffs: DataFrame, landings: DataFrame, lookback: timedelta = LOOKBACK_WINDOW
) -> DataFrame:
    """Return one row per take-off with its columns, the ``arr_delay`` label, ``dest_n_landed`` and ``dest_mean_delay``.

    A report is a landing message with a finite delay. A take-off's latest report is chosen by ``sent_at``, with ties
    broken by the greatest ``landing_id``. The label is the delay in the final report, or null if there is none.

    The features are the count and mean delay of the latest reports of other take-offs to the same ``dest``,
    considering only messages sent before this row's ``off_at``. A latest report is included if its ``on_at`` is between
    ``off_at - lookback`` and ``off_at``, inclusive. Duplicate messages count once, and null keys never match.
    """
    flights = checkpoint_to_scratch(takeoffs.dropDuplicates(["takeoff_id"]))
    reports = checkpoint_to_scratch(
        _build_validity_intervals(flights, landings, lookback)
    )
    effective_reports = reports.where("since < until")
    bands = sorted(
        band
        for (band,) in effective_reports.select(_band(F.col(LABEL)))
        .distinct()
        .collect()
    )
    totals = _running_totals_at_takeoffs(flights, effective_reports, bands)

    is_valid_at_takeoff = F.expr("since <= off_at AND off_at < until")
    own_delays = reports.groupBy("takeoff_id").agg(
        F.max_by(LABEL, "sent_at").alias(LABEL),
        F.max(F.when(is_valid_at_takeoff, F.col(LABEL))).alias("own_delay"),
    )
    joined = shuffle_lookup_join(flights, totals, ["dest", "off_at"]).join(
        own_delays, "takeoff_id", "left"
    )
    # A report with incorrect timestamps can fall in its own take-off's lookback window, so subtract its contribution.
    n_landed, *band_sums = (
        F.coalesce(name, F.lit(0)) - delta
        for name, delta in _delay_contributions(F.col("own_delay"), bands).items()
    )
    band_means = (
        F.try_divide(band_sum.cast("double") / 2.0**_UNIT_BITS, n_landed)
        for band_sum in band_sums
    )
    mean_delay = total(
        *(
            band_mean * 2.0 ** (_BAND_BITS * band)
            for band_mean, band in zip(band_means, bands)
        )
    )
    return joined.select(
        *takeoffs.columns,
        LABEL,
        n_landed.alias("dest_n_landed"),
        F.when(n_landed > 0, mean_delay).cast("double").alias("dest_mean_delay"),
    )


def _build_validity_intervals(
    flights: DataFrame, landings: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return each report that was at some point its take-off's latest, with its validity interval ``[since, until)``."""
    valid_landings = landings.where(
        F.col("takeoff_id").isNotNull() & finite_or_null(F.col(LABEL)).isNotNull()
    )
    latest_values = (
        F.max_by(name, "landing_id").alias(name) for name in ("on_at", LABEL)
    )
    reports = valid_landings.groupBy("takeoff_id", "sent_at").agg(*latest_values)
    reports = checkpoint_to_scratch(
        with_next_position(
            reports, ["takeoff_id"], "sent_at", _block("sent_at"), "corrected_at"
        )
    )
    departures = flights.selectExpr(
        "takeoff_id", "dest", "off_at", "sent_at AS announced_at"
    )
    on_at = F.col("on_at")
    one_microsecond = F.lit(_ONE_MICROSECOND)
    valid_from = F.greatest(
        F.greatest("announced_at", "sent_at") + one_microsecond, on_at
    )
    valid_until = F.least("corrected_at", on_at + F.lit(lookback)) + one_microsecond
    return shuffle_lookup_join(
        reports, departures, ["takeoff_id"], "inner"
    ).withColumns(
        {
            "since": F.when(on_at.isNotNull() & F.col("dest").isNotNull(), valid_from),
            "until": valid_until,
        }
    )


def _running_totals_at_takeoffs(
    flights: DataFrame, reports: DataFrame, bands: Sequence[int]
) -> DataFrame:
    """Compute each destination's running totals as of the ``off_at`` of every flight to it."""
    contributions = _delay_contributions(F.col(LABEL), bands)
    boundaries = reports.selectExpr(
        "dest", LABEL, "stack(2, since, 1, until, -1) AS (off_at, sign)"
    )
    signed_deltas = (
        F.when(F.col("sign") > 0, delta).otherwise(-delta).alias(name)
        for name, delta in contributions.items()
    )
    query_points = flights.select(
        "dest", "off_at", F.lit(True).alias("is_asked")
    ).dropna()
    events = boundaries.select("dest", "off_at", *signed_deltas).unionByName(
        query_points, allowMissingColumns=True
    )
    net_deltas = events.groupBy("dest", "off_at").agg(
        *(F.sum(name).alias(name) for name in contributions),
        F.max("is_asked").alias("is_asked"),
    )
    return (
        running_sums(
            net_deltas, ["dest"], "off_at", _block("off_at"), list(contributions)
        )
        .where("is_asked")
        .drop("is_asked")
    )


def _delay_contributions(delay: Column, bands: Sequence[int]) -> dict[str, Column]:
    """Return a delay's contribution to the count and to each band's sum. A null delay contributes zero."""
    contributions = {"n_landed": delay.isNotNull().cast("long")}
    for index, band in enumerate(bands):
        scaled_delay = F.when(
            _band(delay) == band, delay / 2.0 ** (_BAND_BITS * band) * 2.0**_UNIT_BITS
        )
        contributions[f"units_{index}"] = F.zeroifnull(scaled_delay).cast(
            "decimal(38, 0)"
        )
    return contributions


def _band(delay: Column) -> Column:
    nearest_band = F.round(
        F.coalesce(F.log2(F.abs(delay)), F.lit(0)) / _BAND_BITS
    ).cast("int")
    return F.least(F.greatest(nearest_band, F.lit(-_LAST_BAND)), F.lit(_LAST_BAND))


def _block(time_col: str) -> Column:
    return F.floor(
        to_decimal_epoch_seconds(F.col(time_col)) / _TIME_BUCKET_SECONDS
    ).cast("long")
