"""Tests for the enriched model's shuffles when its tables are too large to broadcast."""

from dataclasses import replace

from pyspark.sql import functions as F

from skylag.flights import features, traffic
from skylag.flights.preparation import select_takeoff_features
from skylag.jobs import enriched
from skylag.schema import WEATHER_COLUMNS
from skylag.sources.tables import read_table
from tests.support import assert_same_rows, session_settings, get_shuffle_columns

BROADCAST_LOOKUPS_ONLY = {
    "spark.skylag.broadcastBytes": "100000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def tables(spark, data_dir):
    sources = enriched.EnrichmentSources(
        *(
            read_table(spark, data_dir, name)
            for name in enriched.EnrichmentSources._fields
        )
    )
    return read_table(spark, data_dir, "flights"), sources


def test_weather_and_congestion_joins_share_one_shuffle(spark, sample_dir):
    flights, sources = tables(spark, sample_dir)
    with session_settings(spark, BROADCAST_LOOKUPS_ONLY):
        features_df = enriched.build_feature_table(flights, sources, ["flight_id"])
        assert (
            sum("flight_id" in columns for columns in get_shuffle_columns(features_df))
            == 2
        )
    expected_df = traffic.with_congestion(
        features.with_weather(
            select_takeoff_features(flights), sources.weather_reports
        ),
        flights,
    )
    compared_columns = ["flight_id", "n_nearby", *WEATHER_COLUMNS]
    assert_same_rows(
        features_df.select(compared_columns).collect(),
        expected_df.select(compared_columns).collect(),
    )


def test_shuffle_for_largest_grouping_excludes_target_encodings(
    spark, sample_dir, monkeypatch
):
    shuffle_columns = []
    moments_by = enriched.moments_by
    averages_by_split = enriched._averages_by_split

    def inflate_service_size(df):
        averages = averages_by_split(df)
        return averages | {"service": replace(averages["service"], n_bytes=1 << 40)}

    monkeypatch.setattr(enriched, "_averages_by_split", inflate_service_size)
    monkeypatch.setattr(
        enriched,
        "moments_by",
        lambda df, *args: shuffle_columns.extend(get_shuffle_columns(df))
        or moments_by(df, *args),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        enriched.tune_enriched(*tables(spark, sample_dir), F.col("flight_id") % 5)
    (flight_columns,) = [
        columns for columns in shuffle_columns if "arr_delay" in columns
    ]
    assert not [column for column in flight_columns if column.endswith("_enc")]
