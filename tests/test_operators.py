"""Tests for the generic operators: results against brute-force references, and query plans under data skew."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import Imputer, StringIndexer
from pyspark.sql import functions as F

from skylag import settings
from skylag.operators.association import pairwise_correlations
from skylag.operators.counting import kth_smallest, with_running_totals
from skylag.operators.imputation import MeanImputer
from skylag.operators.joins import as_of_join, lookup_join
from skylag.operators.sampling import random_split
from skylag.operators.scaling import assemble_feature_array
from skylag.operators.skew import SALT_COLUMN, HotGroups
from skylag.operators.vocabulary import Vocabulary
from skylag.plans import exploration, preparation
from skylag.sources.tables import create_small_df
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    records,
    run_sql,
    session_settings,
)

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture(params=["small_plan", "large_plan"])
def either_plan(request):
    if request.param == "large_plan":
        request.getfixturevalue("as_if_large")


def load_non_cancelled_flights(data_dir):
    return records(run_sql(data_dir, "SELECT * FROM flights WHERE cancelled <> 1"))


def test_salting_bounds_bucket_size_for_hot_and_null_keys(spark):
    df = spark.range(90_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    )
    with session_settings(spark, {settings.ROWS_PER_TASK_KEY: "2000"}):
        hot_groups = HotGroups.find(df, ["key"])
    sizes = (
        hot_groups.scatter(df)
        .groupBy("key", SALT_COLUMN)
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    assert sizes[0] < 2500 and sizes[1] == 90_000


def test_salting_distributes_exact_duplicates(spark):
    duplicates_df = spark.range(0, 40_000, numPartitions=40).select(
        F.lit("same").alias("key")
    )
    with session_settings(spark, {settings.ROWS_PER_TASK_KEY: "2000"}):
        salt_counts_df = (
            HotGroups.find(duplicates_df, ["key"])
            .scatter(duplicates_df)
            .groupBy(SALT_COLUMN)
            .count()
        )
    assert salt_counts_df.agg(F.max("count")).first()[0] <= 40_000 / 5


def test_salting_is_deterministic_across_task_retries(spark, as_if_large):
    df = spark.range(0, 600, numPartitions=3).withColumn("key", F.lit("hot"))
    hot_groups = HotGroups.find(df, ["key"])
    reordered_df = df.sortWithinPartitions(F.desc("id"))
    assert_same_rows(
        hot_groups.scatter(reordered_df).collect(), hot_groups.scatter(df).collect()
    )


def test_lookup_join_broadcasts_only_below_size_threshold(spark):
    facts_df = spark.range(100).toDF("key")
    lookup_df = spark.range(10).selectExpr("id AS key", "repeat('x', 1000) AS text")
    with session_settings(
        spark,
        {
            settings.BROADCAST_BYTES_KEY: "5000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(facts_df, lookup_df.drop("text"), ["key"])
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(facts_df, lookup_df, ["key"])
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, as_if_large, how):
    facts_df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 5L WHEN 1 THEN id % 40 END AS key"
    )
    lookup_df = spark.range(20).selectExpr("int(id) AS key", "id * id AS square")
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert SALT_COLUMN in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df.collect(), facts_df.join(lookup_df, "key", how).collect()
    )


@pytest.mark.parametrize("like_key", ["5L", "id"], ids=["same hot key", "no hot key"])
def test_hot_key_detection_on_proxy_avoids_fact_scan_and_preserves_results(
    spark, as_if_large, like_key
):
    facts_df = spark.range(300).selectExpr(
        "id", "if(id % 3 = 0, id % 20, 5L) AS key", "id % 4 AS time"
    )
    proxy_df = spark.range(300).selectExpr(f"{like_key} AS key", "id % 4 AS time")
    lookup_df = spark.range(20).selectExpr("id AS key", "id * id AS square")
    joins = (
        lambda df: lookup_join(df, lookup_df, ["key"], like=proxy_df),
        lambda df: as_of_join(
            df,
            lookup_df.selectExpr("*", "0L AS time"),
            ["key"],
            "time",
            "square",
            3,
            proxy_df,
        ),
    )
    for join in joins:
        join(facts_df.where("raise_error('The facts were read') IS NULL"))
        assert_same_rows(
            join(facts_df).select("id", "square").collect(),
            facts_df.selectExpr("id", "key * key").collect(),
        )


@pytest.mark.parametrize("horizon", [None, 0, 3])
def test_as_of_join_matches_latest_row_within_horizon(spark, either_plan, horizon):
    rng = random.Random(1)
    keys = ["a", "a", "b", None]
    times = [*range(-30, 30), None]
    facts = [
        (fact_id, rng.choice(keys), rng.choice([0, rng.choice(times)]))
        for fact_id in range(300)
    ]
    history = [(rng.choice(keys), rng.choice(times), value) for value in range(60)]

    def get_latest_value(key, time):
        candidates = [
            (ts, value)
            for row_key, ts, value in history
            if None not in (key, time, ts) and row_key == key and ts <= time
        ]
        return max(
            (row for row in candidates if horizon is None or time - row[0] <= horizon),
            default=(None, None),
        )[1]

    joined_df = as_of_join(
        create_small_df(spark, facts, "id int, key string, time int"),
        create_small_df(spark, history, "key string, time int, value int"),
        ["key"],
        "time",
        "value",
        horizon,
    )
    assert_same_rows(
        joined_df.select("id", "value").collect(),
        [(fact_id, get_latest_value(key, time)) for fact_id, key, time in facts],
    )


def test_running_totals_per_group_including_null_key(spark, either_plan):
    rows = [(key, i, i % 4) for key in ("a", "b", None) for i in range(70)]
    totals_df = with_running_totals(
        create_small_df(spark, rows, "key string, at int, n_rows int"),
        ["key"],
        [F.desc("at")],
    )
    expected = [
        (*row, sum(i % 4 for i in range(row[1] + 1, 70)), sum(i % 4 for i in range(70)))
        for row in rows
    ]
    assert_same_rows(totals_df.collect(), expected)


def test_kth_smallest_is_exact_with_ties(spark):
    values = np.round(np.random.default_rng(3).exponential(size=60_000), 4)
    df = create_small_df(
        spark, [(value,) for value in values.tolist()], "x double"
    ).repartition(5)
    for k in (1, 54_001, 60_000):
        assert kth_smallest(df, "x", k, len(values)) == np.sort(values)[k - 1]


def test_correlation_skips_rows_with_null_or_non_finite_values(spark):
    rows = [
        (1.0, 2.0),
        (2.0, 4.0),
        (3.0, 6.0),
        (NAN, 0.0),
        (4.0, INFINITY),
        (None, 1.0),
    ]
    correlations_df = pairwise_correlations(
        create_small_df(spark, rows, "a double, b double"), ["a", "b"]
    )
    assert_same_rows(correlations_df.collect(), [("a", "b", 3, 1.0)])


def test_imputer_matches_mllib_and_preserves_types(spark):
    rows = [
        (1, -1, 1.0, 1199390592.0),
        (2, -2, 2.0, 1199352576.0),
        (None, None, NAN, None),
    ]
    df = create_small_df(spark, rows, "up int, down int, real double, epoch float")
    imputed_df = MeanImputer.fit(df, df.columns, keep_types=True).transform(df)
    assert imputed_df.dtypes == df.dtypes
    assert (
        imputed_df.collect()
        == Imputer(inputCols=df.columns, outputCols=df.columns)
        .fit(df)
        .transform(df)
        .collect()
    )
    assert imputed_df.collect()[2][:3] == (1, -1, 1.5)


def test_imputer_returns_null_for_column_without_finite_values(spark):
    df = create_small_df(
        spark, [(None, 1), (INFINITY, 2), (NAN, None)], "`no value` double, some int"
    )
    assert MeanImputer.fit(df, df.columns).transform(df, count_as="n").collect() == [
        (None, 1, 0),
        (None, 2, 0),
        (None, 1.5, 1),
    ]


@pytest.mark.parametrize("invalid", ["skip", "keep"])
def test_vocabulary_matches_mllib_string_indexer(spark, either_plan, invalid):
    train_df = create_small_df(
        spark,
        [(code,) for code in ["b", "b", "a", "a", "c", None, None]],
        "code string",
    )
    test_df = train_df.union(create_small_df(spark, [("zz",)], "code string"))
    expected_df = (
        StringIndexer(inputCol="code", outputCol="index", handleInvalid=invalid)
        .fit(train_df)
        .transform(test_df)
    )
    encoded_df = Vocabulary.fit(train_df, ["code"]).encode(test_df, invalid)
    assert Counter(map(tuple, encoded_df.collect())) == Counter(
        map(tuple, expected_df.collect())
    )


def test_assemble_skips_null_and_nan_but_keeps_infinity(spark):
    df = create_small_df(
        spark, [(0, 1.5), (None, 1.0), (1, NAN), (2, INFINITY)], "a int, b double"
    )
    assert [
        row.features for row in assemble_feature_array(df, ["a", "b"]).collect()
    ] == [[0.0, 1.5], [2.0, INFINITY]]


def test_keyed_split_depends_on_seed_but_not_partitioning(spark):
    def get_test_ids(df, seed):
        return {
            row.id
            for row in random_split(df, 0.2, seed, ["id"]).where("is_test").collect()
        }

    assert get_test_ids(spark.range(5000, numPartitions=1), 42) == get_test_ids(
        spark.range(5000).repartition(7), 42
    )
    assert get_test_ids(spark.range(5000), 42) != get_test_ids(spark.range(5000), 43)


def test_split_covers_all_flights_and_holds_out_20_percent_per_carrier_and_month(
    spark, sample_dir
):
    splits = dict(preparation.split_train_test(spark, sample_dir).collect())
    flights = load_non_cancelled_flights(sample_dir)
    assert set(splits) == {row["flight_id"] for row in flights}
    groups = defaultdict(list)
    for row in flights:
        for group in ("all", row["unique_carrier"], row["flight_month"]):
            groups[group].append(splits[row["flight_id"]] == "test")
    for is_test_flags in groups.values():
        assert (
            abs(sum(is_test_flags) - 0.2 * len(is_test_flags))
            <= 2 * math.sqrt(len(is_test_flags)) + 1
        )


def test_stratified_sample_draws_exactly_10_percent_per_stratum(spark, data_dir):
    def get_stratum(row):
        delay = row["arr_delay"]
        return row["unique_carrier"], (
            "unlabelled" if delay is None else "late" if delay >= 15 else "punctual"
        )

    flights = {row["flight_id"]: row for row in load_non_cancelled_flights(data_dir)}
    stratum_sizes = Counter(map(get_stratum, flights.values()))
    sample = preparation.stratified_flight_sample(spark, data_dir).collect()
    assert len({row.flight_id for row in sample}) == len(sample)
    for row in sample:
        assert (row.unique_carrier, row.outcome) == get_stratum(flights[row.flight_id])
        assert row.stratum_size == stratum_sizes[row.unique_carrier, row.outcome]
    assert Counter((row.unique_carrier, row.outcome) for row in sample) == {
        key: -(-n // 10) for key, n in stratum_sizes.items()
    }
    sampled_per_month = Counter(
        flights[row.flight_id]["flight_month"] for row in sample
    )
    for month, n in Counter(row["flight_month"] for row in flights.values()).items():
        assert abs(
            sampled_per_month[month] / len(sample) - n / len(flights)
        ) <= 2.5 / math.sqrt(len(sample))


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    delays = defaultdict(list)
    for row in load_non_cancelled_flights(data_dir):
        if row["origin"] is not None and row["arr_delay"] is not None:
            delays[row["origin"]].append(row["arr_delay"])
    quantiles = exploration.approx_delay_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 3 * len(delays)
    for origin, pct, n, value in quantiles:
        min_rank = 1 + sum(delay < value for delay in delays[origin])
        max_rank = sum(delay <= value for delay in delays[origin])
        assert n == len(delays[origin]) and min_rank <= max_rank
        assert min_rank - (0.001 * n + 1) <= n * pct / 100 <= max_rank + (0.001 * n + 1)


def test_approx_distinct_counts_are_within_5_percent(spark, data_dir):
    flights = load_non_cancelled_flights(data_dir)
    composite_keys = {
        "route": ("origin", "dest"),
        "service": ("unique_carrier", "flight_num"),
    }
    estimates = exploration.approx_vocabulary_sizes(spark, data_dir).collect()
    assert len(estimates) == 6 * (
        1 + len({row["flight_year"] for row in flights} - {None})
    )
    for period, name, n_values, estimate in estimates:
        values = [
            tuple(row[c] for c in composite_keys.get(name, [name]))
            for row in flights
            if period in ("all", str(row["flight_year"]))
        ]
        values = [value for value in values if None not in value]
        assert n_values == len(values)
        assert abs(estimate - len(set(values))) <= (
            max(3, 0.05 * len(set(values))) if values else 0
        )


def test_frequent_categories_include_all_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    flights = load_non_cancelled_flights(data_dir)
    columns = ("unique_carrier", "tail_num", "origin", "dest")
    counts = Counter(
        (c, row[c]) for row in flights for c in columns if row[c] is not None
    )
    n = len(flights)
    actual = {
        (row.column_name, row.category): row
        for row in exploration.frequent_categories(spark, data_dir).collect()
    }
    assert {value for value, count in counts.items() if count > 0.005 * n} <= set(
        actual
    )
    for value, row in actual.items():
        assert (
            counts[value] >= 0.0025 * n
            and abs(row.count_estimate - counts[value]) <= 0.0025 * n
            and row.n_rows == n
        )
