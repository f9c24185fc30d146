"""Exploratory queries that profile columns and their relationship to arrival delay."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.flights.preparation import is_flown
from skylag.functions.clocks import clock_hour
from skylag.functions.values import all_not_null, total
from skylag.operators import profiling, sketches
from skylag.operators.association import (
    one_way_anova,
    pairwise_correlations,
    rank_correlations,
)
from skylag.plans.inputs import read_flown_flights
from skylag.schema import (
    CATEGORICAL_FEATURES,
    DELAY_CAUSE_COLUMNS,
    INTEGER_COLUMNS,
    LABEL,
    LATE_THRESHOLD_MINUTES,
    MISSING_TOKEN,
    NUMERIC_FEATURES,
    STRING_COLUMNS,
)
from skylag.sources.tables import read_table


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, min, max, mean, standard deviation and exact quartiles for each integer column."""
    return profiling.numeric_profile(
        read_table(spark, data_dir, "flights"), INTEGER_COLUMNS
    )


def text_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and distinct counts, length range and most frequent value for each string column."""
    return profiling.text_profile(
        read_table(spark, data_dir, "flights"), STRING_COLUMNS, MISSING_TOKEN
    )


def arrival_delay_histogram(
    spark: SparkSession, data_dir: str, bin_minutes: int = 15
) -> DataFrame:
    """Compute a histogram of arrival delay."""
    histogram_df = profiling.histogram(
        read_flown_flights(spark, data_dir), LABEL, bin_minutes
    )
    return histogram_df.withColumnRenamed("n_rows", "n_flights")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the label and the numeric features."""
    return pairwise_correlations(
        read_flown_flights(spark, data_dir), [LABEL, *NUMERIC_FEATURES]
    )


def rank_correlation_with_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman's rho between each numeric feature and arrival delay; it is robust to heavy-tailed delays."""
    correlations = rank_correlations(
        read_flown_flights(spark, data_dir), LABEL, NUMERIC_FEATURES
    )
    return correlations.withColumnRenamed("column_name", "feature")


def category_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA to measure the variance in arrival delay explained by each categorical variable."""
    group_cols = (*CATEGORICAL_FEATURES, "day_of_week", "flight_month")
    return one_way_anova(
        read_flown_flights(spark, data_dir), LABEL, group_cols
    ).withColumnRenamed("column_name", "feature")


def delay_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean arrival delay and share of late flights by weekday and scheduled departure hour."""
    flights = read_flown_flights(spark, data_dir).dropna(subset=LABEL)
    return flights.groupBy(
        "day_of_week", clock_hour(F.col("crs_dep_time")).alias("dep_hour")
    ).agg(
        F.count("*").alias("n_flights"),
        F.avg(LABEL).alias("mean_arr_delay"),
        F.avg((F.col(LABEL) >= LATE_THRESHOLD_MINUTES).cast("int")).alias("late_share"),
    )


def punctuality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cancellations, diversions and delays overall (``detail`` 0) and by carrier (1), year (2) and month (3).

    Subtotals are computed from the monthly aggregates, so each flight is aggregated only once.
    """
    rollup_cols = ("unique_carrier", "flight_year", "flight_month")
    delay = F.when(is_flown(), F.col(LABEL))
    count_aggs = {
        "n_flights": F.count("*"),
        "n_cancelled": F.count_if(F.col("cancelled") == 1),
        "n_diverted": F.count_if(F.col("diverted") == 1),
        "n_labelled": F.count(delay),
        "n_late": F.count_if(delay >= LATE_THRESHOLD_MINUTES),
    }
    monthly = read_table(spark, data_dir, "flights").groupBy(*rollup_cols)
    monthly = monthly.agg(
        *(count.alias(name) for name, count in count_aggs.items()),
        F.sum(delay).alias("delay"),
    )
    total_aggs = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_aggs]
    total_aggs.append(
        F.try_divide(F.sum("delay"), F.sum("n_labelled")).alias("mean_arr_delay")
    )
    detail_level = (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("detail")
    subtotals = monthly.groupingSets(
        [rollup_cols[:1], rollup_cols[:2], rollup_cols], *rollup_cols
    ).agg(detail_level, *total_aggs)
    grand_total = monthly.agg(F.lit(0).alias("detail"), *total_aggs)
    rollup_df = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return rollup_df.select("detail", *rollup_cols, *count_aggs, "mean_arr_delay")


def delay_causes_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's late flights by delay cause: flight count, minutes and share of minutes."""
    late_flights = read_flown_flights(spark, data_dir).where(
        (F.col(LABEL) >= LATE_THRESHOLD_MINUTES) & all_not_null(*DELAY_CAUSE_COLUMNS)
    )
    cause_exprs = (
        f"named_struct('cause', '{cause}', 'n_flights', count_if({cause} > 0), 'minutes', sum({cause}))"
        for cause in DELAY_CAUSE_COLUMNS
    )
    carrier_totals = late_flights.groupBy("unique_carrier").agg(
        F.expr(f"array({', '.join(cause_exprs)}) AS causes"),
        total(*map(F.sum, DELAY_CAUSE_COLUMNS)).alias("all_minutes"),
    )
    cause_totals = carrier_totals.select(
        "unique_carrier", F.inline("causes"), "all_minutes"
    )
    return cause_totals.withColumn(
        "share", F.try_divide("minutes", "all_minutes")
    ).drop("all_minutes")


def worst_routes_by_carrier(
    spark: SparkSession, data_dir: str, places: int = 5, min_flights: int = 10
) -> DataFrame:
    """Return each carrier's top ``places`` routes by descending mean arrival delay."""
    route_keys = ("unique_carrier", "origin", "dest")
    routes = (
        read_flown_flights(spark, data_dir)
        .where(all_not_null(LABEL, *route_keys))
        .groupBy(*route_keys)
    )
    routes = routes.agg(
        F.count("*").alias("n_flights"), F.avg(LABEL).alias("mean_arr_delay")
    )
    rank_window = Window.partitionBy("unique_carrier").orderBy(
        F.desc("mean_arr_delay"), "origin", "dest"
    )
    return (
        routes.where(F.col("n_flights") >= min_flights)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .select(
            "unique_carrier", "place", "origin", "dest", "n_flights", "mean_arr_delay"
        )
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of arrival delay per origin using mergeable sketches."""
    quantiles = sketches.approx_group_quantiles(
        read_flown_flights(spark, data_dir), "origin", LABEL, (50, 90, 99)
    )
    return quantiles.select("origin", "pct", "n", F.col("value").alias("delay_value"))


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each categorical variable, per year and overall, for sizing encoders."""
    columns = {
        **{column: [column] for column in CATEGORICAL_FEATURES},
        "route": ["origin", "dest"],
        "service": ["unique_carrier", "flight_num"],
    }
    return sketches.approx_distinct_counts(
        read_flown_flights(spark, data_dir), "flight_year", columns
    )


def frequent_categories(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return the category values frequent enough to use as separate model terms."""
    return sketches.approx_frequent_values(
        read_flown_flights(spark, data_dir), CATEGORICAL_FEATURES, min_share
    )
