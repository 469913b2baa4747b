"""Forecasting the daily 75th percentile."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    collect_list,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    signum,
    sort_array,
    sqrt,
    struct,
    transform,
    weekday,
    when,
)

from pagetempo.functions.numbers import array_median, array_percentile
from pagetempo.operators.joins import join_lookup, global_aggregate
from pagetempo.operators.ordered import top_n_per_group
from pagetempo.operators.percentiles import percentiles
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize

SERIES_KEY = ["metric_name", "device_category"]
HISTORY, MIN_HISTORY, RECENT = 28, 14, 7
# The standard error of the median of k values is about 1.86 * MAD / sqrt(k) (MAD: median absolute deviation).
# Differences within three standard errors are treated as noise.
NOISE_FACTOR = 3 * 1.86
BAND_PERCENTILES = (10, 90)


def forecast_series(
    daily_p75: DataFrame, cutoff_day: Column, horizon_days: int = 7
) -> DataFrame:
    """Forecast each daily `p75` series for `horizon_days` days after `cutoff_day`, using data through that day.

    The `baseline` is the median of the latest 28 values. The forecast adjusts it for the level of the latest seven
    values and for day-of-week seasonality, each soft-thresholded to suppress noise. The forecast interval is as wide
    as the p10 to p90 range of the history.
    """
    observed = daily_p75.withColumn("origin", cutoff_day).filter(
        col("day") <= col("origin")
    )
    histories = (
        top_n_per_group(observed, SERIES_KEY, [desc("day")], HISTORY, "age")
        .groupBy(*SERIES_KEY, "origin")
        .agg(sort_array(collect_list(struct("age", "day", "p75"))).alias("history"))
        .filter(array_size("history") >= MIN_HISTORY)
    )
    values = col("history.p75")
    baseline = col("baseline")
    forecast = col("forecast")
    weekday_values = F.filter(
        "history", lambda point: weekday(point["day"]) == weekday("day")
    )["p75"]
    low, high = (
        forecast + (array_percentile(values, percent) - baseline)
        for percent in BAND_PERCENTILES
    )
    return (
        histories.withColumn("baseline", array_median(values))
        .withColumn(
            "deviation",
            array_median(transform(values, lambda value: F.abs(value - baseline))),
        )
        .withColumn(
            "day",
            explode(sequence(date_add("origin", 1), date_add("origin", horizon_days))),
        )
        .withColumn(
            "forecast",
            baseline
            + _denoised_deviation(F.slice(values, 1, RECENT))
            + _denoised_deviation(weekday_values),
        )
        .withColumn(
            "forecast", least(greatest(forecast, array_min(values)), array_max(values))
        )
        .select(
            *SERIES_KEY,
            "day",
            baseline,
            forecast,
            low.alias("forecast_low"),
            high.alias("forecast_high")
        )
    )


def _denoised_deviation(values: Column) -> Column:
    """Return the median of `values` minus the baseline, soft-thresholded at the noise level."""
    offset = array_median(values) - col("baseline")
    excess = F.abs(offset) - NOISE_FACTOR * col("deviation") / sqrt(array_size(values))
    return when(
        array_size(values) >= 3, signum(offset) * greatest(excess, lit(0.0))
    ).otherwise(0.0)


def backtest_forecast(measurements: DataFrame, holdout_days: int = 7) -> DataFrame:
    """Forecast the last `holdout_days` days from earlier data and join each forecast to its `actual_p75`."""
    daily_p75 = materialize(
        percentiles(measurements, [*SERIES_KEY, "day"]).drop("measurements")
    )
    forecasts = forecast_series(
        daily_p75,
        global_aggregate(daily_p75, date_sub(F.max("day"), holdout_days)),
        holdout_days,
    )
    return join_lookup(forecasts, daily_p75, [*SERIES_KEY, "day"], "left").select(
        *SERIES_KEY,
        "day",
        col("p75").alias("actual_p75"),
        "baseline",
        "forecast",
        "forecast_low",
        "forecast_high"
    )


def daily_p75_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a seven-day forecast of each metric's daily p75, with intervals, against the latest week."""
    return backtest_forecast(SiteData(spark, data_dir).measurements())


def next_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each metric's daily p75, with intervals, for the seven days after the last measurement."""
    daily_p75 = materialize(
        percentiles(SiteData(spark, data_dir).measurements(), [*SERIES_KEY, "day"])
    )
    return forecast_series(daily_p75, global_aggregate(daily_p75, F.max("day")))
