"""Daily demand forecasting per warehouse."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.operators.warehouse.calendar import Calendar
from stockyard.session import materialize

RECENT_DAYS = 28

# Prior strengths: the line counts at which a warehouse's trend and weekday pattern weigh as much as the company's.
TREND_PRIOR_LINES = 100
PATTERN_PRIOR_LINES = 1000


def forecast_demand(
    lines: DataFrame, warehouses: DataFrame, train_period: Calendar, horizon_days: int
) -> DataFrame:
    """Forecast daily sales line counts per warehouse after `train_period`, and return them with the actuals.

    The baseline is the warehouse's daily mean over the last four weeks of training. The forecast multiplies a
    level estimated from those weeks by weekday weights fitted on the full training period. Low-volume warehouses
    have noisy counts, so both their trend and weekday pattern are shrunk towards the company-wide estimates.
    """
    horizon = Calendar(
        train_period.last + timedelta(1), train_period.last + timedelta(horizon_days)
    )
    daily_counts = materialize(
        lines.filter(Calendar(train_period.first, horizon.last).holds("doc_date"))
        .groupBy("warehouse_code", "doc_date")
        .agg(F.count("*").alias("lines"))
    )
    forecast = F.col("level") * F.get("weekday_weights", F.weekday("doc_date"))
    return (
        warehouses.select("warehouse_code")
        .dropna()
        .distinct()
        .join(
            _fit_demand_model(
                daily_counts.filter(train_period.holds("doc_date")), train_period
            ),
            "warehouse_code",
            "left",
        )
        .withColumn("doc_date", horizon.each_day())
        .join(daily_counts, ["warehouse_code", "doc_date"], "left")
        .select(
            "warehouse_code",
            "doc_date",
            F.coalesce("lines", F.lit(0)).alias("actual_lines"),
            F.coalesce("baseline", F.lit(0.0)).alias("baseline_lines"),
            F.coalesce(forecast, F.lit(0.0)).alias("forecast_lines"),
        )
    )


def _fit_demand_model(daily_counts: DataFrame, train_period: Calendar) -> DataFrame:
    """Estimate each warehouse's `baseline` (recent daily mean), smoothed `level` and seven `weekday_weights`."""

    def sum_lines_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("lines"))), F.lit(0))

    recent_period = Calendar(
        max(train_period.first, train_period.last - timedelta(RECENT_DAYS - 1)),
        train_period.last,
    )
    weekday_counts = [
        sum_lines_if(F.weekday("doc_date") == weekday) for weekday in range(7)
    ]
    recent_count = sum_lines_if(recent_period.holds("doc_date"))
    total_count = F.sum("lines")
    global_counts = daily_counts.agg(recent_count, *weekday_counts).first()
    recent_share, *weekday_shares = (
        count / max(sum(global_counts[1:]), 1) for count in global_counts
    )

    expected_count = total_count * recent_share
    level = (
        expected_count
        * (recent_count + TREND_PRIOR_LINES)
        / (expected_count + TREND_PRIOR_LINES)
        / len(recent_period)
    )
    weights = (
        7
        * (weekday_count + PATTERN_PRIOR_LINES * prior_share)
        / (total_count + PATTERN_PRIOR_LINES)
        for weekday_count, prior_share in zip(weekday_counts, weekday_shares)
    )
    return daily_counts.groupBy("warehouse_code").agg(
        (recent_count / len(recent_period)).alias("baseline"),
        level.alias("level"),
        F.array(*weights).alias("weekday_weights"),
    )
