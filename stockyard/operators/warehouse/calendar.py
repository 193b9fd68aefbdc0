"""The reporting calendar."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.columns import ColumnOrName, to_column
from stockyard.functions.times import day

# Sentinel for "still valid" in dimensions and "date unknown" in facts. It sorts after every real date.
END_OF_TIME = date(9999, 12, 31)


@dataclass(frozen=True)
class Calendar:
    """A contiguous date range, inclusive of both ends."""

    first: date
    last: date

    def __post_init__(self):
        if not self.first <= self.last < END_OF_TIME:
            raise ValueError(f"Not a range of real days: {self.first} to {self.last}")

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def holds(self, date_col: ColumnOrName) -> Column:
        """Return a predicate for dates in the range. Unlike a join with `days`, it is pushed down to the scan."""
        return to_column(date_col).between(day(self.first), day(self.last))

    def each_day(self) -> Column:
        """Return a generator expression that explodes each row into one row per day."""
        return F.explode(F.sequence(day(self.first), day(self.last)))

    def days(self, spark: SparkSession) -> DataFrame:
        """Build the calendar table with `date_id`, `year` and `month` for every day."""
        dates = spark.range(1, numPartitions=1).select(self.each_day().alias("date_id"))
        return dates.select("date_id", *year_and_month("date_id"))


def year_and_month(date_col: ColumnOrName) -> list[Column]:
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


def count_lines_per_day(calendar_days: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the daily document line count to the calendar table."""
    daily_counts = lines.groupBy(F.col("doc_date").alias("date_id")).agg(
        F.count("*").alias("line_count")
    )
    return calendar_days.join(daily_counts, "date_id", "left").fillna(0, "line_count")
