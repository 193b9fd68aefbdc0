"""Snapshot dimensions built from master data.

Codes (the natural keys) are not assumed to be unique. A code that appears in the source with different attributes
produces several members, and joins on it fan out to one row per member; `audits` reports these cases.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.times import day, timestamp_literal
from stockyard.operators.warehouse.calendar import END_OF_TIME
from stockyard.sources.layouts import RawTable


@dataclass(frozen=True)
class Dimension:
    """A dimension definition. Identical raw rows are deduplicated only if `distinct` is set."""

    subject: str
    raw: RawTable
    distinct: bool = True

    @property
    def table(self) -> str:
        return f"dim_{self.subject}s"

    @property
    def id(self) -> str:
        return f"{self.subject}_id"

    @property
    def code(self) -> str:
        return f"{self.subject}_code"

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.raw.columns]

    @property
    def attributes(self) -> list[str]:
        """All column names except the natural key."""
        return [name for name in self.columns if name != self.code]


def build_dimension(
    raw_df: DataFrame, dimension: Dimension, run_time: datetime
) -> DataFrame:
    """Build a dimension table with surrogate keys and validity columns.

    A member's surrogate key is the lowest `raw_id` of its source rows. This avoids a row-numbering pass, is
    deterministic across task retries, and keeps keys stable when rows are appended to the raw table.
    """
    if dimension.distinct:
        members = raw_df.groupBy(dimension.columns).agg(
            F.min("raw_id").alias(dimension.id)
        )
        return add_validity_columns(
            members.select(dimension.id, *dimension.columns), run_time
        )
    return add_validity_columns(
        raw_df.selectExpr(f"raw_id AS {dimension.id}", "raw_id", *dimension.columns),
        run_time,
    )


def add_validity_columns(members: DataFrame, run_time: datetime) -> DataFrame:
    """Mark every member as current, effective from the run date."""
    return members.withColumns(
        {
            "valid_from": day(run_time.date()),
            "valid_to": day(END_OF_TIME),
            "is_current": F.lit(True),
            "load_dttm": timestamp_literal(run_time),
        }
    )
