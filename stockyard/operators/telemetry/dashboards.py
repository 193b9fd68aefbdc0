"""Evaluate the time series shown in dashboard panels."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import switch
from stockyard.functions.labels import label
from stockyard.functions.templates import fill
from stockyard.operators.telemetry.formulas import Formula, evaluate_formulas


@dataclass(frozen=True)
class Panel:
    """A formula and a legend template, in which `{name}` expands to the label of that name."""

    formula: Formula
    legend: str


def evaluate_panels(
    samples: DataFrame, panels: Mapping[str, Panel], step: timedelta, until: datetime
) -> DataFrame:
    """Return one `value` per `panel`, `legend` and step."""
    points = evaluate_formulas(
        samples, {name: panel.formula for name, panel in panels.items()}, step, until
    )
    legend = switch(
        "formula", {name: fill(panel.legend, label) for name, panel in panels.items()}
    )
    return points.select(
        F.col("formula").alias("panel"), legend.alias("legend"), "ts", "value"
    )
