"""Monitors, which group a set of alert rules with their labels and routing policy."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from stockyard.operators.telemetry.alerts import AlertRule, evaluate_rules
from stockyard.operators.telemetry.dispatch import DispatchPolicy
from stockyard.operators.telemetry.relabel import add_job_labels, add_static_labels


@dataclass(frozen=True)
class Monitor:
    """A named set of alert rules with a dispatch policy.

    Missing `job_labels` are added to samples before rule evaluation; `static_labels` are added to the resulting alerts.
    """

    name: str
    rules: Sequence[AlertRule]
    policy: DispatchPolicy
    static_labels: Mapping[str, str] = field(default_factory=dict)
    job_labels: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def history(self, samples: DataFrame, until: datetime) -> DataFrame:
        alerts = evaluate_rules(
            add_job_labels(samples, self.job_labels), self.rules, until
        )
        return add_static_labels(alerts, self.static_labels)
