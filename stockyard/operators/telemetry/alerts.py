"""Alert rule evaluation and alert state tracking."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import any_of, lookup_literal, switch
from stockyard.functions.labels import label, label_text, select_labels, present_labels
from stockyard.functions.templates import fill, plain_number, short_number
from stockyard.functions.times import from_micros, as_micros, to_micros
from stockyard.operators.joins import union_by_name
from stockyard.operators.telemetry.formulas import Formula, evaluate_formulas

PENDING = "pending"
FIRING = "firing"
RESOLVED = "resolved"

_EPISODE_COLUMNS = ("alertname", "labels", "label_text", "value", "active_since")

_COMPARISONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


@dataclass(frozen=True)
class Threshold:
    """A comparison operator and a bound, such as `Threshold(">", 80)`."""

    comparison: str
    bound: float

    def __post_init__(self):
        if self.comparison not in _COMPARISONS:
            raise ValueError(
                f"A comparison is one of {', '.join(_COMPARISONS)}, not {self.comparison!r}"
            )

    def breached_by(self, value: Column) -> Column:
        """Return whether `value` breaches the threshold. NaN never does, although Spark orders it above all numbers."""
        return _COMPARISONS[self.comparison](F.nanvl(value, F.lit(None)), self.bound)


@dataclass(frozen=True)
class AlertRule:
    """A rule that fires for a label set once its formula has breached the threshold at every `step` for `hold`.

    In the `summary` and `description` templates, `{value}` and `{short_value}` expand to the formula's value,
    and any other `{name}` expands to the label of that name.
    """

    name: str
    formula: Formula
    threshold: Threshold
    hold: timedelta
    severity: str
    summary: str = ""
    description: str = ""
    step: timedelta = timedelta(seconds=30)


def is_used_by_rules(rules: Sequence[AlertRule]) -> Column:
    """Return a predicate that matches samples selected by any of the rules."""
    return any_of(
        reading.selector.selects()
        for rule in rules
        for reading in rule.formula.readings
    )


def affected_alerts(rules: Sequence[AlertRule]) -> Column:
    """Return an array of the alerts (`alertname`, `label_text`) that a sample affects. Requires the series key."""

    def alert_key(rule: AlertRule) -> Column:
        labels = (
            F.col("label_text")
            if rule.formula.by is None
            else label_text(select_labels(rule.formula.by))
        )
        return F.when(
            is_used_by_rules([rule]),
            F.struct(F.lit(rule.name).alias("alertname"), labels.alias("label_text")),
        )

    return F.array_compact(F.array(*map(alert_key, rules)))


def max_lookback(rules: Sequence[AlertRule]) -> timedelta:
    """Return the longest lookback window of any rule."""
    return max(reading.over for rule in rules for reading in rule.formula.readings)


def evaluate_rules(
    samples: DataFrame, rules: Sequence[AlertRule], until: datetime
) -> DataFrame:
    """Return the alert history up to `until`, with each rule's severity and annotations. See `compute_alert_states`."""
    return _annotate_alerts(
        compute_alert_states(find_breaches(samples, rules, until), rules, until), rules
    )


def extend_alert_history(
    history: DataFrame, breaches: DataFrame, rules: Sequence[AlertRule], until: datetime
) -> DataFrame:
    """Extend an alert history with new breaches. Both inputs have a `since` column, from which the result is valid.

    Episodes that were open at the last step before `since` are carried over, so earlier breaches are not needed.
    """
    is_last_step = (F.col("ts") < F.col("since")) & (
        to_micros("ts") + _rule_step_micros(rules) >= to_micros("since")
    )
    open_episodes = history.filter(is_last_step & (F.col("state") != RESOLVED)).select(
        *_EPISODE_COLUMNS, "ts"
    )
    return _annotate_alerts(
        compute_alert_states(
            union_by_name([breaches.filter("ts >= since"), open_episodes]), rules, until
        ),
        rules,
    )


def find_breaches(
    samples: DataFrame, rules: Sequence[AlertRule], until: datetime
) -> DataFrame:
    """Return one row per rule (`alertname`), label set and step at which `value` breaches the threshold."""
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError("Give at least one rule, and no two of the same name")

    def build_breach_formula(rule: AlertRule) -> Formula:
        def compute(*readings: Column) -> Column:
            value = rule.formula.compute(*readings).cast("double")
            return F.when(rule.threshold.breached_by(value), value)

        return replace(rule.formula, compute=compute)

    formulas = {rule.name: build_breach_formula(rule) for rule in rules}
    steps = {rule.name: rule.step for rule in rules}
    return evaluate_formulas(samples, formulas, steps, until).withColumnRenamed(
        "formula", "alertname"
    )


def compute_alert_states(
    breaches: DataFrame, rules: Sequence[AlertRule], until: datetime
) -> DataFrame:
    """Assign a `state` to each breach, and add a resolved row one step after the end of each episode that fired.

    An episode is a run of consecutive breaches starting at `active_since`, which `breaches` may already
    provide. It is pending until it has lasted for the rule's hold duration. `changed` flags state transitions,
    and a resolved row repeats the last value.
    """
    known_start = "active_since" if "active_since" in breaches.columns else "NULL"
    window_sql = "OVER (PARTITION BY alert_hash, alertname, label_text ORDER BY at)"
    hold_micros = lookup_literal(
        "alertname", {rule.name: as_micros(rule.hold) for rule in rules}, "long"
    )
    breach_row = f"""struct(
        at, if(overdue >= 0, '{FIRING}', '{PENDING}') AS state,
        ts = active_since OR overdue BETWEEN 0 AND step - 1 AS changed)"""
    resolved_row = f"struct(at + step AS at, '{RESOLVED}' AS state, true AS changed)"
    should_resolve = f"ends AND overdue >= 0 AND at + step <= {as_micros(until)}"
    return (
        breaches.withColumns({"at": to_micros("ts"), "step": _rule_step_micros(rules)})
        .selectExpr("*", "xxhash64(alertname, label_text) AS alert_hash")
        .selectExpr(
            "*",
            f"if(lag(at) {window_sql} = at - step, NULL, coalesce({known_start}, ts)) AS start",
            f"lead(at) {window_sql} IS DISTINCT FROM at + step AS ends",
        )
        .withColumn("active_since", F.expr(f"last(start) IGNORE NULLS {window_sql}"))
        .withColumn("overdue", F.col("at") - to_micros("active_since") - hold_micros)
        .selectExpr(
            *_EPISODE_COLUMNS,
            f"inline(if({should_resolve}, array({breach_row}, {resolved_row}), array({breach_row})))",
        )
        .select(*_EPISODE_COLUMNS, from_micros("at").alias("ts"), "state", "changed")
    )


def filter_state_transitions(history: DataFrame) -> DataFrame:
    """Return the alert history rows at which an alert became pending, firing or resolved."""
    return history.filter("changed")


def _annotate_alerts(states: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    formatted_values = {
        "value": plain_number("value"),
        "short_value": short_number("value"),
    }

    def resolve_placeholder(name: str) -> Column:
        return formatted_values[name] if name in formatted_values else label(name)

    return states.select(
        "alertname",
        present_labels().alias("labels"),
        "label_text",
        "ts",
        F.when(F.col("state") != RESOLVED, F.col("value")).alias("value"),
        "state",
        "active_since",
        lookup_literal(
            "alertname", {rule.name: rule.severity for rule in rules}, "string"
        ).alias("severity"),
        _rule_setting(
            rules, lambda rule: fill(rule.summary, resolve_placeholder)
        ).alias("summary"),
        _rule_setting(
            rules, lambda rule: fill(rule.description, resolve_placeholder)
        ).alias("description"),
        "changed",
    )


def _rule_setting(
    rules: Sequence[AlertRule], get_setting: Callable[[AlertRule], Column]
) -> Column:
    return switch("alertname", {rule.name: get_setting(rule) for rule in rules})


def _rule_step_micros(rules: Sequence[AlertRule]) -> Column:
    return lookup_literal(
        "alertname", {rule.name: as_micros(rule.step) for rule in rules}, "long"
    )
