"""Relabeling: converting service discovery labels (prefixed with `__`) into final labels."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import any_of, first_match, switch
from stockyard.functions.labels import (
    Matchers,
    anchor_pattern,
    label,
    label_map,
    matches_labels,
    present_labels,
)
from stockyard.functions.templates import fill


@dataclass(frozen=True)
class LabelRule:
    """Copies the `source` label to `target`; a missing source removes the target.

    With a `pattern`, the rule applies only when the source fully matches it, and `{1}`, `{2}`, ... in the
    `replacement` refer to its capture groups. A nonexistent group expands to an empty string.
    """

    source: str
    target: str
    pattern: str | None = None
    replacement: str = "{1}"

    def apply(self, source: Column, target: Column) -> Column:
        """Return the new value of the target label."""
        if self.pattern is None:
            return source
        anchored = anchor_pattern(self.pattern)
        n_groups = re.compile(self.pattern).groups

        def extract_group(number: str) -> Column:
            return (
                F.regexp_extract(source, anchored, int(number))
                if int(number) <= n_groups
                else F.lit("")
            )

        return F.when(
            source.rlike(anchored), fill(self.replacement, extract_group)
        ).otherwise(target)


@dataclass(frozen=True)
class Target:
    """A type of discovered target: the matchers that identify its rows and the ordered rules that relabel them."""

    matchers: Matchers
    rules: Sequence[LabelRule]
    labels: Mapping[str, str] = field(default_factory=dict)


def relabel(
    df: DataFrame,
    targets: Sequence[Target],
    static_labels: Mapping[str, str] | None = None,
    keep_existing: bool = True,
) -> DataFrame:
    """Rewrite `labels` using each row's first matching target, drop discovery labels and add the static labels."""
    new_labels = _with_labels(_target_labels(targets, label))
    relabeled = df.withColumn(
        "labels", F.map_filter(new_labels, lambda name, _: ~name.startswith("__"))
    )
    return add_static_labels(relabeled, static_labels or {}, keep_existing)


def add_static_labels(
    df: DataFrame, static_labels: Mapping[str, str], keep_existing: bool = True
) -> DataFrame:
    """Add the static labels to every row, overwriting existing values unless `keep_existing` is true."""
    values = {
        name: F.when(F.lit(keep_existing) & (label(name) != ""), label(name)).otherwise(
            static_value
        )
        for name, static_value in static_labels.items()
    }
    return df.withColumn("labels", present_labels(_with_labels(values)))


def add_job_labels(
    samples: DataFrame, labels_by_job: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Fill in each sample's missing labels from those configured for its scrape `job`."""
    values = {}
    for name in dict.fromkeys(
        name for labels in labels_by_job.values() for name in labels
    ):
        job_default = switch(
            label("job"),
            {
                job: labels[name]
                for job, labels in labels_by_job.items()
                if name in labels
            },
        )
        values[name] = F.when(label(name) != "", label(name)).otherwise(job_default)
    return samples.withColumn("labels", _with_labels(values)) if values else samples


def label_log_lines(lines: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """Return the log lines that match a target, with one column per label that any target sets (null if missing)."""
    values = _target_labels(targets, lambda _: F.lit(""))
    return lines.filter(
        any_of(matches_labels(target.matchers) for target in targets)
    ).select(
        "ts",
        "line",
        *(F.nullif(value, F.lit("")).alias(name) for name, value in values.items())
    )


def get_target_label_names(targets: Sequence[Target]) -> list[str]:
    names = (
        name
        for target in targets
        for name in (*target.labels, *(rule.target for rule in target.rules))
    )
    return list(dict.fromkeys(names))


def _with_labels(values: Mapping[str, Column]) -> Column:
    return F.map_concat(
        F.map_filter("labels", lambda name, _: ~name.isin(list(values))),
        label_map(values),
    )


def _target_labels(
    targets: Sequence[Target], get_default: Callable[[str], Column]
) -> dict[str, Column]:
    """Build an expression for the final value of every label that any target sets."""
    branches = []
    for target in targets:
        assignments = {name: F.lit(value) for name, value in target.labels.items()}
        for rule in target.rules:
            source = assignments.get(rule.source, label(rule.source))
            assignments[rule.target] = rule.apply(
                source, assignments.get(rule.target, get_default(rule.target))
            )
        branches.append((matches_labels(target.matchers), assignments))
    defaults = {name: get_default(name) for name in get_target_label_names(targets)}
    return {
        name: first_match(
            (
                (condition, assignments.get(name, value))
                for condition, assignments in branches
            ),
            value,
        )
        for name, value in defaults.items()
    }
