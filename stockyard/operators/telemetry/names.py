"""Mapping dotted event names, such as `site.ti.start.load.copy`, to a metric and labels.

Rules are embedded in the query plan as small literal lookup tables rather than one branch each. A few dozen
branches already make the generated method too large for the JVM to JIT-compile, so it runs several times slower.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import zip_longest
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import nested_literal, first_match, switch
from stockyard.functions.labels import anchor_pattern, present_labels


@dataclass(frozen=True)
class NameRule:
    """Maps names that match `pattern` to a metric and labels. If `kind` is set, only events of that kind match.

    In the pattern, a `*` segment captures any single segment; with `regex`, the pattern is instead a regular
    expression for the whole name. `{1}`, `{2}`, ... in the metric and labels refer to the captures, and a
    nonexistent capture expands to an empty string.
    """

    pattern: str
    metric: str
    labels: Mapping[str, str] = field(default_factory=dict)
    kind: str | None = None
    regex: bool = False

    @property
    def places(self) -> dict[str, int]:
        """Map each capture number to its zero-based index among the name's segments or the regex groups."""
        wildcard_indices = (
            index
            for index, segment in enumerate(self.pattern.split("."))
            if segment == "*"
        )
        indices = (
            range(re.compile(self.pattern).groups) if self.regex else wildcard_indices
        )
        return {
            str(capture_number): index
            for capture_number, index in enumerate(indices, 1)
        }


def map_metric_names(events: DataFrame, rules: Sequence[NameRule]) -> DataFrame:
    """Add `metric`, `labels` and `label_text` from the first matching rule, trying globs before regular expressions.

    An unmatched name has its dots replaced by underscores and gets no labels. `events` may be a streaming DataFrame.
    """
    regex_groups = {
        rule_index: F.array(
            *(
                F.regexp_extract("name", anchor_pattern(rule.pattern), int(group))
                for group in rule.places
            )
        )
        for rule_index, rule in enumerate(rules)
        if rule.regex
    }
    # Transpose the label templates: entry n holds every rule's nth label template, sorted by label name.
    label_templates = list(
        zip_longest(
            *([rule.labels[key] for key in sorted(rule.labels)] for rule in rules),
            fillvalue="",
        )
    )
    pairs_sql = "".join(
        f", concat(get(keys, {n}), '=', nullif(values[{n}], ''))"
        for n in range(len(label_templates))
    )
    metric = F.nvl2(
        "rule",
        _render_template([rule.metric for rule in rules], rules),
        F.expr("replace(name, '.', '_')"),
    )
    return (
        events.withColumn("pieces", F.split("name", r"\."))
        .withColumn(
            "rule", F.coalesce(_first_glob_match(rules), _first_regex_match(rules))
        )
        .withColumn("pieces", switch("rule", regex_groups, F.col("pieces")))
        .withColumn(
            "keys",
            F.coalesce(
                _rule_value([sorted(rule.labels) for rule in rules], "array<string>"),
                F.array(),
            ),
        )
        .withColumn(
            "values",
            F.array(
                *(_render_template(templates, rules) for templates in label_templates),
                F.lit(""),
            ),
        )
        .select(
            *events.columns,
            metric.alias("metric"),
            present_labels(
                F.expr("map_from_arrays(keys, slice(values, 1, size(keys)))")
            ).alias("labels"),
            F.expr(f"concat_ws(','{pairs_sql}) AS label_text"),
        )
    )


def _first_glob_match(rules: Sequence[NameRule]) -> Column:
    """Return the index of the first matching glob rule. Only patterns with the name's segment count are tested."""
    by_length: dict[int, list[dict]] = {}
    for rule_index, rule in enumerate(rules):
        if not rule.regex:
            segments = rule.pattern.split(".")
            literals = [
                {"place": index, "text": text}
                for index, text in enumerate(segments)
                if text != "*"
            ]
            by_length.setdefault(len(segments), []).append(
                {"number": rule_index, "kind": rule.kind, "fixed": literals}
            )
    table = [
        by_length.get(length, []) for length in range(max(by_length, default=0) + 1)
    ]
    entry_type = (
        "struct<number int, kind string, fixed array<struct<place int, text string>>>"
    )
    has_kinds = any(rule.kind for rule in rules)

    def matches(rule: Column) -> Column:
        name_matches = F.forall(
            rule["fixed"],
            lambda literal: F.get("pieces", literal["place"]) == literal["text"],
        )
        return (
            (F.coalesce(rule["kind"], "kind") == F.col("kind")) & name_matches
            if has_kinds
            else name_matches
        )

    return F.get(
        F.filter(
            F.get(
                nested_literal(table, f"array<array<{entry_type}>>"), F.size("pieces")
            ),
            matches,
        ),
        0,
    )["number"]


def _first_regex_match(rules: Sequence[NameRule]) -> Column:
    def matches(rule: NameRule) -> Column:
        name_matches = F.rlike("name", F.lit(anchor_pattern(rule.pattern)))
        return (
            (F.col("kind") == rule.kind) & name_matches if rule.kind else name_matches
        )

    return first_match(
        (matches(rule), rule_index)
        for rule_index, rule in enumerate(rules)
        if rule.regex
    )


def _rule_value(values: Sequence, data_type: str) -> Column:
    return F.get(nested_literal(list(values), f"array<{data_type}>"), "rule")


def _render_template(templates: Sequence[str], rules: Sequence[NameRule]) -> Column:
    """Render the template of the row's matched rule by concatenating alternating literal text and captures."""
    parsed = (
        [
            (text, rule.places.get(capture))
            for text, capture, _, _ in Formatter().parse(template)
        ]
        for template, rule in zip(templates, rules)
    )
    parts = []
    for nth_parts in zip_longest(*parsed, fillvalue=("", None)):
        literals, capture_indices = zip(*nth_parts)
        parts += [
            _rule_value(literals, "string"),
            F.get("pieces", _rule_value(capture_indices, "int")),
        ]
    return F.concat_ws("", *parts)
