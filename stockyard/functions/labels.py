"""Helpers for label sets: unordered string maps in which a null or empty value means the label is absent."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockyard.functions.columns import ColumnOrName, all_of


@dataclass(frozen=True)
class Regex:
    """Label matcher that requires the entire value to match a regular expression."""

    pattern: str


@dataclass(frozen=True)
class Not:
    """Label matcher that negates a string or regex matcher."""

    unwanted: str | Regex


type Matcher = str | Regex | Not
type Matchers = Mapping[str, Matcher]


def label(name: str, labels: ColumnOrName = "labels") -> Column:
    """Return the value of a label, or '' if it is absent."""
    return F.coalesce(F.try_element_at(labels, F.lit(name)), F.lit(""))


def label_text(labels: ColumnOrName = "labels") -> Column:
    """Serialize labels as comma-separated `key=value` pairs sorted by key. Unlike a map, this can be a join key."""

    def format_entry(entry: Column) -> Column:
        value = entry["value"]
        return F.when(value != "", F.concat(entry["key"], F.lit("="), value))

    return F.concat_ws(
        ",", F.transform(F.sort_array(F.map_entries(labels)), format_entry)
    )


def ambiguous_labels_json() -> Column:
    """Return the row's labels as JSON if a comma or equals sign makes `label_text` ambiguous, otherwise null."""
    entries = F.sort_array(F.map_entries(present_labels()))

    def has_delimiters(keys: Column) -> Column:
        return F.concat_ws("", keys, F.map_values("labels")).rlike("[,=]")

    # The first check is cheaper and short-circuits the second for almost every row.
    is_ambiguous = has_delimiters(F.map_keys("labels")) & has_delimiters(
        F.map_keys(present_labels())
    )
    return F.when(is_ambiguous, F.to_json(F.map_from_entries(entries)))


def parse_label_text(text: ColumnOrName, labels_json: ColumnOrName) -> Column:
    """Reconstruct a label set from the outputs of `label_text` and `ambiguous_labels_json`."""
    parsed_labels = present_labels(F.str_to_map(text, F.lit(","), F.lit("=")))
    return F.when(F.isnull(labels_json), parsed_labels).otherwise(
        F.from_json(labels_json, "map<string,string>")
    )


def label_map(values: Mapping[str, Column]) -> Column:
    entries = [part for name, value in values.items() for part in (F.lit(name), value)]
    return (
        F.create_map(entries) if entries else F.create_map().cast("map<string,string>")
    )


def select_labels(names: Iterable[str]) -> Column:
    """Project the row's label set onto the given label names."""
    return label_map({name: label(name) for name in names})


def present_labels(labels: ColumnOrName = "labels") -> Column:
    """Filter out labels with null or empty values."""
    return F.map_filter(labels, lambda _, value: value != "")


def anchor_pattern(pattern: str) -> str:
    """Anchor a regular expression so it must match the entire string, including newlines."""
    return rf"(?s)\A(?:{pattern})\z"


def matches_labels(
    matchers: Matchers, get_label: Callable[[str], Column] = label
) -> Column:
    """Return whether every label named in `matchers` satisfies its matcher."""
    return all_of(
        _apply_matcher(get_label(name), matcher) for name, matcher in matchers.items()
    )


def _apply_matcher(value: Column, matcher: Matcher) -> Column:
    match matcher:
        case Not(inner_matcher):
            return ~_apply_matcher(value, inner_matcher)
        case Regex(pattern):
            return value.rlike(anchor_pattern(pattern))
        case _:
            return value == matcher
