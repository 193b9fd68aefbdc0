"""Normalization of supplier text fields. Case conversion follows the full Unicode rules."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockyard.functions.columns import ColumnOrName, to_column, first_match
from stockyard.presets.catalogue import CATEGORY_KEYWORDS, SKU_PREFIXES

type Keywords = Mapping[str, Sequence[str]]

# Unicode whitespace and the separators U+001C to U+001F. Spark's built-in `trim` only removes spaces.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_WORD_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]++"
_ALL_CAPS_WORD_PATTERN = (
    r"(?s)\A(?=..)(?=.*?\p{IsUppercase})[^\p{IsLowercase}\p{IsTitlecase}]++\z"
)

UNCATEGORISED = "other"


def strip(text: ColumnOrName) -> Column:
    return F.btrim(text, F.lit(_WHITE_SPACE))


def clean_sku(sku: ColumnOrName, prefixes: Sequence[str] = SKU_PREFIXES) -> Column:
    """Strip a SKU's system prefix, uppercase it and normalize separators to single hyphens. Return null if empty.

    Not idempotent: only one prefix is removed ('OLD-ERP-7' becomes 'ERP-7'), so clean each SKU exactly once.
    """
    unprefixed_sku = F.regexp_replace(
        strip(sku), rf"(?iu)\A(?:{_regex_alternation(prefixes)})", ""
    )
    return F.nullif(
        F.regexp_replace(F.upper(unprefixed_sku), "[-_]{2,}|_", "-"), F.lit("")
    )


def clean_name(name: ColumnOrName) -> Column:
    """Collapse whitespace and convert all-caps words to title case: 'AXIAL  fan' becomes 'Axial fan'.

    Single letters and mixed-case words are unchanged. An empty name becomes null and a whitespace-only name becomes ''.
    """
    words = F.regexp_extract_all(name, F.lit(_WORD_PATTERN), 0)
    recased = F.transform(
        words,
        lambda word: F.when(
            word.rlike(_ALL_CAPS_WORD_PATTERN), F.initcap(word)
        ).otherwise(word),
    )
    return F.when(to_column(name) != "", F.array_join(recased, " "))


def keyword_category(
    category: ColumnOrName, keywords: Keywords = CATEGORY_KEYWORDS
) -> Column:
    """Return the first standard category with a keyword that is a substring of the text, or null if none matches."""
    text = F.lower(strip(category))
    cases = (
        (text.rlike(_regex_alternation(words)), standard)
        for standard, words in keywords.items()
        if words
    )
    return first_match(cases).cast("string")


def clean_category(
    category: ColumnOrName, keywords: Keywords = CATEGORY_KEYWORDS
) -> Column:
    """Return the standard category, falling back to the lowercased supplier value, or 'other' if null or empty."""
    normalized_category = F.coalesce(
        keyword_category(category, keywords), F.lower(strip(category))
    )
    return F.when(to_column(category) != "", normalized_category).otherwise(
        UNCATEGORISED
    )


def to_compact_json(fields: Mapping[str, Column]) -> Column:
    """Serialize the fields as a compact JSON object in the given order, omitting null and empty values."""
    columns = (F.nullif(value, F.lit("")).alias(name) for name, value in fields.items())
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "true"})


def _regex_alternation(words: Sequence[str]) -> str:
    return "|".join(map(re.escape, words))
