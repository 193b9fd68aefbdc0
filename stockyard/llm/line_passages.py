"""The second pass of line dedup: repeats that begin or end inside a line, where line hashes cannot see them.

The same winnowing runs over words, again with built-in functions only. About one word in sixteen starts a
fingerprint, and only around the fingerprints that several documents share are the texts compared in full.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import any_of
from stockyard.llm.bitmaps import split_by_bitmap
from stockyard.llm.documents import (
    DOC_KEY,
    bind,
    doc_rank,
    split_by_decisions,
    text_hash,
    apply_edit,
)
from stockyard.llm.line_copies import skip_near_duplicate_edits
from stockyard.llm.sketches import SimilarityConfig
from stockyard.operators.joins import join_lookup
from stockyard.session import materialize
from stockyard.sources.files import Staging

# A window's fingerprint starts at the least of its first so many words. The fewer they are, the more fingerprints
# there are; but each covers more words, and so is less often shared by chance.
_WINNOWING_WINDOW_SIZE = 31
# Texts are winnowed so many windows at a time, so that the size of a row does not grow with its text.
_SECTION_SIZE = 1024
# For up to so many places in a text, counting the spaces before each is faster than taking the text apart.
_SMALL_BOUNDS_THRESHOLD = 16


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, spare: SimilarityConfig | None = None
) -> DataFrame:
    """The documents without their repeated passages, and with the number of words that each lost, `n_removed_words`.

    A word goes if it lies in a window of `min_words` consecutive words that a document with a smaller id also has.
    Words are separated by any ASCII white space, and windows are compared by a 64-bit hash of their words. The white
    space before and after a passage stays.

    Cutting a near copy leaves scraps that no longer resemble the original. Where a later step drops near copies
    whole, give its rule as `spare`: a document then stays uncut if an exact comparison with the earlier document that
    most of its windows come from shows that the step will drop it. All other documents are cut as without `spare`.

    Every row is returned, and a null text stays null. Rows that share an id, or lack one, do not cut each other.
    """
    docs, cuts, text = (
        docs.drop("n_removed_words"),
        find_repeated_passages(docs, min_words),
        F.col("doc.text"),
    )
    cut = F.when(
        F.isnotnull("starts"), _strip_passages(text, F.col("starts"), min_words)
    )
    if spare:
        cuts = skip_near_duplicate_edits(
            docs, cuts, text, F.coalesce(cut["text"], text), spare
        )
    clean, marked = split_by_decisions(docs, cuts)
    return clean.withColumn("n_removed_words", F.lit(0)).union(
        apply_edit(marked, cut, "n_removed_words")
    )


def find_repeated_passages(
    docs: DataFrame, min_words: int, deleted: DataFrame | None = None
) -> DataFrame:
    """By `KEY`, the ascending `starts` of the repeated windows, and the `source` that first had the most of them.

    `deleted` lists by `KEY` the `spans` of words, from `first` until `end`, that go anyway. Windows inside a span may
    be left out of the result, but still count as earlier occurrences.
    """
    if min_words < 1:
        raise ValueError("A passage has at least one word")
    with Staging(docs.sparkSession) as staging:
        shared = _with_source_id(staging.keep(_winnow_words(docs, min_words)))
        if deleted is not None:
            shared = _select_candidates(staging.keep(shared), deleted, min_words)
        matches = shared.groupBy(*DOC_KEY).agg(
            F.collect_set(F.struct("first", "last")).alias("matches")
        )
        _, suspects = split_by_decisions(docs.select("doc_id", "text"), matches)

        repeated = _with_source_id(
            staging.keep(_extend_matches(suspects, min_words))
        ).filter("source < rank")
        by_source = repeated.groupBy(*DOC_KEY, "source").agg(
            F.collect_set("start").alias("taken")
        )
        starts = F.sort_array(F.flatten(F.collect_list("taken")))
        source = F.max_by("source", F.struct(F.size("taken"), -F.col("source")))
        return materialize(
            by_source.groupBy(*DOC_KEY).agg(
                starts.alias("starts"), source.alias("source")
            )
        )


def _normalize_whitespace(text: Column) -> Column:
    """The text with one space in place of each white space character."""
    has_rare_blanks = any_of(text.contains(blank) for blank in "\t\v\f\r")
    in_one_line = F.replace(text, F.lit("\n"), F.lit(" "))
    return F.when(has_rare_blanks, F.regexp_replace(text, r"[\t-\r]", " ")).otherwise(
        in_one_line
    )


def _split_words(text: str) -> Column:
    """Splitting at one plain character spares the regular expression engine a match for every word."""
    return F.array_remove(F.split(_normalize_whitespace(F.col(text)), " "), "").alias(
        "words"
    )


def _winnow_words(docs: DataFrame, min_words: int) -> DataFrame:
    """One row for each word that is the first minimum of some windows, which start from word `first` to `last`.

    Each word becomes a row, not the argument of a lambda, because only rows run through generated code. Those that
    are no minimum are dropped at once, most of them after a few comparisons.
    """
    reach = min(_WINNOWING_WINDOW_SIZE, min_words) - 1
    at = F.col("at")

    def lead(side: int, is_beaten_by: Callable[[Column], Column]) -> Column:
        """How many words on one side come before one that beats this word."""
        count = F.when(F.lit(False), 0)
        for n in range(reach):
            count = count.when(is_beaten_by(F.get("words", at + side * (n + 1))), n)
        # Exploding puts the comparisons into a method of their own, which is short enough for the JVM to compile.
        return F.explode(F.array(count.otherwise(reach)))

    each_word = _split_into_sections(docs, min_words).select(
        "*", F.posexplode_outer("words").alias("at", "word")
    )
    ranked = each_word.withColumn(
        "back", lead(-1, lambda other: other <= F.col("word"))
    )
    ranked = ranked.withColumn("ahead", lead(1, lambda other: other < F.col("word")))
    first = F.greatest(at - F.col("back"), F.lit(0))
    last = F.least(at + F.col("ahead") - reach, F.size("words") - min_words)
    return ranked.filter(first <= last).select(
        *DOC_KEY,
        (F.col("offset") + first).alias("first"),
        (F.col("offset") + last).alias("last"),
        F.xxhash64(F.slice("words", at + 1, min_words - reach)).alias("fingerprint"),
    )


def _split_into_sections(docs: DataFrame, min_words: int) -> DataFrame:
    """Overlapping stretches of `words`, from word `offset` on, such that each window lies in exactly one."""
    n_words = F.size("words")
    offsets = F.when(
        n_words >= min_words,
        F.sequence(F.lit(0), n_words - min_words, F.lit(_SECTION_SIZE)),
    )
    sections = docs.select(doc_rank(), text_hash(), _split_words("text")).withColumn(
        "offset", F.explode(offsets)
    )
    words = F.slice(
        "words",
        F.col("offset") + 1,
        F.least(n_words - F.col("offset"), F.lit(_SECTION_SIZE + min_words - 1)),
    )
    return sections.withColumn("words", words)


def _with_source_id(places: DataFrame) -> DataFrame:
    """The places whose `fingerprint` occurs under several ids, with the least of them as `source`."""
    ids = places.groupBy("fingerprint").agg(
        F.min("rank").alias("source"), F.max("rank").alias("latest")
    )
    sources = materialize(ids.filter("source < latest").drop("latest"))
    _, likely = split_by_bitmap(places, sources, "fingerprint")
    return likely.join(sources.hint("shuffle_hash"), "fingerprint")


def _select_candidates(
    shared: DataFrame, deleted: DataFrame, min_words: int
) -> DataFrame:
    """The places whose windows could delete further words, and the earlier places that they must be compared with."""

    def covers(span: Column) -> Column:
        return (span["first"] <= F.col("first")) & (
            F.col("last") + min_words <= span["end"]
        )

    later = shared.filter("source < rank").join(
        deleted.hint("shuffle_hash"), DOC_KEY, "left"
    )
    exposed = later.filter(F.isnull("spans") | ~F.exists("spans", covers))
    latest = exposed.groupBy("fingerprint").agg(F.max("rank").alias("latest"))
    return join_lookup(shared, latest, "fingerprint").filter("rank <= latest")


def _extend_matches(suspects: DataFrame, min_words: int) -> DataFrame:
    """Extend each match both ways, to every window that chose it. The `fingerprint` now covers the whole window."""
    worded = suspects.filter("matches IS NOT NULL").select(
        *DOC_KEY, "matches", _split_words("doc.text")
    )
    windows = worded.select("*", F.inline("matches")).withColumn(
        "start", F.explode(F.sequence("first", "last"))
    )
    whole = F.xxhash64(F.slice("words", F.col("start") + 1, min_words))
    return windows.select(*DOC_KEY, "start", whole.alias("fingerprint"))


def split_at_passages(text: Column, starts: Column, min_words: int) -> Column:
    """The whole text in parts, of which those at odd positions are the passages that the windows form."""

    def is_far_from(step: int):
        return lambda start, n: F.coalesce(
            F.abs(F.get(starts, n + step) - start) >= min_words, F.lit(True)
        )

    # With a space in front, the pieces alternate: piece 2n is white space and piece 2n + 1 is word n.
    cut_from = F.transform(
        F.filter(starts, is_far_from(-1)), lambda start: 2 * start + 1
    )
    cut_until = F.transform(
        F.filter(starts, is_far_from(1)), lambda start: 2 * (start + min_words)
    )

    def between(
        bounds: Column, end: Column, part: Callable[[Column, Column], Column]
    ) -> Column:
        return F.zip_with(F.array_prepend(bounds, 0), F.array_append(bounds, end), part)

    def by_pieces(bounds: Column, pieces: Column) -> Column:
        def part(first: Column, end: Column) -> Column:
            joined = F.array_join(F.slice(pieces, first + 1, end - first), "")
            return F.when(first == 0, F.substr(joined, F.lit(2))).otherwise(joined)

        return between(bounds, F.size(pieces), part)

    def by_offsets(bounds: Column, spaced: Column) -> Column:
        def offset(bound: Column) -> Column:
            before = F.call_function(
                "substring_index", spaced, F.lit(" "), F.shiftright(bound, 1) + 1
            )
            return F.octet_length(before) - 1 + bound % 2

        def part(first: Column, end: Column) -> Column:
            return F.substring(text.cast("binary"), first + 1, end - first).cast(
                "string"
            )

        return bind(
            F.transform(bounds, offset),
            lambda offsets: between(offsets, F.octet_length(text), part),
        )

    def parts(bounds: Column, spaced: Column) -> Column:
        pieces = F.regexp_extract_all(padded, F.lit(r"\s+|\S+"), 0)
        is_plain = (F.size(bounds) <= _SMALL_BOUNDS_THRESHOLD) & ~spaced.contains("  ")
        in_general = bind(pieces, lambda found: by_pieces(bounds, found))
        return F.when(is_plain, by_offsets(bounds, spaced)).otherwise(in_general)

    padded = F.concat(F.lit(" "), text)
    ordered = F.sort_array(F.concat(cut_from, cut_until))
    return bind(
        ordered,
        lambda bounds: bind(
            _normalize_whitespace(padded), lambda spaced: parts(bounds, spaced)
        ),
    )


def count_words(text: Column) -> Column:
    """Where single spaces separate the words, counting those is much faster than a regular expression."""
    trimmed = F.trim(text)
    n_spaces = F.octet_length(trimmed) - F.octet_length(F.replace(trimmed, F.lit(" ")))
    is_irregular = any_of(text.contains(gap) for gap in ("  ", *"\t\n\v\f\r")) | (
        trimmed == ""
    )
    return F.when(is_irregular, F.regexp_count(text, F.lit(r"\S+"))).otherwise(
        n_spaces + 1
    )


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda so_far, number: so_far + number)


def _strip_passages(text: Column, starts: Column, min_words: int) -> Column:
    def edit(parts: Column) -> Column:
        kept = F.array_join(F.filter(parts, lambda _, n: n % 2 == 0), "")
        n_words = total(
            F.transform(F.filter(parts, lambda _, n: n % 2 == 1), count_words)
        )
        return F.struct(kept.alias("text"), n_words.alias("n_removed_words"))

    return bind(split_at_passages(text, starts, min_words), edit)
