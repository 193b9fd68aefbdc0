"""Deletes runs of lines that occurred earlier in the corpus, using built-in functions only.

Runs are found by winnowing (Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document
fingerprinting", 2003). The least line hash of every window is a fingerprint. Which line that is depends on the
window alone, so two places that share a window are certain to share its fingerprint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import all_of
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
from stockyard.llm.line_passages import (
    count_words,
    find_repeated_passages,
    split_at_passages,
    total,
)
from stockyard.llm.sketches import SimilarityConfig
from stockyard.operators.joins import join_lookup
from stockyard.session import materialize

_BLANK_CHARS = " \t\r\f\v"


def deduplicate_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    min_words: int = 50,
    spare: SimilarityConfig | None = None,
    min_texts: int = 20,
) -> DataFrame:
    """Find repeated runs of whole lines and repeated passages, both in the given texts, and delete their union.

    A line that stands in `min_texts` or more distinct texts is boilerplate. However short, it counts as a run by
    itself, and so goes everywhere but in its first place.

    `remove_repeated_runs` and `remove_repeated_passages` describe the other settings, the added counts and odd rows.
    `n_removed_words` leaves out the words of removed lines. A spared document still loses its runs.
    """
    counts = ["n_removed_lines", "n_removed_words"]
    docs = docs.drop(*counts)
    outlines = _summarize_lines(docs)
    runs = materialize(_find_duplicate_runs(outlines, min_lines, min_chars, min_texts))
    deleted = (
        outlines.join(runs.hint("shuffle_hash"), DOC_KEY)
        .select(*DOC_KEY, _word_spans().alias("spans"))
        .distinct()
    )
    cuts = runs.join(find_repeated_passages(docs, min_words, deleted), DOC_KEY, "full")

    text = F.col("doc.text")
    has_passages = F.isnotnull("starts")
    lines_cut = F.when(
        F.isnotnull("runs"), _strip_runs(text).withField("n_removed_words", F.lit(0))
    )
    cut = F.when(has_passages, _strip_runs_and_passages(text, min_words)).otherwise(
        lines_cut
    )
    if spare:
        cuts = skip_near_duplicate_edits(
            docs,
            cuts,
            F.coalesce(lines_cut["text"], text),
            F.coalesce(cut["text"], text),
            spare,
        )
    clean, marked = split_by_decisions(docs, cuts)
    return clean.withColumns(dict.fromkeys(counts, F.lit(0))).union(
        apply_edit(marked, cut, *counts)
    )


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """The documents without their repeated runs, and with the number of lines that each lost, `n_removed_lines`.

    A run is a stretch of consecutive lines with at least `min_lines` lines or `min_chars` characters, so a copied
    paragraph goes, while a short line that merely recurs stays. A run is repeated if the same lines start at an
    earlier place, in order of id and then of line, also within one document. The first occurrence of any line
    therefore survives. Lines are compared by a 64-bit hash, without the white space around them. Blank lines are
    ignored, and go only if the lines on both sides of them do.

    Every row is returned, even if nothing is left of its text, and a null text stays null. Rows that share an id
    are ordered by the hash of their text. Rows equal in id and text are one document and get the same result.
    """
    clean, marked = split_by_decisions(
        docs.drop("n_removed_lines"),
        _find_duplicate_runs(_summarize_lines(docs), min_lines, min_chars),
    )
    shortened = apply_edit(
        marked,
        F.when(F.isnotnull("runs"), _strip_runs(F.col("doc.text"))),
        "n_removed_lines",
    )
    return clean.withColumn("n_removed_lines", F.lit(0)).union(shortened)


def _summarize_lines(docs: DataFrame) -> DataFrame:
    """By `KEY`, the non-blank `lines`, each as its `hash` and its numbers of `chars` and `words`."""

    def outline(line: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
            count_words(line).alias("words"),
        )

    lines = F.array_remove(F.transform(F.split("text", "\n"), _trim_line), "")
    return materialize(
        docs.select(doc_rank(), text_hash(), F.transform(lines, outline).alias("lines"))
    )


def _find_duplicate_runs(
    outlines: DataFrame, min_lines: int, min_chars: int, min_texts: int | None = None
) -> DataFrame:
    """By `KEY`, the `runs` to delete."""
    if min_lines < 1:
        raise ValueError("A run has at least one line")
    places = outlines.select(*DOC_KEY, F.posexplode("lines.hash").alias("line", "hash"))
    recurring = materialize(places.groupBy("hash").count().filter("count > 1"))
    runs = _find_repeated_spans(
        _winnow_lines(outlines, recurring, min_lines, min_chars)
    )
    if min_texts is not None:
        runs = runs.union(_find_boilerplate_spans(places, recurring, min_texts))
    return runs.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("first", "last")).alias("runs")
    )


def _find_boilerplate_spans(
    places: DataFrame, recurring: DataFrame, min_texts: int
) -> DataFrame:
    """A span of one line for every occurrence but the first of the lines that `min_texts` distinct texts have."""
    _, likely = split_by_bitmap(
        places, recurring.filter(F.col("count") >= min_texts), "hash"
    )
    place = F.struct(*DOC_KEY, "line")
    counted = likely.groupBy("hash").agg(
        F.count_distinct("text_hash").alias("n_texts"), F.min(place).alias("earliest")
    )
    common = join_lookup(likely, counted.filter(F.col("n_texts") >= min_texts), "hash")
    return common.filter(place != F.col("earliest")).selectExpr(
        *DOC_KEY, "line AS first", "line AS last"
    )


def _trim_line(line: Column) -> Column:
    """Trimming on the right walks the whole line, so it is done only where there is something to trim."""
    is_padded = F.greatest(*(line.endswith(blank) for blank in _BLANK_CHARS))
    return F.when(is_padded, F.btrim(line, F.lit(_BLANK_CHARS))).otherwise(
        F.ltrim(line, F.lit(_BLANK_CHARS))
    )


def _winnow_lines(
    outlines: DataFrame, recurring: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """The lines that are the first minimum of some window, which is a run of at most `min_lines` lines.

    Each has those `windows`, as numbers of lines `back` and `ahead`, and the hashes `before` and `after` it,
    nearest first. With these a match is extended in place, and no document is ever joined to another.
    Lines whose `hash` is not `recurring` can match nothing, and most of them are left out.
    """
    lines, reach = F.col("lines"), min_lines - 1

    def surroundings(_: Column, number: Column) -> Column:
        return F.array(
            *(F.get(lines, number + step) for step in range(-reach, reach + 1))
        )

    def at(step: int) -> Column:
        return F.col("around")[reach + step]

    def window(back: int, ahead: int) -> Column:
        conditions = [at(-step)["hash"] > at(0)["hash"] for step in range(1, back + 1)]
        conditions += [
            at(step)["hash"] >= at(0)["hash"] for step in range(1, ahead + 1)
        ]
        if back + ahead < reach:
            conditions.append(
                sum(at(step)["chars"] for step in range(-back, ahead + 1)) >= min_chars
            )
        return F.when(
            all_of(conditions),
            F.struct(F.lit(back).alias("back"), F.lit(ahead).alias("ahead")),
        )

    windows = [
        window(back, ahead)
        for back in range(min_lines)
        for ahead in range(min_lines - back)
    ]
    each_line = outlines.select(
        *DOC_KEY, F.posexplode(F.transform(lines, surroundings)).alias("line", "around")
    )
    _, likely = split_by_bitmap(
        each_line.withColumn("hash", at(0)["hash"]), recurring, "hash"
    )
    return likely.filter(F.coalesce(*windows).isNotNull()).select(
        *DOC_KEY,
        "line",
        at(0)["hash"].alias("fingerprint"),
        F.reverse(F.slice("around.hash", 1, reach)).alias("before"),
        F.slice("around.hash", reach + 2, reach).alias("after"),
        F.array_compact(F.array(*windows)).alias("windows"),
    )


def _find_repeated_spans(fingerprints: DataFrame) -> DataFrame:
    """Overlapping spans from `first` to `last`, counted in non-blank lines, that cover exactly the repeated runs."""
    matches = _join_first_occurrence(materialize(fingerprints), "before", "after")
    extents = {
        "back": _common_prefix_length("before", "earliest.before"),
        "ahead": _common_prefix_length("after", "earliest.after"),
    }
    extended = materialize(matches.withColumns(extents).drop("earliest"))

    def reached(window: Column) -> Column:
        return (window["back"] <= F.col("back")) & (window["ahead"] <= F.col("ahead"))

    # A common line may first occur among other neighbours. The windows that the match then fails to reach may
    # still repeat each other, so they are matched again, by the fingerprint together with those neighbours.
    unreached = extended.select(
        *DOC_KEY,
        "line",
        "fingerprint",
        "before",
        "after",
        F.inline(F.filter("windows", lambda window: ~reached(window))),
    )
    whole = F.xxhash64(
        "back",
        "fingerprint",
        F.slice("before", 1, F.col("back")),
        F.slice("after", 1, F.col("ahead")),
    )
    rematched = _join_first_occurrence(
        unreached.select(*DOC_KEY, "line", "back", "ahead", whole.alias("fingerprint"))
    )

    span = [*DOC_KEY, "line - back AS first", "line + ahead AS last"]
    return (
        extended.filter(F.exists("windows", reached))
        .selectExpr(*span)
        .union(rematched.selectExpr(*span))
    )


def _join_first_occurrence(places: DataFrame, *carried: str) -> DataFrame:
    """Join each place with the `earliest` one of its fingerprint, if that is another. No further pairs are formed."""
    firsts = places.groupBy("fingerprint").agg(
        F.min(F.struct(F.struct(*DOC_KEY, "line").alias("place"), *carried)).alias(
            "earliest"
        ),
        F.count("*").alias("n"),
    )
    joined = join_lookup(places, firsts.filter("n > 1").drop("n"), "fingerprint")
    return joined.filter(F.struct(*DOC_KEY, "line") != F.col("earliest.place"))


def _common_prefix_length(hashes: str, others: str) -> Column:
    """For how many lines two lists of hashes agree from their start. A null is the edge of a document."""
    equal = F.zip_with(
        hashes, others, lambda one, other: F.coalesce(one == other, F.lit(False))
    )
    return (F.array_position(F.array_append(equal, False), False) - 1).cast("int")


def _lines_in_runs() -> Column:
    runs = F.transform("runs", lambda run: F.sequence(run["first"], run["last"]))
    return F.coalesce(F.flatten(runs), F.array().cast("array<int>"))


def _word_spans() -> Column:
    """For each unbroken stretch of an outline's `lines` that lies in `runs`, its `first` word and its `end`."""
    inside = F.sort_array(_lines_in_runs())
    following = F.transform(inside, lambda place: place + 1)

    def spans(words: Column) -> Column:
        def span(first: Column, end: Column) -> Column:
            return F.struct(
                total(F.slice(words, 1, first)).alias("first"),
                total(F.slice(words, 1, end)).alias("end"),
            )

        return F.zip_with(
            F.array_except(inside, following), F.array_except(following, inside), span
        )

    return bind(F.col("lines.words"), spans)


def _kept_line_indices(lines: Column) -> Column:
    """The positions among all `lines`, blank ones included, of those that the `runs` leave."""
    numbers = F.sequence(F.lit(0), F.size(lines) - 1)
    repeated = _lines_in_runs()
    before_repeated = F.array_intersect(
        repeated, F.transform(repeated, lambda place: place - 1)
    )

    def remaining(filled: Column) -> Column:
        between = F.transform(
            before_repeated, lambda place: F.sequence(filled[place], filled[place + 1])
        )
        return F.array_except(
            numbers,
            F.concat(
                F.transform(repeated, lambda place: filled[place]), F.flatten(between)
            ),
        )

    return bind(
        F.filter(numbers, lambda number: _trim_line(lines[number]) != ""), remaining
    )


def _strip_runs(text: Column) -> Column:
    def edit(lines: Column, kept: Column) -> Column:
        joined = F.array_join(F.transform(kept, lambda number: lines[number]), "\n")
        return F.struct(
            joined.alias("text"),
            (F.size(lines) - F.size(kept)).alias("n_removed_lines"),
        )

    return bind(
        F.split(text, "\n"),
        lambda lines: bind(_kept_line_indices(lines), lambda kept: edit(lines, kept)),
    )


def _strip_runs_and_passages(text: Column, min_words: int) -> Column:
    """What the passages leave of each kept line. Two such rests join if passages reach across both their line ends."""

    def n_breaks(part: Column) -> Column:
        return F.size(F.split(part, "\n")) - 1

    def by_line(lines: Column, parts: Column) -> Column:
        hollow = F.transform(
            parts,
            lambda part, n: F.when(n % 2 == 0, part).otherwise(
                F.repeat(end, n_breaks(part))
            ),
        )
        is_end_cut = F.flatten(
            F.transform(
                parts, lambda part, n: F.array_repeat(n % 2 == 1, n_breaks(part))
            )
        )
        rests = F.split(F.array_join(hollow, ""), "\n")
        kept = _kept_line_indices(lines)
        return F.struct(
            lines.alias("lines"),
            rests.alias("rests"),
            is_end_cut.alias("is_end_cut"),
            kept.alias("kept"),
        )

    def edit(found: Column) -> Column:
        lines, rests, is_end_cut, kept = (
            found[name] for name in ("lines", "rests", "is_end_cut", "kept")
        )

        def continued(number: Column, n: Column) -> Column:
            joins = F.when(n == 0, True).otherwise(
                is_end_cut[kept[n - 1]] & is_end_cut[number - 1]
            )
            return F.when(joins, rests[number]).otherwise(F.concat(end, rests[number]))

        def n_lost(number: Column) -> Column:
            line, rest = lines[number], rests[number]
            return F.when(line == rest, 0).otherwise(
                count_words(line) - count_words(rest)
            )

        return F.struct(
            F.array_join(F.transform(kept, continued), "").alias("text"),
            (F.size(lines) - F.size(kept)).alias("n_removed_lines"),
            total(F.transform(kept, n_lost)).alias("n_removed_words"),
        )

    end = F.lit("\n")
    split = split_at_passages(text, F.col("starts"), min_words)
    return bind(
        bind(
            F.split(text, "\n"),
            lambda lines: bind(split, lambda parts: by_line(lines, parts)),
        ),
        edit,
    )
