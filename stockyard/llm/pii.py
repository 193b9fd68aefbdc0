"""Replaces PII with realistic, format-preserving surrogates, using only built-in Spark functions."""

import hmac
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import first_match, lookup_literal, switch
from stockyard.llm.documents import bind
from stockyard.llm.pii_forms import (
    ALPHABETS,
    BARE_NAME_FORMS,
    SURNAME_ENDING_PATTERN,
    PII_FORMS,
    GIVEN_NAMES,
    WORD_END,
    WORD_START,
    Form,
)
from stockyard.operators.joins import join_lookup, union_by_name
from stockyard.session import materialize
from stockyard.sources.files import Staging

_ANY_PII_PATTERN = "|".join(
    "".join(pattern for _, pattern in form) for form in PII_FORMS
)
_MENTION_PATTERN = f"{WORD_START}(?:{_ANY_PII_PATTERN}){WORD_END}"

# Attempt numbers tried in each round of collision resolution. Nearly all entities need only the first attempt.
_ATTEMPT_BATCHES = [
    range(1),
    *(range(start, start + 12) for start in range(1, 120, 12)),
]
# After this many collisions a format is considered exhausted, and the surrogate grows by one character.
_ATTEMPTS_PER_WIDTH = 4


def pseudonymize_pii(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` with surrogates, and add the replacement count `n_replaced` and the sorted `kinds`.

    Detects email addresses, phone, card and social security numbers, IPv4 addresses, credentials, and names that
    have a title or a known given name. A surrogate preserves the script, case, length and punctuation of the
    original. Names keep their gender, phones their country code, and cards their network digit and checksum.
    Only a given name, or a value whose format has run out of free surrogates, may change in length.

    Across the corpus, an entity maps to one surrogate regardless of spacing or case, and two entities never share
    one. Except for given names, which are permuted among themselves, no surrogate equals a real entity in the corpus.
    If a text names a person, standalone occurrences of the given name or surname are replaced too.

    Surrogates are derived from `key` by HMAC. Key-equivalent values appear in Spark's query plans, so treat the job's
    logs as being as sensitive as the key. Texts without PII, including null ones, are unchanged. Ids are not read, and
    duplicate rows get the same result.
    """
    docs = docs.drop("n_replaced", "kinds")
    has_pii = F.coalesce(F.col("text").rlike(_MENTION_PATTERN), F.lit(False))
    pii_docs = docs.filter(has_pii).select(
        F.monotonically_increasing_id().alias("row"),
        F.struct("*").withField("text", F.lit("")).alias("doc"),
        _segment_text(F.col("text")).alias("pieces"),
    )
    pii_docs = materialize(pii_docs)
    segments = pii_docs.select(
        "row", F.posexplode("pieces").alias("place", "piece")
    ).select("row", "place", "piece.*")
    mentions = segments.filter("kind IS NOT NULL").withColumn(
        "value", _normalize_entity(F.col("kind"), F.col("text"))
    )

    surrogates = assign_surrogates(
        mentions.filter("kind != 'given_name'").select("kind", "value"), key
    )
    replaced = join_lookup(mentions, surrogates, ["kind", "value"], "left").withColumn(
        "text", _format_surrogate(key)
    )
    rebuilt = union_by_name(
        [segments.filter("kind IS NULL"), replaced.select(segments.columns)]
    ).groupBy("row")
    rebuilt = rebuilt.agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("place", "text")))["text"], ""
        ).alias("text"),
        F.count("kind").alias("n_replaced"),
        F.sort_array(F.collect_set("kind")).alias("kinds"),
    )
    changed = pii_docs.join(rebuilt, "row").withColumn(
        "doc", F.col("doc").withField("text", F.col("text"))
    )
    unchanged = docs.filter(~has_pii).selectExpr(
        "*", "bigint(0) AS n_replaced", "array() AS kinds"
    )
    return unchanged.union(changed.select("doc.*", "n_replaced", "kinds"))


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each (`kind`, `value`) a `surrogate` that collides with no real value or other surrogate of its kind.

    Candidates equal to a real value or an assigned surrogate are rejected. Other collisions go to the earlier attempt,
    then the smaller value. Unassigned entities are retried, so the result depends only on the set of entities.
    """
    with Staging(entities.sparkSession) as staging:
        pending = staging.keep(entities.distinct())
        reserved = [pending.toDF("kind", "surrogate")]
        assigned = []
        for attempts in _ATTEMPT_BATCHES:
            candidates = pending.withColumn("attempt", F.explode(F.lit(list(attempts))))
            candidates = candidates.select(
                "kind",
                _generate_surrogate(key).alias("surrogate"),
                F.struct("attempt", "value").alias("claim"),
            )
            by_surrogate = union_by_name([candidates, *reserved]).groupBy(
                "kind", "surrogate"
            )
            accepted = by_surrogate.agg(
                F.min("claim").alias("claim"),
                F.every(F.isnotnull("claim")).alias("free"),
            ).filter("free")
            selected = accepted.groupBy("kind", "claim.value").agg(
                F.min_by("surrogate", "claim.attempt").alias("surrogate")
            )
            assigned.append(staging.keep(selected))
            reserved.append(assigned[-1].drop("value"))
            pending = staging.keep(
                pending.join(assigned[-1], ["kind", "value"], "left_anti")
            )
            if pending.isEmpty():
                return materialize(union_by_name(assigned))
        raise RuntimeError(
            f"No free surrogates are left for entities of kind {pending.first().kind}"
        )


def _segment_text(text: Column) -> Column:
    """Split the text into an array of (`kind`, `text`) segments, with a null kind for those left unchanged."""
    parts = F.flatten(
        F.transform(
            F.regexp_extract_all(text, F.lit(_MENTION_PATTERN), 0),
            lambda mention: _parse_mention(mention, PII_FORMS),
        )
    )
    name_patterns = F.transform(
        F.filter(parts, lambda part: part["kind"].isin("given_name", "surname")),
        lambda name: F.concat(
            name["text"],
            F.when(name["kind"] == "surname", SURNAME_ENDING_PATTERN).otherwise(""),
        ),
    )
    alternatives = F.concat_ws(
        "|",
        F.lit(_ANY_PII_PATTERN),
        F.sort_array(F.array_distinct(name_patterns), asc=False),
    )

    def split_segments(pattern: Column) -> Column:
        def build_segments(gap: Column, mention: Column) -> Column:
            return F.concat(
                F.array(_make_segment(None, gap)),
                _parse_mention(mention, PII_FORMS + BARE_NAME_FORMS),
            )

        return F.flatten(
            F.zip_with(
                F.split(text, pattern),
                F.regexp_extract_all(text, pattern, 0),
                build_segments,
            )
        )

    return bind(
        F.concat(F.lit(f"{WORD_START}(?:"), alternatives, F.lit(f"){WORD_END}")),
        split_segments,
    )


def _make_segment(kind: str | None, text: Column) -> Column:
    return F.struct(F.lit(kind).cast("string").alias("kind"), text.alias("text"))


def _parse_mention(mention: Column, forms: list[Form]) -> Column:
    """Parse a mention into segments using the first matching form."""
    cases = []
    for form in forms:
        full_pattern = "^" + "".join(f"({pattern})" for _, pattern in form) + "$"
        segments = [
            _make_segment(kind, F.regexp_extract(mention, full_pattern, group))
            for group, (kind, _) in enumerate(form, 1)
        ]
        cases.append((mention.rlike(full_pattern), F.array(*segments)))
    return first_match(cases, F.array(_make_segment(None, mention)))


def _normalize_entity(kind: Column, text: Column) -> Column:
    """Return the entity's canonical value: lowercase letters and digits only, or the original text for an IP."""
    return F.when(kind == "ip", text).otherwise(
        F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]", "")
    )


def _split_chars(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def _hmac(key: bytes, message: Column) -> Column:
    padded_key = (sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _generate_surrogate(key: bytes) -> Column:
    """Generate the candidate surrogate for the row's entity and `attempt`."""
    value = F.col("value")
    extra_length = (F.col("attempt") / _ATTEMPTS_PER_WIDTH).cast("int")
    is_hex = (F.col("kind") == "secret") & value.rlike("^[0-9a-f]+$")

    def generate_from_seed(seed: Column) -> Column:
        def random_int(bound: Column, index: Column) -> Column:
            return F.pmod(F.xxhash64(seed, index), bound).cast("int")

        def replace_char(char: Column, index: Column) -> Column:
            cases = [
                (is_hex & (char >= "a"), "abcdef"),
                *(
                    (char.rlike(pattern), alphabet)
                    for pattern, alphabet in ALPHABETS.items()
                ),
            ]
            return bind(
                first_match(cases, char),
                lambda alphabet: F.substring(
                    alphabet, random_int(F.length(alphabet), index) + 1, 1
                ),
            )

        def replace_octet(octet: Column, index: Column) -> Column:
            n_digits = F.when(extra_length == 0, F.length(octet))
            min_value = switch(n_digits, {2: 10, 3: 100}, 0)
            n_values = switch(n_digits, {1: 10, 2: 90, 3: 156}, 256)
            return (min_value + random_int(n_values, index)).cast("string")

        padded = F.concat(value, F.repeat(F.right(value, F.lit(1)), extra_length))
        substituted = F.array_join(F.transform(_split_chars(padded), replace_char), "")
        ip_address = F.array_join(
            F.transform(F.split(value, r"\."), replace_octet), "."
        )
        return switch(
            "kind",
            {
                "ip": ip_address,
                "card": bind(
                    substituted, lambda digits: _to_card_number(digits, value)
                ),
            },
            substituted,
        )

    return bind(
        _hmac(key, F.concat_ws("/", "kind", "value", "attempt")), generate_from_seed
    )


def _to_card_number(digits: Column, original: Column) -> Column:
    """Return `digits` with the original's first digit and a check digit that preserves its Luhn checksum."""

    def luhn_checksum(number: Column) -> Column:
        weighted = F.transform(
            _split_chars(F.reverse(number)),
            lambda digit, index: digit.cast("int") * (1 + index % 2),
        )
        return F.aggregate(
            weighted, F.lit(0), lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n)
        )

    payload = F.concat(
        F.left(original, F.lit(1)), F.substring(digits, 2, F.length(digits) - 2)
    )
    return F.concat(
        payload,
        F.pmod(
            luhn_checksum(original) - luhn_checksum(F.concat(payload, F.lit("0"))),
            F.lit(10),
        ).cast("string"),
    )


def _format_surrogate(key: bytes) -> Column:
    """Format the row's `surrogate` with the case and punctuation of the original mention in `text`."""
    surrogate = F.col("surrogate")

    def append_char(acc: Column, old_char: Column) -> Column:
        new_char = F.substring(surrogate, acc["used"] + 1, 1)
        is_alnum = old_char.rlike(r"[\p{L}\p{N}]")
        char = (
            F.when(~is_alnum, old_char)
            .when(old_char != F.lower(old_char), F.upper(new_char))
            .otherwise(new_char)
        )
        n_used = acc["used"] + is_alnum.cast("int")
        return F.struct(F.concat(acc["text"], char).alias("text"), n_used.alias("used"))

    formatted = F.aggregate(
        _split_chars(F.col("text")),
        F.struct(F.lit("").alias("text"), F.lit(0).alias("used")),
        append_char,
        lambda acc: F.concat(acc["text"], F.substr(surrogate, acc["used"] + 1)),
    )
    return switch(
        "kind",
        {
            "ip": surrogate,
            "given_name": lookup_literal(
                "text", _build_given_name_mapping(key), "string"
            ),
        },
        formatted,
    )


def _build_given_name_mapping(key: bytes) -> dict[str, str]:
    """Map each given name to the next one of the same script and gender in HMAC order, which avoids collisions."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names.split(), key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        mapping |= dict(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return mapping
