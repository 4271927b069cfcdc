"""PII pseudonymization with realistic surrogates, using only built-in Spark functions.

Each distinct entity in the corpus is assigned one surrogate of the same kind, derived from a secret
with HMAC. A candidate is rejected and regenerated if it collides with a real entity in the corpus
or with another entity's surrogate. The mapping is therefore consistent across documents and
one-to-one, and never replaces one person's data with another's.
"""

import hashlib
import string
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm import entities
from riskloom.llm.documents import doc_key
from riskloom.llm.names import SCRIPTS, Script
from riskloom.llm.skew import salted_shuffle_join
from riskloom.llm.spans import find_matches, let, replace_matches
from riskloom.llm.text import text_or_empty
from riskloom.runtime import materialize

_ENTITY_KEYS = ["kind", "entity"]
_REPLACED_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

# After this many collisions, assume the format is short of unused values and widen it by one step.
_ATTEMPTS_PER_WIDTH = 3
_MAX_ATTEMPTS = 60

# Each character of an email address is replaced from the first alphabet whose pattern it matches.
_ALPHABETS = {
    r"\p{N}": string.digits,
    **{f"[{script.vowels}]": script.vowels for script in SCRIPTS},
    **{rf"\p{{Is{script.name}}}": script.consonants for script in SCRIPTS},
    r"\p{IsHan}": "山川田中林木本大小石井原村松竹花",
    r"\p{L}": string.ascii_lowercase,
}


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Replace the PII in `text` with surrogates and list the affected spans in `replaced`.

    `replaced` holds each mention's `kind`, `start` and exclusive `end`, as code point offsets into
    the original text. It overwrites any existing column of that name. Surrogates preserve the
    gender and script of names, the separators and country code of numbers, the case and top-level
    domain of emails, and the validity of card numbers. A longer format is used only when the
    original has too few unused values for all its entities.

    Texts without PII, including null and empty ones, are returned unchanged and are never shuffled.
    Duplicate rows are rewritten identically. The secret is exposed in Spark's query plans, so
    protect the event logs as carefully as the secret itself.
    """
    wrapped_df = docs.select(F.struct("*").alias("document"), "doc_id", "text")
    has_mention = text_or_empty().rlike(entities.BASE_MENTION_PATTERN)
    doc_pattern = entities.build_mention_pattern(F.col("text")).alias("pattern")
    matched_df = materialize(
        wrapped_df.filter(has_mention).select(
            doc_key(), "doc_id", "document", doc_pattern
        )
    )
    text = F.col("document.text")
    pattern = F.col("pattern")
    mentions = materialize(
        matched_df.select("doc_key", F.inline(find_matches(text, pattern)))
        .distinct()
        .withColumn("kind", entities.classify_mention(F.col("value")))
        .withColumn("entity", entities.normalize_mention(F.col("kind"), F.col("value")))
    )
    surrogates = assign_surrogates(mentions.select(*_ENTITY_KEYS).dropna(), secret)
    replacement = F.coalesce(
        _apply_mention_format(F.col("value"), F.col("kind"), F.col("surrogate")),
        "value",
    )
    edit = F.struct("start", "end", "kind", replacement.alias("written"))
    edits = (
        salted_shuffle_join(mentions, surrogates, _ENTITY_KEYS, "left")
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_list(edit)).alias("edits"))
    )
    replaced_spans = F.transform(
        F.filter("edits", lambda edit: edit.kind.isNotNull()),
        lambda edit: F.struct(edit.kind, edit.start, edit.end),
    )
    new_text = replace_matches(text, pattern, F.col("edits.written"))
    rewritten_df = salted_shuffle_join(matched_df, edits, ["doc_key"]).select(
        F.col("document").withField("text", new_text),
        replaced_spans.cast(_REPLACED_SPANS_TYPE),
    )
    unchanged_df = wrapped_df.filter(~has_mention).select(
        "document", F.array().cast(_REPLACED_SPANS_TYPE)
    )
    combined_df = unchanged_df.union(rewritten_df).toDF("document", "replaced")
    document = F.col("document").withField("replaced", F.col("replaced"))
    return combined_df.select(document.alias("document")).select("document.*")


def assign_surrogates(entities_df: DataFrame, secret: str) -> DataFrame:
    """Assign each distinct (`kind`, `entity`) a unique `surrogate` that is not an input entity.

    If several entities generate the same candidate in one attempt, it is assigned to the first in
    code point order.
    """
    originals = pending = materialize(entities_df.select(*_ENTITY_KEYS).distinct())
    reserved_dfs = [originals.toDF("kind", "surrogate")]
    assigned_dfs = []
    for attempt in range(_MAX_ATTEMPTS):
        seed = _hmac(secret, F.concat_ws("/", "kind", F.lit(attempt), "entity"))
        accepted_df = materialize(
            pending.withColumn(
                "surrogate", _generate_candidate(seed, attempt // _ATTEMPTS_PER_WIDTH)
            )
            .join(
                reduce(DataFrame.union, reserved_dfs),
                ["kind", "surrogate"],
                "left_anti",
            )
            .groupBy("kind", "surrogate")
            .agg(F.min("entity").alias("entity"))
        )
        assigned_dfs.append(accepted_df)
        reserved_dfs.append(accepted_df.select("kind", "surrogate"))
        pending = materialize(pending.join(accepted_df, _ENTITY_KEYS, "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned_dfs)
    raise RuntimeError(
        f"the corpus leaves no free surrogates of the kind {pending.first().kind}"
    )


def _hmac(secret: str, message: Column) -> Column:
    """Compute a hex-encoded HMAC-SHA256, keyed with the SHA-256 digest of the secret."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, digest), 256)


def _generate_candidate(seed: Column, extra_width: int) -> Column:
    """Generate a candidate surrogate for the row's `kind` and `entity`.

    Increasing `extra_width` expands the space of possible values.
    """
    kind, entity = F.col("kind"), F.col("entity")
    return let(
        seed,
        lambda seed: F.when(kind == "email", _generate_email(entity, seed, extra_width))
        .when(kind == "ipv4", _generate_ipv4(entity, seed, extra_width))
        .when(kind == "card", _generate_card_number(entity, seed))
        .when(
            kind.isin("ssn", "phone"),
            _random_digits(F.length(entity) + extra_width, seed),
        )
        .otherwise(_generate_person_name(kind, entity, seed, extra_width)),
    )


def _choose_option(options: Column, seed: Column, position: Column | int) -> Column:
    return options[F.pmod(F.xxhash64(seed, F.lit(position)), F.size(options))]


def _string_array(values: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(values)), " ")


def _random_digits(length: Column, seed: Column) -> Column:
    positions = F.sequence(F.lit(1), length)
    return F.array_join(
        F.transform(
            positions, lambda i: _choose_option(_string_array(string.digits), seed, i)
        ),
        "",
    )


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a Luhn-valid card number, preserving the first digit (the card network)."""
    payload = F.concat(
        F.substring(number, 1, 1), _random_digits(F.length(number) - 2, seed)
    )

    def append_check_digit(digits: Column) -> Column:
        return F.concat(
            digits, F.pmod(-entities.luhn_sum(F.concat(digits, F.lit("0"))), F.lit(10))
        )

    return let(payload, append_check_digit)


def _generate_ipv4(address: Column, seed: Column, extra_width: int) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count when `extra_width` is 0."""

    def generate_octet(octet: Column, position: Column) -> Column:
        low = (
            F.lit(0)
            if extra_width
            else F.element_at(F.lit([1, 10, 100]), F.length(octet))
        )
        high = (
            F.lit(256)
            if extra_width
            else F.element_at(F.lit([10, 100, 255]), F.length(octet))
        )
        return (low + F.pmod(F.xxhash64(seed, position), high - low)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), generate_octet), ".")


def _generate_email(address: Column, seed: Column, extra_width: int) -> Column:
    """Replace each letter and digit before the top-level domain with one of the same class."""

    def replace_char(char: Column, position: Column) -> Column:
        branches = [
            F.when(char.rlike(pattern), _string_array(chars))
            for pattern, chars in _ALPHABETS.items()
        ]
        replacement = let(
            F.coalesce(*branches),
            lambda alphabet: _choose_option(alphabet, seed, position),
        )
        return F.coalesce(replacement, char)

    body = F.concat(
        F.lit("x" * extra_width), F.regexp_replace(address, r"\.[^.]*$", "")
    )
    new_chars = F.transform(entities.split_characters(body), replace_char)
    return F.concat_ws(
        ".", F.array_join(new_chars, ""), F.substring_index(address, ".", -1)
    )


def _generate_person_name(
    kind: Column, name: Column, seed: Column, extra_width: int
) -> Column:
    """Pick a given name from a list, or build a family name from syllables.

    Several given names are joined with hyphens once the list runs short of unused values.
    """

    def select_by_script(get_value: Callable[[Script], Column]) -> Column:
        branches = [
            F.when(name.rlike(rf"^\p{{Is{s.name}}}"), get_value(s)) for s in SCRIPTS
        ]
        return F.coalesce(*branches, get_value(SCRIPTS[0]))

    gender = entities.gender_index(kind, name)
    given_names = F.split(
        select_by_script(lambda script: F.lit(list(script.stand_ins)))[gender], " "
    )
    parts = F.transform(
        F.lit(list(range(1 + extra_width))),
        lambda i: _choose_option(given_names, seed, i),
    )

    letters = select_by_script(
        lambda script: F.array(
            _string_array(script.consonants), _string_array(script.vowels)
        )
    )
    positions = F.lit(list(range(2 * (3 + extra_width))))
    stem = F.transform(positions, lambda i: _choose_option(letters[i % 2], seed, i))
    suffix = select_by_script(lambda script: _string_array(script.family_endings))[
        gender
    ]
    family_name = F.initcap(F.concat_ws("", stem, suffix))
    return F.when(kind == "given_name", F.array_join(parts, "-")).otherwise(family_name)


def _apply_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format a surrogate to match the mention's case, or its separators and country code."""
    surrogate_chars = entities.split_characters(surrogate)
    cased_chars = F.zip_with(
        entities.split_characters(mention),
        surrogate_chars,
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    national_number = F.regexp_replace(mention, entities.COUNTRY_CODE_PATTERN, "")
    country_code = F.regexp_extract(mention, entities.COUNTRY_CODE_PATTERN, 0)
    number = F.concat(
        country_code, replace_matches(national_number, F.lit(r"\d"), surrogate_chars)
    )
    return (
        F.when(kind == "email", F.array_join(cased_chars, ""))
        .when(kind.isin("card", "ssn", "phone"), number)
        .otherwise(surrogate)
    )
