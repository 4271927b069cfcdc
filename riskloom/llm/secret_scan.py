"""Finding credentials in text, in built-in functions alone.

Patterns find the secrets that have a known form. Any other long token is put to two character
Markov models, one of random strings and one of ordinary identifiers, and is reported if the first
explains it much better.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.randomness import DEFAULT_SEED, random_long
from riskloom.llm.documents import bounded_sample
from riskloom.llm.spans import find_matches, let
from riskloom.llm.text import text_or_empty

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

DEFAULT_MIN_LOG_RATIO = 0.3
DEFAULT_MIN_CHARS = 16
DEFAULT_MAX_EXCERPTS = 2_000

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_STRING_PATTERN = r"[0-9a-f]{24,}"

_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
# This much of a transition's probability goes by character class alone, so that letter pairs from
# a language that the samples lack do not make a word look random.
_CLASS_SMOOTHING_WEIGHT = 0.3

_EXCERPT_CHARS = 200
_WORDS_PER_NAME = 3


@dataclass(frozen=True)
class RandomnessModel:
    """For each pair of characters, log P(second | first) in random strings less that in others."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Count the transitions in all samples, a table of `value` and `is_random`.

        Rows with a null are ignored. Unless both labels occur, the model finds nothing random.
        """
        transitions = (
            samples.select(
                "is_random", F.explode(_char_bigram_ids(F.col("value"))).alias("pair")
            )
            .dropna()
            .groupBy("is_random", "pair")
            .count()
        )
        counts = np.zeros((2, len(_ALPHABET) ** 2))
        for is_random, pair, count in transitions.collect():
            counts[int(is_random), pair] = count
        if not counts.any(axis=1).all():
            return cls(np.zeros(len(_ALPHABET) ** 2))
        return cls(_log_probabilities(counts[1]) - _log_probabilities(counts[0]))

    def score(self, token: Column) -> Column:
        """A token's log-likelihood ratio per transition; above 0 it is more likely random."""
        table = F.lit(self.log_ratios)

        def mean(pairs: Column) -> Column:
            total = F.aggregate(
                pairs, F.lit(0.0), lambda so_far, pair: so_far + table[pair]
            )
            return total / F.greatest(F.size(pairs), F.lit(1))

        return let(_char_bigram_ids(token), mean)


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = DEFAULT_MIN_LOG_RATIO,
    min_chars: int = DEFAULT_MIN_CHARS,
) -> DataFrame:
    """Per input row: `doc_id` and its `secrets`, each a `kind`, a `start` and an exclusive `end`.

    - `assign`: a password, secret, token or API key that is set to six or more characters, from its
      name to the end of its value;
    - `access`: a cloud access key id;
    - `hex`: 24 or more hexadecimal digits in lower case;
    - `random`: `min_chars` or more token characters with a letter, scoring over `min_log_ratio`.

    Each kind is looked for on its own, so spans may overlap. They count code points, and come by
    start, then by kind as listed. A null or empty text has none. Nothing is shuffled.
    """

    def is_long_assignment(value: Column) -> Column:
        return (
            F.length(F.regexp_extract(value, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_CHARS
        )

    def is_random(value: Column) -> Column:
        return value.rlike("[A-Za-z]") & (model.score(value) > min_log_ratio)

    token = f"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}{{{min_chars},}}"
    matches = {
        "assign": F.filter(
            _find_text_matches(_ASSIGNMENT_PATTERN),
            lambda match: is_long_assignment(match.value),
        ),
        "access": _find_text_matches(_ACCESS_KEY_PATTERN),
        "hex": _find_text_matches(_HEX_STRING_PATTERN),
        MODEL_KIND: F.filter(
            _find_text_matches(token), lambda match: is_random(match.value)
        ),
    }

    def sortable(kind_no: int, found: Column) -> Column:
        spans = F.transform(
            found, lambda match: F.struct(match.start, F.lit(kind_no), match.end)
        )
        return spans.cast("array<struct<start: int, kind_no: int, end: int>>")

    def named(span: Column) -> Column:
        kind = F.lit(list(matches))[span.kind_no]
        return F.struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    spans = F.sort_array(
        F.concat(*(sortable(*kind) for kind in enumerate(matches.values())))
    )
    return docs.select("doc_id", F.transform(spans, named).alias("secrets"))


def generate_training_samples(
    docs: DataFrame, max_excerpts: int = DEFAULT_MAX_EXCERPTS
) -> DataFrame:
    """Labelled samples for `RandomnessModel.fit`, where nobody has labelled any by hand.

    Words are taken from a random place in each of `max_excerpts` documents at most. Written as
    identifiers in the usual styles, they are ordinary; their digests in the usual encodings of keys
    are random.
    """
    text = text_or_empty()
    places = F.greatest(F.length(text) - _EXCERPT_CHARS, F.lit(1))
    place = (
        F.pmod(random_long("excerpt", DEFAULT_SEED, "doc_id"), places).cast("int") + 1
    )
    excerpts = docs.select(
        "doc_id", F.substring(text, place, _EXCERPT_CHARS).alias("excerpt")
    )
    found = F.regexp_extract_all(F.lower("excerpt"), F.lit("[a-z]{2,}"), 0)
    phrases = (
        bounded_sample(excerpts, max_excerpts, "excerpts", "doc_id", "excerpt")
        .repartition("excerpt")
        .select(found.alias("words"))
        .select("words", F.posexplode("words").alias("n", "word"))
        .filter(F.col("n") % _WORDS_PER_NAME == 0)
        .select(F.slice("words", F.col("n") + 1, _WORDS_PER_NAME).alias("words"))
    )
    words = F.col("words")
    capitalised = F.transform(words, lambda word: F.initcap(word))
    number = F.pmod(F.xxhash64(words), F.lit(10_000)).cast("int")
    date = F.date_add(F.lit("2000-01-01"), number)
    ordinary = [
        *(F.array_join(words, separator) for separator in ("", "_", "-", "/")),
        *(F.upper(F.array_join(words, separator)) for separator in ("", "_")),
        F.array_join(capitalised, ""),
        F.concat_ws("", words[0], capitalised, number),
        F.concat_ws(
            "_",
            F.concat(words[0], number % 100),
            words,
            F.concat(F.lit("v"), number % 9),
        ),
        F.concat_ws("-", words[0], date, words),
    ]
    digest = F.sha1(F.array_join(words, " "))
    base64 = F.base64(F.unhex(digest))
    letters_and_digits = F.translate(base64, "+/", "")
    random = [
        digest,
        F.upper(digest),
        base64,
        F.translate(F.reverse(base64), "+/", "-_"),
        F.upper(letters_and_digits),
        F.lower(letters_and_digits),
    ]
    labelled = [
        F.struct(value.alias("value"), F.lit(is_random).alias("is_random"))
        for is_random, values in ((False, ordinary), (True, random))
        for value in values
    ]
    return phrases.select(F.inline(F.array(*labelled)))


def _find_text_matches(pattern: str) -> Column:
    return find_matches(text_or_empty(), F.lit(pattern))


def _char_bigram_ids(token: Column) -> Column:
    """A number for each two neighbouring characters, skipping any outside the alphabet."""
    characters = F.regexp_extract_all(token, F.lit(_TOKEN_CHAR_PATTERN), 0)
    codes = F.transform(
        characters, lambda character: F.instr(F.lit(_ALPHABET), character) - 1
    )

    def pair_up(codes: Column) -> Column:
        following = F.slice(codes, 2, F.size(codes))
        return F.transform(following, lambda code, n: codes[n] * len(_ALPHABET) + code)

    return let(codes, pair_up)


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """log P(second | first) for each pair, smoothed towards the pair's character classes."""
    counts = counts.reshape(len(_ALPHABET), len(_ALPHABET))
    member = np.array(
        [[c in group for group in _CHARACTER_CLASSES] for c in _ALPHABET], float
    )
    class_counts = member.T @ counts @ member + 1
    class_chances = class_counts / class_counts.sum(axis=1, keepdims=True)
    by_class = member @ class_chances @ (member / member.sum(axis=0)).T
    by_character = (counts + by_class) / (counts.sum(axis=1, keepdims=True) + 1)
    return np.log(
        _CLASS_SMOOTHING_WEIGHT * by_class
        + (1 - _CLASS_SMOOTHING_WEIGHT) * by_character
    ).ravel()
