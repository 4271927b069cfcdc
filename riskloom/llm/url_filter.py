"""URL classification using hand-written site rules, with mined association rules as a fallback.

FP-growth finds frequent itemsets of tokens in blocked URLs. Itemsets with enough support and
confidence become rules (Liu, Hsu and Ma, 1998). An inverted index keys each rule by its rarest
token, so each URL is checked against only a few candidate rules.

FP-growth enumerates all 2 ** n subsets of a frequent itemset of n tokens. Long URLs are therefore
mined with a level-wise search, which prunes itemsets that cannot lead to a new rule.
"""

import itertools
import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.text import lower_ascii
from riskloom.operators.joins import Lookup
from riskloom.runtime import materialize, get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, pharmacy spam, adult content or advertising.
SPAM_WORDS = (
    *("bets", "betting", "casino", "jackpot", "poker", "slots"),
    *("cialis", "pills", "viagra"),
    *("adult", "escort", "porn", "xxx"),
    *("ads", "adserver", "malware", "phishing", "spam", "warez"),
)

DEFAULT_MIN_SUPPORT = 0.001
DEFAULT_MIN_COUNT = 3
DEFAULT_MIN_CONFIDENCE = 0.95

# Baskets with more tokens than this use the level-wise search. Both methods yield the same rules.
_FP_GROWTH_TOKENS = 10


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the `path` prefix."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the host between the first `://` and the path, query or fragment (empty if none)."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path between the host and the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct words, prefixed by URL component, sorted and space-separated."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), "://[^?#]*([^#]*)", 1)

    def tokenize(part: str, text: Column) -> Column:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    parts = (
        tokenize("host", url_host(url)),
        tokenize("path", url_path(url)),
        tokenize("query", query),
    )
    return F.array_join(F.array_sort(F.array_distinct(F.concat(*parts))), " ")


def label_by_host_words(
    pages: DataFrame, keywords: Collection[str] = SPAM_WORDS
) -> DataFrame:
    """Generate weak labels for unlabelled URLs: `is_blocked` is true if the host has a keyword.

    Rules mined from these labels generalize beyond the keywords to tokens that co-occur with them.
    """
    blocked_tokens = F.lit([f"host:{word}" for word in keywords])
    is_blocked = F.arrays_overlap(
        F.split(url_tokens(F.col("url")), " "), blocked_tokens
    )
    return pages.select("url", is_blocked.alias("is_blocked"))


@dataclass(frozen=True)
class AssociationRules:
    """Itemsets that predict a blocked URL: `rule`, `support`, `confidence` and rarest `token`."""

    table: DataFrame

    @classmethod
    def mine(
        cls,
        labels: DataFrame,
        min_support: float = DEFAULT_MIN_SUPPORT,
        min_count: int = DEFAULT_MIN_COUNT,
        min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    ) -> "AssociationRules":
        """Mine rules from a DataFrame of `url` and `is_blocked`, ignoring rows with nulls.

        A rule must match at least a `min_support` fraction of the blocked URLs, and no fewer than
        `min_count`. At least a `min_confidence` fraction of the URLs it matches must be blocked.
        Supersets of another rule are dropped as redundant. The search is exhaustive, using every
        label and every token of each URL.
        """
        baskets = materialize(
            labels.select("url", "is_blocked")
            .dropna()
            .groupBy(url_tokens(F.col("url")).alias("tokens"))
            .agg(
                F.count_if("is_blocked").alias("support"), F.count("*").alias("n_urls")
            )
        )
        n_blocked, n_urls = (
            total or 0 for total in baskets.agg(*_count_aggregates()).first()
        )
        min_support_count = math.ceil(max(min_count, min_support * n_blocked, 1))
        is_frequent = F.col("support") >= min_support_count
        is_confident = _confidence() >= min_confidence
        # A 128-bit digest of the set of baskets that contain a token.
        cover_hash = F.struct(
            *(F.bit_xor(F.xxhash64(F.lit(seed), "tokens")) for seed in range(2))
        )
        frequent_tokens = Lookup.computed(
            _explode_tokens(baskets, "tokens")
            .groupBy("token")
            .agg(*_count_aggregates(), cover_hash.alias("cover"))
            .filter(is_frequent),
            ["token"],
        )
        # Multi-token rules never need a token that is a rule by itself or is in every allowed URL.
        # Tokens that always co-occur are equivalent, so mine one representative per group.
        token_groups = materialize(
            frequent_tokens.table.filter(
                ~is_confident & (_allowed_count() < n_urls - n_blocked)
            )
            .groupBy("support", "n_urls", "cover")
            .agg(F.min("token").alias("token"), F.collect_list("token").alias("twins"))
            .select("token", "twins")
        )
        projected_baskets = materialize(
            _project_baskets(baskets, token_groups.select("token"))
        )
        candidates = reduce(
            DataFrame.union,
            _mine_long_baskets(projected_baskets, is_frequent, is_confident),
            _mine_short_baskets(projected_baskets, min_support_count),
        )
        confident_rules = materialize(
            _match_rules(
                projected_baskets, _build_rule_index(candidates, frequent_tokens)
            )
            .groupBy("rule", "token")
            .agg(*_count_aggregates())
            .filter(is_frequent & is_confident)
        )
        redundant_rules = (
            _match_rules(
                confident_rules.select(F.col("rule").alias("tokens")), confident_rules
            )
            .filter(F.col("tokens") != F.col("rule"))
            .select(F.col("tokens").alias("rule"))
        )
        metrics = ["support", _confidence().alias("confidence")]
        single_token_rules = frequent_tokens.table.filter(is_confident).select(
            F.col("token").alias("rule"), *metrics
        )
        multi_token_rules = materialize(
            confident_rules.join(redundant_rules, "rule", "left_anti").select(
                "rule", *metrics
            )
        )
        return cls(
            _build_rule_index(
                single_token_rules.union(
                    _expand_equivalent_tokens(multi_token_rules, token_groups)
                ),
                frequent_tokens,
            )
        )


def classify_urls(
    pages: DataFrame, mined_rules: AssociationRules, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Classify a DataFrame of `page_id` and `url`. Returns one row per input row with:

    - `page_id`, and the URL's `host` and `path`;
    - `rule`: the host and path of the longest matching site rule, preferring block on ties;
    - `mined_rule` and its `confidence`: the matching association rule with the highest confidence,
      with ties broken by highest support, then code point order;
    - `verdict`: the site rule's verdict if any, else block if a mined rule matches, else allow.

    A null URL, or one without `://`, has an empty host and path, matches no rule and is allowed.
    """
    url = F.col("url").cast("string")
    parsed_df = pages.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        url_tokens(url).alias("tokens"),
    )
    best_rule = F.min_by(
        "rule", F.struct(-F.col("confidence"), -F.col("support"), "rule")
    )
    best_matches = (
        _match_rules(parsed_df.select("tokens"), mined_rules.table)
        .groupBy("tokens")
        .agg(best_rule.alias("mined_rule"), F.max("confidence").alias("confidence"))
    )
    site_match = _longest_site_rule(site_rules)
    mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return (
        Lookup.computed(best_matches, ["tokens"])
        .join(parsed_df)
        .withColumns(
            {
                "rule": site_match.rule,
                "verdict": F.coalesce(site_match.verdict, mined_verdict),
            }
        )
        .select(
            "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
        )
    )


def _longest_site_rule(rules: Sequence[SiteRule]) -> Column:
    def match_site_rule(rule: SiteRule) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        is_match = in_domain & F.col("path").startswith(rule.path)
        return F.when(is_match, F.struct(name.alias("rule"), verdict.alias("verdict")))

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*map(match_site_rule, sorted_rules), no_match)


def _count_aggregates() -> list[Column]:
    """Sum the blocked (`support`) and total (`n_urls`) URL counts over a group of baskets."""
    return [F.sum(name).alias(name) for name in ("support", "n_urls")]


def _confidence() -> Column:
    return F.col("support") / F.col("n_urls")


def _allowed_count() -> Column:
    return F.col("n_urls") - F.col("support")


def _project_baskets(baskets: DataFrame, selected_tokens: DataFrame) -> DataFrame:
    """Restrict baskets to `selected_tokens` and merge the resulting duplicates.

    `is_long` flags baskets that have a blocked URL and too many tokens for FP-growth.
    """
    is_long = (F.col("support") > 0) & (
        F.size(F.split("tokens", " ")) > _FP_GROWTH_TOKENS
    )
    return (
        Lookup.stored(selected_tokens, ["token"])
        .join(_explode_tokens(baskets, "tokens"), "left_semi")
        .groupBy(*baskets.columns)
        .agg(F.sort_array(F.collect_list("token")).alias("items"))
        .groupBy(F.array_join("items", " ").alias("tokens"))
        .agg(*_count_aggregates())
        .withColumn("is_long", is_long)
    )


def _mine_short_baskets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Return a candidate `rule` for each multi-token itemset frequent in short baskets alone."""
    # Cap replication at `min_support_count`, which already makes all of a basket's itemsets frequent.
    copies = F.explode(
        F.sequence(F.lit(1), F.least("support", F.lit(min_support_count)))
    )
    short_baskets = materialize(
        baskets.filter((F.col("support") > 0) & ~F.col("is_long"))
        .withColumn("copy_no", copies)
        .select(F.split("tokens", " ").alias("items"))
    )
    # FP-growth rounds its minimum count up, so lower minSupport slightly to absorb rounding errors.
    fp_growth = FPGrowth(
        minSupport=min_support_count
        / max(short_baskets.count(), min_support_count)
        * (1 - 1e-9),
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    itemsets = fp_growth.fit(short_baskets).freqItemsets.filter(F.size("items") > 1)
    return itemsets.select(F.array_join(F.array_sort("items"), " ").alias("rule"))


def _mine_long_baskets(
    baskets: DataFrame, is_frequent: Column, is_confident: Column
) -> Iterator[DataFrame]:
    """Yield the minimal confident rules found in long baskets, one itemset size at a time.

    Counts are computed over all baskets. Each intermediate row holds an itemset prefix (`head`) and
    the remaining basket `items` that can extend it.
    """
    aggregates = [*_count_aggregates(), F.bool_or("is_long").alias("is_long")]
    rule = F.concat_ws(" ", "head", "token")
    initial_columns = {
        "head": F.lit(None).cast("string"),
        "items": F.split("tokens", " "),
    }
    prefixes = baskets.withColumns(initial_columns).drop("tokens")
    extendable = None
    for size in itertools.count(1):
        prefixes = materialize(
            prefixes.select(F.monotonically_increasing_id().alias("row_no"), "*")
        )
        if prefixes.filter("is_long").isEmpty():
            return
        extensions = (
            prefixes.withColumn("token", F.explode("items"))
            .drop("items")
            .withColumn("rule", rule)
        )
        candidates = (
            extensions.groupBy("rule")
            .agg(*aggregates)
            .filter(F.col("is_long") & is_frequent)
        )
        candidates = materialize(
            candidates if size == 1 else _prune_candidates(candidates, extendable, size)
        )
        yield candidates.filter(is_confident).select("rule")
        extendable = candidates.filter(~is_confident)
        prefixes = (
            Lookup.stored(extendable.select("rule"), ["rule"])
            .join(extensions, "left_semi")
            .groupBy("row_no", "head", "support", "n_urls", "is_long")
            .agg(F.sort_array(F.collect_list("token")).alias("items"))
            .select("*", F.posexplode("items").alias("place", "token"))
            .withColumn("items", F.slice("items", F.col("place") + 2, F.size("items")))
            .filter(F.size("items") > 0)
            .groupBy(rule.alias("head"), "items")
            .agg(*aggregates)
        )


def _prune_candidates(
    candidates: DataFrame, extendable: DataFrame, size: int
) -> DataFrame:
    """Keep candidates whose immediate subsets are all `extendable` and match more allowed URLs.

    No other candidate can be part of a minimal rule: a token that excludes no allowed URL can also
    be removed from every superset without lowering its support or confidence.
    """
    subset = F.array_join(F.array_remove(F.split("rule", " "), F.col("token")), " ")
    subset_counts = extendable.select(
        F.col("rule").alias("shorter"), _allowed_count().alias("n_before")
    )
    return (
        Lookup.stored(subset_counts, ["shorter"])
        .join(
            _explode_tokens(candidates, "rule").withColumn("shorter", subset), "inner"
        )
        .filter(_allowed_count() < F.col("n_before"))
        .groupBy(*candidates.columns)
        .count()
        .filter(F.col("count") == size)
        .drop("count")
    )


def _expand_equivalent_tokens(rules: DataFrame, token_groups: DataFrame) -> DataFrame:
    """Expand each rule into the Cartesian product of its tokens' equivalence groups."""
    max_rule_size = rules.agg(F.max(F.size(F.split("rule", " ")))).first()[0] or 1
    token_columns = [f"token_{position}" for position in range(max_rule_size)]
    expanded_df = (
        Lookup.stored(
            token_groups.select("token", F.explode("twins").alias("twin")), ["token"]
        )
        .join(_explode_tokens(rules, "rule"), "inner")
        .groupBy(*rules.columns, "token")
        .agg(F.collect_list("twin").alias("twins"))
        .groupBy(*rules.columns)
        .agg(F.collect_list("twins").alias("choices"))
    )
    for position, name in enumerate(token_columns):
        expanded_df = expanded_df.withColumn(
            name, F.explode_outer(F.get("choices", position))
        )
    rule = F.array_join(F.array_sort(F.array(*token_columns)), " ")
    return expanded_df.withColumn("rule", rule).select(*rules.columns)


def _build_rule_index(rules: DataFrame, frequent_tokens: Lookup) -> DataFrame:
    """Deduplicate the rules and index each by its rarest `token`."""
    token_counts = replace(
        frequent_tokens, table=frequent_tokens.table.select("token", "n_urls")
    )
    return materialize(
        token_counts.join(_explode_tokens(rules, "rule"), "inner")
        .groupBy(*rules.columns)
        .agg(F.min_by("token", F.struct("n_urls", "token")).alias("token"))
        .select("rule", "token", *rules.drop("rule").columns)
    )


def _explode_tokens(df: DataFrame, column: str) -> DataFrame:
    tokens = F.explode(F.split(column, " "))
    return df.filter(F.col(column) != "").withColumn("token", tokens)


def _match_rules(df: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Join each row to every indexed `rule` whose tokens are a subset of the row's `tokens`."""
    missing_tokens = F.array_except(F.split("rule", " "), F.split("tokens", " "))
    candidates = Lookup.stored(rule_index, ["token"]).join(
        _explode_tokens(df, "tokens"), "inner"
    )
    return candidates.filter(F.size(missing_tokens) == 0)
