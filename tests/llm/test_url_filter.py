"""All sites in these tests are fictional."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from riskloom.llm import queries, recipe
from riskloom.llm.tables import read_pages
from riskloom.llm.url_filter import AssociationRules, classify_urls, label_by_host_words
from tests.llm.corpus import make_df, prose, with_conflicting_columns
from tests.support import assert_same_rows, collect_by_key

PAGES_SCHEMA = "page_id bigint, url string"
LABELLED_URL_SCHEMA = "url string, is_blocked boolean"


def should_block(words):
    return "scam" in words or {"free", "prize"} <= set(words)


def generate_sites(n_sites, seed):
    rng = random.Random(seed)
    vocabulary = "scam free prize news shop blog wiki mail".split()
    sites = [rng.sample(vocabulary, 3) for _ in range(n_sites)]
    return [(f"http://{'-'.join(words)}/{n}", words) for n, words in enumerate(sites)]


def collect_mined_rules(spark, sites, **thresholds):
    rows = [(f"http://{'-'.join(words)}/", is_blocked) for words, is_blocked in sites]
    rules = AssociationRules.mine(
        make_df(spark, rows, LABELLED_URL_SCHEMA), **thresholds
    )
    return rules.table.select("rule", "support", "confidence").collect()


def mine_rules_brute_force(sites, min_count, min_confidence):
    total_counts = Counter()
    blocked_counts = Counter()
    for words, is_blocked in sites:
        tokens = sorted(f"host:{word}" for word in words)
        itemsets = [c for n in range(len(tokens)) for c in combinations(tokens, n + 1)]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    minimal_rules = []
    for tokens in sorted(blocked_counts, key=len):
        qualifies = (
            blocked_counts[tokens] >= min_count
            and blocked_counts[tokens] / total_counts[tokens] >= min_confidence
        )
        if qualifies and not any({*other} < {*tokens} for other in minimal_rules):
            minimal_rules.append(tokens)
    return [
        (
            " ".join(rule),
            blocked_counts[rule],
            blocked_counts[rule] / total_counts[rule],
        )
        for rule in minimal_rules
    ]


@pytest.fixture(scope="module")
def no_rules(spark):
    return AssociationRules.mine(make_df(spark, [], LABELLED_URL_SCHEMA))


def test_longest_matching_site_rule_takes_precedence(spark, no_rules):
    cases = {
        "https://Example.ORG/es/x?a=/b": (
            "example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "x://a.b.example.org/en/12#f": (
            "a.b.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.com/de/\n://x": ("É.com", "/de/\n://x", "com/de/", "block"),
        "://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = with_conflicting_columns(
        make_df(spark, [(None, url) for url in cases] * 2, PAGES_SCHEMA)
    )
    classified_df = classify_urls(
        pages.selectExpr("*", "1 host", "2 rule"), no_rules, recipe.SITE_RULES
    )
    actual = classified_df.select("host", "path", "rule", "verdict").collect()
    assert_same_rows(actual, [*cases.values()] * 2)
    assert classify_urls(pages.limit(0), no_rules).isEmpty()


def test_mined_rules_are_minimal_itemsets_meeting_thresholds(spark):
    rng = random.Random(0)
    sites = generate_sites(600, seed=1)
    labels = [should_block(words) != (rng.random() < 0.08) for _, words in sites]
    candidate_rules = {}
    for tokens in {
        c for _, w in sites for n in (1, 2, 3) for c in combinations(sorted(w), n)
    }:
        matched_labels = [
            label
            for (_, w), label in zip(sites, labels, strict=True)
            if {*tokens} <= {*w}
        ]
        if (
            sum(matched_labels) >= 8
            and sum(matched_labels) / len(matched_labels) >= 0.9
        ):
            candidate_rules[frozenset(tokens)] = sum(matched_labels), sum(
                matched_labels
            ) / len(matched_labels)
    expected = [
        (" ".join(f"host:{word}" for word in sorted(tokens)), *metrics)
        for tokens, metrics in candidate_rules.items()
        if not any(other < tokens for other in candidate_rules)
    ]

    rows = [(url, label) for (url, _), label in zip(sites, labels, strict=True)]
    labelled_df = make_df(
        spark, [*rows, (None, True), ("http://scam/", None)], LABELLED_URL_SCHEMA
    )
    rules = AssociationRules.mine(labelled_df, min_count=8, min_confidence=0.9)
    assert_same_rows(
        rules.table.select("rule", "support", "confidence").collect(), expected
    )


def test_mines_token_pair_despite_ten_higher_confidence_tokens(spark):
    spam_words = [f"spam{letter}" for letter in "abcdefghij"]
    sites = [
        ([*spam_words, "ref", "promo"], True),
        (["ref"], False),
        (["promo"], False),
    ] * 5
    expected = mine_rules_brute_force(sites, 3, 0.95)
    assert ("host:promo host:ref", 5, 1.0) in expected
    assert_same_rows(collect_mined_rules(spark, sites), expected)


def test_rules_from_long_and_short_urls_match_brute_force(spark, any_size):
    rng, sites = random.Random(3), []
    for length in [3, 5, 8, 11, 12] * 16:
        words = rng.sample("abcdefghijklm", length)
        is_blocked = ({*"abc"} <= {*words} or {*"de"} <= {*words}) != (
            rng.random() < 0.05
        )
        sites.append((words + ["twin"] * ("a" in words), is_blocked))
    thresholds = {"min_count": 4, "min_confidence": 0.9}
    assert_same_rows(
        collect_mined_rules(spark, sites, **thresholds),
        mine_rules_brute_force(sites, **thresholds),
    )


def test_rule_support_counts_both_long_and_short_urls(spark):
    sites = [("abcdefghijkl", True)] * 2 + [("kl", True)] + [("xy", True)] * 3
    sites += [(word, label) for word in "abcdefghijklxy" for label in (True, False)]
    sites += [("k", False), ("l", False)] * 3
    expected = [("host:k host:l", 3, 1.0), ("host:x host:y", 3, 1.0)]
    assert_same_rows(collect_mined_rules(spark, sites), expected)


def test_mines_long_url_template_without_enumerating_all_itemsets(spark):
    words = ["".join(pair) for pair in combinations("abcdefghijkl", 2)]
    sites = [(words, False), ([*words, "ref"], True)] * 5 + [
        ([w], False) for w in [*words, "ref"]
    ]
    assert_same_rows(
        collect_mined_rules(spark, sites),
        [(f"host:{w} host:ref", 5, 1.0) for w in words],
    )


def test_mined_rules_classify_unseen_urls(spark, any_size):
    labelled_urls = [
        (url, should_block(words)) for url, words in generate_sites(400, seed=1)
    ]
    unseen_sites = generate_sites(200, seed=2)
    pages = make_df(
        spark, [(n, url) for n, (url, _) in enumerate(unseen_sites)], PAGES_SCHEMA
    )
    classified_df = classify_urls(
        pages, AssociationRules.mine(make_df(spark, labelled_urls, LABELLED_URL_SCHEMA))
    )
    expected = [
        (n, "block" if should_block(words) else "allow")
        for n, (_, words) in enumerate(unseen_sites)
    ]
    assert_same_rows(classified_df.select("page_id", "verdict").collect(), expected)


def test_long_duplicate_url_is_mined_and_matched_without_truncation(spark):
    long_path = prose(5000).replace(" ", "/")
    pages = make_df(
        spark,
        [(1, f"http://casino.test/{long_path}")] * 5 + [(2, f"x://test/{long_path}")],
        PAGES_SCHEMA,
    )
    classified_df = classify_urls(
        pages, AssociationRules.mine(label_by_host_words(pages))
    )
    actual = classified_df.select("page_id", "verdict", "mined_rule").collect()
    assert_same_rows(actual, [(1, "block", "host:casino")] * 5 + [(2, "allow", None)])


def test_url_verdicts_blocks_spam_unless_site_rule_overrides(spark, large_data_dir):
    verdicts_by_page = collect_by_key(
        queries.url_verdicts(spark, large_data_dir), "page_id"
    )
    pages = read_pages(spark, large_data_dir).select("page_id", "url").collect()
    assert len(verdicts_by_page) == len(pages)
    for page_id, url in pages:
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in recipe.SITE_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        is_spam = re.search("casino|bets|pills|ads|spam|adult", host)
        default = (None, "block" if is_spam else "allow")
        rule, verdict = max(
            matching_rules, key=lambda match: len(match[0]), default=default
        )
        assert [*verdicts_by_page[page_id].values()][1:5] == [host, path, rule, verdict]
