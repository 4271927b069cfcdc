"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.secret_scan import (
    RandomnessModel,
    generate_training_samples,
    scan_secrets,
)
from riskloom.llm.tables import read_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, make_df
from tests.support import get_physical_plan

# Secret kind -> (regex, capture group, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, small_data_dir):
    return RandomnessModel.fit(
        generate_training_samples(read_documents(spark, small_data_dir))
    )


def test_secret_spans_query_matches_reference_regexes(spark, data_dir, sample_texts):
    rows = queries.secret_spans(spark, data_dir).collect()
    assert len(rows) == len(sample_texts) and any(row.n_random for row in rows)
    for row in rows:
        spans = reference_spans(sample_texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized


def test_pattern_spans_match_reference_on_boundary_cases(spark, model):
    parts = ["token", "API_KEY", "ſecret", "=", ": ", '"', "abc", "😀", " "]
    parts += ["AKIA", "Q7" * 4, "0f" * 6]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=200)) for _ in range(150)),
    ]
    texts += [
        "token=token:abcdefgh",
        "a" * 23,
        "a" * 24,
        "AKIA" + "B" * 15,
        "AKIA" + "B" * 16,
    ]
    texts += ["é😀 passwd=hunter22 " * 20_000, "f" * 300_000]
    scanned_df = scan_secrets(make_documents(spark, texts), model)
    for doc_id, secrets in scanned_df.collect():
        assert [span for span in secrets if span.kind != "random"] == reference_spans(
            texts[doc_id]
        )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scanned_df))


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits + symbols for symbols in ("", "+/", "-_")
    ]
    alphabets += [string.ascii_uppercase + "234567", "0123456789ABCDEF"]
    keys = ["".join(rng.choices(alphabets[n % 5], k=32)) for n in range(300)]
    words = "account buffer client default factory handler index manager number request".split()
    case_styles = ["_".join, "-".join, lambda parts: "".join(map(str.title, parts))]
    identifiers = [case_styles[n % 3](rng.sample(words, 4)) for n in range(300)]

    spans_by_doc = dict(
        scan_secrets(
            make_documents(spark, [f"é {v}." for v in keys + identifiers]), model
        ).collect()
    )
    assert (
        sum(("random", 2, 34) in spans_by_doc[doc_id] for doc_id in range(300)) >= 285
    )
    assert not any(spans_by_doc[doc_id] for doc_id in range(300, 600))


def test_model_scores_reflect_training_labels(spark):
    samples = [
        ("ab" * 50, True),
        ("cd" * 50, False),
        (None, True),
        ("ab", None),
        ("", False),
    ]
    schema = "value string, is_random boolean"
    tokens_df = make_df(spark, [("abab", None), ("cdcd", None)], schema)
    two_class_model = RandomnessModel.fit(make_df(spark, samples, schema))
    one_class_model = RandomnessModel.fit(make_df(spark, samples[:1], schema))
    scores_df = tokens_df.select(
        F.signum(two_class_model.score(F.col("value"))),
        one_class_model.score(F.col("value")),
    )
    assert scores_df.collect() == [(1, 0), (-1, 0)]
