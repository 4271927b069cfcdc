import random

import numpy as np
import pytest

from riskloom.llm import queries, recipe, vocabulary
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.vocabulary import ID_TYPE, Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose
from tests.support import assert_same_rows

BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"


def jumble(seed, n_parts=400):
    """Generate synthetic text by randomly concatenating tokenizer edge cases."""
    parts = [*"a e J 's 'll ' 7 . ! İ ß Σ 漢 😀 <| |>".split(), "<|endoftext|>", "word"]
    parts += [" ", " ", "  ", "\n", "\t", "\u00a0", "\u0301", "\u030c", "\x1f"]
    return "".join(random.Random(seed).choices(parts, k=n_parts))


def test_token_counts_query_matches_reference_tokenizer(
    spark, data_dir, sample_texts, library_ids
):
    counts = {doc_id: len(library_ids(text)) for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(sample_texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert_same_rows(queries.token_counts(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("name", [recipe.TOKENIZER_FILE, BYTE_LEVEL_TOKENIZER_FILE])
def test_chunked_token_counts_match_full_text_counts(spark, library_ids, name):
    texts_without_boundaries = [
        "ab" * 700,
        " " * 900 + "x",
        "e" + "\u0316" * 600 + "\u0301" + prose(40),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(jumble, range(60)),
        *texts_without_boundaries,
        prose(500),
    ]
    texts += [prose(200)[:length] for length in (179, 180, 181, 279, 280, 281, 300)]
    counts_df = count_tokens(
        make_documents(spark, texts), Vocabulary.load(spark, name), 100, 80
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text, name)))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(counts_df.collect(), expected)


def test_long_texts_with_duplicate_ids_are_counted_separately(spark, library_ids):
    rows = [
        (1, prose(100_000)),
        (1, prose(100_000)),
        (1, prose(9000)),
        (None, "a😀 " * 30_000),
    ]
    counts_df = count_tokens(make_documents(spark, rows), recipe.load_vocabulary(spark))
    expected = [
        (doc_id, len(text.encode()), len(library_ids(text))) for doc_id, text in rows
    ]
    assert_same_rows(counts_df.collect(), expected)


def test_per_word_encoding_matches_reference_with_bounded_memory(
    spark, library_ids, monkeypatch
):
    monkeypatch.setattr(vocabulary, "_MAX_KNOWN_BYTES", 100_000)
    monkeypatch.setattr(vocabulary, "_BYTES_AT_ONCE", 5000)
    vocab = recipe.load_vocabulary(spark)
    texts = [*EDGE_CASE_TEXTS[1:], *map(jumble, range(300))]
    texts.append(prose(250_000))
    for text, token_ids in zip(
        texts, vocab.encode(map(str.encode, texts)), strict=True
    ):
        assert np.frombuffer(token_ids, ID_TYPE).tolist() == library_ids(text)
    assert 0 < sum(batch.nbytes for batch in vocab.shared_words.value[1]) <= 100_000


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="independently"):
        Vocabulary.load(spark, BYTE_LEVEL_TOKENIZER_FILE, by_word=True)
