import os

import pytest
from tokenizers import Tokenizer

from riskloom.llm import recipe


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that maps a whole text to token IDs using `tokenizers`."""
    tokenizer_cache = {}

    def encode(text, filename=recipe.TOKENIZER_FILE):
        if filename not in tokenizer_cache:
            tokenizer_cache[filename] = Tokenizer.from_file(
                os.path.join(os.environ["TOKENIZER_DIR"], filename)
            )
        return (
            tokenizer_cache[filename].encode(text or "", add_special_tokens=False).ids
        )

    return encode


@pytest.fixture(scope="session")
def sample_texts(spark, data_dir):
    """Return the sample corpus as a mapping from document ID to text."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    return dict(docs_df.select("doc_id", "text").collect())
