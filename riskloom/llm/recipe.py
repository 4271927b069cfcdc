"""Production settings shared by the corpus queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.mixing import SourceMixer, round_robin_weights
from riskloom.llm.packing import pack_documents
from riskloom.llm.url_filter import ALLOW, BLOCK, SiteRule
from riskloom.llm.vocabulary import Vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 4096
LONG_DOCUMENT_TOKENS = 2048

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

MIXER = SourceMixer(round_robin_weights([5, 2, 1]), total_share=1.5, max_copies=2)

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def load_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the training tokenizer from `TOKENIZER_DIR`. Whitespace is always a token boundary."""
    return Vocabulary.load(spark, TOKENIZER_FILE, by_word=True)


def pack_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and add a checksum of each piece's `ids`."""
    vocabulary = load_vocabulary(docs.sparkSession)
    return pack_documents(docs, vocabulary, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
