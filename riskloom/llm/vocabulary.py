"""Load a tokenizer file and broadcast it for use in Spark tasks."""

import copy
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from riskloom.llm.text import iter_segments

# Token IDs are serialized to bytes as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_MAX_KNOWN_BYTES = 32 << 20
_BYTES_AT_ONCE = 2 << 20
_WORDS_PER_CALL = 128
_SEPARATOR = "\n"
_PROBE_TEXT = (
    "It's  two\twords,\n\n12 of them! (über ΟΔΟΣ 漢字) a.b... 'll do ".encode()
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast `tokenizers` tokenizer that does not truncate, pad or add special tokens."""

    shared_tokenizer: Broadcast
    # A tokenizer with a word separator token, and a word-to-IDs cache stored as record batches.
    # Each Python worker deserializes a broadcast once, so the cache persists across tasks.
    shared_words: Broadcast | None

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        name: str,
        directory: str | None = None,
        by_word: bool = False,
    ) -> "Vocabulary":
        """Load a JSON tokenizer file from a local directory, defaulting to `TOKENIZER_DIR`.

        Set `by_word` only if the tokenizer drops whitespace and uses no context across whitespace
        or between a letter and the following punctuation. Each distinct word is then encoded once
        and cached, which produces the same IDs several times faster.
        """
        directory = directory or os.environ.get("TOKENIZER_DIR", "")
        tokenizer = Tokenizer.from_file(os.path.join(directory, name))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        broadcast = spark.sparkContext.broadcast
        if not by_word:
            return cls(broadcast(tokenizer), None)
        word_tokenizer = copy.deepcopy(tokenizer)
        word_tokenizer.add_special_tokens([_SEPARATOR])
        (ids,) = _encode_by_word([_PROBE_TEXT], word_tokenizer, [])
        if ids != _encode_text(_PROBE_TEXT, tokenizer).tobytes():
            raise ValueError(
                f"{name} does not encode words independently of each other"
            )
        return cls(broadcast(tokenizer), broadcast((word_tokenizer, [])))

    @property
    def tokenizer(self) -> Tokenizer:
        return self.shared_tokenizer.value

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """Encode each UTF-8 text in full and return its serialized token IDs."""
        if self.shared_words is None:
            return (_encode_text(data, self.tokenizer).tobytes() for data in texts)
        by_text = groupby(self._encode_segments(texts), itemgetter(0))
        return (b"".join(ids for _, ids in segments) for _, segments in by_text)

    def _encode_segments(self, texts: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
        """Yield (text index, token IDs) per segment, encoding in batches of a few megabytes."""
        word_tokenizer, cache = self.shared_words.value
        indices, segments, n_bytes = [], [], 0
        for index, data in enumerate(texts):
            for segment in iter_segments(data):
                indices.append(index)
                segments.append(segment)
                n_bytes += len(segment)
                if n_bytes >= _BYTES_AT_ONCE:
                    yield from zip(
                        indices,
                        _encode_by_word(segments, word_tokenizer, cache),
                        strict=True,
                    )
                    indices, segments, n_bytes = [], [], 0
        yield from zip(
            indices, _encode_by_word(segments, word_tokenizer, cache), strict=True
        )


def _encode_text(data: bytes, tokenizer: Tokenizer) -> np.ndarray:
    text = data.decode(errors="replace")
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )


def _encode_by_word(
    texts: list[bytes], word_tokenizer: Tokenizer, cache: list[pa.RecordBatch]
) -> list[bytes]:
    spaced = pc.replace_substring_regex(
        pa.array(texts, "binary"), "([A-Za-z])([.,:;!?])", r"\1 \2"
    )
    words = pc.ascii_split_whitespace(spaced.view("string"))
    dict_array = words.flatten().view("binary").dictionary_encode()
    ids = _encode_with_cache(dict_array.dictionary, word_tokenizer, cache).take(
        dict_array.indices
    )
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"").to_pylist()


def _encode_with_cache(
    words: pa.Array, word_tokenizer: Tokenizer, cache: list[pa.RecordBatch]
) -> pa.Array:
    """Return token IDs for distinct words, encoding only cache misses and adding them to `cache`."""
    table = pa.Table.from_batches(
        cache, pa.schema({"word": pa.binary(), "ids": pa.binary()})
    )
    lookup = table.filter(pc.is_in(table["word"], words))
    misses = words.filter(pc.invert(pc.is_in(words, lookup["word"])))
    cache.append(
        pa.record_batch(
            [misses, _encode_words_separately(misses.to_pylist(), word_tokenizer)],
            table.schema,
        )
    )
    lookup = pa.Table.from_batches([*lookup.to_batches(), cache[-1]])
    if table.nbytes + cache[-1].nbytes > _MAX_KNOWN_BYTES:
        # Evict the newest batches, since frequent words tend to be cached early.
        del cache[len(cache) * 3 // 4 :]
    return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))


def _encode_words_separately(words: list[bytes], word_tokenizer: Tokenizer) -> pa.Array:
    separator = _SEPARATOR.encode()
    chunks = (
        words[i : i + _WORDS_PER_CALL]
        for i in range(0, len(words) + 1, _WORDS_PER_CALL)
    )
    ids = np.concatenate(
        [
            _encode_text(separator.join([*chunk, b""]), word_tokenizer)
            for chunk in chunks
        ]
    )
    is_separator = ids == word_tokenizer.token_to_id(_SEPARATOR)
    word_ends = np.flatnonzero(is_separator) - np.arange(len(words))
    offsets = np.concatenate([[0], word_ends * ID_TYPE.itemsize], dtype=np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids[~is_separator])]
    return pa.Array.from_buffers(pa.binary(), len(words), buffers)
