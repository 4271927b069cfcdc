"""Pack documents into training sequences using online, bounded-space best-fit bin packing.

Each partition keeps a fixed number of windows (bins) open. A piece goes into the window with the
tightest fit; if it fits in none, the fullest window is emitted to free a slot (Csirik and Johnson,
2001). Only the tokens in windows still open at the end are shuffled, so that they can be merged.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice, tee
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.text import small_batches, text_bytes
from riskloom.llm.vocabulary import ID_TYPE, Vocabulary
from riskloom.runtime import materialize

DEFAULT_CAPACITY = 4096
DEFAULT_OPEN_WINDOWS = 32
DEFAULT_MAX_PADDING = 16

# Number of partitions whose underfilled windows are merged in one task.
_PARTITIONS_PER_MERGE = 16
# A sequence id consists of the task index, a merge flag bit, and a counter of this many bits.
_COUNTER_BITS = 32
_PIECES_PER_BATCH = 1024

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "is_leftover": pa.bool_(),
    }
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = DEFAULT_CAPACITY,
    max_open_windows: int = DEFAULT_OPEN_WINDOWS,
    max_padding: int = DEFAULT_MAX_PADDING,
) -> DataFrame:
    """Pack each document's token ids, followed by `eos_id`, into sequences of up to `capacity`.

    Returns one row per piece: `doc_id`, `doc_tokens`, its `start` within the document, its `ids`
    and `length`, and its `sequence_id` and `offset` within that sequence. A document is split if it
    is longer than a sequence, or to fill a sequence that would otherwise need more than
    `max_padding` padding tokens. At most one sequence per merge group can need more than that.

    Null or empty text produces only `eos_id`, and duplicate rows are packed separately. Which
    pieces share a sequence depends on the partitioning and order of the input.
    """
    make_packer = partial(_BestFitPacker, capacity, max_padding)
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
        rows, rows_to_encode = tee(
            row for batch in batches for row in batch.to_pylist()
        )
        for row, ids in zip(
            rows, vocabulary.encode(row["data"] for row in rows_to_encode), strict=True
        ):
            yield _Piece(
                row["doc_id"],
                len(ids) // ID_TYPE.itemsize + 1,
                0,
                memoryview(ids + eos_bytes),
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = make_packer(max_open_windows).pack(tokenize_documents(batches))
        return _to_batches(windows, 2 * TaskContext.get().partitionId(), max_padding)

    def merge_leftovers(key: tuple, leftovers: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        pieces = leftovers.sort_by(sort_keys).select(_Piece._fields).to_pylist()
        packer = make_packer(max_open_windows * _PARTITIONS_PER_MERGE)
        windows = packer.pack((_Piece(**piece) for piece in pieces), pour_together=True)
        batches = _to_batches(windows, 2 * key[0].as_py() + 1, max_padding)
        return pa.Table.from_batches(batches, _PIECES_SCHEMA)

    schema = from_arrow_schema(_PIECES_SCHEMA)
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("data"))
    with small_batches(docs.sparkSession):
        pieces = materialize(texts.mapInArrow(pack_partition, schema))
    partition_id = F.shiftright("sequence_id", _COUNTER_BITS + 1)
    merged_df = (
        pieces.where("is_leftover")
        .withColumn("merge_no", F.floor(partition_id / _PARTITIONS_PER_MERGE))
        .groupBy("merge_no")
        .applyInArrow(merge_leftovers, schema)
    )
    return (
        pieces.where(~F.col("is_leftover")).unionByName(merged_df).drop("is_leftover")
    )


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes | memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize


@dataclass
class _PackingWindow:
    room: int
    pieces: list[_Piece] = field(default_factory=list)

    def fill(self, piece: _Piece) -> _Piece:
        """Append as much of the piece as fits and return the remainder."""
        n_tokens = min(self.room, piece.length)
        n_bytes = n_tokens * ID_TYPE.itemsize
        self.pieces.append(piece._replace(ids=bytes(piece.ids[:n_bytes])))
        self.room -= n_tokens
        return piece._replace(start=piece.start + n_tokens, ids=piece.ids[n_bytes:])


@dataclass
class _BestFitPacker:
    capacity: int
    max_padding: int
    max_open: int
    fullest_first: list[_PackingWindow] = field(default_factory=list)

    def pack(
        self, pieces: Iterable[_Piece], pour_together: bool = False
    ) -> Iterator[_PackingWindow]:
        """Pack all pieces, yielding each window as it closes and then any that remain open.

        If `pour_together` is set, the open windows are first consolidated until at most one remains.
        """
        for piece in pieces:
            yield from self._place(piece)
        while pour_together and len(self.fullest_first) > 1:
            emptiest_window = self.fullest_first.pop()
            self.max_open = len(self.fullest_first)
            for piece in emptiest_window.pieces:
                yield from self._place(piece)
        yield from self.fullest_first

    def _place(self, piece: _Piece) -> Iterator[_PackingWindow]:
        windows = self.fullest_first
        get_free_space = attrgetter("room")
        while piece.length:
            best_fit = bisect_left(windows, piece.length, key=get_free_space)
            if best_fit < len(windows):
                window = windows.pop(best_fit)
            elif piece.length >= self.capacity or len(windows) < self.max_open:
                window = _PackingWindow(self.capacity)
            else:
                window = windows.pop(0)
                if window.room <= self.max_padding:
                    yield window
                    continue
            piece = window.fill(piece)
            if window.room:
                windows.insert(
                    bisect_left(windows, window.room, key=get_free_space), window
                )
            else:
                yield window


def _to_batches(
    windows: Iterable[_PackingWindow], id_prefix: int, max_padding: int
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for sequence_id, window in enumerate(windows, id_prefix << _COUNTER_BITS):
            offset = 0
            for piece in window.pieces:
                yield *piece, piece.length, sequence_id, offset, window.room > max_padding
                offset += piece.length

    rows = iter_rows()
    while batch := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch, strict=True)), schema=_PIECES_SCHEMA)
