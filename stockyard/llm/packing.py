"""Packing of tokenised documents into as few fixed-length sequences as possible.

Best-two-fit fills a sequence greedily with the longest pieces that still fit,
then tries to replace its smallest piece by two unpacked ones that use the
expanded gap more tightly.  Only lengths matter for that choice, so it runs on
the counts of pieces per length: alike sequences are planned once, with the
number of times they repeat, and the plan stays small however many documents
there are.  Spark numbers the pieces of each length and looks each number up in
the plan, so no step gathers the pieces themselves.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm.byte_pair import RANKS_FILE, encode_blocks, load_lexicon
from stockyard.llm.common import read_table, small_batches, stored

CAPACITY = 2048
END_ID = 0
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, chunk int, nth long"


@dataclass(frozen=True)
class Plan:
    """Where the pieces of each length go; one entry per length and kind of sequence.

    Pieces of an entry's length, numbered from ``first`` on, fill ``copies``
    places in each sequence from ``sequence`` on, the first at ``offset``.
    Entries are ordered by length and ``first``.
    """

    length: np.ndarray
    first: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces given by length and number."""
        entry = np.searchsorted(_ordered(self.length, self.first), _ordered(lengths, numbers), side="right") - 1
        past = numbers - self.first[entry]
        copies = self.copies[entry]
        return self.sequence[entry] + past // copies, self.offset[entry] + past % copies * lengths


def _ordered(lengths: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return (lengths.astype(np.int64) << 44) + numbers


def fill_one(left: np.ndarray, capacity: int) -> dict[int, int]:
    """Copies of each length in the next sequence, given the unpacked pieces per length."""
    left, taken, gap = left.copy(), {}, capacity
    while len(fitting := np.flatnonzero(left[: gap + 1])):
        longest = int(fitting[-1])
        copies = min(int(left[longest]), gap // longest)
        taken[longest] = copies
        left[longest] -= copies
        gap -= copies * longest
    smallest = min(taken)
    room = gap + smallest
    if gap and len(sizes := np.flatnonzero(left[:room])):
        upto = np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))
        partner = upto[room - sizes]
        partner = np.where((partner == sizes) & (left[sizes] < 2), upto[sizes - 1], partner)
        sums = np.where(partner > 0, sizes + partner, 0)
        best = int(sums.argmax())
        if sums[best] > smallest:
            taken[smallest] -= 1
            for size in (int(sizes[best]), int(partner[best])):
                taken[size] = taken.get(size, 0) + 1
    return {size: copies for size, copies in taken.items() if copies}


def best_two_fit(counts: np.ndarray, capacity: int) -> Plan:
    """Plan sequences for ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    left = counts.astype(np.int64)
    numbered = np.zeros_like(left)
    entries, sequence = [], 0
    while left.any():
        taken = fill_one(left, capacity)
        times = min(int(left[size]) // copies for size, copies in taken.items())
        offset = 0
        for size, copies in taken.items():
            entries.append((size, numbered[size], copies, sequence, offset))
            numbered[size] += times * copies
            left[size] -= times * copies
            offset += copies * size
        sequence += times
    table = np.array(sorted(entries), np.int64).reshape(-1, 5)
    return Plan(*table.T)


def cut_documents(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of every document, each document ended by id 0.

    A document longer than ``capacity`` is cut into pieces of that length after
    a first one that takes the rest.  ``nth`` numbers the pieces of a length
    within ``chunk``, the task that made them.  A null text counts as empty and
    gives one piece holding the end id; repeated rows are packed again.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for keys, ids, counts in encode_blocks(batches, load_lexicon(ranks_path)):
            data = memoryview(np.insert(ids, np.cumsum(counts), END_ID).astype("<u4")).cast("B")
            tokens = counts + 1
            pieces = -(-tokens // capacity)
            row = np.repeat(np.arange(len(tokens)), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            rest = (tokens - (pieces - 1) * capacity)[row]
            length = np.where(nth == 0, rest, capacity)
            start = np.where(nth == 0, 0, rest + (nth - 1) * capacity)
            begin = 4 * ((np.cumsum(tokens) - tokens)[row] + start)
            sums = [zlib.crc32(data[a:b]) for a, b in zip(begin.tolist(), (begin + 4 * length).tolist(), strict=True)]
            order = np.argsort(length, kind="stable")
            each = np.bincount(length, minlength=capacity + 1)
            number = np.empty(len(length), np.int64)
            number[order] = np.arange(len(length)) - np.repeat(np.cumsum(each) - each, each)
            number += seen[length]
            seen += each
            yield pa.record_batch(
                [keys.take(pa.array(row)), nth.astype(np.int32), start, length, np.array(sums, np.int64), np.full(len(row), chunk, np.int32), number],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "chunk", "nth"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
    return texts.mapInArrow(cut, _PIECES)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    ``pieces`` must be stored rows: their chunk and number within it must not
    change between reads.  What reaches the driver is one count per length.
    """
    per_chunk = pieces.groupBy("chunk", "length").count()
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("chunk")) - F.col("count")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    plan = best_two_fit(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    numbered = pieces.join(per_chunk.select("chunk", "length", earlier.alias("earlier")), ["chunk", "length"])
    placed = numbered.withColumn("place", place("length", F.col("earlier") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenise documents and pack them into sequences; see ``cut_documents`` and ``pack``."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with small_batches(docs.sparkSession):
        pieces = stored(cut_documents(docs, ranks), "token-pieces")
    return pack(pieces)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence and offset of every piece of every document."""
    return pack_documents(read_table(spark, folder, "documents"))
