"""Collocations: word sequences that occur far more often than their parts would by chance.

Counting follows the stripes pattern.  Each prefix of words keys a counter of the
words that follow it, a stripe; the stripes of all tasks are added up element by
element.  The sums give everything that scoring needs: the extensions are the
phrases with their counts, a prefix's own count comes from the stripe one word
shorter, and the largest count among the extensions of a phrase tells whether a
longer one subsumes it.

Most phrases are rare, so stripes are kept only for those that can be frequent.
Two earlier passes find them by counting hashes: first of words and pairs, then of
longer phrases made of frequent pairs.  The hashes with high counts make up a
bitmap.  A phrase is kept if it and all its parts are found there, since no phrase
occurs more often than its parts.  What a clash of hashes lets through is counted
for nothing, and nothing is missed.
"""

from __future__ import annotations

import string
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm.common import read_table, small_batches, stored

LONGEST = 5
LEAST_COUNT = 100
BEST = 2000
# Texts are counted together in blocks of about this size; a worker needs some 50 times as much memory.
BLOCK_BYTES = 3_000_000
# The bitmap has 16 bits per frequent phrase, and at most 64 MB.
FEWEST_BITS, MOST_BITS = 1 << 20, 1 << 29
_BUCKET = 1 << 15
_HASH_BITS = 48
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

# Phrases do not reach across these characters; spaces and tabs part words.
_BREAKS = ".,;:!?\n\v\f\r"
_BREAK = b"."
_LETTERS = bytes.maketrans(
    (string.ascii_uppercase + _BREAKS + "\t").encode(), (string.ascii_lowercase + "." * len(_BREAKS) + " ").encode()
)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The texts of each language, joined by breaks, in blocks of bounded size (or one longer text)."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for language, text in zip(*(column.to_pylist() for column in batch), strict=True):
            held[language].append(text)
            size += len(text)
            if size >= BLOCK_BYTES:
                yield from ((name, _BREAK.join(texts)) for name, texts in held.items())
                held, size = defaultdict(list), 0
    yield from ((name, _BREAK.join(texts)) for name, texts in held.items())


class Block:
    """The words of a text as codes, and a hash of every phrase that starts at each of them."""

    def __init__(self, language: str, text: bytes, longest: int) -> None:
        tokens = text.translate(_LETTERS).replace(_BREAK, b" . ").split()
        # Breaks have code 0, and the last word is followed by enough of them.
        coded = pa.array([_BREAK, *tokens, *[_BREAK] * longest], pa.binary()).dictionary_encode()
        self.language, self.words = language, coded.dictionary
        self.codes = coded.indices.to_numpy()[1:].astype(np.int64)
        self.size = len(tokens)
        checksums = np.array([zlib.crc32(word) for word in self.words.to_pylist()], np.uint64)[self.codes]
        unbroken = self.codes != 0
        held, whole = np.full(self.size, zlib.crc32(language.encode()), np.uint64), np.ones(self.size, bool)
        self.hashes, self.whole = [], []
        for k in range(longest):
            held = (held + checksums[k : k + self.size] + np.uint64(1)) * _FACTOR
            held ^= held >> np.uint64(29)
            whole = whole & unbroken[k : k + self.size]
            self.hashes.append((held >> np.uint64(64 - _HASH_BITS)).astype(np.int64))
            self.whole.append(whole)

    def known(self, longest: int, bitmap: np.ndarray) -> list[np.ndarray]:
        """For every length up to ``longest``, whether the phrase at each place and all its parts are in the bitmap."""
        found = []
        for length in range(1, longest + 1):
            kept = self.whole[length - 1]
            if found:
                kept = kept & found[-1] & np.append(found[-1][1:], False)
            starts = np.flatnonzero(kept)
            place = self.hashes[length - 1][starts] % (8 * len(bitmap))
            found.append(np.zeros(self.size, bool))
            found[-1][starts] = bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1
        return found

    def stripes(self, length: int, starts: np.ndarray) -> pa.RecordBatch:
        """The phrases of ``length`` words at the given places: each prefix with its next words and their counts."""
        prefix = np.zeros(len(starts), np.int64)
        for k in range(length - 1):
            prefix = np.unique(prefix * len(self.words) + self.codes[starts + k], return_inverse=True)[1]
        entries, first, counts = np.unique(prefix * len(self.words) + self.codes[starts + length - 1], return_index=True, return_counts=True)
        begins = np.flatnonzero(np.diff(entries // len(self.words), prepend=-1))
        offsets = pa.array(np.append(begins, len(entries)).astype(np.int32))
        at = starts[first]
        parts = [self.words.take(pa.array(self.codes[at[begins] + k])) for k in range(length - 1)]
        prefixes = pc.binary_join_element_wise(*parts, b" ") if parts else pa.array([b""] * len(begins), pa.binary())
        following = self.words.take(pa.array(self.codes[at + length - 1]))
        return self.batch(length, prefixes, pa.ListArray.from_arrays(offsets, following), pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64))))

    def batch(self, length: int, prefixes: pa.Array, following: pa.Array, counts: pa.Array) -> pa.RecordBatch:
        columns = [pa.array([self.language] * len(prefixes), pa.string()), pa.array([length] * len(prefixes), pa.int32()), prefixes, following, counts]
        return pa.record_batch(columns, names=["lang", "length", "prefix", "next", "a"])


def frequent_hashes(texts: DataFrame, lengths: range, least: int, pairs: np.ndarray | None = None) -> DataFrame:
    """The hashes that phrases of the given lengths have at least ``least`` times in all; stored.

    With ``pairs``, only phrases count whose neighbouring words are all in that bitmap.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, text in blocks(batches):
            block = Block(language, text, lengths[-1])
            paired = None if pairs is None else np.append(block.known(2, pairs)[-1], np.zeros(lengths[-1], bool))
            found = []
            for length in lengths:
                kept = block.whole[length - 1]
                for k in range(length - 1 if pairs is not None else 0):
                    kept = kept & paired[k : k + block.size]
                found.append(block.hashes[length - 1][kept])
            hashes, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch([hashes, counts.astype(np.int64)], names=["hash", "a"])

    counted = texts.mapInArrow(count, "hash long, a long").groupBy("hash").agg(F.sum("a").alias("a"))
    return stored(counted.filter(F.col("a") >= least).select("hash"), "frequent-hashes")


def bitmap_of(hashes: DataFrame) -> np.ndarray:
    """The hashes as a bitmap; its size has an upper limit whatever their number."""
    bits = FEWEST_BITS
    while bits < min(16 * hashes.count(), MOST_BITS):
        bits *= 2
    place = F.col("hash") % bits
    rows = hashes.groupBy(F.floor(place / _BUCKET).alias("bucket")).agg(F.bitmap_construct_agg(place % _BUCKET).alias("bits"))
    bitmap = np.zeros((bits // _BUCKET, _BUCKET // 8), np.uint8)
    for bucket, held in rows.collect():
        bitmap[bucket] = np.frombuffer(held, np.uint8)
    return bitmap.ravel()


def extensions(texts: DataFrame, longest: int, frequent: np.ndarray) -> DataFrame:
    """``lang, length, prefix, next, a``: how often each word follows each prefix of ``length - 1`` words.

    Only phrases that are in the bitmap with all their parts are listed.  Under the
    empty prefix, a null next word stands for all words of the language.  The stripes
    of the tasks are added up by entry, so the many words that follow a common prefix
    are spread over tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, text in blocks(batches):
            block = Block(language, text, longest)
            yield block.batch(1, pa.array([b""]), pa.array([[None]], pa.list_(pa.binary())), pa.array([[int(block.whole[0].sum())]]))
            for length, known in enumerate(block.known(longest, frequent), 1):
                yield block.stripes(length, np.flatnonzero(known))

    stripes = texts.mapInArrow(count, "lang string, length int, prefix binary, next array<binary>, a array<long>")
    entries = stripes.select("lang", "length", F.col("prefix").cast("string"), F.inline(F.arrays_zip("next", "a")))
    return entries.groupBy("lang", "length", "prefix", F.col("next").cast("string").alias("next")).agg(F.sum("a").alias("a"))


def count_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Every phrase that occurs at least ``least`` times, and the number of words of each language.

    The phrases have ``lang, length, phrase, prefix, a``.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).filter("text is not null")
    with small_batches(docs.sparkSession):
        frequent = frequent_hashes(texts, range(1, 3), least)
        if longest > 2:
            frequent = frequent.unionAll(frequent_hashes(texts, range(3, longest + 1), least, bitmap_of(frequent)))
        counted = stored(extensions(texts, longest, bitmap_of(frequent)), "phrase-counts")
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    phrases = counted.filter((F.col("a") >= least) & F.col("next").isNotNull()).select("lang", "length", phrase.alias("phrase"), "prefix", "a")
    return phrases, counted.filter("next is null and a > 0").select("lang", F.col("a").alias("n"))


def joined(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of every phrase of two or more words that no longer one subsumes.

    A phrase is cut in two where the cut explains it best: the score is the
    number of times it occurs more often than its parts, of ``l`` and ``r``
    occurrences, would meet by chance among ``n`` words, in thousandths.
    """
    several = phrases.filter("length > 1").withColumn("words", F.split("phrase", " "))
    cuts = several.select("lang", "phrase", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut")).select(
        "lang",
        "phrase",
        "a",
        "cut",
        joined(F.col("words"), 1, F.col("cut")).alias("first"),
        joined(F.col("words"), F.col("cut") + 1, F.col("length") - F.col("cut")).alias("rest"),
    )
    counts = phrases.select("lang", "phrase", "a")
    known = cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"]).join(totals, "lang")
    # The products may pass 64 bits.
    score = F.expr("(CAST(1000 * a AS DECIMAL(20)) * CAST(n AS DECIMAL(18))) DIV (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))")
    best = known.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    # One word more on either side: anything longer that holds a phrase occurs at most as often.
    longer = several.filter("length > 2")
    parts = F.array("prefix", joined(F.col("words"), 2, F.col("length") - 1))
    extended = longer.select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    alone = best.join(extended, ["lang", "phrase"], "left").filter(F.coalesce("most", F.lit(0)) < F.col("a"))
    return alone.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Only A-Z count as a-z.  Documents without a language share ``und``; null and
    empty texts have no words, and repeated rows count again.  A very long text
    is counted in one piece and needs some 20 times its size in memory.
    """
    phrases, totals = count_phrases(docs, longest, least)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(phrases, totals).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The leading collocations of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
