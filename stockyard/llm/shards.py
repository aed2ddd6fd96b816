"""Shards of nearly equal size, cut from a key order at sampled splitters.

Documents are ordered by a hash of their text, so equal texts stand next to each
other, and copies by a hash of their row.  A sample in which a document appears
in proportion to its size gives the quantiles at which that order is cut into
ranges of about equal size.  Each range is sorted by its own task; one with too
many rows, such as a range full of empty texts, is divided further.  Exact sizes
per range then place every document in the order as a whole, and the shards are
equal stretches of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm.common import numbered, read_table, stored

SHARDS = 8
# Equal texts within a range stay together, so a shard is off by about one range: 1%.
RANGES_PER_SHARD = 128
# Larger tables get more ranges, each with about so many rows, up to a number whose splitters stay small.
ROWS_PER_RANGE = 1_000_000
MOST_RANGES = 1 << 14
DRAWS_PER_RANGE = 64
# A range with more than twice its share of the rows is divided, unless it is this small.
SMALL_RANGE = 1_000
# A place in the order is a whole number that a double holds: text hash, then row hash.
TEXT_BITS, ROW_BITS = 36, 17


def keyed(docs: DataFrame, row: Column) -> DataFrame:
    """Size, checksum and place in the order of every document, without its text; stored."""
    text = F.coalesce(F.col("text"), F.lit(""))
    place = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS), ROW_BITS) + F.shiftrightunsigned(F.xxhash64("row"), 64 - ROW_BITS)
    return stored(
        docs.withColumn("row", row).select(
            "row",
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("content"),
            place.alias("place"),
        ),
        "shard-keys",
    )


def splitters(keys: DataFrame, total: int, ranges: int) -> list[int]:
    """The places that cut the order into ``ranges`` parts of about equal size.

    Every document is drawn in proportion to its size, the largest several times.
    The first cut within the copies of a text moves to where they begin, so only
    a text that fills more than a range is cut.
    """
    chance = F.shiftrightunsigned(F.xxhash64("row", F.lit("draw")), 11) / F.lit(float(1 << 53))
    times = F.floor(F.col("size") * (ranges * DRAWS_PER_RANGE / total) + chance).cast("int")
    draws = keys.select("place", times.alias("times")).filter("times > 0").select(F.explode(F.array_repeat("place", F.col("times"))).alias("place"))
    quantiles = [k / ranges for k in range(1, ranges)]
    cuts = draws.agg(F.percentile_approx("place", quantiles, 16 * ranges)).first()[0] or []
    texts = [cut >> ROW_BITS for cut in cuts]
    return [cut if k and texts[k - 1] == texts[k] else texts[k] << ROW_BITS for k, cut in enumerate(cuts)]


def range_of(place: Column, cuts: list[int]) -> Column:
    """The number of cuts at or below a place, by halving."""
    table = F.lit(cuts)
    steps = F.lit([1 << k for k in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= place, at + step).otherwise(at))


def assign(keys: DataFrame, shards: int) -> DataFrame:
    """The rows of ``keyed`` with the ``shard`` and the ``slot`` in it of each."""
    rows, total = keys.agg(F.count("*"), F.sum("size")).first()
    ranges = min(max(shards * RANGES_PER_SHARD, (rows or 0) // ROWS_PER_RANGE), MOST_RANGES)
    cuts = splitters(keys, total or 1, ranges)
    ranged = keys.withColumn("range", range_of(F.col("place"), cuts) if cuts else F.lit(0))
    most = max(SMALL_RANGE, 2 * rows // ranges)
    counts = ranged.groupBy("range").agg(F.ceil(F.count("*") / most).alias("parts"))
    part = F.shiftrightunsigned((F.col("place") % (1 << ROW_BITS)) * F.col("parts"), ROW_BITS)
    divided = stored(ranged.join(F.broadcast(counts), "range").withColumn("part", part).drop("parts", "place"), "shard-ranges")

    # At most a row and a half for each range.
    sizes = divided.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(
        "range",
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("first_byte"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first_row"),
    )
    ordered = Window.partitionBy("range", "part").orderBy("content", "row")
    copies = Window.partitionBy("range", "part", "content")
    numbered_rows = divided.select(
        "*", F.row_number().over(ordered).alias("nth"), F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("upto")
    ).select("*", ((F.min(F.col("upto") - F.col("size")).over(copies) + F.max("upto").over(copies)) / 2).alias("middle"))
    shard = F.least(F.floor((F.col("first_byte") + F.col("middle")) * (shards / (total or 1))), F.lit(shards - 1)).cast("int")
    placed = stored(
        numbered_rows.join(F.broadcast(begins), ["range", "part"]).select(
            "row", "doc_id", "size", "text_crc32", shard.alias("shard"), (F.col("first_row") + F.col("nth") - 1).alias("position")
        ),
        "shard-places",
    )
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "row", "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's length in UTF-8 plus 1 for its end; a null text counts
    as empty.  The shards' sizes are nearly equal, and ``slot`` numbers a shard's
    documents from 0 without gaps.  Repeated rows are placed one by one, and
    documents without an id like all others.  One document larger than a shard
    leaves the others short.
    """
    return assign(keyed(docs, F.monotonically_increasing_id()), shards).drop("row")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents to the new folder ``path``, one subfolder ``shard=N`` each, in slot order.

    The documents must not have columns named ``shard`` or ``slot``.
    """
    rows = numbered(docs)
    places = assign(keyed(rows.select("row", "doc.doc_id", "doc.text"), F.col("row")), shards).select("row", "shard", "slot")
    # Ranges of slots keep a shard's files in order and let several tasks write one shard.
    ordered = rows.join(places, "row").select("doc.*", "shard", "slot").repartitionByRange("shard", "slot")
    ordered.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document; ``law`` names what the shards have in common, their bytes."""
    placed = shard_documents(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
