"""Groups of near-duplicate documents, found with MinHash bands and odd sketches.

Documents are alike when their sets of word shingles have a Jaccard similarity
of at least 0.8.  MinHash samples place alike documents in a common band.  An
odd sketch folds the same samples into a parity bitmap; the bits in which two
bitmaps differ tell high similarities apart well, so few candidates need their
whole sets compared.  Only that comparison makes a link.

Documents with equal sets form one class and are compared once.  A band shared
by many documents is not expanded into pairs: in each round every document meets
a few elected leaders and is compared with the most similar one, and bands that
lie within one group drop out.  What remains parted after the rounds is compared
across groups in full, so a link is only missed by the small chances that bands
and sketches leave.  There a second bitmap, the parity of the whole set, rules
pairs out with certainty: two sets differ in at least as many shingles as their
bitmaps do in bits.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.common import numbered, read_table, sized, stored, without
from stockyard.llm.shingles import shingle_set

SIMILARITY_PERCENT = 80
# At similarity 0.8, 36 bands of 6 samples miss a link with a chance of 2 in 100,000.
BANDS, BAND_SAMPLES = 36, 6
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 1024
# Pairs whose sketches tell a similarity below this are not compared.
# That misses a link at similarity 0.8 with a chance of 2 in a million, far less than the bands do.
LEAST_ESTIMATE = 0.65
LEADER_ROUNDS = 3
_random = np.random.default_rng(20)
_FACTORS = (_random.integers(0, 1 << 32, (SAMPLES, 1), np.uint32) | np.uint32(1)).astype(np.uint32)
_SHIFTS = _random.integers(0, 1 << 32, (SAMPLES, 1), np.uint32)
_BAND_FACTORS = _random.integers(0, 1 << 63, (BANDS, BAND_SAMPLES), np.uint64) | np.uint64(1)
_SKETCH_FACTORS = _random.integers(0, 1 << 63, SAMPLES, np.uint64) | np.uint64(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The least of each of the hash functions over a set of shingle hashes."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(keys), 1024):
        np.minimum(least, (keys[at : at + 1024] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One hash per band of samples; the factors tell the bands apart."""
    mixed = (samples.reshape(BANDS, BAND_SAMPLES).astype(np.uint64) + np.uint64(1)) * _BAND_FACTORS
    return (mixed ^ (mixed >> np.uint64(29))).sum(axis=1, dtype=np.uint64).view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The parity of the number of samples that hash to each bit, as 64-bit words."""
    bits = ((samples.astype(np.uint64) + np.uint64(1)) * _SKETCH_FACTORS) >> np.uint64(64 - int(math.log2(SKETCH_BITS)))
    return np.packbits((np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.int64)


def set_parity(shingles: np.ndarray) -> np.ndarray:
    """The parity of the number of shingles that hash to each bit, as 64-bit words."""
    bits = (shingles >> np.uint64(64 - int(math.log2(SKETCH_BITS)))).astype(np.int64)
    return np.packbits((np.bincount(bits, minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.int64)


def most_differing_bits(similarity: float) -> int:
    """Bits in which the sketches of two sets of that similarity are expected to differ."""
    return int(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS)))


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, content, bands, sketch, parity``.

    ``content`` is a digest of the set of shingles.  Documents without words have
    an empty set and no bands.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch[1].to_pylist():
                shingles = shingle_set(text, words)
                samples = minhash(shingles)
                digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                rows.append((len(shingles), digest, band_keys(samples) if len(shingles) else [], odd_sketch(samples), set_parity(shingles)))
            sizes, digests, *arrays = zip(*rows, strict=True) if rows else ([], [], [], [], [])
            numbers = pa.list_(pa.int64())
            yield pa.record_batch(
                [batch[0], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), *(pa.array(a, numbers) for a in arrays)],
                names=["doc_id", "n_shingles", "content", "bands", "sketch", "parity"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
    return texts.mapInArrow(sketch, "doc_id long, n_shingles long, content binary, bands array<long>, sketch array<long>, parity array<long>")


def shingle_arrays(docs: DataFrame, words: int) -> DataFrame:
    """``id`` and the whole set of shingle hashes of each document."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sets = [shingle_set(text, words).view(np.int64) for text in part[1].to_pylist()]
                yield pa.record_batch([part[0], pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(whole, "id long, shingles array<long>")


def differing_bits(left: str, right: str) -> Column:
    return sum((F.bit_count(F.col(left)[k].bitwiseXOR(F.col(right)[k])) for k in range(SKETCH_BITS // 64)), F.lit(0))


def first_shared_band(left: str, right: str) -> Column:
    return F.coalesce(*(F.when(F.col(left)[k] == F.col(right)[k], F.col(left)[k]) for k in range(BANDS)))


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest reachable id, for every id in ``links(a, b)``.

    Links are rewired to ever smaller neighbours, alternating between larger and
    smaller ones, until every id hangs on the smallest of its component.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    while True:
        edges = stored(edges, "edges")
        roots = edges.select("b").distinct()
        # Done when every id hangs on one root and no root hangs on another.
        if edges.select("a").unionAll(roots).groupBy("a").count().filter("count > 1").isEmpty():
            return edges.toDF("id", "component").unionAll(roots.select("b", "b"))
        both = edges.unionAll(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = smaller.filter("a <> b").distinct()


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    shared = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("left", "right")))
    union = F.size("left") + F.size("right") - F.col("shared")
    return shared.filter(100 * F.col("shared") >= SIMILARITY_PERCENT * union).select("a", "b")


def link_classes(docs: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """``id`` and ``component`` of every class that has a link to another.

    ``classes`` has ``id, n_shingles, bands, sketch, parity``, one row per distinct set.
    """
    banded = classes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").count().filter("count > 1").select("band")
    members = stored(banded.join(shared, "band"), "band-members")
    ids = stored(members.select("id").distinct(), "band-ids")
    sketches = stored(classes.join(sized(ids), "id", "left_semi").select("id", "sketch"), "band-sketches")
    chosen = docs.select("doc_id", "text").join(sized(ids).withColumnRenamed("id", "doc_id"), "doc_id", "left_semi")
    sets = stored(shingle_arrays(chosen, words).dropDuplicates(["id"]), "shingle-sets")
    limit = most_differing_bits(LEAST_ESTIMATE)

    groups = ids.withColumn("component", F.col("id"))
    for step in range(LEADER_ROUNDS + 1):
        grouped = members.join(groups, "id")
        parted = grouped.groupBy("band").agg(
            F.min(F.struct(F.xxhash64("id", F.lit(step)), "id", "component")).alias("leader"),
            F.min("component").alias("least"),
            F.max("component").alias("most"),
        )
        open_bands = stored(grouped.join(parted.filter("least <> most"), "band").select("band", "id", "component", "leader"), "open-bands")
        if open_bands.isEmpty():
            break
        if step < LEADER_ROUNDS:
            met = open_bands.filter("component <> leader.component").select(F.col("id").alias("a"), F.col("leader.id").alias("b")).distinct()
            bits = (
                met.join(sketches.toDF("a", "left"), "a")
                .join(sketches.toDF("b", "right"), "b")
                .select("a", "b", differing_bits("left", "right").alias("bits"))
                .filter(F.col("bits") <= limit)
            )
            pairs = bits.groupBy("a").agg(F.min_by("b", F.struct("bits", "b")).alias("b"))
        else:
            rows = open_bands.select("band", "id", "component").join(classes, "id").select("id", "band", "component", "sketch", "bands", "parity", "n_shingles")
            left = rows.toDF("a", "band", "left_component", "left", "left_bands", "left_parity", "left_size")
            right = rows.toDF("b", "band", "right_component", "right", "right_bands", "right_parity", "right_size")
            crossing = left.join(right, "band").filter(F.col("left_component") < F.col("right_component"))
            # Sets at the least similarity differ in (1 - s) / (1 + s) of their summed sizes.
            most = (100 - SIMILARITY_PERCENT) * (F.col("left_size") + F.col("right_size"))
            possible = crossing.filter((100 + SIMILARITY_PERCENT) * differing_bits("left_parity", "right_parity") <= most)
            alike = possible.filter(differing_bits("left", "right") <= limit)
            # Two documents meet in every band they share; only the first counts.
            pairs = alike.filter(F.col("band") == first_shared_band("left_bands", "right_bands")).select("a", "b")
        # Links join whole components, so only components take part in the search.
        linked = (
            confirmed(pairs, sets)
            .join(groups.toDF("a", "left"), "a")
            .join(groups.toDF("b", "right"), "b")
            .select(F.col("left").alias("a"), F.col("right").alias("b"))
        )
        joined = connected(linked).toDF("component", "smallest")
        groups = stored(
            groups.join(joined, "component", "left").select("id", F.coalesce("smallest", "component").alias("component")), "groups"
        )
    return groups


def group_documents(docs: DataFrame, words: int = 5) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id among the documents reachable over links,
    and ``kept`` marks the document with that id.  Shingles are runs of ``words``
    words; a shorter text is one shingle.  Texts without words, null ones too,
    are linked with nothing.  A document without an id is never linked and always
    kept, with a null component.  Repeated rows get equal results.
    """
    sketched = stored(sketch_documents(docs, words), "sketches")
    linkable = sketched.filter("n_shingles > 0 and doc_id is not null")
    first = F.min(F.struct("doc_id", "n_shingles", "bands", "sketch", "parity")).alias("first")
    classes = stored(
        linkable.groupBy("content").agg(first).select("content", "first.*").withColumnRenamed("doc_id", "id"), "classes"
    )
    groups = link_classes(docs, classes, words)
    components = classes.select("content", "id").join(groups, "id", "left").select("content", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return (
        sketched.select("doc_id", "n_shingles", "content")
        .join(components, "content", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns.

    Rows are told apart by numbers of their own, so documents that share an id,
    or have none, are compared like all others.
    """
    rows = numbered(docs)
    groups = group_documents(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")))
    others = stored(groups.filter(~F.col("kept")).select(F.col("doc_id").alias("row"), "component_id"), "grouped-rows")
    members = others.unionAll(others.select("component_id", "component_id").distinct())
    named = rows.select("row", F.col("doc.doc_id").alias("doc_id")).join(members, "row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    return without(rows, members.join(first, "row", "left_anti").select("row"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of four words."""
    return group_documents(read_table(spark, folder, "documents"), words=4)
