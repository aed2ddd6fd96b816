"""Document fingerprints from word chains that follow common words.

Common words stand evenly through running text and hardly at all in menus or
lists.  Each one anchors a signature: itself and the chain of content words that
follows.  The set of a document's signatures is its fingerprint.  Sets are
partitioned by length: two sets whose lengths lie too far apart cannot be alike,
so only sets from the same or neighbouring partitions are intersected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm.common import read_table
from stockyard.session import shuffle_partitions

# Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from he in is it not of on or that the this to was with "
    "das der des die ein eine für ist mit nicht und von zu "
    "au dans de du elle est et la le les ne pas pour que sur un une "
    "con del el en las los no por se su y"
).split()
# Likeness below this counts as 0; it sets the width of the length partitions.
LEAST_LIKENESS = 0.02


def with_signatures(frame: DataFrame, text: str, name: str) -> DataFrame:
    """``frame`` with the sorted set of hashed signatures of its column ``text``.

    A signature is an anchor with the next three content words and the anchors
    between them.  Case and punctuation do not count.  A text in which no anchor
    leads a whole chain has one signature, made of all its words.
    """
    others = frame.columns
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    split = frame.select(*others, F.concat(F.array(F.lit("")), words).alias("_words"))
    # A content word's hash is odd where an anchor leads it, and then covers the anchor.
    content = F.array_compact(
        F.zip_with(
            "_words",
            F.slice("_words", 2, F.size("_words")),
            lambda before, word: F.when(word.isNull() | word.isin(ANCHORS), None)
            .when(before.isin(ANCHORS), F.xxhash64(before, word).bitwiseOR(F.lit(1)))
            .otherwise(F.xxhash64(word).bitwiseAND(F.lit(-2))),
        )
    )
    linked = split.select(*others, "_words", content.alias("_content"))
    n = F.size("_content")
    chains = F.arrays_zip("_content", F.slice("_content", 2, n).alias("second"), F.slice("_content", 3, n).alias("third"))
    led = F.transform(
        F.when(n >= 3, F.slice(chains, 1, n - 2)).otherwise(F.slice(chains, 1, 0)),
        lambda chain: F.when(chain["_content"].bitwiseAND(F.lit(1)) == 1, F.xxhash64(chain)),
    )
    hashed = linked.select(*others, "_words", F.array_distinct(F.array_compact(led)).alias("_hashed"))
    whole = F.array(F.xxhash64(F.array_join("_words", " ")))
    return hashed.select(*others, F.when(F.size("_hashed") > 0, F.sort_array("_hashed")).otherwise(whole).alias(name))


def likeness(left: Column, right: Column, least: float = LEAST_LIKENESS) -> Column:
    """Jaccard likeness of two signature sets, 0 where it must lie below ``least``.

    Partition k holds the sets of length ``least ** -k`` up to the next power.
    A set has at most ``least`` times the length of one two partitions on.
    """
    partition = [F.floor(F.log(F.size(s)) / math.log(1 / least)) for s in (left, right)]
    shared = F.size(F.array_intersect(left, right))
    return (
        F.when(F.abs(partition[0] - partition[1]) > 1, 0.0)
        .when(left == right, 1.0)
        .otherwise(shared / (F.size(left) + F.size(right) - shared))
    )


def fingerprint(signatures: Column) -> Column:
    """A short text for a signature set: equal sets give equal texts."""
    return F.sha2(F.array_join(signatures.cast("array<string>"), ","), 256)


def with_next_text(docs: DataFrame) -> tuple[DataFrame, Window]:
    """Documents in ascending ``doc_id``, each beside the text of the next one.

    Ids are cut into ranges at approximate quantiles.  The first document of
    each range is added to the range before it, and the first of all to the
    last one, so that every range finds its next texts by itself.  Such added
    rows are marked ``guest``; drop them after the last use of the window.
    Null ids come first, null texts are empty, and repeated ids follow each
    other in the order of their texts' hashes.
    """
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(2**63))).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = 2 * shuffle_partitions(docs.sparkSession)
    shares = [k / ranges for k in range(1, ranges)]
    found = texts.agg(F.min("key").alias("first"), F.percentile_approx("key", shares, 20 * ranges).alias("cuts")).first()
    first, cuts = found["first"], sorted({c for c in found["cuts"] or [] if c > found["first"]})
    # Two steps find the range of a key: a group of cuts, then its place in the group.
    step = math.isqrt(len(cuts)) + 1
    groups = [cuts[k : k + step] for k in range(0, len(cuts), step)]
    array = "array<bigint>"

    def upto(bounds: Column) -> Column:
        return F.size(F.filter(bounds, lambda b: b <= F.col("key")))

    heads = F.lit([g[0] for g in groups]).cast(array)
    members = F.array(F.array().cast(array), *(F.lit(g).cast(array) for g in groups))
    ranged = texts.withColumn("group", upto(heads)).withColumn(
        "range", F.greatest(F.col("group") - 1, F.lit(0)) * step + upto(F.element_at(members, F.col("group") + 1))
    )
    own = F.struct("range", F.lit(0).alias("guest"))
    before = F.struct((F.col("range") - 1).alias("range"), F.lit(1).alias("guest"))
    last = F.struct(F.lit(len(cuts)).alias("range"), F.lit(2).alias("guest"))
    is_head = F.array_contains(F.element_at(members, F.col("group") + 1), F.col("key"))
    places = F.when(F.col("key") == F.lit(first), F.array(own, last)).when(is_head, F.array(own, before)).otherwise(F.array(own))
    order = Window.partitionBy("range").orderBy("guest", "key", F.xxhash64("text"))
    spread = ranged.select("doc_id", "key", "text", F.inline(places))
    return spread.withColumn("next_text", F.coalesce(F.lead("text").over(order), F.lit(""))), order


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The copy has the text's second half replaced by as much of the next
    document's beginning.  ``near_next`` compares the text with that next
    document.  Repeated rows each get a result; no rows give none.
    """
    texts, order = with_next_text(docs)
    half = F.floor(F.col("n_chars") / 2)
    edited = texts.withColumn("n_chars", F.length("text").cast("long")).select(
        "doc_id", "key", "range", "guest", "text", "n_chars",
        F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next_text", F.lit(1), half.cast("int"))).alias("edited"),
    )
    signed = with_signatures(with_signatures(edited, "text", "signatures"), "edited", "edited_signatures")
    return (
        signed.withColumn("next_signatures", F.lead("signatures").over(order))
        .filter(F.col("guest") == 0)
        .select(
            "doc_id",
            "n_chars",
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            fingerprint(F.col("signatures")).alias("fingerprint"),
            fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
            likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
            likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, with its likeness to an edited copy and to the next document."""
    return fingerprint_edits(read_table(spark, folder, "documents"))
