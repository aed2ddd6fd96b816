"""Quality rules: lines that many documents of a host share.

Navigation, notices and other boilerplate repeat line by line across a host's
documents.  Lines are hashed after normalising, each line's documents are
counted per host, and lines above the limit are taken out.  A document is
rejected when little of it is left.  Copies of one text count as one document,
so a text is not rejected for having been delivered often.

Before that, a document fails outright when it has too few words or repeats
itself too much.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.common import BROADCAST_ROWS, SPACE, read_table, stored

# A line is boilerplate when more documents of its host hold it than both limits.
# The share decides; the count only keeps chance repeats on small hosts apart.
DOCUMENTS_LIMIT = 2
HOST_SHARE_LIMIT = 0.01
# The share of a document's letters that must lie outside boilerplate lines.
LEAST_LEFT = 0.3
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SALTS = 16


def normal(line: Column) -> Column:
    """The letters and digits of a line, in lower case."""
    return F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", "")


def measure(docs: DataFrame) -> DataFrame:
    """One row per document with its counts and its distinct hashed lines; ``doc`` is the document itself.

    A null text has no words.  ``row`` tells repeated documents apart; ``host``
    is the source, null ones together; ``lines`` holds a hash and the number of
    letters and digits of each distinct line.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split("text", f"[{SPACE}]+"), "")
    worded = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    split = docs.select(F.struct("*").alias("doc"), F.coalesce("source", F.lit("")).alias("host"), text.alias("text")).select(
        F.monotonically_increasing_id().alias("row"),
        "doc",
        "host",
        F.xxhash64("text").alias("content"),
        words.alias("words"),
        worded.alias("lines"),
        F.length(F.regexp_replace("text", f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    )
    # Windows of three words, by hash.
    n = F.size("words")
    windows = F.when(n >= 3, F.slice(F.arrays_zip("words", F.slice("words", 2, n), F.slice("words", 3, n)), 1, n - 2))
    hashed = split.select(
        "*", F.transform(F.coalesce(windows, F.array()), lambda window: F.xxhash64(window)).alias("windows")
    )
    # Only documents with a repeated window sort their windows to find where the repeats stand.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = hashed.select(
        "*", F.when(repeats, F.sort_array(F.transform("windows", lambda window, at: F.struct(window.alias("hash"), at.alias("at"))))).alias("sorted")
    )
    following = F.slice("sorted", 2, F.size("sorted"))
    twice = F.flatten(F.zip_with("sorted", following, lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>"))))
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda at: F.array(at, at + 1, at + 2))))
    return placed.select(
        "row",
        "doc",
        "host",
        "content",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.when(F.col("sorted").isNotNull(), F.size(covered)), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.transform(F.array_distinct(F.transform("lines", normal)), lambda line: F.struct(F.xxhash64(line).alias("hash"), F.length(line).alias("size"))).alias("lines"),
    )


def frequent_lines(lines: DataFrame, documents_limit: int, host_share: float) -> DataFrame:
    """Host and hash of every line that more than the limits' documents hold.

    Lines without letters and digits separate others and are never boilerplate.
    """
    counts = lines.filter("size > 0").groupBy("host", "hash").agg(F.count_distinct("content").alias("documents")).filter(F.col("documents") > documents_limit)
    hosts = lines.groupBy("host").agg(F.approx_count_distinct("content").alias("all_documents"))
    return counts.join(hosts, "host").filter(F.col("documents") > host_share * F.col("all_documents")).select("host", "hash")


def clean_documents(docs: DataFrame, documents_limit: int = DOCUMENTS_LIMIT, host_share: float = HOST_SHARE_LIMIT) -> DataFrame:
    """One row per document: ``doc`` as it came, its counts and verdict, and ``text`` without boilerplate lines.

    ``text`` is null for documents that are not kept.
    """
    measured = stored(measure(docs), "line-measures")
    lines = measured.select("row", "host", "content", F.inline("lines"))
    frequent = stored(frequent_lines(lines, documents_limit, host_share), "frequent-lines")
    # A line of many documents is spread over several tasks.
    salted = frequent.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    removed = stored(
        lines.withColumn("salt", F.pmod(F.hash("row"), F.lit(SALTS)))
        .join(salted, ["host", "hash", "salt"])
        .groupBy("row")
        .agg(F.sum("size").alias("removed"), F.collect_list("hash").alias("boilerplate")),
        "removed-lines",
    )
    hashes = removed.select(F.sum(F.size("boilerplate") + 1)).first()[0] or 0
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda held, line: held + line["size"])
    left = 1 - F.coalesce("removed", F.lit(0)) / F.greatest("total", F.lit(1))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    remaining = F.filter(F.split("doc.text", "\n"), lambda line: ~F.array_contains("boilerplate", F.xxhash64(normal(line))))
    text = F.when(F.col("boilerplate").isNull(), F.col("doc.text")).otherwise(F.array_join(remaining, "\n"))
    return (
        measured.withColumn("total", total)
        .drop("lines", "host", "content")
        .join(F.broadcast(removed) if hashes <= BROADCAST_ROWS else removed, "row", "left")
        .withColumns({"base_failed": failed, "share_left": left})
        .withColumn("kept", ~F.col("base_failed") & (F.col("share_left") >= LEAST_LEFT))
        .withColumn("text", F.when(F.col("kept"), text))
        .drop("row", "total", "removed", "boilerplate")
    )


def judge_lines(docs: DataFrame, documents_limit: int = DOCUMENTS_LIMIT, host_share: float = HOST_SHARE_LIMIT) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``share_left``, ``kept`` and ``text``.

    ``text`` is a kept document's text without its boilerplate lines, null for
    the others.  Repeated rows are judged alike.  A document without text fails.
    """
    judged = clean_documents(docs.select("doc_id", "source", "text"), documents_limit, host_share)
    return judged.select("doc.doc_id", *judged.drop("doc").columns)


def without_boilerplate(docs: DataFrame, documents_limit: int = DOCUMENTS_LIMIT, host_share: float = HOST_SHARE_LIMIT) -> DataFrame:
    """The documents that pass the quality rules, with all their columns, their texts without boilerplate lines.

    ``n_chars``, where there is one, is the length of the text that is left.
    """
    kept = clean_documents(docs, documents_limit, host_share).filter("kept")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*(changed.get(name, F.col("doc")[name]).alias(name) for name in docs.columns))


def document_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, and the text that is left of it."""
    return judge_lines(read_table(spark, folder, "documents"))
