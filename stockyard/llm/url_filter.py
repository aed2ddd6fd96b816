"""URL verdicts from host and path rules, and from boosted trees where no rule fits.

The trees see only what a URL looks like: its length and depth, its share of
digits, its character entropy, its number of parameters, and how URLs with the
same host suffix are judged.  URLs that a rule covers are the labelled examples.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.common import read_table, sized, stored

# Host, path and verdict. A rule covers its host and all hosts below it.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
LABELLED_URLS = 20_000
TREES, DEPTH = 12, 4
# A suffix's share of blocked URLs is mixed with so many at the overall share.
PRIOR_URLS = 1000
FEATURES = ["length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "suffix_blocked", "suffix_urls"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(known, parts, 1), _UPPER, _LOWER), F.regexp_extract(known, parts, 2)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Rule text and verdict of the longest rule that fits, else null."""
    fitting = [
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(start),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for name, start, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    return F.coalesce(*fitting)


def lexical_features(pages: DataFrame) -> DataFrame:
    """``pages`` with the features that only need the URL, and its host ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    characters = F.array_distinct(F.split(url, ""))
    entropy = F.aggregate(
        F.transform(characters, lambda c: (F.length(url) - F.length(F.replace(url, c))) / length),
        F.lit(0.0),
        lambda total, share: total - F.when(share > 0, share * F.log2(share)).otherwise(0.0),
    )
    return pages.withColumns(
        {
            "length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "depth": F.size(F.array_remove(F.split("path", "/"), "")).cast("double"),
            "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]+", "")) / length,
            "entropy": entropy,
            "parameters": F.when(url.contains("?"), F.size(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&"))).otherwise(0).cast("double"),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


def suffix_statistics(labelled: DataFrame, overall: float) -> DataFrame:
    """Per host suffix, the share of labelled URLs that are blocked, and the log of their number.

    Each rule's URLs are held out in turn, and the share without them is drawn
    towards the ``overall`` one.  What counts is how far all these shares lie on
    one side of it, so no single rule decides how a whole suffix is seen.
    """
    blocked = F.sum((F.col("verdict") == "block").cast("long")).alias("blocked")
    ruled = labelled.groupBy("suffix", "rule").agg(blocked, F.count("*").alias("urls"))
    sums = ruled.groupBy("suffix").agg(
        F.sum("blocked").alias("blocked"), F.sum("urls").alias("urls"), F.max("urls").alias("most"), F.collect_list(F.struct("blocked", "urls")).alias("rules")
    )
    prior = F.lit(float(overall))
    without = F.transform("rules", lambda rule: (F.col("blocked") - rule["blocked"] + PRIOR_URLS * prior) / (F.col("urls") - rule["urls"] + PRIOR_URLS))
    # A suffix with one rule has nothing left: the prior itself, not a rounded quotient.
    share = F.when(F.size("rules") > 1, F.greatest(F.array_min(without), F.least(prior, F.array_max(without)))).otherwise(prior)
    return sums.select("suffix", share.alias("suffix_blocked"), F.log1p(F.col("urls") - F.col("most")).alias("suffix_urls"))


def judge_urls(pages: DataFrame, rules=RULES, labelled_urls: int = LABELLED_URLS) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    The trees are fitted on at most ``labelled_urls`` URLs that rules cover, the
    ones with the lowest hashes.  When those have fewer than two different
    verdicts there is nothing to learn: their one verdict, or else ``allow``,
    then holds for every page without a rule.  Repeated rows are judged alike.
    """
    parts = pages.select("page_id", "url")
    host, path = url_parts(F.col("url"))
    parts = parts.withColumns({"host": host, "path": path})
    fit = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = lexical_features(parts.withColumn("match", fit)).select("*", "match.rule", "match.verdict").drop("match")
    judged = stored(ruled, "url-features")

    labelled = judged.filter(F.col("rule").isNotNull())
    overall = labelled.select(F.avg((F.col("verdict") == "block").cast("double"))).first()[0] or 0.0
    suffixes = stored(suffix_statistics(labelled, overall), "url-suffixes")
    described = judged.join(sized(suffixes), "suffix", "left").fillna({"suffix_blocked": overall, "suffix_urls": 0.0})
    verdicts = sorted(r["verdict"] for r in labelled.select("verdict").distinct().collect())
    if len(verdicts) < 2:
        learned = F.lit(verdicts[0] if verdicts else "allow")
        return described.select("page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"))

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    sample = described.filter(F.col("rule").isNotNull()).orderBy(F.xxhash64("url"), "url").limit(labelled_urls)
    examples = assembler.transform(sample).select("features", (F.col("verdict") == "block").cast("double").alias("label"))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7).fit(examples)
    scored = trees.transform(assembler.transform(described))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the URL of every page."""
    return judge_urls(read_table(spark, folder, "pages"))
