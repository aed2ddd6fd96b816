"""Collocations against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from stockyard.llm import phrases
from tests.llm.helpers import ODD, documents


def plain(rows: list, longest: int, least: int, best: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for language, text in rows:
        language = "und" if language is None else language
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[language] += len(words)
            for size in range(1, longest + 1):
                counts.update((language, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    frequent = {key: a for key, a in counts.items() if a >= least}
    subsumed = {
        (language, words[i:j])
        for (language, words), a in frequent.items()
        for i in range(len(words))
        for j in range(i + 1, len(words) + 1)
        if j - i < len(words) and a >= counts[language, words[i:j]]
    }
    found = defaultdict(list)
    for (language, words), a in frequent.items():
        if len(words) > 1 and (language, words) not in subsumed:
            n = totals[language]
            cuts = [(counts[language, words[:k]], counts[language, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            found[language].append((-score, -a, " ".join(words).encode(), left, right, n))
    return sorted(
        (language, rank, phrase.decode(), -a, left, right, n, -score)
        for language, members in found.items()
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(members)[:best], 1)
    )


def made_up(count: int) -> list[tuple]:
    random.seed(5)
    words = ["the", "The", "new", "york", "stock", "exchange", "ÄB", "äb", "x\x1cy", " ", "日本"]
    spaces = [" ", " ", "  ", "\t", ". ", "\n", ", ", "\r\n"]
    texts = ["".join(random.choice(words) + random.choice(spaces) for _ in range(random.randint(0, 30))) for _ in range(count)]
    fixed = "New York Stock Exchange is open; new york stock exchange is open"
    return [(random.choice([None, "en", "fr", ""]), text) for text in texts + [fixed] * (count // 10)]


def test_equals_plain_counting(spark, monkeypatch):
    # Small blocks, so that phrases are added up over several.
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 2_000)
    rows = made_up(600) + [("en", text) for text in ODD]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS a", "2 AS prefix", "3 AS rank").repartition(4)
    for longest, least, best in ((5, 8, 2000), (3, 20, 5)):
        found = phrases.collocations(docs, longest, least, best).collect()
        assert sorted(tuple(row) for row in found) == plain(rows, longest, least, best)


def test_few_rare_phrases_are_counted_in_full(spark, monkeypatch):
    monkeypatch.setattr(phrases, "FEWEST_BITS", 1 << 15)
    kept, store = {}, phrases.stored
    monkeypatch.setattr(phrases, "stored", lambda frame, name: kept.setdefault(name, store(frame, name)))
    # Every pair of these words is frequent, nearly every longer phrase is rare.
    random.seed(7)
    rows = [("en", " ".join(f"w{random.randrange(40)}" for _ in range(300))) for _ in range(100)]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), 5, 8).collect()
    assert sorted(tuple(row) for row in found) == plain(rows, 5, 8, 2000)
    longer = kept["phrase-counts"].filter("length > 2")
    assert longer.filter("a < 8").count() < 1000 < len({tuple(text.split()[i : i + 3]) for _, text in rows for i in range(298)}) / 20


def test_products_beyond_64_bits_are_exact(spark):
    big = 3_000_000_000_000_007
    rows = [("en", 1, "a", "", big), ("en", 1, "b", "", big - 2), ("en", 2, "a b", "a", 2_999_999_999_999)]
    counts = spark.createDataFrame(rows, "lang string, length int, phrase string, prefix string, a long")
    totals = spark.createDataFrame([("en", 9 * 10**16)], "lang string, n long")
    row = phrases.score_phrases(counts, totals).first()
    assert row["score"] == 1000 * 2_999_999_999_999 * 9 * 10**16 // (big * (big - 2))


def test_no_documents_and_no_words_give_no_phrases(spark):
    docs = documents(spark, [None, "", " . \n"])
    assert phrases.collocations(docs).count() == phrases.collocations(docs.limit(0)).count() == 0


def test_texts_are_counted_in_small_batches(spark, monkeypatch):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, rows, store = spark.conf.get(setting), [], phrases.stored
    monkeypatch.setattr(phrases, "stored", lambda frame, name: rows.append(int(spark.conf.get(setting))) or store(frame, name))
    phrases.count_phrases(documents(spark, ["a b c"]))
    assert rows == [1000] * 3
    assert spark.conf.get(setting) == before
