"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from stockyard.llm import lexical_search
from tests.llm.helpers import ODD, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(texts: list, queries: list, best: int) -> list[tuple]:
    counts = {k: Counter(terms(text)) for k, text in enumerate(texts) if terms(text)}
    n_docs, length = len(counts), sum(sum(c.values()) for c in counts.values())
    documents_with = Counter(term for c in counts.values() for term in c)
    rows = []
    for item, query in enumerate(queries):
        scored = []
        for doc, c in counts.items():
            m = 25 + 75 * sum(c.values()) * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * documents_with[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(query)
            )
            scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:best], 1) if score < 0]
    return rows


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "DOCUMENT_BLOCK", 100)
    monkeypatch.setattr(lexical_search, "STEP", 8)
    random.seed(2)
    words = [f"{a}{b}" for a in ("the", "Of", "ça", "x9", "ß") for b in range(30)]
    common = [1 / (k + 1) for k in range(len(words))]
    texts = [*ODD, *("".join(w + random.choice([" ", "-", "\x7f", "\n"]) for w in random.choices(words, common, k=random.randint(0, 60))) for _ in range(1500))]
    # More than 64 distinct terms, repeats, no terms, unknown terms.
    queries = [" ".join(random.choices(words, k=k)) for k in (1, 5, 30, 300)] + ["the0 the0 the0 cat", "", None, "?!", "unheardof"]
    items = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string")
    docs = documents(spark, texts, extra="n terms item score").repartition(3)
    for size in (2_000_000, 500):
        monkeypatch.setattr(lexical_search, "QUERY_BLOCK", size)
        rows = lexical_search.search_documents(docs, items).collect()
        assert sorted(tuple(row) for row in rows) == plain(texts, queries, 10)


def test_ties_go_by_id_and_repeated_rows_count_one_by_one(spark):
    docs = documents(spark, ["a cat", "a cat", "a dog", "a cow"])
    docs = docs.unionAll(docs.filter("doc_id = 1")).unionAll(docs.filter("doc_id = 0").selectExpr("CAST(NULL AS BIGINT)", "text", "lang", "source", "n_chars"))
    items = spark.createDataFrame([(7, "cat"), (7, "cat"), (None, "dog")], "item_id long, text string")
    rows = sorted((row["item_id"] or 0, row["rank"], row["doc_id"]) for row in lexical_search.search_documents(docs, items).filter("doc_id IS NOT NULL").collect())
    assert rows == [(0, 1, 2)] + sorted([(7, 1, 0), (7, 2, 1), (7, 3, 1)] * 2)
    assert lexical_search.search_documents(docs, items).filter("doc_id IS NULL AND rank = 4").count() == 2


def test_empty_tables_give_no_rows(spark):
    docs = documents(spark, ["a cat"])
    items = spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0
