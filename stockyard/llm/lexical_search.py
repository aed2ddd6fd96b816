"""Ranked search: the documents that match the rare words of a query best.

The score of a document is a sum over the query's terms in whole numbers: a
weight that grows with a term's rarity, times a share that grows with the term's
occurrences and falls with the document's length.

A task takes its documents in blocks and keeps one presence bitmap per term.
For each query, bit operations turn the bitmaps of its terms into one mask per
document that says which terms match, and documents with the same mask form a
group.  The best occurrence of each term in the block limits what a mask can
score.  Masks are evaluated from the highest limit down, and once the limit
falls below the last place of the ranking no further document can enter it.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm.byte_pair import blocks
from stockyard.llm.common import read_table, stored

BEST = 10
# Queries are searched together in blocks of about so many characters, each with one pass over the documents.
QUERY_BLOCK = 2_000_000
DOCUMENT_BLOCK = 8192
# Documents that are scored at least before the ranking is looked at again.
STEP = 64
# Stands for a document without an id, which comes after all others.
_NO_ID = (1 << 63) - 1

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
_PARTING = bytes(c for c in range(128) if not chr(c).isalnum())
_TERMS = bytes.maketrans(string.ascii_uppercase.encode() + _PARTING, string.ascii_lowercase.encode() + b" " * len(_PARTING))


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(_TERMS).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts`` of every document that has a term.

    ``n`` counts all its terms, ``terms`` and ``counts`` only those in the vocabulary.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = [terms_of(text) for text in block[1].to_pylist()]
            sizes = np.array([len(terms) for terms in found], np.int64)
            codes = np.array([vocabulary.get(term, -1) for terms in found for term in terms], np.int64)
            row = np.repeat(np.arange(len(sizes)), sizes)[codes >= 0]
            entries, counts = np.unique(row * len(vocabulary) + codes[codes >= 0], return_counts=True)
            offsets = np.searchsorted(entries, np.arange(len(sizes) + 1) * len(vocabulary)).astype(np.int32)
            terms = pa.array((entries % max(len(vocabulary), 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(pa.array(offsets), values) for values in (terms, pa.array(counts.astype(np.int64)))]
            yield pa.record_batch([block[0], pa.array(sizes), *lists], names=["doc_id", "n", "terms", "counts"])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")))
    return texts.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>").filter("n > 0")


@dataclass
class Ranking:
    """One query's terms with their weights, and the best documents found for it so far."""

    terms: np.ndarray
    weights: np.ndarray
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def least(self, best: int) -> int:
        """The score below which no document enters a full ranking."""
        return int(self.scores[-1]) if len(self.scores) == best else 1

    def add(self, scores: np.ndarray, ids: np.ndarray, best: int) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[:best]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]


class Block:
    """Some documents with the presence bitmap of each term and each posting's share."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int):
        self.ids, length = batch["doc_id"].to_numpy(), batch["m"].to_numpy()
        sizes = batch["terms"].value_lengths().to_numpy()
        self.begins = np.cumsum(sizes) - sizes
        self.sizes = sizes
        self.terms = batch["terms"].flatten().to_numpy()
        counts = batch["counts"].flatten().to_numpy()
        row = np.repeat(np.arange(len(sizes)), sizes)
        self.shares = 1_000_000_000 * counts // (1000 * counts + 8 * length[row])
        self.highest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.highest, self.terms, self.shares)
        self.present = np.zeros((n_terms, -(-len(sizes) // 8)), np.uint8)
        np.bitwise_or.at(self.present, (self.terms, row >> 3), (1 << (row & 7)).astype(np.uint8))

    def masks(self, terms: np.ndarray) -> np.ndarray:
        """For every document, the bits of the terms it holds, in 64-bit words."""
        bits = np.unpackbits(self.present[terms], axis=1, count=len(self.ids), bitorder="little")
        packed = np.packbits(bits, axis=0, bitorder="little")
        words = np.zeros((len(self.ids), -(-len(packed) // 8) * 8), np.uint8)
        words[:, : len(packed)] = packed.T
        return words.view(np.uint64)

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The exact scores of some documents, given a weight for every term."""
        sizes = self.sizes[docs]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.begins[docs] - ends + sizes, sizes)
        return np.add.reduceat(weights[self.terms[at]] * self.shares[at], ends - sizes)

    def search(self, query: Ranking, best: int) -> None:
        """Put those of the documents into the query's ranking that belong there."""
        masks = self.masks(query.terms)
        group = np.zeros(len(masks), np.int64)
        for word in masks.T:
            kinds, of = np.unique(word, return_inverse=True)
            group = group * len(kinds) + of
        _, first, group = np.unique(group, return_index=True, return_inverse=True)
        held = np.unpackbits(masks[first].view(np.uint8), axis=1, count=len(query.terms), bitorder="little")
        limits = held.astype(np.int64) @ (query.weights * self.highest[query.terms])
        order = np.argsort(-limits[group], kind="stable")
        limits = limits[group][order]
        weights = np.zeros(len(self.highest), np.int64)
        weights[query.terms] = query.weights
        at = 0
        while at < len(order) and limits[at] >= query.least(best):
            # Whole groups: on to the end of the mask that fills the step.
            end = int(np.searchsorted(-limits, -limits[min(at + STEP, len(order)) - 1], side="right"))
            query.add(self.scores(order[at:end], weights), self.ids[order[at:end]], best)
            at = end


def rank_block(docs: DataFrame, queries: list[Row], best: int) -> DataFrame:
    """``item, item_id, doc_id, score``: the best documents of every task for each of the queries."""
    wanted = [Counter(terms_of(query["text"] or "")) for query in queries]
    vocabulary = {term: code for code, term in enumerate(sorted(set().union(*wanted)))}
    counted = stored(count_terms(docs, vocabulary), "query-terms")
    n_docs, length = counted.agg(F.count("*"), F.sum("n")).first()
    found = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    rarity = [int(1000 * math.log((2 * n_docs + 2) / (2 * found.get(code, 0) + 1))) for code in range(len(vocabulary))]
    codes = [np.array([vocabulary[term] for term in terms], np.int64) for terms in wanted]
    weights = [np.array([rarity[vocabulary[term]] * times for term, times in terms.items()], np.int64) for terms in wanted]
    names = [query["item_id"] for query in queries]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(*query) for query in zip(codes, weights, strict=True)]
        for batch in batches:
            for at in range(0, len(batch), DOCUMENT_BLOCK):
                block = Block(batch.slice(at, DOCUMENT_BLOCK), len(vocabulary))
                for query in rankings:
                    if len(query.terms):
                        block.search(query, best)
        none = np.empty(0, np.int64)
        item = np.concatenate([none, *(np.full(len(query.ids), k) for k, query in enumerate(rankings))])
        ids, scores = (np.concatenate([none, *(getattr(query, name) for query in rankings)]) for name in ("ids", "scores"))
        yield pa.record_batch([item, pa.array([names[k] for k in item], pa.int64()), ids, scores], names=["item", "item_id", "doc_id", "score"])

    # A document's length relative to the mean; the product may pass 64 bits.
    relative = F.expr(f"25 + (CAST(75 * n AS DECIMAL(20)) * {n_docs}) DIV {length or 1}BD")
    return counted.filter("size(terms) > 0").withColumn("m", relative).mapInArrow(rank, "item long, item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for every query: ``item_id, rank, doc_id, score``.

    ``queries`` has ``item_id`` and ``text``.  Only documents with a score above 0
    are ranked; equal scores go by ``doc_id``, documents without one last.  Null and
    empty texts match nothing, and repeated rows of either table count one by one.
    """
    queries = stored(queries.select(F.col("item_id").cast("long").alias("item_id"), "text"), "queries")
    parts = -(-(queries.agg(F.sum(F.length("text"))).first()[0] or 1) // QUERY_BLOCK)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = None
    for number in range(parts):
        found = rank_block(docs, queries.filter(part == number).collect(), best)
        chosen = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
        ranked = ranked.unionAll(chosen) if ranked else chosen
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
