"""Shards against what they promise: every row once, gapless slots, near-equal sizes, copies together."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest

from stockyard.llm import shards
from tests.llm.helpers import ODD, documents


def by_shard(rows: list, count: int) -> list[list]:
    held = defaultdict(list)
    for row in rows:
        held[row["shard"]].append(row)
    assert set(held) <= set(range(count))
    for members in held.values():
        assert sorted(r["slot"] for r in members) == list(range(len(members)))
    return [held[k] for k in range(count)]


def test_sizes_are_nearly_equal_and_copies_stay_together(spark):
    texts = [f"text {k} " * (k % 40) for k in range(3000)] + ["the same notice"] * 40
    rows = shards.shard_documents(documents(spark, texts, extra="size shard slot range row"), 4).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert all(r["size"] == len(texts[r["doc_id"]]) + 1 and r["text_crc32"] == zlib.crc32(texts[r["doc_id"]].encode()) for r in rows)
    sizes = [sum(r["size"] for r in members) for members in by_shard(rows, 4)]
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 4
    assert len({r["shard"] for r in rows if r["doc_id"] >= 3000}) == 1


@pytest.mark.parametrize("common", ["a text that fills most of the table " * 5, "", None])
def test_a_very_frequent_text_is_divided(spark, common):
    texts = [common] * 6000 + [f"another {k}" for k in range(3000)]
    keys = shards.keyed(documents(spark, texts), shards.F.monotonically_increasing_id())
    rows = shards.assign(keys, 8).collect()
    sizes = [sum(r["size"] for r in members) for members in by_shard(rows, 8)]
    assert len(rows) == len(texts)
    assert max(sizes) - min(sizes) <= 0.05 * sum(sizes) / 8


def test_odd_rows_are_placed_and_an_empty_table_has_no_shards(spark):
    docs = documents(spark, ODD)
    without_ids = docs.selectExpr("CAST(NULL AS BIGINT) AS doc_id", "text", "lang", "source", "n_chars")
    rows = shards.shard_documents(docs.unionAll(docs).unionAll(without_ids), 3).collect()
    assert len(rows) == 3 * len(ODD)
    by_shard(rows, 3)
    assert shards.shard_documents(docs.limit(0)).count() == 0


def test_written_shards_hold_whole_documents_in_slot_order(spark, tmp_path):
    texts = [f"document {k} " * (k % 7) for k in range(200)]
    path = str(tmp_path / "shards")
    shards.write_shards(documents(spark, texts), path, 2)
    rows = spark.read.parquet(path).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == dict(enumerate(texts))
    by_shard(rows, 2)
