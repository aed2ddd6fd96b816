import base64
import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import tokenizers

from stockyard.llm import byte_pair, packing
from tests.llm.helpers import ODD, documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, byte_pair.RANKS_FILE)
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="needs the tokenizer folder")


def odd_texts(count: int = 4000) -> list[str]:
    random.seed(3)
    letters = " \n\tab'stre\x1c\x85  é1²A.!ß́日"
    return ["", "  x", "a  b", "a\n b ", "'s 're", "=" * 50] + [
        "".join(random.choices(letters, k=random.randint(0, 60))) for _ in range(count)
    ]


def test_ids_equal_both_libraries():
    texts = odd_texts()
    ids, counts = byte_pair.encode(pa.array(texts), byte_pair.load_vocabulary(RANKS))
    stops = np.cumsum(counts)
    own = [ids[a:b].tolist() for a, b in zip(stops - counts, stops, strict=True)]
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    reference = tiktoken.Encoding("own", pat_str=byte_pair.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert own == [reference.encode_ordinary(t) for t in texts]
    other = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    assert own == [e.ids for e in other.encode_batch(texts, add_special_tokens=False)]


def test_words_are_encoded_once_and_apart(monkeypatch):
    vocabulary, encoded = byte_pair.load_vocabulary(RANKS), []
    # The word after the line feed is a single space: both together would be one match.
    texts = ["b x\n", "b ", "the cat sat", "on the cat"]
    expected = [byte_pair.encode(pa.array([t]), vocabulary)[0].tolist() for t in texts]
    replay = byte_pair.replay_merges
    monkeypatch.setattr(byte_pair, "replay_merges", lambda text, *rest: encoded.append(text) or replay(text, *rest))
    monkeypatch.setattr(byte_pair, "BLOCKS_TOGETHER", 1)
    batches = [pa.record_batch([[k, k + 1], texts[k : k + 2]], ["doc_id", "text"]) for k in (0, 2, 0, 2)]
    lexicon, found = byte_pair.Lexicon(vocabulary), []
    monkeypatch.setattr(byte_pair, "blocks", iter)
    for keys, ids, counts in byte_pair.encode_blocks(batches, lexicon):
        found += zip(keys.to_pylist(), (part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])), strict=True)
    assert found == [*enumerate(expected)] * 2
    assert b"".join(encoded).count(b" cat") == 1


def test_decoding_restores_every_text(spark):
    docs = documents(spark, ODD, extra="ids decoded")
    rows = byte_pair.encode_documents(docs, RANKS).collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in rows} == {i: t or "" for i, t in enumerate(ODD)}
    assert all(len(r["ids"]) == 4 * r["n_tokens"] for r in rows)
    assert byte_pair.encode_documents(docs.limit(0), RANKS).count() == 0


def test_digests_are_of_ids_and_text(spark, tmp_path):
    documents(spark, ["Hello there"]).write.parquet(str(tmp_path / "documents.parquet"))
    row = byte_pair.document_token_digests(spark, str(tmp_path), FOLDER).first()
    assert row["decoded_sha256"] == hashlib.sha256(b"Hello there").hexdigest()


def test_sequences_are_gapless_and_hold_every_piece(spark):
    texts = [*ODD, *("word " * n for n in range(1, 60)), "long text " * 3000]
    rows = packing.pack_documents(documents(spark, texts, extra="length offset chunk"), FOLDER).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_document[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    ids, counts = byte_pair.encode(pa.array([t or "" for t in texts]), byte_pair.load_vocabulary(RANKS))
    stops = np.cumsum(counts)
    for i in range(len(texts)):
        expected = np.append(ids[stops[i] - counts[i] : stops[i]], 0).astype("<u4")
        pieces = sorted(by_document[i], key=lambda r: r["piece"])
        assert [p["piece"] for p in pieces] == list(range(len(pieces)))
        at = 0
        for p in pieces:
            assert p["start"] == at and p["ids_crc32"] == zlib.crc32(expected[at : at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(expected)
        assert all(p["length"] == packing.CAPACITY for p in pieces[1:])
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    total = sum(r["length"] for r in rows)
    assert len(by_sequence) <= -(-total // packing.CAPACITY) + 2


def test_texts_are_cut_in_small_batches(spark, monkeypatch):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, largest = spark.conf.get(setting), []

    def sizes(docs, ranks):
        return docs.coalesce(1).mapInArrow(lambda batches: (pa.record_batch([[len(b)]], ["rows"]) for b in batches), "rows long")

    monkeypatch.setattr(packing, "cut_documents", sizes)
    monkeypatch.setattr(packing, "pack", lambda pieces: largest.append(pieces.agg({"rows": "max"}).first()[0]))
    packing.pack_documents(spark.range(2500), FOLDER)
    assert largest == [1000]
    assert spark.conf.get(setting) == before


def test_two_pieces_replace_the_smallest():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = [1, 1, 2]  # greedy packs 6 + 3; 2 + 2 fill the gap that 3 leaves
    assert packing.fill_one(counts, 10) == {6: 1, 2: 2}


def test_plan_places_each_number_once():
    random.seed(1)
    counts = np.bincount([random.randint(1, 64) for _ in range(5000)], minlength=65)
    plan = packing.best_two_fit(counts, 64)
    lengths = np.repeat(np.arange(65), counts)
    numbers = np.concatenate([np.arange(c) for c in counts])
    sequence, offset = plan.place(lengths, numbers)
    used = np.zeros((sequence.max() + 1, 64), int)
    for s, o, n in zip(sequence, offset, lengths, strict=True):
        used[s, o : o + n] += 1
    assert used.max() == 1
    gaps: list[int] = []  # first-fit decreasing, piece by piece
    for n in sorted(lengths.tolist(), reverse=True):
        at = next((i for i, gap in enumerate(gaps) if gap >= n), len(gaps))
        gaps[at:] = [*gaps[at:], 64] if at == len(gaps) else gaps[at:]
        gaps[at] -= n
    assert len(used) <= len(gaps)
