"""All stages of the corpus pipeline, one after the other, over a small corpus made up for the test."""

import random

import corpus_pipeline
from tests.llm.helpers import documents


def running_text(seed: int, extra: str = "") -> str:
    """A hundred words of its own, with a few of ``extra`` among them."""
    choose = random.Random(seed)
    words = ["".join(choose.choices("aeioulnrst", k=choose.randint(3, 8))) for _ in range(100)]
    for place in (10, 40, 70) if extra else ():
        words[place] = extra
    return " ".join(words)


def test_each_stage_takes_out_its_own_and_the_rest_is_packed_whole(spark, tmp_path):
    clean = [running_text(k) for k in range(150)]
    toxic = [running_text(1000 + k, "stupid idiot") for k in range(60)]
    copies = [clean[3], " ".join(clean[4].split()[:-2])]
    poor = ["too short", None, "", "again and again " * 60]
    documents(spark, clean + toxic + copies + poor).write.parquet(str(tmp_path / "documents.parquet"))
    first_toxic, first_copy = len(clean), len(clean) + len(toxic)
    marks = [(i, int(first_toxic <= i < first_copy)) for i in range(first_copy)]
    spark.createDataFrame(marks, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted({row["doc_id"] for row in pieces}) == list(range(len(clean)))
    filled = {}
    for row in sorted(pieces, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= 2048
    assert len(filled) <= -(-sum(filled.values()) // 2048) + 1
