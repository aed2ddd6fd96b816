import random

import numpy as np
import pytest

from stockyard.llm import text_quality, toxicity
from stockyard.llm.naive_bayes_margin import fit, gram_buckets, log_count_ratios
from tests.llm.helpers import ODD, documents

# Mild insults and invented syllables, made up for the tests.
RUDE = ["blockhead", "numbskull", "nitwit"]


def sentences(count: int, seed: int, rude: bool) -> str:
    random.seed(seed)
    words = ["".join(random.choices(["ta", "ri", "mo", "ke", "lu"], k=random.randint(1, 4))) for _ in range(count)]
    if rude:
        words[count // 2] = random.choice(RUDE)
    return " ".join(words)


def labelled(spark, column: str, rows: list[tuple[int, int | None]]):
    return spark.createDataFrame(rows, f"doc_id long, {column} int")


def test_toxicity_finds_insults_in_held_out_texts(spark):
    texts = [sentences(40, i, i % 3 == 0) for i in range(600)]
    docs = documents(spark, texts, extra="score held_out label")
    labels = labelled(spark, "toxic", [(i, int(i % 3 == 0)) for i in range(600)])
    rows = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    held = [r for r in rows if r["held_out"]]
    assert 60 < len(held) < 180
    right = sum(r["predicted"] == int(r["doc_id"] % 3 == 0) for r in held)
    assert right >= 0.95 * len(held)
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert abs(kept.count() - 400) < 20


def test_quality_tells_noise_from_text(spark):
    def noisy(text: str, kind: int) -> str:
        return [text.upper().replace(" ", "!! "), text.replace(" ", " | "), " ".join(w for w in text.split() for _ in range(5))][kind % 3]

    texts = [noisy(sentences(40, i, False), i) if i % 2 else sentences(40, i, False) for i in range(400)]
    docs = documents(spark, texts)
    labels = labelled(spark, "quality", [(i, 1 - i % 2) for i in range(400)])
    held = text_quality.score_quality(docs, text_quality.fit_quality(docs, labels)).filter("held_out").collect()
    assert sum(r["predicted"] == 1 - r["doc_id"] % 2 for r in held) >= 0.95 * len(held)


@pytest.mark.parametrize("labels", [[], [(0, None), (3, 1)]])
def test_too_few_labels_give_one_score(spark, labels):
    docs = documents(spark, ODD)
    rows = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labelled(spark, "toxic", labels))).collect()
    assert len(rows) == len(ODD)
    assert len({r["score"] for r in rows}) == 1


def test_ratios_match_counts_by_hand():
    rows = [np.array([1, 2], np.int32), np.array([2], np.int32), np.array([3], np.int32)]
    ratios = log_count_ratios(rows, np.array([True, True, False]))
    size = 1 << 20
    assert ratios[2] == pytest.approx(np.log((3 / (3 + size)) / (1 / (1 + size))))
    assert ratios[3] < 0 < ratios[1]


def test_grams_are_sets_of_every_order():
    symbols = np.array([5, 6, 5, 6], np.uint32)
    buckets = gram_buckets(symbols, (1, 2))
    assert len(buckets) == 7
    assert len(set(buckets.tolist())) == 4
    assert len(gram_buckets(symbols[:1], (2, 3))) == 0


def test_fit_separates_what_one_gram_separates():
    model = fit(["xx yy" if i % 2 else "xx zz" for i in range(40)], [i % 2 for i in range(40)], toxicity.character_grams)
    low, high = (model.score(np.unique(toxicity.character_grams(t))) for t in ("xx zz", "xx yy"))
    assert low < 0.2 and high > 0.8
