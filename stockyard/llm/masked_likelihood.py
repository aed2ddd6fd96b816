"""Document scores from a small bidirectional language model.

A window network predicts every token from the two tokens on each side of it.
The sum of a document's conditional log-probabilities, its pseudo-likelihood,
tells running text from noise.  The model is trained on all documents: in every
round each block of documents trains a copy, and the copies are averaged by the
number of tokens they saw.  Which documents share a block follows from the
documents alone, so the scores do not depend on how the table is partitioned.

Every distinct word of the corpus can be predicted, in two steps.  The network
predicts a token: the most frequent words are tokens of their own, all others
share tokens by their length and their outer letters.  A word's share of its token
then comes from counts over all documents, in a table that grows with the corpus.
The product of both is the word's probability, and those of all words sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.byte_pair import blocks
from stockyard.llm.common import SPACE, read_table, stored

FREQUENT_WORDS = 192
SHAPES = 64
TOKENS = FREQUENT_WORDS + SHAPES
EDGE = TOKENS  # stands beside the first and the last token of a text
REACH = (-2, -1, 1, 2)
WIDTH = 16
ROUNDS = 2
STEP = 1024
RATE = 5.0
LARGEST_SCORE = 60  # beyond it, exponentials could leave the range of 32-bit floats
BLOCK_BYTES = 8_000_000
# Documents that are dealt to a task together and cut into blocks there.
GROUP_DOCUMENTS = 5_000
# A word's share of its token travels as a whole number of these parts of its logarithm.
SHARE_PARTS = 1 << 25


@dataclass
class Network:
    """Embeddings of the neighbours by distance, and the output layer."""

    neighbours: np.ndarray  # distance x token x width
    output: np.ndarray  # width x token
    bias: np.ndarray

    @classmethod
    def start(cls) -> Network:
        """Small random embeddings, the same in every run."""
        random = np.random.default_rng(5)
        return cls(
            random.normal(0, 0.1, (len(REACH), TOKENS + 1, WIDTH)).astype(np.float32),
            random.normal(0, 0.1, (WIDTH, TOKENS)).astype(np.float32),
            np.zeros(TOKENS, np.float32),
        )

    def flat(self) -> np.ndarray:
        return np.concatenate([self.neighbours.ravel(), self.output.ravel(), self.bias])

    @classmethod
    def from_flat(cls, values: np.ndarray) -> Network:
        a, b = len(REACH) * (TOKENS + 1) * WIDTH, WIDTH * TOKENS
        values = values.astype(np.float32)
        return cls(values[:a].reshape(len(REACH), TOKENS + 1, WIDTH).copy(), values[a : a + b].reshape(WIDTH, TOKENS).copy(), values[a + b :].copy())

    def predict(self, around: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hidden values with a last column of ones, the weight of every token, each row's total, and the log-probability of the real tokens.

        A token's probability is its share of the weights in its row.
        """
        hidden = np.ones((len(tokens), WIDTH + 1), np.float32)
        np.tanh(sum(self.neighbours[k][around[k]] for k in range(len(REACH))), out=hidden[:, :WIDTH])
        layer = np.vstack([self.output, self.bias])
        scores = hidden @ layer
        # Hidden values lie between -1 and 1, so this bounds every score.
        if np.abs(layer).sum(axis=0).max() > LARGEST_SCORE:
            scores -= scores.max(axis=1, keepdims=True)
        real = scores[np.arange(len(tokens)), tokens]
        np.exp(scores, out=scores)
        total = scores @ np.ones(TOKENS, np.float32)
        return hidden, scores, total, real - np.log(total)

    def learn(self, around: np.ndarray, tokens: np.ndarray) -> None:
        """One gradient step on a batch."""
        hidden, error, total, _ = self.predict(around, tokens)
        # The error is a row's weights less its total at the real token; scaling the narrow factors instead saves passes over it.
        error[np.arange(len(tokens)), tokens] -= total
        scale = (RATE / len(tokens) / total)[:, None]
        back = ((error @ self.output.T) * scale * (1 - hidden[:, :WIDTH] ** 2)).T.astype(np.float64, order="C")
        change = (hidden * scale).T @ error
        self.output -= change[:WIDTH]
        self.bias -= change[WIDTH]
        for k in range(len(REACH)):
            neighbour = around[k].astype(np.int64)
            for d in range(WIDTH):
                self.neighbours[k][:, d] -= np.bincount(neighbour, weights=back[d], minlength=TOKENS + 1)


def windows(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The neighbours of every token at each distance, ``EDGE`` beyond its own text."""
    text = np.repeat(np.arange(len(counts)), counts)
    around = np.full((len(REACH), len(tokens)), EDGE, np.int32)
    for k, distance in enumerate(REACH):
        there = np.arange(len(tokens)) + distance
        inside = (there >= 0) & (there < len(tokens))
        inside[inside] = text[there[inside]] == text[inside]
        around[k][inside] = tokens[there[inside]]
    return around


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of all texts, one after the other, and the number of words of each text."""
    words = pc.split_pattern_regex(pc.utf8_trim(pc.ascii_lower(texts), " \t\n\v\f\r"), f"[{SPACE}]+")
    flat, counts = words.flatten(), np.diff(words.offsets.to_numpy())
    counts = np.where(pc.equal(pc.list_element(words, 0), "").to_numpy(zero_copy_only=False), 0, counts)
    return flat.filter(pc.not_equal(flat, "")), counts


def word_shapes(words: pa.Array) -> np.ndarray:
    """A number below ``SHAPES`` for each word, from its length and its outer letters."""
    if not len(words):
        return np.empty(0, np.int32)
    edges = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)
    first, last = data[edges[:-1]].astype(np.int32), data[edges[1:] - 1].astype(np.int32)
    return (np.minimum(np.diff(edges), 12) * 31 + first * 7 + last * 13) % SHAPES


def number_words(docs: DataFrame) -> DataFrame:
    """The documents in blocks, each with its distinct ``words`` and, in ``codes``, their places in the texts."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for at, block in enumerate(blocks(batches, BLOCK_BYTES)):
            flat, counts = split_words(block[1])
            coded = flat.dictionary_encode()
            codes, words = coded.indices.to_numpy().astype(np.int32), coded.dictionary
            lists = (block[0], words, pa.array(word_shapes(words), pa.int32()), pa.array(np.bincount(codes, minlength=len(words)), pa.int64()))
            yield pa.record_batch(
                [
                    pa.array([first + at], pa.int64()),
                    pa.array([counts.astype(np.int32).tobytes()], pa.binary()),
                    pa.array([codes.tobytes()], pa.binary()),
                    *(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in lists),
                ],
                names=["block", "counts", "codes", "doc_ids", "words", "shapes", "times"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        number, "block long, counts binary, codes binary, doc_ids array<long>, words array<string>, shapes array<int>, times array<long>"
    )


def count_words(numbered: DataFrame) -> DataFrame:
    """``word, shape, times`` for every distinct word, counted over all documents."""
    words = numbered.select(F.inline(F.arrays_zip("words", "shapes", "times"))).toDF("word", "shape", "times")
    return words.groupBy("word", "shape").agg(F.sum("times").alias("times"))


def frequent_words(counted: DataFrame) -> list[str]:
    """The corpus's most frequent words."""
    return [row["word"] for row in counted.orderBy(F.desc("times"), "word").limit(FREQUENT_WORDS).collect()]


def word_shares(counted: DataFrame, frequent: list[str]) -> DataFrame:
    """``word, token, log_share`` for every distinct word: its token, and the log of its share of the token's words."""
    ranks = counted.sparkSession.createDataFrame(list(zip(frequent, range(len(frequent)), strict=True)), "word string, rank int")
    token = F.coalesce("rank", F.col("shape") + FREQUENT_WORDS).alias("token")
    known = counted.join(F.broadcast(ranks), "word", "left").select("word", token, "times")
    totals = known.groupBy("token").agg(F.sum("times").alias("total"))
    return known.join(F.broadcast(totals), "token").select("word", "token", F.log(F.col("times") / F.col("total")).alias("log_share"))


def train(numbered: DataFrame, words: list[str]) -> Network:
    """Train on all documents, each in one of the rounds.

    Every block returns one copy of the network; the copies are averaged in a
    shuffle, value by value, so the driver receives a single network a round.
    """
    frequent = pa.array(words, pa.string())
    network = Network.start()
    for step in range(ROUNDS):
        start = network.flat()

        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = start, step: int = step) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    copy = Network.from_flat(start)
                    counts, codes = (np.frombuffer(batch[k][row].as_py(), np.int32) for k in (0, 1))
                    known = pc.fill_null(pc.index_in(batch[2][row].values, value_set=frequent), -1).to_numpy()
                    token = np.where(known >= 0, known, FREQUENT_WORDS + batch[3][row].values.to_numpy()).astype(np.int32)
                    chosen = np.arange(len(counts)) % ROUNDS == step
                    tokens = token[codes[np.repeat(chosen, counts)]]
                    around = windows(tokens, counts[chosen])
                    for at in range(0, len(tokens), STEP):
                        copy.learn(around[:, at : at + STEP], tokens[at : at + STEP])
                    if len(tokens):
                        yield pa.record_batch([pa.array([len(tokens)]), pa.array([copy.flat()], pa.list_(pa.float32()))], names=["seen", "network"])

        copies = numbered.select("counts", "codes", "words", "shapes").mapInArrow(learn, "seen long, network array<float>")
        values = copies.select("seen", F.posexplode("network").alias("at", "value"))
        mean = values.groupBy("at").agg((F.sum(F.col("seen") * F.col("value")) / F.sum("seen")).alias("value"))
        averaged = mean.toArrow().sort_by("at")["value"].to_numpy()
        if len(averaged):
            network = Network.from_flat(averaged)
    return network


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, log_likelihood, mean_log_likelihood``.

    ``log_likelihood`` is the sum over the words, natural logarithms.  Texts
    without words, null ones too, have no tokens, a sum of 0 and a null mean.
    Repeated rows are scored alike.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    key = F.xxhash64("doc_id", "text")
    grouped = texts.repartition(-(-texts.count() // GROUP_DOCUMENTS) or 1, key).sortWithinPartitions(key)
    numbered = stored(number_words(grouped), "numbered-words")
    counted = stored(count_words(numbered), "word-counts")
    words = frequent_words(counted)
    network = train(numbered, words)

    # Each block looks its distinct words up once, however often they stand in it.
    places = numbered.select("block", F.posexplode("words").alias("at", "word"))
    share = F.round(-F.col("log_share") * SHARE_PARTS).cast("long")
    packed = F.shiftleft(F.col("at").cast("long"), 40) + F.shiftleft(F.col("token").cast("long"), 32) + share
    looked = places.join(word_shares(counted, words), "word").groupBy("block").agg(F.collect_list(packed).alias("known"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids = batch[0][row].values
                counts, codes = (np.frombuffer(batch[k][row].as_py(), np.int32) for k in (1, 2))
                logs = np.empty(len(codes))
                if len(codes):
                    # Sorted by place, which stands in the highest bits.
                    known = np.sort(batch[3][row].values.to_numpy())
                    tokens = ((known >> 32) & 0xFF).astype(np.int32)[codes]
                    logs = (-(known & 0xFFFFFFFF) / SHARE_PARTS)[codes]
                    around = windows(tokens, counts)
                    for k in range(0, len(tokens), STEP):
                        logs[k : k + STEP] += network.predict(around[:, k : k + STEP], tokens[k : k + STEP])[3]
                sums = np.bincount(np.repeat(np.arange(len(counts)), counts), weights=logs, minlength=len(counts))
                yield pa.record_batch([ids, pa.array(counts, pa.int64()), pa.array(sums, pa.float64())], names=["doc_id", "n_tokens", "log_likelihood"])

    found = numbered.select("block", "doc_ids", "counts", "codes").join(looked, "block", "left").drop("block")
    scored = found.mapInArrow(score, "doc_id long, n_tokens long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model trained on all of them."""
    return score_documents(read_table(spark, folder, "documents"))
