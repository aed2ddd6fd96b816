"""Byte-level BPE encoding and decoding by replaying merges over a whole vocabulary of words.

Encoding a corpus word by word repeats the same search for every word.  Here the
distinct words of many texts are laid out as one array of symbols, with an
inverted index from each mergeable pair to the positions where it stands.  The
merges are then applied in rank order, each to all its positions at once, and
only the pairs beside a merged position are looked up and indexed again.
A text's ids are the ids of its words, one after the other; a word that was
encoded before is not encoded again.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.common import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern published with the vocabulary: each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space before a space: the only places where a match may reach across a cut before a space.
SPACE_AFTER_SPACE = r"[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] "
# Bytes of text that are split into words together.
BLOCK_BYTES = 2_000_000
# Blocks whose new words are encoded together, in parts of about this many bytes.
BLOCKS_TOGETHER, TOGETHER_BYTES = 3, 400_000
# A worker forgets its words when they take more bytes than this.
KNOWN_BYTES = 4_000_000

_splits = regex.compile(SPLIT_PATTERN)
_NONE = np.int32(2**31 - 1)


class Vocabulary:
    """Tokens by id, and the rank of every pair of tokens that merges into another."""

    def __init__(self, tokens: dict[bytes, int]) -> None:
        by_rank = [b""] * (max(tokens.values()) + 1)
        for token, rank in tokens.items():
            by_rank[rank] = token
        self.bytes = np.frombuffer(b"".join(by_rank), np.uint8)
        self.lengths = np.array([len(t) for t in by_rank], np.int64)
        self.single = np.array([tokens[bytes([b])] for b in range(256)], np.int32)
        pairs = {
            (tokens[token[:cut]] << 32) | tokens[token[cut:]]: rank
            for token, rank in tokens.items()
            for cut in range(1, len(token))
            if token[:cut] in tokens and token[cut:] in tokens
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)
        self.byte_ranks = self.rank(np.repeat(self.single, 256), np.tile(self.single, 256)).reshape(256, 256)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges into, which is also its rank."""
        wanted = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], _NONE)


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def replay_merges(text: bytes, lengths: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the pieces that make up ``text``, and the byte where each token starts.

    ``lengths`` are the pieces' bytes; none is empty.  Within a piece, merges
    happen one at a time, lowest rank first and leftmost first among equals: of
    a pair's positions only the first in each piece is merged before the pair
    is queued again.
    """
    symbols = np.frombuffer(text, np.uint8)
    ids = np.append(vocabulary.single[symbols], 0)
    end = len(ids) - 1  # a spare position: the neighbour of every piece's edge
    piece = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    after = np.arange(1, end + 2, dtype=np.int32)
    before = np.arange(-1, end, dtype=np.int32)
    stops = np.cumsum(lengths)
    after[stops - 1] = end
    before[stops - lengths] = end
    rank = np.full(end + 1, _NONE, np.int32)
    inner = np.flatnonzero(after[:end] != end).astype(np.int32)
    rank[inner] = vocabulary.byte_ranks[symbols[inner], symbols[inner + 1]]
    kept = np.ones(end + 1, bool)

    # Two-byte keys are sorted by counting.
    narrow = np.uint16 if len(vocabulary.lengths) <= 1 << 16 else np.int32
    places: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def index(positions: np.ndarray) -> None:
        ranks = rank[positions]
        real = ranks != _NONE
        positions, ranks = positions[real], ranks[real]
        if not len(positions):
            return
        order = np.argsort(ranks.astype(narrow), kind="stable")
        positions, ranks = positions[order], ranks[order]
        firsts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for r, start, stop in zip(ranks[firsts].tolist(), firsts, [*firsts[1:], len(ranks)], strict=True):
            if r in places:
                places[r].append(positions[start:stop])
            else:
                places[r] = [positions[start:stop]]
                heapq.heappush(queue, r)

    index(inner)
    while queue:
        merged = heapq.heappop(queue)
        found = places.pop(merged)
        at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
        at = at[rank[at] == merged]
        if not len(at):
            continue
        owner = piece[at]
        later = np.concatenate([[False], owner[1:] == owner[:-1]])
        if later.any():
            places[merged] = [at[later]]
            heapq.heappush(queue, merged)
            at = at[~later]
        right = after[at]
        beyond, previous = after[right], before[at]
        ids[at] = merged
        kept[right] = False
        rank[right] = _NONE
        after[at] = beyond
        before[beyond] = at
        # The merged token forms a new pair with each neighbour that it has.
        follows, led = beyond != end, previous != end
        rank[at] = _NONE
        left = np.concatenate([at[follows], previous[led]])
        rank[left] = vocabulary.rank(ids[left], ids[np.concatenate([beyond[follows], at[led]])])
        index(left)

    starts = np.flatnonzero(kept[:end])
    return ids[starts], starts


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` given by ``starts`` and ``lengths``, one after the other."""
    shift = (starts - (np.cumsum(lengths) - lengths)).astype(np.int32)
    places = np.repeat(shift, lengths)
    places += np.arange(len(places), dtype=np.int32)
    return values[places]


class Lexicon:
    """The distinct words of texts, by number, and the ids of each; what is known is not encoded again."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.words, self.ids, self.ends = pa.array([], pa.string()), np.empty(0, np.int32), np.zeros(1, np.int64)

    def learn(self, words: pa.Array) -> np.ndarray:
        """The number of each of the words, which may repeat; new ones are encoded."""
        coded = words.dictionary_encode()
        found = pc.index_in(coded.dictionary, value_set=self.words)
        unknown = found.is_null()
        new = coded.dictionary.filter(unknown)
        numbers = found.fill_null(0).to_numpy().copy()
        numbers[unknown.to_numpy(zero_copy_only=False)] = np.arange(len(self.words), len(self.words) + len(new))
        # Replaying the merges needs some 40 times the size of the words.
        sizes = np.cumsum(pc.binary_length(new).to_numpy(), dtype=np.int64)
        total = int(sizes[-1]) if len(new) else 0
        parts = total // TOGETHER_BYTES + 1
        stops = [0, *np.searchsorted(sizes, np.arange(1, parts) * total // parts).tolist(), len(new)]
        encoded = [self.encode(new.slice(a, b - a).to_numpy(zero_copy_only=False).tolist()) for a, b in pairwise(stops) if a < b]
        ids, counts = zip((self.ids, np.diff(self.ends)), *encoded, strict=True)
        self.words = pa.concat_arrays([self.words, new])
        self.ids, self.ends = np.concatenate(ids), np.append(0, np.cumsum(np.concatenate(counts)))
        return numbers[coded.indices.to_numpy()]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and the number of ids of each."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        pieces = np.fromiter(map(len, chain.from_iterable(map(_splits.findall, words))), np.int64)
        data = "".join(words).encode()
        del words
        pa.default_memory_pool().release_unused()
        # The byte where each character starts turns lengths in characters into places in bytes.
        characters = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data)).astype(np.int32)
        ids, starts = replay_merges(data, np.diff(characters[np.cumsum(pieces)], prepend=0), self.vocabulary)
        return ids, np.diff(np.searchsorted(starts, characters[np.cumsum(lengths)]), prepend=0)

    def ids_of(self, codes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts, one after the other, and the number of ids of each, from their words' numbers and where each text begins."""
        each = np.diff(self.ends)[codes]
        return gather(self.ids, self.ends[codes], each), np.add.reduceat(each, firsts) if len(firsts) else each


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words of the texts, the place among them of every word in the texts, and where each text begins.

    Texts are cut before every space.  Where white space stands before a space
    a cut could part a match of the split pattern: such a text is one word.
    """
    whole = pc.match_substring_regex(texts, SPACE_AFTER_SPACE)
    words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    firsts = words.offsets.to_numpy()[:-1]
    coded = words.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().copy()
    # A text's first word has no space before it.
    codes[firsts] = len(coded.dictionary) + np.arange(len(firsts))
    alone = pc.if_else(whole, texts, words.flatten().take(pa.array(firsts)))
    return pa.concat_arrays([pc.binary_join_element_wise("", coded.dictionary, " "), alone]), codes, firsts


def encode(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, one after the other, and the number of ids of each text."""
    lexicon = Lexicon(vocabulary)
    words, codes, firsts = split(texts)
    return lexicon.ids_of(lexicon.learn(words)[codes], firsts)


@lru_cache(maxsize=2)
def load_lexicon(path: str) -> Lexicon:
    """The lexicon that the tasks of a worker share."""
    return Lexicon(load_vocabulary(path))


def encode_blocks(batches: Iterable[pa.RecordBatch], lexicon: Lexicon) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each block of rows: the first column, the ids of the texts in the second, and the number of ids of each text."""
    waiting = blocks(batches)
    # The merges take little longer for many words than for few, so several blocks share them.
    while held := [(block[0].take(pa.array(np.arange(len(block)))), *split(block[1])) for block in islice(waiting, BLOCKS_TOGETHER)]:
        numbers = lexicon.learn(pa.concat_arrays([words for _, words, _, _ in held]))
        at = 0
        for keys, words, codes, firsts in held:
            yield keys, *lexicon.ids_of(numbers[at : at + len(words)][codes], firsts)
            at += len(words)
        del held, keys, words, codes, firsts, numbers
        if lexicon.words.nbytes > KNOWN_BYTES:
            lexicon.forget()


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The bytes that ids stand for."""
    starts = np.cumsum(vocabulary.lengths) - vocabulary.lengths
    return gather(vocabulary.bytes, starts[ids], vocabulary.lengths[ids])


def blocks(batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, whose second column is text, in blocks of about ``limit`` bytes of text."""
    held, size = [], 0
    for batch in batches:
        at = 0
        lengths = np.cumsum(pc.binary_length(batch[1]).to_numpy(zero_copy_only=False).astype(np.int64))
        while at < len(lengths):
            done = int(lengths[at - 1]) if at else 0
            stop = int(np.searchsorted(lengths, done + limit - size)) + 1
            part = batch.slice(at, stop - at)
            size += int(lengths[min(stop, len(lengths)) - 1]) - done
            held.append(part)
            at = stop
            if size >= limit:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, size = [], 0
    if held and any(len(b) for b in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow binary array whose elements take ``counts`` of ``values`` each."""
    offsets = np.append(0, np.cumsum(counts * values.itemsize)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, ids, decoded``.

    ``ids`` holds little-endian unsigned 32-bit integers, ``decoded`` the bytes
    they decode to.  A null text counts as empty and has no ids; repeated rows
    stay; other columns of ``docs`` are ignored.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(ranks_path)
        for keys, ids, counts in encode_blocks(batches, load_lexicon(ranks_path)):
            sizes = np.add.reduceat(np.append(vocabulary.lengths[ids], 0), np.cumsum(counts) - counts) * (counts > 0)
            columns = [keys, pa.array(counts), binary_array(ids.astype("<u4"), counts), binary_array(decode(ids, vocabulary), sizes)]
            whole = pa.record_batch([*columns[:2], *(c.cast(pa.binary()) for c in columns[2:])], ["doc_id", "n_tokens", "ids", "decoded"])
            for at in range(0, len(keys), 1000):
                yield whole.slice(at, 1000)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
    return texts.mapInArrow(encoded, "doc_id long, n_tokens long, ids binary, decoded binary")


def document_token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return encode_documents(read_table(spark, folder, "documents"), ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
