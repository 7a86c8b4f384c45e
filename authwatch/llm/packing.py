"""Packing documents into training sequences with little padding.

Each task reads its documents as one token stream, in order, and chooses where
to cut it.  A cut may fall after a document for free, after a sentence at a
small price, and inside a long sentence at a higher one; dynamic programming
finds the cuts with the least padding plus prices.  The best predecessor of a
cut lies in a sliding window of one sequence length, so a monotone queue finds
it in constant time.
"""

from __future__ import annotations

import re
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from authwatch.llm.byte_pairs import MAX_REMEMBERED, byte_characters
from authwatch.llm.tables import portions

#: Prices of a cut, in tokens of padding.
SENTENCE_CUT = 8.0
HARD_CUT = 24.0
#: In a sentence longer than this many tokens, a hard cut is offered this often.
HARD_CUT_EVERY = 64


class _Parts(dict):
    """Ids of runs of letters or of signs, found on first use."""

    def __init__(self, model):
        super().__init__({"": b""})
        self.model, self.chars = model, byte_characters()

    def __missing__(self, part: str) -> bytes:
        mapped = part if part.isascii() else "".join([self.chars[b] for b in part.encode()])
        self[part] = got = array("I", [t.id for t in self.model.tokenize(mapped)]).tobytes()
        return got


class WordTokenizer:
    """Encodes texts word by word, remembering the ids of words seen before.

    For vocabularies whose tokens never span white space.  Words of plain Latin
    letters with trailing signs go straight to the merge model in lower case;
    all others take the tokenizer's full path.
    """

    def __init__(self, spec: str):
        self.full = Tokenizer.from_str(spec)
        self.full.no_padding()
        self.full.no_truncation()
        self.simple = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?*$%&#:;()]*)").fullmatch
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, bytes] = {"": b""}
        self.parts = _Parts(self.full.model)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if len(self.known) + len(self.parts) > MAX_REMEMBERED:
            self.forget()
        known, parts, simple = self.known, self.parts, self.simple
        rows = [(t or "").replace("\n", " ").split(" ") for t in texts]
        for word in set().union(*rows) - known.keys():
            match = simple(word)
            if match:
                letters, signs = match.groups()
                known[word] = parts[letters.lower()] + parts[signs] if signs else parts[letters.lower()]
            else:
                known[word] = array("I", self.full.encode(word, add_special_tokens=False).ids).tobytes()
        return [b"".join(map(known.__getitem__, row)) for row in rows]


def sentence_ends(spec: str) -> np.ndarray:
    """For each id, whether its token ends a sentence."""
    vocab = Tokenizer.from_str(spec).get_vocab()
    ends = np.zeros(max(vocab.values()) + 1, bool)
    for token, i in vocab.items():
        ends[i] = token.removesuffix("</w>").endswith((".", "!", "?"))
    return ends


def choose_cuts(places: np.ndarray, prices: np.ndarray, length: int) -> list[int]:
    """Of the possible cuts at ``places`` (ascending, from 0), those with the least padding plus prices.

    Neighbouring places lie at most ``length`` apart.  The first and last place
    are always chosen.
    """
    at, price = places.tolist(), prices.tolist()
    best = [0.0] * len(at)
    back = [0] * len(at)
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - length:
            queue.popleft()
        value, back[j] = queue[0]
        best[j] = value + length - here + price[j]
        key = best[j] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return [at[j] for j in reversed(cuts)]


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, and the price of each."""
    price = np.full(len(ids) + 1, np.inf)
    price[1:][ends_sentence[np.minimum(ids, len(ends_sentence) - 1)]] = SENTENCE_CUT
    price[doc_ends] = 0
    price[0] = 0
    places = np.flatnonzero(price < np.inf)
    gaps = np.diff(places)
    for start, gap in zip(places[:-1][gaps > HARD_CUT_EVERY], gaps[gaps > HARD_CUT_EVERY]):
        price[np.arange(start + HARD_CUT_EVERY, start + gap, HARD_CUT_EVERY)] = HARD_CUT
    places = np.flatnonzero(price < np.inf)
    return places, price[places]


def powers_of_two(total: int) -> list[int]:
    """The powers of two that add up to ``total``, largest first."""
    return [1 << k for k in range(total.bit_length() - 1, -1, -1) if total >> k & 1]


PIECE = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ]
)


def pack(
    documents: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens (a power of two).

    One row per piece of a document: ``start`` tokens of the document come
    before it, ``ids`` holds its ids as little-endian 32-bit numbers, and it
    stands at ``offset`` in sequence ``sequence_id``.  ``doc_tokens`` counts the
    document's tokens with the closing ``end_id``.  A null or empty text is that
    id alone; repeated rows are packed each on their own; a null document id
    stays null; other columns are not read.  The rest that a task has at its end
    is cut into powers of two, which need no padding.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = f.read()
    closing = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, ends_sentence = WordTokenizer(spec), sentence_ends(spec)
        sequence = TaskContext.get().partitionId() << 33
        # What is not packed yet: one entry per document, the first perhaps without its beginning.
        names: list[int | None] = []
        starts, sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        stream = b""

        def pieces(cuts: list[int]) -> pa.RecordBatch:
            """The stream up to the last of ``cuts``, each of which ends a sequence."""
            nonlocal sequence
            bounds = np.concatenate([[0], np.cumsum(sizes - starts)])
            edges = np.unique(np.concatenate([bounds[bounds <= cuts[-1]], cuts]))
            left, right = edges[:-1], edges[1:]
            doc = np.searchsorted(bounds, left, "right") - 1
            seq = np.searchsorted(cuts, left, "right") - 1
            batch = pa.RecordBatch.from_arrays(
                [
                    pa.array([names[d] for d in doc.tolist()], pa.int64()),
                    pa.array(left - bounds[doc] + starts[doc]),
                    pa.array(right - left),
                    pa.array([stream[4 * a : 4 * b] for a, b in zip(left.tolist(), right.tolist())], pa.binary()),
                    pa.array(sizes[doc]),
                    pa.array(seq + sequence),
                    pa.array(left - np.array(cuts)[seq]),
                ],
                PIECE.names,
            )
            sequence += len(cuts) - 1
            return batch

        for batch in portions(batches, text_col, 8 << 20):
            rows = [r + closing for r in tokenizer.encode(batch.column(1).to_pylist())]
            if not rows:
                continue
            names += batch.column(0).to_pylist()
            starts = np.concatenate([starts, np.zeros(len(rows), np.int64)])
            sizes = np.concatenate([sizes, np.array([len(r) // 4 for r in rows], np.int64)])
            stream = b"".join([stream, *rows])
            doc_ends = np.cumsum(sizes - starts)
            cuts = choose_cuts(*possible_cuts(np.frombuffer(stream, "<u4"), doc_ends, ends_sentence), length)
            if len(cuts) > 2:  # the last sequence may still grow
                yield pieces(cuts[:-1])
                done = cuts[-2]
                first = int(np.searchsorted(doc_ends, done, "right"))
                begun = doc_ends[first - 1] if first else 0
                names, sizes, starts = names[first:], sizes[first:], starts[first:].copy()
                starts[0] += done - begun
                stream = stream[4 * done :]
        if stream:
            yield pieces([0, *np.cumsum(powers_of_two(len(stream) // 4)).tolist()])

    return documents.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, PIECE)


def packed_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """The pieces of ``pack`` with a checksum in place of their ids."""
    return pack(documents, tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
