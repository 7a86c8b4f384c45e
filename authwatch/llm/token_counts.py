"""Counting the tokens of the most likely segmentation, word by word, over a trie.

A unigram language model scores a segmentation by the sum of its tokens'
log-probabilities.  The best score of a prefix does not depend on what follows,
so words with a common beginning share it: the words of a batch go into one
trie, each node is scored once, and the nodes where words end keep their token
counts.  Words here are the vocabulary's pre-tokens, runs of white space
included.
"""

from __future__ import annotations

import base64
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authwatch.llm.byte_pairs import PRE_TOKEN, WHITE
from authwatch.llm.tables import portions

#: Distinct pieces of text a task remembers before it starts afresh.
MAX_REMEMBERED = 300_000
#: A single space between two other characters, which always starts a pre-token.
SPACE = re.compile(f" (?=[^{WHITE}])(?<=[^{WHITE}] )")


@dataclass
class Unigrams:
    """Log-probabilities of tokens.  Every single byte is a token, so every word has a segmentation."""

    scores: dict[bytes, float]
    longest: int

    @classmethod
    def from_ranks(cls, path: str) -> Unigrams:
        """From a file of base-64 tokens in order of frequency, taken to follow Zipf's law."""
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        total = math.log(sum(1 / (r + 1) for r in ranks.values()))
        return cls({t: -math.log(r + 1) - total for t, r in ranks.items()}, max(map(len, ranks)))


class Trie:
    """Words with the best segmentation of every prefix.

    Node 0 is the empty prefix.  ``best`` and ``tokens`` hold each node's
    score and token count, ``children`` its next nodes by byte.  Of equally
    good segmentations the one with the longest last token counts.
    """

    def __init__(self, model: Unigrams):
        self.model = model
        self.children: list[dict[int, int]] = [{}]
        self.best = [0.0]
        self.tokens = [0]

    def add(self, word: bytes) -> int:
        """Insert ``word``, scoring only the nodes that are new, and return its token count."""
        children, best, tokens = self.children, self.best, self.tokens
        path, node = [0], 0
        for depth, byte in enumerate(word):
            following = children[node].get(byte)
            if following is None:
                break
            node = following
            path.append(node)
        score, longest = self.model.scores.get, self.model.longest
        for end in range(len(path), len(word) + 1):
            top, count = -math.inf, 0
            for start in range(max(0, end - longest), end):
                own = score(word[start:end])
                if own is not None and best[path[start]] + own > top:
                    top, count = best[path[start]] + own, tokens[path[start]] + 1
            new = len(best)
            children[path[-1]][word[end - 1]] = new
            children.append({})
            best.append(top)
            tokens.append(count)
            path.append(new)
        return tokens[path[-1]]


def count_tokens(documents: DataFrame, model: Unigrams, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``documents``: its id, ``n_words`` and ``n_tokens``.

    ``n_words`` counts runs of characters other than ASCII white space.
    ``n_tokens`` covers the whole text: line feeds, tabs and indentation are
    tokens too, and no token crosses the border of a pre-token.  Null and empty
    texts have none of either.  Repeated rows and null ids stay; other columns
    are not read.
    """
    schema = T.StructType(
        [documents.schema[id_col], T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokens = regex.compile(PRE_TOKEN)
        # Token counts of pieces that follow such a space, which the keys leave out.
        known: dict[str, int] = {}
        for batch in portions(batches, text_col):
            if len(known) > MAX_REMEMBERED:
                known = {}
            texts = [t or "" for t in batch[1].to_pylist()]
            rows = [SPACE.split(t) for t in texts]
            trie = Trie(model)

            def count(piece: str) -> int:
                return sum([trie.add(word.encode()) for word in pre_tokens.findall(piece)])

            for piece in sorted(set().union(*(r[1:] for r in rows)) - known.keys()):
                known[piece] = count(" " + piece)
            sizes = np.array([len(t.encode().split()) for t in texts], np.int64)
            tokens = np.array([count(r[0]) + sum(map(known.__getitem__, r[1:])) for r in rows], np.int64)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(sizes), pa.array(tokens)], schema.names)

    return documents.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)
