"""Byte-pair encoding and decoding through a pair occurrence index.

Every Arrow batch is encoded as a whole.  Its distinct pre-tokens lie end to
end in one symbol array; an index maps each mergeable pair to all positions
where it stands.  Active merge ranks are taken in ascending order, each merge
rewrites all its positions at once, and only the pairs next to them enter the
index anew.  A merge only ever creates pairs of higher rank, so this gives the
same ids as merging word by word.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authwatch.llm.tables import portions

#: Pre-tokens of byte-level vocabularies: contractions, letters, digits, other signs, white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode's White_Space characters, as a regular-expression class.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Pieces whose encodings a task remembers before it starts afresh.
MAX_REMEMBERED = 300_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in set(plain) else chr(next(spare)) for b in range(256)]


@dataclass
class Vocabulary:
    """Merges and tokens of a byte-level vocabulary file.

    pair_keys: left id * 2**32 + right id of each merge, sorted; pair_ranks and
    pair_ids: its rank and the id it makes.  byte_ids: id of each single byte.
    token_bytes: bytes of each id.  special: ids of strings that are cut out of
    a text before anything else.
    """

    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    byte_ids: np.ndarray
    token_bytes: list[bytes]
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([(ids[a] << 32) + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        chars = byte_characters()
        back = {c: b for b, c in enumerate(chars)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        table = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in ids.items():
            table[i] = bytes(back[c] for c in token)
        for token, i in special.items():
            table[i] = token.encode()
        made = np.array([ids[a + b] for a, b in merges], np.int64)
        return cls(keys[order], order, made[order], np.array([ids[c] for c in chars], np.int64), table, special)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index into the merges for each pair, or -1."""
        keys = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, at, -1)


def _distinct(places: np.ndarray) -> np.ndarray:
    """Sorted, each once."""
    places = np.sort(places)
    return places[np.concatenate([[True], places[1:] != places[:-1]])] if len(places) else places


def _alternate(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping places of a pair of equal symbols, every other one from the left."""
    starts = np.ones(len(places), bool)
    starts[1:] = after[places[:-1]] != places[1:]
    index = np.arange(len(places))
    return places[(index - np.maximum.accumulate(np.where(starts, index, 0))) % 2 == 0]


def merge_words(words: list[bytes], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, end to end, and where each word's ids start (one more entry at the end)."""
    sizes = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(sizes)
    symbols = vocab.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    n = len(symbols)
    after = np.arange(1, n + 1)
    after[ends[sizes > 0] - 1] = -1
    before = np.arange(-1, n - 1)
    before[(ends - sizes)[sizes > 0]] = -1
    alive = np.ones(n, bool)
    index: dict[int, list[np.ndarray]] = {}
    active: list[int] = []
    merge_of_rank = np.argsort(vocab.pair_ranks)

    def add(places: np.ndarray) -> None:
        merges = vocab.lookup(symbols[places], symbols[after[places]])
        places, ranks = places[merges >= 0], vocab.pair_ranks[merges[merges >= 0]]
        if not len(places):
            return
        order = np.argsort(ranks, kind="stable")
        places, ranks = places[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(places)]
        for i, rank in enumerate(ranks[bounds[:-1]].tolist()):
            if rank not in index:
                index[rank] = []
                heapq.heappush(active, rank)
            index[rank].append(places[bounds[i] : bounds[i + 1]])

    add(np.flatnonzero(after >= 0))
    while active:
        rank = heapq.heappop(active)
        lists = index.pop(rank)
        merge = merge_of_rank[rank]
        left, right = divmod(int(vocab.pair_keys[merge]), 1 << 32)
        places = lists[0] if len(lists) == 1 else _distinct(np.concatenate(lists))
        following = after[places]
        places = places[alive[places] & (symbols[places] == left) & (following >= 0) & (symbols[following] == right)]
        if left == right:
            places = _alternate(places, after)
        if not len(places):
            continue
        gone = after[places]
        rest = after[gone]
        symbols[places] = vocab.pair_ids[merge]
        alive[gone] = False
        after[places] = rest
        linked = rest >= 0
        before[rest[linked]] = places[linked]
        ahead = before[places]
        add(_distinct(np.concatenate([ahead[ahead >= 0], places[linked]])))
    kept = np.concatenate([[0], np.cumsum(alive)])
    return symbols[alive].astype(np.int32), kept[np.concatenate([[0], ends])]


class Encoder:
    """Encodes texts, remembering the ids of the pieces between single spaces."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.words = regex.compile(PRE_TOKEN)
        # A single space between two other characters always starts a pre-token.
        self.space = re.compile(f" (?=[^{WHITE}])(?<=[^{WHITE}] )")
        self.special = re.compile("(" + "|".join(map(re.escape, vocab.special)) + ")") if vocab.special else None
        #: Ids of pieces that follow such a space, without it, and of those that do not.
        self.spaced: dict[str, bytes] = {}
        self.plain: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece."""
        split = [self.words.findall(p) for p in pieces]
        distinct = list({w for ws in split for w in ws})
        ids, starts = merge_words([w.encode() for w in distinct], self.vocab)
        raw, at = ids.tobytes(), (starts * 4).tolist()
        found = {w: raw[a:b] for w, a, b in zip(distinct, at, at[1:])}
        return [found[ws[0]] if len(ws) == 1 else b"".join([found[w] for w in ws]) for ws in split]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if len(self.spaced) + len(self.plain) > MAX_REMEMBERED:
            self.spaced.clear()
            self.plain.clear()
        parts = [self.special.split(t) if self.special and t else [t or ""] for t in texts]
        rows = [[self.space.split(part) for part in row[::2]] for row in parts]
        spaced = list(set().union(*(pieces[1:] for row in rows for pieces in row)) - self.spaced.keys())
        plain = list({pieces[0] for row in rows for pieces in row} - self.plain.keys())
        learned = self._learn([" " + p for p in spaced] + plain)
        self.spaced.update(zip(spaced, learned))
        self.plain.update(zip(plain, learned[len(spaced) :]))
        out, after_space = [], self.spaced.__getitem__
        for part, row in zip(parts, rows):
            done = [self.plain[row[0][0]], *map(after_space, row[0][1:])]
            for name, pieces in zip(part[1::2], row[1:]):
                done += [np.int32(self.vocab.special[name]).tobytes(), self.plain[pieces[0]], *map(after_space, pieces[1:])]
            out.append(b"".join(done))
        return out


def _with_column(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name != name] + [T.StructField(name, kind)])


def _replace(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [i for i, n in enumerate(batch.schema.names) if n != name]
    return pa.RecordBatch.from_arrays(
        [*(batch.column(i) for i in kept), values], [*(batch.schema.names[i] for i in kept), name]
    )


def encode(df: DataFrame, vocab: Vocabulary, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text_col`` as an array of int.

    All input columns stay; one already named ``ids_col`` is replaced.  A null
    or empty text gives an empty array.  Rows are encoded on their own, so
    repeated rows stay, and an empty table gives an empty table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocab)
        for batch in portions(batches, text_col):
            rows = encoder.encode(batch.column(text_col).to_pylist())
            offsets = np.concatenate([[0], np.cumsum([len(r) // 4 for r in rows])]).astype(np.int32)
            ids = pa.array(np.frombuffer(b"".join(rows), np.int32))
            yield _replace(batch, ids_col, pa.ListArray.from_arrays(offsets, ids))

    return df.mapInArrow(run, _with_column(df, ids_col, T.ArrayType(T.IntegerType())))


def decode(df: DataFrame, vocab: Vocabulary, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that the ids of ``ids_col`` stand for, special tokens included.

    Null or empty ids give an empty text; ids outside the vocabulary stand for
    nothing; bytes that are not UTF-8 become U+FFFD.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = dict(enumerate(vocab.token_bytes))
        for batch in batches:
            column = batch.column(ids_col)
            texts = [
                b"".join([table.get(i, b"") for i in (column[k].values.to_numpy(zero_copy_only=False).tolist() if column[k].is_valid else ())]).decode("utf-8", "replace")
                for k in range(len(column))
            ]
            yield _replace(batch, text_col, pa.array(texts, pa.string()))

    return df.mapInArrow(run, _with_column(df, text_col, T.StringType()))


def round_trip_digests(documents: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Per document: token count, and digests of its ids and of the text decoded from them."""
    coded = decode(encode(documents.select("doc_id", "text"), vocab).drop("text"), vocab)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
