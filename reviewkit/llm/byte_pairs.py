"""Byte-pair encoding and decoding of whole texts with DuckDB inside the tasks.

Texts split into pieces as in the widely used byte-level vocabularies. Each
worker keeps the tokens of the pieces it has met; new ones go to a recursive
query over token-position rows, which contracts each piece's leftmost pair of
the lowest rank until none is left. Decoding joins tokens to their bytes and
puts them end to end in order.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import sys
from collections.abc import Iterator
from functools import cache, cached_property, partial
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import hash_words, release_memory, text_parts

KNOWN_PIECES = 1 << 19
DECODE_BYTES = 1 << 20
QUERY_PIECES = 20_000
_LETTER, _NUMBER, _SPACE, _OTHER = 1, 2, 3, 4

# A key is a piece's number times 256 plus a byte position.
_CONTRACT = """
with recursive tokens(key, token, done) as (
    select key, token, false from bytes
    union all
    (with pairs as (
        select key, token, lead(key) over by_key as next_key, token * 65536 + lead(token) over by_key as pair
        from tokens where not done window by_key as (order by key)
    ), best as (
        select key // 256 as piece, min(merged * 65536 + key % 256 * 256 + next_key % 256) as pick
        from pairs join merges using (pair) where next_key // 256 = key // 256 group by 1
    )
    select key, case when key % 256 = pick // 256 % 256 then pick // 65536 else token end, pick is null
    from pairs left join best on piece = key // 256 where pick is null or key % 256 <> pick % 256)
)
select key // 256 as piece, token from tokens where done order by key
"""
_DECODE = "select bytes from ids join vocabulary using (token) order by position"


class Vocabulary(NamedTuple):
    """Token bytes by rank, and the merge table: left * 65536 + right to the merged token."""

    tokens: list[bytes]
    pairs: np.ndarray
    merged: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file (a token in base64 and its rank on each line); ranks must run from 0 and fit 16 bits."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    tokens = sorted(ranks, key=ranks.__getitem__)
    merges = [(ranks[token[:k]] << 16 | ranks[token[k:]], rank) for token, rank in ranks.items()
              for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
    if ranks[tokens[-1]] != len(tokens) - 1 or len(tokens) > 1 << 16:
        raise ValueError(f"{path}: ranks don't run from 0 to at most 65535")
    return Vocabulary(tokens, *np.array(merges, np.int64).reshape(-1, 2).T)


@cache
def _character_kinds() -> np.ndarray:
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for kind, name in ((_LETTER, "L"), (_NUMBER, "N"), (_SPACE, "White_Space")):
        for m in regex.finditer(rf"\p{{{name}}}+", everything):
            a, b = m.span()
            kinds[ord(everything[a]):ord(everything[b - 1]) + 1] = kind
    return kinds


def split_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First byte of every piece, no piece spanning two texts.

    Pieces are contractions ('s 't 're 've 'm 'll 'd), or runs of letters,
    numbers, or other characters, each with a space before it if there is
    one, or runs of white space, which leave their last character to what
    follows.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    kind = _character_kinds()[chars]
    n = len(chars)
    opens = np.zeros(n + 1, bool)
    opens[np.searchsorted(heads, offsets)] = True
    begins = opens[:n].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    space = kind == _SPACE
    # The last white space before something else stands alone, or is the space that the next piece takes.
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~opens[1:n])
    begins[last] = True
    takes = last[chars[last] == 0x20]
    begins[takes + 1] = False
    for at in np.flatnonzero((chars == 0x27) & begins[:n]).tolist():
        follow = chars[at + 1:at + 3].tobytes().decode("utf-32-le")
        room = int(np.argmax(opens[at + 1:at + 4])) if opens[at + 1:at + 4].any() else 3
        size = next((len(x) for x in ("s", "t", "re", "ve", "m", "ll", "d") if follow.startswith(x) and len(x) <= room), 0)
        if size:
            begins[at + 1:at + 1 + size] = False
            if at + 1 + size < n:
                begins[at + 1 + size] |= not (space[at + 1 + size])
    return heads[begins]


def contract_long(piece: bytes, vocabulary: dict[int, int], singles: np.ndarray) -> list[int]:
    """The same contraction for one piece of any length, with a heap of pairs."""
    tokens = singles[np.frombuffer(piece, np.uint8)].tolist()
    after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
    heap = []

    def push(at: int) -> None:
        if at >= 0 and after[at] < len(tokens):
            merged = vocabulary.get(tokens[at] << 16 | tokens[after[at]])
            if merged is not None:
                heapq.heappush(heap, (merged, at, tokens[at], tokens[after[at]]))
    for at in range(len(tokens)):
        push(at)
    while heap:
        merged, at, left, right = heapq.heappop(heap)
        if tokens[at] != left or after[at] >= len(tokens) or tokens[after[at]] != right:
            continue
        gone = after[at]
        tokens[at], tokens[gone], after[at] = merged, -1, after[gone]
        if after[at] < len(tokens):
            before[after[at]] = at
        push(before[at])
        push(at)
    return [t for t in tokens if t >= 0]


class PieceEncoder:
    """Tokens of the pieces met so far, found by hash; what comes out is compared with the text itself."""

    def __init__(self, vocabulary: Vocabulary):
        self.singles = np.zeros(256, np.int64)
        for rank, token in enumerate(vocabulary.tokens):
            if len(token) == 1:
                self.singles[token[0]] = rank
        self.vocabulary = vocabulary
        self.letters = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        self.ends = np.cumsum([len(token) for token in vocabulary.tokens])
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "150MB"})
        self.db.register("given", pa.table({"pair": vocabulary.pairs, "merged": vocabulary.merged}))
        self.db.execute("create table merges as from given")
        self._forget()

    @cached_property
    def merges(self) -> dict[int, int]:
        return dict(zip(self.vocabulary.pairs.tolist(), self.vocabulary.merged.tolist()))

    def _forget(self) -> None:
        self.keys, self.first, self.count, self.tokens = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _contract(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each span, end to end, and their counts."""
        size = ends - starts
        short = np.flatnonzero(size < 256)
        own = size[short]
        at = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        self.db.register("bytes", pa.table({"key": np.repeat(short, own) * 256 + at, "token": self.singles[data[np.repeat(starts[short], own) + at]]}))
        done = self.db.sql(_CONTRACT).to_arrow_table()
        piece, tokens = np.asarray(done["piece"]), np.asarray(done["token"])
        for k in np.flatnonzero(size >= 256).tolist():
            more = contract_long(data[starts[k]:ends[k]].tobytes(), self.merges, self.singles)
            spot = np.searchsorted(piece, k)
            piece, tokens = np.insert(piece, spot, [k] * len(more)), np.insert(tokens, spot, more)
        return tokens.astype(np.uint32), np.bincount(piece, minlength=len(starts))

    def _contract_all(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [self._contract(data, starts[lo:lo + QUERY_PIECES], ends[lo:lo + QUERY_PIECES]) for lo in range(0, len(starts), QUERY_PIECES)]
        return tuple(map(np.concatenate, zip(*parts)))

    def _spells(self, ids: np.ndarray, count: np.ndarray, data: np.ndarray, starts: np.ndarray) -> bool:
        """Whether each piece's tokens have the piece's own bytes."""
        last = self.ends[ids]
        size = np.diff(self.ends, prepend=0)[ids]
        heads = np.cumsum(size) - size
        if not np.array_equal(np.append(heads, size.sum())[np.cumsum(count) - count], starts) or size.sum() != len(data):
            return False
        return np.array_equal(self.letters[np.repeat(last - size - heads, size) + np.arange(len(data))], data)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        starts = split_pieces(data, offsets)
        if not len(starts):
            return [b""] * (len(offsets) - 1)
        ends = np.append(starts[1:], len(data))
        keys, first, piece = np.unique(hash_words(data, starts, ends, exact=True), return_index=True, return_inverse=True)
        if len(self.keys) > KNOWN_PIECES:
            self._forget()
        new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
        if len(new):
            tokens, count = self._contract_all(data, starts[first[new]], ends[first[new]])
            merged = np.concatenate([self.keys, keys[new]])
            order = np.argsort(merged)
            self.keys = merged[order]
            self.first = np.concatenate([self.first, len(self.tokens) + np.cumsum(count) - count])[order]
            self.count = np.concatenate([self.count, count])[order]
            self.tokens = np.concatenate([self.tokens, tokens])
        slot = np.searchsorted(self.keys, keys)[piece]
        count = self.count[slot]
        edges = np.concatenate(([0], np.cumsum(count)))
        ids = self.tokens[np.repeat(self.first[slot] - edges[:-1], count) + np.arange(edges[-1])]
        if not self._spells(ids, count, data, starts):
            # Two different pieces have one hash.
            ids, count = self._contract_all(data, starts, ends)
            edges = np.concatenate(([0], np.cumsum(count)))
        ids = ids.astype("<u4").tobytes()
        bounds = 4 * edges[np.searchsorted(starts, offsets)]
        return [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


_encoders: dict[bytes, PieceEncoder] = {}


def _worker_encoder(vocabulary: Vocabulary) -> PieceEncoder:
    """This Python worker's encoder; it outlives the task, so later tasks know the pieces of earlier ones."""
    key = hashlib.sha256(vocabulary.pairs.tobytes() + vocabulary.merged.tobytes()).digest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(vocabulary)
    return _encoders[key]


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    encoder = _worker_encoder(vocabulary)
    for batch in batches:
        for part, data, offsets in text_parts(batch):
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(encoder.encode(data, offsets), pa.binary())], ["row", "ids"])
    release_memory()


def _decode(batches: Iterator[pa.RecordBatch], tokens: list[bytes]) -> Iterator[pa.RecordBatch]:
    db = duckdb.connect(config={"threads": 1, "memory_limit": "150MB"})
    # Every byte is the character of the same number, so that any bytes are valid text.
    db.register("given", pa.table({"token": pa.array(range(len(tokens)), pa.uint32()), "bytes": [t.decode("latin-1") for t in tokens]}))
    db.execute("create table vocabulary as from given")
    for batch in batches:
        packed = batch.column("ids").to_pylist()
        at = 0
        while at < len(packed):
            end, held = at, 0
            while end < len(packed) and (end == at or held + len(packed[end]) <= DECODE_BYTES):
                held += len(packed[end])
                end += 1
            ids = np.frombuffer(b"".join(packed[at:end]), "<u4")
            db.register("ids", pa.table({"position": np.arange(len(ids), dtype=np.int32), "token": ids}))
            ordered = pa.concat_arrays([*db.sql(_DECODE).to_arrow_table()["bytes"].cast(pa.large_string()).chunks, pa.array([""], pa.large_string())])
            edges = np.frombuffer(ordered.buffers()[1], np.int64)[np.cumsum([0] + [len(x) // 4 for x in packed[at:end]])].tolist()
            text = (ordered.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
            out = [text[a:b].decode().encode("latin-1") for a, b in zip(edges[:-1], edges[1:])]
            yield pa.RecordBatch.from_arrays([*batch.slice(at, end - at).columns, pa.array(out, pa.binary())], [*batch.schema.names, "decoded"])
            at = end


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode every text without special tokens.

    Returns ``row`` (all columns of ``docs`` but text) and ``ids``, the token
    ids as little-endian unsigned 32-bit integers. Null texts count as empty
    and have no ids.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(partial(_encode, vocabulary=vocabulary), rows.select("row", F.lit(b"").alias("ids")).schema)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for."""
    rows = encoded.select("row", "ids")
    return rows.mapInArrow(partial(_decode, tokens=vocabulary.tokens), rows.select("*", F.lit(b"").alias("decoded")).schema)


def _encode_and_decode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    return _decode(_encode(batches, vocabulary), vocabulary.tokens)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encode_texts`` and ``decode_ids`` in one Python worker per task instead of two."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), F.col("text").cast("string").alias("text"))
    schema = rows.select("row", F.lit(b"").alias("ids"), F.lit(b"").alias("decoded")).schema
    return rows.mapInArrow(partial(_encode_and_decode, vocabulary=vocabulary), schema)


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of each document, and digests of its ids and of the bytes they decode to."""
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = encode_and_decode(docs.select("doc_id", "text"), vocabulary)
    return decoded.select("row.doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the 50k byte-level vocabulary."""
    return round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"))
