import os
import random

import numpy as np
import pytest
import tiktoken

from reviewkit.llm import byte_pairs
from reviewkit.llm.byte_pairs import PieceEncoder, decode_ids, encode_and_decode, encode_texts, read_vocabulary
from reviewkit.llm.words import hash_words

# The split pattern that these vocabularies are used with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: k for k, t in enumerate(vocabulary.tokens)}, special_tokens={})


def test_random_texts_encode_as_reference(vocabulary, reference):
    rng = random.Random(6)
    pieces = ["'", "'s", "'ll", "'re", "s", "t", "r", "e", " ", " ", "\n", "\t", " ", "　", "12", "½", "é", "中文", "!", "--", "The", "tion", "🙂", "á", "'v", "\x1c", "<|endoftext|>"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(14))) for _ in range(6000)]
    data = [t.encode() for t in texts]
    got = PieceEncoder(vocabulary).encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text), repr(text)


def test_round_trip(spark, vocabulary, reference):
    rows = [(1, None), (2, ""), (3, "a" * 5000 + "aab" * 200), (4, " " * 3000 + "x"), (5, "It's the\n\n end."), (5, "It's the\n\n end."), (6, "wörter " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as ids", "1 as row")
    out = decode_ids(encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(out) == len(rows)
    assert sorted(map(str, out)) == sorted(map(str, encode_and_decode(docs, vocabulary).collect()))
    texts = dict(rows)
    for r in out:
        text = texts[r.row.doc_id] or ""
        assert bytes(r.decoded).decode() == text
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == reference.encode_ordinary(text)
    assert decode_ids(encode_texts(docs.limit(0), vocabulary), vocabulary).count() == 0


def test_words_that_a_simple_hash_confuses_stay_apart():
    for size in (8, 64, 1024, 4096):
        one = "".join("ab"[k.bit_count() % 2] for k in range(size))
        data = np.frombuffer((one + one.translate(str.maketrans("ab", "ba"))).encode(), np.uint8)
        first, second = hash_words(data, np.array([0, size]), np.array([size, 2 * size]))
        assert first != second


def test_pieces_with_one_hash_keep_their_own_tokens(monkeypatch):
    vocabulary = byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    text = "one two, three fourteen".encode()
    data, offsets = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    want = byte_pairs.PieceEncoder(vocabulary).encode(data, offsets)
    monkeypatch.setattr(byte_pairs, "hash_words", lambda data, starts, ends, exact: np.ones(len(starts), np.uint64))
    assert byte_pairs.PieceEncoder(vocabulary).encode(data, offsets) == want
