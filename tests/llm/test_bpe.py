import os
import random

import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe

from sphygmo.llm.bpe import SPLIT_PATTERN, ByteBpe, decode_documents, encode_documents, round_trip

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def bpe():
    with open(RANKS, "rb") as f:
        return ByteBpe(f.read())


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("check", pat_str=SPLIT_PATTERN, mergeable_ranks=load_tiktoken_bpe(RANKS), special_tokens={})


def ids_of(packed):
    return list(memoryview(packed).cast("I"))


def test_equals_library(bpe, library):
    rng = random.Random(3)
    texts = ["", " ", "\n\n  a", "aaaa" * 700, "ab" * 999 + "a", "été naïve 東京 🙂🙂", "<|endoftext|>", "x" * 5001, "don't  we'll 123456789"]
    for alphabet in ("ab", "the tion", "aeéèß ñ.,\n", "=-_ ", "etaoin shrdlu'0123"):
        texts += ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 400))) for _ in range(60)]
    texts += ["a\u088fb \ua7ce\ua7cf c", "".join(chr(c) for c in range(0x10FFFF, 0x300, -7) if not 0xD800 <= c < 0xE000)]  # also letters newer than the pattern's
    for text in texts:
        assert ids_of(bpe.encode(text)) == library.encode_ordinary(text), text[:80]
        assert bpe.decode(bpe.encode(text)) == text.encode()


def test_documents_with_odd_rows(spark, library):
    rows = [(1, "The cat sat.", "x"), (1, "The cat sat.", "x"), (2, None, None), (3, "", "y"), (4, "mot " * 100_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = decode_documents(encode_documents(docs, RANKS), RANKS).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    assert sorted(r.doc_id for r in found) == [1, 1, 2, 3, 4]
    for r in found:
        assert ids_of(bytes(r.ids)) == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded) == texts[r.doc_id].encode()
    assert decode_documents(encode_documents(docs.limit(0), RANKS), RANKS).count() == 0


def test_null_and_large_ids(spark):
    big = 2**53 + 1
    docs = spark.createDataFrame([(None, "a"), (big, "the cat"), (big - 1, None), (big, "the cat")], "doc_id long, text string")
    found = [(r.doc_id, bytes(r.decoded)) for r in round_trip(docs, RANKS).collect()]
    assert sorted(found, key=str) == sorted([(None, b"a"), (big, b"the cat"), (big - 1, b""), (big, b"the cat")], key=str)
