"""Byte-level BPE against the tiktoken library.  All texts are made up for the test."""

import hashlib
import os
import pickle
import random

import numpy as np
import pytest
import tiktoken

from cohortlab.llm.byte_pairs import PATTERN, BytePairs, PerfectHash, decode_documents, encode_documents, encoded_documents

FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def coder():
    return BytePairs.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILE))


@pytest.fixture(scope="module")
def library(coder):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})


def texts():
    rng = random.Random(3)
    sign = lambda: chr(rng.choice([rng.randrange(1, 127), rng.randrange(160, 0x600), rng.randrange(0x4E00, 0x4F00), 0x1F600 + rng.randrange(50)]))
    return ["", "a", "don't  <|endoftext|>\n\n x ", "z" * 5000, " " * 3000, "é" * 700, "\x00\x1c\x85 　 x", "%%% " * 9,
            *["".join(sign() for _ in range(rng.randrange(200))) for _ in range(300)],
            *["".join(rng.choices("aeinst ", k=rng.randrange(400))) for _ in range(300)]]


def test_perfect_hash_gives_each_key_its_place():
    for n in (0, 1, 2, 3, 50, 5000):
        keys = [f"key {i}" for i in range(n)]
        assert sorted(PerfectHash(keys).places(keys).tolist() if n else []) == list(range(n))
    with pytest.raises(ValueError, match="repeat"):
        PerfectHash(["a", "b", "a"])


def test_ids_equal_the_library_and_decode_to_the_text(coder, library):
    copied = pickle.loads(pickle.dumps(coder))
    for text, ids in zip(texts(), copied.encode(texts())):
        assert ids.tolist() == library.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()
    with pytest.raises(ValueError, match="no token"):
        coder.decode(np.array([1, 60_000]))


def test_ranks_need_every_byte():
    with pytest.raises(ValueError, match="255 single bytes"):
        BytePairs({b"a": 0})


def test_documents(spark, coder, library, data_root):
    rows = [*enumerate(texts()), (None, "x"), (900, None), (0, "")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, ids int").repartition(3)
    got = decode_documents(encode_documents(docs, coder), coder).collect()
    want = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows]
    assert sorted(((r.doc_id, r.ids, bytes(r.decoded)) for r in got), key=str) == sorted(want, key=str)
    assert decode_documents(encode_documents(docs.limit(0), coder), coder).count() == 0
    folder = f"{data_root}/odd"
    for r in encoded_documents(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").collect():
        assert r.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
        assert r.n_tokens == len(library.encode_ordinary(r.text or ""))
