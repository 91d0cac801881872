"""Byte-level BPE ids against the tiktoken library, and their way back to bytes."""

import os
from base64 import b64decode

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from progmon.llm import byte_pairs
from tests.llm.test_models_and_tokens import mixed_texts, tokenizers

ODD = ["a" * 3000, "漢字" * 2000, "\x1c \x1f x\x85 　 b", "I'll don't 'S", "a  b\n\n c \n", "x" + " " * 500 + "y"]


@pytest.fixture(scope="module")
def library(tokenizers):
    import tiktoken

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, tokenizers, library):
    own, ranks = mixed_texts() + ODD, f"{tokenizers}/byte_bpe_50k.tiktoken"
    docs = spark.createDataFrame(list(enumerate(own)), "doc_id long, text string").withColumn("ids", F.lit("x"))
    rows = byte_pairs.decode(byte_pairs.encode(docs.union(docs.limit(2)), ranks), ranks).collect()
    assert len(rows) == len(own) + 2
    for r in rows:
        text = own[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and r.bytes == text.encode()
    assert sorted(byte_pairs.round_trip(docs.union(docs.limit(2)), ranks).collect(), key=lambda r: r.doc_id) == sorted(rows, key=lambda r: r.doc_id)
    assert byte_pairs.encode(docs.limit(0), ranks).count() == 0


def test_every_character_is_split_as_in_the_library(tokenizers, library):
    with open(f"{tokenizers}/byte_bpe_50k.tiktoken", "rb") as file:
        own = byte_pairs.byte_pairs(file.read())
    texts = [f"a{chr(c)} b" for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    assert own.encode(pa.array(texts)).to_pylist() == [library.encode_ordinary(t) for t in texts]


def test_any_order_of_ranks(library):
    """Random vocabularies, in which short tokens may rank after long ones."""
    import random

    import tiktoken

    random.seed(8)
    for _ in range(30):
        longer = list({bytes(random.choices(b"abc", k=random.randint(2, 5))) for _ in range(40)})
        tokens = [bytes([b]) for b in range(256)] + longer
        other = tiktoken.Encoding("test", pat_str=library._pat_str, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
        texts = ["".join(random.choices("abc", k=random.randint(1, 40))) for _ in range(60)]
        assert byte_pairs.BytePairs(tokens).encode(pa.array(texts)).to_pylist() == [other.encode_ordinary(t) for t in texts]
