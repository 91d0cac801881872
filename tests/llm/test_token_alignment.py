"""Aligned tokens against both libraries and a plain search for shared ends."""

import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from progmon.llm import token_alignment
from progmon.llm.token_alignment import Fragment, Tokens
from tests.llm.test_models_and_tokens import mixed_texts, tokenizers


def plain(text, a, b):
    """Groups of (A ids, B ids) found token by token."""
    if not text:
        return []
    ids = a.encode(" " + text, add_special_tokens=False).ids
    spelt = [a.decode_bytes(i) for i in ids]
    pieces = b.encode(text, out_type=str)
    other = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") and b.is_byte(b.piece_to_id(p)) else p.replace("▁", " ").encode() for p in pieces]
    if {b"".join(spelt), b"".join(other)} != {(" " + text).encode()}:
        return []
    groups, own, others, i, j, x, y = [], [], [], 0, 0, 0, 0
    while i < len(ids) or j < len(pieces):
        if x <= y:
            own.append(ids[i])
            x, i = x + len(spelt[i]), i + 1
        else:
            others.append(b.piece_to_id(pieces[j]))
            y, j = y + len(other[j]), j + 1
        if x == y:
            groups.append((own, others))
            own, others = [], []
    return groups


class ByteTokenizer:
    """The library's tokenizer with the bytes of each token."""

    def __init__(self, file):
        from tokenizers import Tokenizer

        self._own = Tokenizer.from_file(file)
        self._own.encode_special_tokens = True
        self.encode = self._own.encode
        own = [b for b in range(256) if chr(b).isprintable() and b != 32]
        self._sign = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}

    def decode_bytes(self, token):
        return bytes(self._sign[c] for c in self._own.id_to_token(token))


def test_groups_equal_a_plain_search(spark, tokenizers):
    import sentencepiece

    files = f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"
    a, b = ByteTokenizer(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    own = mixed_texts()[:1200] + ["some  words \n  with 漢字 and spaces " * 30, "x" * 300 + " ▁ y", "漢字" * 200, "\n a" * 100]
    docs = spark.createDataFrame(list(enumerate(own)), "doc_id long, text string").withColumns({"row": F.lit("x"), "part": F.lit("x")})
    want = [plain(t, a, b) for t in own]
    for chunk in (20, 1 << 16):
        rows = token_alignment.align(docs.repartition(4), *files, chunk=chunk).collect()
        assert len(rows) == len(own)
        for r in rows:
            a_ids, b_ids = iter(r.a_ids), iter(r.b_ids)
            got = [([next(a_ids) for _ in range(n)], [next(b_ids) for _ in range(m)]) for n, m in zip(r.a_counts, r.b_counts, strict=True)]
            assert got == want[r.doc_id] and not [*a_ids, *b_ids], own[r.doc_id]
    assert token_alignment.align(docs.limit(0), *files).count() == 0


def test_fragments_may_be_joined_in_any_order():
    random.seed(6)
    for _ in range(500):
        a, b = (np.array(sorted({*random.sample(range(1, 40), random.randint(1, 20)), 40})) for _ in range(2))
        whole = Fragment.of(Tokens(a, b, a, b)).whole()
        cuts = sorted(random.choices(range(41), k=4))
        at = lambda ends: [0, *[np.searchsorted(ends, c + random.randint(0, 3)) for c in cuts], len(ends)]
        i, j = np.maximum.accumulate(at(a)), np.maximum.accumulate(at(b))
        own = [Fragment.of(Tokens(a[p:q], b[r:s], a[p:q], b[r:s])) for p, q, r, s in zip(i, i[1:], j, j[1:])]
        while len(own) > 1:
            at = random.randrange(len(own) - 1)
            own[at:at + 2] = [own[at] + own[at + 1]]
        assert all((x == y).all() for x, y in zip(own[0].whole(), whole, strict=True))


def test_link_counts_and_digests(spark):
    rows = [(1, [1, 2, 3], [4, 5], [1, 2], [1, 1]), (2, [1], [4], [1], [1]), (None, [6, 7, 9], [4, 4, 8], [1, 1, 1], [1, 1, 1]), (4, [], [], [], [])]
    aligned = spark.createDataFrame(rows, f"doc_id long, {token_alignment.ALIGNED}")
    summary = aligned.mapInArrow(lambda batches: map(token_alignment.summary, batches), token_alignment.SUMMARY).withColumn("row", F.xxhash64("doc_id"))
    counts = token_alignment.link_counts(summary)
    assert {tuple(r) for r in counts.collect()} == {(1, 4, 2), (3, 5, 1), (6, 4, 1), (7, 4, 1), (9, 8, 1)}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert {tuple(r) for r in token_alignment.score_links(summary, counts).collect()} == {
        (1, 3, 2, 2, 2, 3, digest("1|4;2,3|5")), (2, 1, 1, 1, 1, 2, digest("1|4")), (None, 3, 3, 3, 1, 3, digest("6|4;7|4;9|8")), (4, 0, 0, 0, 0, 0, "")}
    assert token_alignment.score_links(summary.limit(0), counts.limit(0)).count() == 0
