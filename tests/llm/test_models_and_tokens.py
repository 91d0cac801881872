"""Embedding groups, quality scores, and exact round trips of token ids."""

import os
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from progmon.llm import embedding_groups, quality, sentencepiece_bpe, token_archive, token_counts
from progmon.llm.id_coder import decode_block, encode_block

MIXED = [None, "", " ", "   a", "a  b \n c\n d  ", "▁▁ b ▁", "\n x", "漢é😀\x00", "the " * 50 + " " * 37, "a" * 3000, "tab\t x", "s <|endoftext|> t"]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def mixed_texts():
    random.seed(3)
    signs = " " * 6 + "abcdeothing ▁\n\t漢é😀1234.,!?THE\x00 "
    return MIXED + ["".join(random.choices(signs, k=random.randint(0, 60))) for _ in range(3000)]


@pytest.mark.parametrize("size", [1e200, 1e-200, 5e-324, 1.7e308])
def test_extreme_vectors_hide_no_links(size):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 300))
    rows = np.concatenate([base, base + 0.1 * rng.normal(size=base.shape), np.sign(base[:1]) * size])
    unit = np.sign(rows[-1:]) / np.sqrt(300)
    unit = np.concatenate([rows[:-1] / np.linalg.norm(rows[:-1], axis=1, keepdims=True), unit])
    found = {(int(a), int(b)) for x, y in embedding_groups.close_pairs(rows, rows, 0.7) for a, b in zip(x, y)}
    assert found == set(zip(*map(list, (i.tolist() for i in np.nonzero(unit @ unit.T >= 0.7)))))


def test_embeddings_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(60, 8))
    rows = [v.tolist() for v in np.concatenate([base, base[:30] + draw.normal(size=(30, 8)) * 0.25, base[:5], base[:5] * 3])]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] + [1.0] * 7, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>").withColumn("n_links", F.lit("x"))
    got = embedding_groups.similar_embeddings(table, 0.9, tile=16).orderBy("vec_id").collect()
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    root = np.arange(len(rows))
    for i, j in zip(*np.nonzero(close)):
        root[root == max(root[i], root[j])] = min(root[i], root[j])
    assert [r.n_links for r in got] == [*(close.sum(1) - 1), *[0] * len(odd)]
    assert [r.component_id for r in got] == [*root, *range(len(rows), len(rows) + len(odd))]
    assert embedding_groups.similar_embeddings(table.limit(0)).count() == 0


def test_tiles_meet_once_and_are_not_copied_for_each_pair(spark, capsys):
    for n in (1, 2, 5, 6):
        tiles = spark.range(n).withColumnRenamed("id", "tile").withColumn("values", F.array("tile")).checkpoint()
        pairs = embedding_groups.tile_pairs(tiles, n)
        got = sorted(tuple(sorted((r.a_tile, r.b_tile))) for r in pairs.collect())
        assert got == [(a, b) for a in range(n) for b in range(a, n)]
        pairs.explain()
        plan = capsys.readouterr().out
        assert "CartesianProduct" in plan and "Exchange" not in plan


def test_quality_is_right_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0
    scored = quality.score_documents(docs, labels.where(~held))
    judged = scored.join(labels.where(held).withColumnRenamed("quality", "truth"), "doc_id")
    right = judged.where(F.col("accepted") == ((F.col("truth") == 1) & (F.col("toxic") == 0))).count()
    assert right >= 0.95 * judged.count()
    nothing = quality.score_documents(docs.withColumn("quality", F.lit("x")), labels.limit(0))
    assert nothing.where("accepted AND quality IS NULL").count() == docs.count()


def test_one_insult_makes_a_long_text_toxic(spark):
    # Invented texts: every tenth has one insult among many harmless words.
    random.seed(4)
    calm = ["river", "stone", "green", "walks", "lamp", "seven", "quiet", "bread", "north", "glass"]
    rows = [(i, " ".join([*random.choices(calm, k=300), *["vermin"] * (i % 10 == 0), *random.choices(calm, k=300)]), None, "en") for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, 1 if i % 7 else None, int(i % 10 == 0)) for i in range(500)], "doc_id long, quality int, toxic int")
    scored = {r.doc_id: r.accepted for r in quality.score_documents(docs, labels).collect()}
    assert len(scored) == 901
    assert all(scored[i] == (i % 10 != 0) for i in range(900))


def test_sentencepiece_equals_the_library(spark, tokenizers):
    import sentencepiece

    model = f"{tokenizers}/piece_bpe_32k.model"
    own, library = mixed_texts(), sentencepiece.SentencePieceProcessor(model_file=model)
    docs = spark.createDataFrame(list(enumerate(own)), "doc_id long, text string").withColumn("ids", F.lit(0))
    rows = sentencepiece_bpe.decode(sentencepiece_bpe.encode(docs, model), model).collect()
    for r in rows:
        ids = library.encode(own[r.doc_id] or "")
        assert r.ids == ids and r.text == library.decode(ids)


def test_id_blocks_round_trip():
    draw = np.random.default_rng(1)
    for n in (0, 1, 127, 129, 257, 5000, 40_001):
        for alphabet in (1, 2, 50_257):
            ids = np.minimum(draw.zipf(1.3, n) - 1, alphabet - 1)
            block = encode_block(ids, alphabet)
            assert (decode_block(block, alphabet) == ids).all()
    with pytest.raises(ValueError):
        decode_block(block[:-9] + b"made up!!", alphabet)


def test_archive_gives_back_the_tokenizer_ids(spark, tokenizers, tmp_path):
    from tokenizers import Tokenizer

    own, file = mixed_texts(), f"{tokenizers}/byte_bpe_50k.json"
    docs = spark.createDataFrame(list(enumerate(own)), "doc_id long, text string").repartition(3)
    token_archive.write_archive(docs, file, str(tmp_path / "a"))
    want = [e.ids + [0] for e in Tokenizer.from_file(file).encode_batch([t or "" for t in own], add_special_tokens=False)]
    start = 0
    index = token_archive.archive_index(spark, str(tmp_path / "a"), file).orderBy("doc_id").collect()
    for row, found, ids in zip(token_archive.read_archive(spark, str(tmp_path / "a"), file).orderBy("doc_id").collect(), index, want, strict=True):
        assert row.ids == ids and row.start == found.start == start and found.n_tokens == len(ids)
        assert found.ids_crc32 == crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_flat_files_give_back_document_lengths(spark, tmp_path):
    rows = [[5, 6], [], None, [512, 3], list(range(3, 2000)), [7]]
    encoded = spark.createDataFrame([(r,) for r in rows], "ids array<int>").coalesce(1)
    token_counts.write_flat(encoded, str(tmp_path / "f"), 2)
    with open(tmp_path / "f" / "tail.bin", "wb") as file:
        file.write(np.array([9, 2, 8, 8], "<u2").tobytes())
    for size in (2, 6, 64, 1 << 20):
        got = token_counts.document_lengths(spark, str(tmp_path / "f"), 2, size).orderBy("file", "document").collect()
        flat = [r for r in got if "part-" in r.file]
        assert [r.n_tokens for r in flat] == [len(r or []) for r in rows] and all(r.ended for r in flat)
        assert [(r.start, r.n_tokens, r.ended) for r in got if "tail" in r.file] == [(0, 1, True), (2, 2, False)]


def test_one_flat_file_may_exceed_two_gigabytes(spark, tmp_path):
    ids = 1 << 30
    with open(tmp_path / "one large.bin", "wb") as file:  # all zeros but for two ends, so it takes hardly any disk
        for end in (5, ids + 7):
            file.seek(2 * end)
            file.write(b"\2\0")
        file.write(b"\7\0")
    got = token_counts.document_lengths(spark, str(tmp_path), 2)
    assert [tuple(r)[1:] for r in got.orderBy("document").collect()] == [(0, 0, 5, True), (1, 6, ids + 1, True), (2, ids + 8, 1, False)]
