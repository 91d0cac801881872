"""Each stage from documents to token ids, with repeated and missing ids, equal rows and empty tables."""

import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(words))


def documents(spark, *rows):
    return spark.createDataFrame([(i, text, "en", None, None if text is None else len(text)) for i, text in rows], SCHEMA)


def rows_of(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_one_document_of_each_group_stays(spark):
    a, b, c = prose(1), prose(2), prose(3)
    docs = documents(spark, (5, a), (1, a), (5, b), (7, c), (7, c), (None, a), (None, prose(4)), (8, None), (9, ""))
    kept = pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == list(pipeline.DOCUMENTS)
    assert rows_of(kept) == sorted([(1, a), (5, b), (7, c), (None, prose(4)), (8, None)], key=str)
    assert pipeline.keep_one_of_each(spark, docs.limit(0), "").collect() == []


def test_contaminated_rows_go_alone(spark, tmp_path):
    item, clean = prose(5, 20), prose(6)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, (3, item + " " + clean), (3, clean), (None, item), (None, clean), (4, None), (6, clean), (6, clean))
    kept = pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert rows_of(kept) == sorted([(3, clean), (None, clean), (4, None), (6, clean), (6, clean)], key=str)
    assert pipeline.drop_contaminated(spark, docs.limit(0), str(tmp_path)).collect() == []


def test_repeated_passages_are_cut_once(spark):
    shared = "\n".join(prose(seed, 30) for seed in range(10, 14))
    docs = documents(spark, (1, prose(7) + "\n" + shared), (2, shared + "\n" + prose(8)), (3, shared), (4, None), (5, ""))
    kept = dict(rows_of(pipeline.cut_repeats(spark, docs, "")))
    assert kept[1] == prose(7) + "\n" + shared and kept[2].strip() == prose(8) and 3 not in kept and {4, 5} <= set(kept)
    assert pipeline.cut_repeats(spark, docs.limit(0), "").collect() == []


def test_poor_documents_go(spark, tmp_path):
    good = [" ".join(random.Random(i).choices("the school held a session with many learners and teachers today".split(), k=60)) for i in range(120)]
    poor = [" ".join(random.Random(i).choices("$$$ click free win !!! cheap 999 buy now".split(), k=60)) for i in range(120)]
    rows = list(enumerate(good + poor))
    spark.createDataFrame([(i, int(i < 120), 0) for i, _ in rows if i % 4], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r.doc_id for r in pipeline.keep_good(spark, documents(spark, *rows), str(tmp_path)).collect()}
    assert len(kept & set(range(120))) >= 115 and len(kept - set(range(120))) <= 5


def test_every_document_gets_its_ids(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    got = pipeline.to_token_ids(spark, documents(spark, (1, "a word"), (1, "a word"), (2, None), (None, "")), "").collect()
    assert sorted(r.n_tokens for r in got)[:2] == [0, 0] and len(got) == 4 and all(len(r.ids) == r.n_tokens for r in got)
