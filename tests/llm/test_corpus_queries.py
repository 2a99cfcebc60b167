"""What the queries return over a small folder, and the pipeline from end to end. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import pytest

import corpus_pipeline
from salesmart.llm import queries

WORDS = "river stone light of and the house garden market morning rain window bread letter".split()


@pytest.fixture(scope="module")
def texts():
    r = random.Random(21)
    out = {i: " ".join(r.choice(WORDS) + r.choice(["", "s", "ed"]) for _ in range(r.randint(60, 200))) for i in range(60)}
    out[60] = out[7]
    out[61] = out[8] + " ending"
    out[62] = out[9][:400] + "\n" + " ".join(r.choice(WORDS) for _ in range(80))
    return out | {63: None, 64: "", 65: "#$% " * 40}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en", "ab"[i % 2], len(t or ""), "kept", "kept") for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, shard string, own string"
    spark.createDataFrame(docs, schema).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_repeated_strings_query_equals_brute_force(spark, folder, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[i : i + 200] for t in data.values() for i in range(len(t) - 199))
    found = {row.doc_id: row for row in queries.documents_without_repeats(spark, folder).collect()}
    assert found.keys() == data.keys()
    for key, t in data.items():
        gone = [False] * len(t)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        kept = hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()
        assert tuple(found[key])[1:5] == (len(t), sum(gone), spans, kept)


def test_ratio_query_fails_texts_by_simple_counts(spark, folder, texts):
    found = queries.trusted_ratios(spark, folder)
    assert found.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    rows = {row.doc_id: row for row in found.collect()}
    assert {i for i, row in rows.items() if row.base_failed} == {63, 64, 65} and not any(rows[i].kept for i in (63, 64, 65))
    assert all(rows[i].n_words == len((t or "").split()) for i, t in texts.items())


def test_pipeline_keeps_one_of_each_clean_text(spark, folder):
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()}
    assert not found.keys() & {63, 64, 65}
    assert len(found.keys() & {7, 60}) == 1 and len(found.keys() & {8, 61}) == 1
    assert len(found.keys() & set(range(60))) >= 56
    assert all(row.ids and row.shard == row.own == "kept" for row in found.values())
