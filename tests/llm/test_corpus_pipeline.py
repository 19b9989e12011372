"""The five stages over a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

SYLLABLES = [a + b for a in "klmnprst" for b in "aeiou"]
WORDS = [a + b for a in SYLLABLES for b in SYLLABLES[::3]] + [a + b + c for a in SYLLABLES for b in ("ri", "no") for c in ("ka", "lu")]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def corpus(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("SURROGATE_KEY", "made up for the test")
    prose = lambda seed, n=80: " ".join(random.Random(seed).choices(WORDS, k=n))
    question = prose(1000, 20)
    texts = [prose(k) for k in range(60)] + [prose(k).upper().replace(" ", "!! ") for k in range(100, 160)]
    texts += [prose(0), prose(1) + " more", f"{prose(200)} {question} {prose(201)}", f"{prose(202)} mail ann@mail.org now", None, "", " \n", "short"]
    docs = spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in enumerate(texts)], DOCUMENTS)
    labels = spark.createDataFrame([(k, int(k < 60), 0) for k in range(120)], "doc_id long, quality int, toxic int")

    def write(documents):
        folder = str(tmp_path / f"corpus-{documents.count()}")
        documents.write.parquet(f"{folder}/documents.parquet")
        labels.write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        return folder

    return docs, write


def test_every_stage_takes_effect(spark, corpus):
    docs, write = corpus
    folder = write(docs)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    prose = set(range(60))
    assert set(kept[0]) == prose | {120, 121, 122, 123}
    assert set(kept[1]) == prose | {122, 123} and set(kept[2]) == set(kept[3]) == prose | {123}
    assert "ann@mail.org" in kept[2][123] and "ann@mail.org" not in kept[3][123] and kept[3][5] == kept[2][5]
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in encoded} == prose | {123} and all(r.restored and r.ids for r in encoded)


def test_an_empty_corpus_gives_no_tokens(spark, corpus):
    docs, write = corpus
    assert corpus_pipeline.run(spark, write(docs.limit(0))).isEmpty()
