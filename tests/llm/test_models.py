"""Language, toxicity, mixing, top-k search and the pipeline on rows made up for these tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import tables
from tablegate.llm import language, mixing, topk, toxicity


def test_held_out_documents_get_their_language(spark):
    docs = spark.read.parquet(os.path.join(tables("sf0.01"), "documents.parquet"))
    found = language.document_languages(spark, tables("sf0.01")).where("held_out").join(docs.where("lang IS NOT NULL"), "doc_id")
    right, score, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.count("*")).first()
    assert right > 0.97 and 0 <= score and total > 100


def test_context_tree_costs_are_probabilities():
    trees = language.Trees.count({"a": ["abab" * 20], "b": ["cdcd" * 20]})
    size = len(trees.costs) // (1 + int(trees.context.max()))
    mass = np.exp2(-trees.costs.reshape(-1, size, 2)).sum(1)
    assert (mass <= 1 + 1e-5).all()  # less than one where an escape leads to bytes that the longer context has seen
    assert trees.bits("abab").argmin() == 0 and trees.bits("cdcd").argmin() == 1


def test_language_of_odd_texts(spark):
    trees = language.Trees.count({"en": ["the cat and the dog"], "de": ["der Hund und die Katze"]})
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "the dog"), (5, "und " * 300_000)], "score int, text string")
    got = [r.lang_pred for r in language.identify(docs, trees).orderBy(F.length("text").asc_nulls_first()).collect()]
    assert got == ["und", "und", "und", "en", "de"]
    nothing = language.learn(docs.select("text", F.lit(None).cast("string").alias("lang")))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_copies_of_a_text_are_learned_once(spark, monkeypatch):
    monkeypatch.setattr(language.Trees, "count", staticmethod(lambda texts: texts))
    rows = [("ein Text mit Kopien", "de")] * 3000 + [(f"Text Nummer {i}", "de") for i in range(60)] + [("one text", "en")] * 3000
    learned = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    assert learned == {"de": sorted({t for t, lang in rows if lang == "de"}), "en": ["one text"]}


def test_severity_is_ordered_and_clean_texts_stay_clean(spark):
    rng = random.Random(1)
    # "vile" and "foul" stand for abuse in these made-up texts
    text = lambda bad: " ".join(rng.choices(["sun", "rain", "wind", "snow", "hail"], k=30) + rng.choices(["vile", "foul"], k=bad))
    rows = [(i, text(bad), int(bad > 0)) for i in range(400) for bad in [rng.choice([0, 0, 0, 1, 6])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    clashing = docs.withColumns({"toxic": F.lit("a note"), "_id": F.lit(1), "words": F.lit(2)})
    model = toxicity.Severity.fit(toxicity.graded_sample(clashing, docs.drop("text")))
    new = spark.createDataFrame([(0, text(0)), (1, text(1)), (2, text(6)), (3, None), (4, "")], "id int, text string")
    got = {r.id: r for r in toxicity.grade(new, model).collect()}
    assert got[0].severity < got[1].severity < got[2].severity
    assert [got[i].toxic for i in range(5)] == [False, True, True, False, False]
    empty = toxicity.Severity.fit(toxicity.graded_sample(docs.drop("toxic").limit(0), docs.drop("text").limit(0)))
    assert not any(r.toxic for r in toxicity.grade(new, empty).collect())


def test_targets_share_out_what_small_sources_cannot_give():
    got = mixing.targets({"a": 100, "b": 10, None: 90, "B": 0})
    assert got["B"] == 0 and got["b"] == 30 and sum(got.values()) == pytest.approx(200)
    assert all(got[s] <= 3 * n + 1e-9 for s, n in {"a": 100, "b": 10, None: 90}.items())


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(1.1) * 20 % 3000)), rng.choice(["x", "x", "x", "y", "z", None])) for i in range(1500)]
    rows += [(5000 + i, "same text", "z") for i in range(500)] + [(9000, None, "y"), (9001, "", None), (None, "lost", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs)
    again = mixing.mix(docs.repartition(5))
    assert sorted(mixed.collect(), key=str) == sorted(again.collect(), key=str)
    assert mixed.count() == len(rows) and mixed.agg(F.min("copies"), F.max("copies")).first()[:] in [(0, 3), (0, 2), (0, 1), (1, 3)]
    for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.01)
    assert mixing.repeat_documents(docs).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix(docs.limit(0)).count() == 0


def test_top_k_equals_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 37)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 3)
    rng = np.random.RandomState(6)
    data = rng.randn(300, 6).round(1)
    data[100:180] = data[7]  # many ties
    odd = [(900, None), (1000, [float("nan")] * 6), (1001, [None] * 6)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)] + odd, "vec_id long, embedding array<double>")
    whole = np.floor(1024 * data)
    want = []
    for q in range(0, 300, 10):
        scores = (whole @ whole[q]).astype(int)
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:10]
        want += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(tuple(r) for r in topk.top_k(frame, F.col("vec_id") % 10 == 0).collect()) == want
    few = topk.top_k(frame.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3]
    assert topk.top_k(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_pipeline_keeps_the_columns_until_tokens_are_added(spark):
    import corpus_pipeline

    folder = tables("sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "token_ids", "decoded", "n_tokens"]
    assert 0 < out.select("doc_id").distinct().count() <= docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_what_the_stages_of_the_pipeline_keep(spark):
    import corpus_pipeline

    english = [f"the {a} and the {b} went to the {c} with a friend of theirs" for a, b, c in
               zip(["cat", "queen", "baker", "doctor"], ["dog", "king", "miller", "nurse"], ["river", "castle", "market", "ward"])]
    notice = "first line of a notice\nsecond line of it\nthird line of it"
    rows = [(i, text, "en") for i, text in enumerate(english)] + [
        (10, notice + "\n" + english[0].upper() + " TODAY", "en"), (11, notice, "en"), (12, notice + "\nand what only this text says", None),
        (13, english[1], "en"), (14, None, "en"), (15, "", None), (16, "12 34 !?", "en"), (17, "\u2d63\u2d30\u10e5\u1201\u0e01\u0b95" * 9, None)]
    own = {"score": 777.0, "Lang_Pred": "mine", "bits_per_byte": "x", "lines_removed": -1}
    docs = spark.createDataFrame([(*r, "web", len(r[1] or ""), *own.values()) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int, "
                                 "score double, Lang_Pred string, bits_per_byte string, lines_removed int")
    language_, lines_, copies_, mix_, tokens_ = (stage for _, stage in corpus_pipeline.STAGES)
    ids = lambda frame: sorted(r.doc_id for r in frame.select("doc_id").collect())
    owned = lambda frame: {tuple(r) for r in frame.select(*own).collect()} == {tuple(own.values())}

    kept = language_(spark, docs, "")
    assert kept.columns == docs.columns and owned(kept) and ids(kept) == [0, 1, 2, 3, 10, 11, 12, 13]
    kept = lines_(spark, docs, "")
    assert kept.columns == docs.columns and owned(kept) and ids(kept) == [i for i, *_ in rows if i != 11]
    assert kept.where("doc_id = 12").select("text", "n_chars").first()[:] == ("and what only this text says", 28)
    kept = copies_(spark, docs, "")
    assert kept.columns == docs.columns and owned(kept) and ids(kept) == [i for i, *_ in rows if i not in (13, 15)]
    kept = mix_(spark, docs, "")
    assert kept.columns == docs.columns and owned(kept) and set(ids(kept)) == {i for i, *_ in rows}
    kept = tokens_(spark, docs, "")
    assert owned(kept) and ids(kept) == [i for i, *_ in rows]
    assert all((r.n_tokens > 0) == bool(r.text) for r in kept.collect())
