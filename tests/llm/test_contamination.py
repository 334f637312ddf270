"""Benchmark passages in documents against a search of every window in every text; all texts are made up."""

import random
import re

from tablegate.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    """Number of words, numbers of the words hit, and items found, by looking at every window."""
    doc, hit, found = split(text), set(), set()
    for name, item in items:
        item = split(item)
        n = min(len(item), 10)
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1):
            if tuple(doc[i:i + n]) in windows:
                hit.update(range(i, i + n))
                if name is not None:
                    found.add(str(name))
    return len(doc), sorted(hit), sorted(found)


def check(spark, docs, items):
    found = contamination.benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string, items string, hits int"), spark.createDataFrame(items, "item_id long, text string"))
    got = sorted(((r.doc_id, r.n_words, [i for s in r.spans for i in range(s.first, s.last + 1)], list(r.items))
                  for r in found.collect()), key=str)
    assert got == sorted(((d[0], *expected(d[1], items)) for d in docs), key=str)
    return got


def test_passages_of_every_length(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK", 16)
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "Ça", "7", "漢字", "Word", "x_y", "it's"])
    say = lambda n: rng.choice([" ", ", ", "\n"]).join(word() for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 15, 30, 30, 60])]
    items += [(20, items[-1][1]), (None, items[-2][1]), (21, None), (22, ""), (23, "?!"), (24, "rare"), (24, "more rare words")]
    docs = []
    for i in range(120):
        text = say(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            source = (rng.choice(items)[1] or "").split(" ")
            start = rng.randrange(len(source))
            text += " " + " ".join(source[start:start + rng.randint(1, 40)]).upper().replace("ÇA", "Ça") + " " + say(rng.randint(0, 9))
        docs.append((i, text, None, 1))
    docs += [(500, None, "x", None), (501, "", None, None), (502, " .,", None, None), (None, items[-9][1], None, None), docs[7], docs[7],
             (7, "another text under a known id", None, None), (503, "rare", None, None)]
    got = check(spark, docs, items)
    assert sum(bool(hit) for _, _, hit, _ in got) > 40


def test_empty_tables(spark):
    assert check(spark, [(1, "a b", None, None)], []) == [(1, 2, [], [])]
    assert check(spark, [], [(1, "a b")]) == []
    assert check(spark, [(1, "a b", None, None)], [(1, None)]) == [(1, 2, [], [])]


def test_no_python_and_no_pairs_of_rows(spark, scratch):
    spark.createDataFrame([(1, "word " * 3000)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "word " * 12)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = contamination.contaminated_documents(spark, scratch)
    plan = found._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
    row = found.first()
    assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (3000, 3000, 1, True)
