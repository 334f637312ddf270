"""Aligned tokens against the tokenizers and sets of links in memory; the texts are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tablegate.llm import token_alignment
from tablegate.llm.vocabulary import byte_letters, tokenizer_file

PIECES = ["a", "the", "ing", " ", " ", "  ", "\n", "\t", "É", "漢字", "😀", "́", "123", "<|endoftext|>", "<s>", "'ll", "▁", "<0x0A>", "\0", "-", "word", "ﬁ"]


def expected(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every text, and (texts, links) of every pair."""
    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    byte_of = {c: i for i, c in enumerate(byte_letters())}
    rows, held, total = [], defaultdict(set), Counter()
    for n, text in enumerate(texts):
        groups, want = [], (" " + text).encode() if text else b""
        if text:
            x = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
            y = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
            if b"".join(t for _, t in x) == want == b"".join(t for _, t in y):
                i = j = at_a = at_b = 0
                while i < len(x):
                    left, right = [x[i][0]], [y[j][0]]
                    at_a, at_b, i, j = at_a + len(x[i][1]), at_b + len(y[j][1]), i + 1, j + 1
                    while at_a != at_b:
                        if at_a < at_b:
                            left, at_a, i = [*left, x[i][0]], at_a + len(x[i][1]), i + 1
                        else:
                            right, at_b, j = [*right, y[j][0]], at_b + len(y[j][1]), j + 1
                    groups.append((left, right))
        links = [(p, q) for left, right in groups for p in left for q in right]
        for link in links:
            held[link].add(n)
            total[link] += 1
        rows.append((groups, links))
    most = defaultdict(int)
    for (p, _), where in held.items():
        most[p] = max(most[p], len(where))
    return [(sum(len(p) for p, _ in g), sum(len(q) for _, q in g), len(g), len(links), sum(len(held[k]) == most[k[0]] for k in links),
             sum(len(held[k]) for k in links), ";".join("|".join(",".join(map(str, side)) for side in group) for group in g))
            for g, links in rows], {(*k, len(held[k]), total[k]) for k in held}


@pytest.mark.parametrize("block, limit", [(2048, 4_000_000), (16, 7)])
def test_equals_links_in_memory(spark, monkeypatch, block, limit):
    rng = random.Random(2)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(150)]
    texts += [None, "", " ", "a\nb", "the word " * 300, "漢字" * 200, *texts[:9]]
    for name in ("LINKS", "POSTINGS", "SLICE"):
        monkeypatch.setattr(token_alignment, name, limit)
    monkeypatch.setattr(token_alignment, "BLOCK", block)
    rows, _ = expected(texts)
    aligner = token_alignment.Aligner(*(open(tokenizer_file(f), "rb").read() for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    for start in range(0, len(texts), block):
        part = texts[start:start + block]
        counts, groups, links = aligner.align(part)
        assert [(*map(int, c), g.decode()) for *c, g in zip(*counts.values(), groups)] == [(*r[:4], r[6]) for r in rows[start:start + block]]
        assert sum(int(n.sum()) for _, n in links) == sum(r[3] for r in rows[start:start + block])


def test_counts_of_pairs_return_to_the_texts(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(80)] + [None, "", "the ing the ing" * 50, "the ing the ing" * 50]
    docs = spark.createDataFrame([(t, i, "x", 1) for i, t in enumerate(texts)], "text string, doc_id long, groups string, pair int")
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    rows, pairs = expected(texts)
    aligned, linked = token_alignment.align_tokens(docs, *files)
    assert sorted(map(tuple, aligned.collect())) == [(i, *r) for i, r in enumerate(rows)]
    assert {tuple(r) for r in linked.collect()} == pairs
    digests = {r.doc_id: r.groups for r in token_alignment.align_tokens(docs, *files, digest=True)[0].collect()}
    assert digests == {i: r[6] and hashlib.sha256(r[6].encode()).hexdigest() for i, r in enumerate(rows)}
    assert all(t.count() == 0 for t in token_alignment.align_tokens(docs.limit(0), *files))
