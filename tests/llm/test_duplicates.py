"""Near copies, repeated lines, shared passages and linked vectors on rows made up for these tests."""

import random
import tracemalloc

import numpy as np
import pytest
import xxhash

from tablegate.llm import passages, simhash, vectors
from tablegate.llm.components import connected_components
from tablegate.llm.lines import remove_repeated_lines


def components(linked: np.ndarray, ids: np.ndarray) -> list:
    """Smallest id reachable, by spreading ids over a full matrix of links."""
    linked, low = linked | np.eye(len(ids), dtype=bool), ids.copy()
    while True:
        new = np.where(linked, low, ids.max() + 1).min(1)
        if (new == low).all():
            return low.tolist()
        low = new


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(7_001, 7_000), (5, 5), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 150)}, 7_001: 7_000}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_by_definition():
    text = "One two\tTHREE four\nfive É"
    words = "one two three four five É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert simhash.fingerprint(text, 3) % 2**64 == want
    assert simhash.fingerprint("Two words", 3) % 2**64 == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0


@pytest.mark.parametrize("crowded", [0, 3, 100])
def test_links_connect_what_comparing_all_pairs_connects(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(3)
    bits = []
    for _ in range(40):  # groups of fingerprints a few bits apart
        value = rng.getrandbits(64)
        for _ in range(6):
            bits.append(value)
            for _ in range(rng.choice([1, 2, 2, 3])):
                value ^= 1 << rng.choice([0, 1, 31, 32, 33, 63, rng.randrange(64)])
    bits = np.array(sorted(set(bits)), np.uint64)
    ids = np.random.RandomState(1).permutation(len(bits)).astype(np.int64)
    rows = spark.createDataFrame(list(zip(bits.astype(np.int64).tolist(), ids.tolist())), "bits long, id long")
    found = dict(connected_components(simhash._links(rows)).collect())
    want = components(np.bitwise_count(bits[:, None] ^ bits) <= 2, ids)
    assert [found.get(i, i) for i in ids.tolist()] == want
    assert len(set(want)) < len(want)


def test_near_copies_with_odd_rows(spark):
    docs = spark.createDataFrame([(4, None), (2, ""), (9, "a b c d"), (8, "A B C D"), (8, "A B C D"), (None, "zz"), (5, "other words here")],
                                 "doc_id long, text string")
    rows = sorted(((r.id, r.component) for r in simhash.near_copies(docs).collect()), key=str)
    assert rows == sorted([(4, 2), (2, 2), (9, 8), (8, 8), (8, 8), (None, None), (5, 5)], key=str)
    assert sorted(r.doc_id or 0 for r in simhash.first_of_near_copies(docs).collect()) == [0, 2, 5, 8, 8]
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_lines_covered_by_later_windows_go(spark):
    rows = [(1, "x\na\nb\nc\ny", "k"), (2, "a\n b \n\nc\nd", "k"), (3, "a\nb\nz", None), (4, None, None), (5, "", None), (6, "r\nr\nr\nr\nr", None),
            (7, "c\nd\na\nb", None), (7, "c\nd\na\nb", None), (None, "a\nb\nc\nq", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines_removed string")
    got = {(r.doc_id, r.text, r.lines_removed) for r in remove_repeated_lines(docs).collect()}
    # a missing id sorts first, so its lines are the ones that stay
    assert got == {(None, "a\nb\nc\nq", 0), (1, "x\ny", 3), (2, "d", 4), (3, "a\nb\nz", 0), (4, None, 0), (5, "", 0), (6, "r\nr\nr", 2),
                   (7, "c\nd\na\nb", 0)}
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_lines_equal_removing_window_by_window(spark):
    rng = random.Random(12)
    texts = [[rng.choice("abcd ") for _ in range(rng.randrange(14))] for _ in range(150)]
    first, want = {}, {}
    for i, lines in enumerate(texts):
        full, gone = [k for k, line in enumerate(lines) if line != " "], set()
        for places in zip(full, full[1:], full[2:]):
            window = tuple(lines[k] for k in places)
            source, end = first.setdefault(window, (i, places[-1]))
            if (source, end) != (i, places[-1]):
                gone |= set(range(max(places[0], end + 1) if source == i else places[0], places[-1] + 1))
        want[i] = ("\n".join(line for k, line in enumerate(lines) if k not in gone), len(gone))
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(texts)], "doc_id int, text string")
    assert {r.doc_id: (r.text, r.lines_removed) for r in remove_repeated_lines(docs).collect()} == want


def test_repeated_passages_are_found_despite_changes(spark):
    rng = random.Random(5)
    prose = lambda n: ["w%d" % rng.randrange(10**6) for _ in range(n)]
    passage = prose(90)
    changed = passage[:40] + ["new"] + passage[41:60] + passage[62:]
    texts = {1: prose(200) + passage + prose(50), 2: prose(30) + changed + prose(10), 3: prose(400), 4: passage[:20] + prose(90), 5: passage}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()] + [(6, None), (7, ""), (None, " ".join(passage))],
                                 "doc_id long, text string")
    found = {r.id: r for r in passages.shared_passages(docs).collect()}
    assert {i: r.source_id for i, r in found.items()} == {2: 1, 5: 1}
    assert (found[2].start_word, found[2].end_word, found[2].source_start, found[2].source_end) == (30, 118, 200, 290)
    assert 0.9 < found[2].equal_share < 1 and found[5].equal_share == 1
    assert passages.shared_passages(docs.limit(0)).count() == 0


def test_changed_words_do_not_cut_passages_short(spark):
    rng = random.Random(8)
    prose = lambda n: ["w%d" % rng.randrange(10**6) for _ in range(n)]
    rows, want = [], {}
    for i in range(20):  # 50 words with one change in the middle, and 400 words with every tenth changed
        passage = prose(50 if i < 10 else 400)
        places = {25} if i < 10 else range(5, 400, 10)
        changed = ["new%d" % k if k in places else w for k, w in enumerate(passage)]
        rows += [(i, " ".join(prose(60) + passage + prose(60))), (100 + i, " ".join(prose(30) + changed + prose(30)))]
        want[100 + i] = (i, 30, 30 + len(passage), 60, 60 + len(passage))
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: (r.source_id, r.start_word, r.end_word, r.source_start, r.source_end) for r in found} == want
    assert len(found) == len(want)


def test_passages_whose_seeds_have_several_first_holders(spark):
    rng, rows, want = random.Random(21), [], {}
    prose = lambda n: ["w%d" % rng.randrange(10**6) for _ in range(n)]
    for i in range(0, 400, 10):  # two documents hold parts of a passage that are too short, the later two all of it
        passage = prose(60)
        texts = [prose(50) + passage[:34] + prose(50), passage[27:], prose(20) + passage + prose(20), passage]
        rows += [(i + k, " ".join(text)) for k, text in enumerate(texts)]
        want[i + 3] = (i + 2, 0, 60, 20, 80)
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {r.id: (r.source_id, r.start_word, r.end_word, r.source_start, r.source_end) for r in found}
    assert got == want and len(found) == len(want)


def test_a_shared_run_of_27_words_shares_a_seed():
    rng = np.random.RandomState(0)
    for _ in range(200):
        run = rng.randint(0, 2**63, 27).astype(np.uint64)
        other = lambda: rng.randint(0, 2**63, rng.randint(0, 60)).astype(np.uint64)
        a, b = (set(passages.seeds(np.concatenate([other(), run, other()]))[1].tolist()) for _ in range(2))
        assert a & b


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST_SIZE", 40)
    monkeypatch.setattr(vectors, "BLOCK", 16)
    rng = np.random.RandomState(2)
    centres = rng.randn(12, 20)
    data = (centres[rng.randint(0, 12, 400)] + rng.randn(400, 20) * rng.choice([0.05, 0.25, 0.4], (400, 1))).astype(np.float32)
    data[50:60] = data[0]
    label = rng.randint(0, 2, 400)
    label[50:60] = label[0]
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(data, label))]
    odd = [(1000, None, 1), (1001, [0.0] * 20, 1), (1002, [float("nan")] + [1.0] * 19, 1), (1003, [None] + [1.0] * 19, 1),
           (1004, data[0].tolist(), None), (1005, [], 1)]
    found = vectors.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"))
    got = {r.id: (r.n_links, r.component) for r in found.collect()}
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    want = dict(enumerate(zip(linked.sum(1).tolist(), components(linked, np.arange(400)))))
    assert got == want | {i: (0, i) for i in range(1000, 1006)}
    assert linked.sum() > 1000
    assert vectors.near_duplicates(found.sparkSession.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_long_clustered_vectors_probe_few_lists_in_little_memory():
    rng = np.random.RandomState(9)
    topics = rng.randn(400, 768)
    data = topics[rng.randint(0, 400, 3000)] + 0.25 * rng.randn(3000, 768)
    units = data / np.linalg.norm(data, axis=1, keepdims=True)
    model = vectors.Quantiser(vectors._centres(units, 1024, rounds=2), np.empty(0))
    tracemalloc.start()
    own, probes = map(np.concatenate, zip(*(model.place(units[i:i + 256]) for i in range(0, 3000, 256))))
    assert tracemalloc.get_traced_memory()[1] < 64 << 20
    tracemalloc.stop()
    assert probes[np.arange(3000), own].all() and probes.mean() < 0.02
    a, b = np.nonzero(units @ units.T >= vectors.COSINE)
    assert probes[a, own[b]].all() and len(a) > 2 * len(units)


def test_groups_stay_small_when_many_vectors_probe_a_short_list(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 50)
    frames, sizes = type(spark.range(0)), []

    def measured(frame, *keys, group=frames.groupBy):
        if [*map(str, keys)] == ["label", "place", "i", "j"]:
            sizes.extend(r["count"] for r in group(frame, *keys, "stored").count().collect())
        return group(frame, *keys)

    monkeypatch.setattr(vectors, "LIST_SIZE", 40)
    monkeypatch.setattr(frames, "groupBy", measured)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.random.RandomState(4).randn(1200, 3))]
    vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sizes and max(sizes) < 2 * vectors.BLOCK


def test_no_passage_lies_around_a_seed_without_common_words():
    rng, skipped, found = random.Random(11), 0, 0
    for _ in range(6000):
        sides = []
        for _ in range(2):  # words before and after the seed: copied with a changing share of differences
            a, b, n = [], [], rng.randint(0, 80)
            rate = rng.choice([0.05, 0.15, 0.25, 0.4, 1.0])
            while len(a) < n:
                word = rng.randrange(1000)
                if rng.random() >= rate:
                    a.append(word), b.append(word)
                else:
                    change = rng.randrange(3)
                    a += [word] * (change != 1)
                    b += [word + 1000] * (change != 0)
            sides.append((a, b))
        seed = list(range(5000, 5008))
        a, b = (np.array(sides[0][i][::-1] + seed + sides[1][i], "<u2") for i in (0, 1))
        at = len(sides[0][0]), len(sides[0][1])
        start, end, other, stop, share = passages.align(np.array([at]), a, b)
        passage = min(end - start, stop - other) >= passages.MIN_WORDS and share >= passages.MIN_SHARE
        promising = passages.promising(*at, a, b)
        assert promising or not passage
        skipped, found = skipped + (not promising), found + passage
    assert skipped > 1000 and found > 1000


def test_ends_that_cannot_gain_are_left_out_without_loss(monkeypatch):
    rng, ends, skipped = random.Random(17), [], 0
    for _ in range(8000):  # few different words, so that many are equal by chance; copied with a changing share of differences
        kinds, rate, a, b = rng.choice([4, 30, 1000]), rng.choice([0.1, 0.25, 0.35, 0.5, 1.0]), [], []
        for _ in range(rng.randrange(120)):
            word, change = rng.randrange(kinds), rng.randrange(3) if rng.random() < rate else None
            a += [word] * (change != 1)
            b += [word if change is None else rng.randrange(kinds)] * (change != 0)
        ends.append((np.array(a, "<u2"), np.array(b, "<u2"), rng.choice(passages.END_COSTS)))
    found = [passages.extend(*end) for end in ends]
    for a, b, cost in ends:
        n = passages._run(a, b)
        skipped += not passages.can_gain(a[n:], b[n:], cost)
    monkeypatch.setattr(passages, "can_gain", lambda *_: True)
    assert found == [passages.extend(*end) for end in ends]
    assert 1000 < skipped < 7000
