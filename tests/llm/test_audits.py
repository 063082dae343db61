"""Leaked test items, differing sources and repeating texts, against brute force on made-up rows."""

import random
import re
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pytest

import repurchase.llm
from repurchase.llm import decontamination, divergence, repetition
from repurchase.llm.neighbours import Centroids
from repurchase.llm.repetition import Run

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CLASHING = "doc_id long, text string, leaks string, items int, spans int, row int"


def folded_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_leaks(text, items, window):
    words, hit, found = folded_words(text), set(), set()
    for item, passage in items:
        passage = folded_words(passage)
        size = min(window, len(passage))
        windows = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(words), hit, found - {None}


@pytest.fixture(scope="module")
def leaky():
    """Texts and items of few words, so that windows overlap and recur in several items; all made up."""
    draw = random.Random(5)
    say = lambda least, most, words: " ".join(draw.choices(words, k=draw.randint(least, most)))
    items = [(i, say(1, 30, "a b É c1".split())) for i in range(12)] + [(3, say(5, 9, "a b".split())), (None, say(6, 8, "b c1".split())), (20, None), (21, " -- "), (22, "x")]
    docs = [say(0, 60, "A b é É c1 d -".split()) for _ in range(150)]
    docs += [f"start, {text}! end" for _, text in items if text] + [None, "", "\n", "x" * 100_000, "X", "a " * 5000]
    return [(i, text) for i, text in enumerate(docs)] + [(0, docs[0]), (None, docs[-1])], items


@pytest.mark.parametrize("words_at_once", [100_000, 80])
def test_leaks_equal_brute_force(spark, leaky, words_at_once):
    docs, items = leaky
    frame = spark.createDataFrame([(i, text, "x", 1, 2, 3) for i, text in docs], CLASHING)
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.leaked_spans(frame, tests, 6, words_at_once).collect()
    got = sorted((r["doc_id"] is None, r["doc_id"], r["n_words"], sorted(i for s in r["spans"] for i in range(s["start"], s["end"])), r["items"]) for r in found)
    brute = [(i, *brute_leaks(text, items, 6)) for i, text in docs]
    assert got == sorted((i is None, i, n, sorted(hit), sorted(found)) for i, n, hit, found in brute)


def test_leaks_are_cut_out_and_leaked_texts_left_out(spark):
    passage = " ".join(f"Word{i}" for i in range(12))  # made-up test item
    docs = [(1, f"Before this: {passage}! After that, more clean words follow here as they do anywhere."), (2, passage), (3, None), (4, "clean  text"), (5, f"a {passage}")]
    frame = spark.createDataFrame([(i, text, "x", 1, 2, 3) for i, text in docs], CLASHING)
    tests = spark.createDataFrame([(7, passage.lower())], "item_id long, text string")
    got = decontamination.decontaminated(frame, tests)
    assert got.columns == frame.columns
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {1: docs[0][1].replace(passage, ""), 3: None, 4: "clean  text"}
    assert decontamination.decontaminated(frame, tests.limit(0)).count() == len(docs)
    assert decontamination.leak_report(frame.limit(0), tests).collect() == []
    report = {r["doc_id"]: r for r in decontamination.leak_report(frame, tests).collect()}
    assert report[5][1:] == (13, 12, 1, sha256(b"7").hexdigest(), True) and report[3][1:] == (0, 0, 0, sha256(b"").hexdigest(), False)


def test_block_differences_equal_dense_ones():
    draw = np.random.default_rng(1)
    for _ in range(50):
        sources, terms = draw.integers(1, 7), draw.integers(0, 30)
        missing = draw.integers(1, 10, sources)
        dense = np.where(some := draw.random((sources, terms)) < 0.4, draw.integers(1, 40, (sources, terms)), missing[:, None])
        some[draw.integers(0, sources, terms), np.arange(terms)] = True  # a term is in the index as some source has it
        one, term = np.nonzero(some)
        got = np.array(list(divergence.block_differences(one, term, dense[one, term], missing, range(sources))))
        assert (got == np.abs(dense[:, None] - dense).sum(axis=2)).all()


def test_source_divergence_equals_sql(spark):
    draw = random.Random(2)
    words = ["the", "The", "ÉTÉ", "x1y", "straße", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(i, " ".join(draw.choices(words, range(1, 26), k=draw.randint(0, 40))), draw.choice(["en", "de", None]), draw.choice(["a", "é", "Z", "b", None]), "x") for i in range(400)]
    rows += [(1, "rare words only", "xx", s, "x") for s in "ab"] + [(2, None, "yy", None, "x"), rows[0], rows[0], (None, "the", "", "a", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term string")
    found = divergence.source_divergence(frame)
    sql = (Path(repurchase.llm.__file__).parent / "source_divergence.sql").read_text()
    connection = duckdb.connect()
    connection.register("documents", frame.toPandas())
    wanted = connection.execute(sql).fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(wanted) and len(wanted) > 100
    assert divergence.source_divergence(frame.limit(0)).collect() == []


def test_distances_are_the_same_in_many_small_blocks(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices("abcdefghijkl", k=30)), "en", f"s{i % 9}") for i in range(90)]
    shares, sources = divergence.term_shares(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 2)
    whole, cut = (sorted(map(tuple, divergence.source_distances(shares, sources, *sizes).collect())) for sizes in ((200_000, 1000), (10, 2)))
    assert whole == cut and len(whole) == 72


def brute_runs(words, least=12):
    """Every stretch that can't be extended at some period, with the smallest one."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i - start + period >= max(least, 2 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted(Run(start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_brute_force_however_words_arrive():
    draw, texts = random.Random(4), []
    for _ in range(600):
        size = draw.choice([0, 5, 12, 13, 40, 150])
        words = [draw.randrange(draw.choice([1, 2, 3, 60])) for _ in range(size)]
        for _ in range(draw.randrange(4) if size else 0):  # repeat what follows some word
            start, period = draw.randrange(size), draw.randint(1, size)
            for i in range(start + period, min(size, start + period + draw.randint(0, size))):
                words[i] = words[i - period]
        wanted, finder, end = brute_runs(words), repetition.RunFinder(), 0
        while end < size:
            step = draw.choice([1, 1, 2, 7, 50])
            finder.append(np.array(words[end : end + step]))
            end += step
        assert finder.runs() == wanted
        texts.append(([b"%d" % word for word in words], wanted))
    assert repetition.text_runs([words for words, _ in texts]) == [wanted for _, wanted in texts]


def test_repetition_is_reported_and_cut(spark):
    line = "one two three four five six seven"  # made-up line that a crawler copied
    docs = [(1, f"Title\n{line}\n{line}\n{line} one end"), (2, "no  repetition"), (3, None), (4, ""), (5, "ha " * 30_000), (1, "a b " * 6), (None, "x" * 90_000)]
    frame = spark.createDataFrame([(i, text, 1) for i, text in docs], "doc_id long, text string, period int")
    report = [tuple(r)[:6] for r in repetition.repetition_report(frame).collect()]
    none = (0, None, None, None, None)
    assert report == [(1, 1, 1, 22, 7, 3142), (2, *none), (3, *none), (4, *none), (5, 1, 0, 30_000, 1, 30_000_000), (1, 1, 0, 12, 2, 6000), (None, *none)]
    digest = repetition.repetition_report(frame).first()
    assert digest["runs_sha256"] == sha256(b"1,22,7\n").hexdigest()
    assert digest["collapsed_sha256"] == sha256(f"Title {line} end".encode()).hexdigest()
    cut = repetition.without_repetition(frame)
    assert [r["text"] for r in cut.collect()] == [f"Title {line} end", "no  repetition", None, "", "ha", "a b", "x" * 90_000]
    assert cut.columns == frame.columns and repetition.repetition_report(frame.limit(0)).collect() == []


def test_centroid_walk_and_pruning_find_neighbours_in_thousands_of_lists():
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(800, 32))[draw.integers(800, size=30_000)] + 0.6 * draw.normal(size=(30_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = Centroids.fit(vectors, 7)
    assert len(centroids.vectors) > 4096
    queries = vectors[::300]
    exact = np.argsort(-(queries @ centroids.vectors.T), axis=1)[:, :8]
    assert np.mean([len({*a} & {*b}) / 8 for a, b in zip(exact, centroids.nearest(queries, 8)[0])]) > 0.9

    lists = {}
    for number, filed in enumerate(centroids.lists(vectors, 1.2, 8)):
        for one in filed:
            lists.setdefault(one, []).append(number)
    found = compared = 0
    for query, read in zip(queries, centroids.lists(queries, 1.7, 128)):
        seen = sorted({number for one in read for number in lists.get(one, [])})
        nearest = np.argsort(-(vectors @ query), kind="stable")[:6]
        found, compared = found + len({*nearest.tolist()} & {*seen}), compared + len(seen)
    assert found / 6 / len(queries) > 0.9 and compared / len(queries) < 0.1 * len(vectors)
