import random

from corpus_rows import odd_docs, odd_texts
from quillspark.llm import near_duplicates
from quillspark.llm.components import connected_components


def groups_by_comparing_all(rows, size, percent=80):
    sets = {}
    for i, t in rows:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, x in sets.items():
        for j, y in sets.items():
            if i < j and x and y and 100 * len(x & y) >= percent * len(x | y):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return {(i, len(x), top(i), i == top(i)) for i, x in sets.items()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for family in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 5, 40, 150]))]
        for _ in range(rng.choice([1, 4, 40])):
            copy = [w if rng.random() > 0.02 * (family % 3) else "edit%d" % rng.randrange(99) for w in base]
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {tuple(r) for r in near_duplicates.near_duplicates(docs, size=4).collect()}
    assert got == groups_by_comparing_all(rows, 4)


def test_odd_rows(odd_docs, odd_texts):
    got = near_duplicates.near_duplicates(odd_docs)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(odd_texts)
    named = [(i, t) for i, t in odd_texts if i is not None]
    assert {r for r in rows if r[0] is not None} == groups_by_comparing_all(named, 5)
    assert [r for r in rows if r[0] is None] == [(None, 26, None, True)]
    assert near_duplicates.near_duplicates(odd_docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(k, 0) for k in range(61)} | {(k, 100) for k in range(100, 140)}


def test_texts_under_one_id_keep_their_own_words(spark):
    """The second and third text share an id and three quarters of their words; only the second is close to the first."""
    words = [f"w{k}" for k in range(100)]
    close, apart = [f"x{k}" for k in range(5)] + words[5:], words[:86] + [f"y{k}" for k in range(14)]
    for repeated in (5, None):
        docs = spark.createDataFrame([(1, " ".join(close)), (repeated, " ".join(words)), (repeated, " ".join(apart))], "doc_id int, text string")
        got = near_duplicates.near_duplicates(docs, size=1).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(1, 100, 1, True), (repeated, 100, 1, False), (repeated, 100, repeated, True)]))
