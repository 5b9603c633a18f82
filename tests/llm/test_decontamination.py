import random
from collections import Counter

from corpus_rows import odd_docs, odd_texts
from quillspark.llm import decontamination


def shingle_counts(words):
    return Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))


def leaks_by_trying_every_window(docs, items, least=0.8):
    found = {}
    for i, text in docs:
        words = (text or "").lower().split()
        for j, item in items:
            target = (item or "").lower().split()
            if len(target) < 5:
                continue
            for a in range(len(words) - len(target) + 1):
                x, y = shingle_counts(words[a:a + len(target)]), shingle_counts(target)
                similarity = sum((x & y).values()) / sum((x | y).values())
                if similarity >= least and similarity > found.get((i, j), (0, 0))[0]:
                    found[i, j] = (similarity, a)
    return found


def test_leaks_equal_a_trial_of_every_window(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 4)
    rng = random.Random(2)
    items = [(k, " ".join(f"Word{rng.randrange(400)}" for _ in range(rng.choice([3, 5, 20, 45])))) for k in range(12)] + [(99, None)]
    docs = []
    for i in range(40):
        words = [f"word{rng.randrange(400)}" for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            part = rng.choice(items[:12])[1].lower().split()
            if len(part) > 30 and rng.random() < 0.6:
                part[rng.choice([0, 1, 20, len(part) - 1])] = "edited"
            words[len(words) // 2:len(words) // 2] = part
        docs.append((i, " ".join(words)))
    got = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                     spark.createDataFrame(items, "item_id long, text string"))
    expected = leaks_by_trying_every_window(docs, items)
    assert len(expected) > 10
    assert {(r.doc_id, r.item_id): (r.similarity, r.first_word) for r in got.collect()} == expected


def test_odd_rows(spark, odd_docs, odd_texts):
    passage = odd_texts[9][1].split("\n")[1]
    items = spark.createDataFrame([(1, passage), (2, ""), (3, "Einzeln")], "item_id long, text string")
    assert sorted(r.doc_id for r in decontamination.find_leaks(odd_docs, items).collect()) == [9, 10, 10]
    assert decontamination.find_leaks(odd_docs, items.limit(0)).count() == 0
    assert decontamination.find_leaks(odd_docs.limit(0), items).count() == 0
