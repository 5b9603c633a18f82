import random

from corpus_rows import odd_docs, odd_texts
from quillspark.llm import repeated_passages as passages


def cut_by_looking_up_every_window(rows, length=passages.LENGTH):
    seen, out = set(), []
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            window = data[k:k + length]
            if window in seen:
                gone[k:k + length] = b"\1" * length
            seen.add(window)
        runs = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out.append((i, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def as_rows(frame):
    return sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in frame.collect())


def test_cuts_equal_a_lookup_of_every_window(spark, monkeypatch):
    monkeypatch.setattr(passages, "WINDOWS_AT_ONCE", 500)
    rng = random.Random(8)
    parts = ["".join(rng.choices("abcd é", k=rng.choice([60, 150, 400]))) for _ in range(6)] + ["ab" * 120, "z" * 260]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 4)))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert as_rows(passages.without_repeats(docs)) == cut_by_looking_up_every_window(rows)


def test_odd_rows(odd_docs, odd_texts):
    got = passages.without_repeats(odd_docs.where("doc_id is not null"))
    once = {i: t for i, t in odd_texts if i is not None}
    expected = cut_by_looking_up_every_window(once.items())
    assert as_rows(got) == sorted(expected + [r for r in expected if r[0] == 10])
    assert passages.without_repeats(odd_docs).where("doc_id is null").select("n_removed").first()[0] == 0
    assert passages.without_repeats(odd_docs.limit(0)).count() == 0
