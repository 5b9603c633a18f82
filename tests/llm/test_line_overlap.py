from corpus_rows import odd_docs, odd_texts
from quillspark.llm import line_overlap

LINES = [f"made-up line number {k} of a text, long enough to be told apart from others" for k in range(12)]


def test_patience_blocks():
    blocks = line_overlap.aligned_blocks
    assert blocks(list("abcxdef"), list("zabcdefa")) == [(1, 7)]
    assert blocks(list("abc"), list("cab")) == [(1, 3)]
    assert blocks(list("aab"), list("aab")) == [(0, 3)]
    assert blocks([], [1]) == blocks([1], []) == blocks([1], [2]) == []


def test_later_documents_lose_shared_blocks_only(spark):
    a, b = LINES[:5], LINES[5:]
    rows = [(1, a), (2, [b[0], *a[1:4], b[1]]), (3, a), (4, [*b[3:5], "As.", "So."]), (5, ["As.", b[6]]), (6, [*a[:2], b[5], *b[3:5]])]
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in rows], "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in line_overlap.without_shared_lines(docs).collect()}
    assert got == {1: (5, 0, "\n".join(a)), 2: (5, 3, f"{b[0]}\n{b[1]}"), 3: (5, 5, ""), 4: (4, 0, "\n".join(rows[3][1])),
                   5: (2, 0, f"As.\n{b[6]}"), 6: (5, 4, b[5])}


def test_block_of_short_lines_first_seen_apart(spark):
    """Each line of the block comes from another document; only the third one holds the block."""
    p, q, r = (f"short made-up line {k}, 30 bytes." for k in "pqr")
    rows = [(1, [LINES[0], p]), (2, [q, LINES[1]]), (3, [LINES[2], p, q, r]), (4, [p, q, LINES[3]]), (5, [LINES[4], "", q, r]), (6, [r, p])]
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in rows], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.text for r in line_overlap.without_shared_lines(docs).collect()}
    assert got == {i: "\n".join(lines) for i, lines in rows} | {4: LINES[3], 5: f"{LINES[4]}\n"}


def test_passages_in_another_order(spark):
    """The first text holds each passage with a line in between, and many short lines in front."""
    p, q = ([f"made-up {name} line {k}, about 35 bytes long" for k in range(2)] for name in "pq")
    short = [f"{k}." for k in range(6)]
    rows = [(1, [*short, p[0], LINES[0], p[1], LINES[1], q[0], LINES[2], q[1]]), (2, [*q, LINES[3], *p, LINES[4], *short]),
            (3, [LINES[5], *LINES[6:8]]), (4, [*LINES[6:8], LINES[5]])]
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in rows], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_overlap.without_shared_lines(docs).collect()}
    assert got == {i: "\n".join(lines) for i, lines in rows} | {2: "\n".join([LINES[3], LINES[4], *short]), 4: ""}


def test_odd_rows(odd_docs, odd_texts):
    got = line_overlap.without_shared_lines(odd_docs)
    assert got.columns == [*odd_docs.columns, "n_lines", "n_removed"]
    rows = {r.doc_id: r for r in got.collect()}
    texts = dict(odd_texts)
    assert got.count() == len(odd_texts)
    assert rows[4].text is None and rows[4].n_lines == 0 and rows[5].text == "" and rows[6].text == texts[6]
    assert rows[2].text == "" and rows[1].text == texts[1] and rows[None].text == texts[None]
    assert rows[10].text == texts[10].split("\n")[0]
    assert line_overlap.without_shared_lines(odd_docs.limit(0)).count() == 0
