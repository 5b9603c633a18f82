import hashlib
import re
from collections import defaultdict

import pytest

from corpus_rows import odd_docs, odd_texts
from quillspark.llm import exact_duplicates


@pytest.mark.parametrize("at_once", [2, 16])
def test_groups_equal_a_dictionary_of_texts(spark, odd_texts, monkeypatch, at_once):
    monkeypatch.setattr(exact_duplicates, "RUNS_AT_ONCE", at_once)
    texts = [*odd_texts, *[(100 + k, "the  same\n text") for k in range(60)], (90, "the same text"), (91, "the same text ")]
    docs = spark.createDataFrame([(i, t, "?", 0) for i, t in texts], "doc_id long, text string, run string, copies int").repartition(7)
    groups = defaultdict(list)
    for i, t in texts:
        groups[re.sub(r"[ \t-\r]+", " ", t or "")].append(i)
    expected = []
    for text, ids in groups.items():
        least = min(ids, key=lambda i: (i is not None, i))
        seen = False
        for i in ids:
            expected.append((i, least, len(ids), i == least and not seen, hashlib.sha256(text.encode()).hexdigest()))
            seen = seen or i == least
    got = [tuple(r) for r in exact_duplicates.exact_duplicates(docs).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected))


def test_empty_table_has_no_groups(odd_docs):
    assert exact_duplicates.exact_duplicates(odd_docs.limit(0)).count() == 0
