import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from corpus_rows import odd_docs, odd_texts
from quillspark.llm import sharding


def test_permutation_reaches_every_place_once(spark):
    for n in (1, 2, 3, 17, 100, 1000):
        places = spark.range(n).select(sharding.permuted(F.col("id"), n, 5)).collect()
        assert sorted(r[0] for r in places) == list(range(n))


def test_shards_are_equal_gapless_and_reproducible(odd_docs, odd_texts):
    rows = sharding.shuffled_shards(odd_docs, shards=4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in rows) == sorted(
        (i or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in odd_texts)
    again = sharding.shuffled_shards(odd_docs.repartition(7), shards=4).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert sharding.shuffled_shards(odd_docs.limit(0)).count() == 0
