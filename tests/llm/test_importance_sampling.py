import hashlib
import math
import re
import zlib
from collections import Counter

from corpus_rows import odd_docs, odd_texts, prose
from quillspark.llm import importance_sampling


def features(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def buckets(texts):
    return Counter(zlib.crc32(f.encode()) % 10000 for t in texts for f in features(t))


def test_draw_equals_plain_counting(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(importance_sampling, "PIECE", 100)
    repeated = "\n".join([prose(20, 9), "", prose(21, 4), prose(20, 9), " - ", prose(20, 9)])
    texts = [(i, t) for i, t in odd_texts] + [(50 + k, repeated + "\n" + prose(30 + k, 5 + k)) for k in range(30)]
    target = [prose(20, 9), prose(3, 200), "Ein Satz,\nmit Umbruch", None]
    docs = spark.createDataFrame([(i, t, 0, "?") for i, t in texts], "doc_id long, text string, weight int, bucket string").repartition(3)
    got = importance_sampling.importance_sample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()

    s, t = buckets(x for _, x in texts), buckets(target)
    all_s, all_t = s.total() + 10000, t.total() + 10000
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(10000)]
    rows = []
    for i, text in texts:
        own = features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % 10000] for f in own) // max(len(own), 1)
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    long_enough = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = long_enough[:25 * len(long_enough) // 100]
    expected = [(*r, None) for r in rows if r[1] < 39] + [(*r, k + 1 if k < len(drawn) else None) for k, r in enumerate(long_enough)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert drawn


def test_empty_tables(odd_docs):
    assert importance_sampling.importance_sample(odd_docs.limit(0), odd_docs).count() == 0
    assert importance_sampling.importance_sample(odd_docs, odd_docs.limit(0)).count() == odd_docs.count()
