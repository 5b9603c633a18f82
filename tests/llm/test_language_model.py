import math
from collections import Counter

from corpus_rows import odd_docs, odd_texts
from quillspark.llm import language_model


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_unigram_scores_are_exact_with_few_words_sent_and_many_slices(odd_docs, odd_texts, monkeypatch):
    expected_rows = []
    training = [t for i, t in odd_texts if i is not None and i < 9]
    counts = Counter(w for t in training for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    for i, text in odd_texts:
        words = tokens(text)
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        expected_rows.append((i or 0, len(words), sum(w in counts for w in words), n, round(base, 6)))
    scores = []
    for sent, size in ((1 << 20, 1 << 28), (1 << 20, 2000), (5, 2000)):
        monkeypatch.setattr(language_model, "FREQUENT_WORDS", sent)
        monkeypatch.setattr(language_model, "SLICE_BYTES", size)
        monkeypatch.setattr(language_model, "NGRAMS_PER_BLOCK", 4000)
        rows = language_model.score_texts(odd_docs, odd_docs.where("doc_id < 9")).collect()
        assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == sorted(expected_rows)
        scores.append(sorted(round(r.score, 6) for r in rows))
    assert scores[0] == scores[1]
    # words that are not sent have a count from the filter, which is exact up to 4 and within a quarter beyond
    assert all(abs(a - b) <= 0.05 * abs(a) for a, b in zip(scores[0], scores[2]))


def test_held_out_texts_score_better_than_by_words_alone(spark, mid_root):
    held = language_model.document_scores(spark, mid_root).where("held_out")
    base, score = held.selectExpr("sum(base_score)", "sum(score)").first()
    assert base < score < 0


def test_without_training_texts_every_token_is_unknown(odd_docs):
    rows = language_model.score_texts(odd_docs, odd_docs.limit(0)).collect()
    assert {(r.n_known, r.train_tokens, r.base_score) for r in rows} == {(0, 0, 0.0)}


def test_scores_are_probabilities_that_add_up_to_one(spark):
    training = ["a b a c", "a b", "c c b", "", "d a b"]  # no count above 4, so every one is kept exactly
    asked = ["a b", "b a d", "new a", "c new new", "", "d"]
    counts = Counter(w for t in training for w in tokens(t))
    follows = Counter(p for t in training for p in zip([None, *tokens(t)], tokens(t)))
    assert max(v for k, v in counts.items() if k) <= 4
    scale = sum(counts.values()) + 0.5 * (len(counts) + 1)

    def probability(before, word):
        general = (counts[word] + 0.5) / scale
        return (follows[before, word] + language_model.PRIOR * general) / (counts[before] + language_model.PRIOR)

    for before in [*counts, b"new"]:
        assert abs(sum(probability(before, w) for w in [*counts, b"new"]) - 1) < 1e-12
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    rows = language_model.score_texts(docs, spark.createDataFrame([(t,) for t in training], "text string")).collect()
    for r in rows:
        words = tokens(asked[r.doc_id])
        assert abs(r.score - sum(math.log10(probability(a, b)) for a, b in zip([None, *words], words))) < 1e-9
