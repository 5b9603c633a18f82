import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corpus_rows import odd_docs, odd_texts
from quillspark.llm import language
from quillspark.llm.words import text_bytes


def test_held_out_documents_are_recognised(spark, mid_root):
    from quillspark.llm.tables import read_corpus

    got = language.document_languages(spark, mid_root)
    truth = read_corpus(spark, mid_root).select("doc_id", "lang")
    held = got.join(truth, "doc_id").where("held_out and lang is not null")
    right, n = held.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right / n > 0.97
    assert got.where("score < 0 or score > 1 or score is null").count() == 0


def test_texts_without_letters_and_tables_without_labels(spark, odd_docs):
    labelled = spark.createDataFrame([(k, t, lang) for k, (t, lang) in enumerate(
        [("the house and the garden with the tree", "en"), ("das Haus und der Garten mit dem Baum", "de")] * 5)],
        "doc_id long, text string, lang string")
    model = language.train(labelled)
    got = {(r.doc_id, r.lang_pred) for r in language.identify(odd_docs, model).collect()}
    assert {(4, "und"), (5, "und"), (6, "und")} <= got
    assert {lang for i, lang in got if i in (1, 7, 8, 11)} <= {"de", "en"}
    assert language.train(labelled.withColumn("lang", F.lit(None).cast("string"))) is None
    assert {r.lang_pred for r in language.identify(odd_docs, None).collect()} == {"und"}
    assert language.identify(odd_docs.limit(0), model).count() == 0


def test_margins_equal_kernel_ridge_regression_on_all_strings():
    texts = {"aa": ["eins zwei drei", "zwei drei vier", "drei vier fünf"], "bb": ["one two three", "two three four", "three four five"]}
    labels = [name for name, own in texts.items() for _ in own]
    known = [t for own in texts.values() for t in own]

    def kernel(a, b):
        a, b = ({t.encode()[k:k + n] for n in (2, 3, 4) for k in range(len(t.encode()) - n + 1)} for t in (a, b))
        return len(a & b) / math.sqrt(len(a) * len(b))

    gram = np.array([[kernel(a, b) for b in known] for a in known])
    sign = np.where(np.array(labels)[:, None] == np.array(["aa", "bb"]), 1.0, -1.0)
    weight = np.linalg.solve(gram + language.RIDGE * len(known) * np.eye(len(known)), sign)
    asked = ["fünf vier zwei", "four one five"]
    expected = np.array([[kernel(a, b) for b in known] for a in asked]) @ weight

    def places(rows):
        return language.presence(*text_bytes(pa.array(rows)))

    model = language.fit(np.packbits(places(known), axis=1), labels)
    found = places(asked)
    margins = found @ model.weights / np.sqrt(found.sum(axis=1))[:, None]
    assert np.abs(margins - expected).max() < 0.01
