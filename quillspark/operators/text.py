"""TF-IDF term weights, similarity search and clustering purity over text columns.

Documents are exploded to (doc, term, count) rows; document frequencies and
norms are grouped aggregates, so the work is spread by term and by document.
Only a query's few terms are broadcast.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.columns import unit_hash
from quillspark.operators.causal import cross_sums
from quillspark.session import new_work_path
from quillspark.sources.files import saved

TOKEN_PATTERN = r"(?U)\b\w\w+\b"
FIT_SWEEPS = 50


def english_stop_words() -> list[str]:
    """Spark's bundled English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def term_counts(docs: DataFrame, doc_id: str, text: Column, stop_words: Sequence[str] | None = None) -> DataFrame:
    """(doc, term, tf) for lower-cased tokens of two or more word characters, stop words removed."""
    tokens = docs.select(F.col(doc_id).alias("doc"),
                         F.explode(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)).alias("term"))
    if stop_words:
        tokens = tokens.filter(~F.col("term").isin(list(stop_words)))
    return tokens.groupBy("doc", "term").agg(F.count(F.lit(1)).alias("tf"))


def tfidf(counts: DataFrame, n_docs: int, extra_df: DataFrame | None = None, min_df: int = 1,
          max_df: float = 1.0) -> DataFrame:
    """(weights, idf): L2-normalised tf·idf with smooth idf = ln((1 + n)/(1 + df)) + 1.

    ``extra_df`` adds (term, df) counts of documents outside ``counts`` (such
    as a search query) to the document frequencies.
    """
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    if extra_df is not None:
        df = df.join(extra_df.withColumnRenamed("df", "_x"), "term", "full").select(
            "term", (F.coalesce("df", F.lit(0)) + F.coalesce("_x", F.lit(0))).alias("df"))
    df = df.filter((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n_docs)))
    idf = df.select("term", (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0).alias("idf"))
    w = counts.join(idf, "term").select("doc", "term", (F.col("tf") * F.col("idf")).alias("w"))
    norms = w.groupBy("doc").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm"))
    return w.join(norms, "doc").select("doc", "term", (F.col("w") / F.col("_norm")).alias("weight")), idf


def similarity_search(docs: DataFrame, doc_id: str, text: Column, query: str, top_n: int = 5,
                      stop_words: Sequence[str] | None = None) -> DataFrame:
    """Cosine similarity of every document's TF-IDF vector to the query's; the query counts in the idf.

    Returns the ``top_n`` documents by score (ties by id), zero scores included.
    """
    spark: SparkSession = docs.sparkSession
    stop = english_stop_words() if stop_words is None else stop_words
    counts = term_counts(docs, doc_id, text, stop)
    q = spark.createDataFrame([(query,)], "q string")
    q_counts = term_counts(q.select(F.lit("__query__").alias("qid"), "q"), "qid", F.col("q"), stop)
    n_docs = docs.count() + 1
    all_counts = counts.unionByName(q_counts)
    weights, _ = tfidf(all_counts, n_docs)
    qv = F.broadcast(weights.filter(F.col("doc") == "__query__").select("term", F.col("weight").alias("qw")))
    dv = weights.filter(F.col("doc") != "__query__")
    scores = dv.join(qv, "term").groupBy("doc").agg(F.sum(F.col("weight") * F.col("qw")).alias("score"))
    ranked = (docs.select(F.col(doc_id).alias("doc")).join(scores, "doc", "left")
              .select("doc", F.coalesce("score", F.lit(0.0)).alias("score"))
              .orderBy(F.col("score").desc(), F.col("doc")).limit(top_n))
    return ranked


def cluster_purity(df: DataFrame, cluster: str, truth: str) -> float:
    """Sum of each cluster's majority-label count divided by the number of rows."""
    counts = df.groupBy(cluster, truth).count()
    top = counts.groupBy(cluster).agg(F.max("count").alias("m"))
    row = top.agg(F.sum("m").alias("s")).first()
    return float(row["s"] or 0) / max(df.count(), 1)


def _nonnegative_fit(gram):
    """Column function: for each array b the f ≥ 0 that minimises fᵀGf − 2bᵀf, by coordinate descent."""
    @F.pandas_udf("array<double>")
    def fit(b: pd.Series) -> pd.Series:
        target = np.array(b.tolist(), dtype=float).reshape(len(b), len(gram))
        f = np.zeros_like(target)
        for _ in range(FIT_SWEEPS):
            for i in range(len(gram)):
                if gram[i, i] > 0:
                    f[:, i] = np.maximum(f[:, i] + (target[:, i] - f @ gram[:, i]) / gram[i, i], 0.0)
        return pd.Series(list(f))

    return fit


def nmf_topics(weights: DataFrame, ks: Sequence[int], iterations: int = 50, tolerance: float = 1e-3,
               seed: int = 42) -> tuple[DataFrame, DataFrame, dict[int, float]]:
    """Non-negative factorisations X ≈ W·H of a long (doc, term, weight) matrix, one for each topic count in ``ks``.

    Both factors are tables, one row per document and one per term, that hold
    the weights of all factorisations side by side. They are fitted in turn by
    least squares: each half step joins the matrix with one factor and sums by the
    other's key, so all topic counts share two passes per iteration and neither
    documents nor vocabulary reach the driver. It only sees the products between
    topics. Stops when no error falls by more than ``tolerance`` of the matrix's norm.

    Returns (documents, terms, errors): the tables have a column ``topics_<k>``,
    an array of k weights, for each k; errors are Frobenius norms of X − W·H.
    """
    spark = weights.sparkSession
    work = new_work_path(spark, "topics")
    owner = np.repeat(np.arange(len(ks)), ks)
    same = owner[:, None] == owner[None, :]
    places = range(len(owner))
    weights = weights.select("doc", "term", "weight").persist()
    square = weights.agg(F.sum(F.col("weight") * F.col("weight"))).first()[0] or 0.0

    def products(factor: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        columns = factor.select(*[F.col("f")[i].alias(f"f{i}") for i in places], *[F.col("b")[i].alias(f"b{i}") for i in places])
        names = [f"f{i}" for i in places]
        sums, _ = cross_sums(columns, names, names + [f"b{i}" for i in places])
        return sums[:, :len(names)] * same, np.diag(sums[:, len(names):])

    def fitted(other: DataFrame, on: str, by: str, gram: np.ndarray) -> DataFrame:
        sums = weights.join(other.select(on, "f"), on).groupBy(by).agg(
            F.array(*[F.sum(F.col("weight") * F.col("f")[i]) for i in places]).alias("b"))
        return sums.withColumn("f", _nonnegative_fit(gram)("b"))

    start = F.array(*[unit_hash(seed + i, "term") for i in places])
    terms = saved(weights.select("term").distinct().select("term", start.alias("b"), start.alias("f")), os.path.join(work, "0"))
    errors = None
    for step in range(1, iterations + 1):
        term_products, _ = products(terms)
        docs = fitted(terms, "term", "doc", term_products).persist()
        doc_products, explained = products(docs)
        last, errors = errors, [math.sqrt(max(square - 2 * explained[owner == m].sum()
                                              + (doc_products * term_products)[owner == m].sum(), 0.0)) for m in range(len(ks))]
        if step == iterations or last and all(old - new <= tolerance * math.sqrt(square) for old, new in zip(last, errors)):
            break
        # a written table ends the chain of plans
        terms = saved(fitted(docs, "doc", "term", doc_products), os.path.join(work, str(step)))
        docs.unpersist()
    split = [F.slice("f", int(np.argmax(owner == m)) + 1, k).alias(f"topics_{k}") for m, k in enumerate(ks)]
    return docs.select("doc", *split), terms.select("term", *split), dict(zip(ks, errors))
