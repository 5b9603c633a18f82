"""Decision-record governance: lifecycle and review rules, rollback plans, open checks and search."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.operators import records as R
from quillspark.operators import text as TX
from quillspark.session import new_work_path
from quillspark.sources.files import read_front_matter, saved
from quillspark.sources.tables import TABLE_SCHEMAS, read_table

REVIEWERS_BY_IMPACT = {"low": 1, "medium": 2, "high": 3}
ROLLBACK_HEADING = "## rollback plan"
WHY_HEADING = "## why"
OVERDUE_AS_OF = dt.date(2025, 1, 1)
DEFAULT_SEARCH = "switch off a scoring service that has no readers left"


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "decision_records")


def lifecycle_violations(records: DataFrame) -> DataFrame:
    v = R.lifecycle_violation(F.col("status"), F.col("impact_level"))
    return records.select("record_id", "status", "impact_level", v.alias("violation")).filter(F.col("violation").isNotNull())


def decision_lifecycle_violations(spark: SparkSession, root: str) -> DataFrame:
    """Records breaking the lifecycle rules, each with the first rule it breaks."""
    return lifecycle_violations(_records(spark, root))


def decision_review_violations(spark: SparkSession, root: str) -> DataFrame:
    """Reviewer-count and rollback-plan violations of records that pass the lifecycle rules."""
    recs = _records(spark, root)
    passing = recs.join(lifecycle_violations(recs).select("record_id"), "record_id", "left_anti")
    return R.review_violations(passing, REVIEWERS_BY_IMPACT, ROLLBACK_HEADING)


def rollback_section_text(spark: SparkSession, root: str) -> DataFrame:
    """The rollback plan section of every record body, without HTML comments."""
    section = R.markdown_section(F.col("body"), ROLLBACK_HEADING)
    return _records(spark, root).select("record_id", section.alias("section")).withColumn(
        "has_content", F.coalesce(F.length("section") > 0, F.lit(False)))


def overdue_checks(spark: SparkSession, root: str) -> DataFrame:
    """Unfinished monitoring checks past due on the scan date, worst first."""
    return R.overdue_checks(_records(spark, root), OVERDUE_AS_OF)


def decision_record_audit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every failing record with the sorted names of all its violations, also written as JSON lines under ``out_dir``."""
    life = lifecycle_violations(_records(spark, root)).select("record_id", "violation")
    review = decision_review_violations(spark, root).select("record_id", "violation")
    report = life.unionByName(review).groupBy("record_id").agg(F.array_sort(F.collect_set("violation")).alias("violations"))
    return saved(report, os.path.join(out_dir or new_work_path(spark, "decision-audit"), "failures"), "json")


def decision_similarity_search(spark: SparkSession, root: str, query: str = DEFAULT_SEARCH,
                               top_n: int = 5) -> DataFrame:
    """Records ranked by TF-IDF cosine similarity of title, type, domain and Why section to a query."""
    recs = _records(spark, root)
    why = F.coalesce(R.markdown_section(F.col("body"), WHY_HEADING, strip_comments=False), F.lit(""))
    text = F.concat_ws(" ", "title", "artifact_type", "domain", why)
    ranked = TX.similarity_search(recs, "record_id", text, query, top_n)
    return ranked.join(recs.select(F.col("record_id").alias("doc"), "title"), "doc").select(
        F.col("doc").alias("record_id"), "title", "score").orderBy(F.col("score").desc(), "record_id")


TOPICS = 5
TOPIC_COUNTS = range(3, 9)
TOPIC_TERMS = 8
MIN_RECORDS_PER_TERM = 3
HEADINGS_AND_COMMENTS = r"(?m)^#.*$|(?s:<!--.*?-->)"


def record_topics(spark: SparkSession, root: str, k: int = TOPICS) -> DataFrame:
    """Topics of decision-record text by TF-IDF and non-negative factorisation.

    One row per record with its dominant topic, the topic's top terms and
    label, topic volume, purity of topics against artifact type, and the
    reconstruction errors for three to eight topics, to judge the choice of
    ``k``. Headings, comments and terms in fewer than three records don't count;
    a record without any other term has no topic. There is no upper limit on
    records per term: decision records share one vocabulary and differ in how
    often they use it.
    """
    recs = _records(spark, root)
    text = F.concat_ws(" ", "title", F.regexp_replace("body", HEADINGS_AND_COMMENTS, " "))
    counts = TX.term_counts(recs, "record_id", text, TX.english_stop_words())
    weights, _ = TX.tfidf(counts, recs.count(), min_df=MIN_RECORDS_PER_TERM)
    docs, terms, errors = TX.nmf_topics(weights, sorted({k, *TOPIC_COUNTS}))
    shares = F.col(f"topics_{k}")
    dominant = docs.where(F.array_max(shares) > 0).select(
        F.col("doc").alias("record_id"), (F.array_position(shares, F.array_max(shares)) - 1).cast("long").alias("topic"))
    top = (terms.select("term", F.posexplode(shares).alias("topic", "w")).where("w > 0")
           .withColumn("place", F.row_number().over(Window.partitionBy("topic").orderBy(F.col("w").desc(), "term")))
           .where(F.col("place") <= TOPIC_TERMS)
           .groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("place", "term")))["term"].alias("top_terms")))
    placed = dominant.join(recs.select("record_id", "artifact_type"), "record_id")
    purity = TX.cluster_purity(placed, "topic", "artifact_type")
    topics = dominant.groupBy("topic").agg(F.count("*").alias("topic_volume")).join(top, "topic", "left")
    return recs.select("record_id").join(dominant, "record_id", "left").join(topics, "topic", "left").select(
        "record_id", "topic", "top_terms", F.array_join(F.slice("top_terms", 1, 3), " / ").alias("topic_label"), "topic_volume",
        F.lit(purity).alias("purity_vs_artifact_type"), F.lit(errors[k]).alias("reconstruction_error"),
        F.create_map(*[F.lit(v) for pair in errors.items() for v in pair]).alias("error_by_topics"))


def import_decision_records(spark: SparkSession, folder: str, files: str = "*.md", out_dir: str | None = None) -> DataFrame:
    """One row per Markdown record with a YAML header under ``folder``, at any depth, also written as a table.

    A file that can't be read gives a row with its error and no values. The
    line break that ends a file is not part of the body.
    """
    schema = T.StructType([f for f in TABLE_SCHEMAS["decision_records"] if f.name != "body"])
    found = read_front_matter(spark, folder, schema, files)
    header, good = F.col("header"), F.col("error").isNull()
    rows = found.select(*[header[c].alias(c) for c in ("record_id", "title", "status", "impact_level", "reviewers")],
                        header["dates"]["proposed"].alias("proposed"), header["monitoring"]["outcome_check"]["due"].alias("outcome_due"),
                        F.when(good, F.regexp_replace("body", r"\n\z", "")).alias("body"), "error")
    return saved(rows, os.path.join(out_dir or new_work_path(spark, "decision-import"), "records"))
