"""Rules over nested governance records: lifecycle, reviews, Markdown sections and open checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRIP = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (newlines included)."""
    return F.regexp_replace(c, _STRIP, "")


def lifecycle_violation(status: Column, impact: Column, dates: str = "dates", monitoring: str = "monitoring") -> Column:
    """The first lifecycle rule a record breaks, or NULL.

    Drafts carry no approval, ship or resolution date and abandoned records no
    approval or ship date; every other status needs an approval. Shipped,
    closed and reverted records need a ship date, a ship check at medium or
    high impact and an outcome check; closed and reverted ones a resolution
    date and an outcome, which is 'rollback' exactly when reverted.
    """
    def d(field: str) -> Column:
        return F.col(f"{dates}.{field}")

    ship_check = F.col(f"{monitoring}.ship_check")
    outcome_check = F.col(f"{monitoring}.outcome_check")
    outcome = F.col(f"{monitoring}.outcome_check.outcome")
    shipped_like = status.isin("shipped", "closed", "reverted")
    resolved_like = status.isin("closed", "reverted")
    return (F.when(status == "draft", F.when(d("approved").isNotNull() | d("shipped").isNotNull()
                                            | d("resolved").isNotNull(), F.lit("draft_has_dates")))
            .when(status == "abandoned", F.when(d("approved").isNotNull() | d("shipped").isNotNull(),
                                                F.lit("abandoned_has_dates")))
            .when(d("approved").isNull(), F.lit("missing_approval"))
            .when(shipped_like & d("shipped").isNull(), F.lit("missing_ship_date"))
            .when(shipped_like & impact.isin("medium", "high") & ship_check.isNull(), F.lit("missing_ship_check"))
            .when(shipped_like & outcome_check.isNull(), F.lit("missing_outcome_check"))
            .when(resolved_like & d("resolved").isNull(), F.lit("missing_resolved"))
            .when(resolved_like & outcome.isNull(), F.lit("missing_outcome"))
            .when((status == "reverted") & (outcome != "rollback"), F.lit("revert_without_rollback"))
            .when((status == "closed") & (outcome == "rollback"), F.lit("closed_with_rollback")))


def markdown_sections(body: Column, heading: str, strip_comments: bool = True) -> Column:
    """Text under every line equal (trimmed, any case) to ``heading``, each up to the next '## ' line.

    HTML comments are removed across lines and the results are trimmed.
    """
    lines = F.split(body, r"\r?\n")

    def text_after(at: Column) -> Column:
        after = F.slice(lines, at + 1, F.size(lines))
        stop = F.array_position(F.transform(after, lambda x: x.startswith("## ")), True).cast("int")
        text = F.array_join(F.when(stop > 0, F.slice(after, F.lit(1), F.greatest(stop - 1, F.lit(0)))).otherwise(after), "\n")
        return strip(F.regexp_replace(text, r"(?s)<!--.*?-->", "") if strip_comments else text)

    headings = F.filter(F.sequence(F.lit(1), F.size(lines)), lambda at: F.lower(strip(F.element_at(lines, at))) == heading.lower())
    return F.transform(headings, text_after)


def markdown_section(body: Column, heading: str, strip_comments: bool = True) -> Column:
    """Text under the first such heading; NULL when no line matches."""
    return F.get(markdown_sections(body, heading, strip_comments), F.lit(0))


def review_violations(records: DataFrame, routing: Mapping[str, int], rollback_heading: str = "## rollback plan",
                      exempt_status: tuple[str, ...] = ("draft", "abandoned")) -> DataFrame:
    """Too few reviewers for the impact level, and high-impact records without a rollback plan."""
    required = F.create_map(*[x for k, v in routing.items() for x in (F.lit(k), F.lit(v))])[F.col("impact_level")]
    plans = F.filter(markdown_sections(F.col("body"), rollback_heading), lambda text: F.length(text) > 0)
    base = records.select("record_id", "status", "impact_level", F.size("reviewers").cast("long").alias("reviewers"),
                          required.cast("long").alias("required_reviewers"), F.coalesce(F.size(plans), F.lit(0)).alias("_plans"))
    few = (~F.col("status").isin(*exempt_status)) & (F.col("reviewers") < F.col("required_reviewers"))
    no_plan = (F.col("impact_level") == "high") & (F.col("_plans") <= 0)
    tagged = base.select("record_id", "reviewers", "required_reviewers", F.explode(F.array_compact(F.array(
        F.when(few, F.lit("too_few_reviewers")), F.when(no_plan, F.lit("no_rollback_plan"))))).alias("violation"))
    return tagged.select("record_id", "violation", "reviewers", "required_reviewers")


def overdue_checks(records: DataFrame, as_of: dt.date, owner: str = "author") -> DataFrame:
    """Unfinished monitoring checks due before ``as_of``, worst first."""
    checks = records.select("record_id", F.col(owner).alias("owner"), F.inline(F.array(
        F.struct(F.lit("ship_check").alias("check"), F.col("monitoring.ship_check.due").alias("due"),
                 F.col("monitoring.ship_check.done").alias("done")),
        F.struct(F.lit("outcome_check").alias("check"), F.col("monitoring.outcome_check.due").alias("due"),
                 F.col("monitoring.outcome_check.done").alias("done")))))
    open_ = checks.filter((F.col("done") == F.lit(False)) & (F.col("due") < F.lit(as_of)))
    return open_.select("record_id", "check", "due", F.datediff(F.lit(as_of), "due").cast("long").alias("days_overdue"),
                        "owner").orderBy(F.col("days_overdue").desc(), "record_id", "check")
