"""Regional rollout evaluation: difference in differences, fixed effects, event study and robustness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.columns import unit_hash
from quillspark.operators import causal as CI
from quillspark.sources.tables import read_table

ROLLOUT_DAY = 120
TREATED = "treated"
M_GRID = [round(0.02 * i, 2) for i in range(51)]
BOOT_REPS = 999
REFUTATION_SIMS = 30
SEED = 7


def _panel(spark: SparkSession, root: str) -> DataFrame:
    return CI.rate_panel(read_table(spark, root, "rollout_panel"))


def _with_treat(panel: DataFrame) -> DataFrame:
    return panel.withColumn("treat", ((F.col("rollout_group") == TREATED) & F.col("post_rollout")).cast("double"))


def rollout_did_2x2(spark: SparkSession, root: str) -> DataFrame:
    """Difference in differences of the on-time rate from four unweighted cell means."""
    return CI.did_2x2(_panel(spark, root), "rollout_group", "post_rollout", TREATED)


def rollout_did_fixed_effects(spark: SparkSession, root: str) -> DataFrame:
    """Two-way fixed-effects rollout effect weighted by customers, with region-clustered errors."""
    fit = CI.fe_regression(_with_treat(_panel(spark, root)), "region_id", "day", "y", ["treat"], "n_customers",
                           "region_id")
    b, se = float(fit["beta"][0]), float(fit["se"][0])
    row = (b, se, b - CI.Z95 * se, b + CI.Z95 * se, CI.normal_p(b / se), fit["clusters"], fit["rows"])
    schema = "effect double, se double, ci_low double, ci_high double, p_value double, regions bigint, rows bigint"
    return spark.createDataFrame([row], schema)


def rollout_pretrend_test(spark: SparkSession, root: str) -> DataFrame:
    """Difference in pre-rollout daily trends between treated and control regions."""
    pre = _panel(spark, root).filter(~F.col("post_rollout"))
    res = CI.pretrend_test(pre, "day", F.col("rollout_group") == TREATED, "y", "n_customers")
    return spark.createDataFrame([(res["slope_diff"], res["se"], res["p_value"])],
                                 "slope_diff double, se double, p_value double")


def _study(spark: SparkSession, root: str) -> list[dict]:
    weekly = CI.weekly_event_panel(_panel(spark, root), "region_id", "day", ROLLOUT_DAY)
    return CI.event_study(weekly, "region_id", F.col("rollout_group") == TREATED)


def rollout_event_study(spark: SparkSession, root: str) -> DataFrame:
    """Weekly rollout effects against the last pre-rollout week."""
    rows = [(r["event_week"], r["effect"], r["se"], r["ci_low"], r["ci_high"]) for r in _study(spark, root)]
    return spark.createDataFrame(rows, "event_week bigint, effect double, se double, ci_low double, ci_high double")


def rollout_wild_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    """Wild cluster bootstrap interval and p-value of the fixed-effects rollout effect."""
    res = CI.wild_cluster_bootstrap(_with_treat(_panel(spark, root)), "region_id", "day", "y", "treat", "n_customers",
                                    BOOT_REPS, SEED)
    row = (res["effect"], res["ci_low"], res["ci_high"], res["p_value"], res["boot_se"], res["reps"], res["clusters"])
    schema = "effect double, ci_low double, ci_high double, p_value double, boot_se double, reps bigint, clusters bigint"
    return spark.createDataFrame([row], schema)


def rollout_trend_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Bounds on post-rollout weekly effects when trends may drift by M times the largest pre-period step."""
    rows = CI.trend_sensitivity(_study(spark, root), M_GRID)
    schema = "m_bar double, event_week bigint, effect double, lower double, upper double, contains_zero boolean"
    return spark.createDataFrame([tuple(r.values()) for r in rows], schema)


def rollout_refutation(spark: SparkSession, root: str) -> DataFrame:
    """Re-estimate the unweighted fixed-effects effect with a random covariate, permuted treatment and 80% subsets.

    All simulations run in one demeaning loop: the simulation id is part of the
    unit and time keys, so each replicate is its own panel.
    """
    panel = _with_treat(_panel(spark, root))
    sims = F.explode(F.sequence(F.lit(1), F.lit(REFUTATION_SIMS))).alias("sim")
    base = panel.select("region_id", "day", "y", "treat", "rollout_group", "post_rollout", sims)
    region_u = unit_hash(SEED, F.concat_ws(":", F.col("sim"), F.col("region_id")))
    # random common cause: a seeded noise covariate per row and simulation
    noise = unit_hash(SEED + 1, F.concat_ws(":", F.col("sim"), F.col("region_id"), F.col("day")))
    treated_share = panel.select("region_id", "rollout_group").distinct().agg(
        F.avg((F.col("rollout_group") == TREATED).cast("double"))).first()[0]
    placebo_treated = F.percent_rank().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("sim").orderBy("_u")) >= 1 - treated_share
    results = []
    rc = base.withColumn("noise", noise)
    fit = CI.fe_regression(rc.withColumn("unit", F.concat_ws(":", "sim", "region_id"))
                           .withColumn("time", F.concat_ws(":", "sim", "day")),
                           "unit", "time", "y", ["treat", "noise"], None, "unit")
    orig = CI.fe_regression(panel, "region_id", "day", "y", ["treat"], None, "region_id")
    b0 = float(orig["beta"][0])
    results.append(("random_common_cause", b0, float(fit["beta"][0]), None))
    regions = panel.select("region_id").distinct().select("region_id", sims).withColumn("_u", region_u)
    # the simulated panels look as small to the planner as the given one, so no join may broadcast them
    placebo_map = regions.withColumn("_pt", placebo_treated).select("sim", "region_id", "_pt").hint("merge")
    placebo = base.join(placebo_map, ["sim", "region_id"]).withColumn(
        "treat", (F.col("_pt") & F.col("post_rollout")).cast("double"))
    per_sim = []
    for kind, data in (("placebo_treatment", placebo),
                       ("data_subset", base.join(regions.filter(F.col("_u") < 0.8).select("sim", "region_id").hint("merge"),
                                                 ["sim", "region_id"]))):
        dm = CI.demean_two_way(data.select("sim", "region_id", "day", "y", "treat"), ["sim", "region_id"],
                               ["sim", "day"], ["y", "treat"], None)
        est = dm.groupBy("sim").agg((F.sum(F.col("treat") * F.col("y")) / F.sum(F.col("treat") * F.col("treat")))
                                    .alias("b")).collect()
        dm.unpersist()
        effects = [r["b"] for r in est if r["b"] is not None]
        per_sim.append((kind, effects))
    for kind, effects in per_sim:
        mean = sum(effects) / len(effects) if effects else None
        if kind == "placebo_treatment":
            # a permutation that happens to be the real assignment counts, whatever the last digits of its sum
            p = sum(abs(e) >= abs(b0) * (1 - 1e-9) for e in effects) / len(effects) if effects else None
        else:
            sd = (sum((e - mean) ** 2 for e in effects) / max(len(effects) - 1, 1)) ** 0.5 if effects else None
            p = CI.normal_p((b0 - mean) / sd) if sd else None
        results.append((kind, b0, mean, p))
    return spark.createDataFrame(results, "refuter string, original_effect double, new_effect double, p_value double")
