"""The analysis run: funnel, A/B, monitoring, propensity and churn reports.

Each step reads staged tables, computes its reports as DataFrames and writes
them under an output folder: CSV files with a header for tables and plain
text for model reports. Reports are bounded (segments, days, top-k lists),
so each is written as a single file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.operators import daily as K
from creatorlens.operators import funnel as FN
from creatorlens.plans import experiments as E
from creatorlens.plans import features as FT
from creatorlens.plans import models as M
from creatorlens.sources.sinks import export_csv, write_text

PROPENSITY_LIST_COLUMNS = ("creator_id", "tier", "country", "experiment_group", "episodes_180d", "listens_180d", "revenue_180d")
CHURN_LIST_COLUMNS = (
    "creator_id", "tier", "country", "experiment_group", "episodes_last_30d", "episodes_180d", "listens_180d", "label_churn",
)


@dataclass
class Written:
    report: str
    path: str
    frame: DataFrame


def funnel_step(stg: dict[str, DataFrame], out: str) -> list[Written]:
    flags = FN.funnel_stage_flags(stg["stg_creator_events"])
    summary = FN.funnel_summary(flags)
    by_segment = FN.funnel_by_segment(FN.fct_creator_funnel(flags, stg["stg_creators"]))
    export_csv(summary, f"{out}/funnel_summary.csv")
    export_csv(by_segment, f"{out}/funnel_by_tier_experiment.csv", order_by=("tier", "experiment_group"))
    return [Written("funnel_summary", f"{out}/funnel_summary.csv", summary),
            Written("funnel_by_tier_experiment", f"{out}/funnel_by_tier_experiment.csv", by_segment)]


def ab_step(stg: dict[str, DataFrame], out: str) -> list[Written]:
    counts = E.ab_summary_counts(stg["stg_creators"])
    effect = E.ab_effect_estimate(stg["stg_creators"])
    export_csv(counts, f"{out}/ab_summary_counts.csv", order_by=("experiment_group",))
    export_csv(effect, f"{out}/ab_effect_estimate.csv")
    return [Written("ab_summary_counts", f"{out}/ab_summary_counts.csv", counts),
            Written("ab_effect_estimate", f"{out}/ab_effect_estimate.csv", effect)]


def monitoring_step(stg: dict[str, DataFrame], out: str) -> list[Written]:
    mon = K.daily_monitoring(stg["stg_listening_events"], stg["stg_revenue_events"], match="episode")
    export_csv(mon, f"{out}/daily_monitoring.csv", order_by=("ds",))
    return [Written("daily_monitoring", f"{out}/daily_monitoring.csv", mon)]


def propensity_run(stg: dict[str, DataFrame]) -> M.ScoredModel | None:
    feats = FT.propensity_features(
        stg["stg_creators"], stg["stg_episodes"], stg["stg_listening_events"], stg["stg_revenue_events"]
    )
    return M.fit_propensity(feats)


def churn_run(stg: dict[str, DataFrame]) -> M.ScoredModel | None:
    feats = FT.churn_features(stg["stg_creators"], stg["stg_episodes"], stg["stg_listening_events"])
    return M.fit_churn(feats)


def model_outputs(spark: SparkSession, sm: M.ScoredModel | None, name: str, list_name: str, cols, out: str, k: int) -> list[Written]:
    """Write a fitted model's held-out report (text) and its top-k ranked list (CSV)."""
    if sm is None:
        write_text(spark, [f"{name}: a label class is missing; no model was fitted"], f"{out}/{name}_model_report.txt")
        return []
    report = M.model_report(sm)
    write_text(spark, M.report_lines(report), f"{out}/{name}_model_report.txt")
    ranked = M.top_k(sm.scored, sm.score_col, cols, k)
    export_csv(ranked, f"{out}/{list_name}.csv", order_by=(sm.score_col, "creator_id"), descending=(sm.score_col,))
    return [Written(f"{name}_model_report", f"{out}/{name}_model_report.txt", report),
            Written(list_name, f"{out}/{list_name}.csv", ranked)]


def propensity_step(
    spark: SparkSession, stg: dict[str, DataFrame], out: str, k: int = 2000, fitted: M.ScoredModel | None = None
) -> list[Written]:
    sm = fitted if fitted is not None else propensity_run(stg)
    return model_outputs(spark, sm, "propensity", "top_target_creators_propensity", PROPENSITY_LIST_COLUMNS, out, k)


def churn_step(
    spark: SparkSession, stg: dict[str, DataFrame], out: str, k: int = 2000, fitted: M.ScoredModel | None = None
) -> list[Written]:
    sm = fitted if fitted is not None else churn_run(stg)
    return model_outputs(spark, sm, "churn", "top_at_risk_creators_churn", CHURN_LIST_COLUMNS, out, k)


def run_analyses(
    spark: SparkSession, stg: dict[str, DataFrame], out: str,
    propensity: M.ScoredModel | None = None, churn: M.ScoredModel | None = None,
) -> DataFrame:
    """Run the five steps in order; return (report, path, n_rows) for the nine written reports.

    Models already fitted on the same staged tables can be passed in; otherwise
    each model step fits its own.
    """
    written = funnel_step(stg, out) + ab_step(stg, out) + monitoring_step(stg, out)
    written += propensity_step(spark, stg, out, fitted=propensity) + churn_step(spark, stg, out, fitted=churn)
    parts = [w.frame.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(w.report).alias("report"), F.lit(w.path).alias("path"), "n_rows") for w in written]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
