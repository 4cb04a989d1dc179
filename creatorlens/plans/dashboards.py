"""The reports behind the dashboards, published under fixed names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creatorlens.operators import daily as K
from creatorlens.operators import funnel as FN
from creatorlens.plans import experiments as E
from creatorlens.plans.lineage import reusable
from creatorlens.sources.sinks import Report, publish_csv

Tabs = dict[str, dict[str, Report]]


def dashboard_reports(stg: dict[str, DataFrame], targeting: dict[str, Report]) -> Tabs:
    """The reports of each dashboard tab, by the name of what they hold.

    The creator funnel, the creator-day fact and the daily KPIs are computed
    once and shared. `targeting` holds the reports made from fitted models.
    """
    creators = stg["stg_creators"]
    funnel = reusable(FN.fct_creator_funnel(FN.funnel_stage_flags(stg["stg_creator_events"]), creators))
    daily = reusable(K.fct_creator_daily(stg["stg_listening_events"], stg["stg_revenue_events"], stg["stg_episodes"]))
    kpis = reusable(K.metric_daily_kpis(daily, funnel))
    segment = ("tier", "experiment_group")
    return {
        "executive_overview": {
            "metric_daily_kpis": Report(kpis, ("ds",)),
            "kpi_week_over_week": Report(K.kpi_week_over_week(kpis), ("ds", "metric")),
            "kpi_trend": Report(K.kpi_trend(kpis), ("ds", "metric")),
        },
        "monetization_funnel": {
            "funnel_by_segment": Report(FN.funnel_by_segment(funnel), segment),
            "funnel_dropoff": Report(FN.funnel_dropoff(funnel), (*segment, "stage")),
            "funnel_by_tier_experiment_country": Report(FN.funnel_by(funnel, (*segment, "country")), (*segment, "country")),
        },
        "experiment_results": {
            "ab_effect_estimate": Report(E.ab_effect_estimate(creators), ()),
            "ab_effect_by_tier": Report(E.ab_effect_by_segment(creators, ("tier",)), ("tier",)),
            "guardrail_trend_by_arm": Report(E.guardrail_trend(creators, daily), ("ds", "experiment_group")),
        },
        "targeting_retention": targeting,
    }


def publish_dashboards(spark: SparkSession, reports: Tabs, folder: str) -> DataFrame:
    """Replace the report files in `folder`; list (tab, report, n_rows) as counted in the files."""
    paths = publish_csv({name: report for tab in reports.values() for name, report in tab.items()}, folder)
    count = lambda name: spark.read.option("header", True).option("multiLine", True).csv(paths[name]).count()
    rows = [(tab, name, count(name)) for tab, names in reports.items() for name in names]
    return spark.createDataFrame(rows, "tab string, report string, n_rows long")
