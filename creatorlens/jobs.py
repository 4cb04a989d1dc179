"""Runnable jobs: one function per report or table, each taking (spark, data_dir).

`data_dir` holds the raw tables as `<name>.parquet`. Jobs that publish a
table or a report write a new version under the session's warehouse folder,
which `sources.sinks.latest_output` finds, and return the published result; the
others return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.functions.columns import scalar_literal
from creatorlens.operators import daily as K
from creatorlens.operators import enrich as R
from creatorlens.operators import funnel as FN
from creatorlens.operators import lifecycle as LC
from creatorlens.operators import payouts as P
from creatorlens.operators import quality as Q
from creatorlens.operators import reach as RC
from creatorlens.operators import sampling as SM
from creatorlens.operators import staging as S
from creatorlens.operators.staging import one_per_creator
from creatorlens.plans import analyses as A
from creatorlens.plans import cleaning as C
from creatorlens.plans import dashboards as D
from creatorlens.plans import experiments as E
from creatorlens.plans import features as FT
from creatorlens.plans import model_store as MS
from creatorlens.plans import models as M
from creatorlens.plans import uplift as U
from creatorlens.plans import warehouse as W
from creatorlens.plans.lineage import reusable
from creatorlens.sources.schemas import RAW_TABLES
from creatorlens.sources.sinks import Report, export_csv, job_folder, run_folder, write_table, write_text
from creatorlens.sources.tables import read_table, table_path
from creatorlens.streaming import maintained as ST

# Input files that one merge of an upkeep job takes in.
FILES_PER_BATCH = 1000


def _stg(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return W.STAGING[name](read_table(spark, data_dir, name))


def _creators(spark, d):
    return _stg(spark, d, "creators")


def _events(spark, d):
    return _stg(spark, d, "creator_events")


def _episodes(spark, d):
    return _stg(spark, d, "episodes")


def _listening(spark, d):
    return _stg(spark, d, "listening_events")


def _revenue(spark, d):
    return _stg(spark, d, "revenue_events")


def _podcasts(spark, d):
    return _stg(spark, d, "podcasts")


def _flags(spark, d):
    return FN.funnel_stage_flags(_events(spark, d))


def _funnel(spark, d):
    return FN.fct_creator_funnel(_flags(spark, d), _creators(spark, d))


def _daily(spark, d):
    return K.fct_creator_daily(_listening(spark, d), _revenue(spark, d), _episodes(spark, d))


def _kpis(spark, d):
    return K.metric_daily_kpis(_daily(spark, d), _funnel(spark, d))


def _propensity_features(spark, d):
    return FT.propensity_features(_creators(spark, d), _episodes(spark, d), _listening(spark, d), _revenue(spark, d))


def _churn_features(spark, d):
    return FT.churn_features(_creators(spark, d), _episodes(spark, d), _listening(spark, d))


# Staging and dimensions


def stg_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed creator accounts, one row per raw row, values unchanged."""
    return _creators(spark, data_dir)


def stg_podcasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed shows, one row per raw row, values unchanged."""
    return _podcasts(spark, data_dir)


def stg_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed episodes with the publish time reduced to its calendar date."""
    return _episodes(spark, data_dir)


def stg_creator_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lifecycle events, names unchanged."""
    return _events(spark, data_dir)


def stg_listening_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily listening rows."""
    return _listening(spark, data_dir)


def stg_revenue_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily revenue rows, columns matched by name."""
    return _revenue(spark, data_dir)


def dim_creator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the creator dimension, replacing the previous one, and return it."""
    return write_table(S.dim_creator(_creators(spark, data_dir)), f"{run_folder(spark, 'dim_creator', data_dir)}/dim_creator")


def dim_podcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the show dimension, replacing the previous one, and return it."""
    return write_table(S.dim_podcast(_podcasts(spark, data_dir)), f"{run_folder(spark, 'dim_podcast', data_dir)}/dim_podcast")


def seed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the category lookup as a table and return it."""
    seed = read_table(spark, data_dir, "categories")
    return write_table(seed, f"{run_folder(spark, 'seed_categories', data_dir)}/seed_categories")


def ingest_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six raw tables with declared schemas, replacing earlier loads; report their sizes."""
    return W.ingest_raw_tables(spark, data_dir, run_folder(spark, "raw", data_dir))


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging, dimensions, facts and KPIs; run the 25 checks; return the check report."""
    return W.build_warehouse(spark, data_dir, run_folder(spark, "warehouse", data_dir))


def clean_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the six raw tables into clean tables and quarantined rows; report how many rows went where."""
    raw = {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    return C.clean_warehouse(spark, raw, read_table(spark, data_dir, "categories"), job_folder(spark, "clean_warehouse", data_dir))


# Funnel


def funnel_stage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creator in the lifecycle log: whether each stage was ever reached."""
    return _flags(spark, data_dir)


def funnel_nested_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage flags that count a stage only when every earlier stage was reached."""
    return FN.funnel_stage_flags(_events(spark, data_dir), nested=True)


def fct_creator_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the funnel fact, replacing the previous one, and return it."""
    return write_table(_funnel(spark, data_dir), f"{run_folder(spark, 'fct_creator_funnel', data_dir)}/fct_creator_funnel")


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of stage totals over the whole lifecycle log; also exported as CSV."""
    out = FN.funnel_summary(_flags(spark, data_dir))
    export_csv(out, f"{run_folder(spark, 'reports', data_dir)}/funnel_summary.csv")
    return out


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts and conversion rates per tier and arm; also exported as CSV."""
    out = FN.funnel_by_segment(_funnel(spark, data_dir))
    export_csv(out, f"{run_folder(spark, 'reports', data_dir)}/funnel_by_tier_experiment.csv", order_by=("tier", "experiment_group"))
    return out


def funnel_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many funnel stages each creator went through in order and in time, and when they had."""
    return FN.funnel_in_order(_events(spark, data_dir), _creators(spark, data_dir))


def enrollment_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of eligible creators enrolled by each day since eligibility, per arm, counting those still undecided."""
    return LC.enrollment_curve(_creators(spark, data_dir), _events(spark, data_dir), _listening(spark, data_dir))


def funnel_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts and conversion rates per creator country."""
    return FN.funnel_by(_funnel(spark, data_dir), ("country",))


def funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts and rates per show category; a creator counts once per category owned."""
    return FN.funnel_by_category(_funnel(spark, data_dir), _podcasts(spark, data_dir))


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creators lost between consecutive stages per tier and arm, ranked by loss."""
    return FN.funnel_dropoff(_funnel(spark, data_dir))


def flag_event_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creators whose snapshot stage flags disagree with the lifecycle log."""
    return FN.flag_event_mismatches(_creators(spark, data_dir), _flags(spark, data_dir))


# Daily facts and KPIs


def fct_creator_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the creator-day fact, replacing the previous one, and return it."""
    return K.publish_creator_daily(_daily(spark, data_dir), f"{run_folder(spark, 'fct_creator_daily', data_dir)}/fct_creator_daily")


def metric_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily KPI table, replacing the previous one, and return it in date order."""
    stored = write_table(_kpis(spark, data_dir), f"{run_folder(spark, 'metric_daily_kpis', data_dir)}/metric_daily_kpis")
    return stored.orderBy("ds")


def daily_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily listening creators, listens and revenue matched by episode; also exported as CSV."""
    folder = run_folder(spark, "reports", data_dir)
    out = write_table(K.daily_monitoring(_listening(spark, data_dir), _revenue(spark, data_dir), match="episode"), f"{folder}/daily_monitoring")
    export_csv(out, f"{folder}/daily_monitoring.csv", order_by=("ds",))
    return out.orderBy(F.asc_nulls_last("ds"))


def daily_monitoring_episode_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily monitoring with revenue matched to listens by episode and day (no fan-out)."""
    return K.daily_monitoring(_listening(spark, data_dir), _revenue(spark, data_dir), match="episode_day")


def kpi_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each headline KPI against exactly seven calendar days earlier."""
    return K.kpi_week_over_week(_kpis(spark, data_dir))


def kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing mean of each headline KPI."""
    return K.kpi_trend(_kpis(spark, data_dir))


def kpi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a headline KPI is 3+ standard deviations from its trailing 28-day baseline."""
    return K.kpi_anomalies(_kpis(spark, data_dir))


def segment_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs per creator tier."""
    return K.segment_daily_kpis(_daily(spark, data_dir), _creators(spark, data_dir))


def arm_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs per experiment arm, to follow the publishing guardrail over time."""
    return K.segment_daily_kpis(_daily(spark, data_dir), _creators(spark, data_dir), "experiment_group")


def guardrail_trend_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily publishing and revenue of eligible creators per arm, with a seven-day trend."""
    return E.guardrail_trend(_creators(spark, data_dir), _daily(spark, data_dir))


def ab_outcomes_after_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment, publishing and revenue per arm after creators first met the experiment."""
    return E.outcomes_after_exposure(
        _creators(spark, data_dir), read_table(spark, data_dir, "experiment_exposures"), _events(spark, data_dir),
        _daily(spark, data_dir), _listening(spark, data_dir),
    )


def banner_uplift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the banner raises each exposed creator's chance to enroll, ranked; also written as CSV files in order of rank."""
    features = U.uplift_features(
        _creators(spark, data_dir), read_table(spark, data_dir, "experiment_exposures"), _events(spark, data_dir), _daily(spark, data_dir)
    )
    path = f"{run_folder(spark, 'banner_uplift_scores', data_dir)}/banner_uplift_scores"
    ranked = write_table(U.banner_uplift(features), path)
    ranked.repartitionByRange("uplift_rank").sortWithinPartitions("uplift_rank").write.option("header", True).csv(f"{path}.csv")
    return ranked


def listener_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique signed-in listeners of the last 1, 7 and 28 days, next to plays and listens, overall and per tier."""
    return RC.listener_reach(read_table(spark, data_dir, "listener_plays"), _listening(spark, data_dir), _creators(spark, data_dir))


def payout_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creator and month: what listens should have earned, what was paid, and the gap."""
    return P.payout_reconciliation(_listening(spark, data_dir), _revenue(spark, data_dir), _creators(spark, data_dir))


def creator_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of creators per tier who published within the churn label window."""
    return K.retention_by(_churn_features(spark, data_dir), ("tier",))


def creator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per creator: lifetime activity, stages reached and churn label."""
    churn = _churn_features(spark, data_dir).select("creator_id", "label_churn").distinct()
    return K.creator_scorecard(_creators(spark, data_dir), _daily(spark, data_dir), _flags(spark, data_dir), churn)


def fct_creator_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every not-yet-merged batch file of the three sources into the creator-day table.

    The source tables are read as batches in file order; the streaming
    checkpoint records merged batches, so a rerun merges only new files.
    """
    base = job_folder(spark, "fct_creator_daily_upsert", data_dir)
    sources = {n: table_path(data_dir, n) for n in ("listening_events", "revenue_events", "episodes")}
    return upsert_creator_daily(spark, sources, f"{base}/table", f"{base}/checkpoint")


def upsert_creator_daily(spark: SparkSession, sources: dict[str, str], table: str, checkpoint: str,
                         max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Merge all available batches of the sources into the creator-day table at `table`."""
    q = ST.start_creator_daily(spark, sources, table, checkpoint, max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return ST.read_creator_daily(spark, table, with_episodes=True).select(*K.DAILY_COLUMNS)


def streaming_creator_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listening and revenue rows into the creator-day table until all are processed."""
    base = job_folder(spark, "streaming_creator_daily", data_dir)
    sources = {n: table_path(data_dir, n) for n in ("listening_events", "revenue_events")}
    q = ST.start_creator_daily(spark, sources, f"{base}/table", f"{base}/checkpoint", max_files_per_trigger=FILES_PER_BATCH)
    q.awaitTermination()
    return ST.read_creator_daily(spark, f"{base}/table").select("ds", "creator_id", "listens", "revenue_usd")


def streaming_funnel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lifecycle events into the funnel-flag table until all are merged."""
    base = job_folder(spark, "streaming_funnel_flags", data_dir)
    q = ST.start_funnel_flags(spark, table_path(data_dir, "creator_events"), f"{base}/table", f"{base}/checkpoint",
                              max_files_per_trigger=FILES_PER_BATCH)
    q.awaitTermination()
    return ST.read_funnel_flags(spark, f"{base}/table")


# Experiments


def ab_summary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arm: creators, eligible creators, eligible and enrolled creators; also exported as CSV."""
    out = E.ab_summary_counts(_creators(spark, data_dir))
    export_csv(out, f"{run_folder(spark, 'reports', data_dir)}/ab_summary_counts.csv", order_by=("experiment_group",))
    return out


def ab_effect_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment rate among eligible creators per arm, difference and 95% interval; exported with the counts."""
    creators = _creators(spark, data_dir)
    folder = run_folder(spark, "reports", data_dir)
    export_csv(E.ab_summary_counts(creators), f"{folder}/ab_summary_counts.csv", order_by=("experiment_group",))
    out = E.ab_effect_estimate(creators)
    export_csv(out, f"{folder}/ab_effect_estimate.csv")
    return out


def ab_effect_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrollment effect within each tier, with relative lift."""
    return E.ab_effect_by_segment(_creators(spark, data_dir), ("tier",))


def ab_effect_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrollment effect within each country, with relative lift."""
    return E.ab_effect_by_segment(_creators(spark, data_dir), ("country",))


def revenue_welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t-test of revenue per eligible creator, treatment against control."""
    return E.revenue_welch_ttest(_creators(spark, data_dir), _revenue(spark, data_dir))


def bootstrap_revenue_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% interval of mean revenue per eligible creator in each arm."""
    return E.bootstrap_revenue_ci(_creators(spark, data_dir), _revenue(spark, data_dir))


def bootstrap_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% intervals of quartiles and the 90th percentile of revenue per earning creator in each arm."""
    return E.bootstrap_revenue_quantiles(_creators(spark, data_dir), _revenue(spark, data_dir))


def ab_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishing frequency and revenue per active day per arm, with Welch statistics."""
    return E.ab_guardrails(_creators(spark, data_dir), _daily(spark, data_dir))


def assign_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 50/50 arm per creator from a seeded hash of the creator id."""
    return SM.assign_experiment(_creators(spark, data_dir), "creator_id", seed=7)


def sample_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable sample of up to 6,000 shows per listening day."""
    shows = _listening(spark, data_dir).select(F.col("event_date").alias("ds"), "podcast_id")
    return SM.sample_per_group(shows, "ds", "podcast_id", n=6000, seed=7)


# Enrichment


def with_creator_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner tier, sign-up time and account age at publication for every episode."""
    return R.with_creator_attributes(_episodes(spark, data_dir), _creators(spark, data_dir))


def estimate_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated revenue per listening row from listens and the owner's enrollment."""
    return R.estimate_revenue(_listening(spark, data_dir), _creators(spark, data_dir))


def milestones_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle event rows derived from the snapshot's stage flags."""
    return R.milestones_to_events(_creators(spark, data_dir))


# Features and models


def propensity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per eligible creator: lifetime episodes, listens, revenue and the enrollment label."""
    return _propensity_features(spark, data_dir)


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creator: recent and lifetime publishing, lifetime listens and the churn label."""
    return _churn_features(spark, data_dir)


def churn_features_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn features measured before the label window, so the label is not a feature."""
    return FT.churn_features_leak_free(_creators(spark, data_dir), _episodes(spark, data_dir), _listening(spark, data_dir))


def creator_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propensity features encoded as one-hot segments plus unscaled counts."""
    feats = _propensity_features(spark, data_dir)
    levels = FT.segment_levels(feats)
    return FT.encode_features(feats, levels, FT.PROPENSITY_NUMERIC).select("creator_id", "label_enrolled", "features")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 75/25 split of propensity rows with exact per-class test counts."""
    # Stored once: the split counts the rows before ranking them.
    feats = reusable(_propensity_features(spark, data_dir))
    split = SM.stratified_split(feats, "label_enrolled", 0.25, seed=7)
    return split.select("creator_id", "label_enrolled", "is_test")


def propensity_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2 logistic regression of enrollment on all propensity rows."""
    return M.propensity_coefficients(_propensity_features(spark, data_dir))


# Fitted models of this process, keyed by application, data folder, model and input files.
_FITTED: dict[tuple, M.ScoredModel | None] = {}


def _input_fingerprint(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> tuple:
    """Sizes and modification times of the input files, so changed inputs are never served a stale model."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


def _fitted(spark: SparkSession, data_dir: str, model: str, inputs: tuple[str, ...], fit) -> M.ScoredModel | None:
    """Fit a model once per session and input state; later reports reuse its scores."""
    key = (spark.sparkContext.applicationId, data_dir, model, _input_fingerprint(spark, data_dir, inputs))
    if key not in _FITTED:
        _FITTED[key] = fit()
    return _FITTED[key]


_PROPENSITY_INPUTS = ("creators", "episodes", "listening_events", "revenue_events")
_CHURN_INPUTS = ("creators", "episodes", "listening_events")


def _propensity(spark, data_dir):
    return _fitted(spark, data_dir, "propensity", _PROPENSITY_INPUTS,
                   lambda: M.fit_propensity(_propensity_features(spark, data_dir)))


def _churn(spark, data_dir):
    return _fitted(spark, data_dir, "churn", _CHURN_INPUTS,
                   lambda: M.fit_churn(_churn_features(spark, data_dir)))


def propensity_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC-AUC and per-class precision, recall and F1 of the propensity model; written as text."""
    sm = _propensity(spark, data_dir)
    if sm is None:
        return spark.createDataFrame([], "label string, precision double, recall double, f1 double, support bigint, roc_auc double")
    report = M.model_report(sm)
    write_text(spark, M.report_lines(report), f"{run_folder(spark, 'reports', data_dir)}/propensity_model_report.txt")
    return report


def propensity_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the propensity model, write its report and the ranked list, return the list."""
    written = A.model_outputs(spark, _propensity(spark, data_dir), "propensity", "top_target_creators_propensity",
                              A.PROPENSITY_LIST_COLUMNS, run_folder(spark, "propensity_targeting", data_dir), 2000)
    if not written:
        return spark.createDataFrame([], _list_schema(A.PROPENSITY_LIST_COLUMNS, "p_enroll"))
    return written[1].frame


def propensity_targets_not_enrolled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 not-yet-enrolled eligible creators most likely to enroll; also exported as CSV."""
    sm = _propensity(spark, data_dir)
    if sm is None:
        return spark.createDataFrame([], _list_schema(A.PROPENSITY_LIST_COLUMNS, "p_enroll"))
    candidates = sm.scored.filter(F.col("label_enrolled") == 0)
    ranked = M.top_k(candidates, "p_enroll", A.PROPENSITY_LIST_COLUMNS, 2000)
    export_csv(ranked, f"{run_folder(spark, 'reports', data_dir)}/propensity_targets_not_enrolled.csv",
               order_by=("p_enroll", "creator_id"), descending=("p_enroll",))
    return ranked


def top_decile_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier: scored creators, those in the top tenth of propensity scores, mean score."""
    sm = _propensity(spark, data_dir)
    if sm is None:
        return spark.createDataFrame([], "tier string, creators bigint, in_top_decile bigint, mean_score double")
    return M.top_decile_by_segment(sm.scored, "p_enroll", ("tier",))


# Creators who signed up in the last days before the latest sign-up count as new.
NEW_CREATOR_DAYS = 90


def score_new_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a propensity model on earlier creators, then load it and score those who signed up lately."""
    creators = _creators(spark, data_dir)
    cut = scalar_literal(creators.agg(F.date_sub(F.to_date(F.max("created_at")), NEW_CREATOR_DAYS)))
    signed_up = one_per_creator(creators, "created_at").select("creator_id", (F.to_date("created_at") >= cut).alias("is_new"))
    rows = reusable(_propensity_features(spark, data_dir).distinct().join(signed_up, "creator_id"))
    path = f"{run_folder(spark, 'propensity_model', data_dir)}/propensity_model"
    MS.save_model(spark, MS.fit_to_store(rows.where(~F.col("is_new")), "label_enrolled"), path)
    scored = MS.score(rows.where("is_new"), MS.load_model(spark, path), "p_enroll")
    return scored.select(*A.PROPENSITY_LIST_COLUMNS, "p_enroll")


def churn_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC-AUC and per-class precision, recall and F1 of the churn forest; written as text."""
    sm = _churn(spark, data_dir)
    if sm is None:
        return spark.createDataFrame([], "label string, precision double, recall double, f1 double, support bigint, roc_auc double")
    report = M.model_report(sm)
    write_text(spark, M.report_lines(report), f"{run_folder(spark, 'reports', data_dir)}/churn_model_report.txt")
    return report


def churn_risk_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the churn forest, write its report and the ranked at-risk list, return the list."""
    written = A.model_outputs(spark, _churn(spark, data_dir), "churn", "top_at_risk_creators_churn",
                              A.CHURN_LIST_COLUMNS, run_folder(spark, "churn_risk_targeting", data_dir), 2000)
    if not written:
        return spark.createDataFrame([], _list_schema(A.CHURN_LIST_COLUMNS, "p_churn"))
    return written[1].frame


def _list_schema(cols, score):
    types = {"creator_id": "bigint", "tier": "string", "country": "string", "experiment_group": "string",
             "episodes_180d": "bigint", "listens_180d": "bigint", "revenue_180d": "double",
             "episodes_last_30d": "bigint", "label_churn": "int"}
    return ", ".join(f"{c} {types[c]}" for c in cols) + f", {score} double"


def run_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the funnel, A/B, monitoring, propensity and churn analyses; list the nine reports."""
    stg = W.staged(spark, data_dir)
    return A.run_analyses(spark, stg, run_folder(spark, "analyses", data_dir),
                          propensity=_propensity(spark, data_dir), churn=_churn(spark, data_dir))


def dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the twelve reports behind the dashboard tabs under fixed names; list them with their sizes."""
    propensity, churn = _propensity(spark, data_dir), _churn(spark, data_dir)
    ranked = lambda sm, score, cols: Report(
        M.top_k(sm.scored, score, cols, 2000) if sm else spark.createDataFrame([], _list_schema(cols, score)), (score, "creator_id"), (score,)
    )
    targeting = {
        "propensity_targeting": ranked(propensity, "p_enroll", A.PROPENSITY_LIST_COLUMNS),
        "churn_risk_targeting": ranked(churn, "p_churn", A.CHURN_LIST_COLUMNS),
        "top_decile_by_segment": Report(top_decile_by_segment(spark, data_dir), ("tier",)),
    }
    reports = D.dashboard_reports(W.staged(spark, data_dir), targeting)
    return D.publish_dashboards(spark, reports, job_folder(spark, "dashboards", data_dir))


# Data checks


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged episode rows whose key is NULL."""
    return Q.check_not_null(_episodes(spark, data_dir), "episode_id")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated creator, show and episode keys with their row counts."""
    return Q.unique_report({
        "stg_creators": (_creators(spark, data_dir), "creator_id"),
        "stg_podcasts": (_podcasts(spark, data_dir), "podcast_id"),
        "stg_episodes": (_episodes(spark, data_dir), "episode_id"),
    })


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier, arm and event-name values outside their accepted lists."""
    return Q.accepted_values_report(_creators(spark, data_dir), _events(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child keys with no parent row across the staged tables."""
    c, p, e = _creators(spark, data_dir), _podcasts(spark, data_dir), _episodes(spark, data_dir)
    return Q.relationships_report([
        ("stg_podcasts", p, "creator_id", c, "creator_id"),
        ("stg_episodes", e, "podcast_id", p, "podcast_id"),
        ("stg_creator_events", _events(spark, data_dir), "creator_id", c, "creator_id"),
        ("stg_listening_events", _listening(spark, data_dir), "episode_id", e, "episode_id"),
        ("stg_revenue_events", _revenue(spark, data_dir), "episode_id", e, "episode_id"),
    ])


def check_funnel_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel totals, returned only when a later stage exceeds an earlier one."""
    return FN.check_funnel_monotonic(_funnel(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 25 data checks as one table of failure counts."""
    return W.quality_report(W.staged(spark, data_dir))


# Lifecycle timing and date checks


def stage_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from sign-up to each later stage per tier and arm."""
    return LC.stage_timing(_events(spark, data_dir), _creators(spark, data_dir))


def creator_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly sign-up cohort publishing in each month since sign-up."""
    return LC.creator_cohorts(_creators(spark, data_dir), _episodes(spark, data_dir))


def check_listens_before_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes with listening rows dated before their publish date."""
    return LC.listens_before_publish(_listening(spark, data_dir), _episodes(spark, data_dir))


def propensity_features_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propensity rows with activity dated before a cut 60 days before the latest activity."""
    return FT.propensity_features_dated(_creators(spark, data_dir), _episodes(spark, data_dir),
                                        _listening(spark, data_dir), _revenue(spark, data_dir), _events(spark, data_dir))


def propensity_model_report_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quality of the propensity model on features that predate enrollment."""
    sm = M.fit_propensity(propensity_features_dated(spark, data_dir), num_cols=FT.PROPENSITY_NUMERIC_DATED)
    if sm is None:
        return spark.createDataFrame([], "label string, precision double, recall double, f1 double, support bigint, roc_auc double")
    return M.model_report(sm)


def churn_model_report_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quality of the churn forest trained on features from before the label window."""
    feats = FT.churn_features_leak_free(_creators(spark, data_dir), _episodes(spark, data_dir), _listening(spark, data_dir))
    sm = M.fit_churn(feats, num_cols=FT.CHURN_NUMERIC_LEAK_FREE)
    if sm is None:
        return spark.createDataFrame([], "label string, precision double, recall double, f1 double, support bigint, roc_auc double")
    return M.model_report(sm)
