"""Loading raw tables and building the checked star schema.

The build follows the model graph

    raw tables -> stg_* views -> dim_creator, dim_podcast
                              -> fct_creator_daily, fct_creator_funnel -> metric_daily_kpis

and runs the 25 data checks after the models they test. A model is written
only when every check of the models it depends on passed; the check report
always lists all 25 checks. Every table is replaced in full, so a rerun after
a stop yields the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.operators import daily as K
from creatorlens.operators import funnel as FN
from creatorlens.operators import quality as Q
from creatorlens.operators import staging as S
from creatorlens.plans.lineage import reusable
from creatorlens.sources.schemas import RAW_TABLES
from creatorlens.sources.sinks import write_table
from creatorlens.sources.tables import missing_inputs, read_table

STAGING: dict[str, Callable[[DataFrame], DataFrame]] = {
    "creators": S.stg_creators,
    "podcasts": S.stg_podcasts,
    "episodes": S.stg_episodes,
    "creator_events": S.stg_creator_events,
    "listening_events": S.stg_listening_events,
    "revenue_events": S.stg_revenue_events,
}


def staged(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The six staged tables, keyed by their model names (stg_creators, ...)."""
    return {f"stg_{name}": fn(read_table(spark, data_dir, name, fmt)) for name, fn in STAGING.items()}


def ingest_raw_tables(spark: SparkSession, source_dir: str, warehouse_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load the six raw tables with declared schemas, replacing earlier loads; report sizes.

    All six inputs are checked before any table is replaced, so a missing
    file never leaves a half-refreshed warehouse. Each raw table is written
    to `<warehouse_dir>/raw_<name>` and exposed as the view `v_raw_<name>`.
    Output: (table_name, n_rows), counted from the stored tables.
    """
    missing = missing_inputs(spark, source_dir, RAW_TABLES, fmt)
    if missing:
        raise FileNotFoundError(f"missing raw inputs in {source_dir}: {', '.join(missing)}")
    stored = {}
    for name in RAW_TABLES:
        stored[name] = write_table(read_table(spark, source_dir, name, fmt), f"{warehouse_dir}/raw_{name}")
        stored[name].createOrReplaceTempView(f"v_raw_{name}")
    return table_row_counts(stored)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, n_rows) for each named table, counting repeated and NULL-keyed rows."""
    return union_all([
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ])


def not_null_row(model: str, df: DataFrame, column: str) -> DataFrame:
    return Q.failure_count("not_null", model, column, Q.check_not_null(df.select(column), column))


def unique_row(model: str, df: DataFrame, column: str) -> DataFrame:
    return Q.failure_count("unique", model, column, Q.check_unique(df.select(column), column))


def accepted_row(model: str, df: DataFrame, column: str, values) -> DataFrame:
    return Q.failure_count("accepted_values", model, column, Q.check_accepted_values(df.select(column), column, values))


def relationships_row(model: str, child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    return Q.relationships_failures(model, child.select(column), column, parent.select(field), field)


def monotonic_row(funnel: DataFrame) -> DataFrame:
    return Q.failure_count("funnel_monotonic", "fct_creator_funnel", None, FN.check_funnel_monotonic(funnel))


def checks_by_model(m: dict[str, DataFrame]) -> dict[str, list[DataFrame]]:
    """The 25 checks, grouped by the model they test, in build order."""
    sc, sp, se = m["stg_creators"], m["stg_podcasts"], m["stg_episodes"]
    return {
        "stg_creators": [
            not_null_row("stg_creators", sc, "creator_id"), unique_row("stg_creators", sc, "creator_id"),
            accepted_row("stg_creators", sc, "tier", Q.ACCEPTED_TIERS),
            accepted_row("stg_creators", sc, "experiment_group", Q.ACCEPTED_ARMS),
        ],
        "stg_podcasts": [
            not_null_row("stg_podcasts", sp, "podcast_id"), unique_row("stg_podcasts", sp, "podcast_id"),
            relationships_row("stg_podcasts", sp, "creator_id", sc, "creator_id"),
        ],
        "stg_episodes": [
            not_null_row("stg_episodes", se, "episode_id"), unique_row("stg_episodes", se, "episode_id"),
            relationships_row("stg_episodes", se, "podcast_id", sp, "podcast_id"),
        ],
        "stg_creator_events": [
            accepted_row("stg_creator_events", m["stg_creator_events"], "event_name", Q.ACCEPTED_EVENTS),
            relationships_row("stg_creator_events", m["stg_creator_events"], "creator_id", sc, "creator_id"),
        ],
        "stg_listening_events": [
            relationships_row("stg_listening_events", m["stg_listening_events"], "episode_id", se, "episode_id"),
        ],
        "stg_revenue_events": [
            relationships_row("stg_revenue_events", m["stg_revenue_events"], "episode_id", se, "episode_id"),
        ],
        "dim_creator": [
            not_null_row("dim_creator", m["dim_creator"], "creator_id"),
            unique_row("dim_creator", m["dim_creator"], "creator_id"),
        ],
        "dim_podcast": [
            not_null_row("dim_podcast", m["dim_podcast"], "podcast_id"),
            unique_row("dim_podcast", m["dim_podcast"], "podcast_id"),
            relationships_row("dim_podcast", m["dim_podcast"], "creator_id", m["dim_creator"], "creator_id"),
        ],
        "fct_creator_daily": [
            not_null_row("fct_creator_daily", m["fct_creator_daily"], "ds"),
            relationships_row("fct_creator_daily", m["fct_creator_daily"], "creator_id", m["dim_creator"], "creator_id"),
        ],
        "fct_creator_funnel": [
            relationships_row("fct_creator_funnel", m["fct_creator_funnel"], "creator_id", m["dim_creator"], "creator_id"),
            monotonic_row(m["fct_creator_funnel"]),
        ],
        "metric_daily_kpis": [
            not_null_row("metric_daily_kpis", m["metric_daily_kpis"], "ds"),
            unique_row("metric_daily_kpis", m["metric_daily_kpis"], "ds"),
        ],
    }


# Models each published model is built from, directly or not.
UPSTREAM: dict[str, tuple[str, ...]] = {
    "dim_creator": ("stg_creators",),
    "dim_podcast": ("stg_podcasts",),
    "fct_creator_daily": ("stg_listening_events", "stg_revenue_events", "stg_episodes"),
    "fct_creator_funnel": ("stg_creator_events", "dim_creator", "stg_creators"),
    "metric_daily_kpis": (
        "fct_creator_daily", "fct_creator_funnel", "stg_listening_events", "stg_revenue_events",
        "stg_episodes", "stg_creator_events", "dim_creator", "stg_creators",
    ),
}


def models(stg: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All warehouse models as lazy DataFrames, built from the staged tables."""
    m = dict(stg)
    m["dim_creator"] = S.dim_creator(stg["stg_creators"])
    m["dim_podcast"] = S.dim_podcast(stg["stg_podcasts"])
    m["fct_creator_daily"] = K.fct_creator_daily(
        stg["stg_listening_events"], stg["stg_revenue_events"], stg["stg_episodes"]
    )
    m["fct_creator_funnel"] = FN.fct_creator_funnel(
        FN.funnel_stage_flags(stg["stg_creator_events"]), m["dim_creator"]
    )
    m["metric_daily_kpis"] = K.metric_daily_kpis(m["fct_creator_daily"], m["fct_creator_funnel"])
    return m


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quality_report(stg: dict[str, DataFrame]) -> DataFrame:
    """All 25 checks as one table: model, column_name, check_name, failures, passed."""
    return union_all([row for rows in checks_by_model(models(stg)).values() for row in rows])


def build_warehouse(spark: SparkSession, raw_dir: str, warehouse_dir: str, fmt: str = "parquet") -> DataFrame:
    """Rebuild staging views, dimensions, facts and KPIs, then run the 25 checks.

    Staging is published as temporary views (stg_*). Each downstream model is
    written to `<warehouse_dir>/<model>` only when every check of the models
    it depends on passed; a `build_status` table records which models were
    written. A model that is not published is still checkpointed once, since
    its checks and later models read it. Returns the 25-row check report.
    """
    seed = read_table(spark, raw_dir, "categories", fmt)
    write_table(seed, f"{warehouse_dir}/seed_categories").createOrReplaceTempView("seed_categories")
    stg = staged(spark, raw_dir, fmt)
    for name, df in stg.items():
        df.createOrReplaceTempView(name)
    current = models(stg)
    done: set[str] = set()
    results: dict[str, list] = {}
    status = []
    for wave in WAVES:
        for model in wave:
            if model in stg:
                continue
            ok = all(r["passed"] for up in UPSTREAM[model] for r in results[up])
            if ok:
                target = f"{warehouse_dir}/{model}"
                if model == "fct_creator_daily":
                    current[model] = K.publish_creator_daily(current[model], target)
                else:
                    current[model] = write_table(current[model], target)
                current[model].createOrReplaceTempView(model)
            else:
                # Not published, but its checks and later models still read it: store it once.
                current[model] = reusable(current[model])
            done.add(model)
            _refresh(current, done)
            status.append((model, ok))
        # All checks of one wave run as one job.
        checks = checks_by_model(current)
        rows = union_all([row for model in wave for row in checks[model]]).collect()
        for model in wave:
            results[model] = [r for r in rows if r["model"] == model]
    spark.createDataFrame(status, "model string, published boolean").coalesce(1).write.mode("overwrite").parquet(
        f"{warehouse_dir}/build_status"
    )
    ordered = [tuple(r) for rows in checks_by_model(current) for r in results[rows]]
    return spark.createDataFrame(
        ordered, "model string, column_name string, check_name string, failures bigint, passed boolean"
    )


# Models built and checked together: each wave depends only on earlier waves.
WAVES = (
    ("stg_creators", "stg_podcasts", "stg_episodes", "stg_creator_events", "stg_listening_events", "stg_revenue_events"),
    ("dim_creator", "dim_podcast", "fct_creator_daily"),
    ("fct_creator_funnel",),
    ("metric_daily_kpis",),
)


def _refresh(current: dict[str, DataFrame], done: set[str]) -> None:
    """Rebuild models not yet stored from the stored versions of their inputs."""
    if "fct_creator_funnel" not in done:
        current["fct_creator_funnel"] = FN.fct_creator_funnel(
            FN.funnel_stage_flags(current["stg_creator_events"]), current["dim_creator"]
        )
    if "metric_daily_kpis" not in done:
        current["metric_daily_kpis"] = K.metric_daily_kpis(current["fct_creator_daily"], current["fct_creator_funnel"])
