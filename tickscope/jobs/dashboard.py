"""Refresh the dashboard's report tables."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickscope.operators.alerts import anomaly_feed, latest_alert
from tickscope.operators.reports import kpis, top_symbols
from tickscope.operators.scored import DEFAULT_WINDOW, filter_reportable
from tickscope.operators.watchlists import (
    resolve_symbols,
    default_watchlist,
    price_trends,
    watchlist_changes,
)
from tickscope.session import run_concurrently
from tickscope.sources.output_folder import load_recent_output
from tickscope.sources.scratch import scratch_scope


def refresh_dashboard(
    spark: SparkSession,
    folder: str,
    report_folder: str,
    *,
    as_of: datetime | None = None,
    minutes: int = DEFAULT_WINDOW,
    watchlists: DataFrame | None = None,
) -> DataFrame:
    """Load the scorer's latest files once, overwrite all reports and return the headline KPIs.

    Each report is a Parquet table in `report_folder`. `as_of` defaults to the current time.
    `minutes` is the reporting window, and the default for watchlists that do not specify one.
    """
    as_of = as_of or datetime.now(UTC)
    with scratch_scope(spark):
        scored = filter_reportable(load_recent_output(spark, folder, as_of))
        viewer_settings = default_watchlist(spark) if watchlists is None else watchlists
        selected_symbols = resolve_symbols(scored, viewer_settings, minutes)
        reports = {
            "headline": kpis(scored, [minutes]).drop("window_minutes"),
            "alert": latest_alert(scored, as_of),
            "watchlist_changes": watchlist_changes(selected_symbols),
            "price_trends": price_trends(scored, selected_symbols),
            "top_symbols": top_symbols(scored, minutes),
            "anomaly_feed": anomaly_feed(scored),
        }

        def write_report(name: str) -> None:
            reports[name].write.mode("overwrite").parquet(f"{report_folder}/{name}")

        run_concurrently(spark, [partial(write_report, name) for name in reports])
    return spark.read.parquet(f"{report_folder}/headline")
