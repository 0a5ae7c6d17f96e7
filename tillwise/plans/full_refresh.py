"""End-to-end refresh pipeline, from raw CSV files to dashboard KPIs."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwise.churn.forest import ChurnSettings
from tillwise.churn.scoring import train_and_score_churn
from tillwise.models.lasting_views import publish_staging_views
from tillwise.models.mart import build_revenue_models
from tillwise.plans.csv_exchange import load_csv_tables
from tillwise.plans.publishing import (
    kpis_from_stored_tables,
    refresh_dashboard_datasets,
    refresh_risk_datasets,
)
from tillwise.sources.batch_store import BatchStore
from tillwise.sources.shop import Shop, Source
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _run_pending_stages(
    checkpoint_store: BatchStore, request: str, stages: dict[str, Callable[[], object]]
) -> None:
    """Run the stages in order, skipping those completed by an interrupted run of the same request."""
    completed = (
        checkpoint_store.progress.get("finished", [])
        if checkpoint_store.progress.get("request") == request
        else []
    )
    if completed == list(stages):
        completed = []
    with checkpoint_store.batch(request=request, finished=completed):
        log.info("Stages finished earlier: %s", completed)
    for name, stage in stages.items():
        if name not in completed:
            completed = [*completed, name]
            with checkpoint_store.batch(finished=completed):
                log.info("Running the stage %s", name)
                stage()


def refresh_from_csv_to_kpis(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    settings: ChurnSettings = ChurnSettings(),
) -> DataFrame:
    """Load the CSV files, build the models, score churn, refresh the dashboard and return its KPIs.

    Each stage reads the output that upstream stages wrote under ``destination``. A failed stage stops the run,
    and the next run resumes from that stage. After a successful run, the next one starts from the beginning.
    """
    warehouse = Warehouse(spark, destination)
    root = warehouse.root.path
    churn_options = {"as_of": settings.as_of, "churn_days": settings.churn_days}
    stages = {
        "load": lambda: load_csv_tables(spark, source, root),
        "models": lambda: build_revenue_models(spark, root, root, **churn_options),
        "churn": lambda: train_and_score_churn(spark, root, root, settings=settings),
        "revenue_datasets": lambda: refresh_dashboard_datasets(
            spark, root, root, rebuild_mart=False
        ),
        "risk_datasets": lambda: refresh_risk_datasets(spark, root),
    }
    request = f"{'DataFrames' if isinstance(source, Shop) else source} with {settings}"
    _run_pending_stages(BatchStore(warehouse.root / "refresh"), request, stages)
    # Republish the views: a resumed run may have skipped that stage, and the earlier catalog may not have persisted.
    publish_staging_views(spark, root, root, **churn_options)
    return kpis_from_stored_tables(spark, root).drop("churned_customers")
