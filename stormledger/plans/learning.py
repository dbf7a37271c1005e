"""Model training jobs. Predictive models train on earlier years and hold out the latest year."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stormledger.models.damage import DamageModel
from stormledger.models.event_type import EventTypeModel
from stormledger.models.zones import cluster_zones
from stormledger.plans.events import gold_events, get_latest_source_year, raw_events
from stormledger.sources.inputs import read_input
from stormledger.sources.store import TableStore

_log = logging.getLogger(__name__)


def estimate_missing_damage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Impute unreported property damage instead of assuming zero.

    The holdout error is logged and published with the estimates as ``damage_model_scores``.
    """
    raw_df = raw_events(spark, data_dir)
    model = DamageModel(raw_df, get_latest_source_year(raw_df))
    with TableStore(spark, target).transaction() as txn:
        estimates_df = txn.replace("damage_estimates", model.estimates())
        scores_df = txn.replace("damage_model_scores", model.scores(estimates_df))
    _log_scores("damage model", scores_df)
    return estimates_df


def predict_event_type(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict the type of each event in the latest year from its narrative.

    The holdout accuracy is logged and published as ``event_type_model_scores``.
    """
    raw_df = raw_events(spark, data_dir)
    type_lookup_df = read_input(spark, data_dir, "event_type_lookup")
    model = EventTypeModel(raw_df, type_lookup_df, get_latest_source_year(raw_df))
    with TableStore(spark, target).transaction() as txn:
        predictions_df = txn.replace("event_type_predictions", model.predictions())
        scores_df = txn.replace("event_type_model_scores", model.scores(predictions_df))
    _log_scores("event type model", scores_df)
    return predictions_df


def cluster_zone_profiles(
    spark: SparkSession, data_dir: str, target: str | None = None, clusters: int = 6
) -> DataFrame:
    """Cluster counties and zones by their hazard distribution.

    Each cluster's center and size are published as ``zone_cluster_centers``.
    """
    type_lookup_df = read_input(spark, data_dir, "event_type_lookup")
    clustering = cluster_zones(gold_events(spark, data_dir), type_lookup_df, clusters)
    store = TableStore(spark, target)
    store.publish_all(
        {"zone_clusters": clustering.zones, "zone_cluster_centers": clustering.centers}
    )
    return store.read("zone_clusters")


def _log_scores(model: str, scores_df: DataFrame) -> None:
    if _log.isEnabledFor(logging.INFO):
        _log.info("%s: %s", model, scores_df.first().asDict())
