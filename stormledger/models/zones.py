"""Cluster counties and zones by their distribution of event categories."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.sql import literal
from stormledger.operators.dimensions import enrich_event_type
from stormledger.operators.joins import Lookup
from stormledger.parallel import run_in_parallel
from stormledger.vocabulary import OTHER_CATEGORY
from stormledger.workspace import materialize


@dataclass(frozen=True)
class ZoneClusters:
    """``zones`` has a row per zone; ``centers`` has one per cluster and event category."""

    zones: DataFrame
    centers: DataFrame


def cluster_zones(
    gold: DataFrame, event_types: DataFrame, num_clusters: int = 6, num_runs: int = 3
) -> ZoneClusters:
    """Cluster zones with k-means on their share of events in each category.

    k-means can converge to a poor local optimum, so the lowest-cost result of ``num_runs`` seeded
    runs is used.
    """
    category_rows = event_types.select("event_category").distinct().collect()
    categories = [
        literal(c) for c in sorted({OTHER_CATEGORY, *(c for (c,) in category_rows)})
    ]
    shares_sql = ", ".join(
        f"coalesce(avg(int(event_category = {c})), 0)" for c in categories
    )
    events = gold.filter("cz_name IS NOT NULL").select("state", "cz_name", "event_type")
    profiles = materialize(
        enrich_event_type(events, event_types)
        .groupBy("state", "cz_name")
        .agg(
            F.expr("count(*) AS event_count"), F.expr(f"array({shares_sql}) AS profile")
        )
        .sortWithinPartitions("state", "cz_name")
    )
    clustered_df = _assign_clusters(profiles, num_clusters, num_runs)

    means_sql = ", ".join(f"avg(profile[{index}])" for index in range(len(categories)))
    centers = Lookup.of(
        clustered_df.groupBy("cluster_id").agg(
            F.expr("count(*) AS zone_count"), F.expr(f"array({means_sql}) AS center")
        )
    )
    distance_expr = " + ".join(
        f"pow(profile[{i}] - center[{i}], 2)" for i in range(len(categories))
    )
    category_shares_expr = f"arrays_zip(array({', '.join(categories)}), center)"
    return ZoneClusters(
        zones=centers.join_to(clustered_df, ["cluster_id"], "inner").selectExpr(
            "state",
            "cz_name",
            "event_count",
            "cluster_id",
            f"{distance_expr} AS squared_distance",
        ),
        centers=centers.rows.selectExpr(
            "cluster_id",
            "zone_count",
            f"inline({category_shares_expr}) AS (event_category, share)",
        ),
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, num_runs: int
) -> DataFrame:
    """Add ``cluster_id``, capping the cluster count at the number of distinct profiles."""
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    params = {"featuresCol": "profile", "predictionCol": "cluster_id", "maxIter": 50}
    fit_tasks = (
        partial(KMeans(k=num_clusters, seed=seed, **params).fit, profiles)
        for seed in range(num_runs)
    )
    models = run_in_parallel(profiles.sparkSession, *fit_tasks)
    return min(models, key=lambda model: model.summary.trainingCost).transform(profiles)
