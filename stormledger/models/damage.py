"""Impute unreported property damage instead of treating it as zero."""

import math

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.damage import reported_usd
from stormledger.functions.numbers import to_double
from stormledger.models.features import with_features
from stormledger.operators.columns import derive_columns, filter_without_pushdown

# Small enough for the normal equation solver, which needs only one pass over the data.
_NUM_FEATURES = 1024
_RIDGE = 0.1
_MAX_LOG_USD = math.log(1e16)

# Categorical features used alongside the narrative. Magnitudes are bucketed in steps of about 20%.
_FEATURE_EXPRESSIONS = (
    "concat_ws('=', 'type', event_type)",
    "concat_ws('=', 'state', state)",
    "concat_ws('=', 'source', source)",
    "concat_ws('=', 'scale', tor_f_scale, category)",
    "concat_ws('=', 'cause', flood_cause)",
    f"concat_ws('=', 'size', event_type, round(4 * log2({to_double('magnitude')})))",
    "concat_ws('=', 'harm', injuries_direct <> '0', deaths_direct <> '0')",
)


class DamageModel:
    """Ridge regression on ln(1 + USD), trained on the years before ``held_out_year``.

    Damage spans nine orders of magnitude, so the model estimates the typical amount for similar
    events rather than the mean. IDs and damage tokens are never used as features.
    """

    def __init__(self, raw: DataFrame, held_out_year: int | None):
        self._events = derive_columns(
            raw, {"_stated": reported_usd("damage_property")}
        ).selectExpr("*", "IF(_stated >= 0, _stated, NULL) AS reported_usd")
        self._is_held_out = F.col("source_year") == F.lit(held_out_year)
        prior_years_df = self._events.filter(
            F.col("source_year") < F.lit(held_out_year)
        )
        train_df = filter_without_pushdown(
            prior_years_df.withColumn("label", F.log1p("reported_usd")),
            "label IS NOT NULL",
        )
        self.training_rows, self.baseline, has_label_variance = train_df.selectExpr(
            "count(*)", "coalesce(avg(label), 0)", "min(label) < max(label)"
        ).first()
        self._regression = None
        if has_label_variance:
            features_df = with_features(train_df, _NUM_FEATURES, *_FEATURE_EXPRESSIONS)
            self._regression = GeneralizedLinearRegression(regParam=_RIDGE).fit(
                features_df
            )

    def estimates(self) -> DataFrame:
        """Return ``estimated_usd`` for events with no reported amount or in the held-out year."""
        events = self._events.withColumn("_is_held_out", self._is_held_out)
        inference_df = filter_without_pushdown(
            events, "_is_held_out OR reported_usd IS NULL"
        )
        if self._regression is None:
            scored_df = inference_df.withColumn("prediction", F.lit(self.baseline))
        else:
            scored_df = self._regression.transform(
                with_features(inference_df, _NUM_FEATURES, *_FEATURE_EXPRESSIONS)
            )
        usd_expr = f"round(expm1(least(greatest(prediction, 0), {_MAX_LOG_USD}D)), 2)"
        return scored_df.selectExpr(
            "event_id", "source_year", "reported_usd", f"{usd_expr} AS estimated_usd"
        )

    def scores(self, estimates: DataFrame) -> DataFrame:
        """Return the held-out RMSE of ln(1 + USD) for the model and a training-mean baseline."""

        def rmse_expr(prediction: str) -> str:
            return f"sqrt(avg(pow(log1p(reported_usd) - {prediction}, 2)))"

        return estimates.filter(self._is_held_out).selectExpr(
            f"{self.training_rows}L AS training_rows",
            "count(reported_usd) AS held_out_rows",
            f"{rmse_expr('log1p(estimated_usd)')} AS model_rmse",
            f"{rmse_expr(f'{self.baseline}D')} AS baseline_rmse",
        )
