"""Predict event types from narratives to impute missing labels and detect likely mislabels."""

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.sql import literal
from stormledger.functions.text import is_blank
from stormledger.models.features import with_features
from stormledger.operators.columns import derive_columns
from stormledger.operators.joins import Lookup

_NUM_FEATURES = 2**14
_SMOOTHING = 0.01


class EventTypeModel:
    """Naive Bayes on narrative tokens, trained in one pass on the years before ``held_out_year``.

    Only types listed in ``event_types`` are used as labels, which excludes misspellings and
    bounds the number of classes.
    """

    def __init__(
        self, raw: DataFrame, event_types: DataFrame, held_out_year: int | None
    ):
        narratives_df = raw.filter(f"NOT {is_blank('event_narrative')}")
        self._held_out = narratives_df.filter(
            F.col("source_year") == F.lit(held_out_year)
        )
        self._listed = Lookup.of_stored(event_types.select("event_type"))
        train_df = self._labelled(
            narratives_df.filter(F.col("source_year") < F.lit(held_out_year))
        )

        label_counts = dict(train_df.groupBy("event_type").count().collect())
        self.labels = sorted(
            label_counts, key=lambda label: (-label_counts[label], label)
        )
        self.training_rows = sum(label_counts.values())
        self._label_list = f"array({', '.join(map(literal, self.labels))})"
        self._classifier = None
        if self.labels:
            label = f"array_position({self._label_list}, event_type) - 1"
            features_df = with_features(
                derive_columns(train_df, {"label": label}), _NUM_FEATURES
            )
            estimator = NaiveBayes(
                smoothing=_SMOOTHING, probabilityCol="", rawPredictionCol=""
            )
            self._classifier = estimator.fit(features_df)

    def predictions(self) -> DataFrame:
        """Return ``predicted_type`` for each held-out event with a narrative, labelled or not."""
        if self._classifier is None:
            scored_df = self._held_out
            type_expr = "string(NULL)"
        else:
            scored_df = self._classifier.transform(
                with_features(self._held_out, _NUM_FEATURES)
            )
            type_expr = f"{self._label_list}[int(prediction)]"
        return scored_df.selectExpr(
            "event_id", "event_type", f"{type_expr} AS predicted_type"
        )

    def scores(self, predictions: DataFrame) -> DataFrame:
        """Return the held-out accuracy of the model and of the training majority-class baseline."""
        majority_label = literal(self.labels[0]) if self.labels else "NULL"
        return self._labelled(predictions).selectExpr(
            f"{self.training_rows}L AS training_rows",
            "count(*) AS held_out_rows",
            "avg(int(event_type = predicted_type)) AS model_accuracy",
            f"avg(int(event_type = {majority_label})) AS baseline_accuracy",
        )

    def _labelled(self, events: DataFrame) -> DataFrame:
        return self._listed.join_to(events, ["event_type"], "left_semi")
