"""Feature extraction shared by the models."""

from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_features(events: DataFrame, num_features: int, *token_exprs: str) -> DataFrame:
    """Add ``features``, a hashed binary bag-of-words vector of the full event narrative.

    ``token_exprs`` are SQL expressions for additional tokens. Feature hashing needs no vocabulary,
    so ``num_features`` fixes the model size regardless of the data.
    """
    tokenizer = RegexTokenizer(
        inputCol="_text", outputCol="_words", gaps=False, pattern=r"\p{L}+"
    )
    tokens_df = tokenizer.transform(
        events.withColumn("_text", F.expr("coalesce(event_narrative, '')"))
    )
    if token_exprs:
        tokens_df = tokens_df.withColumn(
            "_words", F.expr(f"concat(_words, array({', '.join(token_exprs)}))")
        )
    hashing_tf = HashingTF(
        inputCol="_words", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(tokens_df).drop("_text", "_words")
