"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All
stages except the last preserve their input columns.

Those results are evaluated lazily, so calling a stage directly leaves the settings from
``get_text_batch_config`` applied to the session. ``run`` restores the original session config.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.llm.batches import get_text_batch_config
from stormledger.llm.frames import stored
from stormledger.llm.inputs import (
    BPE_TOKENIZER_FILE,
    END_OF_DOCUMENT_ID,
    read_table,
    resolve_tokenizer_path,
)
from stormledger.llm.language import identify_languages, train_dictionaries
from stormledger.llm.minhash import SimilarityConfig
from stormledger.llm.near_duplicates import drop_near_duplicates
from stormledger.llm.packing import pack_documents
from stormledger.llm.pii import mask_pii
from stormledger.llm.quality import fit_and_score_quality
from stormledger.session import settings


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including null or wordless text.

    The classifier is trained on the ``labels`` table. If these documents have no labels or only
    one label class, every document with at least one word is kept.
    """
    _configure_text_batch_size(spark)
    renamed_df = _rename_passthrough_columns(docs)
    scored_df = fit_and_score_quality(renamed_df, read_table(spark, sf_dir, "labels"))
    return (
        scored_df.filter("quality_kept").select(renamed_df.columns).toDF(*docs.columns)
    )


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with no letters or an ambiguous language prediction.

    Language dictionaries are trained on the ``lang`` column, which is not modified. If no document
    has a language label, detection is skipped and every document containing a letter is kept.
    """
    _configure_text_batch_size(spark)
    dictionaries = train_dictionaries(docs)
    if not dictionaries:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    renamed_df = _rename_passthrough_columns(docs)
    scored_df = identify_languages(renamed_df, dictionaries)
    return (
        scored_df.filter("lang_accepted").select(renamed_df.columns).toDF(*docs.columns)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping each cluster's lowest ID.

    Identical rows also count as duplicates. Null and wordless texts never match and are kept.
    """
    _configure_text_batch_size(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mask_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    _configure_text_batch_size(spark)
    return mask_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning chunks with their IDs and positions.

    Null or empty text is encoded as a single end-of-document token.
    """
    chunks_df = pack_documents(
        docs, resolve_tokenizer_path(BPE_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("language", keep_clear_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. An empty table produces no chunks.

    Each stage's output is written to shared storage and read back, so losing an executor never
    triggers recomputation of an earlier stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    with settings(spark, get_text_batch_config(spark)):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _configure_text_batch_size(spark: SparkSession) -> None:
    for key, value in get_text_batch_config(spark).items():
        spark.conf.set(key, value)


def _rename_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns by position so that classifier output cannot overwrite them."""
    input_columns = ("doc_id", "text", "lang", "source")
    return docs.toDF(
        *(
            name if name in input_columns else f"_{i}"
            for i, name in enumerate(docs.columns)
        )
    )
