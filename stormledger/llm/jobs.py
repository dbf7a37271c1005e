"""Built-in jobs for the ``documents``, ``labels`` and ``embeddings`` tables in a data directory.

Each job applies one operator to a full table and returns row-level results. Large outputs are
replaced with digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.llm.inputs import (
    BPE_TOKENIZER_FILE,
    END_OF_DOCUMENT_ID,
    SENTENCEPIECE_MODEL_FILE,
    read_table,
    resolve_tokenizer_path,
)
from stormledger.llm.language import identify_languages, train_dictionaries
from stormledger.llm.minhash import SimilarityConfig
from stormledger.llm.near_duplicates import find_near_duplicate_groups
from stormledger.llm.packing import pack_documents
from stormledger.llm.pieces import encode_pieces
from stormledger.llm.pii import detect_pii
from stormledger.llm.pii_rules import RULES
from stormledger.llm.quality import fit_and_score_quality
from stormledger.llm.search import quantize, top_inner_products
from stormledger.llm.sharding import assign_shards


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based PII, plus all spans as a string."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    rule_spans = F.filter("pii_spans", lambda span: span.by_rule)

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span.kind == kind)).cast("long")

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in RULES),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's filter decision, quality probability, evidence and prior."""
    documents_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    select_exprs = (
        f"quality_{name} AS {name}" for name in ("kept", "score", "evidence", "prior")
    )
    return fit_and_score_quality(documents_df, labels_df).selectExpr(
        "doc_id", *select_exprs
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    documents_df = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(BPE_TOKENIZER_FILE, tokenizer_dir)
    pieces_df = pack_documents(documents_df, tokenizer_path, END_OF_DOCUMENT_ID)
    return pieces_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes a 20% holdout and rows with null IDs."""
    documents_df = read_table(spark, data_dir, "documents")
    is_holdout = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)
    )
    dictionaries = train_dictionaries(documents_df.filter(~is_holdout))
    return identify_languages(documents_df, dictionaries).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "lang_pred",
        F.col("lang_margin").alias("score"),
        F.col("lang_accepted").alias("kept"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 85% three-word shingle similarity."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"), config)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches by inner product for each vector whose ID is divisible by 50."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_inner_products(vectors_df, is_query=F.col("vec_id") % 50 == 0, k=5)


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its IDs and decoded text."""
    documents_df = read_table(spark, data_dir, "documents")
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    return encode_pieces(documents_df, model_path, with_decoded=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, keeping exact duplicates adjacent."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    documents_df = read_table(spark, data_dir, "documents")
    return assign_shards(
        documents_df, key=F.xxhash64(text), size=size, shards=16
    ).select(
        "doc_id",
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
