"""Pack documents into training sequences with little padding and few splits.

Texts are tokenized once and stored. ``cutting_stock`` derives packing patterns from the length
histogram, documents are ranked by length, and each rank is mapped to a position in a pattern.
Only lengths and ranks are shuffled until the final join, which brings in the tokens.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.llm.batches import (
    ID_BYTES,
    ID_TYPE,
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    release_freed_memory,
    slices,
    get_text_batch_config,
)
from stormledger.llm.byte_pairs import build_word_encoder
from stormledger.llm.cutting_stock import Run, plan_runs
from stormledger.llm.frames import stored, with_rank
from stormledger.session import settings


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    max_padding: float = 0.04,
) -> DataFrame:
    """Pack documents into sequences using ``doc_id`` and ``text``; other columns are ignored.

    Each document is encoded with the ``tokenizers`` file and terminated with ``end_id`` (EOS). Each
    output row is a document segment: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens``, its binary ``ids``, and its ``sequence_id`` and ``offset``, both contiguous from
    0. The padding fraction is at most ``max_padding`` in every sequence but the last. Long
    documents are split at multiples of the sequence length. Chunks that fit no packing pattern are
    split at most once more; a higher ``max_padding`` means fewer splits.

    A null or empty text encodes to ``end_id`` alone. Duplicate rows and rows with null ids are
    packed normally, documents of equal length are ranked by id, and empty input returns no rows.
    """
    tokens = _tokenize(
        documents, Path(tokenizer_path).read_text("utf-8"), end_id, sequence_length
    )
    indexed_df = tokens.withColumn("item", F.monotonically_increasing_id())
    with settings(
        documents.sparkSession, get_text_batch_config(documents.sparkSession)
    ):
        # Use zstd: half the bytes of a token id are zero, which only entropy coding exploits.
        chunks = stored(indexed_df, "tokens", compression="zstd")
    ranked_df = with_rank(
        chunks.drop("ids", "doc_tokens"), "length", "doc_id", "start", "item"
    )
    histogram = dict(chunks.groupBy("length").count().collect())
    runs = _build_run_table(
        documents, plan_runs(histogram, sequence_length, max_padding)
    )

    # Safe to broadcast: the runs come from a histogram with at most ``sequence_length`` entries.
    positions = (
        ranked_df.join(F.broadcast(runs), "length")
        .filter("rank >= first_rank AND rank < first_rank + count")
        .selectExpr("item", "position + (rank - first_rank) * stride AS position")
    )
    capacity = f"{sequence_length} - position % {sequence_length}"
    return (
        chunks.join(positions, "item")
        .withColumn(
            "skipped",
            F.expr(f"explode(IF(length > {capacity}, array(0, {capacity}), array(0)))"),
        )
        .withColumn("position", F.expr("position + skipped"))
        .withColumn("length", F.expr(f"least(length - skipped, {capacity})"))
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "length",
            f"substring(ids, skipped * {ID_BYTES} + 1, length * {ID_BYTES}) AS ids",
            "doc_tokens",
            f"position DIV {sequence_length} AS sequence_id",
            f"position % {sequence_length} AS offset",
        )
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and segment ``lengths``."""
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    grouped_df = segments.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        )
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return grouped_df.select(
        "sequence_id",
        F.rpad(ids, sequence_length * ID_BYTES, padding).alias("ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _tokenize(
    documents: DataFrame, tokenizer_json: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``max_length`` tokens."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = build_word_encoder(tokenizer_json)
        for batch in batches:
            for row_slice in slices(pc.binary_length(batch["text"]).to_numpy()):
                release_freed_memory()
                ids, offsets = to_byte_buffer(
                    encoder.encode(batch["text"][row_slice], [], [end_id])
                )
                doc_tokens = np.diff(offsets) // ID_BYTES
                chunk_counts = -(-doc_tokens // max_length)
                doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
                starts = (
                    np.arange(len(doc_indices))
                    - lengths_to_offsets(chunk_counts)[doc_indices]
                ) * max_length
                lengths = np.minimum(doc_tokens[doc_indices] - starts, max_length)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_tokens[doc_indices],
                        "ids": from_byte_buffer(
                            ids, lengths_to_offsets(lengths * ID_BYTES), pa.binary()
                        ),
                    }
                )

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize,
        f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary",
    )


def _build_run_table(df: DataFrame, runs: list[Run]) -> DataFrame:
    """Build a DataFrame of runs in ``df``'s session, each with the ``first_rank`` of its chunks."""
    table = np.array(sorted(runs), np.int64).reshape(-1, len(Run._fields))
    columns = dict(zip(Run._fields, table.T))
    columns["first_rank"] = lengths_to_offsets(columns["count"])[:-1]
    return df.sparkSession.createDataFrame(pa.table(columns))
