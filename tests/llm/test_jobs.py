"""End-to-end tests for the built-in jobs on the sample tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stormledger import cli
from stormledger.llm import jobs, jobs_sql
from stormledger.sources.inputs import input_path
from tests.llm.test_pii import find_reference_spans
from tests.support import assert_same_table


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    rows = pq.read_table(input_path(sample_dir, "documents")).to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATE_GROUPS),
        (jobs.nearest_vectors, jobs_sql.HIGHEST_INNER_PRODUCTS),
    ],
    ids=["near_duplicates", "nearest_vectors"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as conn:
        for table_name in ("documents", "embeddings"):
            conn.read_parquet(input_path(sample_dir, table_name)).create_view(
                table_name
            )
        assert_same_table(
            job(spark, sample_dir).toArrow(), conn.sql(sql).to_arrow_table()
        )


def test_pii_detection_matches_reference_and_ignores_plain_prose(
    spark, sample_dir, texts
):
    rows = jobs.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.n_card for row in rows)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans, counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(s[0] for s in spans)
        assert row[1:5] == tuple(
            counts[pii_type] for pii_type in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == sha256(",".join(serialized_spans).encode())
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or any(
            indicator in texts[row.doc_id] for indicator in [*"0123456789@", "AKIA"]
        )


def test_piece_digests_match_sentencepiece(spark, sample_dir, texts):
    processor = SentencePieceProcessor(
        model_file=jobs.resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)
    )
    encoded = processor.encode(list(texts.values()), add_bos=True, add_eos=True)
    assert sorted(
        map(tuple, jobs.piece_digests(spark, sample_dir).collect())
    ) == sorted(
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(processor.decode(ids).encode()),
        )
        for doc_id, ids in zip(texts, encoded)
    )


def test_packed_pieces_cover_every_token(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(
        jobs.resolve_tokenizer_path(jobs.BPE_TOKENIZER_FILE)
    )
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encoded)
    }
    pieces = sorted(jobs.packed_pieces(spark, sample_dir).collect())
    token_counts = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert token_counts.total() >= 0.99 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_document_shards_are_balanced_by_size(spark, sample_dir, texts):
    rows = jobs.document_shards(spark, sample_dir).collect()
    shard_sizes = Counter()
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    for row in rows:
        shard_sizes[row.shard] += row.size
    max_doc_size = max(row.size for row in rows)
    assert [shard_sizes[shard] for shard in range(16)] == pytest.approx(
        [shard_sizes.total() / 16] * 16, abs=max_doc_size
    )


def test_job_runs_from_cli(spark, sample_dir, texts, tmp_path):
    output_path = str(tmp_path / "digests")
    assert (
        cli.main(
            ["piece_digests", "--data-dir", sample_dir, "--output", output_path], [jobs]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == len(texts)
