"""Tests for the output of each corpus pipeline stage. All documents and PII are synthetic."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stormledger.llm.inputs import BPE_TOKENIZER_FILE, resolve_tokenizer_path
from stormledger.sources.inputs import input_path
from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    generate_text,
    table,
    get_preserved_columns,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOCUMENTS = {
    n: (generate_text(n, 60 + n, lang), lang)
    for n, lang in enumerate([*SYLLABLES] * 20)
}
LOW_QUALITY_DOCUMENTS = {
    100 + n: (generate_text(n).upper().replace(" ", "!! "), "aa") for n in range(12)
}
OTHERS = {
    200: ("Xqj wyf zzk.", None),
    201: CLEAN_DOCUMENTS[0],
    202: (CLEAN_DOCUMENTS[1][0] + " ung", "bb"),
    203: (f"{generate_text(203)} ann@example.com {generate_text(204)}", "aa"),
}
ROWS = [
    (n, text, lang, "site", len(text))
    for n, (text, lang) in (CLEAN_DOCUMENTS | LOW_QUALITY_DOCUMENTS | OTHERS).items()
]


def write_data_folder(spark, data_dir, rows) -> str:
    labels = [
        (n, int(n in CLEAN_DOCUMENTS))
        for n in CLEAN_DOCUMENTS | LOW_QUALITY_DOCUMENTS
        if n % 2
    ]
    table(spark, labels, "doc_id long, quality int").write.parquet(
        input_path(data_dir, "labels")
    )
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(input_path(data_dir, "documents"))
    return str(data_dir)


def test_packs_only_clean_deduplicated_and_masked_documents(spark, tmp_path):
    token_ids_by_doc = {}
    for piece in sorted(
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, ROWS)).collect()
    ):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BPE_TOKENIZER_FILE))
    expected = {doc_id: text for doc_id, (text, _) in CLEAN_DOCUMENTS.items()}
    expected[203] = f"{generate_text(203)} [EMAIL] {generate_text(204)}"
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality", {900: 0, 901: 0, 902: 0, 906: 1, 908: 3, None: 1}),
        ("language", {900: 0, 901: 0, 904: 0, 906: 1, 908: 3, None: 1}),
        ("near_duplicates", {900: 1, 901: 1, 902: 1, 906: 1, 908: 2, None: 2}),
        ("personal_data", {900: 1, 901: 1, 902: 1, 906: 1, 908: 3, None: 2}),
        ("packing", {900: 1, 901: 1}),
    ],
)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, tmp_path, name, expected
):
    documents_df = with_clashing_columns(
        table(spark, ROWS + EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA)
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents_df, write_data_folder(spark, tmp_path, [])
    )
    counts = Counter(row.doc_id for row in result_df.collect())
    assert {doc_id: counts[doc_id] for doc_id in expected} == expected
    if name != "packing":
        assert result_df.dtypes == documents_df.dtypes and get_preserved_columns(
            result_df
        ) == set(CLASHING_NAMES)


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).collect()
        == []
    )
