"""End-to-end tests of the five pipeline stages on a synthetic corpus with one test case per stage."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from newsloom.llm.plans import BYTE_TOKENIZER, CORPUS_TABLES
from newsloom.session import materialize
from tests.llm.corpora import documents, edited, generate_text
from tests.llm.test_toxicity import generate_toxic_text
from tests.support import create_arrow_table, records, collect_tuples

CLEAN_DOCS = {n: generate_text(n) for n in range(1, 100) if n % 4}
DIRTY_DOCS = {
    **{n: generate_toxic_text(n) for n in range(4, 108, 4)},
    200: f"{edited(CLEAN_DOCS[1], 0)}\n{generate_text(200)}",
    201: CLEAN_DOCS[2].upper(),
    202: f"{generate_text(202)} password = 'not-a-real-one'",
    203: None,
    204: CLEAN_DOCS[3],
}
EXPECTED_DOCS = CLEAN_DOCS | {
    200: generate_text(200),
    202: f"{generate_text(202)} [REDACTED]'",
    203: None,
}


def corpus(output_dir, texts: dict) -> str:
    tables = {
        "documents": [{"doc_id": n, "text": text} for n, text in texts.items()],
        "labels": [{"doc_id": n, "toxic": int(n % 4 == 0)} for n in texts if n < 100],
    }
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, CORPUS_TABLES[name]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    return corpus(tmp_path_factory.mktemp("corpus"), CLEAN_DOCS | DIRTY_DOCS)


def test_stages_clean_documents_and_preserve_schema(spark, data):
    docs_df = input_df = documents(
        spark,
        (CLEAN_DOCS | DIRTY_DOCS).items(),
        "score",
        "doc",
        "secrets",
        "fingerprint",
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data))
        assert docs_df.dtypes == input_df.dtypes
    rows = records(docs_df)
    assert {row["doc_id"]: row["text"] for row in rows} == EXPECTED_DOCS
    assert all(row["n_chars"] == len(row["text"]) for row in rows if row["text"])


def test_toxicity_stage_classifies_unlabelled_documents(spark, data):
    docs_df = documents(
        spark, [(1000, generate_toxic_text(1000)), (1001, generate_text(1001))]
    )
    assert collect_tuples(
        corpus_pipeline.remove_toxic_documents(spark, docs_df, data).select("doc_id")
    ) == [(1001,)]


def test_run_packs_retained_documents(spark, data):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    )
    lengths = collect_tuples(
        corpus_pipeline.run(spark, data).select("doc_id", "length")
    )
    assert sorted(lengths) == [
        (n, len(tokenizer.encode(text or "").ids) + 1)
        for n, text in sorted(EXPECTED_DOCS.items())
    ]


def test_run_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus(tmp_path, {})).isEmpty()
