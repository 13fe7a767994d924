"""Tests for the built-in corpus queries and the pipeline, using sample tables and synthetic test cases."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetmuster.llm import queries, queries_sql
from fleetmuster.llm.packing import assemble_sequences
from fleetmuster.llm.secret_scan import find_secrets
from fleetmuster.llm.tables import read_repartitioned_documents
from fleetmuster.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_ids_and_texts,
    sort_rows,
    generate_toxic_prose,
    generate_prose,
)


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def sql(folder):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "labels"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return lambda statement: connection.sql(statement).fetchall()


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, folder, sql, query):
    expected = sql(getattr(queries_sql, query.__name__.upper()))
    assert sorted(map(tuple, query(spark, folder).collect())) == sorted(expected)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_are_accurate_on_held_out_labels(spark, folder, sql, query, label):
    rows = query(spark, folder).collect()
    true_labels = dict(sql(f"SELECT doc_id, {label} FROM labels"))
    assert sorted((row.doc_id,) for row in rows) == sql(
        "SELECT doc_id FROM documents ORDER BY 1"
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(is_correct) >= 0.93 * len(is_correct)


def test_context_tree_score_is_close_to_unigram_baseline_on_held_out_texts(
    spark, folder, sql
):
    rows = queries.language_model_scores(spark, folder).collect()
    assert [(len(rows),)] == sql("SELECT count(*) FROM documents")
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) == pytest.approx(
        sum(row.base_score for row in held_out), rel=0.15
    )


def test_secret_findings_reports_spans_hash_and_counts(spark, folder, sql):
    texts = dict(sql("SELECT doc_id, text FROM documents"))
    rows = queries.secret_findings(spark, folder).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        assert row.spans == ",".join(
            ":".join(map(str, finding)) for finding in find_secrets(texts[row.doc_id])
        )
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [
            row.spans.count(k) for k in ("assign", "access", "hex")
        ]


@pytest.mark.parametrize(
    ("files", "task_bytes", "shuffled"),
    [(1, "128m", True), (3, "128m", False), (1, "1m", False)],
)
def test_repartitions_only_when_input_is_a_single_small_file(
    spark, tmp_path, files, task_bytes, shuffled
):
    create_documents_df(spark, EDGE_CASE_ROWS, files).write.parquet(
        f"{tmp_path}/documents.parquet", compression="none"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", task_bytes)
    docs_df = read_repartitioned_documents(session, str(tmp_path))
    assert (
        "Exchange" in docs_df._jdf.queryExecution().executedPlan().toString()
    ) == shuffled
    assert collect_ids_and_texts(docs_df) == sort_rows(EDGE_CASE_ROWS)


def write_corpus(spark, folder, rows, toxic_ids):
    create_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id, _ in rows[:400]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, generate_prose("item", 30))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_removes_only_expected_documents(spark, scratch, tmp_path):
    toxic_ids = list(range(0, 500, 5))
    rows = [
        (n, generate_toxic_prose(n) if n in toxic_ids else generate_prose(n))
        for n in range(500)
    ]
    rows += [
        (600, generate_prose(1).replace(" ", "\t ")),
        (601, generate_prose(2) + " more"),
        (602, generate_prose(602) + generate_prose("item", 30)),
    ]
    docs_df = write_corpus(spark, tmp_path, rows + EDGE_CASE_ROWS, toxic_ids)
    remaining_ids = [doc_id for doc_id, _ in rows + EDGE_CASE_ROWS]
    removed_ids = {
        "toxicity": toxic_ids,
        "exact_dedup": [600, 9002, 9007, None],
        "near_dedup": [601],
        "decontamination": [602],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = scratch.keep(stage(spark, docs_df, str(tmp_path)))
        for doc_id in removed_ids[name]:
            remaining_ids.remove(doc_id)
        assert filtered_df.dtypes == docs_df.dtypes and sort_rows(
            row.doc_id for row in filtered_df.collect()
        ) == sort_rows(remaining_ids)
        docs_df = filtered_df
    first_pieces = (
        corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
        .filter("piece = 0")
        .collect()
    )
    assert sort_rows(row.doc_id for row in first_pieces) == sort_rows(remaining_ids)


def test_sequence_packing_preserves_all_tokens(spark, tmp_path):
    rows = [(1, generate_prose(1, 3000)), (2, generate_prose(2)), (3, "")]
    packed_df = corpus_pipeline.pack_sequences(
        spark, create_documents_df(spark, rows), str(tmp_path)
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = {doc_id: [] for doc_id, _ in rows}
    for piece in packed_df.orderBy("start").collect():
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        tokens_by_doc[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in rows
    }


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
