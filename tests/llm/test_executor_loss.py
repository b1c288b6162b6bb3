"""Test that every corpus query and the pipeline recover from repeated loss of shuffle output."""

from __future__ import annotations

import pyarrow.parquet as pq

import corpus_pipeline
from tastemesh.llm import queries
from tests.executor_loss import assert_recovers_from_executor_loss
from tests.llm.support import (
    DOCUMENTS,
    EMBEDDINGS,
    PAGES,
    QUERY_NAMES,
    make_edge_case_embeddings,
    table,
    make_dirty_documents,
)


def audit_of_the_original(spark, data_dir: str):
    docs = queries.read_documents(spark, data_dir)
    return queries.audit_copy(docs, docs)


def test_results_are_unchanged_after_executor_loss(spark, tmp_path, record_property):
    docs = make_dirty_documents()
    tables = {
        "documents": table(DOCUMENTS, docs),
        "pages": table(PAGES, [(row[0], None, row[1]) for row in docs]),
    }
    tables["embeddings"] = table(EMBEDDINGS, make_edge_case_embeddings())
    for name, arrow_table in tables.items():
        pq.write_to_dataset(
            arrow_table,
            tmp_path / f"{name}.parquet",
            max_rows_per_file=16,
            row_group_size=16,
        )
    jobs = [corpus_pipeline.run, *(getattr(queries, name) for name in QUERY_NAMES)]
    jobs += [queries.embedding_clusters, queries.packed_pieces, audit_of_the_original]
    n_losses = assert_recovers_from_executor_loss(spark, jobs, str(tmp_path))
    record_property("losses", n_losses)
    assert n_losses > 0
