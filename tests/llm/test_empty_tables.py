"""Every job on training data gives an empty result for empty tables."""

from __future__ import annotations

import pytest

from faultline.llm import (
    decontamination,
    embedding_join,
    language_model,
    licenses,
    ngram_join,
    packing,
    quality,
    ranked_search,
    secrets,
    sharding,
    url_filter,
    warc,
)

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id string, text string",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<double>, label int",
    "pages": "page_id long, url string, html string",
}
JOBS = [
    decontamination.benchmark_contamination, embedding_join.embedding_groups, language_model.document_scores, licenses.document_licenses,
    ngram_join.document_groups, packing.packed_documents, quality.document_quality, ranked_search.benchmark_search,
    secrets.document_secrets, sharding.document_shards, url_filter.crawl_verdicts, warc.archived_pages,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name, columns in TABLES.items():
        spark.createDataFrame([], columns).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, folder, job):
    assert job(spark, folder).collect() == []
