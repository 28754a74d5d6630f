"""Test the pipeline stages end to end on injected test documents and edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from steelyard.workspace import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    by_id,
    doc,
    documents,
    prose,
)

CLEAN_DOCS = [
    doc(n, prose(n, 80, lang), lang, f"src{n % 7}")
    for n, lang in enumerate(["en", "de"] * 60)
]
EDGE_CASE_DOCS = [
    doc(None, prose(300)),
    doc(301, None),
    doc(302, ""),
    doc(303, prose(303), None, None),
]
EDGE_CASE_DOCS += [CLEAN_DOCS[0], doc(304, prose(304, 3000))]


def test_each_stage_applies_its_transformation(spark):
    # The password is made up for the test.
    injected = [
        doc(200, "нет такого языка " * 20, None),
        doc(201, CLEAN_DOCS[2][1] + " more"),
        doc(202, prose(202) + " password=madeup123 end"),
    ]
    docs = documents(spark, CLEAN_DOCS + EDGE_CASE_DOCS + injected)
    results = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, "unused"), name))
    assert all(result.dtypes == input_dtypes for result in results[:-1])
    assert collect_sorted_rows(
        results[-2].select(*CONFLICTING_COLUMN_NAMES).distinct()
    ) == [("x",) * len(CONFLICTING_COLUMN_NAMES)]

    language_filtered, deduplicated, redacted, mixed, packed = map(by_id, results)
    assert language_filtered.keys() == {*range(120), None, 303, 304, 201, 202}
    assert language_filtered[303]["lang"] == "en"
    assert deduplicated.keys() == language_filtered.keys() - {None, 201}
    assert results[1].count() == len(deduplicated)
    text = prose(202) + " [REDACTED] end"
    assert redacted == deduplicated | {
        202: deduplicated[202] | {"text": text, "n_chars": len(text)}
    }
    assert all(row == redacted[n] for n, row in mixed.items()) and len(mixed) > 80
    assert packed.keys() == mixed.keys()


@pytest.mark.parametrize(
    ("stage", "least_rows"),
    [(corpus_pipeline.redact_secrets, 12), (corpus_pipeline.mix_sources, 6)],
)
def test_intermediate_stages_handle_edge_case_rows_in_isolation(
    spark, stage, least_rows
):
    docs = documents(spark, EDGE_CASE_DOCS * 2)
    actual = collect_sorted_rows(stage(spark, docs, "unused"))
    assert (
        set(actual) <= set(collect_sorted_rows(docs))
        and len(actual) == 2 * len(set(actual)) >= least_rows
    )


def test_empty_input(spark, tmp_path):
    pq.write_table(
        pa.Table.from_pylist([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "pieces")])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "pieces"))) == []
