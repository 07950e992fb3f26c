"""Test the corpus pipeline end to end on synthetic data that exercises each stage."""

import pytest

import corpus_pipeline
from semestra.sources.tables import create_small_df
from tests.llm.samples import (
    make_document,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)


def write_corpus_folder(spark, corpus_dir, rows, labels, benchmark_items):
    tables = {
        "documents": with_conflicting_columns(make_documents_df(spark, rows)),
        "labels": create_small_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_small_df(
            spark, benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_applies_every_stage(spark, dice, tmp_path, is_empty):
    benchmark_text = generate_text(dice, 30)
    clean = [make_document(doc_id, generate_text(dice, 100)) for doc_id in range(80)]
    low_quality = [
        make_document(doc_id, f"{generate_text(dice, 1)}### " * 50)
        for doc_id in range(80, 110)
    ]
    special_cases = [
        clean[0],
        make_document(200, clean[1][1].replace(" ", "\n", 1)),
        make_document(
            201, f"{generate_text(dice, 50)} {benchmark_text} {generate_text(dice, 20)}"
        ),
        # The address is made up for the test.
        make_document(202, f"{generate_text(dice, 100)} ann@example.org"),
        make_document(203, None, None, None),
        make_document(None, generate_text(dice, 100), None, None),
    ]
    rows = [] if is_empty else clean + low_quality + special_cases
    labels = [(doc_id, int(doc_id < 80)) for doc_id in range(0, 110, 2)]
    result_df = corpus_pipeline.run(
        spark, write_corpus_folder(spark, tmp_path, rows, labels, [(0, benchmark_text)])
    )
    actual = result_df.orderBy("doc_id").collect()
    assert [row.doc_id for row in actual] == (
        [] if is_empty else [None, *range(80), 202]
    )
    assert all(row.n_tokens == len(row.ids) > 0 for row in actual)
    assert all(row.decoded.endswith("[</w> email</w> ]</w>") for row in actual[-1:])
