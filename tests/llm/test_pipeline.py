"""End-to-end pipeline tests on a small corpus with one injected test case per stage."""

import pytest

import corpus_pipeline
from terrafold.llm.__main__ import main
from terrafold.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS
from tests.llm.support import (
    documents,
    ids,
    make_documents,
    make_edge_case_rows,
    generate_text,
    get_sample_folder,
    read_sample_rows,
    table,
)

BENCHMARK_ITEM = generate_text(500, 25, "br")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    table(spark, SCHEMAS["benchmark"], [(1, BENCHMARK_ITEM), (2, None)]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return path


def test_each_stage_drops_its_bad_row_and_keeps_clean_documents(spark, folder):
    clean_rows = [
        (
            n,
            generate_text(n, 2000, ("ka", "el")[n % 2]),
            ("ka", "el")[n % 2],
            "abc"[n % 3],
        )
        for n in range(12)
    ]
    bad_rows = [
        (20, "12345 !!!", "ka", "a"),
        (21, clean_rows[0][1].replace(" ", "\n "), "ka", "b"),
        (22, clean_rows[2][1].upper(), "ka", None),
        (23, f"{generate_text(23, 300)} {BENCHMARK_ITEM}", None, "c"),
    ]
    documents(spark, clean_rows + bad_rows).write.parquet(f"{folder}/documents.parquet")
    mixed_df = corpus_pipeline.run(spark, folder, f"{folder}/out")

    remaining_ids = ids(clean_rows + bad_rows)
    for (name, _), (dropped_id, *_) in zip(corpus_pipeline.STAGES, bad_rows):
        remaining_ids.remove(dropped_id)
        output_df = spark.read.parquet(f"{folder}/out/{name}")
        assert (tuple(output_df.columns), ids(output_df.collect())) == (
            DOCUMENT_COLUMNS,
            remaining_ids,
        )
    assert dict(mixed_df.groupBy("source").sum("words").collect()) == {
        "a": 15_000,
        "b": 6000,
        "c": 3000,
    }


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [4, 4, 5, 5, 6, 7, None]),
        ("exact_dedup", [1, 3, 4, 5, 5, 6, 7, None]),
        ("simhash_near_dedup", [1, 4, 5, 5, 6, 7, None]),
        ("benchmark_decontamination", [1, 2, 3, 4, 4, 5, 5, 6, 7, None]),
        ("source_mixing", [4, 4, 5, 5, 6, 7, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, documents(spark, make_edge_case_rows()), folder)
    assert (tuple(result.drop("epoch", "words").columns), ids(result.collect())) == (
        DOCUMENT_COLUMNS,
        kept,
    )
    assert stage(spark, make_documents(spark, []), folder).collect() == []


def test_cli_runs_single_job(spark, tmp_path):
    main(
        [
            "secret_spans",
            "--input",
            get_sample_folder(),
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(
        read_sample_rows("documents")
    )
