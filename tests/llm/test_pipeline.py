"""Tests for the end-to-end pipeline, empty inputs, and the query plans of operators that must avoid Python UDFs."""

import pickle
import random
import re
import subprocess
import sys

import duckdb
import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql.pandas.types import from_arrow_schema

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    SCHEMAS,
    create_test_df,
    create_corpus,
    generate_edge_case_documents,
    collect_results,
)
from tests.support import assert_rows_equal, create_temp_dir, to_sorted_tuples
from tillstream.definitions import SQL_FILES, build_reference_sql
from tillstream.llm import corpus
from tillstream.llm.__main__ import REPORTS, main
from tillstream.llm.decontamination import decontamination
from tillstream.llm.line_dedup import line_dedup
from tillstream.llm.quality_rules import quality_rules
from tillstream.llm.source_mixing import source_mixing
from tillstream.llm.url_filter import url_filter
from tillstream.scratch import materialize

NATIVE_SPARK_MODULES = [
    decontamination,
    url_filter,
    line_dedup,
    quality_rules,
    source_mixing,
]


def line(rng, n_phrases=20):
    return " ".join(
        f"the item{rng.randrange(10**6)} has{rng.randrange(100)}"
        for _ in range(n_phrases)
    )


def test_pipeline_applies_every_stage(spark):
    rng = random.Random(0)
    footer = "\n".join(line(rng, 3) for _ in range(3))
    article = line(rng, 60)
    question = line(rng, 5)
    unique_line = line(rng)
    texts = {
        1: f"{line(rng)}\n{footer}",
        2: "too short",
        3: f"{unique_line}\n{footer}",
        4: article,
        5: f"{article} again",
        6: f"{line(rng)} {question}",
    }
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    output_rows = corpus_pipeline.run(
        spark, create_corpus(spark, documents=rows, benchmark=[(1, question)])
    ).collect()
    assert {row.doc_id: row.text for row in output_rows} == {
        1: texts[1],
        3: unique_line,
        4: article,
    }
    assert all(row.n_chars == len(row.text) for row in output_rows)
    expected_copies = {
        (row.doc_id, copy) for row in output_rows for copy in range(row.copies)
    }
    assert sorted((row.doc_id, row.copy) for row in output_rows) == sorted(
        expected_copies
    )


def test_pipeline_keeps_only_first_occurrence_of_shared_paragraph(spark):
    rng = random.Random(0)
    shared_line, *unique_lines = (line(rng, 17) for _ in range(4))
    texts = {
        1: f"{unique_lines[0]}\n{shared_line}",
        2: f"{shared_line}\n{unique_lines[1]}",
        3: f"{unique_lines[2]}\n{shared_line}",
        4: shared_line,
    }
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    output_rows = corpus_pipeline.run(
        spark, create_corpus(spark, documents=rows)
    ).collect()
    assert {row.doc_id: row.text for row in output_rows} == {
        1: texts[1],
        2: unique_lines[1],
        3: unique_lines[2],
    }
    assert all(row.n_chars == len(row.text) for row in output_rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_columns_on_edge_cases(spark, name, stage):
    rows = [*generate_edge_case_documents(), (1000, line(random.Random(0)))]
    output_df = stage(
        spark, create_test_df(spark, rows), create_corpus(spark, benchmark=[(1, "one")])
    )
    assert output_df.columns == [*SCHEMAS["documents"].names, *CONFLICTING_COLUMNS]
    actual = collect_results(output_df, "doc_id", "text")
    assert rows[-1] in actual and len(actual) < len(rows)


@pytest.mark.parametrize("query", [*REPORTS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, query):
    assert query(spark, create_corpus(spark)).collect() == []


@pytest.mark.parametrize("query", REPORTS)
def test_report_handles_all_null_row(spark, query):
    assert (
        len(
            query(spark, create_corpus(spark, **dict.fromkeys(SCHEMAS, [()]))).collect()
        )
        == 1
    )


@pytest.mark.parametrize(
    "query", [report for report in REPORTS if report.__name__ in SQL_FILES]
)
def test_report_matches_reference_sql(spark, sample_dir, query):
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    actual = query(spark, sample_dir)
    expected = connection.sql(build_reference_sql(query.__name__)).to_arrow_table()
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(actual, to_sorted_tuples(expected))


@pytest.mark.alone
def test_cli_writes_report(spark):
    output_path = f"{create_temp_dir(spark)}/report"
    main(
        [
            "quality_rules",
            "--corpus",
            create_corpus(spark, documents=[(1, "too short")]),
            "--output",
            output_path,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output_path).select("doc_id", "n_words", "kept"),
        [(1, 2, False)],
    )


@pytest.mark.alone
def test_tasks_deserialize_without_package_installed(spark, monkeypatch):
    original_dumps = CloudPickleSerializer.dumps
    pickled_tasks = []
    corpus_dir = create_corpus(spark)
    monkeypatch.setattr(
        CloudPickleSerializer,
        "dumps",
        lambda *args: pickled_tasks.append(original_dumps(*args)) or pickled_tasks[-1],
    )
    for query in set(REPORTS) - set(NATIVE_SPARK_MODULES):
        query(spark, corpus_dir)
    load_script = "import pickle, sys; sys.modules['tillstream'] = None; [*map(pickle.loads, pickle.load(sys.stdin.buffer))]"
    broadcast_stub = (
        "import pyspark.core.broadcast as broadcast; broadcast._from_id = id"
    )
    assert len(pickled_tasks) > 10
    subprocess.run(
        [sys.executable, "-c", f"{broadcast_stub}; {load_script}"],
        input=pickle.dumps(pickled_tasks),
        check=True,
    )


@pytest.mark.alone
def test_native_operators_avoid_python_udfs_and_cross_joins(spark, monkeypatch):
    dfs = []
    monkeypatch.setattr(
        corpus, "materialize", lambda df: dfs.append(df) or materialize(df)
    )
    corpus_dir = create_corpus(
        spark,
        documents=[(1, "a\nb\nc")],
        benchmark=[(1, "a b")],
        pages=[(1, "http://example.com/")],
    )
    dfs += [query(spark, corpus_dir) for query in NATIVE_SPARK_MODULES]
    plans = "".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize(
    "query", [report for report in REPORTS if report is not url_filter]
)
def test_report_handles_long_repetitive_text_and_long_words(spark, query):
    rows = [(1, "spam and eggs\n" * 40_000), (2, "a" * 1_000_000), (3, "a" * 1_000_000)]
    corpus_dir = create_corpus(
        spark,
        documents=rows,
        benchmark=[(1, "eggs spam")],
        labels=[(1, 0), (2, 1), (3, 1)],
    )
    assert sorted(row.doc_id for row in query(spark, corpus_dir).collect()) == [1, 2, 3]
