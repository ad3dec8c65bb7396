"""Test that each pipeline stage drops exactly the documents it is meant to filter out."""

import pytest

import corpus_pipeline
from landfall.sources.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents,
    create_documents_from_texts,
    generate_text,
    words,
)
from tests.made_up import columns

BENCHMARK_ITEM = generate_text(30, "item")


@pytest.fixture
def folder(spark, tmp_path):
    columns(spark, item_id=[1], text=[BENCHMARK_ITEM]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, folder):
    footer = generate_text(12, "footer")
    original = words(120, "original")
    rewrapped = "\n".join(
        " ".join(original[start : start + 30]) for start in range(0, 120, 30)
    )
    rows = [
        (1, f"{generate_text(60, 1)}\n{footer}", "aa", "first footer"),
        (2, f"{generate_text(60, 2)}\n{footer}", "aa", "second footer"),
        (3, " ".join(original), "aa", "original"),
        (3, " ".join(original), "aa", "original"),
        (4, " ".join(original), "aa", "copy"),
        (5, rewrapped, "aa", "rewrapped"),
        (6, f"{generate_text(60, 6)} {BENCHMARK_ITEM}", "aa", "leak"),
        (7, generate_text(60, 7, "абвгде"), None, "foreign"),
        (8, None, "aa", "null text"),
        (9, "", "aa", "empty"),
        (10, generate_text(200_000, "very long"), "aa", "long"),
        (None, generate_text(60, 11), None, None),
    ]
    extra_columns = [
        *CONFLICTING_COLUMNS,
        "score",
        "rejected",
        "contaminated",
        "removed_lines",
        "others",
    ]
    docs_df = create_documents(spark, rows).selectExpr(
        "*", *(f"'own' AS `{name}`" for name in extra_columns)
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    dropped_by_stage = []
    for _, stage in cleaning_stages:
        cleaned_df = materialize(stage(spark, docs_df, folder))
        assert cleaned_df.dtypes == docs_df.dtypes
        dropped_df = docs_df.select("source").exceptAll(cleaned_df.select("source"))
        dropped_by_stage.append({row.source for row in dropped_df.collect()})
        docs_df = cleaned_df
    language_rejects = {"foreign", "null text", "empty"}
    assert dropped_by_stage == [
        language_rejects,
        {"copy"},
        {"original", "rewrapped"},
        {"leak"},
    ]

    rows_by_source = {row.source: row for row in docs_df.collect()}
    deduplicated_row = rows_by_source["second footer"]
    assert deduplicated_row.text == generate_text(
        60, 2
    ) and deduplicated_row.n_chars == len(deduplicated_row.text)
    assert all(
        row[name] == "own" for row in rows_by_source.values() for name in extra_columns
    )
    assert {row.doc_id for row in pack(spark, docs_df, folder).collect()} == {
        1,
        2,
        3,
        10,
        None,
    }


def test_empty_input(spark, folder):
    create_documents_from_texts(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
