"""Tests for the corpus queries and pipeline, run against the test tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import avg, expr, lit

import corpus_pipeline
from blotter.llm import queries, queries_sql
from blotter.storage.scratch import get_shared_folder, stage
from tests.builders import collect_sorted, values
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

REFERENCE_SQL = {
    queries.documents_without_boilerplate: queries_sql.TEXTS_WITHOUT_BOILERPLATE_SQL,
    queries.archived_pages: queries_sql.RESPONSES_AND_REVISITS_SQL,
    queries.near_duplicate_groups: queries_sql.JACCARD_COMPONENTS_SQL,
}


def join_query_with_table(spark, data_dir, query, table_name):
    return query(spark, data_dir).join(
        queries.read_table(spark, data_dir, table_name), "doc_id"
    )


def share(df, condition):
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir).toArrow(), run_sql(REFERENCE_SQL[query], data_dir)
    )


def test_language_identification_accuracy_on_held_out_documents(spark, data_dir):
    predictions_df = join_query_with_table(
        spark, data_dir, queries.document_languages, "documents"
    )
    assert share(predictions_df.filter("held_out"), "lang_pred = lang") >= 0.99


def test_quality_model_accuracy_on_held_out_documents(spark, data_dir):
    scored_df = join_query_with_table(
        spark, data_dir, queries.document_quality, "labels"
    )
    assert share(scored_df.filter("held_out"), "predicted = quality") >= 0.97


def test_quality_rules_match_labels_for_texts_meeting_min_length(spark, data_dir):
    result_df = join_query_with_table(
        spark, data_dir, queries.quality_rule_verdicts, "labels"
    )
    assert share(result_df.filter("n_words >= 50"), "kept = (quality = 1)") >= 0.99


def test_pipeline_stages_transform_rows_and_preserve_schema(spark, tmp_path):
    texts = [
        generate_text(seed, 120, lang) for lang in ("aa", "bb") for seed in range(15)
    ]
    rows = [
        {
            "text": f"{text}\nfooter",
            "lang": "aa" if i < 15 else "bb",
            "source": "large" if i % 10 else None,
        }
        for i, text in enumerate(texts)
    ]
    edge_case_rows = [
        {"text": None},
        {"text": "123", "lang": None},
        {"doc_id": None, "text": f"{texts[1]} more"},
    ]
    docs_df = with_conflicting_columns(
        documents(spark, *rows, *edge_case_rows, rows[2] | {"doc_id": 2}),
        "score",
        "n_lines",
        "size",
    )
    docs_df = docs_df.withColumn("n_chars", lit(None).cast("bigint"))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    stage_dfs = [docs_df]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], str(tmp_path))))
    _, identified_df, stripped_df, deduplicated_df, mixed_df, packed_df = stage_dfs

    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert (
        values(identified_df, "doc_id")
        == values(stripped_df, "doc_id")
        == [None, *sorted([*range(30), 2])]
    )
    assert collect_sorted(deduplicated_df, "doc_id", "text", "n_chars") == [
        (i, text, len(text)) for i, text in enumerate(texts)
    ]
    assert Counter(values(mixed_df, "source")) == {None: 9, "large": 21}
    assert values(packed_df.filter("start = 0"), "doc_id") == values(mixed_df, "doc_id")


def test_pipeline_on_empty_input_leaves_only_final_result_staged(spark, tmp_path):
    def list_staging_dirs():
        return set(get_shared_folder(spark).names("stage*"))

    documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    initial_dirs = list_staging_dirs()
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert len(list_staging_dirs() - initial_dirs) == 1


@pytest.mark.parametrize(
    "query",
    [queries.packed_documents, queries.source_mix],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, data_dir, as_if_large, query
):
    result_df = query(spark, data_dir)
    expected = result_df.toArrow()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.toArrow(), expected)
