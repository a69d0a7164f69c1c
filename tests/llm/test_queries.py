"""Test the built-in queries on the sample corpus and the pipeline on synthetic documents."""

import zlib

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from mintmark.execution import create_literal_dataframe, materialize
from mintmark.llm import definitions, queries
from tests.llm.support import documents, replace_words, generate_text
from tests.support import assert_same_rows, collect_sorted_rows


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


@pytest.fixture(scope="module")
def sample(sample_folder) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in run_sql("FROM documents", sample_folder).to_pylist()
    }


def test_substring_dedup_matches_reference_sql(spark, sample_folder):
    expected = run_sql(definitions.REPEATED_WORDS_SQL, sample_folder)
    assert_same_rows(queries.substring_dedup(spark, sample_folder).toArrow(), expected)


def test_quality_rules_match_reference_sql_and_keep_most_documents(
    spark, sample_folder
):
    quality_df = queries.quality_rules(spark, sample_folder)
    assert_same_rows(
        quality_df.drop("kept", "distance").toArrow(),
        run_sql(definitions.BASE_STATISTICS_SQL, sample_folder),
    )
    assert quality_df.where("kept AND base_failed").isEmpty()
    assert (
        0.88
        < quality_df.where("kept").count() / quality_df.where("NOT base_failed").count()
        < 0.98
    )


def test_language_id_is_accurate_on_held_out_documents(spark, sample_folder, sample):
    predictions = queries.language_id(spark, sample_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    is_correct = [
        row.lang_pred == sample[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ]
    assert sum(is_correct) > 0.95 * len(is_correct)


def test_decontamination_flags_documents_containing_benchmark_text(
    spark, sample_folder
):
    contaminated_sql = "SELECT DISTINCT doc_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)"
    expected = set(run_sql(contaminated_sql, sample_folder)["doc_id"].to_pylist())
    flagged = (
        queries.benchmark_decontamination(spark, sample_folder)
        .where("contaminated")
        .collect()
    )
    assert expected <= {row.doc_id for row in flagged} and len(flagged) < 1.2 * len(
        expected
    )


def test_shards_report_sizes_and_checksums(spark, sample_folder, sample):
    for row in queries.rendezvous_sharding(spark, sample_folder).collect():
        content = sample[row.doc_id]["text"].encode()
        assert (row.size, row.text_crc32) == (len(content) + 1, zlib.crc32(content))
        assert row.shard in range(8) and row.grown_shard in (row.shard, 8)


def write_folder(spark, folder, rows: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = create_literal_dataframe(
        spark, [(1, generate_text("item", 20))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_filters_previous_stage_output(spark, tmp_path):
    quote = generate_text("quote", 60)
    clean = [
        (n, generate_text(n, 100, lang), lang, None)
        for n, lang in enumerate(["en", "fr"] * 10)
    ]
    clean += [
        (20, f"{generate_text(20, 200)} {quote}"),
        (21, generate_text(21, 30_000), None),
        (None, generate_text(22, 50)),
    ]
    low_quality = [(30, None), (31, ""), (32, "1 2 3")]
    duplicates = [clean[0], (40, clean[0][1]), (41, replace_words(clean[2][1], 50))]
    overlapping = [(50, f"{quote}\n{generate_text(50, 200)}"), (51, quote)]
    contaminated = [
        (60, f"{generate_text(60, 50)} {replace_words(generate_text('item', 20), 9)}")
    ]
    folder = write_folder(
        spark, tmp_path, clean + low_quality + duplicates + overlapping + contaminated
    )

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    for (_, stage), dropped_rows in zip(
        corpus_pipeline.STAGES, [low_quality, duplicates, overlapping[1:], contaminated]
    ):
        expected_ids = collect_sorted_rows(docs_df, "doc_id")
        expected_dtypes = docs_df.dtypes
        for doc_id, *_ in dropped_rows:
            expected_ids.remove((doc_id,))
        docs_df = materialize(stage(spark, docs_df, folder), "stage")
        assert (collect_sorted_rows(docs_df, "doc_id"), docs_df.dtypes) == (
            expected_ids,
            expected_dtypes,
        )
    expected_texts = {doc_id: text for doc_id, text, *_ in clean} | {
        50: f"\n{generate_text(50, 200)}"
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_rows(corpus_pipeline.pattern_packing(spark, docs_df, folder))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).isEmpty()
