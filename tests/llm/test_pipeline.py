import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_table,
    generate_text,
    make_dirty_df,
)
from tests.support import make_arrow_table

QUESTION = generate_text(100, 20)


def write_benchmark(source_dir) -> str:
    benchmark_table = make_arrow_table("item_id bigint, text string", [(0, QUESTION)])
    pq.write_table(benchmark_table, source_dir / "benchmark.parquet")
    return str(source_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The password is a dummy value for this test.
    bodies = [generate_text(seed, 100) for seed in range(6)]
    bodies += [f"{bodies[0]} more", bodies[1], f"{generate_text(8, 100)} {QUESTION}"]
    bodies += [f"{generate_text(9, 100)} password=made-up-1234"]
    texts = [f"{body}\nAll rights reserved" for body in bodies] + EDGE_CASE_TEXTS
    docs_df = make_dirty_df(make_documents_df(spark, texts))
    source_dir = write_benchmark(tmp_path)
    expected_dtypes, outputs = docs_df.dtypes, {}
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs_df, source_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == expected_dtypes
        outputs[name] = dict(docs_df.select("doc_id", "text").collect())

    assert outputs["quality"] == dict(enumerate(bodies))
    assert outputs["quality"].keys() - outputs["near_duplicates"].keys() == {6, 7}
    assert outputs["near_duplicates"].keys() - outputs["decontamination"].keys() == {8}
    assert outputs["secrets"] == outputs["decontamination"] | {
        9: f"{generate_text(9, 100)} password=[REDACTED]"
    }
    pieces = (
        packing_stage(spark, docs_df, source_dir).selectExpr("inline(pieces)").collect()
    )
    assert {piece.doc_id for piece in pieces} == outputs["secrets"].keys()


@pytest.mark.parametrize(
    "name", ["near_duplicates", "decontamination", "secrets", "packing"]
)
def test_downstream_stage_handles_null_empty_and_very_long_texts(spark, tmp_path, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200_000)]
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(
        spark, make_dirty_df(make_documents_df(spark, texts)), write_benchmark(tmp_path)
    )
    if name == "packing":
        pieces = result_df.selectExpr("inline(pieces)").collect()
        assert {piece.doc_id for piece in pieces} == set(range(len(texts)))
    else:
        assert dict(result_df.select("doc_id", "text").collect()) == dict(
            enumerate(texts)
        )


def test_near_duplicates_on_small_host_are_deduplicated_to_one_document(
    spark, tmp_path
):
    lines = [generate_text(seed, 17) for seed in range(12)]
    texts = [
        "\n".join([*lines[:n], f"{lines[n]} edit", *lines[n + 1 :]]) for n in range(8)
    ]
    docs_df = make_documents_df(spark, texts)
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
    assert docs_df.select("doc_id", "text").collect() == [(0, texts[0])]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    sequences_df = corpus_pipeline.run(spark, write_benchmark(tmp_path))
    assert "input_ids" in sequences_df.columns and sequences_df.count() == 0


def test_run_resumes_from_saved_stage_without_source_documents(spark, tmp_path):
    output_folder = OutputFolder(spark, str(tmp_path / "out"))
    source_dir = write_benchmark(tmp_path)
    output_folder.publish(
        "near_duplicates",
        make_documents_df(spark, [generate_text(0, 60), QUESTION, None]),
    )
    sequences_df = corpus_pipeline.run(
        spark, source_dir, output_folder.path, start_at="decontamination"
    )
    assert {
        piece.doc_id for piece in sequences_df.selectExpr("inline(pieces)").collect()
    } == {0, 2}
    assert [
        output_folder.published(name).count() for name in ("secrets", "packing")
    ] == [2, 1]
    with pytest.raises(ValueError, match="output folder"):
        corpus_pipeline.run(spark, source_dir, start_at="secrets")
