"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the source table directory.
Every stage except the last preserves the document schema.

In every stage, texts are never truncated, rows with a null `doc_id` are dropped, other columns may
be null and have any name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetlens import cli
from fleetlens.llm.corpus import read_corpus_table
from fleetlens.llm.decontamination import drop_contaminated
from fleetlens.llm.jaccard import drop_near_duplicates
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.quality import filter_quality
from fleetlens.llm.secret_scan import redact_secrets
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.workspace import materialize


def apply_quality_filter(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that fail the quality rules.

    Null and empty texts are dropped, and null sources form one group. Duplicate rows pass or fail
    together. Near-duplicates keep their shared lines so that the next stage can deduplicate them.
    """
    return filter_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity over five-word shingles.

    Keeps the smallest id in each group and one copy of any duplicate row. Documents with null or
    empty text are all kept.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact live credentials in each document, skipping placeholders and widely copied examples.

    Null and empty texts pass through unchanged. Duplicate rows are redacted identically.
    """
    return redact_secrets(docs)


def tokenize_and_pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens.

    A null or empty text produces only the end-of-document token.
    """
    return pack_documents(docs)


STAGES = [
    ("quality", apply_quality_filter),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontaminate_documents),
    ("secrets", mask_secrets),
    ("packing", tokenize_and_pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    *,
    start_at: str = "quality",
) -> DataFrame:
    """Run the pipeline on `documents`, materializing each stage as Parquet for the next to read.

    If `output` is set, each result is published there as a table named after its stage, and a later
    run can use `start_at` to resume at any stage from the previous stage's table. Otherwise, results
    are kept in the shared directory until the application ends.
    """
    stage_names = [name for name, _ in STAGES]
    if start_at not in (stage_names if output else stage_names[:1]):
        raise ValueError(
            f"start_at is one of {stage_names}, and all but the first need an output folder"
        )
    start_index = stage_names.index(start_at)
    output_folder = OutputFolder(spark, output)
    if start_index:
        docs = output_folder.published(stage_names[start_index - 1])
    else:
        docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[start_index:]:
        stage_df = stage(spark, docs, sf_dir)
        docs = (
            output_folder.publish(name, stage_df) if output else materialize(stage_df)
        )
    return docs


if __name__ == "__main__":
    cli.main(jobs={"run": run}, program="corpus_pipeline.py")
