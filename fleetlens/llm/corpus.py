"""Corpus table access and column expressions shared by the operators."""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.tables import CATALOG_PREFIX, read_table

# Matches any run of ASCII whitespace other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def read_corpus_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read `documents`, `benchmark`, `pages` or `conversations` from a directory or the catalog."""
    if source.startswith(CATALOG_PREFIX):
        return read_table(spark, source, table_name)
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file, resolving bare file names against $TOKENIZER_DIR."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def select_texts(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` (empty if null) and `extra_cols`, dropping rows with a null id."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *[column.alias(name) for name, column in extra_cols.items()],
    )


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash` and each row as a `document` struct to avoid name collisions."""
    wrapped_df = select_texts(docs, document=F.struct("*"))
    return wrapped_df.select("doc_id", text_hash(), "document")


def unwrap_documents(
    wrapped_df: DataFrame, new_text: Column | None = None
) -> DataFrame:
    """Reverse `wrap_documents`. A non-null `new_text` replaces the text and updates `n_chars`."""
    if new_text is None:
        return wrapped_df.select("document.*")
    schema = wrapped_df.schema["document"].dataType
    document = F.col("document").withField(
        "text", F.coalesce("new_text", "document.text")
    )
    if "n_chars" in schema.names:
        new_length = F.length("new_text").cast(schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", F.coalesce(new_length, "document.n_chars")
        )
    with_new_text_df = wrapped_df.select("document", new_text.alias("new_text"))
    return with_new_text_df.select(document.alias("document")).select("document.*")


def text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
