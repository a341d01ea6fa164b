"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "\n\nÉcole ÉCOLE école İ K ΟΔΟΣ a\u00a0b c\u2003d e\x1cf\x00g \U0001f600 e\u0301\n",
    "x" * 20_000,
    "ab " * 3_000,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "words lines kept document text_hash host line start end spans digest component_id n_words "
    "new_text bytes gaps pieces payload size features owner section part removed tree index run "
    "leaf proof copy id chunk shard weight score rank place"
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    word_ids = (f"{rng.randrange(vocabulary):03d}" for _ in range(n_words))
    return " ".join(word_ids).translate(str.maketrans(string.digits, "ghiklmnopu"))


def make_documents_table(
    texts: Iterable[str | None], sources: Sequence[str | None] = ("a",)
) -> pa.Table:
    rows = [
        (
            doc_id,
            text,
            None,
            sources[doc_id % len(sources)],
            None if text is None else len(text),
        )
        for doc_id, text in enumerate(texts)
    ]
    return make_arrow_table(DOCUMENTS_SCHEMA, rows)


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    sources: Sequence[str | None] = ("a",),
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0 and round-robin sources."""
    return spark.createDataFrame(
        make_documents_table(texts, sources), DOCUMENTS_SCHEMA
    ).coalesce(3)


def make_dirty_df(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Duplicate every row, then add a row with a null ID and columns with conflicting names."""
    null_id_df = df.limit(1).withColumn(id_col, F.lit(None).cast("long"))
    extra_columns = {name: F.lit("extra") for name in _CONFLICTING_COLUMNS.split()}
    return df.union(df).union(null_id_df).withColumns(extra_columns).coalesce(3)


def read_sample_rows(source: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{source}/{table_name}.parquet").to_pylist()


def run_duckdb_query(query: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(query).to_arrow_table()


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def has_efficient_native_plan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
