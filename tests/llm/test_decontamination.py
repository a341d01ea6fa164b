import re
from collections import defaultdict

import pyarrow.parquet as pq

from fleetlens.llm import sql
from fleetlens.llm.decontamination import (
    HASH_SET_BYTES,
    contamination_report,
    remove_benchmark_spans,
    drop_contaminated,
)
from fleetlens.llm.queries import benchmark_hits
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    make_documents_table,
    run_duckdb_query,
    generate_text,
    has_efficient_native_plan,
    make_dirty_df,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    temporary_conf,
    make_df,
    capture_task_metrics,
    get_physical_plan,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text(1, 20)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (2, "One, two!"),
    (3, "École"),
    (4, None),
    (5, " ?! "),
]


def test_hits_match_sql_and_use_broadcast_join_without_python_udfs(
    spark, sample_source
):
    hits_df = benchmark_hits(spark, sample_source)
    table_names = ("documents", "benchmark")
    tables = {
        name: pq.read_table(f"{sample_source}/{name}.parquet") for name in table_names
    }
    assert_same_rows(hits_df, run_duckdb_query(sql.BENCHMARK_HITS, **tables))
    assert has_efficient_native_plan(
        hits_df
    ) and "BroadcastHashJoin" in get_physical_plan(hits_df)


def test_edge_case_texts_and_short_items_match_sql(spark, tmp_path, either_way):
    words = QUESTION.split()
    passages = [
        " ".join(words[:12]),
        "-".join(words[3:16]).upper(),
        f"{QUESTION} {QUESTION}",
    ]
    tables = {
        "documents": make_documents_table(EDGE_CASE_TEXTS + passages),
        "benchmark": make_arrow_table(BENCHMARK_SCHEMA, BENCHMARK_ITEMS * 2),
    }
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    assert_same_rows(
        benchmark_hits(spark, str(tmp_path)),
        run_duckdb_query(sql.BENCHMARK_HITS, **tables),
    )


def test_variable_length_items_with_shared_prefixes_match_sql(spark, tmp_path):
    items = [(n, generate_text(n % 3, 2 + n // 2, vocabulary=3)) for n in range(30)]
    texts = [generate_text(seed, seed % 40, vocabulary=3) for seed in range(120)]
    texts += [f"{generate_text(7, 3)} {text}" for _, text in items]
    tables = {
        "documents": make_documents_table(texts),
        "benchmark": make_arrow_table(BENCHMARK_SCHEMA, items),
    }
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    assert_same_rows(
        benchmark_hits(spark, str(tmp_path)),
        run_duckdb_query(sql.BENCHMARK_HITS, **tables),
    )


def compute_expected_contamination(texts: list[str], items: list[tuple]) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(list)
    ngram_lengths = set()
    rows = []
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        ngram_lengths.add(length := min(len(words), 13))
        for start in range(len(words) - length + 1):
            item_ids_by_ngram[" ".join(words[start : start + length])].append(item_id)
    for doc_id, words in enumerate(map(tokenize, texts)):
        hit_positions, item_ids = set(), set()
        for length in ngram_lengths - {0}:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    " ".join(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids.update(matched_ids)
        rows.append((doc_id, len(words), sorted(hit_positions), sorted(item_ids)))
    return rows


def test_large_benchmark_is_probed_in_shards_and_only_hits_are_shuffled(
    spark, as_if_huge
):
    items = [(n, generate_text(n, 100)) for n in range(100)] + [
        (-1, "ggg"),
        (-2, generate_text(5_000, 4)),
    ]
    texts = [generate_text(5_000 + n, 1_000) for n in range(300)]
    texts += [
        f"{generate_text(n, 40)} and {generate_text(n + 1, 13)}"
        for n in range(0, 100, 10)
    ]
    docs_df = make_documents_df(spark, texts)
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    with temporary_conf(spark, {HASH_SET_BYTES: 80_000}), capture_task_metrics(
        spark
    ) as metrics:
        report_df = contamination_report(docs_df, benchmark_df)
        actual = report_df.select(
            "doc_id", "n_words", "hit_words", "item_ids"
        ).toArrow()
    assert_same_rows(actual, compute_expected_contamination(texts, items))
    assert metrics["shuffled"] < 15_000


def test_contamination_threshold_is_five_percent_of_words(spark):
    texts = [
        f"{QUESTION} {generate_text(2, n_filler_words)}"
        for n_filler_words in (380, 381)
    ] + [generate_text(3, 30)]
    docs_df = make_documents_df(spark, texts)
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    report_df = contamination_report(docs_df, benchmark_df)
    assert_same_rows(
        report_df.select("doc_id", "n_hit", "item_ids", "contaminated"),
        [(0, 20, [9, 10], True), (1, 20, [9, 10], False), (2, 0, [], False)],
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("doc_id > 0")
    )


def test_removes_benchmark_spans_from_original_text(spark):
    texts = [
        f"-- Keep THIS: {QUESTION.upper()}?\nAnd, this. ONE two",
        "one two",
        "Clean.",
        None,
    ]
    cleaned_df = remove_benchmark_spans(
        make_documents_df(spark, texts),
        make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
    )
    assert cleaned_df.orderBy("doc_id").select("text", "n_chars").collect() == [
        ("-- Keep THIS: And, this. ", 25),
        ("", 0),
        ("Clean.", 6),
        (None, None),
    ]


def test_handles_dirty_and_empty_input(spark):
    docs_df = make_dirty_df(
        make_documents_df(spark, [QUESTION, "clean", None, "nameless item"])
    )
    benchmark_df = make_df(
        spark, BENCHMARK_SCHEMA, [*BENCHMARK_ITEMS, (None, "nameless item")]
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("doc_id IN (1, 2)")
    )
    report_df = contamination_report(docs_df, benchmark_df).select(
        "doc_id", "n_hit", "item_ids"
    )
    assert_same_rows(report_df, [(0, 20, [9, 10]), (1, 0, []), (2, 0, []), (3, 2, [])])
    assert drop_contaminated(docs_df, make_df(spark, BENCHMARK_SCHEMA, [])).count() == 8
    assert drop_contaminated(make_documents_df(spark, []), benchmark_df).count() == 0
