import re
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq

from fleetlens.llm import sql
from fleetlens.llm.quality import filter_quality, quality_report
from fleetlens.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_table,
    run_duckdb_query,
    generate_text,
    has_efficient_native_plan,
    read_sample_rows,
    make_dirty_df,
)
from tests.support import assert_same_rows


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def filter_by_quality(rows: list[dict]) -> list[tuple]:
    """Return (doc_id, cleaned text) for rows that pass the default quality thresholds.

    Expects `rows` to be sorted by doc_id.
    """

    def make_line_key(host, line):
        return host, re.sub("[0-9]+", "0", " ".join(split_words(line)).lower())

    def are_near_duplicates(text_a, text_b):
        a, b = (set(pairwise([*split_words(text), None])) for text in (text_a, text_b))
        min_bytes, max_bytes = sorted(len(text.encode()) for text in (text_a, text_b))
        return min_bytes >= 0.8 * max_bytes and len(a & b) >= 0.8 * len(a | b)

    text_sizes_by_line, boilerplate = defaultdict(dict), set()
    for host, text in [(row["source"], row["text"] or "") for row in rows]:
        for line in filter(split_words, text.split("\n")):
            text_sizes_by_line[make_line_key(host, line)][text] = len(text.encode())
    for line, sizes in text_sizes_by_line.items():
        if len(sizes) > 5:
            total_bytes = sum(sizes.values())
            representative = min(
                sizes, key=lambda text: abs(sizes[text] * len(sizes) - total_bytes)
            )
            near_duplicates = {
                text for text in sizes if are_near_duplicates(text, representative)
            }
            should_exempt = len(sizes) - len(near_duplicates) + 1 <= 5 or len(
                near_duplicates
            ) >= 0.8 * len(sizes)
            exempt_texts = near_duplicates if should_exempt else set()
            boilerplate |= {(line, text) for text in sizes.keys() - exempt_texts}
    passing_rows = []
    for row in rows:
        host, text, words = (
            row["source"],
            row["text"] or "",
            split_words(row["text"] or ""),
        )
        trigram_counts = Counter(trigrams := list(zip(words, words[1:], words[2:])))
        repeated_positions = {
            n + k
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
        cleaned_text = "\n".join(
            s
            for s in text.split("\n")
            if (make_line_key(host, s), text) not in boilerplate
        )
        if (
            max(50, 2 * len(repeated_positions))
            <= len(words)
            <= 2 * len(split_words(cleaned_text))
        ):
            passing_rows.append((row["doc_id"], cleaned_text))
    return passing_rows


def test_sample_filtering_matches_reference_implementation(spark, sample_source):
    rows = sorted(
        read_sample_rows(sample_source, "documents"), key=lambda row: row["doc_id"]
    )
    filtered_df = filter_quality(
        spark.read.parquet(f"{sample_source}/documents.parquet")
    )
    assert_same_rows(filtered_df.select("doc_id", "text"), filter_by_quality(rows))


def test_verdicts_match_sql_without_python_udfs(spark, sample_source):
    verdicts_df = quality_verdicts(spark, sample_source)
    table = pq.read_table(f"{sample_source}/documents.parquet")
    assert_same_rows(
        verdicts_df, run_duckdb_query(sql.QUALITY_VERDICTS, documents=table)
    )
    assert has_efficient_native_plan(verdicts_df)


def test_edge_case_texts_match_sql(spark, tmp_path):
    table = make_documents_table(EDGE_CASE_TEXTS * 2, ["a", None, "b"])
    pq.write_table(table, tmp_path / "documents.parquet")
    expected = run_duckdb_query(sql.QUALITY_VERDICTS, documents=table)
    assert_same_rows(quality_verdicts(spark, str(tmp_path)), expected)


def test_statistics_match_hand_computed_values(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        "a b c\n\na b c\n \n#é* d",
        "a a a a",
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated,
        half_repeated[:-4],
    ]
    report_df = quality_report(make_documents_df(spark, texts)).orderBy("doc_id")
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert report_df.select(*columns).collect() == [
        (8, 10, 2, 1, 6, True),
        (4, 4, 0, 0, 4, True),
        (49, len(texts[2]) - 48, 0, 0, 0, True),
        (50, len(texts[3]) - 49, 0, 0, 0, False),
        (60, len(half_repeated) - 59, 0, 0, 30, False),
        (len(texts[5].split()), len(texts[5].replace(" ", "")), 0, 0, 28, False),
    ]


def test_boilerplate_is_removed_per_host_and_duplicates_count_once(spark, either_way):
    notice = generate_text(99, 60)
    bodies = [generate_text(seed, 80) for seed in range(14)]
    footers = [
        f"  Page {n} OF\tthe site" if n % 2 == 0 or n > 4 else "other"
        for n in range(14)
    ]
    texts = [f"{body}\n\n{footer}" for body, footer in zip(bodies, footers)]
    texts += [f"{notice}\n{generate_text(seed, 10)}" for seed in range(20, 32)]
    texts += [generate_text(50, 70)] * 20
    docs_df = make_documents_df(spark, texts, ["a", None])
    rows_by_id = {row.doc_id: row for row in filter_quality(docs_df).collect()}
    assert rows_by_id.keys() == {*range(14), *range(26, 46)}
    for doc_id, row in rows_by_id.items():
        on_host_a = doc_id < 14 and doc_id % 2 == 0
        assert row.text == (f"{bodies[doc_id]}\n" if on_host_a else texts[doc_id])
        assert row.n_chars == len(row.text)


def test_removes_same_boilerplate_on_small_and_large_hosts(spark, either_way):
    bodies = [generate_text(seed, 60) for seed in range(600)]
    pages = [f"{body}\nAll rights reserved." for body in bodies[:6]]
    pages += [f"{generate_text(1000, 90)}\n{body}" for body in bodies[6:12]]
    pages += [f"{body}\nOnly in five texts." for body in bodies[12:17]]
    small_host_df = make_documents_df(spark, pages, ["small"])
    large_host_df = make_documents_df(spark, pages + bodies[17:], ["hot"])
    large_host_df = large_host_df.withColumn(
        "doc_id", large_host_df.doc_id + len(pages)
    )
    cleaned_texts = bodies[:6] + pages[12:]
    expected = [("small", text) for text in cleaned_texts] + [
        ("hot", text) for text in cleaned_texts + bodies[17:]
    ]
    assert_same_rows(
        filter_quality(small_host_df.union(large_host_df)).select("source", "text"),
        expected,
    )


def test_removes_only_boilerplate_from_near_duplicates_on_large_host(spark, tmp_path):
    def make_near_duplicate(
        seed: int, variant: int, paragraph_indices: list[int]
    ) -> str:
        paragraphs = [generate_text(seed + n, 40).split() for n in range(4)]
        for index in paragraph_indices:
            paragraphs[index % 4][variant] = generate_text(seed + 10 + variant, 1)
        return "\n".join(map(" ".join, paragraphs))

    bodies = [make_near_duplicate(5000, variant, [variant]) for variant in range(24)]
    bodies += [
        make_near_duplicate(6000, variant, [variant, variant + 1, variant + 2])
        for variant in range(40)
    ]
    bodies += [generate_text(seed, 50) for seed in range(4000)]
    texts = [
        f"{body}\nBack to top" if 20 <= n < 80 else body
        for n, body in enumerate(bodies)
    ]
    filtered_df = filter_quality(make_documents_df(spark, texts))
    assert_same_rows(filtered_df.select("doc_id", "text"), list(enumerate(bodies)))
    pq.write_table(table := make_documents_table(texts), tmp_path / "documents.parquet")
    expected = run_duckdb_query(sql.QUALITY_VERDICTS, documents=table)
    assert_same_rows(quality_verdicts(spark, str(tmp_path)), expected)


def test_keeps_articles_and_drops_notices_regardless_of_host_size(spark, tmp_path):
    def make_near_duplicate(variant: int) -> str:
        paragraphs = [generate_text(9_000 + n, 17).split() for n in range(12)]
        paragraphs[variant][variant] = generate_text(9_100 + variant, 1)
        return "\n".join(map(" ".join, paragraphs))

    articles = [make_near_duplicate(variant) for variant in range(8)]
    notices = [
        f"{generate_text(9_200, 81)}\n{generate_text(9_300 + page, 19)}"
        for page in range(30)
    ]
    texts, hosts, expected = [], [], []
    for host_size in (50, 399, 400, 5_000):
        filler_texts = [generate_text(seed, 50) for seed in range(host_size - 38)]
        texts += (
            [f"{text}\nBack to top" for text in articles + filler_texts[:12]]
            + notices
            + filler_texts[12:]
        )
        hosts += [str(host_size)] * host_size
        expected += [(str(host_size), text) for text in articles + filler_texts]
    filtered_df = filter_quality(make_documents_df(spark, texts, hosts))
    assert_same_rows(filtered_df.select("source", "text"), expected)
    pq.write_table(
        table := make_documents_table(texts, hosts), tmp_path / "documents.parquet"
    )
    expected = run_duckdb_query(sql.QUALITY_VERDICTS, documents=table)
    assert_same_rows(quality_verdicts(spark, str(tmp_path)), expected)


def test_handles_dirty_and_empty_input(spark):
    docs_df = make_dirty_df(
        make_documents_df(
            spark, [f"{generate_text(seed, 60)}\nmenu" for seed in range(6)] + [None]
        )
    )
    filtered_df = filter_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    expected = [(seed, generate_text(seed, 60), "extra") for seed in range(6)] * 2
    assert_same_rows(filtered_df.select("doc_id", "text", "kept"), expected)
    assert filter_quality(make_documents_df(spark, [])).count() == 0
