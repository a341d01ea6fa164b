import math
import random
import re
from collections import Counter

import pytest

from fleetlens.llm.url_filter import Rule, UrlModel, classify_urls
from tests.llm.support import ascii_lower, generate_text, make_dirty_df
from tests.support import assert_same_rows, make_df

URLS_SCHEMA = "page_id bigint, url string, blocked boolean"
RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def generate_urls(seed: int, count: int) -> list[tuple]:
    """Generate labelled URLs; blocked ones have host digits, 4+ query parameters or a .invalid TLD."""
    rng, rows = random.Random(seed), []
    for page_id in range(count):
        domain, *path_segments = generate_text(
            rng.randrange(10**9), rng.randint(2, 4)
        ).split()
        block_signal = rng.choice(["digits", "parameters", "suffix", *[None] * 9])
        domain += str(rng.randrange(10**3, 10**6)) if block_signal == "digits" else ""
        suffix = (
            "invalid" if block_signal == "suffix" else rng.choice(["example", "test"])
        )
        n_params = (
            rng.randint(4, 7) if block_signal == "parameters" else rng.randint(0, 2)
        )
        query = "&".join(f"p={rng.randrange(99)}" for _ in range(n_params))
        rows.append(
            (
                page_id,
                f"http://{domain}.{suffix}/{'/'.join(path_segments)}?{query}",
                bool(block_signal),
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return UrlModel.fit(
        make_df(spark, URLS_SCHEMA, generate_urls(0, 3000)), max_rows=1000, trees=5
    )


def test_classifies_held_out_urls_accurately(spark, model):
    held_out = generate_urls(1, 1000)
    predictions = (
        classify_urls(make_df(spark, URLS_SCHEMA, held_out), model)
        .orderBy("page_id")
        .collect()
    )
    assert len(predictions) == len(held_out)
    assert (
        sum(
            (row.verdict == "block") == example[2]
            for row, example in zip(predictions, held_out)
        )
        >= 980
    )


def test_features_match_python_reference(spark, model):
    def parse_url(url):
        after_scheme = url.partition("://")[2]
        host = re.match("[^/?#]*", after_scheme)[0]
        query = url.partition("#")[0].partition("?")[2]
        return (
            url,
            ascii_lower(host),
            re.match("[^?#]*", after_scheme[len(host) :])[0],
            query,
        )

    def get_host_suffix(url, depth):
        hostname = re.sub(
            r":\d*$", "", parse_url(url)[1].rpartition("@")[2]
        ).removesuffix(".")
        return ".".join(hostname.split(".")[-depth:])

    def extract_features(url):
        _, host, path, query = parse_url(url)
        features = [
            *map(len, parse_url(url)),
            len(get_host_suffix(url, 1)),
            host.count("."),
            host.count("-"),
        ]
        features += [
            sum(map(bool, segments)) for segments in (path.split("/"), query.split("&"))
        ]
        for text in (url, host):
            char_probs = [count / len(text) for count in Counter(text).values()]
            features += [sum(map(str.isdigit, text)) / max(len(text), 1)]
            features += [-sum(prob * math.log2(prob) for prob in char_probs)]
        for depth in (1, 2, 3):
            suffix_labels = [
                row[2]
                for row in train_rows
                if get_host_suffix(row[1], depth) == get_host_suffix(url, depth)
            ]
            features += [
                math.log1p(len(suffix_labels)),
                (sum(suffix_labels) + 20 * prior) / (len(suffix_labels) + 20),
            ]
        return url, *map(float, features)

    train_rows = generate_urls(0, 3000)
    prior = sum(row[2] for row in train_rows) / len(train_rows)
    urls = [row[1] for row in train_rows[:20]] + [
        "",
        "x",
        "ftp://u:p@A-b-É.9.test.:21//a/?&b&&c#?d",
    ]
    features_df = model.features(make_df(spark, "url string", zip(urls)))
    assert_same_rows(features_df, map(extract_features, urls))


def test_rare_suffixes_do_not_cause_target_leakage(spark):
    def generate_urls_with_unique_suffixes(seed, count):
        rows = [row for row in generate_urls(seed, count) if ".invalid" not in row[1]]
        suffixes = generate_text(seed, len(rows), 10**9).split()
        return [
            (page_id, re.sub(r"\.(example|test)", f".{suffix}", url), blocked)
            for (page_id, url, blocked), suffix in zip(rows, suffixes)
        ]

    model = UrlModel.fit(
        make_df(spark, URLS_SCHEMA, generate_urls_with_unique_suffixes(2, 1500)),
        trees=3,
    )
    held_out = generate_urls_with_unique_suffixes(3, 500)
    predictions = (
        classify_urls(make_df(spark, URLS_SCHEMA, held_out), model)
        .orderBy("page_id")
        .collect()
    )
    n_correct = sum(
        (row.verdict == "block") == example[2]
        for row, example in zip(predictions, held_out)
    )
    assert n_correct >= 0.98 * len(held_out)


def test_scores_are_independent_of_training_row_order_and_partitioning(spark):
    noisy_rows = [
        (n, url, blocked != (n % 7 == 0)) for n, url, blocked in generate_urls(0, 2000)
    ]
    noisy_rows += noisy_rows[:1] * 1000
    train_dfs = make_df(spark, URLS_SCHEMA, noisy_rows), make_df(
        spark, URLS_SCHEMA, noisy_rows[::-1]
    ).repartition(3)
    pages_df = make_df(spark, URLS_SCHEMA, generate_urls(1, 200))
    models = [UrlModel.fit(train_df, max_rows=500, trees=3) for train_df in train_dfs]
    assert_same_rows(
        *[classify_urls(pages_df, fitted_model) for fitted_model in models]
    )


def test_save_and_load_preserve_predictions(spark, model, tmp_path):
    pages_df = make_df(spark, URLS_SCHEMA, generate_urls(1, 200))
    for name, original_model in {
        "trees": model,
        "constant": UrlModel.fit(pages_df.filter("blocked")),
    }.items():
        original_model.save(str(tmp_path / name))
        loaded_model = UrlModel.load(spark, str(tmp_path / name))
        assert_same_rows(
            classify_urls(pages_df, loaded_model),
            classify_urls(pages_df, original_model),
        )


def test_longest_matching_rule_takes_precedence(spark, model):
    cases = [
        ("http://A.Example.NET/en/x?y#z", "a.example.net", "/en/x", "example.net/en/"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/"),
        ("x://net/", "net", "/", "net/"),
        ("http://example.net?/en/", "example.net", "", None),
        ("http://planet/", "planet", "/", None),
        ("http://example.com:80/de/", "example.com:80", "/de/", None),
        (
            "a/b?c=d://É.example.com/de/\nx://y",
            "É.example.com",
            "/de/\nx://y",
            "example.com/de/",
        ),
        ("https://a.b.ORG/fr/1#/x", "a.b.org", "/fr/1", "org/fr/"),
        ("https://a.org/fr", "a.org", "/fr", None),
        ("example.net/en/", "", "", None),
        (None, "", "", None),
        ("http://h/" + "x" * 50_000, "h", "/" + "x" * 50_000, None),
    ]
    pages_df = make_df(
        spark,
        URLS_SCHEMA,
        [(page_id, case[0], None) for page_id, case in enumerate(cases)],
    )
    predictions = classify_urls(pages_df, model, RULES).orderBy("page_id").collect()
    assert [row[1:4] for row in predictions] == [case[1:] for case in cases]
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in RULES}
    for row in predictions:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.block_score > 0.5 else "allow"
        )


@pytest.mark.parametrize(
    "label, verdict", [(True, "block"), (False, "allow"), (None, "allow")]
)
def test_single_class_labels_give_constant_verdict(spark, label, verdict):
    urls_df = make_df(
        spark, URLS_SCHEMA, [(0, "http://a.test/", label), (1, None, label)]
    )
    assert [
        row.verdict for row in classify_urls(urls_df, UrlModel.fit(urls_df)).collect()
    ] == [verdict] * 2


def test_handles_dirty_and_empty_input(spark, model, as_if_huge):
    pages_df = make_dirty_df(
        make_df(spark, URLS_SCHEMA, [(0, "http://a.net/", None)]), "page_id"
    )
    predictions_df = classify_urls(pages_df, model, RULES).select(
        "page_id", "host", "verdict"
    )
    assert_same_rows(
        predictions_df, [(page_id, "a.net", "block") for page_id in (0, 0, None)]
    )
    empty_df = make_df(spark, URLS_SCHEMA, [])
    assert classify_urls(empty_df, UrlModel.fit(empty_df), RULES).count() == 0
