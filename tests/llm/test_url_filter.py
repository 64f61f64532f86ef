"""Tests for rule-based URL filtering with a model fallback. All URLs are synthetic."""

import pyarrow as pa
import pytest

from sluiceway.llm.url_filter import Rule, classify_urls, train_url_model
from tests.llm.support import (
    assert_columns_preserved,
    get_executed_plan,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted, collect_rows

RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("allow", "org", "/fr/"),
]


def make_urls_df(spark, rows):
    return table(spark, pa.schema({"url": pa.string(), "blocked": pa.bool_()}), rows)


def generate_labelled_urls(seeds):
    for seed in seeds:
        site, page = generate_text(2, seed).split()
        yield f"https://{site}.example/{page}", False
        yield f"http://www.{site}-news.example/{page}/{seed}", False
        yield f"https://{site}casino.example/{page}", True
        yield f"http://{site}.example/buy-pills/{page}", True


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        make_urls_df(
            spark, [*generate_labelled_urls(range(60)), (None, False), ("x://y", None)]
        )
    )


def test_model_classifies_unseen_urls_by_host_and_path(spark, model):
    classified_df = classify_urls(
        make_urls_df(spark, generate_labelled_urls(range(100, 140))), model
    )
    assert all(collect_sorted(classified_df, "blocked = (verdict = 'block')"))
    assert "Exchange" not in get_executed_plan(classified_df)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    expected = {
        "HTTP://WWW.Example.NET/en/A?b=/c#d": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
        ),
        "http://casino.example.net/en/buy-pills": (
            "casino.example.net",
            "/en/buy-pills",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "http://net/": ("net", "/", "net/"),
        "http://example.net": ("example.net", "", None),
        "http://example.net?/en/": ("example.net", "", None),
        "http://example.net:80/en/": ("example.net:80", "/en/", None),
        "http://planet/": ("planet", "/", None),
        "a?b://É.org/fr/\nx://y#z": ("É.org", "/fr/\nx://y", "org/fr/"),
        "http://a.org/fr/"
        + "x" * 300_000: ("a.org", "/fr/" + "x" * 300_000, "org/fr/"),
        "example.net/en/": ("", "", None),
        "://": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    df = add_conflicting_columns(
        make_urls_df(spark, [(url, None) for url in expected] * 2)
    )
    actual = collect_rows(classify_urls(df, model, RULES))
    assert [(row["host"], row["path"], row["rule"]) for row in actual] == [
        *expected.values()
    ] * 2
    rule_verdicts = {rule.name: rule.verdict for rule in RULES}
    for row in actual:
        model_verdict = "block" if row["score"] > 0.5 else "allow"
        assert row["verdict"] == rule_verdicts.get(row["rule"], model_verdict)
    assert_columns_preserved(actual, "host", "path", "rule", "verdict", "score")


def test_block_rule_takes_precedence_on_equal_length(spark, model):
    rules = [Rule("allow", "a.org"), Rule("block", "org", "/a/")]
    classified_df = classify_urls(
        make_urls_df(spark, [("http://a.org/a/", None)]), model, rules
    )
    assert collect_sorted(classified_df, "rule", "verdict") == [("org/a/", "block")]


def test_allows_all_urls_without_training_data(spark):
    untrained = train_url_model(make_urls_df(spark, []))
    assert set(
        collect_sorted(
            classify_urls(make_urls_df(spark, generate_labelled_urls([0])), untrained),
            "verdict",
        )
    ) == {"allow"}
    assert not collect_rows(classify_urls(make_urls_df(spark, []), untrained, RULES))
