import pytest

from holdlake.errors import InvalidArgumentError
from holdlake.llm.url_filter import (
    BROADCAST_BYTES,
    index_rules,
    classify_urls,
    rule_table,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_df,
    with_conflicting_columns,
)
from tests.support import sort_rows, get_physical_plan, rows

RULES = [
    ("block", "net/"),
    ("block", "net/"),
    ("allow", "Example.net/en/"),
    ("block", "ad*.test/"),
    ("block", "*/*?*track="),
    ("block", "a.test/c++(1).[x]"),
    ("block", "a.test/pre"),
    ("allow", "tie.test/"),
    ("block", "tie.test/"),
    ("block", "bare.test"),
    ("block", "*/é"),
    ("allow", None),
]
LONG_PATH = "/" + "x/" * 50_000
URL_CASES = [
    (
        "http://www.EXAMPLE.net/en/1#top",
        "www.example.net",
        "/en/1",
        "Example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://É\n.net/a\nb", "É\n.net", "/a\nb", "net/", "block"),
    (f"http://x.net{LONG_PATH}", "x.net", LONG_PATH, "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://inter.net.test/net/", "inter.net.test", "/net/", None, "allow"),
    ("x://a.test/?u=http://b.net/", "a.test", "/", None, "allow"),
    ("http://m.ads7.test/", "m.ads7.test", "/", "ad*.test/", "block"),
    ("http://bad.test/", "bad.test", "/", None, "allow"),
    ("http://ad.example/x.test/", "ad.example", "/x.test/", None, "allow"),
    ("http://a.test/p?mytrack=1", "a.test", "/p", "*/*?*track=", "block"),
    (
        "http://a.test/c++(1).[x]y",
        "a.test",
        "/c++(1).[x]y",
        "a.test/c++(1).[x]",
        "block",
    ),
    ("http://a.test/prefix", "a.test", "/prefix", "a.test/pre", "block"),
    ("http://a.test/été", "a.test", "/été", "*/é", "block"),
    ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
    ("http://bare.test", "bare.test", "", "bare.test", "block"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_pages_df(spark, urls):
    return create_df(spark, "url string", [(url,) for url in urls])


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_longest_matching_rule_takes_precedence(spark, broadcast_bytes):
    pages_df = with_conflicting_columns(
        create_pages_df(spark, [url for url, *_ in URL_CASES])
    )
    stale_df = pages_df.selectExpr(
        "*", "'old' AS Verdict", "'old' AS token", "'old' AS target"
    )
    classified_df = classify_urls(
        stale_df, rule_table(spark, RULES), broadcast_bytes=broadcast_bytes
    )
    assert rows(classified_df, "url", "host", "path", "rule", "verdict") == sort_rows(
        URL_CASES
    )
    assert_conflicting_columns_preserved(classified_df)
    assert ("Join" in get_physical_plan(classified_df)) == (broadcast_bytes == 0)


def test_rules_are_indexed_by_rarest_complete_token(spark):
    pages_df = create_pages_df(
        spark, ["x://shop.test/cart/", "x://shop.test/", "x://blog.test/cart/"] * 2
    )
    expected = {
        "blog.test/cart/": "blog",
        "shop.test/new": "shop",
        "sh*.test/": "test",
        "*/ca": "",
    }
    index_df = index_rules(
        rule_table(spark, [("block", rule) for rule in expected]), pages_df
    )
    assert dict(rows(index_df, "rule", "token")) == expected


def test_handles_empty_pages_or_rules(spark):
    assert classify_urls(create_pages_df(spark, []), rule_table(spark, RULES)).isEmpty()
    unmatched_df = classify_urls(
        create_pages_df(spark, ["http://a.net/"]),
        rule_table(spark, []),
        default="block",
    )
    assert rows(unmatched_df, "rule", "verdict") == [(None, "block")]


@pytest.mark.parametrize("verdict", ["deny", None])
def test_rejects_unknown_verdict(spark, verdict):
    with pytest.raises(InvalidArgumentError):
        classify_urls(
            create_pages_df(spark, []), rule_table(spark, [(verdict, "net/")])
        )
