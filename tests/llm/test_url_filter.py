"""Test URL rule matching and block propagation through redirects. All sites are fictitious."""

from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_corpus_df
from tests.support import collect_sorted
from touchline.llm import urls
from touchline.llm.url_filter import filter_urls

pytestmark = pytest.mark.usefixtures("side_by_side")

RULES = [
    ("bad.test", "/", "block"),
    ("bad.test", "/fine/", "allow"),
    ("GOOD.test", None, "allow"),
    ("tie.test", "/", "block"),
    ("tie.test", "/", "allow"),
    ("a.even.test", "/", "block"),
    ("even.test", "/ab", "allow"),
    (None, "/", "block"),
    ("other.test", "/", None),
]


def make_canonical_html(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head>'


def run_url_filter(spark, pages, redirects=()):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    redirects = spark.createDataFrame(redirects, "url string, location string")
    return filter_urls(pages, rules, redirects)


def test_blocks_propagate_to_all_aliases_unless_one_is_explicitly_allowed(spark):
    meta_refresh = "<META HTTP-EQUIV=Refresh CONTENT=\"0; URL='//mirror.test/a#top'\">"
    cases = [
        (
            "http://mirror.test/a",
            make_canonical_html("https://www.bad.test/x"),
            "block",
            "blocked_alias",
        ),
        ("http://far.test/", meta_refresh, "block", "blocked_alias"),
        ("HTTPS://Mirror.test/a#same-address", None, "block", "blocked_alias"),
        ("http://mirror.test/a?another=page", "", "allow", "default"),
        ("http://hop.test/0", None, "block", "blocked_alias"),
        (
            "http://bad.test/spam",
            make_canonical_html("http://good.test/"),
            "block",
            "rule",
        ),
        ("http://good.test/", None, "allow", "rule"),
        (
            "http://fan.test/",
            make_canonical_html("http://good.test"),
            "allow",
            "allowed_alias",
        ),
        ("http://loop.test/a", make_canonical_html("b"), "allow", "default"),
        ("http://loop.test/b", make_canonical_html("/a"), "allow", "default"),
        (
            "http://quote.test/",
            f"<!-- {make_canonical_html('http://bad.test/')} -->",
            "allow",
            "default",
        ),
        (None, make_canonical_html("http://bad.test/"), "allow", "default"),
    ]
    redirect_chain = [(f"http://hop.test/{n}", f"{n + 1}") for n in range(40)]
    redirects = [
        *redirect_chain,
        ("http://hop.test/40", "http://bad.test/end"),
        (None, None),
    ]
    pages = create_corpus_df(
        spark, "pages", [(n, *case[:2]) for n, case in enumerate(cases)]
    )
    actual = collect_sorted(
        run_url_filter(spark, pages, redirects), "page_id", "verdict", "reason"
    )
    assert actual == [(n, *case[2:]) for n, case in enumerate(cases)]


def test_each_row_matches_longest_rule_with_allow_as_tiebreaker(spark):
    cases = [
        (None, "http://x.bad.test/fine/y", "bad.test/fine/", "allow"),
        (1, "http://bad.test/fine", "bad.test/", "block"),
        (1, "http://bad.test/fine", "bad.test/", "block"),
        (1, "http://notbad.test/", None, "allow"),
        (2, "http://good.test", "good.test", "allow"),
        (3, "http://tie.test/", "tie.test/", "allow"),
        (4, "http://a.even.test/abc", "even.test/ab", "allow"),
        (5, "http://other.test/", None, "allow"),
        (
            6,
            "http://" + "a." * 50_000 + "bad.test/" + "b/" * 50_000,
            "bad.test/",
            "block",
        ),
    ]
    pages = create_corpus_df(spark, "pages", [case[:2] for case in cases])
    pages = pages.selectExpr("*", "0 AS key", "1 AS rule", "2 AS Host", "3 AS address")
    actual = collect_sorted(
        run_url_filter(spark, pages), "page_id", "url", "rule", "verdict", "key"
    )
    assert actual == [(*case, 0) for case in cases]


def test_resolve_url_matches_urljoin(spark):
    base_url = "http://a.test/b/c/d;p?q"
    references = """g ./g g/ /g //g.test/ ?y g?y #s g#s ;x . ./ .. ../ ../g ../.. ../../g ../../../g
        /./g /../g g. ..g ./../g ./g/. g/./h g/../h g?y/../x https://z.test/p?q=http://r""".split()
    df = spark.createDataFrame(
        [(r, urljoin(base_url, r)) for r in references], ["link", "url"]
    )
    resolved = urls.resolve_url(F.lit(base_url), F.col("link"))
    assert (
        collect_sorted(
            df.filter(~resolved.eqNullSafe(urls.normalize_url(F.col("url"))))
        )
        == []
    )


def test_extract_alias_urls_handles_tag_syntax_variants(spark):
    cases = {
        "<link href='/a?x=1&amp;y=2' REL='alternate canonical'/>": ["/a?x=1&y=2"],
        "<link\nrel=canonical data-href=no href=/b>": ["/b"],
        '<meta content="5;/c" http-equiv="refresh"><link rel=canonical href=" /d ">': [
            "/c",
            "/d",
        ],
        '<link rel="stylesheet" href="canonical.css"><meta http-equiv="refresh" content="30">': [],
        f"<script>write('{make_canonical_html('/e')}')</script><p>{'<link ' * 20_000}": [],
    }
    df = spark.createDataFrame([(html,) for html in cases], "html string")
    assert (
        dict(collect_sorted(df.select("html", urls.extract_alias_urls(F.col("html")))))
        == cases
    )
