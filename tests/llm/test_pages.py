"""URL rules and main text on pages that the tests make up."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from evtally.llm.main_text import extract_main_text, main_text
from evtally.llm.queries import UNWANTED_SITES
from evtally.llm.url_rules import UrlAutomaton, UrlRule, judge_url, site_rule, url_host, url_path


def _fits(glob: str, url: str) -> bool:
    parts = re.split(r"(\*\*|\*|\?)", glob)
    own = {"**": "(?s:.*)", "*": "[^/]*", "?": "(?s:.)"}
    return re.fullmatch("".join(own.get(p, re.escape(p)) for p in parts), url) is not None


def test_automaton_equals_regular_expressions():
    rnd = random.Random(4)
    globs = ["".join(rnd.choice(["a", "b", "/", ".", "*", "**", "?"]) for _ in range(rnd.randint(1, 9))) for _ in range(60)]
    globs = [re.sub(r"\*{3,}", "**", g) for g in globs]
    rules = [UrlRule(g, "block", g, k) for k, g in enumerate(globs)]
    urls = ["".join(rnd.choice("ab/.é") for _ in range(rnd.randint(0, 12))) for _ in range(400)]
    automaton = UrlAutomaton(rules)
    for url, won in zip(urls, automaton.first_match(urls), strict=True):
        fitting = [k for k, g in enumerate(globs) if _fits(g, url)]
        assert (automaton.rules[won].priority if won >= 0 else None) == (max(fitting) if fitting else None), url


def test_site_rules_and_odd_urls(spark):
    rules = [*site_rule("org/", "allow"), *site_rule("example.org/es/", "block")]
    cases = {
        "https://WWW.Example.ORG/es/a?b#c": ("www.example.org", "/es/a", "example.org/es/", "block"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.com/x.org/es/": ("example.com", "/x.org/es/", None, "allow"),
        "https://example.org?x=/": ("example.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(u, "extra") for u in cases], "url string, rule string")
    found = urls.select("url", url_host(F.col("url")).alias("h"), url_path(F.col("url")).alias("p"))
    rows = found.select("url", "h", "p", judge_url(F.col("h"), F.col("p"), rules).alias("j")).collect()
    assert {r["url"]: (r["h"], r["p"], r["j"]["rule"], r["j"]["verdict"]) for r in rows} == cases


def test_home_pages_of_unwanted_sites_are_blocked():
    urls = ["best-casino.example", "best-casino.example/", "best-casino.example/a/b", "example.org/casino", "example.org"]
    assert [int(won) >= 0 for won in UrlAutomaton(UNWANTED_SITES).first_match(urls)] == [True, True, True, False, False]


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
<div class="cookie-notice">We use cookies</div><div class="ad">Buy now</div>%s<aside>See also</aside>
<form><input><button>Go</button></form><div id="comments"><p>First!</p></div><footer>&copy; 2024</footer></body></html>"""


def test_article_is_kept_whole():
    body = "<article><h1>Head &amp; line</h1><p><b>One\n two<br><p>A.</p><script>x='<p>no</p>'</script><p>%s</p></article>" % ("long " * 80)
    assert main_text(PAGE % body) == "Head & line\n\nOne two\n\nA.\n\n" + ("long " * 80).strip()


def test_content_is_found_without_an_article():
    body = "<div><a>a</a><a>b</a><a>c</a></div><div>%s</div>" % "".join(f"<p>{'Sentence of the text. ' * 9}</p>" for _ in range(4))
    assert main_text(PAGE % body).count("\n\n") == 3


def test_paragraphs_in_blocks_of_their_own_are_kept():
    menu = "<div><a>a</a> <a>b</a></div>"
    for sizes in ([9, 3, 7, 1, 8], [5, 5, 90, 5, 5, 5, 5], [6]):
        texts = ["Title", *[f"{k} " + "Sentence of the text. " * n for k, n in enumerate(sizes)]]
        wanted = "\n\n".join(t.strip() for t in texts)
        for tag in ("div", "section"):
            blocks = "".join(f"<{tag}>{t}</{tag}>" for t in texts)
            assert main_text(PAGE % (menu + blocks + menu)) == wanted
        one = "<div><h1>Title</h1></div><div>%s</div>" % "".join(f"<p>{t}</p>" for t in texts[1:])
        assert main_text(PAGE % (menu + one + menu)) == wanted
    cells = "<table><tr><td>Year<td>2024</table>"
    assert "Year\n\n2024" in main_text(PAGE % ("<div>%s<p>%s</p></div>" % (f"<p>{'Sentence. ' * 30}</p>{cells}", "Sentence. " * 30)))


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>"), (4, "plain & simple"), (5, "<" * 5000)], "id int, html string")
    texts = {r["id"]: r["t"] for r in pages.select("id", extract_main_text(F.col("html")).alias("t")).collect()}
    assert texts[1] == texts[2] == texts[3] == "" and texts[4] == "plain & simple"


def test_class_names_of_wrappers_do_not_empty_a_page():
    article = "<h1>Title</h1>" + "".join(f"<p>{'Sentence of the text. ' * n}</p>" for n in (9, 2, 7))
    wanted = "\n\n".join(["Title", *[("Sentence of the text. " * n).strip() for n in (9, 2, 7)]])
    for name in ("layout has-sidebar", "entry no-comments", "navy", "page with-header", "sidebar", "widget", "comments"):
        for inner in (article, f"<article>{article}</article>"):
            assert main_text(PAGE % f'<div class="{name}">{inner}</div>') == wanted, name
    comments = "<div class='comments'>%s</div>" % f"<p>{'A long reply by a reader. ' * 60}</p>"
    assert main_text(PAGE % f"<article>{article}{comments}</article>") == wanted
    assert main_text(PAGE % f"<article><div class='entry-header'><h1>Title</h1></div>{article[14:]}</article>") == wanted


def test_the_ratio_decides_within_an_article():
    prose = f"<p>{'Sentence of the text. ' * 9}</p>"
    # The same elements and names: only the text in them differs.
    for words, stays in ((2, False), (400, True)):
        promo = f"<div class='promo'><p>{'Offer ' * words}</p></div>"
        assert ("Offer" in main_text(PAGE % f"<article><h1>Title</h1>{prose}{promo}</article>")) == stays
    links = "<ul><li><a href=x>Share</a><li><a href=y>Print</a></ul>"
    assert "Share" not in main_text(PAGE % f"<article><h1>Title</h1>{prose}{links}</article>")
    assert "Share" in main_text(PAGE % f"<article><h1>Title</h1>{prose}{links}{prose}</article>")
    assert main_text(PAGE % f"<article><h1>Title</h1>{prose}<p><a href=x>Source</a></p></article>").endswith("Source")


def test_deep_nesting_takes_linear_time():
    for tag in ("div", "b", "section class=ad", "span"):
        start = time.monotonic()
        assert main_text(f"<{tag}>x" * 100_000).count("x") > 0 or "ad" in tag
        assert time.monotonic() - start < 20, tag
