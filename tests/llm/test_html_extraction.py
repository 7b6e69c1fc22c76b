"""Tests for main-text extraction on pages with known articles. Pages built here, even malformed ones, are synthetic."""

import html
import re

from ratecast.llm import html_extraction, queries
from ratecast.llm.corpus import SCHEMAS
from ratecast.llm.html_extraction import ExtractionSettings, extract_main_text
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.samples import make_prose

PAGE_SCHEMA = SCHEMAS["pages"]
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "plain  text &amp; more": "plain text & more",
    "<p>un<b>bro</b>ken<br>line<p>1 < 2 &lt;p&gt; &#x1F600;\n\tend": "unbroken line 1 < 2 <p> \U0001f600 end",
    "<title>t</title><style>p{}</style><SCRIPT>a='</p>'</SCRIPT ><!-- <p>x --><p a='>'>kept</p><script>cut": "kept",
    "<header>h</header><nav>n</nav><div class='side-ad'>a</div><p>kept<aside>s</aside><form>f</form><footer>f": "kept",
    "<p>lead</p><article><header><h1>A</h1>by me</header>text<div id=comments><article>c</article></div>": "A text",
    "<body class='sidebar'><div class='has-sidebar'><p class=ad>a<p>kept <span class=share>s</span></div></i>": "kept",
    "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><div hidden>h</div><p>see <a>this</a> too": "see this too",
    "<div>" * 20_000
    + "deep"
    + "<p>word" * 20_000
    + "<a href='": " ".join(["deep", *["word"] * 20_000]),
}


def test_extracts_article_text_from_sample_pages(spark, small, sample):
    expected = []
    for page_id, url, page in sample("pages", "page_id", "url", "html"):
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        queries.html_extraction(spark, small).select(
            "page_id", "url", "text", "n_chars"
        ),
        expected,
    )


def test_uses_only_markup_for_single_page_hosts(documents):
    pages_df = documents(
        [
            (n, f"http://host{n}.example/", page)
            for n, page in enumerate(SINGLE_PAGE_CASES)
        ],
        PAGE_SCHEMA,
    )
    assert collect_sorted_rows(extract_main_text(pages_df), "page_id", "text") == list(
        enumerate(SINGLE_PAGE_CASES.values())
    )


def test_detects_template_without_semantic_markup_across_host_shards(
    documents, no_broadcasts
):
    def make_page(host: str, body: str) -> str:
        header = f"<div><div>Start</div><div>{make_prose(host, 12)}</div></div>"
        return f"{header}<div><p>{body}</p></div><div>{make_prose(host * 2, 9)}</div>"

    hosts = ["hot.example"] * 90 + ["other.example"] * 3 + [""] * 3
    # The first host's boilerplate counts as content on other hosts, as does a line shared by only a few of its pages.
    bodies = [
        make_prose("hot.example" if n == 90 else n if n > 1 else "both", 12)
        for n in range(len(hosts))
    ]
    urls = [
        f"https://u@{host.upper()}:80/{n}" if host else None
        for n, host in enumerate(hosts)
    ]
    rows = [(n, urls[n], make_page(host, bodies[n])) for n, host in enumerate(hosts)]
    result_df = extract_main_text(
        documents([*rows, rows[-1]], PAGE_SCHEMA), ExtractionSettings(shard_pages=30)
    )
    assert collect_sorted_rows(result_df, "page_id", "text", "n_template_blocks") == [
        (n, bodies[n], 3) for n in [*range(96), 95]
    ]


def test_detects_per_section_templates_on_large_host(documents, no_broadcasts):
    # Every twentieth page quotes the same line, which is below the template frequency threshold.
    bodies = [make_prose(n if n % 20 else "quoted", 30) + f" {n}" for n in range(400)]
    pages = [
        f"<div>{make_prose(f'section {n % 4}', 12)}</div><p>{body}"
        for n, body in enumerate(bodies)
    ]
    result_df = extract_main_text(
        documents(
            [(n, f"http://a.example/{n}", page) for n, page in enumerate(pages)],
            PAGE_SCHEMA,
        )
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == list(enumerate(bodies))


def test_removes_template_in_single_page_shards_and_counts_duplicates_once(documents):
    bodies = [make_prose(min(n, 9), 30) for n in range(50)]
    rows = [
        (n, f"http://a.example/{n}", f"<div>{make_prose('top', 12)}</div><p>{body}")
        for n, body in enumerate(bodies)
    ]
    result_df = extract_main_text(
        documents(rows, PAGE_SCHEMA), ExtractionSettings(shard_bytes=50)
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == list(enumerate(bodies))


def test_removes_article_blocks_only_if_on_nearly_every_page(documents):
    articles = [
        [make_prose(n, 40), *[make_prose("quoted", 15)] * (n % 2)] for n in range(10)
    ]
    pages = [
        f"<article><p>{'<p>'.join(paragraphs)}<p>{make_prose('please share', 10)}</article>"
        for paragraphs in articles
    ]
    result_df = extract_main_text(
        documents([(None, "http://a.example/", page) for page in pages], PAGE_SCHEMA)
    )
    assert_same_rows(
        result_df.select("text"), [(" ".join(paragraphs),) for paragraphs in articles]
    )


def test_shuffles_only_candidate_template_runs(spark, documents, monkeypatch):
    shuffled_runs = spark.sparkContext.accumulator(0)
    original_count_runs = html_extraction._count_runs

    def count_runs_spy(runs):
        shuffled_runs.add(len(runs["key"]))
        return original_count_runs(runs)

    monkeypatch.setattr(html_extraction, "_count_runs", count_runs_spy)
    # The first line exactly meets the template frequency threshold; the second is one page short.
    lines = [
        make_prose("enough" if n < 32 else "too few" if n < 63 else f"own {n}", 12)
        for n in range(200)
    ]
    rows = [
        (n, f"http://a.example/{n}", f"<div>{line}</div><p>{make_prose(n, 100)}")
        for n, line in enumerate(lines)
    ]
    result_df = extract_main_text(
        documents(rows, PAGE_SCHEMA), ExtractionSettings(shard_pages=4)
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (n, f"{lines[n]} " * (n >= 32) + make_prose(n, 100)) for n in range(200)
    ]
    assert 200 < shuffled_runs.value < 1000


def test_handles_empty_input(documents):
    assert extract_main_text(documents([], PAGE_SCHEMA)).count() == 0
