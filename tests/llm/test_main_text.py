"""All pages in these tests are synthetic."""

import html
import re
from functools import cache
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siteloom.llm import jobs
from siteloom.llm.alignment import lcs_positions
from siteloom.llm.main_text import extract_main_text
from siteloom.session import changed_settings
from tests.llm.corpus import SCHEMAS, generate_text, with_conflicting_columns
from tests.support.spark import get_physical_plan
from tests.support.tables import assert_same_rows

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "plain &amp;lt; text": "plain &lt; text",
    "<title>t</title><style>p{}</style><script>'<p>x'</script><p> a \n<b>b</b>c<!-- d --><P>&#233;🌿": "a bc\n\né🌿",
    "<div>a<br>b<br> <br>c<p>d</p>e</div><ul><li>f<li>g</ul><table><td>h<td>i": "\n\n".join(
        ["a b", *"cdefghi"]
    ),
    "<header>x</header><nav>x</nav><aside>x</aside><form>x</form><p>a<p hidden>x<footer>x</footer>": "a",
    "<div id=cookieBar>x</div><div class='top ad-slot'>x</div><p class='shadow css-3ad7f'>a<div role=dialog>x": "a",
    "<div><a href=1>x</a> | <a href=2>x</a></div><p>see <a href=3>this</a> page": "see this page",
    "<p>x<article><header><h1>a</h1>x</header><p><a href=1>b</a><div class=share>x</div></article><p>x": "a\n\nb",
    "<h1>a</h1><main><article>b</article>x<section class=comments><article>x</article></section></main>": "a\n\nb",
    "<article class='post comments-open'><h1>a</h1>b</article><div id=comments>far more text</div>": "a\n\nb",
    "<p>x<div class=c1><h1>a</h1><p>long text</div><div class=c2>x</div><div class=c1>b": "a\n\nlong text\n\nb",
    "<form><div class=with-sidebar><h1>title</h1><pre><i class=comment># code</i></pre></div>": "title\n\n# code",
}


def collect_main_texts(spark, pages):
    return dict(
        extract_main_text(spark.createDataFrame(pages, SCHEMAS["pages"]))
        .drop("url")
        .collect()
    )


def make_page(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


def test_extracts_full_articles_from_sample(spark, sample):
    def extract_article(markup):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, lines))

    expected = [
        (
            row.page_id,
            row.url,
            extract_article(row.html),
            len(extract_article(row.html)),
        )
        for row in sample.rows("pages")
    ]
    assert_same_rows(jobs.page_main_text(spark, sample.folder), expected)


def test_pages_without_host_use_markup_rules_only(spark):
    texts = collect_main_texts(
        spark, [(n, None, markup) for n, markup in enumerate(SINGLE_PAGE_CASES)]
    )
    assert {
        markup: texts[n] for n, markup in enumerate(SINGLE_PAGE_CASES)
    } == SINGLE_PAGE_CASES


def test_removes_unmarked_boilerplate_by_host_and_section(spark):
    pages = [
        (
            n,
            f"http://a.example/news/{n}",
            make_page("Site", "News", f"n{n}", "Ad", f"m{n}", "End"),
        )
        for n in range(3)
    ]
    pages += [
        (
            n,
            f"https://A.example/shop/{n}?x",
            make_page("Site", f"s{n}", "Basket", "End"),
        )
        for n in range(3, 15)
    ]
    pages += [
        (15, "http://b.example/news/1", make_page("Site", "b")),
        (16, "http://a.example/news/1", None),
    ]
    expected = {n: f"n{n}\n\nm{n}" if n < 3 else f"s{n}" for n in range(15)}
    assert collect_main_texts(spark, pages) == {**expected, 15: "Site\n\nb", 16: ""}


def test_removes_only_aligned_lines_and_preserves_text_of_duplicates(spark):
    article = make_page("Top", "End", "own", "Middle", "End")
    pages = [
        (1, "x://h/a", article),
        (2, "x://h/a?again", article),
        (3, "x://h/b", make_page("Top", "Middle", "b", "End")),
    ]
    assert collect_main_texts(spark, pages) == {
        1: "End\n\nown",
        2: "End\n\nown",
        3: "b",
    }


def test_detects_boilerplate_despite_many_duplicate_and_empty_pages(spark):
    cases = []
    for host, path in {
        "repeated": "b",
        "tracked": "b?utm={}",
        "mirrored": "b{}",
    }.items():
        cases += [
            (f"x://{host}/{content}", make_page("Site", content, "End"), content)
            for content in "ac"
        ]
        cases += [
            (
                f"x://{host}/{path.format(n)}",
                make_page("Site", "own text", "End"),
                "own text",
            )
            for n in range(20)
        ]
    cases += [
        (f"x://gaps/{content}", make_page("Site", content, "End"), content)
        for content in "ac"
    ]
    cases += [(f"x://gaps/b{n}", None, "") for n in range(20)]
    texts = collect_main_texts(
        spark, [(n, url, markup) for n, (url, markup, _) in enumerate(cases)]
    )
    assert texts == {n: text for n, (_, _, text) in enumerate(cases)}


@pytest.mark.parametrize("n_slices", ["1", "16"])
def test_repeated_fetches_of_same_path_preserve_article_text(spark, n_slices):
    def make_fetches(host, n_fetches):
        contents = [("story", f"visit {n}") for n in range(n_fetches)]
        return [
            (
                f"x://{host}/b?v={n}",
                make_page("Site", *lines, "End"),
                "\n\n".join(lines),
            )
            for n, lines in enumerate(contents)
        ]

    cases = [
        *make_fetches("few", 3),
        *make_fetches("many", 40),
        *make_fetches("alias", 3),
    ]
    cases += [
        (f"x://{host}/{content}", make_page("Site", content, "End"), content)
        for host in ("few", "many", "alias")
        for content in "ac"
    ]
    cases += [
        (
            "x://alias/also-b",
            make_page("Site", "story", "visit 0", "End"),
            "story\n\nvisit 0",
        )
    ]
    cases += [
        ("x://marked/b", f"<article>story</article>{make_page(f'visit {n}')}", "story")
        for n in range(5)
    ]
    with changed_settings(spark, {"spark.sql.shuffle.partitions": n_slices}):
        texts = collect_main_texts(
            spark, [(n, url, markup) for n, (url, markup, _) in enumerate(cases)]
        )
    assert texts == {n: text for n, (_, _, text) in enumerate(cases)}


def test_keeps_quoted_line_and_removes_line_shared_by_all_articles(spark):
    lines_by_page = {n: [f"own {n}", *["quoted"] * (n < 4)] for n in range(8)}
    pages = [
        (n, f"x://h/{n}", f"<article>{make_page(*lines, 'Tell a friend')}</article>")
        for n, lines in lines_by_page.items()
    ]
    assert collect_main_texts(spark, pages) == {
        n: "\n\n".join(lines) for n, lines in lines_by_page.items()
    }


def test_skewed_host_output_is_independent_of_partition_count(spark):
    rng = Random(6)
    pages = [
        (
            n,
            f"x://{'hot' if n % 3 else n % 7}/{rng.randrange(90)}",
            make_page(*rng.sample(range(6), 4), f"own {n}"),
        )
        for n in range(300)
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([*pages, *[pages[1]] * 12], SCHEMAS["pages"]),
        "text",
        "host",
    )
    results = []
    for n_partitions in ("1", "7", "90"):
        with changed_settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            extracted_df = extract_main_text(pages_df)
            assert get_physical_plan(extracted_df).count("Exchange") == 1
            results.append(sorted(extracted_df.collect()))
    assert len(results[0]) == 312 and results[0] == results[1] == results[2]


def test_handles_long_pages_null_ids_and_empty_input(spark, corpus):
    template = [f"template {n}" for n in range(20_000)]
    content = [generate_text(n, 20) for n in range(20_000)]
    pages = [
        (None, "x://h/a", make_page(*template, *content)),
        (2, "x://h/b", make_page("b", *template)),
    ]
    assert collect_main_texts(spark, pages) == {None: "\n\n".join(content), 2: "b"}
    assert jobs.page_main_text(spark, corpus()).collect() == []


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh"])
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(data=st.data())
def test_alignment_is_longest_common_subsequence(alphabet, data):
    left, right = (data.draw(st.text(alphabet, max_size=25)) for _ in range(2))

    @cache
    def lcs_length(i, j):
        if not i or not j:
            return 0
        return max(
            lcs_length(i - 1, j),
            lcs_length(i, j - 1),
            lcs_length(i - 1, j - 1) + (left[i - 1] == right[j - 1]),
        )

    positions = lcs_positions(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[position] in right_iter for position in positions
    )
    assert len(positions) == lcs_length(len(left), len(right))
