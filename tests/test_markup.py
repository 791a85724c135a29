"""Test parsing HTML into elements. The malformed pages here are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from siteloom.functions.markup import comments
from siteloom.operators import content, navigation
from siteloom.operators.markup import parse_pages, scan_tags
from tests.support.tables import assert_same_rows

NESTING_CASES = {
    "": "",
    "plain < text": "",
    "<P>a<p>b<DIV>c</div>": "p p div",
    "<ul><li>a<ul><li>b<li>c</ul><li><p>d<li>e</ul>": "ul(li(ul(li li)) li(p) li)",
    "<dl><dt>a<dd>b<dt>c</dl>": "dl(dt dd dt)",
    "<select><optgroup><option>a<option>b<optgroup><option>c</select>": (
        "select(optgroup(option option) optgroup(option))"
    ),
    "<table><tr><td>a<td><p>b<tr><th>c</table><hr>": "table(tbody(tr(td td(p)) tr(th))) hr",
    "<table><caption>c<col><thead><td>a<tbody><td>b</table>": (
        "table(caption colgroup(col) thead(tr(td)) tbody(tr(td)))"
    ),
    "<table><td><table><td>a</table><td>b</table>": "table(tbody(tr(td(table(tbody(tr(td)))) td)))",
    "<td>a</td><div></span></div></p></br>": "div p br",
    "<h1>a<h2>b</h3><p>": "h1 h2 p",
    "<div/><br/><img><svg><path/><g><path/></g></svg>": "div(br img svg(path g(path)))",
    "<form><form><input></form><input>": "form(input) input",
    "<a title='a > <b>' x=\"</a>\"><i></i></a>": "a(i)",
    "<p><!-- <b> --><!--><i></i><!-- -- --!><u></u><?x <b>": "p(i u)",
    "<p><script>'</p></scripts><b>'</SCRIPT ><textarea><b></textarea>": "p(script textarea)",
    "<div></body></html><span>": "div(span)",
    "<div><a href='cut > off": "div",
    "<div><!-- cut <b> off": "div",
    "<div><script>cut <b> off": "div(script)",
}


def make_pages_df(spark, *contents):
    return spark.createDataFrame(
        list(enumerate(contents)), "file_id bigint, content string"
    )


def shape(elements, parent):
    children = [
        (element.tag, shape(elements, element["index"]))
        for element in elements
        if element.parent == parent
    ]
    return " ".join(
        f"{tag}({subtree})" if subtree else tag for tag, subtree in children
    )


def test_element_nesting_matches_browser(spark):
    parsed = (
        parse_pages(make_pages_df(spark, *NESTING_CASES)).orderBy("file_id").collect()
    )
    assert {
        markup: shape(page.elements, parent=2)
        for markup, page in zip(NESTING_CASES, parsed)
    } == NESTING_CASES


def test_html_head_and_body_are_implied(spark):
    (page,) = parse_pages(
        make_pages_df(spark, "<title>t</title><link>x<meta><body id=b>"),
        attributes=["id"],
    ).collect()
    assert shape(page.elements, None) == "html(head(title link) body(meta))"
    assert [element.tag for element in page.elements if element.id == "b"] == ["body"]


@pytest.mark.parametrize(
    ("written", "value"),
    [
        ("HREF = 'a\"b' href=second", 'a"b'),
        ("href=/a/b/ x", "/a/b/"),
        ("x=1 href", ""),
        ("data-href=x", None),
        ('href="?a&copy=1&amp;b&lt;&#65;&copy"', "?a&copy=1&b<A©"),
    ],
)
@pytest.mark.parametrize("read", [parse_pages, scan_tags])
def test_attribute_values(spark, read, written, value):
    assert (
        read(make_pages_df(spark, f"<a {written}>"), {"a"}, ["href"])
        .first()
        .elements[0]
        .href
        == value
    )


def test_scan_tags_matches_parse_pages_on_fuzzed_markup(spark):
    fragments = [
        *["<a ", "<A/", "<a>", "<abbr ", "<img\n", "</a ", "</", "<", ">", ">", "/>"],
        *["<!--", "-->", "--!>", "-", "<!", "<?", "&amp;", "&copy", "&#65"],
        *[
            "<script>",
            "<SCRIPT ",
            "</script>",
            "</scripts>",
            "<title>",
            "</title ",
            "<textarea/>",
            "</textarea>",
        ],
        *["<svg>", "</svg>", "<script/>", "<template>", "</template>", "</template>"],
        *[
            " href",
            " href=",
            "HREF = ",
            " src=",
            "=",
            "'",
            '"',
            " ",
            "\r\n",
            "\v",
            "x",
            "é🌿",
        ],
    ]
    pages_df = make_pages_df(
        spark,
        None,
        *["".join(Random(n).choices(fragments, k=30)) for n in range(16000)],
    )
    fields = ["file_id", "elements.tag", "elements.href", "elements.src"]
    parsed = (
        parse_pages(pages_df, {"a", "img", "script"}, ["href", "src"])
        .select(*fields)
        .collect()
    )
    assert sum(href is not None for page in parsed for href in page.href) > 500
    assert_same_rows(
        scan_tags(pages_df, ["a", "img", "script"], ["href", "src"]).select(*fields),
        parsed,
    )


@pytest.mark.parametrize("read", [parse_pages, scan_tags])
def test_entities_with_thousands_of_digits_are_decoded(spark, read):
    page_df = make_pages_df(
        spark, f"<a href=&#{'0' * 5000}65;&#{'9' * 5000};>&#{'0' * 5000};"
    )
    assert (
        read(page_df, {"a"}, ["href"]).first().elements[0].href
        == "A\N{REPLACEMENT CHARACTER}"
    )


@pytest.mark.parametrize(
    ("markup", "hrefs"),
    [
        ("<svg><title/><path/></svg><nav><a href=x>X</a></nav>", ["x"]),
        (
            "<svg><svg></svg><STYLE a='>' /><script/><a href=x /></svg><a href=y>",
            ["x", "y"],
        ),
        (
            "<math><title/></math><a href=x><svg/><script/><a href=no></script><a href=y>",
            ["x", "y"],
        ),
        (
            "<svg><foreignObject><style/><a href=no></style></foreignObject><style/><a href=x>",
            ["x"],
        ),
        ("<!-- <svg> --><script>'<svg>'</script><title/><a href=no>", []),
        (
            "<template><template><a href=no></template><a href=no></template><a href=x>",
            ["x"],
        ),
        (
            "<a href=x><template><!-- </template> --><script>'</template>'</script><a href=no>",
            ["x"],
        ),
    ],
)
@pytest.mark.parametrize("read", [parse_pages, scan_tags])
def test_self_closing_foreign_elements_and_nested_templates(spark, read, markup, hrefs):
    assert (
        read(make_pages_df(spark, markup), {"a"}, ["href"])
        .select("elements.href")
        .first()[0]
        == hrefs
    )


def test_outline_keeps_all_text_except_scripts_styles_and_templates(spark):
    markup = "<h1>T</h1><xmp><b>&amp;</xmp> <iframe>i</iframe><script>s</script><style>s</style><template>t</template>"
    assert (
        content.page_outline(make_pages_df(spark, markup)).first().body == "<b>&amp; i"
    )


def test_extracts_comments_outside_scripts_and_attributes(spark):
    markup = "<!--a--b--><!--><!---><p title='<!--no-->'><script><!--no--></script><!--<i>--!><!-- cut <b>"
    assert make_pages_df(spark, markup).select(comments(F.col("content"))).first()[
        0
    ] == ["a--b", "", "", "<i>", " cut <b>"]


def test_nav_links_keeps_anchors_without_href_and_skips_comments(spark):
    menu = """<nav id=bar><ul><li><a href=start.html>Start</a><li><a>More</a>
        <ul><li><a href=more/tea.html target=_blank>Tea &amp; <b>cake</b></a><!-- <li><a href=old.html>Old</a> --></ul>
        <li><a href=#bar>Close</a></ul></nav><a href=outside.html>Outside</a>"""
    links_df = navigation.nav_links(make_pages_df(spark, menu))
    assert [tuple(link)[1:6] for link in links_df.collect()] == [
        (0, 0, "start.html", None, "Start"),
        (1, 0, None, None, "More"),
        (2, 1, "more/tea.html", "_blank", "Tea & cake"),
        (3, 0, "#bar", None, "Close"),
    ]
    navigable_links = navigation.filter_navigable_links(links_df).collect()
    assert [(link.ord, link.disposition) for link in navigable_links] == [
        (0, "same_window"),
        (2, "new_window"),
    ]


def test_large_page_is_parsed_without_truncation(spark):
    n = 20_000
    page_df = make_pages_df(
        spark,
        "<nav>"
        + "".join(f"<h2>part {i}</h2><li><a href={i}>link</a></li>" for i in range(n)),
    )
    assert navigation.nav_links(page_df).agg(
        F.count("*"), F.max_by("href", "ord")
    ).first() == (n, str(n - 1))
    assert content.page_outline(page_df).agg(
        F.count("*"), F.max_by("heading", "ord")
    ).first() == (n, f"part {n - 1}")
    assert scan_tags(page_df, ["a"], ["href"]).select("elements.href").first()[
        0
    ] == list(map(str, range(n)))
    assert scan_tags(page_df, ["img"], ["src"]).first().elements == []
