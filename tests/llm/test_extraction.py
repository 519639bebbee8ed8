"""Tests for main text extraction. All pages are synthetic."""

import html
import re

import pytest

from cartwarden.llm import extraction, queries
from cartwarden.llm.page_outline import parse_outline
from tests.llm.support import generate_text, read_sample_table, with_conflicting_columns
from tests.support import settings, tuples


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(
            2
        )
    )


def extract_single_host_texts(spark, html_pages):
    rows = [(n, f"//a.example/{n}", page) for n, page in enumerate(html_pages)]
    return [
        text
        for _, text in tuples(
            extraction.extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
        )
    ]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a &amp;lt; b&#33;&nbsp;\n c<p>d<b>e</b><br>f</P>",
            ["a &lt; b! c", "de f"],
        ),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no</p> --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<nav><ul><li><a>no</a></ul></nav>1 < 2<footer>no</footer><aside>no</aside><form>no</form>",
            ["1 < 2"],
        ),
        (
            '<p class="ad">no<p>yes<div id=comments><article>no</article></div><i hidden>no</i>',
            ["yes"],
        ),
        (
            "<header>no</header><article><header><h1 id=ad>yes</h1></header><footer>no</footer>",
            ["yes"],
        ),
        (
            '<div class="page-with-sidebar road">yes</div><form><main>too</main>no</form>',
            ["yes", "too"],
        ),
        (
            '<ul><li class="promo">no<li>one<li>two</ul></div></span>three',
            ["one", "two", "three"],
        ),
        (
            '<div role="navigation">no</div><div style="display: none">no</div><svg/>yes<a href="cut',
            ["yes"],
        ),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
    ],
    ids=range(10),
)
def test_parse_outline_extracts_text_blocks(markup, blocks):
    assert parse_outline(markup).blocks == blocks


def test_extracts_articles_from_sample_pages(spark, sample_shop):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    texts = {
        row["page_id"]: extract_article(row["html"])
        for row in read_sample_table(sample_shop, "pages")
    }
    expected = sorted((page_id, text, len(text)) for page_id, text in texts.items())
    assert (
        tuples(queries.main_texts(spark, sample_shop), "page_id", "text", "n_chars")
        == expected
    )


def test_host_consensus_selects_article_over_longer_ad(spark):
    def make_page(post_id: int, article: str) -> str:
        return f'<div class="x">{generate_text("offer", 30)}</div><div class="y post-{post_id}"><p>{article}</p></div>'

    rows = [
        (
            n,
            f"https://{'A.example:80' if n else 'a.example'}/{n}",
            make_page(n, generate_text(n, 200)),
        )
        for n in range(3)
    ]
    rows += [
        (3, "http://a.example/short", make_page(3, "short")),
        (4, "http://b.example/", make_page(4, "short")),
    ]
    rows += [
        (5, "http://a.example/other", "<section>another template</section>"),
        (6, "//a.example", make_page(6, "")),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = tuples(
            extraction.extract_main_text(make_pages_df(spark, rows)),
            "page_id",
            "text",
            "path",
            "by_consensus",
        )
    assert actual[3:] == [
        (3, "short", "body > div.post-#.y", True),
        (4, generate_text("offer", 30), "body > div.x", False),
        (5, "another template", "body > section", False),
        (6, "", "body > div.post-#.y", True),
    ]


@pytest.mark.parametrize("names", [("part", "part"), ("c1", "c2"), ("", "")])
def test_extracts_multipart_article_on_host_with_single_part_articles(spark, names):
    first = generate_text("first", 100)
    second = generate_text("second", 80)
    rows = [
        (
            n,
            f"//a.example/{n}",
            f'<div class="{names[0]}">{generate_text(n, 100)}</div>',
        )
        for n in range(3)
    ]
    multipart_html = f'<div class="{names[0]}">{first}</div><div class="x">offer</div><div class="{names[1]}">{second}</div>'
    actual = tuples(
        extraction.extract_main_text(
            make_pages_df(spark, [*rows, (3, "//a.example/3", multipart_html)])
        ),
        "page_id",
        "text",
    )
    assert actual[3] == (3, f"{first}\n{second}")


@pytest.mark.parametrize(
    "part",
    [
        "<section>{}</section>",
        '<div class="part-{n}">{}</div>',
        "<div><div>{}</div></div>",
    ],
)
def test_extracts_all_parts_regardless_of_count_or_length(spark, part):
    articles = [[generate_text(n, 100)] for n in range(2)]
    articles += [
        [generate_text(n, 100) for n in range(2000)],
        ["a short lead", generate_text("middle", 300), "the end"],
    ]
    html_pages = [
        "".join(part.format(text, n=n) for n, text in enumerate(parts))
        for parts in articles
    ]
    assert extract_single_host_texts(spark, html_pages) == [
        "\n".join(parts) for parts in articles
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<div>Our site</div><div>{}</div>",
        '<div class="col-8">{}</div><div class="col-4">About us</div>',
    ],
)
def test_excludes_boilerplate_with_same_dom_path_as_article(spark, layout):
    articles = [generate_text(n, 100) for n in range(3)]
    assert extract_single_host_texts(spark, map(layout.format, articles)) == articles


def test_computes_consensus_per_host_template(spark):
    html_pages, articles = [], []
    for name in "abcdef":
        articles += [
            generate_text((name, 0), 100),
            generate_text((name, 1), 100),
            f"short {name}",
        ]
        html_pages += [
            f'<div class="x{name}">{generate_text(name, 30)}</div><div class="{name}">{text}'
            for text in articles[-3:]
        ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert extract_single_host_texts(spark, html_pages) == articles


def test_prefers_article_over_teaser_empty_container_or_repeated_ad(spark):
    layouts = ['<div class="a">{}</div>'] * 5
    layouts += [
        '<div class="a">a teaser</div><div class="b">{}</div>',
        '<div class="a"></div><div class="c">{}',
    ] * 2
    articles = [generate_text(n, 100) for n in range(len(layouts))] + ["short", "brief"]
    layouts += [
        f'<div class="x">{generate_text("offer", 30)}</div><div class="a">{{}}</div>'
    ] * 2
    assert (
        extract_single_host_texts(spark, map(str.format, layouts, articles)) == articles
    )


def test_handles_nulls_duplicates_long_pages_and_empty_input(spark):
    long_page_blocks = [generate_text(n, 100) for n in range(2000)]
    rows = [
        (1, None, "<p>a"),
        (1, None, "<p>a"),
        (2, "?", None),
        (None, "", ""),
        (3, "x", "<nav>only a menu</nav>"),
    ]
    rows.append(
        (4, "x", "".join(f"<section>{block}</section>" for block in long_page_blocks))
    )
    actual = tuples(
        extraction.extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
    )
    assert actual == [
        (None, ""),
        (1, "a"),
        (1, "a"),
        (2, ""),
        (3, ""),
        (4, "\n".join(long_page_blocks)),
    ]
    assert extraction.extract_main_text(make_pages_df(spark, [])).isEmpty()
