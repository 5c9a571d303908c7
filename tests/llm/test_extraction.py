"""Test article extraction on synthetic pages, with and without per-host template consensus."""

import pytest

from tests.llm.samples import write_source, prose
from tests.support import assert_same_rows
from topcut.llm.extraction import html_extraction, extract_main_text

ONE, TWO, OTHER = (prose(seed, 12) for seed in range(3))
LONG = OTHER * 9
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
BODY_WITH_H2 = BODY.replace("h1", "h2")
ARTICLE = f"Title\n{ONE}\n{TWO}"
LINKS = "".join(f'<li><a href="/{n}">link {n}</a>' for n in range(5))


@pytest.mark.parametrize(
    "html",
    [
        f"""<!DOCTYPE html><html><head><title>x</title><style>p{{}}</style><script>"</p>"</script>
            <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav>
            <!-- <p>{OTHER} --><article>{BODY}</article><aside>{LONG}</aside><footer>{OTHER}""",
        f"""<main><article><header><h1>Title</h1><p>by someone</header><div class="entry-content">
            <p>{ONE}<span class="ad">buy</span><div class="adSlot">{OTHER}</div><p>{TWO}</div>
            <form><p>{OTHER}</form><section id="comments"><article>{LONG}</article></section>""",
        f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1><div><p>{ONE}<p>{TWO}</div></div><div>(c)",
        f"<div><h1>Title</h1><section><p>{ONE}</section><section><p>{TWO}</section></div><div>(c)",
        f"<TABLE><tr><td>{LINKS}<td title='a > b'>{BODY}<tr><td>(c) someone</table>",
        f'<form><div class="sidebar-layout"><div>{BODY}<p hidden>x</div><div role=dialog>{OTHER}',
        f'<header><h2>Site</h2></header><div class="cookie-notice">{OTHER}</div>{BODY}<ul>{LINKS}',
        f"<article><h1>Title</h1><p><b>{ONE}<br><p></i></div>{TWO}</article><script>never closed",
        f'<div class="c1">{BODY}</div><div class="c2">{f"<div><p>{OTHER}</div>" * 3}</div>',
        f'<div class="post comments-open">{BODY}</div><div class="comments"><p>{LONG}</div>',
        f"<div><h1>Title</h1><div>{ONE}</div><div>{TWO}</div></div><div>(c) someone</div>",
        "<div><b>" * 20_000 + BODY,
        f"""<header><h1>Site</h1></header><div class="content-sidebar-wrap">
            <div class="post">{BODY_WITH_H2}</div><div class="sidebar"><p>{LONG}</div></div>""",
        f'<form id="page"><article>{BODY_WITH_H2}</article><aside>{LONG}</aside></form>',
        f"<form><nav>{LINKS}</nav><div>{BODY_WITH_H2}</div><footer>{OTHER}</footer></form>",
        f'<article class="ad-free share-enabled">{BODY_WITH_H2}</article>',
        f'<article>{BODY_WITH_H2}</article><div class="related-posts"><article>{LONG}</article>',
        f'<div>{BODY_WITH_H2}</div><div class="related"><article>{LONG}</article></div>',
        f'<div class="post">{BODY_WITH_H2}</div><div id="comments"><h1>Comments</h1><p>{LONG}',
        f'<main><article>{BODY}</article><ol class="commentlist"><li><article><p>{LONG}</ol>',
        f"<!--><script>x</script y><!-- x --!><article>{BODY}</article>",
        f'<a name="top"><font><div><h1 id="side-effects">Ti</font>t</a>le</h1><p>{ONE}<p>{TWO}',
        f'<nav><a href="/">never closed</nav><div>{BODY}</div><div>(c) someone</div>',
    ],
    ids=lambda html: html[:20],
)
def test_extracts_only_article_text(html):
    assert extract_main_text(html)[0] == ARTICLE


def test_decodes_entities_and_normalizes_whitespace_within_blocks():
    html = "<main><p> a\n\t<i>b</i>c &amp;lt; &eacute;&#x1F525; 1 < 2 <ul><li>x<li><a>y</a></ul>z"
    assert extract_main_text(html)[0] == "a bc &lt; é🔥 1 < 2\nx\ny\nz"


@pytest.mark.parametrize(
    ("block", "text"),
    [
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (
            "<p><a>this one</a>, <a>another</a> and <a>a third</a>",
            "this one, another and a third",
        ),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#0; &#", "\ufffd A \ufffd &#"),
    ],
    ids=["listing", "linked sentence", "overlong references"],
)
def test_preserves_unusual_article_blocks(block, text):
    menu = "<p><a>Previous</a> | <a>Contents</a> | <a>Following</a>"
    assert (
        extract_main_text(f"<article>{BODY}{block}{menu}</article>")[0]
        == f"{ARTICLE}\n{text}"
    )


def test_content_section_is_not_misclassified_as_boilerplate_by_id():
    def make_page(*headings):
        sections = (
            f'<section id="{heading.lower().replace(" ", "-")}"><h2>{heading}</h2><p>{OTHER}'
            for heading in headings
        )
        form = f'<form id="subscribe"><h2>Subscribe</h2><p>{OTHER}</form>'
        return f"<article>{BODY}{form}{'</section>'.join(sections)}</article>"

    section_text = f"Dosage\n{OTHER}\nSide effects\n{OTHER}"
    assert (
        extract_main_text(make_page("Dosage", "Side effects", "Comments"))[0]
        == f"{ARTICLE}\n{section_text}"
    )
    assert extract_main_text(make_page("Related posts", "Share this"))[0] == ARTICLE


def test_form_only_page_returns_empty_text():
    assert (
        extract_main_text(
            f"<form><p>{OTHER}<input name=user><button>Log in</button></form>"
        )[0]
        == ""
    )


def test_host_consensus_corrects_outlier_pages(spark, tmp_path):
    boilerplate = prose(99, 12) * 3

    def make_page(page_id, article):
        return f'<div class="box{page_id} odd"><p>{article}</div><div class="extra"><p>{boilerplate}'

    articles = [
        *(prose(n, 12) * 9 for n in range(3)),
        *(f"short {n}" for n in range(6)),
        "",
    ]
    host = "https://WWW.a.example:80"
    cases = [
        ((n, f"{host}/{n}", make_page(n, text)), text)
        for n, text in enumerate(articles)
    ]
    cases += [
        ((10, "http://b.example", make_page(10, "short")), boilerplate),
        ((11, "http://a.example/other-template", f"<main>{BODY}</main>"), ARTICLE),
        *[((None, None, BODY), ARTICLE)] * 2,
        ((12, "not a url", None), ""),
        ((13, "http://a.example", "<nav>only a menu</nav>"), ""),
        ((14, "http://c.example", "<p>é" * 20_000), "\n".join("é" * 20_000)),
    ]
    extracted = html_extraction(
        spark, write_source(tmp_path, "pages", [row for row, _ in cases])
    )
    expected = [(*row[:2], text, len(text)) for row, text in cases]
    assert_same_rows(extracted.select("page_id", "url", "text", "n_chars"), expected)


def test_host_consensus_corrects_outlier_pages_for_every_template(spark, tmp_path):
    def make_page(layout, article):
        article_html = f'<div class="story-{layout}"><p>{article}</div>'
        return f'<div><span>{article_html}</span></div><div class="extra"><p>{prose(99, 12) * 3}'

    cases = [
        (make_page(layout, text), text, True)
        for layout in "abcdefghijkl"
        for text in (f"{layout} {LONG}", f"{LONG} {layout}", f"short {layout}")
    ]
    # If a page matches two templates, the one ranked higher in the vote takes precedence.
    for higher_ranked, lower_ranked in ("bk", "jk"):
        ambiguous_html = f'<div><div class="story-{lower_ranked}"><p>worse</div></div>{make_page(higher_ranked, "better")}'
        cases += [(ambiguous_html, "better", True)] * 2
    cases += [(f"<main>{BODY}</main>", ARTICLE, False), (None, "", False)]
    rows = [(None, "http://a.example", html) for html, *_ in cases] + [
        (None, None, BODY)
    ]
    extracted = html_extraction(spark, write_source(tmp_path, "pages", rows))
    expected = [*(case[1:] for case in cases), (ARTICLE, False)]
    assert extracted.filter("text LIKE 'short %'").count() == 12
    assert_same_rows(extracted.select("text", "by_consensus"), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert html_extraction(spark, write_source(tmp_path, "pages", [])).collect() == []
