import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocklight.llm.html_text import LineBlocks, extract_main_text
from stocklight.llm.queries import page_texts
from tests.llm.corpus import to_multiset, generate_text, read_table_as_dict, table

main_text = LineBlocks().main_text
FIRST = generate_text(1, 60)
SECOND = generate_text(2, 50)
OTHER = generate_text(3, 25)
MENU_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{number}'>Section {number}</a>" for number in range(6))
    + "</ul>"
)


def test_text_regions_span_from_density_rise_to_drop():
    lengths = [5, 0, 0, 0, 8, 0, 200, 90, 0, 0, 0, 0, 7]
    assert list(LineBlocks(window=3).stretches(lengths)) == [
        (slice(0, 1), 5),
        (slice(4, 8), 290),
        (slice(12, 13), 7),
    ]


def test_text_density_alone_finds_article_among_plain_divs():
    page = (
        f"<div>{MENU_HTML}</div><div><p>Buy now!</p></div><div><h2>Title</h2><p>{FIRST}</p><p>Yes.</p>"
        f"<ul><li>one<li>two</ul><p>{SECOND}</p></div><div><p>{OTHER}</p></div><div><p>Imprint</p></div>"
    )
    assert main_text(page).split("\n\n") == [
        "Title",
        FIRST,
        "Yes.",
        "one",
        "two",
        SECOND,
    ]


def test_extracts_non_contiguous_article_with_div_paragraphs():
    page = f"<div><p>{FIRST}</p></div><div><p>Buy now!</p></div><div><div>{SECOND}</div><div>The end.</div></div>"
    assert main_text(page).split("\n\n") == [FIRST, SECOND, "The end."]


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>Site</h1></div><div><h1>Hi</h1><p>{0}</p><p>End.</p></div><div><p>{1}</p><p>Agreed.</p></div>",
        "<div><h1>Hi</h1></div><div><div><p>{0}</p><div><div><p>Buy now!</p></div></div><p>End.</p></div></div>",
        "<div>We use cookies.</div><h1>Hi</h1><p>{0}<p>End.",
        "<table><tr><td><p>{1}</td><td><h1>Hi</h1><p>{0}<p>End.</td><td><p>{1}</td></tr></table>",
    ],
)
def test_headline_distinguishes_article_from_unmarked_boilerplate(layout):
    assert main_text(layout.format(FIRST, SECOND)).split("\n\n") == [
        "Hi",
        FIRST,
        "End.",
    ]


@pytest.mark.parametrize(
    "surrounding",
    [
        "<header><h1>Site</h1><p>{}</p></header>",
        "<aside><article><p>{}</p></article></aside>",
        "<footer>{}</footer>",
        "<div class='cookieNotice'>{}</div>",
        '<section id="comments"><article><p>{}</p></article></section>',
        "<form><label>{}</label><input value='a>b'></form>",
        "<div style='display: none'>{}</div>",
        "<p class=ad>{}",
        "<SCRIPT>document.write('<p>{}</p>')</SCRIPT >",
        "<!-- <p>{}</p> -->",
    ],
)
def test_removes_boilerplate_regardless_of_length(surrounding):
    boilerplate = surrounding.format(generate_text(4, 400))
    assert (
        main_text(
            f"<body>{boilerplate}<div><h1>Hi</h1><p>{FIRST}</p></div>{boilerplate}"
        )
        == f"Hi\n\n{FIRST}"
    )


def test_keeps_article_element_content_except_ads_and_menus():
    page = (
        f"<div>{FIRST}</div><article><header><h1>A</h1></header><div><div><p>b</div></div><div class=ad>{OTHER}</div>"
        f"{MENU_HTML}<p><a href=x>a lone link</a></p></article>"
    )
    assert main_text(page) == "A\n\nb\n\na lone link"


def test_wrapper_containing_headline_is_not_treated_as_boilerplate():
    page = f"<form><div class='sidebar-layout'><h1>Hi</h1><p>{FIRST}</p><div class=sidebar>{SECOND}</div></div></form>"
    assert main_text(page) == f"Hi\n\n{FIRST}"
    assert (
        main_text("<div class='fixed-header'><article><h1>Hi</h1>there")
        == "Hi\n\nthere"
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1>Hi</h1><p>{0}<section><h2>Comments</h2><article><p>{1}</article></section></article>",
        "<article><h1>Hi</h1><p>{0}<article><p>{1}</article></article>",
        "<div><h1>Hi</h1><p>{0}<h3>3 Comments</h3><h4>Someone says</h4><p>{1}<h3>Leave a Reply</h3></div>",
        "<div><h1>Hi</h1><p>{0}<div id=disqus_thread><p>{1}</div><ins class=adsbygoogle>{1}</ins></div>",
        "<article><h1>Hi</h1><p>{0}<video>{1}</video><ol class=commentlist><li>{1}</ol></article>",
        "<article class='post comments-open'><h2>Hi</h2><p>{0}</article>",
        "<div class=content-sidebar-wrap><article><h2>Hi</h2><p>{0}</article><div class=sidebar>{1}</div></div>",
        "<form><div class=menu>{1}</div><div><h2>Hi</h2><p>{0}</div></form>",
        "<div class=sidebar><h1>More</h1><p>{1}</div><article><h2>Hi</h2><p>{0}</article>",
        "<div><h1>Hi</h1><p>{0}</div><div class=comments-area><article><h1>No!</h1><p>{1}</article></div>",
        "<div class=cookie-notice><h1>Privacy</h1><p>{1}</div><div><h1>Hi</h1><p>{0}</div>",
        "<div><h1><a href='/'>Site</a></h1></div><article><h2>Hi</h2><p>{0}</article><div><p>{1}</div>",
        "<div><h2>Hi</h2><p>{0}</div><div><article><p>Read on</article></div>",
    ],
)
def test_misleading_attributes_and_headings_do_not_affect_extraction(layout):
    assert main_text(layout.format(FIRST, generate_text(4, 200))) == f"Hi\n\n{FIRST}"


@pytest.mark.parametrize(
    "part, blocks",
    [
        (
            "<pre><code>x = 1 <span class=comment># one</span></code></pre>",
            ["x = 1 # one"],
        ),
        (
            "<section id=related-work><h2>Related work</h2><p>None.</section>",
            ["Related work", "None."],
        ),
        (
            "<h2>Comments</h2><p>Use #.<h2>Loops</h2><p>Use for.",
            ["Comments", "Use #.", "Loops", "Use for."],
        ),
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(part, blocks):
    assert main_text(f"<article><h1>Hi</h1><p>{FIRST}{part}</article>").split(
        "\n\n"
    ) == ["Hi", FIRST, *blocks]


def test_keeps_subheading_in_separate_container():
    page = f"<div><p>{FIRST}</div><div><h2>Later</h2></div><div><p>{SECOND}</div>"
    assert main_text(page).split("\n\n") == [FIRST, "Later", SECOND]


@pytest.mark.parametrize(
    "parent", ["<main>{}</main>", "<body><div>{}</div></body>", "<body>{}</body>"]
)
@pytest.mark.parametrize("headline", [["Hi"], []])
@pytest.mark.parametrize(
    "words", [(200, 200, 200, 200), (160, 240, 240), (30, 900, 30, 200), (200, 190)]
)
def test_keeps_all_sibling_sections_of_article(parent, headline, words):
    texts = [generate_text(seed, num_words) for seed, num_words in enumerate(words)]
    sections = (
        "<div>"
        + "".join(f"<h1>{text}</h1>" for text in headline)
        + "<p>"
        + "</div><div><p>".join(texts)
    )
    assert (
        main_text(parent.format(f"{sections}</div>")).split("\n\n") == headline + texts
    )


def test_keeps_nested_and_short_sections_and_drops_interleaved_boilerplate():
    page = (
        f"<main><div><div><h1>Hi</h1><p>{FIRST}</div><div><p>{SECOND}</div></div><div class=ad>{generate_text(4, 200)}</div>"
        f"<div><p>Buy now!</div><div><div><p>{OTHER}</div><div><h2>Result</h2><p>It works.</div></div>"
        f"<div><h2>2 Comments</h2><p>{generate_text(5, 200)}</div></main>"
    )
    assert main_text(page).split("\n\n") == [
        "Hi",
        FIRST,
        SECOND,
        OTHER,
        "Result",
        "It works.",
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<div><p>{2}</div><div><div><h1>Hi</h1><p>{0}</div><div><p>{1}</div></div><div><p>{2}</div><div><p>{2}</div>",
        "<main><div><p>{2}</div><div><h1>Hi</h1><p>{0}</div><div><p>{1}</div></main><div><p>{0}<p>{1}</div>",
        "<main><article><h1>Hi</h1><p>{0}<p>{1}</article><article><h2>Next</h2><p>{2}</article></main>",
        "<div><table><tr><td><h1>Hi</h1><p>{0}<p>{1}</td><td><h2>About</h2><p>{0}<p>{1}</td></tr></table></div>",
    ],
)
def test_excludes_unmarked_boilerplate_around_sections(layout):
    assert main_text(layout.format(FIRST, SECOND, OTHER)).split("\n\n") == [
        "Hi",
        FIRST,
        SECOND,
    ]


def test_normalizes_html_entities_whitespace_and_inline_markup():
    page = "<article><p> a\n\t<b>b</b><i>c</i> &lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;1 < 2<br>d<br> <br>e</article>"
    assert main_text(page) == "a bc <p> &amp; é😀 1 < 2 d\n\ne"
    assert main_text(f"<p>&#{'9' * 5_000};&#{'0' * 5_000}65;</p>") == "�A"


def test_page_without_article_returns_empty_text():
    assert (
        main_text(
            f"<title>T</title><div>{MENU_HTML}</div><div class=ad>{OTHER}</div><article> </article>"
        )
        == ""
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "</div>",
        "<a ",
        "<p><b>x",
        "<!--",
        "<script>",
        '<a b="',
        "<div class=ad><h1>",
    ],
)
def test_malformed_html_is_parsed_in_linear_time(piece):
    start_time = time.process_time()
    main_text(piece * 40_000)
    assert time.process_time() - start_time < 10


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<div>",
                "</div>",
                "<article>",
                "<nav>",
                "<a>",
                "<br>",
                "<",
                "x",
                " ",
                "&",
            ]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_handles_null_empty_long_and_duplicate_pages(spark):
    paragraphs = [generate_text(seed, 50) for seed in range(3_000)]
    rows = [
        (1, None, "old"),
        (2, "", None),
        (None, "<p>x", ""),
        (None, "<p>x", ""),
        (3, "<p>".join(paragraphs), ""),
    ]
    pages_df = table(spark, rows, "page_id bigint, html string, text string")
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == pages_df.drop("html").columns
    expected = [
        (1, ""),
        (2, ""),
        (None, "x"),
        (None, "x"),
        (3, "\n\n".join(paragraphs)),
    ]
    assert to_multiset(extracted_df.select("page_id", "text").collect()) == to_multiset(
        expected
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_corpus_articles_without_article_tag(extract):
    for page in read_table_as_dict(extract, "pages", "page_id", "html").values():
        assert main_text(re.sub("<(/?)article>", r"<\1div>", page)) == main_text(page)


def test_extracted_text_matches_article_for_every_corpus_page(spark, extract):
    def get_article_text(page):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_table_as_dict(extract, "pages", "page_id", "html")
    rows = page_texts(spark, extract).collect()
    assert {row.page_id: (row.text, row.n_chars) for row in rows} == {
        page_id: (get_article_text(page), len(get_article_text(page)))
        for page_id, page in pages.items()
    }
