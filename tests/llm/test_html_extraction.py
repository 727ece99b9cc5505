import html
import random
import re
from collections import Counter

import pytest

from tablefit.llm.articles import extract_articles
from tablefit.llm.dom import PageParser
from tablefit.llm.html_extraction import extract_main_text
from tablefit.llm.queries import page_articles
from tests.llm.samples import pages, random_text, read_stored_rows

# Synthetic page layouts. {} is a placeholder for non-article text that varies from page to page.
LAYOUTS = {
    "marked up": """<html><head><title>{}</title><script>var a = "</p>{}";</script></head><body>
        <header><h1>The Site</h1>{}</header><nav><a href=/>{}</a></nav><div class="cookie-bar">{}</div>
        <main><article><header><h1>HEADLINE</h1></header>BODY<div class="ad-slot">{}</div>
        <form><label>{}</label></form><p>Thanks for reading our site.</p></article>
        <section id="comments"><article><p>LONG</p></article></section></main>
        <aside><p>{}</p></aside><footer>{}</footer></body></html>""",
    "nameless boxes": """<div><div><a href=/>{}</a> | <a href=/b>{}</a></div>
        <div>We use cookies, as every site does, and you agree to that by reading on.</div>
        <div><div><h1>HEADLINE</h1>BODY<div>Share this page</div></div><div><p>{}</p></div></div>
        <div>All rights reserved. {}</div></div>""",
    "comments without a name": """<div class=x1><ul><li><a href=/>{}</a><li><a href=/>{}</a></ul></div>
        <div class=q><div class=k><h1>HEADLINE</h1><div class=t>BODY</div></div>
        <div class=z><h3>Readers say</h3><div class=u><div class=w>{}</div><p>LONG</p></div>
        <div class=u><div class=w>{}</div><p>LONG</p></div></div></div>""",
    "table": """<table><tr><td colspan=2>Welcome to the site<tr><td><a href=/>{}</a><br><a href=/>{}</a>
        <td><h1>HEADLINE</h1>BODY<td>{}</table>""",
    "all in a form": """<form class="with-sidebar"><div class=menu>{}</div>
        <div class=post><h1>HEADLINE</h1>BODY</div><div class=sidebar>LONG</div></form>""",
    "blog theme": """<body class="single has-sidebar"><div id=page><header class=site-header>
        <p>{}</p></header><div id=content><div id=primary><div class="post">
        <header class="entry-header"><h1 class=entry-title>HEADLINE</h1></header>
        <div class=entry-content>BODY</div></div><div id=comments><p>LONG</p></div></div>
        <div id=secondary class=widget-area><p>LONG</p></div></div></div>""",
    "main with header": """<header><h1>Site</h1></header><main><header>
        <h1>HEADLINE</h1></header>BODY</main><footer>{}</footer>""",
    "a frame named after its sidebar": """<div class=header><h1>Site</h1></div>
        <div class="layout with-sidebar"><div class=content><h2>HEADLINE</h2>BODY</div>
        <div class=sidebar><p>LONG</p></div></div>""",
    "classes that tell of state": """<nav><a href=/>{}</a></nav>
        <article class="post category-social tag-menu comments-open"><h1>HEADLINE</h1>BODY</article>
        <section class=comments><p>LONG</p><p>LONG</p><p>LONG</p><p>LONG</p></section>""",
    "a form with comments": """<form id=aspnetForm><div class=menu>{}</div><div class=post>
        <h1>HEADLINE</h1>BODY</div><div class=comments><p>LONG</p><p>LONG</p></div></form>""",
    "a form without h1": """<form id=aspnetForm><div class=menu>{}</div><div class=post>
        <h2>HEADLINE</h2>BODY</div></form>""",
    "headline apart": """<div class=a><a href=/>{}</a></div><div class=b><h1>HEADLINE</h1></div>
        <div class=c><div class=d>BODY</div><div class=e><h3>More</h3><p>{}</p></div></div>
        <div class=f>Copyright {}</div>""",
    "comments inside the article": """<article><h1>HEADLINE</h1>BODY<section class=zz>
        <h3>Comments</h3><div class=u><b>{}</b><p>LONG</p></div><div class=u><b>{}</b><p>LONG</p>
        </div></section></article>""",
    "replies as articles": """<article><h1>HEADLINE</h1>BODY<section><article><p>LONG</p></article>
        <article><p>LONG</p></article></section></article>""",
    "comments beside the text": """<div class=k><h1>HEADLINE</h1><div class=t>BODY</div>
        <div class=z><h3>Readers say</h3><div class=u><p>LONG</p></div><div class=u><p>LONG</p>
        </div></div></div>""",
    "comments as a list": """<div class=k><h2>HEADLINE</h2>BODY</div><div class=z>
        <h3>Readers say</h3><ol><li><p>LONG</p><li><p>LONG</p><li><p>LONG</p><li><p>LONG</p></ol>
        </div>""",
    "labelled advert": """<div class=k><h1>HEADLINE</h1>BODY<div class=x7><div>Advertisement</div>
        <p>{}</p></div></div>""",
    "the site's name as h1": """<div class=a><h1>The Site</h1><p>{}</p></div><div class=k>
        <h2>HEADLINE</h2>BODY</div><div class=s><h3>About</h3><p>LONG</p></div>""",
    "inline advert": """<article>
        <h1>HEADLINE</h1>BODY<ins class="adsbygoogle ad">{}</ins><span class=sponsored>{}</span></article>""",
    "flat body": """<body><a href=/>{}</a> | <a href=/>{}</a>
        <h1>HEADLINE</h1>BODY<hr><small>Copyright the site</small></body>""",
    "a linked headline": """<div class=post><h2><a href=/x>HEADLINE</a></h2>BODY</div>
        <div class=footer>{}</div>""",
    "roles": """<div role=banner>{}</div><div role=main><h2>HEADLINE</h2>BODY</div><div class=y>
        <p>LONG</p><p>LONG</p><p>LONG</p></div>""",
    "a teaser": """<div class=k><h1>HEADLINE</h1>BODY</div><div class=m><article><h3>{}</h3>
        <p>LONG</p></article></div>""",
    "related links": """<article><h1>HEADLINE</h1>BODY<div class=r><h3>Read more</h3><ul>
        <li><a href=/>{}</a><li><a href=/>{}</a></ul></div></article>""",
    "counted comments": """<main><h1>HEADLINE</h1>BODY<div id=discussion><h3>3 comments</h3>
        <div class=c><p>LONG</p></div></div></main>""",
}


def make_site_pages(layout, n_pages, seed=0):
    """Yield ``(HTML source, expected article text)`` pairs for pages that share a layout."""
    rng = random.Random(seed)
    for _ in range(n_pages):
        blocks = [
            random_text(rng, 5),
            *(random_text(rng, 40) for _ in range(rng.randint(1, 6))),
        ]
        page = re.sub(
            r"\{}|LONG", lambda m: random_text(rng, 60 if m[0] == "LONG" else 4), layout
        )
        body = "".join(f"<p>{block}</p>" for block in blocks[1:])
        yield page.replace("HEADLINE", blocks[0]).replace("BODY", body), " ".join(
            blocks
        )


def extract(*sources):
    return extract_articles([PageParser().read(source) for source in sources])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    sources, articles = zip(*make_site_pages(LAYOUTS[layout], 12))
    assert extract(*sources) == list(articles)


@pytest.mark.parametrize("n_pages", [1, 3])
def test_keeps_shared_paragraph_below_template_threshold(n_pages):
    sources, articles = zip(*make_site_pages(LAYOUTS["marked up"], n_pages))
    assert extract(*sources) == [
        f"{article} Thanks for reading our site." for article in articles
    ]


@pytest.mark.parametrize("frame", ["article", "main", "div"])
@pytest.mark.parametrize("n_pages", [1, 4, 12])
@pytest.mark.parametrize(
    "part",
    [
        "<section><h2>{}</h2><p>{}</p></section><section><h2>{}</h2><p>{}</p></section>",
        "<div class=part><h3>{}</h3><p>{}</p></div><div class=part><h3>{}</h3><p>{}</p></div>",
        "<ul><li>{}<li><p>{}</p></ul><blockquote><p>{}</p></blockquote>",
        "<table><tr><th>{}<th>{}<tr><td>{}<td>{}</table><figure><figcaption>{}</figcaption></figure>",
        "<pre><code>{} <span class=comment>{}</span></code></pre>",
        "<p>{} <a class=related href=/>{}</a> {}</p><h2><a href=#a>{}</a></h2><p>{}</p>",
        "<div>Copyright {}</div><div><p>Comments {}</p></div>",
    ],
    ids=lambda part: part[:12],
)
def test_preserves_all_article_content(frame, n_pages, part):
    rng = random.Random(2)
    layout = f"<{frame}><h1>{{}}</h1><p>{{}}</p>{part}<p>{{}}</p></{frame}>"
    articles = [
        re.sub(r"\{}", lambda _: random_text(rng, 9), layout) for _ in range(n_pages)
    ]
    actual = extract(
        *(f"<nav>Home</nav>{article}<footer>Bye</footer>" for article in articles)
    )
    assert actual == [
        " ".join(re.sub("<[^>]*>", " ", article).split()) for article in articles
    ]


@pytest.mark.parametrize("frame", ["article", "div"])
def test_keeps_section_text_under_template_heading(frame):
    rng = random.Random(3)
    layout = "<{0}><h1>{1}</h1><p>{2}</p><div><h2>Ingredients</h2><ul><li>{3}<li>{4}</ul></div></{0}>"
    recipes = [[random_text(rng, 8) for _ in range(4)] for _ in range(8)]
    assert extract(*(layout.format(frame, *parts) for parts in recipes)) == list(
        map(" ".join, recipes)
    )


def test_optional_elements_do_not_shift_alignment():
    sources, articles = zip(*make_site_pages(LAYOUTS["nameless boxes"], 9))
    optional_block = "<div><ul><li><a href=/>Offer</a></ul></div>"
    varied_sources = [
        s.replace("<div>", f"<div>{optional_block * (i % 3)}", 1)
        for i, s in enumerate(sources)
    ]
    assert extract(*varied_sources) == list(articles)


def test_elements_sharing_a_class_align_in_very_wide_wrapper():
    rng = random.Random(5)
    sources, articles = zip(*make_site_pages(LAYOUTS["marked up"], 60))
    layout = "<aside class=a{0}></aside><aside class=b{0}></aside><div class='page {0}'>{1}</div>"
    assert extract(
        *(layout.format(random_text(rng, 3).replace(" ", ""), s) for s in sources)
    ) == list(articles)


def test_duplicate_articles_are_not_treated_as_template():
    article = random_text(random.Random(1), 80)
    sources = (
        f"<nav>{i}</nav><article><p>{article}</p></article><div>{i}</div>"
        for i in range(5)
    )
    assert extract(*sources) == [article] * 5


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("", ""),
        ("plain  text &amp; a < b", "plain text & a < b"),
        (
            "<p>a&lt;b&gt; &eacute;&#233;&#xE9; &bogus;<p>c\n\t d",
            "a<b> ééé &bogus; c d",
        ),
        ("<p>un<b>bro</b>ken<br>line</p><!-- <p>no</p> -->", "unbroken line"),
        ("<div>one<p>two</p>three</div></p></div></article>", "one two three"),
        (
            "<p hidden>no<p>yes<span style='display: none'>no</span><p>cut <a href=",
            "yes cut",
        ),
        ("<p>a</p><script>never closed <p>b</p>", "a"),
        ("<![bogus]><p>a &#" + "9" * 5_000 + ";</p><!-- open <p>", "a �"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<h2>a</h2><div>b</div>" * 5_000, " ".join("ab" * 5_000)),
        ("<p>a</p>" + "<x " * 50_000, "a"),
    ],
    ids=lambda value: repr(value[:20]),
)
def test_handles_markup_edge_cases(source, text):
    assert extract(source) == [text]


def nest_in_divs(depth, inner):
    return "<div>" * depth + inner + "</div>" * depth


@pytest.mark.parametrize("depth", [110, 3_000])
@pytest.mark.parametrize(
    "inner",
    [
        "<p>two</p>",
        "<nav><p>no</p></nav><p>two</p><footer>no</footer>",
        f"<p>two</p><div class=comments>no{nest_in_divs(300, '<p>no</p>')}</div>",
    ],
    ids=["plain", "furniture", "deep furniture"],
)
def test_deeply_nested_elements_keep_end_tags_and_labels(depth, inner):
    source = f"<div><article><h1>Title</h1><p>one</p>{nest_in_divs(depth, inner)}<p>three</p></article></div>"
    assert extract(source) == ["Title one two three"]


def test_preserves_text_order_across_nesting_levels():
    levels = [str(level) for level in range(999)]
    source = "<div>".join(levels[:500]) + "</div>" + "</div>".join(levels[500:])
    assert extract(nest_in_divs(200, f"<nav>no</nav><article>{source}</article>")) == [
        " ".join(levels)
    ]


def test_skipped_element_closes_despite_many_unclosed_children():
    source = (
        f"<article><p>one</p><select>{'<option>no' * 200}</select><p>two</p></article>"
    )
    assert extract(source) == ["one two"]


def test_groups_pages_by_host_and_splits_large_hosts(spark):
    rows = [(-1, None, None)]
    expected = [(-1, None, "")]
    for site_index, layout in enumerate(LAYOUTS.values()):
        for source, article in make_site_pages(layout, 6 if site_index else 200):
            url = f"https://{'WWW.' * (len(rows) % 2)}site{site_index}.example:80/{len(rows)}"
            expected.append((len(rows), url, article))
            rows.append((len(rows), url, source))
    assert (
        sorted(extract_main_text(pages(spark, rows), cohort_pages=20).collect())
        == expected
    )


def count_extraction_errors(spark, pages_by_host, **options):
    """Count incorrectly extracted pages per host, given each host's ``(source, article)`` pairs."""
    cases = [
        (host, *page)
        for host, host_pages in pages_by_host.items()
        for page in host_pages
    ]
    rows = [
        (i, f"https://{host}.example/{i}", source)
        for i, (host, source, _) in enumerate(cases)
    ]
    actual = sorted(extract_main_text(pages(spark, rows), **options).collect())
    return Counter(
        host
        for (host, _, article), row in zip(cases, actual, strict=True)
        if row.text != article
    )


def test_many_duplicate_pages_do_not_skew_template_detection(spark):
    # A synthetic error page whose paragraph occupies the same slot as the "marked up" article paragraphs.
    error_pages = [
        ("<main><article><p>No such page.</p></article></main>", "No such page.")
    ] * 2_000
    pages_by_host = {
        "notice": [*make_site_pages(LAYOUTS["marked up"], 40), *error_pages],
        "comments": [
            *make_site_pages(LAYOUTS["comments beside the text"], 40),
            *error_pages,
        ],
    }
    assert count_extraction_errors(spark, pages_by_host) == {}


def test_rare_layout_template_is_counted_across_entire_host(spark):
    common = list(make_site_pages(LAYOUTS["table"], 600))
    rare = list(make_site_pages(LAYOUTS["marked up"], 6))
    below_threshold = [
        (source, f"{article} Thanks for reading our site.")
        for source, article in rare[:5]
    ]
    assert (
        count_extraction_errors(
            spark, {"six": common + rare, "five": common + below_threshold * 3}
        )
        == {}
    )


@pytest.mark.parametrize("cohort_pages", [4, 64])
def test_structurally_distinct_pages_align_in_one_wrapper(spark, cohort_pages):
    rng = random.Random(4)

    def make_varied_pages(layout_name, n_pages):
        for source, article in make_site_pages(LAYOUTS[layout_name], n_pages):
            yield f"<aside class={random_text(rng, 3).replace(' ', '')}></aside>{source}", article

    pages_by_host = {
        "named": [*make_varied_pages("table", 300), *make_varied_pages("marked up", 6)],
        "nameless": [
            *make_varied_pages("blog theme", 300),
            *make_varied_pages("nameless boxes", 3),
        ],
        "small": list(make_varied_pages("nameless boxes", 3)),
    }
    assert (
        count_extraction_errors(spark, pages_by_host, cohort_pages=cohort_pages) == {}
    )


def test_layouts_are_recognised_at_any_depth(spark):
    pages_by_host = {
        f"site{site_index}": [
            (nest_in_divs(300, source), article)
            for source, article in make_site_pages(layout, 6)
        ]
        for site_index, layout in enumerate(LAYOUTS.values())
    }
    assert count_extraction_errors(spark, pages_by_host) == {}


def test_extracts_article_elements_from_stored_pages(spark, data_dir):
    expected = []
    for page_id, url, source in read_stored_rows(data_dir, "pages"):
        article_html = re.search("(?s)<article>(.*)</article>", source)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(page_articles(spark, data_dir).collect()) == sorted(expected)
