"""Tests for article extraction. All sites, articles and reader comments are synthetic."""

import html
import re

import pytest

from feedmill.frames import create_local_df
from feedmill.llm import jobs
from feedmill.llm.page_outline import parse_outline
from feedmill.llm.style_tree import (
    extract_articles,
    parse_page_outlines,
    build_site_style_tree,
)
from tests.llm.support import generate_text, read_rows, with_conflicting_columns
from tests.support import rows, settings

PAGES_SCHEMA = "page_id long, url string, html string"
BOILERPLATE_TEXT = generate_text(0, 150)
LINKS_TEMPLATE = "<ul><li><a href=/a>{a}</a><li><a href=/b>{b}</a></ul>"

# The article is {title} and {body}, regardless of tag or class names; {a} and {b} vary by page.
TEMPLATES = {
    "unnamed": f"""<div>{BOILERPLATE_TEXT}</div><div><h1>{{title}}</h1>{{body}}<div>Share this</div></div>
        <div>Imprint</div>""",
    "table": f"""<table><tr><td colspan=2>{BOILERPLATE_TEXT}
        <tr><td>{LINKS_TEMPLATE}<td><h2>{{title}}</h2>{{body}}</table>""",
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS_TEMPLATE}</nav></header><main><article><header>
        <h1>{{title}}</h1><span class=byline>{{a}}</span></header>{{body}}<aside>{{b}}</aside>
        </article><section id=comments><article>{{a}}{BOILERPLATE_TEXT}</article></section></main>
        <footer>{{b}}</footer>""",
    "named": """<div class="page has-sidebar"><div class=cookieBanner>{a}</div>
        <div id=post-7><h1>{title}</h1><div class=entry-content>{body}<div class=ad-slot>{b}</div>
        </div></div><div class=sidebar><p>{a}</p></div><form><label>{b}</label></form></div>""",
    "scrambled": f"""<div class=k1x>{LINKS_TEMPLATE}</div><div class=q7z><h1>{{title}}</h1>{{body}}</div>
        <div class=m3w><div class=c>{{a}}</div><div class=c>{{b}}</div></div>
        <p class=u>{BOILERPLATE_TEXT}</p>""",
    "wrapped": "<form id=all><div class=menu>{a}</div><div><h1>{title}</h1>{body}</div></form>",
    "untitled": "<form><nav>{a}</nav><div><h2>{title}</h2>{body}</div></form>",
    "featured": f"""<article class="post comments-open"><h1>{{title}}</h1>{{body}}</article>
        <div id=comments>{{a}} {BOILERPLATE_TEXT}</div>""",
    "sections": """<nav>{a}</nav>
        <div><section><h1>{title}</h1></section><section>{body}</section></div>""",
}


def make_site_pages(template_name: str, num_pages: int) -> list[tuple[str, str, str]]:
    pages = []
    for page_num in range(1, num_pages + 1):
        title, *lines = generate_text(page_num, 60 + 10 * (page_num % 7)).split("\n")
        parts = {"title": title, "body": "".join(f"<p>{line}</p>" for line in lines)}
        markup = TEMPLATES[template_name].format(
            a=generate_text(page_num + 100, 9),
            b=generate_text(page_num + 200, 8),
            **parts,
        )
        pages.append(
            (
                f"https://{template_name}{num_pages}.example/{page_num}",
                markup,
                " ".join([title, *lines]),
            )
        )
    return pages


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_extracts_only_article_text_for_each_site_template(spark, broadcast_limit):
    pages = [page for name in TEMPLATES for page in make_site_pages(name, 12)]
    pages += [
        page
        for name in ("semantic", "named", "wrapped")
        for page in make_site_pages(name, 1)
    ]
    pages += pages[:1] * 100
    duplicate_template = (
        "<div>{}</div><article><h1>Same</h1><div><p>old story</p></div></article>"
    )
    pages += [
        (
            "//copies.example",
            duplicate_template.format(generate_text(n, 9)),
            "Same old story",
        )
        for n in range(40)
    ]
    pages_df = create_local_df(
        spark, [(n, *page[:2]) for n, page in enumerate(pages)], PAGES_SCHEMA
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = rows(extract_articles(pages_df))
    assert [url for page_id, url, text, _ in actual if text != pages[page_id][2]] == []
    assert [n_chars for *_, n_chars in actual] == [len(text) for *_, text in pages]


# The article is {title}, {first} and {second}, regardless of which elements contain them.
SPLIT_ARTICLES = {
    "sections": """<main><section id=intro><h1>{title}</h1><p>{first}</p></section>
        <section id=details><p>{second}</p></section></main>""",
    "boxes": """<div class=intro><header><h1>{title}</h1></header><p>{first}</p></div>
        <div class=details><p>{second}</p></div><p>Imprint</p>Made by us""",
    "lead": "<div><h1>{title}</h1><div class=lead>{first}</div><div class=text>{second}</div></div>",
    "list": "<div><h1>{title}</h1><p>{first}</p><ul><li>{second}</ul></div>",
    "marked": """<div><h1>{title}</h1><div class=lead>{first}</div>
        <div class=entry-content><p>{second}</p></div></div><div class=x>{a}</div>""",
    "continued": """<div class=one><h1>{title}</h1><div class=post-text>{first}</div></div>
        <div class=two><div class=post-text>{second}</div></div>""",
    "untitled": "<div class=lead><h2>{title}</h2>{first}</div><div class=post-text>{second}</div>",
    "blocks": """<div class=top><h1>{title}</h1></div>
        <div class=all><div class=block>{first}</div><div class=block>{second}</div></div>""",
    "discussed": """<div class=q7z><h1>{title}</h1><p>{first}</p></div><div class=r>{second}</div>
        <div class=m3w><div class=c>{a}</div><div class=c>{a}</div></div>""",
}


@pytest.mark.parametrize(
    "lengths",
    [[(40, 160)] * 8, [(60, 140)] * 8, [(6, 400)] * 8, [(400, 6)] * 8]
    + [[(50, 50)] * 7 + [(50, 20_000)], [(50, 50)] * 7 + [(20_000, 50)]],
    ids=[
        "a fifth",
        "a third",
        "short start",
        "short end",
        "one long end",
        "one long start",
    ],
)
def test_preserves_all_article_sections_regardless_of_length(spark, lengths):
    pages, expected = [], []
    for page_num, (first_length, second_length) in enumerate(lengths):
        sizes = {"title": 5, "first": first_length, "second": second_length, "a": 9}
        parts = {
            name: generate_text(4 * page_num + n, size)
            for n, (name, size) in enumerate(sizes.items())
        }
        for name, markup in SPLIT_ARTICLES.items():
            pages.append(
                (
                    len(pages),
                    f"https://{name}.example/{page_num}",
                    markup.format(**parts),
                )
            )
            expected.append(
                " ".join("{title} {first} {second}".format(**parts).split())
            )
    actual = rows(extract_articles(create_local_df(spark, pages, PAGES_SCHEMA)))
    assert len(actual) == len(pages)
    mismatched_urls = [
        url for page_id, url, text, _ in actual if text != expected[page_id]
    ]
    assert not mismatched_urls, f"{len(mismatched_urls)} of {len(pages)} pages"


ENDINGS = [
    "<section id=more><div class=c>{}</div><div class=c>{}</div></section>",
    "<div class=m3w><section>{}</section><section>{}</section></div>",
    "<div class=text><div class=c>{}</div><div class=c>{}</div></div>",
    "<div class=m3w><div class=paragraph>{}</div><div class=paragraph>{}</div></div>",
    "<div class=q7z><div class=c>{}</div><div class=c>{}</div></div>",
]


@pytest.mark.parametrize(
    "leads", [[200] * 8, [10] * 7 + [20_000]], ids=["all long", "one long"]
)
def test_preserves_comment_like_ending_when_marked_up_as_article_content(spark, leads):
    article_template = "<div class=q7z><h1>{}</h1><p>{}</p></div>"
    comments_template = (
        "<div class=k1x><div class=c>{}</div><div class=c>{}</div></div>"
    )
    pages, expected = [], []
    for page_num, lead_length in enumerate(leads):
        parts = [
            generate_text(6 * page_num + n, size)
            for n, size in enumerate([5, lead_length, 30, 30, 6, 6])
        ]
        for host, ending_template in enumerate(ENDINGS):
            markup = (article_template + ending_template + comments_template).format(
                *parts
            )
            pages.append((len(pages), f"https://{host}.example/{page_num}", markup))
            expected.append(" ".join(" ".join(parts[:4]).split()))
    actual = rows(extract_articles(create_local_df(spark, pages, PAGES_SCHEMA)))
    assert len(actual) == len(pages)
    mismatched_urls = [
        url for page_id, url, text, _ in actual if text != expected[page_id]
    ]
    assert not mismatched_urls, f"{len(mismatched_urls)} of {len(pages)} pages"


def test_entropy_distinguishes_varying_from_repeated_blocks(spark):
    layouts = ["<p>x</p>", "<p>y</p>", "<ul></ul>", "<ul></ul>"]
    markup = "<div>same</div><div>own {}</div><div>half {}{}</div>"
    pages = [
        (n, f"http://A.example:80/{n}", markup.format(n, n % 2, inner_html))
        for n, inner_html in enumerate(layouts)
    ]
    tree = build_site_style_tree(
        parse_page_outlines(create_local_df(spark, pages + pages[:1], PAGES_SCHEMA))
    ).collect()
    metrics = {
        row.key: (row.pages, row.styles, row.presentation, row.content) for row in tree
    }
    constant_key, varying_key, mixed_key, _ = (
        block.key for block in parse_outline("a.example", pages[0][2]).blocks
    )
    assert metrics[constant_key] == pytest.approx((4, 1, 0, 0))
    assert metrics[varying_key] == pytest.approx((4, 1, 0, 1))
    assert metrics[mixed_key] == pytest.approx((4, 2, 0.5, 0.5))


EDGE_CASE_PAGES = [
    (None, ""),
    ("", ""),
    ("just \n text", "just text"),
    ("<nav>only a menu</nav>", ""),
    ("<p>a&amp;b &lt;i&gt; &#128578;&eacute;", "a&b <i> 🙂é"),
    ("<p><b>bo</b>ld<br>next<p>open", "bold next open"),
    (
        '<title>t</title><script>"</p>"</script><!-- c --><p>x<span hidden>y</span>z</div></p>',
        "xz",
    ),
    ("<![odd[ x ]]><p>kept</p>", "kept"),
    ("<div>" * 3000 + "deep", "deep"),
    ("<p>word " * 20_000, " ".join(["word"] * 20_000)),
]


def test_handles_edge_case_pages(spark):
    pages = [(n, None, markup) for n, (markup, _) in enumerate(EDGE_CASE_PAGES)]
    pages += [pages[2], (None, "", "no id")]
    pages_df = with_conflicting_columns(create_local_df(spark, pages, PAGES_SCHEMA))
    expected = sorted(
        [*enumerate(text for _, text in EDGE_CASE_PAGES), (2, "just text")]
    )
    assert rows(extract_articles(pages_df), "page_id", "text") == [
        (None, "no id"),
        *expected,
    ]
    assert rows(extract_articles(pages_df.limit(0))) == []


def test_job_returns_text_of_each_article_element(spark, data_dir):
    def extract_article_text(markup: str) -> str:
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1].replace(
            "<b>", ""
        )
        return " ".join(html.unescape(re.sub("<[^>]+>", " ", inner_html)).split())

    pages = read_rows(data_dir, "pages", "page_id", "html")
    expected = [(page_id, extract_article_text(markup)) for page_id, markup in pages]
    assert rows(
        jobs.extract_page_articles(spark, data_dir), "page_id", "text"
    ) == sorted(expected)
