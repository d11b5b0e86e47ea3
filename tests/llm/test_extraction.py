"""Tests for main-text extraction on pages with known articles. All sites and comments are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from chalkline.llm.extraction import extract_main_text, extract_page_text
from chalkline.llm.markup import Page
from chalkline.llm.templates import deduce_templates
from tests.llm.corpus import random_text

PAGE_SCHEMA = "page_id bigint, url string, html string"


def extract_without_template(html: str) -> str:
    return extract_page_text(Page(html, host=0), template={})


def nameless_page(random: Random, blocks: list[str]) -> str:
    """Build a page with no semantic markup, so only the template can identify the boilerplate."""
    title, *paragraphs = blocks
    ad_text = random_text(Random(random.randrange(2)), 30)
    comment_html = "<div class=k><div>{}</div><b>Reply</b></div>"
    comments = "".join(
        comment_html.format(random_text(random, 25))
        for _ in range(random.randint(0, 3))
    )
    return (
        f"<div class=q><a href=/>Home</a> <a href=/x>{random_text(random, 2)}</a></div>"
        f"<div class=w><div class=e><h2>{title}</h2><p>{paragraphs[0]}</p>"
        f"<div class=r>{ad_text}</div>{''.join(f'<p>{text}' for text in paragraphs[1:])}"
        f"<p>Tell your friends about us.</p><div class=t><h3>Readers say</h3>{comments}</div></div>"
        f"<div class=z>{random_text(Random(5), 300)}</div></div><div class=u>{random_text(random, 8)}</div>"
    )


def table_page(random: Random, blocks: list[str]) -> str:
    article = "".join(f"<P>{text}" for text in blocks)
    return f"<TABLE><TR><TD>{random_text(random, 12)}<TD>{article}<TR><TD>{random_text(Random(6), 200)}</TABLE>"


@pytest.fixture(scope="module")
def sites() -> tuple[list[tuple], dict[int, str]]:
    """Pages from two hosts and their expected articles, some very short and many sharing a quote."""
    random, pages, articles = Random(1), [], {}
    for i in range(40):
        n_words = 2 if i % 7 == 0 else 40
        blocks = [random_text(random, n_words) for _ in range(random.randint(2, 6))]
        blocks += ["A much quoted line."] * (i % 3 == 0)
        build_page, host = [
            (nameless_page, "a.example.org"),
            (table_page, "b.example.org"),
        ][i % 2]
        pages.append((i, f"https://{host}/{i}", build_page(random, blocks)))
        articles[i] = "\n\n".join(blocks)
    return pages, articles


@pytest.mark.parametrize("session", ["spark", "sprawling"])
def test_template_identifies_articles_without_semantic_markup(request, sites, session):
    pages, articles = sites
    pages_df = (
        request.getfixturevalue(session).createDataFrame(pages, PAGE_SCHEMA).coalesce(2)
    )
    assert {
        row.page_id: row.text for row in extract_main_text(pages_df).collect()
    } == articles
    assert not any(
        extract_without_template(html) == articles[i] for i, _, html in pages[::2]
    )


# Square brackets mark the expected article text. ``{}`` is random text, ``{ad}`` one of two ads, and
# ``{comments}`` user comments with no semantic markup. The unambiguous layouts need no template.
UNAMBIGUOUS_LAYOUTS = {
    "advert in a line": "<article><h1>[{}]</h1><p>[{}]</p><span class=ad><span>{}</span>{}</span>"
    "<p>[{}] <a class=sponsored-link href=/buy>{ad}</a></article>",
    "marked-up code": "<article><h1>[{}]</h1><p>[{}]<pre><span class=comment>[{word}]</span></pre>"
    '<p><img class=ad><span class="ad"/>[{}]</article>',
    "name in an address": "<article><h1>[{}]</h1><p>[{}]<p><a href='/x?id=ad'>[{word}]</a><p>[{}]"
    "</article>",
    "heading over teasers": "<main><article><h1>[{}]</h1><p>[{}]<p>[{}]</article><h2>Read on</h2>"
    "<article><h3><a href=/1>{word}</a></h3><p>{}</article></main>",
    "heading that links to itself": "<article><h1>[{}]</h1><p>[{}]<div class=heading>"
    "<h2><a href=#part>[{word}]</a></h2></div><p>[{}]</article>",
}
LAYOUTS = {
    "subject in a class": '<h1>[{}]</h1><article class="post tag-social-media"><p>[{}]</article>',
    "varying class": '<div class="post about-{word}"><p>[{}]<div>Visit us.</div><p>[{}]</div>',
    "lead and body": "<main><div class=lead>[{}]</div><div class=body><p>[{}]<p>[{}]</div></main>",
    "no main": "<div><div class=lead>[{word}]</div><div class=body><p>[{}]<p>[{}]</div></div>",
    "no wrapper": "<h1>[{}]</h1><div class=a>[{word}]</div><div class=b><p>[{}]<p>[{}]</div>",
    "revisions": "<article><h1>[One title]</h1><p>[One opening.]<p>[{}]<p>[One end.]</article>",
    "bare revisions": "<div><h2>[One title]</h2><div class=a>[One opening.]</div><p>[{}]</div>",
    "revised lead": "<main><h1>[Title]</h1><div class=lead>[Lead.]</div><div><p>[{}]</div></main>",
    "title above": "<h1>[One title]</h1><article><p>[One opening.]<p>[{}]</article>",
    "subheadings": "<div><h1>[{}]</h1><h2>[Ingredients]</h2><p>[{}]<h2>[Method]</h2><p>[{}]</div>",
    "sections": "<section><h2>[Ingredients]</h2><ul><li>[salt]<li>[flour]<li>[{word}]</ul>"
    "</section><section><h2>[Method]</h2><div>[{}]</div></section><section><h2>[Time]</h2>"
    "<p>[{word}]</section><section><p>Our kitchen has tried every recipe on this site."
    "<p>{word}</section>",
    "label": "<article><div class=k><p>[You will need:]<p>[{}]</div><div><p>[{}]<p>[{}]</div>"
    "</article>",
    "has-sidebar": "<div class=has-sidebar><h2>[{}]</h2><p>[{}]<div class=sidebar>{}</div></div>",
    "whole form": "<form><div><h2>[{}]</h2><p>[{}]</div><div id=comments><p>{}<p>{}</div></form>",
    "has-comments": "<article class=has-comments><h2>[{}]</h2><p>[{}]</article>",
    "anchors": "<article><p>[{}]<p>[{}]<section id=related-work><h2>[Related work]</h2><p>[{}]"
    "</section><section id=market-share><p>[{}]</section></article>",
    "own header": "<article><header><h1>[{}]</h1><p>[{}]</header><p>[{}]<p>[{}]</article>",
    "bare header": "<div><header><h1>[{}]</h1><p>[{}]</header><div><p>[{}]<p>[{}]</div></div>",
    "misnamed": "<article><h2>Welcome</h2><p>All about us.</article><div class=widget><h2>[{}]</h2>"
    "<p>[{}]<p>[{}]</div>",
    "site name": "<div><h1>Our site</h1><h2>[{}]</h2><p>[{}]<p class=x>Sign up!<p>[{}]</div>",
    "adverts": "<article><h1>[{}]</h1><p>[{}]<div class=ad-slot>{ad}</div><p>[{}]<div>Buy it.</div>"
    "<p>[{}]<form>{}</form><p class=s>Tell your friends."
    "<section id=comments><p>{}<p>{}</section></article>",
    "parts": "<div class=a><p>[{}]<p>[{}]</div><div class=ad>{ad}</div><div class=b><p>[{}]</div>",
    "comments": "<main><div><h1>[{}]</h1><p>[{}]</div><div><h3>Voices</h3>{comments}</div></main>",
    "lead outside": "<main><p class=lead>[{}]<article><h2>[{}]</h2><p>[{}]<p>[{}]</article>"
    "<article><h2><a href=/other>{word}</a></h2><p>{}</article></main>",
    "inset": "<div><h1>[{}]</h1><p>[{}]<div><p class=t>[Note]<p>[{}]</div><p>[{}]</div>",
    "questions": "<div><h1>[{}]</h1><div><p>[{}]<p>[{}]</div><div class=f><p class=l>[Question]"
    "<p>[{}]</div><div class=f><p class=l>[Question]<p>[{}]</div></div>",
    "same ending": "<article><h1>[{}]</h1><p>[{}]<h2>[Serving]</h2><p>[Hot.]<p>[Enjoy!]</article>",
    "comment heading": "<article><h1>[{}]</h1><p>[{}]<section><h2>2 comments</h2><div><p>{}<p>{}"
    "</div><div><p>{}</div></section></article>",
    "title in a header": "<header><h1>[{}]</h1><p>The best site</header><div><p>[{}]<p>[{}]</div>",
    "data": "<article><h1>[{}]</h1><p>[{}]<pre>[make all]</pre><table><tr><th>[Size]<td>[{word}]"
    "<tr><th>[In stock]<td>[yes]</table></article>",
    "credit": "<article><p>[{}]<blockquote><p>[{}]<footer>[{word}]</footer></blockquote></article>",
    "call-out": "<main><h1>[{}]</h1><p>[{}]<div class=alert><p>[{}]</div><p>[{}]</main>"
    "<div class=alert>{}</div>",
    "spoken lines": "<article><h1>[{}]</h1><p>[{}]<p class=dialog>[{word}]<p>[{}]</article>",
    "plain anchor": "<article><h1>[{}]</h1><p>[{}]<div class=social>{word}</div><p>[{}]"
    "<section id=social><h2>[{word}]</h2><p>[{}]</section></article>",
    "listed questions": "<article><h1>[{}]</h1><p>[{}]<p>[{}]<div><div class=f><p>[Question]<p>[{}]"
    "</div><div class=f><p>[Question]<p>[{}]</div></div></article>",
    "loose comments": "<div><h1>[{}]</h1><p>[{}]<h3>2 responses</h3><div><p>{}<p>{}<p>{}<p>{}<p>{}"
    "</div><div><h4>{word}</h4><p>{}</div></div>",
    "on comments": "<div><h1>[{}]</h1><p>[{}]<h2>[Comments]</h2><ul><li>[{}]</ul><p>[{}]</div>",
    "joined name": "<div><h1>[{}]</h1><p>[{}]<ol class=commentlist><li><p>{}<li><p>{}</ol></div>",
    "capitals": "<div><h1>[{}]</h1><p>[{}]<div id=userComments><p>{}</div>"
    "<p class=sideBar>{}</div>",
    "part": "<main><div><h1>[{}]</h1><p>[{}]</div><div class=comment-body><p>{}</div></main>",
    "replies": "<main><div><h1>[{}]</h1><p>[{}]</div><div class=replies><p>{}<p>{}</div></main>",
    "own tags": "<div><x-story><h1>[{}]</h1><p>[{}]</x-story><x-comments><p>{}</x-comments></div>",
    "teasers": "<main><div><h1>[{}]</h1><p>[{}]<div class=i><h2><a href=/shop>[{word}]</a></h2>"
    "<p>[{}]</div></div><div><h2>More</h2><div><h3><a href=/1>{word}</a></h3><p>{}</div></div>"
    "</main>",
    "fallback": "<article><h1>[{}]</h1><p>[{}]</p><video>{}</video><p>[{}]</article>",
} | UNAMBIGUOUS_LAYOUTS


def render_page(layout: str, random: Random) -> tuple[str, str]:
    """Render a layout inside site boilerplate and return the HTML and expected article text."""

    def render_comments() -> str:
        comment_html = "<div class=k><div>{}</div><p>Reply</div>"
        return "".join(
            comment_html.format(random_text(random, 70))
            for _ in range(random.randint(2, 4))
        )

    generators = {
        "": lambda: random_text(random, random.randint(25, 45)),
        "word": lambda: f"{random.randrange(1 << 40):x}".translate(
            str.maketrans("0123", "wxyz")
        ),
        "ad": lambda: random_text(Random(random.randrange(2)), 10),
        "comments": render_comments,
    }
    annotated_html = re.sub(r"{(\w*)}", lambda match: generators[match[1]](), layout)
    boilerplate = "<div class=q><a href=/>Home</a> <a href=/x>More</a></div>{}<div class=z>By us.</div>"
    article = "\n\n".join(re.findall(r"\[(.*?)\]", annotated_html))
    return boilerplate.format(re.sub(r"[][]", "", annotated_html)), article


@pytest.fixture(scope="module")
def readings(spark) -> dict[str, list[tuple[str, str]]]:
    """``(extracted, expected)`` text pairs by layout, for hosts with 2, 3 and 30 pages."""
    random, pages, articles = Random(2), [], []
    for layout_index, (name, layout) in enumerate(LAYOUTS.items()):
        for n_pages in (2, 3, 30):
            for html, article in (render_page(layout, random) for _ in range(n_pages)):
                pages.append(
                    (len(pages), f"https://{layout_index}-{n_pages}.example.org/", html)
                )
                articles.append((name, article))
    results_by_layout = defaultdict(list)
    for row in extract_main_text(
        spark.createDataFrame(pages, PAGE_SCHEMA).coalesce(2)
    ).collect():
        name, article = articles[row.page_id]
        results_by_layout[name].append((row.text, article))
    return results_by_layout


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_regardless_of_host_page_count(readings, layout):
    actual, expected = zip(*readings[layout], strict=True)
    assert actual == expected and len(actual) == 35


@pytest.mark.parametrize("layout", UNAMBIGUOUS_LAYOUTS)
def test_unambiguous_markup_needs_no_template(layout):
    html, article = render_page(UNAMBIGUOUS_LAYOUTS[layout], Random(3))
    assert extract_without_template(html) == article


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark, sites):
    pages = sites[0][::2]
    template = deduce_templates(
        spark.createDataFrame(pages, PAGE_SCHEMA).coalesce(2)
    ).collect()
    counts_by_page = []
    for *_, html in pages:
        page = Page(html, template[0].host)
        container_tokens = [
            e.token for i, e in enumerate(page.elements) if i and e.container == i
        ]
        roles = [element.role for element in page.elements]
        counts_by_page.append(
            Counter(
                [*container_tokens, *roles, *(block.token for block in page.blocks)]
            )
        )
    expected = defaultdict(set)
    actual = defaultdict(set)
    for token in set().union(*counts_by_page):
        vector = tuple(counts[token] for counts in counts_by_page)
        if sum(map(bool, vector)) >= 2:
            expected[vector].add(token)
    for row in template:
        actual[row.class_id].add(row.token)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, expected.values())
    )


def test_equivalence_classes_are_frequent_ordered_and_nested(spark):
    def build_page(i: int) -> str:
        box = "<div class=box>Offer</div>" * (i % 2)
        swapped = "<p>one<p>two" if i % 3 else "<p>two<p>one"
        return f"<div>Brand</div><div>{swapped}<p>{i}{'<p>Quote' * (i < 4)}{box}</div>"

    pages_df = spark.createDataFrame(
        [(i, "http://h/", build_page(i)) for i in range(8)], PAGE_SCHEMA
    ).coalesce(1)
    template = {row.token: row for row in deduce_templates(pages_df).collect()}
    page = Page(build_page(1), host=next(iter(template.values())).host)
    repeated_blocks = {
        b.text: template[b.token] for b in page.blocks if b.token in template
    }
    fixed_blocks = {text: row for text, row in repeated_blocks.items() if row.is_fixed}
    assert fixed_blocks.keys() == {"Brand", "Offer"}
    root = template[page.elements[0].token]
    box = template[page.elements[-1].token]
    assert fixed_blocks["Brand"].class_id == root.class_id == box.parent_class
    assert fixed_blocks["Offer"].class_id == box.class_id != root.class_id


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just\n text", "just text"),
        ("<p>a&amp;b &lt;i&gt; &#233;&#x41;&nbsp; 1 < 2</p>", "a&b <i> éA 1 < 2"),
        ("<p>un<b>bro</b>ken<br>line<p>next<hr>last", "unbroken line\n\nnext\n\nlast"),
        (
            "<title>t</title><script>'</p>x'</script><!-- <p>c --><style>p{}</style>ok",
            "ok",
        ),
        (
            "<p title='a>b'>in<button>Buy</button> <span hidden><span>x</span>y</span>out",
            "in out",
        ),
        (
            "<p>See <a href=x>this</a>.<ul><li>a<li>b</ul><ul><li><a href=y>c</a></ul>",
            "See this.\n\na\n\nb",
        ),
        (
            "<nav>menu</nav><div class=ad>buy</div><article></article><footer>f</footer>",
            "",
        ),
        (
            "<header><h1>Site</h1></header><h1>Title</h1><div>The body</div>",
            "Title\n\nThe body",
        ),
        (
            "<article><header><h1>T</h1>by me</header><div>body</div><form>mail</form>"
            "<section id=comments><article>a far longer comment</article></section></article>",
            "T\n\nbody",
        ),
        (
            "<div class=with-sidebar><h1>T</h1><p>body<div class=sidebar>s</div></div>",
            "T\n\nbody",
        ),
        (
            "<div>x</div><section>first</section><section>next</section>",
            "first\n\nnext",
        ),
        (
            "<div><div>one</div><div>two<br> <br/>three</div></div>",
            "one\n\ntwo\n\nthree",
        ),
        ("<h2 id=related-work>Related work</h2><p class=notice>Sale", "Related work"),
        ("</div></p>text<script>never closed", "text"),
        ("a &#" + "9" * 5000 + "; <![x]> b <i unfinished", "a � b"),
    ],
    ids=range(15),
)
def test_extracts_single_page_without_template(html, text):
    assert extract_without_template(html) == text


def test_extracts_full_text_from_deeply_nested_and_long_pages():
    assert extract_without_template("<div>" * 20_000 + "deep") == "deep"
    paragraphs = [f"paragraph {i}" for i in range(20_000)]
    assert extract_without_template("<p>".join(paragraphs)) == "\n\n".join(paragraphs)


def test_preserves_text_of_edge_case_rows_and_duplicate_articles(spark):
    duplicates = [
        (i, "http://h/", f"<article><h1>T</h1><p>Same 🙂</article><div>{i}")
        for i in range(4)
    ]
    edge_cases = [
        (4, None, "<p>own"),
        (5, "http://h/", None),
        (None, "", ""),
        duplicates[0],
    ]
    pages_df = spark.createDataFrame(duplicates + edge_cases, PAGE_SCHEMA).coalesce(1)
    pages_df = pages_df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in ("text", "host", "template"))
    )
    actual = [
        (row.page_id, row.text, row.n_chars)
        for row in extract_main_text(pages_df).collect()
    ]
    expected_duplicates = [(i, "T\n\nSame 🙂", 9) for i in range(4)]
    assert actual == [
        *expected_duplicates,
        (4, "own", 3),
        (5, "", 0),
        (None, "", 0),
        expected_duplicates[0],
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
