"""Tests for main text extraction. All pages are synthetic test data."""

import html
import random
import re
from collections import Counter
from itertools import count

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridloom.llm import queries
from gridloom.llm.site_templates import extract_main_text, main_text
from tests.frames import collect_rows
from tests.llm import corpora
from tests.llm.corpora import make_table_df, generate_text

BODY = generate_text(40, 0)
SLOGAN = (
    "<div id='x{0}'><p>Quality since 1901</p><ul><li><a href='/{0}'>Home</a></ul></div>"
)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain  text\n here", "plain text here"),
        ("<p>a<b>b</b> &amp;lt; &#233;&nbsp;c<br>d<p>1 < 2", "ab &lt; é c d\n1 < 2"),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a",
            "a",
        ),
        ("<P TITLE='a>b'>x</P></div></p><ul><li>1<li>2</ul>y<hr>z", "x\n1\n2\ny\nz"),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form><footer>f</footer>",
            "a",
        ),
        (
            "x<article><header><h1>T</h1></header>a<div class='ad-slot'>buy</div></article>y",
            "T\na",
        ),
        (
            "<article>a</article><section id=comments><article>first!</article></section>",
            "a",
        ),
        (
            "<div class='with-sidebar'><article>a</article><div class=sidebar>s</div></div>",
            "a",
        ),
        (
            "<main><p>a</p><div class=related><article>teaser</article></div></main>x",
            "a",
        ),
        ("<div class='cookie-notice'>ok?</div><p class='lead'>a<p hidden>b", "a"),
        ("<p>a<script>never closed", "a"),
        ("<div>" * 50_000 + "deep", "deep"),
        (
            "<article class='post has-comments'>a</article><div class=comments>first!</div>",
            "a",
        ),
        (
            "<div class='page with-sidebar'><p>a<div class=sidebar>see also</div></div>",
            "a",
        ),
        (
            "<form><div class=ad>buy now</div><p>a<form class=login>name</form></form>",
            "a",
        ),
        (
            "<article><section id=discussion>a</section><h2 id=related-work>b</h2></article>",
            "a\nb",
        ),
        ("<main><p>the body</main><article>teaser</article>", "the body"),
        ("<main><p>the body<article>teaser</article></main>", "the body"),
        ("<main><article><h1>T</h1>a</article><div>anything else</div></main>", "T\na"),
        (
            "<p>a <span class=ad>buy <span>this</span> now</span> b<i hidden>c</i>",
            "a b",
        ),
        ("<p>x = 1 <span class=comment># one</span><img class=ad> y", "x = 1 # one y"),
        ("<div class=sidebar-layout><article>a</article></div><p>something else", "a"),
        (
            f"<h1>T</h1><div class=social>{BODY}<div class=ad>buy</div></div>",
            f"T\n{BODY}",
        ),
        (f"<article>a<div class=comment-list>{BODY}</div></article>", "a"),
        (f"<div class=ad>{BODY}</div><article>a</article><div>{BODY}</div>", "a"),
        (f"<h1>T</h1><div>{BODY}</div><article>teaser</article>", f"T\n{BODY}"),
        (f"<nav>n</nav><div class=ad>{BODY}</div><article></article>", ""),
        ("<header>site</header><article class=comment-piece>a</article>", "a"),
        ("<div>skip</div><form>a short body</form>", "skip\na short body"),
        (
            f"<main><article><h1>T</h1></article><div class=related-posts><article>{BODY}",
            "T",
        ),
    ],
    ids=count(),
)
def test_extracts_main_text_from_markup(page, text):
    assert main_text(page) == text


@given(
    st.lists(
        st.sampled_from([*"<>/&=\"' ap", "<p>", "</p>", "<article>", "<!--", "<li>"])
    )
)
def test_arbitrary_input_yields_normalized_non_empty_blocks(fragments):
    for block in main_text("".join(fragments)).splitlines():
        assert block and block == " ".join(block.split())


def test_removes_only_subtrees_frequent_within_a_host(spark, nothing_is_small):
    def make_page(page_id: int, host: str, body: str) -> tuple:
        return page_id, f"https://{host}/{page_id}", body + SLOGAN.format(page_id)

    quote = "<p>A popular quote</p>"
    hosts = ["big.test", "Big.test:80"] * 6
    rows = [
        make_page(n, host, f"<p>n{n}" + quote * (n < 5)) for n, host in enumerate(hosts)
    ]
    rows += [make_page(n, "small.test", f"<p>n{n}") for n in range(12, 15)]
    rows += [make_page(n, "copies.test", "<p>same") for n in range(15, 25)]
    slogan = "\nQuality since 1901\nHome"
    expected = [f"n{n}" + "\nA popular quote" * (n < 5) for n in range(12)]
    expected += [f"n{n}{slogan}" for n in range(12, 15)] + [f"same{slogan}"] * 10
    texts_df = extract_main_text(make_table_df(spark, "pages", rows))
    assert collect_rows(texts_df.select("page_id", "text")) == list(enumerate(expected))


def test_template_removal_without_markup_hints_matches_per_host_counts(spark):
    def collect_subtrees(tree):
        return {tree}.union(
            *map(collect_subtrees, () if isinstance(tree, str) else tree)
        )

    def render_html(tree) -> str:
        return f"<div>{tree if isinstance(tree, str) else ''.join(map(render_html, tree))}</div>"

    def collect_content_leaves(tree, template) -> list[str]:
        if tree in template or isinstance(tree, str):
            return [tree] * (tree not in template)
        return [
            leaf for child in tree for leaf in collect_content_leaves(child, template)
        ]

    rng, rows, expected = random.Random(0), [], []
    for host, n_pages in enumerate([40, 12, 7, 4]):
        probabilities, pages = [rng.random() for _ in range(10)], []
        for n in range(n_pages):
            parts = [
                f"part {k}"
                for k, probability in enumerate(probabilities)
                if rng.random() < probability
            ]
            pages.append(
                ((f"title {n}", f"story {n}", *parts[:2]), ("home", "help", *parts[2:]))
            )
        counts = Counter(
            subtree for page in pages for subtree in collect_subtrees(page)
        )
        template = {
            subtree for subtree, n in counts.items() if n >= max(5, 0.6 * n_pages)
        }
        for page in pages:
            expected.append(
                (len(rows), "\n".join(collect_content_leaves(page, template)))
            )
            rows.append((len(rows), f"https://site{host}.test/", render_html(page)))
    for use_markup in (True, False):
        texts_df = extract_main_text(
            make_table_df(spark, "pages", rows), use_markup=use_markup
        )
        assert collect_rows(texts_df.select("page_id", "text")) == expected


def test_keeps_body_in_boilerplate_markup_when_other_text_is_template(spark):
    pages = [f"<div>{BODY}</div><form>Story {n}</form>" for n in range(6)]
    rows = [(n, "https://forms.test/", page) for n, page in enumerate(pages)]
    texts_df = extract_main_text(make_table_df(spark, "pages", rows))
    assert collect_rows(texts_df.select("text")) == [(f"Story {n}",) for n in range(6)]


def test_blocks_tied_for_longest_are_not_template_slots(spark):
    pairs = [(f"story {n:02d}", f"motto {n % 4:02d}") for n in range(40)]
    rows = [
        (n, "//ties.test", f"<h1>{a}</h1><h2>{b}</h2>")
        for n, (a, b) in enumerate(pairs)
    ]
    texts_df = extract_main_text(make_table_df(spark, "pages", rows))
    assert collect_rows(texts_df.select("text")) == [
        ("\n".join(pair),) for pair in pairs
    ]


def test_removes_rotating_template_slot_content_regardless_of_markup(spark):
    rows, expected = [], []
    for n in range(60):
        # Each of ten ads appears on a tenth of the pages; the quote is on a third and must be kept.
        ad_text = "A one-off notice" if n == 0 else f"Buy brand {n % 10}"
        story = [
            f"Headline {n}",
            generate_text(30, n),
            *["A popular quote"] * (n % 3 == 0),
        ]
        paragraphs = "".join(f"<p>{block}" for block in story[1:])
        page = (
            f"<div class='top-{n}'><ul><li>Home<li>Section {n % 4}</ul></div>"
            f"<div class=mid><h1>{story[0]}</h1>{paragraphs}</div><div class=box>{ad_text}</div>"
        )
        rows.append((n, f"https://news.test/{n}", page))
        expected.append((n, "\n".join(story + [ad_text] * (n == 0))))
    texts_df = extract_main_text(make_table_df(spark, "pages", rows))
    assert collect_rows(texts_df.select("page_id", "text")) == expected


def test_articles_repeated_within_a_site_are_not_template_slots(spark):
    stories = [generate_text(30, n % 5) for n in range(140)]
    pages = [
        f"<div class=mid>{s}</div><div class=box>Buy {n % 7}"
        for n, s in enumerate(stories)
    ]
    rows = [(n, f"https://mirror.test/{n}", page) for n, page in enumerate(pages)]
    texts_df = extract_main_text(make_table_df(spark, "pages", rows))
    assert collect_rows(texts_df.select("page_id", "text")) == list(enumerate(stories))


def test_edge_case_rows(spark):
    long_text = generate_text(300_000, 1)
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "::", "<p>a"),
        (2, "::", "<p>a"),
        (3, "//h", long_text),
    ]
    texts_df = extract_main_text(
        corpora.with_clashing_columns(make_table_df(spark, "pages", rows))
    )
    assert collect_rows(texts_df) == [
        (*row[:2], text) for row, text in zip(rows, ["", "", "a", "a", long_text])
    ]
    assert extract_main_text(make_table_df(spark, "pages", [])).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in corpora.read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_rows(queries.page_texts(spark, sample_dir)) == sorted(expected)
