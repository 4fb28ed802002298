"""Test main-text extraction on hand-written pages unseen in training. All pages are synthetic."""

import html
import re
from operator import eq
from random import Random

import numpy as np
import pytest

from nightmart.llm.boosting import fit_trees
from nightmart.llm.dom import KIND_IDS, parse_pages
from nightmart.llm.extraction import decode, extract_main_text, fit_extractor
from nightmart.llm.layouts import compose_page, is_article_text
from nightmart.llm.tables import read_table
from tests.llm.corpus import prose, collect_by_key, table, with_conflicting_columns
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

# {title} and {0} to {3} are the article. {x} is a boilerplate sentence and {xx} a boilerplate paragraph.
LAYOUTS = {
    "semantic": """<header><a href=/>Site</a><nav>{menu}</nav></header>
        <div role=dialog><p>{x}</p><button>OK</button></div><main><article>
        <header><h1>{title}</h1></header><p>{0}</p><aside><p>{x}</p></aside><p>{1}</p>
        <blockquote><p>{2}</p></blockquote><p>{3}</p><footer>{menu}</footer></article>
        <section id=comments><h2>Comments</h2><article><p>{xx}</p></article>
        <article><p>{xx}</p></article></section></main><footer><p>{x}</p></footer>""",
    "named boxes": """<div class="page has-sidebar"><div id=topBar>{menu}</div>
        <div class=cookie-notice>{x}</div><div class=row><div class="post-body"><h1>{title}</h1>
        <p>{0}<p>{1}<div class="ad-slot">{x}</div><p>{2}<p>{3}<div class=share>{menu}</div></div>
        <div class=sidebar><h3>About</h3><p>{xx}</p></div></div><div class=comment-list>
        <div class=comment><p>{xx}</p></div><div class=comment><p>{xx}</p></div></div>
        <div class=site-footer>{x}</div></div>""",
    "nameless boxes": """<div class=c1>{menu}</div><div class=c2><div class=c3><h1>{title}</h1>
        <p>{0}</p><p>{1}</p><p>{2}</p><p>{3}</p></div><div class=c4><h3>Other</h3>{menu}</div></div>
        <div class=c5><h3>3 answers</h3><div class=c6><div>ana</div><p>{xx}</p></div>
        <div class=c6><div>bo</div><p>{xx}</p></div><div class=c6><div>cy</div><p>{x}</p></div>
        </div><div class=c7>&copy; {x}</div>""",
    "table": """<table><tr><td colspan=2>{menu}<tr><td>{menu}<td><h1>{title}</h1>
        {0}<br><br>{1}<br><br>{2}<br><br>{3}<tr><td colspan=2>&copy; {x}</table>""",
    "page in a form": """<form><input type=hidden><div class=menu>{menu}</div><div id=content>
        <h1>{title}</h1><div>{0}</div><div>{1}</div><div>{2}</div><div>{3}</div></div>
        <div class=footer>{x}</div></form>""",
    "comments in the article": """<nav>{menu}</nav><article><h1>{title}</h1><section><p>{0}</p>
        <p>{1}</p></section><section><ul><li>{2}<li>{3}</ul></section><form><label>{x}</label>
        <textarea>{x}</textarea></form><section class=comments><p>{xx}</p><p>{xx}</p></section>
        </article>""",
    "boxes in the article": """<nav>{menu}</nav><article><h1><a href=/>{title}</a></h1>
        <div class=lead>{0}</div><span class=ad>{x}</span><div><p>{1}</p><p>{2}</p></div>
        <div><pre>{3}</pre></div></article><footer>{xx}</footer>""",
    "bare": "<h1>{title}</h1><p>{0}</p><p>{1}</p><p>{2}</p><p>{3}</p>",
}


def render_layout(layout: str, random: Random) -> tuple[str, str]:
    blocks = [
        prose(random, 6),
        *(prose(random, random.randint(3, 120)) for _ in range(4)),
    ]
    menu = (
        "<ul>" + "".join(f"<li><a href=/{n}>entry {n}</a>" for n in range(5)) + "</ul>"
    )
    template = re.sub(
        "{(xx?)}", lambda match: prose(random, 12 if match[1] == "x" else 90), layout
    )
    return template.format(*blocks[1:], title=blocks[0], menu=menu), "\n\n".join(blocks)


def extract_page_texts(spark, trees, pages: list[str]) -> list[str]:
    rows = ((page_id, None, page) for page_id, page in enumerate(pages))
    results = collect_by_key(
        extract_main_text(table(spark, PAGES_SCHEMA, rows), trees), "page_id"
    )
    return [results[page_id].text for page_id in range(len(pages))]


@pytest.fixture(scope="module")
def trees(spark, data_root):
    return fit_extractor(read_table(spark, str(data_root / "sf0.01"), "pages"))


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_only_article_text(spark, trees, name):
    random = Random(17)
    pages, articles = zip(*(render_layout(LAYOUTS[name], random) for _ in range(40)))
    assert sum(map(eq, extract_page_texts(spark, trees, pages), articles)) >= 38


def test_keeps_single_sentence_article_and_drops_standalone_menu(spark, trees):
    sentence = "Only this is said."
    menu = "<nav><a href=/>Home</a> <a href=/a>About</a></nav>"
    full_page = f"{menu}<article><p>{sentence}</p></article><footer>{prose(Random(1), 90)}</footer>"
    assert extract_page_texts(spark, trees, [sentence, full_page, menu]) == [
        sentence,
        sentence,
        "",
    ]


def test_precision_and_recall_on_held_out_synthetic_pages(spark, trees):
    pages = [compose_page(seed) for seed in range(10**6, 10**6 + 400)]
    article_chars = sum(
        len(block) for block in parse_pages(pages).texts if is_article_text(block)
    )
    blocks = "\n\n".join(extract_page_texts(spark, trees, pages)).split("\n\n")
    correct_chars = sum(len(block) for block in blocks if is_article_text(block))

    assert correct_chars >= 0.98 * article_chars and correct_chars >= 0.98 * sum(
        map(len, blocks)
    )


def test_extracts_crawled_pages_with_and_without_semantic_markup(
    spark, trees, data_root
):
    pages = [
        row.html
        for row in read_table(spark, str(data_root / "sf0.1"), "pages").collect()
    ]

    def get_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, block_texts))

    articles = list(map(get_article_text, pages))
    assert extract_page_texts(spark, trees, pages) == articles
    plain_div_pages = [
        re.sub(r"<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    assert sum(
        map(eq, extract_page_texts(spark, trees, plain_div_pages), articles)
    ) >= 0.99 * len(pages)


def test_handles_nulls_duplicates_and_very_long_pages(spark, trees):
    paragraphs = [prose(Random(seed), 30) for seed in range(8_000)]
    long_page = f"<nav><a href=/>Home</a></nav><article><p>{'<p>'.join(paragraphs)}"
    rows = [(1, "u", None), (1, "u", None), (None, None, ""), (2, "v", long_page)]
    result_df = extract_main_text(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, rows)), trees
    )

    assert collect_sorted_rows(result_df)[:3] == [
        (None, None, ""),
        (1, "u", ""),
        (1, "u", ""),
    ]
    assert collect_sorted_rows(result_df)[3] == (2, "v", "\n\n".join(paragraphs))


# Synthetic, deliberately malformed HTML.
@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "a &lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp;\n 1 < 2",
            ["a <b> &amp; é😀 1 < 2"],
        ),
        (
            "<P>un<B>bro</B>ken<br>line<br> <br>next<hr>last",
            ["unbroken line", "next", "last"],
        ),
        ("<p title='a>b'>x<!-- <p>no --><script>'</p>'</SCRIPT>y<style>p{}", ["xy"]),
        ("<title>no</title><p hidden>no<p>a<i style='display: none'>no</i>b", ["ab"]),
        (
            "<svg/>a<svg><text>no</text></svg><select><option>no<option>no</select>b",
            ["ab"],
        ),
        ("<b><p>a</b>b</p></div></b>c<![if x]><a href=", ["ab", "c"]),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul>", ["a", "b", "c", "d"]),
        ("&#" + "9" * 5_000 + ";", ["\ufffd"]),
        ("<div><span>" * 50_000 + "deep" + "</i>" * 50_000 + "<a " * 50_000, ["deep"]),
    ],
    ids=range(9),
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert parse_pages([page]).texts == blocks


def test_decode_drops_descendants_of_dropped_nodes():
    forest = parse_pages(
        ["<div><p>dropped</p></div><div><p>kept</p><p>doubtful</p></div>"]
    )
    keep_mask = decode(forest, np.array([-9, -1, 9, 9, 1, 9, 9, 0.5, 9]))

    assert keep_mask[forest.kind == KIND_IDS["text"]].tolist() == [False, True, False]
    assert (keep_mask <= keep_mask[forest.parent]).all()


def test_boosting_learns_xor_feature_interaction():
    features = np.random.default_rng(18).uniform(-1, 1, (4, 6_000)).astype(np.float32)
    labels = (features[0] > 0.2) ^ (features[1] > -0.3)
    model = fit_trees(features[:, :4_000], labels[:4_000], trees=40, depth=3)

    assert np.mean((model.log_odds(features[:, 4_000:]) > 0) == labels[4_000:]) > 0.95
