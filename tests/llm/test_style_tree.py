"""Tests for main-text extraction. All pages and hosts are synthetic."""

from __future__ import annotations

import codecs
import html
import math
import random
import re
from collections import Counter, defaultdict
from itertools import compress, product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import sort_rows, generate_prose, read_corpus_rows
from yieldmart.llm.frames import read_corpus_table
from yieldmart.llm.page_layout import page_nodes
from yieldmart.llm.pruning import Layout, Node
from yieldmart.llm.style_tree import (
    extract_main_text,
    main_texts,
    compute_node_importance,
)

HTML_FRAGMENTS = '<p> </p> <b> </b> <div </div> <nav> <li> <td> <tr> <a> </a> <!-- --> > < " = x &'.split()


# Template syntax: {n} expands to n new words, (...)* repeats 1-4 times, [...] marks expected text.
PAGE_TEMPLATE = """<div class="top"><a>Home</a> <a>News</a></div><div class="bar">We use cookies.</div>
    %s<div class="more"><a>{6}</a><br><a>{6}</a></div><div class="end">All rights reserved</div>"""
ARTICLE_START = "<h1>{5}</h1><p>{40}</p><p>{30}</p>"
ARTICLE_PARTS = {
    "section named like a widget": '<section id="market-share"><p>{50}</p></section>',
    "class named like a widget": '<div class="market-share"><h2>{3}</h2><p>{60}</p></div>',
    "heading named like a widget": '<h2 id="social-impact">Social impact</h2>',
    "shared header cells": "<table><tr><th>Name<th>Amount</tr>(<tr><td>{2}<td>{3}</tr>)*</table>",
    "table of labels": "<div><table><tr><th>Nutrient<th>Amount<tr><td>Fibre<td>{1}</table></div>",
    "short section": "<section><h2>Ingredients</h2><ul><li>salt<li>pepper<li>{1}</ul></section>",
    "recurring heading": '<h2 class="sub">Ingredients</h2><ul><li>salt(<li>{3})*</ul>',
    "lead that is a link": '<p class="lead"><a href="/">{12}</a> {2}</p>',
    "like sections": "<div>(<div class='qa'><h3>{6}</h3><p>{30}</p></div>)*</div>",
    "steps": '<h2>Method</h2><ol class="steps">(<li><b>{1}</b> {20}</li>)*</ol>',
}
SIGNED_COMMENTS = (
    '(<div class="r"><span class="who">{2}</span><p>{90}</p><a>Reply</a></div>)*'
)
COMMENT_THREADS = {
    "signed comments": f'<div class="responses"><h3>Responses to {{4}}</h3>{SIGNED_COMMENTS}</div>',
    "bare comments": '<div class="responses">(<div class="r"><p>{25}</p></div>)*</div>',
    "comment paragraphs": '<div class="responses">(<p class="r">{25}</p>)*</div>',
    "teasers": "<div>(<article><h3><a>{5}</a></h3><p>{25}</p></article>)*</div>",
    "listed comments": "<h3>Your views</h3><ol>(<li><b>{2}</b><p>{25}</p></li>)*</ol>",
    "loose comments": SIGNED_COMMENTS,
}
LAYOUTS = {
    **{
        f"{name} within": f"<article>[{ARTICLE_START}{p}<p>{{30}}]</article>"
        for name, p in ARTICLE_PARTS.items()
    },
    **{
        f"{name} last": f"<article>[{ARTICLE_START}{part}]</article>"
        for name, part in ARTICLE_PARTS.items()
    },
    **{
        f"{name} within": f"<article>[{ARTICLE_START}]{thread}</article>"
        for name, thread in COMMENT_THREADS.items()
    },
    **{
        f"{name} after": f'<div class="post">[{ARTICLE_START}]</div>{t}'
        for name, t in COMMENT_THREADS.items()
    },
    "discussion": f"""<main><article>[{ARTICLE_START}]</article>
        <div id="discussion">(<p>{{15}})*</div></main>""",
    "notices within": f"""<article>[{ARTICLE_START}]<div class="x">Subscribe now!</div>[<p>{{20}}</p>]
        <h3>See also</h3><ul class="y">(<li><a>{{5}}</a>)*</ul></article>""",
    "unique sidebar": f'<div class="post">[{ARTICLE_START}]</div><div class="sidebar"><p>{{30}}</div>',
    "paragraphs as records": "[<div><h1>{5}</h1><p>{25}</div><div>(<div>{40}</div>)*</div>]",
    "body named like a widget": '[<h1>{5}</h1><div class="social"><p>{60}<p>{60}</div>]',
    "title apart": "[<header><h1>{5}</h1></header><article><p>{60}<p>{60}</article>]",
    "quotes within": f"<article>[{ARTICLE_START}<div>{SIGNED_COMMENTS}</div><p>{{30}}]</article>",
    "table for layout": f"<table><tr><td><a>{{3}}</a><td>[{ARTICLE_START}]<td>Our motto</table>",
}
# When plain paragraphs hold more text than the article, only semantic markup distinguishes them.
SEMANTIC_LAYOUTS = {
    "within main": f"<main><article>[{ARTICLE_START}]</article><div>(<p>{{90}})*</div></main>",
    "without a title": "<article>[<p>{40}<p>{30}]</article><div>(<p>{90})*</div>",
    "after its title": "<main>[<h1>{5}</h1><article><p>{70}</article>]<div>(<p>{90})*</div></main>",
    "hints against little and much text": f"""<article>[{ARTICLE_START}]<div class="ad">{{50}}</div>
        <div class="ad-slot">{{15}}</div>[<div class="ad-hoc">{{70}}</div>
        <section id="cookies">{{400}}</section><p>{{30}}]</article>""",
    "titled teaser": f"<article>[{ARTICLE_START}]<aside><article><h1>{{5}}</h1>{{30}}</aside></article>",
}


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


def build_reference_tree(
    site_pages: list[str], trust_markup: bool = True
) -> list[tuple[list, list[Node]]]:
    """Build a site's style tree in plain Python and return each page's nodes and node statistics."""
    tree, paths = defaultdict(list), []
    parsed = [page_nodes(page) for page in site_pages]
    for nodes in parsed:
        paths.append([])
        for node in nodes:
            parent_path = paths[-1][node.parent] if paths[-1] else ()
            paths[-1].append(
                (*parent_path, (node.label, node.ordinal, bool(node.blocks)))
            )
            tree[paths[-1][-1]].append(node)

    def entropy(counts, base: int) -> float:
        return -sum(n / sum(counts) * math.log(n / sum(counts), base) for n in counts)

    def compute_stats(node, instances: list) -> Node:
        count, container = len(instances), node.container
        styles = Counter(tuple(instance.style()) for instance in instances)
        blocks = [
            block
            for instance in instances
            for block in {b.text: b for b in instance.blocks}.values()
        ]
        text_counts = Counter(b.text for b in blocks)
        chars = sum(len(b.text) for b in blocks)
        weighted_entropy = sum(
            len(b.text) * entropy([1] * text_counts[b.text], count + 1) for b in blocks
        )
        return Node(
            node.parent,
            node.kind,
            *(
                (container.hint, container.declared)
                if container and trust_markup
                else (0, 0)
            ),
            bool(
                container
                and node.alike > 1
                and (container.names or container.tag == "section")
            ),
            pages=count,
            styles=len(styles),
            presentation=entropy(styles.values(), count + 1),
            novelty=1 - weighted_entropy / max(chars, 1),
            links=sum(block.link_chars for block in blocks) / max(chars, 1),
            ownership=1,
            size=chars / count,
            records=sum(instance.record > 0 for instance in instances) / count,
            signed=sum(instance.record > 1 for instance in instances) / count,
        )

    return [
        (
            nodes,
            [compute_stats(node, tree[path]) for node, path in zip(nodes, page_paths)],
        )
        for nodes, page_paths in zip(parsed, paths)
    ]


def join_kept_text(nodes: list, keep_mask: list[bool]) -> str:
    return " ".join(
        block.text for node in compress(nodes, keep_mask) for block in node.blocks
    )


def extract_single_page_text(page: str) -> str:
    """Extract the main text of a page, treating it as the only page on its site."""
    ((nodes, stats),) = build_reference_tree([page])
    return join_kept_text(nodes, Layout(stats, 0.5).kept())


def naive_pruning(stats: list[Node]) -> list[bool]:
    """Compute a keep mask from recursive composite importance. Supports only branch nodes."""

    def score_subtree(index: int) -> tuple[float, float]:
        node = stats[index]
        child_scores = [
            score_subtree(i)
            for i, candidate in enumerate(stats)
            if candidate.parent == index
        ]
        if not child_scores:
            return min(1, node.content / stats[main_index].content), node.size
        size = sum(child_size for _, child_size in child_scores)
        child_weight = 0.9**node.styles
        child_mean = (
            sum(importance * child_size for importance, child_size in child_scores)
            / size
        )
        return (
            max(
                child_mean,
                (1 - child_weight) * node.presentation + child_weight * child_mean,
            ),
            size,
        )

    def get_path(index: int) -> set[int]:
        return {index, *get_path(stats[index].parent)} if index >= 0 else set()

    indices = range(len(stats))
    main_index = max(indices, key=lambda i: stats[i].content * stats[i].size)
    return [
        all(
            score_subtree(ancestor)[0] >= 0.5
            for ancestor in get_path(i) - get_path(main_index)
        )
        for i in indices
    ]


def random_branch(site: int, page: int, path: str = "") -> str:
    """Generate a random HTML subtree. The site seeds its shape and how many pages share each leaf's text."""
    rng = random.Random(f"{site} {path}")
    if len(path) < 3 and rng.random() < 1 - len(path) / 4:
        names = [
            name
            for name in "klm"
            if random.Random(f"{page} {path} {name}").random() < 0.9
        ]
        inner_html = "".join(
            random_branch(site, page, path + name) for name in names or "k"
        )
    else:
        seed = f"{site} {path} {page // rng.choice([1, 1, 2, 5, 99, 99])}"
        inner_html = rng.choice(["{}", "{}", "<a>{}</a>"]).format(
            generate_prose(seed, rng.randint(3, 40))
        )
    return f'<div class="{path}">{inner_html}</div>'


def filled(template: str, page_number: int, has_names: bool) -> tuple[str, str]:
    """Render a layout template and return the page HTML and its expected (bracketed) text."""
    seeds = (f"{template} {has_names} {page_number} {i}" for i in range(999))
    page = re.sub(
        r"\((.*?)\)\*",
        lambda match: match[1] * (1 + page_number % 4),
        template,
        flags=re.S,
    )
    page = re.sub(
        r"{(\d+)}",
        lambda match: generate_prose(next(seeds), int(match[1])),
        PAGE_TEMPLATE % page,
    )
    if not has_names:
        page = re.sub(
            r'(?<==")[a-z -]+', lambda match: codecs.encode(match[0], "rot13"), page
        )
    expected = re.sub(
        "<[^>]*>", " ", " ".join(re.findall(r"\[(.*?)]", page, re.DOTALL))
    )
    return re.sub(r"[][]", "", page), " ".join(expected.split())


def make_unlabelled_page(page_number: int) -> tuple[str, str]:
    """Return a page without semantic markup and its expected main text."""
    title, first, second = (
        generate_prose(3 * page_number + n, size, size)
        for n, size in enumerate((4, 30, 20))
    )
    page = f"""<div class="a">Welcome to our very own site</div>
        <div class="b"><a href="/{page_number}">{generate_prose(-page_number - 1, 6)}</a></div>
        <div class="c"><div class="t">{title}</div>
          <div class="d"><p>{first}<div class="e">Tell all your friends</div><p>{second}</div></div>
        <div class="f">{generate_prose(7777, 200)}<div class="g">Visitor {page_number}</div></div>"""
    return page, f"{title} {first} {second}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<title>no</title><p>a<b>b</b>\n  c<br>d<p>e &amp;lt; &#233;&copy;",
            "ab c d e &lt; é©",
        ),
        (
            '<script>x="</p><p>"</script><!-- <p>no --><p title="a>b">1 < 2<style>p{}',
            "1 < 2",
        ),
        (
            "<header>no</header><ul><li>a<li class=ad>no<li>b</ul><form><p>no</form>",
            "a b",
        ),
        (
            "no<main><header><h1>a</h1></header>b<aside>no</aside><p hidden>no</p></main>",
            "a b",
        ),
        (
            '<article>a</article><div id="userComments"><article>no no</article></div>',
            "a",
        ),
        (
            '<form class="has-sidebar"><h1>a</h1>bcd<div class="sidebar">no</div></form>',
            "a bcd",
        ),
        ("<b><div>a</b>b</div><svg/>c<button><span>no</span></button>", "ab c"),
        ("<p>&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(8),
)
def test_parses_html_leniently(page, text):
    assert extract_single_page_text(page) == text


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_normalizes_whitespace_for_malformed_html(page):
    text = extract_single_page_text(page)
    assert text == " ".join(text.split())


def expected_articles(location: str) -> list[tuple]:
    expected = []
    for page in read_corpus_rows(location, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    return sort_rows(expected)


def test_extracts_article_text_from_generated_pages(spark, sample):
    assert sort_rows(main_texts(spark, sample).collect()) == expected_articles(sample)


def test_extracts_articles_without_markup_hints_given_enough_pages(spark, sample):
    large_sample = str(Path(sample).with_name("sf0.1"))
    actual_df = extract_main_text(
        read_corpus_table(spark, large_sample, "pages"), trust_markup=False
    )
    assert not set(map(tuple, actual_df.collect())) ^ set(
        expected_articles(large_sample)
    )


def test_removes_cross_site_boilerplate_and_keeps_duplicate_articles(spark):
    rows, expected = [], []
    for page_id in range(12):
        title = generate_prose(100 + page_id, 5)
        notice = generate_prose(200 + page_id % 2, 15)
        parts = [generate_prose(10 * max(page_id, 2) + part, 20) for part in range(3)]
        body = "".join(f"<div>{part}</div>" for part in parts)
        page = f'<div class="n">{notice}</div><div class="t">{title}</div><div class="c">{body}'
        rows.append((page_id, f"https://site{page_id}.example/", page))
        expected.append(" ".join([title, *parts]))
    actual = extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    assert [row.text for row in actual] == expected


def test_detects_site_template_from_entropy_alone(spark, many_partitions):
    cases = [make_unlabelled_page(page_number) for page_number in range(13)]
    rows = [
        (n, f"https://A.example/{n}", page) for n, (page, _) in enumerate(cases[:12])
    ]
    rows.append((12, "https://other.example/", cases[12][0]))
    actual = (
        extract_main_text(pages(spark, rows), trust_markup=False)
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in actual[:12]] == [text for _, text in cases[:12]]
    assert "Welcome" in actual[12].text


@pytest.fixture(scope="module")
def layout_texts(spark) -> dict[tuple, list[tuple[str, str]]]:
    """Return (actual, expected) text pairs for a 30-page site per layout variant."""
    sites = list(product(LAYOUTS, [True, False]))
    cases = [
        (site, *filled(LAYOUTS[site[0]], n, site[1]))
        for site in sites
        for n in range(30)
    ]
    rows = [
        (n, f"https://site{n // 30}.example/", page)
        for n, (_, page, _) in enumerate(cases)
    ]
    texts = defaultdict(list)
    for trust_markup in (True, False):
        for row in extract_main_text(
            pages(spark, rows), trust_markup=trust_markup
        ).collect():
            site, _, expected = cases[row.page_id]
            texts[(*site, trust_markup)].append((row.text, expected))
    return texts


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_with_and_without_markup_hints(layout_texts, name):
    for has_names, trust_markup in product([True, False], repeat=2):
        for actual, expected in layout_texts[name, has_names, trust_markup]:
            assert actual == expected, (has_names, trust_markup)


@pytest.mark.parametrize("name", SEMANTIC_LAYOUTS)
def test_semantic_markup_resolves_ambiguous_layouts(name):
    cases = [
        filled(SEMANTIC_LAYOUTS[name], page_number, has_names=True)
        for page_number in range(30)
    ]
    for (nodes, stats), (_, expected) in zip(
        build_reference_tree([page for page, _ in cases]), cases
    ):
        assert join_kept_text(nodes, Layout(stats, 0.5).kept()) == expected


def test_pruning_matches_reference_implementation(spark):
    rows, expected, unpruned_count = [], [], 0
    for site in range(40):
        site_pages = [random_branch(site, page) for page in range(1 + site // 2)]
        rows += [
            (len(rows) + n, f"//site{site}.example", page)
            for n, page in enumerate(site_pages)
        ]
        for nodes, stats in build_reference_tree(site_pages):
            expected.append(join_kept_text(nodes, naive_pruning(stats)))
            unpruned_count += all(naive_pruning(stats))
    actual = extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    assert [row.text for row in actual] == expected and unpruned_count < len(rows) / 4


def test_node_importance_uses_entropy_across_pages(spark):
    styles = [(1, -1, 0, 0, 0), (1, -1, 0, 0, 1), (1, -2, 0, 0, 2)]
    blocks = [(1, 7, 11, 0, 0)] * 3 + [(1, 8, 66, 33, 0)]
    schema = "node long, feature long, chars long, link_chars long, record int"
    other_node_rows = [(2, -1, 0, 0, 0), (2, 8, 66, 0, 0)] * 2
    features_df = spark.createDataFrame(styles + blocks + other_node_rows, schema)
    node = compute_node_importance(features_df).filter("node = 1").first()
    entropy = -(2 / 3 * math.log(2 / 3, 4) + 1 / 3 * math.log(1 / 3, 4))
    novelty = 1 - math.log(3, 4) / 3
    ownership = (11 + 66 / 3) / (11 + 66)
    expected = (1, 3, 2, entropy, novelty, 1 / 3, ownership, 33, 2 / 3, 1 / 3)
    assert tuple(node) == pytest.approx(expected)


def test_handles_edge_case_pages(spark):
    long_text = generate_prose(1, 400_000, 400_000)
    cases = [
        (1, "http://a.example/", None, ""),
        (2, "http://a.example/", "", ""),
        (3, "http://a.example/", "<nav>only a menu</nav>", ""),
        (None, None, "bare text", "bare text"),
        (5, "not a url", "<div>" * 3000 + long_text, long_text),
        (
            7,
            "http://b.example/",
            "<div><b>x</b><p>y</div>" * 20_000,
            " ".join("xy" * 20_000),
        ),
        *[(6, "http://copies.example/", "<p>the same story", "the same story")] * 40,
    ]
    pages_df = pages(spark, [case[:3] for case in cases])
    pages_df = pages_df.withColumns(
        {name: lit("mine") for name in ("text", "site", "layout")}
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert sort_rows(extract_main_text(pages_df).collect()) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
