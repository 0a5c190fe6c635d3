"""Test main-text extraction on synthetic pages, held-out layouts and the sample pages."""

import html
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from skillgrade.llm.boosting import fit_boosted_trees
from skillgrade.llm.dom import Forest
from skillgrade.llm.main_text import (
    decode,
    extract_main_text,
    fit_extractor,
    page_main_texts,
)
from skillgrade.llm.page_layouts import sample_layouts, sample_page
from tests.llm.support import table

FIRST_PARAGRAPH = "The river rose for three days, and by Sunday the lower meadows were a single sheet of brown water."
SECOND_PARAGRAPH = "Farmers moved their herds uphill. Nobody was hurt, though the footbridge will have to be rebuilt."
ASIDE_TEXT = "I have lived here all my life and have never seen anything like it, not even in the wet years."
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)
PAGES = [
    f"<header><h1><a>Valley Post</a></h1><nav>{NAV_LINKS}</nav></header><main><article>{BODY}</article>"
    f"<section id=comments><article><p>{ASIDE_TEXT}</p></article></section></main><aside><p>{ASIDE_TEXT}</aside>",
    f"<div class='cookieNotice'>{ASIDE_TEXT}<button>OK</button></div><div id=topnav>{NAV_LINKS}</div><div class=post>"
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<div class='ad-slot'>{ASIDE_TEXT}</div><p>{SECOND_PARAGRAPH}</div><div id=footer>{ASIDE_TEXT}</div>",
    f"<div class=a>{NAV_LINKS}</div><div class=b><div class=c>{BODY}</div><div class=d><h3>More</h3>{NAV_LINKS}</div></div>"
    "<div class=e>All rights reserved</div>",
    f"<form id=page><table><tr><td>{NAV_LINKS}<td>{BODY}<tr><td>Contact us | <a>Terms</a></table></form>",
    f"<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}</p><form><p>{ASIDE_TEXT}</p><input></form><p>{SECOND_PARAGRAPH}</p>"
    f"<div class=comments><div class=comment><p>{ASIDE_TEXT}</p></div></div></article>",
]


@pytest.fixture(scope="module")
def extract(spark):
    model = fit_extractor(sample_layouts(spark))

    def run_extraction(rows):
        pages_df = table(
            spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
        )
        return extract_main_text(pages_df, model).collect()

    return run_extraction


def extract_texts(extract, pages):
    return [
        row.text
        for row in sorted(
            extract([(page_id, "url", page) for page_id, page in enumerate(pages)])
        )
    ]


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a &amp;\n <b>b</b>c&#233;<p>d<br>e<br> <br>f", ["a & bcé", "d e", "f"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->x<div>y</div>z",
            ["x", "y", "z"],
        ),
        ("<p hidden>a</p><p>b<span style='display: none'>c</span></i></div>d", ["bd"]),
        ("<ul><li><b>a<li>b</ul><![odd]>c &lt;p&gt;", ["a", "b", "c <p>"]),
        pytest.param(f"a&#{'9' * 5000};b", ["a\ufffdb"], id="endless reference"),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert [text for text in Forest([page]).texts if text] == blocks


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(15).normal(size=(6000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    model = fit_boosted_trees(features[:5000], labels[:5000], n_trees=30, depth=3)
    assert np.mean((model.log_odds(features[5000:]) > 0) == labels[5000:]) > 0.96


def test_decode_finds_optimal_consistent_labelling():
    rng = random.Random(16)
    for _ in range(100):
        parents = [0, *(rng.randrange(node) for node in range(1, 8))]
        log_odds = [rng.gauss(0, 2) for _ in parents]
        consistent_labellings = [
            labels
            for labels in product([False, True], repeat=8)
            if all(
                labels[p] == any(labels[n] for n in range(1, 8) if parents[n] == p)
                for p in set(parents)
            )
        ]
        assert tuple(decode(parents, log_odds)) == max(
            consistent_labellings, key=lambda labels: np.dot(labels, log_odds)
        )


def test_hand_written_layouts(extract):
    assert extract_texts(extract, PAGES) == [
        f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ] * len(PAGES)


def test_removes_boilerplate_but_keeps_similarly_named_content_sections(extract):
    topics = "related-work side-effects legal-status search-and-rescue rescue discussion".split()
    sections = [
        f"<section id={topic}><h2>Damage</h2><p>{ASIDE_TEXT}</p></section>"
        for topic in topics
    ]
    sections += [
        f"<h2 {attribute}>Damage</h2><p>{ASIDE_TEXT}</p>"
        for attribute in ("class=section-header", "id=social-impact")
    ]
    boilerplate = [
        f"<div {attribute}><h2>More</h2>{NAV_LINKS}</div>"
        for attribute in ("class=related-posts", "id=related-reading")
    ]
    boilerplate += [
        f"<section id=comments><h2>Views</h2><p>{ASIDE_TEXT}</section>",
        f"<div id=signup-now><p>{ASIDE_TEXT}<input></div>",
    ]
    pages = [
        f"<nav>{NAV_LINKS}</nav><article>{BODY}{fragment}</article>"
        for fragment in sections + boilerplate
    ]
    article = f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    assert extract_texts(extract, pages) == [f"{article}\nDamage\n{ASIDE_TEXT}"] * len(
        sections
    ) + [article] * len(boilerplate)


def test_held_out_layouts(extract):
    pages, expected_texts = zip(*map(sample_page, range(10_000, 10_300)))
    texts = extract_texts(extract, pages)
    assert sum(text == expected for text, expected in zip(texts, expected_texts)) >= 270
    word_sets = [
        (set(a.split()), set(b.split())) for a, b in zip(texts, expected_texts)
    ]
    true_positives = sum(len(actual & expected) for actual, expected in word_sets)
    assert true_positives > 0.98 * sum(
        len(actual) for actual, _ in word_sets
    ) and true_positives > 0.98 * sum(len(expected) for _, expected in word_sets)


def test_sample_pages(spark, medium_dir):
    rows_by_id = {
        row.page_id: row for row in page_main_texts(spark, medium_dir).collect()
    }
    for page in spark.read.parquet(f"{medium_dir}/pages.parquet").collect():
        blocks = re.split(
            "</?p>|</h1>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        expected_text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        assert rows_by_id[page.page_id] == (
            page.page_id,
            page.url,
            expected_text,
            len(expected_text),
        )


def test_edge_case_rows(extract):
    long_page = f"<nav>{NAV_LINKS}</nav><article><h1>Flood</h1>{f'<p>{FIRST_PARAGRAPH}</p>' * 20_000}</article>"
    nested_page = f"{'<div>' * 3000}<article>{BODY}"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (2, "u", ""),
        (None, "u", "<<<"),
        (3, "u", long_page),
        (4, "u", nested_page),
    ]
    result = extract(rows)
    assert [row[:2] for row in result] == [row[:2] for row in rows]
    assert [row.text for row in result[:3]] == ["", "", ""]
    assert (
        result[4].text == "\n".join(["Flood", *[FIRST_PARAGRAPH] * 20_000])
        and result[5].text == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )
    assert extract([]) == []
