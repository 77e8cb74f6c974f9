"""Tests for main text extraction from HTML. All pages are synthetic."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import assert_same_rows, create_documents_df, generate_text
from tiletotals.llm.dom import N_FEATURES, VALUES_PER_FEATURE, extract_features, parse
from tiletotals.llm.extraction import extract_main_text, train_extractor
from tiletotals.llm.tree_model import Forest

PAGE_SCHEMA = "page_id bigint, url string, html string"
LABELLED_SCHEMA = "html string, text string"
MALFORMED_HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> <script> </script> <![ <!-- --> &# &amp < > x"


def labelled_page(seed):
    """Return (html, article text). Only DOM structure identifies the article, not tag or class names."""
    rng = random.Random(seed)

    def sample_text(min_words, max_words):
        return " ".join(
            generate_text(rng.randint(min_words, max_words), rng.random()).split()
        )

    blocks = [sample_text(4, 9)] + [
        sample_text(5, 60) for _ in range(rng.randint(1, 9))
    ]
    menu = "".join(f'<li><a href="/">{sample_text(1, 2)}</a>' for _ in range(5))
    comments = [
        f"<div><b>{sample_text(1, 2)}</b><p>{sample_text(5, 90)}</div>"
        for _ in range(rng.randrange(6))
    ]
    article = f"<div><h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}</div>"
    columns = [
        article + f"<div>{''.join(comments)}</div>",
        f"<div><p>{sample_text(10, 50)}</div>",
    ]
    rng.shuffle(columns)
    html = f"<title>{blocks[0]}</title><ul>{menu}</ul>{''.join(columns)}<div>{sample_text(5, 20)}</div>"
    return html, "\n".join(blocks)


@pytest.fixture(scope="module")
def weights(spark):
    examples = [*map(labelled_page, range(80)), (None, "x"), ("<p>x", None)]
    return train_extractor(create_documents_df(spark, examples, LABELLED_SCHEMA))


def test_belief_propagation_computes_exact_marginals():
    pages = [parse("<div><p>a<p>b</div><ul><li>c</ul>d"), parse(""), parse("x")]
    forest = Forest(pages)
    weights = np.random.default_rng(0).normal(
        0, 0.3, (N_FEATURES * VALUES_PER_FEATURE, 2, 2)
    )
    scores = np.split(
        weights[forest.active].sum(axis=1)[forest.kind_of], forest.starts[1:-1]
    )
    for (nodes, _), page_scores, marginals in zip(
        pages, scores, forest.content_marginals(weights)
    ):
        # The root and its virtual parent (the extra last column) are always labelled as content.
        non_root_states = itertools.product([0, 1], repeat=len(nodes) - 1)
        states = np.array([(1, *assignment, 1) for assignment in non_root_states])
        total_scores = sum(
            page_scores[n, states[:, node.parent], states[:, n]]
            for n, node in enumerate(nodes)
        )
        assert marginals == pytest.approx(
            np.average(states[:, :-1], axis=0, weights=np.exp(total_scores))
        )


def test_parses_text_blocks_from_malformed_html():
    nodes, title = parse(
        '<head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><!-- no -->'
        "<p> A <b>bo</i>ld\n\t&amp; caf&eacute; &#8364;<br>next<p>open</div><li>one<li>two</ul>"
        "<svg><title>icon</title></svg><table><tr><td>1<td>2 &lt;b&gt;</table>"
        "<button>no</button>end"
    )
    expected_blocks = [
        "A bold & café €",
        "next",
        "open",
        "one",
        "two",
        "1",
        "2 <b>",
        "end",
    ]
    assert (
        title == "T" and [node.text for node in nodes if node.text] == expected_blocks
    )


@given(
    st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS.split()) | st.text(max_size=3))
)
def test_arbitrary_input_parses_to_tree_with_valid_features(fragments):
    features = np.array(extract_features(*parse("".join(fragments))))
    assert (
        features.shape[1] == N_FEATURES
        and 0 <= features.min() <= features.max() < VALUES_PER_FEATURE
    )


def test_exact_match_accuracy_on_held_out_pages(spark, weights):
    held_out = {seed: labelled_page(seed) for seed in range(1000, 1200)}
    pages_df = create_documents_df(
        spark, [(seed, None, html) for seed, (html, _) in held_out.items()], PAGE_SCHEMA
    )
    actual = extract_main_text(pages_df, weights).collect()
    assert sum(row.text == held_out[row.page_id][1] for row in actual) >= 0.97 * len(
        held_out
    )


def test_handles_null_empty_duplicate_and_long_pages(spark, weights):
    html, text = labelled_page("twice")
    lines = [" ".join(generate_text(20, n).split()) for n in range(5000)]
    long_html = f"<title>A long read</title><div><h1>A long read</h1><p>{'<p>'.join(lines)}</div>"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", html),
        (None, "u", html),
        (3, "u", long_html),
    ]
    expected_texts = ["", "", text, text, "\n".join(["A long read", *lines])]
    extracted_df = extract_main_text(
        create_documents_df(spark, rows, PAGE_SCHEMA), weights
    )
    assert_same_rows(
        extracted_df,
        [(page_id, url, text) for (page_id, url, _), text in zip(rows, expected_texts)],
    )


def test_untrained_extractor_keeps_all_visible_text(spark):
    untrained_weights = train_extractor(create_documents_df(spark, [], LABELLED_SCHEMA))
    rows = [(1, "u", "<nav>a</nav>" + "<div>" * 5000 + "deep &#" + "9" * 5000 + ";")]
    [page] = extract_main_text(
        create_documents_df(spark, rows, PAGE_SCHEMA), untrained_weights
    ).collect()
    assert page.text == "a\ndeep \ufffd"
    assert (
        extract_main_text(
            create_documents_df(spark, [], PAGE_SCHEMA), untrained_weights
        ).collect()
        == []
    )
