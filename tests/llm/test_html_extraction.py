"""Test main text extraction on synthetic pages: HTML parsing, exact inference and held-out accuracy."""

import time
from itertools import product
from random import Random

import numpy as np
import pytest

from reviewtide.llm.dom import Page
from reviewtide.llm.html_extraction import extract_main_text, train_content_model
from reviewtide.llm.tree_model import ForestFeatures, Forest, TreeModel
from reviewtide.schemas import literal_table
from tests.llm.support import repartition_with_extra_columns, make_pages_df, random_text
from tests.support import collect_sorted, sort_rows


def labelled_page(
    seed: int, paragraphs: int | None = None, comments: int = 3
) -> tuple[str, str]:
    rng = Random(seed)

    def make_text(max_words: int) -> str:
        return f"{random_text(rng.random(), rng.randint(1, max_words))} {rng.randrange(10**6)}"

    headline, *body = [
        make_text(8),
        *(
            make_text(rng.choice([1, 60]))
            for _ in range(paragraphs or rng.randint(1, 9))
        ),
    ]
    boilerplate = [
        "<nav><ul>"
        + "".join(f'<li><a href="/">{make_text(2)}</a>' for _ in range(4))
        + "</ul></nav>",
        f'<div class="{rng.choice(["ad", "cookie-notice", "sideBar"])}"><p>{make_text(40)}</p></div>',
        '<div id="comments">'
        + "".join(f"<div><p>{make_text(60)}</p></div>" for _ in range(comments))
        + "</div>",
        f"<footer>{make_text(20)}</footer>",
    ]
    template = rng.choice(
        ["<article>{}</article>", '<div class="post">{}</div>', "<div>{}</div>"]
    )
    parts = [
        template.format(
            f"<h1>{headline}</h1>" + "".join(f"<p>{block}" for block in body)
        ),
        *boilerplate,
    ]
    return (
        f"<title>{headline}</title>{''.join(rng.sample(parts, len(parts)))}",
        "\n\n".join([headline, *body]),
    )


def make_labelled_df(spark, rows):
    return repartition_with_extra_columns(
        literal_table(spark, "html string, text string", rows)
    )


@pytest.fixture(scope="module")
def model(spark) -> TreeModel:
    return train_content_model(
        make_labelled_df(spark, [*map(labelled_page, range(150)), (None, "")] * 2),
        sample_size=100,
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c<p> d\n\te&nbsp;</p>", ["a bc", "d e"]),
        (
            "<p>&amp;lt; &#x1F44D; &copy; &#0" + "9" * 5000 + "; 1 < 2",
            ["&lt; 👍 © � 1 < 2"],
        ),
        ("a<br>b<br> <br/>c<hr>d", ["a b", "c", "d"]),
        (
            '<title>t</title><script>"</p>x"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            '<p hidden>no<p>yes <span style="display: none">no <span>no</span></span><button>no</button>',
            ["yes"],
        ),
        ("<div>a<div>b</div></span></table>c</div><svg/>d", ["a", "b", "c", "d"]),
        ("<div>a<button><div>no</div> no</div>b", ["a", "b"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        (
            "<p>a<script src=/js/>var no</script> b<svg><title/><path/></svg> c",
            ["a b c"],
        ),
        (
            "<p><x-tip>a</x-tip> is <math><mi>b</mi></math>.</p><x-box>c <x-tip>d</x-tip></x-box>",
            ["a is b.", "c d"],
        ),
        (None, []),
    ],
)
def test_parses_blocks_from_malformed_and_edge_case_html(html, blocks):
    assert Page(html).blocks == blocks


@pytest.mark.parametrize(
    "unit", ["<b ", "<!-- >", "<script>", '<a x="', "<a x= ", "<![", "<a x='\">"]
)
def test_parses_large_unclosed_markup_within_time_limit(unit):
    start_time = time.monotonic()
    assert Page("text<p>" + unit * (10**6 // len(unit))).blocks == ["text"]
    assert time.monotonic() - start_time < 10


@pytest.mark.parametrize(
    ("html", "is_hinted"),
    [
        ("<section id=side-effects><h2>Side effects</h2><p>a", False),
        ("<div><p>a<h2 id=discussion>Discussion</h2>", False),
        ("<section id=sidebar><h2>Side effects</h2><p>a", True),
        ("<section><h3>3 Comments</h3><p>a", True),
    ],
)
def test_heading_text_corrects_attribute_hints(html, is_hinted):
    assert any(node.hints for node in Page(html).nodes) == is_hinted


def test_omitted_end_tags_do_not_increase_tree_depth():
    assert max(node.depth for node in Page("<ul>" + "<li><p><b>a" * 100).nodes) == 4


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    parents = np.array([-1, 0, 0, 1, 1, 3, -1, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    inputs = ForestFeatures(
        Forest(parents, depths), rng.integers(5, size=(8, 2)), rng.integers(2, size=8)
    )
    model = TreeModel(rng.normal(size=5), rng.normal(size=(2, 2)))
    states = np.array(list(product([0, 1], repeat=8)))
    edge_scores = model.edge_weights[
        inputs.edge_kinds, states[:, parents] * (parents >= 0)
    ]
    weights = np.exp(
        (states * (model.node_weights[inputs.features].sum(axis=1) + edge_scores)).sum(
            axis=1
        )
    )
    np.testing.assert_allclose(
        model.marginals(inputs), weights @ states / weights.sum()
    )


def test_extracts_held_out_pages_of_varying_length(spark, model):
    cases = [
        *map(labelled_page, range(1000, 1100)),
        labelled_page(1, paragraphs=4000),
        labelled_page(2, comments=900),
    ]
    extracted = extract_main_text(
        make_pages_df(
            spark, [(key, "url", html) for key, (html, _) in enumerate(cases)]
        ),
        model,
    )
    assert collect_sorted(extracted) == sort_rows(
        (key, "url", text, len(text)) for key, (_, text) in enumerate(cases)
    )


def test_handles_edge_case_rows(spark, model):
    html, text = labelled_page(7)
    rows = [(1, None, None), (2, "", ""), (3, "", "<nav><a href=x>a</a></nav>")]
    rows += [(None, "", "<div>" * 5000 + html)] * 2
    expected = [
        (1, None, "", 0),
        (2, "", "", 0),
        (3, "", "", 0),
        *[(None, "", text, len(text))] * 2,
    ]
    assert (
        collect_sorted(extract_main_text(make_pages_df(spark, rows), model)) == expected
    )
    assert extract_main_text(make_pages_df(spark, []), model).isEmpty()


def test_training_requires_a_labelled_page(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        train_content_model(make_labelled_df(spark, [("<p>a", None)]))
