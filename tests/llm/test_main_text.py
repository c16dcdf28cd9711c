"""Tests for HTML block parsing, the LSTM block labeller, and main text extraction on synthetic pages."""

import random
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.samples import column, documents, prose
from triplemill.llm.arrays import time_step_indices
from triplemill.llm.block_labeller import BlockLabeller, PageBatch
from triplemill.llm.html_blocks import extract_leaf_blocks
from triplemill.llm.lstm import LstmPass
from triplemill.llm.main_text import extract_main_text, train_labeller
from triplemill.llm.page_layouts import generate_article, generate_labelled_page

ARTICLE = ["Rivers of the north", prose(1, 60), "Short one.", prose(2, 45)]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(
    f"<p>{paragraph}</p>" for paragraph in ARTICLE[1:]
)
NAV_LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About"))
    + "</ul>"
)
COMMENTS = "".join(
    f'<div class="comment"><b>reader{n}</b><p>{prose(n, 40)}</p></div>'
    for n in range(3, 6)
)
ADVERT = f'<div class="advert">{prose(6, 15)}</div>'

PAGES = [
    f"<header>The Daily</header><nav>{NAV_LINKS}</nav><main><article>{BODY}</article><section id=comments>{COMMENTS}"
    f"</section></main><aside><p>{prose(7, 40)}</p></aside><footer>&copy; The Daily</footer>",
    f'<div class="cookieNotice">{prose(8, 20)}</div><div id="menu">{NAV_LINKS}</div><div class="post">{BODY}</div>'
    f'<div class="sidebar">{prose(9, 30)}</div><form><label>Your mail</label></form><div id="footer">Imprint</div>',
    f"<article>{BODY.replace('<p>Short', ADVERT + '<p>Short')}{COMMENTS}</article>",
    f'<div class="q7">{NAV_LINKS}</div><div class="z2">{BODY}</div><div class="k9">{NAV_LINKS}</div>',
    f"<html><head><title>Bare</title></head><body>{BODY}",
    f'<form id="page"><div id="menu">{NAV_LINKS}</div><div>{BODY}</div><div id="footer">Imprint</div></form>',
    f"<nav>{NAV_LINKS}</nav><article><header>{BODY.replace('</h1>', '</h1></header>')}</article>",
    f'<div class="has-sidebar">{BODY}<div class="sidebar">{prose(9, 30)}</div></div>',
    f"<div>{NAV_LINKS}</div><div>{BODY}</div><div><h3>Letters</h3>{COMMENTS.replace('comment', 'c4')}</div>",
]


def run_extraction(spark, labeller, pages: list[str | None]) -> list[str]:
    return column(
        extract_main_text(documents(spark, pages), labeller, html="text"), "text"
    )


@pytest.fixture(scope="module")
def labeller(spark):
    return train_labeller(documents(spark, []), html="text")


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a <b>b</b>c<br>d\n\t e </p><p>f<p>g", ["a bc d e", "f", "g"]),
        ("<div>a<p>b</p>c</div>", ["a", "b", "c"]),
        (
            "&lt;p&gt; &amp;amp; &#x1F600;&nbsp;&copy &nope; 1 < 2",
            ["<p> &amp; 😀 © &nope; 1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style>a<!-- b -->c',
            ["ac"],
        ),
        (
            '<p hidden>a<p>b<span style="display: none">c</span>d<div hidden><p>e</div>',
            ["bd"],
        ),
        ("</div></p><![odd]><p title='>'>a<", ["a<"]),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A �"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("cut off &amp" + "<a " * 50_000, ["cut off &"]),
    ],
    ids=range(9),
)
def test_blocks_contain_visible_text(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_block_records_dom_path_and_link_density():
    first, second = extract_leaf_blocks(
        '<ul class="mainMenu top-bar"><li id=one><a>abc</a>d<li>e</ul>'
    )
    assert first.path == {
        "ul",
        ".main",
        ".menu",
        ".top",
        ".bar",
        "li",
        ".one",
        "a",
        "(unframed)",
    }
    assert first.link_share == 0.75
    assert second.path == first.path - {".one", "a"}


def test_paths_keep_all_ancestors_and_container_detection_only_adds_markers():
    title, text, note = extract_leaf_blocks(
        "<form><main class=with-ads><h1>Title</h1><p><b>Some text</main><nav><p>Note</nav>"
    )
    container_path = {"form", "main", ".with-ads"}
    assert (title.path, text.path) == (
        container_path | {"h1", "(title)"},
        container_path | {"p", "b"},
    )
    assert note.path == {"form", "nav", "p", "(apart)", "(unframed)"}
    assert [(block.up, block.down) for block in (title, text, note)] == [
        (0, 3),
        (1, 1),
        (2, 2),
    ]


def test_first_title_determines_main_container_on_tie():
    blocks = extract_leaf_blocks(
        "<div><h1>One</h1><p>text</div><div><h1>Two</h1><p>text</div>"
    )
    assert ["(apart)" in block.path for block in blocks] == [False, False, True, True]


@pytest.mark.parametrize("backwards", [False, True])
def test_lstm_matches_per_sequence_reference_loop(backwards):
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 10, 11])
    weights = rng.normal(size=(5 + 2 + 1, 4 * 2))
    inputs = rng.normal(size=(11, 5))
    outputs = LstmPass(weights, inputs, time_step_indices(offsets, backwards)).outputs
    for start, end in pairwise(offsets):
        hidden = cell = np.zeros(2)
        for row in range(start, end)[:: -1 if backwards else 1]:
            *gates, candidate = (
                np.concatenate([inputs[row], hidden, [1]]) @ weights
            ).reshape(4, 2)
            input_gate, forget_gate, output_gate = 1 / (1 + np.exp(-np.array(gates)))
            cell = input_gate * np.tanh(candidate) + forget_gate * cell
            hidden = output_gate * np.tanh(cell)
            assert outputs[row] == pytest.approx(hidden)


def test_gradient_matches_finite_difference():
    network = BlockLabeller()
    batch = PageBatch([extract_leaf_blocks(page) for page in ["", *PAGES]])
    network.weights = {
        name: weights.astype(float) for name, weights in network.weights.items()
    }
    labels = np.arange(batch.offsets[-1]) % 3 == 0

    def compute_loss() -> float:
        return -np.log(
            np.where(labels, network.predict(batch), 1 - network.predict(batch))
        ).sum()

    for name in network.weights:
        base_loss, (rows, gradient) = (
            compute_loss(),
            network.gradients(batch, labels)[name],
        )
        network.weights[name][rows] += 1e-7 * gradient
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient**2).sum(), rel=1e-3
        ), name


def test_prediction_uses_bidirectional_context_within_page(labeller):
    block = extract_leaf_blocks("<div>A few words</div>")
    links = extract_leaf_blocks(NAV_LINKS)
    scores = labeller.predict(PageBatch([block, block + links, links + block]))
    assert len({scores[0], scores[1], scores[-1]}) == 3
    assert scores[0] == pytest.approx(labeller.predict(PageBatch([block]))[0], abs=1e-5)


def test_labeller_accuracy_on_held_out_layouts(labeller):
    rng = random.Random(99)
    examples = [
        generate_labelled_page(generate_article(rng), prose(seed).split(), rng)
        for seed in range(200)
    ]
    pages, labels = zip(*examples, strict=True)
    assert (
        (labeller.predict(PageBatch(pages)) >= 0.5) == np.concatenate(labels)
    ).mean() > 0.97


def test_extracts_article_from_varied_markup(spark, labeller):
    assert run_extraction(spark, labeller, PAGES) == ["\n\n".join(ARTICLE)] * len(PAGES)


@pytest.mark.parametrize("paragraphs", [1, 2, 12, 200])
def test_drops_boilerplate_with_heading_regardless_of_size(spark, labeller, paragraphs):
    boilerplate = "<h1>A heading that is much longer than that of the article</h1>"
    boilerplate += "".join(
        f"<p>{prose(seed, 50)}</p>" for seed in range(10, 10 + paragraphs)
    )
    layouts = [
        f"{{}}<aside>{boilerplate}</aside>",
        f'<div class="sidebar">{boilerplate}</div>{{}}',
        f'{{}}<section id="comments">{boilerplate}</section>',
        f"<header><h1>The Daily Gazette of the Northern Rivers</h1></header>{{}}<footer>{boilerplate}</footer>",
    ]
    containers = [
        "<article>{}</article>",
        '<div class="post">{}</div>',
        "<div>{}</div>",
    ]
    bodies = [BODY, BODY.replace("h1", "h2")]
    pages = [
        layout.format(container.format(body))
        for layout in layouts
        for container in containers
        for body in bodies
    ]
    assert run_extraction(spark, labeller, pages) == ["\n\n".join(ARTICLE)] * len(pages)


def test_large_pages_are_used_in_training_layouts_without_truncation(spark):
    page = (
        f"<article><p>{'<p>'.join(prose(seed, 1000) for seed in range(40))}</article>"
    )
    with patch.object(BlockLabeller, "fit") as mock_fit:
        train_labeller(documents(spark, [page]), html="text", layouts=200)
    assert (
        len(page) > 200_000
        and sum(sum(labels) >= 40 for labels in mock_fit.call_args.args[1]) > 1
    )


def test_long_pages_are_not_truncated_and_missing_content_returns_empty_text(
    spark, labeller
):
    paragraphs = [prose(seed, 30) for seed in range(3000)]
    long_page = f"<nav>{NAV_LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article>"
    actual = run_extraction(
        spark, labeller, [None, "", f"<nav>{NAV_LINKS}</nav>", long_page]
    )
    assert actual == ["", "", "", "\n\n".join(paragraphs)]
