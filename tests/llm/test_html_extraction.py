from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest

from fadeline.llm.bilstm import BiLstm
from fadeline.llm.html_blocks import extract_leaf_blocks
from fadeline.llm.html_extraction import (
    extract_main_text,
    fit_block_labeller,
    input_mark,
)
from tests.llm.support import assert_extra_columns_preserved, with_conflicting_columns

PAGE_SCHEMA = "page_id long, html string"

# These pages, including the reader comments, are synthetic test data.
FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower fields were all under water."
SECOND_PARAGRAPH = "Farmers moved their herds to the ridge, where they will stay until the ground has dried."
NAV_LINKS = "".join(
    f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "World", "Sport")
)
PAGE_LAYOUTS = [
    f"<header><h1>Daily</h1><nav><ul>{NAV_LINKS}</ul></nav></header><div id=cookieNotice>{SECOND_PARAGRAPH}</div>"
    f"<main><article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<div class='ad'>Buy boots.</div>"
    f"<p>{SECOND_PARAGRAPH}</article><section class=comments><article><p>{FIRST_PARAGRAPH}</article></section></main>"
    f"<aside><p>{SECOND_PARAGRAPH}</aside><form><p>Write to us.<button>Go</button></form>"
    "<footer>End</footer>",
    f"<div class=top-menu><ul>{NAV_LINKS}</ul></div><div class=wrap><div class='post-body'>"
    f"<h1>Flood</h1><div>{FIRST_PARAGRAPH}</div><blockquote>{SECOND_PARAGRAPH}</blockquote></div>"
    f"<div id=sidebar><p>{FIRST_PARAGRAPH}</div></div>",
    f"<div><ul>{NAV_LINKS}</ul></div><div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>"
    f"<div><ul>{NAV_LINKS}</ul></div>",
    f"<nav>{NAV_LINKS}</nav><article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<span hidden>Cheap boots</span></p>"
    f"<span class=advert>Buy boots.</span><p>{SECOND_PARAGRAPH}</p></article><footer>End</footer>",
]


@pytest.fixture(scope="module")
def labeller(spark, data_root):
    return fit_block_labeller(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a <b>b</b>c<br>d\n\t e</p>f", ["a bc d e", "f"]),
        ("<p>&amp;lt; &#233;&#xE9;&eacute; 1 < 2 R&D", ["&lt; ééé 1 < 2 R&D"]),
        (
            "<title>a<b></title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->d",
            ["d"],
        ),
        (
            "<p>a<script>b</script>c<div hidden><p>d</div><div style='display: none'>e",
            ["ac"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></div></span>d", ["a", "b", "c", "d"]),
        ("<![odd[ x ]]>a<![ b>c<p class='cut", ["ac"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        (None, []),
        (
            "<p>a<span hidden><span>b</span>c</span>d<a href=/ style='display:none'>e</a>f",
            ["adf"],
        ),
        ("<p>a<b hidden>b</p><p>c", ["a", "c"]),
        ("<h1>a</h2>b</br>c", ["a", "b c"]),
    ],
    ids=range(11),
)
def test_extracts_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_block_path_includes_inline_class_only_if_element_wraps_all_text():
    html = "<p> <span class=ad><b>Buy</b> boots</span> <p>We <span class=ad>buy</span><p>Plain"
    assert [block.path for block in extract_leaf_blocks(html)] == [
        {"p", ".ad"},
        {"p"},
        {"p"},
    ]


def test_path_size_is_bounded_for_deeply_nested_page_with_many_classes():
    class_names = map("".join, product(ascii_lowercase, repeat=3))
    html = (
        "".join(f"<div class=x{name}>" for name in class_names)
        + "<li>item</li>" * 20_000
    )
    blocks = extract_leaf_blocks(html, input_mark)
    assert [block.text for block in blocks] == ["item"] * 20_000
    assert max(len(block.path) for block in blocks) == 10


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    sequences = [rng.normal(size=(length, 3)) for length in (5, 3, 1)]
    labels = [rng.integers(0, 2, len(sequence)) for sequence in sequences]
    network = BiLstm(3, 2, seed=0, dtype=np.float64)
    for weights in network.weights.values():
        weights += rng.normal(0, 0.5, weights.shape)

    def compute_loss():
        probs = np.concatenate(network.predict(sequences))
        targets = np.concatenate(labels)
        return -np.log(np.where(targets, probs, 1 - probs)).mean()

    for name, gradient in network.gradients(sequences, labels).items():
        delta = rng.normal(0, 1e-7, network.weights[name].shape)
        base_loss = compute_loss()
        network.weights[name] += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=0
        )


def test_extracts_main_text_from_unseen_layouts(spark, labeller):
    result = extract_main_text(
        spark.createDataFrame(enumerate(PAGE_LAYOUTS), PAGE_SCHEMA), labeller
    )
    assert [row.text for row in result.collect()] == [
        f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ] * len(PAGE_LAYOUTS)


def test_handles_edge_case_rows(spark, labeller):
    lines = [f"{FIRST_PARAGRAPH} {n}" for n in range(10_000)]
    long_page = f"<nav>{NAV_LINKS}</nav><article><p>{'<p>'.join(lines)}</article><footer>End</footer>"
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, f"<nav>{NAV_LINKS}</nav>"),
        (3, long_page),
    ]
    result = extract_main_text(
        with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA)), labeller
    )
    assert [row.text for row in result.collect()] == ["", "", "", "", "\n".join(lines)]
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "<p></p>")]])
def test_handles_empty_training_data(spark, rows):
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    result = extract_main_text(pages, fit_block_labeller(pages))
    assert [row.text for row in result.collect()] == [""] * len(rows)
