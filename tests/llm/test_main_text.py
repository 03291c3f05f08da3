"""Test the block labeller for main text extraction on held-out pages and layouts."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from kerbside.llm import lstm, main_text, queries
from kerbside.llm.html_leaves import leaves_of
from tests.llm.corpora import table

# A synthetic news article and its surrounding boilerplate.
STORY = [
    "River ferry returns after ten years",
    "The old ferry crossed the river again on Monday, carrying forty people "
    "& two bicycles in the rain.",
    "It worked.",
    "Tickets cost less than the bus, the council said, and boats will run "
    "each half hour until late autumn.",
]
BODY = f"<h1>{STORY[0]}</h1>" + "".join(
    f"<p>{html.escape(text)}</p>" for text in STORY[1:]
)
LINKS = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/sport>Sport</a></ul>"
COMMENT = "I took that boat as a child, and I am very glad to see that it is back on the water at last."
LAYOUTS = {
    "semantic": f"""<header><h1>The Daily Bridge</h1><nav>{LINKS}</nav></header>
        <main><article>{BODY}</article><section id=comments><h2>Comments</h2>
        <article><p>{COMMENT}</p></article></section>
        </main><aside><p>{COMMENT}</p></aside><footer><p>&copy; The Daily Bridge</p></footer>""",
    "named": f"""<div class="cookieBanner">This site stores cookies. <button>OK</button></div>
        <div id=menu>{LINKS}</div><div class="post has-sidebar">
        {BODY.replace("<p>It", "<div class='ad-slot'>Cheap shoes, today only!</div><p>It")}</div>
        <div class=comments><div class=comment><p>{COMMENT}</p></div></div>
        <form><label>Your mail</label><input></form><div class=site-footer>Imprint</div>""",
    "mute": f"""<div class=a1>{LINKS}</div><div class=b2><div class=c3>{BODY}</div><div class=d4>
        <h3>Most read</h3>{LINKS}</div></div><div class=e5><h3>2 replies</h3>
        {f"<div><b>Ann</b><p>{COMMENT}</p></div>" * 2}</div>
        <div class=f6>&copy; The Daily Bridge</div>""",
    "table": f"""<table><tr><td>{LINKS}<td>{BODY}
        <tr><td><a href=/>Contact</a> | <a href=/>Jobs</a></table>""",
    "bare": BODY,
}


def article_of(page: str) -> str:
    blocks = re.split(
        "<p>|</h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n".join(filter(None, texts))


@pytest.fixture(scope="module")
def labeller(sample_dir):
    return main_text.fit(
        pq.read_table(f"{sample_dir}/pages.parquet")["html"].to_pylist()[:200]
    )


def test_extracts_main_text_from_held_out_pages(labeller, large_sample_dir):
    pages = pq.read_table(f"{large_sample_dir}/pages.parquet")["html"].to_pylist()[250:]
    assert main_text.extract_main_texts(pages, labeller) == list(map(article_of, pages))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(labeller, layout):
    assert (
        main_text.extract_main_texts([LAYOUTS[layout]], labeller)[0].split("\n")
        == STORY
    )


def test_page_texts_returns_all_articles(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], text := article_of(page["html"]), len(text))
        for page in pages
    ]
    assert sorted(
        map(tuple, queries.page_texts(spark, sample_dir).collect())
    ) == sorted(expected)


def test_handles_edge_cases_and_very_long_page(spark, labeller):
    long_page = f"<nav>{LINKS}</nav><article>{BODY}{f'<p>{COMMENT}' * 5_000}</article>"
    empty_pages = [
        None,
        "",
        "<script>var p = '<p>x</p>'",
        "<!-- <p>x",
        "<div " * 50_000,
        "<b>" * 50_000,
    ]
    rows = [
        (None, long_page),
        (1, BODY),
        (1, BODY),
        *((2, page) for page in empty_pages),
    ]
    actual = main_text.extract(
        table(spark, rows, "page_id long, html string"), labeller
    ).collect()
    expected = {None: "\n".join(STORY + [COMMENT] * 5_000), 1: "\n".join(STORY), 2: ""}
    assert [row.text for row in actual] == [expected[page_id] for page_id, _ in rows]


def test_empty_input_trains_on_synthetic_layouts_only(spark):
    pages_df = table(spark, [], "page_id long, html string")
    model = main_text.train(pages_df, main_text.TrainingConfig(layouts=40, epochs=1))
    assert main_text.extract(pages_df, model).collect() == []


def test_leaf_parsing_handles_malformed_html():
    page = '<p title="a>b">one <b>t</b>wo<br>three<br><br>four<p hidden>no'
    page += "<P>1 < 2 &lt;i&gt;</i><!-- c -->!"
    leaves = leaves_of(page)
    blocks = [
        "".join(leaf.text for leaf in leaves if leaf.block == block_id)
        for block_id in sorted({x.block for x in leaves})
    ]
    assert [block.strip() for block in blocks] == [
        "one two three",
        "four",
        "1 < 2 <i>!",
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = lstm.BiLstm(
        *(param.astype(float) for param in lstm.BiLstm.random(5, 3, rng).parameters)
    )
    features = rng.normal(size=(9, 5))
    labels = rng.integers(0, 2, 9)
    offsets = np.array([0, 2, 2, 6, 9])

    def compute_loss() -> float:
        logits = model.logits(features, offsets)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradient in zip(
        model.parameters, model.gradients(features, offsets, labels), strict=True
    ):
        step = rng.normal(size=weights.shape) * 1e-7
        base_loss = compute_loss()
        weights += step
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        weights -= step
