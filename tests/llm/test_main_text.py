import itertools
import random
import time

import numpy as np
import pytest

from dispatchlake.llm.main_text import BINS, block_odds, content_side, extract_main_text, extract_text

SENTENCE = "A long sentence of the article, with commas and a full stop. It goes on so that it counts."
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href=/a>Home</a></nav>
<div class="cookie-notice"><p>{SENTENCE}</p></div><article><h1>Head &amp; tail</h1><p>One <b>b</b>old&nbsp;word<br>next<p>{SENTENCE}</article>
<section id=comments><p>{SENTENCE}</p></section><form>Mail <input></form><!-- <p>no</p> --><footer>&copy; site</footer>"""


def test_article_without_its_surroundings(spark):
    pages = [(1, PAGE, "old"), (2, None, None), (3, "", ""), (4, "<p><<>>", None), (5, PAGE, None), (6, "<div>" * 5000 + SENTENCE, None)]
    rows = spark.createDataFrame(pages, "page_id long, html string, text string")
    found = {r.page_id: r.text for r in extract_main_text(rows).collect()}
    assert found[1] == found[5] == f"Head & tail One bold word next {SENTENCE}"
    assert found[2] == found[3] == ""
    assert found[6] == SENTENCE
    assert extract_main_text(rows.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ('<html class="no-search"><body class="has-sidebar">', ""),
        ('<body><div class="header-fixed">', "</div>"),
        ('<body><main><div id="with-comments">', "</div></main>"),
    ],
)
def test_names_around_the_article_describe_the_layout(before, after):
    odds = block_odds(np.zeros(2 * BINS, np.int64))
    article = f"<article><h1>Head</h1><p>{SENTENCE}</p><div class=promo><p>{SENTENCE}</p></div></article>"
    comments = f"<section id=comments><article><p>{SENTENCE}</p></article></section>"
    assert extract_text(f"{before}{article}{comments}{after}", odds) == f"Head {SENTENCE}"
    assert extract_text(f"{before}<div hidden>{article}</div>{after}", odds) == ""


def test_formulas_and_fallback_texts_belong_to_the_article():
    odds = block_odds(np.zeros(2 * BINS, np.int64))
    formula = "<math><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow></math>"
    matrix = "<math><mtable><mtr><mtd><mn>1</mn></mtd><mtd><mn>0</mn></mtd></mtr></mtable></math>"
    film = '<object data="film.mp4"><param name="a" value="b">a film of it</object>'
    page = f"<article><p>We know {formula}, then {matrix} and {film}. {SENTENCE}</p></article>"
    assert extract_text(page, odds) == f"We know E=mc2, then 1 0 and a film of it. {SENTENCE}"


def test_cut_is_the_cheapest_of_all():
    rng = random.Random(2)
    for _ in range(60):
        odds = [rng.uniform(-3, 3) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.uniform(0, 2)) for _ in range(9)]

        def cost(kept, odds=odds, edges=edges):
            terminal = sum(abs(o) for o, k in zip(odds, kept, strict=True) if (o > 0) != k)
            return terminal + sum(w for a, b, w in edges if kept[a] != kept[b])

        best = min(cost(kept) for kept in itertools.product([False, True], repeat=7))
        assert abs(cost(content_side(odds, edges)) - best) < 1e-6


@pytest.mark.parametrize("element", ["button", "select", "svg", "iframe", "textarea"])
def test_elements_outside_the_text_end_with_what_holds_them(element):
    odds = block_odds(np.zeros(2 * BINS, np.int64))
    rest = f"<p>{SENTENCE}</p><p>{SENTENCE}</p>"
    assert extract_text(f"<article><h1>Head</h1><{element} x=1><div><i>no</i></div></{element}>{rest}</article>", odds) == f"Head {SENTENCE} {SENTENCE}"
    assert extract_text(f"<article><h1>Head</h1><div><{element} x=1>no</div>{rest}</article>", odds) == f"Head {SENTENCE} {SENTENCE}"
    later = f"<footer><{element}>no</{element}></footer>"
    assert extract_text(f"<article><h1>Head</h1><div><{element} x=1>no</div>{rest}</article>{later}", odds) == f"Head {SENTENCE} {SENTENCE}"


@pytest.mark.parametrize("piece", ["<div>word ", '<a "', "<p>w", "<button>", "<select><option>a", "</div>x<div>"])
def test_time_grows_with_the_length_of_a_broken_page(piece):
    odds = block_odds(np.zeros(2 * BINS, np.int64))

    def seconds(count):
        start = time.process_time()
        extract_text(piece * count, odds)
        return time.process_time() - start

    seconds(100)
    assert seconds(16_000) < 12 * seconds(4_000) + 0.5
