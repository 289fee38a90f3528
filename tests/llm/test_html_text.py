import html
import re

import numpy as np
import pytest

from sylvan.llm import html_text
from sylvan.llm.boosting import BoostedTrees

PROSE = "Ein langer Satz mit vielen Worten steht hier. Und noch einer, der ebenso lang ist. "
TEXT = PROSE.strip()


@pytest.fixture(scope="module")
def trees(spark, small_dir):
    return html_text.learn(spark.read.parquet(f"{small_dir}/pages.parquet"))


def extracted(spark, trees, pages):
    df = spark.createDataFrame([(i, f"u{i}", p, "x") for i, p in enumerate(pages)], "page_id long, url string, html string, text string")
    return [r.text for r in html_text.main_text(df.repartition(2), trees).orderBy("page_id").collect()]


def test_stored_pages(spark, medium_dir):
    """The stored pages mark their article, so its text is known."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{medium_dir}/pages.parquet").collect()}
    rows = html_text.page_texts(spark, medium_dir).collect()
    assert len(rows) == len(pages)
    for r in rows:
        parts = re.split(r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*?)</article>", pages[r.page_id])[1].replace("<br>", " "))
        parts = [re.sub(r"\s+", " ", html.unescape(re.sub("<[^>]+>", "", x))).strip() for x in parts]
        assert r.text == "\n".join(x for x in parts if x) and r.n_chars == len(r.text)


def test_side_matter_goes(spark, trees):
    pages = [
        f"<div id=menu><ul><li><a>Home</a><li><a>News</a></ul></div><div class='content'><h1>T &amp; t</h1><p>{PROSE * 3}<p>{PROSE}</div><div id='footer'>Imprint</div>",
        f"<div><a>Home</a></div><div><h1>Title</h1><div class=ad>Buy</div><p>{PROSE * 3}</p></div><section class='comments'><p>{PROSE}</p></section>",
        f"<main><h1>A</h1><p>{PROSE}</p><form>Search <input></form><script>x = '<p>'</script><div class='comments'><p>{PROSE * 2}</p></div></main>",
    ]
    long = (PROSE * 3).strip()
    assert extracted(spark, trees, pages) == [f"T & t\n{long}\n{TEXT}", f"Title\n{long}", f"A\n{TEXT}"]


def test_head_without_its_closing_tag(spark, trees):
    article = f"<article><h1>A</h1><p>{PROSE}</p></article>"
    start = "<!DOCTYPE html><html><head><meta charset=utf-8><title>Name</title><style>p {}</style>\n"
    assert extracted(spark, trees, [f"{start}<body>{article}</body></html>", start + article, f"{start}</head><body>{article}"]) == [f"A\n{TEXT}"] * 3


@pytest.mark.parametrize("names", ["class='has-sidebar'", "class='content with-ads'", "class='tags-history'", "id='search-engines'", "class='noComments wide'"])
def test_names_that_mention_side_matter(spark, trees, names):
    side = "<div class='site-footer'>Imprint of the makers</div><aside><p>Other news.</p></aside>"
    article = f"<h1>A</h1><p>{PROSE * 3}</p>"
    pages = [f"<article {names}>{article}</article>{side}", f"<div {names}><article>{article}</article>{side}</div>"]
    assert extracted(spark, trees, pages) == [f"A\n{(PROSE * 3).strip()}"] * 2


def test_doubled_and_missing_quotes_in_tags(spark, trees):
    pages = [f"<article><p class={value}>{PROSE}</p><p title='a > b'>{PROSE}</p><p id=\"c\">Two.</p></article>" for value in ('"a""', "'a''", '"a', '= "a" x="')]
    assert extracted(spark, trees, pages[:2]) == [f"{TEXT}\n{TEXT}\nTwo."] * 2
    assert all(t.endswith("Two.") for t in extracted(spark, trees, pages))
    assert html_text.parse("<p " + "= " * 50_000).children  # no end, and no long search for one


def test_formulas_stay(spark, trees):
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='application/x-tex'>x = 2</annotation></semantics></math>"
    assert extracted(spark, trees, [f"<article><p>{PROSE}</p><p>{PROSE}So {formula} holds.</p></article>"]) == [f"{TEXT}\n{TEXT} So x=2 holds."]


def test_odd_pages(spark, trees):
    deep = "<div>" * 3000 + f"<p>{PROSE}</p>"
    pages = [None, "", " ", "<", "</p></p>", "<script>no end", f"<article><p>{PROSE}</b><b>more &lt;b&gt;<!-- c", f"<article>{f'<p>{PROSE}</p>' * 5000}</article>", deep]
    got = extracted(spark, trees, pages)
    assert got[:3] == ["", "", ""] and got[5] == "" and got[6].endswith("more <b>") and got[7] == "\n".join([TEXT] * 5000)


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.main_text(none, html_text.learn(none)).collect() == []


def test_nothing_is_chosen_below_a_part_left_out():
    nodes = html_text.elements(html_text.parse("<article><p>a</p><div><p>b</p></div></article>"))
    assert [n.tag for n in nodes] == ["html", "article", "p", "div", "p"]
    assert html_text.decode(nodes, np.array([-9, 4, 1, -3, 2])) == {nodes[1], nodes[2]}
    assert html_text.decode(nodes, np.array([-9, 4, 1, -1, 2])) == {*nodes[1:]}


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(int)
    assert ((BoostedTrees().fit(x[:3000], y[:3000]).scores(x[3000:]) > 0) == y[3000:]).mean() > 0.95
