import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulo.llm.pages import extract_text, main_text
from cumulo.llm.toxicity import BUCKETS, FactorizationMachine, document_toxicity, fit_toxicity, score_toxicity

#: A made-up page with everything that can stand around an article.
PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style><script>var a="</p><p>no";</script></head>
<body class="home"><header><h2>Site name, slogan.</h2></header><nav><ul><li><a href="/x">Home</a></li></ul></nav>
<!-- <p>hidden</p> --><div class='ad banner'>Buy this, now. Really, buy it.</div><div id="cookie-notice">We use cookies, sorry.</div>
<article class="post"><h1>Title &amp; more</h1><p><b>First&nbsp;line.<br><p>Second   line,
 with <a href="/y">a link</a> &lt;b&gt; and so on. It is long enough to count, as articles are.</p>
<ul><li>One</li><li>Two</ul><p>!</p><form><label>Mail</label></form></article>
<aside><p>Also read this, and that, and more of the same.</p></aside>
<section class="comments"><p>First! I, for one, do not agree with any of this.</p></section><footer>&copy; Someone, 2020.</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE).split("\n") == [
        "Title & more", "First line.", "Second line, with a link <b> and so on. It is long enough to count, as articles are.",
        "One", "Two", "!"]


def test_article_without_a_telling_element():
    text = "".join(f"<p>Sentence number {i}, which says something.</p>" for i in range(9))
    page = f"<body><div><a href=1>Home</a><a href=2>News</a></div><div><div><h1>Head</h1>{text}<p>Short</p></div></div></body>"
    assert main_text(page).split("\n") == ["Head", *(f"Sentence number {i}, which says something." for i in range(9)), "Short"]


def test_parts_beside_the_largest_one_belong_to_the_article():
    text = "".join(f"<p>Sentence number {i}, which says something.</p>" for i in range(20))
    lines = [f"Sentence number {i}, which says something." for i in range(20)]
    page = f"<body><div><h1>Head</h1><div class=body>{text}</div></div></body>"
    assert main_text(page).split("\n") == ["Head", *lines]
    page = f"<body><div class=lead><p>It begins here, with a lead.</p></div><div class=body>{text}</div><div class=end><p>So it ends, at last.</p></div></body>"
    assert main_text(page).split("\n") == ["It begins here, with a lead.", *lines, "So it ends, at last."]


def test_wrappers_of_the_page_are_not_aside():
    article = "<article><p>A sentence, which says something.</p></article><div class=sidebar><p>Not this, ever.</p></div>"
    for start, end in (("<div class='content has-sidebar sidebar'>", "</div>"), ("<form action=/>", "<input><button>Go</button></form>")):
        assert main_text(f"<body>{start}{article}{end}</body>") == "A sentence, which says something."


def test_names_of_an_article_s_own_parts_do_not_drop_them():
    page = """<body><article><div class="entry-header"><h1>Title</h1></div><p class="social-history">Work, pay and rest.</p>
<h2 id="related-work">Related work</h2><p>Others, too, wrote about it.</p><p class="cookie-notice">We use cookies.</p>
<p class="text advert">Buy this.</p><div class="related-posts"><p>Read on, there.</p></div></article></body>"""
    assert main_text(page).split("\n") == ["Title", "Work, pay and rest.", "Related work", "Others, too, wrote about it."]


def test_stray_and_unclosed_quotes():
    assert main_text('<p><img alt="5" wide"></p><p title=a"b>One, "two".</p><p>Three.</p>') == 'One, "two".\nThree.'
    start = time.process_time()
    for start_of_tag in ('<a b="', "<a b='c' d=", "<!", "<script ", "<p "):
        main_text("<p>Text.</p>" + start_of_tag * 100_000)
    assert time.process_time() - start < 10


def test_pages_of_any_kind(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "no markup, at all"), (4, "u", "<p>unclosed <b attr='>'>x"), (4, "u", "<nav>only</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))
    found = [(r.page_id, r.text, r.n_chars) for r in extract_text(pages).collect()]
    assert found == [(1, "", 0), (2, "", 0), (3, "no markup, at all", 17), (4, "unclosed x", 10), (4, "", 0)]
    assert extract_text(pages.limit(0)).count() == 0


def test_articles_of_the_table_come_whole(spark, sf_dir):
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    inside = F.regexp_extract("html", "(?s)<article>(.*)</article>", 1)
    plain = F.regexp_replace(F.regexp_replace(F.regexp_replace(inside, "<[^>]*>", " "), "&amp;", "&"), r"\s+", "")
    both = extract_text(pages).join(pages.select("page_id", plain.alias("plain")), "page_id")
    entities = F.col("plain").rlike("&[a-z#0-9]+;")
    assert both.where(~entities & (F.regexp_replace("text", r"\s+", "") != F.col("plain"))).count() == 0


def test_pairs_of_terms_matter():
    rng = np.random.default_rng(5)
    lists = [np.unique(np.concatenate([rng.integers(10, 60, 12), np.flatnonzero(rng.random(2) < 0.5)])) for _ in range(3000)]
    labels = np.array([float(0 in terms and 1 in terms) for terms in lists])
    model = FactorizationMachine(lists, labels)
    one, other, both = (model.score(np.array(terms), np.array([len(terms)]))[0] for terms in ([0, 20], [1, 20], [0, 1, 20]))
    assert both > 0.8 > 0.3 > max(one, other)


def test_pairs_matter_among_thousands_of_terms():
    """Term 0 is harmful only beside term 1, and either alone is as common in harmless texts."""
    rng = np.random.default_rng(6)
    drawn = lambda own: np.unique(np.concatenate([own, rng.integers(10, 9000, 60)]))
    kinds = [([0, 1], 1.0)] * 600 + [([0], 0.0)] * 900 + [([1], 0.0)] * 900 + [([], 0.0)] * 1600
    lists, labels = [drawn(np.array(own, np.int64)) for own, _ in kinds], np.array([label for _, label in kinds])
    order = rng.permutation(len(kinds))
    model = FactorizationMachine([lists[i] for i in order], labels[order])
    assert len(model.terms) > 8000
    score = lambda own: np.array([model.score(terms, np.array([len(terms)]))[0] for terms in (drawn(np.array(own, np.int64)) for _ in range(50))])
    assert (score([0, 1]) > 0.5).mean() > 0.9
    assert max((score(own) > 0.5).mean() for own in ([0], [1], [])) < 0.1


def test_scores_are_sums_over_terms_and_pairs():
    rng = np.random.default_rng(7)
    lists = [np.unique(rng.integers(0, 40, 8)) for _ in range(200)]
    model = FactorizationMachine(lists, np.array([float(3 in terms) for terms in lists]))
    for terms in [*lists[:20], np.array([1, 2, 5000])]:
        known = [model.weights[model.place[term]] for term in terms if model.place[term] >= 0]
        raw = model.bias + sum(own[0] for own in known) + sum(
            float(known[i][1:] @ known[j][1:]) for i in range(len(known)) for j in range(i))
        expected = 1 / (1 + np.exp(-(model.scale * raw + model.shift)))
        assert model.score(terms, np.array([len(terms)]))[0] == pytest.approx(expected, rel=1e-3, abs=1e-6)


def test_held_out_texts_are_told_apart(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = document_toxicity(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id").toPandas()
    assert (rows.predicted == rows.toxic).mean() > 0.95
    assert rows[rows.toxic == 0].predicted.mean() < 0.01


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "word " * 9)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    scores = [r.score for r in score_toxicity(docs, model).collect()]
    assert scores == pytest.approx([0.5] * 4) and len(model.terms) == 0 and len(model.place) == BUCKETS
    assert score_toxicity(docs.limit(0), model).count() == 0
