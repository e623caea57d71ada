"""Models on held-out rows, page extraction on whole small pages, the pipeline."""

import random

import pyarrow as pa
import pytest

from shopstream.llm import language, toxicity
from shopstream.llm.extraction import extract_text, main_text

# Made-up languages: each has its own syllables.
SYLLABLES = {"aa": ["ka", "ro", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["ção", "nho", "ue"]}


def invented(lang, n, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(n))


def test_language_of_held_out_and_odd_texts(documents):
    known = [(i, invented(lang, 40, i), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    model = language.fit_languages(documents([*known, (900, None, "aa"), (901, "123", "bb"), (902, "x", None)]))
    rows = [(i, invented(lang, 15, i), lang) for i, lang in enumerate(list(SYLLABLES) * 10, 1000)]
    odd = [(1, None), (2, ""), (3, "12 345 !?"), (4, "ung " * 50_000)]
    got = {r.doc_id: r for r in language.identify_languages(documents([*rows, *odd]), model).collect()}
    assert all(got[i].lang_pred == lang and got[i].lang_accepted for i, _, lang in rows)
    assert all(got[i].lang_pred == "und" and not got[i].lang_accepted and got[i].lang_score == 0 for i in (1, 2, 3))
    assert got[4].lang_pred == "bb"


def test_unknown_language_is_rejected_and_short_texts_are_not(documents, monkeypatch):
    monkeypatch.setitem(SYLLABLES, "dd", ["ka", "ri", "mo"])  # the letters of the first one
    model = language.fit_languages(documents([(i, invented(lang, 1 + i // 2 % 40, i), lang) for i, lang in enumerate(["aa", "bb"] * 80)]))
    rows = [(i, invented(lang, 4 + i % 40, i)) for i, lang in enumerate(["aa", "bb", "dd"] * 20, 1000)]
    got = {r.doc_id: r.lang_accepted for r in language.identify_languages(documents(rows), model).collect()}
    assert got == {i: (i - 1000) % 3 != 2 for i, _ in rows}


def test_language_model_without_labels(documents):
    model = language.fit_languages(documents([(1, "abc")]))
    assert [r.lang_pred for r in language.identify_languages(documents([(1, "abc")]), model).collect()] == ["und"]


@pytest.mark.parametrize("sent_rows", [toxicity.SENT_ROWS, 40])
def test_toxicity_of_held_out_texts(documents, monkeypatch, sent_rows):
    monkeypatch.setattr(toxicity, "SENT_ROWS", sent_rows)
    insults = ["grumfel", "snarkop", "blurgh"]  # made up

    def text(toxic, seed):
        words = invented("aa", 150, seed).split()
        if toxic:
            for i in random.Random(seed).sample(range(150), 3):
                words[i] = insults[(i + seed) % 3]
        return " ".join(words)

    schema = "doc_id long, text string, toxic int"
    model = toxicity.fit_toxicity(documents([(i, text(i % 4 == 0, i), int(i % 4 == 0)) for i in range(600)] + [(900, None, 1), (901, "", 0), (902, "x", None)], schema))
    rows = [(i, text(i % 2, i)) for i in range(1000, 1060)] + [(1, None), (2, "?!")]
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(documents(rows), model).collect()}
    wrong = {i: got[i] for i in range(1000, 1060) if (got[i] >= toxicity.THRESHOLD) != bool(i % 2)}
    assert len(wrong) <= 3, wrong
    assert got[1] == got[2] < toxicity.THRESHOLD
    assert (model.rare is None) == (sent_rows > 40)


def test_rows_that_are_joined_count_like_those_that_are_sent(documents, monkeypatch):
    schema = "doc_id long, text string, toxic int"
    labelled = documents([(i, invented("aa" if i % 3 else "bb", 60, i), int(i % 3 == 0)) for i in range(200)], schema)
    texts = documents([(i, invented("aa", i % 40, i) + " " + invented("bb", i % 7, i)) for i in range(80)] * 2)
    scores = []
    for sent_rows in (toxicity.SENT_ROWS, 5):
        monkeypatch.setattr(toxicity, "SENT_ROWS", sent_rows)
        scored = toxicity.score_toxicity(texts, toxicity.fit_toxicity(labelled, "text"))
        scores.append(sorted((r.doc_id, round(r.toxicity, 6)) for r in scored.collect()))
    assert scores[0] == scores[1] and len({x for _, x in scores[0]}) > 20


def test_pairs_too_rare_to_tell_have_no_rows_of_their_own(documents):
    schema = "doc_id long, text string, toxic int"
    words = [f"w{i}" for i in range(40)]  # made up; nearly every two of them meet
    texts = [" ".join(random.Random(i).choices(words, k=50)) for i in range(60)] + [f"{w} often seen" for w in words]
    counted = toxicity.count_pairs(documents([(i, text, i % 2) for i, text in enumerate(texts)], schema), "text", "toxic").toPandas()
    pairs = [pair for text in texts for pair in zip(["", *text.split()], text.split())]
    assert counted["contexts"].sum() == len(set(pairs)) > 1000
    assert counted["toxic"].sum() + counted["ordinary"].sum() == len(pairs)
    assert counted["toxic_texts"].sum() + counted["ordinary_texts"].sum() == len(texts)
    assert counted["before"].notna().any() and len(counted) <= 4 * len({w for _, w in pairs}) + counted["before"].notna().sum() < 400


def test_toxicity_without_labels(documents):
    schema = "doc_id long, text string, toxic int"
    model = toxicity.fit_toxicity(documents([], schema))
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score_toxicity(documents([(1, "a b"), (2, None)]), model).collect())


def test_ratio_of_a_passage_does_not_depend_on_the_rest():
    import numpy as np

    column = pa.array(["bad", "ok " * 5000 + "bad " + "ok " * 5000])
    known = toxicity.Ratios(toxicity.hashed_words(column)[0][:1], np.array([4], np.float32))
    assert toxicity.passage_ratios(column, known).tolist() == [0.5, 0.5]


BODY = " ".join(["A sentence of the article that is long enough to stand out."] * 4)


def test_article_without_its_surroundings():
    page = f"""<html><head><title>T</title><style>p {{}}</style><script>var x = "</p><p>no";</script></head><body>
    <header><a href="/">Home</a></header><nav><ul><li><a>One</a></li><li><a>Two</a></li></ul></nav>
    <div class="cookie-notice">We use cookies, and say so at length in this notice to all readers.</div>
    <article><h1>Fish &amp; chips</h1><p>{BODY}<p>Short.<div><b>bo</b>ld<br>new&nbsp;line</div><p>{BODY}</article>
    <aside>Related pages</aside><section id="comments"><p>{BODY}</p></section><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == f"Fish & chips {BODY} Short. bold new line {BODY}"


@pytest.mark.parametrize("outer", ["article", "main", "div"])
@pytest.mark.parametrize("inner", ["ul><li", "table><tr><td", "blockquote><p", "section><p", "div><p"])
def test_article_with_one_long_part(outer, inner):
    ends = "".join(f"</{tag}>" for tag in reversed(inner.split("><")))
    page = f"<body><nav>Home</nav><{outer}><h1>Title</h1><p>{BODY}</p><{inner}>{f'{BODY}<br>' * 9}{ends}<section><h2>More</h2><p>{BODY}</p></section></{outer}><footer>us</footer>"
    assert main_text(page) == " ".join(["Title", BODY, *[BODY] * 9, "More", BODY])


@pytest.mark.parametrize("wrapper", ["site has-sidebar", "page-with-header"])
def test_a_wrapper_is_no_surrounding(wrapper):
    inner = f"<h1>Title</h1><p>{BODY}</p><p>{BODY}</p>"
    page = f"<body><div class='{wrapper}'><article>{inner}</article><div class='sidebar'>Related</div></div></body>"
    assert main_text(page) == f"Title {BODY} {BODY}"


def test_page_without_an_article_element():
    menu = "".join(f"<li><a href='/{i}'>Page {i}</a></li>" for i in range(12))
    page = f"<body><ul>{menu}</ul><div><p>{BODY}</p><p>Buy <span class='advert'>cheap <b>shoes</b> now</span>.</p><p>{BODY}</p></div><ul>{menu}</ul><div>&copy; us</div></body>"
    assert main_text(page) == f"{BODY} Buy . {BODY}"


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<p"), (4, f"<div><p>{BODY}"), (5, "<nav>menu</nav>"), (6, "<p>" * 3000 + BODY)]
    got = {r.page_id: r.main_text for r in extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert [got[i] for i in (1, 2, 5)] == ["", "", ""] and got[4] == got[6] == BODY


def test_pipeline_decisions_take_effect(spark, documents, scratch_dir):
    import corpus_pipeline

    base = invented("aa", 300, 1)
    benchmark = invented("bb", 40, 2)
    rows = [(i, invented(lang, 60, i), lang, "s") for i, lang in enumerate(list(SYLLABLES) * 10)]
    rows += [(100, base), (101, base), (102, base + " more"), (103, f"{benchmark} {invented('bb', 20, 3)}"), (104, None), (105, "123"), (None, invented("aa", 30, 4))]
    documents(rows).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch_dir).collect()
    assert sorted((r.doc_id for r in got), key=repr) == sorted([*range(30), 101, None], key=repr)
    assert all(r.decodes for r in got)
    clashing = documents(rows).selectExpr("*", "1 as kept", "2 as n_hit", "3 as _order")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, clashing, scratch_dir).columns == clashing.columns, name
        assert stage(spark, clashing.limit(0), scratch_dir).count() == 0, name
