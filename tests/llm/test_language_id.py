"""The pages and URLs in this file are synthetic."""

import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from stackmine.llm import queries, web_pages
from stackmine.llm.language_id import identify_languages
from stackmine.llm.language_model import fit_language_model
from tests.llm.corpus import sample_dir, read_sample_rows, with_conflicting_columns

SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        queries.read_table(spark, sample_dir(), "documents").where("doc_id % 2 = 0")
    )


@pytest.fixture(scope="module")
def held_out():
    return [doc for doc in read_sample_rows("documents") if doc["doc_id"] % 2]


def test_classifies_held_out_texts_accurately(model, held_out):
    predictions = [
        model.languages[model.log_likelihoods(doc["text"].encode()).argmax()]
        for doc in held_out
    ]
    assert sum(
        prediction == doc["lang"] for prediction, doc in zip(predictions, held_out)
    ) >= 0.97 * len(held_out)


def test_training_sample_is_robust_to_class_imbalance_and_duplicates(spark):
    rows = [("the same again", "en")] * 3000 + [
        ("quick brown fox", "en"),
        ("zwölf boxkämpfer", "DE"),
    ]
    model = fit_language_model(
        spark.createDataFrame(rows, "text string, lang string"), max_docs=1500
    )
    assert [
        model.languages[model.log_likelihoods(text).argmax()]
        for text in (b"brown", b"boxk")
    ] == ["en", "de"]


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, model, held_out
):
    text_by_lang = {
        doc["lang"]: doc["text"] for doc in held_out if len(doc["text"]) > 3000
    }
    crawl_rows = [
        (0, f"https://site-{lang}.com/{n}", text_by_lang[lang])
        for lang in text_by_lang
        for n in range(10)
    ]
    crawl_rows += [
        (0, f"https://news.zeitung.org/{n}", f"<p>{text_by_lang['de']}</p>")
        for n in range(30)
    ]
    cases = {
        1: (
            "https://news.zeitung.org/x",
            f'<html lang="de"><p>{text_by_lang["es"] * 400}',
            "es",
        ),
        2: ("https://unknown.com/", "<HTML class=a LANG='fr-CA'>123</html>", "fr"),
        3: ("https://user@NEWS.zeitung.org:80/y", None, "de"),
        4: ("https://shop.site-en.com/", "", "en"),
        5: (
            "https://tienda.com.mx/",
            '<html lang="tlh"><script>the of and</script>',
            "es",
        ),
        6: (
            None,
            f"<!-- {text_by_lang['de']} --><nav>{text_by_lang['de']}</nav>{text_by_lang['fr'][:300]}",
            "fr",
        ),
        None: ("not an address", text_by_lang["en"], "en"),
    }
    rows = [(page_id, url, html) for page_id, (url, html, _) in cases.items()]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([*crawl_rows, *rows, rows[1]], SCHEMA)
    )
    actual = [
        row for row in identify_languages(pages_df, model).collect() if row.page_id != 0
    ]

    assert len(actual) == len(set(actual)) + 1 == len(cases) + 1
    by_id = {row.page_id: row for row in actual}
    assert {page_id: row.lang for page_id, row in by_id.items()} == {
        key: case[2] for key, case in cases.items()
    }
    assert by_id[1][4:] == ("es", "de", "de") and by_id[3].text_lang is None
    assert 0.25 < by_id[4].confidence < by_id[3].confidence < by_id[1].confidence == 1


def _reference_posteriors(model, pages, prior_strength=5):
    """Yield the language posterior for each ``(host, declared language, text)`` row. Hosts must have three parts."""

    def normalise(weights):
        return weights / weights.sum()

    def boost_language(distribution, language, weight):
        return normalise(
            (1 - weight) * distribution
            + weight * (np.array(model.languages) == language)
        )

    likelihoods = [np.exp(model.log_likelihoods(text.encode())) for *_, text in pages]
    votes = [
        normalise(likelihood) * (likelihood.min() < 1) for likelihood in likelihoods
    ]
    uniform = normalise(np.ones(len(model.languages)))
    chance_rate = 1 / len(model.languages)
    declared_votes = [
        (vote, page[1])
        for vote, page in zip(votes, pages)
        if vote.any() and page[1] in model.languages
    ]
    agreement = sum(
        vote[model.languages.index(language)] for vote, language in declared_votes
    )
    declared_weight = max(
        0,
        (
            (agreement + 0.8 * prior_strength) / (len(declared_votes) + prior_strength)
            - chance_rate
        )
        / (1 - chance_rate),
    )
    for index, (host, declared_lang, _) in enumerate(pages):
        votes_by_suffix_depth = np.zeros((4, len(uniform)))
        for other_index in set(range(len(pages))) - {index}:
            reversed_hosts = (
                name.split(".")[::-1] for name in (host, pages[other_index][0])
            )
            votes_by_suffix_depth[len(commonprefix(list(reversed_hosts)))] += votes[
                other_index
            ]
        tld_lang = {"de": "de", "mx": "es"}.get(host[-2:], "")
        prior = boost_language(
            normalise(votes_by_suffix_depth[0] + prior_strength * uniform),
            tld_lang,
            0.7,
        )
        for counts in votes_by_suffix_depth[1:]:
            prior = normalise(counts + prior_strength * prior)
        yield normalise(
            prior
            * boost_language(uniform, declared_lang, declared_weight)
            * likelihoods[index]
        )


def test_posterior_matches_reference_implementation(spark, model, held_out):
    rng, pages = random.Random(3), []
    for doc in held_out[:120]:
        host = ".".join(
            map(
                rng.choice,
                [["www", "shop"], ["alpha", "beta", "gamma"], ["com", "de", "mx"]],
            )
        )
        text = " ".join(re.findall("[a-z]+", doc["text"])[: rng.randint(0, 3)])
        pages.append(
            (host, rng.choice([doc["lang"], doc["lang"], "fr", "tlh", ""]), text)
        )
    rows = [
        (n, f"http://{host}/", f'<html lang="{lang}">{text}')
        for n, (host, lang, text) in enumerate(pages)
    ]
    actual = (
        identify_languages(spark.createDataFrame(rows, SCHEMA), model)
        .orderBy("page_id")
        .collect()
    )
    expected = list(_reference_posteriors(model, pages))
    assert [row.lang for row in actual] == [
        model.languages[posterior.argmax()] for posterior in expected
    ]
    assert [row.confidence for row in actual] == pytest.approx(
        [posterior.max() for posterior in expected]
    )


def test_strips_nav_elements_only_when_closed(spark):
    expected = {
        "<div><nav><a>Home</a></div><p>Der ganze Artikel</p>": "Home Der ganze Artikel",
        "<nav/><p>Artikel</p><NAV id=x><a>Home</a></nav >Ende": "Artikel Ende",
        "<nav>offen <navigator>auch</navigator> <nav>zu</nav> <script>x": "offen auch",
    }
    pages_df = spark.createDataFrame([(html,) for html in expected], "html string")
    texts = pages_df.select(
        "html", web_pages.extract_visible_text(col("html"))
    ).collect()
    assert {html: " ".join(text.split()) for html, text in texts} == expected


def test_extracts_host_domain_and_tld_from_url(spark):
    expected = {
        "HTTP://a.B.example.co.uk.:8080/p?q=@x": (
            "a.b.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        "www.example.de/path": ("www.example.de", "example.de", "de"),
        "http://192.0.2.1/": ("192.0.2.1", "192.0.2.1", ""),
        "": ("", "", ""),
    }
    host = web_pages.extract_host(col("url"))
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    parsed_df = urls_df.select(
        "url",
        struct(
            host, web_pages.extract_registered_domain(host), web_pages.extract_tld(host)
        ),
    )
    assert dict(parsed_df.collect()) == expected


def test_parses_unclosed_markup_in_linear_time(spark, model):
    unclosed_tags = [
        "<!--",
        "<script ",
        "<a ",
        "<html ",
        "<meta ",
        "<nav>",
        "<nav ",
        "<nav></nav ",
    ]
    pages = [(n, None, tag * 200_000) for n, tag in enumerate(unclosed_tags)]
    actual = identify_languages(spark.createDataFrame(pages, SCHEMA), model).collect()
    assert [row.text_lang for row in actual] == [None] * len(unclosed_tags)


def test_untrained_model_predicts_undetermined_and_empty_input_returns_no_rows(
    spark, model
):
    untrained_model = fit_language_model(
        spark.createDataFrame([("text", None)], "text string, lang string")
    )
    page_df = spark.createDataFrame(
        [(1, "http://a.de/", "<html lang=de>Hallo")], SCHEMA
    )
    assert identify_languages(page_df, untrained_model).first().lang == "und"
    assert identify_languages(page_df.limit(0), model).collect() == []


def test_query_identifies_language_of_every_page(spark):
    expected = {
        page["page_id"]: page["url"].split("/")[3] for page in read_sample_rows("pages")
    }
    actual = dict(
        queries.page_languages(spark, sample_dir()).select("page_id", "lang").collect()
    )
    assert actual.keys() == expected.keys()
    assert sum(
        actual[page_id] == lang for page_id, lang in expected.items()
    ) >= 0.97 * len(expected)


def test_html_escaped_letters_count_as_text(spark):
    texts = [("добрый день и добрый вечер", "ru"), ("good day and good evening", "en")]
    bilingual_model = fit_language_model(
        spark.createDataFrame(texts, "text string, lang string")
    )
    escaped = "".join(f"&#{ord(character)};" for character in "добрый вечер")
    rows = [
        (1, None, f"<p>{escaped}</p>"),
        (2, None, "&nbsp;&amp;&#0;&#99999999;&unknown;"),
    ]
    result_df = identify_languages(spark.createDataFrame(rows, SCHEMA), bilingual_model)
    assert dict(result_df.select("page_id", "text_lang").collect()) == {
        1: "ru",
        2: None,
    }
