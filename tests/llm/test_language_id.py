"""Tests for language identification. All pages and URLs in this file are synthetic."""

import pytest
from pyspark.sql import functions as F

from skytab.llm import queries, web
from skytab.llm.corpus import is_held_out, read_corpus_table
from skytab.llm.language_id import (
    UNDETERMINED,
    fit_text_model,
    identify_languages,
    prepare_pages,
)
from skytab.runtime import create_small_table
from tests.llm.support import EDGE_CASE_ROWS, documents, sorted_tuples
from tests.support import load

ITEM_SCHEMA = "id string, text string, declared string, url string"
TEXTS = {
    "de": "der schnelle braune fuchs springt über den faulen hund und läuft weg",
    "en": "the quick brown fox jumps over the lazy dog and runs away",
    "fr": "le renard brun rapide saute par dessus le chien paresseux et part",
}


def as_items(docs):
    return docs.withColumns(
        {"declared": F.lit(None).cast("string"), "url": F.col("source")}
    )


@pytest.fixture(scope="module")
def fused(spark):
    model = fit_text_model(
        documents(spark, [(1, text, lang) for lang, text in TEXTS.items()])
    )
    host_languages = {
        "big.example.com": "en",
        "fr.example.com": "fr",
        "www.example.org": "de",
        "a.test": "fr",
    }
    background_rows = [
        ("crowd", TEXTS[lang], lang, f"http://{host}/{page}")
        for (host, lang), n_pages in zip(host_languages.items(), (300, 20, 30, 30))
        for page in range(n_pages)
    ]
    test_rows = [
        ("nothing", None, None, None),
        ("declaration", "12345", "fr", None),
        ("unknown declaration", "", "xx", None),
        ("host", "", None, "https://user@FR.example.com:8080/x"),
        ("domain", "", None, "shop.example.org"),
        ("learned suffix", "", None, "http://b.test"),
        ("country suffix", "", None, "http://example.at/"),
        ("text", TEXTS["de"], "en", "http://big.example.com/"),
        ("alone", TEXTS["de"], None, "http://alone.invalid/"),
    ]
    result = identify_languages(
        create_small_table(spark, background_rows + test_rows, ITEM_SCHEMA),
        model,
        ["id"],
    )
    return {row.id: row for row in result.collect()}


@pytest.mark.parametrize(
    ("evidence", "language"),
    [
        ("nothing", "en"),
        ("declaration", "fr"),
        ("unknown declaration", "en"),
        ("host", "fr"),
        ("domain", "de"),
        ("learned suffix", "fr"),
        ("country suffix", "de"),
        ("text", "de"),
    ],
)
def test_each_evidence_type_can_determine_language(fused, evidence, language):
    assert (
        fused[evidence].language == language and 0.5 < fused[evidence].confidence <= 1
    )


def test_priors_use_smoothed_leave_one_out_counts(fused):
    assert fused["nothing"].confidence == pytest.approx(301 / 385)
    tld_prior = 51 / 385
    domain_prior = (0 + 5 * tld_prior) / (301 + 5)
    assert fused["host"].confidence == pytest.approx((20 + 5 * domain_prior) / (20 + 5))
    assert (fused["alone"].text_language, fused["alone"].host_language) == ("de", "en")


def test_html_and_urls_are_parsed_leniently(spark):
    pages = [
        (
            1,
            "HTTP://a.b.Example.co.uk./x?y",
            "<HTML xml:lang='DE-at'><script>a<b</script><nav>menu</nav>x&amp;y<!-- z",
        ),
        (2, "10.0.0.1:80", "<html><p lang=fr>1 < 2"),
        (3, "/no/host", None),
    ]
    items = prepare_pages(
        create_small_table(spark, pages, "page_id int, url string, html string")
    )
    domain = web.extract_domain(web.extract_host(items.url))
    result = items.select("text", "declared", domain, web.extract_tld(domain)).collect()
    assert [(text.split(), *rest) for text, *rest in result] == [
        (["x", "y"], "de", "example.co.uk", "uk"),
        (["1", "<", "2"], None, "10.0.0.1", ""),
        ([], None, None, None),
    ]


def test_accuracy_on_held_out_documents(spark, medium):
    docs = read_corpus_table(spark, medium)
    model = fit_text_model(docs.where(~is_held_out()))
    result = identify_languages(as_items(docs.where(is_held_out())), model, ["lang"])
    assert result.selectExpr("avg(int(lang = language))").first()[0] >= 0.98


def test_cross_validation_avoids_overfitting_to_wrong_label(spark):
    mislabelled = "over the lazy dog runs the quick brown fox"
    rows = [(n, f"{text} {n}", lang) for lang, text in TEXTS.items() for n in range(20)]
    docs = documents(spark, rows + [(99, mislabelled, "fr")] * 200)

    def predict_language(model) -> str:
        return model.languages[model.likelihoods(mislabelled.encode()).argmax()]

    assert (
        predict_language(fit_text_model(docs)),
        predict_language(fit_text_model(docs, folds=2)),
    ) == ("fr", "en")


def test_query_covers_all_pages_and_documents(spark, medium):
    result = queries.languages(spark, medium).toPandas()
    pages = result.dropna(subset="page_id")
    assert sorted(pages.page_id) == sorted(load(medium, "pages").page_id)
    assert sorted(result.doc_id.dropna()) == sorted(load(medium, "documents").doc_id)
    assert (pages.language == pages.declared).mean() >= 0.98
    labelled = result.merge(load(medium, "documents"), on="doc_id")
    assert (labelled.language == labelled.lang).mean() >= 0.98


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    result = identify_languages(
        as_items(odd_docs), fit_text_model(odd_docs), ["doc_id", "host"]
    ).collect()
    assert sorted_tuples(row[:2] for row in result) == sorted_tuples(
        (row[0], "extra") for row in EDGE_CASE_ROWS
    )
    assert all(row.language in TEXTS and 0 < row.confidence <= 1 for row in result)
    untrained_model = fit_text_model(no_docs)
    predictions = identify_languages(
        as_items(odd_docs), untrained_model, ["doc_id"]
    ).collect()
    assert {row.language for row in predictions} == {UNDETERMINED}
    assert identify_languages(as_items(no_docs), untrained_model, ["doc_id"]).isEmpty()
