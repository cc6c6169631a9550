"""Identify the language of web pages by combining evidence from their text, markup and URL.

    P(language | page)  is proportional to  P(text | language) P(declared | language) P(language | host)

Only the first factor comes from labelled data. For the others, each page casts a soft vote based on
its text alone, and the votes are summed by grouped aggregation over all pages. A host's prior is
smoothed hierarchically: host towards domain, domain towards suffix, and suffix towards the whole crawl.
Each level excludes the votes used by the level below, so no page is counted twice or in its own prior.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    create_map,
    exp,
    get,
    greatest,
    lit,
    transform,
    try_element_at,
    when,
    zip_with,
)

from stackmine.llm import web_pages
from stackmine.llm.batches import add_columns, clean_text, to_utf8_bytes
from stackmine.llm.language_model import LanguageModel
from stackmine.operators.joins import salted_join
from stackmine.sources.scratch import materialize

# Country-code TLDs, grouped by the majority language of their pages.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru", "su"),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}
# Priors: the share of a country's pages in its majority language, and the share of correct language declarations.
_COUNTRY_SHARE = 0.7
_DECLARATION_ACCURACY = 0.8
_MIN_PRIOR = 1e-6


def _normalise_weights(weights: Column) -> Column:
    return aggregate(
        weights,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(weights, lambda w: w / total),
    )


def _sum_votes(votes: Column, n_languages: int) -> Column:
    return array(
        *(coalesce(F.sum(votes[language]), lit(0.0)) for language in range(n_languages))
    )


def _posterior_mean(
    prior: Column, strength: float, votes: str, excluded_votes: str
) -> Column:
    """Return the Dirichlet posterior mean of ``prior``, weighted as ``strength`` pages, given ``votes`` minus ``excluded_votes``."""
    counts = zip_with(
        votes,
        excluded_votes,
        lambda total, excluded: greatest(total - excluded, lit(0.0)),
    )
    return _normalise_weights(
        zip_with(counts, prior, lambda count, expected: count + strength * expected)
    )


def _boost_language(
    languages: Column, target: Column, share: float, base: Column
) -> Column:
    """Shift ``share`` of the ``base`` distribution to ``target``. Has no effect if ``target`` is not in ``languages``."""

    def reweight(language: Column, probability: Column) -> Column:
        return (1 - share) * probability + when(language == target, share).otherwise(
            0.0
        )

    return _normalise_weights(zip_with(languages, base, reweight))


def _extract_page_evidence(
    pages: DataFrame, model: LanguageModel, columns: Sequence[str]
) -> DataFrame:
    """Return one narrow row per page with its text ``likelihoods`` and its ``vote``, which is zero if it has no text."""

    def kernel(texts: pa.Array) -> list[list]:
        return [
            [
                model.log_likelihoods(web_pages.decode_character_references(text))
                for text in to_utf8_bytes(texts)
            ]
        ]

    html = clean_text(columns[2])
    rows = pages.select(
        col(columns[0]).alias("id"),
        web_pages.extract_host(col(columns[1])).alias("host"),
        web_pages.extract_declared_language(html).alias("declared_lang"),
        web_pages.extract_visible_text(html).alias("text"),
    )
    rows = add_columns(rows, col("text"), lambda: kernel, "logs array<double>").drop(
        "text"
    )
    rows = rows.withColumns(
        {"likelihoods": transform("logs", exp), "has_text": array_min("logs") < 0}
    )
    vote = transform(
        _normalise_weights(col("likelihoods")),
        lambda share: share * col("has_text").cast("double"),
    )
    return rows.withColumn("vote", vote).drop("logs")


def _host_priors(
    evidence: DataFrame, languages: Sequence[str], strength: float
) -> DataFrame:
    """Return ``(host, host_votes, domain_prior)``: each host's vote totals and a prior estimated from all other hosts."""
    host, n_languages = col("host"), len(languages)
    hosts = evidence.groupBy("host").agg(
        _sum_votes(col("vote"), n_languages).alias("host_votes")
    )
    hosts = materialize(
        hosts.withColumns(
            {
                "domain": web_pages.extract_registered_domain(host),
                "suffix": web_pages.extract_tld(host),
            }
        )
    )
    vote_sum = _sum_votes(col("host_votes"), n_languages)
    all_votes = hosts.agg(vote_sum).first()[0]
    for level in ("domain", "suffix"):
        hosts = materialize(
            salted_join(
                hosts, hosts.groupBy(level).agg(vote_sum.alias(f"{level}_votes")), level
            )
        )

    map_entries = [
        lit(value)
        for lang, suffixes in COUNTRY_SUFFIXES.items()
        for s in suffixes
        for value in (s, lang)
    ]
    country_language = try_element_at(create_map(*map_entries), col("suffix"))
    prior = col("prior")
    hosts = hosts.withColumns(
        {"all_votes": lit(all_votes), "prior": lit([1 / n_languages] * n_languages)}
    )
    for updated_prior in (
        _posterior_mean(prior, strength, "all_votes", "suffix_votes"),
        _boost_language(lit(list(languages)), country_language, _COUNTRY_SHARE, prior),
        _posterior_mean(prior, strength, "suffix_votes", "domain_votes"),
        _posterior_mean(prior, strength, "domain_votes", "host_votes"),
    ):
        hosts = hosts.withColumn("prior", updated_prior)
    return hosts.select("host", "host_votes", prior.alias("domain_prior"))


def _estimate_declaration_reliability(
    evidence: DataFrame, languages: Sequence[str], strength: float
) -> float:
    """Estimate the share of language declarations that are reliable, assuming the rest are uniformly random."""
    position = array_position(lit(list(languages)), col("declared_lang")).cast("int")
    declared_pages = evidence.where(col("has_text") & (position > 0))
    matching_votes, n_pages = declared_pages.agg(
        F.sum(get("vote", position - 1)), F.count("*")
    ).first()
    accuracy = ((matching_votes or 0) + strength * _DECLARATION_ACCURACY) / (
        n_pages + strength
    )
    chance = 1 / len(languages)
    return (accuracy - chance) / (1 - chance) if accuracy > chance else 0.0


def identify_languages(
    pages: DataFrame,
    model: LanguageModel,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    prior_strength: float = 5.0,
) -> DataFrame:
    """Return ``(id, host, lang, confidence, text_lang, declared_lang, host_lang)`` for each page.

    ``lang`` is the most likely of the model's languages and ``confidence`` its posterior probability.
    The last three columns are the predictions from each signal alone. At each level, the prior from
    the level above is weighted as ``prior_strength`` pages. Ties go to the language that sorts first.

    A page with null, empty or letterless content has no ``text_lang`` and is classified by the other
    signals. Unknown declared languages are ignored. Null and unparseable URLs share the empty host.
    Duplicate rows each vote and get identical results. Pages are read in full, regardless of length.
    """
    if not prior_strength > 0:
        raise ValueError("prior_strength must be positive")
    evidence = materialize(
        _extract_page_evidence(pages, model, [id_column, url_column, html_column])
    )
    languages = lit(list(model.languages))
    uniform = lit([1 / len(model.languages)] * len(model.languages))
    reliability = _estimate_declaration_reliability(
        evidence, model.languages, prior_strength
    )

    rows = salted_join(
        evidence, _host_priors(evidence, model.languages, prior_strength), "host"
    )
    rows = rows.withColumn(
        "prior",
        _posterior_mean(col("domain_prior"), prior_strength, "host_votes", "vote"),
    )
    declared_likelihoods = _boost_language(
        languages, col("declared_lang"), reliability, uniform
    )
    context_weights = zip_with(
        "prior",
        declared_likelihoods,
        lambda prior, likelihood: greatest(prior, lit(_MIN_PRIOR)) * likelihood,
    )
    rows = rows.withColumn(
        "posterior",
        _normalise_weights(
            zip_with(context_weights, "likelihoods", lambda a, b: a * b)
        ),
    )

    def argmax_language(weights: str) -> Column:
        return get(
            languages, array_position(weights, array_max(weights)).cast("int") - 1
        )

    return rows.select(
        col("id").alias(id_column),
        "host",
        argmax_language("posterior").alias("lang"),
        F.round(array_max("posterior"), 9).alias("confidence"),
        when(col("has_text"), argmax_language("likelihoods")).alias("text_lang"),
        "declared_lang",
        argmax_language("prior").alias("host_lang"),
    )
