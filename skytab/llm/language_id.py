"""Bayesian language identification from a document's text, declared language and URL.

    P(language | all) ~ P(text | language) * P(declaration | language) * P(language | host)

Each text classified with high confidence casts a *vote* for its language, and the last two factors are
estimated from aggregated vote counts. Priors are smoothed hierarchically: host towards domain, domain towards
TLD, and TLD towards the corpus distribution or the country's main language. Each level excludes the votes of
the next finer level, and a text's own vote is excluded from its host's so it cannot reinforce its own prediction.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytab.llm import web
from skytab.llm.corpus import bind_once, sanitize_text
from skytab.llm.kernels import aggregate_counts, make_arrow_udf, iter_chunks
from skytab.operators.joins import salted_join
from skytab.runtime import collect_small, create_small_table, stage_as_parquet

UNDETERMINED = "und"
MAX_LANGUAGES = 200

# Country-code TLDs with a single dominant language.
_TLDS_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
_TLD_PRIOR_WEIGHT = 0.8
_VOTE_SHARE = 0.9
_NGRAM_BYTES = 3
_BUCKET_BITS = 16
_NGRAM_SMOOTHING = 0.1
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


def _lowercase_text_bytes() -> Column:
    return F.lower(sanitize_text()).cast("binary")


def _ngram_buckets(content: bytes) -> Iterator[np.ndarray]:
    """Yield hash buckets of the byte trigrams centered on each letter; digits and punctuation act as separators."""
    letters = np.frombuffer(b" %b " % content.translate(_LETTERS_ONLY), np.uint8)
    for chunk in iter_chunks(letters, _NGRAM_BYTES - 1):
        values = chunk.astype(np.uint32)
        trigrams = (values[:-2] << 16 | values[1:-1] << 8 | values[2:])[
            chunk[1:-1] != _SPACE
        ]
        yield trigrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS


def _select_fold_table(tables: np.ndarray, content: bytes) -> np.ndarray:
    """Return the table for a text's fold. Folds are assigned by content hash, so duplicates share a fold."""
    return tables[zlib.crc32(content) % len(tables)]


def _add_ngram_counts(counts: np.ndarray, language: int, content: bytes) -> None:
    language_counts = _select_fold_table(counts, content)[language]
    for buckets in _ngram_buckets(content):
        np.add.at(language_counts, buckets, 1)


def _language_index(languages: Sequence[str], language: Column) -> Column:
    return F.nullif(F.array_position(F.lit(list(languages)), language), F.lit(0)) - 1


@dataclass(frozen=True)
class TextModel:
    """Trigram language model with per-fold log probabilities by trigram bucket (rows) and language (columns)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def likelihoods(self, content: bytes) -> np.ndarray:
        """Return P(text | language), normalised to sum to 1. Trigrams overlap, so each is weighted by 1/3."""
        log_likelihoods = np.zeros(len(self.languages))
        table = _select_fold_table(self.log_probabilities, content)
        for buckets in _ngram_buckets(content):
            log_likelihoods += np.ones(len(buckets)) @ table.take(buckets, axis=0)
        weights = np.exp((log_likelihoods - log_likelihoods.max()) / _NGRAM_BYTES)
        return weights / weights.sum()


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Smooth towards the cross-language mean; a trigram unseen in every language gets equal probability in each.
    return np.log(
        (1 - _NGRAM_SMOOTHING) * freqs
        + _NGRAM_SMOOTHING * (freqs.mean(axis=0) + 1 / counts.shape[1]) / 2
    ).T


def fit_text_model(docs: DataFrame, folds: int = 1) -> TextModel:
    """Fit trigram counts per `lang`, skipping null labels. With no labels, the model only predicts `UNDETERMINED`.

    With multiple `folds`, each text is scored on out-of-fold counts. The model can then be applied to its
    own training data without label leakage from a text or its duplicates.
    """
    if folds < 1:
        raise ValueError("At least one fold is needed.")
    labelled = docs.select(F.lower("lang").alias("lang"), "text").filter(
        "lang IS NOT NULL"
    )
    language_rows = collect_small(
        labelled.select("lang").distinct(), "languages", MAX_LANGUAGES
    )
    languages = tuple(sorted(row["lang"] for row in language_rows)) or (UNDETERMINED,)
    texts = labelled.select(
        _language_index(languages, F.col("lang")), _lowercase_text_bytes()
    )
    counts = aggregate_counts(
        texts, (folds, len(languages), 1 << _BUCKET_BITS), _add_ngram_counts
    )
    training_counts = counts.sum(axis=0) - counts if folds > 1 else counts
    return TextModel(
        languages,
        np.array([_log_probabilities(fold) for fold in training_counts], order="C"),
    )


def _normalise_weights(weights: Column) -> Column:
    def normalise(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return bind_once(
            total, lambda divisor: F.transform(values, lambda value: value / divisor)
        )

    return bind_once(weights, normalise)


def _posterior_mean(
    votes: str, excluded_votes: Column | str, prior: Column | str, strength: float
) -> Column:
    """Return the Dirichlet posterior mean given `votes` minus `excluded_votes`."""
    other_votes = F.zip_with(
        votes, excluded_votes, lambda count, excluded: count - excluded
    )
    return _normalise_weights(
        F.zip_with(other_votes, prior, lambda count, prob: count + strength * prob)
    )


def _tld_prior(languages: Sequence[str], corpus_prior: np.ndarray) -> Column:
    """Return a TLD's prior: the corpus prior, weighted heavily towards the country's main language if it has one."""
    prior = F.lit(corpus_prior.tolist())
    for language, one_hot in zip(languages, np.eye(len(languages))):
        if language in _TLDS_BY_LANGUAGE:
            blended = (
                _TLD_PRIOR_WEIGHT * one_hot + (1 - _TLD_PRIOR_WEIGHT) * corpus_prior
            )
            prior = F.when(
                F.col("suffix").isin(*_TLDS_BY_LANGUAGE[language]),
                F.lit(blended.tolist()),
            ).otherwise(prior)
    return prior


def _host_priors(
    evidence: DataFrame,
    languages: Sequence[str],
    corpus_prior: np.ndarray,
    strength: float,
) -> DataFrame:
    """Return each `host` with its `host_votes` and a `prior` estimated from the rest of its domain and TLD."""

    def sum_votes(votes: str, alias: str) -> Column:
        return F.array(*(F.sum(F.col(votes)[i]) for i in range(len(languages)))).alias(
            alias
        )

    hosts = (
        evidence.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(sum_votes("own_votes", "host_votes"))
    )
    hosts = stage_as_parquet(
        hosts.withColumn("domain", web.extract_domain(F.col("host")))
    )
    domains = hosts.groupBy("domain").agg(sum_votes("host_votes", "domain_votes"))
    domains = domains.withColumn("suffix", web.extract_tld(F.col("domain")))
    suffixes = domains.groupBy("suffix").agg(sum_votes("domain_votes", "suffix_votes"))

    domains = salted_join(
        domains, suffixes, ["suffix"], spread_by=["domain"]
    ).withColumn(
        "prior",
        _posterior_mean(
            "suffix_votes",
            "domain_votes",
            _tld_prior(languages, corpus_prior),
            strength,
        ),
    )
    return salted_join(hosts, domains, ["domain"], spread_by=["host"]).select(
        "host",
        "host_votes",
        _posterior_mean("domain_votes", "host_votes", "prior", strength).alias("prior"),
    )


def _estimate_language_probabilities(
    evidence: DataFrame, languages: Sequence[str], strength: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the corpus prior P(language) and the matrix P(declaration | language), one row per declaration."""
    n_langs = len(languages)
    grouped = evidence.filter("vote IS NOT NULL").groupBy(
        _language_index(languages, F.col("declared")).alias("said"), "vote"
    )
    votes = np.zeros((n_langs + 1, n_langs))
    for row in collect_small(grouped.count(), "pairs of languages", votes.size):
        votes[n_langs if row["said"] is None else row["said"], row["vote"]] = row[
            "count"
        ]
    smoothed = votes[:n_langs] + strength * (
        _TLD_PRIOR_WEIGHT * np.eye(n_langs) + (1 - _TLD_PRIOR_WEIGHT) / n_langs
    )
    return (votes.sum(axis=0) + 1) / (votes.sum() + n_langs), smoothed / smoothed.sum(
        axis=0
    )


def _extract_evidence(
    docs: DataFrame, model: TextModel, ids: Sequence[str]
) -> DataFrame:
    """Reduce each row to the signals needed for classification, which are much smaller than its text."""
    likelihoods_udf = make_arrow_udf(
        docs.sparkSession, model.likelihoods, "array<double>"
    )
    evidence = docs.select(
        F.struct(*ids).alias("ids"),
        F.lower("declared").alias("declared"),
        web.extract_host(F.col("url")).alias("host"),
        likelihoods_udf(_lowercase_text_bytes()).alias("by_text"),
    )
    return stage_as_parquet(evidence).selectExpr(
        "*",
        f"transform(by_text, share -> int(share >= {_VOTE_SHARE})) AS own_votes",
        f"IF(array_max(by_text) >= {_VOTE_SHARE}, int(array_position(by_text, array_max(by_text))) - 1, NULL) AS vote",
    )


def identify_languages(
    docs: DataFrame, model: TextModel, ids: Sequence[str], strength: float = 5.0
) -> DataFrame:
    """Predict each row's most likely `language` from its `text`, `declared` language and `url`.

    Returns the `ids`, `language`, its `confidence`, and the evidence: `text_language` (set if the text alone is
    conclusive), `declared`, and `host_language`. `strength` is a prior's pseudo-count, in votes. Inputs that are
    null, empty or unknown to the model are ignored; a row with no evidence gets the corpus's most common language.
    Ties are broken alphabetically, and duplicate rows each cast a vote.
    """
    languages = model.languages
    evidence = _extract_evidence(docs, model, ids)
    corpus_prior, declaration_probs = _estimate_language_probabilities(
        evidence, languages, strength
    )
    declaration_lookup = create_small_table(
        docs.sparkSession,
        zip(languages, declaration_probs.tolist()),
        "declared string, by_declaration array<double>",
    )

    def language_at(index: Column) -> Column:
        return F.get(F.lit(list(languages)), index.cast("int"))

    def argmax_language(probs: str) -> Column:
        return language_at(F.array_position(probs, F.array_max(probs)) - 1)

    host_prior = F.coalesce(
        _posterior_mean("host_votes", "own_votes", "prior", strength),
        F.lit(corpus_prior.tolist()),
    )
    joint = F.expr(
        "transform(by_text, (share, at) -> share * by_host[at] * coalesce(by_declaration[at], 1))"
    )
    return (
        salted_join(
            evidence,
            _host_priors(evidence, languages, corpus_prior, strength),
            ["host"],
            "left",
            ["ids"],
        )
        .join(F.broadcast(declaration_lookup), "declared", "left")
        .withColumn("by_host", host_prior)
        .withColumn("posterior", _normalise_weights(joint))
        .select(
            "ids.*",
            argmax_language("posterior").alias("language"),
            F.array_max("posterior").alias("confidence"),
            language_at(F.col("vote")).alias("text_language"),
            "declared",
            argmax_language("by_host").alias("host_language"),
        )
    )


def prepare_pages(pages: DataFrame) -> DataFrame:
    """Convert raw pages (`page_id`, `url`, `html`) to the input schema of `identify_languages`."""
    html = sanitize_text("html")
    text = web.extract_visible_text(html)
    declared = web.extract_declared_language(html)
    return pages.select(
        "page_id", "url", text.alias("text"), declared.alias("declared")
    )
