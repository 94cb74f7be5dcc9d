"""Language identification that allows for several languages in one text.

Each language has a distribution over hashed letter trigrams, learned from
labelled texts. A text is taken as a mixture of these distributions.
Expectation-maximisation finds the proportions, and a language joins the
text's set only if it raises the likelihood by more than the penalty for one
more parameter. The language with the largest share is the prediction.

The likelihood also tells whether any learned language fits the text at all.
The limit for that is set on labelled texts that the model has not seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.tables import corpus_table
from ledgerlink.session import checkpointed

UNDETERMINED = "und"
TRIGRAM_BUCKETS = 1 << 14
SMOOTHING = 0.1
EM_STEPS = 12

# A text in no learned language is less likely, by this much a trigram (natural logarithm), than
# nearly all unseen texts in learned ones. Those are judged by language, and the worst hundredth is left out.
FIT_MARGIN = 1.0
ODD_SHARE = 0.01
# Quantiles are off by at most one rank in this many.
QUANTILE_ACCURACY = 100_000
# Texts with few different trigrams, short or repetitive, vary widely. So each is judged as if it had this many usual ones more.
USUAL_TRIGRAMS = 100

PREDICTION = "lang_pred string, score double, languages array<string>, log_likelihood double, trigrams bigint"


@dataclass(frozen=True)
class LanguageModel:
    """Trigram probabilities: one row per language, in the order of ``languages``."""

    languages: tuple[str, ...]
    trigrams: np.ndarray


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    table = np.zeros(0x110000, dtype=bool)
    table[[c for c in range(0x110000) if chr(c).isalpha()]] = True
    return table


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Counts per trigram bucket, or None for a text without letters.

    All characters but letters count as one space, and so do the text's ends.
    """
    if not text:
        return None
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = _is_letter()[codes]
    if not letters.any():
        return None
    codes = np.where(letters, codes, np.uint32(32))
    codes = codes[np.r_[True, letters[1:] | letters[:-1]]]
    hashed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
    hashed = (hashed * np.uint32(0x27D4EB2F)) >> np.uint32(18)
    return np.bincount(hashed, minlength=TRIGRAM_BUCKETS)


def _proportions(likelihoods: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture weights of the given languages and the log-likelihood under them."""
    weights = np.full(len(likelihoods), 1 / len(likelihoods))
    for _ in range(EM_STEPS if len(likelihoods) > 1 else 0):
        weights = weights * (likelihoods @ (counts / (weights @ likelihoods)))
        weights /= weights.sum()
    return weights, float(counts @ np.log(weights @ likelihoods))


@dataclass(frozen=True)
class FitLimit:
    """The usual log-likelihood of a trigram in a learned language, and the least for a text to count as one."""

    usual: float
    least: float

    def fit(self, log_likelihood: Column, trigrams: Column) -> Column:
        return (log_likelihood * trigrams + USUAL_TRIGRAMS * self.usual) / (trigrams + USUAL_TRIGRAMS)

    def holds(self, log_likelihood: Column, trigrams: Column) -> Column:
        return self.fit(log_likelihood, trigrams) >= self.least


def identify(text: str | None, model: LanguageModel) -> tuple[str, float, list[str], float, int]:
    """The main language, its share of the text (0 to 1), and all languages found, largest first.

    Then the mean log-likelihood of its trigrams under the languages found, and how many different ones it has.
    """
    counts = trigram_counts(text) if model.languages else None
    if counts is None:
        return UNDETERMINED, 0.0, [], 0.0, 0
    seen = np.flatnonzero(counts)
    counts = counts[seen].astype(float)
    likelihoods = model.trigrams[:, seen]
    shares, _ = _proportions(likelihoods, counts)
    ranked = np.argsort(-shares, kind="stable")
    chosen, (weights, fit) = ranked[:1], _proportions(likelihoods[ranked[:1]], counts)
    penalty = 0.5 * math.log(max(2.0, counts.sum()))
    for size in range(2, len(ranked) + 1):
        more, more_fit = _proportions(likelihoods[ranked[:size]], counts)
        if more_fit - penalty <= fit:
            break
        chosen, weights, fit = ranked[:size], more, more_fit
    order = np.argsort(-weights, kind="stable")
    main = chosen[order[0]]
    found = [model.languages[i] for i in chosen[order]]
    return model.languages[main], float(min(1.0, shares[main])), found, fit / float(counts.sum()), len(counts)


def _trigram_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigram counts per language over all the given texts (lang, text), without zeros."""
    sums: dict[str, np.ndarray] = {}
    for texts in batches:
        for lang, text in zip(texts["lang"], texts["text"], strict=True):
            total = sums.setdefault(lang, np.zeros(TRIGRAM_BUCKETS, dtype=np.int64))
            if (counts := trigram_counts(text)) is not None:
                total += counts
    for lang, total in sums.items():
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": [-1, *seen], "n": [0, *total[seen]]})


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """A model of every language in ``labelled`` (text, lang), learned from all its texts.

    Rows without a label or text teach nothing. Each task adds up its own texts,
    so what is shuffled are counts, not texts. The model, with its list of
    languages, is held by the driver. A table without labels gives a model
    that knows no language and predicts ``und``.
    """
    texts = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    # Bucket -1 stands for the language itself, which may have no text with letters.
    sums = texts.mapInPandas(_trigram_sums, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    if not languages:
        return LanguageModel((), np.zeros((0, TRIGRAM_BUCKETS)))
    sums = sums[sums["bucket"] >= 0]
    counts = np.full((len(languages), TRIGRAM_BUCKETS), SMOOTHING)
    counts[np.searchsorted(languages, sums["lang"]), sums["bucket"]] += sums["n"]
    return LanguageModel(tuple(languages), counts / counts.sum(axis=1, keepdims=True))


def predicted_language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred, score, languages, log_likelihood and trigrams for each text.

    A null text, or one without letters, is ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)
    columns = ["lang_pred", "score", "languages", "log_likelihood", "trigrams"]

    @F.pandas_udf(PREDICTION)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([identify(t, shared.value) for t in texts], columns=columns)

    return predict(text)


def fit_limit(spark: SparkSession, unseen: DataFrame, model: LanguageModel) -> FitLimit | None:
    """How well a text in a learned language must fit, from labelled texts (text, lang) the model has not seen.

    All texts of the learned languages are judged; the driver gets one number for each language.
    None if there are no such texts.
    """
    known = unseen.where(F.col("lang").isin(*model.languages))
    found = known.select("lang", predicted_language(spark, F.col("text"), model).alias("found")).where("found.trigrams > 0")
    fits = checkpointed(found.select("lang", "found.log_likelihood", "found.trigrams"))
    usual = fits.agg(F.percentile_approx("log_likelihood", 0.5, QUANTILE_ACCURACY)).first()[0]
    if usual is None:
        return None
    fit = FitLimit(usual, 0.0).fit(F.col("log_likelihood"), F.col("trigrams"))
    worst = fits.groupBy("lang").agg(F.percentile_approx(fit, ODD_SHARE, QUANTILE_ACCURACY).alias("fit")).agg(F.min("fit")).first()[0]
    return FitLimit(usual, worst - FIT_MARGIN)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document.

    A third of the documents, by a checksum of their id, is held out: their
    labels are never learned from, so accuracy can be measured on them.
    """
    documents = corpus_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), predicted_language(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score", "found.languages")
