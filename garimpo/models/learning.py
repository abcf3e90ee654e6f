"""Shared model utilities: text features, the train/test split and metrics reporting."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    col,
    concat,
    concat_ws,
    get,
    isnotnull,
    lit,
    pmod,
    transform,
    xxhash64,
)

from garimpo.functions.expressions import let
from garimpo.functions.text import fold_accents, fold_text, words

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Predictions:
    """A model's predictions (`rows`) and its evaluation metrics on held-out data (`quality`)."""

    rows: DataFrame
    quality: Mapping[str, float | None]


def report_metrics(
    model: str, df: DataFrame, metrics: Mapping[str, float | None]
) -> Predictions:
    """Log the evaluation metrics and return them with the predictions."""
    log.info(
        "%s: %s", model, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    return Predictions(df, metrics)


def held_out(key: str) -> Column:
    """Flag about 20% of the labelled rows as held out, based only on a hash of `key`."""
    return isnotnull("label") & (pmod(xxhash64(key), lit(5)) == 0)


def training_rows(df: DataFrame) -> DataFrame:
    """Return the labelled rows that are not held out."""
    return df.filter(isnotnull("label") & ~col("held_out"))


def tokenize(text: Column | str) -> Column:
    """Split text into accent-folded, lowercase words, dropping numbers and alphanumeric codes."""
    return words(fold_accents(text), digits=False)


def stop_words() -> list[str]:
    """Return Spark's Portuguese stop words, normalized to match `tokenize`."""
    return sorted(
        {
            fold_text(word)
            for word in StopWordsRemover.loadDefaultStopWords("portuguese")
        }
    )


def posting_terms() -> Column:
    """Return the description's unigrams plus the title's `title:`-prefixed unigrams and bigrams."""

    def build_title_terms(title: Column) -> Column:
        unigrams = transform(title, lambda word: concat(lit("title:"), word))
        bigrams = transform(
            unigrams, lambda term, i: concat_ws(" ", term, get(title, i + 1))
        )
        return concat(unigrams, bigrams)

    return array_union(
        let(tokenize("nome_vaga"), build_title_terms), tokenize("descricao_vaga")
    )
