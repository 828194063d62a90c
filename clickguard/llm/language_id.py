"""Language of whole texts, by averaged subword embeddings with calibrated rejection."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.subword_classifier import SubwordClassifier, sample_per_class, train

UNDETERMINED = "und"


def fit_language_model(rows: DataFrame, per_language: int = 1500, most_languages: int = 1000) -> SubwordClassifier:
    """Learn the languages of ``rows`` (``id, text, label``) from about ``per_language`` texts each.

    Every label is learned; over ``most_languages`` of them are an error.
    """
    sample = sample_per_class(rows.select("id", "label"), rows.select("id", "text"), per_language, most_classes=most_languages)
    languages = sorted(sample["label"].unique())
    return train(sample["text"], sample["label"].map(languages.index), languages, sample["weight"], epochs=3)


def identify_languages(docs: DataFrame, model: SubwordClassifier, min_confidence: float = 0.4,
                       text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row; other columns stay.

    The score is the predicted language's probability, with a temperature that a held-back
    part of the sample set.  A text is rejected if that is under ``min_confidence``.  A null
    text or one without letters is ``und`` with score 0, and rejected; so is every text if the
    model had no labelled texts to learn from.
    """

    def identify(texts: pd.Series) -> pd.DataFrame:
        known = texts.map(lambda t: t is not None and any(map(str.isalpha, t))).to_numpy(bool)
        out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=texts.index)
        if model.labels and known.any():
            chances = model.probabilities(texts[known])
            out.loc[known, "lang_pred"] = [model.labels[i] for i in chances.argmax(axis=1)]
            out.loc[known, "score"] = chances.max(axis=1)
        return out

    found = F.pandas_udf(identify, "lang_pred string, score double")(F.col(text_column))
    return docs.withColumn("_found", found).select(
        *[docs[c] for c in docs.columns if c not in ("lang_pred", "score", "rejected")], "_found.*") \
        .withColumn("rejected", F.col("score") < min_confidence)
