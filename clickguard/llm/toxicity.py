"""Toxicity of whole texts, by averaged subword embeddings.

Insults are often misspelt to slip past word lists.  A misspelling keeps most of its
character n-grams, and so most of its learned vector.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.subword_classifier import SubwordClassifier, sample_per_class, train


def fit_toxicity_model(labels: DataFrame, texts: DataFrame, toxic: int = 2500, harmless: int = 7500) -> SubwordClassifier:
    """Learn from ``labels`` (``id, label`` with 1 for toxic) of ``texts`` (``id, text``), about so many of each class."""
    sample = sample_per_class(labels, texts, {1: toxic, 0: harmless})
    return train(sample["text"], sample["label"].astype(int), [0, 1], sample["weight"])


def score_toxicity(docs: DataFrame, model: SubwordClassifier, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher for likelier toxic) and ``predicted`` (1 from 0.5 up) to every row.

    Every text is read whole.  A null or empty text gets the score of a text without evidence.
    If the model had no labelled texts to learn from, score and prediction are null.
    """

    def score(texts: pd.Series) -> pd.Series:
        if not model.labels:
            return pd.Series(float("nan"), index=texts.index)
        return pd.Series(model.probabilities(texts.fillna(""))[:, 1], index=texts.index)

    kept = [docs[c] for c in docs.columns if c not in ("score", "predicted")]
    return docs.select(*kept, F.pandas_udf(score, "double")(F.col(text_column)).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
