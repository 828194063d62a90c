"""Token counts of whole texts under a sentencepiece model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.piece_merges import WordMemo, chunks, vocabulary


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per text its UTF-8 bytes, its tokens and whether these exceed ``limit``.

    Words of many texts are held as one ragged array; every word merges its best-ranked
    pair at the same time until none is left, and the symbols that survive are counted.
    Tokens are those of the text alone: no begin or end id, no cut, and names of special
    tokens inside a text are plain text.  A null text counts as empty, with no tokens;
    repeated rows each give a row; other columns are ignored.
    """

    def count(batches):
        memo = WordMemo(vocabulary(model_file), lambda ids, starts: np.diff(starts).tolist())
        for batch in batches:
            counts = []
            for texts in chunks(batch["text"]):
                words = [memo.vocabulary.words(t) for t in texts]
                size_of = memo.of(words).__getitem__
                counts += [sum(map(size_of, w)) for w in words]
            yield batch[["id", "n_bytes"]].assign(n_tokens=np.array(counts, np.int64))

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(count, f"id {kind}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
