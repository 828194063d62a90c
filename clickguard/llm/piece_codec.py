"""Encoding of whole texts into sentencepiece ids, and back."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.piece_merges import WordMemo, chunks, vocabulary


def encode_texts(docs: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of each whole text with the model's end id last.

    All other columns stay.  A null or empty text gives the end id alone.
    """

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocab = vocabulary(model_file)

        def describe(ids, starts):
            raw, starts = ids.astype(np.int32).tobytes(), (4 * starts).tolist()
            return [raw[a:b] for a, b in zip(starts[:-1], starts[1:])]

        memo, end = WordMemo(vocab, describe), np.int32(vocab.end_id).tobytes()
        for texts in batches:
            out = []
            for chunk in chunks(texts.fillna("")):
                words = [vocab.words(t) for t in chunk]
                known = memo.of(words)
                out += [np.frombuffer(b"".join([*[known[w] for w in ws], end]), np.int32) for ws in words]
            yield pd.Series(out, index=texts.index)

    return docs.withColumn("ids", F.pandas_udf(encode, "array<int>")(F.col(text_column)))


def decode_ids(docs: DataFrame, model_file: str, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each sequence of ids; a null sequence gives an empty text."""

    def decode(sequences: pd.Series) -> pd.Series:
        vocab = vocabulary(model_file)
        return sequences.map(lambda ids: "" if ids is None else vocab.decode(ids))

    return docs.withColumn("decoded", F.pandas_udf(decode, "string")(F.col(ids_column)))


def round_trip_digests(docs: DataFrame, model_file: str, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Per text the number of its ids, and digests of the ids and of the text decoded from them.

    Gives what ``encode_texts`` and ``decode_ids`` give, without moving the ids out of the
    Python workers.  The ids are digested as decimal numbers with single spaces between.
    """

    def digest(batches):
        vocab = vocabulary(model_file)

        decimal = [b"%d" % i for i in range(vocab.size)]

        def describe(ids, starts):
            ids, starts = ids.tolist(), starts.tolist()
            numbers, pieces = [decimal[i] for i in ids], [vocab.bytes_of[i] for i in ids]
            return [(b" ".join(numbers[a:b]), b"".join(pieces[a:b]), b - a) for a, b in zip(starts[:-1], starts[1:])]

        memo, end = WordMemo(vocab, describe), decimal[vocab.end_id]
        for batch in batches:
            rows = []
            for texts in chunks(batch["text"]):
                words = [vocab.words(t) for t in texts]
                known = memo.of(words)
                for ws in words:
                    parts = [known[w] for w in ws]
                    ids = b" ".join([*[p[0] for p in parts], end])
                    decoded = b"".join([p[1] for p in parts]).removeprefix(b" ").decode("utf-8", "replace")
                    rows.append((1 + sum([p[2] for p in parts]), hashlib.sha256(ids).hexdigest(),
                                 hashlib.sha256(decoded.encode()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"], index=batch.index)
            yield pd.concat([batch[["id"]], out], axis=1)

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(digest, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string") \
        .withColumnRenamed("id", id_column)
