"""Remove lines that many documents share: menus, licence notes, signatures.

A line's key is the line without white space at its ends and with A-Z lower-cased.
Every document sends the digest of each of its distinct keys once; a count per
digest finds the keys that ``min_documents`` documents or more have.  Those keys go
back to the texts that hold them, and each text is put together again from its
other lines, in their order.

What is sent around is digests, combined before the shuffle, so a line found in a
third of all documents costs one counter per task.  The decision for a document
depends only on its text, so exact copies are decided once and the join back is on
the text's digest.

Null texts count as empty ones and as one empty line; blank lines are kept, unless
``min_chars`` is 0.  Rows that repeat a document id are documents of their own.
Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT = "text string, n_lines long, n_dropped long"


def _line_keys(text: str, min_chars: int) -> list[bytes | None]:
    """The digest of each line's key, or None where the key is shorter than ``min_chars``."""
    keys = (line.strip().lower() for line in text.encode().split(b"\n"))
    return [xxhash.xxh3_128_digest(k) if len(k) >= min_chars and (min_chars < 2 or len(k.decode()) >= min_chars)
            else None for k in keys]


def _text_digest(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def shared_lines(docs: DataFrame, text: str = "text", min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """(text_digest, line_keys): for each text with lines to drop, the digests of their keys."""
    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [list(set(_line_keys(t, min_chars)) - {None}) for t in batch["text"]]
            yield pd.DataFrame({"text_digest": batch["text_digest"], "line_key": keys}).explode("line_key").dropna()

    lines = (docs.select(_text_digest(F.col(text)).alias("text_digest"), F.coalesce(text, F.lit("")).alias("text"))
             .mapInPandas(explode, "text_digest binary, line_key binary"))
    frequent = lines.groupBy("line_key").count().where(F.col("count") >= min_documents).select("line_key")
    return (lines.join(frequent, "line_key", "left_semi")
            .groupBy("text_digest").agg(F.collect_set("line_key").alias("line_keys")))


def drop_shared_lines(docs: DataFrame, text: str = "text", min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` with shared lines gone from ``text``, plus ``n_lines`` (before) and ``n_dropped``."""
    @F.pandas_udf(RESULT)
    def reassemble(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for value, keys in zip(texts, dropped):
            lines = value.split("\n")
            if keys is None:
                rows.append((value, len(lines), 0))
                continue
            gone = set(keys)
            kept = [line for line, key in zip(lines, _line_keys(value, min_chars)) if key not in gone]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    shared = shared_lines(docs, text, min_documents, min_chars)
    others = [F.col(f"d.`{c}`") for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    return (docs.withColumn("text_digest", _text_digest(F.col(text))).alias("d")
            .join(shared.alias("s"), F.col("d.text_digest") == F.col("s.text_digest"), "left")
            .select(*others, reassemble(F.coalesce(F.col(f"d.`{text}`"), F.lit("")), "s.line_keys").alias("_result"))
            .select(*[F.col(f"`{c}`") for c in docs.columns if c not in (text, "n_lines", "n_dropped")],
                    F.col("_result.text").alias(text), "_result.n_lines", "_result.n_dropped"))
