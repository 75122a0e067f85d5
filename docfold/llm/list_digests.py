"""SHA-256 digests of long sorted lists, one list per key, without holding a list in memory.

Rows are sorted over the whole cluster first; each task joins neighbouring values of a key
to blocks of text.  Then one task per key reads its blocks in order through the
hash.  A key with a third of all rows thus reaches that task as a few long blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_VALUES = 500


def list_digests(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, digest): the lowercase hex SHA-256 of each key's values, ascending, in decimal and joined by commas.

    Keys and values are integers that are never null.
    """
    columns = [*keys, "first", "block"]

    def join_values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = []
            for key, group in groupby(batch.itertuples(index=False, name=None), key=lambda row: row[:-1]):
                values = [row[-1] for row in group]
                for at in range(0, len(values), BLOCK_VALUES):
                    part = values[at:at + BLOCK_VALUES]
                    blocks.append((*key, part[0], ",".join(map(str, part))))
            yield pd.DataFrame(blocks, columns=columns)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for *key, _, block in batch.itertuples(index=False, name=None):
                if key == current:
                    state.update(b",")
                else:
                    if current:
                        done.append((*current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                state.update(block.encode())
            yield pd.DataFrame(done, columns=[*keys, "digest"])
        if current:
            yield pd.DataFrame([(*current, state.hexdigest())], columns=[*keys, "digest"])

    typed = [f"{k} long" for k in keys]
    blocks = (rows.select(*[F.col(c).cast("long").alias(c) for c in (*keys, value)]).repartitionByRange(*keys, value)
              .sortWithinPartitions(*keys, value).mapInPandas(join_values, ", ".join([*typed, "first long, block string"])))
    return (blocks.repartition(*keys).sortWithinPartitions(*keys, "first")
            .mapInPandas(digest, ", ".join([*typed, "digest string"])))
