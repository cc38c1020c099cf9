"""Digests of long sequences that are spread over many rows."""

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: SHA-256 of nothing.
EMPTY = hashlib.sha256().hexdigest()


def sequence_digests(rows: DataFrame, keys: list[str], order: str, pieces: dict[str, Column], separator: str = "",
                     firsts: dict[str, Column] | None = None, sums: dict[str, Column] | None = None) -> DataFrame:
    """One row per key: the SHA-256 of each of ``pieces`` joined in order, the number of rows, and values of long type.

    Columns are ``keys``, n_rows, the names of ``pieces``, of ``firsts`` (the value in the first row) and of
    ``sums``.  Keys are integers without nulls.  Rows stream through the digests one after the other, so
    a key of any size needs no more memory than its longest piece.
    """
    glue, firsts, sums = separator.encode(), firsts or {}, sums or {}
    texts, begins, totals = list(pieces), list(firsts), list(sums)
    columns = [*keys, "n_rows", *texts, *begins, *totals]

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, count, digests, first, total = None, 0, [], (), []
        row = lambda: (*now, count, *(d.hexdigest() for d in digests), *first, *total)
        for batch in batches:
            done = []
            tuples = lambda names: batch[names].itertuples(index=False, name=None) if names else [()] * len(batch)
            for key, parts, begin, more in zip(tuples(keys), tuples(texts), tuples(begins), tuples(totals)):
                if key != now:
                    if now is not None:
                        done.append(row())
                    now, count, digests, first, total = key, 0, [hashlib.sha256() for _ in texts], begin, [0] * len(totals)
                elif glue:
                    for digest in digests:
                        digest.update(glue)
                count += 1
                total = [t + m for t, m in zip(total, more)]
                for digest, part in zip(digests, parts):
                    digest.update(part.encode())
            yield pd.DataFrame(done, columns=columns)
        if now is not None:
            yield pd.DataFrame([row()], columns=columns)

    whole = lambda named: [c.cast("long").alias(name) for name, c in named.items()]
    ordered = (rows.select(*whole({k: F.col(k) for k in keys}), F.col(order).alias("place"), *[p.alias(name) for name, p in pieces.items()],
                           *whole(firsts), *whole(sums)).repartition(*keys).sortWithinPartitions(*keys, "place").drop("place"))
    types = {c: "string" if c in pieces else "long" for c in columns}
    return ordered.mapInPandas(digested, ", ".join(f"{c} {t}" for c, t in types.items()))
