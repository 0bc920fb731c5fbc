"""Ordered per-key folds over a DataFrame, streamed through ``mapInPandas``.

Some replays are inherently sequential per key (a cache key's string value
and expiry, a document under its change stream).  Rather than materialising
every key's rows as one pandas frame (``applyInPandas``), the rows are
hash-partitioned by key and sorted within partitions, and a :class:`Folder`
consumes them chunk by chunk: its memory is its state, not the key's history,
and many small keys cost no per-group round trip between the JVM and Python.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.frames import flat_fields, typed_frame


class Folder:
    """A per-key state machine.  Subclasses override the three hooks.

    ``start`` begins a key, ``feed`` consumes the key's next rows in order (a
    dict of column name to list of values) and ``end`` closes the key; each
    returns output rows as a list of tuples in the output schema's column
    order.
    """

    def start(self, key: tuple) -> list[tuple]:
        return []

    def feed(self, rows: dict) -> list[tuple]:
        return []

    def end(self) -> list[tuple]:
        return []


def fold_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], make_folder,
                schema: str, partitions: int | None = None) -> DataFrame:
    """Run a fresh ``make_folder()`` over every partition's keys in ``order``."""
    keys = list(keys)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Dealt by a hash of the keys, not by the keys: after a join on the same keys Spark
    # would leave this exchange out, and adaptive execution may split the join's large
    # partitions in the middle of a key.
    prepared = df.repartition(n, F.xxhash64(*keys)).sortWithinPartitions(*keys, *order)
    names = [name for name, _ in flat_fields(schema)]

    def frame(out: list[tuple]) -> pd.DataFrame:
        return typed_frame({n_: [r[i] for r in out] for i, n_ in enumerate(names)}, schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        folder = make_folder()
        current = None
        for pdf in batches:
            out: list[tuple] = []
            columns = {c: pdf[c].tolist() for c in pdf.columns}
            key_rows = list(zip(*[columns[k] for k in keys]))
            size = len(key_rows)
            begin = 0
            while begin < size:
                key = key_rows[begin]
                stop = begin + 1
                while stop < size and key_rows[stop] == key:
                    stop += 1
                if key != current:
                    if current is not None:
                        out += folder.end()
                    out += folder.start(key)
                    current = key
                out += folder.feed({c: v[begin:stop] for c, v in columns.items()})
                begin = stop
            if out:
                yield frame(out)
        if current is not None:
            out = folder.end()
            if out:
                yield frame(out)

    return prepared.mapInPandas(run, schema)
