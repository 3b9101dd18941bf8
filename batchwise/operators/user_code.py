"""Running user code on Spark: predicates, appended fields, row expansion,
folds, and per-partition setup and teardown.

User code sees pandas batches through Arrow (never one row per call), and
folds are split into per-partition partial states and a merge, so no batch is
ever gathered into a single task.
"""

from __future__ import annotations

import functools
import gc
import pickle
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def releasing(func: Callable[..., pd.Series]) -> Callable[..., pd.Series]:
    """``func`` for batch after batch, of which only the last stays in memory.

    A Series whose ``.str`` or ``.dt`` was used refers to itself, so it stays until
    Python looks for such objects, which may be hundreds of batches later. The
    function gets Series of its own, which are young enough for a quick search.
    """

    @functools.wraps(func)
    def run(*columns):
        gc.collect(1)
        return func(*(column.copy(deep=False) for column in columns))

    return run


def filter_with(df: DataFrame, predicate: Callable[..., pd.Series], columns: Sequence[str]) -> DataFrame:
    """Keep rows for which ``predicate(*series)`` is true; null counts as false.

    ``predicate`` receives one pandas Series per selected column and returns a
    boolean Series.
    """
    udf = F.pandas_udf(releasing(predicate), T.BooleanType())
    return df.filter(F.coalesce(udf(*[F.col(c) for c in columns]), F.lit(False)))


def append_with(df: DataFrame, name: str, func: Callable[..., pd.Series], return_type, columns: Sequence[str]) -> DataFrame:
    """Append field ``name`` computed by ``func`` over the selected columns.

    The input fields stay unchanged and in place; an existing name is an
    error rather than an overwrite.
    """
    if name in df.columns:
        raise ValueError(f"column {name!r} already exists")
    udf = F.pandas_udf(releasing(func), return_type)
    return df.withColumn(name, udf(*[F.col(c) for c in columns]))


class Fold:
    """A user aggregate: ``init``, ``add`` each row, ``merge`` partials, ``complete``.

    ``add_rows`` receives a pandas DataFrame of rows of one scope; by default
    it calls ``add`` per row, and a fold may override it with a vectorised
    version. ``merge`` combines two partial states so the fold can run per
    partition before the shuffle.
    """

    def init(self):
        raise NotImplementedError

    def add(self, state, row):
        raise NotImplementedError

    def add_rows(self, state, rows: pd.DataFrame):
        for row in rows.itertuples(index=False):
            state = self.add(state, row)
        return state

    def merge(self, left, right):
        raise NotImplementedError

    def complete(self, state):
        return state


def fold_by(df: DataFrame, scope: Sequence[str], fold: Fold, inputs: Sequence[str], result: str, result_type) -> DataFrame:
    """Apply ``fold`` to the ``inputs`` of each ``scope`` group.

    Each partition folds its rows per scope into a partial state; the partials
    (one per scope and partition) are shuffled by scope and merged. Output:
    ``scope`` columns and ``result`` of type ``result_type``.
    """
    scope = list(scope)
    partial_schema = T.StructType(
        [df.schema[c] for c in scope] + [T.StructField("_state", T.BinaryType())]
    )

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for pdf in batches:
            for key, rows in pdf.groupby(scope, dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                state = states.get(key)
                states[key] = fold.add_rows(fold.init() if state is None else state, rows[list(inputs)])
        out = [(*key, pickle.dumps(state)) for key, state in states.items()]
        yield pd.DataFrame(out, columns=[*scope, "_state"])

    out_schema = T.StructType([df.schema[c] for c in scope] + [T.StructField(result, result_type)])

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        state = fold.init()
        for blob in pdf["_state"]:
            state = fold.merge(state, pickle.loads(blob))
        row = {c: pdf[c].iloc[0] for c in scope}
        row[result] = fold.complete(state)
        return pd.DataFrame([row], columns=[*scope, result])

    stage = df.select(*scope, *[c for c in inputs if c not in scope]).mapInPandas(partials, partial_schema)
    return stage.groupBy(*scope).applyInPandas(finish, out_schema)


def map_partitions_with(
    df: DataFrame,
    setup: Callable[[], object],
    process: Callable[[object, pd.DataFrame], pd.DataFrame],
    teardown: Callable[[object], None],
    schema,
) -> DataFrame:
    """Run ``process`` over each partition between one ``setup`` and one ``teardown``.

    ``setup`` runs before the partition's first batch, ``teardown`` after its
    last, also when processing fails. A retried task runs both again.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for pdf in batches:
                yield process(resource, pdf)
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema)
