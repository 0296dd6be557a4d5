"""Chained-regression (iterative) imputation of numeric columns.

Start from column means; then, round after round, regress each column on all
the others over the rows where it was observed and replace its missing values
with the prediction.  All columns of a round are updated together from the
previous round's values, so a round is one pass over the data.  Each regression needs only the Gram matrix of the other
columns, which every task adds up for its rows (d × d sums, d the number of
columns); the small ridge system is solved on the driver.  The fitted state is
the means and the coefficients of every (round, column), replayed on new rows.
A row's values depend on that state and the row alone, so each pass replays the
rounds before it instead of reading a table of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from staylens.session import written


@dataclass
class IterativeImputerModel:
    columns: list[str]
    means: dict[str, float]
    order: list[str]
    steps: list[dict[str, list[float]]] = field(default_factory=list)  # per round: column -> [b0, b...]

    def fill(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The columns' values, one column each, after all rounds, and which of them were missing."""
        given = [batch.column(c) for c in self.columns]
        missing = np.column_stack([c.is_null().to_numpy(zero_copy_only=False) for c in given])
        values = np.column_stack([c.fill_null(self.means[n]).to_numpy(zero_copy_only=False) for n, c in zip(self.columns, given, strict=True)])
        some = np.flatnonzero(missing.any(axis=1))
        part, gaps = values[some], missing[some]
        for step in self.steps:
            weights = np.array([np.insert(step[c][1:], i, 0.0) for i, c in enumerate(self.columns)])
            part = np.where(gaps, part @ weights.T + [step[c][0] for c in self.columns], part)
        values[some] = part
        return values, missing

    def transform(self, df: DataFrame) -> DataFrame:
        """Fills missing values of the columns; observed values never change."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                filled = dict(zip(self.columns, self.fill(batch)[0].T, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(filled[n]) if n in filled else batch.column(n) for n in batch.schema.names],
                                                 names=batch.schema.names)

        schema = StructType([StructField(f.name, DoubleType()) if f.name in self.columns else f for f in df.schema])
        return _as_doubles(df, self.columns).mapInArrow(run, schema)

    def grams(self, rows: DataFrame) -> np.ndarray:
        """For each column, the products of all columns and 1, summed over the rows where it was observed."""
        d = len(self.columns)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((d, d + 1, d + 1))
            for batch in batches:
                values, missing = self.fill(batch)
                x = np.column_stack([np.ones(len(values)), values])
                total += x.T @ x
                for i in range(d):
                    without = x[missing[:, i]]
                    total[i] -= without.T @ without
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "part"])

        sums = rows.mapInArrow(run, "at long, part double").groupBy("at").agg(F.sum("part").alias("total")).toPandas()  # d × (d + 1)² rows
        result = np.zeros(d * (d + 1) ** 2)
        result[sums["at"]] = sums["total"]
        return result.reshape(d, d + 1, d + 1)


def _as_doubles(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in columns})


def fit_iterative_imputer(df: DataFrame, columns: list[str], max_rounds: int = 10, tol: float = 1e-3,
                          alpha: float = 1e-3) -> IterativeImputerModel:
    """Fits means and per-round ridge coefficients on the given rows."""
    table = written(_as_doubles(df.select(*columns), columns))
    stats = table.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                      *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    means = {c: float(stats[f"m{i}"]) if stats[f"m{i}"] is not None else 0.0 for i, c in enumerate(columns)}
    missing = {c: int(stats[f"n{i}"]) for i, c in enumerate(columns)}
    order = sorted(columns, key=lambda c: (missing[c], columns.index(c)))
    model = IterativeImputerModel(columns, means, order)
    previous = None
    d = len(columns)
    for _ in range(max_rounds):
        full = model.grams(table)
        step: dict[str, list[float]] = {}
        for i, c in enumerate(columns):
            keep = [0] + [j + 1 for j in range(d) if j != i]
            gram = full[i][np.ix_(keep, keep)]
            rhs = full[i][keep, i + 1]
            ridge = alpha * np.eye(len(keep))
            ridge[0, 0] = 0.0  # no penalty on the intercept
            step[c] = [float(x) for x in np.linalg.lstsq(gram + ridge, rhs, rcond=None)[0]]
        model.steps.append(step)
        flat = np.concatenate([step[c] for c in columns])
        if previous is not None and np.max(np.abs(flat - previous)) < tol * max(1.0, np.max(np.abs(previous))):
            break
        previous = flat
    return model
