"""Carry a table's columns through an operator whatever they are called."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


class NumberedColumns:
    """A table whose columns have numbers for names while it is worked on.

    Names with dots, and names that clash with a result or differ from it only in case, then
    cannot be mistaken. Columns that Spark takes for a result are left out; ``restore`` gives the
    others their names back, followed by the results.
    """

    def __init__(self, docs: DataFrame, results: Sequence[str]):
        exact = docs.sparkSession.conf.get("spark.sql.caseSensitive") == "true"
        self._same = (lambda name: name) if exact else str.lower
        self.results = list(results)
        taken = {self._same(name) for name in results}
        kept = [at for at, name in enumerate(docs.columns) if self._same(name) not in taken]
        self.names = [docs.columns[at] for at in kept]
        self.frame = docs.toDF(*[f"c{at}" for at in range(len(docs.columns))]).select(*[f"c{at}" for at in kept])

    def __getitem__(self, name: str) -> str:
        """What the column is called for now."""
        return self.frame.columns[[self._same(n) for n in self.names].index(self._same(name))]

    def restore(self, result: DataFrame) -> DataFrame:
        return result.toDF(*self.names, *self.results)
