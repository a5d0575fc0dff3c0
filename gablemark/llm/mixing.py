"""Sampling a corpus to target shares of its tokens, in several dimensions at once.

Documents are summed up to cells, one per combination of source, language, topic or whatever else
is to be balanced. Iterative proportional fitting (Deming and Stephan, 1940) then gives each value a
factor, so that the product of a cell's factors, as a probability, meets all targets together.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull

from gablemark.llm.raking import RakingSettings, Target, rake_in_memory, rake_table
from gablemark.llm.sampling import uniform
from gablemark.operators.joins import lookup
from gablemark.operators.lineage import observed, scratch_table

_EPSILON = 1e-9


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: ``cells`` with their ``n_tokens`` and ``probability``, plus the fit error.

    ``miss`` is the largest deviation of any value's expected share from its target. It is close to
    0 unless the corpus has too few tokens for a target or the targets conflict.
    """

    dimensions: Sequence[str]
    cells: DataFrame
    miss: float

    def sample(self, docs: DataFrame, seed: int = 42) -> DataFrame:
        """Return each row's ``doc_id``, dimensions, ``n_tokens``, ``probability`` and ``selected``.

        Null is treated as a regular dimension value. The probability is 0 for documents with a zero
        or null token count and for cells not seen during fitting. The random draw depends only on
        the id, so duplicate rows get the same draw, as do rows with a null id. Empty input gives
        empty output.
        """
        joined = self._with_probability(docs, *self.dimensions, "n_tokens")
        prob = zeroifnull(when(col("n_tokens") > 0, col("probability")))
        return joined.withColumns(
            {"probability": prob, "selected": _uniform_draw(seed) < prob}
        )

    def drawn(self, docs: DataFrame, seed: int = 42) -> DataFrame:
        """Return the documents that ``sample`` selects, with all of their columns.

        Assumes that every document has tokens. Selection needs only ``doc_id`` and the dimension
        columns, so rows are filtered map-side: the texts are not shuffled unless the cell table is
        too large to broadcast.
        """
        joined = self._with_probability(docs, struct("*").alias("row"))
        return joined.filter(_uniform_draw(seed) < col("probability")).select("row.*")

    def _with_probability(self, docs: DataFrame, *columns: Column | str) -> DataFrame:
        key = struct(*self.dimensions).alias("_cell")
        rows = docs.select("doc_id", *columns, key)
        cells = self.cells.select(key, "probability")
        return lookup(rows, cells, ["_cell"], spread_by="doc_id").drop("_cell")


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    settings: RakingSettings = RakingSettings(),
) -> Mixture:
    """Fit sampling probabilities that retain ``token_share`` of the total ``n_tokens``.

    ``targets`` maps each column to balance to an exponent or to explicit shares. An exponent of 1
    preserves the column's distribution and 0 makes it uniform. Values omitted from explicit shares
    split the remainder in their current proportions. Documents are never oversampled: a value with
    too few tokens is kept in full and the other values cover the shortfall. High-cardinality
    dimensions are supported, such as one source per host in a web crawl.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "give at least one target, and a token_share above 0 and up to 1"
        )
    for shares in (
        target.values() for target in targets.values() if isinstance(target, Mapping)
    ):
        if min(shares, default=0) < 0 or sum(shares) > 1 + _EPSILON:
            raise ValueError(
                "target shares must not be negative or add up to more than 1"
            )
    by_cell = docs.filter(col("n_tokens") > 0).groupBy(*targets)
    totals, metrics = observed(
        by_cell.agg(F.sum("n_tokens").alias("n_tokens")), n_cells=count("*")
    )
    cells = scratch_table(totals)
    rake = (
        rake_in_memory
        if metrics.get["n_cells"] <= settings.cells_in_memory
        else rake_table
    )
    return Mixture(list(targets), *rake(cells, targets, token_share, settings))


def _uniform_draw(seed: int) -> Column:
    return uniform(col("doc_id"), f"mixture:{seed}")
