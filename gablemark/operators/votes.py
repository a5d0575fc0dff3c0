"""Majority voting and label propagation for imputing missing labels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from gablemark.operators.joins import lookup
from gablemark.operators.lineage import observed, scratch_table
from gablemark.operators.unions import union_all


def majority_vote(label_col: str, votes_col: str) -> Column:
    """Aggregate per-label counts to the non-null label with most votes, the smallest if tied."""
    sort_key = when(col(label_col).isNotNull(), struct(-col(votes_col), label_col))
    return F.min(sort_key)[label_col]


@dataclass(frozen=True)
class LabelPropagationResult:
    """The labels assigned by ``propagate_labels``, with counts of resolved and unresolved rows.

    ``winners`` maps each key to a DataFrame of the key values that resolved at least one row, with
    their ``vote``. Only groups with an unlabelled row are included, so these DataFrames stay much
    smaller than the input.
    """

    winners: Mapping[str, DataFrame]
    n_settled: int
    n_unsettled: int

    def attach(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Add ``vote``: the ``round``, ``key`` and ``label`` of each row's earliest match."""
        joined = df
        vote_cols = [f"_vote_by_{key}" for key in self.winners]
        for vote_col, (key, winners) in zip(
            vote_cols, self.winners.items(), strict=True
        ):
            joined = lookup(
                joined, winners.withColumnRenamed("vote", vote_col), [key], spread_by
            )
        return joined.select(*df.columns, array_min(array(*vote_cols)).alias("vote"))


def propagate_labels(
    df: DataFrame, keys: Sequence[str], label_col: str, max_rounds: int | None = None
) -> LabelPropagationResult:
    """Impute null values of ``label_col`` by majority vote among rows that share a key value.

    Keys are used round-robin, one per round. In each round, an unlabelled row takes the majority
    label of the rows with the same value of that key, and then votes in later rounds. Null keys
    never match. Without ``max_rounds``, this runs until convergence.

    Unlabelled rows that match on all keys get the same result, so the input is pre-aggregated to
    counts. A group with any vote is fully resolved, so each key only needs the votes added since
    its previous round, and the rounds keep shrinking.
    """
    has_label = col(label_col).isNotNull()
    counts = scratch_table(df.groupBy(*keys, label_col).agg(count("*").alias("n")))
    labelled_by_round = [counts.filter(has_label)]
    winners = {}
    n_settled = idle_rounds = 0
    for round_no, key in enumerate(islice(cycle(keys), max_rounds), start=1):
        recently_labelled = union_all(labelled_by_round[-len(keys) :])
        counts, observation = observed(
            _assign_majority_labels(
                counts.filter(~has_label), recently_labelled, keys, key, label_col
            ),
            settled=F.sum(when(has_label, col("n"))),
            unsettled=F.sum(when(~has_label, col("n"))),
        )
        counts = scratch_table(counts)
        labelled_by_round.append(counts.filter(has_label))
        vote = struct(
            lit(round_no).alias("round"),
            lit(key).alias("key"),
            col(label_col).alias("label"),
        )
        winners.setdefault(key, []).append(
            labelled_by_round[-1].select(key, vote.alias("vote"))
        )

        n_newly_settled = observation.get["settled"] or 0
        n_unsettled = observation.get["unsettled"] or 0
        n_settled += n_newly_settled
        idle_rounds = 0 if n_newly_settled else idle_rounds + 1
        if idle_rounds == len(keys) or not n_unsettled:
            break
    distinct_winners = {key: union_all(dfs).distinct() for key, dfs in winners.items()}
    return LabelPropagationResult(distinct_winners, n_settled, n_unsettled)


def _assign_majority_labels(
    unlabelled: DataFrame,
    labelled: DataFrame,
    keys: Sequence[str],
    key: str,
    label_col: str,
) -> DataFrame:
    """Give each unlabelled row the majority label of its ``key`` group, or null if it has none."""
    vote_counts = (
        labelled.dropna(subset=key)
        .groupBy(key, label_col)
        .agg(F.sum("n").alias("votes"))
    )
    majority_labels = vote_counts.groupBy(key).agg(
        majority_vote(label_col, "votes").alias(label_col)
    )
    unlabelled = unlabelled.select(*keys, "n", xxhash64(*keys).alias("_cell"))
    return lookup(unlabelled, majority_labels, [key], spread_by="_cell").drop("_cell")
