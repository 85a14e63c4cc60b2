"""Sample a data mixture with target token shares by source, language, topic or any other columns.

Spark counts the tokens in each cell (a combination of those columns' values). Iterative proportional
fitting, or raking, scales that table to the target marginals while staying as close to the corpus as
the targets allow. A cell's sampling rate is its fitted token count divided by its actual count.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import add
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.names import rename_reserved_columns
from edgeloom.llm.columns import column, let, sanitise_text, uniform_draw

# Cap scaling factors to prevent overflow. A factor this large means a target is infeasible.
_MAX_SCALING_FACTOR = 1e100


@dataclass(frozen=True)
class MarginalTarget:
    """The target share of sampled tokens for each value of a column.

    Values missing from ``shares``, including null, split the remainder in proportion to their token
    counts raised to ``exponent``: 1 preserves their proportions and 0 makes them uniform. A value
    with too few tokens for its share is used in full, and the shortfall is spread over the others.
    """

    column: str
    shares: Mapping[Any, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError(
                f"the shares of {self.column} must be at least 0 and at most 1 in all"
            )

    def targets(
        self, values: Sequence[Any], available: np.ndarray, budget: float
    ) -> np.ndarray:
        """Return the target token count for each value, capped at its available tokens."""
        explicit_shares = np.array([self.shares.get(value, 0.0) for value in values])
        other_weights = np.where(
            [value in self.shares for value in values], 0, available**self.exponent
        )
        weights = explicit_shares + max(
            1 - explicit_shares.sum(), 0
        ) * other_weights / (other_weights.sum() or 1)
        exhausted = np.zeros(len(values), bool)
        while True:
            scale = (budget - available[exhausted].sum()) / (
                weights[~exhausted].sum() or 1
            )
            targets = np.where(exhausted, available, weights * scale)
            if (targets <= available).all():
                return targets
            exhausted |= targets > available


@dataclass(frozen=True)
class MixtureSampler:
    """Samples ``budget`` times the corpus's tokens, using each document at most ``max_epochs`` times.

    Rates are fitted on the table of cells, which is limited to ``max_cells`` rows. Warns if any
    marginal target is missed by more than ``tolerance``, as a fraction of the budget.
    """

    margins: Sequence[MarginalTarget]
    budget: float = 0.5
    max_epochs: int = 1
    seed: int = 0
    tolerance: float = 1e-4
    max_sweeps: int = 2000
    max_cells: int = 200_000
    id_column: str = "doc_id"
    tokens_column: str = "n_tokens"

    def decide(self, documents: DataFrame) -> DataFrame:
        """Add each row's calibrated sampling ``rate`` and its number of sampled ``copies``.

        The random value depends only on the id and the seed, so rows with the same id, or with null
        ids, get the same value. Null or negative token counts are treated as 0, and a cell with no
        tokens has rate 0. Input columns that collide with the new ones are renamed to ``<name>_<i>``.
        """
        names = rename_reserved_columns(documents, "rate", "copies").columns
        return (
            self._decide(documents)
            .select("row.*", "rate", "copies")
            .toDF(*names, "rate", "copies")
        )

    def draw(self, documents: DataFrame) -> DataFrame:
        """Return the sampled mixture, with one unchanged input row per sampled copy."""
        repeated = self._decide(documents).selectExpr(
            "row", "explode(array_repeat(0, copies))"
        )
        return repeated.select("row.*")

    def _decide(self, documents: DataFrame) -> DataFrame:
        cell = F.struct(
            *(column(m.column).alias(f"by_{i}") for i, m in enumerate(self.margins))
        )
        random_value = uniform_draw(F.lit(self.seed), column(self.id_column))
        rows = documents.select(
            F.struct("*").alias("row"),
            cell.alias("cell"),
            F.greatest(column(self.tokens_column), F.lit(0)).alias("tokens"),
            random_value.alias("luck"),
        )
        with_rates = rows.join(F.broadcast(self._rates(rows)), "cell")
        return with_rates.selectExpr("row", "rate", "int(floor(rate + luck)) AS copies")

    def _rates(self, df: DataFrame) -> DataFrame:
        cell_totals = df.groupBy("cell").agg(
            F.sum("tokens").cast("double").alias("rate")
        )
        table = cell_totals.orderBy("cell").limit(self.max_cells + 1).toArrow()
        if len(table) > self.max_cells:
            raise ValueError(
                f"the margins have more than {self.max_cells} combinations of values"
            )
        tokens = table["rate"].to_numpy()
        rates = np.zeros(len(table))
        if tokens.any():
            non_empty = tokens > 0
            rates[non_empty] = self._rake(
                table["cell"].combine_chunks().filter(non_empty), tokens[non_empty]
            )
        rate_table = pa.table({"cell": table["cell"], "rate": rates})
        return df.sparkSession.createDataFrame(rate_table, cell_totals.schema)

    def _rake(self, cells: pa.StructArray, tokens: np.ndarray) -> np.ndarray:
        """Fit sampling rates by scaling the cells to each marginal in turn, capped at ``max_epochs``."""
        budget = self.budget * tokens.sum()
        constraints = []
        for margin, values in zip(self.margins, cells.flatten()):
            encoded = values.dictionary_encode(null_encoding="encode")
            codes = encoded.indices.to_numpy()
            available = np.bincount(codes, tokens) * self.max_epochs
            constraints.append(
                (
                    codes,
                    margin.targets(encoded.dictionary.to_pylist(), available, budget),
                )
            )
        factors = np.full(len(tokens), float(self.budget))

        def compute_marginal(codes: np.ndarray) -> np.ndarray:
            return np.bincount(codes, tokens * factors.clip(max=self.max_epochs))

        for _ in range(self.max_sweeps):
            for codes, targets in constraints:
                correction = targets / compute_marginal(codes).clip(
                    min=1 / _MAX_SCALING_FACTOR
                )
                factors = (factors * correction[codes]).clip(max=_MAX_SCALING_FACTOR)
            max_error = max(
                np.abs(compute_marginal(codes) - targets).max()
                for codes, targets in constraints
            )
            if max_error <= self.tolerance * budget:
                break
        else:
            warnings.warn(
                f"a margin is missed by {max_error / budget:.2%} of the budget",
                stacklevel=2,
            )
        return factors.clip(max=self.max_epochs)


def word_count(text: Column | str) -> Column:
    """Count words as a proxy for tokens in a corpus that isn't tokenized yet."""
    return F.regexp_count(sanitise_text(text), F.lit(r"\S+")).cast("bigint")


def topic_by_keywords(
    text: Column | str, keywords: Mapping[str, Sequence[str]], default: str = "general"
) -> Column:
    """Return the topic with the most lowercase keywords found in the text; ties go to the first."""

    def select_topic(lower_text: Column) -> Column:
        candidates = [
            F.struct(
                reduce(
                    add, (lower_text.contains(w).cast("int") for w in words), F.lit(0)
                ).alias("hits"),
                F.lit(-index).alias("precedence"),
                F.lit(topic).alias("topic"),
            )
            for index, (topic, words) in enumerate({default: (), **keywords}.items())
        ]
        return F.array_max(F.array(*candidates))["topic"]

    return let(F.lower(sanitise_text(text)), select_topic)
