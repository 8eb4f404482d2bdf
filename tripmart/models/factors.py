"""A multiplicative model over categorical features of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.lookup import lookup
from tripmart.runtime import materialize


@dataclass(frozen=True)
class Term:
    """A model term with one factor per distinct value of ``keys``.

    ``prior`` is a pseudo-count, in the units of ``observed``, that shrinks each factor towards 1.
    It keeps predictions for rare values close to those of the preceding terms.
    """

    keys: tuple[str, ...]
    prior: float


@dataclass(frozen=True)
class FactorModel:
    """Predicts a rate as the overall rate times one factor from each term."""

    overall: float | None
    factors: tuple[tuple[Term, DataFrame], ...]

    @classmethod
    def fit(cls, train_df: DataFrame, terms: Sequence[Term]) -> FactorModel:
        """Fit the terms sequentially, each to the residuals of the preceding terms.

        ``train_df`` holds the features, an ``observed`` total and its ``exposure``. Each factor is
        ``(observed + prior) / (expected + prior)``, the posterior mean of a Poisson rate under a
        gamma prior. Fitting runs one aggregation of ``train_df`` per term.
        """
        train_df = materialize(train_df, "cells")
        overall = train_df.agg(
            F.try_divide(F.sum("observed"), F.sum("exposure"))
        ).first()[0]
        if overall is None:
            return cls(None, ())

        factors = []
        train_df = train_df.withColumn("expected", F.col("exposure") * overall)
        for term in terms:
            if factors:
                train_df = _apply_factors(train_df, "expected", *factors[-1])
            ratio = (F.sum("observed") + term.prior) / (F.sum("expected") + term.prior)
            factors_df = train_df.groupBy(*term.keys).agg(ratio.alias("_factor"))
            factors.append((term, materialize(factors_df, "factors")))
        return cls(overall, tuple(factors))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted rate to ``df`` as ``output_col``.

        Unseen values get a factor of 1. The rate is null only if there was no usable training data.
        """
        df = df.withColumn(output_col, F.lit(self.overall).cast("double"))
        for term, factors_df in self.factors:
            df = _apply_factors(df, output_col, term, factors_df)
        return df


def _apply_factors(
    df: DataFrame, col_name: str, term: Term, factors_df: DataFrame
) -> DataFrame:
    scaled = F.col(col_name) * F.coalesce("_factor", F.lit(1.0))
    return (
        lookup(df, factors_df, term.keys, costly=True)
        .withColumn(col_name, scaled)
        .drop("_factor")
    )
