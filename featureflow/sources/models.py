"""Supplied linear models: one row per model with its weights array and intercept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def model_row(linear_models: DataFrame, name: str) -> DataFrame:
    """The one row of model ``name``: ``intercept, weights`` (model names are unique)."""
    return linear_models.where(F.col("model_name") == name).select("intercept", "weights")


def attach_model(df: DataFrame, linear_models: DataFrame, name: str,
                 prefix: str = "m_") -> DataFrame:
    """Add the model's ``weights`` and ``intercept`` as columns; null if there is no such model.

    Both are scalar subqueries: Spark reads them once and every task uses that one value in place,
    so an expression over the weights doesn't copy them into its rows. That fails if ``df`` comes from a Python
    function: the weights would then be in every row that waits for it.
    """
    model = model_row(linear_models, name)
    return df.select(
        "*",
        model.select("weights").scalar().alias(f"{prefix}weights"),
        model.select("intercept").scalar().alias(f"{prefix}intercept"),
    )
