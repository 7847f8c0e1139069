"""Point sets: measured coordinate vectors grouped into named sets of fixed width."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Width of each point set.
SET_WIDTHS = {"planar": 2, "spectral": 8, "wide": 32}


def valid_points(point_sets: DataFrame, widths: dict[str, int] | None = None) -> DataFrame:
    """Points whose list is non-null, of its set's width and free of null and NaN elements.

    Each point_id gives one row: ``point_id, set_name, features``.
    """
    widths = widths or SET_WIDTHS
    width_map = F.create_map(*[x for k, v in widths.items() for x in (F.lit(k), F.lit(v))])
    feats = F.col("features")
    ok = (
        feats.isNotNull()
        & (F.size(feats) == F.element_at(width_map, F.col("set_name")))
        & F.forall(feats, lambda x: x.isNotNull() & ~F.isnan(x))
    )
    return (
        point_sets.select("point_id", "set_name", "features")
        .where(ok)
        .distinct()
    )
