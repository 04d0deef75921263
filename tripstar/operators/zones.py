"""The zone dimension: validate the raw zone list, reduce it to one row per id, join it.

Raw zone ids are text: padded, repeated with conflicting names, or unusable.  A row passes
when its trimmed id is a whole number ('7.0' counts as 7) and its three trimmed names are
present and not empty.  The lookup keeps, per id, the smallest (Borough, Zone, service_zone)
in code-point order, so a join never multiplies trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.text import WHOLE_TEXT, whole_text_to_long
from tripstar.operators.bounded import bounded_broadcast
from tripstar.operators.validate import join_codes

NAME_COLUMNS = ("Borough", "Zone", "service_zone")


def _blank(c: Column) -> Column:
    t = F.trim(c)
    return t.isNull() | (t == "")


def zone_row_errors() -> Column:
    loc = F.trim(F.col("LocationID"))
    loc_code = F.when(_blank(F.col("LocationID")), F.lit("LocationID:null")).when(
        ~loc.rlike(WHOLE_TEXT), F.lit("LocationID:type")
    )
    return join_codes([loc_code] + [F.when(_blank(F.col(n)), F.lit(f"{n}:null")) for n in NAME_COLUMNS])


def validate_zone_rows(zones: DataFrame) -> DataFrame:
    """Raw zone rows unchanged plus ``errors``."""
    return zones.select("LocationID", *NAME_COLUMNS, zone_row_errors().alias("errors"))


def zone_dimension_rows(zones: DataFrame) -> DataFrame:
    """Passing zone rows, typed and trimmed; repeats and conflicting repeats are kept."""
    return zones.filter(zone_row_errors().isNull()).select(
        whole_text_to_long("LocationID").alias("LocationID"),
        *[F.trim(F.col(n)).alias(n) for n in NAME_COLUMNS],
    )


def zone_lookup(zone_dim: DataFrame) -> DataFrame:
    """One row per LocationID: the smallest (Borough, Zone, service_zone) of that id."""
    best = F.min(F.struct(*[F.col(n) for n in NAME_COLUMNS])).alias("z")
    return zone_dim.groupBy("LocationID").agg(best).select("LocationID", *[F.col(f"z.{n}").alias(n) for n in NAME_COLUMNS])


def attach_zone(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    prefix: str,
    names: tuple[str, ...] = NAME_COLUMNS,
    out_names: dict[str, str] | None = None,
) -> DataFrame:
    """Left-join the lookup on ``key``; adds ``{prefix}{name}`` columns, null for unknown ids.

    The lookup is broadcast after a size check, so a hot pickup zone never skews a shuffle.
    """
    out_names = out_names or {"Borough": "borough", "Zone": "zone", "service_zone": "service_zone"}
    side = lookup.select(
        F.col("LocationID").alias("__zone_key"),
        *[F.col(n).alias(f"{prefix}{out_names[n]}") for n in names],
    )
    side = bounded_broadcast(side)
    return df.join(side, F.col(key).cast("bigint") == F.col("__zone_key"), "left").drop("__zone_key")
