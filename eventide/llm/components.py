"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import work_dir


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The root (smallest id) of each linked id, as rows (id, root); roots have no row.

    Each round links every id's larger neighbours to its smallest one and then its smaller
    neighbours too, until all links form stars. The number of rounds grows with the logarithm of
    the largest component. A round's links are written to the shared work folder, so a lost
    executor never costs more than one round.
    """
    high, low = F.greatest(a, b).alias("id"), F.least(a, b).alias("root")
    links = _written(links.where(F.col(a) != F.col(b)).select(high, low).distinct())
    while not _are_stars(links):
        both = links.union(links.select("root", "id")).toDF("id", "other")
        least = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("least"))
        large = both.join(least, "id").where("other > id").select(F.col("other").alias("id"), F.col("least").alias("root"))
        large = large.distinct()
        least = large.groupBy("id").agg(F.min("root").alias("least"))
        small = large.join(least, "id").where("root != least").select(F.col("root").alias("id"), "least")
        links = _written(small.union(least).distinct().toDF("id", "root"))
    return links


def _written(links: DataFrame) -> DataFrame:
    path = work_dir(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.parquet(path)


def _are_stars(links: DataFrame) -> bool:
    """Whether every id has one root only and no root is linked further."""
    ends = links.select("id", F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("root", F.lit(0), F.lit(1)))
    ends = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 0 and up + down > 1").count() == 0
