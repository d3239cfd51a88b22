"""Connected components of a graph given by its edges."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscan.sources import store


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each vertex reaches: ``id`` and ``component``.

    ``edges`` has two columns of vertex ids. Large-star and small-star steps take turns (Kiveris et al., 2014): both
    only hang neighbours on smaller ones, so the edges end up as one star for each component after few rounds. Every
    round is written to the shared folder, which also cuts the lineage. A vertex without other neighbours is left out.
    """
    spark = edges.sparkSession
    folder = store.new_run_dir(spark, "components")
    a, b = edges.columns
    current = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u <> v").distinct()
    current = store.save(current, f"{folder}/0")
    measure = (F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    before = current.agg(*measure).head()
    for step in count(1):
        both = current.unionAll(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = small.unionAll(least.select("u", F.col("m").alias("v"))).filter("u <> v").distinct()
        current = store.save(current, f"{folder}/{step}")
        now = current.agg(*measure).head()
        if now == before:
            break
        before = now
    least = current.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(least)
