"""Connected components of links, in a task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.llm.frames import saved


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric link matrix, the first row that each row is connected with."""
    roots = np.arange(len(linked))
    rows, columns = np.nonzero(linked)
    while True:
        new = roots.copy()
        np.minimum.at(new, rows, roots[columns])
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id is connected with: ``id, component``.

    ``links`` has two columns of ids.  Alternates the large-star and small-star
    steps (Kiveris et al., 2014), which turn each component into a star around
    its smallest id in few passes.  Ids that are a component's smallest, and
    ids without links, get no row.
    """
    a, b = links.columns
    star = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("component")).where("id > component").distinct()
    before = None
    while True:
        star = saved(star, "components")
        state = tuple(star.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first())
        if state == before:
            return star
        before = state
        # Large star: neighbours above a node move to the smallest around it.
        both = star.unionByName(star.select(F.col("component").alias("id"), F.col("id").alias("component")))
        smallest = both.groupBy("id").agg(F.least(F.min("component"), F.first("id")).alias("smallest"))
        large = both.join(smallest, "id").where("component > id").select(F.col("component").alias("id"), F.col("smallest").alias("component")).distinct()
        # Small star: a node and its neighbours below it move to the smallest of them.
        smallest = large.groupBy("id").agg(F.min("component").alias("smallest"))
        below = large.join(smallest, "id").where("component > smallest").select(F.col("component").alias("id"), F.col("smallest").alias("component"))
        star = below.unionByName(smallest.withColumnRenamed("smallest", "component")).distinct()
