"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.arrow_text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked id with the smallest id that it reaches.

    ``links`` has two columns of ids; direction, repeats and loops do not matter.
    Returns ``id`` and ``component`` for ids that occur in a link. Each round takes
    the least label among an id's neighbours, then that label's own label, so long
    chains shorten quickly; it stops when no label changes. Only joins and minima
    over the links are used, and each round is written to the shared folder.
    """
    a, b = links.columns
    both = links.select(F.col(a).alias("id"), F.col(b).alias("other"))
    edges = stored(
        both.union(both.select("other", "id")).filter("id <> other").distinct(), "links"
    )
    labels = stored(
        edges.groupBy("id").agg(F.min("other").alias("least"))
        .select("id", F.least("id", "least").alias("component")),
        "labels",
    )
    while True:
        near = (
            edges.join(labels.toDF("other", "near"), "other").groupBy("id").agg(F.min("near").alias("near"))
        )
        lower = labels.join(near, "id").select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("via")
        )
        jump = labels.toDF("via", "jump")
        after = stored(
            lower.join(jump, "via").select("id", "before", F.least("via", "jump").alias("component")),
            "labels",
        )
        changed = not after.filter("component <> before").isEmpty()
        labels = after.select("id", "component")
        if not changed:
            return labels
