"""Connected components of series codes linked through shared labels.

Min-label propagation on the bipartite code-label graph, written as DataFrame
joins and aggregates: each round, every label takes the smallest component id
of its codes and every code the smallest id of its labels; a pointer-jumping
step (a code adopts the id of its id's code) shortens long chains. Each round's
result is checkpointed to the session's checkpoint folder, cutting lineage so
an executor loss recomputes one round, not all of them. Rounds continue until
no id changes; there is no round cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.session import checkpoint_dir


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Component of every node: the smallest node id of its group, and the group size.

    ``nodes``: (series_code) distinct; ``links``: (series_code, series_name) distinct.
    Returns (series_code, component_id, component_size).
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    comp = nodes.select("series_code", F.col("series_code").alias("component_id")).checkpoint()
    while True:
        by_label = (
            links.join(comp, "series_code")
            .groupBy("series_name")
            .agg(F.min("component_id").alias("_m"))
        )
        by_code = links.join(by_label, "series_name").groupBy("series_code").agg(F.min("_m").alias("_m"))
        stepped = comp.join(by_code, "series_code", "left").select(
            "series_code", F.least("component_id", F.coalesce("_m", "component_id")).alias("component_id")
        )
        parent = stepped.select(F.col("series_code").alias("_p"), F.col("component_id").alias("_pc"))
        jumped = stepped.join(parent, F.col("component_id") == F.col("_p"), "left").select(
            "series_code", F.least("component_id", F.coalesce("_pc", "component_id")).alias("component_id")
        ).checkpoint()
        changed = (
            jumped.join(comp.withColumnRenamed("component_id", "_old"), "series_code")
            .filter(F.col("component_id") != F.col("_old"))
            .limit(1)
            .count()
        )
        comp = jumped
        if changed == 0:
            break
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return comp.join(sizes, "component_id").select("series_code", "component_id", "component_size")
