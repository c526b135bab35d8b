"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.session import new_workspace
from lakewright.sources.tables import write_layer


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (a, b) with the smallest node it is linked with.

    Each round gives a node the smallest label among its neighbours and then that
    label's own label, so a chain is halved at least. Labels are written to shared
    storage between the rounds. Returns node and component.
    """
    folder = new_workspace(links.sparkSession, "components")
    both = write_layer(links.where("a <> b").select("a", "b")
                       .union(links.where("a <> b").select("b", "a")).distinct(), f"{folder}/links")
    labels = write_layer(both.groupBy(F.col("a").alias("node"))
                         .agg(F.least("a", F.min("b")).alias("component")), f"{folder}/0")
    step = 0
    while True:
        step += 1
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("root"))
        labels = write_layer(lower.join(jump, "component").select(
            "node", F.least("component", "root").alias("component"),
            (F.least("component", "root") < F.col("was")).alias("moved")), f"{folder}/{step}")
        if labels.where("moved").isEmpty():
            return labels.select("node", "component")
        labels = labels.drop("moved")
