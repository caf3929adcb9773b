"""Connected components of many separate graphs, any of which may be too large for one task.

Edges have the string columns `graph`, `source` and `target`. While any graph exceeds the per-task edge
limit, all graphs are reduced by randomised contraction (Boegeholz, Brand and Todor, 2020), which
takes a logarithmic number of iterations regardless of graph diameter. The contracted graphs are then
solved in memory, with each graph assigned to a single task.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from hearthmart.operators.frames import aggregate
from hearthmart.operators.lookup import LookupTable
from hearthmart.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def _label_local_components(edges: DataFrame, num_tasks: int) -> DataFrame:
    # Nested and self-contained so that executors don't need this package installed.
    def label_components(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints = edges_pdf.melt("graph", ["source", "target"], value_name="node")
        node_ids = endpoints.groupby(["graph", "node"], sort=True).ngroup().to_numpy()
        nodes = endpoints.iloc[np.unique(node_ids, return_index=True)[1]][
            ["graph", "node"]
        ]
        sources, targets = np.split(node_ids, 2)
        root = np.arange(len(nodes))
        while (root[sources] != root[targets]).any():
            source_roots = root[sources]
            target_roots = root[targets]
            np.minimum.at(
                root,
                np.maximum(source_roots, target_roots),
                np.minimum(source_roots, target_roots),
            )
            while (root != root[root]).any():
                root = root[root]
        return nodes.assign(component=nodes["node"].to_numpy()[root])

    bucketed = edges.withColumn("task", pmod(xxhash64("graph"), lit(num_tasks)))
    return bucketed.groupBy("task").applyInPandas(
        label_components, "graph string, node string, component string"
    )


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "graph", "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    node_key, neighbour_key = (
        f"struct(xxhash64({seed}, {column}) AS lot, {column} AS node)"
        for column in ("node", "neighbour")
    )
    return aggregate(
        symmetric_edges,
        ["graph", "node"],
        f"min(least({node_key}, {neighbour_key})).node AS leader",
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        joined = LookupTable(
            representatives.withColumnRenamed("node", endpoint), ["graph", endpoint]
        ).attach_to(edges)
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    normalized = edges.selectExpr(
        "graph", "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return normalized.where("source <> target").distinct()


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return the `component` of each (`graph`, `node`) in `edges`, using a member node as the component ID."""
    edges = materialize(edges)
    total_edges, max_graph_edges = (
        edges.groupBy("graph").count().selectExpr("sum(count)", "max(count)").first()
    )
    if (max_graph_edges or 0) <= edges_per_task:
        parallelism = edges.sparkSession.sparkContext.defaultParallelism
        return _label_local_components(
            edges, max(parallelism, math.ceil((total_edges or 0) / edges_per_task))
        )
    representatives = materialize(_pick_representatives(edges, seed))
    contracted = connected_components(
        _contract_edges(edges, representatives), edges_per_task, seed + 1
    )
    expanded = LookupTable(
        contracted.withColumnRenamed("node", "leader"), ["graph", "leader"]
    ).attach_to(representatives, "left")
    return expanded.selectExpr(
        "graph", "node", "coalesce(component, leader) AS component"
    )


def with_component_aggregates(
    nodes: DataFrame, edges: DataFrame, *agg_exprs: str
) -> DataFrame:
    """Add per-component SQL aggregates to `nodes`, which needs `graph` and `node` columns and is read twice.

    Isolated nodes get nulls, which avoids aggregating the many rows that have no edges.
    """
    components = materialize(connected_components(edges))
    component_aggs = aggregate(
        nodes.join(components, ["graph", "node"]), ["graph", "component"], *agg_exprs
    )
    node_aggs = (
        LookupTable(component_aggs, ["graph", "component"])
        .attach_to(components)
        .drop("component")
    )
    return nodes.join(node_aggs, ["graph", "node"], "left")
