"""Iterative graph algorithms. State is checkpointed between iterations, and only scalars reach the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from pagetempo.operators.joins import join_lookup
from pagetempo.sources.scratch import LoopCheckpointer, materialize

STEPS_PER_CHECKPOINT = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for a two-column edge list, omitting the smallest node of each component.

    A component's ID is its smallest node. This uses the alternating large-star/small-star algorithm
    (Kiveris et al., Connected Components in MapReduce and Beyond, 2014). The edge count never grows, long paths
    halve on each iteration, and a node's neighbours are only ever aggregated to their minimum, never collected.
    """
    endpoint_columns = edges.columns
    current_edges = edges.select(
        greatest(*endpoint_columns).alias("high"), least(*endpoint_columns).alias("low")
    )
    checkpointer = LoopCheckpointer()
    current_edges = checkpointer.store(
        current_edges.filter(col("high") != col("low")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpointer.store(_small_star(_large_star(current_edges)))
    return current_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    relinked_node = when(col("low") == col("smallest"), col("high")).otherwise(
        col("low")
    )
    joined = join_lookup(edges, _min_neighbours(edges), ["high"])
    return joined.select(
        relinked_node.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute PageRank (`node`, `rank`) for distinct `nodes` and their weighted edges (`source`, `target`, `weight`).

    The random walk follows an edge with probability `damping`, chosen in proportion to its weight. Otherwise, and
    always from a dangling node, it teleports to a random node. Ranks sum to 1.

    The teleport mass is a single scalar for the whole graph. It is updated only at checkpoints, so the iterations
    between two checkpoints form one query plan. This does not affect the fixed point. Iteration stops when no
    rank's relative change since the previous checkpoint exceeds `tolerance`.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edge_transitions = join_lookup(edges, out_weights, ["source"]).select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("chance")
    )
    # Zero-probability self-loops retain nodes without incoming edges in every iteration.
    self_loops = nodes.select(
        col("node").alias("source"),
        col("node").alias("target"),
        lit(0.0).alias("chance"),
    )
    transitions = materialize(edge_transitions.unionByName(self_loops))
    checkpointer = LoopCheckpointer()
    state = checkpointer.store(
        transitions.groupBy("source")
        .agg((1 - F.sum("chance")).alias("jump_chance"))
        .withColumn("mass", lit(1.0))
    )
    num_nodes, total_mass, teleport_mass = state.agg(
        count("*"), F.sum("mass"), F.sum("jump_chance")
    ).first()

    converged = num_nodes == 0
    while not converged:
        masses = state.select("source", "mass")
        for _ in range(STEPS_PER_CHECKPOINT):
            incoming_mass = (
                F.sum(col("mass") * col("chance")) + teleport_mass / num_nodes
            )
            contributions = join_lookup(transitions, masses, ["source"])
            masses = contributions.groupBy(col("target").alias("source")).agg(
                incoming_mass.alias("mass")
            )
        previous_state = state.select(
            "source", "jump_chance", col("mass").alias("before")
        )
        state = checkpointer.store(masses.join(previous_state, "source"))
        mass_ratio = col("mass") / col("before")
        total_mass, teleport_mass, relative_change = state.agg(
            F.sum("mass"),
            F.sum(col("mass") * col("jump_chance")),
            F.max(mass_ratio) / F.min(mass_ratio) - 1,
        ).first()
        converged = relative_change <= tolerance
    return state.select(
        col("source").alias("node"), (col("mass") / lit(total_mass)).alias("rank")
    )
