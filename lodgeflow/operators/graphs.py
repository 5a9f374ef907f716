"""Connected components and PageRank, implemented as iterative joins over an edge list."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.joins import salted_join
from lodgeflow.operators.skew import HotKeys
from lodgeflow.sources.scratch import materialize

# PageRank materializes its state and checks for convergence after this many steps.
_STEPS_PER_CYCLE = 7


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a representative node of its ``component``.

    Each iteration maps every node to the node with the minimum hash among itself and its
    neighbours. This contraction removes a constant fraction of the nodes on average, so even a
    long chain takes only O(log n) iterations, each over fewer edges than the last.
    """
    mappings = []
    edges = materialize(edges.select("a", "b"))
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_find_min_neighbours(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))

    components = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        parent_components = components.select(F.col("node").alias("to"), "component")
        components = materialize(
            salted_join(mapping, parent_components, ["to"], "left").select(
                "node", F.coalesce("component", "to").alias("component")
            )
        )
    return components


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` of the edges ``(source, target, weight)``.

    A random walk follows an outgoing edge, chosen by weight, with probability ``damping``.
    Otherwise, and at dangling nodes, it teleports to a random node. Teleportation is uniform and
    only scales the result, so it is enough to solve ``mass = 1 + damping * inflow`` and normalize
    the scores to sum to 1.

    Each cycle propagates that equation's residual along the edges for a few steps, then adds the
    best linear combination of those flows to the masses, as in restarted GMRES. This needs far
    fewer steps than power iteration. ``edges`` is read several times and should be materialized.
    """
    hot_keys = HotKeys.find(edges, ["source"])
    outflow = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("source")
    ).distinct()
    # A self-loop with a null share preserves each node's state columns through the join.
    transitions = materialize(
        salted_join(edges, outflow, ["source"], hot=hot_keys)
        .select(
            "source",
            "target",
            (damping * F.col("weight") / F.col("outflow")).alias("share"),
        )
        .unionByName(
            nodes.withColumn("target", F.col("source")), allowMissingColumns=True
        )
    )
    flow_columns = [f"flow_{step}" for step in range(_STEPS_PER_CYCLE + 1)]
    state = transitions.filter("share IS NULL").selectExpr(
        "source", "0d AS mass", f"1d AS {flow_columns[0]}"
    )
    while True:
        for flow, next_flow in zip(flow_columns, flow_columns[1:]):
            state_aggs = [
                F.expr(f"max(IF(share IS NULL, {c}, NULL)) AS {c}")
                for c in state.columns[1:]
            ]
            inflow = F.expr(f"nvl(sum(share * {flow}), 0) AS {next_flow}")
            joined = salted_join(transitions, state, ["source"], hot=hot_keys)
            state = joined.groupBy(F.col("target").alias("source")).agg(
                *state_aggs, inflow
            )
        state, total_mass, residual_norm = _extrapolate_state(
            materialize(state), flow_columns
        )
        if residual_norm <= tolerance * (1 - damping) * total_mass:
            score = F.try_divide("mass", F.lit(total_mass))
            return state.select(F.col("source").alias("node"), score.alias("score"))


def _extrapolate_state(
    state: DataFrame, flow_columns: list[str]
) -> tuple[DataFrame, float, float]:
    """Return the next state, its total mass and the L1 norm of its residual.

    Adding a flow to the masses replaces it with the next flow in the residual. The weight of each
    flow is fitted by least squares. Unit weights, which always converge, are the fallback.
    """
    deltas = [
        F.col(flow) - F.col(next_flow)
        for flow, next_flow in zip(flow_columns, flow_columns[1:])
    ]
    dot_products = (
        F.sum(a * b) for a in deltas for b in [*deltas, F.col(flow_columns[0])]
    )
    normal_eqs = np.nan_to_num(
        np.array(state.agg(*dot_products).first(), float)
    ).reshape(len(deltas), -1)
    scale = np.sqrt(np.diag(normal_eqs)) + np.finfo(float).tiny ** 0.25
    fitted_weights = (
        np.linalg.lstsq(
            normal_eqs[:, :-1] / np.outer(scale, scale), normal_eqs[:, -1] / scale
        )[0]
        / scale
    )

    def build_update(weights: list[float]) -> tuple[Column, Column]:
        mass = sum(
            (w * F.col(flow) for w, flow in zip(weights, flow_columns)), F.col("mass")
        )
        residual = sum(
            (-w * delta for w, delta in zip(weights, deltas)), F.col(flow_columns[0])
        )
        return mass.alias("mass"), residual.alias(flow_columns[0])

    updates = [build_update(fitted_weights.tolist()), build_update([1.0] * len(deltas))]
    stats = state.agg(
        *(F.struct(F.sum(F.abs(residual)), F.sum(mass)) for mass, residual in updates)
    ).first()
    (residual_norm, total_mass), best_update = min(
        zip(stats, updates), key=lambda candidate: candidate[0][0] or 0.0
    )
    return state.select("source", *best_update), total_mass or 0.0, residual_norm or 0.0


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("best"),
    )
    return endpoints.groupBy("node").agg(F.min("best")["node"].alias("to"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = edges
    for endpoint in ("a", "b"):
        remapped = salted_join(
            remapped,
            mapping.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            hot=HotKeys.find(edges, [endpoint]),
        )
    return (
        remapped.filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
