"""Graph algorithms implemented as iterative joins and aggregations.

Each runs to convergence with no iteration limit and checkpoints intermediate results, so that losing an
executor costs only the current iteration. Edges have the columns ``source`` and ``target``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from farelens.operators.joins import broadcast_if_small
from farelens.sources.workspace import materialize

_WALK_STEPS_PER_CHECKPOINT = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` in an undirected edge list with its ``component``, identified by a member node.

    Each iteration merges every node into the neighbour with the lowest hash (randomised contraction, see
    Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The graph shrinks by a
    constant factor each time, so a chain of n nodes takes about log n iterations, and no step groups by
    component. Intended for graphs without very high-degree nodes.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        contracted = materialize(_contract(edges, seed=len(mappings)))
        mappings.append(
            contracted.filter("is_first").selectExpr(
                "target AS node", "new_target AS component"
            )
        )
        edges = contracted.filter("new_source < new_target").selectExpr(
            "new_source AS source", "new_target AS target"
        )
    labels = mappings.pop()
    for mapping in reversed(mappings):
        parent_labels = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels = mapping.join(parent_labels, "component", "left").selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    """Return every edge in both directions, with the representative node that each endpoint merges into."""
    endpoints = (
        f"struct(xxhash64({column}, {seed}) AS draw, {column} AS node)"
        for column in ("source", "target")
    )
    representative = expr(f"min(least({', '.join(endpoints)}))")
    by_source = Window.partitionBy("source")
    by_target = Window.partitionBy("target")
    return (
        edges.selectExpr("stack(2, source, target, target, source) AS (source, target)")
        .repartition("source")
        .distinct()
        .withColumn("new_source", representative.over(by_source)["node"])
        .withColumn("new_target", representative.over(by_target)["node"])
        .withColumn("is_first", col("source") == F.min("source").over(by_target))
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths: the minimum ``cost`` per reachable pair and the fewest ``hops`` at that cost.

    Costs must be non-negative. A shortest path of k + 1 to 2k hops is a shortest path of exactly k hops followed
    by one of at most k, so each iteration extends only the paths of exactly k hops and then doubles k.
    """
    paths = materialize(
        edges.filter("source != target").selectExpr(
            "source", "target", "cost", "1 AS hops"
        )
    )
    max_hops = 1
    while not (frontier := paths.filter(col("hops") == max_hops)).isEmpty():
        extended = (
            frontier.toDF("source", "via", "first_cost", "first_hops")
            # The join fans out, so it needs more partitions than its input size suggests.
            .repartition(edges.sparkSession.sparkContext.defaultParallelism, "via")
            .join(paths.withColumnRenamed("source", "via"), "via")
            .filter("source != target")
            .selectExpr(
                "source",
                "target",
                "first_cost + cost AS cost",
                "first_hops + hops AS hops",
            )
        )
        paths = materialize(_keep_shortest_paths(paths.unionByName(extended)))
        max_hops *= 2
    return paths


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    # min() over a struct needs a sort aggregation, so reduce the candidates with a scalar min() first.
    return (
        paths.groupBy("source", "target", "hops")
        .agg(expr("min(cost) AS cost"))
        .groupBy("source", "target")
        .agg(expr("min(struct(cost, hops)) AS best"))
        .select("source", "target", "best.*")
    )


def page_rank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, i.e. its stationary probability in a random walk.

    With probability ``damping`` the walk follows an outgoing edge, chosen by ``weight``. Otherwise, and always
    from a dangling node, it teleports to a random node. Power iteration runs until the L1 error of the ranks is
    guaranteed to be within ``tolerance``. ``edges`` is read multiple times.
    """
    transitions = materialize(_build_transitions(edges, damping))
    ranks = transitions.filter("source IS NULL").selectExpr(
        "target AS node", "chance AS share"
    )
    transitions = broadcast_if_small(transitions)
    error_bound = float("inf")
    while error_bound > tolerance:
        for _ in range(_WALK_STEPS_PER_CHECKPOINT):
            ranks = _propagate_ranks(ranks, transitions)
        ranks = materialize(ranks)
        l1_delta = ranks.agg(expr("sum(abs(share - previous_share))")).first()[0] or 0.0
        error_bound = l1_delta * damping / (1 - damping)
    node_ranks = ranks.filter("node IS NOT NULL")
    return node_ranks.select(
        "node", (col("share") / node_ranks.agg(F.sum("share")).scalar()).alias("score")
    )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Build the transition probabilities (``chance``), routing teleports through a virtual state with a null id.

    This takes two rows per node instead of one per pair of nodes, and makes an iteration one join and one
    aggregation. Probability mass in the virtual state doesn't change the nodes' relative ranks. Each state
    also has a self-loop, which gives an iteration access to the previous rank.
    """
    nodes = (
        edges.selectExpr(
            "stack(2, source, double(weight), target, 0D) AS (source, weight)"
        )
        .groupBy("source")
        .agg(expr("sum(weight) AS outflow"))
    )
    damping_sql = f"double({damping!r})"
    edge_probs = edges.join(nodes, "source").selectExpr(
        "source", "target", f"{damping_sql} * weight / outflow AS chance"
    )
    node_probs = nodes.selectExpr(f"""stack(3,
            source, NULL, if(outflow > 0, 1 - {damping_sql}, 1D),
            NULL, source, try_divide({damping_sql}, {nodes.count()}),
            source, source, 0D
        ) AS (source, target, chance)""")
    virtual_self_loop = edges.sparkSession.range(1, numPartitions=1).selectExpr(
        "NULL AS source", "NULL AS target", f"1 - {damping_sql} AS chance"
    )
    return edge_probs.unionByName(node_probs).unionByName(virtual_self_loop)


def _propagate_ranks(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    return (
        ranks.join(transitions, expr("node <=> source"))
        .groupBy(expr("target AS node"))
        .agg(
            expr("sum(share * chance) AS share"),
            expr("max(CASE WHEN source <=> target THEN share END) AS previous_share"),
        )
    )
