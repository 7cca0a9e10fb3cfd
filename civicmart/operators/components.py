"""Connected components by randomized contraction.

Each iteration merges every node into its leader: the node with the lowest hash among itself and
its neighbors. This shrinks any graph by a constant factor, including long chains, so the number
of iterations is logarithmic in the graph size
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.operators.skew import choose_join_strategy, lookup_join
from civicmart.session import checkpoint, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected edges (``source``, ``target``).

    A component is identified by one of its nodes. Nodes with only self-loops are excluded.
    """
    # A checkpoint would propagate its size estimate, which each iteration's joins would cube.
    edges = stored(edges.select("source", "target").filter("source != target"))
    leader_maps = []
    while not leader_maps or edges.count():
        leader_maps.append(checkpoint(_choose_leaders(edges, seed=len(leader_maps))))
        edges = stored(_contract_edges(edges, leader_maps[-1]))

    components = leader_maps.pop().toDF("node", "component")
    for leaders in reversed(leader_maps):
        joined = lookup_join(
            leaders, components.toDF("leader", "component"), ["leader"], "left"
        )
        components = checkpoint(
            joined.selectExpr("node", "coalesce(component, leader) component")
        )
    return components


def with_component_aggregates(
    nodes: DataFrame, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Replace ``node`` with aggregates over its component. Isolated nodes form singletons."""
    members = checkpoint(
        nodes.join(connected_components(edges), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    per_component = checkpoint(members.groupBy("component").agg(*aggregates))
    return lookup_join(members, per_component, ["component"]).drop("node", "component")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("hash"),
            F.col(node_col).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.least(build_sort_key("source"), build_sort_key("target")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    join = choose_join_strategy(leaders)
    for endpoint in ("source", "target"):
        edges = join(edges, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint])
    leader_cols = ("source_leader", "target_leader")
    contracted = edges.select(
        F.least(*leader_cols).alias("source"), F.greatest(*leader_cols).alias("target")
    )
    return contracted.filter("source != target").distinct()
