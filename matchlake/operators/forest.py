"""Find the root of every node in a forest of parent pointers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.partitioning import join_group_summaries, skew_safe_lookup
from matchlake.scratch import CheckpointChain, stage


def find_roots(edges: DataFrame, length_expr: str = "1") -> DataFrame:
    """Return each `node` with its `root` and `depth`, given (`node`, `parent`) edges where a root is its own parent.

    Depth is the sum of the edge lengths to the root. `length_expr` is a SQL expression evaluated on each edge.

    Most nodes are leaves, so roots are resolved only for parent nodes and then joined back to their children once.
    """
    pointers = stage(
        edges.selectExpr(
            "node", "parent AS root", f"IF(node = parent, 0, {length_expr}) AS depth"
        )
    )
    child_counts = pointers.groupBy(F.col("root").alias("node")).agg(
        F.count("*").alias("children")
    )
    resolved_parents = _resolve_roots(stage(pointers.join(child_counts, "node")))
    joined = join_group_summaries(
        pointers, _next_hops(resolved_parents, "children"), "root", "children"
    )
    return joined.selectExpr("node", "next AS root", "depth + further AS depth")


def _next_hops(pointers: DataFrame, *extra_cols: str) -> DataFrame:
    """Build a lookup from each node (as join key `root`) to its `next` hop and the distance to it (`further`)."""
    return pointers.selectExpr(
        "node AS root", "root AS next", "depth AS further", *extra_cols
    )


def _resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping. Each iteration doubles the hops covered, so long chains converge quickly."""
    checkpoints = CheckpointChain(pointers.sparkSession)
    while True:
        pointers = checkpoints.advance(_jump_pointers, pointers)
        if pointers.filter("on_its_way").isEmpty():
            return pointers


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Run one pointer-jumping iteration, using a skew-safe join because roots shared by many rows become hot keys."""
    jump_exprs = "next AS root", "depth + further AS depth", "further > 0 AS on_its_way"
    return skew_safe_lookup(pointers, _next_hops(pointers), "root").selectExpr(
        "node", "children", *jump_exprs
    )
