"""Connected components of links between documents, at any number of links.

The links are rewritten in rounds until every component is a star around its
smallest id: each node hands its larger neighbours to its smallest one, then
its smaller neighbours and itself. Both steps are grouped minimums (combined
before the shuffle) and joins, so a node with very many neighbours is never
collected, and the number of rounds grows with the logarithm of the longest
chain. Every round is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import ship_with_tasks
from cartwheel.session import checkpoint_root

ship_with_tasks(__name__)


class Forest:
    """Disjoint sets over positions 0..n-1; the smallest position is the root."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.find(i), self.find(j)
        if i == j:
            return False
        if i > j:
            i, j = j, i
        self.parent[j] = i
        return True


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, without its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Components of undirected links ``a``-``b`` (longs, not null).

    Returns ``(id, root)`` for every id that has a link to another one;
    ``root`` is the smallest id of its component. Repeated links, links in
    both directions and self-links are fine; no links give no rows.
    """
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct())
    state = _state(links)
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(low.select("a", F.col("m").alias("b"))).distinct())
        links = saved(small)
        previous, state = state, _state(links)
        if state == previous:
            break
    roots = links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    return roots.union(links.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
