"""Rings of ownership: companies that own themselves through other companies.

Two companies are in one ring when each reaches the other along ownership edges, so rings are the
strongly connected components of two or more companies. They are found by labels: every company gets a
random rank, and learns the lowest-ranked company that reaches it and the lowest-ranked one that it
reaches. If both are the same company, it is in that one's ring. Members of one ring always learn the
same two, so edges between companies that differ in either leave, and what remains is labelled anew.

Labels do not only move along edges: what reaches a company's label reaches the company too, so each
round also takes over the label's label. Rounds grow with the logarithm of a chain's or ring's
length in the usual case, and there is no limit to either. Every join has a table with one row per
company on one side, and every round is a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrylake.operators.graph import corporate_edges
from registrylake.session import stored

#: Companies outside all rings are trimmed from the edges' ends while that leaves less than this share.
_WORTH_TRIMMING = 0.7
#: With more edges than this, no table of a join is gathered to be sent to every task.
SENT_EDGES = 100_000


def _side(table: DataFrame, edges: int) -> DataFrame:
    """``table`` as one side of a join in a graph of so many edges. Every round has several joins, so even
    tables below Spark's limit for sending them out would add up at its driver."""
    return table.hint("merge") if edges > SENT_EDGES else table


def _trimmed(edges: DataFrame) -> DataFrame:
    """Edges without those that start at a company nobody owns or end at one that owns nothing."""
    size = edges.count()
    while size:
        owned, owners = edges.select(F.col("owned").alias("owner")).distinct(), edges.select(F.col("owner").alias("owned")).distinct()
        kept = edges.join(_side(owned, size), "owner", "left_semi").join(_side(owners, size), "owned", "left_semi")
        edges = stored(kept.select("owner", "owned"), "ring-edges")
        before, size = size, edges.count()
        if size > before * _WORTH_TRIMMING:
            break
    return edges


def _labelled(edges: DataFrame, salt: int) -> DataFrame:
    """``node, above, below``: the lowest-ranked company that reaches each and that each reaches."""
    nodes = edges.select(F.col("owner").alias("node")).union(edges.select("owned")).distinct()
    size = edges.count()
    own = F.struct(F.xxhash64("node", F.lit(salt)).alias("rank"), "node")
    labels = stored(nodes.select("node", own.alias("above"), own.alias("below"), F.lit(True).alias("moved")), "ring-labels")
    while not labels.filter("moved").isEmpty():
        known = _side(labels.select("node", "above", "below"), size)
        down = edges.join(known, edges["owner"] == known["node"]).select(F.col("owned").alias("node"), "above")
        up = edges.join(known, edges["owned"] == known["node"]).select(F.col("owner").alias("node"), "below")
        of_above = known.select(F.col("node").alias("label"), F.col("above").alias("further"))
        of_below = known.select(F.col("node").alias("label"), F.col("below").alias("further"))
        far_down = known.join(of_above, F.col("above.node") == F.col("label")).select("node", F.col("further").alias("above"))
        far_up = known.join(of_below, F.col("below.node") == F.col("label")).select("node", F.col("further").alias("below"))
        heard = known.withColumns({"had_above": F.col("above"), "had_below": F.col("below")})
        for part in (down, far_down, up, far_up):
            heard = heard.unionByName(part, allowMissingColumns=True)
        best = heard.groupBy("node").agg(*(F.min(c).alias(c) for c in ("above", "below", "had_above", "had_below")))
        moved = (F.col("above") != F.col("had_above")) | (F.col("below") != F.col("had_below"))
        labels = stored(best.select("node", "above", "below", moved.alias("moved")), "ring-labels")
    return labels.select("node", "above.node", "below.node").toDF("node", "above", "below")


def strong_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for the members of every strongly connected component of two or more.
    ``edges`` has columns ``owner, owned``; ``component`` is the smallest member."""
    rest = _trimmed(stored(edges.select("owner", "owned").filter("owner != owned").distinct(), "ring-edges"))
    found = rest.select(F.col("owner").alias("node"), F.col("owned").alias("ring")).limit(0)
    salt, most = 0, 0
    while size := rest.count():
        most = max(most, size)
        labels = _labelled(rest, salt)
        found = found.unionByName(labels.filter("above = below").select("node", F.col("above").alias("ring")))
        open_ = labels.filter("above != below")
        owners, owned = (_side(open_.toDF(side, f"{side}_above", f"{side}_below"), size) for side in ("owner", "owned"))
        same = (F.col("owner_above") == F.col("owned_above")) & (F.col("owner_below") == F.col("owned_below"))
        rest = _trimmed(stored(rest.join(owners, "owner").join(owned, "owned").filter(same).select("owner", "owned"), "ring-edges"))
        salt += 1
    rings = found.groupBy("ring").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    return found.join(_side(rings, most), "ring").select("node", "component", "members")


def circular_ownership(socio: DataFrame) -> DataFrame:
    """``cnpj_basico, ring_id, ring_size`` for every company in a ring of two or more; ``ring_id`` is
    the ring's smallest key."""
    return strong_components(corporate_edges(socio)).select(
        F.col("node").alias("cnpj_basico"), F.col("component").alias("ring_id"), F.col("members").alias("ring_size")
    )
