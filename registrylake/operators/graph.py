"""Ownership graphs between companies, built from corporate partner rows.

* ``company_groups``: connected components with the alternating large-star / small-star
  algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014),
  which converges in O(log^2 n) rounds. Each round is two aggregates and two joins against
  one-row-per-node tables, so a hub company holding stakes everywhere is combined map-side
  and never gathered into one task; every round's edges are checkpointed to cut lineage.
* ``ultimate_owners``: multi-source breadth-first search from the top-level owners; each
  level joins the frontier with the edges and keeps only (company, owner) pairs not seen
  before, so cycles end the search instead of looping.
* ``shared_partners``: company pairs sharing individual partners, from one self join on the
  partner identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrylake.functions import keys, text
from registrylake.session import checkpoint_root


def corporate_edges(socio: DataFrame) -> DataFrame:
    """Directed ``(owner, owned)`` company edges from partner rows of type '1' whose trimmed
    document is a 14-digit key; self edges dropped, repeats collapsed."""
    doc = F.trim(F.col("cnpj_cpf_socio"))
    rows = socio.filter(
        (F.col("identificador_socio") == "1") & keys.valid_company_key("cnpj_basico") & keys.is_digits(doc, 14)
    )
    return (
        rows.select(F.substring(doc, 1, 8).alias("owner"), F.col("cnpj_basico").alias("owned"))
        .filter(F.col("owner") != F.col("owned"))
        .distinct()
    )


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.least("owner", "owned").alias("a"), F.greatest("owner", "owned").alias("b")
    ).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.min("v").alias("_mv")).select("u", F.least("u", "_mv").alias("m"))
    return (
        both.filter(F.col("v") > F.col("u"))
        .join(smallest, "u")
        .select(F.col("m").alias("a"), F.col("v").alias("b"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    smallest = e.groupBy("b").agg(F.min("a").alias("m"))
    to_min = e.join(smallest, "b").select(
        F.least("a", "m").alias("a"), F.greatest("a", "m").alias("b")
    ).filter(F.col("a") != F.col("b"))
    own = smallest.select(F.col("m").alias("a"), F.col("b"))
    return to_min.unionByName(own).distinct()


def _summary(edges: DataFrame):
    """Row count and an order-free sum of 64-bit row hashes: one scan, no shuffle."""
    return edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h"),
    ).first()


def _same(x: DataFrame, y: DataFrame) -> bool:
    """Whether two distinct edge sets are equal. Different summaries prove a change
    without a shuffle (most rounds); equal summaries are confirmed exactly."""
    if _summary(x) != _summary(y):
        return False
    return x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge; component = smallest node (text
    order) of its connected component. ``edges`` has columns ``owner, owned``."""
    checkpoint_root(edges.sparkSession)
    e = _undirected(edges).checkpoint()
    while True:
        large = _large_star(e).checkpoint()
        small = _small_star(large).checkpoint()
        if _same(small, e):
            break
        e = small
    # After convergence every component is a star around its smallest node.
    members = e.select(F.col("b").alias("node"), F.col("a").alias("component"))
    centers = e.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return members.unionByName(centers).distinct()


def company_groups(socio: DataFrame) -> DataFrame:
    """Economic groups: every company in a component of two or more companies, labelled
    with the component's smallest key and its size."""
    comp = connected_components(corporate_edges(socio))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("cnpj_basico"), F.col("component").alias("group_id"), "group_size"
    )


def ultimate_owners(socio: DataFrame) -> DataFrame:
    """``(cnpj_basico, owner_basico, depth)``: every top-level owner (an owner that nobody
    owns) reaching the company, with the shortest chain length."""
    checkpoint_root(socio.sparkSession)
    edges = corporate_edges(socio).checkpoint()
    owned = edges.select(F.col("owned").alias("owner")).distinct()
    roots = edges.select("owner").distinct().join(owned, "owner", "left_anti")
    frontier = (
        edges.join(roots, "owner", "left_semi")
        .select(F.col("owned").alias("cnpj_basico"), F.col("owner").alias("owner_basico"), F.lit(1).alias("depth"))
        .checkpoint()
    )
    # Pairs found so far are the union of the checkpointed levels: each level is written
    # once, and the union is compacted into one checkpoint every few levels so the plan
    # stays small on long chains.
    levels = [frontier]
    depth = 1
    while not frontier.isEmpty():
        depth += 1
        step = (
            frontier.join(edges, frontier["cnpj_basico"] == edges["owner"])
            .select(F.col("owned").alias("cnpj_basico"), "owner_basico")
            .distinct()
        )
        frontier = (
            step.join(_union_all(levels), ["cnpj_basico", "owner_basico"], "left_anti")
            .withColumn("depth", F.lit(depth))
            .checkpoint()
        )
        levels.append(frontier)
        if len(levels) > _COMPACT_LEVELS:
            levels = [_union_all(levels).checkpoint()]
    return _union_all(levels).select("cnpj_basico", "owner_basico", F.col("depth").cast("int"))


_COMPACT_LEVELS = 16


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partner_identities(socio: DataFrame, *measures: Column) -> DataFrame:
    """Distinct ``(cnpj_basico, identity)`` of individual partners: whitespace-collapsed,
    upper-cased name plus trimmed document; rows missing either part are ignored.
    ``measures`` are aggregates over the partner rows of each."""
    name = F.upper(text.collapse_whitespace("nome_socio"))
    doc = F.trim(F.col("cnpj_cpf_socio"))
    rows = socio.filter((F.col("identificador_socio") == "2") & keys.valid_company_key("cnpj_basico"))
    known = rows.filter((name != "") & (doc != ""))
    pairs = known.groupBy("cnpj_basico", F.struct(name.alias("nome"), doc.alias("doc")).alias("identity"))
    return pairs.agg(*measures) if measures else pairs.agg(F.lit(1)).select("cnpj_basico", "identity")


def shared_partners(socio: DataFrame) -> DataFrame:
    """``(basico_a, basico_b, shared)`` for every company pair with common individual
    partners. The self join emits exactly the (pair, identity) rows the counts need, and
    only for ``a < b``; a hot identity's side is split across tasks by AQE's skew handling."""
    ids = partner_identities(socio)
    left = ids.select(F.col("cnpj_basico").alias("basico_a"), "identity")
    right = ids.select(F.col("cnpj_basico").alias("basico_b"), F.col("identity").alias("_id_b"))
    pairs = left.join(right, (left["identity"] == right["_id_b"]) & (left["basico_a"] < right["basico_b"]))
    return pairs.groupBy("basico_a", "basico_b").agg(F.count(F.lit(1)).alias("shared"))
