"""Near-duplicate vectors found by searching a robust-pruned flat neighbour graph.

Every vector has a home shard, that of its nearest centroid, and visits the few others whose border
is nearest, if a link can cross it. How many does not depend on the table's size. Inside a shard the
graph is built piece by piece: overlapping clusters each give their members a pruned list of
neighbours (a candidate goes when a chosen neighbour is clearly nearer to it than the vector
is, as in DiskANN, Subramanya et al., 2019) with a few far links, and the lists are united.
Every vector is then searched in its home shard: a greedy beam from the nearest medoids and the
vector's own node, and from each node within the radius on to its neighbours until the radius
brings nothing new. Links are verified by cosine in double precision.

The recall is audited: a bounded sample of vectors is compared with all others by brute force.
The share of linked vectors that the search found is averaged over the sampled vectors, so small
groups count as much as large ones, and while it is too low, vectors visit twice as many shards.

A crowd of distinct near vectors has one centroid, however many they are. A shard that it makes
too large for one task is split into blocks, and each pair of blocks is compared in a task of
its own.

Equal vectors are one node with a weight, so copies cost nothing. A task emits a count for each
vector and a spanning forest of the links, never the pairs.

Odd input: vectors that are NULL, zero, or hold NULL or non-finite components link with nothing;
vectors of different lengths never link; repeated rows count as vectors of their own; an empty
table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrylake.llm.common import stored
from registrylake.llm.simhash import merge_labels
from registrylake.operators.graph import connected_components
from registrylake.session import checkpoint_root

LEAST_COSINE = 0.9
SHARD_VECTORS = 4096
#: Vectors that the centroids are fitted on, at most.
SAMPLE_VECTORS = 20_000
AUDITED_VECTORS = 1024
LEAST_RECALL = 0.99
#: Vectors of a block; a shard that is home to more than one is a crowd and compared in pairs of them.
BLOCK_VECTORS = 16_384
#: Shards that a vector is in at first, its home among them.
FIRST_SHARDS = 4
#: Centroids at least so similar are one.
_ONE_CROWD = 0.95
#: Similarities with centroids that a task holds at once.
_SIMILARITIES = 1 << 22
_CLUSTER = 1024
_NEAR, _FAR, _CANDIDATES = 16, 4, 40
_PRUNE = 1.2
_BEAM = 24
_QUERIES = 512
_FRONTIER = 1 << 16


def centroids(sample: np.ndarray, count: int, rounds: int = 6) -> np.ndarray:
    """Unit centroids by spherical k-means."""
    pick = np.random.default_rng(7).choice(len(sample), min(count, len(sample)), replace=False)
    found = sample[pick]
    for _ in range(rounds):
        home = (sample @ found.T).argmax(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, home, sample)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(norm > 0, sums / np.maximum(norm, 1e-12), found)
    return found


def _pruned(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Neighbour lists of one cluster, padded with the vector itself."""
    n = len(x)
    k = min(_CANDIDATES, n - 1)
    if k < 1:
        return np.zeros((n, 1), dtype=np.int64)
    similar = x @ x.T
    np.fill_diagonal(similar, -2)
    nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
    nearest = np.take_along_axis(nearest, np.argsort(-np.take_along_axis(similar, nearest, 1), axis=1, kind="stable"), 1)
    away = 1 - np.take_along_axis(similar, nearest, 1)
    open_, chosen = np.ones((n, k), bool), np.zeros((n, k), bool)
    for j in range(k):
        take = open_[:, j] & (chosen.sum(axis=1) < _NEAR)
        chosen[:, j] = take
        between = 1 - similar[nearest[:, j, None], nearest]
        open_ &= ~(take[:, None] & (_PRUNE * between <= away))
    own = np.arange(n)[:, None]
    return np.hstack([np.where(chosen, nearest, own), rng.integers(0, n, (n, _FAR))])


def build_graph(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbour lists of unit vectors (padded with the vector itself) and the medoids."""
    rng = np.random.default_rng(11)
    middles = centroids(x[rng.permutation(len(x))[:SAMPLE_VECTORS]], max(1, math.ceil(len(x) / _CLUSTER)))
    near = x @ middles.T
    overlap = min(2, len(middles))
    homes = np.argpartition(-near, overlap - 1, axis=1)[:, :overlap]
    lists: list[list[np.ndarray]] = [[] for _ in range(overlap)]
    width = _CANDIDATES + _FAR
    graph = np.repeat(np.arange(len(x))[:, None], overlap * width, axis=1)
    medoids = []
    for c in range(len(middles)):
        members, place = np.nonzero(homes == c)
        if not len(members):
            continue
        medoids.append(members[near[members, c].argmax()])
        # A crowded cluster is built in parts; the search joins them.
        for part in np.array_split(rng.permutation(len(members)), max(1, len(members) // (4 * _CLUSTER))):
            rows = members[part]
            links = rows[_pruned(x[rows], rng)]
            graph[rows[:, None], place[part][:, None] * width + np.arange(links.shape[1])] = links
    # United lists without the padding that they share.
    graph.sort(axis=1)
    repeated = np.hstack([np.zeros((len(x), 1), bool), graph[:, 1:] == graph[:, :-1]])
    graph = np.where(repeated, np.arange(len(x))[:, None], graph)
    order = np.argsort(graph == np.arange(len(x))[:, None], axis=1, kind="stable")
    most = int((graph != np.arange(len(x))[:, None]).sum(axis=1).max(initial=1))
    return np.take_along_axis(graph, order[:, : max(1, most)], 1), np.array(medoids)


def two_way(graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The graph's edges in both directions: where each node's neighbours start, and the
    neighbours. Nodes that no list names are reached this way."""
    n = len(graph)
    a, b = np.repeat(np.arange(n), graph.shape[1]), graph.ravel()
    a, b = a[a != b], b[a != b]
    a, b = np.divmod(np.unique(np.concatenate([a * n + b, b * n + a])), n)
    return np.searchsorted(a, np.arange(n + 1)), b


def search(x: np.ndarray, graph: np.ndarray, medoids: np.ndarray, queries: np.ndarray, radius: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, node) with a cosine of about ``radius`` or more, block by block."""
    start, neighbours = two_way(graph)
    for lo in range(0, len(queries), _QUERIES):
        q = queries[lo : lo + _QUERIES]
        rows = np.arange(len(q))[:, None]
        seen = np.zeros((len(q), len(x)), bool)
        starts = np.argsort(-(x[q] @ x[medoids].T), axis=1)[:, :4]
        beam = np.hstack([q[:, None], medoids[starts]])
        score = np.einsum("qd,qbd->qb", x[q], x[beam])
        score[:, 1:][beam[:, 1:] == q[:, None]] = -2
        seen[rows, beam] = True
        done = np.zeros(beam.shape, bool)
        for _ in range(_BEAM):
            at = np.where(done, -3, score).argmax(axis=1)[:, None]
            if np.take_along_axis(done, at, 1).all():
                break
            np.put_along_axis(done, at, True, 1)
            new = graph[np.take_along_axis(beam, at, 1)[:, 0]]
            fresh = np.where(seen[rows, new], -2, np.einsum("qd,qbd->qb", x[q], x[new]))
            seen[rows, new] = True
            beam, score = np.hstack([beam, new]), np.hstack([score, fresh])
            done = np.hstack([done, fresh == -2])
            best = np.argsort(-score, axis=1, kind="stable")[:, :_BEAM]
            beam, score, done = (np.take_along_axis(a, best, 1) for a in (beam, score, done))
        # From every node within the radius on, until nothing new is within it.
        i, k = np.nonzero(score >= radius)
        node = beam[i, k]
        inside = np.zeros_like(seen)
        inside[i, node] = True
        while len(i):
            found_i, found_node = [], []
            for part in range(0, len(i), _FRONTIER):
                at = node[part : part + _FRONTIER]
                count = start[at + 1] - start[at]
                a = np.repeat(i[part : part + _FRONTIER], count)
                b = neighbours[np.arange(len(a)) + np.repeat(start[at] - np.cumsum(count) + count, count)]
                new = ~inside[a, b]
                a, b = a[new], b[new]
                near = np.einsum("nd,nd->n", x[q[a]], x[b]) >= radius
                a, b = np.divmod(np.unique(a[near] * len(x) + b[near]), len(x))
                inside[a, b] = True
                found_i.append(a)
                found_node.append(b)
            i, node = np.concatenate(found_i), np.concatenate(found_node)
        i, node = np.nonzero(inside)
        yield q[i], node


def _searcher(least: float):
    def links(pdf: pd.DataFrame) -> pd.DataFrame:
        """Search of one shard, or of a pair of its blocks: number and weight of each home
        vector's links, and a link to its group."""
        exact = np.stack(pdf["unit"].to_numpy())
        x = exact.astype(np.float32)
        weight, node = pdf["weight"].to_numpy(), pdf["node"].to_numpy()
        labels, near, linked = np.arange(len(x)), np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        home = pdf["home"].to_numpy()
        if pdf["low"].iloc[0] < 0:
            pairs = search(x, *build_graph(x), np.flatnonzero(home), least - 1e-4)
        else:
            pairs = _block_pairs(x, home, pdf["block"].to_numpy(), pdf["low"].iloc[0], pdf["high"].iloc[0], least - 1e-4)
        for a, b in pairs:
            for part in range(0, len(a), _FRONTIER):
                i, j = a[part : part + _FRONTIER], b[part : part + _FRONTIER]
                true = (np.einsum("nd,nd->n", exact[i], exact[j]) >= least) & (i != j)
                i, j = i[true], j[true]
                near += np.bincount(i, minlength=len(x))
                np.add.at(linked, i, weight[j])
                labels = merge_labels(labels, i, j)
        return pd.DataFrame({"node": node, "home": home, "near": near, "links": linked, "group": node[labels]})

    return links


def _block_pairs(x: np.ndarray, home: np.ndarray, block: np.ndarray, low: int, high: int, radius: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (home vector, vector) across two blocks, or within one, by comparing all."""
    for own, other in {(low, high), (high, low)}:
        asked, others = np.flatnonzero(home & (block == own)), np.flatnonzero(block == other)
        for lo in range(0, len(asked), _QUERIES):
            q = asked[lo : lo + _QUERIES]
            i, j = np.nonzero(x[q] @ x[others].T >= radius)
            yield q[i], others[j]


_USABLE = """size(v) > 0 and forall(v, e -> e is not null and not isnan(e) and abs(e) < double('infinity'))
    and exists(v, e -> e != 0)"""


def _unit_vectors(rows: DataFrame) -> DataFrame:
    """``key`` and unit vector of the usable rows; scaled by the largest component first, so that
    squares neither overflow nor vanish."""
    return (
        rows.filter(_USABLE)
        .withColumn("top", F.expr("array_max(transform(v, e -> abs(e)))"))
        .withColumn("v", F.expr("transform(v, e -> e / top)"))
        .withColumn("length", F.expr("sqrt(aggregate(v, 0D, (s, e) -> s + e * e))"))
        .select("key", F.expr("transform(v, e -> e / length)").alias("unit"))
    )


def _leaders(middles: np.ndarray) -> np.ndarray:
    """Centroids without those that share a crowd with an earlier one."""
    middles = middles / np.maximum(np.linalg.norm(middles, axis=1, keepdims=True), 1e-12)
    kept: list[int] = []
    for c in range(len(middles)):
        if not kept or (middles[kept] @ middles[c]).max() < _ONE_CROWD:
            kept.append(c)
    return middles[kept]


def nearest_shards(units: np.ndarray, middles: np.ndarray, length: float, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Shards of each vector, home first and then by the distance to their border, and which of them
    count: a vector that links across a border is no farther from it than the link's ``length``."""
    near = units @ middles.T
    most = min(len(middles), 4 * shards)
    shard = np.argpartition(-near, most - 1, axis=1)[:, :most]
    near = np.take_along_axis(near, shard, 1)
    order = np.argsort(-near, axis=1, kind="stable")
    shard, near = np.take_along_axis(shard, order, 1), np.take_along_axis(near, order, 1)
    between = np.sqrt(np.maximum(2 - 2 * np.einsum("nd,nkd->nk", middles[shard[:, 0]], middles[shard]), 1e-12))
    border = (near[:, :1] - near) / between
    border[:, 0] = -1
    order = np.argsort(border, axis=1, kind="stable")[:, :shards]
    return np.take_along_axis(shard, order, 1), np.take_along_axis(border, order, 1) <= length + 1e-9


def _dealt(nodes: DataFrame, middles: dict[int, np.ndarray], least: float, shards: int) -> DataFrame:
    """One row for each node and shard that it is in."""
    length = math.sqrt(max(0.0, 2 - 2 * least))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for size, rows in pdf.groupby(pdf["unit"].map(len)):
                step = max(1, _SIMILARITIES // len(middles[size]))
                for lo in range(0, len(rows), step):
                    part = rows.iloc[lo : lo + step]
                    shard, counts = nearest_shards(np.stack(part["unit"].to_numpy()), middles[size], length, shards)
                    for place in range(shard.shape[1]):
                        at = np.flatnonzero(counts[:, place])
                        yield part.iloc[at].assign(shard=[f"{size}:{k}" for k in shard[at, place]], home=place == 0)

    return nodes.select("node", "weight", "unit").mapInPandas(deal, "node long, weight long, unit array<double>, shard string, home boolean")


def _in_tasks(dealt: DataFrame) -> DataFrame:
    """``dealt`` with the pair of blocks ``low, high`` that a task compares; -1 for a whole shard."""
    sizes = dealt.groupBy("shard").agg(F.count(F.lit(1)).alias("count"), F.count_if("home").alias("homes"))
    sizes = sizes.filter(F.col("homes") > BLOCK_VECTORS).collect()
    blocks = {r["shard"]: math.ceil(r["count"] / BLOCK_VECTORS) for r in sizes}
    count = F.lit(1)
    if blocks:
        count = F.coalesce(F.create_map(*[F.lit(v) for pair in blocks.items() for v in pair])[F.col("shard")], count)
    split = dealt.withColumn("blocks", count).withColumn("block", F.expr("cast(pmod(xxhash64(node, 1), blocks) as int)"))
    pairs = F.expr("""case when blocks = 1 then array(struct(-1 as low, -1 as high)) else
        transform(sequence(0, blocks - 1), b -> struct(least(b, block) as low, greatest(b, block) as high)) end""")
    return split.withColumn("pair", F.explode(pairs)).select("node", "weight", "unit", "shard", "home", "block", "pair.low", "pair.high")


def _true_links(nodes: DataFrame, asked: list, least: float) -> dict[int, int]:
    """Number of other nodes that each asked node links with, against all nodes."""
    units = _by_size(asked)
    ids = {size: np.array([r["node"] for r in asked if len(r["unit"]) == size]) for size in units}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for size, rows in pdf.groupby(pdf["unit"].map(len)):
                if size in units:
                    near = units[size] @ np.stack(rows["unit"].to_numpy()).T >= least
                    near &= ids[size][:, None] != rows["node"].to_numpy()
                    yield pd.DataFrame({"node": ids[size], "n": near.sum(axis=1)}).query("n > 0")

    counts = nodes.select("node", "unit").mapInPandas(compare, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))
    return {r["node"]: r["n"] for r in counts.collect()}


def _by_size(rows: list) -> dict[int, np.ndarray]:
    sizes: dict[int, list] = {}
    for row in rows:
        sizes.setdefault(len(row["unit"]), []).append(row["unit"])
    return {size: np.array(units) for size, units in sizes.items()}


def linked_nodes(nodes: DataFrame, least: float) -> tuple[DataFrame, float]:
    """``node, home, near, links, group`` from every task of the search, and the audited recall."""
    total = nodes.count()
    sample = nodes.orderBy(F.xxhash64("node")).select("node", "unit", "weight").limit(SAMPLE_VECTORS).collect()
    shards = max(1, math.ceil(total / SHARD_VECTORS))
    units = _by_size(sample)
    lengths = {r["n"] for r in nodes.select(F.size("unit").alias("n")).distinct().collect()}
    middles = {n: _leaders(centroids(units[n], shards)) if n in units else np.ones((1, n)) / math.sqrt(n) for n in lengths}
    true = _true_links(nodes, sample[:AUDITED_VECTORS], least)
    visited = FIRST_SHARDS
    while True:
        tasks = _in_tasks(_dealt(nodes, middles, least, visited)).groupBy("shard", "low", "high")
        links = stored(tasks.applyInPandas(_searcher(least), "node long, home boolean, near long, links long, group long"), "vector-links")
        asked = links.filter(F.col("home") & F.col("node").isin(list(true))).groupBy("node").agg(F.sum("near").alias("n")).collect()
        found = {r["node"]: r["n"] for r in asked}
        recall = float(np.mean([min(1.0, found.get(node, 0) / n) for node, n in true.items()])) if true else 1.0
        if recall >= LEAST_RECALL or all(len(m) <= visited for m in middles.values()):
            return links, recall
        visited *= 2


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = LEAST_COSINE) -> DataFrame:
    """One row per input row: ``key``, ``n_links`` (other vectors within ``least``), ``component_id``
    (smallest key reachable by links, itself included), ``kept`` and the ``audited_recall``."""
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("v"))
    units = stored(_unit_vectors(rows).withColumn("node", F.xxhash64("unit")), "vector-units")
    equal = units.groupBy("node").agg(F.first("unit").alias("unit"), F.count(F.lit(1)).alias("weight"), F.min("key").alias("first"))
    nodes = stored(equal, "vector-nodes")
    links, recall = linked_nodes(nodes, least)
    edges = links.filter("node != `group`").select(F.col("group").alias("owner"), F.col("node").alias("owned"))
    named = nodes.drop("unit").join(connected_components(edges), "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    counted = (
        named.join(firsts, "component")
        .join(links.filter("home").groupBy("node").agg(F.sum("links").alias("links")), "node")
        .select("node", (F.col("links") + F.col("weight") - 1).alias("n_links"), "component_id")
    )
    linked = units.select("key", "node").join(counted, "node").select("key", "n_links", "component_id")
    alone = rows.filter(~F.coalesce(F.expr(_USABLE), F.lit(False))).select(
        "key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id")
    )
    return linked.unionByName(alone).select(
        F.col("key").alias(key), "n_links", "component_id",
        F.col("key").eqNullSafe(F.col("component_id")).alias("kept"), F.lit(recall).alias("audited_recall"),
    )
