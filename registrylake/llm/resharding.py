"""Resharding with the fewest bytes moved: a minimum-cost flow from old shards to new ones.

Documents lie in old shards of uneven size; new shards have given capacities, equal ones by
default. The first new shards take over the old ones in order of name. Each old shard is cut
into blocks by a hash of the row, and only the sizes of the blocks reach the driver: a fixed
number, dealt evenly to the old shards. A flow network with free arcs from each old shard to its successor
and arcs of cost one a byte to all others gives the bytes that every pair of shards exchanges.
Whole blocks then fill those amounts, largest first, and a last pass evens out what their sizes
leave over. Rows find their shard through their block, so texts move once, into their files.

Odd input: a NULL text counts as no bytes; a NULL old shard is a shard of its own; rows that are
equal throughout share a block; an empty table gives no files and no rows. Columns named like the
results (``shard``, ``moved``, ``slot``) are replaced by them, also when one of them names the old shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from registrylake.llm.common import stored
from registrylake.session import fresh_dir

#: Bytes that a row takes besides its text.
ROW_BYTES = 16
#: Blocks over all old shards together; each has at least one.
BLOCKS = 1 << 15
#: Written files whose starts are sent to every task; beyond it, rows are joined with them by shuffling.
BROADCAST_FILES = 100_000


def row_bytes(text: str = "text") -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def minimum_cost_flow(supply: Sequence[int], capacity: Sequence[int]) -> dict[tuple[int, int], int]:
    """Bytes from each old shard to each new one. Staying (same number) is free and every other
    byte costs one, so successive cheapest paths first fill the free arcs, then the others. All
    arcs between different shards cost the same, which makes every remaining path as cheap as any."""
    flow: dict[tuple[int, int], int] = {}
    left, room = list(supply), list(capacity)
    for i in range(min(len(left), len(room))):
        if stay := min(left[i], room[i]):
            flow[i, i] = stay
            left[i] -= stay
            room[i] -= stay
    givers = [i for i, n in enumerate(left) if n]
    takers = [j for j, n in enumerate(room) if n]
    while givers and takers:
        i, j = givers[-1], takers[-1]
        moved = min(left[i], room[j])
        flow[i, j] = flow.get((i, j), 0) + moved
        left[i] -= moved
        room[j] -= moved
        if not left[i]:
            givers.pop()
        if not room[j]:
            takers.pop()
    return flow


def place_blocks(blocks: dict[tuple[int, int], int], capacity: Sequence[int]) -> dict[tuple[int, int], int]:
    """New shard of each ``(old shard, block)``, following the flow."""
    supply = [0] * (1 + max((i for i, _ in blocks), default=-1))
    for (i, _), size in blocks.items():
        supply[i] += size
    wanted: dict[int, dict[int, int]] = defaultdict(dict)
    for (i, j), amount in minimum_cost_flow(supply, capacity).items():
        wanted[i][j] = amount
    placed, filled, held = {}, [0] * len(capacity), defaultdict(list)
    for (i, block), size in sorted(blocks.items(), key=lambda x: (-x[1], x[0])):
        open_to = wanted[i] or {i % len(capacity): 0}
        j = max(open_to, key=lambda k: (open_to[k], k == i, -k))
        open_to[j] = open_to[j] - size
        placed[i, block] = j
        filled[j] += size
        held[j].append((size, i, block))
    # Even out: move the block nearest half the gap from the fullest to the emptiest shard.
    for _ in range(len(blocks)):
        over = [f - c for f, c in zip(filled, capacity, strict=True)]
        high, low = over.index(max(over)), over.index(min(over))
        gap = over[high] - over[low]
        best = min(held[high], key=lambda b: abs(2 * b[0] - gap), default=(0, 0, 0))
        if not 0 < best[0] < gap:
            break
        held[high].remove(best)
        held[low].append(best)
        filled[high] -= best[0]
        filled[low] += best[0]
        placed[best[1], best[2]] = low
    return placed


def assign_shards(docs: DataFrame, old_shard: str, shards: int, text: str = "text", out: str = "shard", capacities: Sequence[int] | None = None, blocks: int = BLOCKS) -> DataFrame:
    """``docs`` with the new shard (0 to ``shards - 1``) as ``out`` and ``moved``, whether the row
    leaves its old shard. ``old_shard`` names the column that tells where a row lies."""
    spark = docs.sparkSession
    label = F.col(old_shard).cast("string")
    each = max(1, blocks // max(1, docs.agg(F.approx_count_distinct(label)).first()[0]))
    marked = docs.withColumns({"_old": F.concat(F.when(label.isNull(), "0").otherwise("1"), F.coalesce(label, F.lit(""))),
                               "_block": F.pmod(F.xxhash64(*docs.columns), F.lit(each)).cast("int")}).drop(out, "moved", "slot")
    sizes = marked.groupBy("_old", "_block").agg(F.sum(row_bytes(text)).alias("n")).collect()
    number = {name: i for i, name in enumerate(sorted({r["_old"] for r in sizes}))}
    total = sum(r["n"] for r in sizes)
    capacity = list(capacities or [(total + k) // shards for k in range(shards)])
    placed = place_blocks({(number[r["_old"]], r["_block"]): r["n"] for r in sizes}, capacity)
    names = {i: name for name, i in number.items()}
    plan = spark.createDataFrame([(names[i], b, j, i != j) for (i, b), j in placed.items()], f"_old string, _block int, {out} int, moved boolean")
    # One row a block: their number is fixed.
    return marked.join(F.broadcast(plan), ["_old", "_block"]).drop("_old", "_block")


def write_shards(docs: DataFrame, path: str, shard: str = "shard") -> None:
    """Writes rows into one folder a shard; a large shard is split over several tasks and files."""
    docs.hint("rebalance", shard).write.partitionBy(shard).parquet(path)


def read_shards(docs: DataFrame, shard: str = "shard") -> DataFrame:
    """Rows of written shards with ``slot``, their place in the shard: files in order of name, rows
    in order of place in the file."""
    placed = docs.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    files = placed.groupBy(shard, "_file").agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy(shard).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = stored(files.select("_file", before.alias("_start")), "shard-files")
    if starts.count() <= BROADCAST_FILES:
        starts = F.broadcast(starts)
    return placed.join(starts, "_file").withColumn("slot", F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")


def reshard(docs: DataFrame, old_shard: str, shards: int, text: str = "text", path: str | None = None) -> DataFrame:
    """Moves ``docs`` into ``shards`` new shards of near equal bytes, written under ``path`` (a fresh
    folder in the shared directory by default), and returns them with ``shard``, ``moved``, ``slot``."""
    out = path or fresh_dir(docs.sparkSession, "shards")
    assigned = assign_shards(docs, old_shard, shards, text)
    write_shards(assigned, out)
    return read_shards(docs.sparkSession.read.schema(assigned.schema).parquet(out))
