"""The registry's history: which rows held in which months, merged from monthly full snapshots.

Every distinct row has one validity range for each unbroken run of snapshots that hold it: from the
first day of the run's first month up to, not including, the first day after its last month. A row of
the newest snapshot is open (``valid_to`` is NULL). For any month ``m`` the rows with ``valid_from <= m``
and ``valid_to`` NULL or later are exactly that month's distinct rows.

Layout under the history's root: ``month=<YYYY-MM>/attempt=<id>/open=<true|false>/``. A month holds the
rows open after it and those that ended with it, so a new month reads the last month's open rows
and the snapshot, and never earlier ranges. One Spark write adds a month, and its ``_SUCCESS`` marker makes
it count: after a failure the history is what it was, and the next attempt writes beside the failed
one. A month that the history already holds is not merged again.

Rows are compared on all columns, with NULL equal to NULL, by one grouping of old and new rows; repeated
rows are combined before they are shuffled.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrylake.sources import fs
from registrylake.sources.lake import is_complete

_MONTH = re.compile(r"\d{4}-(0[1-9]|1[0-2])")
RANGE = ["valid_from", "valid_to"]


def _month_start(month: str) -> Column:
    if not _MONTH.fullmatch(month):
        raise ValueError(f"month must be YYYY-MM, got {month!r}")
    return F.lit(f"{month}-01").cast("date")


def stored_months(root: str) -> dict[str, str]:
    """Folder of each month that the history holds, oldest first."""
    filesystem, base = fs.resolve(root)
    found = {}
    for name in fs.list_dirs(filesystem, base):
        month = name.removeprefix("month=")
        if month != name and _MONTH.fullmatch(month):
            attempts = [fs.join(root, name, a) for a in fs.list_dirs(filesystem, fs.join(base, name)) if a.startswith("attempt=")]
            complete = [a for a in attempts if is_complete(a)]
            if complete:
                found[month] = complete[0]
    return dict(sorted(found.items()))


def add_month(history: str, month: str, snapshot: DataFrame) -> bool:
    """Merge ``month``'s full snapshot into the history under ``history``. Months come oldest first;
    False when the history already holds this one, which leaves it as it is."""
    start, known = _month_start(month), stored_months(history)
    if month in known:
        return False
    last = max(known, default=None)
    if last is not None and month < last:
        raise ValueError(f"{month} is older than {last}, the newest month of the history")
    columns = snapshot.columns
    rows = snapshot.withColumns({"valid_from": F.lit(None).cast("date"), "held": F.lit(True)})
    if last is not None:
        before = _read(snapshot.sparkSession, [known[last]], snapshot.schema).filter("open").drop("open", "valid_to")
        rows = rows.unionByName(before.withColumn("held", F.lit(False)))
    # A row's texts are shuffled as one value: many short columns would take half as much space again.
    texts = [f.name for f in snapshot.schema if f.dataType == T.StringType()]
    others = [c for c in columns if c not in texts]
    packed = rows.select(F.to_json(F.array(*texts).cast("array<string>")).alias("_texts"), *others, "valid_from", "held")
    ranges = packed.groupBy("_texts", *others).agg(F.min("valid_from").alias("since"), F.max("held").alias("open"))
    ranges = ranges.withColumn("_texts", F.from_json("_texts", "array<string>"))
    ranges = ranges.select(*(F.col("_texts")[texts.index(c)].alias(c) if c in texts else c for c in columns), "since", "open")
    ended = F.add_months(_month_start(last), 1) if last else F.lit(None).cast("date")
    ranges.select(
        *columns, F.coalesce("since", start).alias("valid_from"), F.when(~F.col("open"), ended).alias("valid_to"), "open"
    ).write.partitionBy("open").option("compression", "zstd").parquet(fs.join(history, f"month={month}", f"attempt={uuid.uuid4().hex}"))
    return True


def _read(spark: SparkSession, folders: list[str], row: T.StructType) -> DataFrame:
    schema = T.StructType([*row.fields, *(T.StructField(c, T.DateType()) for c in RANGE), T.StructField("open", T.BooleanType())])
    parts = [spark.read.schema(schema).parquet(folder) for folder in folders]
    out = parts[0] if parts else spark.createDataFrame([], schema)
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_history(spark: SparkSession, history: str, row: T.StructType) -> DataFrame:
    """All rows with their validity ranges. ``row`` is the snapshots' schema."""
    months = stored_months(history)
    newest = [months[max(months)]] if months else []
    ended = _read(spark, list(months.values()), row).filter(~F.col("open"))
    return ended.unionByName(_read(spark, newest, row).filter("open")).drop("open")


def _held(month: str) -> Column:
    start = _month_start(month)
    return (F.col("valid_from") <= start) & (F.col("valid_to").isNull() | (F.col("valid_to") > start))


def rows_of_month(ranges: DataFrame, month: str) -> DataFrame:
    """The distinct rows that held in ``month``."""
    return ranges.filter(_held(month)).drop(*RANGE)


def changes_between(ranges: DataFrame, earlier: str, later: str, keys: list[str]) -> DataFrame:
    """What differs between two months: one row per key with a row that held in only one of them, with
    ``change`` (``added``, ``removed`` or ``changed``) and the ``columns`` whose values differ."""
    columns = [c for c in ranges.columns if c not in RANGE]
    moved = ranges.withColumns({"_old": _held(earlier), "_new": _held(later)}).filter("_old != _new")
    # Rows shuffled by key serve both groupings, so they move once.
    moved = moved.repartition(*keys)
    # A row that vanished and came back has two ranges, but did not change.
    moved = moved.groupBy(*columns).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new")).filter("_old != _new")
    began = F.col("_new")
    values = [c for c in columns if c not in keys]
    # A column differs when its smallest or largest value among the new rows is not that among the old.
    sides = [F.struct(*(f(F.when(side, F.struct(c))).alias(n) for n, f in (("low", F.min), ("high", F.max)))) for c in values for side in (began, ~began)]
    pairs = {c: (sides[2 * n], sides[2 * n + 1]) for n, c in enumerate(values)}
    found = moved.groupBy(*keys).agg(
        F.max(began).alias("_new"), F.max(~began).alias("_old"),
        F.array_compact(F.array(*(F.when(~new.eqNullSafe(old), F.lit(c)) for c, (new, old) in pairs.items()))).alias("columns"),
    )
    both = F.col("_new") & F.col("_old")
    change = F.when(both, "changed").when(F.col("_new"), "added").otherwise("removed")
    return found.select(*keys, change.alias("change"), F.when(both, F.col("columns")).otherwise(F.array().cast("array<string>")).alias("columns"))
