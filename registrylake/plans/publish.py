"""Incremental publishing: diff freshly built documents against the fingerprint state,
write only changed documents to the per-key store, then advance the state.

Order of effects (``publish_incremental``):

1. the change set is computed and *written* to a table, so lazy recomputation or task
   retries cannot alter what gets published;
2. the changed documents are written to the store from that table, on executors;
3. only after every write succeeded is the next state saved, as a new version that never
   overwrites the version that was read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrylake.functions import text
from registrylake.operators import changes as chg
from registrylake.operators import documents as docs
from registrylake.plans.documents import DOCUMENT_TABLES
from registrylake.session import fresh_dir
from registrylake.sources import keyed_store, state as state_store
from registrylake.sources.snapshot import read_table, read_tables

DEFAULT_RUN_TS = "2025-01-15 12:00:00"


def _items(spark: SparkSession, root: str) -> DataFrame:
    return docs.build_documents(read_tables(spark, root, DOCUMENT_TABLES)).filter(F.col("cnpj").isNotNull())


def _prior_state(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "doc_hashes")


def detect_changes(spark: SparkSession, root: str) -> DataFrame:
    return chg.detect_changes(_items(spark, root), _prior_state(spark, root))


def change_summary(spark: SparkSession, root: str) -> DataFrame:
    return chg.change_summary(detect_changes(spark, root))


def upsert_fingerprints(spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    state = _prior_state(spark, root)
    return chg.upsert_fingerprints(state, detect_changes(spark, root), run_ts)


def detect_removed_keys(spark: SparkSession, root: str) -> DataFrame:
    return chg.detect_removed_keys(_prior_state(spark, root), read_table(spark, root, "estabelecimento"))


def persist_state(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Round trip of the state through a versioned store: save, then load the latest."""
    state_root = state_root or fresh_dir(spark, "state")
    state_store.save_state(_prior_state(spark, root), state_root)
    return state_store.load_state(spark, state_root)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` stored at ``path`` and read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_bodies(changed: DataFrame, items: DataFrame) -> DataFrame:
    """``changed`` keys ``(cnpj, hash, change)`` with the document text ``json`` of that hash,
    the smallest if there are several.

    ``changed`` should be a stored table: Spark then knows its size and, when few documents
    changed, sends the keys to the bodies instead of shuffling every body."""
    bodies = items.select(F.col("cnpj").alias("_cnpj"), F.col("hash").alias("_hash"), "json")
    return (
        changed.join(bodies, (F.col("cnpj") == F.col("_cnpj")) & (changed["hash"] == F.col("_hash")))
        .groupBy("cnpj", "hash", "change")
        .agg(F.min("json").alias("json"))
    )


def publish_incremental(
    spark: SparkSession,
    items: DataFrame,
    state: DataFrame,
    store: str,
    state_root: str,
    work: str,
    run_ts=DEFAULT_RUN_TS,
    version: int | None = None,
) -> DataFrame:
    """Publish the changes of ``items`` against ``state``; returns ``(cnpj, change)``.

    ``items`` is read twice, first keys and hashes, then the changed bodies, so it should be
    a stored table.
    ``state`` is what ``state_root`` holds, if it holds any; then only the changed rows are added to it, as
    ``version`` when given, else as the next version number.
    Raises (leaving the saved state untouched) when any document write fails."""
    work = work.rstrip("/")
    changed = written(chg.changed_keys(chg.detect_changes(items, state)), f"{work}/changed_keys")
    fixed = written(with_bodies(changed, items), f"{work}/change_set")
    keyed_store.assert_all_written(keyed_store.write_keyed_json(fixed, store))
    if state_store.latest_complete_version(state_root) is None:
        state_store.save_state(chg.upsert_fingerprints(state, changed, run_ts), state_root)
    else:
        state_store.save_changes(chg.changed_rows(changed, run_ts), state_root, version)
    return changed.select("cnpj", "change")


def publish_changes(
    spark: SparkSession,
    root: str,
    store: str | None = None,
    state_root: str | None = None,
    run_ts=DEFAULT_RUN_TS,
) -> DataFrame:
    """Publish new or changed documents of the snapshot to ``store``.

    The prior state is the latest complete version under ``state_root`` when there is one,
    else the snapshot's ``doc_hashes`` table."""
    work = fresh_dir(spark, "publish")
    store = store or f"{work}/store"
    state_root = state_root or f"{work}/state"
    if state_store.latest_complete_version(state_root) is not None:
        state = state_store.load_state(spark, state_root)
    else:
        state = _prior_state(spark, root)
    items = written(_items(spark, root), f"{work}/documents")
    return publish_incremental(spark, items, state, store, state_root, work, run_ts)


def verify_store(items: DataFrame, keys: DataFrame, store: str) -> DataFrame:
    """Compare the stored document of each requested key with a fresh build.

    Both sides are whitespace-normalised and fingerprinted; a key passes when the stored
    fingerprint equals the fingerprint of one of its built documents. Returns ``(cnpj,
    local_hash, remote_hash, ok, note)``."""
    wanted = keys.select("cnpj").distinct()
    remote = keyed_store.read_keyed_json(wanted, store)
    # Text that is no JSON object is fingerprinted as it is, so it differs from any document.
    canonical = F.when(text.is_json_object("json"), text.normalize_json("json")).otherwise(F.col("json"))
    remote = remote.select(
        "cnpj", "found",
        F.when(F.col("found"), docs.fingerprint(canonical)).alias("remote_hash"),
    )
    local = (
        items.join(wanted, "cnpj", "left_semi")
        .groupBy("cnpj")
        .agg(F.collect_set("hash").alias("local_hashes"), F.min("hash").alias("any_hash"))
    )
    j = remote.join(local, "cnpj", "left")
    matched = F.coalesce(F.array_contains(F.col("local_hashes"), F.col("remote_hash")), F.lit(False))
    ok = F.col("found") & matched
    return j.select(
        "cnpj",
        F.when(~F.col("found"), F.lit("-"))
        .when(matched, F.col("remote_hash"))
        .otherwise(F.coalesce(F.col("any_hash"), F.lit("-")))
        .alias("local_hash"),
        F.when(F.col("found"), F.col("remote_hash")).otherwise(F.lit("-")).alias("remote_hash"),
        ok.alias("ok"),
        F.when(~F.col("found"), F.lit("document missing from store"))
        .when(F.col("local_hashes").isNull(), F.lit("key not in snapshot"))
        .when(~matched, F.lit("stored document differs from rebuilt document"))
        .otherwise(F.lit(""))
        .alias("note"),
    )


def assert_verified(report: DataFrame) -> int:
    """Count passing keys; raise when any key fails."""
    r = report.agg(F.count_if("ok").alias("passed"), F.count_if(~F.col("ok")).alias("failed")).first()
    if r["failed"]:
        raise RuntimeError(f"verification failed for {r['failed']} keys ({r['passed']} passed)")
    return r["passed"]


def utc_iso(run_ts) -> str:
    ts = dt.datetime.fromisoformat(str(run_ts))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
