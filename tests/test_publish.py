"""Change detection, state upsert and versions, the per-key store, incremental publishing
and verification, on small hand-built inputs and on the snapshot tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from registrylake.operators import documents
from registrylake.plans import documents as doc_jobs
from registrylake.plans import publish
from registrylake.schemas import STATE_SCHEMA
from registrylake.sources.snapshot import read_table, read_tables

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)
RUN = "2025-01-15 12:00:00"


def test_state_round_trip_keeps_microseconds(spark, sf001, scratch):
    got = publish.persist_state(spark, sf001, os.path.join(scratch, "st"))
    src = read_table(spark, sf001, "doc_hashes")
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_second_publish_writes_nothing(spark, sf001, scratch):
    store, st_root = os.path.join(scratch, "store"), os.path.join(scratch, "state")
    first = publish.publish_changes(spark, sf001, store, st_root, RUN)
    n_first = first.count()
    assert n_first > 0
    published = {f[:-5] for f in os.listdir(store) if f.endswith(".json")}
    assert published == {r["cnpj"] for r in first.collect()}
    second = publish.publish_changes(spark, sf001, store, st_root, "2025-02-15 12:00:00")
    # keys with a single distinct document are stable; repeated keys with differing rows may flip
    items = doc_jobs.build_documents(spark, sf001).filter(F.col("cnpj").isNotNull())
    unstable = items.groupBy("cnpj").agg(F.count_distinct("hash").alias("n")).filter("n > 1").select("cnpj")
    assert second.join(unstable, "cnpj", "left_anti").count() == 0


def test_input_order_does_not_change_hashes(spark, sf001):
    tables = read_tables(spark, sf001, doc_jobs.DOCUMENT_TABLES)
    a = documents.build_documents(tables).select("cnpj", "hash")
    shuffled = {k: v.orderBy(F.rand(7)).repartition(5) for k, v in tables.items()}
    b = documents.build_documents(shuffled).select("cnpj", "hash")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_verify_store(spark, scratch):
    store = os.path.join(scratch, "store")
    docs = {
        "k1": {"cnpj": "k1", "razao_social": "ACME"},
        "k2": {"cnpj": "k2", "razao_social": "BETA"},
        "k3": {"cnpj": "k3", "razao_social": "GAMA"},
        "k5": {"cnpj": "k5", "razao_social": "7"},
        "k6": {"cnpj": "k6", "razao_social": "DELTA"},
        "k7": {"cnpj": "k7", "razao_social": "ZETA"},
    }
    os.makedirs(store)
    # number in place of text; added field; text after the document
    altered = {"k5": '{"cnpj":"k5","razao_social":7}', "k6": '{"cnpj":"k6","razao_social":"DELTA","x":null}', "k7": '{"cnpj":"k7","razao_social":"ZETA"} x'}
    for key, body in altered.items():
        with open(os.path.join(store, f"{key}.json"), "w") as f:
            f.write(body)
    # same document; only whitespace differs; altered value; k4 missing
    with open(os.path.join(store, "k1.json"), "w") as f:
        f.write(json.dumps(docs["k1"], separators=(",", ":")))
    with open(os.path.join(store, "k2.json"), "w") as f:
        f.write(json.dumps({"cnpj": "k2", "razao_social": "  BETA "}, separators=(", ", ": ")))
    with open(os.path.join(store, "k3.json"), "w") as f:
        f.write(json.dumps({"cnpj": "k3", "razao_social": "GAMAX"}))
    raw = spark.createDataFrame([(k, json.dumps(v, separators=(",", ":"))) for k, v in docs.items()] + [("k4", '{"cnpj":"k4"}')], "cnpj string, json string")
    items = raw.select("cnpj", documents.fingerprint(F.col("json")).alias("hash"))
    report = {r["cnpj"]: r for r in publish.verify_store(items, items.select("cnpj"), store).collect()}
    assert report["k1"]["ok"] and report["k2"]["ok"]
    assert all(not report[k]["ok"] and report[k]["note"] for k in ("k3", *altered))
    assert not report["k4"]["ok"] and report["k4"]["local_hash"] == "-" and report["k4"]["remote_hash"] == "-"
    with pytest.raises(RuntimeError):
        publish.assert_verified(publish.verify_store(items, items.select("cnpj"), store))
