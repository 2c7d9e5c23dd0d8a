"""Readers and writers: the raw CSV dump, the partitioned lake, NDJSON exports, portal
links, ZIP archives and unpacking, shard appending."""

from __future__ import annotations

import glob
import hashlib
import json
import os
import re
import zipfile

import pytest
from pyspark.sql import functions as F
from registrylake.functions import text
from registrylake.operators import documents
from registrylake.plans import documents as doc_jobs
from registrylake.sources import  links, ndjson


def write_bytes(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_ndjson_export_and_lenient_read(spark, sf001, scratch):
    out = os.path.join(scratch, "nd")
    items = ndjson.exportable(doc_jobs.build_documents(spark, sf001))
    ndjson.write_ndjson(items, out)
    counts = {r["cnpj_prefix"]: r["documents"] for r in ndjson.count_lines_by_prefix(spark, out).collect()}
    assert sum(counts.values()) == items.count() and all(len(p) == 2 for p in counts)
    # made-up junk lines around a wrapped and a bare document
    doc = items.filter(F.col("cnpj").isNotNull()).first()
    lines = [
        json.dumps({"json_output": json.loads(doc["json"])}, ensure_ascii=False),
        doc["json"],
        "",
        "   ",
        doc["json"][: len(doc["json"]) // 2],
        '{"razao_social":"X"}',
        doc["json"] + " trailing",
    ]
    write_bytes(os.path.join(scratch, "mixed", "part.json"), ("\n".join(lines) + "\n").encode("utf-8"))
    got = ndjson.read_ndjson(spark, os.path.join(scratch, "mixed")).collect()
    assert [r["cnpj"] for r in got] == [doc["cnpj"], doc["cnpj"]]
    assert all(r["json"] == doc["json"] for r in got)


def test_ndjson_keeps_whole_documents_of_single_object_lines(spark, scratch):
    lines = [  # made up for the test
        '\t{"z": 1, "cnpj": "1", "a": [true, null, " b \\t\\n c "]} \t',
        '{"cnpj":"2"} {"cnpj":"3"}', '{"cnpj":"4"},{"cnpj":"5"}', '{"cnpj":"6"}}', '{"cnpj":"6"}]', '{"cnpj":7}', '[{"cnpj":"8"}]',
        '{"json_output": {"cnpj": "9", "q": "say \\" x \\" \\\\t end\\\\ ", "e": " "}, "other": 1}', '{"json_output":null,"cnpj":"10"}',
    ]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(os.path.join(scratch, "lines"))
    got = {r["cnpj"]: r["json"] for r in ndjson.read_ndjson(spark, os.path.join(scratch, "lines")).collect()}
    assert got == {
        "1": '{"z":1,"cnpj":"1","a":[true,null,"b c"]}',
        "9": '{"cnpj":"9","q":"say \\" x \\" \\\\t end\\\\","e":""}',
    }


def test_ndjson_lines_are_parsed_once(spark, scratch):
    spark.createDataFrame([('{"cnpj":"1"}',)], "value string").write.text(os.path.join(scratch, "lines"))
    plan = ndjson.read_ndjson(spark, os.path.join(scratch, "lines"))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"parse_?json\(value#", plan, re.IGNORECASE)) == 1, plan


def test_white_space_of_compact_json_is_collapsed_everywhere(spark):
    spaces = [" ", "  ", *"\t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u200a\u2028\u2029\u202f\u205f\u3000"]
    values = [v for x in spaces for v in (f"a{x}b", f"{x}a", f"a{x}", f"é{x}{x}b", f'"{x}"')] + ["a–b", "a\\b", ""]
    rows = [(json.dumps({"v": v}, ensure_ascii=False, separators=(",", ":")), v) for v in values]
    frame = spark.createDataFrame(rows, "json string, v string")
    got = frame.select("v", text.normalize_json("json").alias("json"), text.collapse_whitespace("v").alias("want")).collect()
    assert [json.loads(r["json"])["v"] for r in got] == [r["want"] for r in got]


def test_ndjson_files_are_compressed(spark, scratch):
    lines = [("07", f'{{"cnpj":"{n:014d}","razao_social":"EMPRESA"}}') for n in range(2000)]
    ndjson.write_ndjson(spark.createDataFrame(lines, "cnpj_prefix string, json string"), f"{scratch}/nd")
    size = sum(os.path.getsize(f) for f in glob.glob(f"{scratch}/nd/cnpj_prefix=07/part-*"))
    assert size < sum(len(line) for _, line in lines) / 4
    assert sorted(r["value"] for r in spark.read.text(f"{scratch}/nd").collect()) == [line for _, line in lines]


def test_references_follow_the_standard_rules(spark):
    from urllib.parse import urljoin

    base = "https://host.example/a/b/page.html?x=1#top"
    refs = ["c.zip", "../c.zip", "/x/../c.zip", "//other.example/a/../b.zip", "ftp://other.example/c.zip", "?f=c.zip", "#c.zip", ".zip", "../../../c.zip"]
    rows = spark.createDataFrame([(base, r) for r in refs], "base string, ref string")
    got = {r["ref"]: r["url"] for r in rows.select("ref", links.resolve_reference(F.col("base"), F.col("ref")).alias("url")).collect()}
    assert got == {r: urljoin(base, r) for r in refs} | {"//other.example/a/../b.zip": "https://other.example/b.zip"}


def test_release_links(spark):
    # made-up portal page with every link form
    html = """
    <a href="Empresas0.zip">a</a> <A HREF="./sub/../Socios1.ZIP">b</A>
    <a href="../2024-12/Simples.zip">c</a> <a href='Single.zip'>d</a> <a href="">e</a>
    <a href="x.zip.sha256">f</a> <a href="doc.pdf">g</a> <a href="/root/Abs.zip">h</a>
    <a href="HTTPS://mirror.test/full/Cnaes.zip">i</a> <a href="Empresas0.zip">again</a>
    <a data-href="Fake.zip">j</a>
    """
    pages = spark.createDataFrame([("https://portal.test/dados/2025-01/", html)], "url string, html string")
    got = {r["url"]: r["file_name"] for r in links.extract_release_links(pages).collect()}
    assert got == {
        "https://portal.test/dados/2025-01/Empresas0.zip": "Empresas0.zip",
        "https://portal.test/dados/2025-01/Socios1.ZIP": "Socios1.ZIP",
        "https://portal.test/dados/2024-12/Simples.zip": "Simples.zip",
        "https://portal.test/root/Abs.zip": "Abs.zip",
        "HTTPS://mirror.test/full/Cnaes.zip": "Cnaes.zip",
    }
