"""An own copy of a published release, from archives that are whole, cut short or missing."""

from __future__ import annotations

import json
import os
import zipfile

from registrylake import schemas
from registrylake.sources import mirror


def document(cnpj, **fields):
    return json.dumps({name: fields.get(name) for name in schemas.DOCUMENT_FIELDS} | {"cnpj": cnpj}, ensure_ascii=False, separators=(",", ":"))


def test_entries_are_read_where_they_lie(spark, scratch, monkeypatch):
    monkeypatch.setattr(mirror, "ENTRIES", 2)
    names = [f"11{i:012d}" for i in range(5)]
    with zipfile.ZipFile(f"{scratch}/11.zip", "w") as archive:
        for i, name in enumerate(names):
            archive.writestr(f"{name}.json", document(name), zipfile.ZIP_DEFLATED if i % 2 else zipfile.ZIP_STORED)
    checked = spark.createDataFrame([(f"{scratch}/11.zip", "ok", 5)], "path string, status string, entries bigint")
    assert sorted(len(r["starts"]) for r in mirror.entry_places(checked).collect()) == [1, 2, 2]
    assert sorted(r["cnpj"] for r in mirror.read_documents(checked).collect()) == names
