"""Data-quality checks over raw and staged tables: the key tests (not-null, unique),
referential integrity of every reference, and repeated-row measurement.

Each check is one aggregate over a pruned scan; unique tests and orphan counts shuffle only
the key column. Lookup targets are bounded code lists that Spark broadcasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrylake.functions import keys


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def key_tests(raw: dict[str, DataFrame]) -> list[tuple[str, str, str, DataFrame]]:
    """The twenty declared key tests as ``(test, table, column, failing rows)``."""
    staged_companies = raw["empresa"].filter(keys.valid_company_key("cnpj_basico")).select("cnpj_basico")
    staged_establishments = raw["estabelecimento"].filter(keys.valid_establishment_key()).select(
        keys.full_key().alias("cnpj_completo")
    )
    tests: list[tuple[str, str, str, DataFrame]] = []
    for t in ("empresa", "estabelecimento", "socio", "simples"):
        tests.append(("not_null", t, "cnpj_basico", not_null_failures(raw[t], "cnpj_basico")))
    tests.append(("unique", "empresa", "cnpj_basico", unique_failures(raw["empresa"].select("cnpj_basico"), "cnpj_basico")))
    for t in ("cnae", "municipio", "natureza", "qualificacao", "motivo", "pais"):
        tests.append(("not_null", t, "codigo", not_null_failures(raw[t], "codigo")))
        tests.append(("unique", t, "codigo", unique_failures(raw[t].select("codigo"), "codigo")))
    tests.append(("not_null", "stg_empresas", "cnpj_basico", not_null_failures(staged_companies, "cnpj_basico")))
    tests.append(("unique", "stg_empresas", "cnpj_basico", unique_failures(staged_companies, "cnpj_basico")))
    tests.append(
        ("not_null", "stg_estabelecimentos", "cnpj_completo", not_null_failures(staged_establishments, "cnpj_completo"))
    )
    return tests


def test_name(test: str, table: str, column: str) -> str:
    return f"{test}_{table}_{column}"


def _rows(source: DataFrame, tests: list[tuple[str, str, str, F.Column]]) -> DataFrame:
    """Report rows ``(test_name, table_name, column_name, test, failures)`` from one
    single-row aggregate ``source``; each test's count is a column expression over it."""
    return source.select(
        F.inline(F.array(*[
            F.struct(
                F.lit(test_name(test, table, column)).alias("test_name"), F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"), F.lit(test).alias("test"),
                F.coalesce(count, F.lit(0)).cast("bigint").alias("failures"),
            )
            for test, table, column, count in tests
        ]))
    )


def _key_profile(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value of ``column`` (the NULL value included) -- a partial
    aggregate, so only one record per value and task is shuffled."""
    return df.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))


def key_test_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Failure counts of the twenty key tests, each table read once: a table's not-null
    and unique tests (raw and staged) come from one aggregate over its key column."""
    k, n = F.col("_k"), F.col("_n")
    parts = []
    emp = _key_profile(raw["empresa"], "cnpj_basico").agg(
        F.sum(F.when(k.isNull(), n)).alias("nulls"),
        F.count_if(k.isNotNull() & (n > 1)).alias("repeated"),
        F.sum(F.when(k.isNull() & keys.valid_company_key(k), n)).alias("stg_nulls"),
        F.count_if(k.isNotNull() & keys.valid_company_key(k) & (n > 1)).alias("stg_repeated"),
    )
    est = raw["estabelecimento"].agg(
        F.count_if(F.col("cnpj_basico").isNull()).alias("nulls"),
        F.count_if(keys.valid_establishment_key() & keys.full_key().isNull()).alias("stg_nulls"),
    )
    parts.append(_rows(emp, [("not_null", "empresa", "cnpj_basico", F.col("nulls"))]))
    parts.append(_rows(est, [("not_null", "estabelecimento", "cnpj_basico", F.col("nulls"))]))
    for t in ("socio", "simples"):
        nulls = raw[t].agg(F.count_if(F.col("cnpj_basico").isNull()).alias("nulls"))
        parts.append(_rows(nulls, [("not_null", t, "cnpj_basico", F.col("nulls"))]))
    parts.append(_rows(emp, [("unique", "empresa", "cnpj_basico", F.col("repeated"))]))
    for t in ("cnae", "municipio", "natureza", "qualificacao", "motivo", "pais"):
        codes = _key_profile(raw[t], "codigo").agg(
            F.sum(F.when(k.isNull(), n)).alias("nulls"), F.count_if(k.isNotNull() & (n > 1)).alias("repeated")
        )
        parts.append(_rows(codes, [
            ("not_null", t, "codigo", F.col("nulls")), ("unique", t, "codigo", F.col("repeated")),
        ]))
    parts.append(_rows(emp, [
        ("not_null", "stg_empresas", "cnpj_basico", F.col("stg_nulls")),
        ("unique", "stg_empresas", "cnpj_basico", F.col("stg_repeated")),
    ]))
    parts.append(_rows(est, [("not_null", "stg_estabelecimentos", "cnpj_completo", F.col("stg_nulls"))]))
    return _union(parts)


def failing_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """``(test_name, failing_row, occurrences)`` of every key test in one frame: the
    failing row as JSON (NULL fields written) -- the whole row for a not-null test, the
    repeated value for a unique test with its number of occurrences."""
    parts = []
    for test, table, column, failing in key_tests(raw):
        fields = [c for c in failing.columns if c != "occurrences"]
        occurrences = F.col("occurrences") if test == "unique" else F.lit(1).cast("bigint")
        parts.append(failing.select(
            F.lit(test_name(test, table, column)).alias("test_name"),
            F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("failing_row"),
            occurrences.alias("occurrences"),
        ))
    return _union(parts)


def quality_report(raw: dict[str, DataFrame], store: str | None = None) -> DataFrame:
    """One row per key test with its failure count: not-null counts failing rows, unique
    counts distinct repeated values.

    When ``store`` is given, the failing rows of all tests are written in one job under
    ``<store>/test_name=<test_name>``, and the counts are read back from those stored rows
    (one per failing row or repeated value), so the raw tables are not scanned a second
    time. Without a store every table is read once by :func:`key_test_counts`."""
    if store is None:
        return key_test_counts(raw)
    spark = raw["empresa"].sparkSession
    failing_rows(raw).write.mode("overwrite").partitionBy("test_name").parquet(store)
    stored = spark.read.schema("failing_row string, occurrences bigint, test_name string").parquet(store)
    counts = stored.groupBy("test_name").agg(F.count(F.lit(1)).alias("_failures"))
    tests = spark.createDataFrame(
        [(test_name(test, table, column), table, column, test) for test, table, column, _ in key_tests(raw)],
        "test_name string, table_name string, column_name string, test string",
    )
    return tests.join(counts, "test_name", "left").select(
        "test_name", "table_name", "column_name", "test",
        F.coalesce(F.col("_failures"), F.lit(0)).cast("bigint").alias("failures"),
    )


def _orphans(name: str, refs: DataFrame, target: DataFrame) -> DataFrame:
    """``(check_name, refs, orphans)`` for reference values ``ref`` against target keys
    ``key``; targets are de-duplicated first so repeated keys never multiply references."""
    r = refs.filter(F.col("ref").isNotNull() & (F.col("ref") != ""))
    t = target.select(F.col("key")).filter(F.col("key").isNotNull()).distinct()
    j = r.join(t, r["ref"] == t["key"], "left")
    return j.agg(
        F.count(F.lit(1)).alias("refs"), F.count_if(F.col("key").isNull()).alias("orphans")
    ).select(F.lit(name).alias("check_name"), "refs", "orphans")


def _code_orphans(df: DataFrame, checks: list[tuple[str, Column, DataFrame]]) -> DataFrame:
    """Several code-list checks over one table in one pass: ``checks`` holds ``(name,
    reference expression, target codes as column key)``. Each de-duplicated code list is
    left-joined (bounded lists, so Spark broadcasts them) and one aggregate counts
    references and orphans of every check."""
    j = df.select(*[ref.alias(f"_r{i}") for i, (_, ref, _) in enumerate(checks)])
    for i, (_, _, target) in enumerate(checks):
        t = target.select(F.col("key").alias(f"_k{i}")).filter(F.col(f"_k{i}").isNotNull()).distinct()
        j = j.join(t, F.col(f"_r{i}") == F.col(f"_k{i}"), "left")
    counts = []
    for i in range(len(checks)):
        r = F.col(f"_r{i}")
        has_ref = r.isNotNull() & (r != "")
        counts += [F.count_if(has_ref).alias(f"_refs{i}"), F.count_if(has_ref & F.col(f"_k{i}").isNull()).alias(f"_orph{i}")]
    agg = j.agg(*counts)
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(f"_refs{i}").alias("refs"), F.col(f"_orph{i}").alias("orphans"))
        for i, (name, _, _) in enumerate(checks)
    ])))


def referential_integrity(raw: dict[str, DataFrame]) -> DataFrame:
    """Twelve reference checks with reference and orphan counts."""
    est, soc, simp, emp = raw["estabelecimento"], raw["socio"], raw["simples"], raw["empresa"]

    def codes_of(t: str) -> DataFrame:
        return raw[t].select(F.col("codigo").alias("key"))

    companies = emp.select(F.col("cnpj_basico").alias("key"))
    secondary = est.select(
        F.explode(F.split(F.col("cnaes_secundarios"), ",", -1)).alias("piece")
    ).select(F.trim(F.col("piece")).alias("ref"))
    partner_docs = soc.filter(F.col("identificador_socio") == "1").select(F.trim("cnpj_cpf_socio").alias("ref"))
    partner_docs = partner_docs.filter(keys.is_digits("ref", 14))
    establishment_keys = est.select(keys.full_key().alias("key"))
    checks = [
        _orphans("est_empresa", est.select(F.col("cnpj_basico").alias("ref")), companies),
        _orphans("socio_empresa", soc.select(F.col("cnpj_basico").alias("ref")), companies),
        _orphans("simples_empresa", simp.select(F.col("cnpj_basico").alias("ref")), companies),
        _code_orphans(est, [
            ("est_cnae", F.col("cnae_principal"), codes_of("cnae")),
            ("est_municipio", F.col("codigo_municipio"), codes_of("municipio")),
            ("est_motivo", F.col("motivo_situacao_cadastral"), codes_of("motivo")),
            ("est_pais", F.col("codigo_pais"), codes_of("pais")),
        ]),
        _orphans("est_cnae_sec", secondary, codes_of("cnae")),
        _code_orphans(soc, [
            ("socio_pais", F.col("codigo_pais"), codes_of("pais")),
            ("socio_qualificacao", F.col("qualificacao_socio"), codes_of("qualificacao")),
        ]),
        _orphans("empresa_natureza", emp.select(F.col("natureza_juridica").alias("ref")), codes_of("natureza")),
        _orphans("socio_partner_cnpj", partner_docs, establishment_keys),
    ]
    return _union(checks)


ROW_KEYS = {
    "empresa": ["cnpj_basico"],
    "simples": ["cnpj_basico"],
    "estabelecimento": ["cnpj_basico", "cnpj_ordem", "cnpj_dv"],
    "socio": [],
}


def repeated_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct rows, repeated rows and keys held by conflicting distinct rows.

    Exact repeats collapse in a partial aggregate before the shuffle, so a heavily repeated
    row costs one combined record per task."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    key_cols = ROW_KEYS[table]
    totals = distinct_rows.agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    if key_cols:
        key = keys.full_key(*key_cols) if len(key_cols) > 1 else F.col(key_cols[0])
        conflicts = (
            distinct_rows.select(key.alias("_key"))
            .filter(F.col("_key").isNotNull())
            .groupBy("_key").agg(F.count(F.lit(1)).alias("_d"))
            .agg(F.count_if(F.col("_d") > 1).alias("conflicting_keys"))
        )
    else:
        conflicts = None
    out = totals.select(
        F.lit(table).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
    )
    if conflicts is None:
        return out.withColumn("conflicting_keys", F.lit(None).cast("bigint"))
    # both sides are single-row aggregates; join them on the table name
    return out.join(conflicts.select(F.lit(table).alias("table_name"), "conflicting_keys"), "table_name")


def repeated_rows_report(raw: dict[str, DataFrame]) -> DataFrame:
    return _union([repeated_rows(raw[t], t) for t in ("empresa", "estabelecimento", "socio", "simples")])
