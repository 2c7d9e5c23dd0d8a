"""Establishment documents: one nested record per establishment row with its company,
tax regime, legal nature, municipality and partner list, serialised as compact JSON with a
fingerprint.

Plan shape: partners are aggregated per company *before* the join (one row per company),
so the three entity joins all run on ``cnpj_basico`` and share one hash partitioning of the
establishment side; the legal-nature and municipality lookups are bounded code tables that
Spark broadcasts. Partners never multiply establishment rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrylake import rules, schemas
from registrylake.functions import codes, dates, keys, text

# --------------------------------------------------------------------- field expressions


def doc_status(c="situacao_cadastral") -> Column:
    """Status label: code padded (or cut) to two characters, else the raw value."""
    v = F.col(c)
    return codes.decode(F.lpad(v, 2, "0"), rules.DOC_STATUS, v)


def doc_establishment_type(c="identificador_matriz_filial") -> Column:
    v = F.col(c)
    return codes.decode(v, rules.DOC_ESTABLISHMENT_TYPE, v)


def doc_size(c="porte_empresa") -> Column:
    v = F.col(c)
    return codes.decode(v, rules.DOC_SIZE, F.coalesce(v, F.lit("")))


def doc_phones() -> Column:
    """Phone 1, phone 2, then fax; an entry exists when its ddd or number is not NULL."""

    def entry(ddd: str, number: str, is_fax: bool) -> Column:
        return F.when(
            F.col(ddd).isNotNull() | F.col(number).isNotNull(),
            F.struct(
                F.coalesce(F.col(ddd), F.lit("")).alias("ddd"),
                F.coalesce(F.col(number), F.lit("")).alias("numero"),
                F.lit(is_fax).alias("is_fax"),
            ),
        )

    return F.array_compact(
        F.array(entry("ddd1", "telefone1", False), entry("ddd2", "telefone2", False), entry("ddd_fax", "fax", True))
    )


def doc_activities(c="cnaes_secundarios") -> Column:
    """Comma list to array, pieces kept exactly; NULL or '' gives an empty list."""
    v = F.col(c)
    return F.when(v.isNull() | (v == ""), F.array().cast("array<string>")).otherwise(
        F.split(v, ",", -1)
    )


def partner_entry(qual_desc: Column) -> Column:
    """One partner-list element from a raw partner row."""
    return F.struct(
        F.coalesce(F.col("nome_socio"), F.lit("")).alias("nome_socio"),
        F.coalesce(F.col("cnpj_cpf_socio"), F.lit("")).alias("cnpj_cpf_socio"),
        F.coalesce(qual_desc, F.lit("")).alias("qualificacao_socio"),
        dates.format_doc_date("data_entrada_sociedade").alias("data_entrada_sociedade"),
        codes.decode(
            "identificador_socio", rules.DOC_PARTNER_TYPE, F.coalesce(F.col("identificador_socio"), F.lit(""))
        ).alias("identificador_socio"),
        codes.decode("faixa_etaria", rules.DOC_AGE_BAND, F.coalesce(F.col("faixa_etaria"), F.lit(""))).alias(
            "faixa_etaria"
        ),
    )


# ----------------------------------------------------------------------------- partners


def enrich_partners(socio: DataFrame, qualificacao: DataFrame) -> DataFrame:
    """Every partner row with its qualification description ('' when unknown)."""
    q = qualificacao.select(F.col("codigo").alias("_q_codigo"), F.col("descricao").alias("_q_desc"))
    j = socio.join(q, socio["qualificacao_socio"] == q["_q_codigo"], "left")
    return j.select(
        *[socio[c] for c in schemas.RAW_COLUMNS["socio"]],
        F.coalesce(F.col("_q_desc"), F.lit("")).alias("qualificacao_descricao"),
    )


def nest_partners(socio: DataFrame, qualificacao: DataFrame) -> DataFrame:
    """One row per non-NULL company key with its sorted partner list ``qsa``.

    Sorting makes the list independent of input order, so fingerprints are stable. The
    aggregate combines map-side; only the final merge of one company's list is per key.
    """
    q = qualificacao.select(F.col("codigo").alias("_q_codigo"), F.col("descricao").alias("_q_desc"))
    rows = socio.filter(F.col("cnpj_basico").isNotNull()).join(
        q, F.col("qualificacao_socio") == q["_q_codigo"], "left"
    )
    return rows.groupBy("cnpj_basico").agg(
        F.sort_array(F.collect_list(partner_entry(F.col("_q_desc")))).alias("qsa")
    )


# ---------------------------------------------------------------------------- documents


def company_side(*tables: DataFrame) -> DataFrame:
    """``tables``, each keyed by ``cnpj_basico``, joined into one with the key as ``_key``; a
    key that any of them holds stays, NULL keys match nothing and go.

    Establishments then meet their company in a single join. When one company, or the NULL
    key, owns a large share of them, adaptive execution splits that partition over several
    tasks, which it cannot do in a chain of joins that share one shuffle."""
    first, *others = [t.filter(F.col("cnpj_basico").isNotNull()) for t in tables]
    for other in others:
        first = first.join(other, "cnpj_basico", "full_outer")
    return first.withColumnRenamed("cnpj_basico", "_key")


def _joined(tables: dict[str, DataFrame], partners: DataFrame | None = None) -> DataFrame:
    """Establishments left-joined to company, tax regime, legal nature, municipality and
    nested partners, all on exact text keys."""
    est = tables["estabelecimento"].alias("e")
    emp = tables["empresa"].select(
        "cnpj_basico", "razao_social", "natureza_juridica", "capital_social", "porte_empresa"
    )
    simp = tables["simples"].select(
        "cnpj_basico", "opcao_simples", "data_opcao_simples", "opcao_mei", "data_opcao_mei"
    )
    nat = tables["natureza"].select(F.col("codigo").alias("_nat_codigo"), F.col("descricao").alias("_nat_desc"))
    mun = tables["municipio"].select(F.col("codigo").alias("_mun_codigo"), F.col("descricao").alias("_mun_desc"))
    if partners is None:
        partners = nest_partners(tables["socio"], tables["qualificacao"])
    companies = company_side(emp, simp, partners.select("cnpj_basico", "qsa"))
    return (
        est.join(companies, F.col("e.cnpj_basico") == F.col("_key"), "left")
        .join(nat, F.col("natureza_juridica") == F.col("_nat_codigo"), "left")
        .join(mun, F.col("e.codigo_municipio") == F.col("_mun_codigo"), "left")
    )


def document_struct_columns() -> list[Column]:
    """The 26 document fields, in order, over the joined row."""
    def e(c: str) -> Column:
        return F.col(f"e.{c}")

    return [
        keys.full_key(e("cnpj_basico"), e("cnpj_ordem"), e("cnpj_dv")).alias("cnpj"),
        F.coalesce(F.col("razao_social"), F.lit("")).alias("razao_social"),
        F.coalesce(e("nome_fantasia"), F.lit("")).alias("nome_fantasia"),
        doc_status("e.situacao_cadastral").alias("situacao_cadastral"),
        dates.format_doc_date(e("data_situacao_cadastral")).alias("data_situacao_cadastral"),
        doc_establishment_type("e.identificador_matriz_filial").alias("matriz_filial"),
        dates.format_doc_date(e("data_inicio_atividade")).alias("data_inicio_atividade"),
        F.coalesce(e("cnae_principal"), F.lit("")).alias("cnae_principal"),
        doc_activities("e.cnaes_secundarios").alias("cnaes_secundarios"),
        F.coalesce(F.col("_nat_desc"), F.lit("")).alias("natureza_juridica"),
        F.coalesce(e("logradouro"), F.lit("")).alias("logradouro"),
        F.coalesce(e("numero"), F.lit("")).alias("numero"),
        F.coalesce(e("complemento"), F.lit("")).alias("complemento"),
        F.coalesce(e("bairro"), F.lit("")).alias("bairro"),
        F.coalesce(e("cep"), F.lit("")).alias("cep"),
        F.coalesce(e("uf"), F.lit("")).alias("uf"),
        F.coalesce(F.col("_mun_desc"), F.lit("")).alias("municipio"),
        F.coalesce(e("correio_eletronico"), F.lit("")).alias("email"),
        doc_phones().alias("telefones"),
        F.coalesce(F.col("capital_social"), F.lit("")).alias("capital_social"),
        doc_size("porte_empresa").alias("porte_empresa"),
        F.coalesce(F.col("opcao_simples"), F.lit("")).alias("opcao_simples"),
        dates.format_doc_date("data_opcao_simples").alias("data_opcao_simples"),
        F.coalesce(F.col("opcao_mei"), F.lit("")).alias("opcao_mei"),
        dates.format_doc_date("data_opcao_mei").alias("data_opcao_mei"),
        F.coalesce(F.col("qsa"), F.array().cast(f"array<{schemas.PARTNER_TYPE.simpleString()}>")).alias("QSA"),
    ]


def document_records(tables: dict[str, DataFrame], partners: DataFrame | None = None) -> DataFrame:
    """``(cnpj_basico, doc)``: the raw nested document of every establishment row."""
    j = _joined(tables, partners)
    return j.select(
        F.col("e.cnpj_basico").alias("cnpj_basico"),
        F.struct(*document_struct_columns()).alias("doc"),
    )


def canonical(records: DataFrame, normalised: Iterable[str] = ()) -> DataFrame:
    """Whitespace-normalise every text value of the document, keeping its shape.

    Top-level fields named in ``normalised`` are already canonical and are kept as they
    are. The document struct is never NULL, so it is rebuilt field by field, which lets
    the optimizer fold each field back into the flat projection it came from.
    """
    skip = set(normalised)
    doc = F.col("doc")
    fields = [
        (doc.getField(f.name) if f.name in skip else text.normalize_strings(doc.getField(f.name), f.dataType))
        .alias(f.name)
        for f in records.schema["doc"].dataType.fields
    ]
    return records.withColumn("doc", F.struct(*fields))


def canonical_partners(partners: DataFrame) -> DataFrame:
    """Nested partner lists with every text value whitespace-normalised, list order kept.

    A company's list is repeated in the document of each of its establishments; doing
    this once per company, before the join, spares that repeated work."""
    qsa_type = partners.schema["qsa"].dataType
    return partners.withColumn("qsa", text.normalize_strings(F.col("qsa"), qsa_type))


def canonical_documents(tables: dict[str, DataFrame], partners: DataFrame | None = None) -> DataFrame:
    """``(cnpj_basico, doc)``: every establishment's document in canonical form.

    Equal to ``canonical(document_records(tables, partners))``; the partner lists are
    normalised per company (the raw, sorted lists of :func:`nest_partners`) and every
    other field per establishment row."""
    if partners is None:
        partners = nest_partners(tables["socio"], tables["qualificacao"])
    return canonical(document_records(tables, canonical_partners(partners)), normalised=("QSA",))


def to_compact_json(doc: Column) -> Column:
    """Compact JSON in field order; NULL fields are written, accents are not escaped."""
    return F.to_json(doc, {"ignoreNullFields": "false"})


def fingerprint(json_text: Column) -> Column:
    """First 16 lowercase hex characters of the MD5 of the JSON text."""
    return F.substring(F.md5(json_text), 1, 16)


def serialise(canonical_records: DataFrame, *also: str) -> DataFrame:
    """``(cnpj, cnpj_prefix, json, hash)`` of canonical documents: serialised compactly,
    fingerprinted. Columns named in ``also`` stay."""
    js = to_compact_json(F.col("doc"))
    return canonical_records.select(
        F.col("doc.cnpj").alias("cnpj"),
        keys.key_prefix("cnpj_basico").alias("cnpj_prefix"),
        js.alias("json"),
        *also,
    ).withColumn("hash", fingerprint(F.col("json")))


def publishable(records: DataFrame) -> DataFrame:
    """``(cnpj, cnpj_prefix, json, hash)`` in canonical form: whitespace-normalised values
    serialised compactly, fingerprinted."""
    return serialise(canonical(records))


def build_documents(tables: dict[str, DataFrame], partners: DataFrame | None = None) -> DataFrame:
    """Every establishment's canonical document with key, prefix and fingerprint."""
    return serialise(canonical_documents(tables, partners))


# ------------------------------------------------------------------- prefix restriction


def restrict_to_prefixes(tables: dict[str, DataFrame], prefixes: Iterable[str]) -> dict[str, DataFrame]:
    """Entity tables limited to company keys starting with ``prefixes``.

    On the partitioned lake the filter is on the stored prefix column, so only those
    partition folders are listed and read; on flat files it is a ``startswith`` filter that
    Parquet row-group statistics can skip on.
    """
    prefixes = sorted(set(prefixes))
    out = dict(tables)
    for name in schemas.ENTITY_TABLES:
        df = tables[name]
        if schemas.PREFIX_COLUMN in df.columns:
            cond = F.col(schemas.PREFIX_COLUMN).isin(prefixes)
        else:
            cond = None
            for p in prefixes:
                term = F.col("cnpj_basico").startswith(p)
                cond = term if cond is None else cond | term
        out[name] = df.filter(cond)
    return out


def documents_for_prefix(tables: dict[str, DataFrame], prefixes: Iterable[str]) -> DataFrame:
    """Canonical documents of the establishments whose key starts with ``prefixes``,
    reading only those prefixes of all four entity tables."""
    return build_documents(restrict_to_prefixes(tables, prefixes))


def lookup_documents(tables: dict[str, DataFrame], requested: DataFrame) -> DataFrame:
    """Canonical documents of requested 14-digit keys (column ``cnpj``); unknown or
    malformed keys give no row.

    The request is reduced to its distinct valid company keys, and establishments are
    semi-joined to them before any other join, so only requested companies are built.
    """
    req = requested.select(F.col("cnpj")).filter(keys.is_digits("cnpj", 14)).distinct()
    basico, ordem, dv = keys.split_key("cnpj")
    req = req.select(basico.alias("b"), ordem.alias("o"), dv.alias("d"))
    est = tables["estabelecimento"]
    est = est.join(
        req,
        (est["cnpj_basico"] == req["b"]) & (est["cnpj_ordem"] == req["o"]) & (est["cnpj_dv"] == req["d"]),
        "left_semi",
    )
    companies = req.select(F.col("b").alias("cnpj_basico")).distinct()
    return build_documents(of_companies(tables, companies) | {"estabelecimento": est})


def of_companies(tables: dict[str, DataFrame], companies: DataFrame) -> dict[str, DataFrame]:
    """``tables`` with the company-level ones limited to the keys in ``companies``."""
    return tables | {
        name: tables[name].join(companies, "cnpj_basico", "left_semi") for name in ("empresa", "simples", "socio")
    }


# --------------------------------------------------------------- single-aspect views


def join_registry(tables: dict[str, DataFrame]) -> DataFrame:
    """Every establishment joined to company, tax regime, legal nature, municipality and its
    partner count (pre-aggregated per company, so partners never multiply rows)."""
    counts = (
        tables["socio"].filter(F.col("cnpj_basico").isNotNull())
        .groupBy("cnpj_basico").agg(F.count(F.lit(1)).alias("_n"))
    )
    est = tables["estabelecimento"].alias("e")
    emp = tables["empresa"].select("cnpj_basico", "razao_social", "natureza_juridica")
    simp = tables["simples"].select("cnpj_basico", "opcao_simples")
    nat = tables["natureza"].select(F.col("codigo").alias("_nat_codigo"), F.col("descricao").alias("natureza_descricao"))
    mun = tables["municipio"].select(F.col("codigo").alias("_mun_codigo"), F.col("descricao").alias("municipio_descricao"))
    j = (
        est.join(company_side(emp, simp, counts), F.col("e.cnpj_basico") == F.col("_key"), "left")
        .join(nat, F.col("natureza_juridica") == F.col("_nat_codigo"), "left")
        .join(mun, F.col("e.codigo_municipio") == F.col("_mun_codigo"), "left")
    )
    return j.select(
        keys.full_key(F.col("e.cnpj_basico"), F.col("e.cnpj_ordem"), F.col("e.cnpj_dv")).alias("cnpj"),
        "razao_social", "natureza_descricao", "municipio_descricao", "opcao_simples",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("socios"),
    )


def document_phones(estabelecimento: DataFrame) -> DataFrame:
    return estabelecimento.select("cnpj_basico", "cnpj_ordem", "cnpj_dv", doc_phones().alias("telefones"))


def document_activities(estabelecimento: DataFrame) -> DataFrame:
    return estabelecimento.select(
        "cnpj_basico", "cnpj_ordem", "cnpj_dv",
        F.coalesce(F.col("cnae_principal"), F.lit("")).alias("cnae_principal"),
        doc_activities("cnaes_secundarios").alias("cnaes_secundarios"),
    )


def document_dates(estabelecimento: DataFrame, simples: DataFrame) -> DataFrame:
    simp = simples.select(F.col("cnpj_basico").alias("_s_key"), "data_opcao_simples", "data_opcao_mei")
    j = estabelecimento.join(simp, estabelecimento["cnpj_basico"] == simp["_s_key"], "left")
    return j.select(
        "cnpj_basico", "cnpj_ordem", "cnpj_dv",
        dates.format_doc_date("data_situacao_cadastral").alias("data_situacao_cadastral"),
        dates.format_doc_date("data_inicio_atividade").alias("data_inicio_atividade"),
        dates.format_doc_date("data_opcao_simples").alias("data_opcao_simples"),
        dates.format_doc_date("data_opcao_mei").alias("data_opcao_mei"),
    )


def document_labels(estabelecimento: DataFrame, empresa: DataFrame) -> DataFrame:
    emp = empresa.select(F.col("cnpj_basico").alias("_emp_key"), "porte_empresa")
    j = estabelecimento.join(emp, estabelecimento["cnpj_basico"] == emp["_emp_key"], "left")
    return j.select(
        "cnpj_basico", "cnpj_ordem", "cnpj_dv",
        doc_status("situacao_cadastral").alias("situacao_cadastral"),
        doc_establishment_type("identificador_matriz_filial").alias("matriz_filial"),
        doc_size("porte_empresa").alias("porte_empresa"),
    )


def normalize_whitespace(df: DataFrame) -> DataFrame:
    """Every text value of every column trimmed and collapsed; other values kept."""
    return text.normalize_frame_strings(df)


# ------------------------------------------------------------------------ flat report


def _non_empty_join(parts: list[Column], sep: str) -> Column:
    return F.array_join(F.filter(F.array(*parts), lambda x: x != ""), sep)


def flatten_documents(records: DataFrame) -> DataFrame:
    """A report row per document: one-line address, phones, secondary activities,
    partner count and the first eight partner names."""
    def d(c: str) -> Column:
        return F.col(f"doc.{c}")

    street = _non_empty_join([d("logradouro"), d("numero"), d("complemento")], ", ")
    place = _non_empty_join([d("municipio"), d("uf")], " / ")
    phone_text = F.transform(
        d("telefones"),
        lambda p: F.regexp_replace(F.concat(p["ddd"], F.lit(" "), p["numero"]), r"(?U)^\s+|\s+\z", ""),
    )
    names = F.transform(
        F.slice(d("QSA"), 1, 8),
        lambda p: F.when(p["nome_socio"] == "", F.lit("Sócio")).otherwise(p["nome_socio"]),
    )
    return records.select(
        d("cnpj").alias("cnpj"),
        _non_empty_join([street, place, d("cep")], " · ").alias("endereco"),
        F.array_join(F.filter(phone_text, lambda x: x != ""), " · ").alias("telefones"),
        F.array_join(d("cnaes_secundarios"), ", ").alias("atividades_secundarias"),
        F.size(d("QSA")).alias("total_socios"),
        F.array_join(names, ", ").alias("nomes_socios"),
    )
