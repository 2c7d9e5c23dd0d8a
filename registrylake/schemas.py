"""Fixed schemas of the registry dump and of the derived tables.

Every raw column is nullable text in the dump's positional order; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw dump columns, in file order, per table.
RAW_COLUMNS: dict[str, list[str]] = {
    "empresa": [
        "cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_responsavel",
        "capital_social", "porte_empresa", "ente_federativo",
    ],
    "estabelecimento": [
        "cnpj_basico", "cnpj_ordem", "cnpj_dv", "identificador_matriz_filial", "nome_fantasia",
        "situacao_cadastral", "data_situacao_cadastral", "motivo_situacao_cadastral",
        "nome_cidade_exterior", "codigo_pais", "data_inicio_atividade", "cnae_principal",
        "cnaes_secundarios", "tipo_logradouro", "logradouro", "numero", "complemento", "bairro",
        "cep", "uf", "codigo_municipio", "ddd1", "telefone1", "ddd2", "telefone2", "ddd_fax", "fax",
        "correio_eletronico", "situacao_especial", "data_situacao_especial",
    ],
    "socio": [
        "cnpj_basico", "identificador_socio", "nome_socio", "cnpj_cpf_socio", "qualificacao_socio",
        "data_entrada_sociedade", "codigo_pais", "representante_legal", "nome_representante",
        "qualificacao_representante", "faixa_etaria",
    ],
    "simples": [
        "cnpj_basico", "opcao_simples", "data_opcao_simples", "data_exclusao_simples", "opcao_mei",
        "data_opcao_mei", "data_exclusao_mei",
    ],
    "cnae": ["codigo", "descricao"],
    "motivo": ["codigo", "descricao"],
    "municipio": ["codigo", "descricao"],
    "natureza": ["codigo", "descricao"],
    "pais": ["codigo", "descricao"],
    "qualificacao": ["codigo", "descricao"],
}

ENTITY_TABLES = ["empresa", "estabelecimento", "socio", "simples"]
LOOKUP_TABLES = ["cnae", "motivo", "municipio", "natureza", "pais", "qualificacao"]
RAW_TABLES = ENTITY_TABLES + LOOKUP_TABLES

# File-name patterns of each table inside a monthly dump.
FILE_PATTERNS: dict[str, str] = {
    "empresa": "*EMPRECSV*",
    "estabelecimento": "*ESTABELE*",
    "socio": "*SOCIOCSV*",
    "simples": "*SIMPLES*",
    "cnae": "*CNAECSV*",
    "motivo": "*MOTICSV*",
    "municipio": "*MUNICCSV*",
    "natureza": "*NATJUCSV*",
    "pais": "*PAISCSV*",
    "qualificacao": "*QUALSCSV*",
}

PREFIX_COLUMN = "cnpj_prefix"


def raw_schema(table: str) -> T.StructType:
    """All-text schema of one raw table."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


def lake_schema(table: str) -> T.StructType:
    """Schema of a stored lake table: entity tables carry the text prefix column."""
    schema = raw_schema(table)
    if table in ENTITY_TABLES:
        schema = schema.add(T.StructField(PREFIX_COLUMN, T.StringType(), True))
    return schema


PHONE_TYPE = T.StructType([
    T.StructField("ddd", T.StringType(), True),
    T.StructField("numero", T.StringType(), True),
    T.StructField("is_fax", T.BooleanType(), True),
])

PARTNER_TYPE = T.StructType([
    T.StructField("nome_socio", T.StringType(), True),
    T.StructField("cnpj_cpf_socio", T.StringType(), True),
    T.StructField("qualificacao_socio", T.StringType(), True),
    T.StructField("data_entrada_sociedade", T.StringType(), True),
    T.StructField("identificador_socio", T.StringType(), True),
    T.StructField("faixa_etaria", T.StringType(), True),
])

# Field order of the published establishment document.
DOCUMENT_FIELDS = [
    "cnpj", "razao_social", "nome_fantasia", "situacao_cadastral", "data_situacao_cadastral",
    "matriz_filial", "data_inicio_atividade", "cnae_principal", "cnaes_secundarios",
    "natureza_juridica", "logradouro", "numero", "complemento", "bairro", "cep", "uf",
    "municipio", "email", "telefones", "capital_social", "porte_empresa", "opcao_simples",
    "data_opcao_simples", "opcao_mei", "data_opcao_mei", "QSA",
]

DOCUMENT_TYPE = T.StructType(
    [
        T.StructField(name, T.StringType(), True)
        if name not in ("cnaes_secundarios", "telefones", "QSA")
        else T.StructField(
            name,
            T.ArrayType(
                T.StringType() if name == "cnaes_secundarios"
                else PHONE_TYPE if name == "telefones" else PARTNER_TYPE,
                True,
            ),
            True,
        )
        for name in DOCUMENT_FIELDS
    ]
)

STATE_SCHEMA = T.StructType([
    T.StructField("cnpj", T.StringType(), True),
    T.StructField("hash", T.StringType(), True),
    T.StructField("created_at", T.TimestampType(), True),
])
