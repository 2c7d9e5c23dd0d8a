WITH
stg_socios AS (
    SELECT
        cnpj_basico,
        CASE identificador_socio WHEN '1' THEN 'PESSOA_JURIDICA' WHEN '2' THEN 'PESSOA_FISICA'
             WHEN '3' THEN 'ESTRANGEIRO' ELSE 'OUTROS' END AS tipo_socio,
        identificador_socio AS tipo_socio_codigo,
        trim(upper(nome_socio), ' ') AS nome_socio_clean,
        nome_socio AS nome_socio_raw,
        CASE WHEN cnpj_cpf_socio IS NOT NULL AND cnpj_cpf_socio <> '' THEN trim(cnpj_cpf_socio, ' ') END AS documento_socio,
        CASE WHEN length(trim(cnpj_cpf_socio, ' ')) = 11 THEN 'CPF'
             WHEN length(trim(cnpj_cpf_socio, ' ')) = 14 THEN 'CNPJ'
             WHEN cnpj_cpf_socio IS NULL OR cnpj_cpf_socio = '' THEN 'NAO_INFORMADO'
             ELSE 'INVALIDO' END AS tipo_documento_socio,
        TRY_CAST(qualificacao_socio AS INTEGER) AS qualificacao_socio_codigo,
        CASE WHEN regexp_full_match(data_entrada_sociedade, '[0-9]{8}') THEN CAST(try_strptime(data_entrada_sociedade, '%Y%m%d') AS DATE) WHEN regexp_full_match(data_entrada_sociedade, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(data_entrada_sociedade, '%Y-%m-%d') AS DATE) END AS data_entrada_sociedade,
        TRY_CAST(codigo_pais AS INTEGER) AS codigo_pais,
        trim(upper(representante_legal), ' ') AS representante_legal_clean,
        representante_legal AS representante_legal_raw,
        trim(upper(nome_representante), ' ') AS nome_representante_clean,
        nome_representante AS nome_representante_raw,
        TRY_CAST(qualificacao_representante AS INTEGER) AS qualificacao_representante_codigo,
        CASE faixa_etaria WHEN '0' THEN 'NAO_SE_APLICA' WHEN '1' THEN '0_12_ANOS' WHEN '2' THEN '13_20_ANOS'
             WHEN '3' THEN '21_30_ANOS' WHEN '4' THEN '31_40_ANOS' WHEN '5' THEN '41_50_ANOS'
             WHEN '6' THEN '51_80_ANOS' WHEN '8' THEN 'MAIS_80_ANOS' ELSE 'NAO_INFORMADO' END AS faixa_etaria_desc,
        faixa_etaria AS faixa_etaria_codigo,
        TIMESTAMP '2025-01-15 00:00:00' AS processed_at
    FROM socio
    WHERE coalesce(regexp_full_match(cnpj_basico, '[0-9]{8}'), false)
),
int_estrutura_societaria AS (
    SELECT
        cnpj_basico,
        count(*) AS total_socios,
        count(*) FILTER (WHERE tipo_socio = 'PESSOA_FISICA') AS socios_pessoa_fisica,
        count(*) FILTER (WHERE tipo_socio = 'PESSOA_JURIDICA') AS socios_pessoa_juridica,
        count(*) FILTER (WHERE tipo_socio = 'ESTRANGEIRO') AS socios_estrangeiros,
        count(DISTINCT tipo_socio) AS tipos_socios_distintos,
        count(DISTINCT qualificacao_socio_codigo) AS qualificacoes_distintas,
        count(*) FILTER (WHERE faixa_etaria_desc = '21_30_ANOS') AS socios_21_30,
        count(*) FILTER (WHERE faixa_etaria_desc = '31_40_ANOS') AS socios_31_40,
        count(*) FILTER (WHERE faixa_etaria_desc = '41_50_ANOS') AS socios_41_50,
        count(*) FILTER (WHERE faixa_etaria_desc = '51_80_ANOS') AS socios_51_80,
        count(*) FILTER (WHERE tipo_socio = 'ESTRANGEIRO') > 0 AS tem_participacao_estrangeira,
        count(*) FILTER (WHERE tipo_socio = 'PESSOA_JURIDICA') > 0 AS tem_participacao_corporativa,
        CASE WHEN count(*) = 1 THEN 'SIMPLES' WHEN count(*) <= 5 THEN 'MEDIA' ELSE 'COMPLEXA' END AS complexidade_societaria
    FROM stg_socios
    GROUP BY cnpj_basico
)
SELECT * FROM int_estrutura_societaria
