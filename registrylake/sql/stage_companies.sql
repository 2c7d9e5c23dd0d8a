WITH
stg_empresas AS (
    SELECT
        cnpj_basico,
        trim(upper(razao_social), ' ') AS razao_social_clean,
        razao_social AS razao_social_raw,
        TRY_CAST(natureza_juridica AS INTEGER) AS natureza_juridica_codigo,
        TRY_CAST(qualificacao_responsavel AS INTEGER) AS qualificacao_responsavel_codigo,
        CASE WHEN capital_social IS NULL OR capital_social IN ('', '0') THEN CAST(0 AS DECIMAL(18,2))
             ELSE TRY_CAST(replace(capital_social, ',', '.') AS DECIMAL(18,2)) END AS capital_social_valor,
        CASE porte_empresa WHEN '00' THEN 'NAO_INFORMADO' WHEN '01' THEN 'MICRO_EMPRESA'
             WHEN '03' THEN 'PEQUENA_EMPRESA' WHEN '05' THEN 'DEMAIS_EMPRESAS' ELSE 'OUTROS' END AS porte_empresa_desc,
        porte_empresa AS porte_empresa_codigo,
        TRY_CAST(ente_federativo AS INTEGER) AS ente_federativo_codigo,
        TIMESTAMP '2025-01-15 00:00:00' AS processed_at
    FROM empresa
    WHERE coalesce(regexp_full_match(cnpj_basico, '[0-9]{8}'), false)
)
SELECT * FROM stg_empresas
