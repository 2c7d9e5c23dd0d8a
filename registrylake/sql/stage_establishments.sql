WITH
stg_estabelecimentos AS (
    SELECT
        cnpj_basico, cnpj_ordem, cnpj_dv,
        cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj_completo,
        CASE identificador_matriz_filial WHEN '1' THEN 'MATRIZ' WHEN '2' THEN 'FILIAL' ELSE 'NAO_INFORMADO' END AS tipo_estabelecimento,
        identificador_matriz_filial AS tipo_estabelecimento_codigo,
        trim(upper(nome_fantasia), ' ') AS nome_fantasia_clean,
        nome_fantasia AS nome_fantasia_raw,
        CASE situacao_cadastral WHEN '01' THEN 'NULA' WHEN '02' THEN 'ATIVA' WHEN '03' THEN 'SUSPENSA'
             WHEN '04' THEN 'INAPTA' WHEN '08' THEN 'BAIXADA' ELSE 'OUTROS' END AS situacao_cadastral_desc,
        situacao_cadastral AS situacao_cadastral_codigo,
        CASE WHEN regexp_full_match(data_situacao_cadastral, '[0-9]{8}') THEN CAST(try_strptime(data_situacao_cadastral, '%Y%m%d') AS DATE) WHEN regexp_full_match(data_situacao_cadastral, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(data_situacao_cadastral, '%Y-%m-%d') AS DATE) END AS data_situacao_cadastral,
        CASE WHEN regexp_full_match(data_inicio_atividade, '[0-9]{8}') THEN CAST(try_strptime(data_inicio_atividade, '%Y%m%d') AS DATE) WHEN regexp_full_match(data_inicio_atividade, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(data_inicio_atividade, '%Y-%m-%d') AS DATE) END AS data_inicio_atividade,
        TRY_CAST(motivo_situacao_cadastral AS INTEGER) AS motivo_situacao_cadastral_codigo,
        cnae_principal AS cnae_principal_codigo,
        cnaes_secundarios,
        upper(uf) AS uf,
        TRY_CAST(codigo_municipio AS INTEGER) AS codigo_municipio,
        trim(lower(correio_eletronico), ' ') AS email_clean,
        correio_eletronico AS email_raw,
        trim(upper(tipo_logradouro), ' ') AS tipo_logradouro,
        trim(upper(logradouro), ' ') AS logradouro,
        numero,
        trim(upper(complemento), ' ') AS complemento,
        trim(upper(bairro), ' ') AS bairro,
        cep,
        concat_ws('-', ddd1, telefone1) AS telefone1_formatado,
        concat_ws('-', ddd2, telefone2) AS telefone2_formatado,
        concat_ws('-', ddd_fax, fax) AS fax_formatado,
        TIMESTAMP '2025-01-15 00:00:00' AS processed_at
    FROM estabelecimento
    WHERE coalesce(regexp_full_match(cnpj_basico, '[0-9]{8}'), false)
      AND coalesce(length(cnpj_ordem) = 4, false) AND coalesce(length(cnpj_dv) = 2, false)
)
SELECT * FROM stg_estabelecimentos
