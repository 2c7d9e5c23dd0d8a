WITH
stg_regime_tributario AS (
    SELECT
        cnpj_basico,
        CASE upper(opcao_simples) WHEN 'S' THEN true WHEN 'N' THEN false END AS tem_opcao_simples,
        opcao_simples AS opcao_simples_raw,
        CASE WHEN regexp_full_match(data_opcao_simples, '[0-9]{8}') THEN CAST(try_strptime(data_opcao_simples, '%Y%m%d') AS DATE) WHEN regexp_full_match(data_opcao_simples, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(data_opcao_simples, '%Y-%m-%d') AS DATE) END AS data_opcao_simples,
        CASE WHEN regexp_full_match(data_exclusao_simples, '[0-9]{8}') THEN CAST(try_strptime(data_exclusao_simples, '%Y%m%d') AS DATE) WHEN regexp_full_match(data_exclusao_simples, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(data_exclusao_simples, '%Y-%m-%d') AS DATE) END AS data_exclusao_simples,
        CASE upper(opcao_mei) WHEN 'S' THEN true WHEN 'N' THEN false END AS tem_opcao_mei,
        opcao_mei AS opcao_mei_raw,
        CASE WHEN regexp_full_match(data_opcao_mei, '[0-9]{8}') THEN CAST(try_strptime(data_opcao_mei, '%Y%m%d') AS DATE) WHEN regexp_full_match(data_opcao_mei, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(data_opcao_mei, '%Y-%m-%d') AS DATE) END AS data_opcao_mei,
        CASE WHEN regexp_full_match(data_exclusao_mei, '[0-9]{8}') THEN CAST(try_strptime(data_exclusao_mei, '%Y%m%d') AS DATE) WHEN regexp_full_match(data_exclusao_mei, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(data_exclusao_mei, '%Y-%m-%d') AS DATE) END AS data_exclusao_mei,
        CASE WHEN upper(opcao_simples) = 'S' AND NOT (data_exclusao_simples IS NOT NULL AND NOT regexp_full_match(data_exclusao_simples, '0+')) THEN 'SIMPLES_ATIVO'
             WHEN upper(opcao_mei) = 'S' AND NOT (data_exclusao_mei IS NOT NULL AND NOT regexp_full_match(data_exclusao_mei, '0+')) THEN 'MEI_ATIVO'
             WHEN upper(opcao_simples) = 'S' AND (data_exclusao_simples IS NOT NULL AND NOT regexp_full_match(data_exclusao_simples, '0+')) THEN 'SIMPLES_EXCLUIDO'
             WHEN upper(opcao_mei) = 'S' AND (data_exclusao_mei IS NOT NULL AND NOT regexp_full_match(data_exclusao_mei, '0+')) THEN 'MEI_EXCLUIDO'
             ELSE 'REGIME_NORMAL' END AS regime_tributario_atual,
        TIMESTAMP '2025-01-15 00:00:00' AS processed_at
    FROM simples
    WHERE coalesce(regexp_full_match(cnpj_basico, '[0-9]{8}'), false)
)
SELECT * FROM stg_regime_tributario
