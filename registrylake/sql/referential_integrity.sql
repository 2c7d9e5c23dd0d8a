SELECT 'est_empresa' AS check_name, count(*) AS refs,
    count(*) FILTER (WHERE ref NOT IN (SELECT key FROM (SELECT cnpj_basico AS key FROM empresa) t WHERE key IS NOT NULL)) AS orphans
FROM (SELECT cnpj_basico AS ref FROM estabelecimento) r WHERE ref IS NOT NULL AND ref <> ''
UNION ALL
SELECT 'socio_empresa' AS check_name, count(*) AS refs,
    count(*) FILTER (WHERE ref NOT IN (SELECT key FROM (SELECT cnpj_basico AS key FROM empresa) t WHERE key IS NOT NULL)) AS orphans
FROM (SELECT cnpj_basico AS ref FROM socio) r WHERE ref IS NOT NULL AND ref <> ''
UNION ALL
SELECT 'simples_empresa' AS check_name, count(*) AS refs,
    count(*) FILTER (WHERE ref NOT IN (SELECT key FROM (SELECT cnpj_basico AS key FROM empresa) t WHERE key IS NOT NULL)) AS orphans
FROM (SELECT cnpj_basico AS ref FROM simples) r WHERE ref IS NOT NULL AND ref <> ''
UNION ALL
SELECT 'est_cnae' AS check_name, count(*) AS refs,
    count(*) FILTER (WHERE ref NOT IN (SELECT key FROM (SELECT codigo AS key FROM cnae) t WHERE key IS NOT NULL)) AS orphans
FROM (SELECT cnae_principal AS ref FROM estabelecimento) r WHERE ref IS NOT NULL AND ref <> ''
UNION ALL
SELECT 'est_cnae_sec' AS check_name, count(*) AS refs,
    count(*) FILTER (WHERE ref NOT IN (SELECT key FROM (SELECT codigo AS key FROM cnae) t WHERE key IS NOT NULL)) AS orphans
FROM (SELECT trim(unnest(string_split(cnaes_secundarios, ',')), ' ') AS ref FROM estabelecimento) r WHERE ref IS NOT NULL AND ref <> ''
UNION ALL
SELECT 'est_municipio' AS check_name, count(*) AS refs,
    count(*) FILTER (WHERE ref NOT IN (SELECT key FROM (SELECT codigo AS key FROM municipio) t WHERE key IS NOT NULL)) AS orphans
FROM (SELECT codigo_municipio AS ref FROM estabelecimento) r WHERE ref IS NOT NULL AND ref <> ''
UNION ALL
SELECT 'est_motivo' AS check_name, count(*) AS refs,
    count(*) FILTER (WHERE ref NOT IN (SELECT key FROM (SELECT codigo AS key FROM motivo) t WHERE key IS NOT NULL)) AS orphans
FROM (SELECT motivo_situacao_cadastral AS ref FROM estabelecimento) r WHERE ref IS NOT NULL AND ref <> ''
UNION ALL
SELECT 'est_pais' AS check_name, count(*) AS refs,
    count(*) FILTER (WHERE ref NOT IN (SELECT key FROM (SELECT codigo AS key FROM pais) t WHERE key IS NOT NULL)) AS orphans
FROM (SELECT codigo_pais AS ref FROM estabelecimento) r WHERE ref IS NOT NULL AND ref <> ''
UNION ALL
SELECT 'socio_pais' AS check_name, count(*) AS refs,
    count(*) FILTER (WHERE ref NOT IN (SELECT key FROM (SELECT codigo AS key FROM pais) t WHERE key IS NOT NULL)) AS orphans
FROM (SELECT codigo_pais AS ref FROM socio) r WHERE ref IS NOT NULL AND ref <> ''
UNION ALL
SELECT 'empresa_natureza' AS check_name, count(*) AS refs,
    count(*) FILTER (WHERE ref NOT IN (SELECT key FROM (SELECT codigo AS key FROM natureza) t WHERE key IS NOT NULL)) AS orphans
FROM (SELECT natureza_juridica AS ref FROM empresa) r WHERE ref IS NOT NULL AND ref <> ''
UNION ALL
SELECT 'socio_qualificacao' AS check_name, count(*) AS refs,
    count(*) FILTER (WHERE ref NOT IN (SELECT key FROM (SELECT codigo AS key FROM qualificacao) t WHERE key IS NOT NULL)) AS orphans
FROM (SELECT qualificacao_socio AS ref FROM socio) r WHERE ref IS NOT NULL AND ref <> ''
UNION ALL
SELECT 'socio_partner_cnpj' AS check_name, count(*) AS refs,
    count(*) FILTER (WHERE ref NOT IN (SELECT key FROM (SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS key FROM estabelecimento) t WHERE key IS NOT NULL)) AS orphans
FROM (SELECT trim(cnpj_cpf_socio, ' ') AS ref FROM socio WHERE identificador_socio = '1' AND coalesce(regexp_full_match(trim(cnpj_cpf_socio, ' '), '[0-9]{14}'), false)) r WHERE ref IS NOT NULL AND ref <> ''
