SELECT 'not_null_empresa_cnpj_basico' AS test_name, 'empresa' AS table_name, 'cnpj_basico' AS column_name, 'not_null' AS test, (SELECT count(*) FROM empresa WHERE cnpj_basico IS NULL) AS failures
UNION ALL
SELECT 'not_null_estabelecimento_cnpj_basico' AS test_name, 'estabelecimento' AS table_name, 'cnpj_basico' AS column_name, 'not_null' AS test, (SELECT count(*) FROM estabelecimento WHERE cnpj_basico IS NULL) AS failures
UNION ALL
SELECT 'not_null_socio_cnpj_basico' AS test_name, 'socio' AS table_name, 'cnpj_basico' AS column_name, 'not_null' AS test, (SELECT count(*) FROM socio WHERE cnpj_basico IS NULL) AS failures
UNION ALL
SELECT 'not_null_simples_cnpj_basico' AS test_name, 'simples' AS table_name, 'cnpj_basico' AS column_name, 'not_null' AS test, (SELECT count(*) FROM simples WHERE cnpj_basico IS NULL) AS failures
UNION ALL
SELECT 'unique_empresa_cnpj_basico', 'empresa', 'cnpj_basico', 'unique', (SELECT count(*) FROM (SELECT cnpj_basico FROM empresa WHERE cnpj_basico IS NOT NULL GROUP BY cnpj_basico HAVING count(*) > 1))
UNION ALL
SELECT 'not_null_cnae_codigo' AS test_name, 'cnae' AS table_name, 'codigo' AS column_name, 'not_null' AS test, (SELECT count(*) FROM cnae WHERE codigo IS NULL) AS failures
UNION ALL
SELECT 'unique_cnae_codigo', 'cnae', 'codigo', 'unique', (SELECT count(*) FROM (SELECT codigo FROM cnae WHERE codigo IS NOT NULL GROUP BY codigo HAVING count(*) > 1))
UNION ALL
SELECT 'not_null_municipio_codigo' AS test_name, 'municipio' AS table_name, 'codigo' AS column_name, 'not_null' AS test, (SELECT count(*) FROM municipio WHERE codigo IS NULL) AS failures
UNION ALL
SELECT 'unique_municipio_codigo', 'municipio', 'codigo', 'unique', (SELECT count(*) FROM (SELECT codigo FROM municipio WHERE codigo IS NOT NULL GROUP BY codigo HAVING count(*) > 1))
UNION ALL
SELECT 'not_null_natureza_codigo' AS test_name, 'natureza' AS table_name, 'codigo' AS column_name, 'not_null' AS test, (SELECT count(*) FROM natureza WHERE codigo IS NULL) AS failures
UNION ALL
SELECT 'unique_natureza_codigo', 'natureza', 'codigo', 'unique', (SELECT count(*) FROM (SELECT codigo FROM natureza WHERE codigo IS NOT NULL GROUP BY codigo HAVING count(*) > 1))
UNION ALL
SELECT 'not_null_qualificacao_codigo' AS test_name, 'qualificacao' AS table_name, 'codigo' AS column_name, 'not_null' AS test, (SELECT count(*) FROM qualificacao WHERE codigo IS NULL) AS failures
UNION ALL
SELECT 'unique_qualificacao_codigo', 'qualificacao', 'codigo', 'unique', (SELECT count(*) FROM (SELECT codigo FROM qualificacao WHERE codigo IS NOT NULL GROUP BY codigo HAVING count(*) > 1))
UNION ALL
SELECT 'not_null_motivo_codigo' AS test_name, 'motivo' AS table_name, 'codigo' AS column_name, 'not_null' AS test, (SELECT count(*) FROM motivo WHERE codigo IS NULL) AS failures
UNION ALL
SELECT 'unique_motivo_codigo', 'motivo', 'codigo', 'unique', (SELECT count(*) FROM (SELECT codigo FROM motivo WHERE codigo IS NOT NULL GROUP BY codigo HAVING count(*) > 1))
UNION ALL
SELECT 'not_null_pais_codigo' AS test_name, 'pais' AS table_name, 'codigo' AS column_name, 'not_null' AS test, (SELECT count(*) FROM pais WHERE codigo IS NULL) AS failures
UNION ALL
SELECT 'unique_pais_codigo', 'pais', 'codigo', 'unique', (SELECT count(*) FROM (SELECT codigo FROM pais WHERE codigo IS NOT NULL GROUP BY codigo HAVING count(*) > 1))
UNION ALL
SELECT 'not_null_stg_empresas_cnpj_basico' AS test_name, 'stg_empresas' AS table_name, 'cnpj_basico' AS column_name, 'not_null' AS test, (SELECT count(*) FROM (SELECT cnpj_basico FROM empresa WHERE coalesce(regexp_full_match(cnpj_basico, '[0-9]{8}'), false)) WHERE cnpj_basico IS NULL) AS failures
UNION ALL
SELECT 'unique_stg_empresas_cnpj_basico', 'stg_empresas', 'cnpj_basico', 'unique', (SELECT count(*) FROM (SELECT cnpj_basico FROM (SELECT cnpj_basico FROM empresa WHERE coalesce(regexp_full_match(cnpj_basico, '[0-9]{8}'), false)) WHERE cnpj_basico IS NOT NULL GROUP BY cnpj_basico HAVING count(*) > 1))
UNION ALL
SELECT 'not_null_stg_estabelecimentos_cnpj_completo' AS test_name, 'stg_estabelecimentos' AS table_name, 'cnpj_completo' AS column_name, 'not_null' AS test, (SELECT count(*) FROM (SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj_completo FROM estabelecimento WHERE coalesce(regexp_full_match(cnpj_basico, '[0-9]{8}'), false) AND coalesce(length(cnpj_ordem) = 4, false) AND coalesce(length(cnpj_dv) = 2, false)) WHERE cnpj_completo IS NULL) AS failures
