SELECT 'empresa' AS table_name, (SELECT count(*) FROM empresa) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM empresa)) AS distinct_rows,
    (SELECT count(*) FROM empresa) - (SELECT count(*) FROM (SELECT DISTINCT * FROM empresa)) AS repeated_rows,
    CAST((SELECT count(*) FROM (SELECT cnpj_basico AS k FROM (SELECT DISTINCT * FROM empresa) WHERE cnpj_basico IS NOT NULL GROUP BY k HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
UNION ALL
SELECT 'estabelecimento' AS table_name, (SELECT count(*) FROM estabelecimento) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM estabelecimento)) AS distinct_rows,
    (SELECT count(*) FROM estabelecimento) - (SELECT count(*) FROM (SELECT DISTINCT * FROM estabelecimento)) AS repeated_rows,
    CAST((SELECT count(*) FROM (SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS k FROM (SELECT DISTINCT * FROM estabelecimento) WHERE cnpj_basico || cnpj_ordem || cnpj_dv IS NOT NULL GROUP BY k HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
UNION ALL
SELECT 'socio' AS table_name, (SELECT count(*) FROM socio) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM socio)) AS distinct_rows,
    (SELECT count(*) FROM socio) - (SELECT count(*) FROM (SELECT DISTINCT * FROM socio)) AS repeated_rows,
    CAST(NULL AS BIGINT) AS conflicting_keys
UNION ALL
SELECT 'simples' AS table_name, (SELECT count(*) FROM simples) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM simples)) AS distinct_rows,
    (SELECT count(*) FROM simples) - (SELECT count(*) FROM (SELECT DISTINCT * FROM simples)) AS repeated_rows,
    CAST((SELECT count(*) FROM (SELECT cnpj_basico AS k FROM (SELECT DISTINCT * FROM simples) WHERE cnpj_basico IS NOT NULL GROUP BY k HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
