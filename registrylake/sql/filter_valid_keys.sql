SELECT 'empresa' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE coalesce(regexp_full_match(cnpj_basico, '[0-9]{8}'), false)) AS rows_kept FROM empresa
UNION ALL SELECT 'estabelecimento', count(*), count(*) FILTER (WHERE coalesce(regexp_full_match(cnpj_basico, '[0-9]{8}'), false) AND coalesce(length(cnpj_ordem) = 4, false) AND coalesce(length(cnpj_dv) = 2, false)) FROM estabelecimento
UNION ALL SELECT 'socio', count(*), count(*) FILTER (WHERE coalesce(regexp_full_match(cnpj_basico, '[0-9]{8}'), false)) FROM socio
UNION ALL SELECT 'simples', count(*), count(*) FILTER (WHERE coalesce(regexp_full_match(cnpj_basico, '[0-9]{8}'), false)) FROM simples
UNION ALL SELECT 'cnae', count(*), count(*) FILTER (WHERE coalesce(regexp_full_match(codigo, '[0-9]+'), false)) FROM cnae
UNION ALL SELECT 'motivo', count(*), count(*) FILTER (WHERE coalesce(regexp_full_match(codigo, '[0-9]+'), false)) FROM motivo
UNION ALL SELECT 'municipio', count(*), count(*) FILTER (WHERE coalesce(regexp_full_match(codigo, '[0-9]+'), false)) FROM municipio
UNION ALL SELECT 'natureza', count(*), count(*) FILTER (WHERE coalesce(regexp_full_match(codigo, '[0-9]+'), false)) FROM natureza
UNION ALL SELECT 'pais', count(*), count(*) FILTER (WHERE coalesce(regexp_full_match(codigo, '[0-9]+'), false)) FROM pais
UNION ALL SELECT 'qualificacao', count(*), count(*) FILTER (WHERE coalesce(regexp_full_match(codigo, '[0-9]+'), false)) FROM qualificacao
