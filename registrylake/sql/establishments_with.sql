SELECT 'simples' AS child, cnpj_basico, cnpj_ordem, cnpj_dv FROM estabelecimento e
WHERE EXISTS (SELECT 1 FROM simples s WHERE s.cnpj_basico = e.cnpj_basico)
UNION ALL
SELECT 'socio', cnpj_basico, cnpj_ordem, cnpj_dv FROM estabelecimento e
WHERE EXISTS (SELECT 1 FROM socio s WHERE s.cnpj_basico = e.cnpj_basico)
