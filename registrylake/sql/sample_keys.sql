SELECT cnpj FROM (
    SELECT DISTINCT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj FROM estabelecimento
) WHERE cnpj IS NOT NULL
ORDER BY md5('42' || cnpj), cnpj
LIMIT 10
