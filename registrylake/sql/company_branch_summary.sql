SELECT cnpj_basico,
    count(*) AS establishments,
    count(*) FILTER (WHERE situacao_cadastral IN ('02', '2')) AS ativos,
    count(DISTINCT CASE WHEN upper(trim(uf, ' ')) <> '' THEN upper(trim(uf, ' ')) END) AS states,
    count(DISTINCT codigo_municipio) AS municipalities,
    coalesce(bool_or(cnpj_ordem = '0001'), false) AS has_head_office,
    count(DISTINCT CASE WHEN upper(trim(uf, ' ')) <> '' THEN upper(trim(uf, ' ')) END) >= 2 AS multi_state
FROM estabelecimento
WHERE coalesce(regexp_full_match(cnpj_basico, '[0-9]{8}'), false)
GROUP BY cnpj_basico
