WITH RECURSIVE edges AS (
    SELECT DISTINCT substr(trim(cnpj_cpf_socio, ' '), 1, 8) AS owner, cnpj_basico AS owned
    FROM socio
    WHERE identificador_socio = '1' AND coalesce(regexp_full_match(cnpj_basico, '[0-9]{8}'), false)
      AND coalesce(regexp_full_match(trim(cnpj_cpf_socio, ' '), '[0-9]{14}'), false)
      AND substr(trim(cnpj_cpf_socio, ' '), 1, 8) <> cnpj_basico
),
roots AS (SELECT DISTINCT owner FROM edges WHERE owner NOT IN (SELECT owned FROM edges)),
walk(cnpj_basico, owner_basico, depth) AS (
    SELECT e.owned, e.owner, 1 FROM edges e WHERE e.owner IN (SELECT owner FROM roots)
    UNION
    SELECT e.owned, w.owner_basico, w.depth + 1 FROM walk w JOIN edges e ON e.owner = w.cnpj_basico
    WHERE w.depth < (SELECT count(*) FROM edges)
)
SELECT cnpj_basico, owner_basico, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY ALL
