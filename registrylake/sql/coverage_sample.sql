WITH k AS (
    SELECT DISTINCT cnpj_basico, cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj FROM estabelecimento
    WHERE cnpj_basico IS NOT NULL AND cnpj_ordem IS NOT NULL AND cnpj_dv IS NOT NULL
), o AS (SELECT *, md5('42' || cnpj) AS ord FROM k),
p1 AS (SELECT cnpj, ord, 1 AS priority FROM o WHERE cnpj_basico IN (SELECT cnpj_basico FROM simples) ORDER BY ord, cnpj LIMIT 1),
p2 AS (SELECT cnpj, ord, 2 AS priority FROM o WHERE cnpj_basico IN (SELECT cnpj_basico FROM socio) ORDER BY ord, cnpj LIMIT 1),
p3 AS (SELECT DISTINCT cnpj, ord, 3 AS priority FROM o),
u AS (SELECT * FROM p1 UNION ALL SELECT * FROM p2 UNION ALL SELECT * FROM p3),
b AS (SELECT cnpj, ord, min(priority) AS priority FROM u GROUP BY cnpj, ord)
SELECT cnpj, CAST(priority AS INTEGER) AS priority FROM b ORDER BY priority, ord, cnpj LIMIT 10
