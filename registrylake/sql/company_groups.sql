WITH RECURSIVE edges AS (
    SELECT DISTINCT substr(trim(cnpj_cpf_socio, ' '), 1, 8) AS owner, cnpj_basico AS owned
    FROM socio
    WHERE identificador_socio = '1' AND coalesce(regexp_full_match(cnpj_basico, '[0-9]{8}'), false)
      AND coalesce(regexp_full_match(trim(cnpj_cpf_socio, ' '), '[0-9]{14}'), false)
      AND substr(trim(cnpj_cpf_socio, ' '), 1, 8) <> cnpj_basico
),
und AS (SELECT owner AS a, owned AS b FROM edges UNION SELECT owned, owner FROM edges),
reach(node, other) AS (
    SELECT a, a FROM und
    UNION
    SELECT r.node, u.b FROM reach r JOIN und u ON r.other = u.a
),
comp AS (SELECT node, min(other) AS group_id FROM reach GROUP BY node),
sizes AS (SELECT group_id, count(*) AS group_size FROM comp GROUP BY group_id)
SELECT c.node AS cnpj_basico, c.group_id, s.group_size FROM comp c JOIN sizes s USING (group_id)
