WITH o AS (
    SELECT CASE WHEN upper(trim(uf, ' ')) <> '' THEN upper(trim(uf, ' ')) END AS uf,
        CAST(date_trunc('month', CASE WHEN regexp_full_match(data_inicio_atividade, '[0-9]{8}') THEN CAST(try_strptime(data_inicio_atividade, '%Y%m%d') AS DATE) WHEN regexp_full_match(data_inicio_atividade, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(data_inicio_atividade, '%Y-%m-%d') AS DATE) END) AS DATE) AS month
    FROM estabelecimento
), g AS (
    SELECT uf, month, count(*) AS openings FROM o WHERE month IS NOT NULL GROUP BY ALL
)
SELECT uf, month, openings, CAST(sum(openings) OVER (PARTITION BY uf ORDER BY month) AS BIGINT) AS cumulative FROM g
