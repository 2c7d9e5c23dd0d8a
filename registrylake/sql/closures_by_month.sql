WITH c AS (
    SELECT CASE WHEN upper(trim(uf, ' ')) <> '' THEN upper(trim(uf, ' ')) END AS uf,
        CAST(date_trunc('month', CASE WHEN regexp_full_match(data_situacao_cadastral, '[0-9]{8}') THEN CAST(try_strptime(data_situacao_cadastral, '%Y%m%d') AS DATE) WHEN regexp_full_match(data_situacao_cadastral, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(data_situacao_cadastral, '%Y-%m-%d') AS DATE) END) AS DATE) AS month,
        motivo_situacao_cadastral
    FROM estabelecimento
    WHERE situacao_cadastral IN ('08', '8')
)
SELECT c.uf, c.month, m.descricao AS motivo, count(*) AS closures
FROM c LEFT JOIN motivo m ON c.motivo_situacao_cadastral = m.codigo
WHERE c.month IS NOT NULL
GROUP BY ALL
