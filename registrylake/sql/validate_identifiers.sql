WITH k AS (
    SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj,
        regexp_replace(cnpj_basico || cnpj_ordem || cnpj_dv, '[^0-9]', '', 'g') AS d
    FROM estabelecimento
    WHERE cnpj_basico IS NOT NULL AND cnpj_ordem IS NOT NULL AND cnpj_dv IS NOT NULL
)
SELECT cnpj,
    CASE WHEN length(d) <> 14 THEN 'wrong_length'
         WHEN d = repeat(substr(d, 1, 1), 14) THEN 'repeated_digit'
         WHEN CASE WHEN (5 * CAST(substr(d, 1, 1) AS INTEGER) + 4 * CAST(substr(d, 2, 1) AS INTEGER) + 3 * CAST(substr(d, 3, 1) AS INTEGER) + 2 * CAST(substr(d, 4, 1) AS INTEGER) + 9 * CAST(substr(d, 5, 1) AS INTEGER) + 8 * CAST(substr(d, 6, 1) AS INTEGER) + 7 * CAST(substr(d, 7, 1) AS INTEGER) + 6 * CAST(substr(d, 8, 1) AS INTEGER) + 5 * CAST(substr(d, 9, 1) AS INTEGER) + 4 * CAST(substr(d, 10, 1) AS INTEGER) + 3 * CAST(substr(d, 11, 1) AS INTEGER) + 2 * CAST(substr(d, 12, 1) AS INTEGER)) % 11 < 2 THEN 0 ELSE 11 - (5 * CAST(substr(d, 1, 1) AS INTEGER) + 4 * CAST(substr(d, 2, 1) AS INTEGER) + 3 * CAST(substr(d, 3, 1) AS INTEGER) + 2 * CAST(substr(d, 4, 1) AS INTEGER) + 9 * CAST(substr(d, 5, 1) AS INTEGER) + 8 * CAST(substr(d, 6, 1) AS INTEGER) + 7 * CAST(substr(d, 7, 1) AS INTEGER) + 6 * CAST(substr(d, 8, 1) AS INTEGER) + 5 * CAST(substr(d, 9, 1) AS INTEGER) + 4 * CAST(substr(d, 10, 1) AS INTEGER) + 3 * CAST(substr(d, 11, 1) AS INTEGER) + 2 * CAST(substr(d, 12, 1) AS INTEGER)) % 11 END = CAST(substr(d, 13, 1) AS INTEGER) AND CASE WHEN (6 * CAST(substr(d, 1, 1) AS INTEGER) + 5 * CAST(substr(d, 2, 1) AS INTEGER) + 4 * CAST(substr(d, 3, 1) AS INTEGER) + 3 * CAST(substr(d, 4, 1) AS INTEGER) + 2 * CAST(substr(d, 5, 1) AS INTEGER) + 9 * CAST(substr(d, 6, 1) AS INTEGER) + 8 * CAST(substr(d, 7, 1) AS INTEGER) + 7 * CAST(substr(d, 8, 1) AS INTEGER) + 6 * CAST(substr(d, 9, 1) AS INTEGER) + 5 * CAST(substr(d, 10, 1) AS INTEGER) + 4 * CAST(substr(d, 11, 1) AS INTEGER) + 3 * CAST(substr(d, 12, 1) AS INTEGER) + 2 * CAST(substr(d, 13, 1) AS INTEGER)) % 11 < 2 THEN 0 ELSE 11 - (6 * CAST(substr(d, 1, 1) AS INTEGER) + 5 * CAST(substr(d, 2, 1) AS INTEGER) + 4 * CAST(substr(d, 3, 1) AS INTEGER) + 3 * CAST(substr(d, 4, 1) AS INTEGER) + 2 * CAST(substr(d, 5, 1) AS INTEGER) + 9 * CAST(substr(d, 6, 1) AS INTEGER) + 8 * CAST(substr(d, 7, 1) AS INTEGER) + 7 * CAST(substr(d, 8, 1) AS INTEGER) + 6 * CAST(substr(d, 9, 1) AS INTEGER) + 5 * CAST(substr(d, 10, 1) AS INTEGER) + 4 * CAST(substr(d, 11, 1) AS INTEGER) + 3 * CAST(substr(d, 12, 1) AS INTEGER) + 2 * CAST(substr(d, 13, 1) AS INTEGER)) % 11 END = CAST(substr(d, 14, 1) AS INTEGER) THEN 'valid'
         ELSE 'wrong_check_digit' END AS verdict
FROM k
