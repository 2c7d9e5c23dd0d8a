WITH r AS (
    SELECT cnpj_cpf_socio AS raw, substr(regexp_replace(cnpj_cpf_socio, '[^0-9]', '', 'g'), 1, 14) AS digits
    FROM socio WHERE cnpj_cpf_socio IS NOT NULL
)
SELECT raw, digits,
    substr(digits, 1, 2)
    || CASE WHEN length(digits) > 2 THEN '.' || substr(digits, 3, 3) ELSE '' END
    || CASE WHEN length(digits) > 5 THEN '.' || substr(digits, 6, 3) ELSE '' END
    || CASE WHEN length(digits) > 8 THEN '/' || substr(digits, 9, 4) ELSE '' END
    || CASE WHEN length(digits) > 12 THEN '-' || substr(digits, 13, 2) ELSE '' END AS masked
FROM r
