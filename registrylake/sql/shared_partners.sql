WITH ids AS (
    SELECT DISTINCT cnpj_basico,
        upper(trim(regexp_replace(nome_socio, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+', ' ', 'g'), ' ')) AS nome,
        trim(cnpj_cpf_socio, ' ') AS doc
    FROM socio
    WHERE identificador_socio = '2' AND coalesce(regexp_full_match(cnpj_basico, '[0-9]{8}'), false)
), v AS (SELECT * FROM ids WHERE nome IS NOT NULL AND nome <> '' AND doc IS NOT NULL AND doc <> '')
SELECT a.cnpj_basico AS basico_a, b.cnpj_basico AS basico_b, count(*) AS shared
FROM v a JOIN v b ON a.nome = b.nome AND a.doc = b.doc AND a.cnpj_basico < b.cnpj_basico
GROUP BY ALL
