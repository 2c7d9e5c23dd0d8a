WITH
stg_municipios AS (
    SELECT
        TRY_CAST(codigo AS INTEGER) AS municipio_codigo,
        trim(upper(descricao), ' ') AS municipio_nome,
        CASE substr(codigo, 1, 2) WHEN '11' THEN 'RO' WHEN '12' THEN 'AC' WHEN '13' THEN 'AM' WHEN '14' THEN 'RR' WHEN '15' THEN 'PA' WHEN '16' THEN 'AP' WHEN '17' THEN 'TO' WHEN '21' THEN 'MA' WHEN '22' THEN 'PI' WHEN '23' THEN 'CE' WHEN '24' THEN 'RN' WHEN '25' THEN 'PB' WHEN '26' THEN 'PE' WHEN '27' THEN 'AL' WHEN '28' THEN 'SE' WHEN '29' THEN 'BA' WHEN '31' THEN 'MG' WHEN '32' THEN 'ES' WHEN '33' THEN 'RJ' WHEN '35' THEN 'SP' WHEN '41' THEN 'PR' WHEN '42' THEN 'SC' WHEN '43' THEN 'RS' WHEN '50' THEN 'MS' WHEN '51' THEN 'MT' WHEN '52' THEN 'GO' WHEN '53' THEN 'DF' ELSE 'EXTERIOR' END AS uf,
        CASE WHEN substr(codigo, 1, 2) IN ('11', '12', '13', '14', '15', '16', '17') THEN 'NORTE' WHEN substr(codigo, 1, 2) IN ('21', '22', '23', '24', '25', '26', '27', '28', '29') THEN 'NORDESTE' WHEN substr(codigo, 1, 2) IN ('31', '32', '33', '35') THEN 'SUDESTE' WHEN substr(codigo, 1, 2) IN ('41', '42', '43') THEN 'SUL' WHEN substr(codigo, 1, 2) IN ('50', '51', '52', '53') THEN 'CENTRO_OESTE' ELSE 'EXTERIOR' END AS regiao,
        coalesce(TRY_CAST(codigo AS INTEGER) IN (1100205, 1200401, 1302603, 1400100, 1501402, 1600303, 1721000, 2111300, 2211001, 2304400, 2408102, 2507507, 2611606, 2704302, 2800308, 2927408, 3106200, 3205309, 3304557, 3550308, 4106902, 4205407, 4314902, 5002704, 5103403, 5208707, 5300108), false) AS is_capital
    FROM municipio
    WHERE coalesce(regexp_full_match(codigo, '[0-9]+'), false)
)
SELECT * FROM stg_municipios
