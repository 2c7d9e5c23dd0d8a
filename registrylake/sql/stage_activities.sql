WITH
stg_cnae AS (
    SELECT
        codigo AS cnae_codigo,
        trim(upper(descricao), ' ') AS cnae_descricao,
        CASE WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 1115 AND 3220 THEN 'AGRICULTURA' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 5002 AND 9900 THEN 'EXTRACAO_MINERAL' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 10112 AND 33999 THEN 'INDUSTRIA' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 35111 AND 35999 THEN 'ENERGIA' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 36001 AND 39000 THEN 'AGUA_ESGOTO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 41107 AND 43999 THEN 'CONSTRUCAO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 45111 AND 47997 THEN 'COMERCIO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 49116 AND 53202 THEN 'TRANSPORTE' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 55108 AND 56202 THEN 'HOSPEDAGEM_ALIMENTACAO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 58115 AND 63919 THEN 'INFORMACAO_COMUNICACAO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 64110 AND 66303 THEN 'FINANCEIRO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 68101 AND 68220 THEN 'IMOBILIARIO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 69112 AND 75000 THEN 'PROFISSIONAL_TECNICO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 77110 AND 82999 THEN 'ADMINISTRATIVO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 84110 AND 84302 THEN 'PUBLICO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 85112 AND 85996 THEN 'EDUCACAO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 86101 AND 88000 THEN 'SAUDE' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 90015 AND 93299 THEN 'CULTURA_LAZER' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 94110 AND 96099 THEN 'OUTROS_SERVICOS' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 97001 AND 97700 THEN 'DOMESTICO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 99001 AND 99999 THEN 'ORGANISMOS_INTERNACIONAIS' ELSE 'NAO_CLASSIFICADO' END AS setor_economico,
        coalesce(contains(lower(descricao), 'software') OR contains(lower(descricao), 'tecnologia') OR contains(lower(descricao), 'informática') OR contains(lower(descricao), 'programação') OR contains(lower(descricao), 'desenvolvimento') OR contains(lower(descricao), 'dados') OR contains(lower(descricao), 'digital') OR contains(lower(descricao), 'internet'), false) AS is_tech_sector
    FROM cnae
    WHERE coalesce(regexp_full_match(codigo, '[0-9]+'), false)
)
SELECT * FROM stg_cnae
