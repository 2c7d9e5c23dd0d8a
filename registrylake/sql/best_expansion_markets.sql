WITH
stg_empresas AS (
    SELECT
        cnpj_basico,
        trim(upper(razao_social), ' ') AS razao_social_clean,
        razao_social AS razao_social_raw,
        TRY_CAST(natureza_juridica AS INTEGER) AS natureza_juridica_codigo,
        TRY_CAST(qualificacao_responsavel AS INTEGER) AS qualificacao_responsavel_codigo,
        CASE WHEN capital_social IS NULL OR capital_social IN ('', '0') THEN CAST(0 AS DECIMAL(18,2))
             ELSE TRY_CAST(replace(capital_social, ',', '.') AS DECIMAL(18,2)) END AS capital_social_valor,
        CASE porte_empresa WHEN '00' THEN 'NAO_INFORMADO' WHEN '01' THEN 'MICRO_EMPRESA'
             WHEN '03' THEN 'PEQUENA_EMPRESA' WHEN '05' THEN 'DEMAIS_EMPRESAS' ELSE 'OUTROS' END AS porte_empresa_desc,
        porte_empresa AS porte_empresa_codigo,
        TRY_CAST(ente_federativo AS INTEGER) AS ente_federativo_codigo,
        TIMESTAMP '2025-01-15 00:00:00' AS processed_at
    FROM empresa
    WHERE coalesce(regexp_full_match(cnpj_basico, '[0-9]{8}'), false)
),
stg_estabelecimentos AS (
    SELECT
        cnpj_basico, cnpj_ordem, cnpj_dv,
        cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj_completo,
        CASE identificador_matriz_filial WHEN '1' THEN 'MATRIZ' WHEN '2' THEN 'FILIAL' ELSE 'NAO_INFORMADO' END AS tipo_estabelecimento,
        identificador_matriz_filial AS tipo_estabelecimento_codigo,
        trim(upper(nome_fantasia), ' ') AS nome_fantasia_clean,
        nome_fantasia AS nome_fantasia_raw,
        CASE situacao_cadastral WHEN '01' THEN 'NULA' WHEN '02' THEN 'ATIVA' WHEN '03' THEN 'SUSPENSA'
             WHEN '04' THEN 'INAPTA' WHEN '08' THEN 'BAIXADA' ELSE 'OUTROS' END AS situacao_cadastral_desc,
        situacao_cadastral AS situacao_cadastral_codigo,
        CASE WHEN regexp_full_match(data_situacao_cadastral, '[0-9]{8}') THEN CAST(try_strptime(data_situacao_cadastral, '%Y%m%d') AS DATE) WHEN regexp_full_match(data_situacao_cadastral, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(data_situacao_cadastral, '%Y-%m-%d') AS DATE) END AS data_situacao_cadastral,
        CASE WHEN regexp_full_match(data_inicio_atividade, '[0-9]{8}') THEN CAST(try_strptime(data_inicio_atividade, '%Y%m%d') AS DATE) WHEN regexp_full_match(data_inicio_atividade, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(data_inicio_atividade, '%Y-%m-%d') AS DATE) END AS data_inicio_atividade,
        TRY_CAST(motivo_situacao_cadastral AS INTEGER) AS motivo_situacao_cadastral_codigo,
        cnae_principal AS cnae_principal_codigo,
        cnaes_secundarios,
        upper(uf) AS uf,
        TRY_CAST(codigo_municipio AS INTEGER) AS codigo_municipio,
        trim(lower(correio_eletronico), ' ') AS email_clean,
        correio_eletronico AS email_raw,
        trim(upper(tipo_logradouro), ' ') AS tipo_logradouro,
        trim(upper(logradouro), ' ') AS logradouro,
        numero,
        trim(upper(complemento), ' ') AS complemento,
        trim(upper(bairro), ' ') AS bairro,
        cep,
        concat_ws('-', ddd1, telefone1) AS telefone1_formatado,
        concat_ws('-', ddd2, telefone2) AS telefone2_formatado,
        concat_ws('-', ddd_fax, fax) AS fax_formatado,
        TIMESTAMP '2025-01-15 00:00:00' AS processed_at
    FROM estabelecimento
    WHERE coalesce(regexp_full_match(cnpj_basico, '[0-9]{8}'), false)
      AND coalesce(length(cnpj_ordem) = 4, false) AND coalesce(length(cnpj_dv) = 2, false)
),
stg_regime_tributario AS (
    SELECT
        cnpj_basico,
        CASE upper(opcao_simples) WHEN 'S' THEN true WHEN 'N' THEN false END AS tem_opcao_simples,
        opcao_simples AS opcao_simples_raw,
        CASE WHEN regexp_full_match(data_opcao_simples, '[0-9]{8}') THEN CAST(try_strptime(data_opcao_simples, '%Y%m%d') AS DATE) WHEN regexp_full_match(data_opcao_simples, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(data_opcao_simples, '%Y-%m-%d') AS DATE) END AS data_opcao_simples,
        CASE WHEN regexp_full_match(data_exclusao_simples, '[0-9]{8}') THEN CAST(try_strptime(data_exclusao_simples, '%Y%m%d') AS DATE) WHEN regexp_full_match(data_exclusao_simples, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(data_exclusao_simples, '%Y-%m-%d') AS DATE) END AS data_exclusao_simples,
        CASE upper(opcao_mei) WHEN 'S' THEN true WHEN 'N' THEN false END AS tem_opcao_mei,
        opcao_mei AS opcao_mei_raw,
        CASE WHEN regexp_full_match(data_opcao_mei, '[0-9]{8}') THEN CAST(try_strptime(data_opcao_mei, '%Y%m%d') AS DATE) WHEN regexp_full_match(data_opcao_mei, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(data_opcao_mei, '%Y-%m-%d') AS DATE) END AS data_opcao_mei,
        CASE WHEN regexp_full_match(data_exclusao_mei, '[0-9]{8}') THEN CAST(try_strptime(data_exclusao_mei, '%Y%m%d') AS DATE) WHEN regexp_full_match(data_exclusao_mei, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(data_exclusao_mei, '%Y-%m-%d') AS DATE) END AS data_exclusao_mei,
        CASE WHEN upper(opcao_simples) = 'S' AND NOT (data_exclusao_simples IS NOT NULL AND NOT regexp_full_match(data_exclusao_simples, '0+')) THEN 'SIMPLES_ATIVO'
             WHEN upper(opcao_mei) = 'S' AND NOT (data_exclusao_mei IS NOT NULL AND NOT regexp_full_match(data_exclusao_mei, '0+')) THEN 'MEI_ATIVO'
             WHEN upper(opcao_simples) = 'S' AND (data_exclusao_simples IS NOT NULL AND NOT regexp_full_match(data_exclusao_simples, '0+')) THEN 'SIMPLES_EXCLUIDO'
             WHEN upper(opcao_mei) = 'S' AND (data_exclusao_mei IS NOT NULL AND NOT regexp_full_match(data_exclusao_mei, '0+')) THEN 'MEI_EXCLUIDO'
             ELSE 'REGIME_NORMAL' END AS regime_tributario_atual,
        TIMESTAMP '2025-01-15 00:00:00' AS processed_at
    FROM simples
    WHERE coalesce(regexp_full_match(cnpj_basico, '[0-9]{8}'), false)
),
stg_cnae AS (
    SELECT
        codigo AS cnae_codigo,
        trim(upper(descricao), ' ') AS cnae_descricao,
        CASE WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 1115 AND 3220 THEN 'AGRICULTURA' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 5002 AND 9900 THEN 'EXTRACAO_MINERAL' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 10112 AND 33999 THEN 'INDUSTRIA' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 35111 AND 35999 THEN 'ENERGIA' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 36001 AND 39000 THEN 'AGUA_ESGOTO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 41107 AND 43999 THEN 'CONSTRUCAO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 45111 AND 47997 THEN 'COMERCIO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 49116 AND 53202 THEN 'TRANSPORTE' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 55108 AND 56202 THEN 'HOSPEDAGEM_ALIMENTACAO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 58115 AND 63919 THEN 'INFORMACAO_COMUNICACAO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 64110 AND 66303 THEN 'FINANCEIRO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 68101 AND 68220 THEN 'IMOBILIARIO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 69112 AND 75000 THEN 'PROFISSIONAL_TECNICO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 77110 AND 82999 THEN 'ADMINISTRATIVO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 84110 AND 84302 THEN 'PUBLICO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 85112 AND 85996 THEN 'EDUCACAO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 86101 AND 88000 THEN 'SAUDE' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 90015 AND 93299 THEN 'CULTURA_LAZER' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 94110 AND 96099 THEN 'OUTROS_SERVICOS' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 97001 AND 97700 THEN 'DOMESTICO' WHEN TRY_CAST(substr(codigo, 1, 5) AS INTEGER) BETWEEN 99001 AND 99999 THEN 'ORGANISMOS_INTERNACIONAIS' ELSE 'NAO_CLASSIFICADO' END AS setor_economico,
        coalesce(contains(lower(descricao), 'software') OR contains(lower(descricao), 'tecnologia') OR contains(lower(descricao), 'informática') OR contains(lower(descricao), 'programação') OR contains(lower(descricao), 'desenvolvimento') OR contains(lower(descricao), 'dados') OR contains(lower(descricao), 'digital') OR contains(lower(descricao), 'internet'), false) AS is_tech_sector
    FROM cnae
    WHERE coalesce(regexp_full_match(codigo, '[0-9]+'), false)
),
stg_municipios AS (
    SELECT
        TRY_CAST(codigo AS INTEGER) AS municipio_codigo,
        trim(upper(descricao), ' ') AS municipio_nome,
        CASE substr(codigo, 1, 2) WHEN '11' THEN 'RO' WHEN '12' THEN 'AC' WHEN '13' THEN 'AM' WHEN '14' THEN 'RR' WHEN '15' THEN 'PA' WHEN '16' THEN 'AP' WHEN '17' THEN 'TO' WHEN '21' THEN 'MA' WHEN '22' THEN 'PI' WHEN '23' THEN 'CE' WHEN '24' THEN 'RN' WHEN '25' THEN 'PB' WHEN '26' THEN 'PE' WHEN '27' THEN 'AL' WHEN '28' THEN 'SE' WHEN '29' THEN 'BA' WHEN '31' THEN 'MG' WHEN '32' THEN 'ES' WHEN '33' THEN 'RJ' WHEN '35' THEN 'SP' WHEN '41' THEN 'PR' WHEN '42' THEN 'SC' WHEN '43' THEN 'RS' WHEN '50' THEN 'MS' WHEN '51' THEN 'MT' WHEN '52' THEN 'GO' WHEN '53' THEN 'DF' ELSE 'EXTERIOR' END AS uf,
        CASE WHEN substr(codigo, 1, 2) IN ('11', '12', '13', '14', '15', '16', '17') THEN 'NORTE' WHEN substr(codigo, 1, 2) IN ('21', '22', '23', '24', '25', '26', '27', '28', '29') THEN 'NORDESTE' WHEN substr(codigo, 1, 2) IN ('31', '32', '33', '35') THEN 'SUDESTE' WHEN substr(codigo, 1, 2) IN ('41', '42', '43') THEN 'SUL' WHEN substr(codigo, 1, 2) IN ('50', '51', '52', '53') THEN 'CENTRO_OESTE' ELSE 'EXTERIOR' END AS regiao,
        coalesce(TRY_CAST(codigo AS INTEGER) IN (1100205, 1200401, 1302603, 1400100, 1501402, 1600303, 1721000, 2111300, 2211001, 2304400, 2408102, 2507507, 2611606, 2704302, 2800308, 2927408, 3106200, 3205309, 3304557, 3550308, 4106902, 4205407, 4314902, 5002704, 5103403, 5208707, 5300108), false) AS is_capital
    FROM municipio
    WHERE coalesce(regexp_full_match(codigo, '[0-9]+'), false)
),
int_empresas_completo AS (
    SELECT
        e.cnpj_completo, e.cnpj_basico, c.razao_social_clean, c.capital_social_valor, c.porte_empresa_desc,
        c.natureza_juridica_codigo, e.tipo_estabelecimento, e.nome_fantasia_clean, e.situacao_cadastral_desc,
        e.data_situacao_cadastral, e.data_inicio_atividade, e.cnae_principal_codigo,
        a.cnae_descricao AS atividade_principal, a.setor_economico, a.is_tech_sector, e.uf, e.codigo_municipio,
        m.municipio_nome, m.regiao, m.is_capital, r.regime_tributario_atual, r.tem_opcao_simples, r.tem_opcao_mei,
        e.email_clean, e.telefone1_formatado,
        CAST(2025 - year(e.data_inicio_atividade) AS BIGINT) AS anos_funcionamento,
        e.situacao_cadastral_desc = 'ATIVA' AS is_empresa_ativa,
        coalesce(c.capital_social_valor >= 10000, false) AS is_capital_significativo,
        DATE '2025-01-15' AS analysis_date
    FROM stg_estabelecimentos e
    JOIN stg_empresas c ON e.cnpj_basico = c.cnpj_basico
    LEFT JOIN stg_cnae a ON e.cnae_principal_codigo = a.cnae_codigo
    LEFT JOIN stg_municipios m ON e.codigo_municipio = m.municipio_codigo
    LEFT JOIN stg_regime_tributario r ON e.cnpj_basico = r.cnpj_basico
    WHERE e.tipo_estabelecimento = 'MATRIZ' AND e.situacao_cadastral_desc IN ('ATIVA', 'SUSPENSA')
),
mercado AS (
    SELECT regiao, uf, setor_economico,
        count(*) AS total_empresas_ativas,
        count(*) FILTER (WHERE porte_empresa_desc IN ('PEQUENA_EMPRESA', 'DEMAIS_EMPRESAS')) AS empresas_qualificadas,
        CAST(sum(capital_social_valor) AS DECIMAL(28,2)) AS capital_total_setor,
        count(capital_social_valor) AS n_cap,
        CAST(avg(capital_social_valor) AS DOUBLE) AS capital_medio_setor,
        count(*) FILTER (WHERE is_tech_sector) AS empresas_tech,
        count(*) FILTER (WHERE email_clean IS NOT NULL) AS empresas_com_contato,
        avg(anos_funcionamento) AS maturidade_media,
        sum(anos_funcionamento) AS sum_age,
        count(anos_funcionamento) AS n_age,
        count(*) FILTER (WHERE anos_funcionamento BETWEEN 2 AND 10) AS empresas_crescimento,
        count(DISTINCT municipio_nome) AS n_mun
    FROM int_empresas_completo
    WHERE is_empresa_ativa
    GROUP BY regiao, uf, setor_economico
),
market_metrics AS (
    SELECT regiao, uf, setor_economico, total_empresas_ativas, empresas_qualificadas, capital_total_setor,
        capital_medio_setor, empresas_tech,
        CASE WHEN (total_empresas_ativas) > 0 THEN CAST(((20000 * CAST(empresas_tech AS HUGEINT) + (total_empresas_ativas)) // (2 * CAST(total_empresas_ativas AS HUGEINT))) AS DOUBLE) / 100 END AS penetracao_tech,
        empresas_com_contato,
        CASE WHEN (total_empresas_ativas) > 0 THEN CAST(((20000 * CAST(empresas_com_contato AS HUGEINT) + (total_empresas_ativas)) // (2 * CAST(total_empresas_ativas AS HUGEINT))) AS DOUBLE) / 100 END AS percentual_contatavel,
        maturidade_media, empresas_crescimento,
        CASE WHEN n_mun > 0 THEN CAST(total_empresas_ativas AS DOUBLE) / n_mun END AS densidade_competitiva,
        n_cap, sum_age, n_age, n_mun
    FROM mercado
),
scored AS (
    SELECT *,
        CAST(CASE WHEN empresas_qualificadas >= 100 THEN 25 WHEN empresas_qualificadas >= 50 THEN 20 WHEN empresas_qualificadas >= 20 THEN 15 ELSE 10 END
        + CASE WHEN capital_medio_setor >= 100000 THEN 20 WHEN capital_medio_setor >= 50000 THEN 15 WHEN capital_medio_setor >= 10000 THEN 10 ELSE 5 END
        + CASE WHEN penetracao_tech >= 20 THEN 25 WHEN penetracao_tech >= 10 THEN 20 WHEN penetracao_tech >= 5 THEN 15 ELSE 10 END
        + CASE WHEN percentual_contatavel >= 60 THEN 15 WHEN percentual_contatavel >= 40 THEN 10 ELSE 5 END
        + CASE WHEN maturidade_media BETWEEN 3 AND 8 THEN 15 ELSE 10 END AS INTEGER) AS score_oportunidade,
        row_number() OVER (ORDER BY empresas_qualificadas DESC, capital_medio_setor DESC NULLS LAST, penetracao_tech DESC NULLS LAST,
                                    regiao ASC NULLS LAST, uf ASC NULLS LAST, setor_economico ASC NULLS LAST) AS ranking_geral
    FROM market_metrics
    WHERE empresas_qualificadas >= 10
),
oportunidades_mercado AS (
    SELECT regiao, uf, setor_economico, total_empresas_ativas, empresas_qualificadas,
        CASE WHEN (100000000) > 0 THEN sign(CAST(capital_total_setor * 100 AS HUGEINT)) * CAST(((2 * abs(CAST(CAST(capital_total_setor * 100 AS HUGEINT) AS HUGEINT)) * 100 + (100000000)) // (2 * CAST(100000000 AS HUGEINT))) AS DOUBLE) / 100 END AS capital_total_milhoes,
        CASE WHEN (n_cap * 100) > 0 THEN sign(CAST(capital_total_setor * 100 AS HUGEINT)) * CAST(((2 * abs(CAST(CAST(capital_total_setor * 100 AS HUGEINT) AS HUGEINT)) * 100 + (n_cap * 100)) // (2 * CAST(n_cap * 100 AS HUGEINT))) AS DOUBLE) / 100 END AS capital_medio,
        empresas_tech, penetracao_tech, empresas_com_contato, percentual_contatavel,
        CASE WHEN (n_age) > 0 THEN sign(sum_age) * CAST(((2 * abs(CAST(sum_age AS HUGEINT)) * 10 + (n_age)) // (2 * CAST(n_age AS HUGEINT))) AS DOUBLE) / 10 END AS maturidade_media_anos,
        empresas_crescimento,
        CASE WHEN (n_mun) > 0 THEN sign(total_empresas_ativas) * CAST(((2 * abs(CAST(total_empresas_ativas AS HUGEINT)) * 100 + (n_mun)) // (2 * CAST(n_mun AS HUGEINT))) AS DOUBLE) / 100 END AS densidade_competitiva,
        score_oportunidade, CAST(ranking_geral AS BIGINT) AS ranking_geral,
        CASE WHEN score_oportunidade >= 80 THEN 'OPORTUNIDADE_PREMIUM' WHEN score_oportunidade >= 65 THEN 'OPORTUNIDADE_ALTA'
             WHEN score_oportunidade >= 50 THEN 'OPORTUNIDADE_MEDIA' ELSE 'OPORTUNIDADE_BAIXA' END AS classificacao_oportunidade,
        CASE WHEN score_oportunidade >= 80 AND penetracao_tech >= 15 THEN 'ENTRADA_IMEDIATA'
             WHEN score_oportunidade >= 65 AND empresas_qualificadas >= 50 THEN 'PLANEJAMENTO_RAPIDO'
             WHEN score_oportunidade >= 50 THEN 'ANALISE_DETALHADA' ELSE 'MONITORAMENTO' END AS estrategia_entrada,
        DATE '2025-01-15' AS analysis_date
    FROM scored
)
SELECT regiao, uf, setor_economico, empresas_qualificadas, penetracao_tech, capital_medio,
    classificacao_oportunidade, estrategia_entrada
FROM oportunidades_mercado
WHERE classificacao_oportunidade IN ('OPORTUNIDADE_PREMIUM', 'OPORTUNIDADE_ALTA') AND empresas_qualificadas >= 50
ORDER BY score_oportunidade DESC
