WITH m AS (
    SELECT cnpj_basico, lower(trim(correio_eletronico, ' ')) AS mail FROM estabelecimento
), d AS (
    SELECT cnpj_basico, split_part(mail, '@', -1) AS domain FROM m
    WHERE contains(mail, '@') AND length(split_part(mail, '@', -1)) > 0
)
SELECT domain, count(*) AS establishments, count(DISTINCT cnpj_basico) AS companies FROM d GROUP BY domain
