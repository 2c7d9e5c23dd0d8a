SELECT s.*, coalesce(q.descricao, '') AS qualificacao_descricao
FROM socio s LEFT JOIN qualificacao q ON s.qualificacao_socio = q.codigo
