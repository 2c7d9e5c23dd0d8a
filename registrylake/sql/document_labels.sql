SELECT e.cnpj_basico, e.cnpj_ordem, e.cnpj_dv,
    CASE lpad(e.situacao_cadastral, 2, '0') WHEN '01' THEN 'Nula' WHEN '02' THEN 'Ativa' WHEN '03' THEN 'Suspensa'
         WHEN '04' THEN 'Inapta' WHEN '08' THEN 'Baixada' ELSE e.situacao_cadastral END AS situacao_cadastral,
    CASE e.identificador_matriz_filial WHEN '1' THEN 'Matriz' WHEN '2' THEN 'Filial' ELSE e.identificador_matriz_filial END AS matriz_filial,
    CASE emp.porte_empresa WHEN '00' THEN 'Não informado' WHEN '01' THEN 'Microempresa (ME)'
         WHEN '03' THEN 'Empresa de Pequeno Porte (EPP)' WHEN '05' THEN 'Demais' ELSE coalesce(emp.porte_empresa, '') END AS porte_empresa
FROM estabelecimento e LEFT JOIN empresa emp ON e.cnpj_basico = emp.cnpj_basico
