SELECT h.cnpj, h.hash, h.created_at FROM doc_hashes h
WHERE NOT EXISTS (
    SELECT 1 FROM estabelecimento e WHERE e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv = h.cnpj
)
