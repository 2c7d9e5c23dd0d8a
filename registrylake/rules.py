"""Business rules of the registry as data: code labels, sector ranges, geography.

These values fix the published form of documents and models, so they are stated
exactly, in their natural order.
"""

from __future__ import annotations

# Registration status labels used in published documents (code padded to two digits).
DOC_STATUS = {"01": "Nula", "02": "Ativa", "03": "Suspensa", "04": "Inapta", "08": "Baixada"}
# Registration status labels used in the analytical models (exact, unpadded code).
MODEL_STATUS = {"01": "NULA", "02": "ATIVA", "03": "SUSPENSA", "04": "INAPTA", "08": "BAIXADA"}
MODEL_STATUS_ELSE = "OUTROS"

# Head office / branch flag.
DOC_ESTABLISHMENT_TYPE = {"1": "Matriz", "2": "Filial"}
MODEL_ESTABLISHMENT_TYPE = {"1": "MATRIZ", "2": "FILIAL"}
MODEL_ESTABLISHMENT_TYPE_ELSE = "NAO_INFORMADO"

# Company size.
DOC_SIZE = {
    "00": "Não informado",
    "01": "Microempresa (ME)",
    "03": "Empresa de Pequeno Porte (EPP)",
    "05": "Demais",
}
MODEL_SIZE = {
    "00": "NAO_INFORMADO",
    "01": "MICRO_EMPRESA",
    "03": "PEQUENA_EMPRESA",
    "05": "DEMAIS_EMPRESAS",
}
MODEL_SIZE_ELSE = "OUTROS"

# Partner type.
DOC_PARTNER_TYPE = {"1": "Pessoa Jurídica", "2": "Pessoa Física", "3": "Estrangeiro"}
MODEL_PARTNER_TYPE = {"1": "PESSOA_JURIDICA", "2": "PESSOA_FISICA", "3": "ESTRANGEIRO"}
MODEL_PARTNER_TYPE_ELSE = "OUTROS"

# Partner age band.
DOC_AGE_BAND = {
    "0": "Não se aplica",
    "1": "0 a 12 anos",
    "2": "13 a 20 anos",
    "3": "21 a 30 anos",
    "4": "31 a 40 anos",
    "5": "41 a 50 anos",
    "6": "51 a 60 anos",
    "7": "61 a 70 anos",
    "8": "71 a 80 anos",
    "9": "Mais de 80 anos",
}
MODEL_AGE_BAND = {
    "0": "NAO_SE_APLICA",
    "1": "0_12_ANOS",
    "2": "13_20_ANOS",
    "3": "21_30_ANOS",
    "4": "31_40_ANOS",
    "5": "41_50_ANOS",
    "6": "51_80_ANOS",
    "8": "MAIS_80_ANOS",
}
MODEL_AGE_BAND_ELSE = "NAO_INFORMADO"

# Economic sectors by inclusive range of the activity code's first five digits.
SECTOR_RANGES = [
    (1115, 3220, "AGRICULTURA"),
    (5002, 9900, "EXTRACAO_MINERAL"),
    (10112, 33999, "INDUSTRIA"),
    (35111, 35999, "ENERGIA"),
    (36001, 39000, "AGUA_ESGOTO"),
    (41107, 43999, "CONSTRUCAO"),
    (45111, 47997, "COMERCIO"),
    (49116, 53202, "TRANSPORTE"),
    (55108, 56202, "HOSPEDAGEM_ALIMENTACAO"),
    (58115, 63919, "INFORMACAO_COMUNICACAO"),
    (64110, 66303, "FINANCEIRO"),
    (68101, 68220, "IMOBILIARIO"),
    (69112, 75000, "PROFISSIONAL_TECNICO"),
    (77110, 82999, "ADMINISTRATIVO"),
    (84110, 84302, "PUBLICO"),
    (85112, 85996, "EDUCACAO"),
    (86101, 88000, "SAUDE"),
    (90015, 93299, "CULTURA_LAZER"),
    (94110, 96099, "OUTROS_SERVICOS"),
    (97001, 97700, "DOMESTICO"),
    (99001, 99999, "ORGANISMOS_INTERNACIONAIS"),
]
SECTOR_ELSE = "NAO_CLASSIFICADO"

# Words that mark a technology activity (substring match, case-insensitive, accents kept).
TECH_WORDS = [
    "software", "tecnologia", "informática", "programação",
    "desenvolvimento", "dados", "digital", "internet",
]

# State and region by the first two digits of a municipality code.
STATES = {
    "11": ("RO", "NORTE"), "12": ("AC", "NORTE"), "13": ("AM", "NORTE"), "14": ("RR", "NORTE"),
    "15": ("PA", "NORTE"), "16": ("AP", "NORTE"), "17": ("TO", "NORTE"),
    "21": ("MA", "NORDESTE"), "22": ("PI", "NORDESTE"), "23": ("CE", "NORDESTE"),
    "24": ("RN", "NORDESTE"), "25": ("PB", "NORDESTE"), "26": ("PE", "NORDESTE"),
    "27": ("AL", "NORDESTE"), "28": ("SE", "NORDESTE"), "29": ("BA", "NORDESTE"),
    "31": ("MG", "SUDESTE"), "32": ("ES", "SUDESTE"), "33": ("RJ", "SUDESTE"),
    "35": ("SP", "SUDESTE"),
    "41": ("PR", "SUL"), "42": ("SC", "SUL"), "43": ("RS", "SUL"),
    "50": ("MS", "CENTRO_OESTE"), "51": ("MT", "CENTRO_OESTE"), "52": ("GO", "CENTRO_OESTE"),
    "53": ("DF", "CENTRO_OESTE"),
}
FOREIGN_PLACE = "EXTERIOR"

# Municipality codes of the 27 state capitals.
CAPITAL_CODES = [
    1100205, 1200401, 1302603, 1400100, 1501402, 1600303, 1721000, 2111300, 2211001,
    2304400, 2408102, 2507507, 2611606, 2704302, 2800308, 2927408, 3106200, 3205309,
    3304557, 3550308, 4106902, 4205407, 4314902, 5002704, 5103403, 5208707, 5300108,
]

# Tax-regime labels, in first-match order.
REGIME_SIMPLES_ACTIVE = "SIMPLES_ATIVO"
REGIME_MEI_ACTIVE = "MEI_ATIVO"
REGIME_SIMPLES_EXCLUDED = "SIMPLES_EXCLUIDO"
REGIME_MEI_EXCLUDED = "MEI_EXCLUIDO"
REGIME_NORMAL = "REGIME_NORMAL"

# Check-digit weights of the 14-digit establishment identifier.
CHECK_WEIGHTS_1 = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
CHECK_WEIGHTS_2 = [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]

# Default model parameters.
AS_OF = "2025-01-15"
MIN_CAPITAL = 10000
KPI_SINCE = "2015-01-01"
