"""Text-corpus preparation for language-model training: sharding, licence and secret scans,
near-duplicate removal, packing, toxicity, language and quality filters, tokenisation."""
