-- The header names that every file must have.
SELECT unnest([
    'PCTE_IDE', 'PCTE_SEXO', 'PCTE_FEC_NAC', 'PCTE_ANIOS_EN_MESES', 'PCTE_PESO', 'PCTE_TALLA',
    'PCTE_ULT_IMC_EDAD_Z', 'PCTE_CAT_PESO_EDAD_Z', 'PCTE_CAT_IMC_EDAD_Z', 'PCTE_CAT_PESO_LONGTALLA_Z',
    'ATEMED_CIE10', 'ATEMED_DES_CIE10', 'ENT_COD_PROV', 'ENT_DES_PROV', 'ENT_COD_CANT', 'ENT_DES_CANT',
    'ENT_COD_PARR', 'ENT_DES_PARR', 'ENT_DES_TIP_PARR', 'ENT_ID', 'ENT_RUC', 'ENT_NOM', 'ENT_SIM_TIP_EST',
    'ENT_DES_TIP_EST'
]) AS name
