-- The five regions of Brazil and their states.
SELECT unnest(states) AS state, region, 'Brazil' AS country
FROM (VALUES
    ('Norte', ['AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO']),
    ('Nordeste', ['AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE']),
    ('Centro-Oeste', ['DF', 'GO', 'MS', 'MT']),
    ('Sudeste', ['ES', 'MG', 'RJ', 'SP']),
    ('Sul', ['PR', 'RS', 'SC'])
) AS regions(region, states)
