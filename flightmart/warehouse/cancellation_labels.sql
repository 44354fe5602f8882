-- The label of each known cancellation code.
FROM (VALUES ('A', 'Problemas con la aerolínea'),
             ('B', 'Condiciones climáticas'),
             ('C', 'Problemas del sistema nacional de aviación'),
             ('D', 'Otros'),
             ('Un', 'Desconocido')) AS labels (CancellationCode, label)
