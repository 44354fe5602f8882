SELECT CancellationCode, row_number() OVER (ORDER BY min(src_order)) AS ID_Cancelacion,
       coalesce(label, 'Indefinido') AS "Razón_Cancelacion"
FROM ${clean_flights} LEFT JOIN ${cancellation_labels} USING (CancellationCode)
WHERE CancellationCode IS NOT NULL
GROUP BY CancellationCode, label
