SELECT OriginAirportID AS Codigo_Aeropuerto, Origin AS Nombre_Aeropuerto, OriginCityName AS Ciudad,
       OriginState AS Estado, OriginWac AS WAC_Code,
       row_number() OVER (ORDER BY min(mention)) AS ID_Aeropuerto, count(src_order) = 0 AS is_new
FROM (
    SELECT *, row_number() OVER (ORDER BY src_order NULLS LAST, sent_at, message_id) AS mention
    FROM (FROM ${judged_raw} UNION ALL BY NAME FROM ${judged_feed})
    WHERE is_clean
)
GROUP BY 1, 2, 3, 4, 5
