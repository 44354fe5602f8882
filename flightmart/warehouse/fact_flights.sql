WITH numbered AS (SELECT *, row_number() OVER (ORDER BY src_order) AS ID_Vuelo FROM ${clean_flights})
FROM ${flight_fact_rows}
