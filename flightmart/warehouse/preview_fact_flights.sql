FROM ${fact_flights} ORDER BY ID_Vuelo LIMIT 5
