WITH star_tables (table_name, row_count, names) AS (
    SELECT 'fact_vuelos', count(*), json_keys(to_json(first(t))) FROM ${fact_flights} AS t
    UNION ALL
    SELECT 'fact_operaciones_aeropuertos', count(*), json_keys(to_json(first(t))) FROM ${fact_airport_daily} AS t
    UNION ALL
    SELECT 'dim_aerolinea', count(*), json_keys(to_json(first(t))) FROM ${dim_airline} AS t
    UNION ALL
    SELECT 'dim_aeropuerto', count(*), json_keys(to_json(first(t))) FROM ${dim_airport} AS t
    UNION ALL
    SELECT 'dim_tiempo', count(*), json_keys(to_json(first(t))) FROM ${dim_date} AS t
    UNION ALL
    SELECT 'dim_cancelacion', count(*), json_keys(to_json(first(t))) FROM ${dim_cancellation} AS t
    UNION ALL
    SELECT 'dim_desviaciones', count(*), json_keys(to_json(first(t))) FROM ${dim_diversion} AS t
    UNION ALL
    SELECT 'dim_retraso', count(*), json_keys(to_json(first(t))) FROM ${dim_delay} AS t
)
SELECT table_name, row_count > 0 AS exported, row_count,
       CASE WHEN row_count > 0 THEN array_to_string(names, ',') END AS header_line
FROM star_tables
