-- Each slope is that of a simple regression on what is left of its input after removing the other input.
WITH points AS (
    SELECT Reporting_Airline AS airline, DepDelayMinutes AS x, TaxiOut AS z, ArrDelayMinutes AS y,
           x - z * regr_slope(x, z) OVER carrier AS own_x, z - x * regr_slope(z, x) OVER carrier AS own_z
    FROM ${clean_flights}
    WINDOW carrier AS (PARTITION BY Reporting_Airline)
),
fits AS (
    SELECT airline, regr_slope(y, own_x) AS dep_delay_slope, regr_slope(y, own_z) AS taxi_out_slope,
           avg(y) - dep_delay_slope * avg(x) - taxi_out_slope * avg(z) AS intercept
    FROM points
    GROUP BY 1
    HAVING min(x) < max(x) AND min(z) < max(z) AND regr_r2(x, z) < 1 - 1e-12
)
SELECT airline, count(*) AS flights, intercept, dep_delay_slope, taxi_out_slope,
       1 - avg((y - intercept - dep_delay_slope * x - taxi_out_slope * z) ^ 2) / nullif(var_pop(y), 0) AS r_squared
FROM points LEFT JOIN fits USING (airline)
GROUP BY airline, intercept, dep_delay_slope, taxi_out_slope
HAVING count(*) >= 30
