-- Each actual time is chosen from the days around the one on which it was due.
WITH clocks AS ${valid_clocks},
scheduled AS (
    SELECT vuelos.*, FlightDate + to_minutes(plan.minutes) AS scheduled_departure,
           scheduled_departure + to_seconds(60 * DepDelayMinutes) AS due_out,
           to_minutes(off_block.minutes) AS out_clock, to_minutes(on_block.minutes) AS in_clock
    FROM ${clean_flights} AS vuelos
    LEFT JOIN clocks AS plan ON plan.clock = CRSDepTime
    LEFT JOIN clocks AS off_block ON off_block.clock = DepTime
    LEFT JOIN clocks AS on_block ON on_block.clock = ArrTime
),
departed AS (
    SELECT scheduled.*, due_out::DATE + shift::INT + out_clock AS actual_departure,
           actual_departure + to_seconds(60 * ActualElapsedTime) AS due_in
    FROM scheduled, range(-2, 2) AS shifts (shift)
    QUALIFY row_number() OVER (PARTITION BY src_order ORDER BY abs(epoch(actual_departure - due_out)), shift) = 1
)
SELECT src_order, scheduled_departure, actual_departure, due_in::DATE + shift::INT + in_clock AS actual_arrival,
       epoch(actual_arrival - actual_departure) / 60 - ActualElapsedTime AS zone_shift_minutes
FROM departed, range(-2, 2) AS shifts (shift)
QUALIFY row_number() OVER (PARTITION BY src_order ORDER BY abs(epoch(actual_arrival - due_in)), shift) = 1
