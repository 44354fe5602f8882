SELECT Origin, Dest, count(*) AS flights,
       list_sort(list(ActualElapsedTime))[(50 * flights + 99) // 100] AS p50_minutes,
       list_sort(list(ActualElapsedTime))[(80 * flights + 99) // 100] AS p80_minutes,
       list_sort(list(ActualElapsedTime))[(95 * flights + 99) // 100] AS p95_minutes,
       avg(CRSElapsedTime) AS mean_planned_minutes,
       avg((ActualElapsedTime <= CRSElapsedTime)::INT) AS within_plan_share
FROM ${clean_flights}
GROUP BY 1, 2
