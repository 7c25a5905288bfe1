-- Rows read, distinct rows and repeats per trip date.
SELECT CAST(starttime AS DATE) AS trip_date, sum(copies) AS rows_read, count(*) AS distinct_rows,
       sum(copies) - count(*) AS repeats
FROM (SELECT *, count(*) AS copies FROM trips GROUP BY ALL)
GROUP BY 1
