SELECT round_even(distance_km, 0) AS rounded, count(*) AS trips FROM trips GROUP BY 1
