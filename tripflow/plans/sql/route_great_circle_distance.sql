SELECT trip_id,
  2 * 6371 * asin(least(1, sqrt(pow(sin(radians(route[2].lat - route[1].lat) / 2), 2)
    + cos(radians(route[1].lat)) * cos(radians(route[2].lat)) * pow(sin(radians(route[2].lon - route[1].lon) / 2), 2)))) AS great_circle_km,
  distance_km
FROM trips
WHERE len(route) >= 2 AND route[1] IS NOT NULL AND route[2] IS NOT NULL
  AND route[1].lat BETWEEN -90 AND 90 AND route[2].lat BETWEEN -90 AND 90
  AND route[1].lon BETWEEN -180 AND 180 AND route[2].lon BETWEEN -180 AND 180
