WITH t AS (SELECT start_time AS s, end_time AS e FROM trips WHERE end_time >= start_time),
m AS (
  SELECT s AS moment FROM t
  UNION SELECT unnest(generate_series(CAST(CAST(s AS DATE) + 1 AS TIMESTAMP), e, INTERVAL 1 DAY)) FROM t
),
c AS (SELECT moment, count(*) AS n FROM m JOIN t ON s <= moment AND moment <= e GROUP BY moment)
SELECT CAST(moment AS DATE) AS day, n AS peak_trips, moment AS peak_time
FROM c QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
