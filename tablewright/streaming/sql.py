"""Reference SQL (DuckDB dialect) for the final results of the streaming aggregates."""

COURSES_PER_CAR = """
SELECT car_id, CAST(count(*) AS BIGINT) AS rides, CAST(sum(bill) AS DECIMAL(20,2)) AS total_bill,
       CASE WHEN count(bill) > 0 THEN
         CAST(CAST((2 * CAST(sum(bill) * 100 AS HUGEINT) + count(bill)) // (2 * count(bill)) AS DECIMAL(18,0))
              * 0.01 AS DECIMAL(11,2)) END AS avg_bill
FROM taxi_courses WHERE car_id IS NOT NULL GROUP BY car_id
"""

HOURLY_RIDES = """
SELECT date_trunc('hour', start) AS window_start, date_trunc('hour', start) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS rides, CAST(sum(bill) AS DECIMAL(20,2)) AS total_bill
FROM taxi_courses GROUP BY date_trunc('hour', start)
"""

COMMENTS_PER_DAY = """
SELECT CAST(date AS DATE) AS day, CAST(count(*) AS BIGINT) AS comments
FROM photo_comments GROUP BY CAST(date AS DATE)
"""

LIKES_COMMENTS = """
WITH rows_ AS (
  SELECT photo_id, 1 AS l, 0 AS c FROM photo_likes WHERE photo_id IS NOT NULL
  UNION ALL
  SELECT photo_id, 0 AS l, 1 AS c FROM photo_comments WHERE photo_id IS NOT NULL)
SELECT photo_id, CAST(sum(l) AS BIGINT) AS like_rows, CAST(sum(c) AS BIGINT) AS comment_rows
FROM rows_ GROUP BY photo_id
"""
