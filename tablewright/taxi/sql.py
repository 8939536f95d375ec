"""Reference SQL (DuckDB dialect) for the taxi reports, used to test them.

Each constant states in plain SQL what the DataFrame report of the same name
returns, over views named after the tables. Money means are computed in
integer cents and rounded half away from zero, so they match the exact
decimal arithmetic of the reports.
"""

# Mean of non-null bills, rounded half away from zero to cents: (2*S + n) // (2*n) cents.
_ROUND_MEAN = ("CAST(CAST((2 * CAST(sum({b}) * 100 AS HUGEINT) + count({b})) // (2 * count({b})) AS DECIMAL(18,0))"
               " * 0.01 AS DECIMAL(11,2))")

COURSES_PER_CAR = f"""
SELECT c.id AS car_id, c.make, c.mileage,
       CAST(count(r.car_id) AS BIGINT) AS count_of_courses,
       CASE WHEN count(r.bill) > 0 THEN {_ROUND_MEAN.format(b='r.bill')} END AS avg_bill
FROM taxi_cars c LEFT JOIN taxi_courses r ON r.car_id = c.id
GROUP BY c.id, c.make, c.mileage
HAVING count(r.car_id) <> 2
ORDER BY count_of_courses DESC, car_id
"""

CARS = """
SELECT make, model, condition FROM taxi_cars ORDER BY id
"""

CARS_WITHOUT_RIDES = """
SELECT c.id, c.make, c.model FROM taxi_cars c
WHERE NOT EXISTS (SELECT 1 FROM taxi_courses r WHERE r.car_id = c.id)
"""

CLIENTS_WITH_RIDES = """
SELECT c.id, c.full_name, c.phone_number FROM taxi_clients c
WHERE EXISTS (SELECT 1 FROM taxi_courses r WHERE r.client_id = c.id)
"""

CATEGORY_REVENUE = f"""
SELECT k.id AS category_id, k.name,
       CAST(count(*) AS BIGINT) AS rides,
       CAST(count(DISTINCT r.car_id) AS BIGINT) AS cars,
       CAST(count(DISTINCT r.client_id) AS BIGINT) AS clients,
       CAST(sum(r.bill) AS DECIMAL(20,2)) AS total_bill,
       CASE WHEN count(r.bill) > 0 THEN {_ROUND_MEAN.format(b='r.bill')} END AS avg_bill
FROM taxi_courses r JOIN taxi_cars c ON r.car_id = c.id JOIN taxi_categories k ON c.category_id = k.id
GROUP BY k.id, k.name
"""

CLIENT_SUMMARY = """
SELECT c.id AS client_id, c.full_name,
       CAST(count(r.client_id) AS BIGINT) AS rides,
       CAST(sum(r.bill) AS DECIMAL(20,2)) AS total_bill,
       CAST(max(r.bill) AS DECIMAL(10,2)) AS max_bill
FROM taxi_clients c LEFT JOIN taxi_courses r ON r.client_id = c.id
GROUP BY c.id, c.full_name
"""

COURSE_DETAILS = """
SELECT a.name,
       CASE WHEN hour(r.start) BETWEEN 6 AND 20 THEN 'Day' ELSE 'Night' END AS day_time,
       r.bill, cl.full_name, c.make, c.model, k.name AS category_name
FROM taxi_courses r
JOIN taxi_addresses a ON r.from_address_id = a.id
JOIN taxi_clients cl ON r.client_id = cl.id
JOIN taxi_cars c ON r.car_id = c.id
JOIN taxi_categories k ON c.category_id = k.id
ORDER BY r.id
"""

COURSES_BY_ADDRESS = """
SELECT a.name, cl.full_name AS full_names,
       CASE WHEN r.bill <= 20 THEN 'Low' WHEN r.bill <= 30 THEN 'Medium' ELSE 'High' END AS level_of_bill,
       c.make, c.condition, k.name AS cat_name
FROM taxi_courses r
JOIN taxi_addresses a ON r.from_address_id = a.id
JOIN taxi_clients cl ON r.client_id = cl.id
JOIN taxi_cars c ON r.car_id = c.id
JOIN taxi_categories k ON c.category_id = k.id
WHERE a.name COLLATE nocase.noaccent = '1 Central Station Square'
"""

COURSES_BY_CLIENT = """
SELECT CAST(count(*) AS INTEGER) AS count
FROM taxi_courses r
WHERE r.client_id IN (SELECT id FROM taxi_clients
                      WHERE phone_number COLLATE nocase.noaccent = '(963) 3537260')
"""

COURSES_BY_CLIENT_ALL = """
WITH per_phone AS (
  SELECT c.phone_number, count(r.client_id) AS n
  FROM taxi_clients c LEFT JOIN taxi_courses r ON r.client_id = c.id
  WHERE c.phone_number IS NOT NULL
  GROUP BY c.phone_number)
SELECT min(phone_number) AS phone_number, CAST(sum(n) AS INTEGER) AS count
FROM per_phone GROUP BY lower(strip_accents(phone_number))
"""

RIDES_ABOVE_MEAN_BILL = """
SELECT id, bill FROM taxi_courses
WHERE bill * (SELECT count(bill) FROM taxi_courses) > (SELECT sum(bill) FROM taxi_courses)
"""

TOP_PICKUP_ADDRESSES = """
SELECT a.id, a.name, CAST(count(*) AS BIGINT) AS rides
FROM taxi_courses r JOIN taxi_addresses a ON r.from_address_id = a.id
GROUP BY a.id, a.name
ORDER BY rides DESC, a.id
LIMIT 5
"""

HOURLY_DEMAND = """
SELECT CAST(hour(start) AS INTEGER) AS hour,
       CASE WHEN hour(start) BETWEEN 6 AND 20 THEN 'Day' ELSE 'Night' END AS day_time,
       CAST(count(*) AS BIGINT) AS rides,
       CAST(sum(bill) AS DECIMAL(20,2)) AS total_bill
FROM taxi_courses GROUP BY hour(start)
"""

UPDATE_CONDITION = """
SELECT id, make, model, year, mileage,
       CASE WHEN mileage >= 800000
              OR (mileage IS NULL AND year <= 2010
                  AND NOT (make COLLATE nocase.noaccent = 'Mercedes-Benz'))
            THEN 'C' ELSE condition END AS condition,
       category_id
FROM taxi_cars
"""

DELETE_IDLE_CLIENTS = """
SELECT c.id, c.full_name, c.phone_number FROM taxi_clients c
WHERE EXISTS (SELECT 1 FROM taxi_courses r WHERE r.client_id = c.id)
   OR c.full_name IS NULL OR length(c.full_name) <= 3
"""

INSERT_CLIENTS = """
SELECT id, full_name, phone_number FROM taxi_clients
UNION ALL
SELECT CAST((SELECT coalesce(max(id), 0) FROM taxi_clients)
            + row_number() OVER (ORDER BY d.id) AS BIGINT) AS id,
       concat_ws(' ', d.first_name, d.last_name) AS full_name,
       '(088) 9999' || CAST(2 * d.id AS VARCHAR) AS phone_number
FROM taxi_drivers d WHERE d.id BETWEEN 10 AND 20
"""

REPEATED_DELIVERIES = """
WITH versions AS (
  SELECT id, count(*) AS n FROM taxi_courses
  GROUP BY id, from_address_id, start, bill, car_id, client_id)
SELECT id, CAST(sum(n) AS BIGINT) AS deliveries, CAST(count(*) AS BIGINT) AS versions,
       CASE WHEN count(*) = 1 THEN 'exact copies' ELSE 'corrected' END AS kind
FROM versions GROUP BY id HAVING sum(n) > 1
"""

CLIENT_SURNAMES = """
WITH c AS (
  SELECT id, CASE WHEN strpos(full_name, ' ') = 0 THEN full_name
                  ELSE regexp_extract(full_name, '.* (.*)$', 1) END AS surname
  FROM taxi_clients WHERE full_name IS NOT NULL),
per_client AS (
  SELECT c.surname, count(r.client_id) AS rides FROM c LEFT JOIN taxi_courses r ON r.client_id = c.id
  GROUP BY c.id, c.surname)
SELECT min(surname) AS surname, CAST(count(*) AS BIGINT) AS clients, CAST(sum(rides) AS BIGINT) AS rides
FROM per_client GROUP BY lower(strip_accents(surname))
"""

REGULAR_CLIENTS = """
SELECT min(c.full_name) AS full_name, CAST(count(*) AS BIGINT) AS count_of_cars,
       CAST(sum(r.bill) AS DECIMAL(20,2)) AS total_sum
FROM taxi_clients c JOIN taxi_courses r ON r.client_id = c.id
WHERE lower(strip_accents(substring(c.full_name, 2, 1))) = 'a'
GROUP BY lower(strip_accents(c.full_name))
HAVING count(*) > 1
"""
