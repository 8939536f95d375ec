"""Reference SQL (DuckDB dialect) for the photo-site reports, used to test them."""

USERS = """
SELECT username, gender, age FROM photo_users
ORDER BY age DESC, username COLLATE nocase.noaccent
"""

MOST_COMMENTED = """
SELECT p.id, p.date AS date_and_time, p.description, CAST(count(*) AS BIGINT) AS commentsCount
FROM photo_comments c JOIN photos p ON c.photo_id = p.id
GROUP BY p.id, p.date, p.description
ORDER BY commentsCount DESC, p.id
LIMIT 5
"""

LUCKY_USERS = """
SELECT CAST(u.id AS VARCHAR) || ' ' || u.username AS id_username, u.email
FROM photo_users_photos up JOIN photo_users u ON up.user_id = u.id
WHERE up.user_id = up.photo_id
ORDER BY u.id
"""

LIKES_COMMENTS = """
SELECT p.id AS photo_id,
       CAST((SELECT count(DISTINCT l.user_id) FROM photo_likes l WHERE l.photo_id = p.id) AS BIGINT) AS likes_count,
       CAST((SELECT count(DISTINCT c.id) FROM photo_comments c WHERE c.photo_id = p.id) AS BIGINT) AS comments_count
FROM photos p
ORDER BY likes_count DESC, comments_count DESC, photo_id
"""

LIKES_COMMENTS_ALT = """
SELECT p.id AS photo_id,
       CAST((SELECT count(DISTINCT l.id) FROM photo_likes l WHERE l.photo_id = p.id) AS BIGINT) AS likes_count,
       CAST((SELECT count(DISTINCT lower(strip_accents(c.comment))) FROM photo_comments c
             WHERE c.photo_id = p.id) AS BIGINT) AS comments_count
FROM photos p
ORDER BY likes_count DESC, comments_count DESC, photo_id
"""

TENTH_DAY = """
SELECT substring(description, 1, 30) || '...' AS summary, date
FROM photos WHERE day(date) = 10
ORDER BY date DESC
"""

USER_PHOTO_COUNT = """
SELECT CAST(count(*) AS INTEGER) AS count
FROM photo_users_photos up
WHERE up.user_id IN (SELECT id FROM photo_users WHERE username COLLATE nocase.noaccent = 'dopeor_2d8')
"""

TOP_LIKED = """
SELECT l.photo_id, CAST(count(DISTINCT l.user_id) AS BIGINT) AS likers
FROM photo_likes l JOIN photos p ON l.photo_id = p.id
WHERE l.user_id IS NOT NULL
GROUP BY l.photo_id
ORDER BY likers DESC, l.photo_id
LIMIT 10
"""

USER_ENGAGEMENT = """
SELECT u.id AS user_id, u.username,
       CAST((SELECT count(*) FROM photo_users_photos up WHERE up.user_id = u.id) AS BIGINT) AS photos_linked,
       CAST((SELECT count(*) FROM photo_likes l WHERE l.user_id = u.id) AS BIGINT) AS likes_given
FROM photo_users u
"""

UPDATE_COUNTRIES = """
SELECT id, address, town,
       CASE WHEN lower(strip_accents(left(country, 1))) = 'b' THEN 'Blocked'
            WHEN lower(strip_accents(left(country, 1))) = 't' THEN 'Test'
            WHEN lower(strip_accents(left(country, 1))) = 'p' THEN 'In Progress'
            ELSE country END AS country,
       user_id
FROM photo_addresses
"""

DELETE_ADDRESSES = """
SELECT id, address, town, country, user_id FROM photo_addresses WHERE id % 3 <> 0
"""

MODIFY_USER = """
SELECT u.id, u.username, u.password, u.email, u.gender,
       CASE WHEN EXISTS (SELECT 1 FROM photo_addresses a
                         WHERE a.user_id = u.id
                           AND a.address COLLATE nocase.noaccent = '2 Meadow St'
                           AND a.town COLLATE nocase.noaccent = 'Zell')
            THEN u.age + 10 ELSE u.age END AS age,
       u.job_title, u.ip
FROM photo_users u
"""

BUMP_VIEWS = """
SELECT p.id, p.description, p.date,
       CASE WHEN (SELECT count(*) FROM photo_likes l WHERE l.photo_id = p.id AND l.user_id IS NOT NULL) >= 10
            THEN p.views + 1 ELSE p.views END AS views
FROM photos p
"""

INSERT_ADDRESSES = """
SELECT id, address, town, country, user_id FROM photo_addresses
UNION ALL
SELECT CAST((SELECT coalesce(max(id), 0) FROM photo_addresses) + row_number() OVER (ORDER BY u.id) AS BIGINT),
       u.username, u.password, u.ip, CAST(u.age AS BIGINT)
FROM photo_users u WHERE upper(u.gender) = 'M'
"""

REPEATED_LIKES = """
SELECT photo_id, user_id, CAST(count(*) AS BIGINT) AS likes
FROM photo_likes WHERE photo_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY photo_id, user_id HAVING count(*) > 1
"""

USER_PHOTO_COUNTS_ALL = """
WITH per_user AS (
  SELECT u.username, count(up.user_id) AS n
  FROM photo_users u LEFT JOIN photo_users_photos up ON up.user_id = u.id
  WHERE u.username IS NOT NULL GROUP BY u.id, u.username)
SELECT min(username) AS username, CAST(sum(n) AS INTEGER) AS count
FROM per_user GROUP BY lower(strip_accents(username))
"""
