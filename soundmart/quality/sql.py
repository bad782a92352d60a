"""DuckDB reference SQL for the typed reads and data quality checks."""

from soundmart.sql import CLOCK_PATTERN

_FIELD = r'"(?:[^"]|"")*"|[^",\n]*'

# Rounding half away from zero depends only on the first three decimals.
_MILLS = r"TRY_CAST(regexp_extract(value, '^[^.]*(\.[0-9]{1,3})?') AS DECIMAL(38, 3))"
_CENTS = f"TRY_CAST(round({_MILLS}, 2) AS DECIMAL(10, 2))"

_PROBLEM = rf"""CASE
    WHEN kind = 'name' AND length(value) > 255 OR kind = 'method' AND length(value) > 50 THEN 'length'
    WHEN kind IN ('id', 'count') AND NOT regexp_full_match(value, '[+-]?[0-9]+')
      OR kind = 'money' AND NOT regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?')
      OR kind = 'clock' AND NOT regexp_full_match(value, '{CLOCK_PATTERN}')
      OR kind = 'day' AND (length(value) <> 10 OR value <> coalesce(TRY_CAST(value AS DATE)::VARCHAR, '')) THEN 'type'
    WHEN value IS NULL THEN NULL
    WHEN kind = 'id' AND TRY_CAST(value AS BIGINT) IS NULL
      OR kind = 'count' AND TRY_CAST(value AS INT) IS NULL
      OR kind = 'money' AND {_CENTS} IS NULL THEN 'range'
END"""

# `records` has each record's `valid` flag and, if it is valid, its values as text in `v`.
RECORDS = f"""
layouts(table_name, names, kinds) AS (VALUES
    ('users', ['userid', 'username', 'email', 'password'], ['id', 'name', 'name', 'name']),
    ('artists', ['artistid', 'name', 'genre'], ['id', 'name', 'name']),
    ('albums', ['albumid', 'title', 'artistid', 'genre', 'releasedate'], ['id', 'name', 'id', 'name', 'day']),
    ('tracks', ['trackid', 'title', 'artistid', 'albumid', 'playcount', 'duration', 'releasedate'],
               ['id', 'name', 'id', 'id', 'count', 'clock', 'day']),
    ('playlists', ['playlistid', 'userid', 'title', 'creationdate'], ['id', 'id', 'name', 'day']),
    ('likes', ['likeid', 'userid', 'trackid'], ['id', 'id', 'id']),
    ('premium_features', ['premium_feature_id', 'name'], ['id', 'name']),
    ('subscription_plans', ['subscription_plan_id', 'name', 'price', 'description'], ['id', 'name', 'money', 'text']),
    ('payments', ['payment_id', 'user_id', 'amount', 'date', 'subscription_plan_id', 'method'],
                 ['id', 'id', 'money', 'day', 'id', 'method'])
),
split AS (
    SELECT *, CASE WHEN regexp_full_match(record_text, '(?:{_FIELD})(?:,(?:{_FIELD}))*') THEN list_transform(
        regexp_extract_all(',' || record_text, ',({_FIELD})', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
    ) END AS fields
    FROM csv_records JOIN layouts USING (table_name)
),
cells AS (
    SELECT *, {_PROBLEM} AS problem, CASE WHEN kind = 'money' THEN {_CENTS}::VARCHAR ELSE value END AS typed
    FROM (
        SELECT record_id, table_name, generate_subscripts(names, 1) AS place, unnest(names) AS column_name,
               unnest(kinds) AS kind, unnest(fields) AS value
        FROM split WHERE len(fields) = len(names)
    )
),
records AS (
    SELECT record_id, table_name, file_name, v IS NOT NULL AS valid, v
    FROM split LEFT JOIN (
        SELECT record_id, list(typed ORDER BY place) AS v FROM cells GROUP BY record_id HAVING count(problem) = 0
    ) USING (record_id)
)"""

PAYMENT_VALUES = """
    v[1]::BIGINT AS payment_id, v[2]::BIGINT AS user_id, v[3]::DECIMAL(10, 2) AS amount, v[4]::DATE AS date,
    v[5]::BIGINT AS subscription_plan_id, v[6] AS method
"""

READ_TRACKS_CSV = f"""
WITH {RECORDS}
SELECT record_id, valid, v[1]::BIGINT AS trackid, v[2] AS title, v[3]::BIGINT AS artistid, v[4]::BIGINT AS albumid,
       v[5]::INT AS playcount, epoch(replace(v[6], '1900-01-01 ', '')[1:8]::TIME)::BIGINT AS duration_seconds,
       v[7]::DATE AS releasedate
FROM records WHERE table_name = 'tracks'
"""

READ_PAYMENTS_CSV_BY_NAME = f"""
WITH {RECORDS},
headed AS (SELECT *, string_split(lower(header_text), ',') AS header FROM split WHERE table_name = 'payments'),
named AS (
    SELECT record_id, place, kinds[place] AS kind, fields[list_position(header, names[place])] AS value
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM headed)
    WHERE len(fields) = len(header) AND list_contains(header, 'payment_id')
),
bound AS (
    SELECT record_id, list(CASE WHEN kind = 'money' THEN {_CENTS}::VARCHAR ELSE value END ORDER BY place) AS v
    FROM named GROUP BY record_id HAVING count({_PROBLEM}) = 0
)
SELECT record_id, v IS NOT NULL AS valid, {PAYMENT_VALUES} FROM headed LEFT JOIN bound USING (record_id)
"""

CHECK_DOMAINS = f"""
WITH {RECORDS} SELECT record_id, table_name, column_name, problem, value FROM cells WHERE problem IS NOT NULL
"""

CHECK_PRIMARY_KEY = """
WITH keyed(table_name, parts) AS (
    SELECT 'plays', [playid::VARCHAR] FROM plays
    UNION ALL SELECT 'likes', [userid::VARCHAR, trackid::VARCHAR] FROM likes
    UNION ALL SELECT 'subscriptions', [user_id::VARCHAR, start_date::VARCHAR, end_date::VARCHAR] FROM subscriptions
),
counted AS (
    SELECT table_name, array_to_string(list_transform(parts, lambda p: coalesce(p, 'null')), '|') AS key_text,
           count(*) AS row_count
    FROM keyed GROUP BY ALL
)
SELECT table_name, key_text, CASE WHEN key_text LIKE '%null%' THEN 'null' ELSE 'repeated' END AS problem, row_count
FROM counted WHERE key_text LIKE '%null%' OR row_count > 1
"""

CHECK_FOREIGN_KEY = """
WITH pointers(child_table, child_column, parent, missing_id) AS (
    SELECT 'playlists', 'userid', 'user', userid FROM playlists
    UNION ALL SELECT 'likes', 'userid', 'user', userid FROM likes
    UNION ALL SELECT 'payments', 'user_id', 'user', user_id FROM payments
    UNION ALL SELECT 'subscriptions', 'user_id', 'user', user_id FROM subscriptions
    UNION ALL SELECT 'plays', 'userid', 'user', userid FROM plays
    UNION ALL SELECT 'albums', 'artistid', 'artist', artistid FROM albums
    UNION ALL SELECT 'tracks', 'artistid', 'artist', artistid FROM tracks
    UNION ALL SELECT 'tracks', 'albumid', 'album', albumid FROM tracks
    UNION ALL SELECT 'likes', 'trackid', 'track', trackid FROM likes
    UNION ALL SELECT 'plays', 'trackid', 'track', trackid FROM plays
    UNION ALL SELECT 'payments', 'subscription_plan_id', 'plan', subscription_plan_id FROM payments
    UNION ALL SELECT 'subscriptions', 'plan_id', 'plan', plan_id FROM subscriptions
),
parents(parent, missing_id) AS (
    SELECT 'user', userid FROM users
    UNION ALL SELECT 'artist', artistid FROM artists
    UNION ALL SELECT 'album', albumid FROM albums
    UNION ALL SELECT 'track', trackid FROM tracks
    UNION ALL SELECT 'plan', subscription_plan_id FROM subscription_plans
)
SELECT child_table, child_column, missing_id, count(*) AS row_count
FROM pointers ANTI JOIN parents USING (parent, missing_id) WHERE missing_id IS NOT NULL GROUP BY ALL
"""

CHECK_PLAUSIBILITY = f"""
WITH verdicts(table_name, rule, broken) AS (
    SELECT 'tracks', unnest(['invalid duration', 'other artist than its album', 'released before its album']),
           unnest([
               NOT regexp_full_match(duration, '{CLOCK_PATTERN}'),
               t.artistid <> a.artistid,
               t.releasedate < a.releasedate
           ])
    FROM tracks t LEFT JOIN albums a USING (albumid)
    UNION ALL
    SELECT 'plays', unnest(['count not positive', 'played before release', 'received before played']),
           unnest([p.playcount <= 0, playdate < releasedate, received_at::DATE < playdate])
    FROM (SELECT DISTINCT * FROM plays) p LEFT JOIN tracks USING (trackid)
    UNION ALL
    SELECT 'payments', unnest(['paid for a free plan', 'paid for more than a year']),
           unnest([price = 0 AND amount > 0, price > 0 AND amount > 12 * price])
    FROM payments LEFT JOIN subscription_plans USING (subscription_plan_id)
    UNION ALL
    SELECT 'subscriptions', unnest(['lacks a date', 'ends before it starts']),
           unnest([start_date IS NULL OR end_date IS NULL, end_date < start_date])
    FROM subscriptions
)
SELECT table_name, rule, count(*) AS rows_checked, count(*) FILTER (broken) AS rows_broken FROM verdicts GROUP BY ALL
"""
