"""DuckDB SQL queries that reproduce the batch job results."""

from soundmart.quality.sql import PAYMENT_VALUES, RECORDS
from soundmart.reports import sql as reports
from soundmart.sql import FEES, LISTENING, TIMED_TRACKS, USER_VERSIONS
from soundmart.star.sql import DIM_USER

_INGESTED = f"""{RECORDS},
stored(table_name, id) AS (
    SELECT 'users', userid FROM users
    UNION ALL SELECT 'artists', artistid FROM artists
    UNION ALL SELECT 'albums', albumid FROM albums
    UNION ALL SELECT 'tracks', trackid FROM tracks
    UNION ALL SELECT 'playlists', playlistid FROM playlists
    UNION ALL SELECT 'likes', likeid FROM likes
    UNION ALL SELECT 'subscription_plans', subscription_plan_id FROM subscription_plans
    UNION ALL SELECT 'payments', payment_id FROM payments
),
keyed AS MATERIALIZED (
    SELECT r.*, CASE
        WHEN NOT valid THEN 'malformed'
        WHEN r.id IS NULL THEN 'null_key'
        WHEN s.id IS NOT NULL THEN 'already_stored'
        WHEN count(*) OVER (PARTITION BY r.table_name, r.id) > 1 THEN 'repeated_key'
    END AS refusal
    FROM (SELECT *, v[1]::BIGINT AS id FROM records) r LEFT JOIN stored s ON s.table_name = r.table_name AND s.id = r.id
),
pointers AS MATERIALIZED (
    SELECT record_id, parent, v[place]::BIGINT AS parent_id
    FROM keyed JOIN (VALUES
        ('albums', 3, 'artists'), ('tracks', 3, 'artists'), ('tracks', 4, 'albums'), ('playlists', 2, 'users'),
        ('likes', 2, 'users'), ('likes', 3, 'tracks'), ('payments', 2, 'users'), ('payments', 5, 'subscription_plans')
    ) f(table_name, place, parent) USING (table_name)
),
needs AS (
    SELECT p.record_id, k.record_id AS parent_record
    FROM pointers p ANTI JOIN stored s ON s.table_name = parent AND s.id = parent_id
    LEFT JOIN keyed k ON k.table_name = parent AND k.id = parent_id AND k.refusal IS NULL
    WHERE parent_id IS NOT NULL
),
orphans AS (
    SELECT record_id FROM needs WHERE parent_record IS NULL
    UNION SELECT n.record_id FROM needs n JOIN orphans o ON o.record_id = n.parent_record
),
ingested AS MATERIALIZED (
    SELECT *, coalesce(refusal, if(record_id IN (FROM orphans), 'orphan', 'inserted')) AS outcome FROM keyed
)"""

INGEST_CSV = f"""
WITH RECURSIVE {_INGESTED}
SELECT table_name, count(outcome) AS records,
       count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'null_key') AS null_key,
       count(*) FILTER (outcome = 'already_stored') AS already_stored,
       count(*) FILTER (outcome = 'repeated_key') AS repeated_key,
       count(*) FILTER (outcome = 'orphan') AS orphan,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       inserted + (SELECT count(*) FROM stored s WHERE s.table_name = l.table_name) AS rows_after
FROM layouts l LEFT JOIN ingested USING (table_name) GROUP BY table_name
"""

REFRESH_WAREHOUSE = f"""
WITH RECURSIVE {_INGESTED},
added AS (SELECT * FROM ingested WHERE outcome = 'inserted'),
all_users AS (SELECT userid FROM users UNION ALL SELECT id FROM added WHERE table_name = 'users'),
all_plans AS MATERIALIZED (
    SELECT subscription_plan_id, name, price FROM subscription_plans
    UNION ALL SELECT id, v[2], v[3]::DECIMAL(10, 2) FROM added WHERE table_name = 'subscription_plans'
),
all_payments AS MATERIALIZED (FROM payments UNION ALL SELECT {PAYMENT_VALUES} FROM added WHERE table_name = 'payments')
SELECT subscription_plan_id AS subscriptionplanid, name, count(DISTINCT user_id) AS subscribercount,
       sum(price)::DECIMAL(20, 2) AS totalrevenue
FROM all_payments JOIN all_plans USING (subscription_plan_id)
WHERE date IS NOT NULL AND user_id IN (FROM all_users) GROUP BY subscription_plan_id, name
"""

READ_CSV_STRICT = f"""
WITH {RECORDS}
SELECT table_name, file_name, count(*) AS records, count(*) FILTER (NOT valid) AS bad_records,
       min(record_id) FILTER (NOT valid) AS first_bad_record_id, if(bad_records = 0, count(*), 0) AS rows_staged
FROM records GROUP BY table_name, file_name
"""

UPSERT_USERS = f"""
WITH {RECORDS},
delivered AS MATERIALIZED (
    SELECT v[1]::BIGINT AS userid, v FROM records WHERE table_name = 'users' AND v[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY record_id DESC) = 1
)
SELECT userid, if(v IS NULL, u.username, v[2]) AS username, if(v IS NULL, u.email, v[3]) AS email,
       CASE WHEN u.userid IS NULL THEN 'inserted'
            WHEN v IS NOT NULL AND v[2:4] IS DISTINCT FROM [u.username, u.email, u.password] THEN 'updated'
            ELSE 'unchanged' END AS action
FROM users u FULL JOIN delivered USING (userid)
"""

RUN_ETL = f"""
WITH {LISTENING}, {FEES}, {USER_VERSIONS},
dates(day) AS (SELECT releasedate FROM tracks UNION SELECT date FROM payments UNION SELECT playdate FROM plays),
built(table_name, rows_built, rows_quarantined) AS (
    SELECT 'dim_user', count(*), count(*) FILTER (startdate IS NULL OR enddate IS NULL) FROM ({DIM_USER})
    UNION ALL SELECT 'dim_user_history', count(*), 0 FROM versions
    UNION ALL SELECT 'dim_artist', count(*), 0 FROM artists
    UNION ALL SELECT 'dim_album', count(*), 0 FROM albums
    UNION ALL SELECT 'dim_track', count(*), 0 FROM tracks
    UNION ALL SELECT 'dim_time', coalesce(max(day) - min(day) + 1, 0), 0 FROM dates
    UNION ALL SELECT 'subscription_plan', count(*), 0 FROM subscription_plans
    UNION ALL SELECT 'fact_streaming', count(*), 0 FROM tracks
    UNION ALL SELECT 'fact_subscription', count(*), 0 FROM fees
    UNION ALL SELECT 'fact_plays', count(*), 0 FROM listening
)
SELECT *, rows_built - rows_quarantined AS rows_inserted, 0::BIGINT AS rows_inserted_again FROM built
"""

LOAD_REPORT = f"""
WITH sources(table_name, rows_read) AS (
    SELECT 'dim_user', count(*) FROM users
    UNION ALL SELECT 'dim_artist', count(*) FROM artists
    UNION ALL SELECT 'dim_album', count(*) FROM albums
    UNION ALL SELECT 'subscription_plan', count(*) FROM subscription_plans
    UNION ALL SELECT 'fact_plays', count(*) FROM plays
    UNION ALL SELECT unnest(['dim_user_history', 'fact_subscription']), count(*) FROM payments
    UNION ALL SELECT unnest(['dim_track', 'dim_time', 'fact_streaming']), count(*) FROM tracks
)
SELECT table_name, rows_read, rows_built, 0::BIGINT AS rows_already_stored, rows_quarantined, rows_inserted
FROM ({RUN_ETL}) JOIN sources USING (table_name)
"""

REFRESH_DIMENSIONS = f"""
WITH {RECORDS},
delivered AS MATERIALIZED (SELECT *, v[1]::BIGINT AS id FROM records WHERE v[1] IS NOT NULL),
all_artists AS (SELECT artistid FROM artists UNION SELECT id FROM delivered WHERE table_name = 'artists'),
credited AS MATERIALIZED (
    FROM delivered
    WHERE table_name NOT IN ('albums', 'tracks') OR v[3] IS NULL OR TRY_CAST(v[3] AS BIGINT) IN (FROM all_artists)
),
all_albums AS (SELECT albumid FROM albums UNION SELECT id FROM credited WHERE table_name = 'albums'),
latest AS MATERIALIZED (
    FROM credited WHERE table_name <> 'tracks' OR v[4] IS NULL OR TRY_CAST(v[4] AS BIGINT) IN (FROM all_albums)
    QUALIFY record_id = max(record_id) OVER (PARTITION BY table_name, id)
),
offered(table_name, id, texts) AS (
    SELECT 'dim_artist', id, [v[2], v[3]] FROM latest WHERE table_name = 'artists'
    UNION ALL SELECT 'dim_album', id, [v[2], v[5]] FROM latest WHERE table_name = 'albums'
    UNION ALL SELECT 'subscription_plan', id, [v[2]] FROM latest WHERE table_name = 'subscription_plans'
    UNION ALL SELECT 'dim_track', id, [v[2], v[5]::INT::VARCHAR, v[6], v[3]::BIGINT::VARCHAR]
              FROM latest WHERE table_name = 'tracks'
),
stored(table_name, id, stored_texts) AS (
    SELECT 'dim_artist', artistid, [name, genre] FROM artists
    UNION ALL SELECT 'dim_album', albumid, [title, releasedate::VARCHAR] FROM albums
    UNION ALL SELECT 'subscription_plan', subscription_plan_id, [name] FROM subscription_plans
    UNION ALL SELECT 'dim_track', trackid, [title, playcount::VARCHAR, duration, artistid::VARCHAR] FROM tracks
)
SELECT table_name, id, if(stored_texts IS NULL, 'inserted', 'updated') AS action
FROM offered LEFT JOIN stored USING (table_name, id) WHERE texts IS DISTINCT FROM stored_texts
"""

FACT_STREAMING_UPSERT = f"""
WITH {TIMED_TRACKS},
added AS (SELECT trackid, sum(playcount)::BIGINT AS added FROM (SELECT DISTINCT * FROM plays) GROUP BY trackid),
merged AS (
    SELECT trackid, seconds, added IS NOT NULL AS updated,
           if(updated, coalesce(playcount, 0) + added, playcount) AS total
    FROM timed_tracks LEFT JOIN added USING (trackid)
)
SELECT trackid, total AS playcount, total * seconds AS listeningtime, updated FROM merged
"""

DIM_USER_CLOSE_VERSIONS = """
WITH settings AS (
    SELECT userid, NULL::BIGINT AS seq, email, NULL::DATE AS startdate FROM users
    UNION ALL
    SELECT userid, seq, email, called_at::DATE FROM routine_calls
    WHERE routine = 'update_user_email' AND coalesce(length(email), 0) <= 255 AND userid IN (SELECT userid FROM users)
),
changes AS (
    SELECT * FROM settings
    QUALIFY seq IS NULL OR email IS DISTINCT FROM lag(email) OVER (PARTITION BY userid ORDER BY seq NULLS FIRST)
)
SELECT userid, (row_number() OVER in_order)::INT AS version, email, startdate,
       lead(startdate) OVER in_order AS enddate, lead(seq) OVER in_order IS NULL AS iscurrent
FROM changes WINDOW in_order AS (PARTITION BY userid ORDER BY seq NULLS FIRST)
"""

PUBLISH_REPORTS = f"""
WITH totals(report, row_count, total) AS (
    SELECT 'monthly_active_users', count(*), sum(monthlyactiveusers)::DECIMAL(38, 2)
    FROM ({reports.MONTHLY_ACTIVE_USERS})
    UNION ALL SELECT 'monthly_revenue', count(*), sum(totalrevenue) FROM ({reports.MONTHLY_REVENUE})
    UNION ALL SELECT 'top_tracks', count(*), sum(totalplays)::BIGINT FROM ({reports.TOP_TRACKS})
    UNION ALL SELECT 'revenue_by_artist', count(*), sum(totalrevenue) FROM ({reports.REVENUE_BY_ARTIST})
    UNION ALL SELECT 'monthly_engagement', count(*), sum(totallisteningtime)::BIGINT
              FROM ({reports.MONTHLY_ENGAGEMENT})
    UNION ALL SELECT 'plan_performance', count(*), sum(totalrevenue) FROM ({reports.PLAN_PERFORMANCE})
    UNION ALL SELECT 'user_growth', count(*), sum(newusers)::BIGINT FROM ({reports.USER_GROWTH})
    UNION ALL SELECT 'artist_trend', count(*), sum(totalplays)::BIGINT FROM ({reports.ARTIST_TREND})
)
SELECT report, row_count, coalesce(total, 0)::DECIMAL(38, 2) AS total FROM totals
"""

EXPORT_CSV = f"""
WITH {TIMED_TRACKS}
SELECT trackid, title, artistid, albumid, playcount, (TIME '00:00:00' + to_seconds(seconds))::VARCHAR AS duration,
       releasedate
FROM timed_tracks
"""
