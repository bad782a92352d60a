"""DuckDB reference SQL for the routine queries. Mixed call logs are tested against sequential execution instead."""

ASSIGN_IDS = """
WITH targets(routine, table_name, highest) AS (
    SELECT 'add_like', 'likes', max(likeid) FROM likes
    UNION ALL SELECT 'process_payment', 'payments', max(payment_id) FROM payments
    UNION ALL SELECT 'create_new_album', 'albums', max(albumid) FROM albums
    UNION ALL SELECT 'create_new_artist', 'artists', max(artistid) FROM artists
    UNION ALL SELECT 'create_new_playlist', 'playlists', max(playlistid) FROM playlists
)
SELECT seq, table_name, coalesce(highest, 0) + row_number() OVER (PARTITION BY routine ORDER BY seq) AS new_id
FROM routine_calls JOIN targets USING (routine)
"""

_CALLS = f"""
calls AS (
    SELECT c.*, new_id,
           userid IS NOT NULL AND userid NOT IN (SELECT userid FROM users) AS bad_user,
           trackid IS NOT NULL AND trackid NOT IN (SELECT trackid FROM tracks) AS bad_track,
           albumid IS NOT NULL AND albumid NOT IN (SELECT albumid FROM albums) AS bad_album,
           artistid IS NOT NULL AND artistid NOT IN (SELECT artistid FROM artists) AS bad_artist
    FROM routine_calls c LEFT JOIN ({ASSIGN_IDS}) USING (seq)
)"""

_STORED_LIKES = (
    "(SELECT count(*) FROM likes l WHERE l.userid = c.userid AND l.trackid = c.trackid)"
)

_SAME_PAIR = "SELECT 1 FROM calls o WHERE o.userid = c.userid AND o.trackid = c.trackid"

ADD_LIKE = f"""
WITH {_CALLS},
decided AS (
    SELECT *, CASE
        WHEN {_STORED_LIKES} > 0 THEN 'User already liked this track.'
        WHEN bad_user OR bad_track THEN 'rejected'
        WHEN EXISTS ({_SAME_PAIR} AND o.routine = c.routine AND o.seq < c.seq) THEN 'User already liked this track.'
        ELSE 'inserted'
    END AS outcome
    FROM calls c WHERE routine = 'add_like'
)
SELECT seq, userid, trackid, outcome, CASE WHEN outcome = 'inserted' THEN new_id END AS likeid FROM decided
"""

REMOVE_LIKE = f"""
WITH {_CALLS},
counted AS (
    SELECT seq, userid, trackid,
           CASE WHEN EXISTS ({_SAME_PAIR} AND o.routine = c.routine AND o.seq < c.seq) THEN 0
                ELSE {_STORED_LIKES} END AS rows_deleted
    FROM calls c WHERE routine = 'remove_like'
)
SELECT *, if(rows_deleted > 0, 'deleted', 'No like was found for this user and track combination.') AS outcome
FROM counted
"""

APPLY_LIKE_CHANGES = f"""
WITH {_CALLS},
kept AS (SELECT * FROM likes c WHERE NOT EXISTS ({_SAME_PAIR} AND o.routine = 'remove_like'))
SELECT 'stored' AS origin, likeid AS origin_id, userid, trackid FROM kept
UNION ALL
SELECT 'call', seq, userid, trackid
FROM calls c ANTI JOIN kept USING (userid, trackid)
WHERE routine = 'add_like' AND NOT bad_user AND NOT bad_track
  AND NOT EXISTS ({_SAME_PAIR} AND o.routine = 'remove_like' AND o.seq > c.seq)
QUALIFY userid IS NULL OR trackid IS NULL OR row_number() OVER (PARTITION BY userid, trackid ORDER BY seq) = 1
"""

PROCESS_PAYMENT = f"""
WITH {_CALLS},
accepted AS (
    SELECT seq, new_id AS payment_id, round(amount, 2)::DECIMAL(10, 2) AS amount, method, called_at::DATE AS date,
           subscription_plan_id AS plan_id,
           CASE WHEN subscription_plan_id IS NOT NULL THEN (called_at + INTERVAL 1 YEAR)::DATE END AS end_date
    FROM calls LEFT JOIN subscription_plans ON subscription_plan_id = plan_id
    WHERE routine = 'process_payment'
      AND (bad_user OR length(method) > 50 OR abs(round(amount, 2)) >= 100000000) IS NOT TRUE
)
SELECT c.seq, c.userid AS user_id,
       CASE WHEN a.seq IS NULL THEN 'rejected'
            WHEN a.plan_id IS NULL THEN 'Payment accepted but the plan was not found.'
            ELSE 'Payment accepted and subscription updated.' END AS outcome,
       a.* EXCLUDE (seq)
FROM calls c LEFT JOIN accepted a ON a.seq = c.seq WHERE routine = 'process_payment'
"""

CHECK_SUBSCRIPTION_STATUS = """
SELECT seq, userid,
       CASE WHEN latest IS NULL THEN 'No active subscription'
            WHEN latest < called_at::DATE THEN 'Subscription expired'
            ELSE 'Subscription active' END AS status
FROM (
    SELECT *, (
        SELECT end_date FROM subscriptions WHERE user_id = userid ORDER BY end_date DESC NULLS FIRST LIMIT 1
    ) AS latest
    FROM routine_calls WHERE routine = 'check_subscription_status'
)
"""

CREATE_NEW_ALBUM = f"""
WITH {_CALLS}
SELECT seq, if(bad_artist OR length(title) > 255 OR length(genre) > 255, 'rejected', 'inserted') AS outcome,
       CASE WHEN outcome = 'inserted' THEN new_id END AS albumid, title, artistid, genre, releasedate
FROM calls WHERE routine = 'create_new_album'
"""

CREATE_NEW_ARTIST = f"""
WITH {_CALLS}
SELECT seq, if(length(name) > 255 OR length(genre) > 255, 'rejected', 'inserted') AS outcome,
       CASE WHEN outcome = 'inserted' THEN new_id END AS artistid, name, genre
FROM calls WHERE routine = 'create_new_artist'
"""

CREATE_NEW_PLAYLIST = f"""
WITH {_CALLS}
SELECT seq, if(bad_user OR length(title) > 255, 'rejected', 'inserted') AS outcome,
       CASE WHEN outcome = 'inserted' THEN new_id END AS playlistid, userid, title, creationdate
FROM calls WHERE routine = 'create_new_playlist'
"""

DELETE_ALBUM = f"""
WITH {_CALLS}
SELECT seq, albumid,
       CASE WHEN albumid IS NULL OR bad_album THEN 'not found'
            WHEN albumid IN (SELECT albumid FROM tracks) THEN 'rejected'
            WHEN seq = min(seq) OVER (PARTITION BY albumid) THEN 'deleted'
            ELSE 'not found' END AS outcome
FROM calls WHERE routine = 'delete_album'
"""

DELETE_ARTIST = f"""
WITH {_CALLS}
SELECT seq, artistid,
       CASE WHEN artistid IS NULL OR bad_artist THEN 'not found'
            WHEN artistid IN (SELECT artistid FROM tracks UNION SELECT artistid FROM albums) THEN 'rejected'
            WHEN seq = min(seq) OVER (PARTITION BY artistid) THEN 'deleted'
            ELSE 'not found' END AS outcome
FROM calls WHERE routine = 'delete_artist'
"""

UPDATE_USER_EMAIL = """
SELECT u.userid, u.username, if(seq IS NULL, u.email, c.email) AS email, seq AS updated_by
FROM users u LEFT JOIN routine_calls c
  ON c.userid = u.userid AND routine = 'update_user_email' AND coalesce(length(c.email), 0) <= 255
QUALIFY row_number() OVER (PARTITION BY u.userid ORDER BY seq DESC) = 1
"""

UPDATE_PLAYLIST_TITLE = """
SELECT p.playlistid, p.userid, if(seq IS NULL, p.title, c.title) AS title, p.creationdate, seq AS updated_by
FROM playlists p LEFT JOIN routine_calls c
  ON c.playlistid = p.playlistid AND routine = 'update_playlist_title' AND coalesce(length(c.title), 0) <= 255
QUALIFY row_number() OVER (PARTITION BY p.playlistid ORDER BY seq DESC) = 1
"""

ADD_TRACK_TO_ALBUM = f"""
WITH {_CALLS}
SELECT t.trackid, t.artistid, if(seq IS NULL, t.albumid, c.albumid) AS albumid, seq AS updated_by
FROM tracks t LEFT JOIN calls c ON c.trackid = t.trackid AND routine = 'add_track_to_album' AND NOT bad_album
QUALIFY row_number() OVER (PARTITION BY t.trackid ORDER BY seq DESC) = 1
"""
