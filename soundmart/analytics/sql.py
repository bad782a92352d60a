"""DuckDB reference SQL for the analytics queries. Graph queries are tested against plain Python instead."""

from soundmart.sql import FEES, LISTENING

_VALID_TERMS_CTE = "terms AS (SELECT * FROM subscriptions WHERE user_id IS NOT NULL AND start_date <= end_date)"

_COVERED_DAYS_CTE = f"""{_VALID_TERMS_CTE},
covered AS (
    SELECT DISTINCT user_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS date FROM terms
)"""

_POSITIVE_PLAYS_CTE = (
    f"{LISTENING}, heard AS (SELECT * FROM listening WHERE playcount > 0)"
)

PAYER_COHORTS = """
WITH cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS month_offset,
           count(DISTINCT user_id) AS payers, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS amount
    FROM (
        SELECT *, date_trunc('month', min(date) OVER (PARTITION BY user_id))::DATE AS cohort_month
        FROM payments WHERE user_id IS NOT NULL AND date IS NOT NULL
    )
    GROUP BY ALL
)
SELECT cohort_month, month_offset, first(payers) OVER so_far AS cohort_size, payers, amount,
       (sum(amount) OVER so_far)::DECIMAL(20, 2) AS cumulative_amount
FROM cells WINDOW so_far AS (PARTITION BY cohort_month ORDER BY month_offset)
"""

REVENUE_MOVEMENTS = f"""
WITH {FEES},
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))::DATE AS month_start
    FROM fees
),
monthly AS (
    SELECT user_id, date_trunc('month', date)::DATE AS month_start, coalesce(sum(price), 0) AS fee
    FROM fees GROUP BY ALL
),
compared AS (
    SELECT month_start, coalesce(fee, 0) AS fee, coalesce(earlier, 0) AS earlier
    FROM monthly FULL JOIN (
        SELECT user_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, fee AS earlier FROM monthly
    ) USING (user_id, month_start)
),
moved AS (
    SELECT month_start, sum(fee) AS revenue, sum(fee) FILTER (earlier = 0) AS started,
           sum(fee - earlier) FILTER (fee > earlier AND fee <> 0 AND earlier <> 0) AS increased,
           sum(earlier - fee) FILTER (fee < earlier AND fee <> 0 AND earlier <> 0) AS decreased,
           sum(earlier) FILTER (fee = 0) AS stopped
    FROM months LEFT JOIN compared USING (month_start) GROUP BY month_start
)
SELECT month_start, coalesce(COLUMNS(* EXCLUDE month_start), 0)::DECIMAL(20, 2) FROM moved
"""

PLAN_TRANSITIONS = f"""
WITH {FEES},
compared AS (
    SELECT *, lag(plan_id) OVER in_order AS from_plan_id, lag(price) OVER in_order AS old_price
    FROM fees WINDOW in_order AS (PARTITION BY user_id ORDER BY date, payment_id)
)
SELECT year, month, from_plan_id, plan_id AS to_plan_id, count(*) AS changes, count(DISTINCT user_id) AS payers,
       min(price - old_price)::DECIMAL(11, 2) AS price_change
FROM compared WHERE from_plan_id <> plan_id GROUP BY ALL
"""

PAYMENT_RECONCILIATION = f"""
WITH {FEES},
judged AS (
    SELECT p.date, p.amount, f.price, f.payment_id IS NULL AS unbooked, p.amount > 0 AND EXISTS (
        SELECT 1 FROM payments e
        WHERE e.user_id = p.user_id AND e.date = p.date AND e.amount = p.amount AND e.payment_id < p.payment_id
    ) AS repeated
    FROM payments p LEFT JOIN fees f ON f.payment_id = p.payment_id WHERE p.date IS NOT NULL
)
SELECT year(date)::INT AS year, month(date)::INT AS month, count(*) AS payment_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS cash, coalesce(sum(price), 0)::DECIMAL(20, 2) AS booked_fees,
       count(*) FILTER (unbooked) AS unbooked_count,
       coalesce(sum(amount) FILTER (unbooked), 0)::DECIMAL(20, 2) AS unbooked_cash,
       count(*) FILTER (repeated) AS repeat_charges
FROM judged GROUP BY ALL
"""

PAYMENT_METHODS = """
SELECT year(date)::INT AS year, month(date)::INT AS month,
       coalesce(nullif(lower(trim(method, ' ')), ''), 'unknown') AS method,
       count(*) AS payments, count(DISTINCT user_id) AS payers, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS cash,
       count(*) FILTER (amount < 0) AS refunds,
       coalesce(-sum(amount) FILTER (amount < 0), 0)::DECIMAL(20, 2) AS refunded
FROM payments WHERE date IS NOT NULL GROUP BY 1, 2, 3
"""

ARTIST_REVENUE_PRO_RATA = f"""
WITH {_POSITIVE_PLAYS_CTE}, {FEES},
pools AS (SELECT year, month, sum(price)::DOUBLE AS pool FROM fees GROUP BY ALL),
played AS (
    SELECT year, month, artistid, sum(playcount)::BIGINT AS totalplays
    FROM heard JOIN artists USING (artistid) GROUP BY ALL
)
SELECT year, month, artistid, totalplays,
       coalesce(pool, 0) * totalplays / sum(totalplays) OVER (PARTITION BY year, month) AS revenue
FROM played LEFT JOIN pools USING (year, month)
"""

ARTIST_REVENUE_USER_CENTRIC = f"""
WITH {_POSITIVE_PLAYS_CTE}, {FEES},
payers AS (SELECT user_id AS userid, year, month, sum(price)::DOUBLE AS fee FROM fees GROUP BY ALL HAVING fee > 0),
played AS (
    SELECT userid, year, month, artistid, sum(playcount) AS plays FROM heard JOIN artists USING (artistid) GROUP BY ALL
),
shares AS (
    SELECT *, fee * plays / sum(plays) OVER (PARTITION BY userid, year, month) AS share
    FROM played JOIN payers USING (userid, year, month)
)
SELECT year, month, artistid, count(*) AS payers, sum(share) AS revenue FROM shares GROUP BY ALL
"""

DAILY_ACTIVE_SUBSCRIBERS = f"""
WITH {_COVERED_DAYS_CTE},
days AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM covered)
SELECT date, count(user_id) AS subscribers FROM days LEFT JOIN covered USING (date) GROUP BY date
"""

SUBSCRIPTION_COVERAGE = f"""
WITH {_COVERED_DAYS_CTE},
runs AS (
    SELECT user_id, min(date) AS start_date, max(date) AS end_date
    FROM (SELECT *, date - (row_number() OVER (PARTITION BY user_id ORDER BY date))::INT AS run FROM covered)
    GROUP BY user_id, run
)
SELECT *, (
           SELECT count(*) FROM terms t WHERE t.user_id = r.user_id AND t.start_date BETWEEN r.start_date AND r.end_date
       ) AS terms,
       (start_date - lag(end_date) OVER (PARTITION BY user_id ORDER BY start_date) - 1)::INT AS gap_days
FROM runs r
"""

LISTENING_BY_SUBSCRIPTION_STATUS = f"""
WITH {LISTENING}, {_VALID_TERMS_CTE},
judged AS (
    SELECT *, CASE
        WHEN EXISTS (FROM terms WHERE user_id = userid AND playdate BETWEEN start_date AND end_date) THEN 'active'
        WHEN EXISTS (FROM terms WHERE user_id = userid AND end_date < playdate) THEN 'expired'
        ELSE 'none'
    END AS status
    FROM listening
)
SELECT year, month, status, count(*) AS records, count(DISTINCT userid) AS listeners,
       coalesce(sum(playcount), 0)::BIGINT AS totalplays
FROM judged GROUP BY ALL
"""

LISTENER_CONVERSION = """
WITH firsts AS (
    SELECT min(playdate) AS first_play,
           (SELECT min(date) FROM payments WHERE user_id = userid AND amount > 0) - min(playdate) AS wait
    FROM plays WHERE userid IS NOT NULL AND playdate IS NOT NULL GROUP BY userid
)
SELECT year(first_play)::INT AS year, month(first_play)::INT AS month, count(*) AS listeners,
       count(*) FILTER (wait < 0) AS paid_before, count(*) FILTER (wait BETWEEN 0 AND 30) AS converted_quickly,
       count(*) FILTER (wait > 30) AS converted_later, count(*) FILTER (wait IS NULL) AS never_paid
FROM firsts GROUP BY ALL
"""

PAYER_SURVIVAL = f"""
WITH {FEES},
paid AS (SELECT *, year * 12 + month AS number FROM fees WHERE date <= DATE '2024-03-01'),
ends AS (
    SELECT user_id, min(number) AS last_number FROM paid p
    WHERE NOT EXISTS (FROM paid n WHERE n.user_id = p.user_id AND n.number = p.number + 1) GROUP BY user_id
),
runs AS (
    SELECT first(plan_id ORDER BY number, payment_id) AS first_plan_id, last_number < 2024 * 12 + 2 AS has_stopped,
           last_number - min(number) + has_stopped::INT AS months
    FROM paid JOIN ends USING (user_id) GROUP BY user_id, last_number
),
steps AS (
    SELECT first_plan_id, months::BIGINT AS months,
           (SELECT count(*) FROM runs o WHERE o.first_plan_id = r.first_plan_id AND o.months >= r.months) AS at_risk,
           count(*) FILTER (has_stopped) AS stopped
    FROM runs r WHERE r.months > 0 GROUP BY r.first_plan_id, r.months
)
SELECT *, product(1 - stopped / at_risk) OVER (PARTITION BY first_plan_id ORDER BY months) AS survival FROM steps
"""

SUBSCRIPTION_RENEWALS = f"""
WITH {_VALID_TERMS_CTE},
expiries AS (
    SELECT DISTINCT user_id, end_date, (
        SELECT min(n.start_date) - t.end_date - 1 FROM terms n
        WHERE n.user_id = t.user_id AND n.end_date > t.end_date AND n.start_date <= DATE '2024-03-01'
    ) AS gap
    FROM terms t WHERE end_date < DATE '2024-03-01'
)
SELECT year(end_date)::INT AS year, month(end_date)::INT AS month, count(*) AS expiries,
       count(*) FILTER (gap <= 0) AS renewed, count(*) FILTER (gap BETWEEN 1 AND 30) AS won_back,
       count(*) FILTER (gap > 30 OR gap IS NULL AND end_date + 30 < DATE '2024-03-01') AS lapsed,
       count(*) FILTER (gap IS NULL AND end_date + 30 >= DATE '2024-03-01') AS pending
FROM expiries GROUP BY ALL
"""

ROLLING_ACTIVE_USERS = f"""
WITH {LISTENING},
active AS (SELECT DISTINCT userid, playdate FROM listening WHERE userid IS NOT NULL),
days AS (SELECT unnest(generate_series(min(playdate), max(playdate), INTERVAL 1 DAY))::DATE AS date FROM active)
SELECT date, count(DISTINCT userid) FILTER (playdate = date) AS users_1d,
       count(DISTINCT userid) FILTER (playdate > date - 7) AS users_7d, count(DISTINCT userid) AS users_30d
FROM days LEFT JOIN active ON playdate BETWEEN date - 29 AND date GROUP BY date
"""

LISTENER_RETENTION = f"""
WITH {LISTENING},
seen AS (SELECT DISTINCT userid, date_trunc('month', playdate)::DATE AS start FROM listening WHERE userid IS NOT NULL),
months AS (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH))::DATE AS month_start FROM seen),
judged AS (
    SELECT month_start, bool_or(start = month_start) AS now, bool_or(start < month_start) AS ever,
           bool_or(start + INTERVAL 1 MONTH = month_start) AS just_before
    FROM months JOIN seen ON start <= month_start GROUP BY month_start, userid
)
SELECT month_start, count(*) FILTER (now) AS active, count(*) FILTER (now AND NOT ever) AS first_time,
       count(*) FILTER (now AND just_before) AS retained,
       count(*) FILTER (now AND ever AND NOT just_before) AS returned,
       count(*) FILTER (just_before AND NOT now) AS lapsed
FROM judged GROUP BY month_start
"""

PLAYLIST_ACTIVITY = """
SELECT year(creationdate)::INT AS year, month(creationdate)::INT AS month, count(*) AS playlists,
       count(DISTINCT userid) AS creators, count(DISTINCT userid) FILTER (is_first) AS first_time_creators
FROM (SELECT *, creationdate = min(creationdate) OVER (PARTITION BY userid) AS is_first FROM playlists)
WHERE creationdate IS NOT NULL GROUP BY ALL
"""

LISTENING_ROLLUP = f"""
WITH {LISTENING},
by_genre AS (
    SELECT l.*, unnest([coalesce(nullif(lower(trim(genre, ' ')), ''), 'unknown'), 'ALL']) AS genre
    FROM listening l LEFT JOIN artists USING (artistid)
),
by_period AS (
    SELECT *, unnest([
        strftime(playdate, '%Y-%m'), strftime(playdate, '%Y-Q') || quarter(playdate), strftime(playdate, '%Y'), 'ALL'
    ]) AS period
    FROM by_genre
)
SELECT genre, period, count(DISTINCT userid) AS listeners, sum(playcount)::BIGINT AS totalplays,
       sum(listeningtime)::BIGINT AS listeningtime
FROM by_period GROUP BY ALL
"""

SUSPICIOUS_LISTENING = f"""
WITH {_POSITIVE_PLAYS_CTE},
days AS (
    SELECT userid, playdate, count(DISTINCT trackid) AS tracks, sum(playcount)::BIGINT AS totalplays,
           sum(listeningtime)::BIGINT AS listeningtime, max(track_plays)::BIGINT AS top_track_plays
    FROM (SELECT *, sum(playcount) OVER (PARTITION BY userid, playdate, trackid) AS track_plays FROM heard)
    WHERE userid IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN totalplays >= 100 AND 5 * top_track_plays >= 4 * totalplays THEN 'one track on repeat'
               WHEN listeningtime > 86400 THEN 'over 24 hours' END AS reason
FROM days WHERE reason IS NOT NULL
"""

USER_YEAR_IN_REVIEW = f"""
WITH {_POSITIVE_PLAYS_CTE},
own AS (SELECT * FROM heard WHERE year = 2023 AND userid IN (SELECT userid FROM users)),
top_track AS (
    SELECT userid, trackid AS top_trackid FROM own GROUP BY userid, trackid
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY sum(playcount) DESC, trackid) = 1
),
top_artist AS (
    SELECT userid, artistid AS top_artistid FROM own WHERE artistid IS NOT NULL GROUP BY userid, artistid
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY sum(playcount) DESC, artistid) = 1
),
totals AS (
    SELECT userid, count(DISTINCT playdate) AS active_days, coalesce(sum(listeningtime), 0)::BIGINT AS listeningtime
    FROM own GROUP BY userid
)
SELECT *, rank() OVER (ORDER BY listeningtime DESC) AS listener_rank
FROM totals JOIN top_track USING (userid) LEFT JOIN top_artist USING (userid)
"""

WEEKLY_GENRE_CHARTS = f"""
WITH {_POSITIVE_PLAYS_CTE},
totals AS (
    SELECT date_trunc('week', playdate)::DATE AS week_start, lower(trim(genre, ' ')) AS genre, trackid,
           sum(playcount)::BIGINT AS totalplays
    FROM heard JOIN artists USING (artistid) WHERE trim(genre, ' ') <> '' GROUP BY ALL
),
charts AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start, genre ORDER BY totalplays DESC, trackid))::INT AS position
    FROM totals QUALIFY position <= 10
)
SELECT c.week_start, c.genre, c.position, c.trackid, c.totalplays, p.position AS previous_position
FROM charts c LEFT JOIN charts p ON p.trackid = c.trackid AND p.genre = c.genre AND p.week_start = c.week_start - 7
"""

ALBUM_PERFORMANCE = f"""
WITH {_POSITIVE_PLAYS_CTE}
SELECT albumid, title,
       (SELECT count(*) FROM tracks t WHERE t.albumid = a.albumid) AS track_count,
       (SELECT coalesce(sum(playcount), 0) FROM heard h WHERE h.albumid = a.albumid)::BIGINT AS totalplays,
       CASE WHEN releasedate IS NOT NULL THEN (
           SELECT coalesce(sum(playcount), 0) FROM heard h
           WHERE h.albumid = a.albumid AND playdate BETWEEN releasedate AND releasedate + 27
       )::BIGINT END AS launch_plays,
       (SELECT count(DISTINCT userid) FROM heard h WHERE h.albumid = a.albumid) AS listeners,
       (SELECT count(DISTINCT userid) FROM likes JOIN tracks t USING (trackid) WHERE t.albumid = a.albumid) AS fans
FROM albums a
"""

TRACK_LIKE_CONVERSION = """
WITH listened AS (SELECT DISTINCT trackid, userid FROM plays WHERE playcount > 0),
liked AS (SELECT DISTINCT trackid, userid FROM likes),
counted AS (
    SELECT trackid,
           (SELECT count(userid) FROM listened l WHERE l.trackid = t.trackid) AS listeners,
           (SELECT count(userid) FROM liked l WHERE l.trackid = t.trackid) AS likers,
           (SELECT count(userid) FROM (FROM listened INTERSECT FROM liked) l WHERE l.trackid = t.trackid)
               AS listening_likers
    FROM tracks t
)
SELECT *, listening_likers / nullif(listeners, 0) AS like_rate FROM counted
"""

CATALOG_AGE_MIX = f"""
WITH {_POSITIVE_PLAYS_CTE},
aged AS (SELECT h.*, playdate - releasedate AS age FROM heard h JOIN tracks USING (trackid))
SELECT year, month, sum(if(age < 0, playcount, 0))::BIGINT AS unreleased_plays,
       sum(if(age BETWEEN 0 AND 27, playcount, 0))::BIGINT AS launch_plays,
       sum(if(age BETWEEN 28 AND 547, playcount, 0))::BIGINT AS recent_plays,
       sum(if(age > 547, playcount, 0))::BIGINT AS older_plays,
       sum(if(age IS NULL, playcount, 0))::BIGINT AS undated_plays
FROM aged GROUP BY ALL
"""

ARTIST_CONCENTRATION = f"""
WITH {_POSITIVE_PLAYS_CTE},
ranked AS (
    SELECT year, month, sum(playcount) AS plays,
           2 * row_number() OVER (PARTITION BY year, month ORDER BY sum(playcount))
           - count(*) OVER (PARTITION BY year, month) - 1 AS weight
    FROM heard JOIN artists USING (artistid) GROUP BY year, month, artistid
)
SELECT year, month, count(*) AS artists, sum(plays)::BIGINT AS totalplays, max(plays) / sum(plays) AS leader_share,
       sum(weight * plays) / count(*) / sum(plays) AS gini
FROM ranked GROUP BY ALL
"""

PLAY_SPIKES = f"""
WITH {_POSITIVE_PLAYS_CTE},
busy AS (
    SELECT trackid, playdate, sum(playcount)::BIGINT AS totalplays, count(DISTINCT userid) AS listeners
    FROM heard GROUP BY ALL HAVING totalplays >= 100
),
compared AS (
    SELECT trackid, playdate, totalplays, (
        SELECT coalesce(sum(playcount), 0) FROM heard h
        WHERE h.trackid = b.trackid AND h.playdate BETWEEN b.playdate - 28 AND b.playdate - 1
    )::BIGINT AS prior_plays, listeners
    FROM busy b
)
SELECT * FROM compared WHERE 28 * totalplays >= 10 * prior_plays
"""

TRACKS_LIKED_TOGETHER = """
WITH liked AS (SELECT DISTINCT userid, trackid FROM likes WHERE trackid IN (SELECT trackid FROM tracks)),
pairs AS (
    SELECT a.trackid, b.trackid AS other_trackid, count(*) AS shared_fans
    FROM liked a JOIN liked b ON a.userid = b.userid AND a.trackid <> b.trackid GROUP BY ALL HAVING shared_fans >= 2
)
SELECT trackid, (row_number() OVER (PARTITION BY trackid ORDER BY shared_fans DESC, other_trackid))::INT AS position,
       other_trackid, shared_fans
FROM pairs QUALIFY position <= 10
"""
