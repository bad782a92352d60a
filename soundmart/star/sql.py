"""DuckDB SQL equivalents of the star schema builders."""

from soundmart.sql import FEES, LISTENING, TIMED_TRACKS, USER_VERSIONS

_PAID_DAYS = "trunc(last_amount::DOUBLE / nullif(price, 0)::DOUBLE * 30)"

PAID_END = f"""CASE
    WHEN {_PAID_DAYS} BETWEEN DATE '0001-01-01' - latest_date AND DATE '9999-12-31' - latest_date
    THEN latest_date + {_PAID_DAYS}::INT
END"""

CALENDAR_PARTS = """
    month(date)::INT AS month, quarter(date)::INT AS quarter, year(date)::INT AS year, day(date)::INT AS day
"""

FIRST_AND_LATEST_PAYMENT = """
SELECT user_id, min(date) AS first_date, max(date) AS latest_date,
       arg_max(amount, payment_id) FILTER (amount IS NOT NULL) AS last_amount,
       arg_max(subscription_plan_id, payment_id) FILTER (subscription_plan_id IS NOT NULL) AS last_plan_id
FROM payments WHERE user_id IS NOT NULL GROUP BY user_id
"""

PAID_THROUGH = f"""
SELECT user_id AS userid, latest_date AS startdate, {PAID_END} AS enddate,
       coalesce(enddate >= DATE '2024-03-01', false) AS iscurrent
FROM ({FIRST_AND_LATEST_PAYMENT}) LEFT JOIN subscription_plans ON subscription_plan_id = last_plan_id
"""

DIM_USER = f"""
SELECT userid, username, email, startdate, enddate, coalesce(iscurrent, false) AS iscurrent
FROM users LEFT JOIN ({PAID_THROUGH}) USING (userid)
"""

DIM_USER_HISTORY = f"""
WITH {USER_VERSIONS},
summaries AS (
    SELECT userid, startdate AS latest_date,
           arg_max(amount, payment_id) FILTER (amount IS NOT NULL) AS last_amount,
           arg_max(subscription_plan_id, payment_id) FILTER (subscription_plan_id IS NOT NULL) AS last_plan_id
    FROM versions JOIN payments ON user_id = userid AND date <= startdate
    GROUP BY userid, startdate
)
SELECT userid, username, email, latest_date AS startdate, {PAID_END} AS enddate,
       coalesce(enddate >= DATE '2024-03-01', false) AS iscurrent
FROM summaries JOIN users USING (userid) LEFT JOIN subscription_plans ON subscription_plan_id = last_plan_id
"""

DIM_ARTIST = "SELECT artistid, name, genre FROM artists"

DIM_ALBUM = "SELECT albumid, title, releasedate FROM albums"

DIM_TRACK = "SELECT trackid, title, playcount, duration, artistid FROM tracks"

SUBSCRIPTION_PLAN = (
    "SELECT subscription_plan_id AS subscriptionplanid, name FROM subscription_plans"
)

DIM_TIME = f"""
WITH days AS (
    SELECT unnest(generate_series(min(releasedate), max(releasedate), INTERVAL 1 DAY))::DATE AS date FROM tracks
)
SELECT (row_number() OVER (ORDER BY date))::INT AS dateid, date, {CALENDAR_PARTS} FROM days
"""

FACT_STREAMING = f"""
WITH {TIMED_TRACKS} SELECT trackid, playcount, playcount * seconds AS listeningtime FROM timed_tracks
"""

FACT_SUBSCRIPTION = f"""
WITH {FEES}
SELECT payment_id, user_id AS userid, date AS startdate, (date + INTERVAL 1 MONTH)::DATE AS enddate,
       enddate > DATE '2024-03-01' AS iscurrent, (date - (SELECT min(releasedate) FROM tracks) + 1)::INT AS dateid,
       plan_id AS subscriptionplanid, price AS monthlyfee
FROM fees
"""

FACT_SUBSCRIPTION_EXACT = f"""
SELECT f.* FROM ({FACT_SUBSCRIPTION}) f SEMI JOIN ({DIM_USER_HISTORY}) USING (userid, startdate, enddate, iscurrent)
"""

FACT_PLAYS = f"""
WITH {LISTENING}, {USER_VERSIONS}
SELECT playid, userid,
       (SELECT max(v.startdate) FROM versions v WHERE v.userid = l.userid AND v.startdate <= l.playdate) AS startdate,
       trackid, (playdate - (SELECT min(releasedate) FROM tracks) + 1)::INT AS dateid, playcount, listeningtime
FROM listening l
"""
