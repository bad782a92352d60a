"""DuckDB SQL for the expected output of the streaming jobs after all input has been processed."""

from soundmart.quality.sql import PAYMENT_VALUES, RECORDS
from soundmart.reports.sql import MONTHLY_ENGAGEMENT
from soundmart.sql import LISTENING
from soundmart.star.sql import PAID_THROUGH

STREAM_LOAD_PLAYS = f"""
WITH {LISTENING} SELECT playid, userid, trackid, artistid, playdate, playcount, listeningtime FROM listening
"""

STREAM_MONTHLY_ENGAGEMENT = MONTHLY_ENGAGEMENT

STREAM_DAILY_TOP_TRACKS = f"""
WITH {LISTENING},
totals AS (
    SELECT playdate, trackid, sum(playcount)::BIGINT AS totalplays FROM listening WHERE playcount > 0 GROUP BY ALL
)
SELECT playdate, (row_number() OVER (PARTITION BY playdate ORDER BY totalplays DESC, trackid))::INT AS position,
       trackid, title, totalplays
FROM totals JOIN tracks USING (trackid) QUALIFY position <= 10
"""

STREAM_LATE_PLAYS = """
SELECT playdate,
       count(*) FILTER (delay <= 2) AS on_time_records,
       coalesce(sum(playcount) FILTER (delay <= 2), 0)::BIGINT AS on_time_plays,
       count(*) FILTER (delay > 2) AS late_records,
       coalesce(sum(playcount) FILTER (delay > 2), 0)::BIGINT AS late_plays,
       max(delay)::INT AS max_delay_days
FROM (SELECT DISTINCT *, received_at::DATE - playdate AS delay FROM plays) WHERE playdate IS NOT NULL GROUP BY playdate
"""

STREAM_LISTENING_STREAKS = """
WITH days AS (
    SELECT userid, playdate, count(DISTINCT playid) AS records,
           playdate - (row_number() OVER (PARTITION BY userid ORDER BY playdate))::INT AS run
    FROM plays WHERE userid IS NOT NULL AND playdate IS NOT NULL GROUP BY userid, playdate
)
SELECT userid, min(playdate) AS first_day, max(playdate) AS last_day, count(*)::INT AS days,
       sum(records)::BIGINT AS records
FROM days GROUP BY userid, run HAVING count(*) >= 2
"""

STREAM_DIM_USER = f"SELECT * FROM ({PAID_THROUGH}) SEMI JOIN users USING (userid)"

STREAM_INGEST_PAYMENTS = f"""
WITH {RECORDS},
delivered AS MATERIALIZED (SELECT {PAYMENT_VALUES}, record_id FROM records WHERE table_name = 'payments')
SELECT * FROM delivered ANTI JOIN payments USING (payment_id)
WHERE payment_id IS NOT NULL
  AND (user_id IS NULL OR user_id IN (SELECT userid FROM users))
  AND (subscription_plan_id IS NULL OR subscription_plan_id IN (SELECT subscription_plan_id FROM subscription_plans))
QUALIFY record_id = min(record_id) OVER (PARTITION BY payment_id)
"""

STREAM_PLAYS_AFTER_PAYMENT = """
SELECT payment_id, user_id, date, count(playid) AS records, coalesce(sum(playcount), 0)::BIGINT AS totalplays
FROM payments LEFT JOIN (SELECT DISTINCT * FROM plays)
  ON userid = user_id AND playdate >= date AND playdate < date + INTERVAL 1 MONTH
WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""

STREAM_LIKE_COUNTS = """
WITH events AS (
    SELECT trackid, userid, NULL::BIGINT AS seq, true AS liked FROM likes
    UNION ALL
    SELECT trackid, userid, seq, routine = 'add_like' FROM routine_calls WHERE routine IN ('add_like', 'remove_like')
),
pairs AS (
    SELECT trackid, bool_or(seq IS NULL) AS stored, count(seq) AS calls, coalesce(arg_max(liked, seq), true) AS liked
    FROM events SEMI JOIN users USING (userid) SEMI JOIN tracks USING (trackid) GROUP BY trackid, userid
)
SELECT trackid, count(*) FILTER (stored) AS likers_before, count(*) FILTER (liked) AS likers
FROM pairs GROUP BY trackid HAVING sum(calls) > 0
"""
