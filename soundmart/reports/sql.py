"""DuckDB reference SQL for the standard reports."""

from soundmart.sql import FEES, LISTENING, USER_VERSIONS
from soundmart.star.sql import DIM_USER, FACT_PLAYS, FACT_SUBSCRIPTION

MONTHLY_ACTIVE_USERS = f"""
WITH {LISTENING}
SELECT year, month, count(DISTINCT userid) AS monthlyactiveusers FROM listening GROUP BY year, month
"""

MONTHLY_ENGAGEMENT = f"""
WITH {LISTENING}
SELECT year, month, count(DISTINCT userid) AS activeusers, sum(listeningtime)::BIGINT AS totallisteningtime
FROM listening GROUP BY year, month ORDER BY year, month
"""

MONTHLY_REVENUE = f"""
WITH {FEES} SELECT year, month, sum(price)::DECIMAL(20, 2) AS totalrevenue FROM fees GROUP BY year, month
"""

MONTHLY_REVENUE_BY_PLAN = f"""
WITH {FEES}
SELECT year, month, plan_id AS subscriptionplanid, sum(price)::DECIMAL(20, 2) AS totalrevenue
FROM fees GROUP BY year, month, plan_id
"""

TOP_TRACKS = f"""
WITH {LISTENING}
SELECT trackid, title, sum(l.playcount)::BIGINT AS totalplays
FROM listening l JOIN tracks USING (trackid) WHERE year = 2023
GROUP BY trackid, title ORDER BY totalplays DESC NULLS FIRST, trackid LIMIT 10
"""

REVENUE_BY_ARTIST = f"""
SELECT artistid, name, sum(monthlyfee)::DECIMAL(20, 2) AS totalrevenue
FROM ({FACT_SUBSCRIPTION}) JOIN ({FACT_PLAYS}) USING (userid, startdate)
JOIN tracks USING (trackid) JOIN artists USING (artistid)
GROUP BY artistid, name ORDER BY totalrevenue DESC NULLS FIRST, artistid
"""

PLAN_PERFORMANCE = f"""
WITH {FEES}
SELECT plan_id AS subscriptionplanid, plan_name AS name, count(DISTINCT user_id) AS subscribercount,
       sum(price)::DECIMAL(20, 2) AS totalrevenue
FROM fees GROUP BY plan_id, plan_name ORDER BY totalrevenue DESC NULLS FIRST, plan_id
"""

USER_GROWTH = f"""
SELECT year(startdate)::INT AS year, month(startdate)::INT AS month, count(DISTINCT userid) AS newusers
FROM ({DIM_USER}) WHERE startdate IS NOT NULL GROUP BY year, month ORDER BY year, month
"""

FIRST_TIME_PAYERS = f"""
WITH {USER_VERSIONS}
SELECT year(joined)::INT AS year, month(joined)::INT AS month, count(*) AS newusers
FROM (SELECT min(startdate) AS joined FROM versions GROUP BY userid) GROUP BY year, month ORDER BY year, month
"""

ARTIST_TREND = f"""
WITH {LISTENING}
SELECT name, year, month, sum(playcount)::BIGINT AS totalplays
FROM listening JOIN artists USING (artistid) GROUP BY name, year, month ORDER BY name NULLS LAST, year, month
"""
