"""Shared DuckDB CTEs for the reference queries.

Each package's `sql` module defines its queries' expected results in plain SQL. Tests compare the Spark jobs against it.
"""

CLOCK_PATTERN = r"(1900-01-01 )?([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(\.[0-9]+)?"

TIMED_TRACKS = f"""
timed_tracks AS (
    SELECT *, CASE WHEN regexp_full_match(duration, '{CLOCK_PATTERN}') THEN
        3600 * regexp_extract(duration, '{CLOCK_PATTERN}', 2)::BIGINT
        + 60 * regexp_extract(duration, '{CLOCK_PATTERN}', 3)::BIGINT
        + regexp_extract(duration, '{CLOCK_PATTERN}', 4)::BIGINT
    END AS seconds
    FROM tracks
)"""

LISTENING = f"""{TIMED_TRACKS},
listening AS (
    SELECT p.*, year(playdate)::INT AS year, month(playdate)::INT AS month,
           t.artistid, t.albumid, p.playcount * t.seconds AS listeningtime
    FROM (SELECT DISTINCT * FROM plays) p JOIN timed_tracks t USING (trackid)
    WHERE playdate IS NOT NULL
)"""

FEES = """
fees AS (
    SELECT payment_id, user_id, date, year(date)::INT AS year, month(date)::INT AS month,
           subscription_plan_id AS plan_id, s.name AS plan_name, price
    FROM payments JOIN subscription_plans s USING (subscription_plan_id)
    WHERE date IS NOT NULL AND user_id IN (SELECT userid FROM users)
)"""

USER_VERSIONS = """
versions AS (
    SELECT DISTINCT user_id AS userid, date AS startdate
    FROM payments WHERE date IS NOT NULL AND user_id IN (SELECT userid FROM users)
)"""
