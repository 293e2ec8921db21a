"""Reference SQL (DuckDB dialect) for the jobs in ``starmart.plans.jobs``.

Each constant is one self-contained query over the source tables registered as views under
their own names (play_log, song_catalog, ...). They restate what a job returns in plain SQL,
written independently of the Spark code, and the test suite compares the two.

Constants whose job also returns generated ids (``songplay_id``) leave that column out.
"""

from __future__ import annotations


def _cut(col: str, width: int) -> str:
    # Longest prefix of whole characters whose UTF-8 length is at most `width` bytes.
    return (
        f"CASE WHEN strlen({col}) <= {width} THEN {col} ELSE list_last(list_filter("
        f"list_transform(range(0, {width} + 1), lambda i: left({col}, i)), lambda y: strlen(y) <= {width})) END"
    )


# Declared widths in UTF-8 bytes of the landing tables' text columns.
EVENT_WIDTHS = {"artist": 50, "auth": 20, "firstName": 50, "gender": 1, "lastName": 50, "level": 4,
                "location": 256, "method": 3, "page": 8, "song": 50, "userAgent": 256}
SONG_WIDTHS = {"artist_id": 18, "artist_location": 256, "artist_name": 50, "song_id": 18, "title": 50}

_EVENT_COLS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
               "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
               "userAgent", "userId"]
_SONG_COLS = ["num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
              "artist_name", "song_id", "title", "duration", "year"]


def _staged_select(cols, widths, src):
    out = []
    for c in cols:
        if c == "userId":
            out.append("CAST(NULLIF(trim(userId), '') AS INTEGER) AS userId")
        elif c in widths:
            out.append(f"{_cut(c, widths[c])} AS {c}")
        else:
            out.append(c)
    return f"SELECT {', '.join(out)} FROM {src}"


START_TIME = "make_timestamp((ts // 1000) * 1000000)"

STAGED = f"""
se AS ({_staged_select(_EVENT_COLS, EVENT_WIDTHS, 'play_log')}),
ss AS ({_staged_select(_SONG_COLS, SONG_WIDTHS, 'song_catalog')}),
fact AS (
  SELECT DISTINCT {START_TIME.replace('ts', 'se.ts')} AS start_time, se.userId AS user_id, se.level,
         ss.song_id, ss.artist_id, se.sessionId AS session_id, se.location, se.userAgent AS user_agent
  FROM se JOIN ss ON se.song = ss.title AND se.artist = ss.artist_name),
dim_users AS (
  SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
  FROM se WHERE userId IS NOT NULL),
dim_songs AS (
  SELECT DISTINCT song_id, title, artist_id, year, duration FROM ss WHERE song_id IS NOT NULL),
dim_artists AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS lattitude, artist_longitude AS longitude
  FROM ss WHERE artist_id IS NOT NULL),
dim_time AS (
  SELECT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
         CAST(week(start_time) AS INT) AS week, CAST(month(start_time) AS INT) AS month,
         CAST(year(start_time) AS INT) AS year, CAST(dayofweek(start_time) AS INT) AS weekday
  FROM (SELECT DISTINCT {START_TIME} AS start_time FROM se WHERE ts IS NOT NULL)),
users_latest AS (
  SELECT user_id, first_name, last_name, gender, level FROM (
    SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
           row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST, firstName ASC NULLS LAST,
                              lastName ASC NULLS LAST, gender ASC NULLS LAST, level ASC NULLS LAST) AS rn
    FROM se WHERE userId IS NOT NULL) WHERE rn = 1),
songs_unique AS (
  SELECT song_id, title, artist_id, year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title ASC NULLS LAST, artist_id ASC NULLS LAST,
                                 year ASC NULLS LAST, duration ASC NULLS LAST) AS rn
    FROM dim_songs) WHERE rn = 1),
artists_unique AS (
  SELECT artist_id, name, location, lattitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY name ASC NULLS LAST, location ASC NULLS LAST,
                                 lattitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
    FROM dim_artists) WHERE rn = 1)
"""


def _q(body: str) -> str:
    return f"WITH {STAGED.strip()}\n{body.strip()}\n"


FACT_SONGPLAY_SQL = _q("SELECT * FROM fact")
FACT_PLAYS_ONLY_SQL = _q("""
SELECT DISTINCT make_timestamp((se.ts // 1000) * 1000000) AS start_time, se.userId AS user_id, se.level,
       ss.song_id, ss.artist_id, se.sessionId AS session_id, se.location, se.userAgent AS user_agent
FROM se JOIN ss ON se.song = ss.title AND se.artist = ss.artist_name WHERE se.page = 'NextSong'
""")
DIM_USERS_SQL = _q("SELECT * FROM dim_users")
DIM_SONGS_SQL = _q("SELECT * FROM dim_songs")
DIM_ARTISTS_SQL = _q("SELECT * FROM dim_artists")
DIM_TIME_SQL = _q("SELECT * FROM dim_time")
DIM_TIME_PLAYS_ONLY_SQL = _q("SELECT * FROM dim_time WHERE start_time IN (SELECT start_time FROM fact)")
DIM_USERS_LATEST_SQL = _q("SELECT * FROM users_latest")
DIM_SONGS_UNIQUE_SQL = _q("SELECT * FROM songs_unique")
DIM_ARTISTS_UNIQUE_SQL = _q("SELECT * FROM artists_unique")

AUDIT_DIM_KEYS_SQL = _q("""
SELECT 'dim_users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS n_rows
FROM dim_users GROUP BY user_id HAVING user_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_songs', song_id, count(*) FROM dim_songs GROUP BY song_id HAVING song_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_artists', artist_id, count(*) FROM dim_artists GROUP BY artist_id HAVING artist_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), count(*) FROM dim_time
GROUP BY start_time HAVING start_time IS NULL OR count(*) > 1
""")

FACT_WITH_ARTISTS_SQL = _q("""
SELECT f.*, a.name AS artist_name, a.location AS artist_location, a.lattitude, a.longitude
FROM fact f JOIN artists_unique a ON f.artist_id = a.artist_id
""")
FACT_WITH_SONGS_SQL = _q("""
SELECT f.*, s.title, s.year, s.duration
FROM fact f JOIN songs_unique s ON f.song_id = s.song_id AND f.artist_id = s.artist_id
""")
FACT_WITH_USERS_SQL = _q("""
SELECT f.*, u.first_name, u.last_name, u.gender FROM fact f JOIN users_latest u ON f.user_id = u.user_id
""")
FACT_WITH_TIME_SQL = _q("""
SELECT f.*, t.hour, t.day, t.week, t.month, t.year, t.weekday FROM fact f JOIN dim_time t ON f.start_time = t.start_time
""")
STAR_JOIN_WIDE_SQL = _q("""
SELECT f.*, u.first_name, u.last_name, u.gender, s.title, s.year AS song_year, s.duration,
       a.name AS artist_name, a.location AS artist_location, a.lattitude, a.longitude,
       t.hour, t.day, t.week, t.month, t.year, t.weekday
FROM fact f
LEFT JOIN users_latest u ON f.user_id = u.user_id
LEFT JOIN songs_unique s ON f.song_id = s.song_id AND f.artist_id = s.artist_id
LEFT JOIN artists_unique a ON f.artist_id = a.artist_id
LEFT JOIN dim_time t ON f.start_time = t.start_time
""")

TOP_SONGS_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY t.plays DESC, t.song_id ASC) AS INT) AS rank, t.song_id, s.title, t.plays, t.listeners
FROM (SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM fact
      WHERE song_id IS NOT NULL GROUP BY song_id ORDER BY plays DESC, song_id ASC LIMIT 10) t
LEFT JOIN songs_unique s ON t.song_id = s.song_id
""")
TOP_ARTISTS_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY t.plays DESC, t.artist_id ASC) AS INT) AS rank, t.artist_id, a.name AS artist_name, t.plays, t.listeners
FROM (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM fact
      WHERE artist_id IS NOT NULL GROUP BY artist_id ORDER BY plays DESC, artist_id ASC LIMIT 10) t
LEFT JOIN artists_unique a ON t.artist_id = a.artist_id
""")
PLAYS_BY_WEEKDAY_HOUR_SQL = _q("""
SELECT t.weekday, t.hour, f.level, count(*) AS plays, count(DISTINCT f.user_id) AS listeners
FROM fact f JOIN dim_time t ON f.start_time = t.start_time GROUP BY t.weekday, t.hour, f.level
""")
PLAYS_BY_LEVEL_DAILY_SQL = _q("""
SELECT CAST(start_time AS DATE) AS date, level, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM fact WHERE start_time IS NOT NULL GROUP BY 1, 2
""")
PLAYS_BY_LOCATION_SQL = _q("SELECT location, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM fact GROUP BY location")
USER_PLAY_SUMMARY_SQL = _q("""
SELECT user_id, count(*) AS plays, count(DISTINCT song_id) AS songs, count(DISTINCT session_id) AS sessions,
       min(start_time) AS first_play, max(start_time) AS last_play
FROM fact WHERE user_id IS NOT NULL GROUP BY user_id
""")
USER_SONG_COUNTS_SQL = _q("""
SELECT user_id, song_id, count(*) AS plays, max(start_time) AS last_play
FROM fact WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY user_id, song_id
""")
DAILY_ACTIVE_USERS_SQL = _q("""
SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS date, count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS paid_users, count(*) AS events
FROM se WHERE ts IS NOT NULL AND userId IS NOT NULL GROUP BY 1
""")
SESSION_SUMMARY_SQL = _q("""
SELECT userId AS user_id, sessionId AS session_id, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listen_seconds,
       min(make_timestamp((ts // 1000) * 1000000)) AS session_start,
       max(make_timestamp((ts // 1000) * 1000000)) AS session_end
FROM se GROUP BY userId, sessionId
""")
LEVEL_TRANSITIONS_SQL = _q("""
SELECT user_id, arg_min(level, ord) AS first_level, arg_max(level, ord) AS last_level,
       count(*) FILTER (WHERE prev = 'free' AND level = 'paid') AS upgrades,
       count(*) FILTER (WHERE prev = 'paid' AND level = 'free') AS downgrades
FROM (
  SELECT user_id, level, row_number() OVER (PARTITION BY user_id ORDER BY ts, level) AS ord,
         lag(level) OVER (PARTITION BY user_id ORDER BY ts, level) AS prev
  FROM (SELECT DISTINCT userId AS user_id, ts, level FROM se WHERE userId IS NOT NULL AND ts IS NOT NULL))
GROUP BY user_id
""")
PAGE_COUNTS_DAILY_SQL = _q("""
SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS date, page, count(*) AS events,
       count(DISTINCT userId) AS users, count(*) FILTER (WHERE status = 404) AS errors,
       count(*) FILTER (WHERE status = 307) AS redirects
FROM se WHERE ts IS NOT NULL GROUP BY 1, 2
""")
FIRST_SEEN_USERS_DAILY_SQL = _q("""
SELECT CAST(make_timestamp((first_ts // 1000) * 1000000) AS DATE) AS date, count(*) AS new_users,
       count(*) FILTER (WHERE paid) AS new_paid
FROM (SELECT e.userId, f.first_ts, bool_or(e.level = 'paid') AS paid
      FROM se e JOIN (SELECT userId, min(ts) AS first_ts FROM se WHERE userId IS NOT NULL AND ts IS NOT NULL GROUP BY userId) f
        ON e.userId = f.userId AND e.ts = f.first_ts
      GROUP BY e.userId, f.first_ts)
GROUP BY 1
""")
CATALOG_YEAR_SUMMARY_SQL = _q("""
SELECT year, count(*) AS songs, avg(duration) AS avg_duration, min(duration) AS min_duration, max(duration) AS max_duration
FROM songs_unique GROUP BY year
""")
ARTIST_CATALOG_SUMMARY_SQL = _q("""
SELECT t.artist_id, t.tracks, t.songs, coalesce(v.versions, 0) AS versions
FROM (SELECT artist_id, count(*) AS tracks, count(DISTINCT song_id) AS songs FROM ss WHERE artist_id IS NOT NULL GROUP BY artist_id) t
LEFT JOIN (SELECT artist_id, count(*) AS versions FROM dim_artists GROUP BY artist_id) v ON t.artist_id = v.artist_id
""")
CATALOG_PLAY_COVERAGE_SQL = _q("""
SELECT 'song' AS entity, count(*) AS total, count(*) FILTER (WHERE song_id IN (SELECT song_id FROM fact)) AS played,
       (count(*) FILTER (WHERE song_id IN (SELECT song_id FROM fact)))::DOUBLE / count(*) AS share
FROM (SELECT DISTINCT song_id FROM ss WHERE song_id IS NOT NULL)
UNION ALL
SELECT 'artist', count(*), count(*) FILTER (WHERE artist_id IN (SELECT artist_id FROM fact)),
       (count(*) FILTER (WHERE artist_id IN (SELECT artist_id FROM fact)))::DOUBLE / count(*)
FROM (SELECT DISTINCT artist_id FROM ss WHERE artist_id IS NOT NULL)
""")
SONG_MATCH_RATE_DAILY_SQL = _q("""
SELECT date, count(*) AS plays, count(*) FILTER (WHERE matched) AS matched,
       (count(*) FILTER (WHERE matched))::DOUBLE / count(*) AS match_rate
FROM (SELECT CAST(make_timestamp((e.ts // 1000) * 1000000) AS DATE) AS date,
             EXISTS (SELECT 1 FROM ss WHERE ss.title = e.song AND ss.artist_name = e.artist) AS matched
      FROM se e WHERE e.page = 'NextSong' AND e.ts IS NOT NULL)
GROUP BY date
""")
UNMATCHED_SONGS_TOP_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song ASC NULLS FIRST, artist ASC NULLS FIRST) AS INT) AS rank, song, artist, plays
FROM (SELECT song, artist, count(*) AS plays FROM se e WHERE page = 'NextSong'
        AND NOT EXISTS (SELECT 1 FROM ss WHERE ss.title = e.song AND ss.artist_name = e.artist)
      GROUP BY song, artist ORDER BY plays DESC, song ASC NULLS FIRST, artist ASC NULLS FIRST LIMIT 20)
""")
NEAR_MISS_MATCHES_SQL = _q("""
SELECT u.song, u.artist, any_value(u.plays) AS plays, count(DISTINCT ss.song_id) AS candidates
FROM (SELECT song, artist, count(*) AS plays FROM se e WHERE page = 'NextSong'
        AND NOT EXISTS (SELECT 1 FROM ss WHERE ss.title = e.song AND ss.artist_name = e.artist)
      GROUP BY song, artist) u
JOIN ss ON lower(rtrim(ss.title, ' ')) = lower(rtrim(u.song, ' ')) AND lower(rtrim(ss.artist_name, ' ')) = lower(rtrim(u.artist, ' '))
GROUP BY u.song, u.artist
""")
FACT_ORPHAN_KEYS_SQL = _q("""
SELECT 'dim_users' AS dimension, CAST(user_id AS VARCHAR) AS key_value, count(*) AS n_facts FROM fact
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM dim_users) GROUP BY user_id
UNION ALL
SELECT 'dim_songs', song_id, count(*) FROM fact WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM dim_songs) GROUP BY song_id
UNION ALL
SELECT 'dim_artists', artist_id, count(*) FROM fact WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM dim_artists) GROUP BY artist_id
UNION ALL
SELECT 'dim_time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), count(*) FROM fact
WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT start_time FROM dim_time) GROUP BY start_time
""")
DUPLICATE_LOG_RECORDS_SQL = """
SELECT log_file, artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
       registration, sessionId, song, status, ts, userAgent, userId, count(*) AS n_copies
FROM play_log
GROUP BY ALL HAVING count(*) > 1
"""
LATE_LOG_RECORDS_SQL = """
SELECT file_date, event_date, CAST(file_date - event_date AS INT) AS days_late, count(*) AS n_records
FROM (SELECT CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})-events', 1) AS DATE) AS file_date,
             CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS event_date
      FROM play_log WHERE ts IS NOT NULL)
WHERE event_date < file_date GROUP BY file_date, event_date
"""


def _rejects(table: str, widths: dict) -> str:
    parts = [
        f"SELECT '{table}' AS source_table, '{c}' AS column_name, {c} AS value FROM {table} WHERE strlen({c}) > {w}"
        for c, w in widths.items()
    ]
    return " UNION ALL ".join(parts)


LOAD_STRICT_REJECTS_SQL = f"""
SELECT source_table, column_name, value, CAST(strlen(value) AS INT) AS byte_length, count(*) AS n_rows
FROM ({_rejects('play_log', EVENT_WIDTHS)} UNION ALL {_rejects('song_catalog', SONG_WIDTHS)})
GROUP BY source_table, column_name, value
"""
HOURLY_PLAYS_SQL = _q("""
SELECT date_trunc('hour', make_timestamp((ts // 1000) * 1000000)) AS window_start, count(*) AS plays,
       count(DISTINCT userId) AS listeners
FROM se WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1
""")
PLAYS_BY_USER_AGENT_SQL = _q("""
SELECT nullif(regexp_extract(user_agent, '^"?([^/" ]+)/', 1), '') AS app,
       nullif(regexp_extract(user_agent, '\\(([^;)]+)', 1), '') AS platform,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM fact GROUP BY 1, 2
""")

SESSION_LENGTH_DISTRIBUTION_SQL = _q("""
SELECT level, CAST(date_diff('second', s, e) // 600 * 10 AS BIGINT) AS minutes_from,
       CAST(plays // 5 * 5 AS BIGINT) AS plays_from, count(*) AS sessions
FROM (SELECT min(make_timestamp((ts // 1000) * 1000000)) AS s, max(make_timestamp((ts // 1000) * 1000000)) AS e,
             count(*) FILTER (WHERE page = 'NextSong') AS plays, first(level ORDER BY ts ASC NULLS LAST, level) AS level
      FROM se GROUP BY userId, sessionId)
GROUP BY ALL
""")
USER_RETENTION_WEEKLY_SQL = _q("""
, active AS (SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
             FROM se WHERE userId IS NOT NULL AND ts IS NOT NULL),
cohorts AS (SELECT userId, min(week) AS cohort_week FROM active GROUP BY userId)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INT) AS weeks_later,
       any_value(n) AS cohort_users, count(*) AS active_users, count(*) / any_value(n) AS retention
FROM active JOIN cohorts USING (userId) JOIN (SELECT cohort_week, count(*) AS n FROM cohorts GROUP BY ALL) USING (cohort_week)
GROUP BY ALL
""")
DIM_USERS_HISTORY_SQL = _q("""
SELECT user_id, first_name, last_name, gender, level, ts AS valid_from, lead(ts) OVER w AS valid_to,
       lead(ts) OVER w IS NULL AS is_current
FROM (SELECT *, lag(version) OVER (PARTITION BY user_id ORDER BY ts) AS before FROM (
        SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level, ts,
               concat_ws('|', coalesce(firstName, '-'), coalesce(lastName, '-'), coalesce(gender, '-'), coalesce(level, '-')) AS version
        FROM se WHERE userId IS NOT NULL AND ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY userId, ts ORDER BY firstName ASC NULLS LAST, lastName ASC NULLS LAST,
                                   gender ASC NULLS LAST, level ASC NULLS LAST) = 1))
WHERE version IS DISTINCT FROM before
WINDOW w AS (PARTITION BY user_id ORDER BY ts)
""")
SONGS_PLAYED_TOGETHER_SQL = _q("""
SELECT song_id, CAST(row_number() OVER (PARTITION BY song_id ORDER BY sessions DESC, other_song_id) AS INT) AS rank, other_song_id, sessions
FROM (SELECT a.song_id, b.song_id AS other_song_id, count(DISTINCT (a.user_id, a.session_id)) AS sessions
      FROM fact a JOIN fact b ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.song_id <> b.song_id GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY sessions DESC, other_song_id) <= 10
""")
AMBIGUOUS_SONG_MATCHES_SQL = _q("""
SELECT song, artist, candidates, plays, plays * (candidates - 1) AS extra_facts
FROM (SELECT title AS song, artist_name AS artist, count(*) AS candidates
      FROM (SELECT DISTINCT title, artist_name, song_id, artist_id FROM ss) GROUP BY ALL HAVING count(*) > 1)
JOIN (SELECT song, artist, count(*) AS plays FROM (
        SELECT DISTINCT song, artist, ts // 1000, userId, level, sessionId, location, userAgent FROM se) GROUP BY ALL) USING (song, artist)
""")
ARTIST_LOCATION_COVERAGE_SQL = _q("""
SELECT attribute, count(n) AS artists, count(*) FILTER (WHERE n > 0) AS known,
       count(*) FILTER (WHERE n > 0) / nullif(count(n), 0) AS share, count(*) FILTER (WHERE n > 1) AS conflicting
FROM (SELECT unnest(['location', 'position', 'either']) AS attribute, unnest([a, b, greatest(a, b)]) AS n FROM (
        SELECT artist_id, count(DISTINCT location) FILTER (WHERE trim(location) <> '') AS a,
               count(DISTINCT (lattitude, longitude)) FILTER (WHERE lattitude IS NOT NULL AND longitude IS NOT NULL) AS b
        FROM dim_artists GROUP BY artist_id))
GROUP BY attribute
""")
FACT_WITH_USER_VERSIONS_SQL = _q("""
SELECT start_time, fact.user_id, fact.level, song_id, artist_id, session_id, location, user_agent,
       h.first_name, h.last_name, h.gender, h.level AS user_level, valid_from, valid_to
FROM fact JOIN (""" + DIM_USERS_HISTORY_SQL[DIM_USERS_HISTORY_SQL.index("SELECT user_id, first_name, last_name, gender, level, ts AS valid_from"):] + """) h
  ON fact.user_id = h.user_id AND valid_from <= epoch_ms(start_time) + 999 AND coalesce(valid_to > epoch_ms(start_time) + 999, true)
""")
SKIPPED_SONGS_TOP_SQL = f"""
WITH play AS (SELECT DISTINCT * FROM (
       SELECT CAST(NULLIF(trim(userId), '') AS INTEGER) AS user_id, sessionId, ts, {_cut('song', 50)} AS song, {_cut('artist', 50)} AS artist, length
       FROM player_log WHERE page = 'NextSong' AND ts IS NOT NULL) WHERE user_id IS NOT NULL),
next AS (SELECT *, (SELECT min(ts) FROM play n WHERE n.user_id = p.user_id AND n.sessionId = p.sessionId AND n.ts > p.ts) AS next_ts FROM play p)
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, song, artist, plays, skips, skips / plays AS skip_rate FROM (
  SELECT song, artist, count(*) AS plays, count(*) FILTER (WHERE NOT isnan(length) AND next_ts - ts < length * 500) AS skips FROM next GROUP BY ALL)
WHERE skips > 0 WINDOW w AS (ORDER BY skips DESC, song NULLS FIRST, artist NULLS FIRST) ORDER BY 1 LIMIT 10
"""
UNUSUAL_LISTENERS_DAILY_SQL = _q("""
SELECT date, level, user_id, plays, median_plays, spread FROM (
  SELECT *, quantile_disc(abs(plays - median_plays), 0.5) OVER g AS spread FROM (
    SELECT *, quantile_disc(plays, 0.5) OVER g AS median_plays FROM (
      SELECT CAST(start_time AS DATE) AS date, level, user_id, count(*) AS plays
      FROM fact WHERE user_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL)
    WINDOW g AS (PARTITION BY date, level))
  WINDOW g AS (PARTITION BY date, level))
WHERE plays > median_plays + 5 * greatest(spread, 1)
""")
