"""DuckDB reference SQL shared by the post jobs: decoded messages and times."""

# Decodable post messages with their envelope and typed fields.
DECODED_POSTS_SQL = """
WITH raw AS (
  SELECT "topic", "partition", "offset", "timestamp", decode(value) AS v
  FROM post_messages WHERE value IS NOT NULL
),
posts AS (
  SELECT "topic", "partition", "offset", timezone('UTC', "timestamp") AS broker_ts,
         json_extract_string(v, '$.id') AS id,
         json_extract_string(v, '$.content') AS content,
         json_extract_string(v, '$.sendTime') AS sendTime,
         json_extract_string(v, '$.sendTimePersian') AS sendTimePersian,
         json_extract_string(v, '$.senderName') AS senderName,
         json_extract_string(v, '$.senderUsername') AS senderUsername,
         json_extract_string(v, '$.type') AS type,
         CAST(json_extract(v, '$.hashtags') AS VARCHAR[]) AS hashtags
  FROM raw WHERE json_valid(v) AND json_type(v) = 'OBJECT'
),
timed AS (
  SELECT *, timezone('Asia/Tehran', timezone('UTC', event_ts)) AS local_time
  FROM (
    SELECT *, CASE WHEN regexp_full_match(sendTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                   THEN try_strptime(sendTime, '%Y-%m-%dT%H:%M:%SZ') END AS event_ts
    FROM posts
  )
)
"""


def jalali_sql(ts: str) -> dict[str, str]:
    """DuckDB expressions for the Jalali year, month and day of a wall-clock timestamp.

    The same 33-year arithmetic cycle as :mod:`tidewater.functions.jalali`.
    """
    n = f"(date_diff('day', DATE '1970-01-01', CAST({ts} AS DATE)) + 1075195)"
    rest = f"({n} % 12053)"
    u = f"({rest} % 1461)"
    base = f"(({n} // 12053) * 33 + ({rest} // 1461) * 4 - 1595)"
    year = f"(CASE WHEN {u} > 365 THEN {base} + ({u} - 1) // 365 ELSE {base} END)"
    doy = f"(CASE WHEN {u} > 365 THEN ({u} - 1) % 365 ELSE {u} END)"
    month = f"(CASE WHEN {doy} < 186 THEN {doy} // 31 + 1 ELSE ({doy} - 186) // 30 + 7 END)"
    day = f"(CASE WHEN {doy} < 186 THEN {doy} % 31 + 1 ELSE ({doy} - 186) % 30 + 1 END)"
    return {"year": year, "month": month, "day": day}


def jalali_label_sql(ts: str, sep: str = "-", seconds: bool = True) -> str:
    """DuckDB expression for the Jalali label of a wall-clock timestamp."""
    j = jalali_sql(ts)
    if seconds:
        return (f"printf('%04d{sep}%02d{sep}%02d %02d:%02d:%02d', {j['year']}, {j['month']}, {j['day']}, "
                f"hour({ts}), minute({ts}), CAST(second({ts}) AS INTEGER))")
    return (f"printf('%04d{sep}%02d{sep}%02d %02d:%02d', {j['year']}, {j['month']}, {j['day']}, "
            f"hour({ts}), minute({ts}))")
