"""DuckDB statements of what the reports return, used by their own checks.

Each report module states what it computes as DuckDB SQL over the input
tables registered as views (stb_log, channel_info, day_part_slots,
subscriber_cells).  The common table expressions below restate the line
parser and the viewing intervals independently of the Spark code: the
parser rewrites the lenient dialect to strict JSON with regular
expressions, and successors come from ``row_number`` and a self-join rather
than ``lead``.
"""

# Every distinct landed line with its typed fields and rejection reason.
CLASSIFIED_LINES_CTE = r"""
lines AS (
  SELECT DISTINCT ON (source_file, line_no) source_file, line_no, received_at, line
  FROM stb_log
),
trimmed AS (
  SELECT *, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM lines
),
strict AS (
  SELECT *,
    regexp_replace(
      regexp_replace(t, '([{,][ \t\r\n]*)([A-Za-z_][A-Za-z0-9_]*)[ \t\r\n]*:', '\1"\2":', 'g'),
      '(:[ \t\r\n]*-?)0+([0-9])', '\1\2', 'g') AS j
  FROM trimmed
),
objects AS (
  SELECT *, coalesce(t LIKE '{%}' AND json_valid(j), false) AS is_obj FROM strict
),
fields AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(j, '$.box_id') END AS box_k,
    CASE WHEN is_obj THEN json_type(j, '$.timestamp') END AS ts_k,
    CASE WHEN is_obj THEN json_type(j, '$.channel') END AS ch_k,
    CASE WHEN is_obj THEN json_type(j, '$.power') END AS pw_k,
    CASE WHEN is_obj THEN json_extract_string(j, '$.box_id') END AS box_s,
    CASE WHEN is_obj THEN json_extract_string(j, '$.timestamp') END AS ts_s,
    CASE WHEN is_obj THEN json_extract_string(j, '$.channel') END AS ch_s,
    CASE WHEN is_obj THEN json_extract_string(j, '$.power') END AS pw_s
  FROM objects
),
typed AS (
  SELECT *,
    CASE WHEN box_k IN ('UBIGINT', 'BIGINT') THEN try_cast(box_s AS BIGINT) END AS box_v,
    CASE WHEN ts_k IN ('UBIGINT', 'BIGINT') THEN try_cast(ts_s AS BIGINT) END AS ts_v,
    CASE
      WHEN ch_k IS NULL OR ch_k = 'NULL' THEN ''
      WHEN ch_k IN ('UBIGINT', 'BIGINT', 'HUGEINT') THEN ch_s
      WHEN ch_k = 'VARCHAR' AND regexp_full_match(ch_s, '[0-9]*') THEN regexp_replace(ch_s, '^0+([0-9])', '\1')
    END AS ch_v,
    CASE WHEN pw_k IS NULL OR pw_k = 'NULL' THEN '' WHEN pw_k = 'VARCHAR' THEN pw_s END AS pw_v
  FROM fields
),
classified AS (
  SELECT source_file, line_no, received_at, line,
    box_v AS box_id, pw_v AS power, ch_v AS channel, ts_v AS "timestamp",
    CASE
      WHEN line IS NULL THEN 'null_line'
      WHEN t = '' THEN 'empty_line'
      WHEN NOT is_obj THEN 'malformed'
      WHEN box_k IS NULL OR box_k = 'NULL' THEN 'missing_box_id'
      WHEN ts_k IS NULL OR ts_k = 'NULL' THEN 'missing_timestamp'
      WHEN box_v IS NULL THEN 'bad_box_id'
      WHEN ts_v IS NULL THEN 'bad_timestamp'
      WHEN ch_v IS NULL THEN 'bad_channel'
      WHEN pw_v IS NULL THEN 'bad_power'
    END AS reason
  FROM typed
),
events AS (
  SELECT box_id, power, channel, "timestamp", source_file, line_no, received_at
  FROM classified WHERE reason IS NULL
),
tunes AS (
  SELECT *, try_cast(channel AS BIGINT) AS channel_number FROM events WHERE channel <> ''
)
"""

# Box order by row_number, successors by a self-join on the position.
INTERVALS_CTE = r"""
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY box_id ORDER BY "timestamp", received_at, source_file, line_no) - 1 AS rnk
  FROM events
),
pairs AS (
  SELECT a.source_file, a.line_no, a.box_id, a."timestamp", a.power, a.channel,
         b."timestamp" AS next_timestamp, b.power AS next_power, b.channel AS next_channel
  FROM ranked a JOIN ranked b ON a.box_id = b.box_id AND b.rnk = a.rnk + 1
),
intervals AS (
  SELECT source_file, line_no, box_id, channel, try_cast(channel AS BIGINT) AS channel_number,
         "timestamp" AS start_ms, next_timestamp - "timestamp" AS duration_ms,
         strftime(make_timestamp(("timestamp" // 86400000) * 86400000000), '%Y-%m-%d') AS date
  FROM pairs WHERE channel <> ''
),
exits AS (
  SELECT source_file, line_no, box_id, channel_number AS from_channel, (start_ms + duration_ms) * 1000 AS exit_us
  FROM intervals WHERE channel_number IS NOT NULL
),
bridge AS (
  SELECT number, category FROM (
    SELECT number, unnest(CASE WHEN categories IS NULL THEN [NULL]
      ELSE regexp_extract_all(replace(categories, ' ', '_'), '[^",()*]+') END) AS category
    FROM channel_info)
)
"""


def with_ctes(*ctes: str, body: str) -> str:
    """A complete query: the given common table expressions, then the body."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body
