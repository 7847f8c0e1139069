"""DuckDB SQL fragments shared by the reference queries of the jobs."""

from featureflow.functions.text import PUNCTUATION, WHITESPACE_CLASS, WHITESPACE_CHARS


def _sql_literal(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


WS_CHARS_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS)


def clean_sql(expr: str) -> str:
    """The cleaner: delete the punctuation set, lower-case, strip outer white space."""
    return f"trim(lower(translate({expr}, {_sql_literal(PUNCTUATION)}, '')), {WS_CHARS_SQL})"


def words_sql(clean_expr: str) -> str:
    return (
        f"list_filter(regexp_split_to_array({clean_expr}, {_sql_literal(WHITESPACE_CLASS + '+')}), "
        "lambda w: w <> '')"
    )


DISTINCT_LINES = "(SELECT DISTINCT line_id, work_id, file_name, line_no, text FROM corpus_lines)"

WORDS_CTE = f"""
lines AS (SELECT line_id, work_id, {clean_sql('text')} AS clean_text FROM {DISTINCT_LINES}),
occ AS (SELECT line_id, work_id, unnest({words_sql('clean_text')}) AS word FROM lines)
"""

AD_PARTS = (
    "string_split(replace(regexp_replace(line, '\\r$', ''), chr(9), ','), ',')"
)

# Valid ad lines, one row per line_id: line_id, label, parts (40 strings).
AD_VALID_CTE = f"""
ad_raw AS (SELECT DISTINCT line_id, line, received_at, shown_at FROM ad_log_lines),
ad_parsed AS (SELECT line_id, received_at, shown_at, {AD_PARTS} AS parts FROM ad_raw),
ad AS (
  SELECT line_id, received_at, shown_at, CAST(parts[1] AS DOUBLE) AS label, parts,
    CASE WHEN ('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.8
         THEN 'train'
         WHEN ('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.9
         THEN 'validation' ELSE 'test' END AS split
  FROM ad_parsed WHERE len(parts) = 40 AND parts[1] IN ('0', '1')
),
pairs AS (
  SELECT line_id, split, label, f.i - 1 AS field, parts[f.i + 1] AS value
  FROM ad, (SELECT unnest(range(1, 40)) AS i) f
)
"""

SONG_NUMBER_RE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Valid song records, one row per record_id: record_id, label (shifted year), features, split.
SONG_VALID_CTE = f"""
song_raw AS (SELECT DISTINCT record_id, line FROM song_lines),
song_parts AS (SELECT record_id, string_split(line, ',') AS parts FROM song_raw),
song_ok AS (
  SELECT record_id, list_transform(parts, lambda p: TRY_CAST(p AS DOUBLE)) AS v
  FROM song_parts
  WHERE len(parts) = 13
    AND len(list_filter(parts, lambda p: NOT regexp_full_match(p, '{SONG_NUMBER_RE}'))) = 0
),
song_fin AS (
  SELECT record_id, v FROM song_ok
  WHERE len(list_filter(v, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
),
songs AS (
  SELECT record_id, v[1] AS year, v[1] - min(v[1]) OVER () AS label, v[2:13] AS features,
    CASE WHEN ('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.8
         THEN 'train'
         WHEN ('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.9
         THEN 'validation' ELSE 'test' END AS split
  FROM song_fin
)
"""

POINTS_VALID_CTE = """
pts AS (
  SELECT DISTINCT point_id, set_name, features FROM point_sets
  WHERE features IS NOT NULL
    AND len(features) = CASE set_name WHEN 'planar' THEN 2 WHEN 'spectral' THEN 8
                                      WHEN 'wide' THEN 32 END
    AND len(list_filter(features, lambda x: x IS NULL OR isnan(x))) = 0
)
"""


def md5_bucket_sql(token_expr: str, num_buckets: int) -> str:
    """md5 of the token as a 128-bit unsigned integer, modulo B (B dividing 2^32)."""
    return f"CAST((('0x' || substr(md5({token_expr}), 25, 8))::BIGINT) % {num_buckets} AS INTEGER)"
