"""Reports and batch jobs over archived topic records (``messages``).

Every function takes ``(spark, base_dir)`` and reads
``<base_dir>/messages.parquet`` (plus other tables where named). Payloads are
decoded once per query with the event model's schema; the ``*_SQL``
constants restate the exact results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.decode import (
    EVENT_SCHEMA_DDL,
    decode_payloads,
    offset_text_to_date,
    as_schema,
    parse_once,
    payload_text,
)
from tidemark.functions.encode import encode_messages as encode_events
from tidemark.functions.encode import publish_messages
from tidemark.operators import metrics, quality, topic_audit
from tidemark.operators.pivots import crosstab_wide
from tidemark.session import run_folder
from tidemark.sources.topic import read_table

ENVELOPE = ("partition", "offset", "timestamp")

# The topic has twelve partitions, 0 to 11: the crosstab's column values.
TOPIC_PARTITIONS = tuple(range(12))

# A second declared schema: raw time text and an extra field.
RAW_TIME_SCHEMA_DDL = "id STRING, timeField STRING, amount DOUBLE, country STRING, channel STRING"


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "messages")


def decoded_messages(spark: SparkSession, base_dir: str, keep=ENVELOPE) -> DataFrame:
    """Every record decoded with the event model; ``bad`` flags undecodable ones."""
    return decode_payloads(messages(spark, base_dir), EVENT_SCHEMA_DDL, keep=keep)


def write_decoded(decoded_with_raw: DataFrame, path: str) -> DataFrame:
    """Land decoded records in one pass, dealt by ``bad``, and return them without their raw payload.

    The part ``bad=true`` is the quarantine: only there ``raw_value`` is kept.
    """
    raw = F.when(F.col("bad"), F.col("raw_value")).alias("raw_value")
    rows = decoded_with_raw.select(*[c for c in decoded_with_raw.columns if c != "raw_value"], raw)
    rows.write.partitionBy("bad").parquet(path)
    columns = [c for c in rows.columns if c != "raw_value"]
    return decoded_with_raw.sparkSession.read.schema(rows.schema).parquet(path).select(*columns)


def messages_to_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode every record into a typed event row; bad records go to a quarantine with their raw payload."""
    decoded = decode_payloads(
        messages(spark, base_dir), EVENT_SCHEMA_DDL, keep=ENVELOPE, raw_col="raw_value"
    )
    return write_decoded(decoded, f"{run_folder(spark, 'messages_to_events')}/events")


def parse_json_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode against another declared schema: time kept as raw text, extra field kept."""
    return decode_payloads(
        messages(spark, base_dir), RAW_TIME_SCHEMA_DDL, keep=("partition", "offset"), time_fields=(),
        text_only=(),
    )


def decode_offset_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event times sent as ISO text with a numeric offset, as UTC calendar dates."""
    texts = messages(spark, base_dir).select("partition", "offset", payload_text(F.col("value")).alias("_text"))
    parsed = parse_once(texts, as_schema("timeField STRING"), ["partition", "offset"])
    v = F.col("_json.timeField")
    time_text = F.try_variant_get(v, "$", "string")
    return parsed.where(F.schema_of_variant(v) == "STRING").select(
        "partition", "offset", time_text.alias("time_text"), offset_text_to_date(time_text).alias("event_date")
    )


def encode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed events as topic records, written to a message folder and returned."""
    events = read_table(spark, base_dir, "model_events")
    encoded = encode_events(events)
    folder = run_folder(spark, "encode_messages")
    publish_messages(encoded, f"{folder}/messages")
    return encoded


def time_encoding_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per event-time encoding: epoch ms, seconds, text, broken values..."""
    return quality.time_encoding_audit(messages(spark, base_dir))


def decode_quality_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival hour: records, undecodable payloads and missing event fields."""
    return quality.decode_quality_by_hour(decoded_messages(spark, base_dir))


def country_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each exact country spelling, its normalised form and how many spellings share it."""
    return quality.spelling_variants(decoded_messages(spark, base_dir, keep=()))


def redelivered_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records read more than once at the same topic, partition and offset."""
    return topic_audit.redelivered_messages(messages(spark, base_dir))


def replayed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events a producer sent again as new records."""
    return topic_audit.replayed_events(
        decoded_messages(spark, base_dir, keep=("topic", "partition", "offset", "timestamp"))
    )


def offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing offsets between neighbouring records of each topic partition."""
    return topic_audit.offset_gaps(messages(spark, base_dir))


def event_lag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far event time trails or leads arrival, per partition and arrival day."""
    return topic_audit.event_lag_profile(decoded_messages(spark, base_dir))


def crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country against topic partition over all decoded events (no windows)."""
    decoded = decoded_messages(spark, base_dir)
    return crosstab_wide(decoded.where(~F.col("bad")), "country", "partition", TOPIC_PARTITIONS)


def batch_profile_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full 12h/4h window profile straight from the raw records, every window."""
    decoded = decoded_messages(spark, base_dir, keep=())
    return metrics.window_amount_profile(decoded.where(~F.col("bad")))


# --- reference SQL (DuckDB) -------------------------------------------------

def decoded_cte(source: str = "messages", extra: dict[str, str] | None = None) -> str:
    """Records of ``source`` decoded with the event model: JSON types decide every field.

    ``extra`` maps further column names to envelope expressions carried along,
    e.g. ``{"k": "decode(key)"}``.
    """
    extra = extra or {}
    extra_exprs = "".join(f"{expr} AS {name}, " for name, expr in extra.items())
    extra_names = "".join(f"{name}, " for name in extra)
    return """
WITH m0 AS (
  SELECT topic, "partition", "offset", "timestamp", """ + extra_exprs + """decode(value) AS txt FROM """ + source + """
), m1 AS (
  SELECT *, CASE WHEN txt IS NULL OR txt = '' THEN true
                 WHEN NOT json_valid(txt) THEN true
                 ELSE json_type(txt) <> 'OBJECT' END AS bad
  FROM m0
), m2 AS (
  SELECT *,
    CASE WHEN NOT bad THEN json_type(txt, '$.id') END AS t_id,
    CASE WHEN NOT bad THEN json_type(txt, '$.timeField') END AS t_time,
    CASE WHEN NOT bad THEN json_type(txt, '$.amount') END AS t_amount,
    CASE WHEN NOT bad THEN json_type(txt, '$.country') END AS t_country
  FROM m1
), m3 AS (
  SELECT *,
    CASE WHEN t_time IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(txt ->> '$.timeField' AS BIGINT) END AS ms
  FROM m2
), decoded AS (
  SELECT topic, "partition", "offset", "timestamp", """ + extra_names + """
    CASE WHEN t_id = 'VARCHAR' THEN txt ->> '$.id'
         WHEN t_id IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN txt ->> '$.id' END AS id,
    CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999
         THEN timezone('UTC', epoch_ms(ms)) END AS timeField,
    CASE WHEN t_amount IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(CAST(txt ->> '$.amount' AS DOUBLE) AS FLOAT) END AS amount,
    CASE WHEN t_country = 'VARCHAR' THEN txt ->> '$.country' END AS country,
    bad
  FROM m3
)
"""


DECODED_MESSAGES_CTE = decoded_cte()

FLATTEN_STRUCT_SQL = DECODED_MESSAGES_CTE + """
SELECT id, timeField, amount, country, bad FROM decoded
"""

MESSAGES_TO_EVENTS_SQL = DECODED_MESSAGES_CTE + """
SELECT "partition", "offset", "timestamp", id, timeField, amount, country, bad FROM decoded
"""

DECODE_QUALITY_BY_HOUR_SQL = DECODED_MESSAGES_CTE + """
SELECT to_timestamp(CAST(floor(epoch("timestamp") / 3600) AS BIGINT) * 3600) AS hour_start,
       count(*) AS records,
       count(*) FILTER (WHERE bad) AS bad,
       count(*) FILTER (WHERE NOT bad AND id IS NULL) AS missing_id,
       count(*) FILTER (WHERE NOT bad AND timeField IS NULL) AS missing_time,
       count(*) FILTER (WHERE NOT bad AND amount IS NULL) AS missing_amount,
       count(*) FILTER (WHERE NOT bad AND country IS NULL) AS missing_country
FROM decoded GROUP BY 1
"""

COUNTRY_SPELLING_VARIANTS_SQL = DECODED_MESSAGES_CTE + """, s AS (
  SELECT country, upper(trim(country, ' ' || chr(9) || chr(10) || chr(13))) AS normalized, count(*) AS rows
  FROM decoded WHERE NOT bad AND country IS NOT NULL GROUP BY country
)
SELECT country, normalized, rows, count(*) OVER (PARTITION BY normalized) AS variants,
       country = normalized AS canonical
FROM s
"""

REDELIVERED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies, min("timestamp") AS arrival
FROM messages GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

REPLAYED_EVENTS_SQL = DECODED_MESSAGES_CTE + """, r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", id, timeField, amount, country
  FROM decoded WHERE NOT bad AND id IS NOT NULL AND timeField IS NOT NULL
)
SELECT id, timeField, amount, country, count(*) AS records,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM r GROUP BY id, timeField, amount, country HAVING count(*) >= 2
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
n AS (
  SELECT topic, "partition", "offset" AS after_offset,
         lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS next_offset
  FROM o
)
SELECT topic, "partition", after_offset, next_offset, next_offset - after_offset - 1 AS missing
FROM n WHERE next_offset - after_offset > 1
"""

CROSSTAB_SQL = DECODED_MESSAGES_CTE + """
SELECT coalesce(country, 'null') AS country_partition,
""" + ",\n".join(
    f"""       count(*) FILTER (WHERE "partition" = {p}) AS "{p}\"""" for p in TOPIC_PARTITIONS
) + """
FROM decoded WHERE NOT bad GROUP BY 1
"""

BATCH_PROFILE_MESSAGES_SQL = DECODED_MESSAGES_CTE + """, e AS (
  SELECT *, epoch_ms(timeField) AS ems FROM decoded WHERE NOT bad AND timeField IS NOT NULL
), w AS (
  SELECT e.*, (CAST(floor(ems / 14400000) AS BIGINT) - k) * 14400000 AS ws FROM e, range(3) r(k)
)
SELECT to_timestamp(ws / 1000) AS window_start,
       to_timestamp((ws + 43200000) / 1000) AS window_end,
       country,
       count(*) AS rows, count(id) AS ids, count(DISTINCT id) AS distinct_ids,
       count(id) - count(DISTINCT id) AS duplicate_ids,
       min(amount) AS min_amount, max(amount) AS max_amount,
       sum(CAST(amount AS DOUBLE)) AS sum_amount,
       sum(CAST(amount AS DOUBLE)) / nullif(count(amount), 0) AS avg_amount,
       count(DISTINCT amount) AS distinct_amounts
FROM w GROUP BY ws, country
"""


def late_drop_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day: events, window memberships dropped as late, fully dropped events."""
    from tidemark.operators.lateness import late_drop_report as report

    decoded = decode_payloads(messages(spark, base_dir), EVENT_SCHEMA_DDL, keep=("timestamp",))
    return report(decoded)


def country_canonical_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 12h/4h window profile with country spellings merged by their normalised form.

    Producers send the same country in several spellings (case, surrounding
    spaces); grouping by the trimmed, upper-cased text joins those split
    groups. Null countries stay one group of their own.
    """
    from tidemark.functions.text import normalize_label

    decoded = decoded_messages(spark, base_dir, keep=()).where(~F.col("bad"))
    merged = decoded.withColumn("country", normalize_label(F.col("country")))
    return metrics.window_amount_profile(merged)


def late_event_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events the daily-batch watermark dropped from at least one window, with those windows."""
    from tidemark.operators.lateness import late_event_detail as detail

    records = messages(spark, base_dir)
    times = decode_payloads(records, "timeField BIGINT", keep=("timestamp",))
    decoded = decode_payloads(records, EVENT_SCHEMA_DDL, keep=("partition", "offset", "timestamp"))
    return detail(decoded, times)


def watermark_delay_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many window memberships each candidate watermark delay would drop (daily batches)."""
    from tidemark.operators.lateness import watermark_delay_sweep as sweep

    decoded = decode_payloads(messages(spark, base_dir), EVENT_SCHEMA_DDL, keep=("timestamp",))
    return sweep(decoded)


def partition_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, events and the hottest account key per topic partition."""
    decoded = decode_payloads(messages(spark, base_dir), EVENT_SCHEMA_DDL, keep=("topic", "partition", "key"))
    return topic_audit.partition_skew_report(decoded)


PARTITION_SKEW_REPORT_SQL = decoded_cte(extra={"k": "decode(key)"}) + """, pk AS (
  SELECT topic, "partition", k, count(*) AS n, count(*) FILTER (WHERE NOT bad) AS e
  FROM decoded GROUP BY ALL
), top AS (
  SELECT topic, "partition", k, n,
         row_number() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, k DESC) AS rn
  FROM pk WHERE k IS NOT NULL
), p AS (
  SELECT topic, "partition", sum(n) AS records, sum(e) AS events, count(k) AS keys FROM pk GROUP BY ALL
)
SELECT p.topic, p."partition", CAST(p.records AS BIGINT) AS records, CAST(p.events AS BIGINT) AS events,
       p.records / sum(p.records) OVER () AS record_share, p.keys,
       top.k AS top_key, top.n AS top_key_records, top.n / p.records AS top_key_share
FROM p LEFT JOIN top ON top.topic = p.topic AND top."partition" = p."partition" AND top.rn = 1
"""

COUNTRY_CANONICAL_PROFILE_SQL = DECODED_MESSAGES_CTE + """, e AS (
  SELECT id, timeField, amount, upper(trim(country, ' ' || chr(9) || chr(10) || chr(13))) AS country,
         epoch_ms(timeField) AS ems
  FROM decoded WHERE NOT bad AND timeField IS NOT NULL
), w AS (
  SELECT e.*, (CAST(floor(ems / 14400000) AS BIGINT) - k) * 14400000 AS ws FROM e, range(3) r(k)
)
SELECT to_timestamp(ws / 1000) AS window_start,
       to_timestamp((ws + 43200000) / 1000) AS window_end,
       country,
       count(*) AS rows, count(id) AS ids, count(DISTINCT id) AS distinct_ids,
       count(id) - count(DISTINCT id) AS duplicate_ids,
       min(amount) AS min_amount, max(amount) AS max_amount,
       sum(CAST(amount AS DOUBLE)) AS sum_amount,
       sum(CAST(amount AS DOUBLE)) / nullif(count(amount), 0) AS avg_amount,
       count(DISTINCT amount) AS distinct_amounts
FROM w GROUP BY ws, country
"""

LATE_DROP_REPORT_SQL = DECODED_MESSAGES_CTE + """, days AS (
  SELECT DISTINCT CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM messages
), ev AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, timeField, row_number() OVER () AS rid
  FROM decoded WHERE NOT bad AND timeField IS NOT NULL
), per_day AS (
  SELECT days.day, count(ev.timeField) AS events, max(ev.timeField) AS mx
  FROM days LEFT JOIN ev ON ev.day = days.day GROUP BY days.day
), wm AS (
  SELECT day, events,
         max(mx) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           - INTERVAL 30 MINUTE AS watermark
  FROM per_day
), pw AS (SELECT *, lag(watermark) OVER (ORDER BY day) AS prev FROM wm),
mem AS (
  SELECT ev.day, ev.rid,
         (CAST(floor(epoch_ms(ev.timeField) / 14400000) AS BIGINT) - k) * 14400000 + 43200000 AS wend,
         epoch_ms(pw.prev) AS prev_ms
  FROM ev JOIN pw ON pw.day = ev.day, range(3) r(k)
), per_event AS (
  SELECT day, rid, count(*) FILTER (WHERE prev_ms IS NOT NULL AND wend <= prev_ms) AS d
  FROM mem GROUP BY day, rid
), drops AS (
  SELECT day, sum(d) AS dropped, count(*) FILTER (WHERE d = 3) AS fully FROM per_event GROUP BY day
)
SELECT pw.day, pw.events, CAST(coalesce(drops.dropped, 0) AS BIGINT) AS dropped_memberships,
       CAST(coalesce(drops.fully, 0) AS BIGINT) AS fully_dropped, pw.watermark
FROM pw LEFT JOIN drops ON drops.day = pw.day
"""


TIME_ENCODING_AUDIT_SQL = """
WITH m AS (SELECT decode(value) AS txt FROM messages),
c AS (
  SELECT CASE
    WHEN txt IS NULL OR txt = '' THEN 'no_payload'
    WHEN NOT json_valid(txt) THEN 'not_object'
    WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
    WHEN json_type(txt, '$.timeField') IS NULL THEN 'missing'
    WHEN json_type(txt, '$.timeField') = 'NULL' THEN 'json_null'
    WHEN json_type(txt, '$.timeField') IN ('BIGINT', 'UBIGINT') THEN
      CASE WHEN TRY_CAST(txt ->> '$.timeField' AS HUGEINT) BETWEEN 946684800000 AND 4102444799999 THEN 'epoch_ms'
           WHEN TRY_CAST(txt ->> '$.timeField' AS HUGEINT) BETWEEN 946684800 AND 4102444799 THEN 'epoch_seconds'
           ELSE 'other_integer' END
    WHEN json_type(txt, '$.timeField') = 'DOUBLE' THEN 'decimal'
    WHEN json_type(txt, '$.timeField') = 'VARCHAR' THEN
      CASE WHEN regexp_matches(txt ->> '$.timeField', '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}$') THEN 'iso_text'
           WHEN regexp_matches(txt ->> '$.timeField', '^[0-9]+$') THEN 'digit_text'
           ELSE 'other_text' END
    ELSE 'other' END AS encoding
  FROM m
)
SELECT encoding, count(*) AS rows, count(*) / (SELECT count(*) FROM messages) AS share
FROM c GROUP BY encoding
"""

DECODE_OFFSET_DATE_SQL = """
WITH m AS (SELECT "partition", "offset", decode(value) AS txt FROM messages),
o AS (
  SELECT *, CASE WHEN txt IS NULL OR txt = '' THEN false
                 WHEN NOT json_valid(txt) THEN false
                 WHEN json_type(txt) <> 'OBJECT' THEN false
                 ELSE coalesce(json_type(txt, '$.timeField') = 'VARCHAR', false) END AS is_text
  FROM m
)
SELECT "partition", "offset", txt ->> '$.timeField' AS time_text,
       CASE WHEN regexp_matches(txt ->> '$.timeField',
                                '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}$')
            THEN CAST(timezone('UTC', try_strptime(txt ->> '$.timeField', '%Y-%m-%dT%H:%M:%S%z')) AS DATE)
       END AS event_date
FROM o WHERE is_text
"""

PARSE_JSON_SCHEMA_SQL = """
WITH m0 AS (SELECT "partition", "offset", decode(value) AS txt FROM messages),
m1 AS (
  SELECT *, CASE WHEN txt IS NULL OR txt = '' THEN true
                 WHEN NOT json_valid(txt) THEN true
                 ELSE json_type(txt) <> 'OBJECT' END AS bad
  FROM m0
), m2 AS (
  SELECT *,
    CASE WHEN NOT bad THEN json_type(txt, '$.id') END AS t_id,
    CASE WHEN NOT bad THEN json_type(txt, '$.timeField') END AS t_time,
    CASE WHEN NOT bad THEN json_type(txt, '$.amount') END AS t_amount,
    CASE WHEN NOT bad THEN json_type(txt, '$.country') END AS t_country,
    CASE WHEN NOT bad THEN json_type(txt, '$.channel') END AS t_channel
  FROM m1
)
SELECT "partition", "offset",
  CASE WHEN t_id IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN txt ->> '$.id' END AS id,
  CASE WHEN t_time IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN txt ->> '$.timeField' END AS timeField,
  CASE WHEN t_amount IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(txt ->> '$.amount' AS DOUBLE) END AS amount,
  CASE WHEN t_country IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN txt ->> '$.country' END AS country,
  CASE WHEN t_channel IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN txt ->> '$.channel' END AS channel,
  bad
FROM m2
"""
