"""Job descriptions: what to decode, how to window, group, aggregate and sink.

A ``JobSpec`` is an immutable description of one profiling job, built from a
row of a job table (or written by hand). Aggregates and selections are lists,
never comma-joined strings, so ``round(avg(x), 2)`` survives intact.

``validate_job_specs`` checks a whole table of descriptions with one Spark
pass before any job starts and lists every problem found per job.
"""

from __future__ import annotations

import contextlib
from dataclasses import dataclass
from typing import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.decode import EVENT_SCHEMA_DDL, as_schema

OUTPUT_MODES = ("append", "update", "complete")


@dataclass(frozen=True)
class JobSpec:
    job_name: str
    object_schema: str = EVENT_SCHEMA_DDL
    watermark_field: str = "timeField"
    watermark_duration: str = "30 minutes"
    window_field: str = "timeField"
    window_duration: str = "12 hours"
    slide_duration: str | None = "4 hours"
    group_by_key_fields: tuple[str, ...] = ()
    group_by_fields: tuple[str, ...] = ("country",)
    aggregations: tuple[str, ...] = ()
    output_mode: str = "append"
    output_format: str = "es"
    output_start: str | None = None
    output_start_stats: str | None = None
    trigger_time: str = "0"
    check_point_location: str | None = None
    kafka_topic: str | None = None
    show_active: bool = False
    cross_tab_1: str | None = None
    cross_tab_2: str | None = None
    select_fields: tuple[str, ...] = ("*",)

    @classmethod
    def from_row(cls, row: Row | dict) -> "JobSpec":
        d = row.asDict() if isinstance(row, Row) else dict(row)
        lists = ("group_by_key_fields", "group_by_fields", "aggregations", "select_fields")
        kwargs = {}
        for name in cls.__dataclass_fields__:
            if name not in d:
                continue
            value = d[name]
            if name in lists:
                value = tuple(value or ())
            kwargs[name] = value
        return cls(**kwargs)

    @property
    def schema(self):
        return as_schema(self.object_schema)

    @property
    def time_fields(self) -> tuple[str, ...]:
        """Schema fields that carry event time (epoch milliseconds on the wire)."""
        names = {f.name.lower(): f.name for f in self.schema.fields}
        found = []
        for wanted in (self.watermark_field, self.window_field):
            name = names.get((wanted or "").lower())
            if name and name not in found:
                found.append(name)
        return tuple(found)

    @property
    def has_crosstab(self) -> bool:
        return bool(self.cross_tab_1) and bool(self.cross_tab_2)

    @property
    def trigger(self) -> dict:
        """``DataStreamWriter.trigger`` arguments; integers are milliseconds."""
        text = (self.trigger_time or "0").strip()
        if text.isdigit():
            return {"processingTime": f"{int(text)} milliseconds"}
        return {"processingTime": text}

    def trigger_millis(self, spark: SparkSession) -> int:
        """Length of the trigger interval in milliseconds."""
        text = self.trigger["processingTime"].replace("'", "")
        return spark.sql(f"SELECT unix_millis(timestamp'1970-01-01 00:00:00Z' + interval '{text}')").first()[0]

    def aggregate_columns(self) -> list[Column]:
        """The job's SQL aggregates as columns; analyse them under ``job_sql``."""
        if not self.aggregations:
            raise ValueError(f"job {self.job_name} has no aggregations")
        return [F.expr(a) for a in self.aggregations]


def job_sql(spark: SparkSession):
    """Analysis rules of user job expressions: ANSI mode off.

    A division by a zero count then gives null instead of failing the whole
    job. The mode is fixed into the plan when the DataFrame is analysed, so
    wrap the call that builds the aggregate, not only the expression text.
    """
    return sql_conf(spark, {"spark.sql.ansi.enabled": "false"})


@contextlib.contextmanager
def sql_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply session settings while expressions are analysed."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def load_job_specs(job_specs: DataFrame) -> dict[str, JobSpec]:
    """Job descriptions by name. The job table is configuration: a few rows."""
    return {r["job_name"]: JobSpec.from_row(r) for r in job_specs.collect()}


# SQL words that may appear inside an aggregate expression and are not columns.
SQL_WORDS = (
    "distinct", "all", "as", "and", "or", "not", "null", "true", "false", "is", "in",
    "case", "when", "then", "else", "end", "like", "between", "cast", "filter", "where",
)
#: Levels of nested types that the validator reads in a schema.
NESTED_TYPES = 8

_IDENT = r"[A-Za-z_][A-Za-z0-9_]*"


def _lower_all(arr: Column) -> Column:
    return F.transform(F.coalesce(arr, F.array().cast("array<string>")), lambda x: F.lower(F.trim(x)))


def validate_job_specs(job_specs: DataFrame) -> DataFrame:
    """One row per job: ``valid`` and the sorted distinct ``problems`` codes.

    Codes: missing_field, slide_exceeds_window, month_interval, no_aggregations,
    window_not_watermark, bad_output_mode, distinct_in_stream, bad_select,
    crosstab_incomplete, shared_checkpoint, bad_trigger.
    """
    df = job_specs
    # Only the commas outside of DECIMAL(10,2) or STRUCT<...> separate fields.
    schema = F.regexp_replace(F.coalesce(F.col("object_schema"), F.lit("")), r"\([^()]*\)|'[^']*'", "")
    for _ in range(NESTED_TYPES):
        schema = F.regexp_replace(schema, r"<[^<>]*>", "")
    schema_fields = F.transform(
        F.split(schema, ","),
        lambda x: F.lower(F.regexp_extract(F.trim(x), r"^`?(" + _IDENT + r")`?", 1)),
    )
    keys = _lower_all(F.col("group_by_key_fields"))
    dims = _lower_all(F.col("group_by_fields"))
    aggs = F.coalesce(F.col("aggregations"), F.array().cast("array<string>"))

    # Column names used by the aggregates: identifiers that are not function
    # names (followed by "("), SQL words, or the alias after a final AS.
    bodies = F.transform(
        aggs, lambda a: F.regexp_replace(a, r"(?i)\s+as\s+`?" + _IDENT + r"`?\s*$", "")
    )
    idents = F.flatten(
        F.transform(
            bodies,
            lambda b: F.regexp_extract_all(
                # The type in CAST(x AS type) is no column.
                F.regexp_replace(b, r"(?i)'[^']*'|\bas\s+[a-z]+(\s*\([^()]*\))?(?=\s*\))", ""),
                F.lit(r"(?<![A-Za-z0-9_.])(" + _IDENT + r")(?![A-Za-z0-9_])(?!\s*\()"),
                F.lit(1),
            ),
        )
    )
    used = F.filter(_lower_all(idents), lambda x: ~x.isin(*SQL_WORDS))
    aliases = F.transform(
        aggs, lambda a: F.lower(F.regexp_extract(a, r"(?i)\s+as\s+`?(" + _IDENT + r")`?\s*$", 1))
    )

    def absent(name: Column) -> Column:
        return name.isNotNull() & (F.trim(name) != "") & ~F.array_contains(schema_fields, F.lower(F.trim(name)))

    missing = (
        absent(F.col("watermark_field"))
        | absent(F.col("window_field"))
        | (F.size(F.array_except(F.array_union(keys, dims), schema_fields)) > 0)
        | absent(F.col("cross_tab_1"))
        | absent(F.col("cross_tab_2"))
        | (F.size(F.array_except(used, schema_fields)) > 0)
    )

    def micros(col: str) -> Column:
        # Length of a duration text such as "12 hours"; null when unparseable.
        return F.expr(f"unix_micros(timestamp'1970-01-01 00:00:00Z' + try_cast({col} as interval))")

    month_re = r"(?i)\b(month|months|year|years|mon|mons)\b"
    months = (
        F.col("window_duration").rlike(month_re)
        | F.col("slide_duration").rlike(month_re)
        | F.col("watermark_duration").rlike(month_re)
    )
    slide_exceeds = micros("slide_duration") > micros("window_duration")
    select_ok = F.array_union(
        F.array(F.lit("*"), F.lit("window"), F.lit("window.start"), F.lit("window.end")),
        F.array_union(F.array_union(keys, dims), aliases),
    )
    bad_select = F.size(F.array_except(_lower_all(F.col("select_fields")), select_ok)) > 0
    mode = F.lower(F.trim(F.col("output_mode")))
    one_crosstab = (F.coalesce(F.trim(F.col("cross_tab_1")), F.lit("")) != "") != (
        F.coalesce(F.trim(F.col("cross_tab_2")), F.lit("")) != ""
    )
    shared = F.count(F.lit(1)).over(Window.partitionBy("check_point_location")) > 1
    trigger = F.trim(F.col("trigger_time"))
    trigger_ok = trigger.rlike(r"^[0-9]+$") | F.expr("try_cast(trim(trigger_time) as interval) is not null")

    checks = [
        ("missing_field", missing),
        ("slide_exceeds_window", slide_exceeds),
        ("month_interval", months),
        ("no_aggregations", F.size(aggs) == 0),
        ("window_not_watermark",
         (mode == "append") & (F.lower(F.col("window_field")) != F.lower(F.col("watermark_field")))),
        ("bad_output_mode", ~F.coalesce(mode.isin(*OUTPUT_MODES), F.lit(False))),
        ("distinct_in_stream",
         ~F.coalesce(F.col("show_active"), F.lit(False))
         & F.exists(aggs, lambda a: a.rlike(r"(?i)\bdistinct\b"))),
        ("bad_select", bad_select),
        ("crosstab_incomplete", one_crosstab),
        ("shared_checkpoint", F.col("check_point_location").isNotNull() & shared),
        ("bad_trigger", ~F.coalesce(trigger_ok, F.lit(False))),
    ]
    flags = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(code)) for code, c in checks])
    problems = F.array_sort(F.array_distinct(F.filter(flags, lambda x: x.isNotNull())))
    return df.select("job_name", problems.alias("problems")).select(
        "job_name", (F.size("problems") == 0).alias("valid"), "problems"
    )
