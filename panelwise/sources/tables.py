"""Declared schemas of the landed tables and the form registry.

Every reader passes its schema explicitly, so a scan never infers types and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = [
    T.StructField("submission_id", T.StringType()),
    T.StructField("meta", T.StructType([T.StructField("instance_id", T.StringType())])),
    T.StructField(
        "system",
        T.StructType(
            [
                T.StructField("submission_date", T.StringType()),
                T.StructField("updated_at", T.StringType()),
                T.StructField("form_version", T.StringType()),
                T.StructField("submitter_id", T.LongType()),
                T.StructField("review_state", T.StringType()),
            ]
        ),
    ),
    T.StructField("uid", T.StringType()),
    T.StructField("school", T.StringType()),
]

ENVELOPE_COLUMNS = ("submission_id", "meta", "system")
SHARED_COLUMNS = ("uid", "school")


def _items(prefix: str, count: int) -> list[str]:
    return [f"{prefix}_{i}" for i in range(1, count + 1)]


# Questionnaire items of the wellbeing form, in form order.
WELLBEING_ITEMS = (
    _items("bw_wbeing", 7)
    + _items("bw_selfest", 5)
    + _items("bw_emoreg", 3)
    + _items("bw_stress", 2)
    + _items("bw_coping", 2)
    + _items("bw_emodies", 6)
    + ["bw_life_sat_1", "bw_sleep_1", "bw_appear_1"]
)
# Items of the mood screening form.
SCREEN_ITEMS = _items("phq9", 9)
# Demographic fields with their types.
DEMOGRAPHIC_FIELDS = [
    ("yearGroup", T.IntegerType()),
    ("d_age", T.IntegerType()),
    ("d_sex", T.StringType()),
    ("d_ethnicity", T.StringType()),
    ("d_sexualOrientation", T.StringType()),
    ("d_genderIdentity", T.StringType()),
]


@dataclass(frozen=True)
class Form:
    """One questionnaire form and the table its records land in."""

    form_id: str
    table: str
    fields: tuple[tuple[str, T.DataType], ...]
    demographic: bool = False

    @property
    def field_names(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def numeric_fields(self) -> list[str]:
        return [n for n, t in self.fields if isinstance(t, (T.IntegerType, T.LongType, T.DoubleType))]

    @property
    def text_fields(self) -> list[str]:
        return [n for n, t in self.fields if isinstance(t, T.StringType)]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(ENVELOPE + [T.StructField(n, t) for n, t in self.fields])


WELLBEING = Form("wellbeing_survey", "wellbeing_submissions", tuple((n, T.IntegerType()) for n in WELLBEING_ITEMS))
SCREEN = Form("mood_screen", "screen_submissions", tuple((n, T.IntegerType()) for n in SCREEN_ITEMS))
DEMOGRAPHICS = Form("demographics", "demographic_submissions", tuple(DEMOGRAPHIC_FIELDS), demographic=True)

FORMS: tuple[Form, ...] = (WELLBEING, SCREEN, DEMOGRAPHICS)
FORMS_BY_ID = {f.form_id: f for f in FORMS}
QUESTIONNAIRE_FORMS = (WELLBEING, SCREEN)

FORM_DEFINITIONS = T.StructType(
    [
        T.StructField("form_id", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("xml", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("state", T.StringType()),
    ]
)
SCHOOLS = T.StructType(
    [
        T.StructField("school_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
ACCOUNTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("is_admin", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
MEMBERSHIPS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("school_id", T.LongType()),
        T.StructField("granted_at", T.TimestampType()),
    ]
)
NEIGHBORS = T.StructType(
    [
        T.StructField("school_id", T.LongType()),
        T.StructField("neighbor_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)
TIMELINE_EVENT = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("ts", T.DoubleType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("school_id", T.LongType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("detail", T.StringType()),
    ]
)
REQUEST_LOG = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("raw_path", T.StringType()),
        T.StructField("route_name", T.StringType()),
        T.StructField("forwarded_for", T.StringType()),
        T.StructField("peer", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("duration_s", T.DoubleType()),
        T.StructField("response_bytes", T.LongType()),
        T.StructField("timeline", T.ArrayType(TIMELINE_EVENT)),
        T.StructField(
            "error",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("message", T.StringType()),
                    T.StructField("trace", T.StringType()),
                ]
            ),
        ),
    ]
)
# Wide export: every cell is text.
WIDE_TEXT_COLUMNS = (
    ["uid", "wave", "school", "yearGroup", "class", "sex", "ethnicity", "d_age", "d_city", "d_country"]
    + _items("bw_wbeing", 7)
    + _items("bw_selfest", 5)
    + _items("bw_emoreg", 3)
    + _items("bw_stress", 2)
    + _items("phq9", 9)
)
WIDE_RESPONSES = T.StructType(
    [T.StructField("line_no", T.LongType())] + [T.StructField(c, T.StringType()) for c in WIDE_TEXT_COLUMNS]
)
BACKDATES = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in (
            "instance_id",
            "uid",
            "school",
            "form_id",
            "form_version",
            "source_wave",
            "target_wave",
            "target_period_id",
            "target_created_at",
            "boundary_case",
            "csv_file",
        )
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    **{f.table: f.schema for f in FORMS},
    "form_definitions": FORM_DEFINITIONS,
    "schools": SCHOOLS,
    "accounts": ACCOUNTS,
    "memberships": MEMBERSHIPS,
    "neighbors": NEIGHBORS,
    "request_log": REQUEST_LOG,
    "wide_responses": WIDE_RESPONSES,
    "backdates": BACKDATES,
}


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one landed table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(base_dir, table))


def write_tables(spark: SparkSession, out_dir: str, tables: dict[str, DataFrame]) -> str:
    """Write tables to a new folder under ``out_dir``, laid out like the landed ones, and make it the current one.

    That takes a last small write, so readers of ``current_tables`` see all of them or none.
    """
    folder = f"{out_dir.rstrip('/')}/{uuid.uuid4().hex}"
    for name, rows in tables.items():
        rows.write.parquet(table_path(folder, name))
    done = spark.createDataFrame([(folder,)], "folder string").withColumn("at", F.current_timestamp())
    done.coalesce(1).write.mode("append").parquet(f"{out_dir.rstrip('/')}/finished")
    return folder


def current_tables(spark: SparkSession, out_dir: str) -> str:
    """The folder that ``write_tables`` finished last under ``out_dir``."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/finished").agg(F.max_by("folder", "at")).first()[0]


def read_form(spark: SparkSession, base_dir: str, form: Form) -> DataFrame:
    return read_table(spark, base_dir, form.table)
