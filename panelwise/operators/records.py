"""Form records, the latest-non-null collapse and the long (one row per field) layout.

The collapse is written as one aggregation per form: for every field the
aggregate is ``min`` over a struct that sorts the latest record first
(created time present, newest, then smallest submission id) and carries the
value and the record's metadata. ``min`` skips nulls, so wrapping the struct
in ``when(field is not null)`` picks the newest record *with that field
answered*. These structs are many times larger than the record they come from,
and most groups have one record, so records are moved to the task of their
group first and collapsed there (see ``collapse_groups``).

Where one row per answer is wanted, ``newest_answers`` gives it without any
aggregate: most of the jobs need no wide row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.functions.timestamps import academic_period, parse_instant
from panelwise.sources.tables import ENVELOPE_COLUMNS, FORMS, Form, read_form

KEYS = ("uid", "school", "period_id")
META = ("version", "submission_id", "created_at")
#: Fields whose bits share one long.
WORD = 62


def flatten_structs(df: DataFrame, separator: str = "/") -> DataFrame:
    """All nested fields as columns named by their path, such as ``mood/sleep/hours``; arrays and maps stay as they are."""

    def leaves(kind: T.StructType, path: tuple[str, ...]) -> list[tuple[str, ...]]:
        found = []
        for field in kind.fields:
            here = (*path, field.name)
            found += leaves(field.dataType, here) if isinstance(field.dataType, T.StructType) else [here]
        return found

    quoted = {path: ".".join(f"`{name}`" for name in path) for path in leaves(df.schema, ())}
    return df.select(*[F.col(where).alias(separator.join(path)) for path, where in quoted.items()])


def ungroup_records(df: DataFrame, form: Form) -> DataFrame:
    """A form's records as declared, wherever its questions stand: at the top or in groups of any names and depth.

    A question that the records lack is null; one that stands in several groups takes the first answer.
    """
    flat = flatten_structs(df.drop(*ENVELOPE_COLUMNS))
    paths: dict[str, list[str]] = {}
    for path in flat.columns:
        paths.setdefault(path.split("/")[-1], []).append(".".join(f"`{name}`" for name in path.split("/")))
    declared = [field for field in form.schema.fields if field.name not in ENVELOPE_COLUMNS]
    answers = [F.coalesce(*map(F.col, paths.get(f.name, [])), F.lit(None)).cast(f.dataType).alias(f.name) for f in declared]
    return df.select(*ENVELOPE_COLUMNS, *answers)


def project_records(df: DataFrame, form: Form, tz: str = "Europe/London") -> DataFrame:
    """Flatten a form table's envelope and add parsed times and the academic period.

    Columns: form_id, submission_id, version, created_raw, created_at, updated_raw,
    updated_at, uid, school, the form's fields and period_id. Works on batch and
    streaming frames alike.
    """
    return df.select(
        F.lit(form.form_id).alias("form_id"),
        "submission_id",
        F.col("system.form_version").alias("version"),
        F.col("system.submission_date").alias("created_raw"),
        parse_instant(F.col("system.submission_date")).alias("created_at"),
        F.col("system.updated_at").alias("updated_raw"),
        parse_instant(F.col("system.updated_at")).alias("updated_at"),
        "uid",
        "school",
        *form.field_names,
    ).withColumn("period_id", academic_period("created_at", tz))


def form_records(spark: SparkSession, base_dir: str, form: Form, tz: str = "Europe/London") -> DataFrame:
    """One form's landed records (exact repeats kept; ``distinct_records`` drops them)."""
    return project_records(read_form(spark, base_dir, form), form, tz)


def all_form_records(spark: SparkSession, base_dir: str, forms: tuple[Form, ...] = FORMS) -> dict[str, DataFrame]:
    return {f.form_id: form_records(spark, base_dir, f) for f in forms}


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per submission: rows sharing a submission id are exact copies."""
    return df.dropDuplicates(["submission_id"])


def with_known_keys(df: DataFrame, school: str | None = None) -> DataFrame:
    """Rows whose uid, school and period are all known, optionally of one school."""
    cond = F.col("uid").isNotNull() & F.col("school").isNotNull() & F.col("period_id").isNotNull()
    if school is not None:
        cond = cond & (F.col("school") == F.lit(school))
    return df.filter(cond)


def with_known_pupils(df: DataFrame, school: str | None = None) -> DataFrame:
    """Rows whose uid and school are known, optionally of one school."""
    return df.filter(F.col("uid").isNotNull() & (F.col("school").isNotNull() if school is None else F.col("school") == F.lit(school)))


def latest_first(created: Column | str = "created_at", sid: Column | str = "submission_id") -> list[Column]:
    """Sort-key columns under which the latest record is the minimum."""
    created = F.col(created) if isinstance(created, str) else created
    sid = F.col(sid) if isinstance(sid, str) else sid
    return [
        created.isNull().alias("o_missing"),
        (-F.unix_micros(created)).alias("o_newest"),
        sid.alias("o_sid"),
    ]


def latest_of(value: Column, name: str, carry: tuple[str, ...] = META, when: Column | None = None) -> Column:
    """Aggregate: the value (and carried columns) of the latest row where ``when`` holds."""
    payload = F.struct(*latest_first(), value.alias("value"), *[F.col(c).alias(c) for c in carry])
    cond = value.isNotNull() if when is None else when
    return F.min(F.when(cond, payload)).alias(name)


def collapse_groups(
    df: DataFrame, keys: tuple[str, ...] | list[str], latest: list[Column], unnamed: bool = True, together: tuple[str, ...] = ()
) -> DataFrame:
    """The aggregates ``latest`` of every group of records; one of the keys is the pupil's ``uid``.

    Whole records are shuffled, not the far larger aggregates of all their fields. Records without a uid
    may form large groups, so each task reduces its own before they are shuffled; ``unnamed`` is false
    where there are none. ``together`` names some of the keys: a task gets all groups that agree in these, so
    that a later step which compares them needs no shuffle of the aggregates.
    """
    named = df.filter(F.col("uid").isNotNull()) if unnamed else df
    moved = named.repartition(*(together or keys))
    groups = moved.groupBy(*keys).agg(*latest)
    return groups.unionByName(df.filter(F.col("uid").isNull()).groupBy(*keys).agg(*latest)) if unnamed else groups


def latest_per_field(
    df: DataFrame,
    keys: tuple[str, ...] | list[str],
    fields: list[str],
    carry: tuple[str, ...] = META,
    cast: dict[str, str] | None = None,
    unnamed: bool = True,
    together: tuple[str, ...] = (),
) -> DataFrame:
    """Per key group, for each field, the latest record where the field is non-null.

    Returns the keys plus one struct column per field (``value`` and the carried
    columns), null when no record of the group answered the field. Null keys
    form their own group. ``unnamed`` and ``together`` are those of ``collapse_groups``.
    """
    cast = cast or {}
    aggs = [latest_of(F.col(f).cast(cast[f]) if f in cast else F.col(f), f, carry) for f in fields]
    return collapse_groups(df, keys, aggs, unnamed, together)


def _open_records(
    df: DataFrame,
    keys: tuple[str, ...] | list[str],
    numbers: list[str],
    texts: list[str] | tuple[str, ...],
    carry: tuple[str, ...],
    unnamed: bool,
    shared: tuple[str, ...] | list[str],
    where: Column | None = None,
) -> tuple[DataFrame, list[str], list[str]]:
    """Each record that has an answer which no newer one of its group has; others drop out.

    Its answers are in the arrays ``_numbers`` and ``_texts``. The columns of the second list hold a bit per
    field, set where the record's answer is the newest. The first list names all further columns.

    Records are sorted within their group, newest first. A bit per field says what a record answers; the bits of
    the records before it say what is answered already, so each record gives the rest. Answers travel in two
    arrays, because the JVM does not compile the long methods that Spark generates for many columns.
    """
    fields = [*numbers, *texts]
    words = {f"_open{at}": at for at in range(0, len(fields), WORD)}
    values = [F.get(name, F.lit(i)) for name, names in (("_numbers", numbers), ("_texts", texts)) for i in range(len(names))]
    none = F.lit(0).cast("bigint")
    bits = {
        w: sum((value.isNotNull().cast("bigint") * F.lit(1 << i).cast("bigint") for i, value in enumerate(values[at : at + WORD])), none)
        for w, at in words.items()
    }
    if not unnamed:
        # A filter on the keys would be moved to where the period is computed, and compute it several times more.
        known = reduce(Column.__and__, [F.col(key).isNotNull() for key in keys])
        bits = {w: F.when(known, word).otherwise(none) for w, word in bits.items()}
    arrays = [F.array(*[F.col(f).cast(kind) for f in names]).cast(f"array<{kind}>").alias(name) for name, kind, names in (("_numbers", "double", numbers), ("_texts", "string", texts))]
    plain = list(dict.fromkeys([*keys, "created_at", "submission_id", *carry, *shared]))

    def reduced(rows: DataFrame, groups: list[str]) -> DataFrame:
        """Each record with the bits of the fields that no newer one of its group answers; others drop out."""
        group = Window.partitionBy(*groups).orderBy(F.col("created_at").desc_nulls_last(), "submission_id")
        newer, whole = group.rowsBetween(Window.unboundedPreceding, -1), group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        left = {w: F.col(w).bitwiseAND(F.bitwise_not(F.coalesce(F.bit_or(w).over(newer), none))) for w in words}
        rows = rows.withColumns(left | {name: F.first(name, ignorenulls=True).over(whole) for name in shared})
        return rows.filter(reduce(Column.__or__, [F.col(w) != 0 for w in words]))

    packed = df.select(*plain, *arrays)
    chosen = (lambda rows: rows) if where is None else (lambda rows: rows.filter(where))
    named = chosen(packed.filter(F.col("uid").isNotNull()))
    rows = reduced(named.repartition(*keys).withColumns(bits), list(keys))
    if unnamed:
        parts = chosen(packed.filter(F.col("uid").isNull())).withColumn("_part", F.pmod(F.hash("submission_id"), F.lit(256)))
        parts = parts.repartition(*keys, "_part").withColumns(bits)
        rows = rows.unionByName(reduced(reduced(parts, [*keys, "_part"]).drop("_part"), list(keys)))
    return rows, plain, list(words)


def newest_records(
    df: DataFrame,
    keys: tuple[str, ...] | list[str],
    numbers: list[str],
    texts: list[str] | tuple[str, ...] = (),
    carry: tuple[str, ...] = META,
    unnamed: bool = True,
    shared: tuple[str, ...] | list[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """The answers of ``newest_answers`` with a row per record and a column per field.

    A field is null where a newer record of the group answers it, so a group has each answer once. Records
    without any answer left drop out. ``where`` limits the records, by their keys only.
    """
    rows, plain, words = _open_records(df, keys, numbers, texts, carry, unnamed, shared, where)
    places = [*(("_numbers", i) for i in range(len(numbers))), *(("_texts", i) for i in range(len(texts)))]
    kept = [
        F.when(F.col(words[at // WORD]).bitwiseAND(F.lit(1 << at % WORD).cast("bigint")) != 0, F.get(array, F.lit(i))).alias(name)
        for at, (name, (array, i)) in enumerate(zip([*numbers, *texts], places, strict=True))
    ]
    return rows.select(*plain, *kept)


def newest_answers(
    df: DataFrame,
    keys: tuple[str, ...] | list[str],
    numbers: list[str],
    texts: list[str] | tuple[str, ...] = (),
    carry: tuple[str, ...] = META,
    unnamed: bool = True,
    shared: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """Per group of records and answered field one row: the answer of the newest record that has one.

    Columns: ``keys``, field, num_value (double), text_value, ``carry`` of that record, and ``shared``: columns
    whose newest non-null value in the group goes to all its rows. Null keys form their own group.

    Records without a uid may form large groups, so parts of these are reduced first. Where ``unnamed`` is
    false, groups with a null key are left out.
    """
    rows, plain, words = _open_records(df, keys, numbers, texts, carry, unnamed, shared)
    places = [F.struct(F.lit(f).alias("field"), F.lit(i).alias("at"), F.lit(i // WORD).alias("word"), F.lit(1 << i % WORD).cast("bigint").alias("bit")) for i, f in enumerate([*numbers, *texts])]
    each = rows.withColumn("_open", F.array(*words)).select(*plain, "_numbers", "_texts", "_open", F.explode(F.array(*places)).alias("p"))
    answers = each.filter(F.get("_open", F.col("p.word")).bitwiseAND(F.col("p.bit")) != 0)
    found = [F.get("_numbers", F.col("p.at")).alias("num_value"), F.get("_texts", F.col("p.at") - len(numbers)).alias("text_value")]
    return answers.select(*keys, "p.field", *found, *carry, *shared)


def answers_of_records(records: DataFrame, numbers: list[str], texts: list[str], others: tuple[str, ...]) -> DataFrame:
    """One row per answer of ``newest_records``: the columns ``others``, field, num_value and text_value."""
    arrays = [F.array(*names).cast(f"array<{kind}>").alias(name) for name, kind, names in (("_numbers", "double", numbers), ("_texts", "string", texts))]
    places = F.array(*[F.struct(F.lit(f).alias("field"), F.lit(i).alias("at")) for i, f in enumerate([*numbers, *texts])])
    each = records.select(*others, *arrays).select("*", F.explode(places).alias("p"))
    found = [F.get("_numbers", F.col("p.at")).alias("num_value"), F.get("_texts", F.col("p.at") - len(numbers)).alias("text_value")]
    return each.select(*others, "p.field", *found).filter("num_value is not null or text_value is not null")


def stack_fields(
    wide: DataFrame,
    keys: tuple[str, ...] | list[str],
    fields: list[str],
    value_types: dict[str, str],
    extra: dict[str, Column] | None = None,
    carry: tuple[str, ...] = META,
) -> DataFrame:
    """Unpivot the per-field structs of ``latest_per_field`` into one row per answered field.

    ``value_types`` maps each field to 'num' or 'text'; numeric values land in
    ``num_value`` (double) and text in ``text_value``.
    """
    entries = []
    for f in fields:
        s = F.col(f)
        num = s["value"].cast("double") if value_types[f] == "num" else F.lit(None).cast("double")
        text = s["value"].cast("string") if value_types[f] == "text" else F.lit(None).cast("string")
        entries.append(
            F.when(
                s.isNotNull(),
                F.struct(
                    F.lit(f).alias("field"),
                    num.alias("num_value"),
                    text.alias("text_value"),
                    *[s[c].alias(c) for c in carry],
                ),
            )
        )
    extra = extra or {}
    return explode_entries(wide.select(*keys, *[v.alias(k) for k, v in extra.items()], F.array(*entries).alias("e")), *keys, *extra)


def explode_entries(rows: DataFrame, *names: str) -> DataFrame:
    """The columns ``names`` with the fields of each non-null struct of the array ``e``.

    The array is a column of its own and the explode keeps empty ones, so that Spark compiles how it is
    made; inside an explode that would be interpreted for every row.
    """
    return rows.select(*names, F.explode_outer("e").alias("e")).filter(F.col("e").isNotNull()).select(*names, "e.*")


def form_value_types(form: Form) -> dict[str, str]:
    return {**{n: "num" for n in form.numeric_fields}, **{n: "text" for n in form.text_fields}}


def latest_long(records: DataFrame, form: Form, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """One form's records collapsed to (keys, form_id, field, num_value, text_value, version, submission_id, created_at)."""
    long = newest_answers(records, keys, form.numeric_fields, form.text_fields)
    return long.select(*keys, F.lit(form.form_id).alias("form_id"), "field", "num_value", "text_value", *META)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def variable_values(
    records: dict[str, DataFrame],
    forms: tuple[Form, ...],
    school: str | None = None,
    fields: dict[str, list[str]] | None = None,
    carry: tuple[str, ...] = META,
) -> DataFrame:
    """Query-time values: per variable (form__field) and known key, the latest non-null answer.

    Columns: uid, school, period_id, variable, form_id, field, value (double)
    and ``carry``: by default version, submission_id and created_at of the answer.
    """
    parts = []
    for form in forms:
        names = (fields or {}).get(form.form_id, form.numeric_fields)
        if not names:
            continue
        df = with_known_pupils(records[form.form_id], school)
        long = newest_answers(df, KEYS, names, carry=carry, unnamed=False)
        parts.append(
            long.withColumn("form_id", F.lit(form.form_id)).select(
                *KEYS,
                F.concat_ws("__", "form_id", "field").alias("variable"),
                "form_id",
                "field",
                F.col("num_value").alias("value"),
                *carry,
            )
        )
    return union_all(parts)


def _stacked(
    records: dict[str, DataFrame], forms: tuple[Form, ...], demographics: Form, dims: list[str], school: str | None
) -> tuple[DataFrame, list[str]]:
    """All forms' records of known pupils with the fields ``dims`` and the variables (form__field), which are also listed."""
    variables = [f"{form.form_id}__{name}" for form in forms for name in form.numeric_fields]
    stacked = []
    for form in (*forms, demographics):
        names = dims if form is demographics else form.numeric_fields
        columns = [F.col(n).alias(n if form is demographics else f"{form.form_id}__{n}") for n in names]
        stacked.append(with_known_pupils(records[form.form_id], school).select(*KEYS, "form_id", *META, *columns))
    return union_all(stacked), variables


def values_by_dimensions(
    records: dict[str, DataFrame],
    forms: tuple[Form, ...],
    demographics: Form,
    dims: list[str],
    school: str | None = None,
    carry: tuple[str, ...] = ("version",),
) -> DataFrame:
    """The rows of ``variable_values`` with each pupil's values of the demographic fields ``dims``.

    All forms are stacked and collapsed together, so a pupil's year is brought together once and the
    dimensions need no join.
    """
    stacked, variables = _stacked(records, forms, demographics, dims, school)
    each = newest_answers(stacked, KEYS, variables, carry=("form_id", *carry), unnamed=False, shared=dims)
    field = F.substring_index("field", "__", -1).alias("field")
    return each.select(*KEYS, F.col("field").alias("variable"), "form_id", field, F.col("num_value").alias("value"), *carry, *dims)


def sums_by_dimensions(
    records: dict[str, DataFrame],
    forms: tuple[Form, ...],
    demographics: Form,
    dims: list[str],
    scope: tuple[str, ...] = (),
    school: str | None = None,
) -> DataFrame:
    """Number ``n`` and sum ``s`` of the rows of ``values_by_dimensions`` per ``scope``, variable, period_id, version and ``dims``.

    Records are summed with a column per variable; only the sums become rows of their own. One row per answer
    would be some thirty times as many to group.
    """
    stacked, variables = _stacked(records, forms, demographics, dims, school)
    each = newest_records(stacked, KEYS, variables, carry=("form_id", "version"), unnamed=False, shared=dims)
    groups = [*scope, "period_id", "form_id", "version", *dims]
    sums = each.groupBy(*groups).agg(*[x for v in variables for x in (F.count(v).alias(f"n_{v}"), F.sum(v).alias(f"s_{v}"))])
    arrays = [F.array(*[f"{kind}_{v}" for v in variables]).alias(kind) for kind in ("n", "s")]
    places = F.array(*[F.struct(F.lit(v).alias("variable"), F.lit(i).alias("at")) for i, v in enumerate(variables)])
    cells = sums.select(*groups, *arrays).select("*", F.explode(places).alias("p"))
    counted = cells.select(*groups, "p.variable", F.get("n", F.col("p.at")).alias("n"), F.get("s", F.col("p.at")).alias("s")).filter("n > 0")
    return counted.withColumn("field", F.substring_index("variable", "__", -1))


def key_dimensions(demographics: DataFrame, dims: list[str], school: str | None = None) -> DataFrame:
    """Per known key, the latest non-null value of each demographic field."""
    df = with_known_keys(demographics, school)
    wide = latest_per_field(df, KEYS, dims, carry=(), unnamed=False)
    return wide.select(*KEYS, *[F.col(d)["value"].alias(d) for d in dims])


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
