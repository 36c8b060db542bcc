"""Relational work on the service's record tables: latest reports, report assembly,
catalogs, dashboards, histories and activity.

"Latest report" per (dataset, kind) is the greatest ``created_at``, ties broken by the
greatest ``report_id``; it is computed with ``max_by`` in a hash aggregate, which
combines map-side, so a dataset with many reports costs no sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profcast.functions.text import fixed_decimals

KINDS = ["validation", "eda", "preprocessing", "forecast", "comparison", "report"]


def latest_reports(run_reports: DataFrame) -> DataFrame:
    """Latest report per (dataset_id, kind as stored) with the number of reports."""
    order = F.struct("created_at", "report_id")
    latest = F.max_by(F.struct("report_id", "status", "mode", "created_at", "payload"), order)
    g = run_reports.groupBy("dataset_id", "kind").agg(latest.alias("_l"), F.count("*").alias("reports"))
    return g.select(
        "dataset_id", "kind", F.col("_l.report_id").alias("report_id"), F.col("_l.status").alias("status"),
        F.col("_l.mode").alias("mode"), F.col("_l.created_at").alias("created_at"),
        F.col("_l.payload").alias("payload"), "reports",
    )


def latest_per_dataset(run_reports: DataFrame) -> DataFrame:
    return latest_reports(run_reports).drop("payload")


def latest_wide(run_reports: DataFrame) -> DataFrame:
    """One row per dataset with the latest report of each known kind as a struct."""
    l = latest_reports(run_reports).where(F.col("kind").isin(*KINDS))
    item = F.struct("report_id", "status", "mode", "created_at", "payload")
    return l.groupBy("dataset_id").agg(
        *[F.max(F.when(F.col("kind") == k, item)).alias(k) for k in KINDS]
    )


# Variant type names of JSON integers and numbers.
_INT_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUM_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _field_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def json_int(v: Column, path: str) -> Column:
    """Integer field of a parsed JSON document, NULL when absent or not an integer."""
    return F.when(_field_type(v, path).rlike(_INT_TYPES), F.try_variant_get(v, path, "bigint"))


def json_number(v: Column, path: str) -> Column:
    """Numeric field as double, NULL when absent or not a number."""
    return F.when(_field_type(v, path).rlike(_NUM_TYPES), F.try_variant_get(v, path, "double"))


def json_text(v: Column, path: str) -> Column:
    """Text field, NULL when absent or not a string (an empty string stays empty)."""
    return F.when(_field_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_text_list(v: Column, path: str) -> Column:
    """List-of-text field: the list, an empty list when absent, NULL for another type."""
    t = _field_type(v, path)
    return (
        F.when(t.isNull() | (t == "VOID"), F.array().cast("array<string>"))
        .when(t == "ARRAY<VOID>", F.array().cast("array<string>"))
        .when(t == "ARRAY<STRING>", F.try_variant_get(v, path, "array<string>"))
    )


def json_count_total(v: Column, path: str) -> Column:
    """Sum of the integer ``count`` fields of a list of objects; 0 for an empty list,
    NULL when the field is absent or not a list."""
    t = _field_type(v, path)
    items = F.try_variant_get(v, path, "array<variant>")
    counts = F.transform(
        items, lambda e: F.when(_field_type(e, "$.count").rlike(_INT_TYPES), F.try_variant_get(e, "$.count", "bigint"))
    )
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x, F.lit(0).cast("long")))
    return F.when(t.startswith("ARRAY"), total)


def parsed(payload: Column) -> Column:
    """The payload as a variant, NULL when it is not valid JSON."""
    return F.try_parse_json(payload)


def report_payload_parse(run_reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed report rows and the quarantine of unreadable payloads."""
    v = parsed(F.col("payload"))
    r = run_reports.withColumn("_v", v)
    good = r.where(F.col("_v").isNotNull()).select(
        "report_id", "dataset_id",
        F.lower(F.trim("kind")).alias("kind"), F.lower(F.trim("status")).alias("status"),
        F.lower(F.trim("mode")).alias("mode"), "created_at",
        json_int(F.col("_v"), "$.total_rows").alias("total_rows"),
        json_int(F.col("_v"), "$.total_columns").try_cast("int").alias("total_columns"),
        json_int(F.col("_v"), "$.duplicate_rows").alias("duplicate_rows"),
        json_count_total(F.col("_v"), "$.missing_values").alias("missing_total"),
        json_text_list(F.col("_v"), "$.empty_columns").alias("empty_columns"),
        json_text(F.col("_v"), "$.model_name").alias("model_name"),
        json_text(F.col("_v"), "$.best_model").alias("best_model"),
        json_text(F.col("_v"), "$.target_column").alias("target_column"),
        json_text(F.col("_v"), "$.date_column").alias("date_column"),
        json_int(F.col("_v"), "$.forecast_horizon").try_cast("int").alias("forecast_horizon"),
        json_number(F.col("_v"), "$.rmse").alias("rmse"),
    )
    bad = r.where(F.col("_v").isNull()).select(
        "report_id", "dataset_id", "kind", "created_at", "payload", F.lit("payload is not valid JSON").alias("reason")
    )
    return good, bad


def report_quality(val: Column) -> Column:
    """Quality of a dataset's latest validation: 0 unless completed; else 100, −10 for
    duplicate rows, −min(20, floor(missing/10)), −15 for empty columns, at least 0."""
    v = parsed(val["payload"])
    dup = F.coalesce(json_int(v, "$.duplicate_rows"), F.lit(0))
    miss = F.coalesce(json_count_total(v, "$.missing_values"), F.lit(0))
    empty = F.coalesce(F.size(json_text_list(v, "$.empty_columns")), F.lit(0))
    score = (
        F.lit(100)
        - F.when(dup > 0, 10).otherwise(0)
        - F.least(F.lit(20), F.floor(miss / 10))
        - F.when(empty > 0, 15).otherwise(0)
    )
    return F.when(F.lower(val["status"]) == "completed", F.greatest(score, F.lit(0))).otherwise(0).cast("int")


def full_report(datasets: DataFrame, run_reports: DataFrame) -> DataFrame:
    """One report row per dataset from its latest step reports."""
    w = latest_wide(run_reports)
    j = datasets.select("dataset_id", "user_id", "file_name").join(w, "dataset_id", "left")
    status = F.coalesce(F.lower(F.col("validation.status")), F.lit("pending"))
    return j.select(
        "dataset_id", "user_id", "file_name", status.alias("validation_status"),
        F.col("eda.created_at").alias("eda_at"), F.col("preprocessing.created_at").alias("preprocessing_at"),
        F.col("forecast.created_at").alias("forecast_at"), F.col("comparison.created_at").alias("comparison_at"),
        json_text(parsed(F.col("comparison.payload")), "$.best_model").alias("best_model"),
        F.when(status == "completed", report_quality(F.col("validation"))).otherwise(0).cast("int").alias("quality"),
    )


def catalog_status(datasets: DataFrame, run_reports: DataFrame) -> DataFrame:
    """Status of each dataset's latest validation, ``pending`` when never validated."""
    l = latest_reports(run_reports.where(F.col("kind") == "validation"))
    j = datasets.select("dataset_id", "user_id").join(l.select("dataset_id", "status", "created_at"), "dataset_id", "left")
    return j.select(
        "dataset_id", "user_id", F.coalesce("status", F.lit("pending")).alias("status"),
        F.col("created_at").alias("validated_at"),
    )


def step_exists(datasets: DataFrame, run_reports: DataFrame) -> DataFrame:
    """Which of the workflow steps 2..6 each dataset has completed."""
    w = latest_wide(run_reports)
    j = datasets.select("dataset_id").join(w, "dataset_id", "left")
    steps = F.array(
        F.struct(F.lit(2).alias("step"), F.coalesce(F.col("validation.status") == "completed", F.lit(False)).alias("done")),
        F.struct(F.lit(3).alias("step"), F.col("eda").isNotNull().alias("done")),
        F.struct(F.lit(4).alias("step"), F.col("preprocessing").isNotNull().alias("done")),
        F.struct(F.lit(5).alias("step"), F.col("forecast").isNotNull().alias("done")),
        F.struct(F.lit(6).alias("step"), F.lit(True).alias("done")),
    )
    return j.select("dataset_id", F.inline(steps))


def steps_summary(datasets: DataFrame, run_reports: DataFrame) -> DataFrame:
    """Six workflow steps per dataset with a short detail each."""
    w = latest_wide(run_reports)
    j = datasets.select("dataset_id", "file_name").join(w, "dataset_id", "left")

    def na(c: Column) -> Column:
        return F.coalesce(c, F.lit("N/A"))

    def step(n: int, name: str, detail: Column) -> Column:
        return F.struct(F.lit(n).alias("number"), F.lit(name).alias("name"), detail.alias("detail"))

    steps = F.array(
        step(1, "Upload", F.concat(F.lit("Dataset: "), na(F.col("file_name")))),
        step(2, "Validation", F.concat(F.lit("Status: "), na(F.col("validation.status")))),
        step(3, "EDA", F.concat(F.lit("Mode: "), na(F.col("eda.mode")))),
        step(4, "Preprocessing", F.concat(F.lit("Mode: "), na(F.col("preprocessing.mode")))),
        step(5, "Forecasting", F.concat(F.lit("Model: "), na(json_text(parsed(F.col("forecast.payload")), "$.model_name")))),
        step(6, "Reports", F.lit("Report generated")),
    )
    return j.select("dataset_id", F.inline(steps)).select(
        "dataset_id", F.col("number").cast("int").alias("number"), "name", "detail"
    )


def top_per_group(df: DataFrame, group: str, order: list[Column], k: int, name: str = "pos") -> DataFrame:
    """First ``k`` rows per group by ``order``; Spark applies the limit map-side too."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)


def history_recent(history: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest analysis history entries of every user."""
    t = top_per_group(history, "user_id", [F.col("created_at").desc(), F.col("history_id").desc()], k)
    return t.select("user_id", "pos", "history_id", "dataset_id", "dataset_name", "best_model", "created_at")


def dashboard_counts(accounts: DataFrame, datasets: DataFrame, run_reports: DataFrame, history: DataFrame) -> DataFrame:
    """Datasets, completed validations, EDA and forecast reports and analyses per user."""
    owned = datasets.groupBy("user_id").agg(F.count("*").alias("datasets"))
    rep = run_reports.join(datasets.select("dataset_id", "user_id"), "dataset_id").groupBy("user_id").agg(
        F.count_if((F.col("kind") == "validation") & (F.col("status") == "completed")).alias("validated"),
        F.count_if(F.col("kind") == "eda").alias("eda_reports"),
        F.count_if(F.col("kind") == "forecast").alias("forecast_reports"),
    )
    an = history.groupBy("user_id").agg(F.count("*").alias("analyses"))
    j = accounts.select("user_id").join(owned, "user_id", "left").join(rep, "user_id", "left").join(an, "user_id", "left")
    cols = ["datasets", "validated", "eda_reports", "forecast_reports", "analyses"]
    return j.select("user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def best_model_leaderboard(history: DataFrame) -> DataFrame:
    """How often each model was best in a user's history, ranked per user."""
    g = history.where(F.col("best_model").isNotNull()).groupBy("user_id", "best_model").agg(F.count("*").alias("wins"))
    w = Window.partitionBy("user_id").orderBy(F.col("wins").desc(), F.col("best_model"))
    return g.select("user_id", "best_model", "wins", F.row_number().over(w).cast("int").alias("pos"))


def unique_activity(activity: DataFrame) -> DataFrame:
    """One row per ``log_id`` (repeated rows are copies)."""
    return activity.dropDuplicates(["log_id"])


def recent_activity(activity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` latest activity entries of every user."""
    t = top_per_group(unique_activity(activity), "user_id", [F.col("logged_at").desc(), F.col("log_id").desc()], k)
    return t.select("user_id", "pos", "log_id", "dataset_id", "action", "entity_type", "details", "logged_at")


def catalog_page(datasets: DataFrame, page: int = 1, per_page: int = 20) -> DataFrame:
    """One catalog page per user: datasets newest first with the user's total."""
    if page < 1 or per_page < 1:
        raise ValueError("page and per_page must be positive")
    t = top_per_group(datasets, "user_id", [F.col("upload_date").desc(), F.col("dataset_id").desc()], page * per_page)
    t = t.where(F.col("pos") > (page - 1) * per_page)
    totals = datasets.groupBy("user_id").agg(F.count("*").alias("total"))
    return t.join(totals, "user_id").select("user_id", "pos", "dataset_id", "file_name", "file_size", "upload_date", "total")


def finished_workflows(activity: DataFrame) -> DataFrame:
    """(dataset_id, user_id) pairs with a ``workflow_completed`` action and its latest time."""
    done = activity.where((F.col("action") == "workflow_completed") & F.col("dataset_id").isNotNull())
    return done.groupBy("dataset_id", "user_id").agg(F.max("logged_at").alias("completed_at"))


def history_append(history: DataFrame, activity: DataFrame, datasets: DataFrame) -> DataFrame:
    """Finished workflows without a history entry for the same (dataset, user)."""
    new = finished_workflows(activity).join(history.select("dataset_id", "user_id"), ["dataset_id", "user_id"], "left_anti")
    names = datasets.select("dataset_id", F.col("file_name").alias("dataset_name"))
    return new.join(names, "dataset_id", "left").select("dataset_id", "user_id", "dataset_name", "completed_at")


def workflow_minutes(activity: DataFrame) -> DataFrame:
    """Minutes from first upload to last report view per (user, dataset)."""
    a = unique_activity(activity).where(F.col("dataset_id").isNotNull())
    g = a.groupBy("user_id", "dataset_id").agg(
        F.min(F.when(F.col("action") == "uploaded_dataset", F.col("logged_at"))).alias("first_upload"),
        F.max(F.when(F.col("action") == "viewed_report", F.col("logged_at"))).alias("last_view"),
    )
    return g.withColumn("minutes", minutes_between(F.col("first_upload"), F.col("last_view")))


def minutes_between(start: Column, end: Column) -> Column:
    """(end − start) in minutes, rounded to 1 decimal; NULL if either is NULL."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.round(micros / 60_000_000.0, 1)


def report_insights(datasets: DataFrame, run_reports: DataFrame) -> DataFrame:
    """Plain-language lines per dataset from its latest validation, preprocessing and
    forecast reports: missing values, duplicates, completion, preprocessing choices, best
    model with its RMSE and the forecast horizon."""
    w = latest_wide(run_reports)
    j = datasets.select("dataset_id").join(w, "dataset_id", "left")
    v = parsed(F.col("validation.payload"))
    p = parsed(F.col("preprocessing.payload"))
    f = parsed(F.col("forecast.payload"))
    miss = json_count_total(v, "$.missing_values")
    dup = json_int(v, "$.duplicate_rows")
    fill = json_text(p, "$.steps_applied.missing")
    outl = json_text(p, "$.steps_applied.outliers")
    scal = json_text(p, "$.steps_applied.scaling")
    model = json_text(f, "$.model_name")
    rmse = json_number(f, "$.rmse")
    horizon = json_int(f, "$.forecast_horizon")
    lines = F.filter(
        F.array(
            F.when(miss == 0, F.lit("No missing values were found.")),
            F.when((miss > 0) & (miss < 100), F.format_string("%d missing values were found; a light clean-up suffices.", miss)),
            F.when(miss >= 100, F.format_string("%d missing values were found; the data needs cleaning.", miss)),
            F.when(dup == 0, F.lit("No duplicate rows were found.")),
            F.when(dup > 0, F.format_string("%d duplicate rows were found.", dup)),
            F.when(F.lower(F.col("validation.status")) == "completed", F.lit("Validation completed successfully.")),
            F.when(fill.isNotNull() & (fill != "none"), F.format_string("Missing values were handled with the %s method.", fill)),
            F.when(outl.isNotNull() & (outl != "none"), F.format_string("Outliers were treated with the %s method.", outl)),
            F.when(scal.isNotNull() & (scal != "none"), F.format_string("Features were scaled with %s scaling.", scal)),
            F.when(model.isNotNull(), F.format_string("The best model is %s.", model)),
            F.when(rmse.isNotNull(), F.concat(F.lit("Its test RMSE is "), fixed_decimals(rmse, 4), F.lit("."))),
            F.when(horizon.isNotNull(), F.format_string("The forecast covers %d periods.", horizon)),
        ),
        lambda x: x.isNotNull(),
    )
    return j.select("dataset_id", F.posexplode(lines).alias("_i", "insight")).select(
        "dataset_id", (F.col("_i") + 1).cast("int").alias("seq"), "insight"
    )


def latest_source(datasets: DataFrame, run_reports: DataFrame, processed_root: str) -> DataFrame:
    """The table each dataset's next step should read: its processed output when its
    latest preprocessing report is completed, else the raw upload.

    Processed outputs live under ``<processed_root>/dataset_id=<id>`` (see
    :func:`profcast.sources.store.write_processed`).
    """
    prep = latest_reports(run_reports.where(F.col("kind") == "preprocessing")).select(
        "dataset_id", (F.lower(F.col("status")) == "completed").alias("_done"), F.col("created_at").alias("processed_at")
    )
    j = datasets.select("dataset_id", "user_id", "file_path").join(prep, "dataset_id", "left")
    processed = F.concat(F.lit(processed_root.rstrip("/") + "/dataset_id="), F.col("dataset_id").cast("string"))
    done = F.coalesce(F.col("_done"), F.lit(False))
    return j.select(
        "dataset_id", "user_id",
        F.when(done, F.lit("processed")).otherwise(F.lit("raw")).alias("source"),
        F.when(done, processed).otherwise(F.col("file_path")).alias("path"),
        F.when(done, F.col("processed_at")).alias("processed_at"),
    )


def lookup_owned(datasets: DataFrame, run_reports: DataFrame, user_id: int) -> DataFrame:
    """Every dataset with reports: name, path, upload date and number of reports if ``user_id``
    owns it.  One that is missing and one of somebody else give the same error."""
    own = datasets.where(F.col("user_id") == user_id).select("dataset_id", "file_name", "file_path", "upload_date", F.lit(True).alias("_own"))
    found = F.col("_own").isNotNull()
    return run_reports.groupBy("dataset_id").agg(F.count("*").alias("_n")).join(own, "dataset_id", "left").select(
        "dataset_id", found.alias("found"), "file_name", "file_path", "upload_date", F.when(found, F.col("_n")).alias("reports"),
        F.when(~found, "Dataset not found").alias("error"))
