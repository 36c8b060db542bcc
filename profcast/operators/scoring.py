"""Scoring, ranking and presentation of fitted forecasting models.

Inputs are the ``model_runs`` table (one fitted model of one job) and the stored
``forecast_points`` (test and future predictions of successful runs).  All work is
keyed by ``run_id`` or ``job_id``; a job holds a handful of runs, so job windows are
small, and per-run point sets are deduplicated with a map-side combined aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profcast.functions.text import fixed_decimals
from profcast.operators.ordering import positions

# Model registry: display spelling in registry order, and the family of each model.
REGISTRY = [
    "ARIMA",
    "SARIMA",
    "ExponentialSmoothing",
    "LinearRegression",
    "RandomForest",
    "XGBoost",
    "LSTM",
]
CATEGORIES = {
    "ARIMA": "Traditional",
    "SARIMA": "Traditional",
    "ExponentialSmoothing": "Traditional",
    "LinearRegression": "Machine Learning",
    "RandomForest": "Machine Learning",
    "XGBoost": "Machine Learning",
    "LSTM": "Deep Learning",
}


def canonical_model(name: Column) -> Column:
    """Registry spelling of a stored model name (trimmed, case ignored); other names
    are kept trimmed."""
    t = F.trim(name)
    out = None
    for m in REGISTRY:
        cond = F.lower(t) == m.lower()
        out = F.when(cond, F.lit(m)) if out is None else out.when(cond, F.lit(m))
    return out.otherwise(t)


def registry_index(model: Column) -> Column:
    """1-based registry position of a canonical name; unknown names sort last."""
    pos = F.array_position(F.array(*[F.lit(m) for m in REGISTRY]), model)
    return F.when(pos > 0, pos).otherwise(F.lit(len(REGISTRY) + 1)).cast("int")


def model_category(model: Column) -> Column:
    """Model family of a canonical name, ``Unknown`` otherwise."""
    out = None
    for m, c in CATEGORIES.items():
        out = F.when(model == m, F.lit(c)) if out is None else out.when(model == m, F.lit(c))
    return out.otherwise(F.lit("Unknown"))


def runs(model_runs: DataFrame) -> DataFrame:
    """Runs with canonical model name, registry index and category."""
    m = canonical_model(F.col("model_name"))
    return model_runs.select(
        "run_id", "job_id", "dataset_id", "series_code", "status", "error_message", "fit_seconds", "horizon",
        "created_at", m.alias("model"),
    ).withColumn("ix", registry_index(F.col("model"))).withColumn("category", model_category(F.col("model")))


def distinct_points(points: DataFrame) -> DataFrame:
    """One stored point per (run_id, split, step); repeated writes are copies."""
    return points.groupBy("run_id", "split", "step").agg(
        F.first("period_at").alias("period_at"),
        F.first("period_index").alias("period_index"),
        F.first("actual").alias("actual"),
        F.first("predicted").alias("predicted"),
    )


def run_metrics(points: DataFrame) -> DataFrame:
    """MAE, RMSE, MAPE and R² of each run over its test points with both values.

    MAPE divides by ``y + 1e-10``; R² is ``1 − SSE/SST`` with SST = 0 giving 1 when SSE
    is 0 and 0 otherwise.  All four are rounded to 4 places and NULL without pairs.
    """
    ok = (
        (F.col("split") == "test")
        & F.col("actual").isNotNull() & ~F.isnan("actual")
        & F.col("predicted").isNotNull() & ~F.isnan("predicted")
    )
    return _metrics(points.where(ok)).drop("pairs")


def _metrics(pairs: DataFrame) -> DataFrame:
    """The measures of :func:`run_metrics` and the number of ``pairs`` per run."""
    p = pairs.select("run_id", F.col("actual").alias("y"), F.col("predicted").alias("p"))
    e = F.col("y") - F.col("p")
    g = p.groupBy("run_id").agg(
        F.count("*").alias("pairs"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e / (F.col("y") + 1e-10))).alias("mape"),
        F.sum(e * e).alias("sse"),
        (F.var_pop("y") * F.count("*")).alias("sst"),
    )
    r2 = F.when(F.col("sst") == 0, F.when(F.col("sse") == 0, 1.0).otherwise(0.0)).otherwise(
        1 - F.col("sse") / F.col("sst")
    )
    return g.select(
        "run_id", "pairs",
        F.round("mae", 4).alias("mae"),
        F.round(F.sqrt("mse"), 4).alias("rmse"),
        F.round(F.col("mape") * 100, 4).alias("mape"),
        F.round(r2, 4).alias("r2"),
    )


def scored_runs(model_runs: DataFrame, points: DataFrame) -> DataFrame:
    """Every run with its metrics (NULL without test pairs)."""
    return runs(model_runs).join(run_metrics(distinct_points(points)), "run_id", "left")


def model_comparison(model_runs: DataFrame, points: DataFrame) -> DataFrame:
    """Ranked successful runs and failed runs with a reason, per job."""
    s = scored_runs(model_runs, points)
    success = F.col("status") == "success"
    ranked = s.where(success & F.col("rmse").isNotNull())
    w = Window.partitionBy("job_id").orderBy(
        F.col("rmse").asc(), F.col("mae").asc_nulls_last(), F.col("r2").desc_nulls_last(), "ix", "run_id"
    )
    ranked = ranked.withColumn("rank", F.row_number().over(w).cast("int")).withColumn(
        "reason", F.lit(None).cast("string")
    )
    failed = s.where(~success).withColumn("rank", F.lit(None).cast("int")).withColumn(
        "reason", F.coalesce(F.col("error_message"), F.lit("Unknown error"))
    )
    cols = ["job_id", "run_id", "model", "category", "status", "mae", "rmse", "mape", "r2", "rank", "reason"]
    return ranked.select(*cols).unionByName(failed.select(*cols))


def best_runs(model_runs: DataFrame, points: DataFrame) -> DataFrame:
    """The best run of each job: lowest RMSE (registry order on ties), else the first
    successful run in registry order; jobs without a success have none."""
    s = scored_runs(model_runs, points).where(F.col("status") == "success")
    key = F.struct(
        F.col("rmse").isNull().alias("no_rmse"), F.col("rmse").alias("rmse"), F.col("ix").alias("ix"),
        F.col("run_id").alias("run_id"),
    )
    best = s.groupBy("job_id").agg(F.min(key).alias("_k"))
    return best.select("job_id", F.col("_k.run_id").alias("run_id")).join(
        s.drop("job_id"), "run_id"
    )


def forecast_output(model_runs: DataFrame, points: DataFrame) -> DataFrame:
    """Best run's future value of each horizon step per job, NULL where none is stored."""
    b = best_runs(model_runs, points).select("job_id", "run_id", "model", "horizon")
    steps = b.select("job_id", "run_id", "model", F.explode(F.sequence(F.lit(1), F.col("horizon"))).alias("step"))
    fut = distinct_points(points).where(F.col("split") == "future").select(
        "run_id", "step", "period_at", "period_index", F.col("predicted").alias("forecast")
    )
    return steps.join(fut, ["run_id", "step"], "left").select(
        "job_id", "run_id", "model", F.col("step").cast("int").alias("step"), "period_at", "period_index", "forecast"
    )


def comparison_export(model_runs: DataFrame, points: DataFrame) -> DataFrame:
    """The ranking as the nine-column display table (formatted text)."""
    c = model_comparison(model_runs, points)
    fit = model_runs.select("run_id", "fit_seconds")

    def num(col: str, places: int, suffix: str = "") -> Column:
        return F.when(F.col(col).isNull(), F.lit("N/A")).otherwise(
            F.concat(fixed_decimals(F.col(col), places), F.lit(suffix))
        )

    return c.join(fit, "run_id").select(
        "job_id",
        "run_id",
        F.when(F.col("rank").isNull(), F.lit("-")).otherwise(F.concat(F.lit("#"), F.col("rank").cast("string"))).alias("rank_label"),
        F.col("model").alias("model_name"),
        "category",
        "status",
        num("mae", 4).alias("mae"),
        num("rmse", 4).alias("rmse"),
        num("mape", 2, "%").alias("mape"),
        num("r2", 4).alias("r2_score"),
        num("fit_seconds", 2, "s").alias("training_time"),
    )


def actual_vs_pred(model_runs: DataFrame, points: DataFrame) -> DataFrame:
    """Test actuals and predictions of every successful run, with the error."""
    ok = model_runs.where(F.col("status") == "success").select("run_id")
    p = distinct_points(points).where(F.col("split") == "test").join(ok, "run_id", "left_semi")
    return p.select(
        "run_id", F.col("step").cast("int").alias("step"), "period_at", "period_index", "actual", "predicted",
        (F.col("predicted") - F.col("actual")).alias("error"),
    )


def history_plus_forecast(model_runs: DataFrame, points: DataFrame) -> DataFrame:
    """Observed test values, then the best model's future values, as one numbered line."""
    b = best_runs(model_runs, points).select("job_id", "run_id", "horizon")
    p = distinct_points(points).join(b, "run_id")
    actual = p.where((F.col("split") == "test") & F.col("actual").isNotNull()).select(
        "job_id", F.lit(0).alias("_k"), F.lit("actual").alias("kind"), "step", "period_at", "period_index",
        F.col("actual").alias("value"),
    )
    fut = p.where((F.col("split") == "future") & (F.col("step") <= F.col("horizon"))).select(
        "job_id", F.lit(1).alias("_k"), F.lit("forecast").alias("kind"), "step", "period_at", "period_index",
        F.col("predicted").alias("value"),
    )
    numbered = positions(actual.unionByName(fut), ["job_id"], ["_k", "step"], name="seq")
    return numbered.select(
        "job_id", F.col("seq").cast("int").alias("seq"), "kind", F.col("step").cast("int").alias("step"),
        "period_at", "period_index", "value",
    )


def metric_bars(model_runs: DataFrame, points: DataFrame) -> DataFrame:
    """One row per ranked run and metric (rmse, mae, mape, r2, time)."""
    c = model_comparison(model_runs, points).where(F.col("rank").isNotNull())
    c = c.join(model_runs.select("run_id", "fit_seconds"), "run_id")
    arr = F.array(
        F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("value")),
        F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("value")),
        F.struct(F.lit("mape").alias("metric"), F.col("mape").alias("value")),
        F.struct(F.lit("r2").alias("metric"), F.col("r2").alias("value")),
        F.struct(F.lit("time").alias("metric"), F.coalesce(F.col("fit_seconds"), F.lit(0.0)).alias("value")),
    )
    return c.select("job_id", "run_id", "model", F.inline(arr))


def _with_leader(ranked: DataFrame) -> DataFrame:
    """Ranked runs with the rank-1 run's name and metrics and job-wide extremes."""
    job = Window.partitionBy("job_id")
    lead = ranked.where(F.col("rank") == 1).select(
        "job_id", F.col("model").alias("b_model"), F.col("rmse").alias("b_rmse"), F.col("mae").alias("b_mae"),
        F.col("r2").alias("b_r2"),
    )
    r = ranked.withColumns({
        "min_mae": F.min("mae").over(job),
        "max_r2": F.max("r2").over(job),
        "null_mae": F.max(F.col("mae").isNull().cast("int")).over(job),
        "null_r2": F.max(F.col("r2").isNull().cast("int")).over(job),
    })
    return r.join(lead, "job_id")


def rank_reasons(model_runs: DataFrame, points: DataFrame) -> DataFrame:
    """Why each ranked run holds its place relative to the winner."""
    ranked = model_comparison(model_runs, points).where(F.col("rank").isNotNull())
    r = _with_leader(ranked)
    first = F.filter(
        F.array(
            F.lit("Lowest RMSE among all models"),
            F.when(F.col("mae").isNotNull() & (F.col("null_mae") == 0) & (F.col("mae") <= F.col("min_mae")),
                   F.lit("Best MAE score")),
            F.when(F.col("r2").isNotNull() & (F.col("null_r2") == 0) & (F.col("r2") >= F.col("max_r2")),
                   F.lit("Highest R² score")),
        ),
        lambda x: x.isNotNull(),
    )
    pct = (F.col("rmse") - F.col("b_rmse")) / F.col("b_rmse") * 100
    other = F.filter(
        F.array(
            F.when(F.col("b_rmse") != 0, F.format_string("RMSE %s%% higher than %s", fixed_decimals(pct, 1), F.col("b_model"))),
            F.when(F.col("r2").isNotNull() & F.col("b_r2").isNotNull(),
                   F.format_string("R² %s lower than %s", fixed_decimals(F.col("b_r2") - F.col("r2"), 4), F.col("b_model"))),
        ),
        lambda x: x.isNotNull(),
    )
    parts = F.when(F.col("rank") == 1, first).otherwise(other)
    reason = F.when(F.size(parts) == 0, F.lit("Ranked by RMSE")).otherwise(F.array_join(parts, "; "))
    return r.select("job_id", "run_id", "rank", reason.alias("reason"))


def best_explanation(model_runs: DataFrame, points: DataFrame) -> DataFrame:
    """One sentence per job on why its best model won."""
    ranked = model_comparison(model_runs, points).where(F.col("rank") <= 2)
    one = ranked.where(F.col("rank") == 1).select("job_id", "model", "rmse", "mae", "r2")
    two = ranked.where(F.col("rank") == 2).select(
        "job_id", F.col("model").alias("m2"), F.col("rmse").alias("rmse2")
    )
    jobs = model_runs.select("job_id").distinct()
    j = jobs.join(one, "job_id", "left").join(two, "job_id", "left")
    better = (F.col("rmse2") - F.col("rmse")) / F.col("rmse2") * 100
    parts = F.filter(
        F.array(
            F.format_string("%s is the best performing model.", F.col("model")),
            F.concat(F.lit("Lowest RMSE: "), fixed_decimals(F.col("rmse"), 4)),
            F.when(F.col("mae").isNotNull(), F.concat(F.lit("Lowest MAE: "), fixed_decimals(F.col("mae"), 4))),
            F.when(F.col("r2").isNotNull(), F.concat(F.lit("Highest R²: "), fixed_decimals(F.col("r2"), 4))),
            F.when(F.col("rmse2").isNotNull() & (F.col("rmse2") != 0),
                   F.format_string("%s%% better RMSE than runner-up (%s).", fixed_decimals(better, 1), F.col("m2"))),
        ),
        lambda x: x.isNotNull(),
    )
    text = F.when(F.col("model").isNull(), F.lit("No successful models to evaluate.")).otherwise(
        F.array_join(parts, ". ")
    )
    return j.select("job_id", text.alias("explanation"))


def best_future_values(model_runs: DataFrame, points: DataFrame) -> DataFrame:
    """Best run's distinct future points up to its horizon: ``job_id, step, predicted``."""
    b = best_runs(model_runs, points).select("job_id", "run_id", "horizon")
    p = distinct_points(points).where(F.col("split") == "future").join(b, "run_id")
    return p.where(F.col("step") <= F.col("horizon")).select("job_id", "run_id", "step", "predicted")


def forecast_trend(model_runs: DataFrame, points: DataFrame) -> DataFrame:
    """Direction and growth of each job's best forecast.

    A run's future values are bounded by its horizon (at most 365), so they are
    gathered into one ordered array per job.
    """
    b = best_runs(model_runs, points).select("job_id")
    v = best_future_values(model_runs, points).where(F.col("predicted").isNotNull() & ~F.isnan("predicted"))
    arr = v.groupBy("job_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("step", "predicted"))), lambda e: e["predicted"]).alias("v")
    )
    j = b.join(arr, "job_id", "left").withColumn("v", F.coalesce("v", F.array().cast("array<double>")))
    n = F.size("v")
    k = F.least(n, F.lit(3))

    def mean(a: Column) -> Column:
        return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x) / F.size(a)

    first3 = F.slice("v", 1, 3)
    last3 = F.slice("v", F.greatest(n - k + 1, F.lit(1)), 3)
    trend = F.when(n <= 1, "stable").when(mean(last3) > mean(first3), "upward").otherwise("downward")
    first, last = F.element_at("v", 1), F.element_at("v", -1)
    growth = F.when(n >= 2, F.round((last - first) / (F.abs(first) + 1e-10) * 100, 2))
    return j.select("job_id", trend.alias("trend"), growth.alias("growth_pct"))


def forecast_summary(model_runs: DataFrame, points: DataFrame) -> DataFrame:
    """Runs tried, succeeded and failed per job, with the best run's metrics."""
    r = model_runs.groupBy("job_id").agg(
        F.first("dataset_id").alias("dataset_id"),
        F.count("*").cast("int").alias("models_trained"),
        F.sum((F.col("status") == "success").cast("int")).cast("int").alias("succeeded"),
    ).withColumn("failed", (F.col("models_trained") - F.col("succeeded")).cast("int"))
    b = best_runs(model_runs, points).select(
        "job_id", "run_id", F.col("model").alias("best_model"), F.col("rmse").alias("best_rmse"),
        F.col("mae").alias("best_mae"), F.col("mape").alias("best_mape"), F.col("r2").alias("best_r2"),
        F.col("horizon").cast("int").alias("horizon"),
    )
    tp = distinct_points(points).where(F.col("split") == "test").groupBy("run_id").agg(
        F.count("*").cast("int").alias("test_points")
    )
    b = b.join(tp, "run_id", "left").withColumn("test_points", F.coalesce("test_points", F.lit(0)))
    return r.join(b, "job_id", "left").select(
        "job_id", "dataset_id", "models_trained", "succeeded", "failed", "best_model", "best_rmse", "best_mae",
        "best_mape", "best_r2", "test_points", "horizon",
    )


def forecast_periods(model_runs: DataFrame, points: DataFrame) -> DataFrame:
    """Best run's future values as numbered periods (4 decimals)."""
    v = best_future_values(model_runs, points)
    return v.select(
        "job_id", F.col("step").cast("int").alias("step"),
        F.concat(F.lit("Period "), F.col("step").cast("string")).alias("period"),
        F.round("predicted", 4).alias("value"),
    )


def model_lookup(model_runs: DataFrame, points: DataFrame) -> DataFrame:
    """Each registry model's test and future predictions per job, or why there are none."""
    r = runs(model_runs)
    w = Window.partitionBy("job_id", "model").orderBy(F.col("created_at").desc(), F.col("run_id").desc())
    latest = r.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1)
    jobs = model_runs.select("job_id").distinct()
    grid = jobs.select("job_id", F.explode(F.array(*[F.lit(m) for m in REGISTRY])).alias("model"))
    g = grid.join(latest.select("job_id", "model", "run_id", "status"), ["job_id", "model"], "left")
    p = distinct_points(points)
    arrays = p.groupBy("run_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("split") == "test", F.struct("step", "predicted")))),
            lambda e: e["predicted"],
        ).alias("test_predictions"),
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("split") == "future", F.struct("step", "predicted")))),
            lambda e: e["predicted"],
        ).alias("future_predictions"),
    )
    g = g.join(arrays, "run_id", "left")
    error = F.when(F.col("run_id").isNull(), F.format_string('Model "%s" not found.', F.col("model"))).when(
        F.col("status") != "success", F.format_string('Model "%s" did not complete successfully.', F.col("model"))
    )
    empty = F.array().cast("array<double>")
    return g.select(
        "job_id", "model", "run_id", error.alias("error"),
        F.when(error.isNull(), F.coalesce("test_predictions", empty)).alias("test_predictions"),
        F.when(error.isNull(), F.coalesce("future_predictions", empty)).alias("future_predictions"),
    )


def compare_insights(model_runs: DataFrame, points: DataFrame) -> DataFrame:
    """Rule-based insight lines per job about its model comparison.

    Rules: no model succeeded; the best model; the family with most successes; RMSE
    spread (largest less least, over the mean: below 0.1 = consistent, above 0.5 =
    widely varying); direction of the best forecast; the fastest model; models with negative
    R²; mean R² above 0.9.
    """
    c = model_comparison(model_runs, points).join(model_runs.select("run_id", "fit_seconds"), "run_id")
    ranked = c.where(F.col("rank").isNotNull())
    agg = ranked.groupBy("job_id").agg(
        F.count("*").alias("n"),
        F.min_by("model", "rank").alias("best"),
        F.min("rmse").alias("best_rmse"),
        F.avg("rmse").alias("mean_rmse"),
        (F.max("rmse") - F.min("rmse")).alias("rmse_range"),
        F.min_by("model", F.when(F.col("fit_seconds").isNotNull(), F.struct("fit_seconds", "rank"))).alias("fastest"),
        F.min("fit_seconds").alias("fastest_s"),
        F.sum((F.col("r2") < 0).cast("int")).alias("neg_r2"),
        F.avg("r2").alias("mean_r2"),
    )
    fam = ranked.groupBy("job_id", "category").agg(F.count("*").alias("k")).groupBy("job_id").agg(
        F.max_by("category", F.struct("k", F.col("category"))).alias("family"), F.max("k").alias("family_n")
    )
    trend = forecast_trend(model_runs, points)
    jobs = model_runs.select("job_id").distinct()
    j = jobs.join(agg, "job_id", "left").join(fam, "job_id", "left").join(trend, "job_id", "left")
    spread = F.try_divide(F.col("rmse_range"), F.col("mean_rmse"))
    lines = F.filter(
        F.array(
            F.when(F.coalesce(F.col("n"), F.lit(0)) == 0, F.lit("No model completed successfully; check the data and settings.")),
            F.when(F.col("best").isNotNull(), F.format_string("%s achieved the lowest RMSE (%s).", F.col("best"), fixed_decimals(F.col("best_rmse"), 4))),
            F.when(F.col("family").isNotNull(), F.format_string("%s models make up %d of %d successful models.", F.col("family"), F.col("family_n"), F.col("n"))),
            F.when((F.col("n") >= 2) & (spread < 0.1), F.lit("Model errors are consistent: RMSE varies little between models.")),
            F.when((F.col("n") >= 2) & (spread > 0.5), F.lit("Model errors vary widely: the choice of model matters.")),
            F.when(F.col("trend").isin("upward", "downward"), F.format_string("The best forecast trends %s (%s%%).", F.col("trend"), fixed_decimals(F.col("growth_pct"), 2))),
            F.when(F.col("fastest").isNotNull(), F.format_string("%s trained fastest (%ss).", F.col("fastest"), fixed_decimals(F.col("fastest_s"), 2))),
            F.when(F.col("neg_r2") > 0, F.format_string("%d model(s) have negative R², worse than predicting the mean.", F.col("neg_r2"))),
            F.when(F.col("mean_r2") > 0.9, F.lit("Models explain the test period well (mean R² above 0.9).")),
        ),
        lambda x: x.isNotNull(),
    )
    return j.select("job_id", F.posexplode(lines).alias("_i", "insight")).select(
        "job_id", (F.col("_i") + 1).cast("int").alias("seq"), "insight"
    )


def csv_field(c: Column) -> Column:
    """A value as one CSV field: quoted (with doubled quotes) when it holds a comma,
    a quote or a line break; empty for NULL."""
    t = F.coalesce(c.cast("string"), F.lit(""))
    return F.when(t.rlike('[",\r\n]'), F.concat(F.lit('"'), F.regexp_replace(t, '"', '""'), F.lit('"'))).otherwise(t)


RANKING_HEADER = "Job,Rank,Model Name,Category,Status,MAE,RMSE,MAPE,R2 Score,Training Time"
PERIODS_HEADER = "Job,Period,Forecast"


def report_csv_lines(model_runs: DataFrame, points: DataFrame) -> DataFrame:
    """CSV lines of each dataset's report export: the model ranking of its jobs when any
    run was ranked, otherwise the best models' forecast periods.

    Columns: ``dataset_id, kind, line_no, line``; line 0 is the header.  Ranked runs
    come first by rank, then the unranked ones.
    """
    jobs = model_runs.select("job_id", "dataset_id").distinct()
    export = comparison_export(model_runs, points).join(jobs, "job_id")
    ranked_ds = model_comparison(model_runs, points).where(F.col("rank").isNotNull()).join(jobs, "job_id").select(
        "dataset_id").distinct()
    ranking = export.join(ranked_ds, "dataset_id", "left_semi")
    order_r = F.struct("job_id", F.col("rank_label") == "-", F.regexp_replace("rank_label", "#", "").try_cast("int"), "run_id")
    rank_lines = ranking.select(
        "dataset_id", order_r.alias("_o"),
        F.concat_ws(",", *[csv_field(F.col(c)) for c in (
            "job_id", "rank_label", "model_name", "category", "status", "mae", "rmse", "mape", "r2_score", "training_time")]
        ).alias("line"),
    )
    periods = forecast_periods(model_runs, points).join(jobs, "job_id").join(ranked_ds, "dataset_id", "left_anti")
    period_lines = periods.select(
        "dataset_id", F.struct("job_id", F.lit(False), "step", F.lit(0).cast("long")).alias("_o"),
        F.concat_ws(",", csv_field(F.col("job_id")), csv_field(F.col("period")), csv_field(F.col("value"))).alias("line"),
    )
    body = rank_lines.withColumn("kind", F.lit("ranking")).unionByName(
        period_lines.withColumn("kind", F.lit("forecast")), allowMissingColumns=True
    )
    body = positions(body, ["dataset_id"], ["_o"], name="line_no")
    headers = body.select("dataset_id", "kind").distinct().select(
        "dataset_id", "kind", F.lit(0).cast("long").alias("line_no"),
        F.when(F.col("kind") == "ranking", F.lit(RANKING_HEADER)).otherwise(F.lit(PERIODS_HEADER)).alias("line"),
    )
    return headers.unionByName(body.select("dataset_id", "kind", "line_no", "line"))


def write_report_csv(lines: DataFrame, folder: str) -> None:
    """Writes one CSV file per dataset (``dataset_id=<id>/part-*.txt``), lines in order."""
    lines.repartition("dataset_id").sortWithinPartitions("dataset_id", "line_no").select("dataset_id", "line").write.mode(
        "overwrite"
    ).partitionBy("dataset_id").text(folder)


def forecast_monitor(model_runs: DataFrame, points: DataFrame, observed: DataFrame) -> DataFrame:
    """The error of each job's stored forecast against what was observed since.

    ``observed`` holds dated values (series keys, ``t``, ``y``).  Each value at the time of
    a forecast of its series makes a pair; jobs without pairs have NULL errors.  The error
    on the test points stands beside them as ``test_rmse``.
    """
    best = best_runs(model_runs, points).select("job_id", "run_id", "model", "dataset_id", "series_code", F.col("rmse").alias("test_rmse"))
    stored = forecast_output(model_runs, points).where(F.col("period_at").isNotNull() & F.col("forecast").isNotNull() & ~F.isnan("forecast"))
    due = stored.select("run_id", F.col("period_at").alias("t"), F.col("forecast").alias("predicted")).join(
        best.select("run_id", "dataset_id", "series_code"), "run_id")
    pairs = due.join(observed.select("dataset_id", "series_code", "t", F.col("y").alias("actual")), ["dataset_id", "series_code", "t"])
    return best.join(_metrics(pairs), "run_id", "left").select(
        "job_id", "run_id", "model", "dataset_id", "series_code", F.coalesce("pairs", F.lit(0).cast("long")).alias("pairs"),
        "mae", "rmse", "mape", "r2", "test_rmse")
