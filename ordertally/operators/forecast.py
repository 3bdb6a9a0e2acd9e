"""Revenue forecasts: ARIMA(p, 1, q) by exact likelihood, and a least-squares line.

Every series is read as a sorted stream of rows, all series in parallel. A task
keeps the first ``HELD`` differences of a series in memory and finds the
likeliest coefficients there. A longer series streams through the filter, which
needs the same few numbers however long it is: each pass scores a set of
candidates, and the next one continues from what the last one learned.

Forecast steps are positions, not timestamps: a step is the next observed
(non-empty) bucket, as the series itself ignores gaps. ``position`` of step s
is n - 1 + s for a series of n rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertally.functions import arima
from ordertally.workspace import materialize

# The per-series numpy steps travel with the tasks by value: workers need not have this package installed.
cloudpickle.register_pickle_by_value(arima)

DEFAULT_STEPS = 10
DEFAULT_ORDER = (2, 1, 2)
HELD = 1 << 16
_SERIES = "_series"


def fit_arima(series: DataFrame, keys: list[str] | None = None, steps: int = DEFAULT_STEPS,
              order: tuple[int, int, int] = DEFAULT_ORDER, value_col: str = "revenue", held: int = HELD) -> DataFrame:
    """The likeliest ARIMA(p, 1, q) of every series and its ``steps`` point forecasts.

    ``series`` has the keys, ``position`` and the value; null values are left
    out of the fit. Returns per key: ``n`` (rows), ``ar``, ``ma``, ``method``
    and ``predicted`` (an array of ``steps`` forecasts). A constant series, and
    one with no more differences than p + q, repeats its last value, with
    ``method = last_value``. A series without values gives no row.
    """
    p, d, q = order
    if d != 1:
        raise ValueError("only first differences (d = 1) are supported")
    keys = list(keys or [])
    group = keys or [_SERIES]
    base = series if keys else series.withColumn(_SERIES, F.lit(0))
    values = base.select(*group, F.col("position").alias("_t"), F.col(value_col).cast("double").alias("_y"))
    empty = [F.lit(None).cast("array<double>").alias(name) for name in ("_search", "_predicted")]
    fields = [(k, values.schema[k].dataType.simpleString()) for k in group]
    schema = ", ".join(f"`{k}` {kind}" for k, kind in fields) + (
        ", n long, _search array<double>, ar array<double>, ma array<double>, method string, predicted array<double>")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, reader, types = None, None, None
        finished: list[tuple] = []

        def table() -> pa.RecordBatch:
            numbers = pa.list_(pa.float64())
            columns = list(zip(*finished)) or [()] * (len(group) + 6)
            kinds = [*types, pa.int64(), numbers, numbers, numbers, pa.string(), numbers]
            finished.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], [*group, "n", "_search", "ar", "ma", "method", "predicted"])

        for batch in batches:
            types = [batch.schema.field(k).type for k in group]
            found = batch.column("_y").to_numpy(zero_copy_only=False).astype(float)
            at = 0
            for key, rows in groupby(zip(*(batch.column(k).to_pylist() for k in group))):
                end = at + sum(1 for _ in rows)
                start = at
                if reader is None or key != current:
                    if reader is not None and reader.last is not None:
                        finished.append((*current, *reader.result()))
                    state = batch.column("_search")[at].as_py()  # a resumed series begins with what is known of it
                    reader = arima.Reader((p, q), steps, held, state, batch.column("_predicted")[at].as_py())
                    current, start = key, at + bool(state)
                reader.read(found[start:end])
                at = end
            if len(finished) > 1000:
                yield table()
        if reader is not None and reader.last is not None:
            finished.append((*current, *reader.result()))
        if finished:
            yield table()

    # Fitting takes far longer than its few bytes suggest, so the tasks are not merged by size.
    tasks = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    done, waiting = [], values.select("*", *empty)
    while True:
        ordered = waiting.repartition(tasks, *group).sortWithinPartitions(*group, "_t")
        fitted = materialize(ordered.mapInArrow(fit, schema))
        done.append(fitted.where(F.col("_search").isNull()))
        longer = fitted.where(F.col("_search").isNotNull())
        if longer.isEmpty():
            break
        states = longer.select(*group, F.lit(-1).cast("long").alias("_t"), F.lit(None).cast("double").alias("_y"), "_search",
                               F.col("predicted").alias("_predicted"))
        same = reduce(lambda x, y: x & y, [values[k].eqNullSafe(longer[k]) for k in group])
        waiting = states.unionByName(values.join(longer, same, "left_semi").select("*", *empty))
    return reduce(DataFrame.unionByName, done).drop("_search", *([] if keys else [_SERIES]))


def forecast_arima(series: DataFrame, keys: list[str] | None = None, steps: int = DEFAULT_STEPS,
                   order: tuple[int, int, int] = DEFAULT_ORDER, value_col: str = "revenue") -> DataFrame:
    """ARIMA(p, 1, q) forecasts per series: one row per key and step with its position and value."""
    keys = list(keys or [])
    fitted = fit_arima(series, keys, steps, order, value_col)
    stepped = fitted.select(*keys, "n", "method", F.posexplode("predicted").alias("_i", "predicted_revenue"))
    return stepped.select(
        *keys,
        (F.col("_i") + 1).cast("int").alias("step"),
        (F.col("n") + F.col("_i")).cast("long").alias("position"),
        "predicted_revenue",
        "method",
    )


def forecast_linear(series: DataFrame, keys: list[str] | None = None, steps: int = DEFAULT_STEPS,
                    value_col: str = "revenue") -> DataFrame:
    """Least-squares line value = a + b * position per series, extended ``steps`` positions.

    One distributed aggregate per series (``regr_slope``/``regr_intercept`` skip
    null values); with a single valued row the slope is 0 and the line is that
    value. Series without any value give no rows.
    """
    keys = list(keys or [])
    y = F.col(value_col).cast("double")
    x = F.col("position").cast("double")
    fitted = series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(y).alias("_m"),
        F.regr_slope(y, x).alias("_b"),
        F.regr_intercept(y, x).alias("_a"),
        F.avg(y).alias("_mean"),
    ).where(F.col("_m") > 0)
    b = F.coalesce(F.col("_b"), F.lit(0.0))
    a = F.when(F.col("_b").isNull(), F.col("_mean")).otherwise(F.col("_a"))
    stepped = fitted.select(*keys, "_n", a.alias("_a"), b.alias("_b"),
                            F.explode(F.sequence(F.lit(1), F.lit(int(steps)))).alias("step"))
    position = (F.col("_n") - 1 + F.col("step")).cast("long")
    return stepped.select(
        *keys,
        F.col("step").cast("int").alias("step"),
        position.alias("position"),
        (F.col("_a") + F.col("_b") * position.cast("double")).alias("predicted_revenue"),
    )


def linear_ranges(series: DataFrame, key: str, steps: int = DEFAULT_STEPS, value_col: str = "revenue", least: int = 10) -> DataFrame:
    """Linear forecasts with a range that should hold the real value four times in five.

    Every stretch from a series' start that has ``least`` values is forecast as if
    nothing were known beyond it. The range at a step is as wide as the smallest
    past error there that covers four fifths of one more than all of them; it is
    null where there are too few. ``series`` has the key, ``position`` and the value.
    """
    rows = materialize(series)
    y, x = F.col(value_col).cast("double"), F.col("position").cast("double")
    order = Window.partitionBy(key).orderBy("position")
    known = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = F.array(*[F.lead(y, s).over(order) for s in range(1, steps + 1)])
    lines = rows.select(key, x.alias("_x"), F.count(y).over(known).alias("_m"), F.regr_slope(y, x).over(known).alias("_b"),
                        F.regr_intercept(y, x).over(known).alias("_a"), ahead.alias("_ahead")).where(F.col("_m") >= least)
    errors = lines.select(key, "_a", "_b", "_x", F.posexplode("_ahead").alias("_i", "_real")).where("_real is not null").select(
        F.col(key).alias("_key"), (F.col("_i") + 1).alias("_step"),
        F.abs(F.col("_a") + F.col("_b") * (F.col("_x") + F.col("_i") + 1) - F.col("_real")).alias("_error"))
    same_step = Window.partitionBy("_key", "_step")
    ranked = errors.select("*", F.row_number().over(same_step.orderBy("_error")).alias("_rank"), F.count(F.lit(1)).over(same_step).alias("_n"))
    wanted = F.floor((4 * (F.col("_n") + 1) + 4) / 5)
    widths = ranked.groupBy("_key", "_step").agg(
        F.max("_n").alias("_n"), F.max(F.when(F.col("_rank") == wanted, F.col("_error"))).alias("_width"))
    made = forecast_linear(rows, [key], steps, value_col)
    value = F.col("predicted_revenue")
    return made.join(widths, made[key].eqNullSafe(widths["_key"]) & (made["step"] == widths["_step"]), "left").select(
        *made.columns, (value - F.col("_width")).alias("lower"), (value + F.col("_width")).alias("upper"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("past_errors"))


def timeline(series: DataFrame, forecast: DataFrame, keys: list[str] | None = None,
             value_col: str = "revenue") -> DataFrame:
    """Actual values at positions 0..n-1 followed by the forecast at n onward, in one frame."""
    keys = list(keys or [])
    actual = series.select(*keys, "position", F.lit("actual").alias("kind"),
                           F.col(value_col).cast("double").alias("revenue"))
    ahead = forecast.select(*keys, "position", F.lit("forecast").alias("kind"),
                            F.col("predicted_revenue").alias("revenue"))
    return actual.unionByName(ahead)


def requested_forecasts(forecast: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request's first ``forecast_steps`` steps of a shared forecast, joined on step."""
    wanted = requests.where(F.col("forecast_steps").isNotNull() & (F.col("forecast_steps") > 0)).select(
        "request_id", F.explode(F.sequence(F.lit(1), F.col("forecast_steps"))).alias("step"))
    return wanted.join(forecast, "step").select("request_id", F.col("step").cast("int"), "position",
                                                "predicted_revenue")


def backtest(series: DataFrame, key: str, steps: int = DEFAULT_STEPS, value_col: str = "revenue") -> DataFrame:
    """Mean absolute error of each forecast over every series' last ``steps`` rows, made from the rows before them.

    ``series`` carries positions and no null values. One row per series with a
    training row: train_minutes, last_value_mae, linear_mae, arima_mae (null where
    no model can be estimated) and best_model, the smallest error's, ties in that order.
    """
    rows = materialize(series)
    sizes = rows.groupBy(F.col(key).alias("_key")).agg((F.count(F.lit(1)) - steps).alias("train_minutes")).where("train_minutes > 0")
    split = materialize(rows.join(sizes, rows[key].eqNullSafe(sizes["_key"])).drop("_key"))
    train = split.where("position < train_minutes").drop("train_minutes")
    last = train.groupBy(key).agg(F.max_by(F.col(value_col).cast("double"), "position").alias("predicted_revenue"),
                                  (F.max("position") + 1).alias("_n"))
    last = last.select(key, F.explode(F.sequence("_n", F.col("_n") + steps - 1)).alias("position"), "predicted_revenue")
    fitted = forecast_arima(train, [key], steps, value_col=value_col).where(F.col("method") != arima.LAST_VALUE)
    models = {"last_value": last, "linear": forecast_linear(train, [key], steps, value_col), "arima": fitted}
    made = None
    for name, forecast in models.items():
        part = forecast.select(F.col(key).alias("_key"), F.col("position").alias("_at"), "predicted_revenue", F.lit(name).alias("model"))
        made = part if made is None else made.unionByName(part)
    held_out = split.where("position >= train_minutes")
    off = F.abs(F.col(value_col) - F.col("predicted_revenue"))
    errors = held_out.join(made, held_out[key].eqNullSafe(made["_key"]) & (F.col("position") == F.col("_at"))).groupBy(
        key, "train_minutes").agg(*[F.avg(F.when(F.col("model") == m, off)).alias(f"{m}_mae") for m in models])
    ranked = F.array(*[F.when(F.col(f"{m}_mae").isNotNull(), F.struct(F.col(f"{m}_mae").alias("mae"), F.lit(k).alias("rank"), F.lit(m).alias("model")))
                       for k, m in enumerate(models)])
    return errors.withColumn("best_model", F.array_min(ranked)["model"])
