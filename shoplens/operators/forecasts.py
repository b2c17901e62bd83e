"""Demand by product and the chance that a customer returns, both learned from the shop's own history."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.orders import identified_orders
from shoplens.session import materialize

AVERAGED_MONTHS = (1, 3, 6, 12)
TESTED_MONTHS = 3
RETURN_DAYS = 90
TRAINING_DATES = 4


def _midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")


def monthly_units(lines: DataFrame, qualifying: DataFrame, month: dt.date) -> DataFrame:
    """(product_id, age, back): units sold in each month before ``month``, the latest first, and months since the first sale.

    ``back`` reaches as far as forecasts and their tests look. Units are summed per product and month before the shuffle.
    """
    reach = max(AVERAGED_MONTHS) + TESTED_MONTHS
    before = qualifying.where(F.col("order_ts") < _midnight(month)).select(
        "order_id", F.months_between(F.lit(month), F.trunc(F.col("order_ts").cast("date"), "month")).cast("int").alias("age")
    )
    units = [F.coalesce(F.sum(F.when(F.col("age") == i, F.col("qty"))), F.lit(0)) for i in range(1, reach + 1)]
    return lines.join(before, "order_id").groupBy("product_id").agg(F.max("age").alias("age"), F.array(*units).alias("back"))


def _average(months: int, skipped: int = 0) -> Column:
    """Mean monthly units over ``months`` months, leaving out the latest ``skipped`` and those before the first sale."""
    total = F.aggregate(F.slice("back", skipped + 1, months), F.lit(0).cast("bigint"), lambda a, b: a + b)
    return F.greatest(total / F.greatest(F.least(F.lit(months), F.col("age") - skipped), F.lit(1)), F.lit(0.0))


def best_window(history: DataFrame) -> int:
    """The number of averaged months that would have forecast the latest known months best, over all products."""
    errors = [
        sum(
            (F.coalesce(F.sum(F.abs(_average(months, tested) - F.col("back")[tested - 1])), F.lit(0.0)) for tested in range(1, TESTED_MONTHS + 1)),
            F.lit(0.0),
        ).alias(str(months))
        for months in AVERAGED_MONTHS
    ]
    found = history.agg(*errors).first().asDict()  # one number per window
    return min(AVERAGED_MONTHS, key=lambda months: found[str(months)])


def product_demand_forecast(history: DataFrame) -> DataFrame:
    """Units expected next month for every product sold before: its recent average, over the window that did best lately.

    ``history`` is the table of :func:`monthly_units`.
    """
    history = materialize(history)
    return history.select(
        "product_id",
        F.col("back")[0].alias("units_last_month"),
        F.col("back")[11].alias("units_last_year"),
        _average(best_window(history)).alias("forecast"),
    )


FEATURES = ("recency", "frequency", "lately", "last_year", "tenure", "overdue")


def customers_as_of(qualifying: DataFrame, days: list[dt.date]) -> DataFrame:
    """Every customer with an order before each of ``days``: what was known then, and whether an order followed.

    Columns: ``as_of``, ``email``, ``lifetime_orders``, ``last_order_ts``, ``returned`` (an order in the 90 days from then) and the features
    of the return score. An order is counted for each day within its task, before anything is shuffled.
    """
    dates = F.explode(F.array(*[F.lit(day) for day in days])).alias("as_of")
    rows = identified_orders(qualifying).select("email", "order_ts", dates)
    ago = F.datediff("as_of", F.col("order_ts").cast("date"))  # 0 and less from that day on
    before = ago > 0
    known = rows.groupBy("as_of", "email").agg(
        F.count_if(before).alias("lifetime_orders"),
        F.max(F.when(before, F.col("order_ts"))).alias("last_order_ts"),
        F.min(F.when(before, ago)).alias("since_last"),
        F.max(F.when(before, ago)).alias("since_first"),
        F.count_if(before & (ago <= RETURN_DAYS)).alias("orders_lately"),
        F.count_if(before & (ago <= 365)).alias("orders_last_year"),
        F.max(~before & (ago > -RETURN_DAYS)).cast("double").alias("returned"),
    )
    gap = F.col("since_first") / F.col("lifetime_orders")
    features = {
        "recency": F.log1p("since_last"),
        "frequency": F.log1p("lifetime_orders"),
        "lately": F.log1p("orders_lately"),
        "last_year": F.log1p("orders_last_year"),
        "tenure": F.log1p("since_first"),
        "overdue": F.log1p(F.col("since_last") / gap),
    }
    kept = ["as_of", "email", "lifetime_orders", "last_order_ts", "returned"]
    return known.where(F.col("lifetime_orders") > 0).select(*kept, *[c.cast("double").alias(n) for n, c in features.items()])


def customer_return_scores(qualifying: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer with an order before ``as_of``: the estimated chance of another within 90 days.

    A logistic regression learns it from the same customers at earlier dates, whose 90 days were over by then. Where
    nobody or everybody came back, that share is the score; without any earlier customers it is 0.
    """
    past = [as_of - dt.timedelta(days=RETURN_DAYS * i) for i in range(1, TRAINING_DATES + 1)]
    earlier = qualifying.where(F.col("order_ts") < _midnight(as_of))
    known = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        materialize(customers_as_of(earlier, [as_of, *past]))
    )
    training, current = known.where(F.col("as_of") < F.lit(as_of)), known.where(F.col("as_of") == F.lit(as_of))
    share = training.agg(F.avg("returned")).first()[0] or 0.0
    if 0.0 < share < 1.0:
        model = LogisticRegression(labelCol="returned", regParam=0.001).fit(training)
        current = model.transform(current).withColumn("score", vector_to_array("probability")[1])
    else:
        current = current.withColumn("score", F.lit(share))
    return current.select("email", "lifetime_orders", "last_order_ts", "score")
