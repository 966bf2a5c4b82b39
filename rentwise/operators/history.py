"""Monthly history of the behaviour metrics, without repeating rentals per month.

What a rental adds to its customer's totals changes only a few times: when it
starts, when it becomes overdue, when it is paid and when it comes back.  Each
such change is booked in the first month that knows of it; running sums over a
customer's months then give every snapshot.  The days of rentals that are
still out grow with the calendar, so they are kept as a number of open rentals
and the sum of their first days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions.numbers import rounded_mean, whole_days
from rentwise.functions.time import AsOf, as_of_literal
from rentwise.operators.dimensions import bounded_broadcast
from rentwise.operators.rentals import MONEY, of_active

#: What a booking may change: rentals, those out and their first days, days of returned ones, overdue ones, money.
MEASURES = ("rentals", "open", "open_since", "days", "overdue", "amount", "valued")


def next_snapshot(moment: Column) -> Column:
    """The first day of a month whose midnight lies after ``moment``."""
    return F.add_months(F.trunc(moment.cast("date"), "month"), 1)


def monthly_payments(payments: DataFrame) -> DataFrame:
    """Per rental: ``paid``, its distinct payments summed by the snapshot that first knows of them."""
    distinct = (payments.where("amount is not null and payment_date is not null").repartition("rental_id")
                .groupBy("rental_id", "payment_id").agg(F.first("amount").alias("amount"), F.min("payment_date").alias("date")))
    months = distinct.groupBy("rental_id", next_snapshot(F.col("date")).alias("month")).agg(F.sum("amount").cast(MONEY).alias("amount"))
    return months.groupBy("rental_id").agg(F.collect_list(F.struct("month", "amount")).alias("paid"))


def _booking(month: Column, **changes: Column) -> Column:
    """A change of some measures from ``month`` on; none where ``month`` is null."""
    values = [F.coalesce(changes.get(m, F.lit(0)), F.lit(0)).cast(MONEY if m == "amount" else "long").alias(m) for m in MEASURES]
    return F.when(month.isNotNull(), F.struct(month.alias("month"), *values))


def metric_bookings(current: DataFrame, payments: DataFrame, inventory: DataFrame, films: DataFrame) -> DataFrame:
    """``customer_id``, ``month`` and the measures that change in it, at most a few rows per current rental."""
    copies = inventory.select("inventory_id", "film_id").join(
        films.select("film_id", F.col("rental_duration").alias("allowance"), "rental_rate"), "film_id").drop("film_id")
    rows = (current.where("rental_date is not null").join(monthly_payments(payments), "rental_id", "left")
            .join(bounded_broadcast(copies, inventory), "inventory_id", "left"))
    one, start, back = F.lit(1), F.col("start"), F.col("back")
    midnight = F.date_trunc("day", "rental_date").cast("timestamp_ntz")
    rows = (rows.withColumn("start", next_snapshot(F.col("rental_date")))
            .withColumn("back", F.when(F.col("return_date").isNotNull(), F.greatest("start", next_snapshot(F.col("return_date")))))
            # Whole days at a midnight are counted from the first midnight of the rental.
            .withColumn("since", F.unix_date(F.col("rental_date").cast("date")) + (F.col("rental_date") > midnight).cast("int"))
            .withColumn("late", F.greatest("start", next_snapshot(F.date_from_unix_date(F.col("since") + F.col("allowance")))))
            .withColumn("late", F.when(F.col("allowance").isNotNull() & (back.isNull() | (F.col("late") < back)), F.col("late")))
            .withColumn("held", whole_days("rental_date", "return_date").cast("long"))
            .withColumn("settled", F.greatest("start", F.array_min(F.col("paid.month"))))
            .withColumn("settled", F.when(F.col("paid").isNotNull(), F.col("settled"))))
    rate, unpaid = F.col("rental_rate"), F.col("settled").isNull() | (F.col("settled") > start)
    priced = (unpaid & rate.isNotNull()).cast("int")
    bookings = F.array(
        _booking(start, rentals=one, open=one, open_since=F.col("since"), amount=F.when(unpaid, rate), valued=priced),
        _booking(back, open=-one, open_since=-F.col("since"), days=F.col("held"),
                 overdue=(F.col("held") > F.col("allowance")).cast("int") - F.col("late").isNotNull().cast("int")),
        _booking(F.col("late"), overdue=one),
        # The first payment takes the place of the film's rate.
        _booking(F.col("settled"), amount=F.when(unpaid, -rate), valued=one - priced))
    paid = F.transform(F.coalesce("paid", F.array().cast(f"array<struct<month:date,amount:{MONEY}>>")),
                       lambda p: _booking(F.greatest(start, p["month"]), amount=p["amount"]))
    return rows.select("customer_id", F.inline(F.array_compact(F.concat(bookings, paid))))


def monthly_metrics(bookings: DataFrame, renters: DataFrame, as_of: AsOf) -> DataFrame:
    """The five segmentation metrics of every active renter on the first of each month up to ``as_of``.

    A renter's months start with the first one after a rental.  Bookings are
    summed per customer and month before anything is sorted, so a customer
    never brings more rows to a task than there are months.
    """
    last = F.trunc(as_of_literal(as_of).cast("date"), "month")
    months = bookings.where(F.col("month") <= last).groupBy("customer_id", "month").agg(*(F.sum(m).alias(m) for m in MEASURES))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last)
    totals = of_active(months, renters).select("customer_id", "month", until.alias("until"), *(F.sum(m).over(so_far).alias(m) for m in MEASURES))
    filled = totals.withColumn("month", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))))
    days = F.col("days") + F.col("open") * F.unix_date("month") - F.col("open_since")
    return filled.select(
        "customer_id", "month",
        F.expr("(100 * overdue) div rentals").cast("long").alias("overdue_score"),
        F.col("amount").cast(MONEY).alias("lifetime_value"),
        F.col("rentals").alias("total_rental_count"),
        rounded_mean(days * 100, F.col("rentals")).alias("average_rental_duration"),
        rounded_mean(F.col("amount") * 100, F.col("valued")).alias("average_rental_payment"))
