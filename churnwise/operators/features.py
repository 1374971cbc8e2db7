"""Customer features.

Lifetime features come from one summary row per customer: recency (whole days
since the last order) and four rates over the active span (first to last
order): orders and money per started week and per started 30-day month.
Weekly features are trailing 12-week sums of the weekly table.

All lifetime features are narrow projections (no shuffle). Trailing totals are
one hash aggregation on the customer key with map-side partial sums, so a hot
company or customer never concentrates unaggregated rows in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.dates import TRAILING_WEEKS, as_timestamp, day_diff, window_start
from churnwise.functions.numbers import false_if_null
from churnwise.profiles import DEFAULT_AS_OF, WeeklyRule

KEYS = ["company_id", "customer_id"]
#: Weekly rows that one task gets when all weeks of a customer must meet: it sorts and pairs them in memory.
ROWS_PER_TASK = 1 << 18


def _span() -> Column:
    return day_diff(F.col("earliest_tx_date"), F.col("latest_tx_date"))


def _periods(span: Column, days: int) -> Column:
    # Exact division before the ceiling: span 7 -> 1 period, span 8 -> 2.
    return F.ceil(span / F.lit(days)).cast("bigint")


def _rate(amount: Column, span: Column, periods: Column) -> Column:
    """amount / periods; 0 when the span is 0; NULL when a date is NULL or the
    divisor is 0 while the span is not."""
    return (F.when(span == 0, F.lit(0.0))
            .when(periods != 0, amount.cast("double") / periods.cast("double")))


def recency_days(summary: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whole days from each customer's last order to `as_of` (negative when later)."""
    return summary.select(
        *KEYS, "latest_tx_date",
        day_diff(F.col("latest_tx_date"), as_timestamp(as_of)).alias("days_since_last_order"),
    )


def active_periods(summary: DataFrame) -> DataFrame:
    """Active span in whole days, and the started weeks and 30-day months in it."""
    span = _span()
    return summary.select(
        *KEYS,
        span.alias("span_days"),
        _periods(span, 7).alias("active_weeks"),
        _periods(span, 30).alias("active_months"),
    )


def order_count_rates(summary: DataFrame) -> DataFrame:
    """Orders per started week and per started 30-day month of the active span."""
    span = _span()
    return summary.select(
        *KEYS,
        _rate(F.col("order_count"), span, _periods(span, 7)).alias("avg_order_count_weekly"),
        _rate(F.col("order_count"), span, _periods(span, 30)).alias("avg_order_count_monthly"),
    )


def order_total_rates(summary: DataFrame) -> DataFrame:
    """Money spent per started week and per started 30-day month (not per order)."""
    span = _span()
    return summary.select(
        *KEYS,
        _rate(F.col("order_total"), span, _periods(span, 7)).alias("avg_order_total_weekly"),
        _rate(F.col("order_total"), span, _periods(span, 30)).alias("avg_order_total_monthly"),
    )


def lifetime_features(summary: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Keys, recency and the four order rates for every summary row."""
    span = _span()
    weeks = _periods(span, 7)
    months = _periods(span, 30)
    return summary.select(
        *KEYS,
        day_diff(F.col("latest_tx_date"), as_timestamp(as_of)).alias("days_since_last_order"),
        _rate(F.col("order_count"), span, weeks).alias("avg_order_count_weekly"),
        _rate(F.col("order_count"), span, months).alias("avg_order_count_monthly"),
        _rate(F.col("order_total"), span, weeks).alias("avg_order_total_weekly"),
        _rate(F.col("order_total"), span, months).alias("avg_order_total_monthly"),
    )


def trailing_window_filter(weekly: DataFrame, as_of=DEFAULT_AS_OF,
                           weeks: int = TRAILING_WEEKS) -> DataFrame:
    """Weekly rows whose week ends on or after as_of's date minus 7*weeks days.

    There is deliberately no upper bound: the open week after as_of counts.
    The bound is a date literal on the bare column, so it is pushed to the scan.
    """
    return weekly.where(F.col("week_end_date") >= F.lit(window_start(as_of, weeks)))


def _money_parts(df: DataFrame, column: str) -> tuple[dict, Callable]:
    """A money column as 64-bit integers that can be summed, and how their sums make a double.

    A decimal(p, s) sum widens beyond 18 digits, which Spark aggregates with
    one arbitrary-precision value per update. Instead a value is counted in its
    smallest unit (value x 10^s), or as whole and fraction if it has more than 18 digits.
    High and low 32 bits are summed apart, so no sum overflows below 2^31 rows.
    The total number of units is rebuilt once per group as a decimal and divided
    by 10^s once: below 2^53 units as a correctly rounded double division
    (identical to casting the exact decimal sum), above it through the exact
    decimal.
    """
    dtype, c = df.schema[column].dataType, F.col(column)
    if not isinstance(dtype, T.DecimalType) or dtype.precision - dtype.scale > 18:
        return {column: c}, lambda sums: sums[0].cast("double")
    unit, wide = 10 ** dtype.scale, T.DecimalType(38, 0)
    if dtype.precision <= 18:
        whole, weight, rest = (c * F.lit(unit)).cast("bigint"), 1, []
    else:
        whole, weight = F.floor(c).cast("bigint"), unit
        rest = [((c - F.floor(c)) * F.lit(unit)).cast("bigint")]
    parts = [F.shiftright(whole, 32), whole.bitwiseAND(F.lit(2 ** 32 - 1)), *rest]
    weights = [weight * 2 ** 32, weight, 1]

    def as_double(sums: list) -> Column:
        units = F.lit(0).cast(wide)
        for total, times in zip(sums, weights):
            units = (units + (total.cast(wide) * F.lit(times)).cast(wide)).cast(wide)
        return (F.when(F.abs(units) < F.lit(2 ** 53), units.cast("double") / F.lit(float(unit)))
                .otherwise((units / F.lit(unit)).cast("double")))

    return {f"{column}_{k}": part for k, part in enumerate(parts)}, as_double


def money_sum(df: DataFrame, column: str) -> Column:
    """Exact sum of a money column, returned as double."""
    parts, as_double = _money_parts(df, column)
    return as_double([F.sum(part) for part in parts.values()])


class _Sums:
    """The four weekly columns as integers that can be summed in several steps."""

    def __init__(self, weekly: DataFrame):
        self.money = {c: _money_parts(weekly, c) for c in ("order_total", "discount_total")}
        self.parts = {"order_count": F.col("order_count"), "loyalty_earned": F.col("loyalty_earned")}
        for parts, _ in self.money.values():
            self.parts |= parts

    def totals(self, total: Callable = lambda name: F.sum(name)) -> list:
        """The trailing sums, where total(name) sums an integer column of that name."""
        made = {c: as_double([total(name) for name in parts]) for c, (parts, as_double) in self.money.items()}
        return [total("order_count").alias("last12weeks_order_count"), made["order_total"].alias("last12weeks_order_total"),
                made["discount_total"].alias("last12weeks_discount_total"), total("loyalty_earned").alias("last12weeks_loyalty_earned")]


def sum_weekly_columns(df: DataFrame) -> list:
    """The four trailing sums. Money is summed exactly, then made double."""
    sums = _Sums(df)
    return sums.totals(lambda name: F.sum(sums.parts[name]))


def trailing_totals(weekly: DataFrame, as_of=DEFAULT_AS_OF,
                    weeks: int = TRAILING_WEEKS) -> DataFrame:
    """Per customer, sums of orders, spend, discount and points over the trailing window.

    Every window row counts as given (repeats and corrected versions too); NULLs
    are skipped and a sum of only NULLs is NULL.
    """
    window = trailing_window_filter(weekly, as_of, weeks)
    return window.groupBy(*KEYS).agg(*sum_weekly_columns(window))


def by_customer(rows: DataFrame, count: int) -> DataFrame:
    """About `count` rows, all of a customer's in one partition. The partitions grow in number, not in size."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // ROWS_PER_TASK)), *KEYS)


def _by_week(weekly: DataFrame, sums: _Sums) -> DataFrame:
    """One row per customer and week, however often rows repeat, in the same partition for all of a customer's weeks."""
    parts = [F.sum(part).alias(name) for name, part in sums.parts.items()]
    return by_customer(weekly.groupBy(*KEYS, "week_end_date").agg(*parts), weekly.count())


def _days_of_reports(report_dates: DataFrame, days_before: int, days_after: int, name: str) -> DataFrame:
    """Every report date beside each day, called `name`, from days_before earlier to days_after later.

    It is joined by broadcast, because its key (a date) has few values and a shuffle on it would put a whole
    week in one task; it holds at most days_before + days_after + 1 rows per calendar day of the history.
    """
    return F.broadcast(report_dates.select("report_date").where(F.col("report_date").isNotNull()).distinct().select(
        "report_date", F.explode(F.sequence(F.date_sub("report_date", days_before), F.date_add("report_date", days_after))).alias(name)))


def _paired_with_reports(weekly: DataFrame, report_dates: DataFrame, days_before: int, days_after: int) -> tuple[DataFrame, _Sums]:
    """Sums per customer and week beside every report date that the week end lies around.

    A week end W belongs to report date D from D - days_before to D + days_after, both inclusive.
    Rows are shuffled by customer before they are paired; sums per (report_date, customer) need no other shuffle.
    """
    sums = _Sums(weekly)
    return _by_week(weekly, sums).join(_days_of_reports(report_dates, days_before, days_after, "week_end_date"), "week_end_date"), sums


def windowed_totals(weekly: DataFrame, report_dates: DataFrame, weeks: int = TRAILING_WEEKS) -> DataFrame:
    """Trailing totals as of each `report_date` of `report_dates`, computed in one pass.

    For report date D the window holds week ends from D - 7*weeks days to D, both inclusive.
    A week is added to its customer's running totals on its last day and taken off again when the window has
    passed it. So a task sorts two rows per week, instead of keeping one per week and report date.
    """
    if any(isinstance(weekly.schema[c].dataType, T.FractionalType) and not isinstance(weekly.schema[c].dataType, T.DecimalType)
           for c in ("order_count", "order_total", "discount_total", "loyalty_earned")):
        # taking a floating-point number off again would leave a rounding error
        paired, sums = _paired_with_reports(weekly, report_dates, 7 * weeks, 0)
        return paired.groupBy("report_date", *KEYS).agg(*sums.totals())
    sums, span = _Sums(weekly), 7 * weeks
    changes = (_by_week(weekly.where(F.col("week_end_date").isNotNull()), sums)
               .withColumn("_sign", F.explode(F.array(F.lit(1), F.lit(-1))))
               .withColumn("_from", F.when(F.col("_sign") == 1, F.col("week_end_date")).otherwise(F.date_add("week_end_date", span + 1))))
    order = Window.partitionBy(*KEYS).orderBy("_from")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = [F.sum(F.col(name) * F.col("_sign")).over(so_far).alias(name) for name in sums.parts]
    known = [F.sum(F.when(F.col(name).isNotNull(), F.col("_sign"))).over(so_far).alias(f"_known_{name}") for name in sums.parts]
    # totals are made once per stretch between two changes, which may serve many report dates
    stretches = changes.select(*KEYS, "_from", F.lead("_from").over(order).alias("_until"), F.sum("_sign").over(so_far).alias("_weeks"),
                               *running, *known).where("_weeks > 0 and _from < _until").select(
        *KEYS, "_from", "_until", *sums.totals(lambda name: F.when(F.col(f"_known_{name}") > 0, F.col(name))))
    return (stretches.join(_days_of_reports(report_dates, span, 0, "_from"), "_from").where("report_date < _until")
            .select("report_date", *KEYS, *stretches.columns[4:]))


def totals_with_outcome(weekly: DataFrame, report_dates: DataFrame, weeks: int = TRAILING_WEEKS,
                        rule: WeeklyRule = WeeklyRule()) -> DataFrame:
    """Trailing totals as of each report date D, with what each customer did in as many weeks after it.

    `churned` is 1 if the weeks after D, up to D + 7*weeks days, hold no row of the customer, fewer
    orders than the rule's limit or less spent than its limit; a sum of only NULLs is below no limit.
    Only customers with a row in the trailing window are returned. Nothing but `churned` depends on rows after D.
    """
    span = 7 * weeks
    paired, sums = _paired_with_reports(weekly, report_dates, span, span)
    after = F.col("week_end_date") > F.col("report_date")
    before = sums.totals(lambda name: F.sum(F.when(~after, F.col(name))))
    orders, spent = sums.totals(lambda name: F.sum(F.when(after, F.col(name))))[:2]
    churned = ((F.count_if(after) == 0) | false_if_null(orders < F.lit(rule.order_limit)) | false_if_null(spent < F.lit(rule.spend_limit)))
    return (paired.groupBy("report_date", *KEYS).agg(*before, churned.cast("int").alias("churned"), F.count_if(~after).alias("_rows"))
            .where("_rows > 0").drop("_rows"))


def weeks_around(weekly: DataFrame, dates: list, weeks: int = TRAILING_WEEKS) -> DataFrame:
    """The weekly rows that totals_with_outcome needs for these report dates; the bounds reach the scan."""
    span = dt.timedelta(days=7 * weeks)
    return weekly.where(F.col("week_end_date").between(min(dates) - span, max(dates) + span))


def week_ends(weekly: DataFrame) -> DataFrame:
    """Every week end of the weekly table as a report date."""
    return weekly.select(F.col("week_end_date").alias("report_date")).distinct()
