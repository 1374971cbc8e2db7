"""When customers churned and came back, and how long they stayed, from their weekly history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.dates import TRAILING_WEEKS
from churnwise.operators.features import KEYS, by_customer, windowed_totals
from churnwise.operators.labels import weekly_condition
from churnwise.operators.validation import WEEKLY_KEYS, weekly_valid
from churnwise.profiles import WeeklyRule

#: Report dates that are marked in one 64-bit integer.
_BITS = 60


def churn_periods(weekly: DataFrame, first: dt.date, last: dt.date, weeks: int = TRAILING_WEEKS, rule: WeeklyRule = WeeklyRule()) -> DataFrame:
    """Per customer, the first Sunday at which it is observed and its churned periods since then.

    Report dates are the Sundays from first to last, which are Sundays themselves. A customer is observed once its first row is
    7*weeks days old, and churned when the trailing window holds no row of it, too few orders or too
    little money. `periods` lists each longest run of churned report dates: churned_from, returned_on (NULL while it
    lasts) and weeks. Only dates at which a customer was active are kept, at most one per report date.
    """
    session, week, count = weekly.sparkSession, dt.timedelta(days=7), (last - first).days // 7 + 1
    dates = session.range(count).select(F.date_add(F.lit(first), (F.col("id") * 7).cast("int")).alias("report_date"))
    # one bit per report date: integers are aggregated in place, while lists of dates would be sorted and spilled
    number = (F.datediff("report_date", F.lit(first)) / 7).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), number % _BITS)
    words = [F.bit_or(F.when(F.floor(number / _BITS) == k, bit).otherwise(F.lit(0).cast("long"))) for k in range(-(-count // _BITS))]
    marked = windowed_totals(weekly, dates, weeks).where(~weekly_condition(rule)).groupBy(*KEYS).agg(F.array(*words).alias("words"))
    is_active = lambda k: F.getbit(F.get("words", F.floor(k / _BITS).cast("int")), k % _BITS) == 1
    active = marked.select(*KEYS, F.transform(F.filter(F.sequence(F.lit(0), F.lit(count - 1)), is_active),
                                              lambda k: F.date_add(F.lit(first), k * 7)).alias("active"))
    begins = weekly.groupBy(*KEYS).agg(F.min("week_end_date").alias("begins")).select(
        *KEYS, F.next_day(F.greatest(F.date_add("begins", 7 * weeks), F.lit(first)) - F.expr("interval 1 day"), "Sunday").alias("observed_from"))
    known = begins.where(F.col("observed_from") <= F.lit(last)).join(active, KEYS, "left")
    # active dates between the Sundays just outside the observed time; a churned period is a gap between two of them
    seen = F.filter(F.coalesce("active", F.array().cast("array<date>")), lambda d: d >= F.col("observed_from"))
    marks = known.withColumn("marks", F.array_sort(F.concat(F.array(F.date_sub("observed_from", 7), F.lit(last + week)), seen)))
    steps = F.zip_with(F.slice("marks", F.lit(1), F.size("marks") - 1), F.slice("marks", F.lit(2), F.size("marks") - 1), lambda a, b: F.struct(
        F.date_add(a, 7).alias("churned_from"), F.when(b <= F.lit(last), b).alias("returned_on"), (F.datediff(b, a) / 7 - 1).cast("long").alias("weeks")))
    return marks.select(*KEYS, "observed_from", F.filter(steps, lambda p: p["weeks"] > 0).alias("periods"))


def survival(periods: DataFrame, last: dt.date) -> DataFrame:
    """Per company and number of weeks since a customer was first observed, the share not yet churned.

    Customers who never churned count until `last` and are then censored: the share is the product, over
    all weeks so far, of 1 - churned / at_risk. Returns company_id, week, at_risk, churned, censored and survival.
    """
    left = F.get("periods", F.lit(0))["churned_from"]
    ended = (F.datediff(F.coalesce(left, F.lit(last)), "observed_from") / 7).cast("long")
    events = periods.groupBy("company_id", ended.alias("week")).agg(F.count(left).alias("churned"), F.count_if(left.isNull()).alias("censored"))
    # the events of a company are one map, at most one entry per report date: joined to themselves, they would be worked out twice
    found = events.groupBy("company_id").agg(F.max("week").alias("longest"), F.map_from_entries(
        F.collect_list(F.struct("week", F.struct("churned", "censored")))).alias("events"))
    weeks = found.select("company_id", "events", F.explode(F.sequence(F.lit(0).cast("long"), "longest")).alias("week")).select(
        "company_id", "week", *[F.coalesce(F.try_element_at("events", F.col("week"))[c], F.lit(0).cast("long")).alias(c) for c in ("churned", "censored")])
    order = Window.partitionBy("company_id").orderBy("week")
    later = order.rowsBetween(0, Window.unboundedFollowing)
    risk = weeks.withColumn("at_risk", F.sum(F.col("churned") + F.col("censored")).over(later))
    return risk.select("company_id", "week", "at_risk", "churned", "censored",
                       F.product(1 - F.col("churned") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("survival"))


def restated_reports(weekly: DataFrame, first: dt.date, last: dt.date, wait_days: int = 2, weeks: int = TRAILING_WEEKS,
                     rule: WeeklyRule = WeeklyRule()) -> DataFrame:
    """Per Sunday from first to last, what its report said `wait_days` later ("then") and what it says today ("now").

    Of each customer's week, a report uses the valid version that was loaded last by its time. A version counts from its
    loading until the next one's, so both readings come from one pass over the versions. Dates without rows give zeros.
    """
    dates = weekly.sparkSession.range((last - first).days // 7 + 1).select(F.date_add(F.lit(first), (F.col("id") * 7).cast("int")).alias("report_date"))
    versions = weekly_valid(weekly).select(*WEEKLY_KEYS, "loaded_at", "order_count", "order_total").distinct()
    replaced = F.lead("loaded_at").over(Window.partitionBy(*WEEKLY_KEYS).orderBy("loaded_at"))
    each = by_customer(versions, weekly.count()).withColumn("replaced_at", replaced).select("*", F.explode(F.sequence(
        "week_end_date", F.date_add("week_end_date", 7 * weeks), F.expr("interval 7 days"))).alias("report_date"))
    read_at = F.date_add("report_date", wait_days).cast("timestamp_ntz")
    now = F.col("replaced_at").isNull()
    then = (F.col("loaded_at") < read_at) & (now | (F.col("replaced_at") >= read_at))

    def reading(name: str, used: Column) -> list:
        return [F.count_if(used).alias(f"rows_{name}"), F.sum(F.when(used, F.col("order_count"))).alias(f"orders_{name}"),
                F.sum(F.when(used, F.col("order_total"))).alias(f"spent_{name}")]

    totals = each.where(F.col("report_date").between(first, last) & (then | now)).groupBy("report_date", *KEYS).agg(*reading("then", then), *reading("now", now))
    there = {name: F.col(f"rows_{name}") > 0 for name in ("then", "now")}
    churned = {name: there[name] & ((F.col(f"orders_{name}") < rule.order_limit) | (F.col(f"spent_{name}") < rule.spend_limit)) for name in there}
    money = "decimal(38,2)"
    counts = totals.groupBy("report_date").agg(
        *[F.count_if(there[n]).alias(f"customers_{n}") for n in there], *[F.count_if(churned[n]).alias(f"churned_{n}") for n in there],
        F.count_if(there["then"] & (churned["then"] != churned["now"])).alias("relabelled"),
        *[F.sum(f"spent_{n}").cast(money).alias(f"order_total_{n}") for n in there])
    found = dates.join(counts, "report_date", "left")
    return found.select("report_date", *[F.coalesce(c, F.lit(0).cast(counts.schema[c].dataType)).alias(c) for c in counts.columns[1:]])
