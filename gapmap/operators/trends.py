"""Unmet bookings over time: dated lines, weekly trends, unusual days, late changes, and a forecast.

The export states only weekday and hour.  A line's date is that of the earliest hour among the files that
delivered it, so a correction changes the week of the line it corrects, not the week it arrived in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapmap.operators.cleaning import AUTO, classify_export, kept_rows, parts_for, resolve_day_mode, together
from gapmap.operators.files import file_slot
from gapmap.operators.filtering import default_filter, filter_condition
from gapmap.sources.snapshot import stored_lines
from gapmap.storage import settled

#: Weeks of history a forecast may average over, and past weeks it is tried on to choose among them.
SPANS = (1, 2, 4, 8, 12)
TRIALS = 4
#: Days that say what is usual for a cell.
USUAL_DAYS = 28


def dated_lines(raw: DataFrame, day_mode: str = AUTO) -> DataFrame:
    """The current version of every line of the opening view, with its `date`; lines without one are left out."""
    mode = resolve_day_mode(raw, day_mode)
    lines = stored_lines(raw)
    order = F.struct("exported_at", "export_file")
    current = together(lines, "row_id").groupBy("row_id").agg(
        F.max_by(F.struct(*(c for c in lines.columns if c != "row_id")), order).alias("line"),
        F.min(file_slot(F.col("export_file"))).cast("date").alias("date"),
    )
    dated = current.where("date is not null").select("row_id", "date", "line.*")
    typed = classify_export(dated, day_mode=mode, keep=("row_id", "date"), shuffled=True)
    return default_filter(kept_rows(typed, keep=("row_id", "date")))


def hourly_sums(lines: DataFrame) -> DataFrame:
    """`dated_lines` summed per cell, date and hour, which is all that trends and forecasts need of them."""
    return lines.groupBy("h3_cell", "date", "booking_hour").agg(F.sum("total_bookings").alias("total_bookings"))


def weekly_cell_trend(lines: DataFrame) -> DataFrame:
    """Per cell and week, without gaps: bookings, those of the week before, and the change.

    `lines` are `dated_lines` or their `hourly_sums`.  Weeks begin on Monday and run from the first to the last one that
    has a line in any cell.
    """
    week = F.trunc("date", "week").alias("week_start")
    sums = lines.groupBy("h3_cell", week).agg(F.sum("total_bookings").alias("bookings"))
    first, last = sums.agg(F.min("week_start"), F.max("week_start")).first()
    weeks = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 7 days"))
    calendar = sums.select("h3_cell").distinct().withColumn("week_start", F.explode(weeks))
    full = calendar.join(sums, ["h3_cell", "week_start"], "left").withColumn("bookings", F.coalesce("bookings", F.lit(0)))
    before = F.lag("bookings").over(Window.partitionBy("h3_cell").orderBy("week_start"))
    return full.withColumn("previous_bookings", before).withColumn("change", F.col("bookings") - F.col("previous_bookings"))


def _median(values: Column) -> Column:
    """The median of an array of `USUAL_DAYS` numbers; null for a shorter one."""
    ordered, half = F.array_sort(values), USUAL_DAYS // 2
    return F.when(F.size(values) == USUAL_DAYS, (F.get(ordered, F.lit(half - 1)) + F.get(ordered, F.lit(half))) / 2)


def unusual_days(lines: DataFrame) -> DataFrame:
    """Per cell and day, how far its bookings depart from those of the last four weeks.

    `lines` are `dated_lines` or their `hourly_sums`.  Dates without a line in any cell, such as outages of the feed, are no days;
    on other days a cell without lines has 0 bookings.  `usual` is the median of the 28 days before, and
    `spread` that of their distances from it; both are null on the first 28 days.  `score` is the departure
    in spreads, null where the spread is 0.
    """
    sums = settled(lines.groupBy("h3_cell", F.col("date").alias("day")).agg(F.sum("total_bookings").alias("bookings")))
    first, last = sums.agg(F.min("day"), F.max("day")).first()
    dates = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    calendar = sums.select("h3_cell").distinct().withColumn("day", F.explode(dates))
    calendar = calendar.join(F.broadcast(sums.select("day").distinct()), "day", "left_semi")  # a row per date at most
    full = calendar.join(sums, ["h3_cell", "day"], "left").withColumn("bookings", F.coalesce("bookings", F.lit(0)))
    before = Window.partitionBy("h3_cell").orderBy("day").rowsBetween(-USUAL_DAYS, -1)
    known = full.withColumn("_before", F.collect_list(F.col("bookings").cast("double")).over(before))
    known = known.withColumn("usual", _median(F.col("_before")))
    known = known.withColumn("spread", _median(F.transform("_before", lambda n: F.abs(n - F.col("usual")))))
    score = F.try_divide(F.col("bookings") - F.col("usual"), F.col("spread"))
    return known.select("h3_cell", "day", "bookings", "usual", "spread", score.alias("score"))


def figure_settling(raw: DataFrame, day_mode: str = AUTO) -> DataFrame:
    """How the bookings of each date changed with every later date on which lines of it were exported.

    Each version of a line adds the difference to the version before it, on the date it was exported; a
    version that the opening view leaves out counts as 0.  So one pass over the lines gives every past
    state.  `settled` is the share of the final figure that was known, null when that is 0.
    """
    typed = classify_export(raw, day_mode=day_mode, keep=("row_id", "export_file", "exported_at"))
    counted = F.when(F.col("reject_reason").isNull() & filter_condition(), F.col("total_bookings")).otherwise(0)
    line = Window.partitionBy("row_id")  # as many rows as files that deliver or correct the line
    counts = typed.select("row_id", "export_file", "exported_at", counted.alias("counted"))
    versions = counts.repartition(parts_for(raw), "row_id").select(
        F.min(file_slot(F.col("export_file"))).over(line).cast("date").alias("booking_date"),
        F.col("exported_at").cast("date").alias("known_date"),
        (F.col("counted") - F.lag("counted", 1, 0).over(line.orderBy("exported_at", "export_file"))).alias("change"),
    )
    changes = versions.where("booking_date is not null").groupBy("booking_date", "known_date").agg(F.sum("change").alias("change"))
    date = Window.partitionBy("booking_date")
    so_far = F.sum("change").over(date.orderBy("known_date"))
    known = changes.select("booking_date", "known_date", so_far.alias("bookings"), "change", F.sum("change").over(date).alias("final_bookings"))
    return known.withColumn("settled", F.try_divide("bookings", "final_bookings"))


def forecast_week(lines: DataFrame, begin: dt.date) -> DataFrame:
    """Expected bookings per cell and hour in the seven days from `begin`, from the lines before it.

    Every cell with such a line gets all 24 hours.  The forecast is the mean of the last weeks; over how
    many is decided by how well each choice would have foretold the weeks before.
    """
    known = lines.where(F.col("date") < F.lit(begin))
    back = F.floor((F.datediff(F.lit(begin), "date") - 1) / 7).cast("int")  # 0 is the week before
    weeks = max(SPANS) + TRIALS
    recent = known.groupBy("h3_cell", "booking_hour").agg(
        *(F.coalesce(F.sum(F.when(back == n, F.col("total_bookings"))), F.lit(0)).cast("double").alias(f"w{n}") for n in range(weeks))
    )
    span = known.agg(F.min("date")).first()[0]
    covered = max(1, (begin - span).days // 7) if span else 1  # whole weeks of history

    def mean(first: int, count: int):
        count = max(1, min(count, covered - first))
        return sum((F.col(f"w{first + n}") for n in range(1, count)), F.col(f"w{first}")) / count

    trials = range(min(TRIALS, covered - 1))
    best = 1
    if trials:
        errors = recent.agg(*(sum(F.sum(F.pow(F.col(f"w{t}") - mean(t + 1, span), F.lit(2))) for t in trials).alias(str(span)) for span in SPANS)).first()
        best = min(SPANS, key=lambda span: (errors[str(span)] or 0.0, span))
    hours = known.select("h3_cell").distinct().withColumn("booking_hour", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))))
    return hours.join(recent.select("h3_cell", "booking_hour", mean(0, best).alias("forecast")), ["h3_cell", "booking_hour"], "left").fillna(0.0, ["forecast"])


def backtest(lines: DataFrame) -> DataFrame:
    """The forecast of the last seven days from all lines before them, beside what came true."""
    latest = lines.agg(F.max("date")).first()[0]
    begin = (latest or dt.date(1970, 1, 7)) - dt.timedelta(days=6)
    actual = lines.where(F.col("date") >= F.lit(begin)).groupBy("h3_cell", "booking_hour").agg(F.sum("total_bookings").alias("actual"))
    return forecast_week(lines, begin).join(actual, ["h3_cell", "booking_hour"], "left").fillna(0, ["actual"])
