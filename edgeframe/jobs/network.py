"""Reports on a network of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_A_DAY = 86_400_000_000


def growth_report(links: DataFrame) -> DataFrame:
    """Per calendar month in UTC: new links, new, active and returning people, and running totals.

    ``links`` has link_id, src, dst and created_at; copies of a link count once.
    Returning people made a link in the month before as well.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("created_at") / F.lit(MICROS_A_DAY)).cast("int"))
    dated = links.select("link_id", "src", "dst", F.trunc(day, "month").alias("month"))
    made = dated.select("link_id", "month").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("new_links"))
    active = dated.select("month", "src").distinct()
    before = active.select(F.add_months("month", 1).alias("month"), "src", F.lit(1).alias("before"))
    people = active.join(before, ["month", "src"], "left").groupBy("month").agg(
        F.count(F.lit(1)).alias("active_people"), F.count("before").alias("returning_people")
    )
    ends = dated.select(F.explode(F.array("src", "dst")).alias("id"), "month").groupBy("id").agg(F.min("month").alias("month"))
    new = ends.groupBy("month").agg(F.count(F.lit(1)).alias("new_people"))
    months = made.join(people, "month").join(new, "month", "left").fillna(0, "new_people")
    so_far = Window.orderBy("month")  # one row for each month
    return months.withColumns({"total_links": F.sum("new_links").over(so_far), "total_people": F.sum("new_people").over(so_far)})
