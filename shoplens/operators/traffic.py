"""Web traffic reports: visitors by system and by place, and orders by day.

All take parsed tracking events (``ip, server_ms, event, params``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.web import OS_RULES, ipv4_number, os_of, param, present

PLACE = ["country", "province", "city"]
#: Order events and what they say of an order.
ORDER_STEPS = {"e_crt": "requested", "e_cs": "paid", "e_cr": "refunded"}
_AMOUNT = r"^[0-9]+(\.[0-9]+)?\z"


def _day(ms: str = "server_ms") -> Column:
    return F.to_date(F.timestamp_millis(ms))


def system_version(agent: Column) -> Column:
    """What follows the name of the operating system, as written but with dots
    (``17.2``); empty for Linux and unknown systems, or if nothing follows."""
    version = F.lit("")
    for words, label in reversed(OS_RULES):
        rest = F.substr(agent, F.instr(agent, words) + len(words))
        own = F.lit("") if label == "Linux" else F.translate(F.regexp_extract(rest, "^ ([^ ;)]*)", 1), "_", ".")
        version = F.when(F.contains(agent, F.lit(words)), own).otherwise(version)
    return version


def visitors_by_system(events: DataFrame) -> DataFrame:
    """Distinct visitors per UTC day, operating system and its version."""
    agent = param("b_iev")
    return (events.where(present("u_ud") & present("b_iev"))
            .groupBy(_day().alias("day"), os_of(agent).alias("os_name"), system_version(agent).alias("os_version"))
            .agg(F.count_distinct(param("u_ud")).alias("visitors")))


def places_of(addresses: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ip`` with the country, province and city of the narrowest range around it;
    of equally narrow ones the later counts. Addresses in no range are left out.

    ``ranges`` (``ip_from, ip_to`` and the place) may nest and overlap. They are cut
    at /16 borders, so that the join is an equality on the address prefix.
    """
    numbered = addresses.select("ip", ipv4_number(F.col("ip")).alias("number")).where(F.col("number").isNotNull()).distinct()
    prefixes = F.sequence(F.shiftright("ip_from", 16), F.shiftright("ip_to", 16))
    pieces = ranges.where(F.col("ip_from") <= F.col("ip_to")).select("*", F.explode(prefixes).alias("prefix"))
    around = (numbered.withColumn("prefix", F.shiftright("number", 16)).join(pieces, "prefix")
              .where(F.col("number").between(F.col("ip_from"), F.col("ip_to"))))
    narrowest = F.struct(F.col("ip_to") - F.col("ip_from"), -F.col("ip_from"))
    return around.groupBy("ip").agg(F.min_by(F.struct(*PLACE), narrowest).alias("place")).select("ip", "place.*")


def traffic_by_place(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Page views and distinct visitors per UTC day and place. Events that cannot
    be located count for a place of NULLs."""
    seen = (events.where(present("u_ud")).groupBy(_day().alias("day"), "ip", param("u_ud").alias("visitor"))
            .agg(F.count_if(F.col("event") == "e_pv").alias("page_views")))
    located = seen.join(places_of(seen.select("ip"), ranges), "ip", "left")
    return (located.groupBy("day", *PLACE, "visitor").agg(F.sum("page_views").alias("page_views"))
            .groupBy("day", *PLACE).agg(F.sum("page_views").alias("page_views"), F.count(F.lit(1)).alias("visitors")))


def order_revenue(events: DataFrame) -> DataFrame:
    """Orders requested, paid and refunded per UTC day, currency and payment type,
    and the amounts paid and refunded.

    An order counts once for each step, on the day it first took it. Currency,
    payment type and amount come from the order's first event that has all three.
    """
    amount = F.when(param("cua").rlike(_AMOUNT), param("cua").try_cast("decimal(30,8)"))
    steps = events.where(F.col("event").isin(*ORDER_STEPS) & present("oid")).select(
        param("oid").alias("order_id"), "event", "server_ms",
        F.when(amount.isNotNull() & present("cut") & present("pt"),
               F.struct("server_ms", amount.alias("amount"), param("cut").alias("currency"), param("pt").alias("payment_type"))).alias("terms"))
    orders = steps.groupBy("order_id").agg(
        F.min("terms").alias("terms"),
        *[F.min(F.when(F.col("event") == event, F.col("server_ms"))).alias(step) for event, step in ORDER_STEPS.items()])
    taken = F.array(*[F.struct(F.lit(step).alias("step"), F.col(step).alias("ms")) for step in ORDER_STEPS.values()])
    rows = orders.select("terms.currency", "terms.payment_type", "terms.amount", F.inline(taken)).where(F.col("ms").isNotNull())

    def total(step: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("step") == step, F.col("amount"))), F.lit(0)).cast("double").alias(f"{step}_amount")

    return rows.groupBy(_day("ms").alias("day"), "currency", "payment_type").agg(
        *[F.count_if(F.col("step") == step).alias(step) for step in ORDER_STEPS.values()], total("paid"), total("refunded"))
