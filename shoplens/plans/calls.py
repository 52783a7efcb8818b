"""Call-record jobs: parsing, the bucketed store, rollups, reports, fact loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.ids import extend_dimension
from shoplens.operators import calls as ops
from shoplens.session import run_dir, store_dir, use_utc
from shoplens.sinks.files import jdbc_report_append
from shoplens.sinks.versioned import VersionedTable
from shoplens.sources.calls import call_record_parse as parse_calls
from shoplens.sources.tables import read_table

REPORT_PHONE = "13000007919"


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return parse_calls(read_table(spark, data_dir, "call_log"))


def call_record_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid call lines as typed calls (caller, callee, start time, duration)."""
    return _calls(spark, data_dir)


def call_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid call plus its callee-side copy, so both parties find it under their number."""
    return ops.call_mirror(_calls(spark, data_dir))


def call_store_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls written partitioned by month and bucket, read back."""
    path = run_dir(spark, "call_store")
    ops.write_call_store(ops.call_store_rows(_calls(spark, data_dir)), path)
    store = ops.read_call_store(spark, path)
    return store.select("bucket", "month", "caller", "call_time", "callee", "flag", "duration")


def call_range_lookup(spark: SparkSession, data_dir: str, phone: str = REPORT_PHONE,
                      start: dt.datetime = dt.datetime(2024, 3, 10),
                      stop: dt.datetime = dt.datetime(2024, 3, 20)) -> DataFrame:
    """Store calls and their mirrors, then look one subscriber's range up,
    reading only the partitions the phone and months map to."""
    path = run_dir(spark, "call_store")
    ops.write_call_store(ops.call_store_rows(ops.call_mirror(_calls(spark, data_dir))), path)
    return ops.call_range_lookup(ops.read_call_store(spark, path), phone, start, stop)


def call_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call count and duration per phone by day, month and year, crediting both parties."""
    return ops.call_rollup(_calls(spark, data_dir))


def contact_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every phone seen in calls with its member name (NULL when unknown)."""
    return ops.contact_enrich(ops.call_phones(_calls(spark, data_dir)), read_table(spark, data_dir, "user_info"))


def call_report(spark: SparkSession, data_dir: str, phone: str = REPORT_PHONE, year: int = 2024,
                month: int | None = None) -> DataFrame:
    """One subscriber's call counts and durations with the subscriber's name: the
    months of a year or, with ``month``, the days of that month."""
    return ops.call_report(_calls(spark, data_dir), read_table(spark, data_dir, "user_info"), phone, year, month)


def call_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One subscriber's daily call counts and durations in March 2024."""
    return call_report(spark, data_dir, REPORT_PHONE, 2024, 3)


def fact_merge(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2024, 3, 16)) -> DataFrame:
    """Load the rollup of all calls into a fact table that already holds the
    rollup of calls before ``cutoff``, keeping stored values of known keys.
    Each load is written as a new version; the version being read stays."""
    calls = _calls(spark, data_dir)
    table = VersionedTable(spark, run_dir(spark, "call_facts"))
    ops.merge_into_versions(spark, table, ops.call_rollup(calls.where(F.col("call_time") < F.lit(cutoff))),
                            ops.ROLLUP_KEY, "keep")
    ops.merge_into_versions(spark, table, ops.call_rollup(calls), ops.ROLLUP_KEY, "keep")
    return table.read()


def call_analysis_job(spark: SparkSession, data_dir: str, jdbc_url: str | None = None,
                      jdbc_properties: dict | None = None, store: str | None = None) -> DataFrame:
    """Roll calls up per phone and date grain, resolve contact and date
    dimensions to stable ids, and insert the facts (keeping stored values of
    existing keys). With ``jdbc_url`` the facts are also appended to the
    ``tb_call`` table in batches of 500 rows."""
    rollup = ops.call_rollup(_calls(spark, data_dir)).persist()
    users = read_table(spark, data_dir, "user_info")
    out = store_dir(spark, "call_analysis", store)
    contacts_table = VersionedTable(spark, f"{out}/dimension_contact")
    dates_table = VersionedTable(spark, f"{out}/dimension_date")
    contacts = extend_dimension(contacts_table.read(), rollup.select("phone"), ["phone"])
    contacts = contacts.join(ops.contact_names(users), "phone", "left")
    contacts_table.write(contacts, 1 + (contacts_table.latest_version() or 0))
    dates = extend_dimension(dates_table.read(), rollup.select("year", "month", "day"), ["year", "month", "day"])
    dates_table.write(dates, 1 + (dates_table.latest_version() or 0))
    contacts, dates = contacts_table.read(), dates_table.read()
    facts = (rollup.join(contacts.select(F.col("id").alias("id_contact"), "phone"), "phone")
             .join(dates.select(F.col("id").alias("id_date"), "year", "month", "day"), ["year", "month", "day"])
             .select("id_contact", "id_date", "call_count", "duration_sum"))
    facts_table = VersionedTable(spark, f"{out}/tb_call")
    version = ops.merge_into_versions(spark, facts_table, facts, ["id_contact", "id_date"], "keep")
    stored = facts_table.read(version)
    if jdbc_url:
        jdbc_report_append(stored, jdbc_url, "tb_call", properties=jdbc_properties, batch_size=500)
    rollup.unpersist()
    return (stored.join(contacts.select(F.col("id").alias("id_contact"), "phone", "name"), "id_contact")
            .join(dates.select(F.col("id").alias("id_date"), "year", "month", "day"), "id_date")
            .select("phone", "name", "year", "month", "day", "call_count", "duration_sum"))
