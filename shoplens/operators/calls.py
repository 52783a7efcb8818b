"""Call records: mirrors, the bucketed store, rollups, names and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sinks.files import read_back
from shoplens.sinks.versioned import VersionedTable

CALL_COLUMNS = ["caller", "callee", "call_time", "duration", "flag"]
STORE_KEY = ["caller", "call_time", "callee", "flag", "duration"]
ROLLUP_KEY = ["phone", "year", "month", "day"]
# Stored call rows; partition values are read back with these types ('01' stays text).
STORE_SCHEMA = ("caller string, call_time timestamp, callee string, flag int, duration int, "
                "month int, bucket string")


def call_mirror(calls: DataFrame) -> DataFrame:
    """Each flag-1 call plus a callee-side copy (parties swapped, flag 0).
    Copies are never mirrored again."""
    originals = calls.where(F.col("flag") == 1).select(*CALL_COLUMNS)
    mirrors = originals.select(F.col("callee").alias("caller"), F.col("caller").alias("callee"),
                               "call_time", "duration", F.lit(0).alias("flag"))
    return calls.select(*CALL_COLUMNS).unionByName(mirrors)


def call_month(call_time: F.Column) -> F.Column:
    return F.date_format(call_time, "yyyyMM").cast("int")


def call_bucket(phone: F.Column, month: F.Column, buckets: int = 6) -> F.Column:
    """Bucket of a subscriber-month: (last four digits XOR yyyyMM) mod buckets,
    two digits. Keeps one subscriber's month in one bucket."""
    last4 = F.substring(phone, -4, 4).try_cast("int")
    return F.lpad(F.pmod(last4.bitwiseXOR(month), F.lit(buckets)).cast("string"), 2, "0")


def bucket_of(phone: str, month: int, buckets: int = 6) -> str:
    """The same bucket computed for a literal phone and month."""
    return f"{(int(phone[-4:]) ^ month) % buckets:02d}"


def call_store_rows(calls: DataFrame, buckets: int = 6) -> DataFrame:
    """Store rows: month and bucket added, identical calls collapsed."""
    month = call_month(F.col("call_time"))
    return (calls.dropDuplicates(STORE_KEY)
            .select(call_bucket(F.col("caller"), month, buckets).alias("bucket"), month.alias("month"),
                    "caller", "call_time", "callee", "flag", "duration"))


def write_call_store(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write partitioned by month and bucket, sorted by phone and time within
    files. Range partitioning on the sort key spreads a big month-bucket over
    many tasks, each writing sorted files."""
    (rows.repartitionByRange("month", "bucket", "caller", "call_time")
     .sortWithinPartitions("month", "bucket", "caller", "call_time")
     .write.mode(mode).partitionBy("month", "bucket").parquet(path))


def read_call_store(spark: SparkSession, path: str) -> DataFrame:
    return read_back(spark, path, STORE_SCHEMA)


def months_between(start: dt.datetime, stop: dt.datetime) -> list[int]:
    """yyyyMM of every month overlapping [start, stop)."""
    months, year, month = [], start.year, start.month
    while dt.datetime(year, month, 1) < stop:
        months.append(year * 100 + month)
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return months


def call_range_lookup(store: DataFrame, phone: str, start: dt.datetime, stop: dt.datetime,
                      buckets: int = 6) -> DataFrame:
    """One subscriber's stored calls with start <= call_time < stop. Only the
    (month, bucket) partitions the phone maps to are listed and read."""
    partitions = F.lit(False)
    for month in months_between(start, stop):
        partitions = partitions | ((F.col("month") == month) & (F.col("bucket") == bucket_of(phone, month, buckets)))
    return (store.where(partitions)
            .where((F.col("caller") == phone) & (F.col("call_time") >= F.lit(start))
                   & (F.col("call_time") < F.lit(stop)))
            .select(*CALL_COLUMNS))


def _credited(calls: DataFrame) -> DataFrame:
    """Distinct flag-1 calls credited once to each party (a self-call twice)."""
    distinct = calls.where(F.col("flag") == 1).dropDuplicates(["caller", "callee", "call_time", "duration"])
    return distinct.select(F.explode(F.array("caller", "callee")).alias("phone"),
                           F.year("call_time").alias("year"), F.month("call_time").alias("month"),
                           F.dayofmonth("call_time").alias("day"), "duration")


def call_rollup(calls: DataFrame) -> DataFrame:
    """Call count and duration per phone by (year, month, day), (year, month)
    and year; rolled-up parts are -1. One scan, three grouping sets."""
    credited = _credited(calls)
    grouped = credited.groupingSets(
        [["phone", "year", "month", "day"], ["phone", "year", "month"], ["phone", "year"]],
        "phone", "year", "month", "day")
    agg = grouped.agg(F.count(F.lit(1)).alias("call_count"), F.sum("duration").cast("bigint").alias("duration_sum"))
    return agg.select("phone", F.col("year").cast("int").alias("year"),
                      F.coalesce(F.col("month"), F.lit(-1)).cast("int").alias("month"),
                      F.coalesce(F.col("day"), F.lit(-1)).cast("int").alias("day"),
                      "call_count", "duration_sum")


def contact_names(users: DataFrame) -> DataFrame:
    """Name per phone; several members with one phone resolve to the smallest id."""
    return (users.where(F.col("phone").isNotNull())
            .groupBy("phone").agg(F.min_by("name", "user_id").alias("name")))


def contact_enrich(phones: DataFrame, users: DataFrame, ids: list | None = None) -> DataFrame:
    """Phones with their member name; unknown phones keep NULL."""
    if ids is not None:
        phones = phones.where(F.col("phone").isin(ids))
    return phones.join(contact_names(users), "phone", "left")


def call_phones(calls: DataFrame) -> DataFrame:
    return calls.select(F.explode(F.array("caller", "callee")).alias("phone")).distinct()


def call_report(calls: DataFrame, users: DataFrame, phone: str, year: int,
                month: int | None = None) -> DataFrame:
    """A subscriber's monthly rows of one year, or daily rows of one month, with
    name and in order of time.
    Calls are narrowed to the phone before the rollup."""
    mine = calls.where((F.col("caller") == phone) | (F.col("callee") == phone))
    chosen = (F.col("phone") == phone) & (F.col("year") == year)
    grain = ["year", "month"]
    if month is not None:
        chosen, grain = chosen & (F.col("month") == month), [*grain, "day"]
    periods = (_credited(mine).where(chosen).groupBy("phone", *grain)
               .agg(F.count(F.lit(1)).alias("call_count"), F.sum("duration").cast("bigint").alias("duration_sum")))
    named = periods.join(contact_names(users).where(F.col("phone") == phone), "phone", "left")
    return (named.select("phone", "name", *[F.col(c).cast("int").alias(c) for c in grain], "call_count", "duration_sum")
            .orderBy(*grain))


def fact_merge(existing: DataFrame | None, incoming: DataFrame, keys: list[str],
               on_match: str = "keep") -> DataFrame:
    """Keyed load. ``keep`` inserts only unseen keys; ``replace`` overwrites
    the values of existing keys."""
    if existing is None:
        return incoming
    if on_match == "keep":
        return existing.unionByName(incoming.join(existing.select(*keys), keys, "left_anti"))
    if on_match == "replace":
        return incoming.unionByName(existing.join(incoming.select(*keys), keys, "left_anti"))
    raise ValueError(f"unknown on_match: {on_match}")


def merge_into_versions(spark: SparkSession, table: VersionedTable, incoming: DataFrame,
                        keys: list[str], on_match: str = "keep") -> int:
    """Merge into the newest version and write the result as the next one."""
    current = table.latest_version()
    merged = fact_merge(table.read(current) if current is not None else None, incoming, keys, on_match)
    version = 1 if current is None else current + 1
    table.write(merged, version)
    return version


_CALLS_SQL = """
  SELECT DISTINCT trim(p[1]) AS caller, trim(p[2]) AS callee, strptime(trim(p[3]), '%Y-%m-%d %H:%M:%S') AS t,
         CAST(trim(p[4]) AS INTEGER) AS duration
  FROM (SELECT string_split(line, ',') AS p FROM call_log)
  WHERE len(p) = 4 AND try_strptime(trim(p[3]), '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(trim(p[3]), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND regexp_full_match(trim(p[4]), '[0-9]+')
"""

_CREDITED_SQL = f"""
  SELECT caller AS phone, t, duration FROM ({_CALLS_SQL})
  UNION ALL SELECT callee, t, duration FROM ({_CALLS_SQL})
"""

CALL_ROLLUP_SQL = f"""
WITH c AS (SELECT phone, year(t) AS y, month(t) AS m, day(t) AS d, duration FROM ({_CREDITED_SQL}))
SELECT phone, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, CAST(d AS INTEGER) AS day,
       count(*) AS call_count, CAST(sum(duration) AS BIGINT) AS duration_sum FROM c GROUP BY 1, 2, 3, 4
UNION ALL
SELECT phone, y, m, -1, count(*), sum(duration) FROM c GROUP BY 1, 2, 3
UNION ALL
SELECT phone, y, -1, -1, count(*), sum(duration) FROM c GROUP BY 1, 2
"""

_NAMES_SQL = "SELECT phone, arg_min(name, user_id) AS name FROM user_info WHERE phone IS NOT NULL GROUP BY 1"

CONTACT_ENRICH_SQL = f"""
WITH p AS (SELECT DISTINCT phone FROM ({_CREDITED_SQL}))
SELECT p.phone, n.name FROM p LEFT JOIN ({_NAMES_SQL}) n USING (phone)
"""

CALL_REPORT_SQL = f"""
SELECT r.phone, n.name, r.year, r.month, r.call_count, r.duration_sum
FROM ({CALL_ROLLUP_SQL}) r LEFT JOIN ({_NAMES_SQL}) n USING (phone)
WHERE r.phone = '13000007919' AND r.year = 2024 AND r.month <> -1 AND r.day = -1
"""

CALL_DAY_REPORT_SQL = f"""
SELECT r.phone, n.name, r.year, r.month, r.day, r.call_count, r.duration_sum
FROM ({CALL_ROLLUP_SQL}) r LEFT JOIN ({_NAMES_SQL}) n USING (phone)
WHERE r.phone = '13000007919' AND r.year = 2024 AND r.month = 3 AND r.day <> -1
"""

CALL_ANALYSIS_SQL = f"""
SELECT r.phone, n.name, r.year, r.month, r.day, r.call_count, r.duration_sum
FROM ({CALL_ROLLUP_SQL}) r LEFT JOIN ({_NAMES_SQL}) n USING (phone)
"""

CALL_MIRROR_SQL = """
WITH c AS (
  SELECT trim(p[1]) AS caller, trim(p[2]) AS callee, strptime(trim(p[3]), '%Y-%m-%d %H:%M:%S') AS call_time,
         CAST(trim(p[4]) AS INTEGER) AS duration
  FROM (SELECT string_split(line, ',') AS p FROM call_log)
  WHERE len(p) = 4 AND try_strptime(trim(p[3]), '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(trim(p[3]), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND regexp_full_match(trim(p[4]), '[0-9]+')
)
SELECT caller, callee, call_time, duration, 1 AS flag FROM c
UNION ALL SELECT callee, caller, call_time, duration, 0 FROM c
"""

CALL_STORE_BUCKETED_SQL = """
WITH c AS (
  SELECT DISTINCT trim(p[1]) AS caller, trim(p[2]) AS callee, strptime(trim(p[3]), '%Y-%m-%d %H:%M:%S') AS call_time,
         CAST(trim(p[4]) AS INTEGER) AS duration, 1 AS flag
  FROM (SELECT string_split(line, ',') AS p FROM call_log)
  WHERE len(p) = 4 AND try_strptime(trim(p[3]), '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(trim(p[3]), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND regexp_full_match(trim(p[4]), '[0-9]+')
)
SELECT lpad(CAST(xor(TRY_CAST(right(caller, 4) AS INTEGER), CAST(strftime(call_time, '%Y%m') AS INTEGER)) % 6 AS VARCHAR), 2, '0') AS bucket,
       CAST(strftime(call_time, '%Y%m') AS INTEGER) AS month, caller, call_time, callee, flag, duration
FROM c
"""

CALL_RANGE_LOOKUP_SQL = f"""
SELECT DISTINCT caller, callee, call_time, duration, flag FROM ({CALL_MIRROR_SQL})
WHERE caller = '13000007919' AND call_time >= TIMESTAMP '2024-03-10 00:00:00' AND call_time < TIMESTAMP '2024-03-20 00:00:00'
"""

FACT_MERGE_SQL = f"""
WITH c AS (SELECT * FROM ({_CALLS_SQL})),
old AS (
  SELECT phone, year(t) AS y, month(t) AS m, day(t) AS d, duration FROM (
    SELECT caller AS phone, t, duration FROM c WHERE t < TIMESTAMP '2024-03-16 00:00:00'
    UNION ALL SELECT callee, t, duration FROM c WHERE t < TIMESTAMP '2024-03-16 00:00:00')
), ex AS (
  SELECT phone, y, m, d, count(*) AS n, sum(duration) AS s FROM old GROUP BY 1, 2, 3, 4
  UNION ALL SELECT phone, y, m, -1, count(*), sum(duration) FROM old GROUP BY 1, 2, 3
  UNION ALL SELECT phone, y, -1, -1, count(*), sum(duration) FROM old GROUP BY 1, 2
), inc AS ({CALL_ROLLUP_SQL})
SELECT phone, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, CAST(d AS INTEGER) AS day,
       n AS call_count, CAST(s AS BIGINT) AS duration_sum FROM ex
UNION ALL
SELECT * FROM inc WHERE NOT EXISTS (
  SELECT 1 FROM ex WHERE ex.phone = inc.phone AND ex.y = inc.year AND ex.m = inc.month AND ex.d = inc.day)
"""

CALL_STREAM_INGEST_SQL = """
WITH c AS (
  SELECT DISTINCT trim(p[1]) AS caller, trim(p[2]) AS callee, strptime(trim(p[3]), '%Y-%m-%d %H:%M:%S') AS call_time,
         CAST(trim(p[4]) AS INTEGER) AS duration
  FROM (SELECT string_split(line, ',') AS p FROM call_log)
  WHERE len(p) = 4 AND try_strptime(trim(p[3]), '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(trim(p[3]), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND regexp_full_match(trim(p[4]), '[0-9]+')
), s AS (
  SELECT caller, callee, call_time, duration, 1 AS flag FROM c
  UNION SELECT callee, caller, call_time, duration, 0 FROM c
)
SELECT lpad(CAST(xor(TRY_CAST(right(caller, 4) AS INTEGER), CAST(strftime(call_time, '%Y%m') AS INTEGER)) % 6 AS VARCHAR), 2, '0') AS bucket,
       CAST(strftime(call_time, '%Y%m') AS INTEGER) AS month, caller, call_time, callee, flag, duration
FROM s
"""
