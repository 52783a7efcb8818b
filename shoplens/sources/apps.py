"""Mobile upload envelopes: a JSON body of five arrays of log records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.jsontext import is_json_object

# Envelope arrays and the record kind each holds.
KINDS = [
    ("appStartupLogs", "startup"),
    ("appPageLogs", "page"),
    ("appEventLogs", "event"),
    ("appUsageLogs", "usage"),
    ("appErrorLogs", "error"),
]
# Fields shared by every record: (JSON name, column, type).
SHARED_FIELDS = [
    ("createdAtMs", "created_at_ms", "bigint"), ("appId", "app_id", "string"),
    ("tenantId", "tenant_id", "string"), ("deviceId", "device_id", "string"),
    ("appVersion", "app_version", "string"), ("appChannel", "app_channel", "string"),
    ("appPlatform", "app_platform", "string"), ("osType", "os_type", "string"),
    ("deviceStyle", "device_style", "string"),
]
# Fields of each kind: kind -> [(JSON name, column, type)].
KIND_FIELDS = {
    "startup": [("country", "country", "string"), ("province", "province", "string"),
                ("ipAddress", "ip_address", "string"), ("network", "network", "string"),
                ("carrier", "carrier", "string"), ("brand", "brand", "string"),
                ("screenSize", "screen_size", "string")],
    "page": [("pageId", "page_id", "string"), ("visitIndex", "visit_index", "int"),
             ("nextPage", "next_page", "string"), ("stayDurationSecs", "stay_duration_secs", "bigint")],
    "event": [("eventId", "event_id", "string"), ("eventDurationSecs", "event_duration_secs", "bigint"),
              ("paramKeyValueMap", "params", "map<string,string>")],
    "usage": [("singleUseDurationSecs", "single_use_duration_secs", "bigint"),
              ("singleUploadTraffic", "single_upload_traffic", "bigint"),
              ("singleDownloadTraffic", "single_download_traffic", "bigint")],
    "error": [("errorBrief", "error_brief", "string"), ("errorDetail", "error_detail", "string")],
}

_ARRAYS_SCHEMA = "struct<" + ", ".join(f"{name}: array<string>" for name, _ in KINDS) + ">"
_RECORD_SCHEMA = "struct<" + ", ".join(
    f"{js}: {tp}" for js, _, tp in SHARED_FIELDS + [f for fs in KIND_FIELDS.values() for f in fs]) + ">"


def body_valid(envelopes: DataFrame) -> DataFrame:
    """Every envelope with ``valid``: its body is exactly one JSON object."""
    return envelopes.withColumn("valid", is_json_object(F.col("body")))


def json_quarantine(envelopes: DataFrame) -> DataFrame:
    return body_valid(envelopes).select("received_ms", "client_ip", "valid")


def _tag(kind: str):
    return lambda r: F.struct(F.lit(kind).alias("log_type"), r.alias("record"))


def envelope_records(envelopes: DataFrame) -> DataFrame:
    """One row per record of a well-formed body: the envelope's columns,
    ``log_type`` and the record as compact JSON text (``record``). A missing
    array counts as empty."""
    arrays = F.from_json(F.col("body"), _ARRAYS_SCHEMA)
    tagged = F.concat(*[
        F.transform(F.coalesce(arrays[name], F.array().cast("array<string>")), _tag(kind))
        for name, kind in KINDS])
    keep = [c for c in envelopes.columns if c != "body"]
    return (body_valid(envelopes).where(F.col("valid"))
            .select(*keep, F.inline(tagged)))


def typed_records(records: DataFrame) -> DataFrame:
    """Records with shared and kind fields as snake_case columns; fields of
    other kinds are NULL."""
    parsed = records.withColumn("_r", F.from_json(F.col("record"), _RECORD_SCHEMA))
    cols = [F.col(f"_r.{js}").cast(tp).alias(col) for js, col, tp in SHARED_FIELDS]
    for kind, fields in KIND_FIELDS.items():
        cols += [F.when(F.col("log_type") == kind, F.col(f"_r.{js}").cast(tp)).alias(col)
                 for js, col, tp in fields]
    return parsed.select(*[c for c in records.columns if c != "record"], *cols)


def app_envelope_explode(envelopes: DataFrame) -> DataFrame:
    records = envelope_records(envelopes.select("received_ms", "body"))
    columns = ["received_ms", "log_type"] + [c for _, c, _ in SHARED_FIELDS] + \
        [c for fs in KIND_FIELDS.values() for _, c, _ in fs]
    return typed_records(records).select(*columns)
