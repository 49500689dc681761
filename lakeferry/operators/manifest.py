"""Transform copy requests into a manifest with one row per object to copy.

A request is a row with ``request_id``, ``caller``, ``received_at`` (UTC, without time zone) and a JSON
``payload``. Each entry specifies a source and a target URI and may override the request's options.
Every step is a projection, so the only shuffle comes from deduplicating redelivered requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions import payloads, uris
from lakeferry.functions.arithmetic import utc_now
from lakeferry.scaling import evaluate_once
from lakeferry.session import prepare_session

REQUEST_SCHEMA = (
    "request_id bigint, caller string, received_at timestamp_ntz, payload string"
)
SIDES = ("source", "target")
OPTIONS = ("chunk_size", "max_workers", "checksum", "kms_key_arn")
ENTRY_KEY = ("request_id", "object_no")
# When several entries write to the same target, the last in this order takes precedence.
ENTRY_ORDER = ("received_at", *ENTRY_KEY)

# Time zone for rendering URI templates, and status codes for accepted and rejected requests.
TEMPLATE_ZONE = "US/Eastern"
ACCEPTED = 200
REJECTED = 400


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests by ``request_id``."""
    return requests.dropDuplicates(["request_id"])


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``errors``, ``status_code`` and the parsed ``body``. Any error rejects the whole request."""
    prepare_session(requests.sparkSession)
    parsed = evaluate_once(requests, document=payloads.parse_document("payload"))
    parsed = evaluate_once(parsed, body=payloads.extract_request_body("document"))
    validated = evaluate_once(
        parsed, errors=payloads.find_payload_violations("payload", "document", "body")
    )
    is_valid = F.size("errors") == 0
    return validated.drop("document").withColumns(
        {
            "status_code": F.when(is_valid, ACCEPTED).otherwise(REJECTED),
            "body": F.when(is_valid, F.col("body")),
        }
    )


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Select invalid requests and their errors for quarantine."""
    return validated.where(F.col("status_code") == REJECTED).select(
        "request_id", "caller", "received_at", "payload", "errors"
    )


def expand_manifest(validated: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """Explode requests into entries with a 1-based ``object_no``. Rejected requests, if kept, get one row numbered 0."""
    explode = F.posexplode_outer if keep_rejected else F.posexplode
    request_cols = ["request_id", "caller", "received_at", "status_code", "errors"]
    entries = validated.select(
        *request_cols,
        "body.defaults",
        explode("body.objects").alias("position", "entry"),
    )
    return entries.selectExpr(
        *request_cols,
        "coalesce(position + 1L, 0L) AS object_no",
        *[f"cast(entry.{side}_uri AS string) AS {side}_template" for side in SIDES],
        "entry",
        "defaults",
    )


def resolve_options(manifest: DataFrame) -> DataFrame:
    """Resolve each option in order of precedence: entry value, request default, built-in default."""
    return manifest.withColumns(payloads.resolved_options("entry", "defaults")).drop(
        "entry", "defaults"
    )


def assign_encryption(manifest: DataFrame) -> DataFrame:
    """Add the ``encryption`` mode. A malformed KMS key falls back to the default mode but stays in ``kms_key_arn``."""
    return manifest.withColumn("encryption", payloads.encryption_mode("kms_key_arn"))


def render_uris(manifest: DataFrame, timezone: str = TEMPLATE_ZONE) -> DataFrame:
    """Add ``source_uri`` and ``target_uri``, null where a template is malformed.

    Templates use the request's ``received_at`` timestamp, so a retry renders the same URIs.
    """
    with_local_time = manifest.withColumn(
        "clock", F.convert_timezone(F.lit("UTC"), F.lit(timezone), "received_at")
    )
    uri_cols = {
        f"{side}_uri": uris.render_template(f"{side}_template", "clock")
        for side in SIDES
    }
    return evaluate_once(with_local_time, **uri_cols).drop("clock")


def split_uris(manifest: DataFrame) -> DataFrame:
    """Add source and target ``_bucket``, ``_key`` and ``_path`` columns; the path is null if bucket or key is empty."""
    buckets = {f"{side}_bucket": uris.uri_bucket(f"{side}_uri") for side in SIDES}
    keys = {f"{side}_key": uris.uri_key(f"{side}_uri") for side in SIDES}
    paths = {
        f"{side}_path": uris.object_path(f"{side}_bucket", f"{side}_key")
        for side in SIDES
    }
    return evaluate_once(manifest, **buckets, **keys).withColumns(paths)


def build_manifest(
    requests: DataFrame, timezone: str = TEMPLATE_ZONE, keep_rejected: bool = False
) -> DataFrame:
    """Build manifest entries with options, encryption, URIs and paths from deduplicated requests."""
    entries = expand_manifest(validate_requests(requests), keep_rejected)
    return split_uris(
        render_uris(assign_encryption(resolve_options(entries)), timezone)
    )


def build_manifest_from_listing(
    objects: DataFrame,
    target_path: Column,
    *,
    chunk_size: int | None = None,
    max_workers: int = payloads.DEFAULT_MAX_WORKERS,
    checksum: bool = True,
    kms_key_arn: str | None = None,
) -> DataFrame:
    """Build a manifest for listed objects with shared options. Without ``chunk_size``, each is copied in one part.

    Paths are used directly, so this also supports keys containing ``?`` or ``#``, which request URIs cannot address.
    """
    columns = {
        "source_path": F.col("path"),
        "target_path": target_path,
        "chunk_size": (
            F.col("size") if chunk_size is None else F.lit(chunk_size).cast("bigint")
        ),
        "max_workers": F.lit(max_workers).cast("bigint"),
        "checksum": F.lit(checksum),
        "kms_key_arn": F.lit(kms_key_arn).cast("string"),
    }
    return assign_encryption(objects.withColumns(columns))


def build_requests(payload_df: DataFrame, caller: str) -> DataFrame:
    """Build requests from rows with a ``payload``, setting ``received_at`` to the current time.

    The ID is a 63-bit hash of caller, timestamp and payload, to avoid collisions across callers and runs.
    """
    requests = payload_df.withColumns(
        {"caller": F.lit(caller), "received_at": utc_now()}
    )
    request_id = F.shiftrightunsigned(F.xxhash64("caller", "received_at", "payload"), 1)
    return requests.withColumn("request_id", request_id)
