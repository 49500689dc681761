"""Simple, unoptimized reference implementations of the library's logic, using only the standard library."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import string
from datetime import UTC, datetime
from decimal import Decimal
from functools import cache, reduce
from zoneinfo import ZoneInfo

FIVE_MIB = 5 << 20

_CRC32C_TABLE = [
    reduce(lambda crc, _: crc >> 1 ^ 0x82F63B78 * (crc & 1), range(8), byte)
    for byte in range(256)
]


@cache
def crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc = _CRC32C_TABLE[(crc ^ byte) & 0xFF] ^ crc >> 8
    return crc ^ 0xFFFFFFFF


def cut(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def checksum(data: bytes, part_size: int | None = None) -> str:
    if part_size:
        data = b"".join(crc32c(part).to_bytes(4) for part in cut(data, part_size))
    return base64.b64encode(crc32c(data).to_bytes(4)).decode()


def etag(data: bytes, part_size: int | None = None) -> str:
    if not part_size:
        return hashlib.md5(data).hexdigest()
    parts = cut(data, part_size)
    return (
        f"{etag(b''.join(hashlib.md5(part).digest() for part in parts))}-{len(parts)}"
    )


def parse(payload: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    return json.loads(
        payload or "", parse_float=Decimal, parse_constant=reject_constant
    )


def get_payload_errors(payload: str | None) -> list[str]:
    try:
        document = parse(payload)
    except ValueError:
        return ["$:json"]
    if not isinstance(document, dict):
        return ["$:type"]

    def validate_object(obj, path: str, required: tuple[str, ...]) -> list[str]:
        if not isinstance(obj, dict):
            return [f"{path}:type"]
        errors = [f"{path}.{key}:required" for key in required if key not in obj]
        for key, value in obj.items():
            is_integer = type(value) in (int, Decimal) and value == int(value)
            if key in (*required, "checksum", "kms_key_arn") and not isinstance(
                value, str
            ):
                errors.append(f"{path}.{key}:type")
            if key in ("chunk_size", "max_workers") and not is_integer:
                errors.append(f"{path}.{key}:type")
        return errors

    errors = (
        validate_object(document["defaults"], "$.defaults", ())
        if "defaults" in document
        else []
    )
    if "objects" not in document:
        errors.append("$.objects:required")
    elif not isinstance(document["objects"], list):
        errors.append("$.objects:type")
    elif not document["objects"]:
        errors.append("$.objects:min_items")
    else:
        for index, entry in enumerate(document["objects"]):
            errors += validate_object(
                entry, f"$.objects[{index}]", ("source_uri", "target_uri")
            )
    return sorted(errors)


def render(template: str, received_at: datetime) -> str | None:
    local_time = received_at.replace(tzinfo=UTC).astimezone(ZoneInfo("US/Eastern"))
    try:
        for _, name, spec, conversion in string.Formatter().parse(template):
            if name is not None and (
                conversion
                or not re.fullmatch(r"0?:([^{}%]|%[YymdHMSj%])+", f"{name}:{spec}")
            ):
                return None
        return template.format(local_time)
    except (ValueError, IndexError):
        return None


def split_uri(uri: str) -> tuple[str, str]:
    rest = re.split("[?#]", re.sub("^[A-Za-z][A-Za-z0-9+.-]*:", "", uri))[0]
    bucket, _, key = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest)
    )
    return bucket, key.lstrip("/")


def render_path_template(template: str, received_at: datetime) -> str | None:
    parts = split_uri(render(template, received_at) or "")
    return "/".join(parts) if all(parts) else None


def simulate_transfer(
    deliveries: list[dict], objects: list[dict]
) -> tuple[list[tuple], dict[str, bytes]]:
    """Process request entries sequentially and return the results and the final contents of the target store."""
    sources = {obj["path"]: obj for obj in objects}
    results = []
    target_store = {}
    requests = {delivery["request_id"]: delivery for delivery in deliveries}
    for request in sorted(
        requests.values(), key=lambda row: (row["received_at"], row["request_id"])
    ):
        if get_payload_errors(request["payload"]):
            results.append((request["request_id"], 0, 400, *[None] * 9))
            continue
        document = parse(request["payload"])
        for entry_no, entry in enumerate(document["objects"], 1):
            options = {
                "chunk_size": 64 << 20,
                "checksum": "",
                "kms_key_arn": "",
                **document.get("defaults", {}),
                **entry,
            }
            source = sources.get(
                render_path_template(entry["source_uri"], request["received_at"]), {}
            )
            target = render_path_template(entry["target_uri"], request["received_at"])
            content = source.get("content")
            size = source.get("size", 0)
            chunk_size = int(options["chunk_size"])
            is_multipart = size >= FIVE_MIB and size > chunk_size
            if (
                not target
                or content is None
                or (is_multipart and (chunk_size <= 0 or len(content) != size))
            ):
                results.append(
                    (
                        request["request_id"],
                        entry_no,
                        200,
                        "COPY_FAILED",
                        500,
                        *[None] * 7,
                    )
                )
                continue
            target_store[target] = content
            with_checksum = options["checksum"] in "True true Yes yes Y y 1".split()
            results.append(
                (
                    *(request["request_id"], entry_no, 200),
                    *(
                        f"COPY_SUCCESS_SIZE_{'MATCHED' if len(content) == size else 'MISMATCHED'}",
                        None,
                    ),
                    *target.split("/", 1),
                    *(
                        len(content),
                        len(cut(content, chunk_size)) if is_multipart else 1,
                        etag(content),
                    ),
                    (
                        checksum(content, chunk_size if is_multipart else None)
                        if with_checksum
                        else None
                    ),
                    options["kms_key_arn"] or None,
                )
            )
    return results, target_store


def find_connected_components(edges: list[tuple]) -> dict:
    """Map each node in the edge list to the smallest node in its connected component."""
    components: dict = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
