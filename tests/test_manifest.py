import json
import random
from datetime import datetime

from lakeferry.operators import copy_plan, manifest
from tests.support import awkward_dataset, models
from tests.support.compare import assert_same_rows

MIB = 1 << 20
RECEIVED_AT = datetime(2024, 3, 1, 3, 30)


def create_requests_df(spark, *payloads):
    rows = [
        (request_id, "test", RECEIVED_AT, json.dumps(payload))
        for request_id, payload in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, manifest.REQUEST_SCHEMA)


def entry(uri="gs://b/k", **options):
    return {"source_uri": uri, "target_uri": "s3://b/k", **options}


def test_validation_errors_match_reference_json_parser(spark):
    rows = awkward_dataset.generate_requests(random.Random(7), 1500)
    validated_df = manifest.validate_requests(
        spark.createDataFrame(rows, manifest.REQUEST_SCHEMA)
    )
    expected = [(row[3], models.get_payload_errors(row[3])) for row in rows]
    assert {error.rpartition(":")[2] for _, errors in expected for error in errors} == {
        "json",
        "type",
        "required",
        "min_items",
    }
    assert_same_rows(validated_df.select("payload", "errors"), expected)


def test_rendered_uris_match_str_format(spark):
    rng = random.Random(3)
    rows = [
        (
            awkward_dataset.generate_uri_template(rng),
            "",
            rng.choice(awkward_dataset.EDGE_CASE_TIMESTAMPS),
        )
        for _ in range(3000)
    ]
    rows.append(("gs://b/" + "{{x}}{0:%Y}" * 20_000, "", RECEIVED_AT))
    templates_df = spark.createDataFrame(
        rows,
        "source_template string, target_template string, received_at timestamp_ntz",
    )
    rendered_df = manifest.split_uris(manifest.render_uris(templates_df))
    expected = [
        (
            template,
            models.render(template, received_at),
            models.render_path_template(template, received_at),
        )
        for template, _, received_at in rows
    ]
    assert_same_rows(
        rendered_df.select("source_template", "source_uri", "source_path"), expected
    )


def test_templates_use_eastern_time_and_uris_split_without_decoding(spark):
    expected = {
        "gs://b/{0:%Y}/{0:%m-%d}/a%d.csv": ("b", "2024/02-29/a%d.csv"),
        "gs://b/{:%Y%m%d}/{{x}}": ("b", "20240229/{x}"),
        "gs://b/{:%Y}/{:%m}": (None, None),
        "gs://my_bucket//a//b/?x#y": ("my_bucket", "a//b/"),
        "gs://b/a%20b;v=1": ("b", "a%20b;v=1"),
        "s3://b": ("b", ""),
        "file:///tmp/a": ("", "tmp/a"),
    }
    manifest_df = manifest.build_manifest(
        create_requests_df(spark, {"objects": list(map(entry, expected))})
    )
    assert {
        row.source_template: (row.source_bucket, row.source_key)
        for row in manifest_df.collect()
    } == expected


def test_entry_options_override_defaults_even_when_empty_or_zero(spark):
    defaults = {
        "chunk_size": 4096,
        "checksum": "yes",
        "kms_key_arn": "arn:aws:kms:test",
    }
    entry_with_overrides = entry(
        chunk_size=0, max_workers=10**30, checksum="YES", kms_key_arn=""
    )
    manifest_df = manifest.build_manifest(
        create_requests_df(
            spark,
            {"objects": [entry()]},
            {"defaults": defaults, "objects": [entry(), entry_with_overrides]},
        )
    )
    assert_same_rows(
        manifest_df.select(*manifest.ENTRY_KEY, *manifest.OPTIONS, "encryption"),
        [
            (0, 1, 64 * MIB, 2, False, None, "AES256"),
            (1, 1, 4096, 2, True, "arn:aws:kms:test", "aws:kms"),
            (1, 2, 0, 2**63 - 1, False, "", "AES256"),
        ],
    )


def test_parts_cover_every_byte_once(spark):
    part_counts = {
        (0, 64 * MIB): 1,
        (100, 0): 1,
        (5 * MIB - 1, 1024): 1,
        (5 * MIB, 5 * MIB): 1,
        (5 * MIB + 1, 5 * MIB): 2,
        (128 * MIB, 64 * MIB): 2,
        (150 * MIB, 64 * MIB): 3,
        (200 << 30, MIB): 204_800,
        (2**63 - 1, 2**62): 2,
    }
    rows = [
        (size, chunk_size, size, chunk_size, 2, "b/k", "b/k")
        for size, chunk_size in [*part_counts, (5 * MIB, 0)]
    ]
    columns = [
        *manifest.ENTRY_KEY,
        "size",
        "chunk_size",
        "max_workers",
        "source_path",
        "target_path",
    ]
    parts_df = copy_plan.split_into_parts(
        copy_plan.choose_strategy(spark.createDataFrame(rows, columns))
    )

    progress_by_entry = {}
    for size, chunk_size, part_no, part_count, start, end in sorted(parts_df.collect()):
        assert progress_by_entry.get((size, chunk_size), (0, 0)) == (part_no - 1, start)
        assert part_count == part_counts[size, chunk_size]
        progress_by_entry[size, chunk_size] = (part_no, end + 1)
    assert progress_by_entry == {
        (size, chunk_size): (count, size)
        for (size, chunk_size), count in part_counts.items()
    }
