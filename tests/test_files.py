"""Test reading, sanitizing, auditing and writing CSV. All corrupted bytes are synthetic."""

import csv
import gzip
import hashlib
import random
import uuid

import pytest
from mailwinnow.queries import files as queries
from tests import brute_force, made_up
from tests.comparing import assert_same_rows


@pytest.fixture(params=["odd_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def remote(spark, tmp_path):
    """Mount the temporary directory at a ViewFS URI that only Hadoop can resolve."""
    name = uuid.uuid4().hex
    mount_key = f"fs.viewfs.mounttable.{name}.link./data"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    return f"viewfs://{name}/data"


def read_exports(folder):
    return [
        (file["file_id"], file["content"])
        for file in brute_force.table(folder, "mail_files")
    ]


def test_sanitize_files(spark, tables):
    expected = []
    for file_id, content in read_exports(tables):
        sanitized = brute_force.scrub(content).encode()
        n_nuls = content.count(0)
        n_invalid = len(content) - n_nuls - len(sanitized)
        digest = hashlib.md5(sanitized).hexdigest()
        expected.append(
            (file_id, len(content), n_nuls, n_invalid, len(sanitized), digest)
        )
    assert_same_rows(queries.sanitize_files(spark, tables), expected)


def test_scans(spark, tables):
    raw_rows = [
        (n, *cells)
        for n, content in read_exports(tables)
        for cells in brute_force.records(content)
    ]
    assert_same_rows(queries.csv_scan(spark, tables), raw_rows)
    typed_rows = [
        (
            file_id,
            (
                int(raw_id)
                if raw_id.isascii() and raw_id.isdigit() and len(raw_id) < 19
                else None
            ),
            *[None if cell in brute_force.MISSING_MARKERS else cell for cell in cells],
        )
        for file_id, raw_id, *cells in raw_rows
    ]
    assert_same_rows(queries.typed_scan(spark, tables), typed_rows)


def test_audit(spark, tables):
    expected = []
    for file_id, content in read_exports(tables):
        rows = brute_force.parse_csv_rows(content)
        widths = [len(cells) for cells in rows if cells]
        n_short = sum(n < 6 for n in widths)
        n_long = sum(n > 6 for n in widths)
        max_length = max((len(cell) for cells in rows for cell in cells), default=0)
        is_ok = n_short + n_long == 0
        expected.append(
            (file_id, len(widths), n_short, n_long, rows.count([]), max_length, is_ok)
        )
    assert_same_rows(queries.csv_record_audit(spark, tables), expected)


def test_csv_sink(spark, tables):
    def normalize_cell(text):
        return (text or "").replace("\0", "").replace("\r\n", "\n").replace("\r", "\n")

    mails = [mail.values() for mail in brute_force.table(tables, "mails")]
    expected = [(mail_id, *map(normalize_cell, cells)) for mail_id, *cells in mails]
    assert_same_rows(queries.csv_sink(spark, tables), expected)


def test_only_feature_columns_are_numeric_when_ids_are_malformed(spark, odd_tables):
    features = {"url_count": "bigint", "special_symbol_ratio": "double"}
    expected = dict.fromkeys(made_up.HEADER, "string") | features
    assert_same_rows(queries.csv_column_types(spark, odd_tables), expected.items())
