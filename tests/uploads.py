"""Pure-Python helpers for writing and reading CSV uploads, used as a reference for the Spark jobs."""

import csv
import io
import re

from garimpo.schema import POSTING_COLUMNS


def to_csv_text(records, line_ending="\n"):
    def escape_field(value):
        return (
            '"' + value.replace('"', '""') + '"'
            if re.search('[;"\r\n]', value)
            else value
        )

    return "".join(
        ";".join(map(escape_field, map(str, r))) + line_ending
        for r in [POSTING_COLUMNS, *records]
    )


def parse_csv_records(text):
    """Parse records with the standard library CSV reader, skipping the header."""
    csv.field_size_limit(1 << 24)
    records = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";") if r]
    return [[field or None for field in record] for record in records[1:]]


def is_usable(record):
    return (
        len(record) == 10 and re.fullmatch("[0-9]{1,18}", record[0] or "") is not None
    )


def get_latest_uploads(uploads):
    sorted_uploads = sorted(
        uploads, key=lambda upload: (upload["dropped_at"], upload["drop_id"])
    )
    return list({upload["file_name"]: upload for upload in sorted_uploads}.values())
