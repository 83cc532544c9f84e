"""Reference archive parser for validating the Spark jobs. Parses record by record with the standard library."""

import csv
import datetime as dt
import io
import re
import zipfile
import zlib
from dataclasses import dataclass, field

import pyarrow.parquet as pq

from gatehold.schema import FIELDS, FieldKind


@dataclass
class Archive:
    status: str
    n_csv_files: int = 0
    accepted: list[dict] = field(default_factory=list)
    rejected: list[str] = field(default_factory=list)


def _parse_value(text: str, kind: FieldKind):
    if kind is FieldKind.TEXT:
        return text or None
    if kind is FieldKind.NUMBER:
        return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None
    if kind is FieldKind.DATE:
        try:
            return dt.date.fromisoformat(
                re.sub(r"^([0-9]{4})([0-9]{2})([0-9]{2})$", r"\1-\2-\3", text)
            )
        except ValueError:
            return None
    return (
        int(text)
        if re.fullmatch("[0-9]+", text)
        and int(text) < 2 ** (63 if kind is FieldKind.ID else 31)
        else None
    )


def _parse_archive(content: bytes, is_duplicate: bool) -> Archive:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zip_file:
            members = {name: zip_file.read(name) for name in zip_file.namelist()}
    except (zipfile.BadZipFile, zlib.error):
        return Archive("unreadable")
    csv_texts = [
        data.decode() for name, data in members.items() if name.endswith(".csv")
    ]
    if not csv_texts or is_duplicate:
        return Archive("duplicate" if csv_texts else "no_csv")

    archive = Archive("loaded", len(csv_texts))
    for line in filter(
        None, (line for text in csv_texts for line in re.split("\r?\n", text)[1:])
    ):
        cells = next(csv.reader([line])) + [""] * len(FIELDS)
        record = {
            name: _parse_value(cell, kind)
            for (_, name, kind), cell in zip(FIELDS, cells)
        }
        if record["flight_date"]:
            archive.accepted.append(record)
        else:
            archive.rejected.append(line)
    return archive


def read_all_archives(data_dir: str) -> dict[int, Archive]:
    """Parse every archive in a data directory and return the results keyed by archive ID."""
    rows = (
        pq.read_table(f"{data_dir}/flight_archives.parquet")
        .sort_by("archive_id")
        .to_pylist()
    )
    contents = [row["zip_bytes"] for row in rows]
    return {
        row["archive_id"]: _parse_archive(contents[i], contents[i] in contents[:i])
        for i, row in enumerate(rows)
    }
