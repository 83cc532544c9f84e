"""Stopping a job at a chosen point, to see what a restart makes of it."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from gatehold.sources import batches


class Stopped(Exception):
    """Stands for the loss of the whole application."""


@contextmanager
def stop_at(table: str, committed: bool) -> Iterator[None]:
    """Stop a job once it has written all files of a batch to the named table, before or after committing."""
    write_table = batches.write_table

    def write_then_stop(rows, path, partition_by, **options):
        if f"/{table}/batch=" not in path:
            return write_table(rows, path, partition_by, **options)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", committed
        )
        writer.parquet(path, partitionBy=partition_by)
        raise Stopped(table)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=table
    ) as raised:
        patch.setattr(batches, "write_table", write_then_stop)
        yield
    assert raised.type is Stopped or Stopped.__name__ in str(raised.value)
