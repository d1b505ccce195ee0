"""Streaming jobs against their batch counterparts: the input is cut into files
that land out of order (greater load ids first, so older loads arrive late), the
stream takes one file per micro-batch, and a second run on the same checkpoint
picks up files that landed after the first run stopped."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from snapform.jobs import models, streams
from snapform.sources.tables import table_path
from tests.compare import assert_same_rows, rows_of_spark


def land_in_chunks(raw_dir: str, name: str, folder: str, chunks: int, first: int | None = None) -> list[str]:
    """Write the table as `chunks` files in descending load order; return their
    paths. With `first`, only that many files are written now and the rest are
    returned unwritten for a later call of `land_rest`."""
    table = pq.read_table(table_path(raw_dir, name))
    order = pc.sort_indices(table, sort_keys=[("load_id", "descending")])
    table = table.take(order)
    os.makedirs(folder, exist_ok=True)
    size = max(1, -(-table.num_rows // chunks))
    pieces = [table.slice(i, size) for i in range(0, table.num_rows, size)]
    paths = [os.path.join(folder, f"part-{i:04d}.parquet") for i in range(len(pieces))]
    for piece, path in list(zip(pieces, paths))[: first if first is not None else len(pieces)]:
        pq.write_table(piece, path)
    land_in_chunks.pending = list(zip(pieces, paths))[first if first is not None else len(pieces):]
    return paths


def land_rest() -> None:
    for piece, path in land_in_chunks.pending:
        pq.write_table(piece, path)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stream-", dir="/tmp")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_calendar_stream_equals_batch_with_late_loads_and_restart(spark, scale, sf001, odd, scratch):
    raw_dir = sf001 if scale == "sf0.01" else odd
    landing = os.path.join(scratch, "landing")
    land_in_chunks(raw_dir, "gameweek_snapshots", landing, chunks=6, first=3)
    wh = os.path.join(scratch, "wh")
    streams.stream_gameweek_calendar(spark, raw_dir, wh, landing, files_per_trigger=1).collect()
    land_rest()
    got = streams.stream_gameweek_calendar(spark, raw_dir, wh, landing, files_per_trigger=1)
    want = models.build_gameweek_calendar(spark, raw_dir)
    assert_same_rows(rows_of_spark(got, want.columns), rows_of_spark(want, want.columns))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_team_form_stream_equals_batch(spark, scale, sf001, odd, scratch):
    raw_dir = sf001 if scale == "sf0.01" else odd
    landing = os.path.join(scratch, "landing")
    land_in_chunks(raw_dir, "fixture_feed", landing, chunks=4, first=2)
    wh = os.path.join(scratch, "wh")
    streams.stream_team_form(spark, raw_dir, wh, landing, files_per_trigger=1).collect()
    land_rest()
    got = streams.stream_team_form(spark, raw_dir, wh, landing, files_per_trigger=1)
    want = models.team_fixture_form(spark, raw_dir)
    assert got.columns == want.columns
    assert_same_rows(rows_of_spark(got, want.columns), rows_of_spark(want, want.columns))
