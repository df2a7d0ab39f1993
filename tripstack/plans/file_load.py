"""Loading delivered CSV files, held as text in a landed table, into the trip layer.

All files are split into records in one job and written by delivery. A damaged file is refused whole and recorded as
a failed attempt; every other file is a batch of :class:`~tripstack.plans.canonical_load.CanonicalLoader`. The trip
layer keeps the name of the file that a trip comes from, and columns beyond the standard ones as JSON.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tripstack.operators import clean
from tripstack.plans import canonical_load as cl
from tripstack.plans.grouped_load import load_together
from tripstack.sources.csv_text import FURTHER, csv_records, judge_files
from tripstack.sources.store import LayerStore

FILE_COLUMNS = f"source_file string, {FURTHER} string"
TEXT_COLUMNS = (*clean.REQUIRED_COLUMNS, "payment_type")


def file_loader(store: LayerStore) -> cl.CanonicalLoader:
    """A loader whose trip layer also keeps each trip's file and further columns."""
    return cl.CanonicalLoader(store, cl.LoadOptions(kept_columns=FILE_COLUMNS))


def load_files(loader: cl.CanonicalLoader, files: DataFrame) -> list[cl.BatchResult]:
    """Apply the files (``source_file``, ``arrived_at``, ``content``) that are not finished yet, in arrival order."""
    key = ["source_file", "arrived_at"]
    waiting = files.join(cl.finished_deliveries(loader), key, "left_anti")
    staged = loader.store.stage_by_key(csv_records(waiting, TEXT_COLUMNS), f"landing/{uuid.uuid4().hex}", key)
    files, refused = judge_files(staged.df, clean.REQUIRED_COLUMNS).orderBy("arrived_at", "source_file").collect(), {}
    contents = {(f["source_file"], f["arrived_at"]): (f["byte_count"], f["sha256"]) for f in files if not f["refusal"]}
    for f in files:
        if f["refusal"]:
            refused[f["source_file"], f["arrived_at"]] = loader.refuse(f["source_file"], f["arrived_at"], f["refusal"])
    rows = staged.df.where("line_no > 0").select(*clean.LINE_COLUMNS, *TEXT_COLUMNS, FURTHER)
    loaded = dict(zip(contents, load_together(loader, rows, list(contents), contents)))
    return [(refused | loaded)[f["source_file"], f["arrived_at"]] for f in files]
