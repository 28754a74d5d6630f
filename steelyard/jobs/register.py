"""Carcass register with one current entry per element, built from the append-only exports."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull
from steelyard.operators.codes import filter_identified
from steelyard.operators.joins import near_ids
from steelyard.operators.traceability import build_register_entries
from steelyard.sinks.folder import FolderTarget
from steelyard.sources import Source
from steelyard.sources.schemas import CARCASSES, Table
from steelyard.workspace import materialize

# Partitioned by first export date so that a daily load rewrites few partitions.
REGISTER = Table(
    "carcass_register",
    {
        "element_id": "bigint",
        "first_export": "timestamp_ntz",
        "last_export": "timestamp_ntz",
        "export_count": "bigint",
        "matrix_karkas": "string",
        "coded_at": "timestamp_ntz",
    },
    split_by="first_export",
)
REGISTERED_RECORDS = replace(CARCASSES, name="registered_carcasses")
QUARANTINED_RECORDS = replace(CARCASSES, name="quarantined_carcasses")


def register_carcasses(source: Source, target: FolderTarget) -> DataFrame:
    """Ingest all new carcass records, including late arrivals, and return the register."""


def update_register(records: DataFrame, target: FolderTarget) -> DataFrame:
    """Upsert entries for a batch of carcass `records` and return the updated register.

    Records have no primary key, so an entry alone cannot show whether one was already counted.
    The deduplicated records are therefore also stored and used to recompute the entries for this
    batch's elements. Batches may be replayed, overlap or arrive out of order.
    """
    dedup_cols = ["dt_created", "element_id", "matrix_karkas"]
    target.table(QUARANTINED_RECORDS).append_new(
        records.filter(isnull("element_id")), dedup_cols
    )
    records_table = target.table(REGISTERED_RECORDS)
    records_table.append_new(filter_identified(records), dedup_cols)

    element_ids = materialize(
        filter_identified(records).select("element_id").distinct(), "loaded-elements"
    )
    candidates = build_register_entries(
        near_ids(records_table.read(), element_ids, "element_id")
    )
    new_entries = materialize(
        candidates.join(element_ids, "element_id", "semi"), "entries"
    )
    register = target.table(REGISTER)
    register.recover()
    stale_entries = register.read().join(element_ids, "element_id", "semi")
    register.revise(
        REGISTER.partitions_of(stale_entries.unionByName(new_entries)),
        lambda existing: existing.join(element_ids, "element_id", "anti").unionByName(
            new_entries
        ),
    )
    return register.read()
