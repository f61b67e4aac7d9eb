"""A content-addressed WARC archive that deduplicates payloads and stores each record's exact headers separately.

The archive path holds two tables. ``payloads`` stores the bytes keyed by their SHA-256 digest (``address``), and
``headers`` stores the rest of each record with its payload's address. Joining them reconstructs the records byte for
byte. Header-only queries never read payloads.

Addresses are verified when a duplicate payload is skipped, and again on every payload read. Payloads are committed
before the headers that reference them, so an interrupted job never leaves a record without its payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmatch.llm.warc import (
    RECORD_COLUMNS,
    REVISIT,
    address_of,
    get_header_field,
    coalesced_record_columns,
)
from starmatch.plans.joins import broadcast_if_small, join_totals
from starmatch.plans.staging import scratch_scope, stage
from starmatch.sources.store import StoredTable

_HEADERS_SCHEMA = "warc_header BINARY, http_header BINARY, address BINARY, record_type STRING, record_id STRING"
_PAYLOADS_SCHEMA = (
    "address BINARY, witness STRUCT<size: INT, hash: BIGINT>, payload BINARY"
)


class WebArchive:
    """The archive stored at ``path``, empty until records are added. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.headers = StoredTable(spark, f"{path}/headers", schema=_HEADERS_SCHEMA)
        self.payloads = StoredTable(spark, f"{path}/payloads", schema=_PAYLOADS_SCHEMA)

    def add(self, records_df: DataFrame) -> None:
        """Append the headers of all records, including duplicates, and any payloads that are not already stored.

        Null record columns are treated as empty, and other columns are ignored. If payloads with the same address
        differ in size or in a second, independent hash, nothing is written and a ``ValueError`` reports the address.
        """
        payload = F.col("payload")
        with scratch_scope(records_df.sparkSession):
            enriched_df = records_df.select(*coalesced_record_columns()).select(
                "*",
                address_of(payload).alias("address"),
                F.struct(
                    F.length(payload).alias("size"), F.xxhash64(payload).alias("hash")
                ).alias("witness"),
                F.lower(get_header_field("WARC-Type")).alias("record_type"),
                get_header_field("WARC-Record-ID").alias("record_id"),
            )
            enriched_df = stage(enriched_df)
            self.payloads.append(
                self._missing(enriched_df.select("address", "witness", "payload"))
            )
            self.headers.append(enriched_df)

    def records(self) -> DataFrame:
        """Return all records exactly as they were added. Reading a missing or corrupt payload raises an error."""
        return self._with_payloads(self.headers.read()).select(*RECORD_COLUMNS)

    def captures(self) -> DataFrame:
        """Return all records with their ``record_type``, resolving each revisit to its original's ``payload``.

        ``original_header`` is the WARC header of that original. It is null for non-revisit records and for revisits
        whose original is not in the archive; such revisits keep their own empty payload.
        """
        headers_df = self.headers.read()
        is_revisit = F.col("record_type").eqNullSafe(REVISIT)
        originals_df = headers_df.filter(~is_revisit).groupBy(
            F.col("record_id").alias("refers_to")
        )
        originals_df = originals_df.agg(
            F.min(F.struct("warc_header", "address")).alias("original")
        )
        revisits_df = headers_df.filter(is_revisit).withColumn(
            "refers_to", get_header_field("WARC-Refers-To")
        )
        resolved_df = join_totals(
            revisits_df, originals_df, "refers_to", "left"
        ).withColumns(
            {
                "address": F.coalesce("original.address", "address"),
                "original_header": F.col("original.warc_header"),
            }
        )
        combined_df = resolved_df.unionByName(
            headers_df.filter(~is_revisit), allowMissingColumns=True
        )
        return self._with_payloads(combined_df).select(
            *RECORD_COLUMNS, "record_type", "original_header"
        )

    def faults(self) -> DataFrame:
        """Verify all payloads and return each failing ``address`` with its ``fault`` and reference count (``records``).

        The fault is ``lost``, ``damaged``, ``repeated`` (stored by two writers), or ``unused`` (orphaned by a job that
        stopped between its two commits). A healthy or empty archive returns no rows. Only addresses are shuffled.
        """
        is_intact = address_of(F.col("payload")).eqNullSafe(F.col("address"))
        stored_df = self.payloads.read().select("address", is_intact.alias("is_sound"))
        addresses_df = stored_df.unionByName(
            self.headers.read().select("address"), allowMissingColumns=True
        )
        copy_count = F.count("is_sound")
        record_count = F.count_if(F.isnull("is_sound"))
        fault = (
            F.when(copy_count == 0, "lost")
            .when(~F.bool_and("is_sound"), "damaged")
            .when(copy_count > 1, "repeated")
        )
        fault = fault.when(record_count == 0, "unused")
        return (
            addresses_df.groupBy("address")
            .agg(fault.alias("fault"), record_count.alias("records"))
            .dropna(subset="fault")
        )

    def _missing(self, incoming_df: DataFrame) -> DataFrame:
        """Return the payloads not yet stored, deduplicated. Only addresses are shuffled to detect duplicates."""
        stored_df = self.payloads.read().select(
            "address", "witness", F.lit(True).alias("is_stored")
        )
        addresses_df = stored_df.union(
            incoming_df.select("address", "witness", F.lit(False))
        )
        duplicates_df = addresses_df.groupBy("address").agg(
            F.count("*").alias("copies"),
            F.max("is_stored").alias("is_stored"),
            F.expr(
                "min(witness.size) = max(witness.size) AND min(witness.hash) = max(witness.hash) AS agree"
            ),
        )
        duplicates_df = stage(duplicates_df.filter("copies > 1"))
        if collision := duplicates_df.filter("NOT agree").first():
            raise ValueError(
                f"Different payloads have the address {collision.address.hex()}"
            )
        flagged_df = incoming_df.join(
            broadcast_if_small(duplicates_df.select("address", "is_stored")),
            "address",
            "left",
        )
        deduplicated_df = flagged_df.filter("NOT is_stored").dropDuplicates(["address"])
        return flagged_df.filter("is_stored IS NULL").union(deduplicated_df)

    def _with_payloads(self, headers_df: DataFrame) -> DataFrame:
        payload = F.col("payload")
        address = F.col("address")
        error_message = F.concat(
            F.lit("The archive has lost or damaged the payload "),
            F.lower(F.hex(address)),
        )
        verified_payload = F.when(address_of(payload) == address, payload).otherwise(
            F.raise_error(error_message)
        )
        return headers_df.join(self.payloads.read(), "address", "left").withColumn(
            "payload", verified_payload
        )
