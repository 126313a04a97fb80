"""Shared inputs of the jobs: the tables under one folder and the load results over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventloom.operators import tool_calls
from eventloom.operators.merge import merge_batch
from eventloom.plans import ingest
from eventloom.session import staged
from eventloom.sources.tables import Tables


class Loads:
    """Load results computed from the tables under ``root``; nothing is written but staged intermediates."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = Tables(spark, root)

    def decoded_gateway(self, kind: str = "all") -> DataFrame:
        return ingest.decode_gateway(self.tables.gateway_records, kind)

    def events(self) -> DataFrame:
        return ingest.ingest_activity(self.tables.activity_records)

    def metrics(self) -> DataFrame:
        return ingest.ingest_responses(self.decoded_gateway("response"))

    def tool_calls(self) -> DataFrame:
        """The merged table. The records are parsed once, into a staged table that every branch of the merge reads."""
        stored = self.tables.stored_tool_calls
        incoming = staged(tool_calls.sightings(self.decoded_gateway("tool_call")), "sightings")
        return merge_batch(incoming, stored, hold=lambda part: staged(part, "merge")).apply(stored)

    def catalogue(self) -> DataFrame:
        return ingest.ingest_catalogue(self.decoded_gateway("catalogue"), self.tables.stored_catalogue)
