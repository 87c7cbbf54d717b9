"""Tables used by the built-in jobs. Each input is located at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from feedmill.dictionary import Attribute, Dictionary
from feedmill.errors import DefinitionError
from feedmill.functions.columns import ADDRESS_LINK, CONSUMER_LINK, LANDING_COLUMNS
from feedmill.functions.sql import quoted
from feedmill.sources import storage
from feedmill.sources.pointer import POINTER_SCHEMA, Pointer
from feedmill.sources.product_zone import ProductZone
from feedmill.sources.raw_zone import TableZone, filter_by_delivery
from feedmill.workspace import new_temp_path

POPULATION = "poptn_dtl"
PURCHASES = "hshld_purchs_dtl"
INTERESTS = "hshld_int_dtl"
SHARES = "hshld_pct_dtl"
AGES = "age_dtl"
INDIVIDUAL = "indiv_dtl"

# Process a backlog in batches of this size, so an interruption loses at most one batch of work.
MAX_FILES_PER_BATCH = 10_000


def read_dictionary(spark: SparkSession, path: str) -> Dictionary:
    """Load a data dictionary from Parquet, or from a ``.csv`` file with a header row."""
    if not storage.exists(spark, path):
        raise DefinitionError(f"there is no dictionary at {path}")
    if path.endswith(".csv"):
        return Dictionary.from_table(spark.read.csv(path, header=True, mode="FAILFAST"))
    return Dictionary.from_table(spark.read.parquet(path))


class FeedTables:
    """One run's inputs and outputs. Each is opened once, so the pointer cannot change mid-job."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._output_dir = output_dir

    @cached_property
    def product(self) -> ProductZone:
        """The output zone: ``output_dir`` if set, else a new folder in the shared workspace."""
        product = ProductZone(
            self.spark, self._output_dir or new_temp_path(self.spark, "output")
        )
        product.require_apart_from(self.path("consumer_feed"))
        return product

    def output(self, name: str) -> str:
        """Return the folder for an output other than a published snapshot."""
        return storage.join(self.product.location, name)

    def path(self, table: str) -> str:
        return storage.join(self.data_dir, f"{table}.parquet")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    @cached_property
    def feed(self) -> DataFrame:
        """All landed rows across all deliveries."""
        feed_df = self.read("consumer_feed")
        delivery_field = StructField("delivery", StringType())
        if feed_df.schema["delivery"].dataType == delivery_field.dataType:
            return feed_df
        # Partition type inference treats delivery names as dates, so re-read them as strings.
        fields = [
            delivery_field if field.name == "delivery" else field
            for field in feed_df.schema
        ]
        return self.spark.read.schema(StructType(fields)).parquet(
            self.path("consumer_feed")
        )

    @cached_property
    def typed_feed(self) -> DataFrame:
        """A delivery whose columns have native types instead of strings."""
        return self.read("typed_feed")

    @cached_property
    def dictionary(self) -> Dictionary:
        return read_dictionary(self.spark, self.path("feed_dictionary"))

    @cached_property
    def pointer(self) -> Pointer:
        lines_df = self.spark.read.schema(POINTER_SCHEMA).parquet(
            self.path("feed_pointer")
        )
        return Pointer.from_table(lines_df)

    @cached_property
    def raw_zone(self) -> TableZone:
        return TableZone(self.feed, self.pointer, self.path("consumer_feed"))

    @cached_property
    def current_rows(self) -> DataFrame:
        """The rows of the delivery that the pointer currently references."""
        return filter_by_delivery(self.feed, self.pointer.require_current())

    def feed_stream(self, attributes: Iterable[Attribute] = ()) -> DataFrame:
        """Read the feed as a stream. The explicit schema lets it start before any file exists."""
        string_columns = [
            CONSUMER_LINK,
            ADDRESS_LINK,
            *(attribute.source for attribute in attributes),
        ]
        column_types = LANDING_COLUMNS | dict.fromkeys(string_columns, "string")
        schema = ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in column_types.items()
        )
        return self._stream("consumer_feed", schema)

    def pointer_stream(self) -> DataFrame:
        return self._stream("feed_pointer", POINTER_SCHEMA)

    def _stream(self, table: str, schema: str) -> DataFrame:
        path = self.path(table)
        if not storage.is_folder(self.spark, path):
            # The file stream source needs a folder or a glob, so match a single file with a glob.
            path = storage.join(self.data_dir, f"{{{table}}}.parquet")
        reader = self.spark.readStream.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
        return reader.schema(schema).parquet(path)
