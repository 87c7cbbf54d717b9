"""Data dictionary that maps source columns to the typed output columns of each subject table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from feedmill.errors import DefinitionError, UnknownTableError
from feedmill.frames import collect_bounded, create_local_df
from feedmill.functions.types import parse_data_type, is_numeric

REQUIRED_COLUMNS = ("output_name", "subject", "col_pos", "source_column", "target_type")

# Audit columns, placed between a table's key and its first attribute.
AUDIT_FIELDS = (
    StructField("cret_ts", TimestampType()),
    StructField("chnl_cd", StringType()),
    StructField("chnl_src_cd", StringType()),
    StructField("addr_lnk_key", StringType()),
    StructField("hshld_lnk_key", StringType()),
    StructField("curr_rcd_ind", StringType()),
)


@dataclass(frozen=True)
class Attribute:
    """A data dictionary entry. Multiple entries may share a source column."""

    name: str
    source: str
    type: str
    corrected_type: str | None = None
    subject: str = ""
    position: int = 0
    group: str = ""

    def __post_init__(self) -> None:
        parse_data_type(self.type)
        parse_data_type(self.corrected_type or self.type)

    @classmethod
    def from_entry(cls, entry: Mapping[str, str | int | None]) -> Attribute:
        """Parse a data dictionary row; ``corrected_type`` and ``attribute_group`` are optional."""
        missing_columns = [
            column for column in REQUIRED_COLUMNS if entry.get(column) is None
        ]
        if missing_columns:
            raise DefinitionError(
                f"the dictionary entry {entry} lacks {missing_columns}"
            )
        if not str(entry["col_pos"]).isdecimal():
            raise DefinitionError(
                f"the col_pos of {entry['output_name']} isn't a whole number"
            )
        return cls(
            name=entry["output_name"],
            source=entry["source_column"],
            type=entry["target_type"],
            corrected_type=entry.get("corrected_type"),
            subject=entry["subject"],
            position=int(entry["col_pos"]),
            group=entry.get("attribute_group") or "",
        )

    @property
    def column(self) -> str:
        """The output column name, with spaces replaced by underscores."""
        return self.name.replace(" ", "_")

    @property
    def field(self) -> StructField:
        return StructField(self.column, parse_data_type(self.type))

    @property
    def is_numeric(self) -> bool:
        return is_numeric(self.type)

    def corrected(self) -> Attribute:
        """Return a copy using the opt-in corrected type, avoiding the declared type's data loss."""
        return replace(self, type=self.corrected_type or self.type)


@dataclass(frozen=True)
class Subject:
    """A published table: a key, six audit columns, then its attributes in order."""

    name: str
    attributes: tuple[Attribute, ...]

    def __post_init__(self) -> None:
        name_counts = Counter(name.lower() for name in self.schema.names)
        duplicate_names = sorted(
            name for name, count in name_counts.items() if count > 1
        )
        if duplicate_names:
            raise DefinitionError(
                f"{self.name} repeats the output names {duplicate_names}"
            )

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def schema(self) -> StructType:
        attribute_fields = [attribute.field for attribute in self.attributes]
        return StructType(
            [StructField(self.key, StringType()), *AUDIT_FIELDS, *attribute_fields]
        )

    @property
    def numbers(self) -> list[Attribute]:
        return [attribute for attribute in self.attributes if attribute.is_numeric]

    @property
    def flags(self) -> list[Attribute]:
        """The ``tinyint`` attributes, which are all boolean flags in the household tables."""
        return [
            attribute for attribute in self.attributes if attribute.type == "tinyint"
        ]

    @property
    def shares(self) -> list[Attribute]:
        return [
            attribute
            for attribute in self.attributes
            if attribute.name.endswith("_pct")
        ]

    def corrected(self) -> Subject:
        return Subject(
            self.name, tuple(attribute.corrected() for attribute in self.attributes)
        )


class Dictionary:
    """All attributes of a feed, ordered by subject and position."""

    def __init__(self, attributes: Iterable[Attribute]):
        self.attributes = sorted(
            attributes, key=lambda entry: (entry.subject, entry.position)
        )
        self._by_name = {attribute.name: attribute for attribute in self.attributes}
        if len(self._by_name) < len(self.attributes):
            raise DefinitionError("the dictionary repeats an output name")
        if len({(entry.subject, entry.position) for entry in self.attributes}) < len(
            self._by_name
        ):
            raise DefinitionError(
                "the dictionary gives two attributes of a subject one position"
            )

    @classmethod
    def from_table(cls, entries_df: DataFrame) -> Dictionary:
        rows = collect_bounded(entries_df, "dictionary entries")
        return cls(Attribute.from_entry(row.asDict()) for row in rows)

    def __getitem__(self, name: str) -> Attribute:
        if name not in self._by_name:
            raise DefinitionError(f"the dictionary has no attribute {name!r}")
        return self._by_name[name]

    @property
    def numbers(self) -> list[Attribute]:
        return [attribute for attribute in self.attributes if attribute.is_numeric]

    @property
    def subject_names(self) -> list[str]:
        return sorted({attribute.subject for attribute in self.attributes})

    @property
    def subjects(self) -> list[Subject]:
        return [self.subject(name) for name in self.subject_names]

    def subject(self, name: str | None) -> Subject:
        """Look up a subject table by exact name (case- and whitespace-sensitive)."""
        attributes = tuple(entry for entry in self.attributes if entry.subject == name)
        if not attributes:
            raise UnknownTableError(
                f"unknown table {name!r}; choose from {self.subject_names}"
            )
        return Subject(name, attributes)

    def pick(self, *names: str) -> list[Attribute]:
        return [self[name] for name in names]

    def in_groups(self, *groups: str) -> list[Attribute]:
        """Return the groups' attributes in the given group order, then by subject and position."""
        unknown_groups = set(groups) - {
            attribute.group for attribute in self.attributes
        }
        if unknown_groups:
            raise DefinitionError(
                f"the dictionary has no attribute groups {sorted(unknown_groups)}"
            )
        return [
            entry
            for group in groups
            for entry in self.attributes
            if entry.group == group
        ]


def create_attribute_df(
    spark: SparkSession, attributes: Sequence[Attribute]
) -> DataFrame:
    """Return one row per attribute; ``attribute_no`` is its zero-based index in ``attributes``."""
    return create_local_df(
        spark,
        (
            (
                index,
                entry.name,
                entry.subject,
                entry.group,
                entry.type,
                entry.corrected().type,
            )
            for index, entry in enumerate(attributes)
        ),
        "attribute_no int, output_name string, subject string, attribute_group string, "
        "target_type string, corrected_type string",
    )


def join_attribute_metadata(
    df: DataFrame, attributes: Sequence[Attribute]
) -> DataFrame:
    """Join dictionary metadata on ``attribute_no``, broadcasting one row per attribute."""
    return df.join(
        F.broadcast(create_attribute_df(df.sparkSession, attributes)), "attribute_no"
    )
