"""Project a delivery into a subject table, with one output row per input row."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame

from feedmill.dictionary import Attribute, Subject
from feedmill.errors import MissingColumnsError
from feedmill.functions.columns import ADDRESS_LINK, CONSUMER_LINK, FeedColumns
from feedmill.functions.conversion import SourceValue
from feedmill.functions.packing import (
    convert_packed,
    plan_packed_columns,
    unpack_columns,
)
from feedmill.functions.sql import timestamp_literal, literal, quoted
from feedmill.functions.text import trimmed


class CastPolicy(Enum):
    """How to handle a value that doesn't fit its target type."""

    SAFE = "safe"
    """Replace the value with null."""
    STRICT = "strict"
    """Fail the job."""
    LEGACY = "legacy"
    """Truncate, clamp or wrap the value, as a cast does with ANSI mode off."""


@dataclass(frozen=True)
class Rules:
    """Subject table settings that the data dictionary doesn't define."""

    consumer_id: str = CONSUMER_LINK
    address_id: str = ADDRESS_LINK
    household_id: str | None = None
    """Defaults to the address id."""
    channel: str = "VENDOR"
    channel_source: str | None = None
    """Defaults to the channel."""
    cast_policy: CastPolicy = CastPolicy.SAFE
    trim_text: bool = True
    allow_missing_sources: bool = False
    """Publish an attribute as null if its source column is missing, instead of raising."""

    @property
    def links(self) -> tuple[str, str, str]:
        return self.consumer_id, self.address_id, self.household_id or self.address_id

    def value_of(self, cell: SourceValue) -> str:
        if cell.target_type == "string":
            return trimmed(cell.raw_text) if self.trim_text else cell.raw_text
        if self.cast_policy is CastPolicy.STRICT:
            return cell.strict_value
        return (
            cell.legacy_value if self.cast_policy is CastPolicy.LEGACY else cell.value
        )


DEFAULT_RULES = Rules()


def validate_source_columns(
    delivery_df: DataFrame, subjects: Iterable[Subject], rules: Rules
) -> list[str]:
    """Raise if required columns are missing; return any missing columns that the rules allow."""
    columns = FeedColumns(delivery_df)
    missing_sources = columns.missing(
        attribute.source for subject in subjects for attribute in subject.attributes
    )
    missing_required = columns.missing(rules.links) + (
        [] if rules.allow_missing_sources else missing_sources
    )
    if missing_required:
        raise MissingColumnsError(
            f"the delivery lacks the source columns {missing_required}"
        )
    return missing_sources


def build_subject(
    delivery_df: DataFrame,
    subject: Subject,
    load_time: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the subject table with one typed column per attribute."""
    return unpack_columns(
        pack_subject(delivery_df, subject, load_time, rules),
        plan_packed_columns(subject.attributes),
    )


def pack_subject(
    delivery_df: DataFrame,
    subject: Subject,
    load_time: datetime | str,
    rules: Rules = DEFAULT_RULES,
    leading: Sequence[str] = (),
) -> DataFrame:
    """Build the packed subject table for writing, prepending any ``leading`` SQL expressions.

    ``load_time`` is a datetime or a SQL expression evaluated per row. Blank text is an empty string
    here, and becomes null when read back from a standard snapshot.
    """
    validate_source_columns(delivery_df, [subject], rules)
    columns = FeedColumns(delivery_df, rules.allow_missing_sources)
    consumer_key, address_key, household_key = (
        rules.value_of(columns.cell(Attribute(link, link, "string")))
        for link in rules.links
    )
    key_and_audit_exprs = [
        f"{consumer_key} AS {quoted(subject.key)}",
        f"{timestamp_literal(load_time) if isinstance(load_time, datetime) else load_time} AS cret_ts",
        f"{literal(rules.channel)} AS chnl_cd",
        f"{literal(rules.channel_source or rules.channel)} AS chnl_src_cd",
        f"{address_key} AS addr_lnk_key",
        f"{household_key} AS hshld_lnk_key",
        "'Y' AS curr_rcd_ind",
    ]
    attribute_exprs = convert_packed(columns, subject.attributes, rules.value_of)
    return delivery_df.selectExpr(*leading, *key_and_audit_exprs, *attribute_exprs)
