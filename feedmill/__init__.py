"""Publish, validate and analyse a very wide consumer feed with Spark."""

from feedmill.dictionary import Attribute, Dictionary, Subject
from feedmill.errors import FeedError
from feedmill.operators.projection import CastPolicy, Rules, build_subject
from feedmill.operators.publishing import publish_current, publish_table
from feedmill.session import start_session
from feedmill.sources.loader_zone import LoaderZone
from feedmill.sources.product_zone import ProductZone
from feedmill.sources.raw_zone import FolderZone
from feedmill.sources.tables import read_dictionary
from feedmill.workspace import scratch_scope

__version__ = "0.2.0"

__all__ = [
    "Attribute",
    "CastPolicy",
    "Dictionary",
    "FeedError",
    "FolderZone",
    "LoaderZone",
    "ProductZone",
    "Rules",
    "Subject",
    "build_subject",
    "publish_current",
    "publish_table",
    "read_dictionary",
    "scratch_scope",
    "start_session",
]
