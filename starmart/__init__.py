"""A Spark sales warehouse that loads raw feeds into a validated star schema and reports on it."""

from starmart.session import build_session
from starmart.sources.feeds import Feeds
from starmart.star import Star
from starmart.storage.warehouse import Warehouse

__all__ = ["Feeds", "Star", "Warehouse", "build_session"]
