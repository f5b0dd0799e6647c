"""Rank the most viewed pages of many sites from hourly view counts, on Apache Spark."""

from hitparade.layout import Grain
from hitparade.plans.publish import Publisher, RunSummary
from hitparade.plans.top_pages import top_pages
from hitparade.settings import InvalidSetting
from hitparade.sources.blocklist import read_blocklist
from hitparade.sources.landing import Landing, MissingInput
from hitparade.sources.warehouse import Warehouse

__all__ = [
    "Grain",
    "InvalidSetting",
    "Landing",
    "MissingInput",
    "Publisher",
    "RunSummary",
    "Warehouse",
    "read_blocklist",
    "top_pages",
]
