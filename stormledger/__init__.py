"""Storm-event analytics on Spark: builds a validated fact table and reports from yearly CSVs."""

from stormledger.layers.history import EventHistory
from stormledger.layers.raw import RawLayer
from stormledger.layers.register import EventRegister
from stormledger.layers.warehouse import Warehouse
from stormledger.operators.cleaning import to_silver
from stormledger.operators.facts import RiskWeights, to_gold
from stormledger.sources.landing import LandingFolder
from stormledger.sources.layout import FileLayout
from stormledger.sources.store import TableStore

__all__ = [
    "EventHistory",
    "EventRegister",
    "FileLayout",
    "LandingFolder",
    "RawLayer",
    "RiskWeights",
    "TableStore",
    "Warehouse",
    "to_gold",
    "to_silver",
]
