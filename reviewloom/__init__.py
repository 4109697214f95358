"""Cleaning, statistics and recommendations for product reviews on Apache Spark."""

from reviewloom.operators.factors.model import FactorSettings
from reviewloom.recommender import Recommender
from reviewloom.session import session_builder
from reviewloom.sources.store import Store

__all__ = ["FactorSettings", "Recommender", "Store", "session_builder"]
