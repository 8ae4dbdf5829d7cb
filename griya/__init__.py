"""Spark jobs that turn scraped house ads into dashboard, feature and model-quality tables."""

from griya.rules import DEFAULT_RULES, Rules
from griya.session import build_session

__all__ = ["DEFAULT_RULES", "Rules", "build_session"]
