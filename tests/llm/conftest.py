"""The shared Spark session, also for running this folder alone."""

from tests.conftest import spark

__all__ = ["spark"]
