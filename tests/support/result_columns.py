"""Holding every query to its declared column names and types, whichever test calls it."""

import importlib
from collections.abc import Callable
from configparser import ConfigParser
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

EXPECTED_COLUMNS = ConfigParser()
EXPECTED_COLUMNS.read(Path(__file__).with_suffix(".ini"))


def install_schema_checks() -> None:
    for package in EXPECTED_COLUMNS.sections():
        module = importlib.import_module(f"rolemart.{package}.queries")
        for name, columns in EXPECTED_COLUMNS[package].items():
            setattr(
                module, name, _wrap_with_schema_check(getattr(module, name), columns)
            )


def _wrap_with_schema_check(
    query: Callable[..., DataFrame], columns: str
) -> Callable[..., DataFrame]:
    @wraps(query)
    def run(*arguments: object, **settings: object) -> DataFrame:
        result = query(*arguments, **settings)
        assert (
            result.schema.simpleString() == StructType.fromDDL(columns).simpleString()
        ), query.__name__
        return result

    return run
