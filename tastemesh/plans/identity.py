"""Input fingerprints, used to check that an existing output folder belongs to the run being resumed."""

from __future__ import annotations

import hashlib
import inspect
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, fields, is_dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal
from enum import Enum
from types import CodeType, FunctionType, ModuleType, NoneType
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.operators.relational import summarize

PLAIN_TYPES = (
    NoneType,
    bool,
    int,
    float,
    str,
    bytes,
    range,
    Decimal,
    date,
    datetime,
    timedelta,
)
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def fingerprint_rows(df: DataFrame) -> dict[str, Any]:
    """Return the row count and an order-independent checksum."""
    checksum = "string(sum(CAST(xxhash64(*) AS DECIMAL(38, 0))))"
    return summarize(df, rows="count(*)", checksum=checksum).first().asDict()


def describe_files(spark: SparkSession, path: str) -> dict[str, Any]:
    """Fingerprint the files under ``path`` by their paths, sizes and modification times."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return fingerprint_rows(files.select("path", "length", "modificationTime"))


@dataclass(frozen=True)
class Named:
    """A function fingerprinted by ``name`` alone. Change the name whenever its results would change."""

    name: str
    function: Callable[..., DataFrame] = field(repr=False)

    def __call__(self, *args: DataFrame, **kwargs: DataFrame) -> DataFrame:
        return self.function(*args, **kwargs)


def describe_callable(function: Callable[..., object]) -> str:
    """Return a fingerprint that two recommenders share only if they have the same state and code.

    A dataclass is hashed by the contents of all its attributes, including hidden ones: scalars, containers,
    NumPy arrays, DataFrame rows and nested dataclasses. The hash also covers the bytecode of its methods
    and the global and closure values they reference. Module-level functions they call are hashed by name
    only, as is a file given as a string path. A callable that holds any other type, or is not a dataclass,
    gets a new fingerprint every time. Wrap it in ``Named`` to make the run resumable.
    """
    try:
        return f"{type(function).__name__} {_digest(function)}"
    except (_Opaque, RecursionError):
        return f"unnamed {uuid.uuid4().hex}"


class _Opaque(Exception):
    """Raised when a value cannot be fingerprinted."""


def _digest(value: object) -> str:
    value_type = type(value)
    return hashlib.sha256(
        repr(
            (value_type.__module__, value_type.__qualname__, _canonicalize(value))
        ).encode()
    ).hexdigest()


def _canonicalize(value: object) -> object:
    value_type = type(value)
    if value_type in PLAIN_TYPES:
        return value
    if value_type is Named:
        return _digest(value.name)
    if isinstance(value, Enum):
        return value.name, _digest(value.value)
    if value_type in (list, tuple, dict):
        return [
            _digest(element)
            for element in (value.items() if value_type is dict else value)
        ]
    if value_type in (set, frozenset):
        return sorted(map(_digest, value))
    if value_type is CodeType:
        return value.co_code, value.co_names, _digest(value.co_consts)
    if (
        value_type is np.ndarray or isinstance(value, np.generic)
    ) and not value.dtype.hasobject:
        return (
            str(value.dtype),
            value.shape,
            hashlib.sha256(value.tobytes()).hexdigest(),
        )
    if isinstance(value, DataFrame) and not value.isStreaming:
        # Serialize rows to JSON so the hash also reflects null positions and array boundaries.
        return value.schema.simpleString(), fingerprint_rows(
            value.select(F.to_json(F.struct("*"), TIMESTAMP_FORMAT_OPTIONS))
        )
    if is_dataclass(value_type):
        attributes = {
            f.name: getattr(value, f.name, None) for f in fields(value)
        } | getattr(value, "__dict__", {})
        return _digest(attributes), [
            _get_class_members(cls, attributes) for cls in value_type.__mro__[:-1]
        ]
    raise _Opaque


def _get_class_members(cls: type, overridden: dict[str, object]) -> list[tuple]:
    """Fingerprint a class's own methods and constants, skipping overridden names and dunders except ``__call__``."""
    names = (
        name for name in vars(cls) if name == "__call__" or not name.startswith("__")
    )
    return [
        (name, _definition(getattr(cls, name)))
        for name in names
        if name not in overridden
    ]


def _definition(value: object) -> object:
    function = (
        value.fget if isinstance(value, property) else getattr(value, "__func__", value)
    )
    if not isinstance(function, FunctionType):
        return _digest(value)
    global_vars = {
        name: function.__globals__[name]
        for name in _get_referenced_names(function.__code__)
        if name in function.__globals__
    }
    references = [
        (name, _describe_reference(obj))
        for name, obj in (
            global_vars | inspect.getclosurevars(function).nonlocals
        ).items()
    ]
    return (
        _digest((function.__code__, function.__defaults__, function.__kwdefaults__)),
        references,
    )


def _get_referenced_names(code: CodeType) -> list[str]:
    nested_code = (
        constant for constant in code.co_consts if isinstance(constant, CodeType)
    )
    return [
        *code.co_names,
        *(name for child in nested_code for name in _get_referenced_names(child)),
    ]


def _describe_reference(value: object) -> object:
    if isinstance(value, ModuleType):
        return value.__name__
    if (
        inspect.isfunction(value) or inspect.isclass(value)
    ) and "<" not in value.__qualname__:
        return value.__module__, value.__qualname__
    return _definition(value)
