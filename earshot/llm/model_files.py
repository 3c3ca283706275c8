"""Save and load trained models as JSON files on any storage that Spark can read."""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

from earshot.storage.paths import StorePath


def save_fields(spark: SparkSession, path: str, fields: dict) -> None:
    """Serialise plain values and NumPy arrays losslessly to a JSON file. The file must not already exist."""
    arrays = {
        name: value.tolist()
        for name, value in fields.items()
        if isinstance(value, np.ndarray)
    }
    plain_values = {name: value for name, value in fields.items() if name not in arrays}
    StorePath(spark, path).write_json({"plain": plain_values, "arrays": arrays})


def load_fields(spark: SparkSession, path: str) -> dict:
    payload = StorePath(spark, path).read_json()
    return payload["plain"] | {
        name: np.array(values) for name, values in payload["arrays"].items()
    }
