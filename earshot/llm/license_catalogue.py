"""Known licence texts and notices, keyed by SPDX identifier."""

from __future__ import annotations

from importlib.resources import files
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from earshot.session import create_small_df

# Aliases used in notices for unversioned licences.
LICENSE_NAMES = {
    "0BSD": ["Zero-Clause BSD"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "ISC": [],
    "MIT": ["Expat"],
    "Unlicense": [],
    "Zlib": [],
}
# Full name and versions of each licence family.
LICENSE_FAMILIES = {
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "Apache": ("Apache License", ["1.1", "2.0"]),
    "CC-BY": ("Creative Commons Attribution", ["3.0", "4.0"]),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", ["3.0", "4.0"]),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ["4.0"],
    ),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ["3.0", "4.0"],
    ),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", ["4.0"]),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", ["3.0", "4.0"]),
    "CC0": ("Creative Commons Zero", ["1.0"]),
    "EPL": ("Eclipse Public License", ["1.0", "2.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
}
# Opening phrases of one-line licence notices.
NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
]


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and ``text`` for the bundled licence texts and common notices."""
    entries = [("LicenseRef-All-Rights-Reserved", "All rights reserved.")]
    for file in (files(__package__) / "license_texts").iterdir():
        license_id, text = file.name.removesuffix(".txt"), file.read_text(
            encoding="utf-8"
        )
        titles = [
            "",
            f"{license_id} License",
            f"The {license_id} License",
            f"The {license_id} License ({license_id})",
        ]
        entries += [(license_id, f"{title}\n{text}") for title in titles]
    for license_id, names in _get_all_license_names().items():
        phrases = [
            phrase
            for name in names
            for phrase in (name, f"the {name}", f"the {name} License")
        ]
        entries += [
            (license_id, f"{prefix} {phrase}")
            for prefix in NOTICE_PREFIXES
            for phrase in phrases
        ]
        entries.append((license_id, f"SPDX-License-Identifier: {license_id}"))
    return create_small_df(spark, entries, "license_id string, text string")


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory of ``<license_id>.txt`` files, such as the SPDX licence list texts."""
    texts = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    return texts.select(
        regexp_replace("_metadata.file_name", r"\.txt$", ""), "value"
    ).toDF("license_id", "text")


def _get_all_license_names() -> dict[str, list[str]]:
    names = {
        license_id: [license_id, *aliases]
        for license_id, aliases in LICENSE_NAMES.items()
    }
    for family, (full_name, versions) in LICENSE_FAMILIES.items():
        for version in versions:
            variants = product(
                (family, full_name),
                ("", "v", "version "),
                (version, version.removesuffix(".0")),
            )
            names[f"{family}-{version}"] = [
                f"{name} {prefix}{number}" for name, prefix, number in variants
            ]
    return names
