"""Lookup tables of `license` and `digest` for licence scanning, either built in or read from a folder."""

from collections.abc import Iterable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from keelbook.llm.licenses import compute_license_digests
from keelbook.sources.constants import create_constant_df
from keelbook.sources.location import Location

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# One-line notices that documents use to declare their licence.
NOTICE_TEMPLATES = (
    "SPDX-License-Identifier: {}",
    "License: {}",
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
)

# Titles that may precede the text in a licence file.
TITLE_TEMPLATES = (
    "",
    "License",
    "{key}",
    "{name}",
    "The {name}",
    "{name} ({key})",
    "The {name} ({key})",
)

# Licence names keyed by SPDX identifier. The identifier itself is also matched as a name.
LICENSE_NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "0BSD": "the Zero-Clause BSD License",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "MPL-2.0": "the Mozilla Public License, Version 2.0",
    "GPL-2.0-only": "the GNU General Public License, version 2",
    "GPL-3.0-only": "the GNU General Public License, version 3",
    "LGPL-2.1-only": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0-only": "the GNU Lesser General Public License, version 3",
    "AGPL-3.0-only": "the GNU Affero General Public License, version 3",
    "CC0-1.0": "CC0 1.0 Universal",
    "CC-BY-4.0": "a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-ND-4.0": "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "CC-BY-NC-4.0": "a Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-NC-SA-4.0": "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "CC-BY-NC-ND-4.0": "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
}

# Precomputed canonical digests of the official texts of long licences. They depend on how texts are normalised.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": "4765ba823b46cd5de33261b5146e48500d4580c2242b68be9b7e53d84044c897",
    "MPL-1.1": "6fda2e7ae347523aa7438092914da93ca52272b11d7fc5da1fdd0dd1a63c531f",
    "MPL-2.0": "a22c7d4c66fdc9b29facd2c0e21ac6181c0478f8821babd2973df1b62cb150ad",
    "GPL-2.0-only": "b375490943745f61c740237a06cfb950cdc9e6d072efe46214584ef11347f302",
    "GPL-3.0-only": "512a9b1d0aade6bf868ff82d42bf58b4c3f8af543764e6954bf94b40a0d0b2c8",
    "LGPL-2.0-only": "3acc90777f42c0acf0c46cdc11d1301fb3e8dfa145c8f55278561c7a8a1e144d",
    "LGPL-2.1-only": "8e8a95712861cc8ba3841f82914f43309e0f4c762ca221523764dfe0a6061f4b",
    "LGPL-3.0-only": "495e1418c3644219d6269d68cfa201c7fa28cf3244a5f57bf483e624854f3bda",
    "GFDL-1.3-only": "23ac93b93248648610674537ce697de6dce42d84633aba995cb3af9b6c3e596c",
    "CC0-1.0": "0c95f5333a9b00a86aa86f08001fd3f7fbd187bb70b51a8f924f083a79f70233",
}


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return digests of common licence notices and full texts. Short texts are included with and without a title."""
    license_texts = [(ALL_RIGHTS_RESERVED, "All rights reserved")]
    license_texts += [
        (spdx_id, template.format(name))
        for spdx_id in LICENSE_NAMES
        for name in (spdx_id, LICENSE_NAMES[spdx_id])
        for template in NOTICE_TEMPLATES
    ]
    for file in (files(__package__) / "license_texts").iterdir():
        spdx_id, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        titles = (
            template.format(
                key=spdx_id, name=LICENSE_NAMES[spdx_id].removeprefix("the ")
            )
            for template in TITLE_TEMPLATES
        )
        license_texts += [(spdx_id, f"{title}\n{text}") for title in titles]
    return compute_license_digests(
        _create_license_df(spark, license_texts, "text")
    ).union(_create_license_df(spark, LONG_TEXT_DIGESTS.items(), "digest"))


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of the files in `folder`, each named `<license>.txt` as in the SPDX licence list."""
    texts_df = spark.read.text(
        Location(spark, folder).pattern, wholetext=True, pathGlobFilter="*.txt"
    )
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return compute_license_digests(
        texts_df.select(license_id, "value").toDF("license", "text")
    )


def _create_license_df(
    spark: SparkSession, pairs: Iterable[tuple[str, str]], value_col: str
) -> DataFrame:
    rows = ({"license": license_id, value_col: value} for license_id, value in pairs)
    return create_constant_df(spark, rows, f"license string, {value_col} string")
