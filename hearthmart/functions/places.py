"""Normalisation of zip codes, streets and place names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    lpad,
    nullif,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    trim,
)

_ZIP_CODE = r"\A([0-9]{1,5})(?:\.0|-[0-9]{4})?\z"


def zip5(zip_code: Column | str) -> Column:
    """Normalise a zip code like '601', '601.0', '00601' or '00601-0042' to five digits; null for other formats."""
    return lpad(nullif(regexp_extract(zip_code, _ZIP_CODE, 1), lit("")), 5, "0")


def normalise_spaces(text: Column | str) -> Column:
    """Trim leading and trailing spaces and collapse repeated spaces into one."""
    return trim(regexp_replace(text, " {2,}", " "))


def clean_street(street: Column | str) -> Column:
    """Lowercase a street and remove full stops, commas and extra spaces."""
    return normalise_spaces(regexp_replace(lower(street), "[.,]", ""))


def house_number(street: Column | str) -> Column:
    """Extract the leading digits as a string, which is empty if there are none."""
    return regexp_extract(street, r"\A[0-9]*", 0)


def place_key(name: Column | str) -> Column:
    """Normalise a place name's spacing, Unicode form (NFC) and case. Accents are preserved.

    Spark has no Unicode normalisation, so this uses a pandas UDF: apply it to distinct names only.
    """

    @pandas_udf("string")
    def to_nfc_lowercase(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return to_nfc_lowercase(normalise_spaces(name))
