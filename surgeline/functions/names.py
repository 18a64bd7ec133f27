"""Column rules for area names."""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from surgeline.config import COUNTRY_ALIASES, NAME_SEPARATOR, NAME_SEPARATOR_REPLACEMENT


def replace_separator(name: Column) -> Column:
    """Every ', ' becomes ' - '; a comma without a following space stays. Null stays null."""
    return F.replace(name, F.lit(NAME_SEPARATOR), F.lit(NAME_SEPARATOR_REPLACEMENT))


def apply_aliases(name: Column, aliases: dict[str, str] | None = None) -> Column:
    """Rewrite names that exactly equal an alias key; nothing is trimmed or case-folded."""
    aliases = COUNTRY_ALIASES if aliases is None else aliases
    out = name
    for source, target in aliases.items():
        out = F.when(out == F.lit(source), F.lit(target)).otherwise(out)
    return out


def clean_country(name: Column, aliases: dict[str, str] | None = None) -> Column:
    return apply_aliases(replace_separator(name), aliases)


def clean_province(name: Column) -> Column:
    return replace_separator(name)


def normalize_area_names(base: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """The ingest's name rules on a base-shaped table; admin2, day and counts pass through."""
    return base.withColumns(
        {
            "country_region": clean_country(F.col("country_region"), aliases),
            "province_state": clean_province(F.col("province_state")),
        }
    )


@F.pandas_udf(StringType())
def _nfc(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()))


def fold_name(name: Column) -> Column:
    """Trim surrounding white space, compose to NFC, then lower-case fully.

    Spark has no Unicode normalisation function, so NFC runs in an Arrow-batched
    pandas UDF; callers apply it to distinct names only.
    """
    return F.lower(_nfc(name))


def separator_changes(base: DataFrame) -> DataFrame:
    """Distinct country and province names with their separator-cleaned form."""
    parts = [
        base.select(F.lit(column).alias("column"), F.col(column).alias("name"))
        for column in ("country_region", "province_state")
    ]
    names = parts[0].unionByName(parts[1]).where(F.col("name").isNotNull()).distinct()
    return names.withColumn("cleaned", replace_separator(F.col("name")))


def alias_changes(base: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Distinct country names that an alias rewrites, with the name they become."""
    names = base.select(replace_separator(F.col("country_region")).alias("name")).distinct()
    aliased = names.withColumn("aliased", apply_aliases(F.col("name"), aliases))
    return aliased.where(F.col("aliased") != F.col("name"))


def raw_name_candidates(cleaned: str, aliases: dict[str, str] | None = None) -> list[str] | None:
    """Every raw name that the cleaning rules turn into ``cleaned``, or None if separators leave it open.

    A name without ' - ' can only come from itself or from an alias key, so a scan can
    skip data by these values. One with ' - ' may have been written in several ways, which
    can overlap; only the cleaned name decides then.
    """
    aliases = COUNTRY_ALIASES if aliases is None else aliases
    sources = [cleaned] + [key for key, target in aliases.items() if target == cleaned]
    return None if any(NAME_SEPARATOR_REPLACEMENT in s for s in sources) else sorted(set(sources))
