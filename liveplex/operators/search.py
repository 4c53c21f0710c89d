"""Field filters that stand in for a search index: exact and whole-token match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Token separators: anything that is not a Unicode letter or digit.
NON_WORD = r"[^\p{L}\p{Nd}]+"


def search(df: DataFrame, field: str, term: str, match: str = "exact") -> DataFrame:
    """Rows whose ``field`` matches ``term``.

    ``match="exact"`` compares the whole value (case, spaces and Unicode form
    matter). ``match="token"`` looks for ``term`` among the maximal runs of
    letters and digits of the value, ignoring case.
    """
    value = F.col(field)
    if match == "exact":
        return df.where(value == F.lit(term))
    if match == "token":
        tokens = F.split(F.lower(value), NON_WORD)
        return df.where(F.array_contains(tokens, F.lower(F.lit(term))))
    raise ValueError("match must be 'exact' or 'token'")


def read_csv_table(spark, path: str, multi_line: bool = False, **types) -> DataFrame:
    """A CSV file with a header and standard quoting, column types inferred.

    Spaces around values are kept and an empty field is NULL; ``types``
    widens named columns after inference (for example an id inferred as int).
    ``multi_line`` allows quoted line breaks inside values, at the price of
    reading each file in one task.
    """
    df = (spark.read.option("header", True).option("inferSchema", True)
          .option("quote", '"').option("escape", '"').option("multiLine", multi_line)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    return df.withColumns({name: F.col(name).cast(t) for name, t in types.items()}) if types else df


FILM_COLUMNS = ["film_id", "name", "release_year", "genre", "runtime_min", "rating", "added_at"]


def read_films_csv(spark, path: str) -> DataFrame:
    """The film list from CSV, with inferred types and a bigint id.

    Titles may hold quoted line breaks; the list is small, so it is read with
    multi-line records.
    """
    return read_csv_table(spark, path, multi_line=True, film_id="bigint").select(*FILM_COLUMNS)
