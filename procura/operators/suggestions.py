"""Suggestions for spellings that the alias list doesn't cover."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.functions.text import standardize, strip_whitespace
from procura.schemas import ALIAS_KINDS


def _with_deletions(name: Column, most: int) -> Column:
    """``name`` and everything left of it after deleting up to ``most`` characters."""
    found = F.array(name)
    for _ in range(most):
        one_less = lambda x: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(x), F.lit(1))),
            lambda i: F.concat(F.substring(x, F.lit(1), i - 1), F.substring(x, i + 1, F.length(x))),
        )
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, one_less))))
    return found


def alias_suggestions(
    raw: DataFrame, aliases: DataFrame, most_edits: int = 2, columns: Mapping[str, str] = ALIAS_KINDS
) -> DataFrame:
    """Canonical names within ``most_edits`` edits of each unlisted spelling.

    An edit inserts, deletes or replaces one character; names are compared
    standardised. Names that close have a common remainder after deleting
    as many characters from each, so only spellings with an equal remainder
    are compared, and no pair within the limit is missed. The remainders of
    a name grow with the square of its length (for two edits), so spellings
    longer than every listed name plus the limit are left out beforehand;
    they can't match.
    """
    value = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("typed")) for c, kind in columns.items()]))
    # Counted as typed first: far fewer values are left to standardise.
    spellings = (
        raw.select(value.alias("v")).groupBy("v.kind", "v.typed").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("kind", standardize(F.col("typed")).alias("spelling")).agg(F.sum("n").alias("source_rows")).where("spelling != ''")
    )
    names = F.explode(F.array("alias", "canonical"))
    listed = (
        aliases.select(F.lower(strip_whitespace(F.col("kind"))).alias("kind"), "canonical", names.alias("name"))
        .select("kind", "canonical", standardize(F.col("name")).alias("name")).where("canonical is not null and name is not null").distinct()
    )
    longest = listed.groupBy("kind").agg((F.max(F.length("name")) + most_edits).alias("longest"))
    unlisted = (
        spellings.join(listed.select("kind", F.col("name").alias("spelling")), ["kind", "spelling"], "left_anti")
        .join(longest, "kind").where(F.length("spelling") <= F.col("longest")).drop("longest")
    )
    remainder = lambda df, c: df.withColumn("remainder", F.explode(F.transform(_with_deletions(F.col(c), most_edits), lambda x: F.xxhash64(x))))
    pairs = remainder(unlisted, "spelling").join(remainder(listed, "name"), ["kind", "remainder"]).drop("remainder").distinct()
    return (
        pairs.withColumn("distance", F.levenshtein("spelling", "name")).where(F.col("distance") <= most_edits)
        .groupBy("kind", "spelling", "canonical").agg(F.min("distance").alias("distance"), F.first("source_rows").alias("source_rows"))
    )
