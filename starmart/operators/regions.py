"""Conforming free-text sales regions to the warehouse's canonical names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    lower,
    max_by,
    min_by,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from starmart.functions import complex_literal
from starmart.functions.text import (
    contains_either,
    normalize_text,
    null_if_missing,
    strip_whitespace,
    title_case,
)
from starmart.model import FEED_ORDER, INT, Field, to_struct_type
from starmart.operators.columns import union_all
from starmart.operators.dedup import keep_first
from starmart.operators.lookup import join_lookup_tables
from starmart.operators.numbering import add_row_numbers
from starmart.session import create_local_dataframe
from starmart.storage.scratch import materialize

# Common aliases mapped to canonical region names, in priority order.
FIXED_ALIASES = {
    "europe central": "Europe Central",
    "east": "Europe East",
    "west": "Europe West",
    "north": "North America",
    "south": "South America",
    "asia": "Asia Pacific",
    "emea": "Europe Middle East Africa",
    "europe": "Europe Central",
    "america": "North America",
    "apj": "Asia Pacific",
    "north america": "North America",
    "south america": "South America",
    "europe west": "Europe West",
    "europe east": "Europe East",
    "asia pacific": "Asia Pacific",
    "europe middle east africa": "Europe Middle East Africa",
}

# Fallback for customers whose country is not mapped to a region.
DEFAULT_REGION = "Other"

# Up to this many aliases are inlined as literals in the query plan. Larger sets use joins.
MAX_INLINE_ALIASES = 500


def alias_map(regions: DataFrame) -> DataFrame:
    """Merge the fixed aliases with the region feed's names, returning alias, canonical, priority.

    A feed name that equals a fixed alias overrides its canonical name but keeps its priority. If
    a name has several spellings, the one introduced last is canonical.
    """
    numbered = add_row_numbers(_aliases(regions), ["place"], "priority")
    return numbered.select("alias", "canonical", col("priority").cast("int"))


class RegionMatcher:
    """Matches free text to a canonical region name, given a region feed.

    An alias equal to the stripped, lower-cased text takes precedence (``exact``), followed by the
    highest-priority substring match in either direction (``partial``). The latter is permissive:
    "Southern Europe" matches "south". Unmatched text is returned in title case (``none``).
    """

    def __init__(
        self,
        regions: DataFrame,
        *,
        partial: bool = True,
        inline_limit: int = MAX_INLINE_ALIASES,
    ):
        self._partial = partial
        self._aliases = _aliases(regions)
        self._inline = self._aliases.orderBy("place").take(inline_limit + 1)
        if len(self._inline) > inline_limit:
            self._inline, self._aliases = None, materialize(self._aliases, "aliases")

    def conform(self, spellings: DataFrame) -> DataFrame:
        """Add ``region_name`` and ``match_kind`` to rows with distinct raw ``region`` values."""
        df = spellings.withColumn("_text", normalize_text(null_if_missing("region")))
        text = col("_text")
        exact = col("_exact")
        partial = col("_partial")
        if self._inline is None:
            df = join_lookup_tables(
                df, {"_text": self._match_by_joins(df)}, row_id=["region"]
            )
        else:
            name_map = {alias["alias"]: alias["canonical"] for alias in self._inline}
            df = df.withColumn(
                "_exact", complex_literal(name_map, "map<string,string>")[text]
            )
            partial = _first_substring_match(self._inline, text)
        if not self._partial:
            partial = lit(None)
        kind = (
            when(text.isNull(), "missing")
            .when(exact.isNotNull(), "exact")
            .when(partial.isNotNull(), "partial")
            .otherwise("none")
        )
        new_cols = {
            "region_name": coalesce(exact, partial, title_case(text)),
            "match_kind": kind,
        }
        return df.withColumns(new_cols).drop("_text", "_exact", "_partial")

    def _match_by_joins(self, df: DataFrame) -> DataFrame:
        """Match each distinct text once, implementing "contains" as equi-joins on substrings."""
        texts = materialize(df.select("_text").dropna().distinct(), "spellings")
        aliases = self._aliases
        alias_in_text = _explode_substrings(texts, "_text", aliases, "alias").join(
            aliases, "alias"
        )
        text_in_alias = (
            keep_first(
                _explode_substrings(aliases, "alias", texts, "_text"),
                ["_text"],
                ["place"],
            )
        ).join(texts, "_text", "left_semi")
        candidates = alias_in_text.unionByName(text_in_alias)
        matches = candidates.groupBy("_text").agg(
            F.max(when(col("alias") == col("_text"), col("canonical"))).alias("_exact"),
            min_by("canonical", "place").alias("_partial"),
        )
        return materialize(matches, "region_matches")


def summarize_region_spellings(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the conformed name, match kind and row count for each raw sales region value."""
    spellings = sales.groupBy("region").agg(count("*").alias("row_count"))
    conformed = RegionMatcher(regions).conform(spellings)
    return conformed.select("region", "region_name", "match_kind", "row_count")


def assign_region(customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``region``, using the first region in the feed for each customer's country."""
    country_regions = regions.select(
        null_if_missing("country").alias("country"),
        strip_whitespace(null_if_missing("region_name")).alias("region"),
        *FEED_ORDER,
    ).dropna(subset=["country", "region"])
    lookup = keep_first(country_regions, ["country"], FEED_ORDER).select(
        "country", "region"
    )
    joined = join_lookup_tables(customers, {"country": lookup}, row_id=FEED_ORDER)
    return joined.fillna({"region": DEFAULT_REGION})


def _aliases(regions: DataFrame) -> DataFrame:
    """Build the alias table: alias, canonical and the priority sort key ``place``."""
    fixed_aliases = create_local_dataframe(
        regions.sparkSession,
        (
            {"alias": alias, "canonical": canonical, "position": position}
            for position, (alias, canonical) in enumerate(FIXED_ALIASES.items())
        ),
        to_struct_type(Field("alias"), Field("canonical"), Field("position", INT)),
    ).coalesce(1)
    names = regions.select(
        strip_whitespace(null_if_missing("region_name")).alias("canonical"), *FEED_ORDER
    )
    feed_aliases = keep_first(
        names.filter(col("canonical") != ""), ["canonical"], FEED_ORDER
    )
    feed_aliases = feed_aliases.withColumns(
        {"alias": lower("canonical"), "position": lit(len(FIXED_ALIASES))}
    )
    sort_key = struct("position", *FEED_ORDER)
    return (
        union_all([fixed_aliases, feed_aliases])
        .groupBy("alias")
        .agg(
            max_by("canonical", sort_key).alias("canonical"),
            F.min(sort_key).alias("place"),
        )
    )


def _first_substring_match(aliases: Sequence[Row], text: Column) -> Column:
    ordered_aliases = complex_literal(
        [{"key": alias["alias"], "canonical": alias["canonical"]} for alias in aliases],
        "array<struct<key:string,canonical:string>>",
    )
    matches = F.filter(
        ordered_aliases, lambda alias: contains_either(alias["key"], text)
    )
    return get(matches, 0)["canonical"]


def _explode_substrings(
    df: DataFrame, column: str, targets: DataFrame, target_col: str
) -> DataFrame:
    """Explode into ``target_col`` the distinct substrings whose length matches a target string."""
    lengths = targets.agg(collect_set(F.length(target_col))).first()[0]
    length = col("_length")
    max_offset = F.length(column) - col("_length")
    substrings = transform(
        sequence(lit(1), max_offset + 1), lambda start: substring(column, start, length)
    )
    return (
        df.withColumn("_length", explode(complex_literal(lengths, "array<int>")))
        .filter(max_offset >= 0)
        .withColumn(target_col, explode(array_distinct(substrings)))
        .drop("_length")
    )
