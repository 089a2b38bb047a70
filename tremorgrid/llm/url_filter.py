"""URL classification against any number of rules, evaluating only a few regular expressions per URL.

Each rule is indexed by whichever of its required tokens is rarest across all URLs. A URL's tokens are joined to this
index, and only the resulting candidate rules are evaluated. A host shared by a third of the corpus therefore retrieves
only the rules with no rarer token, and rules for hosts that never occur are not indexed at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    lit,
    regexp_extract,
    regexp_like,
    struct,
)

from tremorgrid.execution import materialize, stored
from tremorgrid.llm.corpus import left_join_sparse
from tremorgrid.llm.sieve import BitmapFilter
from tremorgrid.llm.url_rules import ALLOW, lower_ascii, tokenize_address
from tremorgrid.operators.joins import Lookup, salted_join

# Added to every URL's tokens, and used as the index key for rules with no other token.
WILDCARD_TOKEN = ""
_HOST_PATH_QUERY = r"(?s)://([^/?#]*+)([^?#]*+)([^#]*+)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the applied ``rule``, its ``category`` and ``verdict`` per input row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path runs from
    there to the next ``?`` or ``#``. Both are empty if ``url`` is null or has no ``://``. Among matching
    :mod:`url_rules`, precedence goes to the highest priority, then the longest name, then block over allow, then the
    name that sorts last. If no rule matches, ``rule`` is null and the verdict is ``default``.

    URLs are not truncated for matching. Null ids, duplicate ids and duplicate rows are preserved, and duplicate rules
    count once.
    """
    pages = pages.select("page_id", "url")
    classified = _match_rules(
        pages.select("page_id", url_parts().alias("url")),
        build_rule_index(rules, pages),
    )
    return classified.withColumn("copy", expr("explode(sequence(1, copies))")).select(
        "page_id",
        "url.host",
        "url.path",
        col("rule.name").alias("rule"),
        "rule.category",
        coalesce("rule.verdict", lit(default)).alias("verdict"),
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the full rows that :func:`classify_urls` allows. Rows with the default verdict are not shuffled."""
    classified = _match_rules(
        pages.select(url_parts().alias("url")), build_rule_index(rules, pages)
    )
    overrides = stored(
        classified.where(col("rule.verdict") != default).select("url", "rule.verdict")
    )
    joined = left_join_sparse(
        pages.select(url_parts().alias("url"), struct("*").alias("row")),
        overrides,
        "url",
    )
    return joined.where(coalesce("verdict", lit(default)) == ALLOW).select("row.*")


def url_parts() -> Column:
    """Parse ``url`` into a struct of non-null ``host``, ``path`` and ``query`` fields."""
    url = coalesce(col("url").cast("string"), lit(""))
    host, path, query = (
        regexp_extract(url, _HOST_PATH_QUERY, group) for group in (1, 2, 3)
    )
    return struct(
        lower_ascii(host).alias("host"), path.alias("path"), query.alias("query")
    )


def build_rule_index(rules: DataFrame, pages: DataFrame) -> Lookup:
    """Build a lookup of ``token``, ``rule`` and ``regex`` for the rules that could match a URL in ``pages``.

    Each rule is keyed by its token that occurs in the fewest URLs. Ties go to the token that sorts first.
    """
    required = materialize(
        rules.select(
            "rule",
            "regex",
            explode(array_append("tokens", WILDCARD_TOKEN)).alias("token"),
        )
    )
    url_tokens = pages.select(
        explode_outer(_lookup_tokens(_address(url_parts()))).alias("token")
    )
    # Prefilter before counting, because most tokens in a crawl are ids that no rule references.
    candidate_tokens, _ = BitmapFilter.of(required, "token", required.count()).split(
        url_tokens, "token"
    )
    token_counts = salted_join(
        required,
        candidate_tokens.groupBy("token").count().hint("merge"),
        ["token"],
        "left",
    )
    rarest = token_counts.groupBy("rule", "regex").agg(
        expr("min((coalesce(count, 0) AS urls, token)) AS rarest")
    )
    return Lookup.of(
        rarest.where("rarest.urls > 0").select("rarest.token", "rule", "regex"),
        "2 + rule.length div 16",
    )


def _address(url: Column) -> Column:
    return concat(url["host"], url["path"], url["query"])


def _lookup_tokens(address: Column) -> Column:
    return array_append(tokenize_address(address), WILDCARD_TOKEN)


def _match_rules(df: DataFrame, index: Lookup) -> DataFrame:
    """Return each distinct row with its count (``copies``) and the top ``rule`` matching its ``url``, if any."""
    # The null token is a sentinel that matches no rule, so each input row is retained and counted.
    tokens = array_append(_lookup_tokens(col("address")), lit(None).cast("string"))
    exploded = df.withColumn("address", _address(col("url"))).withColumn(
        "token", explode_outer(tokens)
    )
    joined = index.join(exploded, ["token"], "left", regexp_like("address", "regex"))
    grouped = joined.where("token IS NULL OR rule IS NOT NULL").groupBy(*df.columns)
    return grouped.agg(
        expr("count_if(token IS NULL) AS copies"), F.max("rule").alias("rule")
    )
