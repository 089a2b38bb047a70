"""URL rule tables, with each rule compiled in Spark to a regular expression and the tokens required for a match.

Rules are matched against a URL's *address*: its lowercase host, path and query. A token is a maximal run of ASCII
letters and digits, compared case-insensitively. Site and pattern rule tables can be combined with ``unionByName``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"
SITE_PRIORITY, PATTERN_PRIORITY = 1, 0

# Patterns for URLs that rarely contain useful training text, grouped by the reason for blocking.
BLOCK_PATTERNS = {
    "account": """/login^ /logout^ /signin^ /sign-in^ /signup^ /sign-up^ /register| /my-account^ /password-reset^
        /wp-login.php /wp-admin/ /oauth/authorize^ /unsubscribe^""",
    "shop": "/cart^ /basket| /checkout^ /wishlist^ ^add-to-cart= /product_compare/",
    "listing": "/search?*q= /?s= /tag/*/page/ /calendar/*^month= ^orderby= ^replytocom= ^action=edit^ ^oldid=",
    "session": "^phpsessid= ^jsessionid= ^sessionid= ^access_token=",
    "machine": """/robots.txt| /sitemap*.xml| /feed/| /rss.xml| /xmlrpc.php /wp-json/ /cgi-bin/ /.git/ /.well-known/
        /cdn-cgi/ /node_modules/""",
    "binary": """/*.exe| /*.msi| /*.apk| /*.dmg| /*.iso| /*.zip| /*.rar| /*.tar.gz| /*.torrent| /*.jpg| /*.jpeg| /*.png|
        /*.gif| /*.webp| /*.ico| /*.mp3| /*.mp4| /*.avi| /*.woff2| /*.css| /*.min.js^""",
    "advert": "||ads. ||adserver. ||tracking. /adclick^ /banner-ads/ /affiliate/redirect^ /redirect?*url=",
    "adult": "^porn^ ^porno^ ^xxx^ ^hentai^ /adult-videos/",
    "gambling": "^online-casino^ ^casino-bonus^ ^free-spins^ ^sports-betting^",
    "piracy": "^warez^ ^keygen^ ^crack-download^",
}
# Exceptions for pages that only document a blocked topic.
ALLOW_PATTERNS = {
    "documentation": "/docs/*/login^ /help/*/login^ /docs/*/checkout^ /wiki/keygen| /wiki/warez|"
}

_ANY_SUBDOMAIN = r"(?:[^/?]*?\.)??"
_SEPARATOR = r"(?:[\p{ASCII}&&[^\w.%-]]|\z)"


def compile_site_rules(sites: DataFrame, priority: int = SITE_PRIORITY) -> DataFrame:
    """Compile rules from ``host``, ``path`` and ``verdict``, naming each by its concatenated host and path.

    A rule matches its host and all subdomains case-insensitively, provided its path is an exact prefix of the URL's
    path. A null path is treated as empty and matches any path. Rules without a host are ignored.
    """
    host = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    regex = concat(
        lit(rf"\A{_ANY_SUBDOMAIN}"),
        _escape_regex(host),
        lit(r"(?![^/?])"),
        _escape_regex(path),
    )
    tokens = _enclosed_tokens(concat(lit("."), host, lit("/"), path), "[^a-z0-9]")
    return _rules(
        sites.where("host <> ''"),
        concat(host, path),
        lit("site"),
        priority,
        regex,
        tokens,
    )


def compile_pattern_rules(
    patterns: DataFrame, priority: int = PATTERN_PRIORITY
) -> DataFrame:
    """Compile rules from ``pattern``, ``verdict`` and ``category``, using Adblock-style filter syntax.

    A pattern matches anywhere in the address, ignoring ASCII case. ``*`` matches any characters, and ``^`` matches the
    end of the address or one ASCII character other than a letter, a digit or one of ``_.%-``. A leading ``||`` anchors
    the pattern to the start of the host or one of its labels, and ``|`` at either end anchors it to that end of the
    address. Null and empty patterns are ignored.
    """
    pattern = col("pattern")
    prefix = (
        when(pattern.startswith("||"), _ANY_SUBDOMAIN)
        .when(pattern.startswith("|"), "")
        .otherwise(".*?")
    )
    suffix = when(pattern.endswith("|"), r"\z").otherwise("")
    body = _escape_regex(regexp_replace(pattern, r"\A\|\|?|\|\z", ""))
    # Each segment between wildcards is an atomic group, so no URL can cause catastrophic backtracking.
    body = replace(
        replace(body, lit(r"\*"), lit(")(?>.*?")), lit(r"\^"), lit(_SEPARATOR)
    )
    regex = concat(lit(r"(?is)\A(?>"), prefix, body, suffix, lit(")"))
    # Skip tokens next to a wildcard or an unanchored end, since they may be part of a longer token in the address.
    tokens = _enclosed_tokens(pattern, "[^a-z0-9*]")
    return _rules(
        patterns.where("pattern <> ''"),
        pattern,
        col("category"),
        priority,
        regex,
        tokens,
    )


def standard_patterns() -> list[tuple[str, str, str]]:
    """Return (pattern, verdict, category) for every pattern in ``BLOCK_PATTERNS`` and ``ALLOW_PATTERNS``."""
    return [
        (pattern, verdict, category)
        for verdict, categories in ((BLOCK, BLOCK_PATTERNS), (ALLOW, ALLOW_PATTERNS))
        for category, patterns in categories.items()
        for pattern in patterns.split()
    ]


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return translate(text, letters.upper(), letters)


def tokenize_address(address: Column) -> Column:
    """Return the distinct tokens of an address."""
    return array_distinct(regexp_extract_all(lower_ascii(address), lit("[a-z0-9]+"), 0))


def _enclosed_tokens(text: Column, delim: str) -> Column:
    return array_distinct(
        regexp_extract_all(
            lower_ascii(text), lit(f"(?<={delim})[a-z0-9]++(?={delim})"), 0
        )
    )


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _rules(
    df: DataFrame,
    name: Column,
    category: Column,
    priority: int,
    regex: Column,
    tokens: Column,
) -> DataFrame:
    """Build a rule table with ``rule`` (a struct that sorts by precedence), ``regex`` and ``tokens``."""
    is_valid = col("verdict").isin(ALLOW, BLOCK)
    verdict = when(is_valid, col("verdict")).otherwise(
        raise_error(concat(name, lit(" has no verdict.")))
    )
    rule = struct(
        lit(priority).alias("priority"),
        length(name).alias("length"),
        verdict.alias("verdict"),
        name.alias("name"),
        category.cast("string").alias("category"),
    )
    return df.select(rule.alias("rule"), regex.alias("regex"), tokens.alias("tokens"))
