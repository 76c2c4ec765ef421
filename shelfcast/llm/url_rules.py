"""Allow or block URLs based on lists of pattern rules, using only built-in DataFrame functions.

Each rule is indexed by the rarest token that every matching URL must contain. URLs are joined to this index on their
own tokens, and only the resulting candidate rules have their regex evaluated. Rule lists are tables of any size.

Patterns are matched against the URL's host, path and query. ``*`` matches any text, and ``^`` matches the end of the
input or any character other than an ASCII letter or digit. A leading ``||`` anchors the pattern to the start of the
host or one of its labels. All other characters match literally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    struct,
    when,
)

from shelfcast.llm.documents import ascii_lower
from shelfcast.sources.scratch import materialize

# Index key for rules with no complete token. It is added to every URL's tokens.
CATCH_ALL = ""
_LABEL_START = r"\A(?:[^/?]*\.)?"
_SEPARATOR = r"(?:[^A-Za-z0-9]|\z)"


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Extract the lowercased ``host``, the ``path`` and the ``query``. All are empty if the URL is null or lacks ``://``."""
    host, path, query = (
        regexp_extract(
            coalesce(url.cast("string"), lit("")), "://([^/?#]*)([^?#]*)([^#]*)", group
        )
        for group in (1, 2, 3)
    )
    return {"host": ascii_lower(host), "path": path, "query": query}


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from rows of ``verdict``, ``host`` and ``path``.

    A site rule matches its host and all subdomains, using ``path`` as a prefix. A null path is treated as empty.
    """
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    regex = concat(
        lit(_LABEL_START), _escape_regex(host), lit("(?![^/?])"), _escape_regex(path)
    )
    token_pattern = concat(lit("^"), host, lit("^"), path, lit("*"))
    return _build_compiled_rules(
        rules, concat(host, path), regex, token_pattern, is_site_rule=True
    )


def compile_patterns(rules: DataFrame) -> DataFrame:
    """Compile pattern rules from rows of ``verdict`` and ``pattern``. Matching is ASCII case-insensitive."""
    is_anchored = col("pattern").startswith("||")
    body = regexp_replace(regexp_replace("pattern", r"\A\|\|", ""), r"\*+", "*")
    body_regex = replace(
        replace(_escape_regex(body), lit(r"\*"), lit(".*")), lit(r"\^"), lit(_SEPARATOR)
    )
    regex = concat(
        lit("(?is)"), when(is_anchored, _LABEL_START).otherwise(""), body_regex
    )
    token_pattern = concat(when(is_anchored, "^").otherwise("*"), body, lit("*"))
    return _build_compiled_rules(
        rules, col("pattern"), regex, token_pattern, is_site_rule=False
    )


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _build_compiled_rules(
    rules: DataFrame,
    name: Column,
    regex: Column,
    token_pattern: Column,
    is_site_rule: bool,
) -> DataFrame:
    # Skip alphanumeric runs adjacent to a wildcard, since they may be only part of a URL token.
    tokens = regexp_extract_all(
        ascii_lower(token_pattern), lit("(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])"), 0
    )
    verdict_error = raise_error(
        concat_ws(" ", lit("a verdict must be allow or block, not"), "verdict")
    )
    return rules.filter(name.isNotNull()).select(
        name.alias("rule"),
        when(col("verdict").isin("allow", "block"), col("verdict"))
        .otherwise(verdict_error)
        .alias("verdict"),
        lit(is_site_rule).alias("is_site_rule"),
        regex.alias("expression"),
        when(size(tokens) > 0, array_distinct(tokens))
        .otherwise(array(lit(CATCH_ALL)))
        .alias("tokens"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct compiled rule with its ``token`` that occurs in the fewest URLs. Ties go to the longest."""
    rule_tokens = rules.withColumn("token", explode("tokens"))
    url_counts = url_tokens.groupBy("token").agg(count("*").alias("urls"))
    sort_key = struct(coalesce("urls", lit(0)), -length("token"), "token")
    by_rule = rule_tokens.join(url_counts, "token", "left").groupBy(
        "rule", "verdict", "is_site_rule", "expression"
    )
    return by_rule.agg(F.min(sort_key)["token"].alias("token"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path`` and ``verdict``, with the deciding site ``rule`` or ``pattern``.

    ``rules`` is a union of compiled rules. Site rules take precedence over patterns, then longer rules over shorter,
    then block over allow, and finally the lexicographically last rule. If no rule matches, the verdict is ``default``.

    Returns one row per input row, even for null or duplicate ids. A null or empty URL has an empty host and path.
    Long URLs are matched without truncation, and empty input returns no rows.
    """
    urls = pages.select("page_id", "url").withColumns(parse_url_parts(col("url")))
    urls = urls.select(
        "page_id", "host", "path", concat("host", "path", "query").alias("target")
    )
    tokens = regexp_extract_all(ascii_lower(col("target")), lit("[a-z0-9]+"), 0)
    token = explode(array_union(tokens, array(lit(CATCH_ALL)))).alias("token")

    # Materialize the index so that Spark can use its actual size to decide whether to broadcast it.
    rule_index = materialize(index_rules(rules, urls.select(token)))
    candidates = (
        urls.select("target")
        .distinct()
        .select("target", token)
        .join(rule_index, "token")
    )
    precedence = struct("is_site_rule", length("rule"), "verdict", "rule")
    # Spark recompiles the regex whenever it changes between rows, so sort by it. A filter would be pushed below the sort.
    precedence_if_matched = when(
        regexp_instr("target", col("expression")) > 0, array(precedence)
    )
    matches = candidates.sortWithinPartitions("expression").select(
        "target", explode(precedence_if_matched).alias("fit")
    )
    best_matches = materialize(
        matches.groupBy("target").agg(F.max("fit").alias("winner"))
    )

    # Force a sort-merge join: this table grows with the pages, but its compressed size could trigger a broadcast.
    best_match = col("winner")
    return urls.join(best_matches.hint("merge"), "target", "left").select(
        "page_id",
        "host",
        "path",
        when(best_match.is_site_rule, best_match.rule).alias("rule"),
        coalesce(best_match.verdict, lit(default)).alias("verdict"),
        when(~best_match.is_site_rule, best_match.rule).alias("pattern"),
    )
