"""Allow or block URLs by pattern rules, using an inverted index to avoid testing every rule.

A rule has the form ``host/path``. It matches that host and all its subdomains if the rule's path is
a prefix of the URL's. The path may extend into the query string, and ``*`` is a wildcard within the
host or within the path. The longest matching rule takes precedence; ties go to ``block``, and then
to the last rule in byte order.

A *token* is a run of letters and digits. Each rule is indexed by whichever of its complete literal
tokens is least frequent among the URLs. A URL's tokens are then used to look up a few candidate
rules, and only their regular expressions are evaluated.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlake.errors import InvalidArgumentError
from holdlake.llm.columns import unique_column_name, with_lookup
from holdlake.llm.workers import make_arrow_udf
from holdlake.schema import TEXT, struct_of
from holdlake.scratch import checkpoint
from holdlake.sources.frames import create_local_df

ALLOW, BLOCK = "allow", "block"
BROADCAST_BYTES = 1 << 24

_TOKEN = "[A-Za-z0-9]+"
_WHOLE_TOKEN = rf"(?<![A-Za-z0-9*]){_TOKEN}(?![A-Za-z0-9*])"
# Added to every URL's tokens. It is the index key for rules with no complete literal token.
_CATCH_ALL_TOKEN = ""
_MATCH_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Create a rules DataFrame from pairs such as ``("block", "example.com/ads/")``."""
    return create_local_df(spark, rules, struct_of(verdict=TEXT, rule=TEXT))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, its best matching ``rule`` and the ``verdict``.

    The host follows the first ``://``, includes any port and user, and is ASCII-lowercased. A URL
    that is null or lacks ``://`` has an empty host and path. If no rule matches, ``rule`` is null
    and the verdict is ``default``. Each input row yields one output row, including duplicates and
    URLs of any length. Null rules are ignored and the rest deduplicated; either input may be empty.

    An index of up to ``broadcast_bytes`` is broadcast, which avoids shuffling the pages. A larger
    index is joined to the URLs' tokens, with the same result.
    """
    index = index_rules(rules, pages)
    (index_bytes,) = index.agg(
        F.sum(F.octet_length("rule") + F.octet_length("regex"))
    ).first()
    match_col = unique_column_name(pages, "match")
    match_rules = (
        _match_by_broadcast if (index_bytes or 0) <= broadcast_bytes else _match_by_join
    )
    host, path, _ = _url_parts()
    new_columns = {
        "host": host,
        "path": path,
        "rule": F.col(match_col)["rule"],
        "verdict": F.coalesce(F.col(match_col)["verdict"], F.lit(default)),
    }
    return match_rules(pages, index, match_col).withColumns(new_columns).drop(match_col)


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Build the inverted index: each ``rule`` with its ``verdict``, ``regex`` and ``token`` key."""
    non_null_rules = rules.select("rule", "verdict").dropna(subset="rule")
    invalid_row = non_null_rules.filter(
        ~F.col("verdict").isin(ALLOW, BLOCK) | F.isnull("verdict")
    ).first()
    if invalid_row:
        raise InvalidArgumentError(
            f"the rule {invalid_row.rule!r} neither allows nor blocks"
        )
    host = _ascii_lower(F.regexp_extract("rule", "^[^/]*", 0))
    path = F.regexp_extract("rule", "(?s)/.*", 0)
    literal_tokens = F.regexp_extract_all(
        F.concat(host, path, F.lit("*")), F.lit(_WHOLE_TOKEN), 0
    )
    token_counts = (
        pages.select(F.explode(_tokens(_match_target())).alias("token"))
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    regex = F.concat(
        F.lit(r"(?s)^(?:[^#]*\.)?"),
        _glob_to_regex(host, "[^#]"),
        F.lit("#"),
        _glob_to_regex(path, "."),
    )
    return checkpoint(
        non_null_rules.withColumn("token", F.explode_outer(literal_tokens))
        .join(token_counts, "token", "left")
        .groupBy("rule", "verdict")
        .agg(
            F.coalesce(F.min_by("token", sort_key), F.lit(_CATCH_ALL_TOKEN)).alias(
                "token"
            )
        )
        .withColumn("regex", regex)
    )


def _match_by_broadcast(pages: DataFrame, index: DataFrame, name: str) -> DataFrame:
    rules_by_token = defaultdict(list)
    for entry in index.collect():
        rules_by_token[entry.token].append(
            (len(entry.rule), entry.verdict, entry.rule, entry.regex)
        )
    broadcast_index = pages.sparkSession.sparkContext.broadcast(dict(rules_by_token))

    def find_best_match(target: str) -> tuple[str, str] | None:
        tokens = {_CATCH_ALL_TOKEN, *_compile_regex(_TOKEN).findall(target)}
        candidates = [
            entry for token in tokens for entry in broadcast_index.value.get(token, ())
        ]
        for _, verdict, rule, regex in sorted(candidates, reverse=True):
            if _compile_regex(regex).match(target):
                return rule, verdict
        return None

    def match_batch(targets: pa.Array) -> pa.Array:
        return pa.array(map(find_best_match, targets.to_pylist()), _MATCH_TYPE)

    match_udf = make_arrow_udf(pages.sparkSession, match_batch, _MATCH_TYPE)
    return pages.withColumn(name, match_udf(_match_target()))


def _match_by_join(pages: DataFrame, index: DataFrame, name: str) -> DataFrame:
    best_matches = (
        pages.select(_match_target().alias("target"))
        .withColumn("token", F.explode(_tokens(F.col("target"))))
        .join(index, "token")
        .filter(F.regexp_like("target", "regex"))
        .groupBy("target")
        .agg(F.max(F.struct(F.length("rule"), "verdict", "rule")))
    )
    return with_lookup(pages, _match_target(), checkpoint(best_matches), name)


@lru_cache(maxsize=1 << 15)
def _compile_regex(regex: str) -> re.Pattern:
    return re.compile(regex)


def _url_parts() -> tuple[Column, Column, Column]:
    url = F.make_valid_utf8(F.coalesce("url", F.lit("")))
    host, path, query = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)([^#]*)", n) for n in (1, 2, 3)
    )
    return _ascii_lower(host), path, query


def _match_target() -> Column:
    """Build the string that rules match on. ``#`` delimits the host, as no part can contain it."""
    host, path, query = _url_parts()
    return F.concat(host, F.lit("#"), path, query)


def _tokens(target: Column) -> Column:
    return F.array_union(
        F.regexp_extract_all(target, F.lit(_TOKEN), 0), F.lit([_CATCH_ALL_TOKEN])
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _glob_to_regex(pattern: Column, wildcard_class: str) -> Column:
    """Convert a glob in which only ``*`` is special to a regex valid in both Java and Python."""
    escaped = F.regexp_replace(pattern, r"[\\.+?^$|()\[\]{}]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", f"{wildcard_class}*?")
