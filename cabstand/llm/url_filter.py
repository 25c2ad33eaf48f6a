"""Allow or block pages by URL. Uses only built-in Spark functions.

A small set of site rules takes precedence. Pages that match no rule are checked against a block
list of any size: a blocked Bloom filter rules out nearly all of them map-side, and only possible
matches are shuffled for an exact hash join with the list.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.bloom import BlockedBloom
from cabstand.llm.columns import lower_ascii, sanitize_text
from cabstand.llm.tables import skew_safe_left_join, workspace
from cabstand.operators.materialize import checkpoint

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query of a URL.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Matches userinfo, "www.", a trailing dot and default ports, none of which distinguish sites.
_HOST_STRIP_PATTERN = r"(?s)\A(.*@)?(www\.)?|\.?(:80|:443)?\z"
# Matches query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?i)\A(utm_\w*|ref|fbclid|gclid|msclkid)(=|\z)"


@dataclass(frozen=True)
class SiteRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_suffix = lower_ascii(F.lit(f".{self.host}"))
        return F.concat(F.lit("."), host).endswith(host_suffix) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(url, _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Normalizes the host, strips the scheme, fragment, trailing slashes and tracking parameters, and
    sorts the remaining parameters. Path case is preserved.
    """
    host = F.nullif(F.regexp_replace(url_host(url), _HOST_STRIP_PATTERN, ""), F.lit(""))
    parameters = F.filter(
        F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat(host, F.concat_ws("?", F.rtrim(url_path(url), F.lit("/")), query))


def _best_matching_rule(rules: Sequence[SiteRule]) -> Column:
    ranked_rules = sorted(
        rules, key=lambda r: (len(r.name), len(r.host), r.verdict), reverse=True
    )
    rule_matches = (
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([rule.name, rule.verdict])
        )
        for rule in ranked_rules
    )
    return F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[SiteRule] = (),
    bits_per_url: float = 16,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page.

    Each row also has the page's ``canonical_url`` and a ``listed`` flag showing whether it matches
    a canonicalized ``url`` in ``block_list``. The longest matching rule takes precedence; ties go
    to the longer host, then to blocking. If no rule matches, only listed pages are blocked.

    A URL that is null, empty or missing ``://`` has an empty host and path, is never listed and is
    allowed. Long URLs are compared without truncation. Null ids and duplicate pages pass through,
    and block list entries are deduplicated. Empty input produces empty output, an empty block list
    blocks nothing, and other columns are ignored.
    """
    url = sanitize_text("url")
    canonical = canonical_url(url).alias("canonical_url")
    parsed = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path"), canonical
    )
    with workspace(pages.sparkSession) as store:
        blocked_urls = store(block_list.select(canonical).distinct()).dropna()
        bloom = BlockedBloom.of(blocked_urls, "canonical_url", bits_per_url)
        probed = checkpoint(bloom.probe(parsed, "canonical_url"))
        candidates = probed.filter("possible")
        confirmed_urls = checkpoint(
            candidates.groupBy("canonical_url")
            .agg(F.count("*").alias("n_pages"))
            .join(blocked_urls.hint("shuffle_hash"), "canonical_url", "left_semi")
        )
    checked = skew_safe_left_join(
        candidates, confirmed_urls, "canonical_url", "n_pages"
    )
    is_listed = F.col("n_pages").isNotNull()
    rule = _best_matching_rule(rules)
    return checked.unionByName(
        probed.filter("NOT possible"), allowMissingColumns=True
    ).select(
        "page_id",
        "host",
        "path",
        rule[0].alias("rule"),
        F.coalesce(rule[1], F.when(is_listed, BLOCK).otherwise(ALLOW)).alias("verdict"),
        "canonical_url",
        is_listed.alias("listed"),
    )
