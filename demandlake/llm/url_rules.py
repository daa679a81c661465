"""Allow or block pages by matching their URLs against all glob rules in a single pass (see ``shift_and``)."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.llm.columns import map_text_chunks, with_struct_fields
from demandlake.llm.shift_and import GlobAutomaton

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_DECISION_TYPE = pa.struct(
    {"rule": pa.string(), "priority": pa.int32(), "verdict": pa.string()}
)


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``.

    Both use ``GlobAutomaton`` glob syntax. An empty ``path`` also matches URLs without a path, whereas ``/`` does not.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")
        if "/" in self.host or "**" in self.host or self.path[:1] not in ("", "/"):
            raise ValueError(f"{self} isn't a host followed by a path")

    def __str__(self) -> str:
        return self.host + self.path

    def globs(self) -> list[str]:
        """Return glob patterns for a canonical URL (a leading dot, the host and the path).

        The leading dot lets one pattern match both a host and its subdomains.
        """
        host = "*." + self.host.encode().lower().decode()
        return [f"{host}{self.path}**"] if self.path else [host, f"{host}/**"]


# Hostname keywords that indicate gambling, adult, pharmaceutical, spam and tracking sites.
BLOCKED_KEYWORDS = (
    "casino poker bets betting adult porn xxx pills viagra spam ads adserver".split()
)

# Fallback when no normal-priority rule matches: block hosts with a whole-word keyword in any label except the last.
KEYWORD_BLOCK_RULES = tuple(
    UrlRule(BLOCK, f"{prefix}{keyword}{suffix}.*", priority=-1)
    for keyword in BLOCKED_KEYWORDS
    for prefix in ("", "*-")
    for suffix in ("", "-*")
)


class RuleSet:
    """Rules compiled into one automaton, ranked by highest priority, longest pattern, block over allow, then A-Z."""

    def __init__(self, rules: Sequence[UrlRule], default: str):
        ranked = sorted(
            rules,
            key=lambda rule: (
                -rule.priority,
                -len(str(rule)),
                rule.verdict != BLOCK,
                str(rule),
            ),
        )
        self._automaton = GlobAutomaton(
            [glob for rule in ranked for glob in rule.globs()]
        )
        decisions = [
            (str(rule), rule.priority, rule.verdict)
            for rule in ranked
            for _ in rule.globs()
        ]
        self._decisions = pa.array([*decisions, (None, None, default)], _DECISION_TYPE)

    def decide(self, urls: pa.Array) -> pa.Array:
        """Return the ``rule``, ``priority`` and ``verdict`` for each URL, given in ``canonical_url`` form."""
        return self._decisions.take(
            self._automaton.first_match(urls).fill_null(len(self._decisions) - 1)
        )


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path that follow the first ``://``.

    The host ends at ``/``, ``?`` or ``#``, is ASCII-lowercased, and includes any port and userinfo. The path ends at
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def _normalize_percent_encoding(url: Column) -> Column:
    """Decode percent-encoded unreserved characters (letters, digits and ``-._~``) and uppercase all other escapes."""
    escape_pattern = "%[0-9A-Fa-f]{2}"

    def normalize_escape(part: Column) -> Column:
        character = F.char(F.conv(F.substring(part, 2, 2), 16, 10).cast("int"))
        prefix = F.when(character.rlike("[A-Za-z0-9._~-]"), character).otherwise(
            F.upper(F.substring(part, 1, 3))
        )
        return F.when(
            part.rlike(f"^{escape_pattern}"), F.concat(prefix, F.substr(part, F.lit(4)))
        ).otherwise(part)

    return F.array_join(
        F.transform(F.split(url, f"(?={escape_pattern})"), normalize_escape), ""
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*+\z", "")
        child = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment == "..", parent)
            .when(segment.isin("", "."), acc)
            .otherwise(child)
        )

    trailing_slash = F.when(path.rlike(r"(^|/\.{0,2})\z"), "/").otherwise("")
    resolved = F.concat(
        F.aggregate(F.split(path, "/"), F.lit(""), apply_segment), trailing_slash
    )
    return F.when(path.rlike(r"^\z|/[./]"), resolved).otherwise(path)


def normal_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return ``host_and_path`` normalized so that equivalent URLs compare equal (RFC 3986, section 6.2).

    Surrounding spaces are trimmed, tabs and line breaks are removed, and unreserved characters are decoded. Userinfo,
    port and trailing dots are stripped from the host. In the path, ``.`` and ``..`` segments are resolved and repeated
    slashes are collapsed; a missing path becomes ``/``.
    """
    url = _normalize_percent_encoding(F.trim(F.translate(url, "\t\r\n", "")))
    host, path = host_and_path(url)
    host = F.regexp_replace(host, r"(?s)^.*@|(?<!\.)\.*+(:[0-9]*+)?\z", "")
    return host, F.when(url.contains("://"), _remove_dot_segments(path)).otherwise("")


def with_host_and_path(pages: DataFrame, normalize: bool) -> DataFrame:
    host, path = (normal_host_and_path if normalize else host_and_path)(F.col("url"))
    return with_struct_fields(pages, F.struct(host.alias("host"), path.alias("path")))


def canonical_url() -> Column:
    """Build the automaton's input from the columns added by ``with_host_and_path``."""
    return F.concat(F.lit("."), "host", "path").cast("binary")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    normalize: bool = False,
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the matched ``rule`` and its ``priority``, and the ``verdict``.

    With ``normalize``, rules are matched against ``normal_host_and_path``, so a port or an alternative encoding can't
    bypass them.

    If several rules match, the highest priority wins; ties are broken by longest pattern, then block over allow, then
    alphabetical order. If none match (e.g. for null or empty URLs), rule and priority are null and the verdict is
    ``default``. URLs are never truncated, and each row, including duplicates, is classified independently without a
    shuffle. Existing columns with the same names are overwritten, and empty input produces empty output.

    The cost per URL grows with the rule count, so use ``url_lists.classify_urls_by_table`` beyond a few hundred rules.
    """
    decisions = map_text_chunks(
        RuleSet(rules, default).decide, _DECISION_TYPE, canonical_url()
    )
    return with_struct_fields(with_host_and_path(pages, normalize), decisions)
