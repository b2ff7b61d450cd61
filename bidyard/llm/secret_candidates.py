"""Extract candidate secrets and the features a classifier uses to separate real secrets from false positives.

The patterns deliberately favour recall: they also match placeholders, checksums and long words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from bidyard.functions.formulas import literal
from bidyard.llm.corpus import let

CONTEXT_CHARS = 60

# Keywords that indicate a secret, a harmless random string, or an example value, respectively.
SECRET_NAMES = "apikey auth bearer credential key passphrase passwd password pwd secret token".split()
HARMLESS_NAMES = "build cache checksum commit digest etag hash md5 public request revision sha trace uuid".split()
PLACEHOLDER_WORDS = "dummy example fake placeholder replace sample tutorial".split()
# Path substrings that indicate tests and documentation, or production configuration, respectively.
SAMPLE_PATHS = "doc example fixture mock readme sample spec test".split()
SETTINGS_PATHS = "conf credential deploy env prod secret setting".split()
# Common words in placeholders, identifiers and prose about credentials.
DICTIONARY = """
    access account admin api app auth cache change client config connection data default demo dummy empty enter env
    error example expired factory fake false field file generate get handler here hidden insert invalid item key
    manager missing model name new none null optional password path placeholder private provider public redacted
    replace request required reset response sample secret server service session setting should string test the this
    todo token true undefined unknown user valid value variable with your
""".split()
# Documented formats of common services' API keys, JSON Web Tokens and private key files.
KNOWN_FORMATS = (
    r"A[KS]IA[A-Z0-9]{16}$",
    r"AIza[\w-]{35}",
    r"gh[opsur]_[A-Za-z0-9]{30}",
    r"github_pat_\w{22}",
    r"glpat-[\w-]{20}",
    r"[rs]k_live_[A-Za-z0-9]{16}",
    r"sk-[\w-]{20}",
    r"xox[abprs]-[\w-]{10}",
    r"eyJ[\w-]+\.[\w-]+\.",
    r"-----BEGIN ",
)

_ASSIGNMENT = rf"""[:=](?<=(?i:{"|".join(SECRET_NAMES)})\w{{0,20}}["']?[ \t]{{0,3}}[:=])[ \t]{{0,3}}["']?"""
_LOGIN = r"://[^\s/:@]{1,64}:"
_SECRET_PREFIX = rf"{_ASSIGNMENT}|{_LOGIN}(?=[^\s/@]++@)|[Bb]earer "
_PREFIXED_VALUE = rf"""(?<={_LOGIN})[^\s/@]++|[^\s"',;]{{6,}}+"""
_PRIVATE_KEY_BLOCK = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s*+[A-Za-z0-9+/=]{16,}+)++"
    r"(?:\s*+[A-Za-z0-9+/=]*+\s*+-----END [A-Z ]{0,40}-----)?"
)
_LONG_TOKEN = r"(?<![\w+/-])[\w+/-]{20,}+(?:\.[\w-]{16,}+){0,2}={0,2}"
# Group 1 captures the prefix, which is not part of the candidate value.
CANDIDATE_PATTERN = literal(
    f"({_SECRET_PREFIX})(?:{_PREFIXED_VALUE})|{_PRIVATE_KEY_BLOCK}|{_LONG_TOKEN}"
)


def extract_candidates(text_expr: str) -> str:
    """Build a SQL expression that extracts an array of candidate secrets.

    Each has a ``value``, the context ``before`` and ``after`` it, and the ``gap`` in characters since the previous one.
    """
    prefix = "leads[place]"
    previous_match = f"right(coalesce(get(matches, place - 1), ''), {CONTEXT_CHARS})"
    candidate = (
        f"struct(substring(match, length({prefix}) + 1) AS value, "
        f"right(concat({previous_match}, gaps[place], {prefix}), {CONTEXT_CHARS}) AS before, "
        f"left(gaps[place + 1], {CONTEXT_CHARS}) AS after, length(gaps[place]) + length({prefix}) AS gap)"
    )
    return _bind_match_parts(
        text_expr, f"transform(matches, (match, place) -> {candidate})"
    )


def replace_candidates(text_expr: str, flags_expr: str, replacement: str) -> str:
    """Build a SQL expression substituting ``replacement`` for each candidate flagged in the array ``flags_expr``."""
    replaced = f"transform(matches, (match, place) -> IF({flags_expr}[place], leads[place] || {literal(replacement)}, match))"
    return _bind_match_parts(
        text_expr,
        f"array_join(zip_with(gaps, {replaced}, (gap, match) -> concat_ws('', gap, match)), '')",
    )


def features(dictionary: Iterable[str] = DICTIONARY) -> dict[str, str]:
    """Return SQL feature expressions over a candidate's ``value``, ``before`` and ``after`` context, and ``path``."""

    def match_ratio(pattern: str, expr: str = "value") -> str:
        return f"regexp_count({expr}, {literal(pattern)}) / greatest(length(value), 1)"

    def has_match(pattern: str, expr: str) -> str:
        return f"double({expr} RLIKE {literal(pattern)})"

    non_dictionary_chars = (
        f"length(regexp_replace(value, {literal(_regex_alternation(dictionary))}, ''))"
    )
    return {
        "length": "double(length(value))",
        "class_changes": match_ratio(r"[a-z][^a-z]|[A-Z][^A-Z]|[0-9][^0-9]"),
        "letter_digit_changes": match_ratio(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_changes": match_ratio("[a-z](?=[A-Z])"),
        "consonant_pairs": match_ratio("(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z])"),
        "repeated_pairs": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "separators": match_ratio("[-_./]"),
        "dictionary_coverage": f"1 - {non_dictionary_chars} / greatest(length(value), 1)",
        "known_format": has_match(f"^(?:{'|'.join(KNOWN_FORMATS)})", "value"),
        "code_or_template": has_match(r"^(?:[<{\[]|[$%][{(A-Z])|^[\w.]+[(\[]", "value"),
        "sample_path": has_match(_regex_alternation(SAMPLE_PATHS), "path"),
        "settings_path": has_match(_regex_alternation(SETTINGS_PATHS), "path"),
        "named_secret": has_match(
            rf"{_regex_alternation(SECRET_NAMES)}\w{{0,20}}\W{{1,8}}(?:is\W+)?$|{_LOGIN}$",
            "before",
        ),
        "named_harmless": has_match(
            rf"(?<![a-z]){_regex_alternation(HARMLESS_NAMES)}(?![a-z])\w{{0,20}}\W{{1,8}}$",
            "before",
        ),
        "near_illustration": has_match(
            rf"(?<![\w.@]){_regex_alternation(PLACEHOLDER_WORDS)}(?![.@]?\w)",
            "before || ' ' || after",
        ),
    }


def _bind_match_parts(text_expr: str, body: str) -> str:
    """Bind ``matches``, their prefixes (``leads``) and the unmatched text around them (``gaps``) in ``body``."""
    with_prefixes = let(
        "leads", f"regexp_extract_all({text_expr}, {CANDIDATE_PATTERN}, 1)", body
    )
    with_matches = let(
        "matches",
        f"regexp_extract_all({text_expr}, {CANDIDATE_PATTERN}, 0)",
        with_prefixes,
    )
    return let("gaps", f"split({text_expr}, {CANDIDATE_PATTERN})", with_matches)


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?i:{'|'.join(map(re.escape, sorted(words, key=len, reverse=True)))})"
