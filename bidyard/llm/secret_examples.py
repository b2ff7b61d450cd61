"""Synthetic labelled findings to bootstrap the classifier for teams with no reviewed findings of their own.

Real secrets cannot be shipped, so values are randomly generated in the formats of secrets and common false positives.
None of them is a valid credential.
"""

from __future__ import annotations

import json
import random
import string
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from bidyard.llm.secret_candidates import DICTIONARY, HARMLESS_NAMES, PLACEHOLDER_WORDS

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_SECRET_PREFIXES = (
    'password = "',
    "DB_PASSWORD=",
    "passwd: ",
    '"api_key": "',
    "client_secret=",
    "SECRET_KEY = '",
    "access_token=",
    "Authorization: Bearer ",
    "the token is ",
    "postgres://app:",
)
_PRODUCTION_PATHS = (
    "",
    "",
    "web",
    "src/main.py",
    "config/prod.yaml",
    ".env",
    "deploy/run.sh",
)
_SAMPLE_PATHS = (
    "README.md",
    "docs/setup.md",
    "tests/fixtures.py",
    "examples/client.js",
)


def generate_synthetic_findings(
    spark: SparkSession, samples_per_type: int = 60, seed: int = 0
) -> DataFrame:
    """Generate ``samples_per_type`` training examples for each of about forty positive and negative finding types."""
    generator = _FindingGenerator(seed)
    findings = [
        finding for _ in range(samples_per_type) for finding in generator.one_of_each()
    ]
    return spark.range(1).select(
        inline(from_json(lit(json.dumps(findings)), f"array<struct<{FINDING_SCHEMA}>>"))
    )


class _FindingGenerator(random.Random):
    def one_of_each(self) -> Iterator[dict]:
        for value in self._service_keys():
            prefixes = (
                "",
                self.choice(_SECRET_PREFIXES),
                self.choice([*HARMLESS_NAMES, *PLACEHOLDER_WORDS]) + " ",
            )
            yield self._finding(value, self.choice(prefixes), is_secret=True)
        for value in [*self._random_strings(), *self._passwords()]:
            yield self._finding(value, self.choice(_SECRET_PREFIXES), is_secret=True)
        for value in self._random_strings():
            harmless_prefix = self.choice(HARMLESS_NAMES) + self.choice(
                (" ", ": ", "=", '_key = "', "_id=")
            )
            yield self._finding(
                value, self.choice(("", harmless_prefix)), is_secret=False
            )
        for value in self._placeholders():
            yield self._finding(value, self.choice(_SECRET_PREFIXES), is_secret=False)
        for value in self._long_names():
            yield self._finding(
                value,
                self.choice(("", "", self.choice(_SECRET_PREFIXES))),
                is_secret=False,
            )
        # A word such as 'example' indicates a false positive only if the path is also a sample path.
        for is_secret, paths in ((True, _PRODUCTION_PATHS), (False, _SAMPLE_PATHS)):
            prefix = f"{self.choice(PLACEHOLDER_WORDS)} {self.choice(_SECRET_PREFIXES)}"
            yield self._finding(
                self.choice(self._random_strings()), prefix, is_secret
            ) | {"path": self.choice(paths)}

    def _finding(self, value: str, prefix: str, is_secret: bool) -> dict:
        paths = (
            _SAMPLE_PATHS
            if self.random() < (0.1 if is_secret else 0.3)
            else _PRODUCTION_PATHS
        )
        before, after = (
            " ".join(self._word(self.randint(1, 3)) for _ in range(3)) for _ in range(2)
        )
        context = {
            "before": f"{before} {prefix}",
            "after": f" {after}",
            "path": self.choice(paths),
        }
        return {"value": value, **context, "is_secret": is_secret}

    def _service_keys(self) -> list[str]:
        return [
            "AKIA" + self._text(string.ascii_uppercase + "234567", 16),
            self.choice(("AKIA", "ASIA")) + self._text(string.ascii_uppercase, 16),
            "AIza" + self._text(_ALPHANUMERIC + "_-", 35),
            "ghp_" + self._text(_ALPHANUMERIC, 36),
            self.choice(("sk_live_", "sk-", "glpat-"))
            + self._text(_ALPHANUMERIC, 24, 48),
            f"xoxb-{self._text(string.digits, 12)}-{self._text(_ALPHANUMERIC, 24)}",
            "eyJ"
            + ".".join(self._text(_ALPHANUMERIC + "_-", 20, 80) for _ in range(3)),
            f"-----BEGIN PRIVATE KEY-----\n{self._text(_ALPHANUMERIC + '+/', 64, 400)}\n-----END PRIVATE KEY-----",
        ]

    def _random_strings(self) -> list[str]:
        return [
            self._text(_HEX, 12, 31),
            self._text(
                self.choice((_HEX, _HEX, _HEX.upper())), self.choice((32, 40, 64))
            ),
            self._text(_ALPHANUMERIC, 12, 48),
            self._text(_ALPHANUMERIC + "+/", 22, 88) + self.choice(("", "=", "==")),
            str(uuid.UUID(int=self.getrandbits(128))),
        ]

    def _passwords(self) -> list[str]:
        return [
            self._text(_ALPHANUMERIC + "!#*@^", 8, 24),
            self._word(self.randint(2, 5)).capitalize()
            + self._text(string.digits, 1, 4)
            + self.choice(("", "!")),
        ]

    def _placeholders(self) -> list[str]:
        name = "_".join(self.sample(DICTIONARY, self.randint(2, 4)))
        return [
            self.choice(
                (name, name.upper(), name.replace("_", "-"), name.replace("_", ""))
            ),
            self.choice(("${%s}", "$%s", "<%s>", "{{%s}}", "[%s]")) % name.upper(),
            self.choice(
                ("os.environ[", f"get_{name}()", f"self.{name}", f"config.{name}")
            ),
            self.choice(("", "", "AKIA", "ghp_", "sk-"))
            + self.choice("xX*0") * self.choice((8, 16, 36)),
            self.choice([word for word in DICTIONARY if len(word) > 5])
            + self.choice(("", "", ".")),
        ]

    def _long_names(self) -> list[str]:
        word = self._word(self.randint(8, 14))
        parts = self.sample(DICTIONARY, self.randint(4, 6))
        return [
            self.choice((word, word.capitalize())),
            word.upper(),
            "".join(map(str.capitalize, parts)) + self.choice(("", "V2", "64")),
            self.choice("-_/").join(
                [
                    *(self._word(self.randint(1, 3)) for _ in parts),
                    str(self.randint(1, 2030)),
                ]
            ),
            self._text(string.digits, 20, 30),
        ]

    def _text(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(min_length, max_length or min_length))
        )

    def _word(self, n_syllables: int) -> str:
        return "".join(
            self._text("bcdfghklmnprstw", 0, 3) + self._text("aeiou", 1)
            for _ in range(n_syllables)
        )
