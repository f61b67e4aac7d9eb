"""Detect credentials and classify them by how widely they are shared.

A key shared by many unrelated owners is a documentation example. A key with a single owner, in any number of
repositories, is probably live. Candidates are therefore hashed during the scan, and the distinct repositories and
owners of each hash are counted across the corpus. Plaintext secrets are never shuffled or staged.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmatch.llm.rows import attach, row_key, sliced_arrow_udf, elementwise_udf
from starmatch.plans.joins import join_totals
from starmatch.plans.staging import self_contained, stage


class SecretDetector(NamedTuple):
    """A regex whose only capture group is the secret, which must have at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


# Always reported: values assigned to a credential-like name, cloud access key ids, and long hexadecimal strings.
BASE_DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    SecretDetector("access", r"(AKIA[A-Z0-9]+)", 16),
    SecretDetector("hex", r"([0-9a-f]{32,})", 32),
)
# A private key block may have JSON-escaped line breaks, and may start with header lines.
_WHITESPACE_PATTERN = r"(?:\s|\\[rn])"
_PRIVATE_KEY_HEADER_PATTERN = (
    rf"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----{_WHITESPACE_PATTERN}*"
)
# Reported only if classified as live: known token formats, private key blocks, passwords in URLs, and random strings.
EXTRA_DETECTORS = (
    SecretDetector(
        "service_token",
        r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|npm_|AIza)[\w-]+)",
        24,
    ),
    SecretDetector("web_token", r"(?:^|[^\w-])(eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+)", 32),
    SecretDetector(
        "private_key",
        rf"{_PRIVATE_KEY_HEADER_PATTERN}(\w(?:-?[^-])*[^\\-][\w+/=]){_WHITESPACE_PATTERN}*-----END ",
        32,
    ),
    # In a truncated block, only full base64 lines can be distinguished from the text that follows.
    SecretDetector(
        "private_key",
        rf"{_PRIVATE_KEY_HEADER_PATTERN}([\w+/=]{{40,}}(?:{_WHITESPACE_PATTERN}+[\w+/=]{{40,}})*)",
        40,
    ),
    SecretDetector("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", 8),
    SecretDetector("random", r"(?:\\[rn])?([A-Za-z0-9+_]{32,})", 32),
)
DETECTORS = BASE_DETECTORS + EXTRA_DETECTORS

EXAMPLE, LIVE, WEAK = "example", "live", "weak"
REDACTION_MASKS = {LIVE: "[SECRET]", WEAK: "[SECRET]", EXAMPLE: "[EXAMPLE]"}
# Substrings commonly found in placeholder values.
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxx|12345678",
    re.IGNORECASE,
)
_MIN_ENTROPY_BITS_PER_CHAR = 2.5
_CANDIDATES_TYPE = "ARRAY<STRUCT<start: BIGINT, detector: INT, end: BIGINT, match_start: BIGINT, digest: STRING, looks_live: BOOLEAN>>"


@dataclass(frozen=True)
class OwnershipParams:
    """The repository and owner column names, and the thresholds for classifying a value as an example."""

    repository: str = "doc_id"
    owner: str = "source"
    min_example_repositories: int = 20
    min_example_owners: int = 5


def scan_secrets(
    docs: DataFrame, ownership: OwnershipParams = OwnershipParams()
) -> DataFrame:
    """Add ``secrets``, an array of findings sorted by start offset and then by position in ``DETECTORS``.

    Each finding has its ``kind``, the ``start`` and exclusive ``end`` of the value in code points, its SHA-256
    ``digest``, the corpus-wide ``n_repositories`` and ``n_owners``, and a ``verdict``: "example" if both counts reach
    their thresholds, otherwise "live" if the value looks random, otherwise "weak". ``match_start`` is the offset of the
    full regex match, which for an assignment begins at the name.

    Null and empty texts get an empty array. Null owners count as one owner, and an owner's null repositories as one
    repository. Duplicate rows are preserved but do not affect the counts. An existing ``secrets`` column is replaced.
    Texts are never truncated, and empty input returns no rows.
    """
    scanned_df = attach(
        docs, row_key(), _collect_findings(docs, ownership), 4 * F.size("secrets")
    )
    return scanned_df.withColumn("secrets", F.coalesce("secrets", F.array()))


def redact_secrets(
    scanned_df: DataFrame, masks: Mapping[str, str] = REDACTION_MASKS
) -> DataFrame:
    """Replace each of the ``secrets`` in ``text`` with the mask for its verdict, skipping verdicts without a mask.

    Overlapping secrets are merged and use the first one's mask. Texts without secrets, including nulls, are unchanged.
    """

    def redact(doc: dict | None) -> str | None:
        if doc is None:
            return None
        parts, offset = [], 0
        for secret in doc["secrets"]:
            if secret["start"] >= offset:
                parts += doc["text"][offset : secret["start"]], masks[secret["verdict"]]
            offset = max(offset, secret["end"])
        return "".join([*parts, doc["text"][offset:]])

    secrets_to_mask = F.filter(
        "secrets", lambda secret: secret.verdict.isin(list(masks))
    )
    udf_input = F.when(
        F.size(secrets_to_mask) > 0, F.struct("text", secrets_to_mask.alias("secrets"))
    )
    return scanned_df.withColumn(
        "text", F.coalesce(elementwise_udf(redact, "STRING")(udf_input), "text")
    )


@self_contained
def _collect_findings(docs: DataFrame, ownership: OwnershipParams) -> DataFrame:
    candidates = stage(
        docs.select(
            row_key().alias("key"),
            F.xxhash64(ownership.owner).alias("owner"),
            F.xxhash64(ownership.repository).alias("repository"),
            F.inline(
                sliced_arrow_udf(lambda: _search, _CANDIDATES_TYPE)(F.col("text"))
            ),
        )
    )
    # Aggregate in stages to avoid skew: each stage distributes a hot digest across many tasks.
    digest_counts = (
        candidates.groupBy("digest", "owner")
        .agg(F.count_distinct("repository").alias("n"))
        .groupBy("digest")
        .agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners"))
    )
    classified = join_totals(candidates, digest_counts, "digest").withColumn(
        "verdict", _classify_secret(ownership)
    )
    reported = classified.filter(
        (F.col("detector") < len(BASE_DETECTORS)) | (F.col("verdict") == LIVE)
    )
    kind = F.get(F.lit([detector.kind for detector in DETECTORS]), "detector").alias(
        "kind"
    )
    fields = (
        "start",
        "end",
        "match_start",
        "digest",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    secret = F.struct(kind, *fields).alias("secret")
    sorted_findings = F.sort_array(F.collect_set(F.struct("start", "detector", secret)))
    return reported.groupBy("key").agg(sorted_findings["secret"].alias("secrets"))


def _classify_secret(ownership: OwnershipParams) -> Column:
    has_many_repositories = (
        F.col("n_repositories") >= ownership.min_example_repositories
    )
    has_many_owners = F.col("n_owners") >= ownership.min_example_owners
    return (
        F.when(has_many_repositories & has_many_owners, EXAMPLE)
        .when(F.col("looks_live"), LIVE)
        .otherwise(WEAK)
    )


def _search(texts: pa.Array) -> list[list[tuple]]:
    """Return each text's candidates. One combined regex pre-filters the batch, so only the few matches are rescanned."""
    has_match = pc.match_substring_regex(
        texts, "|".join(detector.pattern for detector in DETECTORS)
    )
    return [
        list(_find_candidates(texts[row].as_py())) if hit else []
        for row, hit in enumerate(has_match.to_pylist())
    ]


def _find_candidates(text: str) -> Iterator[tuple]:
    covered = bytearray(len(text))
    for detector_idx, detector in enumerate(DETECTORS):
        for match in re.finditer(detector.pattern, text, re.ASCII):
            value, (start, end) = match[1], match.span(1)
            if len(value) >= detector.min_length and (
                detector in BASE_DETECTORS or not all(covered[start:end])
            ):
                covered[start:end] = b"\x01" * len(value)
                digest = hashlib.sha256(value.encode()).hexdigest()
                yield start, detector_idx, end, match.start(), digest, _is_likely_live(
                    value, detector
                )


def _is_likely_live(value: str, detector: SecretDetector) -> bool:
    if detector.kind == "random" and not all(
        re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    ):
        return False
    entropy = -sum(
        n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
    )
    return entropy >= _MIN_ENTROPY_BITS_PER_CHAR and not _PLACEHOLDER_PATTERN.search(
        value
    )
