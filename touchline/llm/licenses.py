"""Licence detection using an Aho-Corasick automaton to find all notice phrases and SPDX tags in a single pass.

Phrases are matched on words, ignoring case, punctuation and line breaks. A word is a run of ASCII letters, digits
and non-ASCII characters. The expression following an SPDX tag is read from the original text and evaluated.
"""

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from touchline.llm.expressions import text_or_empty
from touchline.llm.license_expressions import TERMS, UNKNOWN, evaluate, get_terms_index

# Common licence notice phrases, mapped to their licence labels.
_GNU_FAMILIES = {
    "general": "gpl",
    "lesser general": "lgpl",
    "library general": "lgpl",
    "affero general": "agpl",
}
_GNU_VERSION_TEMPLATES = (
    "version {}",
    "v{}",
    "as published by the free software foundation either version {}",
)
_CREATIVE_COMMONS_VARIANTS = {
    "by": "attribution",
    "by sa": "attribution sharealike",
    "by nd": "attribution noderivatives",
    "by nc": "attribution noncommercial",
    "by nc sa": "attribution noncommercial sharealike",
    "by nc nd": "attribution noncommercial noderivatives",
}
NOTICE_PHRASES = {
    "under the mit license": "mit",
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2": "apache-2",
    "apache license 2": "apache-2",
    "apache 2 0 license": "apache-2",
    "bsd license": "bsd",
    "bsd 2 clause license": "bsd-2-clause",
    "bsd 3 clause license": "bsd-3-clause",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl-1",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu free documentation license": "gfdl",
    "open database license": "odbl",
    "cc0 1 0": "cc0",
    "creative commons zero": "cc0",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
    **{f"gnu {name} public license": label for name, label in _GNU_FAMILIES.items()},
    **{
        f"gnu {name} public license {template.format(version.replace('.', ' '))}": f"{label}-{version}"
        for name, label in _GNU_FAMILIES.items()
        for template in _GNU_VERSION_TEMPLATES
        for version in ("2", "2.1", "3")
    },
    **{
        phrase: "cc-" + abbreviation.replace(" ", "-")
        for abbreviation, full_name in _CREATIVE_COMMONS_VARIANTS.items()
        for phrase in (f"cc {abbreviation}", f"creative commons {full_name}")
    },
}
_SPDX_TAG = "spdx license identifier"
_SPDX_VALUE_PATTERN = re.compile(rb"""[ \t:="']*+([^\r\n]*+)""")
# Confidence that the text is under a licence, for each type of match.
_TAG_EVIDENCE = 1.0
_NOTICE_EVIDENCE = 0.8
_BROKEN_TAG_EVIDENCE = 0.3

_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_FINDINGS_SCHEMA = """
    n_words bigint,
    notices array<struct<phrase: string, label: string, word: bigint>>,
    tags array<struct<line: string, word: bigint, terms: string>>,
    licenses array<string>,
    terms string,
    score double
"""


class LicenseScanner:
    """Scans UTF-8 encoded text for the given notice phrases and for SPDX tags."""

    def __init__(self, phrases: Mapping[str, str]):
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {**phrases, _SPDX_TAG: None}.items():
            words = phrase.encode().translate(_NORMALISATION_TABLE).split()
            self._automaton.add_word(_join_and_pad(words), (phrase, label, len(words)))
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> dict:
        """Return the findings for one text, keyed by the column names documented in ``with_licenses``."""
        normalised = text.translate(_NORMALISATION_TABLE)
        words = normalised.split()
        hits = sorted(
            self._hits(_join_and_pad(words)), key=lambda hit: (hit[0], -hit[1])
        )
        lines = _extract_tag_lines(
            text,
            normalised,
            [(start, end) for start, end, _, label in hits if label is None],
        )

        notices = []
        tags = []
        licenses = set()
        terms = []
        score = 0.0
        covered_end = 0
        for start, end, phrase, label in hits:
            if label is None:
                line, line_end = lines[start]
                grant = evaluate(line)
                tags.append((line, start, TERMS[grant.terms] if grant else None))
                licenses.update(grant.labels if grant else ())
                terms.append(grant.terms if grant else UNKNOWN)
                score = max(score, _TAG_EVIDENCE if grant else _BROKEN_TAG_EVIDENCE)
                end = line_end if grant else end
            else:
                notices.append((phrase, label, start))
                if end > covered_end:
                    licenses.add(label)
                    terms.append(get_terms_index(label))
                    score = max(score, _NOTICE_EVIDENCE)
            covered_end = max(covered_end, end)
        return {
            "n_words": len(words),
            "notices": notices,
            "tags": tags,
            "licenses": sorted(licenses),
            "terms": TERMS[min(terms)] if terms else None,
            "score": score,
        }

    def _hits(self, padded_text: str) -> Iterator[tuple[int, int, str, str | None]]:
        """Yield ``(start, end, phrase, label)`` for each match, using word offsets with an exclusive end."""
        prev_offset, word_count = 0, 0
        for end_offset, (phrase, label, phrase_length) in self._automaton.iter(
            padded_text
        ):
            word_count += padded_text.count(" ", prev_offset, end_offset)
            prev_offset = end_offset
            yield word_count - phrase_length, word_count, phrase, label


def _join_and_pad(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "


def _extract_tag_lines(
    text: bytes, normalised: bytes, spans: list[tuple[int, int]]
) -> dict[int, tuple[str, int]]:
    """Map each tag's word offset to the rest of its line (up to the next tag) and the following word's offset."""
    if not spans:
        return {}
    word_mask = np.frombuffer(normalised, np.uint8) != _SPACE
    starts, ends = (
        np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .T.copy()
    )
    lines = {}
    for (start, end), limit in zip(
        spans, [*(starts[start] for start, _ in spans[1:]), len(text)], strict=True
    ):
        match = _SPDX_VALUE_PATTERN.match(text, ends[end - 1], limit)
        lines[start] = match[1].decode().strip(), int(
            np.searchsorted(starts, match.end())
        )
    return lines


def with_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = NOTICE_PHRASES, text_col: str = "text"
) -> DataFrame:
    """Add or replace the licence columns below, without a shuffle. Null text is treated as empty.

    - ``n_words``: the word count.
    - ``notices``: every phrase match, with its label and zero-based word offset.
    - ``tags``: every SPDX tag, with the rest of its line and its terms (null if the expression is malformed).
    - ``licenses``: sorted tag and notice labels, excluding notices inside a longer match or on a valid tag's line.
    - ``terms``: the most restrictive terms among those findings, or null if there are none.
    - ``score``: confidence from 0 to 1 that the text declares a licence.
    """
    schema = StructType.fromDDL(_FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def scan_licenses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(phrases)
        for texts in batches:
            yield pa.array([scanner.scan(text.as_py()) for text in texts], arrow_type)

    findings = scan_licenses(text_or_empty(text_col).cast("binary"))
    return docs.withColumns({name: findings[name] for name in schema.names})
