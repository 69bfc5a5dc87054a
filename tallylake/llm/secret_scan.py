"""Detect credentials in text using regex patterns and a compression-based novelty score.

A randomly generated secret compresses poorly because it resembles neither the surrounding text nor the words used in
identifiers. Each long string in a sensitive context is therefore appended to its surrounding text and compressed with
Zstandard, using a dictionary built from the corpus's identifiers. If the compressed size grows by nearly the length
of the string, it is reported as ``novel``.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, desc, explode, lit, regexp_extract_all

from tallylake.llm.arrays import text_udf

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, novelty: double>>"
NOVEL_KIND = "novel"

# Kinds reported regardless of novelty, each mapped to (regex, minimum length of its "value" group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 18),
    "hex": (r"(?P<value>[0-9a-f]{16,})", 16),
}

# Common words in source code and configuration, included in the dictionary even if the corpus is prose.
CODE_WORDS = """
    access account address admin api application auth authentication authorization backend base bucket cache
    certificate change client config configuration connection context credential credentials current data database
    default description development directory enabled encrypted encryption endpoint environment example expiration
    factory field file format from generate global handler header here host identifier index instance internal key
    length local location manager master message method name number options parameter password path placeholder
    private production project properties provider public refresh region replace request resource response secret
    security server service session settings signature storage store string system test timeout token type user
    username validation value variable version with your
""".split()

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_~-][A-Za-z0-9+/_.~-]{14,}[A-Za-z0-9+/_~-]={0,2}")
_SENSITIVE_CONTEXT = re.compile(
    r"(?ai)pass|pwd|secret|token|key|auth|bearer|credential|signature|://[^\s/:]+:$"
)
# Token prefixes used by well-known services.
_SECRET_PREFIX = re.compile(
    r"gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k[-_]|AIza|ASIA|eyJ|npm_|hf_"
)
_KEYWORD_LOOKBACK_CHARS = 48
_CONTEXT_CHARS = 512
_COMPILED_PATTERNS = [
    (kind, re.compile(pattern), min_length)
    for kind, (pattern, min_length) in PATTERNS.items()
]
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "novelty": pa.float64(),
    }
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    novelty: float


def build_identifier_dictionary(docs: DataFrame, max_words: int = 2048) -> bytes:
    """Build a Zstandard dictionary from the subwords with the highest document frequency in the ``text`` column.

    Only short runs of letters that are not adjacent to digits are counted, so a secret is excluded even if it appears
    in a third of all documents.
    """
    subword_pattern = r"(?<![A-Za-z0-9])[A-Za-z][a-z]{3,11}+(?![a-z0-9])"
    subwords = docs.select(
        explode(
            array_distinct(regexp_extract_all("text", lit(subword_pattern), 0))
        ).alias("part")
    )
    top_subwords = (
        subwords.groupBy("part")
        .count()
        .orderBy(desc("count"), "part")
        .limit(max_words)
        .collect()
    )
    # Put frequent words last, since matches near the end of the dictionary take the fewest bits to encode.
    entries = [*(row.part.lower() for row in reversed(top_subwords)), *CODE_WORDS]
    return "".join(
        f"_{word.upper()}_{word.title()}-{word}-_{word}_" for word in entries
    ).encode()


def find_secrets(
    docs: DataFrame, dictionary: bytes, min_novelty: float = 0.75
) -> DataFrame:
    """Add or replace the ``spans`` column with the kind, start, end and novelty of every finding in the full ``text``.

    Offsets are in code points, with an exclusive end. Spans are sorted by start, then by kind in ``PATTERNS`` order
    with ``novel`` last. Novelty is the number of compressed bytes a value adds per character. Null or empty text has
    no spans. All rows and other columns are preserved, and no shuffle is needed.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(text, dictionary, min_novelty) for text in texts.to_pylist()],
            pa.list_(_SPAN_TYPE),
        )

    return docs.withColumn(
        "spans", text_udf(docs.sparkSession, scan_batch, SPANS_SCHEMA)("text")
    )


def scan_text(text: str, dictionary: bytes, min_novelty: float) -> list[Span]:
    spans = [
        Span(kind, *match.span(), novelty(text, *match.span("value"), dictionary))
        for kind, pattern, min_length in _COMPILED_PATTERNS
        for match in pattern.finditer(text)
        if len(match["value"]) >= min_length
    ]
    spans.sort(key=lambda span: span.start)
    starts = [span.start for span in spans]
    running_max_end = [0, *accumulate((span.end for span in spans), max)]
    for start, end in _find_candidate_spans(text):
        if running_max_end[bisect_right(starts, start)] < end:
            if (score := novelty(text, start, end, dictionary)) >= min_novelty:
                spans.append(Span(NOVEL_KIND, start, end, score))
    return sorted(spans, key=lambda span: span.start)


def novelty(text: str, start: int, end: int, dictionary: bytes) -> float:
    """Return the compressed bytes per character that ``text[start:end]`` adds when appended to its context.

    Other occurrences of the value are removed from the context first. Otherwise a secret that appears twice would
    compress well and get a low score.
    """
    value = text[start:end]
    surrounding_text = (
        text[end : end + _CONTEXT_CHARS]
        + "\n"
        + text[max(start - _CONTEXT_CHARS, 0) : start]
    )
    context = surrounding_text.replace(value, "").encode()
    compress = _create_compressor(dictionary).compress
    return (len(compress(context + value.encode())) - len(compress(context))) / len(
        value
    )


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in _CANDIDATE.finditer(text):
        line_prefix = text[
            max(match.start() - _KEYWORD_LOOKBACK_CHARS, 0) : match.start()
        ].rpartition("\n")[2]
        if _SENSITIVE_CONTEXT.search(line_prefix) or _SECRET_PREFIX.match(match[0]):
            yield match.span()


@lru_cache(maxsize=1)
def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        16, dict_size=len(dictionary), source_size=2048
    )
    compression_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    compression_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=compression_dict, compression_params=params
    )
