"""Small test corpora and helpers. All texts, including the deliberate edge cases, are synthetic."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import xxhash
from pyspark.sql import DataFrame, SparkSession

import tillbook.llm
from tests.support import physical_plan
from tillbook.sources.scratch import create_local_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th he in er an re on at ing ly wh sh ed ou".split(),
    "de": "sch ein ung keit ch ü ß ge ver tz pf ie ä".split(),
    "fr": "eau oi é è ç ment aux eux que elle ier ê ai".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Two words",
    "12345 !!! ...",
    "ÀÉÎ İstanbul ǅ ΣΑΣ ẞ K",
    "😀 🙂 𝒜𝒷 日本語のテキスト",
    "no break em line\x85next\x1cfile",
    "nul\x00inside\r\ncarriage\rreturn\n\n\n",
    "it's they're I'LL   spaced   ",
]
# Column names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = """
    id tag row words fingerprint component component_id count score predicted found both spans starts
    stops removed rate n of label draw group distance kept n_words n_tokens lang_pred x0 node _salt
""".split()


def random_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(
    rng: random.Random, text: str, num_replacements: int = 1
) -> str:
    """Return the text with randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[str | None | tuple]) -> DataFrame:
    """Create a DataFrame from texts (ids start at 0) or (doc_id, text[, lang[, source]]) tuples."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return create_local_df(spark, full_rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def reference_simhash(features: Sequence[str]) -> int:
    hashes = [xxhash.xxh64_intdigest(feature.encode(), 42) for feature in features]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def clustered_fingerprints(seed: int, radius: int) -> list[int]:
    """Generate chains with Hamming steps near the radius, one dense cluster and boundary values."""
    rng = random.Random(seed)
    fingerprints = {0, 1, 2**63, 2**64 - 1}
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(5):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), radius + rng.randint(0, 1))
            )
            fingerprints.add(fingerprint)
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 20)
    for _ in range(250):
        fingerprints.add(
            centre
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 7)))
        )
    return sorted(map(signed, fingerprints))


def reference_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(list(components), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def sql(name: str) -> str:
    return (Path(tillbook.llm.__file__).parent / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def uses_python_udf(df: DataFrame) -> bool:
    return any(node in physical_plan(df) for node in ("Python", "InPandas", "InArrow"))
