"""Entity resolution: fuzzy matching of records that likely belong to the same person.

Records are never compared pairwise. They are linked when they share a key, so a phone number or
mailbox that appears on millions of records costs only one edge per record.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    overlay,
    posexplode,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.functions.contacts import (
    extract_digits,
    normalize_email,
    name_words,
    normalize_personal_phone,
    normalize_address,
)
from tillbook.operators.components import connected_components, build_edges_by_key
from tillbook.operators.constraints import any_of
from tillbook.operators.joins import lookup_join
from tillbook.sources.schema import SIGN_UP_COLUMNS
from tillbook.sources.scratch import stage

# Placeholder names and mailboxes that staff enter when the customer provides none.
PLACEHOLDER_NAMES = ("anonymous", "customer", "guest", "test", "unknown")
PLACEHOLDER_MAILBOXES = ("no-reply", "nobody", "none", "noreply", "test", "unknown")
# Approximate limit on the total size of a block's deletion variants for matching in a single row.
MAX_BLOCK_CHARACTERS = 2_000_000

_BLOCKING_KEY = ["rule", "block"]


class MatchRule(NamedTuple):
    """A rule requiring an exact match on all ``same`` fields and a fuzzy match on ``similar``."""

    label: str
    same: tuple[str, ...]
    similar: str


# Every rule requires two independent fields. Different people often share a name, and households
# share a phone or mailbox, so no single field identifies a person. A street address counts only
# with its city or postal code, and a mailbox, which is often derived from the name, only with its
# domain or a postal code.
MATCH_RULES = (
    MatchRule("name and email", ("email",), "name"),
    MatchRule("name and email", ("name", "domain"), "mailbox"),
    MatchRule("name and email", ("name", "zip_code", "mailbox"), "domain"),
    MatchRule("name and phone", ("phone",), "name"),
    MatchRule("name and address", ("doorstep", "zip_code"), "name"),
    MatchRule("name and address", ("address", "city"), "name"),
    MatchRule("name and address", ("name", "zip_code"), "address"),
    MatchRule("name and address", ("name", "city"), "address"),
    MatchRule("phone and email", ("phone", "email"), "mailbox"),
)


def match_similar_records(
    customers: DataFrame,
    sign_ups: DataFrame,
    sign_up_key: str = "intake_id",
    shop_address: str | None = None,
) -> DataFrame:
    """Return accounts and sign-ups that match another record under ``MATCH_RULES``, by person.

    A person is a connected component of matching records, identified by their oldest account or,
    if they have none, their first sign-up. ``matched_on`` lists the rules each record matched.
    Placeholder values and the shop's own address are ignored when matching.
    """
    accounts = _to_match_records(customers, "account", "customer_id")
    records = accounts.union(
        _to_match_records(sign_ups, "sign_up", sign_up_key).distinct()
    )
    # Staging keeps the generated node IDs stable. They are far cheaper to group by than the records.
    records_with_ids = _add_match_fields(records, shop_address).withColumn(
        "node", monotonically_increasing_id()
    )
    records = stage(records_with_ids)
    edges = stage(_find_match_edges(records))

    rule_label = get(lit([rule.label for rule in MATCH_RULES]), "rule")
    matched_on = array_join(sort_array(collect_set(rule_label)), "; ").alias(
        "matched_on"
    )
    members = records.join(connected_components(edges), "node")
    canonical_records = members.groupBy("component").agg(
        F.min("record").alias("person")
    )
    return (
        lookup_join(members, canonical_records, "component", spread_by="node")
        .join(edges.groupBy("node").agg(matched_on), "node")
        .select(
            "record.*",
            col("person.record_kind").alias("person_kind"),
            col("person.record_id").alias("person_id"),
            col("size").alias("person_records"),
            "matched_on",
            "given.*",
        )
    )


def _to_match_records(df: DataFrame, record_kind: str, id_column: str) -> DataFrame:
    record = struct(
        lit(record_kind).alias("record_kind"), col(id_column).alias("record_id")
    )
    return df.select(record.alias("record"), *SIGN_UP_COLUMNS)


def _add_match_fields(records: DataFrame, shop_address: str | None) -> DataFrame:
    normalized = records.select(
        "record",
        struct("customer_name", "email", "phone", "address").alias("given"),
        name_words(col("customer_name")).alias("name_words"),
        normalize_email(col("email")).alias("email"),
        normalize_personal_phone(col("phone")).alias("phone"),
        *(
            normalize_address(col(column)).alias(column)
            for column in ("address", "city", "zip_code")
        ),
    )
    name = array_join(sort_array("name_words"), " ")
    mailbox = regexp_extract("email", "^[^@+]*", 0)
    is_personal_email = ~mailbox.isin("", *PLACEHOLDER_MAILBOXES)
    address = nullif("address", normalize_address(lit(shop_address).cast("string")))
    # A typo-tolerant address key: the digits plus the first letter of the street.
    address_key = concat(
        nullif(extract_digits(address), lit("")), regexp_extract(address, r"\p{L}", 0)
    )
    with_match_fields = normalized.withColumns(
        {
            "name": when(~name.isin("", *PLACEHOLDER_NAMES), name),
            "email": when(is_personal_email, col("email")),
            "mailbox": when(is_personal_email, regexp_replace(mailbox, "[._-]", "")),
            "domain": regexp_substr("email", lit("(?<=@).+")),
            "address": address,
            "doorstep": coalesce(address_key, address),
        }
    )
    fuzzy_fields = {rule.similar for rule in MATCH_RULES}
    return with_match_fields.withColumns(
        {
            f"{field}_digits": extract_digits(col(field))
            for field in sorted(fuzzy_fields)
        }
    )


def _find_match_edges(records: DataFrame) -> DataFrame:
    """Return edges from each matching ``node`` to an ``other`` node, with the ``rule`` index."""
    keys = (
        struct(
            _build_blocking_key(r).alias("block"),
            _build_comparison_text(r.similar).alias("text"),
        )
        for r in MATCH_RULES
    )
    candidates = records.select("node", posexplode(array(*keys)).alias("rule", "key"))
    candidates = candidates.select("node", "rule", "key.*").filter(isnotnull("block"))
    # The 8 extra characters account for the per-value overhead in a row, even for an empty string.
    estimated_size = F.sum((length("text") + 8) ** 2)
    is_large = (estimated_size > MAX_BLOCK_CHARACTERS) & (count("*") > 1)
    large_blocks = stage(
        candidates.groupBy(_BLOCKING_KEY)
        .agg(is_large.alias("large"))
        .filter("large")
        .select(_BLOCKING_KEY)
    )

    edges = _match_small_blocks(
        lookup_join(
            candidates, large_blocks, _BLOCKING_KEY, "left_anti", spread_by="node"
        )
    )
    if not large_blocks.isEmpty():
        large_block_rows = stage(
            lookup_join(
                candidates, large_blocks, _BLOCKING_KEY, "left_semi", spread_by="node"
            )
        )
        edges = edges.unionByName(_match_large_blocks(large_block_rows))
    return edges.distinct()


def _match_small_blocks(candidates: DataFrame) -> DataFrame:
    """Link texts that are equal or share a deletion variant, within a single row per block."""
    members = collect_list(struct("text", "node")).alias("members")
    multi_record_blocks = (
        candidates.repartition(*_BLOCKING_KEY)
        .groupBy(_BLOCKING_KEY)
        .agg(members)
        .filter(size("members") > 1)
    )
    node_aggs = F.min("node").alias("first"), collect_list("node").alias("nodes")
    texts = (
        multi_record_blocks.select(*_BLOCKING_KEY, inline("members"))
        .groupBy(*_BLOCKING_KEY, "text")
        .agg(*node_aggs)
    )
    blocks = texts.groupBy(_BLOCKING_KEY).agg(
        collect_list(struct("text", "first", "nodes")).alias("texts")
    )

    def build_star_edges(nodes: Column, hub: Column) -> Column:
        return transform(
            nodes, lambda node: struct(node.alias("node"), hub.alias("other"))
        )

    def build_variant_keys(text_group: Column) -> Column:
        variant_hashes = flatten(
            transform(
                _generate_text_variants(text_group["text"]),
                _hash_short_deletion_variants,
            )
        )
        return transform(
            variant_hashes,
            lambda x: struct(x.alias("key"), text_group["first"].alias("node")),
        )

    def link_adjacent_keys(sorted_keys: Column) -> Column:
        def link_to_previous(current: Column, index: Column) -> Column:
            previous = get(sorted_keys, index - 1)
            is_match = (current["key"] == previous["key"]) & (
                current["node"] != previous["node"]
            )
            return when(
                is_match,
                build_star_edges(
                    array(current["node"], previous["node"]), previous["node"]
                ),
            )

        return flatten(array_compact(transform(sorted_keys, link_to_previous)))

    duplicate_texts = F.filter(
        "texts", lambda text_group: size(text_group["nodes"]) > 1
    )
    exact_edges = transform(
        duplicate_texts,
        lambda text_group: build_star_edges(text_group["nodes"], text_group["first"]),
    )
    # Wrap the sorted keys in a one-element array so they are evaluated once, not on every reference.
    fuzzy_edges = transform(
        array(sort_array(flatten(transform("texts", build_variant_keys)))),
        link_adjacent_keys,
    )
    edges = when(size("texts") > 1, concat(exact_edges, fuzzy_edges)).otherwise(
        exact_edges
    )
    return blocks.select(inline(flatten(edges)), "rule")


def _match_large_blocks(candidates: DataFrame) -> DataFrame:
    """Link texts in blocks of any size, distributing each distinct text's variants across tasks."""
    distinct_texts = candidates.groupBy(*_BLOCKING_KEY, "text").agg(
        F.min("node").alias("node")
    )
    text_variants = distinct_texts.select(
        "node",
        *_BLOCKING_KEY,
        posexplode(_generate_text_variants(col("text"))).alias("form", "text"),
    )
    exact_edges = build_edges_by_key(candidates, [*_BLOCKING_KEY, "text"]).select(
        "node", "other", "rule"
    )
    fuzzy_edges = build_edges_by_key(
        stage(_hash_deletion_variants(text_variants)), [*_BLOCKING_KEY, "spelling"]
    )
    return exact_edges.union(fuzzy_edges.select(exact_edges.columns))


def _build_blocking_key(rule: MatchRule) -> Column:
    """Hash the fields that must match exactly, or return null if any of them is null.

    Digits must match exactly: 12 and 13 Elm Road are different addresses, not a typo.
    """
    exact_fields = [*rule.same, f"{rule.similar}_digits"]
    return when(~any_of(map(isnull, exact_fields)), xxhash64(*exact_fields))


def _build_comparison_text(field: str) -> Column:
    """Return the text used to fuzzy-match a field. Names keep their original word order.

    Other fields have spaces removed, so an extra letter between two words is one edit, not two.
    """
    return (
        array_join("name_words", " ") if field == "name" else replace(field, lit(" "))
    )


def _generate_text_variants(text: Column) -> Column:
    """Return the original, rotated and sorted word orders for a name ``rule``, else just the text.

    A name may have the family name first, or its words in any order. Sorting alone is not enough,
    since a typo in a first letter can change the sort order.
    """
    words = split(text, " ")
    rotated_words = array_append(F.slice(words, 2, size(words)), get(words, 0))
    name_variants = array(
        text,
        *(array_join(ordering, " ") for ordering in (rotated_words, sort_array(words))),
    )
    name_rule_indices = [
        index for index, rule in enumerate(MATCH_RULES) if rule.similar == "name"
    ]
    return when(
        col("rule").isin(name_rule_indices), array_distinct(name_variants)
    ).otherwise(array(text))


def _hash_short_deletion_variants(text: Column) -> Column:
    """Return hashes that match like those of ``_hash_deletion_variants``, in O(length^2) time."""
    positions = sequence(lit(1), length(text) + 1)
    return transform(
        positions, lambda position: xxhash64(overlay(text, lit(""), position, 1))
    )


def _hash_deletion_variants(texts: DataFrame) -> DataFrame:
    """Hash each text and each of its single-character deletions into the ``spelling`` column.

    Two texts share a hash if they differ by one insertion, deletion, substitution or transposition.
    A hash is the XOR of one term per (character, position). Characters before the deletion keep
    their positions and those after it shift left, so two running XORs give all hashes in one pass.
    """
    text_window = Window.partitionBy("node", "rule", "form")
    running_window = text_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, 0
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The appended null contributes no term, so deleting it gives the hash of the original text.
    characters = array_append(split("text", ""), lit(None).cast("string"))
    character_rows = texts.repartition("node").select(
        "node",
        "rule",
        "block",
        "form",
        posexplode(characters).alias("place", "character"),
    )
    unshifted_term, shifted_term = (
        when(isnull("character"), 0).otherwise(
            xxhash64("character", col("place") - shift)
        )
        for shift in (0, 1)
    )
    prefix_hash = (
        bit_xor(unshifted_term).over(running_window).bitwiseXOR(unshifted_term)
    )
    suffix_hash = (
        bit_xor(shifted_term)
        .over(full_window)
        .bitwiseXOR(bit_xor(shifted_term).over(running_window))
    )
    return character_rows.select(
        "node", "rule", "block", prefix_hash.bitwiseXOR(suffix_hash).alias("spelling")
    )
