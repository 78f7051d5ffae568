"""Pseudonymize PII with realistic surrogates that preserve referential integrity.

Covers email and IP addresses; phone, card, IBAN and social security numbers; and names in Latin, Cyrillic,
Greek and Chinese script that include a title or a common given name, or that appear in an email address.
"""

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topupflow.llm import arrays, mentions, names
from topupflow.llm.rows import document_key
from topupflow.llm.surrogates import SurrogateGenerator, format_like_original
from topupflow.llm.tasks import apply_arrow_function
from topupflow.operators.columns import unique_column_name
from topupflow.operators.reuse import materialize
from topupflow.operators.skew import salted_join

_CANDIDATES_PER_PASS = 4
_MENTIONS_TYPE = "array<struct<start: int, end: int, kind: string, identity: string>>"
_REPLACEMENTS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def _detect_mentions(texts: pa.Array) -> list[list]:
    prefilter_masks = (
        arrays.contains(texts, pattern)
        for pattern in (mentions.VALUE_PREFILTER, mentions.NAME_PREFILTER)
    )
    mentions_per_text = (
        (mentions.find_structured_pii(text) if has_value else [])
        + (mentions.find_names(text) if has_name else [])
        for text, has_value, has_name in zip(
            arrays.to_string_list(texts), *prefilter_masks
        )
    )
    return [list(map(mentions.without_overlaps, mentions_per_text))]


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per PII mention: document ``key``, ``start``, ``end`` and ``entity`` (kind and identity)."""
    keyed_df = docs.select(document_key().alias("key"), "text")
    detected_df = apply_arrow_function(
        keyed_df, _detect_mentions, ["text"], f"found {_MENTIONS_TYPE}"
    ).select("key", F.inline("found"))
    return detected_df.select(
        "key", "start", "end", F.struct("kind", "identity").alias("entity")
    )


def _split_by_pii(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into those with and without PII. Rescanning a text is cheaper than shuffling it."""
    mentions_col = unique_column_name("found", docs)
    detected_df = apply_arrow_function(
        docs, _detect_mentions, ["text"], f"{mentions_col} {_MENTIONS_TYPE}"
    )
    is_clean = F.size(mentions_col) == 0
    return detected_df.filter(~is_clean).drop(mentions_col), detected_df.filter(
        is_clean
    ).drop(mentions_col)


def _resolve_referents(entities_df: DataFrame) -> DataFrame:
    """Add ``referent``, the canonical entity for each row.

    A given name of unstated gender resolves to the same name with a stated gender, if one exists.
    Every other entity resolves to itself.
    """
    is_given_name = F.col("entity.kind") == "given_name"
    identity = F.col("entity.identity")
    name = F.when(is_given_name, F.substring_index(identity, ":", -1)).otherwise(
        identity
    )
    is_gender_unstated = is_given_name & identity.startswith(f"{names.UNSTATED}:")
    gendered_entity = F.min(F.when(~is_gender_unstated, F.col("entity"))).over(
        Window.partitionBy("entity.kind", name)
    )
    return entities_df.withColumn(
        "referent", F.coalesce(F.when(is_gender_unstated, gendered_entity), "entity")
    )


def _generate_surrogate_candidates(
    pending_df: DataFrame, generator: SurrogateGenerator, attempts: range
) -> DataFrame:
    """Generate a candidate ``surrogate`` of the same kind for each ``entity`` and ``attempt``."""

    def generate_batch(
        identities: pa.Array, kinds: pa.Array, attempt_numbers: pa.Array
    ) -> list[list[str]]:
        return [
            list(
                map(
                    generator.propose,
                    kinds.to_pylist(),
                    identities.to_pylist(),
                    attempt_numbers.to_pylist(),
                )
            )
        ]

    attempts_df = pending_df.withColumn("attempt", F.explode(F.lit(list(attempts))))
    candidates_df = apply_arrow_function(
        attempts_df,
        generate_batch,
        ["entity.identity", "entity.kind", "attempt"],
        "identity string",
    )
    return candidates_df.select(
        "entity", "attempt", F.struct("entity.kind", "identity").alias("surrogate")
    )


def assign_surrogates(entities_df: DataFrame, secret: bytes) -> DataFrame:
    """Assign each distinct ``entity`` a unique ``surrogate`` that matches no real entity in the corpus.

    In each pass, every pending entity selects the first of its next candidates that is neither a real entity
    nor already assigned. On a collision, the smallest entity wins and the others retry in the next pass.
    """
    generator = SurrogateGenerator(secret)
    pending_df = entities_df = entities_df.select("entity")
    reserved_df = entities_df.toDF("surrogate")
    assigned_df = None
    for first_attempt in count(step=_CANDIDATES_PER_PASS):
        newly_assigned_df = materialize(
            _generate_surrogate_candidates(
                pending_df,
                generator,
                range(first_attempt, first_attempt + _CANDIDATES_PER_PASS),
            )
            .join(reserved_df, "surrogate", "left_anti")
            .groupBy("entity")
            .agg(F.min_by("surrogate", "attempt").alias("surrogate"))
            .groupBy("surrogate")
            .agg(F.min("entity").alias("entity"))
        )
        assigned_df = (
            newly_assigned_df
            if assigned_df is None
            else assigned_df.union(newly_assigned_df)
        )
        reserved_df = reserved_df.union(newly_assigned_df.select("surrogate"))
        if newly_assigned_df.count() == pending_df.count():
            return assigned_df.select(
                "entity", F.col("surrogate.identity").alias("surrogate")
            )
        pending_df = materialize(
            pending_df.join(newly_assigned_df, "entity", "left_anti")
        )


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, spans, cursor, offset = [], [], 0, 0
    for edit in edits:
        start = edit["start"]
        end = edit["end"]
        entity = edit["entity"]
        replacement = format_like_original(
            text[start:end], entity["kind"], entity["identity"], edit["surrogate"]
        )
        parts += [text[cursor:start], replacement]
        spans.append(
            (entity["kind"], start + offset, start + offset + len(replacement))
        )
        cursor = end
        offset = offset + len(replacement) - (end - start)
    return "".join(parts) + text[cursor:], spans


def _apply_edits_batch(texts: pa.Array, edits: pa.Array) -> list[tuple]:
    return list(
        zip(*map(_apply_edits, arrays.to_string_list(texts), edits.to_pylist()))
    )


def replace_personal_data(docs: DataFrame, secret: bytes) -> DataFrame:
    """Replace PII in ``text`` and add ``replacements``: each surrogate's kind, start and end in the new text.

    Entities map one-to-one to surrogates across the corpus, regardless of formatting, and no surrogate
    equals a real value in the corpus. The result is deterministic for a given corpus and ``secret``.
    When a format runs out of unused values, the surrogate falls back to a tag such as ``<ipv4-…>``.

    Texts without PII, including null and empty texts, are unchanged and have no replacements.
    Rows with null or duplicate IDs are each rewritten. Empty input produces empty output.

    Mentions are shuffled with frequent entities salted to limit skew. Documents that contain PII are
    shuffled once; all others are not shuffled.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    key_col = unique_column_name("key", docs)
    edits_col = unique_column_name("edits", docs)
    mentions_df = materialize(find_mentions(docs).distinct())
    entities_df = materialize(_resolve_referents(mentions_df.groupBy("entity").count()))
    assigned_df = assign_surrogates(
        entities_df.filter("entity = referent"), secret
    ).withColumnRenamed("entity", "referent")
    replacements_df = salted_join(
        mentions_df,
        entities_df.join(assigned_df, "referent"),
        "entity",
        counts=entities_df,
    )
    sorted_edits = F.sort_array(
        F.collect_list(F.struct("start", "end", "entity", "surrogate"))
    )
    doc_edits_df = materialize(
        replacements_df.groupBy(F.col("key").alias(key_col)).agg(
            sorted_edits.alias(edits_col)
        )
    )
    pii_df, clean_df = _split_by_pii(docs)
    joined_df = pii_df.withColumn(key_col, document_key()).join(
        doc_edits_df.hint("merge"), key_col
    )
    pseudonymized_df = apply_arrow_function(
        joined_df,
        _apply_edits_batch,
        ["text", edits_col],
        f"text string, replacements {_REPLACEMENTS_TYPE}",
    )
    return pseudonymized_df.drop(key_col, edits_col).union(
        clean_df.withColumn("replacements", F.array().cast(_REPLACEMENTS_TYPE))
    )
