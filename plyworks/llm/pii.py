"""Pseudonymisation of PII and secrets with format-preserving surrogates.

Every mention of an entity maps to the same surrogate, regardless of document or formatting.
Surrogates are unique per entity and never collide with an entity detected in the corpus.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions.arrays import let
from plyworks.llm.documents import attach, document_key
from plyworks.llm.pii_detection import ANY_ENTITY, entity_spans, identity
from plyworks.llm.pii_surrogates import surrogate_candidate, apply_original_format
from plyworks.operators.lookup import LookupTable
from plyworks.sources.scratch import materialize, workspace

# Nearly all entities get a surrogate on the first attempt; the rest retry in batches.
_ATTEMPTS_BY_PASS = (
    range(1),
    *[range(first, first + 16) for first in range(1, 512, 16)],
)
_ENTITY_KEYS = ["kind", "identity"]


def assign_surrogates(entities: DataFrame, key: bytes, folder: str) -> DataFrame:
    """Assign a unique `surrogate` to each distinct (`kind`, `identity`), using `gender` if known.

    Retries until every entity has a candidate that is neither a real identity nor already assigned.
    Collisions within a pass are resolved by lowest attempt number, then by smallest identity.
    """
    kind, entity_id, gender, attempt = map(F.col, (*_ENTITY_KEYS, "gender", "attempt"))
    reserved = entities.select("kind", entity_id.alias("surrogate"))
    pending, assigned = entities, []
    for attempts in _ATTEMPTS_BY_PASS:
        candidates = pending.withColumn(
            "attempt", F.explode(F.lit(list(attempts)))
        ).select(
            "kind",
            surrogate_candidate(key, kind, entity_id, gender, attempt).alias(
                "surrogate"
            ),
            F.struct("attempt", "identity").alias("claim"),
        )
        accepted = (
            candidates.unionByName(reserved, allowMissingColumns=True)
            .groupBy("kind", "surrogate")
            .agg(
                F.min("claim").alias("claim"),
                F.every(F.col("claim").isNotNull()).alias("free"),
            )
            .filter("free")
            .groupBy("kind", "claim.identity")
            .agg(F.min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        result = materialize(
            pending.join(accepted, _ENTITY_KEYS, "left"),
            folder,
            granted=F.count("surrogate"),
        )
        assigned.append(
            result.rows.dropna(subset="surrogate").select(*_ENTITY_KEYS, "surrogate")
        )
        if result.measures["granted"] == result.row_count:
            return reduce(DataFrame.union, assigned)
        pending = result.rows.filter(F.col("surrogate").isNull()).drop("surrogate")
        reserved = reserved.union(assigned[-1].select("kind", "surrogate"))
    raise RuntimeError(
        "the corpus uses up some format, so that no distinct surrogates are left"
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Replace each edit's byte range [`start`, `end`) in the text with its `replacement`."""

    def splice(raw: Column) -> Column:
        def build_segment(edit: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(edits, i - 1)["end"], F.lit(0))
            unchanged = F.substring(raw, prev_end + 1, edit["start"] - prev_end)
            return F.concat(unchanged.cast("string"), edit["replacement"])

        tail = F.substring(raw, F.element_at(edits, -1)["end"] + 1, F.length(raw))
        return F.concat_ws("", F.transform(edits, build_segment), tail.cast("string"))

    return let(text.cast("binary"), splice)


def replace_pii(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace names, secrets, e-mail and IP addresses, and phone, card and social security numbers.

    Rewrites `text` and adds `n_entities` and `entities`, which holds each mention's `start` and
    `end` byte offsets in the original text, `kind` and `replacement`. Texts without entities,
    including null and empty ones, are unchanged. The result depends only on `key` and the set of
    entities. The key appears in query plans, so protect event logs as you would the key itself.
    """
    if not key:
        raise ValueError("surrogates need a key")
    text = F.make_valid_utf8("text")
    kind = F.col("kind")
    value = F.col("value")
    pii_docs = docs.filter(text.rlike(ANY_ENTITY)).select(
        document_key(), text.alias("text")
    )
    spans = pii_docs.select("document", F.inline(entity_spans(F.col("text"))))
    with workspace(docs.sparkSession) as folder:
        mentions = materialize(
            spans.withColumn("identity", identity(kind, value)), folder
        ).rows
        distinct = mentions.groupBy(_ENTITY_KEYS).agg(F.min("gender").alias("gender"))
        entities = materialize(distinct, folder).rows
        surrogates = LookupTable(
            assign_surrogates(entities, key, folder), _ENTITY_KEYS, folder
        )
        edit = F.struct(
            "start",
            (F.col("start") + F.octet_length(value)).alias("end"),
            "kind",
            apply_original_format(kind, value, F.col("surrogate")).alias("replacement"),
        )
        by_document = surrogates.attach(mentions).groupBy("document")
        doc_edits = by_document.agg(F.sort_array(F.collect_set(edit)).alias("edits"))
        joined, edits_col = attach(docs, document_key(), doc_edits)
    edits = F.col(edits_col)["edits"]
    return joined.withColumns(
        {
            "text": F.when(edits.isNull(), F.col("text")).otherwise(
                _apply_edits(text, edits)
            ),
            "n_entities": F.coalesce(F.array_size(edits), F.lit(0)).cast("long"),
            "entities": F.coalesce(edits, F.array()),
        }
    ).drop(edits_col)
