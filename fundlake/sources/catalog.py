"""Parse landed market-wide catalog chunks (``var r = [[...], ...];``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.text import strict_json

# A chunk is the assignment `var r = <JSON array>;`, optionally wrapped in white space.
CHUNK_PATTERN = r"(?sU)^\s*var r = (.*);\s*$"

# Positions of the meaningful fields inside each catalog record.
CODE_POS, NAME_POS, LABEL_POS = 0, 2, 3


def parse(chunks: DataFrame) -> DataFrame:
    """One row per record of each well-formed chunk: chunk_id, fetched_at, pos, fund, name, label.

    Records that are not arrays, and missing positions, give nulls; text is
    kept exactly as landed.
    """
    body = F.when(F.col("payload").rlike(CHUNK_PATTERN), F.regexp_extract("payload", CHUNK_PATTERN, 1))
    # a record that is no array fails the plain decoding; the slower one then gives null for it alone
    mixed = F.transform(strict_json(body, "array<variant>"), lambda record: F.try_variant_get(record, "$", "array<string>"))
    records = F.coalesce(strict_json(body, "array<array<string>>"), mixed)
    fields = chunks.select("chunk_id", "fetched_at", F.posexplode(records).alias("pos", "rec"))
    return fields.select(
        "chunk_id",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        F.get(F.col("rec"), CODE_POS).alias("fund"),
        F.get(F.col("rec"), NAME_POS).alias("name"),
        F.get(F.col("rec"), LABEL_POS).alias("label"),
    )
