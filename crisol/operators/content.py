"""Product web content: content blocks, videos and shop documents."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisol.fields import (
    CODE,
    PRODUCT_NAME,
    RECORD_ID,
    VIDEO_IDS,
    VIDEO_LINKS,
    numbered,
)
from crisol.functions import sql
from crisol.functions.derived import extract_video_id
from crisol.functions.values import is_blank, unless_blank
from crisol.operators.extracts import code
from crisol.operators.ordering import first_per_group

# Number of slots per family. Slot N of family F maps to the fields destituloF00N and desF00N.
CONTENT_FAMILIES = {"descubremas": 3, "tip": 4, "paso": 4, "perfumista": 2}

IMAGES = numbered("desimagen", 4)
BENEFITS = ("desbeneficioprincipal", *numbered("desbeneficiosecundario", 5))


def content_blocks(records: DataFrame) -> DataFrame:
    """Return one row per non-empty content slot, with a consecutive ``block_no`` per family."""

    def build_family_struct(family: str, n_slots: int) -> str:
        field_pairs = zip(
            numbered(f"destitulo{family}", n_slots), numbered(f"des{family}", n_slots)
        )
        slots = sql.array(
            f"struct({slot} AS slot, {sql.text(title)} AS title, {sql.text(body)} AS body)"
            for slot, (title, body) in enumerate(field_pairs, start=1)
        )
        non_empty_slots = f"filter({slots}, it -> it.title <> '' OR it.body <> '')"
        return f"struct({sql.literal(family)} AS family, {non_empty_slots} AS blocks)"

    families = sql.array(
        build_family_struct(*family) for family in CONTENT_FAMILIES.items()
    )
    return (
        records.selectExpr(RECORD_ID, f"inline({families})")
        .selectExpr(RECORD_ID, "family", "posexplode(blocks) AS (pos, block)")
        .selectExpr(
            RECORD_ID,
            "family",
            "block.slot",
            "pos + 1 AS block_no",
            "block.title",
            "block.body",
        )
    )


def video_usage(web_lines: DataFrame) -> DataFrame:
    """Count uses, distinct links and products per video id, or per link if no id can be parsed."""
    return (
        web_lines.select(code(), F.explode(F.array(*VIDEO_LINKS)).alias("link"))
        .filter("link <> ''")
        .withColumn("matched", extract_video_id(F.col("link")))
        .groupBy(
            F.coalesce("matched", "link").alias("video_id"),
            F.col("matched").isNotNull().alias("recognised"),
        )
        .agg(
            F.count("*").alias("n_uses"),
            F.count_distinct("link").alias("n_links"),
            F.count_distinct(CODE).alias("n_codes"),
        )
    )


def shop_documents(records: DataFrame) -> DataFrame:
    """Build one nested document per code from the lowest-id record that has a product name."""

    def build_non_blank_array(fields: Iterable[str]) -> Column:
        return F.filter(F.array(*fields), lambda value: ~is_blank(value))

    documents = records.filter(~is_blank(CODE) & ~is_blank(PRODUCT_NAME)).select(
        CODE,
        RECORD_ID,
        F.col(PRODUCT_NAME).alias("product_name"),
        unless_blank("desmarca").alias("brand"),
        build_non_blank_array(IMAGES).alias("images"),
        build_non_blank_array(VIDEO_IDS).alias("videos"),
        build_non_blank_array(BENEFITS).alias("benefits"),
    )
    return first_per_group(documents, [CODE], [RECORD_ID])
