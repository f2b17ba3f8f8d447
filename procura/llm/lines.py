"""Remove boilerplate lines by how many pages of their site carry them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.frames import connected_components, pieces, store
from procura.llm.words import SPACED, hash_words, mix, ngram_hashes

# Pages that agree in one of BANDS sketches, each of DEPTH minima over the runs
# of RUN words, are near copies: nearly certain if they share four fifths of
# the runs, and rare if they share a tenth, as pages with the same menu do.
BANDS, DEPTH, RUN = 8, 3, 5
_FACTORS = np.random.default_rng(0x11E5).integers(0, 2**63, (BANDS, DEPTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sketches(words: np.ndarray) -> list[int]:
    """One value per band; none for a text without words."""
    if not len(words):
        return []
    runs = ngram_hashes(words, min(RUN, len(words)))
    bands = []
    for factors in _FACTORS:
        band = factors[:1]
        for factor in factors:
            band = mix(band + (runs * factor).min())
        bands.append(int(band.view(np.int64)[0]))
    return bands


def _near_copies(pages: DataFrame) -> DataFrame:
    """Rows (node, root) for the pages (site, page, text) that have near copies on their site; equal roots are near copies."""

    def work(batches):
        for piece in pieces(batches, "text"):
            words = hash_words(piece.column("text"), SPACED)
            bands = pa.array([_sketches(words.row(i)) for i in range(len(piece))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([piece.column("site"), piece.column("page"), bands], ["site", "page", "bands"])

    bands = store(
        pages.mapInArrow(work, "site long, page long, bands array<long>").select("site", "page", F.explode("bands").alias("band"))
        .select(F.xxhash64("site", "band").alias("band"), "page").distinct(), "page-sketches",
    )
    shared = bands.groupBy("band").agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1")
    return connected_components(bands.join(shared, "band").where("page != first").select(F.col("page").alias("a"), F.col("first").alias("b")))


def drop_site_boilerplate(
    docs: DataFrame, site_column: str = "source", text_column: str = "text", ratio: float = 0.02, min_pages: int = 5
) -> DataFrame:
    """Drop every line that stands on more than ``ratio`` of its site's pages.

    Lines are compared trimmed; blank lines stay. Copies and near copies of
    a page count as one page, so a page mirrored or edited many times does
    not turn its own text into boilerplate, and a line on fewer than
    ``min_pages`` pages always stays. The default ratio takes a line that
    one page in fifty repeats as part of the site, or of one of its
    sections, and not of what a page itself has to say.
    Returns the input columns with the remaining text, plus
    ``dropped_lines``, the lines taken out, in order. Pages without a site
    form a site of their own. Null texts stay null; a text made of
    boilerplate alone becomes empty. Repeated rows and all other columns
    are kept as they are; a column ``dropped_lines`` is replaced.
    """
    docs = docs.drop("dropped_lines")
    lines = F.split(F.col(text_column), "\n")
    texts = docs.where(F.col(text_column).isNotNull()).select(
        F.coalesce(F.xxhash64(F.col(site_column)), F.lit(0)).alias("site"), F.xxhash64(F.col(site_column), F.col(text_column)).alias("page"),
        F.col(text_column).alias("text"),
    )
    copies = store(_near_copies(texts), "near-copies")
    pages = texts.select(
        "site", "page", F.array_distinct(F.transform(F.split("text", "\n"), lambda x: F.xxhash64(F.trim(x)))).alias("lines")
    ).join(copies, F.col("page") == F.col("node"), "left").select("site", F.coalesce("root", "page").alias("page"), "lines")
    totals = pages.groupBy("site").agg(F.count_distinct("page").alias("pages"))
    carrying = (
        pages.select("site", "page", F.explode("lines").alias("line"))
        .where(F.col("line") != F.xxhash64(F.lit("")))
        .distinct().groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    )
    # On average a page has few distinct lines, so few lines of a site can
    # pass the ratio: at most the lines per page divided by the ratio.
    common = store(
        carrying.join(totals, "site").where(F.col("n") > ratio * F.col("pages"))
        .groupBy("site").agg(F.collect_set("line").alias("common")), "site-lines",
    )
    site, found = "__site", "__common"
    dropped = lambda x: F.coalesce(F.array_contains(F.col(found), F.xxhash64(F.trim(x))), F.lit(False))
    return (
        docs.withColumn(site, F.coalesce(F.xxhash64(F.col(site_column)), F.lit(0)))
        .join(common.select(F.col("site").alias(site), F.col("common").alias(found)), site, "left")
        .withColumn("dropped_lines", F.when(F.col(found).isNull(), F.array().cast("array<string>")).otherwise(
            F.coalesce(F.filter(lines, dropped), F.array().cast("array<string>"))))
        .withColumn(text_column, F.when(F.size("dropped_lines") == 0, F.col(text_column)).otherwise(
            F.array_join(F.filter(lines, lambda x: ~dropped(x)), "\n")))
        .select(*docs.columns, "dropped_lines")
    )
