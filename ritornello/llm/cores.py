"""Link near-duplicates within a large candidate group (`crowd`) without pairwise comparison.

A group's *template* is the set T of n-grams that occur in most texts of a small sample. Each text's full n-gram set is
compared with the template, giving m missing and e extra n-grams. Any two texts then have an intersection of at least
|T| - m1 - m2 and a union of at most |T| + e1 + e2 n-grams. Their Jaccard similarity therefore meets the threshold t if
their *distances* (m + t * e) / |T| sum to at most 1 - t. The texts linked by this bound form the group's *core*.

The bound holds for any set T. Sampling only affects performance, since texts outside a core are still verified.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when, xxhash64

from ritornello.llm.texts import ngram_sets, make_text_udf
from ritornello.operators.joins import lookup_join, union_all
from ritornello.sources.files import materialize

_TEMPLATE_SAMPLE_SIZE = 24

# Guards against floating-point error for pairs right at the threshold.
ROUNDING_MARGIN = 1 - 1e-9


def with_cores(
    texts_df: DataFrame, ngram_size: int, threshold: float, *, all_linked: bool
) -> DataFrame:
    """Add a `core` column that equals `crowd` for texts in their group's core and is null otherwise.

    Expects materialized rows with a unique `id`, a `text` and a `crowd`.

    With `all_linked`, every pair of texts in a core is linked. Otherwise each text is linked to the one nearest the
    template, which still yields a single connected component and admits texts at up to twice the distance.
    """
    candidates_df = texts_df.where(col("crowd").isNotNull())
    if candidates_df.isEmpty():
        return texts_df.withColumn("core", col("crowd"))

    def compute_template_distances(texts: pa.Array, templates: pa.Array) -> pa.Array:
        template_sets = (
            np.frombuffer(template or b"", "<u8") for template in templates.to_pylist()
        )
        return pa.array(
            [
                _template_distance(*pair, threshold)
                for pair in zip(ngram_sets(texts, ngram_size), template_sets)
            ],
            pa.float64(),
        )

    distance = make_text_udf(compute_template_distances, "double")("text", "template")
    distances_df = lookup_join(
        candidates_df,
        materialize(_build_templates(candidates_df, ngram_size)),
        ["crowd"],
        "left",
        spread_by=["id"],
    )
    distances_df = materialize(
        distances_df.withColumn("distance", distance).drop("template")
    )
    if all_linked:
        distances_df = distances_df.withColumn("partner_distance", col("distance"))
    else:
        min_distances_df = materialize(
            distances_df.groupBy("crowd").agg(
                F.min("distance").alias("partner_distance")
            )
        )
        distances_df = lookup_join(
            distances_df, min_distances_df, ["crowd"], spread_by=["id"]
        )
    is_in_core = col("distance") + col("partner_distance") <= ROUNDING_MARGIN * (
        1 - threshold
    )
    assigned_df = distances_df.withColumn("core", when(is_in_core, col("crowd"))).drop(
        "distance", "partner_distance"
    )
    return union_all([assigned_df, texts_df.where(col("crowd").isNull())])


def build_core_links(texts_df: DataFrame) -> DataFrame:
    """Link each row (`id`, `copies`, `core`) to all others in its core. Output follows `links.TILE_LINKS_SCHEMA`."""
    members_df = texts_df.where(col("core").isNotNull()).select("id", "copies", "core")
    cores_df = materialize(
        members_df.groupBy("core").agg(
            F.sum("copies").alias("size"), F.min("id").alias("root")
        )
    )
    return lookup_join(members_df, cores_df, ["core"], spread_by=["id"]).select(
        col("id").alias("node"), (col("size") - col("copies")).alias("links"), "root"
    )


def _build_templates(candidates_df: DataFrame, ngram_size: int) -> DataFrame:
    """Build each candidate group's `template` as sorted n-gram hashes packed into a binary column."""

    def select_majority_ngrams(sample: pa.Table) -> pa.Table:
        sample_ngrams = ngram_sets(sample["text"].combine_chunks(), ngram_size)
        ngrams, doc_freqs = np.unique(np.concatenate(sample_ngrams), return_counts=True)
        template = ngrams[2 * doc_freqs > len(sample)].astype("<u8")
        return pa.table(
            {"crowd": sample["crowd"][:1], "template": [template.tobytes()]}
        )

    sizes_df = materialize(candidates_df.groupBy("crowd").count())
    is_sampled = pmod(xxhash64("id"), "count") < _TEMPLATE_SAMPLE_SIZE
    samples_df = lookup_join(
        candidates_df, sizes_df, ["crowd"], where=is_sampled, spread_by=["id"]
    ).select("crowd", "text")
    return samples_df.groupBy("crowd").applyInArrow(
        select_majority_ngrams, "crowd bigint, template binary"
    )


def _template_distance(
    ngrams: np.ndarray, template: np.ndarray, threshold: float
) -> float | None:
    n_shared = len(np.intersect1d(ngrams, template, assume_unique=True))
    n_missing = len(template) - n_shared
    n_extra = len(ngrams) - n_shared
    return (n_missing + threshold * n_extra) / len(template) if len(template) else None
