"""Exact containment similarity join between a large table of token sets and a few templates.

Uses the PPJoin filters (Xiao, Wang, Lin and Yu, 2008), which prune only pairs that cannot reach
the threshold. The large side is never shuffled.
"""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpanel.runtime import create_local_dataframe

# Broadcast size limit for the templates: about 10,000 notices of 100 words each.
MAX_TEMPLATE_TOKENS = 1_000_000


def containment_join(
    token_sets: DataFrame, templates: Sequence[Collection[int]], threshold: float
) -> DataFrame:
    """Join each row to every template whose containment in ``tokens`` is at least ``threshold``.

    ``tokens`` is an array of distinct zero-based token ids, each occurring in some template. It is
    replaced by ``template``, an index into the templates, and ``containment``, the fraction of the
    template's tokens found in the row.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    if sum(map(len, templates)) > MAX_TEMPLATE_TOKENS:
        raise ValueError(
            "The templates are too large to broadcast; join them in several batches"
        )
    spark = token_sets.sparkSession
    ranks = _rank_tokens_by_frequency(token_sets, templates)
    ranked_templates = [
        sorted(ranks[token] for token in set(tokens)) for tokens in templates
    ]
    min_overlaps = [
        max(1, math.ceil(round(threshold * len(tokens), 9)))
        for tokens in ranked_templates
    ]

    # Prefix filter: sorted sets that share n tokens must share one outside their last n - 1 tokens.
    prefix_index = [
        (token, template_id, min_overlaps[template_id], len(tokens) - position)
        for template_id, tokens in enumerate(ranked_templates)
        for position, token in enumerate(
            tokens[: len(tokens) - min_overlaps[template_id] + 1]
        )
    ]
    prefix_index = create_local_dataframe(
        spark, prefix_index, "token int, template int, needed int, template_rest int"
    )
    templates_df = create_local_dataframe(
        spark, enumerate(ranked_templates), "template int, template_tokens array<int>"
    )

    rank_lookup = F.from_json(F.lit(str(ranks)), "array<int>")
    size = F.size("tokens")
    min_size = min(min_overlaps, default=1)
    probes = (
        token_sets.filter(size >= min_size)
        .withColumn(
            "tokens",
            F.sort_array(F.transform("tokens", lambda token: rank_lookup[token])),
        )
        .select(
            "*",
            F.posexplode(F.slice("tokens", 1, size - min_size + 1)).alias(
                "place", "token"
            ),
        )
    )
    length_filter = size >= F.col("needed")
    positional_filter = F.least(size - F.col("place"), F.col("template_rest")) >= F.col(
        "needed"
    )
    candidates = probes.join(F.broadcast(prefix_index), "token").filter(
        length_filter & positional_filter
    )

    # A pair appears once per shared prefix token; deduplicate by keeping the first token's row.
    shared_tokens = F.array_intersect("tokens", "template_tokens")
    return (
        candidates.join(F.broadcast(templates_df), "template")
        .filter(
            (F.array_min(shared_tokens) == F.col("token"))
            & (F.size(shared_tokens) >= F.col("needed"))
        )
        .withColumn("containment", F.size(shared_tokens) / F.size("template_tokens"))
        .select(*token_sets.drop("tokens").columns, "template", "containment")
    )


def _rank_tokens_by_frequency(
    token_sets: DataFrame, templates: Sequence[Collection[int]]
) -> list[int]:
    """Return each token's rank by frequency across all sets, rarest first."""
    occurrences = token_sets.select(F.explode("tokens").alias("token"))
    counts = dict(occurrences.groupBy("token").count().collect())
    tokens = range(
        max((max(template, default=0) for template in templates), default=0) + 1
    )
    by_frequency = sorted(tokens, key=lambda token: counts.get(token, 0))
    return sorted(tokens, key=by_frequency.__getitem__)
