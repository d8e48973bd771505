"""Temperature-based sampling of corpus sources, using only DataFrame operations.

A source's weight is its token share raised to an exponent between 1 (natural distribution) and 0 (uniform
distribution). The exponent is found by bisection. Each source then gets a token quota proportional to its weight,
filled with as many full epochs as fit plus a partial epoch that takes blocks in seeded shuffle order.
"""

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillstream.llm.frames import (
    lookup_join,
    materialise,
    unique_column_name,
    sanitised_text,
)
from tillstream.operators.joins import join_null_safe, broadcast_if_small
from tillstream.operators.scan import GroupScan, total

# A single aggregation evaluates every midpoint that this many bisection steps could visit.
_BISECTIONS_PER_PASS = 6
_SEARCH_PASSES = 4
_MAX_DRAW = (1 << 63) - 1


@dataclass(frozen=True)
class MixTarget:
    """Targets and constraints for a source mixture.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the uniform entropy. It defaults to three
    quarters of the way from the corpus's natural entropy to uniform, and is relaxed if any source would exceed
    ``max_epochs``. ``token_budget`` defaults to the corpus size. ``block_tokens`` is the mean block size in tokens.
    """

    entropy: float | None = None
    max_epochs: float = 4.0
    token_budget: int | None = None
    block_tokens: int = 1 << 17
    seed: int = 0


def token_count() -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace."""
    return F.regexp_count(sanitised_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Build the mixture, emitting each input row once for every epoch of its ``source`` that samples it.

    Adds ``n_tokens``, the source's ``weight``, the ``exponent``, the zero-based ``epoch``, the row's ``block`` and that
    block's ``position`` from 0 to 1. Ordering by position reshuffles the blocks in each epoch and interleaves the
    sources across the whole run. No source exceeds its quota, and any shortfall is less than one document.

    A null source is treated as its own source. Null and empty texts have no tokens and are dropped. Rows with the same
    ``doc_id`` (null-safe) and text are sampled together. Other columns are preserved unless an added column overwrites
    them. Empty input produces empty output.
    """
    tokens = token_count() if tokens is None else tokens
    sample_hash = F.xxhash64(F.lit(target.seed), "doc_id", sanitised_text())
    doc_sizes = materialise(
        docs.select("source", sample_hash.alias("draw"), tokens.alias("tokens"))
    ).where(F.col("tokens") > 0)
    sources = source_weights(doc_sizes, target)
    sources = materialise(
        sources.withColumn("blocks", F.ceil(F.col("tokens") / target.block_tokens))
    )
    source_lookup = broadcast_if_small(sources, sources.count())
    block = F.pmod("draw", "blocks").alias("block")
    doc_sizes = join_null_safe(
        doc_sizes, source_lookup.select("source", "blocks"), "source"
    ).select("source", block, "draw", "tokens")
    partial_epoch = materialise(
        _plan_partial_pass(doc_sizes, source_lookup, target.seed)
    )

    source_col = unique_column_name()
    block_col = unique_column_name()
    sample_col = unique_column_name()
    source = F.col(source_col)
    block = F.pmod(sample_hash, source["blocks"])
    mixed = lookup_join(
        docs, source_lookup, {"source": F.col("source")}, source_col, "inner"
    )
    block_lookup = broadcast_if_small(partial_epoch, partial_epoch.count())
    mixed = lookup_join(
        mixed, block_lookup, {"source": F.col("source"), "block": block}, block_col
    )
    full_epochs = F.floor(source["quota"] / source["tokens"])
    num_copies = full_epochs + F.when(
        sample_hash <= F.col(block_col)["last_draw"], 1
    ).otherwise(0)
    samples = F.transform(
        F.filter(
            F.array_repeat(tokens, num_copies.cast("int")), lambda count: count > 0
        ),
        lambda count, epoch: F.struct(count.alias("tokens"), epoch.alias("epoch")),
    )
    mixed = mixed.withColumn(sample_col, F.explode(F.when(num_copies > 0, samples)))

    epoch = F.col(sample_col)["epoch"]
    num_epochs = source["quota"] / source["tokens"]
    shuffle_offset = F.pmod(
        F.xxhash64(F.lit(target.seed), "source", block, epoch), F.lit(1 << 52)
    ) / (1 << 52)
    new_columns = {
        "n_tokens": F.col(sample_col)["tokens"],
        "weight": source["weight"],
        "exponent": source["exponent"],
        "epoch": epoch,
        "block": block,
        "position": (epoch + shuffle_offset * F.least(num_epochs - epoch, F.lit(1.0)))
        / num_epochs,
    }
    return mixed.withColumns(new_columns).drop(source_col, block_col, sample_col)


def source_weights(doc_sizes: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """Compute each source's total ``tokens``, ``exponent``, ``weight`` and ``quota``.

    ``doc_sizes`` must have a ``source`` column and positive ``tokens``.
    """
    sources = materialise(
        doc_sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    )
    exponent, total_power, budget = 1.0, 1.0, 0
    if endpoints := _evaluate_exponents(sources, [0.0, 1.0]):
        uniform, natural = endpoints
        budget = (
            natural.total_power if target.token_budget is None else target.token_budget
        )
        if budget > target.max_epochs * natural.total_power:
            raise ValueError(
                f"a budget of {budget} tokens takes more than {target.max_epochs} epochs of the corpus"
            )
        default_entropy = (natural.entropy + 3 * uniform.entropy) / 4
        min_entropy = (
            default_entropy
            if target.entropy is None
            else target.entropy * uniform.entropy
        )
        solution = _bisect_exponent(
            sources, min_entropy, target.max_epochs / max(budget, 1)
        )
        exponent = solution.exponent
        total_power = solution.total_power
    weight = F.pow("tokens", F.lit(exponent)) / total_power
    # The epsilon prevents floating-point error from truncating a full epoch.
    quota = F.floor(weight * budget * (1 + 1e-14))
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def _evaluate_exponents(sources: DataFrame, exponents: list[float]) -> list[Row]:
    """Return the normalising constant, weight ``entropy`` and maximum per-token weight, by ascending exponent."""
    power = F.pow("tokens", "exponent")
    stats = sources.withColumn("exponent", F.explode(F.lit(exponents))).groupBy(
        "exponent"
    )
    stats = stats.agg(
        F.sum(power).alias("total_power"),
        (F.log(F.sum(power)) - F.sum(power * F.log(power)) / F.sum(power)).alias(
            "entropy"
        ),
        (F.max(power / F.col("tokens")) / F.sum(power)).alias("token_weight"),
    )
    return sorted(stats.collect())


def _bisect_exponent(
    sources: DataFrame, min_entropy: float, max_token_weight: float
) -> Row:
    """Find the largest exponent that meets ``min_entropy`` or, failing that, the smallest within the epoch limit.

    Both entropy and oversampling decrease as the exponent increases.
    """

    def exceeds_max_epochs(candidate: Row) -> bool:
        return candidate.token_weight > max_token_weight

    def is_lower_bound(candidate: Row) -> bool:
        return candidate.entropy >= min_entropy - 1e-12 or exceeds_max_epochs(candidate)

    start, step_size, num_steps = 0.0, 1.0, 1 << _BISECTIONS_PER_PASS
    for _ in range(_SEARCH_PASSES):
        step_size /= num_steps
        candidates = _evaluate_exponents(
            sources, [start + step * step_size for step in range(num_steps + 1)]
        )
        if is_lower_bound(candidates[-1]):
            return candidates[-1]
        step = bisect_left(
            candidates, True, lo=1, key=lambda row: not is_lower_bound(row)
        )
        low, high = candidates[step - 1 : step + 1]
        start = low.exponent
    return high if exceeds_max_epochs(low) else low


def _plan_partial_pass(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Return the ``source``, ``block`` and inclusive hash cutoff ``last_draw`` of each block in the partial epoch."""
    blocks = materialise(
        doc_sizes.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"))
    )
    remaining_quotas = sources.select(
        "source", (F.col("quota") % F.col("tokens")).alias("room")
    )
    blocks = join_null_safe(blocks, remaining_quotas, "source").withColumn(
        "turn", F.xxhash64(F.lit(seed), "source", "block")
    )
    blocks = materialise(
        _with_remaining_quota(blocks, ["turn", "block"]).where(F.col("room") > 0)
    )
    fits_quota = F.col("tokens") <= F.col("room")

    truncated = join_null_safe(
        doc_sizes,
        blocks.where(~fits_quota).select("source", "block", "room"),
        ["source", "block"],
        "inner",
    )
    truncated = materialise(
        truncated.groupBy("source", "block", "room", "draw").agg(
            F.sum("tokens").alias("tokens")
        )
    )
    truncated = (
        _with_remaining_quota(truncated, ["draw"])
        .where(fits_quota)
        .groupBy("source", "block")
        .agg(F.max("draw").alias("last_draw"))
    )
    return truncated.union(
        blocks.where(fits_quota).select("source", "block", F.lit(_MAX_DRAW))
    )


def _with_remaining_quota(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Subtract the tokens of the source's preceding rows from ``room``. Skewed sources are summed in segments."""
    scan = GroupScan(df, ["source"], order_by)
    return scan.earlier(scan.rows, used=total("tokens")).withColumn(
        "room", F.col("room") - F.col("used")
    )
