"""Mix sources to target weights by pivotal dependent rounding, using only DataFrame operations.

A source's target divided by its size is the expected number of copies of each of its documents.
The integer part is always emitted. The fractional parts are rounded by pivotal sampling (Deville
and Tille, 1998): mass is randomly transferred between two documents, preserving its sum and each
expectation, until one is rounded up or down. The other is paired with the next document. Each node
of a reduction tree rounds a few documents this way and passes one residual to its parent.

Sampling is therefore unbiased per document, yet each source deviates from its target by less than
the size of one document. A skewed source only gets a wider tree. To keep that deviation small, the
few documents that are large for their source are rounded first, each against the pool of all
smaller ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailwinnow.functions.columns import quoted_col, bind_once, null_to_empty
from mailwinnow.llm.support.rows import (
    apply_decisions,
    repeat_rows,
    row_digest,
    deterministic_uniform,
)
from mailwinnow.plans.ranking import number_rows
from mailwinnow.plans.scratch import (
    materialize,
    materialize_job,
    materialize_with_totals,
)

# Per-source limit. Any further large documents are rounded in the tree with the small ones.
_MAX_LARGE_UNITS = 256
_MAX_ATTEMPTS = 64


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def cycled_weights(
    df: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each source a `weight` from `cycle` round-robin, in code point order with null last."""
    sources_df = df.select(quoted_col(source).alias("source")).distinct()
    numbered_df = number_rows(sources_df, [F.asc_nulls_last("source")], "number")
    weights = F.lit([float(weight) for weight in cycle])
    weight = weights[(F.col("number") % len(cycle)).cast("int")]
    return numbered_df.select(F.col("source").alias(source), weight.alias("weight"))


@dataclass(frozen=True)
class Mixture:
    """A data mixture that splits `budget` times the total input size across sources by weight.

    `weights` has the `source` column and a `weight`. Null is a valid source, multiple weights for
    a source are summed, and sources without a positive weight are excluded. Each target is capped
    at `max_epochs` times its source's size; the excess is redistributed to the others by weight.
    Rows with a null or zero size are never sampled, and duplicate rows count separately. Ties are
    broken by seeded hashes, so the result depends on the rows and the seed but not on row order or
    partitioning. Empty input gives an empty mixture.

    A document is large if it exceeds `tolerance` times its source's target. If there are too few
    smaller documents to compensate for it, staying close to the target takes precedence over
    unbiased sampling: a document larger than the whole target is then excluded. An infinite
    `tolerance` keeps sampling unbiased.
    """

    weights: DataFrame
    source: str = "source"
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    fan_in: int = 128
    tolerance: float = 0.02

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs < 1 or self.fan_in < 2:
            raise ValueError("budget must be at least 0, max_epochs 1 and fan_in 2")

    def plan(self, df: DataFrame, size: Column) -> DataFrame:
        """Add the source's `source_size` and `target` and the row's number of `copies`.

        Existing columns with these names are replaced.
        """

        def build_decisions() -> DataFrame:
            # Distribute the copies evenly across exact duplicate rows.
            row_copies = F.call_function(
                "div", F.col("copies") + F.col("repeat"), F.col("n_rows")
            )
            expanded_df = repeat_rows(self._decide(df, size), "n_rows")
            return expanded_df.select(
                "digest", "repeat", "source_size", "target", row_copies.alias("copies")
            )

        return apply_decisions(df, materialize_job(df.sparkSession, build_decisions))

    def apply(self, df: DataFrame, size: Column) -> DataFrame:
        """Return each row, unchanged, repeated the number of times given by `plan`."""

        def build_decisions() -> DataFrame:
            return repeat_rows(self._decide(df, size), "copies").select(
                "digest", "repeat"
            )

        return apply_decisions(df, materialize_job(df.sparkSession, build_decisions))

    @property
    def _stratum(self) -> Column:
        """The source wrapped in a struct, for use as a null-safe join key."""
        return F.struct(quoted_col(self.source).alias("source")).alias("stratum")

    def _decide(self, df: DataFrame, size: Column) -> DataFrame:
        """Return `digest`, `n_rows`, `source_size`, `target` and total `copies` per distinct row."""
        size = F.greatest(size.cast("long"), F.lit(0)).alias("size")
        units_df = materialize(
            df.groupBy(row_digest(df), self._stratum, size).agg(
                F.count("*").alias("n_rows")
            )
        )
        targets_df, max_units = self._targets(units_df)
        rate = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0)
        units_df = materialize(
            units_df.join(targets_df, "stratum").withColumn(
                "expected", F.col("n_rows") * rate
            )
        )
        mass = ((F.col("expected") - F.floor("expected")) * F.col("size")).alias("mass")
        unit = F.struct("size", "digest", mass)
        max_error = F.col("target") * self.tolerance
        fractional_df = units_df.where(mass > 0).select(
            "stratum", "n_units", unit.alias("unit"), max_error.alias("slack")
        )
        large_rounded_up_df, small_df = self._settle_long(fractional_df)
        rounded_up_df = large_rounded_up_df.union(
            self._round(small_df, max_units)
        ).withColumn("extra", F.lit(1))
        copies = F.floor("expected") + F.coalesce("extra", F.lit(0))
        decisions_df = units_df.join(rounded_up_df, "digest", "left").withColumn(
            "copies", copies
        )
        return materialize(
            decisions_df.select("digest", "n_rows", "source_size", "target", "copies")
        )

    def _targets(self, units_df: DataFrame) -> tuple[DataFrame, int]:
        """Return each source's `source_size`, `n_units` and `target`, and the maximum `n_units`."""
        weights_df = self.weights.groupBy(self._stratum).agg(
            F.sum("weight").alias("weight")
        )
        sources_df, totals = materialize_with_totals(
            units_df.groupBy("stratum")
            .agg(
                F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
                F.count("*").alias("n_units"),
            )
            .join(weights_df, "stratum", "left")
            .withColumn(
                "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
            ),
            size=F.coalesce(F.sum("source_size"), F.lit(0)),
            weight=F.sum("weight"),
            most_units=F.coalesce(F.max("n_units"), F.lit(0)),
        )
        weight = F.col("weight")
        cap = F.col("source_size") * self.max_epochs
        total_target = self.budget * totals["size"]
        # Water-filling: raise the allocation per unit of weight until no more sources hit their cap.
        level = 0.0
        capped_size = 0
        uncapped_weight = totals["weight"]
        while uncapped_weight and (
            next_level := (total_target - capped_size) / uncapped_weight
        ) > level * (1 + 1e-12):
            level = next_level
            is_capped = cap <= weight * level
            capped_size, uncapped_weight = sources_df.agg(
                F.sum(F.when(is_capped, cap).otherwise(0)),
                F.sum(F.when(~is_capped, weight)),
            ).first()
        target = F.least(cap.cast("double"), weight * level)
        return (
            sources_df.withColumn("target", target).drop("weight"),
            totals["most_units"],
        )

    def _settle_long(self, fractional_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Round the large units; return the digests rounded up and the small units' updated mass."""
        size_rank = F.row_number().over(
            Window.partitionBy("stratum").orderBy(F.desc("unit"))
        )
        large_df = (
            fractional_df.where(F.col("unit.size") > F.col("slack"))
            .withColumn("place", size_rank)
            .where(F.col("place") <= _MAX_LARGE_UNITS)
            .groupBy("stratum", "slack")
            .agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units"))
        )
        pool_totals = F.struct(
            F.sum("unit.size").alias("size"), F.sum("unit.mass").alias("mass")
        )
        outcome = _select_best_sample(
            F.col("units"), F.col("pool"), F.col("slack"), F.lit(self.seed)
        )
        pools_df = materialize(
            large_df.join(
                fractional_df.groupBy("stratum").agg(pool_totals.alias("pool")),
                "stratum",
            ).select(
                "stratum",
                F.element_at("units", -1).alias("last_long"),
                outcome.alias("outcome"),
            )
        )
        mass = F.coalesce(_pooled_mass(F.col("outcome"), F.col("unit")), "unit.mass")
        small_df = (
            fractional_df.join(pools_df, "stratum", "left")
            .where(F.col("last_long").isNull() | (F.col("unit") < F.col("last_long")))
            .select(
                "stratum",
                "n_units",
                F.col("unit").withField("mass", mass).alias("unit"),
            )
        )
        return pools_df.select(F.explode("outcome.raised").alias("digest")), small_df

    def _round(self, fractional_df: DataFrame, max_units: int) -> DataFrame:
        """Run pivotal sampling as a tree reduction and return the `digest` of each unit rounded up."""
        seed = F.lit(self.seed)
        leaf = F.pmod(
            F.xxhash64(seed, "unit.digest"), F.ceil(F.col("n_units") / self.fan_in)
        )
        residuals_df = fractional_df.withColumn("node", leaf)
        rounded_up_dfs = []
        for height in count(1):
            nodes_df = materialize(
                residuals_df.groupBy("stratum", "node")
                .agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units"))
                .select(
                    "stratum",
                    "node",
                    _pivotal_sample(F.col("units"), seed, height).alias("outcome"),
                )
            )
            rounded_up_dfs.append(
                nodes_df.select(F.explode("outcome.raised").alias("digest"))
            )
            parent = F.floor(F.col("node") / self.fan_in).alias("node")
            residuals_df = nodes_df.select(
                "stratum", parent, F.col("outcome.holder").alias("unit")
            )
            if self.fan_in**height >= max_units:
                break
        root_residuals_df = residuals_df.select("unit.*")
        is_sampled = deterministic_uniform(seed, F.lit(0), "digest") * F.col(
            "size"
        ) < F.col("mass")
        return reduce(
            DataFrame.union,
            rounded_up_dfs,
            root_residuals_df.where(is_sampled).select("digest"),
        )


def _pooled_mass(state: Column, unit: Column) -> Column:
    """Return a unit's mass after applying the pool-wide scale and shift to its fraction."""
    return state["scale"] * unit["mass"] + state["shift"] * unit["size"]


def _select_best_sample(
    units: Column, pool: Column, max_error: Column, seed: Column
) -> Column:
    """Return the first `_pivotal_sample_pool` result within `max_error`, or else the closest."""

    def retry(best: Column, attempt: Column) -> Column:
        new_best = F.least(
            best,
            _pivotal_sample_pool(units, pool, max_error, F.xxhash64(seed, attempt)),
        )
        return F.when(best["miss"] <= max_error, best).otherwise(new_best)

    initial_state = _pool_state(
        F.lit(float("inf")), F.lit(1.0), F.lit(0.0), pool, units["digest"]
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(_MAX_ATTEMPTS)), initial_state, retry)


def _pivotal_sample_pool(
    units: Column, pool: Column, max_error: Column, seed: Column
) -> Column:
    """Round each unit up or down in turn, transferring mass from or to the rest of the pool."""

    def pivot_step(state: Column, unit: Column) -> Column:
        remaining_pool = F.struct(
            *[
                (state["pool"][name] - unit[name]).alias(name)
                for name in ("size", "mass")
            ]
        )
        mass = _pooled_mass(state, unit)
        pool_mass = F.greatest(_pooled_mass(state, remaining_pool), F.lit(0.0))
        amounts = F.array(
            unit["size"] - mass, pool_mass, mass, remaining_pool["size"] - pool_mass
        )

        def transfer_mass(amounts: Column) -> Column:
            deficit, pool_mass, mass, headroom = (amounts[i] for i in range(4))
            error_up, error_down = (
                F.greatest(gap, F.lit(0.0))
                for gap in (deficit - pool_mass, mass - headroom)
            )
            is_sampled = (
                deterministic_uniform(seed, unit["digest"]) * unit["size"] < mass
            )
            should_round_up = F.when(
                error_up + error_down > max_error, error_up < error_down
            ).otherwise(is_sampled)
            mass_scale = F.when(deficit < pool_mass, 1 - deficit / pool_mass).otherwise(
                0.0
            )
            headroom_scale = F.when(mass < headroom, 1 - mass / headroom).otherwise(0.0)
            error, scale, shift, rounded_up = (
                state[name] for name in ("miss", "scale", "shift", "raised")
            )
            new_rounded_up = F.array_append(rounded_up, unit["digest"])
            up_state = _pool_state(
                error + error_up,
                scale * mass_scale,
                shift * mass_scale,
                remaining_pool,
                new_rounded_up,
            )
            new_shift = 1 - (1 - shift) * headroom_scale
            down_state = _pool_state(
                error + error_down,
                scale * headroom_scale,
                new_shift,
                remaining_pool,
                rounded_up,
            )
            return F.when(should_round_up, up_state).otherwise(down_state)

        return bind_once(amounts, transfer_mass)

    initial_state = _pool_state(
        F.lit(0.0), F.lit(1.0), F.lit(0.0), pool, F.slice(units["digest"], 1, 0)
    )
    return F.aggregate(units, initial_state, pivot_step)


def _pool_state(*fields: Column) -> Column:
    names = ("miss", "scale", "shift", "pool", "raised")
    return F.struct(*[field.alias(name) for field, name in zip(fields, names)])


def _pivotal_sample(units: Column, seed: Column, height: int) -> Column:
    """Round units pairwise; return the digests rounded up (`raised`) and the residual (`holder`)."""

    def make_state(residual: Column, rounded_up: Column) -> Column:
        return F.struct(residual.alias("holder"), rounded_up.alias("raised"))

    def pivot_step(state: Column, unit: Column) -> Column:
        residual = state["holder"]
        rounded_up = state["raised"]
        total_mass = residual["mass"] + unit["mass"]
        max_mass = F.least(residual["size"], total_mass)
        min_mass = total_mass - F.least(unit["size"], total_mass)
        draw = deterministic_uniform(seed, F.lit(height), unit["digest"])

        def transfer_mass(pair: Column) -> Column:
            receiver, donor = pair[0], pair[1]
            up_state = make_state(
                donor.withField("mass", total_mass - receiver["size"]),
                F.array_append(rounded_up, receiver["digest"]),
            )
            down_state = make_state(receiver.withField("mass", total_mass), rounded_up)
            return F.when(total_mass >= receiver["size"], up_state).otherwise(
                down_state
            )

        residual_is_receiver = (
            draw * (max_mass - min_mass) < residual["mass"] - min_mass
        )
        pair = F.when(residual_is_receiver, F.array(residual, unit)).otherwise(
            F.array(unit, residual)
        )
        return bind_once(pair, transfer_mass)

    initial_state = make_state(units[0], F.slice(units["digest"], 1, 0))
    return F.aggregate(F.slice(units, 2, F.size(units)), initial_state, pivot_step)
