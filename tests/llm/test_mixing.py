import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mailwinnow.llm import queries
from mailwinnow.llm.mixing import Mixture, cycled_weights, word_count
from mailwinnow.llm.support.rows import row_digest, deterministic_uniform
from tests.llm import plain

SIZES = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(table):
    sources = [None, "😀", "￿", "a", "B", "", "a"]
    weights = cycled_weights(
        table([(source,) for source in sources], "source string"), (5, 2, 1)
    )
    assert dict(weights.collect()) == {"": 5, "B": 2, "a": 1, "￿": 5, "😀": 2, None: 1}


def test_word_count_splits_only_on_ascii_whitespace(table):
    texts = [(None,), ("",), (" a\tb\x0bc\r\n",), ("a\xa0b",), ("x " * 500_000,)]
    counts = table(texts, "text string").select(word_count("text"))
    assert [row[0] for row in counts.collect()] == [0, 0, 3, 1, 500_000]


def test_excess_budget_is_redistributed_until_no_target_exceeds_its_cap(table):
    rows = [
        (1, "a", 10),
        (2, "b", 100),
        (3, None, 800),
        (4, "empty", 0),
        (5, "unweighted", 90),
    ]
    weights = table(
        [("a", 5.0), ("b", 2.0), (None, 1.0), ("empty", 2.0), ("absent", 9.0)], WEIGHTS
    )
    plan = Mixture(weights).plan(table(rows, SIZES), F.col("size")).collect()
    targets = {"a": 30, "b": 300, None: 670, "empty": 0, "unweighted": 0}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {row.source: row.copies for row in plan if row.source} == {
        "a": 3,
        "b": 3,
        "empty": 0,
        "unweighted": 0,
    }


def test_deep_sampling_tree_is_within_one_document_of_each_target(table):
    rng = random.Random(0)
    sources = ["hot"] * 900 + ["warm"] * 300 + [None] * 200
    rows = [(n, source, rng.randint(1, 60)) for n, source in enumerate(sources)]
    rows += [(None, "hot", 50)] * 200 + [(1, "warm", None), (2, "warm", 0)]
    mixture = Mixture(
        table([("hot", 1.0), ("warm", 1.0), (None, 0.5)], WEIGHTS), fan_in=8
    )
    plan = mixture.plan(table(rows, SIZES), F.col("size")).collect()
    assert plain.bag(row[:3] for row in plan) == plain.bag(rows)
    sampled_words = Counter()
    for row in plan:
        rate = row.target / row.source_size if row.size else 0
        assert math.floor(rate) <= row.copies <= math.ceil(rate)
        sampled_words[row.source, row.target] += row.copies * (row.size or 0)
    assert all(
        abs(n_words - target) < 60 for (_, target), n_words in sampled_words.items()
    )

    mixed = mixture.apply(table(rows[::-1], SIZES).repartition(5), F.col("size"))
    assert plain.bag(mixed) == plain.bag(
        row[:3] for row in plan for _ in range(row.copies)
    )


def reference_pivotal_sampling(units, draws):
    """Sample (size, digest, mass) units and return the selected digests and the residual unit."""
    (pivot, *candidates), selected = sorted(units, reverse=True), []
    for candidate in candidates:
        total = pivot[2] + candidate[2]
        min_mass = total - min(candidate[0], total)
        max_mass = min(pivot[0], total)
        pivot_receives = (
            draws[candidate[1]] * (max_mass - min_mass) < pivot[2] - min_mass
        )
        receiver, donor = (pivot, candidate) if pivot_receives else (candidate, pivot)
        if total >= receiver[0]:
            selected.append(receiver[1])
            pivot = (*donor[:2], total - receiver[0])
        else:
            pivot = (*receiver[:2], total)
    return selected, pivot


def reference_pool_pivotal_sampling(units, slack, draws):
    """Sample units larger than `slack`; return the target error, selected digests and adjusted pool."""
    pool, error, selected = sorted(units, reverse=True), 0, []
    while pool and pool[0][0] > slack:
        (size, digest, mass), *pool = pool
        pool_mass = sum(m for _, _, m in pool)
        headroom = sum(s - m for s, _, m in pool)
        overshoot = max(size - mass - pool_mass, 0)
        undershoot = max(mass - headroom, 0)
        if (
            overshoot < undershoot
            if overshoot + undershoot > slack
            else draws[digest] * size < mass
        ):
            drain_ratio = (size - mass) / max(pool_mass, size - mass)
            pool, error = [
                (s, d, m - m * drain_ratio) for s, d, m in pool
            ], error + overshoot
            selected.append(digest)
        else:
            fill_ratio = mass / max(headroom, mass)
            pool, error = [
                (s, d, m + (s - m) * fill_ratio) for s, d, m in pool
            ], error + undershoot
    return error, selected, pool


@pytest.mark.parametrize("tolerance", [math.inf, 0.02, 0.002])
def test_mixture_matches_reference_pivotal_sampling_on_heavy_tailed_sizes(
    table, tolerance
):
    rng = random.Random(3)
    df = table([(n, "a", int(20 * rng.paretovariate(0.8))) for n in range(60)], SIZES)
    mixture = Mixture(
        table([("a", 1.0)], WEIGHTS), budget=1.25, fan_in=4, tolerance=tolerance
    )
    actual = dict(mixture.plan(df, F.col("size")).select("doc_id", "copies").collect())

    draws = F.array(
        *[
            deterministic_uniform(F.lit(0), F.lit(height), "digest")
            for height in range(4)
        ]
    )
    random_columns = {
        "leaf": F.pmod(F.xxhash64(F.lit(0), "digest"), 15),
        "draws": draws,
    }
    random_columns["attempts"] = F.transform(
        F.sequence(F.lit(1), F.lit(64)),
        lambda n: deterministic_uniform(F.xxhash64(F.lit(0), n), "digest"),
    )
    units = df.select("*", row_digest(df)).withColumns(random_columns).collect()
    initial_units = [(u["size"], u.digest, u["size"] / 4) for u in units]
    slack = tolerance * 1.25 * sum(u["size"] for u in units)
    attempts = [{u.digest: u.attempts[n] for u in units} for n in range(64)]
    outcomes = [
        reference_pool_pivotal_sampling(initial_units, slack, attempt)
        for attempt in attempts
    ]
    _, selected, short_units = min(outcomes, key=lambda outcome: max(outcome[0], slack))
    assert (len(short_units) < len(units)) == math.isfinite(tolerance)

    leaves = {u.digest: u.leaf for u in units}
    pending = [(leaves[unit[1]], unit) for unit in short_units]
    for height in (1, 2, 3):
        nodes = defaultdict(list)
        for node, unit in pending:
            nodes[node].append(unit)
        pending = []
        for node, members in nodes.items():
            node_selected, residual = reference_pivotal_sampling(
                members, {u.digest: u.draws[height] for u in units}
            )
            selected += node_selected
            pending.append((node // 4, residual))
    ((_, (size, last_digest, mass)),) = pending
    selected += [
        last_digest
        for u in units
        if u.digest == last_digest and u.draws[0] * size < mass
    ]
    assert actual == {u.doc_id: 1 + (u.digest in selected) for u in units}


def test_sampling_rate_is_independent_of_document_size(table):
    sizes = (1, 3, 10, 30, 100)
    sources = [str(number) for number in range(2_000)]
    df = table([(size, source, size) for source in sources for size in sizes], SIZES)
    weights = table([(source, 1.0) for source in sources], WEIGHTS)
    sampling_rates = defaultdict(float)
    unbiased_mixture = Mixture(weights, budget=0.3, fan_in=3, tolerance=math.inf)
    for row in unbiased_mixture.plan(df, F.col("size")).collect():
        sampling_rates[row.size] += row.copies / len(sources)
    assert sampling_rates == pytest.approx(dict.fromkeys(sizes, 0.3), abs=0.035)


def test_long_document_sampling_is_unbiased_when_short_documents_can_compensate(
    spark, table
):
    sizes, n_sources = [100, 30, 30, *[4] * 60], 1_500
    df = spark.range(n_sources).select(
        F.col("id").cast("string").alias("source"),
        F.posexplode(F.lit(sizes)).alias("n", "size"),
    )
    weights = table([(str(source), 1.0) for source in range(n_sources)], WEIGHTS)
    sampling_rates = defaultdict(float)
    sampled_words = Counter()
    for row in (
        Mixture(weights, budget=0.55).plan(df, F.col("size")).toArrow().to_pylist()
    ):
        sampling_rates[row["size"]] += (
            row["copies"] / n_sources / sizes.count(row["size"])
        )
        sampled_words[row["source"]] += row["copies"] * row["size"]
    assert sampling_rates == pytest.approx(dict.fromkeys(sizes, 0.55), abs=0.035)
    assert all(abs(n_words - 220) <= 4 for n_words in sampled_words.values())


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables"])
def test_source_totals_are_within_tolerance_or_closest_achievable(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    sources = defaultdict(list)
    documents = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    sizes = {row["doc_id"]: len(plain.words(row["text"])) for row in documents}
    for row in queries.source_mixture(spark, folder).collect():
        assert row.size == sizes.pop(row.doc_id) and row.taken <= 3 * row.size
        sources[row.source, row.source_size, row.target].append(row)
    assert not sizes
    for (_, source_size, target), rows in sources.items():
        assert source_size == sum(row.size for row in rows)
        reachable = {target // source_size * source_size}
        for row in rows:
            reachable |= {n_words + row.size for n_words in reachable}
        min_error = min(abs(n_words - target) for n_words in reachable)
        assert abs(sum(row.taken for row in rows) - target) <= max(
            0.05 * target, min_error
        )


def test_mixture_preserves_conflicting_columns_and_handles_empty_input(table):
    schema = "source string, text string, copies string, row string, target string"
    mixture = Mixture(table([("a", 1.0)], WEIGHTS), budget=2)
    row = ("a", "x y", "c", "r", None)
    assert plain.bag(mixture.apply(table([row], schema), word_count("text"))) == {
        row: 2
    }
    assert mixture.plan(table([], schema), word_count("text")).collect() == []
