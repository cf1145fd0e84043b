"""Test generic operators against Python references on their small- and large-input code paths."""

import math
import random
import statistics
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.samples import timestamp_at
from tests.support import assert_same_rows, get_physical_plan, rows
from tidepress.operators import frequencies, ranking
from tidepress.operators import renewals as leases
from tidepress.operators.asof import asof_join_with_ttl
from tidepress.operators.changes import delete_where, update_where
from tidepress.operators.distributions import Distribution, mean_median
from tidepress.operators.joins import Lookup, apply_bloom_filter
from tidepress.operators.kmeans import fit_kmeans, with_nearest_centre
from tidepress.operators.lda import fit_lda, with_topic_distribution
from tidepress.operators.renewals import find_renewals
from tidepress.operators.skew import SALT, salt_hot_keys
from tidepress.operators.sparse import count_vectors
from tidepress.session import BROADCAST_BYTES, ROWS_PER_TASK, create_local_df, settings

_pick = random.Random(0).choice
SKEWED_ROWS = [
    (n, _pick(["hot", "hot", None, f"k{n % 90}"]), _pick([0, 0, 1, n]))
    for n in range(400)
]


@pytest.fixture
def skewed(spark):
    return create_local_df(
        spark, "id int, key string, value int", SKEWED_ROWS
    ).repartition(5)


def reference_ranked_rows():
    rank_by_key = Counter()
    for row in sorted(SKEWED_ROWS, key=lambda row: (row[2], row[0])):
        rank_by_key[row[1]] += 1
        yield *row, rank_by_key[row[1]]


def test_updates_and_deletes_skip_rows_with_a_null_condition(spark):
    df = create_local_df(spark, "a int, b int", [(1, 2), (None, 3), (5, 6)])
    is_one = F.col("a") == 1
    assert rows(delete_where(df, is_one)) == [(None, 3), (5, 6)]
    swapped_df = update_where(df, is_one, {"a": F.col("b"), "b": F.col("a")})
    assert rows(swapped_df) == [(2, 1), (None, 3), (5, 6)]


def test_rank_within_assigns_consecutive_ranks_per_group(skewed, any_size):
    ranked_df = ranking.rank_within(skewed, ["key"], ["value", "id"])
    assert_same_rows(rows(ranked_df), reference_ranked_rows())


@pytest.mark.parametrize(
    ("limit", "listed", "stored"), [(400, 9, 0), (20, 9, 2), (20, 1, 91)]
)
def test_rank_within_materializes_only_required_groups(
    spark, skewed, monkeypatch, limit, listed, stored
):
    materialize_spy = Mock(wraps=ranking.materialize)
    monkeypatch.setattr(ranking, "materialize", materialize_spy)
    monkeypatch.setattr(ranking, "_MOST_LISTED_GROUPS", listed)
    with settings(spark, {ROWS_PER_TASK: str(limit)}):
        ranked_df = ranking.rank_within(skewed, ["key"], ["value", "id"])
    assert_same_rows(rows(ranked_df), reference_ranked_rows())
    largest_groups = Counter(row[1] for row in SKEWED_ROWS).most_common(stored)
    materialized_keys = {
        row[1] for call in materialize_spy.call_args_list for row in rows(call.args[0])
    }
    assert materialized_keys == {key for key, _ in largest_groups}


@pytest.mark.parametrize("n", [3, 2000])
def test_top_n_per_group(skewed, n):
    top_df = ranking.top_n_per_group(skewed, ["key"], ["value", "id"], n)
    assert_same_rows(
        rows(top_df), [row for row in reference_ranked_rows() if row[-1] <= n]
    )


def test_duplicate_ids_excludes_first_row_per_group(skewed, any_size):
    duplicates_df = ranking.duplicate_ids(skewed, ["key"], ["value", "id"], "id")
    assert_same_rows(
        rows(duplicates_df), [row[:1] for row in reference_ranked_rows() if row[-1] > 1]
    )


def test_lookup_join_matches_dataframe_join(spark, skewed, any_size):
    names_df = create_local_df(
        spark, "key string, name string", [("hot", "H"), ("k3", None), (None, "N")]
    )
    lookup = Lookup(names_df, "key")
    for how in ("left", "inner", "left_semi", "left_anti"):
        assert_same_rows(
            rows(lookup.join(skewed, how)), rows(skewed.join(names_df, "key", how))
        )
    assert_same_rows(rows(lookup.fetch(skewed)), rows(skewed.join(names_df, "key")))


def test_skewed_join_supports_map_and_variant_columns(spark, skewed, as_if_large):
    facts_df = skewed.selectExpr(
        "key", "struct(map(1, id) AS m) AS s", "parse_json('1') AS v"
    )
    joined_df = Lookup(create_local_df(spark, "key string", [("hot",)]), "key").join(
        facts_df
    )
    assert_same_rows(
        rows(joined_df.selectExpr("s.m[1]", "key")), [row[:2] for row in SKEWED_ROWS]
    )


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, skewed):
    def get_join_plan(name_length):
        single_row_df = create_local_df(
            spark, "key string, name string", [("hot", "x" * name_length)]
        )
        return get_physical_plan(Lookup(single_row_df, "key").join(skewed))

    with settings(
        spark, {BROADCAST_BYTES: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(2000)


def test_salting_splits_hot_keys_and_replicates_only_their_lookup_rows(skewed, spark):
    with settings(spark, {ROWS_PER_TASK: "20"}):
        facts_df, lookup_df = salt_hot_keys(
            skewed, skewed.select("key").distinct(), ["key"]
        )
    assert max(Counter(rows(facts_df.select("key", SALT))).values()) <= 40
    replica_counts = Counter(key for key, _ in rows(lookup_df))
    assert {key for key, n in replica_counts.items() if n > 1} == {"hot", None}


@pytest.mark.parametrize(
    ("seconds", "n_versions"), [(range(0, 100, 5), 30), (range(25), 90)]
)
def test_asof_join_with_ttl_matches_brute_force_search(
    spark, any_size, seconds, n_versions
):
    choice = random.Random(1).choice
    timestamps = [
        timestamp_at(second + offset) for second in seconds for offset in (-1e-6, 0)
    ]
    probes = [
        (n, choice(["a", "a", "b", "c", None]), choice(timestamps)) for n in range(300)
    ]
    versions = [
        (n, choice(["a", "a", "b", None]), choice(timestamps))
        for n in range(n_versions)
    ]
    joined_df = asof_join_with_ttl(
        create_local_df(spark, "probe int, key string, asked timestamp", probes),
        create_local_df(spark, "version int, key string, made timestamp", versions),
        key="key",
        probe_time="asked",
        version_time="made",
        version_id="version",
        ttl_seconds=10,
    )

    def find_latest_version(key, probe_ts):
        candidates = [
            (ts, n)
            for n, version_key, ts in versions
            if key is not None and version_key == key
        ]
        within_ttl = [
            (ts, n) for ts, n in candidates if 0 <= (probe_ts - ts).total_seconds() < 10
        ]
        return max(within_ttl, default=(None, None))[::-1]

    assert_same_rows(
        rows(joined_df),
        [(*probe, *find_latest_version(*probe[1:])) for probe in probes],
    )


def test_find_renewals_matches_sequential_log_replay(spark, any_size):
    rng = random.Random(2)
    log = [("dense", timestamp_at(rng.uniform(0, 900))) for _ in range(1500)]
    log += [("regular", timestamp_at(second / 2)) for second in range(700)]
    log += [("sparse", timestamp_at(rng.randrange(900))) for _ in range(150)]
    log += [("copies", timestamp_at(5))] * 40 + [
        ("rare", timestamp_at(0)),
        ("rare", timestamp_at(2)),
        (None, timestamp_at(0)),
    ]
    events = [
        (event_id, *event) for event_id, event in enumerate(rng.sample(log, len(log)))
    ]
    events_df = create_local_df(spark, "id bigint, key string, time timestamp", events)

    expected = defaultdict(list)
    for event_id, key, time in sorted(events, key=lambda event: (event[2], event[0])):
        if not expected[key] or (time - expected[key][-1][2]).total_seconds() >= 2:
            expected[key].append([event_id, key, time, 0])
        expected[key][-1][3] += 1
    renewals_df = find_renewals(
        events_df, key="key", time="time", event_id="id", ttl_seconds=2
    )
    assert_same_rows(
        rows(renewals_df), [tuple(r) for key in expected if key for r in expected[key]]
    )


@pytest.mark.parametrize("hours", [1, 13])
def test_find_renewals_avoids_single_task_scan_for_hot_key_burst(
    spark, monkeypatch, hours
):
    micros = np.sort(
        np.random.default_rng(hours).integers(hours * 3600 * 10**6, size=600_000)
    )
    timestamps = pa.array(micros, pa.timestamp("us", "UTC"))
    log = pa.table({"id": np.arange(len(micros)), "time": timestamps})
    expected, index = [], 0
    while index < len(micros):
        n_served = int(np.searchsorted(micros, micros[index] + 3600 * 10**6)) - index
        expected.append((index, n_served))
        index += n_served
    monkeypatch.setattr(leases, "_walk", walk_spy := Mock(wraps=leases._walk))
    events_df = spark.createDataFrame(log).withColumn("key", F.lit("live"))
    renewals_df = find_renewals(
        events_df, key="key", time="time", event_id="id", ttl_seconds=3600
    )
    assert sorted(rows(renewals_df["id", "n_served"])) == expected
    assert walk_spy.call_args.args[0].isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    facts_df = spark.range(200_000)
    filtered_df = apply_bloom_filter(facts_df, facts_df.filter("id % 4 = 0"), "id")
    assert (
        filtered_df.filter("id % 4 = 0").count() == 50_000
        and filtered_df.count() < 50_100
    )


def make_distribution(spark, values):
    return Distribution(
        create_local_df(spark, "size int, n bigint", Counter(values).items()), "size"
    )


@pytest.mark.parametrize("values", [[0, 1, 2, 3, 4], [3, 3], [1, 1, 1, 50]])
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, bins=4)
    expected = zip(range(4), edges[:-1].tolist(), edges[1:].tolist(), counts.tolist())
    assert_same_rows(
        rows(make_distribution(spark, values).histogram(4)), expected, ordered=True
    )


def test_density_uses_scotts_bandwidth(spark):
    first, middle, _ = rows(
        make_distribution(spark, [1, 2, 3]).density(points=3, margin=1)
    )
    assert first[1] == pytest.approx(1 - 0.802742, abs=1e-6)
    assert middle[1:] == pytest.approx((2, 0.318156), abs=1e-6)
    assert rows(make_distribution(spark, [7, 7]).density(points=3, margin=1)) == []


def test_box_plot_whiskers_exclude_outliers(spark):
    assert rows(make_distribution(spark, [1, 2, 3, 10]).summary()) == [
        (4, 1.75, 2.5, 4.75, 1, 3)
    ]


def test_mean_median_is_exact(skewed, any_size):
    groups = defaultdict(list)
    for _, key, value in SKEWED_ROWS:
        groups[key].append(float(value))
    expected = [
        (key, "v", len(values), statistics.mean(values), statistics.median(values))
        for key, values in groups.items()
    ]
    assert_same_rows(
        rows(mean_median(skewed, ["key"], {"v": F.col("value")}, "id")), expected
    )


def test_top_k_share_is_relative_to_top_k_total(spark):
    counts_df = create_local_df(
        spark, "key string, n bigint", [("c", 2), ("a", 6), ("b", 2)]
    )
    assert rows(frequencies.top_k_share(counts_df, "key", 2)) == [
        ("a", 6, 75.0),
        ("b", 2, 25.0),
    ]


def test_crosstab_returns_zero_for_missing_pair_and_null_for_missing_label(spark):
    pairs_df = create_local_df(
        spark, "source string, day string", [("a", "Mon"), ("b", "Tue")]
    )
    crosstab_df = frequencies.crosstab(pairs_df, "source", "day", ["Mon", "Tue", "Wed"])
    assert_same_rows(rows(crosstab_df), [("a", 1, 0, None), ("b", 0, 1, None)])


def test_frequent_values_stay_within_error_bounds_on_sketch_overflow(spark):
    total, support = 400_000, 0.01
    values_df = spark.range(0, total, 1, 7).selectExpr(
        "if(id % 2 = 0, id, -floor(ln(id))) AS value"
    )
    exact_counts = dict(rows(values_df.groupBy("value").count().filter("count > 1")))
    estimates = dict(rows(frequencies.frequent_values(values_df, "value", support)))
    assert {value for value, n in exact_counts.items() if n >= support * total} <= set(
        estimates
    )
    for value, estimate in estimates.items():
        assert exact_counts[value] >= support * total / 2
        assert abs(estimate - exact_counts[value]) <= support * total / 4


def make_sparse_df(spark, points):
    sparse_rows = [
        (i, np.flatnonzero(p).tolist(), p[p != 0].tolist())
        for i, p in enumerate(points)
    ]
    return create_local_df(
        spark, "id int, indices array<int>, values array<double>", sparse_rows
    )


def test_count_vectors_skip_unknown_tokens(spark):
    tokens_df = create_local_df(
        spark, "tokens array<string>", zip([list("cxac"), [], ["x"]])
    )
    assert rows(count_vectors(tokens_df, list("abc"))) == [
        ([0, 2], [1, 2]),
        ([], []),
        ([], []),
    ]
    assert rows(count_vectors(tokens_df, [])) == [([], [])] * 3


def generate_two_topic_corpus():
    """Return topic labels and counts of eight terms for 600 documents. The first three are empty."""
    labels = np.arange(600) % 2
    counts = (
        np.random.default_rng(0)
        .poisson(np.kron(np.eye(2), np.ones(4))[labels])
        .astype(float)
    )
    counts[:3] = 0
    return labels, counts


def test_lda_preserves_term_counts_regardless_of_partitioning(spark):
    _, counts = generate_two_topic_corpus()
    counts[3, 4:] = 1e6
    vectors_df = make_sparse_df(spark, counts)
    topics, repartitioned_topics = (
        fit_lda(vectors_df.repartition(n), dimensions=8, k=2, passes=6, seed=1)
        for n in (1, 34)
    )
    np.testing.assert_allclose(repartitioned_topics, topics, rtol=1e-4)
    np.testing.assert_allclose(topics.sum(axis=0), 1 + counts.sum(axis=0), rtol=1e-5)


def test_lda_recovers_synthetic_topics(spark):
    labels, counts = generate_two_topic_corpus()
    vectors_df = make_sparse_df(spark, counts)
    has_terms = counts.any(axis=1)
    topics = fit_lda(vectors_df, dimensions=8, k=2, passes=6, seed=1)
    topic_probs = np.array(
        [row[-1] for row in sorted(rows(with_topic_distribution(vectors_df, topics)))]
    )
    assert (topic_probs[~has_terms] == 0.5).all()
    assert abs(
        np.corrcoef(labels[has_terms], topic_probs[has_terms].argmax(axis=1))[0, 1]
    ) == pytest.approx(1)


def test_topic_distribution_matches_converged_reference_for_overlapping_topics(spark):
    rng = np.random.default_rng(0)
    topics = 200 + 60 * rng.random((3, 8))
    counts = rng.integers(1, 40, (6, 8)).astype(float)
    digamma = np.vectorize(
        lambda x: (math.lgamma(x + 1e-4) - math.lgamma(x - 1e-4)) / 2e-4
    )
    exp_elog_beta = np.exp(digamma(topics) - digamma(topics.sum(axis=1))[:, None])
    gamma = np.ones((6, 3))
    for _ in range(20_000):
        weights = np.exp(digamma(gamma))
        gamma = 1 / 3 + weights * (counts / (weights @ exp_elog_beta) @ exp_elog_beta.T)
    topic_probs = [
        row[-1]
        for row in sorted(
            rows(with_topic_distribution(make_sparse_df(spark, counts), topics))
        )
    ]
    np.testing.assert_allclose(
        topic_probs, gamma / gamma.sum(axis=1, keepdims=True), atol=1e-3
    )


def test_kmeans_recovers_synthetic_clusters_regardless_of_partitioning(spark):
    labels = np.repeat(np.arange(4), [60, 30, 20, 10])
    points = np.eye(6)[labels] * 5 + np.random.default_rng(0).normal(
        0, 0.3, (len(labels), 6)
    )
    vectors_df = make_sparse_df(spark, points)
    models, repartitioned_models = (
        fit_kmeans(
            vectors_df.repartition(n), key="id", dimensions=6, ks=[1, 4], starts=3
        )
        for n in (2, 34)
    )
    assert models[1].cost == pytest.approx(
        np.square(points - points.mean(axis=0)).sum()
    )
    assert models[4].cost == pytest.approx(
        np.square(points - plain.cluster_means(points, labels)[labels]).sum()
    )
    assert sorted(models[4].sizes) == [10, 20, 30, 60]
    np.testing.assert_allclose(repartitioned_models[4].centres, models[4].centres)


def test_kmeans_has_no_more_centres_than_distinct_vectors(spark):
    points = np.array([[0.6, 0.8], [0.6, 0.8], [0, 0], [0, 0], [0, 0]])
    (model,) = fit_kmeans(
        make_sparse_df(spark, points), key="id", dimensions=2, ks=[4]
    ).values()
    assert sorted(model.sizes) == [2, 3] and model.cost == pytest.approx(0)


def test_nearest_centre_breaks_ties_by_lowest_index(spark):
    points = np.array([[0.0, 0], [0, 3], [4, 0]])
    centres = np.array([[1.0, 0], [0, 1]])
    nearest_df = with_nearest_centre(make_sparse_df(spark, points), centres).drop(
        "indices", "values"
    )
    assert_same_rows(rows(nearest_df), [(0, 0, 1.0), (1, 1, 2.0), (2, 0, 3.0)])
