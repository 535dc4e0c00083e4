"""Validate sketches and models against exact results or held-out data, on the sample and adversarial datasets."""

import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.channels import attribution, sketches
from quayside.channels import queries as channels
from quayside.channels.segments import segment_users
from quayside.channels.sql import TOUCHES
from quayside.functions.times import timestamp_literal
from quayside.names import classifier
from quayside.names.queries import read_files
from quayside.names.sql import VALID_LINES
from quayside.nps import noise, risk
from quayside.nps import queries as nps
from quayside.operators.markov import success_without_each
from quayside.sources.tables import scan_table
from tests.support import assert_rows_close, at, fetch_sql_rows

VOTES_SQL = """
    SELECT CAST(created_at AS DATE) AS day, CASE WHEN score IN (9, 10) THEN 1 WHEN score < 7 THEN -1 ELSE 0 END AS vote
    FROM nps_responses WHERE created_at IS NOT NULL AND score IS NOT NULL"""
CUTOFF = at("2024-06-01")


@pytest.fixture(
    params=[("spark", "sample_dir"), ("hostile_spark", "hostile_dir")],
    ids=["sample", "hostile"],
)
def data(request):
    """Return a ``(SparkSession, data directory)`` pair."""
    return tuple(map(request.getfixturevalue, request.param))


def test_approx_rolling_user_counts_are_within_tolerance(data):
    exact_sql = f"""
        WITH active AS (SELECT DISTINCT channel, CAST(ts AS DATE) AS day, userid FROM ({TOUCHES}))
        SELECT channel, d.day, count(DISTINCT userid)
        FROM (SELECT DISTINCT channel, day FROM active) d JOIN active a USING (channel)
        WHERE a.day BETWEEN d.day - 27 AND d.day GROUP BY ALL"""
    estimates = sorted(channels.approx_channel_users(*data).collect())
    for estimate, (channel, day, user_count) in zip(
        estimates, sorted(fetch_sql_rows(exact_sql, data[1])), strict=True
    ):
        assert tuple(estimate) == (
            channel,
            day,
            pytest.approx(user_count, rel=0.05, abs=2),
        )


def test_approx_audience_overlap_matches_exact_counts(data):
    audiences_sql = "SELECT channel, list(userid) FROM user_session_channel WHERE userid + len(channel) NOTNULL GROUP BY 1"
    users = {
        channel: set(ids) for channel, ids in fetch_sql_rows(audiences_sql, data[1])
    }
    expected = [
        (a, b, len(users[a] | users[b]), len(users[a] & users[b]))
        for a, b in combinations(sorted(users), 2)
    ]
    assert_rows_close(channels.approx_channel_overlap(*data).collect(), expected)


def test_sketch_error_is_bounded_when_cardinality_exceeds_sketch_size(spark):
    def make_audience_df(channel, start, end):
        return spark.range(start, end).select(
            F.col("id").alias("userid"), F.lit(channel).alias("channel")
        )

    def make_repeated_user_df(userid, row_count):
        return make_audience_df("a", 0, row_count).withColumn(
            "userid", F.lit(userid).cast("long")
        )

    sessions_df = make_audience_df("a", 0, 300_000).union(
        make_audience_df("b", 200_000, 400_000)
    )
    [overlap] = sketches.estimate_audience_overlap(sessions_df).collect()
    assert tuple(overlap) == (
        "a",
        "b",
        pytest.approx(400_000, abs=12_000),
        pytest.approx(100_000, abs=12_000),
    )
    [heavy_hitter] = sketches.find_heavy_users(
        sessions_df.union(make_repeated_user_df(-1, 3_050)).union(
            make_repeated_user_df(-2, 1_500)
        )
    ).collect()
    assert tuple(heavy_hitter) == ("a", -1, pytest.approx(3_050, abs=305), 304_550)


def test_approx_heavy_users_meet_frequency_and_error_bounds(data):
    counts_sql = """
        SELECT channel, userid, count(*), sum(count(*)) OVER (PARTITION BY channel)
        FROM user_session_channel WHERE userid IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2"""
    reported = {
        tuple(row[:2]): tuple(row[2:])
        for row in channels.approx_heavy_users(*data).collect()
    }
    for channel, userid, row_count, total in fetch_sql_rows(counts_sql, data[1]):
        if (channel, userid) in reported:
            assert row_count >= 0.005 * total
            assert reported.pop((channel, userid)) == (
                pytest.approx(row_count, abs=0.001 * total),
                total,
            )
        else:
            assert row_count < 0.01 * total
    assert not reported


def test_approx_delay_percentiles_are_within_rank_error(data):
    weekly_sql = """
        SELECT CAST(date_trunc('week', created_at) AS DATE), list((epoch_us(received_at) - epoch_us(created_at)) / 1e6)
        FROM nps_responses WHERE created_at IS NOT NULL GROUP BY 1 ORDER BY 1"""
    estimates = sorted(nps.approx_response_delay(*data).collect())
    for row, (week, delays) in zip(
        estimates, fetch_sql_rows(weekly_sql, data[1]), strict=True
    ):
        delays, sample_size = sorted(delays), len(delays)
        assert (row.week_start, row.responses) == (week, sample_size)
        for quantile, estimate in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            ranks = range(
                bisect_left(delays, estimate) + 1, bisect_right(delays, estimate) + 1
            )
            assert any(
                abs(rank - quantile * sample_size) <= 0.002 * sample_size + 1
                for rank in ranks
            )


def test_bootstrap_interval_is_deterministic_and_matches_normal_approximation(data):
    weekly_sql = f"SELECT CAST(date_trunc('week', day) AS DATE), list(vote) FROM ({VOTES_SQL}) GROUP BY 1 ORDER BY 1"
    intervals = sorted(nps.nps_bootstrap_interval(*data).collect())
    assert intervals == sorted(nps.nps_bootstrap_interval(*data).collect())
    for row, (week, votes) in zip(
        intervals, fetch_sql_rows(weekly_sql, data[1]), strict=True
    ):
        sample_size = len(votes)
        std_error = np.std(votes) / np.sqrt(len(votes))
        assert tuple(row[:3]) == (week, sample_size, pytest.approx(np.mean(votes)))
        assert -1 <= row.nps_low <= row.nps <= row.nps_high <= 1
        if sample_size >= 100:
            normal_interval = (row.nps - 1.96 * std_error, row.nps + 1.96 * std_error)
            assert (row.nps_low, row.nps_high) == pytest.approx(
                normal_interval, abs=0.5 * std_error + 2 / sample_size
            )


def test_anomaly_days_match_response_level_least_squares_fit(data):
    days, votes = zip(*fetch_sql_rows(VOTES_SQL, data[1]))
    design_matrix = np.array(
        [[*np.eye(7)[day.weekday()], (day - days[0]).days] for day in days]
    )
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, votes)[0]
    rmse = np.sqrt(np.mean((fitted - votes) ** 2))
    fitted_by_day = dict(zip(days, fitted.tolist()))
    expected = [
        (
            day,
            count,
            score,
            fitted_by_day[day],
            bool(abs(score - fitted_by_day[day]) > 3 * rmse / np.sqrt(count)),
        )
        for day, count, score in fetch_sql_rows(
            f"SELECT day, count(*), avg(vote) FROM ({VOTES_SQL}) GROUP BY 1", data[1]
        )
    ]
    assert_rows_close(nps.nps_anomaly_days(*data).collect(), expected)


@pytest.mark.parametrize(("odd_score", "unusual"), [(10, []), (0, [17])])
def test_flags_only_outlier_days(spark, odd_score, unusual):
    rows = [
        (at(f"2024-01-{day:02}"), odd_score if day == 17 else 10)
        for day in range(1, 32)
    ] * 2
    flagged_df = noise.flag_anomalous_days(
        spark.createDataFrame(rows, "created_at TIMESTAMP_NTZ, score INT")
    ).filter("unusual")
    assert [row.summary_date.day for row in flagged_df.collect()] == unusual


@pytest.mark.parametrize("block_states", [4, 1000])
def test_removal_effect_matches_direct_markov_chain_solution(
    data, block_states, monkeypatch
):
    monkeypatch.setattr(
        attribution,
        "success_without_each",
        partial(success_without_each, block_states=block_states),
    )
    paths_sql = f"""
        SELECT list(channel ORDER BY touch_no), userid IN (SELECT userid FROM nps_responses WHERE score IN (9, 10))
        FROM ({TOUCHES}) GROUP BY userid"""
    transitions = Counter(
        pair
        for path, converted in fetch_sql_rows(paths_sql, data[1])
        for pair in pairwise([None, *path, bool(converted)])
    )
    states = [None, *{state for state, _ in transitions} - {None}]
    counts = np.array(
        [
            [transitions[state, next_state] for next_state in [*states, True, False]]
            for state in states
        ]
    )

    def solve_success_prob(removed_state=None):
        transition_probs = counts / counts.sum(axis=1, keepdims=True)
        transition_probs[:, states.index(removed_state)] = 0
        return float(
            np.linalg.solve(
                np.eye(len(states)) - transition_probs[:, :-2], transition_probs[:, -2]
            )[0]
        )

    expected = [
        (
            state,
            solve_success_prob(),
            solve_success_prob(state),
            1 - solve_success_prob(state) / solve_success_prob(),
        )
        for state in states[1:]
    ]
    assert_rows_close(channels.channel_removal_effect(*data).collect(), expected)


@pytest.mark.parametrize("block_states", [1, 2, 3, 4])
def test_markov_chain_solution_is_independent_of_block_size(spark, block_states):
    """The transitions encode the paths a-a-b-success, b-a-failure and c-success."""
    transitions = [
        ("a", "a", 1, 1, 0),
        ("a", "b", 1, 0, 0),
        ("b", None, 1, 0, 1),
        ("b", "a", 1, 1, 0),
    ]
    transitions += [("a", None, 1, 0, 0), ("c", None, 1, 1, 1)]
    transitions_df = spark.createDataFrame(
        transitions,
        "state STRING, next_state STRING, steps LONG, starts LONG, successes LONG",
    )
    expected = [("a", 2 / 3, 1 / 2), ("b", 2 / 3, 1 / 3), ("c", 2 / 3, 1 / 3)]
    assert_rows_close(
        success_without_each(transitions_df, block_states).collect(), expected
    )


def test_clustering_converges_and_is_no_worse_than_dominant_channel_baseline(
    data, target
):
    counts = """
        SELECT userid, channel, count(DISTINCT sessionid) AS n FROM user_session_channel
        WHERE userid IS NOT NULL AND channel IS NOT NULL GROUP BY ALL HAVING n > 0"""
    counts = {
        (userid, channel): count
        for userid, channel, count in fetch_sql_rows(counts, data[1])
    }
    users, channel_names = (sorted(set(column)) for column in zip(*counts))
    count_matrix = np.array(
        [[counts.get((userid, name), 0) for name in channel_names] for userid in users]
    )
    features = count_matrix / count_matrix.sum(axis=1, keepdims=True)

    def compute_centroid_distances(labels):
        """Return each user's distances to all centroids and to their assigned centroid."""
        clusters, assignments = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [features[labels == cluster].mean(axis=0) for cluster in clusters]
        )
        all_distances = np.linalg.norm(features[:, None] - centroids, axis=2)
        return all_distances, all_distances[np.arange(len(users)), assignments]

    result = sorted(segment_users(channels.read_channels(*data), target).collect())
    assert [tuple(row[:2]) for row in result] == list(
        zip(users, count_matrix.sum(axis=1))
    )
    all_distances, assigned_distances = compute_centroid_distances(
        np.array([row.segment for row in result])
    )
    assert [row.distance for row in result] == pytest.approx(
        assigned_distances, abs=1e-6
    )
    assert np.all(assigned_distances <= all_distances.min(axis=1) + 1e-9)
    assert {row.segment for row in scan_table(data[0], target).collect()} == set(
        range(5)
    )

    dominant_channels = features.argmax(axis=1)
    top_channels = [
        channel for channel, _ in Counter(sorted(dominant_channels)).most_common(4)
    ]
    assert sum(assigned_distances**2) <= 1.000001 * sum(
        compute_centroid_distances(
            np.where(np.isin(dominant_channels, top_channels), dominant_channels, -1)
        )[1]
        ** 2
    )


def test_name_classifier_on_held_out_names(data, target):
    net_female_counts = Counter()
    for _, _, name, gender in fetch_sql_rows(VALID_LINES, data[1]):
        if name.strip(" ") and gender.strip(" ").upper() in ("F", "M"):
            net_female_counts[name.strip(" ").lower()] += (
                1 if gender.strip(" ").upper() == "F" else -1
            )
    labels = {
        name: "F" if net_count >= 0 else "M"
        for name, net_count in net_female_counts.items()
    }
    held_out = {
        name: labels.pop(name)
        for name in list(labels)
        if zlib.crc32(name.encode()) % 5 == 0
    }

    predictions = classifier.train_and_evaluate(read_files(*data), target).collect()
    assert sorted(tuple(row[:2]) for row in predictions) == sorted(held_out.items())
    assert all(
        0 <= row.p_female <= 1 and (row.p_female >= 0.5) == (row.predicted == "F")
        for row in predictions
    )
    accuracy = np.mean([row.predicted == row.label for row in predictions])
    assert tuple(scan_table(data[0], f"{target}_quality").first()) == (
        len(predictions),
        pytest.approx(accuracy),
    )
    if len(held_out) >= 500:
        last_letter_counts = Counter(
            (name[-1], label) for name, label in labels.items()
        )
        baseline_predictions = [
            max("FM", key=lambda label: last_letter_counts[name[-1], label])
            for name in held_out
        ]
        assert accuracy >= np.mean(
            np.array(baseline_predictions) == list(held_out.values())
        )


def area_under_roc(scores_and_labels):
    negatives = sorted(
        score for score, is_positive in scores_and_labels if not is_positive
    )
    ranks = [
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score, is_positive in scores_and_labels
        if is_positive
    ]
    return np.mean(ranks) / 2 / len(negatives)


def test_detractor_risk_is_comparable_to_user_history_baseline_without_data_leakage(
    data, target
):
    responses_sql = """
        SELECT userid, created_at, score < 7 FROM (SELECT DISTINCT id, userid, created_at, score FROM nps_responses)
        WHERE userid IS NOT NULL AND created_at IS NOT NULL AND score IS NOT NULL"""
    sessions_df, timestamps_df, responses_df = *channels.read_sessions(
        *data
    ), nps.read_responses(*data)
    result = risk.train_and_evaluate(
        sessions_df, timestamps_df, responses_df, CUTOFF, target
    ).collect()
    touch_counts = fetch_sql_rows(
        f"SELECT userid, count(*) FROM ({TOUCHES}) WHERE ts < '{CUTOFF}' GROUP BY 1",
        data[1],
    )
    assert_rows_close([row[:2] for row in result], touch_counts)
    risk_by_user = {row.userid: row.risk for row in result}
    assert all(0 <= value <= 1 for value in risk_by_user.values())

    history_by_user, held_out = defaultdict(list), []
    for userid, created_at, is_detractor in fetch_sql_rows(responses_sql, data[1]):
        if created_at < CUTOFF:
            history_by_user[userid].append(is_detractor)
        elif userid in risk_by_user:
            held_out.append((userid, is_detractor))
    base_rate = np.mean(
        [
            is_detractor
            for history in history_by_user.values()
            for is_detractor in history
        ]
    )
    auc = area_under_roc(
        [(risk_by_user[userid], is_detractor) for userid, is_detractor in held_out]
    )
    assert tuple(scan_table(data[0], f"{target}_quality").first()) == (
        len(held_out),
        pytest.approx(auc, abs=1e-3),
    )
    if len(held_out) >= 500:
        baseline = [
            (np.mean(history_by_user.get(userid, base_rate)), is_detractor)
            for userid, is_detractor in held_out
        ]
        assert auc >= area_under_roc(baseline) - 0.02

    pre_cutoff_dfs = timestamps_df.filter(
        F.col("ts") < timestamp_literal(CUTOFF)
    ), responses_df.filter(F.col("created_at") < timestamp_literal(CUTOFF))
    assert_rows_close(
        risk.train_and_evaluate(sessions_df, *pre_cutoff_dfs, CUTOFF, target).collect(),
        map(tuple, result),
    )
